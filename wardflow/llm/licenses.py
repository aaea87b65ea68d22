"""License notices in texts.

Overlapping windows of a whole text's five-word shingles, across sentences and line breaks, retrieve the notices that
look alike; then the share of a notice's shingles that the text really holds decides. Windows are compared by MinHash:
in each band, shingles are put into another random order, and two windows collide if their first shingles agree, which
happens as often as they share shingles. The number of bands follows from the least chance of a collision that is
wanted. Notices shorter than a window are retrieved by windows of one shingle, which collide whenever they are equal.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.columns import let

SHINGLE = 5
WINDOW, STRIDE = 8, 4  # shingles in a window, and from one window of a text to the next
LONG = WINDOW + STRIDE  # a notice of so many shingles holds a whole window of the text, wherever that starts
ALIKE = 0.6  # share of equal shingles (of all in either) from which windows must collide: 2 of 8 may be altered
CERTAIN = 0.999  # chance that they do, at least
BANDS = math.ceil(math.log(1 - CERTAIN) / math.log(1 - ALIKE))

_VERBS = ("released", "licensed", "distributed", "available", "published", "provided")


def _wordings(*names: str) -> tuple[str, ...]:
    """Phrases that put a work under a license of these names.

    They have at most eight words, thus four shingles, so that a text with another version holds too few of them.
    """
    phrases = []
    for name in names:
        for lead in ("under the", "terms of the"):
            words = re.findall("[0-9A-Za-z]+", f"{lead} {name}")
            phrases += [" ".join(words[-8:])] if len(words) >= SHINGLE else [f"{verb} {lead} {name}" for verb in _VERBS]
    return tuple(phrases)


def _versions(name: str, *versions: str) -> tuple[str, ...]:
    return _wordings(*[f"{name} {form}{v}" for v in versions for form in ("", "v", "v. ", "version ")])


_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

# By license, one notice or several wordings of it.
NOTICES: dict[str, str | tuple[str, ...]] = {
    "MIT": _wordings("MIT License"),
    "ISC": _wordings("ISC License"),
    "Zlib": _wordings("zlib License"),
    "Apache-2.0": _versions("Apache License", "2.0") + _wordings("Apache 2.0 License"),
    "BSD-2-Clause": _wordings("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": _wordings("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "MPL-2.0": _versions("Mozilla Public License", "2.0"),
    "EPL-2.0": _versions("Eclipse Public License", "2.0"),
    "BSL-1.0": _versions("Boost Software License", "1.0"),
    "GPL-2.0": _versions("GNU General Public License", "2"),
    "GPL-3.0": _versions("GNU General Public License", "3"),
    "LGPL-2.1": _versions("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _versions("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _versions("GNU Affero General Public License", "3"),
    "CC0-1.0": ("under CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"),
    **{f"CC-{short}-{v}": (f"under CC {short} {v}", f"Creative Commons {name} {v}")
       for short, name in _CREATIVE_COMMONS.items() for v in ("3.0", "4.0")},
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    "BSD-text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:"),
    "Apache-2.0-header": (
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    "GPL-header": "terms of the GNU General Public License as published by the Free Software Foundation",
    "LGPL-header": "terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "AGPL-header": "terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "ISC-text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "Unlicense-text": "This is free and unencumbered software released into the public domain.",
    "BSL-text": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license"),
    "Zlib-text": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software."),
}


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words, none for fewer words.

    Words are lower-case runs of ASCII letters and digits and of all characters beyond ASCII.
    """
    def cut(w: Column) -> Column:
        return F.when(F.size(w) < SHINGLE, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(1), F.size(w) - (SHINGLE - 1)), lambda i: F.xxhash64(F.slice(w, i, SHINGLE))))

    return let(F.array_remove(F.split(F.lower(text), r"[\x00-/:-@\[-`{-\x7F]+"), ""), cut)


def _keys(shingles: Column, stride: int) -> Column:
    """The MinHash value of each window of a text's shingles, in each band; none for less than a window."""
    starts = F.sequence(F.lit(1), F.size(shingles) - (WINDOW - 1), F.lit(stride))

    def band(b: int) -> Column:
        return let(F.transform(shingles, lambda x: F.xxhash64(x, F.lit(b))),
                   lambda mixed: F.transform(starts, lambda i: F.array_min(F.slice(mixed, i, WINDOW))))

    return F.when(F.size(shingles) >= WINDOW, F.flatten(F.array(*map(band, range(BANDS))))).otherwise(
        F.array().cast("array<bigint>"))


def find(docs: DataFrame, notices: dict[str, str | tuple[str, ...]] | None = None, containment: float = 0.8) -> DataFrame:
    """One row for each notice that a text holds: doc_id, license, containment (share of the notice's shingles,
    the greatest if it has several wordings).

    Null, empty and notice-free texts give no row. Rows with equal or null doc_ids are looked at one by one, so equal
    rows give equal results. Other columns of `docs` are ignored. Notices need at least five words.
    """
    notices = NOTICES if notices is None else notices
    # Few and short: these grow with the notices, not with the texts.
    wordings = [(name, w) for name, given in notices.items() for w in ((given,) if isinstance(given, str) else given)]
    templates = docs.sparkSession.createDataFrame(wordings, "license string, notice string").select(
        "license", _shingles(F.col("notice")).alias("parts")).where("size(parts) > 0").select(
        "license", F.array_distinct("parts").alias("parts"), F.size("parts").alias("n"), _keys(F.col("parts"), 1).alias("keys")).collect()
    if not templates:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("containment")).where(F.lit(False))
    known = sorted({h for t in templates for h in t["parts"]})
    windows = sorted({k for t in templates if t["n"] >= LONG for k in t["keys"]})
    wanted = F.array(*[F.struct(
        F.lit(t["license"]).alias("license"), F.lit(t["parts"]).alias("parts"),
        F.lit(t["keys"] if t["n"] >= LONG else t["parts"]).alias("keys")) for t in templates])

    def compare(own: Column) -> Column:
        """Retrieved notices with their containment; `own` has the text's shingles and keys that occur in notices."""
        retrieved = F.filter(wanted, lambda t: F.arrays_overlap(t["keys"], own["keys"]) | F.arrays_overlap(t["keys"], own["parts"]))
        return F.filter(F.transform(retrieved, lambda t: F.struct(
            t["license"].alias("license"),
            (F.size(F.array_intersect(t["parts"], own["parts"])) / F.size(t["parts"])).alias("containment"))),
            lambda s: s["containment"] >= containment)

    def scan(shingles: Column) -> Column:
        return F.struct(F.filter(shingles, lambda h: h.isin(known)).alias("parts"),
                        (F.filter(_keys(shingles, STRIDE), lambda k: k.isin(windows)) if windows
                         else F.array().cast("array<bigint>")).alias("keys"))

    def best(found: Column) -> Column:
        """For each license its wording with the greatest containment."""
        greatest = lambda name: F.array_max(F.transform(F.filter(found, lambda s: s["license"] == name), lambda s: s["containment"]))
        return F.transform(F.array_distinct(F.transform(found, lambda s: s["license"])), lambda name: F.struct(
            name.alias("license"), greatest(name).alias("containment")))

    own = let(_shingles(F.col("text").cast("string")), scan)
    hits = let(own, lambda o: F.when((F.size(o["parts"]) > 0) | (F.size(o["keys"]) > 0), let(compare(o), best)))
    return docs.select("doc_id", F.inline(hits))
