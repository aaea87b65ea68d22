"""Secret scanning: known credential shapes, and strings that look random.

Known shapes are assignments to secret-like names, access keys and long lower-case hex runs. For the rest, each
long run of key characters is read through a sliding window, and the Shannon entropy of the window is kept up to
date from the counts of the character that enters and the one that leaves. A run counts when some window's
entropy reaches the limit of its character class, unless it is on the allow-list.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.columns import SPAN, join_spans, let, match_spans

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KINDS = ("assign", "access", "hex", "entropy")


@dataclass(frozen=True)
class CharacterClass:
    """A class of candidate strings, its window in characters and the entropy, in bits, that counts as random."""

    pattern: str
    alphabet: str
    window: int
    bits: float


DIGITS, LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
# The first class that fits a string counts. Of random strings of 24 characters, 99 % reach the limits of base32 and of
# letters of one case with digits.
CLASSES = (
    CharacterClass("^[0-9A-Fa-f]+$", DIGITS + "abcdefABCDEF", 24, 3.2),
    CharacterClass("^[2-7A-Z]+=*$", "234567=" + LETTERS.upper(), 24, 3.53),
    CharacterClass("^[0-9A-Z]+$", DIGITS + LETTERS.upper(), 24, 3.6),
    CharacterClass("^[0-9a-z]+$", DIGITS + LETTERS, 24, 3.6),
    CharacterClass("^[0-9A-Za-z+/_=-]+$", DIGITS + LETTERS + LETTERS.upper() + "+/_=-", 24, 4.1),
)
CANDIDATE = "(?<![0-9A-Za-z+/_=-])[0-9A-Za-z+/_=-]{24,}"

# Strings that look random but are no secrets: universally unique ids, alphabets written out, and the sample keys
# of public documentation.
ALLOWED = (
    "^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$",
    "(?i)abcdefghijklm",
    "EXAMPLE",
)


def top_window(value: Column, kind: CharacterClass) -> Column:
    """(from, to) around all windows of `value` whose entropy reaches the class's limit; from is -1 if none does."""
    size = kind.window
    term = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def scan(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            enters, leaves = F.get(codes, i), F.coalesce(F.get(codes, i - size), F.lit(0))
            before_in = F.get(state["counts"], enters)
            before_out = F.get(state["counts"], leaves)
            # Sum of n * log2(n) over the window's counts n: only two counts change.
            total = F.when((enters == leaves), state["total"]).otherwise(
                state["total"] + term(before_in + 1) - term(before_in)
                + F.when(leaves > 0, term(before_out - 1) - term(before_out)).otherwise(F.lit(0.0)))
            counts = F.transform(state["counts"], lambda n, k: n + (k == enters).cast("int") - (
                (k == leaves) & (leaves > 0)).cast("int"))
            high = (i >= size - 1) & (math.log2(size) - total / size >= kind.bits)
            return F.struct(
                counts.alias("counts"), total.cast("double").alias("total"),
                F.when(high & (state["from"] < 0), i - size + 1).otherwise(state["from"]).cast("int").alias("from"),
                F.when(high, i + 1).otherwise(state["to"]).cast("int").alias("to"))

        start = F.struct(F.array_repeat(F.lit(0), len(kind.alphabet) + 1).alias("counts"), F.lit(0.0).alias("total"),
                         F.lit(-1).alias("from"), F.lit(-1).alias("to"))
        return F.aggregate(F.sequence(F.lit(0), F.length(value) - 1), start, step,
                           lambda s: F.struct(s["from"].alias("from"), s["to"].alias("to")))

    return let(F.transform(F.split(value, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(kind.alphabet), c))), scan)


def random_spans(text: Column, known: Column) -> Column:
    """Spans of random-looking strings that aren't allowed and don't lie within a known span."""
    rank = KINDS.index("entropy")

    def look(span: Column) -> Column:
        value = F.substring(text, span["start"] + 1, span["end"] - span["start"])

        def judge(v: Column) -> Column:
            mixed = v.rlike("[0-9]") & v.rlike("[A-Za-z]")
            allowed = F.lit(False)
            for pattern in ALLOWED:
                allowed = allowed | v.rlike(pattern)
            windows = None
            for kind in CLASSES:
                windows = F.when(v.rlike(kind.pattern), top_window(v, kind)) if windows is None else windows.when(
                    v.rlike(kind.pattern), top_window(v, kind))
            return F.when(mixed & ~allowed, windows)

        return let(let(value, judge), lambda w: F.struct(
            (span["start"] + w["from"]).alias("start"), F.lit(rank).alias("rank"),
            (span["start"] + w["to"]).alias("end"), F.lit(KINDS[rank]).alias("kind")))

    inside = lambda s: F.exists(known, lambda k: (k["start"] <= s["start"]) & (k["end"] >= s["end"]))
    runs = F.filter(match_spans(text, CANDIDATE, rank, "run"), lambda s: ~inside(s))
    return F.filter(F.transform(runs, look), lambda s: s["end"] > s["start"]).cast(SPAN)


def scan(docs: DataFrame) -> DataFrame:
    """Secrets in each whole text, one row per row of `docs`.

    Returned: doc_id, n_assign, n_access, n_hex, n_entropy, base (spans of the known shapes), found (these and the
    random-looking ones), each span with start, end (code points, end exclusive) and kind. Null and empty texts have
    no spans; repeated rows give repeated results; other columns of `docs` are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = F.concat(
        match_spans(text, ASSIGN, 0, "assign", lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 8),
        match_spans(text, "AKIA[A-Z0-9]{12,}", 1, "access"),
        match_spans(text, "[0-9a-f]{32,}", 2, "hex"),
    )
    count = lambda spans, kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = let(base, lambda b: F.struct(b.alias("base"), F.concat(b, random_spans(text, b)).alias("found")))
    return docs.select("doc_id", found.alias("spans")).select(
        "doc_id", *[count(F.col("spans.found"), k) for k in KINDS], F.col("spans.base").alias("base"), F.col("spans.found").alias("found"))


def digests(scanned: DataFrame) -> DataFrame:
    """Scan results with spans as text: a SHA-256 of the known shapes' spans, and all spans joined."""
    return scanned.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2(join_spans(F.col("base")), 256).alias("base_sha256"),
                          join_spans(F.col("found")).alias("spans"))
