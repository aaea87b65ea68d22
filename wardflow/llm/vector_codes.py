"""Compression of vectors to short codes: each part of a vector is named by the nearest entry of that part's codebook.

Codebooks are fitted on the distinct parts and their counts, kept in lexicographic order, which is the depth-first
order of a trie over their components. Parts that start alike share the distances to all entries accumulated so far;
each leaf then picks its nearest entry and adds its components, times its count, to that entry's sums.
All arithmetic is on whole numbers, so results are exact and don't depend on how rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.vectors import finite, matrix, usual_length

SCALE = 4096  # steps for each unit of a component
BLOCK = 16_384  # leaves of the trie that are visited together
LARGEST = 1 << 27  # steps that a component may have, so that no distance overflows
FEW = 100_000  # label sums that are sent to every task at most

Books = list[np.ndarray]  # for each part its entries, one a row


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For parts in lexicographic order, the nearest entry (the first of equally near ones) and its squared distance."""
    codes, far = np.zeros(len(parts), dtype=np.int64), np.zeros(len(parts), dtype=np.int64)
    for at in range(0, len(parts), BLOCK):
        rows = parts[at:at + BLOCK]
        node, fresh = np.zeros(len(rows), dtype=np.int64), np.zeros(len(rows), dtype=bool)
        fresh[0], reached = True, np.zeros((1, len(entries)), dtype=np.int64)  # the root: no component read yet
        for depth in range(rows.shape[1]):
            fresh[1:] |= rows[1:, depth] != rows[:-1, depth]
            first = np.flatnonzero(fresh)  # where a new node of this depth starts
            reached = reached[node[first]] + (rows[first, depth, None] - entries[:, depth]) ** 2
            node = np.cumsum(fresh) - 1
        best = reached.argmin(1)
        codes[at:at + BLOCK], far[at:at + BLOCK] = best[node], reached[np.arange(len(best)), best][node]
    return codes, far


def steps(vectors: DataFrame) -> DataFrame:
    """`vectors` with the column x: the components of `embedding` in whole steps of 1 / `SCALE`, rounded down.

    Vectors that are null, empty or hold null or non-finite components are left out, and those of unusual length.
    """
    clean = vectors.where(finite("embedding"))
    length = usual_length(clean)
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("int"))
    return clean.where(F.size("embedding") == F.lit(length)).withColumn("x", whole)


def _whole(column: pd.Series) -> np.ndarray:
    found = matrix(column, np.int64)
    if found.size and np.abs(found).max() >= LARGEST:
        raise ValueError(f"components must lie within {LARGEST // SCALE} of zero")
    return found


def fit(stepped: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> Books:
    """Codebooks of the vectors `x` of `steps`.

    They start as the parts of the vectors with the smallest vec_ids. Each round assigns every part to its nearest
    entry and moves each entry to the mean of its parts, rounded down; entries without parts stay. With fewer vectors
    than entries there are as many entries as vectors; without vectors, none. Repeated rows count as often as they occur.
    """
    first = stepped.select("vec_id", "x").orderBy("vec_id", "x").limit(entries).collect()
    if not first:
        return []
    length = len(first[0]["x"])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    width = length // parts
    start = np.array([r["x"] for r in first], dtype=np.int64)
    books = [start[:, p * width:(p + 1) * width] for p in range(parts)]
    cut = F.array(*[F.slice("x", p * width + 1, width) for p in range(parts)])
    trie = stepped.select(F.posexplode(cut).alias("place", "part")).groupBy("place", "part").agg(
        F.count("*").alias("n")).repartitionByRange("place", "part").sortWithinPartitions("place", "part").checkpoint()

    for _ in range(rounds):
        def gather(batches: Iterator[pd.DataFrame], books: Books = books) -> Iterator[pd.DataFrame]:
            sums = np.zeros((parts, len(start), width + 1), dtype=np.int64)
            for b in batches:
                for place, rows in b.groupby("place"):
                    own, n = _whole(rows["part"]), rows["n"].to_numpy()[:, None]
                    np.add.at(sums[place], nearest_entries(own, books[place])[0], np.hstack([own * n, n]))
            place, entry, axis = np.indices(sums.shape)
            yield pd.DataFrame({"place": place.ravel(), "entry": entry.ravel(), "axis": axis.ravel(), "total": sums.ravel()})

        totals = np.zeros((parts, len(start), width + 1), dtype=np.int64)
        added = trie.mapInPandas(gather, "place int, entry int, axis int, total long").groupBy("place", "entry", "axis").agg(
            F.sum("total").alias("total")).toPandas()  # one number for each component of the codebooks and each entry
        totals[added["place"], added["entry"], added["axis"]] = added["total"]
        books = [np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), b) for t, b in zip(totals, books)]
    return books


def encode(stepped: DataFrame, books: Books) -> DataFrame:
    """`stepped` with code (two hexadecimal digits for each part's entry) and error (squared distance, summed over parts)."""
    width = books[0].shape[1] if books else 0

    @F.pandas_udf("code string, error long")
    def assign(column: pd.Series) -> pd.DataFrame:
        x, error = _whole(column), np.zeros(len(column), dtype=np.int64)
        codes = np.zeros((len(column), len(books)), dtype=np.uint8)
        for p, entries in enumerate(books if len(column) else []):
            own = x[:, p * width:(p + 1) * width]
            order = np.lexsort(own.T[::-1])
            codes[order, p], far = nearest_entries(own[order], entries)
            error[order] += far
        return pd.DataFrame({"code": [c.tobytes().hex() for c in codes], "error": error})

    return stepped.withColumn("coded", assign("x")).select(*stepped.columns, "coded.code", "coded.error")


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """Codes of all vectors: vec_id, code, error, label_error (error summed over equal labels), codebooks_sha256.

    See `steps` for the vectors left out and `fit` for the codebooks, of at most 256 entries. Null labels are summed
    together. Columns other than vec_id, embedding and label are ignored. An empty table gives no rows.
    """
    stepped = steps(vectors.select("vec_id", "embedding", "label"))
    books = fit(stepped, parts, entries, rounds)
    digest = hashlib.sha256(",".join(str(c) for b in books for c in b.ravel().tolist()).encode()).hexdigest()
    coded = encode(stepped, books).select("vec_id", "label", "code", "error").checkpoint()
    sums = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")).checkpoint()
    sums = F.broadcast(sums) if sums.count() <= FEW else sums
    return coded.join(sums, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
