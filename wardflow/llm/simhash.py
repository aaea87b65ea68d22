"""Near-duplicate groups by SimHash fingerprints that differ in few bits, found through a covering code.

Two 64-bit fingerprints within four bits of each other agree to two bits in one of their halves. The codewords of a
perfect Hamming code over 31 bits of a half, with the last bit as it is, are the anchors: every half lies within one
bit of an anchor (the covering radius). Between two halves two bits apart lies a point one bit from both, so both lie
within the radius plus that one bit of its anchor. Each fingerprint is therefore copied to the anchors within two bits
of its halves, at most 17 each, and only fingerprints at the same anchor are compared, on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.columns import id_or_null, id_or_stand_in
from wardflow.llm.components import components

SHINGLE = 4
MAX_BITS = 4
BLOCK = 8192  # fingerprints compared in one go


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Bit i is set if it is set in over half of the hashes of the text's word shingles, repeats included.

    Only A-Z are lower-cased; words end at space and \\t, \\n, \\v, \\f, \\r. A text with fewer words than a shingle
    has them as its only one; one without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    count = max(1, len(words) - shingle + 1)
    last = ends[-count:] - 1
    digest, set_ = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, count, 65536):
        spans = zip(starts[at:min(at + 65536, count)].tolist(), last[at:at + 65536].tolist())
        hashes = np.array([digest(joined[s:e], 42) for s, e in spans], dtype="<u8")
        set_ += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_ * 2 > count, bitorder="little").view("<u8")[0])


def _reach() -> np.ndarray:
    """For each syndrome of a half's 31 coded bits, the masks that lead to the anchors within two bits.

    Bit p - 1 has syndrome p, and a codeword's bits have syndromes that cancel. Unused places repeat the first mask.
    """
    table = np.zeros((32, 17), dtype=np.uint64)
    for s in range(32):
        nearest = 1 << (s - 1) if s else 0
        masks = [nearest, nearest | 1 << 31]
        masks += [1 << (p - 1) | 1 << ((p ^ s) - 1) for p in range(1, 32) if s and p < p ^ s]
        table[s] = masks + [nearest] * (17 - len(masks))
    return table


_MASKS = _reach()
_SYNDROME = [np.uint64(sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1)) for k in range(5)]


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row of `prints`, anchor) pairs; the half's number is bit 32 of the anchor."""
    rows, found = [], []
    for half in range(2):
        x = prints >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)
        s = sum((np.bitwise_count(x & m).astype(np.int64) & 1) << k for k, m in enumerate(_SYNDROME))
        at = x[:, None] ^ _MASKS[s]
        fresh = np.ones(at.shape, dtype=bool)
        fresh[:, 2:] = (s != 0)[:, None]
        rows.append(np.nonzero(fresh)[0])
        found.append(at[fresh].astype(np.int64) | half << 32)
    return np.concatenate(rows), np.concatenate(found)


def _span(prints: np.ndarray, nodes: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints at one anchor that are connected there; fewer than there are fingerprints."""
    links, left = [], np.arange(len(prints))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= bits
            if near.any():
                links += [(nodes[at], n) for n in nodes[left[near]].tolist()]
                queue += left[near].tolist()
                left = left[~near]
    return links


def _compare(bits: int, block: int):
    """Reads rows sorted by anchor; gives links, and the rows of anchors with over `block` fingerprints as they are."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # the current anchor's rows
        current, size, crowded = None, 0, False

        def links(pairs: list) -> pd.DataFrame:
            a, b = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
            return pd.DataFrame({"a": a, "b": b, "anchor": pd.array([None] * len(a), dtype="Int64")})

        def rest(parts: list) -> Iterator[pd.DataFrame]:
            for prints, nodes in parts:
                yield pd.DataFrame({"a": prints.view(np.int64), "b": nodes, "anchor": pd.array([current] * len(nodes), dtype="Int64")})

        def close() -> list[tuple[int, int]]:
            if crowded or size < 2:
                return []
            return _span(np.concatenate([p for p, _ in held]), np.concatenate([n for _, n in held]), bits)

        for batch in batches:
            anchor, nodes = batch["anchor"].to_numpy(), batch["node"].to_numpy()
            prints = batch["print"].to_numpy().view(np.uint64)
            cuts = np.flatnonzero(np.diff(anchor)) + 1
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(anchor)]])
            found: list[tuple[int, int]] = []
            # Whole anchors with two fingerprints, by far the most, are compared all at once.
            inner = slice(1, -1)
            two = starts[inner][ends[inner] - starts[inner] == 2]
            near = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= bits]
            found += zip(nodes[near].tolist(), nodes[near + 1].tolist())
            open_ = np.ones(len(starts), dtype=bool)
            open_[inner] = ends[inner] - starts[inner] > 2
            for s, e in zip(starts[open_].tolist(), ends[open_].tolist()):
                if anchor[s] != current:
                    found += close()
                    held, current, size, crowded = [], anchor[s], 0, False
                held.append((prints[s:e], nodes[s:e]))
                size += e - s
                if size > block or crowded:
                    yield from rest(held)
                    held, crowded = [], True
            if found:
                yield links(found)
        if found := close():
            yield links(found)

    return run


def _crowded_links(rows: DataFrame, bits: int, block: int) -> DataFrame:
    """Links at anchors with many fingerprints: blocks of them are compared pair by pair, each pair a task's group."""
    sizes = rows.groupBy("anchor").agg(F.ceil(F.count("*") / (block // 2)).alias("blocks"))
    own = F.pmod(F.xxhash64("print"), "blocks")
    paired = rows.join(sizes, "anchor").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        found = _span(group["print"].to_numpy().view(np.uint64), group["node"].to_numpy(), bits)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return paired.groupBy("anchor", F.least("own", "other"), F.greatest("own", "other")).applyInPandas(run, "a long, b long")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and print (the fingerprint as a signed long) of each whole text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle) for t in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "print": prints.view(np.int64)})

    rows = docs.select(id_or_stand_in("doc_id"), F.col("text").cast("string"))
    return rows.mapInPandas(run, "doc_id long, print long").withColumn("doc_id", id_or_null("doc_id"))


def groups(docs: DataFrame, shingle: int = SHINGLE, bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Each document's group of near duplicates: doc_id, print, component_id.

    Documents whose fingerprints differ in at most `bits` (up to 4) are linked; component_id is the smallest doc_id
    that links lead to, the document's own included. Texts without words, and null ones, share fingerprint 0 and are
    linked like others. Equal fingerprints are compared once; no task compares more than `block` at a time. Rows with a null doc_id link nothing and have a null
    component_id. Repeated rows stay; other columns are ignored.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"bits must be between 0 and {MAX_BITS}")
    marked = fingerprints(docs, shingle).checkpoint()
    classes = marked.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("node")).checkpoint()

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints, nodes = batch["print"].to_numpy(), batch["node"].to_numpy()
            row, anchor = anchors(prints.view(np.uint64))
            yield pd.DataFrame({"anchor": anchor, "print": prints[row], "node": nodes[row]})

    placed = classes.mapInPandas(spread, "anchor long, print long, node long")
    compared = placed.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        _compare(bits, block), "a long, b long, anchor long").checkpoint()
    crowded = compared.where("anchor is not null").select("anchor", F.col("a").alias("print"), F.col("b").alias("node"))
    links = compared.where("anchor is null").select("a", "b").union(_crowded_links(crowded, bits, block))
    merged = classes.join(components(links), "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return marked.join(merged, "print", "left").select(
        "doc_id", "print", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_first(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with one document for each group: the one with the smallest doc_id.

    Rows with a null doc_id all stay; of rows that repeat a doc_id, one stays.
    """
    first = groups(docs.where("doc_id is not null")).where("doc_id = component_id").select("doc_id").distinct()
    known = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return known.select(docs.columns).unionByName(docs.where("doc_id is null"))
