"""Packing token sequences of documents into fixed windows with little padding.

Each document is cut into full windows and one rest shorter than a window. Only the counts of rests by
length (at most window - 1 numbers, whatever the corpus) decide how rests share windows: starting from the
longest rest left, a subset-sum bitset over the remaining lengths finds the multiset that fills the window
exactly, and the same multiset is used as often as the counts allow. Rests that no multiset completes are
laid end to end and cut at window borders, so at most one window is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.columns import id_or_null, id_or_stand_in
from wardflow.llm.tokens import encoder, ids_crc32

Pattern = tuple[dict[int, int], int]  # rests of each length in one window, number of such windows

_TASK_IDS = 1 << 40  # window numbers that one task may give out

_CUT = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, place long, "
        "ids binary")


def fill(target: int, counts: dict[int, int]) -> dict[int, int]:
    """The multiset of lengths, each used at most `counts` times, whose sum comes closest to `target` from below."""
    bits, stages = 1, []
    mask = (1 << (target + 1)) - 1
    for length in sorted(counts, reverse=True):
        if length > target:
            continue
        stages.append((length, bits))
        left, step = min(counts[length], target // length), 1
        while left:  # the number of copies in binary: few shifts for large counts
            take = min(step, left)
            bits |= (bits << (length * take)) & mask
            left, step = left - take, step * 2
        if bits >> target & 1:
            break
    total, used = bits.bit_length() - 1, {}
    for length, before in reversed(stages):
        copies = 0
        while not before >> total & 1:
            total, copies = total - length, copies + 1
        if copies:
            used[length] = copies
    return used


def plan(counts: dict[int, int], window: int) -> list[Pattern]:
    """Multisets of rest lengths that fill a window exactly, with how often to use each."""
    left = {k: v for k, v in counts.items() if v > 0}
    patterns: list[Pattern] = []
    for longest in sorted(left, reverse=True):
        while left.get(longest, 0):
            left[longest] -= 1
            used = fill(window - longest, {k: v for k, v in left.items() if v})
            left[longest] += 1
            used[longest] = used.get(longest, 0) + 1
            if sum(k * v for k, v in used.items()) < window:
                break
            times = min(left[k] // v for k, v in used.items())
            patterns.append((used, times))
            for k, v in used.items():
                left[k] -= v * times
        left.pop(longest, None)
    return patterns


class Placement:
    """Where the n-th rest of a length goes, from the plan alone."""

    def __init__(self, counts: dict[int, int], window: int):
        self.window = window
        taken: dict[int, int] = dict.fromkeys(counts, 0)
        rows: dict[int, list[tuple[int, int, int, int]]] = {k: [] for k in counts}
        first = 0
        for used, times in plan(counts, window):
            at = 0
            for length in sorted(used, reverse=True):
                rows[length].append((taken[length], used[length], first, at))
                taken[length] += used[length] * times
                at += length * used[length]
            first += times
        self.shared = {k: np.array(v, dtype=np.int64).reshape(-1, 4) for k, v in rows.items()}
        self.taken, self.first_loose = taken, first
        self.loose, at = {}, 0  # where the rests of a length begin in the end-to-end stream
        for length in sorted(counts):
            self.loose[length] = at
            at += length * (counts[length] - taken[length])

    def pieces(self, length: int, n: int) -> list[tuple[int, int, int, int]]:
        """(start in the rest, length, window, offset) of the n-th rest's pieces: one, or two if cut."""
        if n < self.taken[length]:
            table = self.shared[length]
            since, copies, first, at = table[np.searchsorted(table[:, 0], n, side="right") - 1].tolist()
            return [(0, length, first + (n - since) // copies, at + (n - since) % copies * length)]
        at = self.loose[length] + (n - self.taken[length]) * length
        window, offset = divmod(at, self.window)
        head = min(length, self.window - offset)
        out = [(0, head, self.first_loose + window, offset)]
        if head < length:
            out.append((head, length - head, self.first_loose + window + 1, 0))
        return out


def pack(docs: DataFrame, vocabulary: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """One row per piece: the document's ids [start, start + length) lie at `offset` of sequence `sequence_id`.

    A document's ids are those of its whole text and `end_id`; a null or empty text has that id alone. Each row
    of `docs` is a document of its own, also if ids repeat or are null; no rows give no pieces. Columns of
    `docs` other than doc_id and text are ignored. Returned: doc_id, start, length, ids_crc32 (unsigned, over
    little-endian unsigned 32-bit ids), doc_tokens, sequence_id, offset. A sequence's pieces leave no gap.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary).encode
        task = TaskContext.get().partitionId()
        seen: dict[int, int] = {}  # rests of each length so far, full windows under `window`
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, rows = batch.iloc[at:at + 256], []
                for doc_id, ids in zip(part["doc_id"], encode(part["text"].tolist())):
                    ids = np.append(ids, np.array([end_id], dtype=ids.dtype))
                    for start in range(0, len(ids), window):
                        piece = ids[start:start + window]
                        n = len(piece)
                        place = seen.get(n, 0)
                        seen[n] = place + 1
                        full = n == window
                        rows.append((doc_id, start, n, ids_crc32(piece) if full else None, len(ids), task, place,
                                     None if full else piece.tobytes()))
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task",
                                                  "place", "ids"])

    # Stored once: later steps must see the same places, also after an executor is lost.
    pieces = docs.select(id_or_stand_in("doc_id"), F.col("text").cast("string")).mapInPandas(cut, _CUT).checkpoint()
    full = pieces.where(F.col("length") == window).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        ((F.col("task") + 1) * F.lit(_TASK_IDS) + F.col("place")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    by_task = pieces.where(F.col("length") < window).groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placement, columns = Placement(counts, window), full.columns

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc_id, start, n, total, nth, raw in zip(
                    b["doc_id"], b["start"], b["length"], b["doc_tokens"], b["nth"], b["ids"]):
                ids = np.frombuffer(raw, dtype=f"<u{len(raw) // n}")
                for skip, length, sequence, offset in placement.pieces(n, nth):
                    rows.append((doc_id, start + skip, length, ids_crc32(ids[skip:skip + length]), total, sequence,
                                 offset))
            yield pd.DataFrame(rows, columns=columns)

    rests = pieces.where(F.col("length") < window).join(earlier, ["length", "task"]).select(
        "doc_id", "start", "length", "doc_tokens", (F.col("place") + F.col("earlier")).alias("nth"), "ids")
    return full.unionByName(rests.mapInPandas(place, full.schema)).withColumn("doc_id", id_or_null("doc_id"))
