"""Token ids as raw binary shards with keyed access.

A shard file holds the ids of consecutive documents, one after the other, as 16- or 32-bit little-endian
integers, and an index from document key to place. The index is a minimal perfect hash: each level is a bit
array in which a key that no other key of the level hits sets its bit, and keys that collide go on to the next
level. A key's rank among all set bits is its slot in the tables of fingerprints, offsets and lengths, so a
lookup costs a few hash steps and two reads, whatever the shard's size.

Layout: the magic b"IDSHARD1", a little-endian unsigned 32-bit length, a JSON header of that length that
names each section with its type, item count and place after the header, then the sections.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.llm.columns import NO_ID, id_or_null, id_or_stand_in
from wardflow.llm.tokens import encoder, ids_crc32

MAGIC = b"IDSHARD1"

_MANIFEST = "path string, task long, shard long, first_doc long, n_docs long, n_tokens long"


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finaliser (two multiply and shift rounds) of keys under a seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 1) % (1 << 64))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return x ^ (x >> np.uint64(31))


class KeyIndex:
    """A minimal perfect hash over distinct unsigned 64-bit keys."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes  # one byte a bit while in memory; all levels in a row
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.ranks = np.concatenate([[0], np.cumsum(bits)]).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        left, levels = keys.astype(np.uint64), []
        while len(left):
            size = max(8, int(len(left) * 1.5))
            at = (_mix(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[at]]
        bits = np.concatenate(levels) if levels else np.zeros(0, dtype=bool)
        return cls(bits.astype(np.uint8), np.array([len(x) for x in levels], dtype=np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1, or any slot, for a key that the index was not built on."""
        keys = keys.astype(np.uint64)
        out, open_ = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            at = self.starts[level] + (_mix(keys[open_], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[at] == 1
            out[open_[hit]] = self.ranks[at[hit]]
            open_ = open_[~hit]
        return out


def _addresses(doc_ids: np.ndarray) -> np.ndarray:
    """Distinct keys of documents in stored order: an id's second and later rows get keys of their own."""
    order = np.argsort(doc_ids, kind="stable")
    same = np.concatenate([[False], doc_ids[order][1:] == doc_ids[order][:-1]])
    run = np.arange(len(doc_ids)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(doc_ids))))
    nth = np.empty(len(doc_ids), dtype=np.int64)
    nth[order] = run
    return address(doc_ids, nth)


def address(doc_ids: np.ndarray, nth: np.ndarray | int = 0) -> np.ndarray:
    """The key of the nth row (from 0) that carries a document id."""
    return _mix(doc_ids.astype(np.int64).view(np.uint64), 101) + _mix(np.asarray(nth, dtype=np.int64).view(np.uint64), 102)


def shard_bytes(doc_ids: np.ndarray, ids: list[np.ndarray]) -> bytes:
    """The file content for documents in the given order."""
    keys = _addresses(doc_ids)
    index = KeyIndex.build(keys)
    slots = index.slots(keys)
    lengths = np.array([len(x) for x in ids], dtype=np.int64)
    offsets = np.cumsum(lengths) - lengths
    tables = {name: np.empty(len(keys), dtype=kind) for name, kind in
              (("fingerprints", "<u4"), ("offsets", "<u8"), ("lengths", "<u8"))}
    tables["fingerprints"][slots] = (_mix(keys, 103) >> np.uint64(32)).astype("<u4")
    tables["offsets"][slots] = offsets
    tables["lengths"][slots] = lengths
    sections = {"doc_ids": doc_ids.astype("<i8"), "level_sizes": index.sizes.astype("<i8"),
                "level_bits": np.packbits(index.bits), **tables,
                "ids": np.concatenate(ids) if ids else np.zeros(0, dtype="<u2")}
    header, at = {}, 0
    for name, values in sections.items():
        header[name] = [values.dtype.str, len(values), at]
        at += values.nbytes
    head = json.dumps(header).encode()
    return b"".join([MAGIC, len(head).to_bytes(4, "little"), head, *[v.tobytes() for v in sections.values()]])


class Shard:
    """A shard's content, with keyed access to its documents' ids."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a token shard")
        size = int.from_bytes(content[8:12], "little")
        part = {name: np.frombuffer(content, dtype=kind, count=n, offset=12 + size + at)
                for name, (kind, n, at) in json.loads(content[12:12 + size]).items()}
        self.doc_ids, self.ids = part["doc_ids"], part["ids"]
        sizes = part["level_sizes"]
        self._index = KeyIndex(np.unpackbits(part["level_bits"], count=int(sizes.sum())), sizes)
        self._marks, self._offsets, self._lengths = part["fingerprints"], part["offsets"], part["lengths"]

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(offset, length) of each address; length -1 where the shard lacks it."""
        slots = self._index.slots(keys)
        found = slots >= 0
        safe = np.where(found, slots, 0)
        if not len(self._marks):
            return np.zeros(len(keys), np.int64), np.full(len(keys), -1, np.int64)
        found &= self._marks[safe] == (_mix(keys, 103) >> np.uint64(32)).astype("<u4")
        return self._offsets[safe].astype(np.int64), np.where(found, self._lengths[safe].astype(np.int64), -1)

    def get(self, doc_id: int, nth: int = 0) -> np.ndarray | None:
        """The ids of a document, or None."""
        offset, length = (x[0] for x in self.places(np.atleast_1d(address(np.array([doc_id]), nth))))
        return None if length < 0 else self.ids[offset:offset + length]

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        """All documents in stored order, each fetched by its key."""
        for doc_id, offset, length in zip(self.doc_ids.tolist(), *map(np.ndarray.tolist, self.places(_addresses(self.doc_ids)))):
            yield doc_id, self.ids[offset:offset + length]


def _file_system(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_store(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 2,
                shard_tokens: int = 4_000_000) -> DataFrame:
    """Write each document's ids and `end_id` to shards under `folder`, in ascending doc_id order.

    Returns the manifest, one row per shard: path, task and shard (their order is the documents' order),
    first_doc, n_docs, n_tokens. Null and empty texts have `end_id` alone. Rows with a repeated doc_id are all
    kept, in any order; those without a doc_id come first, as `NO_ID`. No rows give no shards. `folder` must be
    shared storage. Each attempt writes files of its own and only files in the manifest count, so lost and
    repeated tasks do no harm.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary).encode
        task, shard = TaskContext.get().partitionId(), 0
        keys: list[int] = []
        ids: list[np.ndarray] = []
        size = 0

        def flush() -> pd.DataFrame:
            files, root = _file_system(folder)
            files.create_dir(root, recursive=True)
            name = f"{task:06d}-{shard:05d}-{uuid.uuid4().hex}.ids"
            with files.open_output_stream(f"{root}/{name}") as out:
                out.write(shard_bytes(np.array(keys, dtype=np.int64), ids))
            return pd.DataFrame([(f"{folder}/{name}", task, shard, keys[0], len(keys), size)],
                                columns=["path", "task", "shard", "first_doc", "n_docs", "n_tokens"])

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                for key, found in zip(part["key"].tolist(), encode(part["text"].tolist())):
                    keys.append(key)
                    ids.append(np.append(found, np.array([end_id], dtype=found.dtype)))
                    size += len(ids[-1])
                    if size >= shard_tokens:
                        yield flush()
                        keys, ids, size, shard = [], [], 0, shard + 1
        if keys:
            yield flush()

    rows = docs.select(id_or_stand_in("doc_id").alias("key"),
                       F.col("text").cast("string").alias("text"))
    # Stored, so that reading the manifest again never writes shards again.
    return rows.repartitionByRange("key").sortWithinPartitions("key").mapInPandas(write, _MANIFEST).checkpoint()


def read_store(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """One row per stored document, read from the shards: doc_id, start (ids of all documents before it),
    n_tokens, ids_crc32 (unsigned, over little-endian unsigned 32-bit ids)."""
    before = Window.orderBy("task", "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"].tolist()):
                files, name = _file_system(path)
                with files.open_input_stream(name) as source:
                    shard = Shard(source.read())
                rows = []
                for doc_id, ids in shard.documents():
                    rows.append((doc_id, start, len(ids), ids_crc32(ids)))
                    start += len(ids)
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    n = spark.sparkContext.defaultParallelism * 4
    return shards.repartition(n, "path").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long").withColumn("doc_id", id_or_null("doc_id"))
