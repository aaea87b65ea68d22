"""Tokenizing, packing, token shards and piece vocabularies: exact round trips."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardflow.llm import packing, pieces, token_store
from wardflow.llm.tokens import encoder, read_vocabulary
from wardflow.session import shared_dir

TEXTS = [None, "", "a", "Hello  world\n\n ok <|endoftext|> x", "word " * 3000, "é漢 \x1c b", "a"]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def plain(vocabulary):
    model = Tokenizer.from_str(vocabulary)
    return lambda text: model.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_encoder_equals_the_tokenizer(vocabulary, plain):
    random.seed(1)
    texts = TEXTS + ["".join(random.choices("ab \n\t'sé漢1!\x85 \x1c", k=random.randint(0, 12))) for _ in range(3000)]
    assert [i.tolist() for i in encoder(vocabulary).encode(texts)] == [plain(t) for t in texts]


def test_pieces_fill_sequences_without_gaps(docs, vocabulary, plain):
    texts = TEXTS + ["word " * n for n in range(1, 300, 7)]
    rows = packing.pack(docs(texts), vocabulary, window=64).collect()
    ids = {i: [*plain(t), 0] for i, t in enumerate(texts, 1)}
    assert all(r["ids_crc32"] == crc(ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]) for r in rows)
    assert sum(r["length"] for r in rows) == sum(map(len, ids.values()))
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert sum(e < 64 for e in ends.values()) <= 1 and max(ends.values()) == 64


def test_fill_finds_the_closest_sum():
    random.seed(2)
    for _ in range(200):
        counts = {random.randint(1, 20): random.randint(1, 3) for _ in range(4)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        used = packing.fill(30, counts)
        assert all(n <= counts[k] for k, n in used.items())
        assert sum(k * n for k, n in used.items()) == max(s for s in sums if s <= 30)


def test_shards_return_every_document(spark, docs, vocabulary, plain, tmp_path):
    table = docs(TEXTS, [5, 3, 9, 3, 1, None, 7])
    manifest = token_store.write_store(table, f"{shared_dir(spark)}/shards-{tmp_path.name}", vocabulary, shard_tokens=50)
    rows = sorted(token_store.read_store(spark, manifest).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 3, 3, 5, 7, 9]
    assert sorted(r["ids_crc32"] for r in rows) == sorted(crc([*plain(t), 2]) for t in TEXTS)
    assert [r["start"] for r in rows] == np.cumsum([0, *[r["n_tokens"] for r in rows[:-1]]]).tolist()
    assert token_store.read_store(spark, token_store.write_store(table.limit(0), "unused", vocabulary)).count() == 0


def test_shard_lookup_by_key():
    ids = [np.arange(n, dtype="<u2") for n in range(500)]
    shard = token_store.Shard(token_store.shard_bytes(np.arange(0, 1000, 2), ids))
    assert all(shard.get(2 * n).tolist() == list(range(n)) for n in range(500))
    assert all(shard.get(n) is None for n in range(1, 1000, 2))


def test_best_segmentation_against_all_segmentations():
    names = [None, *[f"<0x{b:02X}>" for b in range(256)], "a", "b", "▁", "ab", "▁a", "ba", "aba"]
    scores = np.array([0.0] * 257 + [-3, -3.1, -2, -4, -2.5, -4.2, -5.5])
    codec = pieces.PieceCodec(names, scores)

    def best(text):
        if not text:
            return 0.0
        return max((scores[names.index(text[:n])] if text[:n] in names[257:] else codec.unknown if n == 1 else -1e9) + best(text[n:])
                   for n in range(1, min(4, len(text)) + 1))

    random.seed(3)
    for _ in range(200):
        text = "".join(random.choices("aab c", k=random.randint(1, 7)))
        ids = codec.encode([text])[0]
        assert abs(sum(scores[i] if i > 256 else codec.unknown for i in ids) - best("▁" + text.replace(" ", "▁"))) < 1e-9


def test_pieces_decode_to_the_text(docs):
    rows = pieces.encode(docs([*TEXTS, "▁ marker", " lead  and trail "]), *pieces.read_pieces()).collect()
    assert len(rows) == len(TEXTS) + 2 and all(r["restored"] for r in rows)
    assert [len(r["ids"]) for r in rows] == [r["n_pieces"] for r in rows]
