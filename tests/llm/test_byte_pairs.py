"""Byte-level BPE against the merge rule applied literally, and against a public library."""

import hashlib
import random

import tiktoken

from wardflow.llm import byte_pairs

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = ["a", "b", " ", "\n", "\x1c", "\x85", " ", "é", "漢", "😀", "12", "'s", "'", "!=", "the", "  ", "-----", "​", "é"]


def merge(ranks, text):
    """The lowest-ranked pair of neighbours first, the leftmost of equal ones."""
    parts = [text[i:i + 1] for i in range(len(text))]
    while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
        i = min(pairs)[1]
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[p] for p in parts]


def test_small_vocabularies_follow_the_merge_rule():
    draw = random.Random(1)
    for _ in range(40):
        tokens = [bytes([b]) for b in b"abc"]
        while len(tokens) < 25:  # each token joins two earlier ones, as training makes them
            new = draw.choice(tokens) + draw.choice(tokens)
            tokens += [new] * (new not in tokens)
        ranks = {t: i for i, t in enumerate(tokens)}
        encoder = byte_pairs.Encoder(ranks)
        for _ in range(100):
            word, ids = bytes(draw.choice(b"abc") for _ in range(draw.randrange(1, 30))), []
            encoder.encode_word(word, ids)
            assert ids == ([ranks[word]] if word in ranks else merge(ranks, word)), (ranks, word)


def test_texts_equal_the_library_and_come_back(docs):
    draw, content = random.Random(2), byte_pairs.read_ranks()
    texts = ["".join(draw.choice(PIECES) for _ in range(draw.randrange(40))) for _ in range(300)]
    texts += [None, "", "a" * 50_000, " " * 3000 + "x", "don't <|endoftext|>"]
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=byte_pairs.parse_ranks(content), special_tokens={})
    found = byte_pairs.decode(byte_pairs.encode(docs(texts), content), content).collect()
    assert {r["doc_id"]: (r["ids"], r["text"]) for r in found} == {
        i: (library.encode_ordinary(t or ""), t or "") for i, t in enumerate(texts, 1)}
    digests = {r["doc_id"]: r for r in byte_pairs.digests(docs(["é 1", None], ids=[9007199254740993, None]), content).collect()}
    assert digests[9007199254740993]["decoded_sha256"] == hashlib.sha256("é 1".encode()).hexdigest()
    assert digests[None]["n_tokens"] == 0 and byte_pairs.digests(docs(["x"]).where("false"), content).count() == 0


def test_states_are_bounded(monkeypatch):
    monkeypatch.setattr(byte_pairs, "STATES", 50)
    encoder = byte_pairs.Encoder(byte_pairs.parse_ranks(byte_pairs.read_ranks()))
    texts = [f"word{i} other{i}" for i in range(99)]
    assert [encoder.encode(t) for t in texts] == [encoder.encode(t) for t in texts] and len(encoder._states) < 200


def test_decoding_waits_for_whole_characters():
    decoder = byte_pairs.Decoder({i: bytes([i]) for i in range(256)})
    assert [decoder.feed([b]) for b in "a😀".encode()] == ["a", "", "", "", "😀"]
    assert decoder.feed([0xE6, 0xBC]) == "" and decoder.finish() == "�" and decoder.feed([0xFF, 65]) == "�A"
