"""Encoding text with a SentencePiece vocabulary by its best-scoring segmentation, and decoding it again.

The pieces lie in a double-array trie: from state s, byte b leads to base[s] + b if check there names s. All pieces that
start at any character of a batch of words are found by walking the trie for all characters at once; a Viterbi pass
then keeps, for each place in a word, the best sum of log scores that leads there. Characters that no piece covers are
written as byte pieces. A space becomes the marker that pieces begin with, and one is put before the text.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.columns import id_or_null, id_or_stand_in

MARKER = "\u2581"  # a space within a piece; as a character of a text it is written in bytes
_WORD = re.compile(" *[^ ]+| +")
_WORDS_KEPT = 1_000_000


def read_pieces(path: str | None = None) -> tuple[list[str], np.ndarray]:
    """Pieces by id and their log scores, from `piece_bpe_32k.model` in $TOKENIZER_DIR unless a path is given.

    Vocabularies built by merging store a piece's rank (0, -1, -2, ...) where others store its log probability. Ranks
    become log probabilities by Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    scores = np.array([model.get_score(i) for i in ids])
    scores = np.maximum(scores, -float(len(ids)))
    if (scores == np.round(scores)).all():
        scores = -np.log(2.0 - scores) - np.log(np.log(len(ids)))
    names = [model.id_to_piece(i) for i in ids]
    return [None if model.is_control(i) or model.is_unknown(i) else n for i, n in enumerate(names)], scores


class Trie:
    """A double-array trie over byte strings, each with a number."""

    def __init__(self, words: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        values = [-1]
        for word, value in words.items():
            node = 0
            for b in word:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                    values.append(-1)
                node = children[node][b]
            values[node] = value
        size = 4 * len(children) + 1024
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        taken = bytearray(size)
        since = dict.fromkeys(range(257), 1)  # where to look for room for so many children; lower places are full
        taken[0] = 1
        queue = [(0, 0)]
        for node, state in queue:
            self.value[state] = values[node]
            own = sorted(children[node])
            if not own:
                continue
            at = since[len(own)]
            while any(taken[at + b] for b in own):
                at += 1
            since[len(own)] = at if len(own) > 1 else max(1, at - 255)
            self.base[state] = at
            for b in own:
                taken[at + b] = 1
                self.check[at + b] = state
                queue.append((children[node][b], at + b))

    def matches(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, value) of every word of the trie that begins at one of `starts` and ends by its entry in `ends`."""
        found, state, at, begin = [], np.zeros(len(starts), np.int64), starts.copy(), starts
        while len(at):
            on = at < ends
            state, at, begin, ends = state[on], at[on], begin[on], ends[on]
            if not len(at):
                break
            to = self.base[state] + text[at].astype(np.int64)
            on = (self.check[to] == state) & (self.base[state] > 0)
            state, at, begin, ends = to[on], at[on] + 1, begin[on], ends[on]
            hit = self.value[state] >= 0
            found.append((begin[hit], at[hit], self.value[state[hit]]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


class PieceCodec:
    """Encodes and decodes texts with pieces and their log scores."""

    def __init__(self, pieces: list[str | None], scores: np.ndarray):
        self.bytes_ = {int(p[3:5], 16): i for i, p in enumerate(pieces) if p and re.fullmatch("<0x[0-9A-F]{2}>", p)}
        raw = {i: b for b, i in self.bytes_.items()}
        self.text = [bytes([raw[i]]) if i in raw else (p or "").replace(MARKER, " ").encode() for i, p in enumerate(pieces)]
        self.trie = Trie({self.text[i]: i for i, p in enumerate(pieces) if p and i not in raw})
        self.scores = np.asarray(scores, dtype=np.float64)
        self.unknown = float(self.scores.min()) - 10.0
        # Pieces that hold a space after another character would make words depend on their neighbours.
        self.by_word = not any(b" " in t.lstrip(b" ") for t in self.text)
        self._known: dict[str, np.ndarray] = {}

    def _segment(self, words: list[str]) -> list[bytes]:
        """Each word's best pieces as little-endian 32-bit ids."""
        encoded = [w.encode() for w in words]
        text = np.frombuffer(b"".join(encoded) + b"\0", dtype=np.uint8)
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        stops = np.cumsum(lengths)
        firsts = stops - lengths
        starts = np.flatnonzero((text[:-1] & 0xC0) != 0x80)
        word = np.searchsorted(stops, starts, side="right")
        after = np.append(starts[1:], len(text) - 1)
        begin, end, piece = self.trie.matches(text, starts, stops[word])
        single = np.zeros(len(text), dtype=bool)
        upto = np.zeros(len(text), dtype=np.int64)
        upto[starts] = after
        single[begin[end == upto[begin]]] = True
        bare = starts[~single[starts]]  # characters that are no piece themselves
        begin, end = np.concatenate([begin, bare]), np.concatenate([end, upto[bare]])
        score = np.concatenate([self.scores[piece], np.full(len(bare), self.unknown)])
        piece = np.concatenate([piece, np.full(len(bare), -1)]).astype(np.int64)
        # Places are kept apart for each word: word w's place p is slot p + w.
        own = np.searchsorted(stops, begin, side="right")
        order = np.argsort(begin - firsts[own], kind="stable")
        begin, end, piece, score, own = begin[order], end[order], piece[order], score[order], own[order]
        best = np.full(len(text) + len(words), -np.inf)
        best[firsts + np.arange(len(words))] = 0.0
        back, used = np.zeros(len(best), np.int64), np.zeros(len(best), np.int64)
        steps = np.flatnonzero(np.diff(begin - firsts[own], prepend=-1))
        for s, e in zip(steps.tolist(), [*steps[1:].tolist(), len(begin)]):
            b, t = begin[s:e] + own[s:e], end[s:e] + own[s:e]
            total = best[b] + score[s:e]
            better = total > best[t]
            t = t[better]
            best[t], back[t], used[t] = total[better], b[better], piece[s:e][better]
        back_, used_, out = back.tolist(), used.tolist(), []
        for w, (first, stop) in enumerate(zip(firsts.tolist(), stops.tolist())):
            at, ids = stop + w, []
            while at > first + w:
                if used_[at] >= 0:
                    ids.append(used_[at])
                else:
                    ids += [self.bytes_[b] for b in text[back_[at] - w:at - w][::-1].tolist()]
                at = back_[at]
            out.append(np.array(ids[::-1], dtype="<i4").tobytes())
        return out

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; none for null and empty ones."""
        cut = (lambda t: _WORD.findall(" " + t)) if self.by_word else (lambda t: [" " + t])
        words = [cut(t) if t else [] for t in texts]
        if len(self._known) > _WORDS_KEPT:
            self._known = {}
        new = list(set().union(*words).difference(self._known))
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            self._known.update(zip(part, self._segment(part)))
        return [np.frombuffer(b"".join(map(self._known.__getitem__, w)), dtype="<i4") for w in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for; ids that are no text, such as control pieces, give nothing."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


_CODECS: dict[int, PieceCodec] = {}


def encode(docs: DataFrame, pieces: list[str | None], scores: np.ndarray) -> DataFrame:
    """Each text's pieces, one row per row of `docs`.

    Returned: doc_id, ids (array of piece ids), n_pieces, n_bytes (byte pieces among them),
    ids_crc32 (unsigned, over little-endian 32-bit ids), restored (whether decoding gives the text back). Null and empty
    texts have no pieces and are restored as empty. Repeated rows give equal results; other columns are ignored.
    """
    key = zlib.crc32("\n".join(map(str, pieces)).encode() + scores.tobytes())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _CODECS.setdefault(key, None) or PieceCodec(pieces, scores)
        _CODECS[key] = codec
        fallback = np.array(sorted(codec.bytes_.values()))
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                found = codec.encode(part["text"].tolist())
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy(), "ids": found, "n_pieces": [len(i) for i in found],
                    "n_bytes": [int(((i >= fallback[0]) & (i <= fallback[-1])).sum()) if len(fallback) else 0 for i in found],
                    "ids_crc32": [zlib.crc32(i.tobytes()) for i in found],
                    "restored": [codec.decode(i) == (t or "") for t, i in zip(part["text"], found)]})

    return docs.select(id_or_stand_in("doc_id"), F.col("text").cast("string")).mapInPandas(
        run, "doc_id long, ids array<int>, n_pieces long, n_bytes long, ids_crc32 long, restored boolean").withColumn(
            "doc_id", id_or_null("doc_id"))
