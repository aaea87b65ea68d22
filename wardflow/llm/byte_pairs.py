"""Byte-level BPE encoding and decoding with transducers that grow as texts need them.

Merging pairs in order of rank means trying the whole word again after each merge. The same ids come from one pass over
its bytes: a sequence of tokens is the encoding of a text exactly if each two neighbours are the encoding of theirs, so
the last token of every prefix follows from the tokens before it. What must be remembered between two bytes is finite:
where tokens that may still grow have started, and the tokens since the last point that all of them share. Such
memories are the transducer's states. They are made when a text first reaches them, and a token is emitted as soon as
no continuation can change it, at most the longest token's length later.

Decoding is a transducer over tokens, whose states are the bytes of an unfinished UTF-8 character.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The vocabulary's split pattern. White space is listed, since `\s` takes in four control characters more.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
STATES = 200_000  # states that a transducer keeps; beyond that it starts anew
_START = -1  # stands for the token before a word's first
_NEVER = 1 << 40  # rank of pairs that don't merge

Ranks = dict[bytes, int]
State = dict[int, tuple]  # byte -> (ids emitted, next state); under _END the ids still due at the end of a word
_END = 256
_BYTES = [bytes((b,)) for b in range(256)]


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file, `byte_bpe_50k.tiktoken` in $TOKENIZER_DIR unless a path is given.

    Read once where the job is started and sent to the workers, which need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def parse_ranks(content: bytes) -> Ranks:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Encoder:
    """The transducer from the bytes of a word to token ids."""

    def __init__(self, ranks: Ranks):
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        # What longer tokens begin with, each held once however many states name it.
        self._starts = {start: start for start in {token[:n] for token in ranks for n in range(1, len(token))}}
        self._edges: dict[tuple[bytes, int], list | None] = {}
        self._clear()

    def _clear(self) -> None:
        self._states: dict[tuple, State] = {}
        self._memories: dict[int, tuple] = {}
        self._first = self._state((_START, ((b"", ()),)), ())

    def _state(self, memory: tuple, due: tuple[int, ...]) -> State:
        key = (memory, due)
        if key not in self._states:
            self._states[key] = {_END: due}
            self._memories[id(self._states[key])] = memory
        return self._states[key]

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int, int]] | None:
        """The parts that stand at a token's left (0) or right (1) edge while merges build it, last one first.

        Each has the ranks of the merge that makes it and of the one that ends it. None if merges don't build the token.
        """
        if (token, side) not in self._edges:
            parts = [token[i:i + 1] for i in range(len(token))]
            while len(parts) > 2:
                rank, i = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == _NEVER:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            if len(parts) == 1:
                edge = [(token, -1, _NEVER)]
            elif len(parts) == 2:
                born = self.ranks[token]
                (part, start, _), *older = self._edge(parts[side], side)
                edge = [(token, born, _NEVER), (part, start, born), *older]
            else:
                edge = None
            self._edges[token, side] = edge
        return self._edges[token, side]

    def _follows(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart when they stand side by side; for a word's first token, whether merges build it.

        They don't if two parts that meet at their border at some time would merge before either is merged otherwise.
        """
        after = self._edge(self.tokens[right], 0)
        if left == _START or after is None:
            return after is not None
        before, i, j = self._edge(self.tokens[left], 1), 0, 0
        while True:
            (a, a_born, a_end), (b, b_born, b_end) = before[i], after[j]
            rank = self.ranks.get(a + b, _NEVER)
            if rank < a_end and rank <= b_end and rank != _NEVER:  # of equal ranks the leftmost pair merges first
                return False
            if a_born < 0 and b_born < 0:
                return True
            i, j = (i + 1, j) if a_born > b_born else (i, j + 1)

    def _step(self, state: State, byte: int) -> tuple:
        """Adds the way from a state over a byte: open starts that can grow by the byte stay, and one new start opens."""
        last, live = self._memories[id(state)]
        grown, chain, whole, ranks, starts, added = [], None, None, self.ranks, self._starts, _BYTES[byte]
        for text, before in live:  # the longest start first
            text += added
            if text in ranks:
                token = ranks[text]
                left = before[-1] if before else last
                if left == _START:
                    word, whole = text, (token,)  # a word that is itself a token is never split
                if chain is None and self._follows(left, token):
                    chain = (*before, token)
            if text in starts:
                grown.append((starts[text], before))
        grown.append((b"", chain))
        if whole == chain:
            whole = None
        elif whole is not None:
            grown.append((word, ()))  # nothing is emitted before it is known whether the word ends here
        shared, fewest = 0, min([len(before) for _, before in grown])
        while shared < fewest and all([before[shared] == chain[shared] for _, before in grown]):
            shared += 1
        if shared:
            last = chain[shared - 1]
            grown = [(text, before[shared:]) for text, before in grown]
        if fewest > shared:
            last = None  # no start looks at it any more
        memory = (last, tuple(grown))
        state[byte] = chain[:shared], self._state(memory, chain[shared:] if whole is None else whole)
        return state[byte]

    def encode_word(self, word: bytes, ids: list[int]) -> None:
        """Appends the ids of one match of the split pattern."""
        state = self._first
        for byte in word:
            try:
                out, state = state[byte]
            except KeyError:
                out, state = self._step(state, byte)
            if out:
                ids += out
        ids += state[_END]

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for word in _words(text):
            self.encode_word(word.encode(), ids)
        if len(self._states) > STATES:
            self._clear()
        return ids


_words = regex.compile(SPLIT).findall


class Decoder:
    """Turns token ids into text as they come; bytes of a character that isn't complete yet wait for the next token.

    What isn't valid UTF-8 becomes U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self._tokens, self._ways, self._open = tokens, {}, b""

    def feed(self, ids: list[int]) -> str:
        out, held, ways = [], self._open, self._ways
        for token in ids:
            way = ways.get((held, token))
            if way is None:
                data = held + self._tokens[token]
                text, used = codecs.utf_8_decode(data, "replace", False)
                way = ways[held, token] = text, data[used:]
            out.append(way[0])
            held = way[1]
        self._open = held
        return "".join(out)

    def finish(self) -> str:
        """What is left when no token follows."""
        rest, self._open = self._open, b""
        return rest.decode("utf-8", "replace")


_CODERS: dict[int, tuple[Encoder, Decoder]] = {}


def coders(content: bytes) -> tuple[Encoder, Decoder]:
    """This worker process's transducers for a rank file's content."""
    key = hash(content)
    if key not in _CODERS:
        encoder = Encoder(parse_ranks(content))
        _CODERS[key] = encoder, Decoder(encoder.tokens)
    return _CODERS[key]


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of every row's text: doc_id, ids.

    Null and empty texts have no ids. Repeated rows and null doc_ids each get their row; other columns are ignored.
    """
    @F.pandas_udf("array<int>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder, _ = coders(ranks)
        for b in batches:
            yield b.map(lambda text: np.array(encoder.encode(text or ""), dtype=np.int32))

    return docs.select("doc_id", run(F.col("text").cast("string")).alias("ids"))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """`encoded` (any columns, among them ids) with the column text; null ids give a null text."""
    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        _, decoder = coders(ranks)
        for b in batches:
            yield b.map(lambda ids: None if ids is None else decoder.feed(ids.tolist()) + decoder.finish())

    return encoded.withColumn("text", run("ids"))


def digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Every text encoded and decoded again: doc_id, n_tokens, ids_sha256 (of 32-bit ids), decoded_sha256.

    Rows are treated as by `encode`. One Python task does both ways, so ids are never passed on or held for long.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decoder = coders(ranks)
        for b in batches:
            rows = []
            for text in b:
                ids = encoder.encode(text or "")
                back = decoder.feed(ids) + decoder.finish()
                rows.append((len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(),
                             hashlib.sha256(back.encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", run(F.col("text").cast("string")).alias("found")).select("doc_id", "found.*")
