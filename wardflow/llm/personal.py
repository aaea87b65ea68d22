"""Personal data in texts: anchors are found first, then parsed outwards.

One Aho-Corasick pass over a text finds what every kind of personal data must contain: an at-sign, a plus sign, a digit,
a web scheme or a cue word such as IBAN. From each anchor a small parser walks to the boundaries of the address or number
and validates it (number ranges, digit counts, check digits). The rest of the text is never looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "login", "account")

Span = tuple[int, int, int]  # start, kind's place in KINDS, end

_SCHEMES = ("http://", "https://", "ftp://")
# Words that announce an account, customer or insurance number, in English, German, French and Spanish.
_ACCOUNT_CUES = ("account no", "account number", "kontonummer", "numéro de compte", "número de cuenta", "ssn")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[ :]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{2,4}){3,8})(?![A-Za-z0-9])")
_LOGIN = re.compile(r"[A-Za-z0-9._~%!$&'*+;=-]+:[^\s/@:]+@[A-Za-z0-9.-]+")
_ACCOUNT = re.compile(r"[ .:#]{1,4}([0-9](?:[ -]?[0-9]){5,17})(?![0-9])")

_DIGITS = frozenset("0123456789")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, patterns in {"@": "@", "+": "+", "digit": "0123456789", "scheme": _SCHEMES, "iban": ("iban",),
                           "account": _ACCOUNT_CUES}.items():
        for pattern in patterns:
            found.add_word(pattern, (kind, len(pattern)))
    found.make_automaton()
    return found


_ANCHORS = _automaton()


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a payment card number."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def iban_valid(value: str) -> bool:
    """Whether an international bank account number leaves 1 when divided by 97."""
    value = value.replace(" ", "")
    return 15 <= len(value) <= 34 and int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def find_spans(text: str | None) -> list[Span]:
    """All spans of personal data, by start and kind, in code points with the end exclusive."""
    if not text:
        return []
    out: list[Span] = []
    ends = dict.fromkeys(KINDS, 0)  # where the last match of each kind ended; matches of a kind don't overlap
    run = 0  # end of the last digit run; its later digits are no new anchors

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        ends[kind] = end
        if valid:
            out.append((start, KINDS.index(kind), end))

    # Anchors count in any case. Only the dotted capital I would become two characters and move all that follow.
    for last, (anchor, size) in _ANCHORS.iter(text.replace("\u0130", "i").lower()):
        at = last + 1 - size
        if anchor == "digit":
            if at >= ends["ip"] and at >= run:
                if m := _DOTTED.match(text, at):
                    take("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")))
            if at >= ends["card"] and (m := _NUMBER.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 14 <= len(digits) <= 19 and luhn(digits))
            if at >= run:
                run = at + 1
                while run < len(text) and text[run] in _DIGITS:
                    run += 1
        elif anchor == "@":
            start = at
            while start > ends["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end(), True)
        elif anchor == "+":
            if at >= ends["phone"] and (m := _PHONE.match(text, at + 1)):
                take("phone", at, m.end(), 10 <= sum(c in _DIGITS for c in m[0]) <= 15)
        elif anchor == "scheme":
            if m := _LOGIN.match(text, last + 1):
                take("login", at, m.end(), True)
        elif anchor == "iban":
            if m := _IBAN.match(text, last + 1):
                take("iban", m.start(1), m.end(), iban_valid(m[1]))
        elif m := _ACCOUNT.match(text, last + 1):
            take("account", m.start(1), m.end(), True)
    return sorted(out)


def spans(text: Column) -> Column:
    """`find_spans` as a column of start, end and kind; a null text has none."""
    @F.pandas_udf("array<struct<start:int,rank:int,end:int,kind:string>>")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield texts.map(lambda t: [{"start": s, "rank": r, "end": e, "kind": KINDS[r]} for s, r, e in find_spans(t)])

    return run(text.cast("string"))


def find(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, n_<kind> for each of `KINDS`, found (spans with start, end and kind).

    Null and empty texts have no spans, repeated rows have equal results, and other columns of `docs` are ignored.
    """
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select("doc_id", spans(F.col("text")).alias("found")).select(
        "doc_id", *[count(k) for k in KINDS], "found")


def redact_text(text: str | None) -> str | None:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the first and longest."""
    if not text:
        return text
    parts, at = [], 0
    for start, rank, end in sorted(find_spans(text), key=lambda s: (s[0], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[rank].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(text: Column) -> Column:
    """`redact_text` as a column."""
    @F.pandas_udf("string")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield texts.map(redact_text)

    return run(text.cast("string"))
