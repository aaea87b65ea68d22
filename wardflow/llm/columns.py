"""Column expressions shared by the text operators; all run inside Spark, none in Python workers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"\x20\x09-\x0D"
NO_ID = -(1 << 63)  # stands for a null id inside Python tasks, where nulls would turn a batch's ids into fractions
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often `use` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def id_or_stand_in(name: str) -> Column:
    """An id column as a Python task takes it: long, `NO_ID` for null."""
    return F.coalesce(F.col(name).cast("long"), F.lit(NO_ID)).alias(name)


def id_or_null(name: str) -> Column:
    """An id column from a Python task, null where `NO_ID` stood for null."""
    return F.nullif(F.col(name), F.lit(NO_ID))


def words(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACES}]+"), "")


def match_spans(text: Column, pattern: str, rank: int, kind: str,
                keep: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost, non-overlapping matches as (start, rank, end, kind), in code points, end exclusive.

    Matches for which `keep(match)` is false are dropped after matching, so text inside them isn't tried again.
    """
    def locate(found: Column) -> Column:
        def spans(gaps: Column) -> Column:
            def step(state: Column, i: Column) -> Column:
                start = state["at"] + F.length(F.get(gaps, i))
                end = start + F.length(F.get(found, i))
                span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
                out = F.array_append(state["out"], span)
                if keep is not None:
                    out = F.when(keep(F.get(found, i)), out).otherwise(state["out"])
                return F.struct(end.alias("at"), out.cast(SPAN).alias("out"))

            start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))
            return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, step, lambda s: s["out"])

        return F.when(F.size(found) == 0, F.array().cast(SPAN)).otherwise(let(F.split(text, pattern, -1), spans))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)


def join_spans(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined, by start and then in the kinds' order."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
