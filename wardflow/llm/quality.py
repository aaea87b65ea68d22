"""Quality rules whose cutoff is chosen so that few good documents are rejected.

Each text gets a badness: how far its worst measure (symbols, repeated lines, repeated passages, capitals) lies
beyond a reference share. Labelled documents decide, per language, above which badness documents are rejected.
Cutoffs are tried from the mildest to stricter ones; each must pass an exact binomial test that at most `risk` of
good documents are rejected, and the first failure ends the series, so tests within a language need no correction.
The error level is divided among the languages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.columns import SPACES, let, words

WINDOW = 8  # words in a passage
STEPS = 20  # cutoffs for each unit of badness
TOP = 10 * STEPS  # all larger badness counts as this
FEW = 100_000  # cutoffs that are sent to every task at most

# The share of each measure at which badness is 1.
REFERENCE = {"symbols": 0.1, "dup_lines": 0.3, "repeat_words": 0.2, "capitals": 0.5}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def repeated_words(tokens: Column) -> Column:
    """How many words lie in windows of `WINDOW` words that occur at least twice in the text."""
    def covered(hashes: Column) -> Column:
        def starts(pairs: Column) -> Column:
            twin = lambda p, i: p["h"].eqNullSafe(F.get(pairs, i - 1)["h"]) | p["h"].eqNullSafe(F.get(pairs, i + 1)["h"])
            return F.array_sort(F.transform(F.filter(pairs, twin), lambda p: p["i"]))

        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        total = F.aggregate(
            let(pairs, starts), F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
            lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n")), lambda s: s["n"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(total)

    windows = F.transform(F.sequence(F.lit(1), F.size(tokens) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(tokens, i, WINDOW)))
    return F.when(F.size(tokens) <= WINDOW, 0).otherwise(let(windows, covered))


def measures(text: Column) -> Column:
    """A struct of the counts in `MEASURES`; a null text counts like an empty one."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike(f"[^{SPACES}]"))

    def count(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            without(r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
            let(lines, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("long").alias("n_dup_lines"),
            repeated_words(tokens).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            without(r"\p{Lu}+").cast("long").alias("n_capitals"))

    return let(words(text), count)


def fails_base(m: Column) -> Column:
    """Too short, or more than 30 % of the words in repeated passages."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def badness(m: Column) -> Column:
    """The worst measure as a multiple of its reference share, in steps; 0 for a text without words."""
    share = lambda part, whole, name: F.coalesce(F.try_divide(m[part], m[whole]), F.lit(0.0)) / REFERENCE[name]
    worst = F.greatest(share("n_symbols", "word_chars", "symbols"), share("n_dup_lines", "n_lines", "dup_lines"),
                       share("n_repeat_words", "n_words", "repeat_words"), share("n_capitals", "word_chars", "capitals"))
    return F.least(F.floor(worst * STEPS), F.lit(TOP)).cast("int")


def _chance_at_most(k: Column, n: Column, p: Column) -> Column:
    """P(X <= k) for X binomial(n, p): terms in logarithms, each from the one before."""
    def step(s: Column, i: Column) -> Column:
        term = s["term"] + F.log((n - i + 1) / i * p / (1 - p))
        top = F.greatest(s["sum"], term)
        return F.struct(term.alias("term"), (top + F.log1p(F.exp(F.least(s["sum"], term) - top))).alias("sum"))

    first = n * F.log1p(-p)
    steps = F.when(k >= 1, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, F.struct(first.alias("term"), first.alias("sum")), step, lambda s: F.exp(s["sum"]))


def cutoffs(measured: DataFrame, labels: DataFrame, risk: float = 0.01, error: float = 0.05) -> DataFrame:
    """Per stratum, the least badness step from which documents are rejected: stratum, cutoff.

    `measured` has doc_id, stratum, m (`measures`); `labels` has doc_id, quality (1: good, 0: bad). With probability
    1 - `error`, no stratum's cutoff rejects more than `risk` of its good documents. Strata with too few good labels
    to show that, or without any, get no row and reject nothing. Null labels and doc_ids are left out.
    """
    marks = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    good = measured.where(~fails_base(F.col("m"))).join(marks.where("quality = 1"), "doc_id").groupBy(
        "stratum", badness(F.col("m")).alias("step")).agg(F.count("*").alias("n"))
    strata = F.broadcast(good.agg(F.count_distinct("stratum").alias("strata")))  # one row
    total = Window.partitionBy("stratum")
    above = total.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tests = good.select("stratum", "step", F.sum("n").over(above).alias("rejected"), F.sum("n").over(total).alias("goods"))
    # Rejecting from just above a step on costs what lies above it; a rate above the risk can't pass.
    tests = tests.withColumn("lost", F.coalesce(F.lag("rejected").over(total.orderBy(F.desc("step"))), F.lit(0)))
    passes = F.when(F.col("lost") > risk * F.col("goods"), False).otherwise(
        _chance_at_most(F.col("lost"), F.col("goods"), F.lit(risk)) <= error / F.col("strata"))
    # What is lost shrinks from step to step, so all steps above one that passes pass too.
    return tests.crossJoin(strata).where(passes).groupBy("stratum").agg((F.min("step") + 1).alias("cutoff"))


def stratum(docs: DataFrame) -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict of each row of `docs`: doc_id, the counts in `MEASURES`, base_failed, kept.

    Null and empty texts have no words and fail. Repeated rows get a result each; other columns are ignored.
    """
    measured = docs.select("doc_id", stratum(docs).alias("stratum"), measures(F.col("text")).alias("m")).checkpoint()
    limits = cutoffs(measured, labels)
    failed = fails_base(F.col("m"))
    return measured.join(limits, "stratum", "left").select(
        "doc_id", "m.*", failed.alias("base_failed"),
        (~failed & (badness(F.col("m")) < F.coalesce("cutoff", F.lit(TOP + 1)))).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that `judge` keeps, with all their columns; repeated rows are kept or go together.

    Rows are stored with their measures, so that each text is measured once and none is shuffled. Cutoffs are few, since
    each needs hundreds of labels, and are sent to the rows, unless a count shows that they aren't.
    """
    rows = docs.select(F.struct("*").alias("row"), stratum(docs).alias("stratum"), measures(F.col("text")).alias("m")).checkpoint()
    limits = cutoffs(rows.select("row.doc_id", "stratum", "m"), labels).checkpoint()
    kept = ~fails_base(F.col("m")) & (badness(F.col("m")) < F.coalesce("cutoff", F.lit(TOP + 1)))
    few = limits.count() <= FEW
    return rows.join(F.broadcast(limits) if few else limits, "stratum", "left").where(kept).select("row.*")
