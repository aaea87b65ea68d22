"""Toxicity scores from boosted trees over a few dense features of a text.

The features are densities of lexicon words, how close they stand to a second-person pronoun, and rates of capitals,
punctuation and obfuscated spellings. The lexicon is learned: word stems that far more toxic than clean training texts
contain. While training, each half of the sample is scored with the lexicon of the other half, so the trees see
features as honest as those of new texts. Isotonic regression on held-back rows turns the trees' output into a
probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 6000  # labelled documents used for training at most
STEMS = 400  # stems in a lexicon at most
STEM_SIZES = range(4, 9)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "toi", "ton", "ta",
                 "tes", "vous", "votre", "vos", "tú", "te", "ti", "usted", "ustedes", "vosotros")

# Digits and signs written in place of letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

FEATURES = ("hits", "hit_share", "weight", "near_you", "disguised_hits", "disguised_words", "you_share", "capitals",
            "punctuation", "exclaims", "stretched")

_GAP = re.compile(r"[\W_]+")
_DISGUISED = re.compile(r"(?<=[^\W\d_])[0-9@$!*]+(?=[^\W\d_])")
_STRETCHED = re.compile(r"([^\W\d_])\1\1")
_NEAR = 40  # characters


def stems(text: str | None) -> set[str]:
    """The text's distinct words and their first few letters, lower-case; whole words end in a space."""
    words = set(_GAP.sub(" ", (text or "").lower()).split())
    return {w[:n] for w in words for n in STEM_SIZES if len(w) > n} | {w + " " for w in words if 3 <= len(w) <= 20}


class Lexicon:
    """Finds weighted stems at the starts of words."""

    def __init__(self, weights: dict[str, float]):
        self._find = ahocorasick.Automaton()
        for word in SECOND_PERSON:
            self._find.add_word(f" {word} ", None)
        for stem, weight in weights.items():
            self._find.add_word(" " + stem, weight)
        self._find.make_automaton()

    def hits(self, text: str) -> tuple[list[int], list[float], list[int]]:
        """Places and weights of stems, and places of pronouns, in a text of words with single spaces around them."""
        places, weights, you = [], [], []
        for at, weight in self._find.iter(text):
            if weight is None:
                you.append(at)
            else:
                places.append(at)
                weights.append(weight)
        return places, weights, you

    def features(self, text: str | None) -> list[float]:
        """The text's values for `FEATURES`; all 0 for a null or empty text."""
        if not text:
            return [0.0] * len(FEATURES)
        lower = text.lower()
        plain = f" {_GAP.sub(' ', lower).strip()} "
        words = max(1, plain.count(" ") - 1)
        places, weights, you = self.hits(plain)
        near = 0
        if places and you:
            beside = np.searchsorted(you, places)
            padded = np.array([-math.inf, *you, math.inf])
            near = int((np.minimum(places - padded[beside], padded[beside + 1] - places) <= _NEAR).sum())
        disguised = len(_DISGUISED.findall(lower))
        unmasked = 0
        if disguised:
            unmasked = len(self.hits(f" {_GAP.sub(' ', lower.translate(DISGUISES)).strip()} ")[0]) - len(places)
        codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        ascii_ = np.bincount(codes[codes < 128], minlength=128)
        marks = ascii_[33:48].sum() + ascii_[58:65].sum() + ascii_[91:97].sum() + ascii_[123:127].sum()
        return [math.log1p(len(places)), len(places) / words, sum(weights) / math.sqrt(words), near / words,
                max(0, unmasked) / words, disguised / words, len(you) / words, ascii_[65:91].sum() / len(codes),
                marks / len(codes), ascii_[33] / words, len(_STRETCHED.findall(lower)) / words]


def features(text: Column, half: Column, lexicons: dict[int, dict[str, float]]) -> Column:
    """`Lexicon.features` of a text, by the lexicon that `half` names."""
    @F.pandas_udf("array<double>")
    def run(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        ready = {k: Lexicon(v) for k, v in lexicons.items()}
        for texts, halves in parts:
            yield pd.Series([ready[h].features(t) for t, h in zip(texts, halves)])

    return array_to_vector(run(text.cast("string"), half))


def _lexicons(sample: DataFrame) -> dict[int, dict[str, float]]:
    """Stems typical of toxic texts with their weights, learned from half 0, from half 1 and, as 2, from both."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, seen = batch.iloc[at:at + 500], {}
                for text, half, toxic in zip(part["text"], part["half"], part["toxic"]):
                    seen.setdefault((half, toxic), Counter()).update(stems(text))
                for (half, toxic), found in seen.items():
                    yield pd.DataFrame({"half": half, "toxic": toxic, "stem": list(found), "n": list(found.values())})

    counts = sample.select("text", "half", "toxic").mapInPandas(count, "half int, toxic int, stem string, n long")
    sides = lambda n: [F.sum(F.when((F.col("half") == h) & (F.col("toxic") == t), F.col(n)).otherwise(0)).alias(f"{'ct'[t]}{h}")
                       for h in (0, 1) for t in (0, 1)]
    totals = sample.select("half", "toxic", F.lit(1).alias("n")).agg(*sides("n")).first()
    # Stems that toxic texts don't favour can't enter a lexicon.
    found = counts.groupBy("stem").agg(*sides("n")).where(F.col("t0") + F.col("t1") >= 3).withColumns({
        "c2": F.col("c0") + F.col("c1"), "t2": F.col("t0") + F.col("t1")})
    out = {}
    for h in (0, 1, 2):
        toxic, clean = (totals[f"{s}{h}"] if h < 2 else totals[f"{s}0"] + totals[f"{s}1"] for s in "tc")
        rate_t, rate_c = (F.col(f"t{h}") + 0.1) / (toxic + 1), (F.col(f"c{h}") + 0.1) / (clean + 1)
        weight = F.log(rate_t / rate_c)
        # The log-likelihood ratio of the stem's toxic share against that of all texts.
        share = toxic / max(1, toxic + clean)
        both = F.col(f"t{h}") + F.col(f"c{h}")
        gain = F.col(f"t{h}") * F.log((F.col(f"t{h}") + 1e-9) / (both * share + 1e-9)) + F.col(f"c{h}") * F.log(
            (F.col(f"c{h}") + 1e-9) / (both * (1 - share) + 1e-9))
        best = found.where((weight > 1.5) & (gain > 4)).select("stem", weight.alias("weight"), gain.alias("gain")).orderBy(
            F.desc("gain"), F.length("stem"), "stem").limit(4 * STEMS).collect()
        chosen: dict[str, float] = {}
        for r in best:  # of stems that begin with one another, the most telling
            if len(chosen) < STEMS and not any(r["stem"][:n] in chosen for n in range(1, len(r["stem"]) + 1)) and not any(
                    c.startswith(r["stem"]) for c in chosen):
                chosen[r["stem"]] = r["weight"]
        out[h] = chosen
    return out


class ToxicityModel:
    """A fitted lexicon, trees and calibration."""

    def __init__(self, lexicon: dict[str, float], trees, calibration):
        self.lexicon, self.trees, self.calibration = lexicon, trees, calibration

    def score(self, rows: DataFrame, text: str, name: str) -> DataFrame:
        """`rows` with the toxicity of column `text`, from 0 to 1, as column `name`."""
        if self.trees is None:
            return rows.withColumn(name, F.lit(0.0))
        whole = rows.select(F.struct("*").alias("row"), features(F.col(text), F.lit(2), {2: self.lexicon}).alias("features"))
        return calibrated(self.trees.transform(whole), self.calibration).select("row.*", F.col("score").alias(name))


def calibrated(predicted: DataFrame, calibration) -> DataFrame:
    """The calibrated probability as `score`; within a calibration step the trees' own output breaks ties."""
    chance = vector_to_array("probability")[1]
    table = [float(x) for x in calibration.boundaries], [float(x) for x in calibration.predictions]
    steps = F.lit(table[1][0])
    for (x0, x1), (y0, y1) in zip(zip(table[0], table[0][1:]), zip(table[1], table[1][1:])):
        slope = (y1 - y0) / (x1 - x0) if x1 > x0 else 0.0
        steps = F.when(F.col("chance") >= x1, y1).when(F.col("chance") > x0, y0 + (F.col("chance") - x0) * slope).otherwise(steps)
    return predicted.withColumn("chance", chance).withColumn("score", 0.99 * steps + 0.01 * F.col("chance"))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from documents with a label `toxic` (0 or 1); other columns than doc_id and text are never looked at.

    At most about `sample` documents are used, chosen by a hash of their ids. Without both toxic and clean
    examples, every score is 0.
    """
    marks = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample / max(1, marks.count()))
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit(7)), F.lit(1_000_000))
    chosen = F.broadcast(marks.where(draw < share * 1_000_000))  # about `sample` small rows
    spread = F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit(11)), F.lit(1_000_000))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(chosen, "doc_id").select(
        "text", "toxic", (spread % 2).cast("int").alias("half"), (spread % 5 == 0).alias("held")).checkpoint()
    if rows.select("toxic").distinct().count() < 2:
        return ToxicityModel({}, None, None)
    lexicons = _lexicons(rows)
    ready = rows.select(features(F.col("text"), 1 - F.col("half"), lexicons).alias("features"),
                        F.col("toxic").cast("double").alias("label"), "held").checkpoint().coalesce(2).cache()
    trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.3, seed=5, maxBins=64).fit(ready.where("not held"))
    held = trees.transform(ready.where("held")).select(vector_to_array("probability")[1].alias("features"), "label")
    calibration = IsotonicRegression().fit(held)
    ready.unpersist()
    return ToxicityModel(lexicons[2], trees, calibration)
