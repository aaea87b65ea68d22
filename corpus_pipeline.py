"""Prepares raw documents for training a language model.

Toxic documents go, then low-quality ones; of each group of near duplicates one document stays; personal data is
replaced by placeholders; what is left is packed into sequences of token ids. Every stage's result is stored before the
next one reads it, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import packing, personal, quality, simhash, toxicity
from wardflow.llm.queries import table
from wardflow.llm.tokens import read_vocabulary
from wardflow.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't toxic, by a model fitted on the labelled ones."""
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("text"))
    return model.score(rows, "text", "toxicity").where("toxicity < 0.7").select("doc.*")


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, table(spark, folder, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_first(docs)


def hide_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars counted anew."""
    hidden = docs.withColumn("text", personal.redact(F.col("text")))
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' pieces in training sequences."""
    return packing.pack(docs, read_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_copies),
    ("personal data", hide_personal),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    target = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = f"{target}/{name.replace(' ', '_')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
