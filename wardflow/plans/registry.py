"""A model registry kept as warehouse tables: versions with their run settings, and aliases.

Registering appends one new version per model category (one more than the
highest so far) with the run's settings, tags and output count; the alias
table then points the alias at the new versions. Both tables are a few rows
per registration, so the registry never grows with the data it describes.
"""

from __future__ import annotations

import pickle

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.models import ModelSpec
from wardflow.plans.warehouse import Warehouse

VERSIONS = "model_versions"
ALIASES = "model_aliases"
ARTIFACTS = "model_artifacts"


def register_models(spark: SparkSession, wh: Warehouse, outputs: DataFrame,
                    alias: str = "staging") -> DataFrame:
    """Register a new version per row of `outputs` (model_category, metric_name, metric_value, settings).

    Returns model_category, metric_name, metric_value, version and the alias
    that now names the version, or a null alias with alias_error when the
    alias could not be moved.
    """
    if wh.exists(spark, "results", VERSIONS):
        held = wh.read(spark, "results", VERSIONS).groupBy("model_category").agg(
            F.max("version").alias("_latest")
        )
        new = outputs.join(held, "model_category", "left")
    else:
        new = outputs.withColumn("_latest", F.lit(None).cast("int"))
    versions = new.select(
        "model_category", "metric_name", "metric_value",
        (F.coalesce(F.col("_latest"), F.lit(0)) + 1).cast("int").alias("version"),
        "settings",
        F.create_map(F.lit("model_category"), F.col("model_category")).alias("tags"),
        F.current_timestamp().alias("registered_at"),
    ).checkpoint(eager=True)
    versions.write.mode("append").parquet(wh.path("results", VERSIONS))
    error = None
    try:
        _move_alias(spark, wh, versions, alias)
    except Exception as exc:
        error = f"{type(exc).__name__}: {exc}"
    return versions.select(
        "model_category", "metric_name", "metric_value", "version",
        (F.lit(alias) if error is None else F.lit(None).cast("string")).alias("alias"),
        F.lit(error).cast("string").alias("alias_error"),
    )


def _move_alias(spark: SparkSession, wh: Warehouse, versions: DataFrame, alias: str) -> None:
    pointers = versions.select("model_category", F.lit(alias).alias("alias"), "version")
    if wh.exists(spark, "results", ALIASES):
        others = wh.read(spark, "results", ALIASES).join(
            pointers.select("model_category", "alias"), ["model_category", "alias"], "left_anti"
        )
        pointers = others.unionByName(pointers)
    wh.write(pointers, "results", ALIASES)


def store_model(spark: SparkSession, wh: Warehouse, category: str, spec: ModelSpec) -> int:
    """Keep a model itself as the category's next version; return the version.

    Models are stored pickled: load only from a warehouse that you trust as you trust your own code.
    """
    held = _artifacts(spark, wh, category)
    version = 1 + (held.agg(F.max("version")).first()[0] or 0 if held is not None else 0)
    row = spark.createDataFrame([(category, version, bytearray(cloudpickle.dumps(spec)))],
                                "model_category string, version int, artifact binary")
    wh.append(row, "results", ARTIFACTS)
    return version


def _artifacts(spark: SparkSession, wh: Warehouse, category: str) -> DataFrame | None:
    if not wh.exists(spark, "results", ARTIFACTS):
        return None
    return wh.read(spark, "results", ARTIFACTS).where(F.col("model_category") == category)


def point_alias(spark: SparkSession, wh: Warehouse, category: str, version: int, alias: str = "staging") -> None:
    row = spark.createDataFrame([(category, version)], "model_category string, version int")
    _move_alias(spark, wh, row, alias)


def load_model(spark: SparkSession, wh: Warehouse, category: str, alias: str = "staging") -> tuple[int, ModelSpec]:
    """The version that an alias names, and its model."""
    named = wh.read(spark, "results", ALIASES).where((F.col("alias") == alias) & (F.col("model_category") == category))
    held = _artifacts(spark, wh, category)
    found = held.join(named, ["model_category", "version"]).select("version", "artifact").first() if held is not None else None
    if found is None:
        raise LookupError(f"no stored model of {category!r} is named {alias!r}")
    return found["version"], pickle.loads(bytes(found["artifact"]))
