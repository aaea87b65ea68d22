"""Keeping the gold patient table current from batches of new readings and history.

Readings go into a `ReadingStore`, which keeps sums and counts per patient and applies the silver rules across batches.
History rows are stored by batch. Only the patients that a batch names get new gold rows, each under the batch's name;
the gold table is the newest row of each patient. A batch counts once its commit record exists, so applying a batch
again, or after a stop midway, leaves the same table. aggregated_at keeps its value for a patient whose figures did not
change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import summary
from wardflow.plans.warehouse import Warehouse, children, make_file
from wardflow.streaming.store import ReadingStore, path_name


class GoldTable:
    """The gold patient table and what it is derived from, under one folder of the warehouse."""

    def __init__(self, spark: SparkSession, wh: Warehouse):
        self.spark, self.root = spark, wh.path("gold", "incremental")
        self.readings = ReadingStore(f"{self.root}/readings")

    def _committed(self) -> list[str]:
        """Folder names of applied batches, oldest first."""
        return sorted(children(self.spark, f"{self.root}/commits"))

    def _stored(self, table: str, names: list[str]) -> DataFrame | None:
        paths = [f"{self.root}/{table}/batch={n}" for n in names]
        return self.spark.read.option("basePath", f"{self.root}/{table}").parquet(*paths) if paths else None

    def rows(self) -> DataFrame | None:
        """The gold table; None before the first batch."""
        stored = self._stored("rows", self._committed())
        if stored is None:
            return None
        newest = stored.groupBy("patient_id").agg(F.max_by(F.struct(*summary.GOLD_COLUMNS[1:]), "batch").alias("r"))
        return newest.select("patient_id", "r.*")

    def apply(self, readings: DataFrame, history: DataFrame, batch: str) -> DataFrame:
        """Fold one named batch of raw readings and history rows into the table; return the table."""
        done = self._committed()
        if any(n.split("-", 1)[1] == path_name(batch) for n in done):
            return self.rows()
        name = f"{len(done):09d}-{path_name(batch)}"
        self.readings.merge(readings, batch)
        history.write.mode("overwrite").parquet(f"{self.root}/history/batch={name}")
        own = self.spark.read.schema(history.schema).parquet(f"{self.root}/history/batch={name}")
        touched = self.readings.changed_patients(self.spark, batch).union(own.select("patient_id")).distinct().checkpoint()
        asked = F.col("patient_id").eqNullSafe(F.col("asked"))
        theirs = lambda t: t.join(touched.withColumnRenamed("patient_id", "asked"), asked, "left_semi")
        past = theirs(self._stored("history", [*done, name]).select(*history.columns))
        fresh = summary.with_history(self.readings.patients(self.spark, touched), past)
        before = self.rows()
        if before is not None:
            fresh = _changed(fresh, theirs(before))
        fresh.write.mode("overwrite").parquet(f"{self.root}/rows/batch={name}")
        make_file(self.spark, f"{self.root}/commits/{name}")
        return self.rows()


def _changed(fresh: DataFrame, before: DataFrame) -> DataFrame:
    """The rows of `fresh` whose figures differ from the same patient's earlier ones."""
    figures = [c for c in summary.GOLD_COLUMNS if c not in ("patient_id", "aggregated_at")]
    old = before.select(F.col("patient_id").alias("old_id"), F.struct(*figures).alias("old"))
    return fresh.join(old, F.col("patient_id").eqNullSafe(F.col("old_id")) & F.struct(*figures).eqNullSafe(F.col("old")),
                      "left_anti")
