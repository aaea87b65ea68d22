"""Silver readings kept current batch by batch, with the alerts and patient figures that follow from them.

Each batch adds what it changes and nothing else: the readings it brings (sign +1) and the stored copies that they
replace (sign -1). Alerts are the changes that breach a threshold; per patient, only sums and counts are kept, from
which a replaced reading can be taken off again. A batch is looked up among the readings of the days that it names,
since copies of a reading share its time, so its cost follows its own size and not the length of the history.

A batch counts once its commit record exists, which is written last. A batch that stopped earlier leaves the tables as
they were and is simply applied again; one that is applied twice changes nothing.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions.numeric import mean_half_up_parts, to_units
from wardflow.functions.rules import VITALS, AlertThresholds, alert_flag, alert_reasons, risk_score
from wardflow.operators import refine
from wardflow.operators.summary import GOLD_VITAL_COLUMNS, VITAL_DECIMALS
from wardflow.plans.warehouse import children, make_file, read_text

SILVER_COLUMNS = ("patient_id", "timestamp", *VITALS, "severity_index", "risk_score")
ALERT_COLUMNS = ("patient_id", "timestamp", "heart_rate", "systolic_bp", "spo2", "temperature", "respiratory_rate",
                 "risk_score", "reasons")
LEVELS = 11  # risk scores are tenths from 0 to 1
SLICES = 32  # parts that a day's readings are spread over, so that a batch of a single day keeps many tasks busy
_DOUBLES = (*VITALS, "severity_index", "risk_score")
_CHANGE = T.StructType([
    T.StructField("patient_id", T.StringType()), T.StructField("timestamp", T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType()) for c in _DOUBLES], T.StructField("sign", T.IntegerType()),
    T.StructField("batch", T.StringType()), T.StructField("day", T.StringType())])
_SUMS = T.StructType([
    T.StructField("patient_id", T.StringType()),
    *[T.StructField(f"sum_{v}", T.DecimalType(38, 0)) for v in VITALS],
    *[T.StructField(f"level_{n}", T.LongType()) for n in range(LEVELS)], T.StructField("batch", T.StringType())])


def _day() -> Column:
    return F.coalesce(F.date_format("timestamp", "yyyyMMdd"), F.lit("none"))


def patient_sums(changes: DataFrame) -> DataFrame:
    """What a batch adds to each patient's sums and counts.

    Plausible readings are small numbers, so a batch's sums fit 64 bits. A row for each patient and task is shuffled, and
    decimals would make it several times as wide.
    """
    level = F.round(F.col("risk_score") * 10).cast("int")
    return changes.groupBy("patient_id").agg(
        *[F.sum(to_units(v, 6) * F.col("sign")).alias(f"sum_{v}") for v in VITALS],
        *[F.sum(F.when(level == n, F.col("sign")).otherwise(0)).alias(f"level_{n}") for n in range(LEVELS)])


@dataclass(frozen=True)
class ReadingStore:
    """The tables under one folder of shared storage."""

    root: str
    thresholds: AlertThresholds = AlertThresholds()

    def batches(self, spark: SparkSession) -> list[str]:
        """Committed batches, without those that `compact` has merged into another."""
        names = children(spark, f"{self.root}/commits")
        merged = {b for n in names if n.startswith("merged-") for b in json.loads(read_text(spark, f"{self.root}/commits/{n}"))}
        return sorted(set(names) - merged)

    def _read(self, spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
        paths = [f"{self.root}/{table}/batch={b}" for b in self.batches(spark)]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*paths)

    def _signed(self, spark: SparkSession, table: str, sign: int) -> DataFrame | None:
        """The readings that batches added (sign 1) or took back (-1); None if there are none."""
        folders = [f"{self.root}/{table}/batch={b}" for b in self.batches(spark)]
        paths = [f"{f}/sign={sign}" for f in folders if f"sign={sign}" in children(spark, f)]
        return spark.read.schema(_CHANGE).option("basePath", f"{self.root}/{table}").parquet(*paths) if paths else None

    def _standing(self, spark: SparkSession, table: str, days: list[str] | None = None) -> DataFrame:
        """Readings, of all days or the given ones, that no later batch took back.

        Each copy of a reading is added once at most, and taken back once. Where nothing was taken back, as in a feed
        without late copies, the stored readings are the result and aren't compared with anything.
        """
        chosen = lambda rows: rows if rows is None or days is None else rows.where(F.col("day").isin(days))
        kept, taken = (chosen(self._signed(spark, table, sign)) for sign in (1, -1))
        if kept is None or taken is None:
            return spark.createDataFrame([], _CHANGE) if kept is None else kept
        own = ["patient_id", "timestamp", *_DOUBLES]
        back = taken.select(F.struct(*own).alias("back"), F.xxhash64(*own).alias("back_hash"))
        return kept.join(back, (F.xxhash64(*own) == F.col("back_hash")) & F.struct(*own).eqNullSafe(F.col("back")), "left_anti")

    def readings(self, spark: SparkSession) -> DataFrame:
        """The silver readings: one row per reading key, as `refine.refine_vitals` gives for all rows received."""
        return self._standing(spark, "changes").select(*SILVER_COLUMNS)

    def alerts(self, spark: SparkSession) -> DataFrame:
        """One row per silver reading that breaches a threshold."""
        found = self._standing(spark, "alerts")
        return found.withColumn("reasons", alert_reasons(self.thresholds)).select(*ALERT_COLUMNS)

    def patients(self, spark: SparkSession, only: DataFrame | None = None) -> DataFrame:
        """Vital figures per patient, as `summary.patient_vitals` gives for all silver readings.

        With `only`, a table of distinct patient_ids, just theirs.
        """
        sums = self._read(spark, "patients", _SUMS)
        if only is not None:
            sums = sums.join(only.select(F.col("patient_id").alias("asked")), F.col("patient_id").eqNullSafe(F.col("asked")), "left_semi")
        total = self._added_up(sums)
        count = sum((F.col(f"level_{n}") for n in range(1, LEVELS)), F.col("level_0"))
        tenths = sum((F.col(f"level_{n}") * n for n in range(2, LEVELS)), F.col("level_1"))
        greatest = F.greatest(*[F.when(F.col(f"level_{n}") > 0, n) for n in range(LEVELS)])
        return total.withColumn("vital_count", count).select(
            "patient_id",
            *[mean_half_up_parts(F.col(f"sum_{v}"), F.col("vital_count"), VITAL_DECIMALS[v], 6).alias(f"avg_{v}") for v in VITALS],
            (greatest / F.lit(10.0)).alias("max_risk_score"),
            mean_half_up_parts(tenths.cast("decimal(38,0)"), F.col("vital_count"), 2, 1).alias("avg_risk_score"),
            "vital_count").select(*GOLD_VITAL_COLUMNS)

    def _added_up(self, sums: DataFrame) -> DataFrame:
        return sums.groupBy("patient_id").agg(*[
            F.sum(f.name).cast(f.dataType).alias(f.name) for f in _SUMS if f.name not in ("patient_id", "batch")])

    def _refined(self, raw: DataFrame) -> DataFrame:
        """The silver readings of a batch with their day.

        Copies share their time and patient, so the shuffle that brings them together also gathers each day's readings
        in few tasks, and in few files once they are written.
        """
        part = F.pmod(F.xxhash64("patient_id", "timestamp"), F.lit(SLICES))
        readings = refine.plausible_readings(raw).withColumns({"day": _day(), "slice": part}).repartition("day", "slice")
        kept = refine.dedup_readings(readings, keys=("day", "slice", *refine.DEDUP_KEY))
        return kept.withColumn("risk_score", risk_score()).select(*SILVER_COLUMNS, "day")

    def _compared(self, new: DataFrame) -> DataFrame:
        """What a batch's readings change in the stored ones: those it adds, and the copies that they replace."""
        spark = new.sparkSession
        days = [r["day"] for r in new.select("day").distinct().collect()]  # one a day at most
        stored = self._standing(spark, "changes", days)
        order = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in refine.DEDUP_ORDER])
        same = [F.col(f"n.{k}").eqNullSafe(F.col(f"s.{k}")) for k in refine.DEDUP_KEY]
        met = new.alias("n").join(
            stored.withColumn("held", F.lit(True)).alias("s"), same[0] & same[1] & same[2] & same[3], "left")
        # Of two copies the one that sorts first is kept, whichever came first.
        wins = F.col("s.held").isNull() | (~order("s").eqNullSafe(order("n")) & F.least(order("s"), order("n")).eqNullSafe(order("n")))
        row = lambda side, sign: F.struct(*[F.col(f"{side}.{c}") for c in (*SILVER_COLUMNS, "day")], F.lit(sign).alias("sign"))
        both = F.when(F.col("s.held").isNull(), F.array(row("n", 1))).otherwise(F.array(row("n", 1), row("s", -1)))
        # Rebalancing gathers a day's rows in few files and splits a day that is far larger than others.
        return met.where(wins).select(F.inline(both)).hint("rebalance", "day")

    def merge(self, raw: DataFrame, batch: str) -> None:
        """Fold a batch of raw readings into the tables; `batch` names it, so that it counts once."""
        spark = raw.sparkSession
        if path_name(batch) in children(spark, f"{self.root}/commits"):
            return
        new = self._refined(raw)
        changes = self._compared(new.checkpoint()) if self.batches(spark) else new.withColumn("sign", F.lit(1))
        own = lambda table: f"{self.root}/{table}/batch={path_name(batch)}"
        changes.write.mode("overwrite").partitionBy("sign", "day").parquet(own("changes"))
        changes = spark.read.schema(T.StructType([f for f in _CHANGE if f.name != "batch"])).parquet(own("changes"))
        changes.where(alert_flag(self.thresholds)).write.mode("overwrite").partitionBy("sign", "day").parquet(own("alerts"))
        patient_sums(changes).select(*[F.col(f.name).cast(f.dataType) for f in _SUMS if f.name != "batch"]).write.mode(
            "overwrite").parquet(own("patients"))
        make_file(spark, f"{self.root}/commits/{path_name(batch)}")

    def changed_patients(self, spark: SparkSession, batch: str) -> DataFrame:
        """The patient_ids whose figures a committed batch changed, each once."""
        return spark.read.schema(_SUMS).parquet(f"{self.root}/patients/batch={path_name(batch)}").select("patient_id")

    def compact(self, spark: SparkSession) -> None:
        """Merge all committed batches into one, so that reading stays quick; results don't change.

        The merged batches' files stay until the deployment's own retention removes them.
        """
        merged, name = self.batches(spark), f"merged-{uuid.uuid4().hex}"
        own = lambda table: f"{self.root}/{table}/batch={name}"
        for table in ("changes", "alerts"):
            rows = self._standing(spark, table).drop("batch")
            rows.hint("rebalance", "day").write.partitionBy("sign", "day").parquet(own(table))
        self._added_up(self._read(spark, "patients", _SUMS)).write.parquet(own("patients"))
        make_file(spark, f"{self.root}/commits/{name}", json.dumps(merged))


def path_name(batch: str) -> str:
    """A batch's name as it may stand in a path."""
    return "".join(c if c.isalnum() else f"-{ord(c):x}-" for c in batch)
