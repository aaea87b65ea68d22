"""Bronze to silver: cleaning and enrichment of readings, dispatches and history.

Silver cleaning of readings runs, in order: drop incomplete rows, drop
implausible rows, score risk, keep one copy per reading key. The dedup is a
grouped `min` over a struct of the remaining columns, so exact resends collapse
in the map-side partial aggregate before any shuffle, and the kept copy does
not depend on arrival order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.rules import (
    SILVER_RANGES,
    STRICT_RANGES,
    VITALS,
    AlertThresholds,
    RiskLadders,
    VitalRanges,
    alert_flag,
    any_vital_missing,
    computed_severity_index,
    risk_score,
    severity_band,
)

# The reading key: one silver row per key. Case and spaces of patient_id matter.
DEDUP_KEY = ("patient_id", "timestamp", "heart_rate", "systolic_bp")
# Among copies of a key, the kept one is smallest in these (nulls first).
DEDUP_ORDER = ("diastolic_bp", "spo2", "temperature", "respiratory_rate", "severity_index")

SILVER_COLUMNS = (
    "patient_id", "timestamp", *VITALS, "severity_index", "risk_score",
)


def stamp(df: DataFrame, column: str = "processed_at", at: Column | None = None) -> DataFrame:
    """Add or replace an audit time column (the run time unless `at` is given)."""
    value = at if at is not None else F.current_timestamp()
    return df.withColumn(column, value.cast("timestamp"))


def cleaning_stage(ranges: VitalRanges = SILVER_RANGES) -> Column:
    """The first cleaning rule a raw reading fails: 'null', 'outlier', or null when it passes."""
    return F.when(any_vital_missing(), "null").when(~ranges.passes(), "outlier")


def plausible_readings(raw: DataFrame, ranges: VitalRanges = SILVER_RANGES) -> DataFrame:
    """Readings that survive the null and range rules, input risk renamed severity_index."""
    return (
        raw.filter(~any_vital_missing())
        .filter(ranges.passes())
        .withColumnRenamed("risk_score", "severity_index")
        .select("patient_id", "timestamp", *VITALS, "severity_index")
    )


def dedup_readings(readings: DataFrame, keys=DEDUP_KEY, order=DEDUP_ORDER) -> DataFrame:
    """One row per key: the copy smallest in `order`, nulls first.

    Grouping treats null keys as equal. `keys` may drop patient_id to reproduce
    the original pipeline's key, which merges readings of different patients.
    """
    # Rows are sorted by the grouping columns in turn. Times differ between most rows and compare faster than ids.
    grouped = sorted(keys, key=lambda k: k != "timestamp")
    rest = [c for c in readings.columns if c not in keys]
    ordered = list(order) + [c for c in rest if c not in order]
    kept = readings.groupBy(*grouped).agg(F.min(F.struct(*ordered)).alias("_kept"))
    return kept.select(*keys, *[F.col("_kept")[c].alias(c) for c in ordered]).select(
        *readings.columns
    )


def refine_vitals(
    raw: DataFrame,
    ranges: VitalRanges = SILVER_RANGES,
    ladders: RiskLadders = RiskLadders(),
    keys=DEDUP_KEY,
) -> DataFrame:
    """Silver readings: plausible, deduplicated, with the 0-1 risk score."""
    clean = dedup_readings(plausible_readings(raw, ranges), keys=keys)
    return clean.withColumn("risk_score", risk_score(ladders)).select(*SILVER_COLUMNS)


def rejected_readings(raw: DataFrame, ranges: VitalRanges = SILVER_RANGES) -> DataFrame:
    """Every raw reading silver cleaning removes, with the first rule it failed.

    Identical rows are counted once per distinct row value; the kept value of
    each key yields one fewer copy than it has, every other value all of its
    copies. The window runs over distinct values of one key, never over a
    patient's whole feed.
    """
    staged = raw.withColumn("reason", cleaning_stage(ranges))
    failed = staged.filter(F.col("reason").isNotNull())

    passing = staged.filter(F.col("reason").isNull()).drop("reason")
    cols = passing.columns
    counted = passing.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    order_struct = F.struct(
        *[F.col(c) for c in ("diastolic_bp", "spo2", "temperature", "respiratory_rate", "risk_score")]
    )
    w = Window.partitionBy(*DEDUP_KEY)
    flagged = counted.withColumn("_is_kept", order_struct.eqNullSafe(F.min(order_struct).over(w)))
    extra = F.when(F.coalesce(F.col("_is_kept"), F.lit(False)), F.col("_copies") - 1).otherwise(
        F.col("_copies")
    )
    dups = (
        flagged.withColumn("_extra", extra)
        .filter(F.col("_extra") > 0)
        .withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_extra").cast("int"))))
        .select(*cols)
        .withColumn("reason", F.lit("duplicate"))
    )
    return failed.select(*cols, "reason").unionByName(dups)


def cleaning_funnel(raw: DataFrame, ranges: VitalRanges = SILVER_RANGES) -> DataFrame:
    """Rows in; removed as incomplete, as implausible, as duplicate; rows out.

    One scan tags each row with its first failing rule; the silver key count
    comes from the dedup aggregate. The two one-row results meet through a
    union and a global aggregate rather than a join.
    """
    staged = raw.select(cleaning_stage(ranges).alias("stage"))
    counts = staged.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("stage") == "null").alias("removed_null"),
        F.count_if(F.col("stage") == "outlier").alias("removed_outlier"),
        F.lit(None).cast("bigint").alias("rows_out"),
    )
    keys = plausible_readings(raw, ranges).select(*DEDUP_KEY).distinct()
    out = keys.agg(
        F.lit(None).cast("bigint").alias("rows_in"),
        F.lit(None).cast("bigint").alias("removed_null"),
        F.lit(None).cast("bigint").alias("removed_outlier"),
        F.count(F.lit(1)).alias("rows_out"),
    )
    both = counts.unionByName(out).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows_in", "removed_null", "removed_outlier", "rows_out")]
    )
    removed_dup = (
        F.col("rows_in") - F.col("removed_null") - F.col("removed_outlier") - F.col("rows_out")
    )
    return both.select(
        "rows_in", "removed_null", "removed_outlier",
        removed_dup.cast("bigint").alias("removed_duplicate"), "rows_out",
    )


def refine_vitals_strict(
    raw: DataFrame,
    ranges: VitalRanges = STRICT_RANGES,
    alerts: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Strictly filtered readings with a 0-100 severity index, its band and an alert flag.

    The device's own score is used when present; otherwise the index is
    computed from HR, SpO2, temperature and RR. No dedup: every kept input row
    gives one output row.
    """
    kept = raw.filter(ranges.passes())
    severity = F.coalesce(F.col("risk_score"), computed_severity_index())
    return kept.select(
        "patient_id", "timestamp", *VITALS,
        severity.alias("severity_index"),
    ).withColumn("severity_band", severity_band("severity_index")).withColumn(
        "alert_flag", alert_flag(alerts)
    )


def prehospital_minutes(earlier: str, later: str) -> Column:
    """Whole minutes from `earlier` to `later`, truncated toward zero; null if either is null."""
    # Subtracted without a time zone, so a clock change between the two adds nothing.
    gap = F.col(later).cast("timestamp_ntz") - F.col(earlier).cast("timestamp_ntz")
    part = lambda unit: F.extract(F.lit(unit), gap)
    return (part("DAY") * 1440 + part("HOUR") * 60 + part("MINUTE")).cast("bigint")


def prehospital_intervals() -> dict[str, Column]:
    """The intervals of an ambulance run by name."""
    return {
        "response_time_min": prehospital_minutes("dispatch_time", "arrival_scene_time"),
        "scene_time_min": prehospital_minutes("arrival_scene_time", "departure_scene_time"),
        "transport_time_min": prehospital_minutes("departure_scene_time", "arrival_hospital_time"),
        "total_prehospital_min": prehospital_minutes("dispatch_time", "arrival_hospital_time"),
    }


def refine_emergency(dispatches: DataFrame) -> DataFrame:
    """Prehospital intervals of each ambulance run, one row per input row."""
    return dispatches.select(
        "dispatch_id", "patient_id", "dispatch_time", "triage_level",
        *[c.alias(name) for name, c in prehospital_intervals().items()],
    )


# A diagnosis code: '(' upper-case letter, digits, optional '.', optional digits, ')'.
ICD_CODE_PATTERN = r"\(([A-Z][0-9]+\.?[0-9]*)\)"


def icd_code(col: str = "diagnosis") -> Column:
    """Inside of the first bracketed code, or null if there is none."""
    return F.nullif(F.regexp_extract(F.col(col), ICD_CODE_PATTERN, 1), F.lit(""))


def diagnosis_clean(col: str = "diagnosis") -> Column:
    """The diagnosis with every bracketed code and the white space before it, of any script, removed."""
    return F.regexp_replace(F.col(col), r"(?U)\s*" + ICD_CODE_PATTERN, "")


def refine_history(history: DataFrame) -> DataFrame:
    """History rows with the diagnosis split into code and code-free text."""
    return history.select(
        "patient_id", "record_date", "hospital", "department", "diagnosis", "medication",
        icd_code().alias("icd_code"), diagnosis_clean().alias("diagnosis_clean"),
    )


def upsert_dispatches(wh, batch: DataFrame, layer: str = "silver", table: str = "dispatch_records") -> DataFrame:
    """Merge a batch of dispatch records into `layer.table`, one row per dispatch_id.

    A dispatch record never changes once sent, so the merge appends only the
    ids the table does not hold yet. The anti-join reads just the table's id
    column, and a replayed batch appends nothing. Returns the stored table.
    """
    spark = batch.sparkSession
    incoming = batch.dropDuplicates(["dispatch_id"])
    if wh.exists(spark, layer, table):
        held = wh.read(spark, layer, table).select("dispatch_id")
        incoming = incoming.join(held, "dispatch_id", "left_anti").select(*batch.columns)
    return wh.append(incoming, layer, table)
