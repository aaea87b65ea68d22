"""Silver to gold: per-patient summaries, history lists, trends and profiles.

All per-patient figures are grouped aggregates that combine partially before
the shuffle (sums, counts, min/max), so a patient holding a large share of all
readings costs one partial row per map task, not a whole group in one task.
Per-patient "latest N" windows filter directly on `row_number`, which Spark
plans as a window group limit applied before and after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions.numeric import exact_mean, round_half_up_ratio, to_units
from wardflow.functions.rules import SEVERITY_BANDS, VITALS, risk_level
from wardflow.operators.refine import prehospital_intervals

VITAL_DECIMALS = {v: (2 if v == "temperature" else 1) for v in VITALS}

GOLD_VITAL_COLUMNS = (
    "patient_id", *[f"avg_{v}" for v in VITALS], "max_risk_score", "avg_risk_score", "vital_count",
)
GOLD_COLUMNS = (*GOLD_VITAL_COLUMNS, "history_count", "diagnoses", "medications", "aggregated_at")

# Ties in a patient's readings are broken by the vitals, ascending.
READING_TIEBREAK = VITALS


def patient_vitals(silver: DataFrame) -> DataFrame:
    """Per patient: rounded vital means, risk maximum and mean, reading count."""
    aggs = [exact_mean(v, VITAL_DECIMALS[v]).alias(f"avg_{v}") for v in VITALS]
    aggs += [
        F.max("risk_score").alias("max_risk_score"),
        exact_mean("risk_score", 2).alias("avg_risk_score"),
        F.count(F.lit(1)).alias("vital_count"),
    ]
    return silver.groupBy("patient_id").agg(*aggs).select(*GOLD_VITAL_COLUMNS)


def _ordered_join(value: str, date: str = "record_date") -> Column:
    """Aggregate: non-null values joined by ', ' in (date nulls first, value) order; '' if none."""
    return F.coalesce(
        F.expr(
            f"listagg({value}, ', ') WITHIN GROUP "
            f"(ORDER BY {date} ASC NULLS FIRST, {value} ASC)"
        ),
        F.lit(""),
    )


def history_lists(history: DataFrame) -> DataFrame:
    """Per patient: history row count and all diagnoses and medications, repeats kept."""
    return history.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("history_count"),
        _ordered_join("diagnosis").alias("diagnoses"),
        _ordered_join("medication").alias("medications"),
    )


def first_seen_values(
    df: DataFrame,
    key: str,
    values: dict[str, str],
    date: str = "record_date",
    count_as: str | None = None,
) -> DataFrame:
    """Per key and list name: distinct non-null values as an array, by first date then value.

    `values` maps an output list name to its source column. The first stage
    reduces to one row per (key, list, value) with partial aggregation, so
    repeated entries never travel; only distinct values reach the per-key sort.
    Null dates count as the earliest. With `count_as`, the key's row count is
    returned under that name as well.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(name).alias("list"), F.col(col).alias("value"))
                  for name, col in values.items()])
    )
    exploded = df.select(key, date, pairs.alias("p")).select(key, date, "p.list", "p.value")
    firsts = (
        exploded.groupBy(key, "list", "value")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.col(date).isNull()).alias("has_null_date"),
            F.min(date).alias("first_date"),
        )
        .withColumn(
            "sort_key",
            F.when(
                F.col("value").isNotNull(),
                F.struct(
                    (~F.col("has_null_date")).alias("dated"),
                    F.when(~F.col("has_null_date"), F.col("first_date")).alias("first_date"),
                    F.col("value"),
                ),
            ),
        )
    )
    aggs = [
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("list") == name, F.col("sort_key")))),
            lambda s: s["value"],
        ).alias(name)
        for name in values
    ]
    if count_as:
        first_list = next(iter(values))
        aggs.insert(0, F.sum(F.when(F.col("list") == first_list, F.col("n"))).alias(count_as))
    return firsts.groupBy(key).agg(*aggs)


def history_lists_distinct(history: DataFrame) -> DataFrame:
    """Per patient: each distinct diagnosis and medication once, in order of first appearance."""
    lists = first_seen_values(
        history,
        "patient_id",
        {"diagnoses": "diagnosis", "medications": "medication"},
        count_as="history_count",
    )
    return lists.select(
        "patient_id",
        F.col("history_count").cast("bigint"),
        F.array_join("diagnoses", ", ").alias("diagnoses"),
        F.array_join("medications", ", ").alias("medications"),
    )


def patient_summary(silver: DataFrame, history: DataFrame, at: Column | None = None) -> DataFrame:
    """The gold table: vital aggregates left-joined to history lists, one row per silver patient.

    Both sides are aggregated before the join, so the join is one row to one
    row on patient_id; a patient without history keeps null history fields.
    """
    return with_history(patient_vitals(silver), history, at)


def with_history(vitals: DataFrame, history: DataFrame, at: Column | None = None) -> DataFrame:
    """Gold rows from vital figures per patient and history entries."""
    joined = vitals.join(history_lists(history), "patient_id", "left")
    stamp = at if at is not None else F.current_timestamp()
    return joined.withColumn("aggregated_at", stamp.cast("timestamp")).select(*GOLD_COLUMNS)


INFERENCE_COLUMNS = (
    "patient_id", *[f"avg_{v}" for v in VITALS], "max_risk_score", "diagnoses", "medications",
)


def top_risk_patients(gold: DataFrame, n: int = 100) -> DataFrame:
    """The n patients with the highest maximum risk; ties to the smaller patient_id, null last."""
    return gold.orderBy(
        F.col("max_risk_score").desc_nulls_last(), F.col("patient_id").asc_nulls_last()
    ).limit(n).select(*INFERENCE_COLUMNS)


def _reading_order(descending: bool) -> list[Column]:
    ts = F.col("timestamp").desc() if descending else F.col("timestamp").asc()
    return [ts, *[F.col(c).asc() for c in READING_TIEBREAK]]


def vital_trend(silver: DataFrame, window_size: int = 10, threshold: float = 10.0,
                newest_minus_oldest: bool = True) -> DataFrame:
    """Rising, falling or stable systolic pressure over each patient's latest readings.

    The delta is the newest minus the oldest systolic value among the latest
    `window_size` timed readings, subtracted exactly and then rounded to tenths. `newest_minus_oldest`
    False gives the original, inverted sign.
    """
    timed = silver.filter(F.col("timestamp").isNotNull())
    w = Window.partitionBy("patient_id").orderBy(*_reading_order(descending=True))
    latest = timed.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= window_size)
    per_patient = latest.groupBy("patient_id").agg(
        F.count(F.lit(1)).cast("int").alias("readings_used"),
        F.min_by(to_units("systolic_bp", 6), "rn").alias("newest"),
        F.max_by(to_units("systolic_bp", 6), "rn").alias("oldest"),
    )
    patients = silver.select("patient_id").distinct()
    joined = patients.join(
        per_patient, patients["patient_id"].eqNullSafe(per_patient["patient_id"]), "left"
    ).select(patients["patient_id"], "readings_used", "newest", "oldest")
    diff = F.col("newest") - F.col("oldest") if newest_minus_oldest else F.col("oldest") - F.col(
        "newest"
    )
    used = F.coalesce(F.col("readings_used"), F.lit(0)).cast("int")
    delta = F.when(used >= 2, round_half_up_ratio(diff, F.lit(10**6).cast("bigint"), 1))
    return joined.select(
        "patient_id",
        used.alias("readings_used"),
        delta.alias("sbp_delta"),
        F.when(delta > threshold, "rising")
        .when(delta < -threshold, "falling")
        .otherwise("stable")
        .alias("trend"),
    )


def admission_vs_stable(silver: DataFrame, n: int = 5) -> DataFrame:
    """Each patient's first n and last n timed readings, as phases 'first' and 'last'."""
    timed = silver.filter(F.col("timestamp").isNotNull())
    cols = ["patient_id", "timestamp", *VITALS]
    parts = []
    for phase, descending in (("first", False), ("last", True)):
        w = Window.partitionBy("patient_id").orderBy(*_reading_order(descending))
        parts.append(
            timed.withColumn("seq", F.row_number().over(w))
            .filter(F.col("seq") <= n)
            .select("patient_id", F.lit(phase).alias("phase"), F.col("seq").cast("int"), *cols[1:])
        )
    return parts[0].unionByName(parts[1])


PROFILE_COLUMNS = (
    "patient_id", "total_measurements", "hr_mean", "hr_min", "hr_max", "spo2_mean", "spo2_min",
    "spo2_max", "sbp_mean", "dbp_mean", "rr_mean", "temp_mean", "temp_max", "severity_mean",
    "severity_max", "alert_count", "critical_count",
)


def patient_vital_profile(strict: DataFrame) -> DataFrame:
    """Extended per-patient statistics over strictly filtered, enriched readings."""
    return strict.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_measurements"),
        exact_mean("heart_rate", 1).alias("hr_mean"),
        F.min("heart_rate").alias("hr_min"),
        F.max("heart_rate").alias("hr_max"),
        exact_mean("spo2", 1).alias("spo2_mean"),
        F.min("spo2").alias("spo2_min"),
        F.max("spo2").alias("spo2_max"),
        exact_mean("systolic_bp", 1).alias("sbp_mean"),
        exact_mean("diastolic_bp", 1).alias("dbp_mean"),
        exact_mean("respiratory_rate", 1).alias("rr_mean"),
        exact_mean("temperature", 2).alias("temp_mean"),
        F.max("temperature").alias("temp_max"),
        exact_mean("severity_index", 1).alias("severity_mean"),
        F.max("severity_index").alias("severity_max"),
        F.count_if(F.col("alert_flag")).alias("alert_count"),
        F.count_if(F.col("severity_band") == "CRITICAL").alias("critical_count"),
    ).select(*PROFILE_COLUMNS)


def risk_distribution(silver: DataFrame) -> DataFrame:
    """Silver readings per risk level; only levels that occur."""
    return silver.groupBy(risk_level().alias("risk_level")).agg(
        F.count(F.lit(1)).alias("reading_count")
    )


def severity_distribution(spark: SparkSession, strict: DataFrame) -> DataFrame:
    """Readings and share per severity band; every band listed, plus null if it occurs."""
    counts = strict.groupBy("severity_band").agg(F.count(F.lit(1)).alias("reading_count"))
    bands = spark.createDataFrame([(b, 0) for b in SEVERITY_BANDS], "severity_band string, reading_count bigint")
    merged = counts.unionByName(bands).groupBy("severity_band").agg(
        F.sum("reading_count").cast("bigint").alias("reading_count")
    )
    total = F.sum("reading_count").over(Window.partitionBy())
    pct = round_half_up_ratio(F.col("reading_count") * 100, total, 1)
    return merged.select(
        "severity_band", "reading_count", F.coalesce(pct, F.lit(0.0)).alias("percent")
    )


def vital_priors(silver: DataFrame) -> DataFrame:
    """Mean, sample deviation, minimum and maximum per vital and the diastolic ratio.

    One aggregate pass over the silver readings, then the wide result is
    stacked into one row per measure.
    """
    measures = {
        "heart_rate": F.col("heart_rate"),
        "systolic_bp": F.col("systolic_bp"),
        "spo2": F.col("spo2"),
        "temperature": F.col("temperature"),
        "respiratory_rate": F.col("respiratory_rate"),
        "dbp_ratio": F.try_divide(F.col("diastolic_bp"), F.col("systolic_bp")),
    }
    aggs = []
    for name, c in measures.items():
        aggs += [
            F.avg(c).alias(f"{name}__mean"),
            F.stddev_samp(c).alias(f"{name}__std"),
            F.min(c).alias(f"{name}__min"),
            F.max(c).alias(f"{name}__max"),
        ]
    wide = silver.agg(*aggs)
    rows = F.explode(
        F.array(*[
            F.struct(
                F.lit(name).alias("measure"),
                F.col(f"{name}__mean").cast("double").alias("mean"),
                F.col(f"{name}__std").cast("double").alias("std"),
                F.col(f"{name}__min").cast("double").alias("min"),
                F.col(f"{name}__max").cast("double").alias("max"),
            )
            for name in measures
        ])
    )
    return wide.select(rows.alias("r")).select("r.*")


DISPATCH_FIELDS = (
    "patient_name", "age", "gender", "blood_type", "hospital", "chief_complaint", "triage_level",
    "suspected_diagnosis",
)
INTERVALS = ("response_time_min", "scene_time_min", "transport_time_min", "total_prehospital_min")


def first_dispatches(dispatches: DataFrame) -> DataFrame:
    """Each patient's first ambulance run: earliest dispatch_time (null last), then smallest id.

    A grouped `min` over a struct, so a patient with many runs is reduced on
    the map side. The run's prehospital intervals come with it.
    """
    first = dispatches.withColumns(prehospital_intervals()).groupBy("patient_id").agg(
        F.min(F.struct(
            F.col("dispatch_time").isNull().alias("_untimed"), "dispatch_time", "dispatch_id",
            *DISPATCH_FIELDS, *INTERVALS,
        )).alias("d")
    )
    return first.select("patient_id", *[F.col(f"d.{c}").alias(c) for c in (*DISPATCH_FIELDS, *INTERVALS)])


def clinical_profile(profile: DataFrame, dispatches: DataFrame, refined_history: DataFrame) -> DataFrame:
    """Per profiled patient: first run, prehospital times, comorbidities and extended statistics."""
    first = first_dispatches(dispatches).withColumnRenamed("patient_id", "_d")
    hist = first_seen_values(
        refined_history, "patient_id", {"comorbidities": "diagnosis_clean"}, count_as="history_count"
    ).withColumnRenamed("patient_id", "_h")
    joined = (
        profile.join(first, profile["patient_id"].eqNullSafe(first["_d"]), "left")
        .join(hist, profile["patient_id"].eqNullSafe(hist["_h"]), "left")
    )
    return joined.select(
        "patient_id", *DISPATCH_FIELDS, F.lit("Emergency").alias("admission_type"), *INTERVALS,
        F.coalesce(F.col("history_count"), F.lit(0)).cast("bigint").alias("history_count"),
        F.coalesce(F.col("comorbidities"), F.array().cast("array<string>")).alias("comorbidities"),
        *PROFILE_COLUMNS[1:],
    )


def alert_reason_counts(silver: DataFrame) -> DataFrame:
    """Per patient and breached threshold: how many clean readings alerted, and the first and last time.

    The reasons of each reading are exploded and counted with a grouped
    aggregate, so a patient with a long alerting feed is combined map-side.
    """
    from wardflow.functions.rules import alert_reasons

    exploded = silver.select("patient_id", "timestamp", F.explode(alert_reasons()).alias("reason"))
    return exploded.groupBy("patient_id", "reason").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.min("timestamp").alias("first_alert_at"),
        F.max("timestamp").alias("last_alert_at"),
    )
