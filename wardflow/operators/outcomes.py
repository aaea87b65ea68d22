"""Reports that compare care over time: alert episodes, ambulance intervals, handover risk and note models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.rules import AlertThresholds, alert_conditions, risk_score
from wardflow.functions.verdicts import parsed_verdict
from wardflow.operators.refine import refine_emergency
from wardflow.operators.review import PASS_MARK


def _joined_spans(spans: DataFrame, keys: list[str], flags: list[str], gap: Column) -> DataFrame:
    """Merge spans of one key that lie at most `gap` apart, keeping counts, the peak and the flags."""
    ordered = Window.partitionBy(*keys).orderBy("start", "end")
    before = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(before.isNull() | (F.col("start") > before + gap), 1).otherwise(0)
    numbered = spans.withColumn("_opens", opens).withColumn("_span", F.sum("_opens").over(ordered))
    return numbered.groupBy(*keys, "_span").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n"),
        F.max("peak").alias("peak"), *[F.max(f).alias(f) for f in flags],
    ).drop("_span")


def alert_episodes(silver: DataFrame, gap_minutes: int = 30,
                   thresholds: AlertThresholds = AlertThresholds()) -> DataFrame:
    """Alerting readings of a patient, grouped while at most `gap_minutes` pass between them.

    Readings are first joined within each day, then the day's few spans across days, so a patient monitored without
    a break is spread over many tasks.
    """
    gap = F.expr(f"INTERVAL '{int(gap_minutes)}' MINUTE")
    conditions = alert_conditions(thresholds)
    flags = [f"_{name}" for name, _ in conditions]
    alerts = silver.where(F.col("timestamp").isNotNull()).where(reduce(Column.__or__, [c for _, c in conditions]))
    readings = alerts.select(
        "patient_id", F.to_date("timestamp").alias("_day"), F.col("timestamp").alias("start"),
        F.col("timestamp").alias("end"), F.lit(1).cast("bigint").alias("n"), F.col("risk_score").alias("peak"),
        *[F.coalesce(c, F.lit(False)).alias(f) for f, (_, c) in zip(flags, conditions)],
    )
    daily = _joined_spans(readings, ["patient_id", "_day"], flags, gap).drop("_day")
    episodes = _joined_spans(daily, ["patient_id"], flags, gap)
    reasons = F.array_compact(F.array(*[F.when(F.col(f), name) for f, (name, _) in zip(flags, conditions)]))
    return episodes.select(
        "patient_id", F.col("start").alias("episode_start"), F.col("end").alias("episode_end"),
        F.col("n").alias("alert_count"), F.col("peak").alias("peak_risk"), reasons.alias("reasons"),
    )


INTERVALS = {
    "response": "response_time_min", "scene": "scene_time_min",
    "transport": "transport_time_min", "total": "total_prehospital_min",
}


def dispatch_outcomes(dispatches: DataFrame) -> DataFrame:
    """Exact percentiles of each prehospital interval per hospital and triage level.

    Runs are counted per whole minute first; percentiles are read off those counts, so no group is sorted whole.
    """
    runs = dispatches.dropDuplicates(["dispatch_id"])
    level = F.regexp_extract(F.coalesce("triage_level", F.lit("")), r"^ *0*([1-5])(?![0-9])", 1).try_cast("int")
    timed = refine_emergency(runs).select("dispatch_id", *INTERVALS.values())
    keyed = runs.select("dispatch_id", "hospital", level.alias("triage_level")).join(timed, "dispatch_id")
    pairs = F.array(*[F.struct(F.lit(k).alias("interval"), F.col(c).alias("minutes")) for k, c in INTERVALS.items()])
    keys = ["hospital", "triage_level", "interval"]
    counted = keyed.select("hospital", "triage_level", F.inline(pairs)).groupBy(*keys, "minutes").agg(
        F.count(F.lit(1)).alias("n"))
    measured = F.when(F.col("minutes").isNotNull(), F.col("n")).otherwise(0)
    group = Window.partitionBy(*keys)
    ranked = counted.withColumn("_all", F.sum(measured).over(group)).withColumn(
        "_upto", F.sum(measured).over(group.orderBy(F.col("minutes").asc_nulls_first())))

    def percentile(p: int) -> Column:
        return F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * p, F.col("minutes"))).alias(f"p{p}")

    return ranked.groupBy(*keys).agg(
        F.sum("n").alias("dispatch_count"), F.sum(measured).alias("measured_count"),
        percentile(50), percentile(90), percentile(95),
    )


def handover_risk(dispatches: DataFrame, silver: DataFrame, hours: int = 24) -> DataFrame:
    """Each ambulance run's risk at the scene beside that of the first ward reading within `hours` of arrival.

    Runs and readings of a patient meet per day in one sorted pass: going back in time, the last reading seen before a
    run is the first one after its arrival. Nothing is paired up, so a patient with many of both costs no more.
    """
    runs = dispatches.dropDuplicates(["dispatch_id"])
    known = F.col("heart_rate").isNotNull() & F.col("systolic_bp").isNotNull() & F.col("spo2").isNotNull()
    scene = runs.select(
        "dispatch_id", "patient_id", "arrival_hospital_time", F.col("initial_hr").alias("heart_rate"),
        F.col("initial_sbp").alias("systolic_bp"), F.col("initial_spo2").alias("spo2"),
    ).select("dispatch_id", "patient_id", "arrival_hospital_time", F.when(known, risk_score()).alias("scene_risk"))

    window = F.expr(f"INTERVAL '{int(hours)}' HOUR")
    arrival = F.col("arrival_hospital_time")
    days = F.sequence(F.to_date(arrival), F.to_date(arrival + window))
    arrivals = scene.where(F.col("patient_id").isNotNull() & arrival.isNotNull()).select(
        "patient_id", F.explode(days).alias("day"), arrival.alias("at"), "dispatch_id",
        F.lit(None).cast("struct<reading_time:timestamp_ntz,hr:double,sbp:double,ward_risk:double>").alias("reading"),
    )
    first_at = silver.where(F.col("patient_id").isNotNull() & F.col("timestamp").isNotNull()).groupBy(
        "patient_id", "timestamp").agg(F.min(F.struct(
            F.col("timestamp").alias("reading_time"), F.col("heart_rate").alias("hr"),
            F.col("systolic_bp").alias("sbp"), F.col("risk_score").alias("ward_risk"))).alias("reading"))
    readings = first_at.select(
        "patient_id", F.to_date("timestamp").alias("day"), F.col("timestamp").alias("at"),
        F.lit(None).cast("string").alias("dispatch_id"), "reading",
    )
    backwards = Window.partitionBy("patient_id", "day").orderBy(
        F.col("at").desc(), F.col("reading").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    met = arrivals.unionByName(readings).withColumn("next", F.last("reading", ignorenulls=True).over(backwards))
    ward = met.where(F.col("dispatch_id").isNotNull() & (F.col("next.reading_time") <= F.col("at") + window)).groupBy(
        "dispatch_id").agg(F.min("next").alias("next"))
    tenths = lambda c: F.round(F.col(c) * 10)
    return scene.join(ward, "dispatch_id", "left").select(
        "dispatch_id", "patient_id", "arrival_hospital_time", "scene_risk", "next.reading_time", "next.ward_risk",
    ).withColumn("risk_change", (tenths("ward_risk") - tenths("scene_risk")) / 10)


def note_model_comparison(notes: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Failed notes, mean judge score and pass rate per note model.

    A verdict counts for its patient's latest note written by then; verdicts without one fall in a row without a model.
    """
    text = F.col("soap_note")
    failed = text.isNull() | text.isin("", "[Content filtered]") | text.startswith("Error: ")
    written = notes.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("note_count"), F.count_if(failed).alias("failed_notes"))

    latest = notes.groupBy("patient_id", F.col("created_at").alias("at")).agg(F.min("model_version").alias("model"))
    judged = verdicts.select(
        "patient_id", F.col("evaluated_at").alias("at"), F.lit(None).cast("string").alias("model"),
        parsed_verdict("evaluation_json").alias("verdict"))
    so_far = Window.partitionBy("patient_id").orderBy("at", F.col("verdict").isNotNull()).rowsBetween(
        Window.unboundedPreceding, 0)
    placed = latest.unionByName(judged, allowMissingColumns=True).withColumn(
        "model_version", F.last("model", ignorenulls=True).over(so_far)).where("verdict IS NOT NULL")
    good, score = F.col("verdict.status") == "ok", F.col("verdict.overall_score")
    graded = placed.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("verdict_count"), F.count_if(~good).alias("judge_errors"),
        F.avg(F.when(good, score)).alias("mean_score"),
        (F.count_if(good & (score >= PASS_MARK)) * 100 / F.nullif(F.count_if(good), F.lit(0))).alias("pass_percent"))
    # Each model has at most one row on either side.
    both = written.unionByName(graded, allowMissingColumns=True).groupBy("model_version")
    counts = ("note_count", "failed_notes", "verdict_count", "judge_errors")
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
                    F.max("mean_score").alias("mean_score"), F.max("pass_percent").alias("pass_percent"))
