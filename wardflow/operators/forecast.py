"""Forecasts whether a monitored patient's next hour brings an alert."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.rules import VITALS, AlertThresholds, alert_flag

FEATURES = ("alerting", *[f"{f}_{v}" for v in VITALS for f in ("min", "max", "avg")], "risk")


def patient_hours(silver: DataFrame, thresholds: AlertThresholds = AlertThresholds()) -> DataFrame:
    """One row per patient and clock hour with readings: the hour's vitals, alert_now, and alert_next if known."""
    begin = F.col("timestamp") - F.make_dt_interval(
        F.lit(0), F.lit(0), F.minute("timestamp"), F.extract(F.lit("SECOND"), F.col("timestamp")))
    flag = alert_flag(thresholds)
    hours = silver.where("patient_id IS NOT NULL AND timestamp IS NOT NULL").groupBy(
        "patient_id", begin.alias("hour_start")).agg(
            F.max(flag).alias("alert_now"), F.avg(flag.cast("double")).alias("alerting"), F.max("risk_score").alias("risk"),
            *[getattr(F, f)(v).alias(f"{f}_{v}") for v in VITALS for f in ("min", "max", "avg")])
    following = hours.select("patient_id", (F.col("hour_start") - F.expr("INTERVAL '1' HOUR")).alias("hour_start"),
                             F.col("alert_now").alias("alert_next"))
    return hours.join(following, ["patient_id", "hour_start"], "left")


def train(hours: DataFrame, cutoff: str, path: str) -> PipelineModel | None:
    """A model of alert_next, learned from pairs of hours that both lie before the cutoff; None without any.

    It is stored under `path`, so that `PipelineModel.load` can score later readings without training again.
    """
    past = hours.where(F.col("hour_start") < F.expr(f"TIMESTAMP_NTZ '{cutoff}' - INTERVAL '1' HOUR")).where(
        "alert_next IS NOT NULL").withColumn("label", F.col("alert_next").cast("double"))
    if past.isEmpty():
        return None
    Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=50)]).fit(past).save(path)
    return PipelineModel.load(path)


def forecast(hours: DataFrame, model: PipelineModel | None, cutoff: str) -> DataFrame:
    """The hours from the cutoff on with alert_probability; half for every hour if there was nothing to learn from."""
    later = hours.where(F.col("hour_start") >= F.expr(f"TIMESTAMP_NTZ '{cutoff}'"))
    if model is None:
        scored = later.withColumn("alert_probability", F.lit(0.5))
    else:
        scored = model.transform(later).withColumn("alert_probability", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select("patient_id", "hour_start", "alert_now", "alert_next", "alert_probability")
