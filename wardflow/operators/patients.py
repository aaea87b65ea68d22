"""Patients across all sources: one key for variant ids, one timeline, and erasure on request."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.ordering import global_position


def patient_key(patient_id: Column | str) -> Column:
    """A patient id without the white space around it (of any script) and with a-z in upper case."""
    trimmed = F.regexp_replace(patient_id, r"(?U)^\s+|\s+$", "")
    return F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)


COUNTS = {
    "vital_readings": "reading_count", "history_records": "history_count", "dispatches": "dispatch_count",
    "imaging_studies": "study_count", "soap_notes": "note_count", "judge_verdicts": "verdict_count",
}


def patient_index(tables: dict[str, DataFrame]) -> DataFrame:
    """Per patient key its ids as stored, its rows in each table, and the rows that an exact match on the key misses.

    Rows are counted per stored id first, so a patient with very many readings is a single row when ids are gathered.
    """
    counted = reduce(DataFrame.unionByName, [
        rows.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n")).withColumn("source", F.lit(name))
        for name, rows in tables.items()])
    keyed = counted.withColumn("patient_key", patient_key("patient_id")).where("patient_key <> ''")
    return keyed.groupBy("patient_key").agg(
        F.array_sort(F.collect_set("patient_id")).alias("stored_ids"),
        *[F.sum(F.when(F.col("source") == name, F.col("n")).otherwise(0)).alias(column) for name, column in COUNTS.items()],
        F.sum(F.when(F.col("patient_id") != F.col("patient_key"), F.col("n")).otherwise(0)).alias("variant_count"))


def _study_time() -> Column:
    """study_time as an interval since midnight; none for null and for text that is no time of day."""
    part = lambda n: F.regexp_extract("study_time", r"^([01]\d|2[0-3])(:?)([0-5]\d)\2([0-5]\d)$", n).try_cast("int")
    return F.make_dt_interval(F.lit(0), *[F.coalesce(part(n), F.lit(0)) for n in (1, 3, 4)])


def patient_timeline(history: DataFrame, dispatches: DataFrame, studies: DataFrame, episodes: DataFrame) -> DataFrame:
    """Diagnoses, ambulance runs, imaging studies and alert episodes of each patient, numbered in order of time.

    Dispatches and studies that share an id are one event. Events are numbered over the whole table and each patient's
    first number is taken off, so no patient's events need to fit into one task.
    """
    midnight = lambda date: F.col(date).cast("timestamp_ntz")
    event = lambda rows, kind, time, detail: rows.select(
        "patient_id", time.cast("timestamp_ntz").alias("event_time"), F.lit(kind).alias("event_type"), detail.alias("detail"))
    events = reduce(DataFrame.unionByName, [
        event(history, "diagnosis", midnight("record_date"), F.col("diagnosis")),
        event(dispatches.dropDuplicates(["dispatch_id"]), "dispatch", F.col("dispatch_time"), F.col("chief_complaint")),
        event(studies.dropDuplicates(["sop_instance_uid"]), "imaging", midnight("study_date") + _study_time(), F.col("finding_labels")),
        event(episodes, "alert", F.col("episode_start"), F.array_join("reasons", ", ")),
    ]).where(F.col("patient_id").isNotNull())
    order = [F.asc("patient_id"), F.asc_nulls_last("event_time"), F.asc("event_type"), F.asc_nulls_last("detail")]
    numbered = global_position(events, order)
    first = numbered.groupBy("patient_id").agg(F.min("position").alias("first"))
    return numbered.join(first, "patient_id").select(
        "patient_id", (F.col("position") - F.col("first") + 1).cast("int").alias("seq"), "event_time", "event_type", "detail")


def without_patients(rows: DataFrame, keys: DataFrame, keep: str = "left_anti") -> DataFrame:
    """`rows` of patients whose key isn't listed in `keys` (one column, patient_key); null ids all stay."""
    return rows.join(keys.select(F.col("patient_key").alias("_listed")), patient_key("patient_id") == F.col("_listed"), keep)


def erased(tables: dict[str, DataFrame], ids: DataFrame) -> dict[str, DataFrame]:
    """The tables without the patients in `ids` (a column patient_id), whatever variant of an id a row has.

    `study_images` and `image_embeddings` have no patient: they lose what belongs to removed studies only.
    """
    keys = ids.select(patient_key("patient_id").alias("patient_key")).where("patient_key IS NOT NULL").distinct()
    kept = {name: without_patients(rows, keys) for name, rows in tables.items() if "patient_id" in rows.columns}
    gone = without_patients(tables["imaging_studies"], keys, "left_semi")
    for name, link in (("image_embeddings", "sop_instance_uid"), ("study_images", "image_file")):
        lost = gone.select(link).distinct().join(kept["imaging_studies"].select(link), link, "left_anti")
        kept[name] = tables[name].join(lost, link, "left_anti").select(tables[name].columns)
    return kept
