"""The whole pipeline in stage order, plus layer creation and Parquet export of the layers.

Each stage writes its table before the next stage reads it, so a failing stage
stops the run with every earlier table intact, and a rerun replaces each table.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.operators import inference, refine, review, summary, tracking
from wardflow.operators.models import ModelSpec
from wardflow.plans import jobs
from wardflow.plans.warehouse import Warehouse, session_warehouse
from wardflow.sources.tables import SCHEMAS, read_table

# (layer, role, table, schema source, comment) of the tables the layers hold.
LAYER_TABLES = (
    ("bronze", "vitals", "vitals", "vital_readings", "Vital-sign readings as received."),
    ("bronze", "imaging", "imaging", "imaging_studies", "Imaging study headers as received."),
    ("bronze", "dispatches", "dispatches", "dispatches", "Ambulance dispatches as received."),
    ("bronze", "history", "history", "history_records", "Medical history entries as received."),
    ("silver", "cleaned_vitals", "cleaned_vitals", None, "Clean, risk-scored, deduplicated readings."),
    ("gold", "patient_summary", "patient_summary", None, "One row per patient: vitals and history."),
    ("results", "matches", "matches", None, "Best candidate diagnosis per imaging patient."),
    ("results", "notes", "notes", None, "Generated clinical notes."),
    ("results", "verdicts", "verdicts", None, "Judge verdicts of notes."),
)

_STAMP = T.StructField("processed_at", T.TimestampType(), True)


def _schema_of(spark: SparkSession, role_source: str | None, table: str) -> T.StructType:
    if role_source:
        return T.StructType(list(SCHEMAS[role_source].fields) + [_STAMP])
    empty = {
        "cleaned_vitals": "patient_id string, timestamp timestamp_ntz, heart_rate double, "
        "systolic_bp double, diastolic_bp double, spo2 double, temperature double, "
        "respiratory_rate double, severity_index double, risk_score double, processed_at timestamp",
        "patient_summary": "patient_id string, avg_heart_rate double, avg_systolic_bp double, "
        "avg_diastolic_bp double, avg_spo2 double, avg_temperature double, "
        "avg_respiratory_rate double, max_risk_score double, avg_risk_score double, "
        "vital_count bigint, history_count bigint, diagnoses string, medications string, "
        "aggregated_at timestamp",
        "matches": "patient_id string, sop_instance_uid string, finding_labels string, "
        "top_diagnosis string, top_similarity double, urgency_level string, "
        "clinical_context string, created_at timestamp",
        "notes": "patient_id string, soap_note string, model_version string, tokens_used bigint, "
        "status string, created_at timestamp",
        "verdicts": "patient_id string, overall_score double, confidence double, pass_fail string, "
        "evaluation_json string, judge_model string, status string, evaluated_at timestamp",
    }[table]
    return spark.createDataFrame([], empty).schema


def create_layers(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Create missing layers and their tables (empty, typed, commented); report what existed.

    Layers are catalog databases located in the warehouse, one set per source folder; tables are
    the Parquet tables stored there, and follow them when they are replaced. Existing tables and rows are left alone.
    """
    rows = []
    wh.create_layers(spark)
    for layer, role, table, source, comment in LAYER_TABLES:
        existed = wh.exists(spark, layer, table)
        if not existed:
            wh.write(spark.createDataFrame([], _schema_of(spark, source, table)), layer, table)
        name = f"{wh.database(layer)}.{table}"
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(
                name, path=wh.location(spark, layer, table), source="parquet", description=comment
            )
        rows.append((layer, role, name, existed))
    return spark.createDataFrame(rows, "layer string, role string, table_name string, existed boolean")


def create_layers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return create_layers(spark, session_warehouse(spark, source_dir))


@dataclass(frozen=True)
class Models:
    """The models that a full run calls."""

    writer: ModelSpec = inference.NOTE_WRITER
    judge: ModelSpec = inference.JUDGE
    corrector: ModelSpec = inference.CORRECTOR


def full_run(spark: SparkSession, source_dir: str, models: Models = Models()) -> DataFrame:
    """Every stage in order, each on the tables that earlier stages stored; one row per table written.

    Stages, their seconds, rows written, outcome and figures are logged in `results.run_log`, also when one fails.
    """
    wh = session_warehouse(spark, source_dir)
    create_layers(spark, wh)
    counts: list[tuple[str, str, int]] = []
    log: list[tuple[str, str, float, int | None, dict]] = []

    def stage(name: str, store: Callable[[], list[tuple[str, str]]]) -> None:
        begun = time.monotonic()
        seconds = lambda: round(time.monotonic() - begun, 3)
        try:
            tables = store()
            written = [(layer, table, wh.read(spark, layer, table).count()) for layer, table in tables]
            figures = {k: float(v) for layer, table in tables for k, v in wh.figures(spark, layer, table).items() if v is not None}
        except Exception:
            log.append((name, "failed", seconds(), None, {}))
            raise
        counts.extend(written)
        log.append((name, "done", seconds(), sum(n for _, _, n in written), figures))

    def stored(layer: str, table: str) -> DataFrame:
        return wh.read(spark, layer, table)

    def raw(name: str) -> DataFrame:
        return stored("bronze", jobs.LAYER_TABLE[name]).drop("processed_at")

    def bronze():
        jobs.bronze_ingest(spark, source_dir, wh)
        return [("bronze", table) for table in jobs.LAYER_TABLE.values()]

    def silver():
        jobs.store_silver(wh, raw("vital_readings"))
        return [("silver", "cleaned_vitals")]

    def promoted():
        jobs.promote(wh, {name: raw(name) for name in jobs.PROMOTED})
        return [("silver", jobs.LAYER_TABLE[name]) for name in jobs.PROMOTED]

    def gold():
        history = stored("silver", "history").drop("processed_at")
        wh.write(summary.patient_summary(stored("silver", "cleaned_vitals"), history), "gold", "patient_summary")
        return [("gold", "patient_summary")]

    def matches():
        jobs.store_matches(
            wh, stored("silver", "imaging"), read_table(spark, source_dir, "image_embeddings"),
            read_table(spark, source_dir, "diagnosis_candidates"), stored("gold", "patient_summary"))
        return [("results", "ranked_matches"), ("results", "matches")]

    def notes():
        jobs.soap_note_generation(
            spark, source_dir, spec=models.writer, gold=stored("gold", "patient_summary"), fresh=True)
        return [("results", "notes")]

    def verdicts():
        batch = review.judge_inputs(stored("results", "notes"), stored("gold", "patient_summary"))
        jobs.store_verdicts(wh, batch, models.judge)
        return [("results", "verdicts")]

    def as_text(df: DataFrame, *columns: str) -> DataFrame:
        return df.withColumns({c: F.col(c).cast("string") for c in columns})

    def corrections():
        queue = review.correction_queue(as_text(stored("results", "verdicts"), "overall_score"), stored("results", "notes"))
        jobs.store_corrections(wh, queue, models.corrector)
        return [("results", "corrections")]

    def runs():
        tracked = tracking.all_runs(
            stored("gold", "patient_summary"), stored("results", "matches"),
            as_text(stored("results", "notes"), "tokens_used"),
            as_text(stored("results", "verdicts"), "overall_score", "confidence"))
        wh.write(tracking.run_table(tracked), "results", "runs")
        wh.write(tracking.metric_rows(tracked), "results", "run_metrics")
        return [("results", "runs"), ("results", "run_metrics")]

    try:
        stage("bronze_ingest", bronze)
        stage("silver_vitals_refine", silver)
        stage("silver_promote", promoted)
        stage("gold_patient_summary", gold)
        stage("diagnosis_matching", matches)
        stage("soap_note_generation", notes)
        stage("judge_evaluation", verdicts)
        stage("correction_summary", corrections)
        stage("experiment_tracking", runs)
    finally:
        rows = spark.createDataFrame(log, "stage string, outcome string, seconds double, row_count bigint, figures map<string,double>")
        wh.write(rows, "results", "run_log")
    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLES_AT_ONCE = 4


def export_layers(spark: SparkSession, wh: Warehouse, target: str,
                  tables: list[tuple[str, str]]) -> DataFrame:
    """Copy each (layer, table) to `target/<layer>/<table>` as Parquet; rows and columns per table.

    A rerun replaces each exported dataset. Counts are taken from the exported
    files, so they describe what a consumer will read. A few tables are copied at
    the same time, so that small ones fill the cores which large ones leave idle.
    """
    def export(entry: tuple[str, str]) -> DataFrame:
        layer, table = entry
        df = wh.read(spark, layer, table)
        path = f"{target.rstrip('/')}/{layer}/{table}"
        df.write.mode("overwrite").parquet(path)
        exported = spark.read.parquet(path)
        return exported.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count",
            F.lit(len(exported.columns)).cast("int").alias("column_count"),
        )

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        return _union(list(pool.map(inheritable_thread_target(spark)(export), tables)))


def layer_parquet_export(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Run the pipeline, then export every table it wrote (by default to the warehouse's export folder)."""
    wh = session_warehouse(spark, source_dir)
    written = full_run(spark, source_dir).select("layer", "table_name").collect()
    tables = [(r["layer"], r["table_name"]) for r in written] + [("results", "run_log")]
    return export_layers(spark, wh, target or f"{wh.root}/_export", tables)
