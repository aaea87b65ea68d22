"""The pipeline's jobs: each reads the raw sources under a folder and returns its result.

Every job takes `(spark, source_dir)`, where `source_dir` holds one Parquet
dataset per raw source (`<name>.parquet`). Jobs that the pipeline stores write
their table into the session warehouse (under `spark.checkpoint.dir`) and
return the stored rows, so the result is read from files, not recomputed.
"""

from __future__ import annotations

import secrets
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardflow.functions import offline_models, prompts
from wardflow.operators import (
    forecast, imaging, inference, matching, outcomes, patients, profiling, refine, release, review, summary, synthetic, tracking,
)
from wardflow.operators import priors as prior_ops
from wardflow.plans import registry
from wardflow.plans.journal import journal
from wardflow.plans.warehouse import Warehouse, observed, session_warehouse
from wardflow.sources.tables import CLINICAL_SOURCES, read_export, read_table
from wardflow.streaming import vitals as vitals_stream
from wardflow.streaming.store import ReadingStore

# Table names of each source in the bronze and silver layers.
LAYER_TABLE = {
    "vital_readings": "vitals",
    "history_records": "history",
    "dispatches": "dispatches",
    "imaging_studies": "imaging",
}


def _src(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_table(spark, source_dir, name)


# ---------------------------------------------------------------- bronze

def bronze_ingest(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Write the four clinical sources to bronze, stamped, and count rows per source.

    Sources are read under their declared layouts; a mismatch stops the
    ingest before anything is written. Layers that are missing are created first.
    """
    wh = wh or session_warehouse(spark, source_dir)
    wh.create_layers(spark)
    sources = {n: _src(spark, source_dir, n) for n in CLINICAL_SOURCES}
    stored = {
        n: wh.write(refine.stamp(df), "bronze", LAYER_TABLE[n]) for n, df in sources.items()
    }
    counts = reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
           .select(F.lit(n).alias("table_name"), "row_count") for n, df in stored.items()],
    )
    return counts.withColumn(
        "total_rows", F.sum("row_count").over(Window.partitionBy()).cast("bigint")
    )


def load_exports(spark: SparkSession, exports: dict[str, str], wh: Warehouse) -> DataFrame:
    """Load the CSV export at each source's path into bronze; control totals per source and column.

    Every header is checked before anything is written.
    """
    sources = {name: read_export(spark, path, name) for name, path in exports.items()}
    parts = []
    for name, rows in sources.items():
        stored = wh.write(refine.stamp(rows), "bronze", LAYER_TABLE[name])
        totals = profiling.control_totals(stored.drop("processed_at"))
        parts.append(totals.select(F.lit(name).alias("table_name"), *totals.columns))
    return reduce(DataFrame.unionByName, parts)


def table_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, columns and column names of every bronze table."""
    wh = session_warehouse(spark, source_dir)
    bronze_ingest(spark, source_dir, wh)
    return profiling.table_inventory(
        {n: wh.read(spark, "bronze", LAYER_TABLE[n]) for n in CLINICAL_SOURCES}
    )


# ---------------------------------------------------------------- silver

def clean_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean, scored and deduplicated readings, for reports that store nothing."""
    return refine.stamp(refine.refine_vitals(_src(spark, source_dir, "vital_readings")))


def store_silver(wh: Warehouse, raw: DataFrame) -> DataFrame:
    """Store the cleaned readings; the cleaning funnel is counted as they are written."""
    stage = refine.cleaning_stage()
    seen, read = observed(raw, rows_in=F.count(F.lit(1)), removed_null=F.count_if(stage == "null"),
                          removed_outlier=F.count_if(stage == "outlier"))
    kept, written = observed(refine.stamp(refine.refine_vitals(seen)), rows_out=F.count(F.lit(1)))

    def funnel() -> dict:
        n = read() | written()
        return n | {"removed_duplicate": n["rows_in"] - n["removed_null"] - n["removed_outlier"] - n["rows_out"]}

    return wh.write(kept, "silver", "cleaned_vitals", funnel)


def silver_readings(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """`clean_readings` stored as the silver table."""
    wh = wh or session_warehouse(spark, source_dir)
    return store_silver(wh, _src(spark, source_dir, "vital_readings"))


def silver_vitals_refine(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_readings(spark, source_dir)


def rejected_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings silver cleaning removes, each with its first failed rule, stored apart."""
    rejected = refine.rejected_readings(_src(spark, source_dir, "vital_readings"))
    return session_warehouse(spark, source_dir).write(rejected, "silver", "rejected_vitals")


def cleaning_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return refine.cleaning_funnel(_src(spark, source_dir, "vital_readings"))


def risk_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary.risk_distribution(clean_readings(spark, source_dir))


def promote(wh: Warehouse, sources: dict[str, DataFrame]) -> DataFrame:
    """Store each source in silver unchanged but for a fresh stamp; rows per source."""
    parts = []
    for name, rows in sources.items():
        stored = wh.write(refine.stamp(rows), "silver", LAYER_TABLE[name])
        parts.append(
            stored.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    return reduce(DataFrame.unionByName, parts)


PROMOTED = ("history_records", "dispatches", "imaging_studies")


def silver_promote(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy history, dispatches and imaging to silver unchanged, stamped; rows per table."""
    return promote(session_warehouse(spark, source_dir), {n: _src(spark, source_dir, n) for n in PROMOTED})


def dispatch_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the dispatch feed into the silver dispatch table keyed by dispatch_id."""
    return refine.upsert_dispatches(
        session_warehouse(spark, source_dir), _src(spark, source_dir, "dispatches")
    )


def refine_emergency(spark: SparkSession, source_dir: str) -> DataFrame:
    out = refine.refine_emergency(_src(spark, source_dir, "dispatches"))
    return session_warehouse(spark, source_dir).write(out, "silver", "emergency_refined")


def refine_history(spark: SparkSession, source_dir: str) -> DataFrame:
    out = refine.refine_history(_src(spark, source_dir, "history_records"))
    return session_warehouse(spark, source_dir).write(out, "silver", "history_refined")


def strict_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings within the strict ranges, with severity and alert flag, for reports that store nothing."""
    return refine.refine_vitals_strict(_src(spark, source_dir, "vital_readings"))


def strict_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """`strict_rows` stored in silver."""
    return session_warehouse(spark, source_dir).write(strict_rows(spark, source_dir), "silver", "vitals_refined")


def refine_vitals_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    return strict_readings(spark, source_dir)


def severity_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary.severity_distribution(spark, strict_rows(spark, source_dir))


def patient_vital_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    out = summary.patient_vital_profile(strict_rows(spark, source_dir))
    return session_warehouse(spark, source_dir).write(out, "gold", "patient_vital_summary")


# ---------------------------------------------------------------- gold

def gold_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The readings and history aggregated per patient, for reports that store nothing."""
    return summary.patient_summary(clean_readings(spark, source_dir), _src(spark, source_dir, "history_records"))


def gold_summary(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Silver readings and history aggregated per patient, stored as the gold table."""
    wh = wh or session_warehouse(spark, source_dir)
    silver = silver_readings(spark, source_dir, wh)
    gold = summary.patient_summary(silver, _src(spark, source_dir, "history_records"))
    return wh.write(gold, "gold", "patient_summary")


def gold_patient_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold_summary(spark, source_dir)


def inference_selection(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    return summary.top_risk_patients(gold_rows(spark, source_dir), n)


def history_lists_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary.history_lists_distinct(_src(spark, source_dir, "history_records"))


def vital_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary.vital_trend(clean_readings(spark, source_dir))


def admission_vs_stable(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary.admission_vs_stable(clean_readings(spark, source_dir))


def vital_priors(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary.vital_priors(clean_readings(spark, source_dir))


# ---------------------------------------------------------------- imaging

def first_study_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = gold_rows(spark, source_dir)
    return matching.first_study_lookup(gold, _src(spark, source_dir, "imaging_studies"))


def clinical_context(spark: SparkSession, source_dir: str) -> DataFrame:
    gold = gold_rows(spark, source_dir)
    return matching.clinical_context(gold, _src(spark, source_dir, "imaging_studies"))


def candidate_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return matching.candidate_ranking(
        _src(spark, source_dir, "image_embeddings"), _src(spark, source_dir, "diagnosis_candidates")
    )


def store_matches(wh: Warehouse, studies: DataFrame, embeddings: DataFrame, candidates: DataFrame,
                  gold: DataFrame) -> DataFrame:
    """Store each imaging patient's best match, and one nested document per patient with the best candidates."""
    ranked = wh.write(matching.ranked_matches(studies, embeddings, candidates, gold), "results", "ranked_matches")
    matching.match_documents(ranked).write.mode("overwrite").json(f"{wh.root}/_documents/match_documents")
    return wh.write(ranked.select(*matching.MATCH_COLUMNS), "results", "matches")


def diagnosis_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best candidate per patient's first study, stored with one nested document per patient."""
    return store_matches(
        session_warehouse(spark, source_dir), _src(spark, source_dir, "imaging_studies"),
        _src(spark, source_dir, "image_embeddings"), _src(spark, source_dir, "diagnosis_candidates"),
        gold_rows(spark, source_dir),
    )


# ---------------------------------------------------------------- notes and verdicts

def verdict_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return review.verdict_parse(_src(spark, source_dir, "judge_verdicts"))


def judge_score_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return review.judge_score_stats(review.verdict_parse(_src(spark, source_dir, "judge_verdicts")))


def rubric_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return review.rubric_rollup(_src(spark, source_dir, "judge_verdicts"))


def correction_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    return review.correction_uplift(_src(spark, source_dir, "judge_verdicts"))


def correction_queue(spark: SparkSession, source_dir: str) -> DataFrame:
    return review.correction_queue(
        _src(spark, source_dir, "judge_verdicts"), _src(spark, source_dir, "soap_notes")
    )


def judge_inputs(spark: SparkSession, source_dir: str, limit: int = 50) -> DataFrame:
    gold = gold_rows(spark, source_dir)
    return review.judge_inputs(_src(spark, source_dir, "soap_notes"), gold, limit)


def verdict_numeric_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return review.verdict_numeric_fields(_src(spark, source_dir, "judge_verdicts"))


def correction_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return review.correction_categories(_src(spark, source_dir, "judge_verdicts"))


def note_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-empty note as a document headed by its patient, also written as JSON."""
    docs = review.note_export(_src(spark, source_dir, "soap_notes"))
    path = f"{session_warehouse(spark, source_dir).root}/_documents/note_documents"
    review.write_note_documents(docs, path)
    return spark.read.schema(docs.schema).json(path)


# ---------------------------------------------------------------- profiles

def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    names = (*CLINICAL_SOURCES, "image_embeddings", "diagnosis_candidates", "soap_notes",
             "judge_verdicts", "checkups", "claims")
    return profiling.profile_union(
        profiling.null_profile, {n: _src(spark, source_dir, n) for n in names}
    )


def describe_table(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ("vital_readings", "dispatches", "checkups", "claims")
    return profiling.profile_union(
        profiling.describe_table, {n: _src(spark, source_dir, n) for n in names}
    )


def output_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of stored notes, diagnosis matches and judge evaluations."""
    matches = matching.diagnosis_matching(
        _src(spark, source_dir, "imaging_studies"),
        _src(spark, source_dir, "image_embeddings"),
        _src(spark, source_dir, "diagnosis_candidates"),
    )
    parts = [
        ("notes", _src(spark, source_dir, "soap_notes")),
        ("matches", matches),
        ("evaluations", _src(spark, source_dir, "judge_verdicts")),
    ]
    return reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
           .select(F.lit(n).alias("output"), "row_count") for n, df in parts],
    )


# ---------------------------------------------------------------- tracked runs

def _matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return matching.diagnosis_matching(
        _src(spark, source_dir, "imaging_studies"),
        _src(spark, source_dir, "image_embeddings"),
        _src(spark, source_dir, "diagnosis_candidates"),
    )


def _all_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return tracking.all_runs(
        gold_rows(spark, source_dir), _matches(spark, source_dir),
        _src(spark, source_dir, "soap_notes"), _src(spark, source_dir, "judge_verdicts"),
    )


def gold_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return tracking.metric_rows(tracking.gold_runs(gold_rows(spark, source_dir)))


def match_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return tracking.entry_rows(tracking.match_runs(_matches(spark, source_dir)))


def note_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return tracking.entry_rows(
        tracking.note_runs(_src(spark, source_dir, "soap_notes")), time_column="created_at"
    )


def judge_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return tracking.entry_rows(
        tracking.judge_runs(_src(spark, source_dir, "judge_verdicts")), time_column="evaluated_at"
    )


def experiment_tracking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every stage's runs as a run table and a long metric view; return the run table."""
    wh = session_warehouse(spark, source_dir)
    runs = _all_runs(spark, source_dir).checkpoint(eager=True)
    wh.write(tracking.metric_rows(runs), "results", "run_metrics")
    return wh.write(tracking.run_table(runs), "results", "runs")


def experiment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return tracking.experiment_report(_all_runs(spark, source_dir))


def run_metric_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return tracking.metric_listing(_all_runs(spark, source_dir))


# ---------------------------------------------------------------- model stages

def batch_model_predict(spark: SparkSession, source_dir: str,
                        spec: inference.ModelSpec = inference.NOTE_SECTIONS) -> DataFrame:
    """Every stored note through a text model; a run that stopped goes on with the notes not yet answered."""
    wh = session_warehouse(spark, source_dir)
    with journal(spark, wh, "note_predictions") as replies:
        out = inference.batch_predict(_src(spark, source_dir, "soap_notes"), "soap_note", spec, journal=replies)
        return wh.write(out, "results", "note_predictions")


def text_embedding(spark: SparkSession, source_dir: str,
                   spec: inference.ModelSpec = inference.TEXT_ENCODER) -> DataFrame:
    out = inference.text_embedding(_src(spark, source_dir, "diagnosis_candidates"), spec)
    return session_warehouse(spark, source_dir).write(out, "results", "candidate_vectors")


def image_embedding(spark: SparkSession, source_dir: str,
                    spec: inference.ModelSpec = inference.IMAGE_ENCODER) -> DataFrame:
    """Encode each study's image file."""
    out = inference.image_embedding(
        _src(spark, source_dir, "imaging_studies"), _src(spark, source_dir, "study_images"), spec)
    return session_warehouse(spark, source_dir).write(out, "results", "image_vectors")


def soap_note_generation(spark: SparkSession, source_dir: str, n: int = 100,
                         spec: inference.ModelSpec = inference.NOTE_WRITER,
                         per_second: float | None = None, gold: DataFrame | None = None,
                         fresh: bool = False) -> DataFrame:
    """Draft notes for the selected patients not yet stored, append them, return their notes.

    A restart skips patients whose note by this model is already stored, so no patient is
    sent to the same model twice. `fresh` replaces the notes table instead.
    """
    wh = session_warehouse(spark, source_dir)
    gold = gold if gold is not None else gold_rows(spark, source_dir)
    chosen = summary.top_risk_patients(gold, n)
    todo = chosen
    if not fresh and wh.exists(spark, "results", "notes"):
        done = wh.read(spark, "results", "notes").where(F.col("model_version") == spec.name).select("patient_id")
        todo = chosen.join(done, chosen["patient_id"].eqNullSafe(done["patient_id"]), "left_anti")
    with journal(spark, wh, "notes", part=NOTES_PER_COMMIT) as replies:
        notes = inference.generate_notes(todo, spec, per_second, journal=replies).select(*NOTE_COLUMNS)
        stored = wh.write(notes, "results", "notes") if fresh else wh.append(notes, "results", "notes")
    if fresh:
        return stored
    stored = stored.where(F.col("model_version") == spec.name)
    ids = chosen.select("patient_id")
    return stored.join(ids, stored["patient_id"].eqNullSafe(ids["patient_id"]), "left_semi")


NOTES_PER_COMMIT = 50  # language models are slow: replies are stored after so many notes
NOTE_COLUMNS = ("patient_id", "soap_note", "model_version", "tokens_used", "status", "created_at")


def judge_evaluation(spark: SparkSession, source_dir: str,
                     spec: inference.ModelSpec = inference.JUDGE) -> DataFrame:
    """Grade the judge batch and store the verdicts with their mean scores."""
    return store_verdicts(session_warehouse(spark, source_dir), judge_inputs(spark, source_dir), spec)


def store_verdicts(wh: Warehouse, inputs: DataFrame, spec: inference.ModelSpec) -> DataFrame:
    """Grade notes and store the verdicts; mean scores are gathered as they are written."""
    with journal(inputs.sparkSession, wh, "verdicts", part=NOTES_PER_COMMIT) as replies:
        ok = F.col("status") == "ok"
        graded, means = observed(
            inference.grade_notes(inputs, spec, journal=replies),
            mean_score=F.avg(F.when(ok, F.col("overall_score")).otherwise(0.0)),  # failures count as 0
            mean_score_of_successful=F.avg(F.when(ok, F.col("overall_score"))))
        return wh.write(graded, "results", "verdicts", means)


def correction_summary(spark: SparkSession, source_dir: str,
                       spec: inference.ModelSpec = inference.CORRECTOR) -> DataFrame:
    """Rewrite every queued low-scoring note; an empty queue stores an empty typed table."""
    return store_corrections(session_warehouse(spark, source_dir), correction_queue(spark, source_dir), spec)


def store_corrections(wh: Warehouse, queue: DataFrame, spec: inference.ModelSpec) -> DataFrame:
    with journal(queue.sparkSession, wh, "corrections", part=NOTES_PER_COMMIT) as replies:
        return wh.write(inference.correct_notes(queue, spec, journal=replies), "results", "corrections")


def soap_prompt_render(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    selected = summary.top_risk_patients(gold_rows(spark, source_dir), n)
    return selected.select("patient_id", prompts.soap_prompt().alias("prompt"))


def judge_prompt_render(spark: SparkSession, source_dir: str) -> DataFrame:
    return judge_inputs(spark, source_dir).select(
        "patient_id", "created_at", prompts.judge_prompt().alias("prompt")
    )


def correction_prompt_render(spark: SparkSession, source_dir: str) -> DataFrame:
    return correction_queue(spark, source_dir).select(
        "queue_position", "patient_id", prompts.correction_prompt().alias("prompt")
    )


def objective_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    profile = summary.patient_vital_profile(strict_rows(spark, source_dir))
    return profile.select("patient_id", prompts.objective_lines().alias("objective"))


# ---------------------------------------------------------------- streams

def followed_readings(spark: SparkSession, source_dir: str) -> ReadingStore:
    """The store of streamed readings, with all files of the feed that have arrived."""
    store = ReadingStore(f"{session_warehouse(spark, source_dir).root}/_streams/readings")
    return vitals_stream.follow(spark, source_dir, store)


def vitals_stream_refine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The streamed silver readings, newly arrived files included."""
    return followed_readings(spark, source_dir).readings(spark)


def vitals_alert_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alerts of the streamed readings, newly arrived files included."""
    return followed_readings(spark, source_dir).alerts(spark)


def gold_vitals_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vital averages and risk figures per patient of the streamed readings, newly arrived files included."""
    return followed_readings(spark, source_dir).patients(spark)


# ---------------------------------------------------------------- synthetic cohorts

PATIENTS = 10_000  # in a synthetic cohort unless asked otherwise

PROFILE_COLUMNS = ("patient_id", "age", "gender", "bmi", "condition")


def synth_patients(spark: SparkSession, source_dir: str, n: int = PATIENTS, seed: int = 42) -> DataFrame:
    """A stored table of n synthetic profiles; no source table is read."""
    profiles = synthetic.synth_patients(spark, n, seed).select(*PROFILE_COLUMNS)
    return session_warehouse(spark, source_dir).write(profiles, "bronze", "synthetic_profiles")


def synth_vitals_chain(spark: SparkSession, source_dir: str, n: int = PATIENTS, seed: int = 42) -> DataFrame:
    return synthetic.synth_vitals_chain(synthetic.synth_patients(spark, n, seed), seed=seed)


def synthetic_cohort(spark: SparkSession, source_dir: str, n: int = PATIENTS, seed: int = 42,
                     t0: str = "2026-01-01 00:00:00") -> DataFrame:
    """Profiles and sampled readings of a synthetic cohort; the readings replace the bronze vitals.

    The chain is stored once and both the readings and the acceptance rate
    are read from it.
    """
    wh = session_warehouse(spark, source_dir)
    patients = synthetic.synth_patients(spark, n, seed)
    wh.write(patients.select(*PROFILE_COLUMNS), "bronze", "synthetic_profiles")
    chain = wh.write(synthetic.synth_vitals_chain(patients, seed=seed), "bronze", "synthetic_chain")
    readings = refine.stamp(synthetic.cohort_readings(chain, t0))
    stored = wh.write(readings, "bronze", "vitals")
    return stored.drop("processed_at")


def clinical_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One stored clinical profile per strictly profiled patient."""
    dispatches = _src(spark, source_dir, "dispatches")
    history = _src(spark, source_dir, "history_records")
    out = summary.clinical_profile(
        summary.patient_vital_profile(strict_rows(spark, source_dir)),
        dispatches, refine.refine_history(history),
    )
    return session_warehouse(spark, source_dir).write(out, "gold", "clinical_profile")


def population_priors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priors from check-ups and claims read under their declared layouts; stored as one document."""
    priors = prior_ops.population_priors(
        _src(spark, source_dir, "checkups"), _src(spark, source_dir, "claims")
    )
    wh = session_warehouse(spark, source_dir)
    stored = wh.write(priors, "results", "population_priors")
    wh.write(prior_ops.priors_document(stored), "results", "population_priors_document")
    return stored


def add_population_year(wh: Warehouse, year: int, checkups: DataFrame, claims: DataFrame) -> DataFrame:
    """Merge one year's check-ups and claims into the stored priors, without reading earlier years again.

    Each year's counts and sketches are stored; a year that is given again replaces its own.
    """
    spark, states = checkups.sparkSession, {}
    for table, new in (("checkup_states", prior_ops.checkup_state(checkups)), ("claim_states", prior_ops.claim_counts(claims))):
        new = new.withColumn("year", F.lit(year))
        if wh.exists(spark, "results", table):
            new = wh.read(spark, "results", table).where(F.col("year") != year).unionByName(new)
        states[table] = wh.write(new, "results", table)
    return wh.write(prior_ops.priors_of_states(*states.values()), "results", "population_priors")


# ---------------------------------------------------------------- model registry

def model_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the note, matching and judge models with their output counts; move 'staging'."""
    def counted(category: str, metric: str, df: DataFrame, model: str, size: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("metric_value")).select(
            F.lit(category).alias("model_category"), F.lit(metric).alias("metric_name"),
            "metric_value",
            F.create_map(F.lit("model"), F.lit(model), F.lit("size"), F.lit(size),
                         F.lit("source"), F.lit(source_dir)).alias("settings"),
        )

    outputs = reduce(DataFrame.unionByName, [
        counted("llm_soap", "total_notes_generated", _src(spark, source_dir, "soap_notes"),
                inference.NOTE_WRITER.name, "1500 tokens"),
        counted("multimodal_clip", "total_matches", _matches(spark, source_dir),
                "cosine_candidate_match", "128 dims"),
        counted("llm_judge", "total_evaluations", _src(spark, source_dir, "judge_verdicts"),
                inference.JUDGE.name, "1500 tokens"),
    ])
    out = registry.register_models(spark, session_warehouse(spark, source_dir), outputs)
    return out.select("model_category", "metric_name", "metric_value", "version", "alias")


def image_preprocess(spark: SparkSession, source_dir: str, images: str) -> DataFrame:
    """Tensors of the studies' images, whose files lie in the folder `images`."""
    return imaging.preprocess_studies(_src(spark, source_dir, "imaging_studies"), images)


IMAGE_READER = inference.ModelSpec("image_statistics", offline_models.image_statistics_reader())


def image_findings(spark: SparkSession, source_dir: str, images: str,
                   spec: inference.ModelSpec = IMAGE_READER) -> DataFrame:
    """Findings, box and confidence per study, from its image in the folder `images` and the patient's clinical context."""
    wh = session_warehouse(spark, source_dir)
    studies = _src(spark, source_dir, "imaging_studies").groupBy("sop_instance_uid").agg(
        *[F.min(c).alias(c) for c in ("image_file", "patient_id", "modality")])
    context = clinical_context(spark, source_dir).select(
        F.col("patient_id").alias("_pid"), "clinical_context"
    )
    # Studies meet their context before their pictures, which are large.
    known = studies.join(context, F.col("patient_id").eqNullSafe(F.col("_pid")), "left").select(
        "sop_instance_uid", "image_file", "modality",
        F.coalesce("clinical_context", F.lit("N/A")).alias("clinical_context"))
    rows = imaging.with_pixels(known, images)
    return wh.write(imaging.analyse_images(rows, spec), "results", "image_findings")


def alert_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return summary.alert_reason_counts(clean_readings(spark, source_dir))


# ---------------------------------------------------------------- care over time

def alert_episodes(spark: SparkSession, source_dir: str, gap_minutes: int = 30) -> DataFrame:
    return outcomes.alert_episodes(clean_readings(spark, source_dir), gap_minutes)


def dispatch_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return outcomes.dispatch_outcomes(_src(spark, source_dir, "dispatches"))


def handover_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return outcomes.handover_risk(_src(spark, source_dir, "dispatches"), clean_readings(spark, source_dir))


def note_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return outcomes.note_model_comparison(
        _src(spark, source_dir, "soap_notes"), _src(spark, source_dir, "judge_verdicts")
    )


def run_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return tracking.run_overview(_all_runs(spark, source_dir))


def deidentified_release(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Store research copies of the four clinical tables; return the history copy.

    Give the same secret again to keep patients' keys across releases. Without one, a new random secret is used and
    forgotten, so this release can't be linked to any other.
    """
    wh = session_warehouse(spark, source_dir)
    secret = secret or secrets.token_hex(32)
    copies = {
        name: wh.write(release.released(_src(spark, source_dir, name), columns, secret), "results", f"release_{name}")
        for name, columns in release.RELEASED.items()
    }
    return copies["history_records"]


# ---------------------------------------------------------------- patients across sources

def unified_patient_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the six patient tables with each row's patient_key; return one row per key with its rows per table."""
    wh = session_warehouse(spark, source_dir)
    keyed = {}
    for name in patients.COUNTS:
        rows = _src(spark, source_dir, name)
        keyed[name] = wh.write(rows.withColumn("patient_key", patients.patient_key("patient_id")), "silver", f"keyed_{name}")
    return patients.patient_index(keyed)


def patient_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return every patient's diagnoses, ambulance runs, studies and alert episodes in order of time."""
    timeline = patients.patient_timeline(
        _src(spark, source_dir, "history_records"), _src(spark, source_dir, "dispatches"),
        _src(spark, source_dir, "imaging_studies"), alert_episodes(spark, source_dir))
    return session_warehouse(spark, source_dir).write(timeline, "gold", "patient_timeline")


PATIENT_TABLES = (*patients.COUNTS, "study_images", "image_embeddings")


def erase_patients(spark: SparkSession, source_dir: str, ids: DataFrame) -> DataFrame:
    """Store the eight source tables without the patients in `ids` (a column patient_id); rows removed per table.

    Their rows also go from every table of the silver, gold and results layers. Repeating a run gives the same tables.
    Versions that the tables had before, journals of model replies and stores of streamed readings still hold the
    patients: remove those by the deployment's own retention, and let streams start anew from the stored tables.
    """
    wh = session_warehouse(spark, source_dir)
    tables = {name: _src(spark, source_dir, name) for name in PATIENT_TABLES}
    listed = ids.select("patient_id").distinct().checkpoint()
    counts = []
    for name, rows in patients.erased(tables, listed).items():
        after = wh.write(refine.stamp(rows), "bronze", LAYER_TABLE.get(name, name)).count()
        before = tables[name].count()
        counts.append((name, before, before - after, after))
    keys = listed.select(patients.patient_key("patient_id").alias("patient_key")).distinct()
    for layer in ("silver", "gold", "results"):
        for table in wh.tables(spark, layer):
            rows = wh.read(spark, layer, table)
            if "patient_id" in rows.columns and not patients.without_patients(rows, keys, "left_semi").isEmpty():
                wh.write(patients.without_patients(rows, keys), layer, table)
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def deterioration_forecast(spark: SparkSession, source_dir: str, cutoff: str = "2026-03-01 00:00:00") -> DataFrame:
    """Learn from readings before the cutoff whether the next hour brings an alert, and forecast it for later hours.

    The model is stored in the warehouse's folder `_models`.
    """
    hours = forecast.patient_hours(clean_readings(spark, source_dir)).checkpoint()
    path = f"{session_warehouse(spark, source_dir).root}/_models/deterioration/{uuid.uuid4().hex}"
    return forecast.forecast(hours, forecast.train(hours, cutoff, path), cutoff)


def registered_model_scoring(spark: SparkSession, source_dir: str, models: Warehouse, category: str,
                             alias: str = "staging") -> DataFrame:
    """Every stored note through the model version that an alias of the registry in `models` names."""
    version, spec = registry.load_model(spark, models, category, alias)
    wh = session_warehouse(spark, source_dir)
    with journal(spark, wh, f"scores_{category}") as replies:
        scored = inference.batch_predict(_src(spark, source_dir, "soap_notes"), "soap_note", spec, journal=replies)
        rows = scored.select("patient_id", "input_text", F.lit(version).alias("model_version"), "result", "status", "error")
        return wh.write(rows, "results", f"scores_{category}")
