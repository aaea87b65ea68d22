"""Model-graded review of clinical notes: verdicts, rubric, queue and uplift.

Verdict documents are parsed JVM-side (VARIANT), never in Python. Every job
here is a projection, a grouped aggregate or an equi-join on patient_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import verdicts as V
from wardflow.operators.ordering import global_position

PASS_MARK = 4.0
RUBRIC_PASS_PERCENT = 60.0


def verdict_parse(verdicts: DataFrame) -> DataFrame:
    """Score, confidence, verdict, corrections and status of each verdict document."""
    return verdicts.select(
        "patient_id", "evaluated_at", "judge_model",
        V.parsed_verdict("evaluation_json").alias("v"),
    ).select("patient_id", "evaluated_at", "judge_model", "v.*")


def judge_score_stats(parsed: DataFrame) -> DataFrame:
    """Verdict and failure counts; mean score with failures as parsed (0 when unreadable),
    and the mean over successful verdicts."""
    return parsed.agg(
        F.count(F.lit(1)).alias("verdict_count"),
        F.count_if(F.col("status") == "error").alias("failed_count"),
        F.coalesce(F.avg("overall_score"), F.lit(0.0)).alias("mean_score"),
        F.avg(F.when(F.col("status") == "ok", F.col("overall_score"))).alias("mean_score_ok"),
    )


def rubric_columns(doc_col: Column | str = "evaluation_json") -> list[Column]:
    """total, max_total, percent, mean_score and verdict over the five criteria."""
    doc = V.parse(doc_col)
    obj = V.is_object(doc)
    pairs = [V.criterion_score(doc, c) for c in V.CRITERIA]
    complete = obj
    for s, _ in pairs:
        complete = complete & s.isNotNull()
    total = sum((s for s, _ in pairs[1:]), pairs[0][0])
    max_total = sum((m for _, m in pairs[1:]), pairs[0][1])
    percent = F.round(F.try_divide(total * 100.0, max_total), 1)
    ok = F.coalesce(complete, F.lit(False))
    return [
        F.when(ok, total).alias("total"),
        F.when(ok, max_total).alias("max_total"),
        F.when(ok, percent).alias("percent"),
        F.when(ok, total / len(V.CRITERIA)).alias("mean_score"),
        F.when(ok, F.when(percent >= RUBRIC_PASS_PERCENT, "PASS").otherwise("FAIL")).alias(
            "verdict"
        ),
    ]


def rubric_rollup(verdicts: DataFrame) -> DataFrame:
    """Per verdict row: the five criterion scores rolled up."""
    return verdicts.select("patient_id", "evaluated_at", *rubric_columns())


def correction_uplift(before: DataFrame, after: DataFrame | None = None) -> DataFrame:
    """Rubric score before and after correction, per patient.

    With two tables, `before` and `after` are each patient's verdicts before
    and after correction, and the latest of each is compared. With one table,
    the patient's earliest verdict is 'before' and the latest 'after', and the
    patient needs at least two verdicts. Ties on evaluated_at go by the
    document text.
    """
    def rolled(df: DataFrame) -> DataFrame:
        return df.select(
            "patient_id",
            F.struct("evaluated_at", "evaluation_json").alias("_at"),
            F.struct(*rubric_columns()).alias("_r"),
        )

    if after is None:
        per = rolled(before).groupBy("patient_id").agg(
            F.count(F.lit(1)).alias("_n"),
            F.min_by("_r", "_at").alias("b"),
            F.max_by("_r", "_at").alias("a"),
        ).filter(F.col("_n") >= 2)
    else:
        b = rolled(before).groupBy("patient_id").agg(F.max_by("_r", "_at").alias("b"))
        a = rolled(after).groupBy("patient_id").agg(F.max_by("_r", "_at").alias("a"))
        per = b.join(a, "patient_id")
    both = per.filter(F.col("b.total").isNotNull() & F.col("a.total").isNotNull())
    return both.select(
        "patient_id",
        F.col("b.total").alias("before_total"),
        F.col("a.total").alias("after_total"),
        (F.col("a.total") - F.col("b.total")).alias("delta_points"),
        F.col("b.percent").alias("before_percent"),
        F.col("a.percent").alias("after_percent"),
        F.round(F.col("a.percent") - F.col("b.percent"), 1).alias("delta_percent"),
    )


def correction_queue(verdicts: DataFrame, notes: DataFrame, pass_mark: float = PASS_MARK) -> DataFrame:
    """Verdicts scored below the pass mark, paired with their patient's notes, lowest first.

    The score is the stored overall_score text read as a number. Positions are
    assigned over a distributed sort (see `global_position`).
    """
    scored = verdicts.select(
        "patient_id",
        V.text_number("overall_score").alias("overall_score"),
        "evaluation_json",
        "evaluated_at",
    ).filter(F.col("overall_score") < pass_mark)
    paired = scored.join(notes.select("patient_id", "soap_note", "created_at"), "patient_id")
    order = [
        F.col("overall_score").asc(), F.col("patient_id").asc(), F.col("evaluated_at").asc(),
        F.col("created_at").asc(), F.col("soap_note").asc(), F.col("evaluation_json").asc(),
    ]
    positioned = global_position(paired, order, "queue_position")
    return positioned.select(
        "queue_position", "patient_id", "overall_score", "evaluation_json", "soap_note",
        "evaluated_at", "created_at",
    )


JUDGE_INPUT_COLUMNS = (
    "patient_id", "soap_note", "created_at", "avg_heart_rate", "avg_systolic_bp", "avg_spo2",
    "avg_temperature", "max_risk_score",
)


def judge_inputs(notes: DataFrame, gold: DataFrame, limit: int = 50) -> DataFrame:
    """The judge's batch: notes paired with their patient's gold vitals, first `limit` rows."""
    g = gold.select(
        "patient_id", "avg_heart_rate", "avg_systolic_bp", "avg_spo2", "avg_temperature",
        "max_risk_score",
    )
    joined = notes.select("patient_id", "soap_note", "created_at").join(g, "patient_id")
    return joined.orderBy(
        F.col("patient_id").asc_nulls_first(), F.col("created_at").asc_nulls_first(),
        F.col("soap_note").asc_nulls_first(),
    ).limit(limit).select(*JUDGE_INPUT_COLUMNS)


def verdict_numeric_fields(verdicts: DataFrame) -> DataFrame:
    """One metric row per top-level numeric or boolean field of each verdict document."""
    fields = verdicts.select(
        "patient_id", "evaluated_at", F.explode(V.numeric_fields("evaluation_json"))
    )
    return fields.select(
        "patient_id", "evaluated_at",
        F.concat(F.lit("judge_"), F.col("key")).alias("metric_name"),
        F.col("value").alias("metric_value"),
    )


# Keywords that assign a needed correction to a rubric criterion, checked in
# this order on the lower-cased text; the first criterion with a hit wins.
CORRECTION_KEYWORDS = {
    "safety": ("safety", "unsafe", "allerg", "contraindicat", "interaction", "overdose", "harm"),
    "clinical_accuracy": (
        "accura", "incorrect", "wrong", "error", "dose", "dosage", "diagnos", "misinterpret",
        "inconsistent",
    ),
    "completeness": ("missing", "incomplete", "omit", "include", "add ", "lacks", "absent"),
    "actionability": ("plan", "follow-up", "follow up", "monitor", "specific", "action", "refer"),
    "relevance": ("relevan", "unnecessary", "redundant", "focus", "extraneous"),
}


def correction_category(text: Column) -> Column:
    lower = F.lower(text)
    expr = None
    for category, words in CORRECTION_KEYWORDS.items():
        hit = None
        for w in words:
            cond = F.locate(w, lower) > 0
            hit = cond if hit is None else hit | cond
        expr = F.when(hit, category) if expr is None else expr.when(hit, category)
    return expr.otherwise("other")


def correction_categories(verdicts: DataFrame, pass_mark: float = PASS_MARK) -> DataFrame:
    """Per low-scoring patient and criterion category: how many corrections were asked for.

    A verdict is low-scoring when its parsed score is below the pass mark. Each
    needed-correction item is assigned to the first criterion whose keywords it
    contains, else 'other'.
    """
    parsed = verdict_parse(verdicts).filter(F.col("overall_score") < pass_mark)
    items = parsed.select("patient_id", F.explode("corrections").alias("item"))
    return items.groupBy("patient_id", correction_category(F.col("item")).alias("category")).agg(
        F.count(F.lit(1)).alias("item_count")
    )


def note_export(notes: DataFrame) -> DataFrame:
    """One text document per non-empty note, headed by its patient."""
    kept = notes.filter(F.col("soap_note").isNotNull() & (F.col("soap_note") != ""))
    header = F.concat(F.lit("Patient: "), F.coalesce(F.col("patient_id"), F.lit("N/A")))
    text = F.concat(header, F.lit("\n" + "=" * 60 + "\n\n"), F.col("soap_note"))
    return kept.select("patient_id", text.alias("text"))


def write_note_documents(docs: DataFrame, path: str) -> None:
    """Write exported notes as JSON lines, non-ASCII text unescaped."""
    docs.write.mode("overwrite").option("encoding", "UTF-8").json(path)
