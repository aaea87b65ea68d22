"""Model stages: batch prediction, encoders, note generation, grading and correction.

Each stage renders its model input JVM-side, sends rows to the model in Arrow
batches (see `models.call_model`) and turns the replies into typed rows. Replies
that fail become rows with their error text. With a `journal` (see
`wardflow.plans.journal`), replies are stored as they come. Reply documents are read back
with the same JVM-side verdict parser the review jobs use.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions import offline_models, prompts
from wardflow.functions import verdicts as V
from wardflow.functions.numeric import round_half_up
from wardflow.operators.models import ModelSpec, call_model

FILTERED = "[Content filtered]"

NOTE_SECTIONS = ModelSpec("note_sections", offline_models.note_sections())
TEXT_ENCODER = ModelSpec("hashed_text_128", offline_models.hashed_text_encoder(128, 256))
IMAGE_ENCODER = ModelSpec("byte_histogram_128", offline_models.byte_histogram_encoder(128))
NOTE_WRITER = ModelSpec(
    "template_note_writer", offline_models.template_note_writer(),
    {"max_tokens": 1500, "temperature": 0.3},
)
JUDGE = ModelSpec("rule_judge", offline_models.rule_judge(), {"max_tokens": 1500, "temperature": 0.1})
CORRECTOR = ModelSpec(
    "template_corrector", offline_models.template_corrector(), {"max_tokens": 800, "temperature": 0.2}
)


def _replies(rows: DataFrame, spec: ModelSpec, inputs: list[str], result: str, read: Callable[[object], tuple],
             journal=None, per_second: float | None = None, tasks: int | None = None) -> DataFrame:
    """`rows` with the model's `reply`, through a journal if one is given."""
    ask = lambda some: call_model(some, spec, inputs, result, read, per_second, tasks)
    return journal.answer(rows, inputs, spec, ask) if journal else ask(rows)


def batch_predict(df: DataFrame, input_col: str, spec: ModelSpec = NOTE_SECTIONS, key_col: str = "patient_id",
                  journal=None) -> DataFrame:
    """Every row through a text model: result and status 'ok', or error text.

    A model that takes tables gets the columns `key_col` and input_text; another one gets the text.
    """
    inputs = [key_col, "input_text"] if spec.takes_tables else ["input_text"]
    rows = df.select(key_col, F.col(input_col).alias("input_text"))
    found = _replies(rows, spec, inputs, "result string", lambda r: (None if r is None else str(r),), journal)
    return found.select(key_col, "input_text", "reply.result", status("reply.error"), "reply.error")


def status(error: str) -> Column:
    return F.when(F.col(error).isNull(), "ok").otherwise("error").alias("status")


def _vector(value) -> tuple[list[float]]:
    return ([float(v) for v in value],)


def text_embedding(candidates: DataFrame, spec: ModelSpec = TEXT_ENCODER, journal=None) -> DataFrame:
    """Each candidate diagnosis encoded by the text encoder; a failure keeps its message."""
    rows = candidates.select("candidate_id", "diagnosis")
    found = _replies(rows, spec, ["diagnosis"], "embedding array<float>", _vector, journal)
    return found.select("candidate_id", "diagnosis", "reply.embedding", "reply.error")


def image_embedding(studies: DataFrame, images: DataFrame, spec: ModelSpec = IMAGE_ENCODER) -> DataFrame:
    """One vector per distinct study uid from the bytes of its image file.

    `images` holds one row per file: image_file and content.
    """
    distinct = studies.groupBy("sop_instance_uid").agg(F.min("image_file").alias("image_file"))
    files = distinct.join(images.select("image_file", "content"), "image_file", "left")
    encoded = call_model(files.where("content is not null"), spec, ["content"], "embedding array<float>", _vector)
    lacking = files.where("content is null").select(
        "sop_instance_uid", "image_file", F.lit(spec.name).alias("model_version"),
        F.lit(None).cast("array<float>").alias("embedding"),
        F.when(F.col("image_file").isNull(), "missing").otherwise("error").alias("status"),
        F.when(F.col("image_file").isNotNull(), "file not found").alias("error"))
    return encoded.select(
        "sop_instance_uid", "image_file", F.lit(spec.name).alias("model_version"), "reply.embedding",
        status("reply.error"), "reply.error").unionByName(lacking)


CALLING_TASKS = 8  # tasks that call a model at the same time


def _text_and_tokens(reply) -> tuple[str | None, int]:
    text, tokens = reply if isinstance(reply, tuple) else (reply, 0)
    return (None, 0) if text is None or str(text) == "" else (str(text), int(tokens or 0))


def _note_text(text: str) -> Column:
    """The reply's text, or what stands for a failed or empty one."""
    return F.when(F.col("reply.error").isNotNull(), F.concat(F.lit("Error: "), "reply.error")).otherwise(
        F.coalesce(text, F.lit(FILTERED)))


def _note_status(text: str) -> Column:
    return F.when(F.col("reply.error").isNotNull(), "error").when(F.col(text).isNull(), "filtered").otherwise("ok").alias("status")


def generate_notes(selected: DataFrame, spec: ModelSpec = NOTE_WRITER, per_second: float | None = None,
                   tasks: int = CALLING_TASKS, journal=None) -> DataFrame:
    """One SOAP note per selected patient; filtered and failed calls recorded as rows."""
    rows = selected.select("patient_id", prompts.soap_prompt().alias("prompt"))
    found = _replies(rows, spec, ["prompt"], "text string, tokens bigint", _text_and_tokens, journal, per_second, tasks)
    return found.select(
        "patient_id", _note_text("reply.text").alias("soap_note"), F.lit(spec.name).alias("model_version"),
        F.coalesce("reply.tokens", F.lit(0)).cast("bigint").alias("tokens_used"), _note_status("reply.text"),
        F.current_timestamp().alias("created_at"))


def error_document(reason: str) -> str:
    return json.dumps({"error": reason, "overall_score": 0.0, "confidence": 0.0})


def _verdict_document(reply) -> tuple[str]:
    try:
        ok = isinstance(json.loads(reply), dict)
    except (TypeError, ValueError):
        ok = False
    return (reply if ok else error_document("reply is not a JSON object"),)


def grade_notes(inputs: DataFrame, spec: ModelSpec = JUDGE, per_second: float | None = None,
                tasks: int = CALLING_TASKS, journal=None) -> DataFrame:
    """One verdict per judge input row, the reply kept when it is a JSON object."""
    rows = inputs.select("patient_id", prompts.judge_prompt().alias("prompt"))
    found = _replies(rows, spec, ["prompt"], "document string", _verdict_document, journal, per_second, tasks)
    failed = F.to_json(F.struct(F.col("reply.error").alias("error"), F.lit(0.0).alias("overall_score"),
                                F.lit(0.0).alias("confidence")))
    graded = found.select("patient_id", F.coalesce("reply.document", failed).alias("evaluation_json"))
    parsed = graded.select("patient_id", "evaluation_json",
                           V.parsed_verdict("evaluation_json").alias("v"))
    return parsed.select(
        "patient_id", F.col("v.overall_score").alias("overall_score"),
        F.col("v.confidence").alias("confidence"), F.col("v.pass_fail").alias("pass_fail"),
        "evaluation_json", F.lit(spec.name).alias("judge_model"), F.col("v.status").alias("status"),
        F.current_timestamp().alias("evaluated_at"),
    )


def correct_notes(queue: DataFrame, spec: ModelSpec = CORRECTOR, journal=None) -> DataFrame:
    """A rewritten note per queue row with a confidence adjusted from the verdict.

    confidence = min(1, (score / 5 + confidence) / 2), rounded half up to 3
    decimals, from the verdict as parsed; 0 when the call failed.
    """
    v = V.parsed_verdict("evaluation_json")
    rows = queue.select(
        "patient_id", prompts.correction_prompt().alias("prompt"),
        v["overall_score"].cast("double").alias("s"), v["confidence"].cast("double").alias("c"),
    )
    found = _replies(rows, spec, ["prompt"], "text string, tokens bigint", _text_and_tokens, journal)
    replies = found.select("patient_id", "s", "c", _note_text("reply.text").alias("summary"), _note_status("reply.text"))
    adjusted = F.least(
        F.lit(1.0),
        (F.coalesce(F.col("s"), F.lit(0.0)) / 5.0 + F.coalesce(F.col("c"), F.lit(0.0))) / 2.0,
    )
    return replies.select(
        "patient_id", "summary",
        F.when(F.col("status") == "error", F.lit(0.0)).otherwise(round_half_up(adjusted, 3))
        .alias("confidence"),
        "status", F.current_timestamp().alias("processed_at"),
    )
