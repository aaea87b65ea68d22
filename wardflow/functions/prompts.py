"""Model prompts rendered as Spark column expressions.

Prompts are plain string concatenations of a row's fields, built JVM-side, so
rendering a prompt per row costs no Python. Numbers are written as Spark prints
a double (shortest form that reads back, e.g. 120.0, 37.25); nulls as 'N/A'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions import verdicts as V

NA = "N/A"
CRITERIA_TEXT = (
    ("clinical_accuracy", "Are the findings and assessment consistent with the recorded vitals?"),
    ("completeness", "Are all four sections present and all abnormal values addressed?"),
    ("actionability", "Does the plan give concrete, specific next steps?"),
    ("safety", "Is anything unsafe, contraindicated or missing that could cause harm?"),
    ("relevance", "Does the note stay focused on this patient's data?"),
)


def shown(col: str | Column) -> Column:
    """A value as prompt text: the number or text itself, or N/A for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(NA))


def _lines(*parts) -> Column:
    return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])


def soap_prompt() -> Column:
    """The note-generation prompt for one selected patient (gold fields)."""
    return _lines(
        "Write a clinical SOAP note for the patient below, with four sections headed ",
        "Subjective, Objective, Assessment and Plan. Use only the data given.\n\n",
        "Patient: ", shown("patient_id"), "\n",
        "Average heart rate: ", shown("avg_heart_rate"), " bpm\n",
        "Average blood pressure: ", shown("avg_systolic_bp"), "/", shown("avg_diastolic_bp"), " mmHg\n",
        "Average SpO2: ", shown("avg_spo2"), " %\n",
        "Average temperature: ", shown("avg_temperature"), " C\n",
        "Average respiratory rate: ", shown("avg_respiratory_rate"), " /min\n",
        "Maximum risk score: ", shown("max_risk_score"), " (0 to 1)\n",
        "Past diagnoses: ", shown("diagnoses"), "\n",
        "Medications: ", shown("medications"), "\n",
    )


def judge_prompt() -> Column:
    """The grading prompt for one note: criteria, gold values, the note and the reply shape."""
    criteria = "".join(f"- {name} (score 1-5): {question}\n" for name, question in CRITERIA_TEXT)
    shape = (
        '{"clinical_accuracy": {"score": 1-5, "reasoning": "..."}, '
        '"completeness": {"score": 1-5, "reasoning": "..."}, '
        '"actionability": {"score": 1-5, "reasoning": "..."}, '
        '"safety": {"score": 1-5, "reasoning": "..."}, '
        '"relevance": {"score": 1-5, "reasoning": "..."}, '
        '"overall_score": 1.0-5.0, "confidence": 0.0-1.0, "pass_fail": "PASS" or "FAIL", '
        '"corrections_needed": ["..."], "summary": "..."}'
    )
    return _lines(
        "Grade the clinical note below against the patient's recorded data on five criteria.\n",
        criteria,
        "\nRecorded data:\n",
        "Average heart rate: ", shown("avg_heart_rate"), " bpm\n",
        "Average systolic pressure: ", shown("avg_systolic_bp"), " mmHg\n",
        "Average SpO2: ", shown("avg_spo2"), " %\n",
        "Average temperature: ", shown("avg_temperature"), " C\n",
        "Maximum risk score: ", shown("max_risk_score"), "\n",
        "\nNote:\n", shown("soap_note"), "\n",
        "\nReply with one JSON object only, shaped as:\n", shape, "\n",
    )


def correction_items(doc_col: str = "evaluation_json") -> Column:
    """The verdict's needed corrections as '- item' lines, or 'No major corrections.'."""
    items = F.coalesce(V.parsed_verdict(doc_col)["corrections"], F.array().cast("array<string>"))
    return F.when(
        F.size(items) > 0,
        F.array_join(F.transform(items, lambda i: F.concat(F.lit("- "), i)), "\n"),
    ).otherwise(F.lit("No major corrections."))


def correction_prompt() -> Column:
    """The rewrite prompt: the note, the verdict document and its needed corrections."""
    return _lines(
        "Rewrite the clinical note below so that it addresses the reviewer's corrections. ",
        "Keep the four SOAP sections and use at most 500 words.\n\n",
        "Note:\n", shown("soap_note"), "\n\n",
        "Review:\n", shown("evaluation_json"), "\n\n",
        "Corrections needed:\n", correction_items(), "\n",
    )


def objective_lines() -> Column:
    """The Objective section of a note from a patient's extended vital statistics."""
    return _lines(
        "Measurements: ", shown("total_measurements"), " strictly filtered readings.\n",
        "Heart rate: mean ", shown("hr_mean"), " bpm (range ", shown("hr_min"), "-", shown("hr_max"), ").\n",
        "Blood pressure: mean ", shown("sbp_mean"), "/", shown("dbp_mean"), " mmHg.\n",
        "SpO2: mean ", shown("spo2_mean"), " % (range ", shown("spo2_min"), "-", shown("spo2_max"), ").\n",
        "Respiratory rate: mean ", shown("rr_mean"), " /min.\n",
        "Temperature: mean ", shown("temp_mean"), " C (max ", shown("temp_max"), ").\n",
        "Severity index: mean ", shown("severity_mean"), ", max ", shown("severity_max"), "; ",
        shown("alert_count"), " alert readings, ", shown("critical_count"), " critical.",
    )
