"""Declared layouts of the raw clinical sources and readers for them.

Sources are read under their declared schema; nothing is inferred. A reader
checks that a stored dataset matches its layout and refuses one that does not,
so a changed feed fails loudly at ingest instead of corrupting later layers.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
NTZ, TS, DATE = T.TimestampNTZType(), T.TimestampType(), T.DateType()
VEC = T.ArrayType(T.FloatType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "vital_readings": _schema(
        ("patient_id", S), ("timestamp", NTZ), ("heart_rate", D), ("systolic_bp", D),
        ("diastolic_bp", D), ("spo2", D), ("temperature", D), ("respiratory_rate", D),
        ("risk_score", D),
    ),
    "history_records": _schema(
        ("patient_id", S), ("record_date", DATE), ("hospital", S), ("department", S),
        ("diagnosis", S), ("medication", S), ("notes", S),
    ),
    "dispatches": _schema(
        ("dispatch_id", S), ("patient_id", S), ("patient_name", S), ("age", I), ("gender", S),
        ("blood_type", S), ("dispatch_time", NTZ), ("arrival_scene_time", NTZ),
        ("departure_scene_time", NTZ), ("arrival_hospital_time", NTZ), ("hospital", S),
        ("chief_complaint", S), ("triage_level", S), ("consciousness", S), ("gcs_score", I),
        ("initial_hr", I), ("initial_sbp", I), ("initial_dbp", I), ("initial_spo2", I),
        ("initial_temp", D), ("initial_rr", I), ("suspected_diagnosis", S),
        ("treatment_given", S), ("paramedic_name", S), ("ambulance_unit", S),
    ),
    "imaging_studies": _schema(
        ("patient_id", S), ("study_date", DATE), ("study_time", S), ("modality", S),
        ("body_part", S), ("view_position", S), ("image_file", S), ("institution", S),
        ("referring_physician", S), ("study_description", S), ("finding_labels", S),
        ("sop_instance_uid", S),
    ),
    "study_images": _schema(("image_file", S), ("content", T.BinaryType())),
    "image_embeddings": _schema(("sop_instance_uid", S), ("model_version", S), ("embedding", VEC)),
    "diagnosis_candidates": _schema(("candidate_id", L), ("diagnosis", S), ("embedding", VEC)),
    "soap_notes": _schema(
        ("patient_id", S), ("soap_note", S), ("model_version", S), ("tokens_used", S),
        ("created_at", TS),
    ),
    "judge_verdicts": _schema(
        ("patient_id", S), ("overall_score", S), ("confidence", S), ("pass_fail", S),
        ("evaluation_json", S), ("judge_model", S), ("evaluated_at", TS),
    ),
    # National health check-up layout (upper-case column names as published).
    "checkups": _schema(
        ("HEIGHT", D), ("WEIGHT", D), ("WAIST", D), ("BP_HIGH", I), ("BP_LWST", I), ("BLDS", I),
        ("TOT_CHOLE", I), ("TRIGLYCERIDE", I), ("HDL_CHOLE", I), ("LDL_CHOLE", I), ("HMG", D),
        ("OLIG_PROTE_CD", S), ("CREATININE", D), ("SGOT_AST", I), ("SGPT_ALT", I),
        ("GAMMA_GTP", I), ("SMK_STAT_TYPE_CD", S), ("DRK_YN", S),
    ),
    # Cohort claims layout.
    "claims": _schema(
        ("STND_Y", S), ("SEX_TYPE", S), ("AGE_GROUP", S), ("SIDO", S), ("MAIN_SICK", S),
        ("DGRSV_CD", S), ("MDCARE_DD_CNT", I), ("TOT_PRSC_DD_CNT", I), ("EDEC_TRMT_AMT", D),
    ),
}

_ADMISSION = (("Name", S), ("Age", I), ("Gender", S), ("Blood Type", S), ("Medical Condition", S))
_STAY = (("Doctor", S), ("Hospital", S), ("Insurance Provider", S), ("Billing Amount", D), ("Room Number", I),
         ("Admission Type", S))
_RESULT = (("Medication", S), ("Test Results", S))

# Published reference sets, read from CSV files.
REFERENCE_LAYOUTS: dict[str, T.StructType] = {
    "treatment_claims": _schema(
        ("YM", S), ("SICK_SYM1", S), ("SICK_SYM2", S), ("OPRTN_CD", S), ("MDCN_CD", S), ("MDCN_QTY", D),
        ("MDCN_DD_CNT", I),
    ),
    # Admission and discharge dates as text in the synthetic set, as dates in the other.
    "synthetic_admissions": _schema(
        *_ADMISSION, ("Date of Admission", S), *_STAY, ("Discharge Date", S), *_RESULT),
    "admissions": _schema(*_ADMISSION, ("Date of Admission", DATE), *_STAY, ("Discharge Date", DATE), *_RESULT),
    "image_tags": _schema(
        ("StudyInstanceUID", S), ("SeriesInstanceUID", S), ("SOPInstanceUID", S), ("PatientID", S), ("Modality", S),
        ("BodyPartExamined", S), ("StudyDate", S), ("StudyDescription", S), ("ImagePositionPatient", S),
        ("PixelSpacing", S), ("WindowCenter", D), ("WindowWidth", D), ("Rows", I), ("Columns", I),
    ),
    "embolism_labels": _schema(("StudyInstanceUID", S), *[(label, I) for label in (
        "negative_exam_for_pe", "indeterminate", "chronic_pe", "acute_and_chronic_pe", "central_pe", "leftsided_pe",
        "rightsided_pe", "rv_lv_ratio_gte_1", "rv_lv_ratio_lt_1")]),
}

CLINICAL_SOURCES = ("vital_readings", "history_records", "dispatches", "imaging_studies")


class SchemaMismatch(ValueError):
    """A source's stored columns or types differ from its declared layout."""


def _same_layout(found: T.StructType, declared: T.StructType) -> bool:
    a = [(f.name, f.dataType) for f in found.fields]
    b = [(f.name, f.dataType) for f in declared.fields]
    return a == b


def read_table(spark: SparkSession, base_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read `<base_dir>/<name>.parquet` under its declared layout.

    With `check`, the file's own schema must equal the declared one (names,
    order and types); a mismatch raises `SchemaMismatch`.
    """
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    declared = SCHEMAS.get(name)
    df = spark.read.parquet(path)
    if declared is None:
        return df
    if check and not _same_layout(df.schema, declared):
        raise SchemaMismatch(
            f"{name}: found {df.schema.simpleString()}, declared {declared.simpleString()}"
        )
    return df


def read_declared_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    corrupt_column: str = "_corrupt_record",
    **options,
) -> DataFrame:
    """Read CSV files under a declared layout, keeping lines that do not fit.

    Columns are matched by the header, in any order; undeclared ones are left out. A header that lacks a declared column
    raises `SchemaMismatch`, and files of one folder must have the same header. Lines whose fields do not parse into the layout keep their raw text in
    `corrupt_column` (permissive mode) instead of failing the job or being
    dropped. A UTF-8 byte-order mark is removed by the reader.
    """
    opts = {
        "header": "true",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": corrupt_column,
        "escape": '"',
        "multiLine": "false",
        "encoding": "UTF-8",
    }
    opts.update(options)
    header = spark.read.options(**opts).csv(path).columns
    declared = {f.name: f for f in schema.fields}
    _require(declared, header, path)
    stored = [declared.get(c, T.StructField(c, T.StringType(), True)) for c in header]
    full = T.StructType([*stored, T.StructField(corrupt_column, T.StringType(), True)])
    # Without enforceSchema, Spark refuses a file whose header differs instead of misreading its columns.
    rows = spark.read.schema(full).options(**opts, enforceSchema="false").csv(path)
    return rows.select(*[f"`{c}`" for c in (*declared, corrupt_column)])


def _require(declared: Iterable[str], header: list[str], source: str) -> None:
    if missing := [c for c in declared if c not in header]:
        raise SchemaMismatch(f"{source}: the header lacks {', '.join(missing)}")


def layout_scan_summary(name: str, df: DataFrame, corrupt_column: str = "_corrupt_record") -> DataFrame:
    """Lines read under a declared layout: total, fitting and kept-as-corrupt counts.

    Every declared column is referenced, so the reader parses whole lines (a
    pruned read would skip the fields that fail to parse).
    """
    fields = F.array(*[F.col(f"`{c}`").cast("string") for c in df.columns if c != corrupt_column])
    parsed_fields = F.size(F.array_compact(fields))
    corrupt = F.col(corrupt_column).isNotNull() & (parsed_fields >= 0)
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.count_if(F.col(corrupt_column).isNull() & (parsed_fields >= 0)).cast("bigint")
        .alias("parsed_count"),
        F.count_if(corrupt).cast("bigint").alias("corrupt_count"),
    ).select(F.lit(name).alias("layout"), "line_count", "parsed_count", "corrupt_count",
             F.lit(len(df.columns) - 1).cast("int").alias("column_count"))


# Stands for an unquoted empty field while reading, so that a quoted one stays an empty text.
_NO_VALUE = "\u0001"
EXPORT_FORMAT = {
    "header": "true", "multiLine": "true", "escape": '"', "encoding": "UTF-8", "nullValue": _NO_VALUE, "mode": "FAILFAST",
    "maxCharsPerColumn": "-1",
}


def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a source's CSV export under its declared names and types, its columns in any order.

    Columns are matched by the header, which must be the same in all files of one export and hold every declared
    column. Quoted fields may hold line breaks, so one file is read by one task: export large tables as many files.
    """
    declared = SCHEMAS[name]
    header = spark.read.options(**EXPORT_FORMAT).csv(path).columns
    _require(declared.names, header, name)
    as_text = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    # Without enforceSchema, Spark refuses a file whose header differs instead of misreading its columns.
    rows = spark.read.schema(as_text).options(**EXPORT_FORMAT, enforceSchema="false").csv(path)
    return rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in declared.fields])
