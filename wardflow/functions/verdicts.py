"""Reading judge verdict documents with Spark's semi-structured VARIANT type.

A verdict is parsed once per row with `try_parse_json`; invalid or cut-off
text becomes null instead of failing the job. Field types are checked with
`schema_of_variant`, so a quoted number, a boolean and a real number are told
apart exactly as the document wrote them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPE_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")

# A cast alone would also take type suffixes and hexadecimal numbers.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

END_MARK = "end of the document"

CRITERIA = ("clinical_accuracy", "completeness", "actionability", "safety", "relevance")


def parse(col: Column | str) -> Column:
    """The document as a VARIANT, or null when the whole text is not one valid JSON value.

    The parser stops after the first value, so the text is read as the first element of a list that ends in a mark:
    whatever follows the value makes the list invalid, ends it before the mark or moves the mark.
    """
    c = F.col(col) if isinstance(col, str) else col
    listed = F.try_parse_json(F.concat(F.lit("["), c, F.lit(f',"{END_MARK}"]')))
    return F.when(F.try_variant_get(listed, "$[1]", "string") == END_MARK, field(listed, "$[0]"))


def is_object(doc: Column) -> Column:
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT<"), F.lit(False))


def field(doc: Column, path: str) -> Column:
    """The value at a JSON path as a VARIANT (null when absent)."""
    return F.try_variant_get(doc, path, "variant")


def type_of(value: Column) -> Column:
    return F.schema_of_variant(value)


def is_number(value: Column) -> Column:
    t = type_of(value)
    checks = [t.startswith(p) for p in NUMERIC_TYPE_PREFIXES]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def lenient_number(value: Column) -> Column:
    """A JSON number, or a JSON string holding a number (spaces around allowed); else null."""
    as_text = F.trim(F.try_variant_get(value, "$", "string"))
    return (
        F.when(is_number(value), F.try_variant_get(value, "$", "double"))
        .when(type_of(value) == "STRING", text_number(as_text))
    )


def text_number(col: Column | str) -> Column:
    """A text column read as a number, spaces around allowed; other text is null."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def has_key(doc: Column, key: str) -> Column:
    """True when the object has `key`, whatever its value (JSON null included)."""
    return F.coalesce(field(doc, f"$.{key}").isNotNull(), F.lit(False))


def parsed_verdict(doc_col: Column | str) -> Column:
    """Struct of overall_score, confidence, pass_fail, corrections and status.

    For a JSON object: scores from numbers or numeric strings (else 0), the
    verdict string as written (else 'UNKNOWN'), corrections when a list of
    strings (else empty), status 'error' when the object has an error key.
    Anything else gives 0, 0, 'UNKNOWN', empty, 'error'.
    """
    doc = parse(doc_col)
    obj = is_object(doc)
    pf = field(doc, "$.pass_fail")
    corr = field(doc, "$.corrections_needed")
    listed = F.try_variant_get(corr, "$", "array<string>")
    corrections = F.when(
        (type_of(corr) == "ARRAY<STRING>") & F.forall(listed, lambda c: c.isNotNull()), listed
    )
    empty = F.array().cast("array<string>")
    return F.struct(
        F.when(obj, F.coalesce(lenient_number(field(doc, "$.overall_score")), F.lit(0.0)))
        .otherwise(F.lit(0.0)).alias("overall_score"),
        F.when(obj, F.coalesce(lenient_number(field(doc, "$.confidence")), F.lit(0.0)))
        .otherwise(F.lit(0.0)).alias("confidence"),
        F.when(obj & (type_of(pf) == "STRING"), F.try_variant_get(pf, "$", "string"))
        .otherwise(F.lit("UNKNOWN")).alias("pass_fail"),
        F.when(obj, F.coalesce(corrections, empty)).otherwise(empty).alias("corrections"),
        F.when(obj & ~has_key(doc, "error"), F.lit("ok")).otherwise(F.lit("error")).alias("status"),
    )


def numeric_fields(doc_col: Column | str) -> Column:
    """Map of each top-level number or boolean field to its value as a double.

    Booleans give 1 and 0; strings, nulls, lists and objects are left out.
    Non-objects give an empty map.
    """
    doc = parse(doc_col)
    as_map = F.when(is_object(doc), F.try_variant_get(doc, "$", "map<string,variant>"))
    kept = F.map_filter(
        as_map, lambda k, v: is_number(v) | (type_of(v) == "BOOLEAN")
    )
    return F.transform_values(
        kept,
        lambda k, v: F.when(type_of(v) == "BOOLEAN",
                            F.try_variant_get(v, "$", "boolean").cast("double"))
        .otherwise(F.try_variant_get(v, "$", "double")),
    )


def criterion_score(doc: Column, name: str) -> tuple[Column, Column]:
    """(score, max) of one rubric criterion: numeric score, numeric max defaulting to 5."""
    crit = field(doc, f"$.{name}")
    score = field(crit, "$.score")
    mx = field(crit, "$.max")
    score_v = F.when(
        (type_of(crit).startswith("OBJECT<")) & is_number(score),
        F.try_variant_get(score, "$", "double"),
    )
    max_v = F.when(is_number(mx), F.try_variant_get(mx, "$", "double")).otherwise(F.lit(5.0))
    return score_v, max_v
