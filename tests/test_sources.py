"""Source reading: declared layouts, CSV exports with a byte-order mark and quoted commas."""

import datetime as dt

import pytest

from wardflow.operators.profiling import control_totals
from wardflow.sources.tables import SchemaMismatch, read_export, read_table


HISTORY_EXPORT = (  # made up for the test: another column order, quoted commas, quotes and line breaks
    "notes,hospital,patient_id,record_date,department,diagnosis,medication\n"
    '"said ""no"",\r\nthen left",서울병원,M00017,2026-01-05,내과,,""\n'
)


@pytest.mark.parametrize("mark", ["", "\ufeff"])
def test_export_columns_are_matched_by_name(spark, tmp_path, mark):
    (tmp_path / "a.csv").write_text(mark + HISTORY_EXPORT, encoding="utf-8", newline="")
    row = read_export(spark, str(tmp_path), "history_records").first()
    assert tuple(row) == ("M00017", dt.date(2026, 1, 5), "서울병원", "내과", None, "", 'said "no",\r\nthen left')


def test_export_with_a_missing_or_different_header_is_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("patient_id,notes\na,b\n")
    with pytest.raises(SchemaMismatch, match="record_date"):
        read_export(spark, str(tmp_path), "history_records")
    (tmp_path / "a.csv").write_text(HISTORY_EXPORT, encoding="utf-8")
    (tmp_path / "b.csv").write_text("patient_id,hospital,notes,record_date,department,diagnosis,medication\na,b,c,,,,\n")
    with pytest.raises(Exception):
        read_export(spark, str(tmp_path), "history_records").collect()


def test_control_totals(spark):
    rows = spark.createDataFrame([(1.5, "가나", None), (float("nan"), None, None), (None, "", None)], "a double, b string, c date")
    assert {r[0]: tuple(r[1:]) for r in control_totals(rows).collect()} == {
        "a": (3, 1, 1.5), "b": (3, 1, 2.0), "c": (3, 3, None)}


def test_read_table_refuses_changed_layout(spark, tmp_path):
    spark.createDataFrame([("M00001", 1)], "patient_id string, heart_rate int").write.parquet(
        str(tmp_path / "vital_readings.parquet")
    )
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "vital_readings")
