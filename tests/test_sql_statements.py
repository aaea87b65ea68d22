"""Each job equals its plain SQL statement, run by DuckDB over the same raw tables."""

import pytest

from tests.helpers import assert_same_rows, duck
from wardflow.operators.statements import statement
from wardflow.plans import jobs

CASES = {
    "silver_readings": (jobs.silver_vitals_refine, ["vital_readings"]),
    "cleaning_funnel": (jobs.cleaning_funnel, ["vital_readings"]),
    "gold_patient_summary": (jobs.gold_patient_summary, ["vital_readings", "history_records"]),
    "history_lists_distinct": (jobs.history_lists_distinct, ["history_records"]),
    "risk_distribution": (jobs.risk_distribution, ["vital_readings"]),
    "refine_emergency": (jobs.refine_emergency, ["dispatches"]),
    "refine_history": (jobs.refine_history, ["history_records"]),
    "strict_readings": (jobs.refine_vitals_strict, ["vital_readings"]),
    "patient_vital_profile": (jobs.patient_vital_profile, ["vital_readings"]),
    "severity_distribution": (jobs.severity_distribution, ["vital_readings"]),
    "vital_trend": (jobs.vital_trend, ["vital_readings"]),
    "inference_selection": (jobs.inference_selection, ["vital_readings", "history_records"]),
    "admission_vs_stable": (jobs.admission_vs_stable, ["vital_readings"]),
    "rejected_readings": (jobs.rejected_readings, ["vital_readings"]),
    "alert_reason_counts": (jobs.alert_reason_counts, ["vital_readings"]),
    "first_study_lookup": (jobs.first_study_lookup, ["vital_readings", "history_records", "imaging_studies"]),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, data_root, folder, name):
    job, tables = CASES[name]
    source = f"{data_root}/{folder}"
    cols, rows = duck(source, tables, statement(name))
    assert_same_rows(job(spark, source), cols, rows)
