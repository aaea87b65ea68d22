"""Options that reproduce the original behaviour: dedup key without patient, inverted trend."""

from datetime import datetime

from pyspark.sql import functions as F

from wardflow.operators import refine, summary

COLS = ("patient_id string, timestamp timestamp_ntz, heart_rate double, systolic_bp double, "
        "diastolic_bp double, spo2 double, temperature double, respiratory_rate double, risk_score double")


def test_dedup_key_with_and_without_patient(spark):
    t = datetime(2026, 1, 1, 8, 0)
    # Made-up readings of two patients that share time, HR and SBP.
    raw = spark.createDataFrame([
        ("M00001", t, 80.0, 120.0, 80.0, 97.0, 36.6, 16.0, None),
        ("M00002", t, 80.0, 120.0, 70.0, 96.0, 36.7, 18.0, None),
        ("M00001", t, 80.0, 120.0, 80.0, 97.0, 36.6, 16.0, None),
    ], COLS)
    assert refine.refine_vitals(raw).count() == 2
    merged = refine.refine_vitals(raw, keys=("timestamp", "heart_rate", "systolic_bp")).collect()
    assert len(merged) == 1 and merged[0].diastolic_bp == 70.0


def test_trend_sign_and_original_inverted(spark):
    rows = [("M00001", datetime(2026, 1, 1, 8, i), 80.0, 140.0 - 2 * i, 80.0, 97.0, 36.6, 16.0, 0.0)
            for i in range(10)]
    silver = spark.createDataFrame(rows, COLS)
    got = summary.vital_trend(silver).first()
    assert got.trend == "falling" and got.sbp_delta == -18.0 and got.readings_used == 10
    inverted = summary.vital_trend(silver, newest_minus_oldest=False).first()
    assert inverted.trend == "rising"
