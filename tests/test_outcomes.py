"""Episodes, ambulance intervals, handover, note models, run overview and research copies on small tables made up for the tests."""

import datetime as dt
import hashlib
import hmac

from wardflow.operators import outcomes, release
from wardflow.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 3, 1, 23, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def reading(patient, minutes, hr=80.0, spo2=97.0, temp=36.6, risk=0.0, sbp=120.0):
    return (patient, None if minutes is None else at(minutes), hr, sbp, 70.0, spo2, temp, 16.0, None, risk)


SILVER = ("patient_id string, timestamp timestamp_ntz, heart_rate double, systolic_bp double, diastolic_bp double, "
          "spo2 double, temperature double, respiratory_rate double, severity_index double, risk_score double")


def test_episodes_join_across_midnight_and_split_after_the_gap(spark):
    silver = spark.createDataFrame([
        reading("a", 0, spo2=85.0, risk=0.3), reading("a", 30, hr=130.0, risk=0.2),  # exactly the gap
        reading("a", 45), reading("a", 60, temp=39.0, risk=0.1), reading("a", 61 + 30, hr=121.0, risk=0.2),
        reading(None, 5, hr=140.0), reading(None, 6, hr=140.0), reading("a", None, hr=140.0),
    ], SILVER)
    rows = {(r[0], r[1]): tuple(r[2:]) for r in outcomes.alert_episodes(silver).collect()}
    assert rows == {
        ("a", at(0)): (at(60), 3, 0.3, ["spo2", "heart_rate", "temperature"]),
        ("a", at(91)): (at(91), 1, 0.2, ["heart_rate"]),
        (None, at(5)): (at(6), 2, 0.0, ["heart_rate"]),
    }


def dispatches(spark, rows):
    fields = [f.name for f in SCHEMAS["dispatches"].fields]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS["dispatches"])


def test_interval_percentiles_count_copies_once(spark):
    runs = [{"dispatch_id": f"d{i}", "hospital": "h", "triage_level": "2" if i % 2 else " 2 - Emergent",
             "dispatch_time": at(0), "arrival_scene_time": at(i)} for i in range(1, 11)]
    runs += [runs[0], {"dispatch_id": "x", "hospital": "h", "triage_level": "2"},
             {"dispatch_id": "y", "hospital": None, "triage_level": "12"}]
    rows = {tuple(r[:3]): tuple(r[3:]) for r in outcomes.dispatch_outcomes(dispatches(spark, runs)).collect()}
    assert rows["h", 2, "response"] == (11, 10, 5, 9, 10)
    assert rows["h", 2, "total"] == (11, 0, None, None, None)
    assert rows[None, None, "scene"] == (1, 0, None, None, None)
    assert len(rows) == 8


def test_handover_takes_the_first_reading_within_a_day(spark):
    scene = {"patient_id": "a", "initial_hr": 80, "initial_sbp": 120, "initial_spo2": 97}
    runs = dispatches(spark, [
        {**scene, "dispatch_id": "1", "arrival_hospital_time": at(0)},
        {**scene, "dispatch_id": "2", "arrival_hospital_time": at(100), "initial_hr": None},
        {**scene, "dispatch_id": "3", "arrival_hospital_time": at(101 - 1440)},
        {**scene, "dispatch_id": "4", "arrival_hospital_time": at(201)},
        {**scene, "dispatch_id": "5"},
        {**scene, "dispatch_id": "6", "patient_id": None, "arrival_hospital_time": at(0)},
    ])
    silver = spark.createDataFrame([
        reading("a", 100, hr=90.0, risk=0.7), reading("a", 100, hr=70.0, risk=0.3), reading("a", 200, risk=0.1),
        reading("a", -1440, risk=0.9), reading(None, 1, risk=0.5),
    ], SILVER)
    rows = {r["dispatch_id"]: (r["reading_time"], r["ward_risk"], r["risk_change"])
            for r in outcomes.handover_risk(runs, silver).collect()}
    none = (None, None, None)
    assert rows == {"1": (at(100), 0.3, 0.3), "2": (at(100), 0.3, None), "3": (at(100), 0.3, 0.3),
                    "4": none, "5": none, "6": none}


def test_verdicts_count_for_the_latest_note_by_then(spark):
    notes = spark.createDataFrame([
        ("a", "fine", "m1", "5", at(0)), ("a", "Error: timeout", "m2", "0", at(10)), ("b", None, "m1", "0", at(50)),
    ], SCHEMAS["soap_notes"])
    verdict = lambda p, doc, t: (p, "", "", "", doc, "j", at(t))
    verdicts = spark.createDataFrame([
        verdict("a", '{"overall_score": 4.0}', 5), verdict("a", '{"overall_score": 3}', 10),
        verdict("a", "cut {", 11), verdict("b", '{"overall_score": 5}', 49),
    ], SCHEMAS["judge_verdicts"])
    rows = {r[0]: tuple(r[1:]) for r in outcomes.note_model_comparison(notes, verdicts).collect()}
    assert rows == {"m1": (2, 1, 1, 0, 4.0, 100.0), "m2": (1, 1, 2, 1, 3.0, 0.0), None: (0, 0, 1, 0, 5.0, 100.0)}


def test_release_keys_follow_the_secret_and_gaps_stay(spark):
    history = spark.createDataFrame([
        ("a", dt.date(2025, 3, 1), "h", "d", "x", "m", "n"), ("a", dt.date(2025, 3, 9), "h", "d", "y", "m", "n"),
        ("A", dt.date(2025, 3, 1), "h", "d", "z", "m", "n"), (None, dt.date(2025, 3, 1), "h", "d", "w", "m", "n"),
    ], SCHEMAS["history_records"])
    columns = release.RELEASED["history_records"]
    rows = {r["diagnosis"]: r for r in release.released(history, columns, "made-up secret").collect()}
    expected = hmac.new(b"made-up secret", b"key:a", hashlib.sha256).hexdigest()
    assert rows["x"]["patient_key"] == rows["y"]["patient_key"] == expected != rows["z"]["patient_key"]
    assert (rows["y"]["record_date"] - rows["x"]["record_date"]).days == 8
    assert 1 <= (dt.date(2025, 3, 1) - rows["x"]["record_date"]).days <= 365
    assert rows["w"]["patient_key"] is None and rows["w"]["record_date"] is None
