"""Reports on notes, verdicts, studies and patients against plain Python versions over the same rows."""

import json
import re
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import as_bag
from wardflow.functions import prompts
from wardflow.operators import priors, refine, review, summary
from wardflow.plans import jobs
from wardflow.sources.tables import read_table

CRITERIA = ("clinical_accuracy", "completeness", "actionability", "safety", "relevance")
NUMBER = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def verdicts(spark, source):
    return read_table(spark, source, "judge_verdicts")


@pytest.fixture(scope="module")
def notes(spark, source):
    return read_table(spark, source, "soap_notes")


@pytest.fixture(scope="module")
def studies(spark, source):
    return read_table(spark, source, "imaging_studies")


@pytest.fixture(scope="module")
def gold(spark, source):
    return jobs.gold_rows(spark, source).cache()


def half_up(value, digits):
    return float(Decimal(repr(value)).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def document(text):
    """The JSON object in a text, or None."""
    try:
        found = json.loads(text)
    except (TypeError, ValueError):
        return None
    return found if isinstance(found, dict) else None


def is_number(value):
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def nulls_first(*values):
    return [(v is not None, v if v is not None else 0) for v in values]


def rubric(text):
    """total, max_total, percent, mean_score and verdict of a verdict document."""
    parts = [(document(text) or {}).get(c) for c in CRITERIA]
    if not all(isinstance(p, dict) and is_number(p.get("score")) for p in parts):
        return (None,) * 5
    total = float(sum(p["score"] for p in parts))
    most = float(sum(p["max"] if is_number(p.get("max")) else 5 for p in parts))
    percent = half_up(100 * total / most, 1)
    return total, most, percent, total / 5, "PASS" if percent >= 60 else "FAIL"


def test_rubric_rollup(verdicts):
    want = [(v.patient_id, v.evaluated_at, *rubric(v.evaluation_json)) for v in verdicts.collect()]
    assert any(w[2] is None for w in want) and any(w[2] for w in want)
    assert as_bag(review.rubric_rollup(verdicts).collect()) == as_bag(want)


def test_rubric_counts_each_criterion_out_of_its_own_maximum(spark):
    # Made-up verdict documents.
    def judged(scores, **more):
        return json.dumps({c: {"score": s, **more} for c, s in zip(CRITERIA, scores)})

    rows = spark.createDataFrame([("a", None, judged([2, 1, 1, 2, 3])), ("b", None, judged([9, 8, 9, 10, 9], max=10))],
                                 "patient_id string, evaluated_at timestamp, evaluation_json string")
    got = {r.patient_id: tuple(r)[2:] for r in review.rubric_rollup(rows).collect()}
    assert got == {"a": (9.0, 25.0, 36.0, 1.8, "FAIL"), "b": (45.0, 50.0, 90.0, 9.0, "PASS")}


def test_correction_uplift(verdicts):
    per = defaultdict(list)
    for v in verdicts.collect():
        per[v.patient_id].append(v)
    want = []
    for patient, rows in per.items():
        rows.sort(key=lambda v: nulls_first(v.evaluated_at, v.evaluation_json))
        before, after = rubric(rows[0].evaluation_json), rubric(rows[-1].evaluation_json)
        if len(rows) > 1 and before[0] is not None and after[0] is not None:
            want.append((patient, before[0], after[0], after[0] - before[0], before[2], after[2],
                         half_up(round(after[2] - before[2], 6), 1)))
    assert want
    assert as_bag(review.correction_uplift(verdicts).collect()) == as_bag(want)


def numeric_fields(text):
    return [(f"judge_{k}", float(v)) for k, v in (document(text) or {}).items() if is_number(v) or isinstance(v, bool)]


def test_verdict_numeric_fields(verdicts):
    want = [(v.patient_id, v.evaluated_at, *f) for v in verdicts.collect() for f in numeric_fields(v.evaluation_json)]
    assert want and as_bag(review.verdict_numeric_fields(verdicts).collect()) == as_bag(want)


def test_corrections_count_once_under_their_first_criterion(spark):
    # Made-up verdicts: the first asks for four corrections, the second passed.
    low = {"overall_score": 2.0, "corrections_needed": [
        "Unsafe dose of warfarin", "Wrong dosage", "Missing allergy", "State the follow-up"]}
    rows = spark.createDataFrame(
        [("a", None, "m", json.dumps(low)), ("b", None, "m", json.dumps(low | {"overall_score": 4.0}))],
        "patient_id string, evaluated_at timestamp, judge_model string, evaluation_json string")
    got = {tuple(r) for r in review.correction_categories(rows).collect()}
    assert got == {("a", "safety", 2), ("a", "clinical_accuracy", 1), ("a", "actionability", 1)}


def test_judge_inputs(notes, gold):
    vitals = {g.patient_id: g for g in gold.collect()}
    rows = [(n.patient_id, n.soap_note, n.created_at, *[vitals[n.patient_id][c] for c in review.JUDGE_INPUT_COLUMNS[3:]])
            for n in notes.collect() if n.patient_id is not None and n.patient_id in vitals]
    rows.sort(key=lambda r: nulls_first(r[0], r[2], r[1]))
    assert rows
    for limit in (3, 50):
        assert as_bag(review.judge_inputs(notes, gold, limit).collect()) == as_bag(rows[:limit])


def test_exported_notes_read_back(spark, notes, tmp_path):
    review.write_note_documents(review.note_export(notes), str(tmp_path / "notes"))
    stored = [json.loads(line) for part in (tmp_path / "notes").glob("*.json") for line in part.read_text("utf-8").splitlines()]
    want = [f"Patient: {n.patient_id or 'N/A'}\n{'=' * 60}\n\n{n.soap_note}" for n in notes.collect() if n.soap_note]
    assert want and Counter(d["text"] for d in stored) == Counter(want)


def entry(kind, name, value):
    return (kind, name, value, None) if kind == "metric" else (kind, name, None, value)


def number_or_text(name, text):
    if text is None:
        return []
    return [entry("metric", name, float(text)) if NUMBER.fullmatch(text) else entry("param", f"{name}_str", text)]


def run_name(prefix, patient):
    return None if patient is None else prefix + patient


def first_study(rows):
    return min(rows, key=lambda s: (s.study_date is None, s.study_date or date.min, s.sop_instance_uid))


@pytest.fixture(scope="module")
def best_match(spark, source, studies):
    """Per patient: the first study, and the best diagnosis with its similarity and urgency."""
    vectors = {r.sop_instance_uid: r.embedding for r in read_table(spark, source, "image_embeddings").collect() if r.embedding}
    candidates = read_table(spark, source, "diagnosis_candidates").collect()
    per = defaultdict(list)
    for s in studies.collect():
        per[s.patient_id].append(s)
    found = {}
    for patient, rows in per.items():
        study = first_study(rows)
        a, best = np.array(vectors.get(study.sop_instance_uid, []), dtype=np.float64), []
        for c in candidates:
            b = np.array(c.embedding, dtype=np.float64)
            if len(a) == len(b) and a.any():
                cosine = float(a @ b / np.sqrt((a @ a) * (b @ b)))
                best.append((-half_up(min(max(cosine, 0.0), 1.0), 6), c.candidate_id, c.diagnosis))
        score, _, diagnosis = min(best, default=(None, None, None))
        urgency = None if score is None else "CRITICAL" if -score > 0.8 else "WARNING" if -score > 0.5 else "STABLE"
        found[patient] = (study, diagnosis, None if score is None else -score, urgency)
    return found


def test_clinical_profile(spark, source):
    profile = summary.patient_vital_profile(jobs.strict_rows(spark, source)).cache()
    history = refine.refine_history(read_table(spark, source, "history_records"))
    runs, past = defaultdict(list), defaultdict(list)
    intervals = ("response_time_min", "scene_time_min", "transport_time_min", "total_prehospital_min")
    times = ("dispatch_time", "arrival_scene_time", "departure_scene_time", "arrival_hospital_time")
    for d in read_table(spark, source, "dispatches").collect():
        runs[d.patient_id].append(d)
    for h in history.collect():
        past[h.patient_id].append(h)
    copied = ("patient_name", "age", "gender", "blood_type", "hospital", "chief_complaint", "triage_level", "suspected_diagnosis")
    minutes = lambda a, b: None if a is None or b is None else int((b - a).total_seconds() // 60)
    want = []
    for p in profile.collect():
        first = min(runs[p.patient_id], default=None, key=lambda d: (
            d.dispatch_time is None, d.dispatch_time or datetime.min, d.dispatch_id))
        since = {}
        for h in past[p.patient_id]:
            if h.diagnosis_clean is not None:
                at = h.record_date or date.min
                since[h.diagnosis_clean] = min(since.get(h.diagnosis_clean, at), at)
        clock = [first and first[t] for t in times]
        want.append((p.patient_id, *[first and first[c] for c in copied], "Emergency",
                     *[minutes(a, b) for a, b in zip(clock, clock[1:])], minutes(clock[0], clock[3]), len(past[p.patient_id]),
                     "|".join(sorted(since, key=lambda d: (since[d], d)))))
    got = summary.clinical_profile(profile, read_table(spark, source, "dispatches"), history).select(
        "patient_id", *copied, "admission_type", *intervals, "history_count", F.array_join("comorbidities", "|"))
    assert want and as_bag(got.collect()) == as_bag(want)


def test_population_priors(spark, data_root):
    folder = f"{data_root}/sf0.001"
    checkups, claims = read_table(spark, folder, "checkups"), read_table(spark, folder, "claims")
    got = {(r.section, r.name, r.stat): r.value for r in priors.population_priors(checkups, claims).collect()}
    rows = checkups.collect()
    measures = {name: [r[c] for r in rows if r[c] is not None] for name, c in {
        "BP_systolic": "BP_HIGH", "BP_diastolic": "BP_LWST", "blood_glucose": "BLDS", "total_cholesterol": "TOT_CHOLE",
        "hemoglobin": "HMG"}.items()}
    measures["BMI"] = [r.WEIGHT / (r.HEIGHT / 100) ** 2 for r in rows if r.WEIGHT is not None and r.HEIGHT]
    want = {}
    for name, values in measures.items():
        want["vital_signs", name, "mean"], want["vital_signs", name, "std"] = statistics.fmean(values), statistics.stdev(values)
        values.sort()
        for stat, share in (("p5", 0.05), ("p95", 0.95)):
            value = got.pop(("vital_signs", name, stat))
            near = lambda v: v * (1 + 1e-12)
            assert bisect_left(values, value / (1 + 1e-12)) <= (share + 0.01) * len(values)
            assert bisect_right(values, near(value)) >= (share - 0.01) * len(values)
    people = claims.collect()
    ages = [int(c.AGE_GROUP) for c in people if c.AGE_GROUP and c.AGE_GROUP.strip().isdigit() and 1 <= int(c.AGE_GROUP) <= 18]
    for band, low, high in (("0-19", 1, 4), ("20-39", 5, 8), ("40-59", 9, 12), ("60-79", 13, 16), ("80+", 17, 18)):
        want["age_distribution", band, "share"] = sum(low <= a <= high for a in ages) / len(ages)
    sexes = [c.SEX_TYPE for c in people if c.SEX_TYPE in ("1", "2")]
    want["gender_ratio", "M", "share"], want["gender_ratio", "F", "share"] = (sexes.count(s) / len(sexes) for s in "12")
    groups = {"hypertension": "I1[0-5]", "diabetes": "E1[0-4]", "hyperlipidemia": "E78", "ischemic_heart": "I2[0-5]",
              "cerebrovascular": "I6", "respiratory": "J"}
    for name, codes in groups.items():
        hits = sum(bool(re.match(codes, (c.MAIN_SICK or "").strip().upper())) for c in people)
        want["disease_prevalence", name, "share"] = hits / len(people)
    assert got == pytest.approx(want, rel=1e-9)


def test_prompts_show_values_gaps_and_corrections(spark):
    # Made-up patient and verdicts.
    row = spark.createDataFrame([("M00001", 80.5, 120.0, None, 97.0, 36.6, 16.0, 0.2, None, "aspirin")], (
        "patient_id string, avg_heart_rate double, avg_systolic_bp double, avg_diastolic_bp double, avg_spo2 double, "
        "avg_temperature double, avg_respiratory_rate double, max_risk_score double, diagnoses string, medications string"))
    lines = row.select(prompts.soap_prompt()).first()[0].splitlines()
    for line in ("Patient: M00001", "Average heart rate: 80.5 bpm", "Average blood pressure: 120.0/N/A mmHg",
                 "Average temperature: 36.6 C", "Past diagnoses: N/A", "Medications: aspirin"):
        assert line in lines
    graded = row.withColumn("soap_note", F.lit("S: well\nP: none")).select(prompts.judge_prompt()).first()[0]
    assert all(c in graded for c in CRITERIA) and "S: well\nP: none" in graded and "Maximum risk score: 0.2" in graded
    asked = spark.createDataFrame([("n1", '{"corrections_needed": ["Add dose", "Name the plan"]}'), ("n2", "cut {")],
                                  "soap_note string, evaluation_json string")
    first, second = (r[0] for r in asked.orderBy("soap_note").select(prompts.correction_prompt()).collect())
    assert "Note:\nn1\n" in first and first.endswith("Corrections needed:\n- Add dose\n- Name the plan\n")
    assert second.endswith("Corrections needed:\nNo major corrections.\n")


def test_output_counts(spark, source, notes, verdicts, best_match):
    assert {r.output: r.row_count for r in jobs.output_counts(spark, source).collect()} == {
        "notes": notes.count(), "matches": len(best_match), "evaluations": verdicts.count()}
