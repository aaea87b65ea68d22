"""Model stages call the model once per row, keep failures as rows, and never fail the job."""

import json

from wardflow.functions import offline_models
from wardflow.operators import inference
from wardflow.operators.models import ModelSpec
from wardflow.sources.tables import read_table


def _shouting_model():
    def predict(text):
        if text is None or "error" in text.lower():
            raise ValueError("refused")
        return text.upper()[:20]
    return predict


def test_batch_predict_matches_direct_calls(spark, data_root):
    notes = read_table(spark, f"{data_root}/odd", "soap_notes")
    spec = ModelSpec("test_shouting", _shouting_model)
    got = inference.batch_predict(notes, "soap_note", spec).collect()
    model = _shouting_model()
    want = []
    for r in notes.select("patient_id", "soap_note").collect():
        try:
            want.append((r.patient_id, r.soap_note, model(r.soap_note), "ok", None))
        except ValueError as exc:
            want.append((r.patient_id, r.soap_note, None, "error", str(exc)))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_text_encoder_is_deterministic_and_unit_length(spark, data_root):
    cands = read_table(spark, f"{data_root}/sf0.001", "diagnosis_candidates")
    rows = inference.text_embedding(cands).collect()
    encode = offline_models.hashed_text_encoder(128, 256)()
    assert len(rows) == cands.count()
    for r in rows:
        assert r.error is None
        assert [round(v, 5) for v in r.embedding] == [round(v, 5) for v in encode(r.diagnosis)]
        assert abs(sum(v * v for v in r.embedding) - 1.0) < 1e-4


def test_judge_wraps_non_object_replies(spark, data_root):
    def bad_judge():
        return lambda prompt, **_: "[1, 2]"

    # Made-up judge input row for the test.
    inputs = spark.createDataFrame(
        [("M00001", "a note", None, 80.0, 120.0, 97.0, 36.6, 0.1)],
        "patient_id string, soap_note string, created_at timestamp, avg_heart_rate double, "
        "avg_systolic_bp double, avg_spo2 double, avg_temperature double, max_risk_score double",
    )
    row = inference.grade_notes(inputs, ModelSpec("test_bad_judge", bad_judge)).first()
    doc = json.loads(row.evaluation_json)
    assert doc["overall_score"] == 0.0 and "error" in doc
    assert row.status == "error" and row.overall_score == 0.0


def test_note_generation_records_filtered_and_failed(spark):
    def writer():
        def write(prompt, **_):
            if "M00002" in prompt:
                return "", 0
            if "M00003" in prompt:
                raise RuntimeError("quota")
            return "S O A P", 4
        return write

    # Made-up selected patients for the test.
    selected = spark.createDataFrame(
        [(f"M0000{i}", 80.0, 120.0, 80.0, 97.0, 36.6, 16.0, 0.2, "", "") for i in (1, 2, 3)],
        "patient_id string, avg_heart_rate double, avg_systolic_bp double, avg_diastolic_bp double, "
        "avg_spo2 double, avg_temperature double, avg_respiratory_rate double, max_risk_score double, "
        "diagnoses string, medications string",
    )
    rows = {r.patient_id: r for r in inference.generate_notes(selected, ModelSpec("test_writer", writer)).collect()}
    assert rows["M00001"].status == "ok" and rows["M00001"].tokens_used == 4
    assert rows["M00002"].soap_note == "[Content filtered]" and rows["M00002"].status == "filtered"
    assert rows["M00003"].soap_note.startswith("Error: ") and rows["M00003"].tokens_used == 0
