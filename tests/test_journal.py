"""Models on whole tables, journals of their replies, and figures gathered while writing."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import as_bag
from wardflow.operators import inference, refine
from wardflow.operators.models import ModelSpec
from wardflow.plans import jobs
from wardflow.plans.journal import journal
from wardflow.plans.warehouse import Warehouse
from wardflow.sources.tables import read_table


def _counting(calls, broken=""):
    """A model of whole tables that leaves a file for each call, named after its rows."""
    def build():
        def lengths(table):
            import uuid
            texts = table["input_text"].tolist()
            with open(f"{calls}/{len(texts)}-{uuid.uuid4().hex}", "w") as f:
                f.write("\n".join(map(str, texts)))
            if broken in texts or None in texts:
                raise ValueError("refused")
            return [str(len(t)) for t in texts]
        return lengths
    return ModelSpec("lengths", build, takes_tables=True)


def test_a_bad_row_fails_alone_in_a_table(spark, tmp_path):
    notes = spark.createDataFrame([(f"p{i}", None if i == 77 else "bad" if i == 5 else "x" * i) for i in range(200)],
                                  "patient_id string, soap_note string").coalesce(1)
    found = inference.batch_predict(notes, "soap_note", _counting(tmp_path, "bad")).collect()
    assert {r["patient_id"]: r["error"] for r in found if r["status"] == "error"} == {"p5": "refused", "p77": "refused"}
    assert all(int(r["result"]) == len(r["input_text"]) for r in found if r["status"] == "ok") and len(found) == 200
    sizes = [int(p.name.split("-")[0]) for p in tmp_path.iterdir()]
    assert max(sizes) == 200 and len(sizes) < 40  # the whole table first, then halves


def test_a_stopped_run_asks_only_for_what_is_missing(spark, tmp_path):
    calls, wh = tmp_path / "calls", Warehouse(str(tmp_path / "wh"))
    calls.mkdir()
    notes = spark.createDataFrame([(f"p{i}", f"note {i % 90}") for i in range(100)], "patient_id string, soap_note string")
    answered = lambda: [t for p in calls.iterdir() for t in p.read_text().split("\n")]

    class Stop(Exception):
        pass

    with pytest.raises(Stop):
        with journal(spark, wh, "lengths", part=30) as replies:
            asked = []

            def stopping(rows):  # made up for the test: the run ends after two parts
                if len(asked) == 2:
                    raise Stop
                asked.append(1)
                return inference.call_model(rows, _counting(calls), ["patient_id", "input_text"], "result string")

            rows = notes.select("patient_id", F.col("soap_note").alias("input_text"))
            replies.answer(rows, ["patient_id", "input_text"], _counting(calls), stopping)
    before = len(answered())
    assert 0 < before < 100
    with journal(spark, wh, "lengths", part=30) as replies:
        found = inference.batch_predict(notes, "soap_note", _counting(calls), journal=replies)
        assert found.where("status = 'ok'").count() == 100
    assert sorted(answered()) == sorted(r["soap_note"] for r in notes.collect())  # every note once
    with journal(spark, wh, "lengths") as replies:  # a new run starts anew
        inference.batch_predict(notes, "soap_note", _counting(calls), journal=replies).count()
    assert len(answered()) == 200


def test_quick_answers_are_stored_in_few_parts(spark, tmp_path):
    wh = Warehouse(str(tmp_path))
    notes = spark.range(400).selectExpr("string(id) patient_id", "concat('note ', id) soap_note")
    with journal(spark, wh, "sections", part=10) as replies:
        assert inference.batch_predict(notes, "soap_note", journal=replies).count() == 400
    assert len(list(tmp_path.glob("_journals/sections/*/replies-*"))) <= 6


def test_the_job_that_writes_reports_its_figures(spark, data_root, tmp_path):
    wh, raw = Warehouse(str(tmp_path)), read_table(spark, f"{data_root}/odd", "vital_readings")
    jobs.store_silver(wh, raw)
    assert wh.figures(spark, "silver", "cleaned_vitals") == refine.cleaning_funnel(raw).first().asDict()
    judge = ModelSpec("numbered", lambda: lambda prompt, **_: (
        '{"overall_score": 4}' if "good" in prompt else '{"overall_score": 2}' if "poor" in prompt else "no document"))
    inputs = spark.createDataFrame(
        [("a", "good"), ("b", "poor"), ("c", "?")], "patient_id string, soap_note string").withColumns(
            {c: F.lit(1.0) for c in ("avg_heart_rate", "avg_systolic_bp", "avg_spo2", "avg_temperature", "max_risk_score")})
    jobs.store_verdicts(wh, inputs, judge)
    assert wh.figures(spark, "results", "verdicts") == {"mean_score": 2.0, "mean_score_of_successful": 3.0}


def test_versions_of_a_table(spark, tmp_path):
    wh = Warehouse(str(tmp_path), keep=2)
    for n in range(4):
        wh.write(spark.range(n), "gold", "numbers")
    assert len(list((tmp_path / "gold" / "numbers").iterdir())) == 2
    spark.range(9).write.parquet(f"{tmp_path}/gold/numbers/v{10 ** 19}9")
    (tmp_path / "gold" / "numbers" / f"v{10 ** 19}9" / "_SUCCESS").unlink()  # a write that stopped before its end
    assert as_bag(wh.read(spark, "gold", "numbers").collect()) == as_bag(spark.range(3).collect())
