"""The full run chains its stages, logs failures, and leaves earlier results readable."""

import pytest

from wardflow.operators.models import ModelSpec
from wardflow.plans import jobs, pipeline
from wardflow.plans.warehouse import session_warehouse


def test_full_run_chains_stages_and_survives_reruns(spark, data_root):
    source = f"{data_root}/odd"
    wh = session_warehouse(spark, source)
    first = {tuple(r[:2]): r[2] for r in pipeline.full_run(spark, source).collect()}
    notes, verdicts = (wh.read(spark, "results", t) for t in ("notes", "verdicts"))
    silver = jobs.silver_vitals_refine(spark, source)
    assert first["silver", "cleaned_vitals"] == silver.count()
    assert first["results", "notes"] == notes.count() > 0
    assert first["results", "runs"] == sum(
        first[k] for k in (("gold", "patient_summary"), ("results", "matches"), ("results", "notes"), ("results", "verdicts")))
    assert verdicts.join(notes, "patient_id", "left_anti").where("patient_id IS NOT NULL").count() == 0

    def broken():
        def judge(prompt, **_):
            raise SystemExit("made-up crash of the judge")
        return judge

    with pytest.raises(Exception):
        pipeline.full_run(spark, source, pipeline.Models(judge=ModelSpec("broken", broken)))
    log = {r["stage"]: r["outcome"] for r in wh.read(spark, "results", "run_log").collect()}
    assert log["soap_note_generation"] == "done" and log["judge_evaluation"] == "failed"
    assert "correction_summary" not in log
    assert wh.read(spark, "results", "verdicts").count() == first["results", "verdicts"]

    again = {tuple(r[:2]): r[2] for r in pipeline.full_run(spark, source).collect()}
    assert again == first
    assert silver.count() == first["silver", "cleaned_vitals"]  # read before the reruns replaced the table
    table = f"{wh.database('silver')}.cleaned_vitals"
    assert spark.table(table).count() == first["silver", "cleaned_vitals"]
