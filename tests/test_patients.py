"""Reports over all of a patient's sources against plain Python versions, on tables with odd rows."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wardflow.functions import rules, verdicts
from wardflow.operators import forecast, outcomes, patients, refine, summary
from wardflow.operators.models import ModelSpec
from wardflow.plans import jobs, registry
from wardflow.plans.warehouse import Warehouse
from wardflow.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return {name: read_table(spark, f"{data_root}/odd", name) for name in jobs.PATIENT_TABLES}


def key(patient_id):
    return None if patient_id is None else re.sub("[a-z]", lambda m: m[0].upper(), patient_id.strip())


def test_patient_index(spark, tables):
    ids, counts, variants = defaultdict(set), Counter(), Counter()
    odd = spark.createDataFrame([("　m7 ",), ("M7",), ("  ",), (None,), ("ß7",)], "patient_id string")
    given = {n: tables[n].select("patient_id") for n in patients.COUNTS}
    given["dispatches"] = given["dispatches"].union(odd)
    for name, rows in given.items():
        for (stored,) in rows.collect():
            if key(stored):
                ids[key(stored)].add(stored)
                counts[key(stored), patients.COUNTS[name]] += 1
                variants[key(stored)] += stored != key(stored)
    found = {r["patient_key"]: r for r in patients.patient_index(given).collect()}
    assert set(found) == set(ids) and "ß7" in found
    for k, r in found.items():
        assert r["stored_ids"] == sorted(ids[k], key=str.encode) and r["variant_count"] == variants[k]
        assert all(r[c] == counts[k, c] for c in patients.COUNTS.values())


def test_patient_timeline(tables):
    episodes = outcomes.alert_episodes(refine.refine_vitals(tables["vital_readings"])).cache()
    events = defaultdict(list)

    def add(patient_id, time, kind, detail):
        if patient_id is not None:
            events[patient_id].append((time is None, time or dt.datetime.min, kind, detail is None, (detail or "").encode()))

    for r in tables["history_records"].collect():
        add(r["patient_id"], r["record_date"] and dt.datetime.combine(r["record_date"], dt.time()), "diagnosis", r["diagnosis"])
    for r in {r["dispatch_id"]: r for r in tables["dispatches"].collect()}.values():
        add(r["patient_id"], r["dispatch_time"], "dispatch", r["chief_complaint"])
    for r in {r["sop_instance_uid"]: r for r in tables["imaging_studies"].collect()}.values():
        clock = re.fullmatch(r"(\d\d):(\d\d):(\d\d)|(\d\d)(\d\d)(\d\d)", r["study_time"] or "")
        at = dt.time(*[int(x) for x in clock.groups() if x]) if clock else dt.time()
        add(r["patient_id"], r["study_date"] and dt.datetime.combine(r["study_date"], at), "imaging", r["finding_labels"])
    for r in episodes.collect():
        add(r["patient_id"], r["episode_start"], "alert", ", ".join(r["reasons"]))
    found = defaultdict(dict)
    for r in patients.patient_timeline(tables["history_records"], tables["dispatches"], tables["imaging_studies"], episodes).collect():
        found[r["patient_id"]][r["seq"]] = (r["event_time"] is None, r["event_time"] or dt.datetime.min, r["event_type"],
                                            r["detail"] is None, (r["detail"] or "").encode())
    assert {p: dict(enumerate(sorted(e), 1)) for p, e in events.items()} == found


def test_erasure(spark, tables):
    asked = ["M00001 ", "m00007", None, "nobody"]
    keys = {key(i) for i in asked if i}
    kept = patients.erased(tables, spark.createDataFrame([(i,) for i in asked], "patient_id string"))
    for name in patients.COUNTS:
        rows = Counter(map(str, tables[name].where("patient_id IS NOT NULL").collect()))
        left = Counter(map(str, kept[name].where("patient_id IS NOT NULL").collect()))
        assert left == Counter({r: n for r, n in rows.items() if key(re.search("patient_id='([^']*)'", r)[1]) not in keys})
        assert kept[name].where("patient_id IS NULL").count() == tables[name].where("patient_id IS NULL").count()
    studies = tables["imaging_studies"].collect()
    for name, link in (("image_embeddings", "sop_instance_uid"), ("study_images", "image_file")):
        stay = {r[link] for r in studies if key(r["patient_id"]) not in keys}
        lost = {r[link] for r in studies if key(r["patient_id"]) in keys} - stay
        expected = Counter(r[link] for r in tables[name].select(link).collect() if r[link] not in lost)
        assert Counter(r[link] for r in kept[name].select(link).collect()) == expected


def test_erasure_reaches_stored_tables(spark, data_root):
    source = f"{data_root}/sf0.001"
    jobs.gold_patient_summary(spark, source)
    asked = spark.createDataFrame([("m00002",)], "patient_id string")
    first, again = (jobs.erase_patients(spark, source, asked).orderBy("table_name").collect() for _ in range(2))
    assert first == again and all(r["rows_before"] == r["rows_removed"] + r["rows_after"] for r in first)
    assert sum(r["rows_removed"] for r in first) > 0
    wh = jobs.session_warehouse(spark, source)
    for layer, table in (("silver", "cleaned_vitals"), ("gold", "patient_summary")):
        assert wh.read(spark, layer, table).where("patient_id = 'M00002'").count() == 0 < wh.read(spark, layer, table).count()


def test_forecast_beats_repeating_the_present(spark, data_root, tmp_path):
    silver = refine.refine_vitals(read_table(spark, f"{data_root}/sf0.01", "vital_readings"))
    hours = forecast.patient_hours(silver).cache()
    assert hours.agg(F.min(F.minute("hour_start") == 0)).first()[0]
    cutoff = "2026-03-01 00:00:00"
    rows = forecast.forecast(hours, forecast.train(hours, cutoff, str(tmp_path / "model")), cutoff).where("alert_next IS NOT NULL").collect()
    error = lambda guess: sum((guess(r) - r["alert_next"]) ** 2 for r in rows) / len(rows)
    assert error(lambda r: r["alert_probability"]) <= 0.8 * error(lambda r: r["alert_now"])
    assert forecast.train(hours.where("false"), cutoff, "unused") is None


def test_the_alias_names_the_model_that_scores(spark, tmp_path):
    wh = Warehouse(str(tmp_path))
    versions = [registry.store_model(spark, wh, "echo", ModelSpec(f"echo {n}", lambda n=n: lambda text: f"{n} {text}")) for n in "ab"]
    registry.point_alias(spark, wh, "echo", 1)
    assert versions == [1, 2] and registry.load_model(spark, wh, "echo")[1].load()("x") == "a x"
    registry.point_alias(spark, wh, "echo", 2)
    assert registry.load_model(spark, wh, "echo")[0] == 2
    with pytest.raises(LookupError):
        registry.load_model(spark, wh, "echo", "production")


@pytest.mark.parametrize("text, status", [
    ('{"overall_score": 4.5}', "ok"), (' {"overall_score": 4.5}\n', "ok"), ('{"overall_score": 4.5}] trailing words', "error"),
    ('{"overall_score": 4.5}} x', "error"), ('{"overall_score": 4.5}, 5', "error"), ('{"overall_score": 4.5},', "error"),
    ("", "error"), (None, "error"), ("[1]", "error"), ('{"overall_score": 4.5', "error")])
def test_verdicts_with_text_around_them(spark, text, status):
    row = spark.createDataFrame([(text,)], "t string").select(verdicts.parsed_verdict("t").alias("v")).first()["v"]
    assert row["status"] == status and row["overall_score"] == (4.5 if status == "ok" else 0)


def test_fine_decimals_are_rounded_once(spark):
    silver = spark.createDataFrame(
        [("a", dt.datetime(2026, 1, 1, h), 80.0, p, 80.0, 98.0, 36.5, 15.0) for h, p in ((1, 110.06), (2, 120.14))],
        f"patient_id string, timestamp timestamp_ntz, {', '.join(f'{v} double' for v in rules.VITALS)}")
    row = summary.vital_trend(silver).first()
    assert (row["sbp_delta"], row["trend"]) == (10.1, "rising")
    fast = silver.limit(1).withColumns({"heart_rate": F.lit(100.16), "spo2": F.lit(95.0), "respiratory_rate": F.lit(20.0)})
    assert fast.select(rules.computed_severity_index()).first()[0] == 0.0
