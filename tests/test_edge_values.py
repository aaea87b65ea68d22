"""Values that are easy to misread: trailing text, odd numbers, clock changes, white space and vectors."""

from decimal import ROUND_HALF_UP, Decimal

from wardflow.functions import numeric, verdicts
from wardflow.operators import inference, refine, summary
from wardflow.operators.models import ModelSpec
from wardflow.plans import jobs
from wardflow.streaming import vitals
from wardflow.streaming.store import ReadingStore


def test_verdict_documents_are_read_strictly(spark):
    texts = {
        '{"overall_score": 4.5, "corrections_needed": ["a", "b"]}': ("ok", 4.5, ["a", "b"]),
        ' {"overall_score": "4.5"} ': ("ok", 4.5, []),
        '{"overall_score": 4.5} trailing words': ("error", 0.0, []),
        '{"overall_score": 4.5} {"overall_score": 3}': ("error", 0.0, []),
        '{"overall_score": 4.5}, {"overall_score": 3}': ("error", 0.0, []),
        '{"overall_score": "4.0d", "corrections_needed": ["a", null]}': ("ok", 0.0, []),
        '{"overall_score": "0x1p3"}': ("ok", 0.0, []),
        "": ("error", 0.0, []),
    }
    rows = spark.createDataFrame([(t,) for t in texts], "doc string").select("doc", verdicts.parsed_verdict("doc").alias("v"))
    assert {r["doc"]: (r["v"]["status"], r["v"]["overall_score"], r["v"]["corrections"]) for r in rows.collect()} == texts


def test_intervals_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    times = spark.sql("select timestamp_ntz '2026-03-08 01:30:00' a, timestamp_ntz '2026-03-08 03:10:30' b")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = times.select(refine.prehospital_minutes("a", "b"), refine.prehospital_minutes("b", "a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == (100, -100)


def test_models_of_one_name_are_kept_apart():
    assert ModelSpec("m", lambda: "first").load() == "first"
    assert ModelSpec("m", lambda: "second").load() == "second"


def test_reports_leave_stored_tables_alone(spark, data_root):
    source = f"{data_root}/sf0.001"
    stored = jobs.silver_vitals_refine(spark, source)
    assert jobs.risk_distribution(spark, source).count() > 0
    jobs.inference_selection(spark, source).collect()
    assert stored.count() > 0


def test_an_encoder_without_a_reply_fails_only_its_row(spark):
    table = spark.createDataFrame([(1, "silent"), (2, "fine")], "candidate_id long, diagnosis string")
    encoder = ModelSpec("silent", lambda: lambda text: None if text == "silent" else [1.0])
    rows = {r["candidate_id"]: r for r in inference.text_embedding(table, encoder).collect()}
    assert rows[1]["embedding"] is None and rows[1]["error"] and rows[2]["embedding"] == [1.0]


def test_a_feed_may_be_a_folder_of_part_files(spark, data_root, tmp_path):
    readings = spark.read.parquet(f"{data_root}/sf0.001/vital_readings.parquet").limit(500)
    readings.repartition(3).write.parquet(f"{tmp_path}/feed/vital_readings.parquet")
    found = vitals.follow(spark, f"{tmp_path}/feed", ReadingStore(f"{tmp_path}/store")).readings(spark)
    stored = spark.read.parquet(f"{tmp_path}/feed/vital_readings.parquet")
    assert found.count() == refine.refine_vitals(stored).count() > 0


def test_means_keep_fine_decimals(spark):
    from wardflow.functions.numeric import exact_mean
    values = spark.createDataFrame([(0.0499,), (0.0499,), (0.0503,), (-0.5,)], "v double")
    assert values.where("v > 0").agg(exact_mean("v", 1)).first()[0] == 0.1  # the mean is 0.05003...
    assert values.where("v < 0.05 AND v > 0").agg(exact_mean("v", 1)).first()[0] == 0.0


def test_units_are_rounded_half_away_from_zero(spark):
    values = [0.5, -0.5, 1.5, 2.5, 0.49999999999999994, -0.49999999999999994, 36.65, 1.005, -7.25, 4503599627370.5, 1e18, None]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for scale in (0, 1, 2):
        found = [r[0] for r in rows.where("v IS NULL OR v < 1e16").select(numeric.to_units("v", scale)).collect()]
        assert found == [None if v is None else int(Decimal(repr(v * 10**scale)).quantize(Decimal(1), ROUND_HALF_UP))
                         for v in values if v is None or v < 1e16]
    assert rows.where("v > 1e16").select(numeric.to_units("v", 0)).first()[0] == 10**18


def test_sums_may_exceed_64_bits(spark):
    rows = spark.createDataFrame([(k, s * v) for k, s in (("up", 1), ("down", -1)) for v in (9e12, 9e12, 9e12, 8e12)], "k string, v double")
    assert {r[0]: r[1] for r in rows.groupBy("k").agg(numeric.exact_mean("v", 1)).collect()} == {"up": 8.75e12, "down": -8.75e12}


def test_readings_are_sorted_by_time_and_added_up_without_decimals(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/vital_readings.parquet")
    plan = lambda df: df._jdf.queryExecution().sparkPlan().toString().splitlines()
    merged = [line for line in plan(refine.refine_vitals(raw)) if "partial_min" in line]
    assert merged and all("key=[timestamp#" in line for line in merged)
    added = [line for line in plan(summary.patient_vitals(refine.refine_vitals(raw))) if "partial_sum" in line]
    assert added and not any("decimal" in line for line in added)
