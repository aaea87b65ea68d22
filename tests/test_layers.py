"""Jobs that store tables: every row arrives, and a repeated run replaces instead of adding."""

import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import as_bag
from wardflow.operators import refine, summary
from wardflow.plans import jobs, pipeline, registry
from wardflow.plans.warehouse import Warehouse, session_warehouse
from wardflow.sources.tables import CLINICAL_SOURCES, SCHEMAS, layout_scan_summary, read_declared_csv, read_table


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def sizes(spark, source):
    return {name: read_table(spark, source, name).count() for name in CLINICAL_SOURCES}


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_bronze_holds_every_row(spark, source, sizes):
    for _ in range(2):
        got = {r.table_name: (r.row_count, r.total_rows) for r in jobs.bronze_ingest(spark, source).collect()}
        assert got == {name: (n, sum(sizes.values())) for name, n in sizes.items()}
    inventory = {r.table_name: tuple(r)[1:] for r in jobs.table_inventory(spark, source).collect()}
    assert inventory == {name: (n, len(SCHEMAS[name]) + 1, ", ".join([*SCHEMAS[name].names, "processed_at"]))
                         for name, n in sizes.items()}


def test_promoted_tables_equal_their_sources(spark, source, sizes):
    for _ in range(2):
        assert {tuple(r) for r in jobs.silver_promote(spark, source).collect()} == {(n, sizes[n]) for n in jobs.PROMOTED}
    for name in jobs.PROMOTED:
        stored = session_warehouse(spark, source).read(spark, "silver", jobs.LAYER_TABLE[name])
        assert stored.where("processed_at is null").isEmpty()
        assert same_rows(stored.drop("processed_at"), read_table(spark, source, name)), name


def test_resent_dispatches_never_repeat(spark, source, tmp_path):
    feed = read_table(spark, source, "dispatches")
    want = feed.dropDuplicates(["dispatch_id"])
    assert want.count() < feed.count()
    wh = Warehouse(str(tmp_path))
    early, late = feed.where("hash(dispatch_id) % 2 = 0"), feed.where("hash(dispatch_id) % 3 != 0")
    for batch in (early, late, feed, early):
        stored = refine.upsert_dispatches(wh, batch)
    assert as_bag(stored.select(feed.columns).collect()) == as_bag(want.collect())


def test_vital_priors(spark, source):
    readings = jobs.clean_readings(spark, source).cache()
    got = {r.measure: (r["mean"], r["std"], r["min"], r["max"]) for r in summary.vital_priors(readings).collect()}
    rows = readings.collect()
    values = {m: [r[m] for r in rows] for m in ("heart_rate", "systolic_bp", "spo2", "temperature", "respiratory_rate")}
    values["dbp_ratio"] = [r.diastolic_bp / r.systolic_bp for r in rows]
    assert got.keys() == values.keys()
    for measure, found in values.items():
        assert got[measure] == pytest.approx((statistics.fmean(found), statistics.stdev(found), min(found), max(found)))


def test_lines_that_do_not_fit_a_layout_are_counted(spark, tmp_path):
    # Made-up export with one damaged line; its columns are in another order, and one is not declared.
    names = SCHEMAS["claims"].names
    good = ["2020", "1", "9", "11", "I10", "0", "3", "30", "1000.5"]
    bad = [*good[:-1], "many"]
    assert len(good) == len(names)
    lines = [",".join([*reversed(line), more]) for line, more in ((names, "REGION"), (good, "x"), (bad, "x"), (good, "x"))]
    (tmp_path / "claims.csv").write_text("\n".join(lines) + "\n", "utf-8")
    scanned = read_declared_csv(spark, str(tmp_path), SCHEMAS["claims"])
    assert tuple(layout_scan_summary("claims", scanned).first()) == ("claims", 3, 2, 1, len(names))
    assert [r._corrupt_record for r in scanned.cache().where("_corrupt_record is not null").collect()] == [lines[2]]
    first = scanned.first()
    assert (first.STND_Y, first.MAIN_SICK, first.EDEC_TRMT_AMT) == ("2020", "I10", 1000.5)


def test_each_registration_makes_a_version_that_the_alias_names(spark, tmp_path):
    wh = Warehouse(str(tmp_path))
    outputs = spark.createDataFrame([("writer", "notes", 7, {"size": "small"}), ("judge", "verdicts", 0, {"size": "large"})],
                                    "model_category string, metric_name string, metric_value bigint, settings map<string,string>")
    for version in (1, 2):
        got = registry.register_models(spark, wh, outputs).collect()
        assert {tuple(r) for r in got} == {("writer", "notes", 7, version, "staging", None),
                                           ("judge", "verdicts", 0, version, "staging", None)}
    named = wh.read(spark, "results", registry.ALIASES).collect()
    assert {(r.model_category, r.alias, r.version) for r in named} == {("writer", "staging", 2), ("judge", "staging", 2)}
    kept = wh.read(spark, "results", registry.VERSIONS)
    assert Counter(r.version for r in kept.collect()) == {1: 2, 2: 2}


def test_exported_tables_read_back(spark, tmp_path):
    wh, target = Warehouse(str(tmp_path / "tables")), str(tmp_path / "export")
    nested = spark.range(3).select("id", F.array(F.lit("김"), F.lit(None)).alias("names"), F.create_map(F.lit("a"), "id").alias("m"))
    wh.write(nested, "gold", "nested")
    wh.write(nested.limit(0), "results", "none")
    for _ in range(2):
        got = pipeline.export_layers(spark, wh, target, [("gold", "nested"), ("results", "none")])
        assert {tuple(r) for r in got.collect()} == {("gold", "nested", 3, 3), ("results", "none", 0, 3)}
    back = spark.read.parquet(f"{target}/gold/nested")
    assert back.schema.simpleString() == nested.schema.simpleString()
    assert sorted(map(repr, back.collect())) == sorted(map(repr, nested.collect()))
