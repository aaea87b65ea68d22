"""Streamed tables equal their batch counterparts, whatever the order, batches and restarts of the feed."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import as_bag
from wardflow.operators import refine, summary
from wardflow.plans.incremental import GoldTable
from wardflow.plans.warehouse import Warehouse
from wardflow.sources.tables import read_table
from wardflow.streaming import store as stores
from wardflow.streaming import vitals
from wardflow.streaming.store import ALERT_COLUMNS, SILVER_COLUMNS, ReadingStore


@pytest.fixture(scope="module")
def late(spark, data_root):
    """Readings with late copies that sort before and after the first one, made up for the test."""
    raw = read_table(spark, f"{data_root}/odd", "vital_readings").limit(4000)
    return raw.withColumn("diastolic_bp", F.col("diastolic_bp") - 1).unionByName(
        raw.withColumn("spo2", F.col("spo2") + 1)).unionByName(raw).cache()


def _assert_current(spark, store, rows):
    batch = refine.refine_vitals(rows).select(*SILVER_COLUMNS).cache()
    assert as_bag(store.readings(spark).collect()) == as_bag(batch.collect())
    breached = batch.where("spo2 < 90 OR heart_rate > 120 OR temperature > 38.5 OR respiratory_rate > 25")
    alerts = store.alerts(spark)
    assert as_bag(alerts.select(*ALERT_COLUMNS[:-1]).collect()) == as_bag(breached.select(*ALERT_COLUMNS[:-1]).collect())
    assert alerts.where("size(reasons) = 0").count() == 0
    assert as_bag(store.patients(spark).collect()) == as_bag(summary.patient_vitals(batch).collect())


@pytest.mark.parametrize("order", ["asc", "desc"])
def test_streams_equal_batch_results(spark, late, tmp_path, order):
    feed, store = str(tmp_path / "feed"), ReadingStore(str(tmp_path / "store"))
    column = F.col("diastolic_bp")
    rows = late.orderBy(column.asc() if order == "asc" else column.desc()).collect()
    half = len(rows) // 2
    for name, part in (("vital_readings_1.parquet", rows[:half]), ("vital_readings_2.parquet", rows[half:])):
        spark.createDataFrame(part, late.schema).repartition(3).write.parquet(f"{feed}/{name}")
        vitals.follow(spark, feed, store, files_per_batch=2)  # each call starts the stream again
    _assert_current(spark, store, late)
    store.compact(spark)
    assert len(store.batches(spark)) == 1
    _assert_current(spark, store, late)


def test_a_stop_before_the_commit_changes_nothing(spark, late, tmp_path, monkeypatch):
    store = ReadingStore(str(tmp_path / "store"))
    first, second = late.where("spo2 < 96"), late.where("spo2 >= 96 OR spo2 IS NULL")
    store.merge(first, "one")

    def stop(*_):
        raise KeyboardInterrupt("made up: the job is stopped before its last step")

    with monkeypatch.context() as broken:
        broken.setattr(stores, "make_file", stop)
        with pytest.raises(KeyboardInterrupt):
            store.merge(second, "two")
    _assert_current(spark, store, first)
    store.merge(second, "two")
    store.merge(second, "two")  # applied already
    _assert_current(spark, store, late)


def test_a_batch_writes_what_it_brings(spark, late, tmp_path):
    store = ReadingStore(str(tmp_path / "store"))
    store.merge(late, "all")
    store.merge(late.limit(50), "again")
    assert spark.read.parquet(f"{store.root}/changes/batch=all").count() > 1000
    assert store.changed_patients(spark, "again").count() == 0


def test_a_backlog_makes_one_batch(spark, late, tmp_path):
    late.repartition(12).write.parquet(f"{tmp_path}/feed/vital_readings.parquet")
    store = vitals.follow(spark, f"{tmp_path}/feed", ReadingStore(str(tmp_path / "store")))
    assert len(store.batches(spark)) == 1


def test_alerts_without_late_copies_are_read_as_stored(spark, late, tmp_path, capsys):
    store = ReadingStore(str(tmp_path / "store"))
    store.merge(late, "all")
    store.alerts(spark).explain()
    assert "Join" not in capsys.readouterr().out


def test_patient_sums_are_shuffled_as_whole_numbers(spark, late):
    changes = refine.refine_vitals(late).withColumn("sign", F.lit(1))
    assert {kind for _, kind in stores.patient_sums(changes).dtypes} == {"string", "bigint"}


def test_incremental_gold_equals_a_full_run(spark, late, data_root, tmp_path):
    history = read_table(spark, f"{data_root}/odd", "history_records")
    gold = GoldTable(spark, Warehouse(str(tmp_path)))
    parts = [(late.where(f"pmod(hash(*), 3) = {n}"), history.where(f"pmod(hash(*), 3) = {n}")) for n in range(3)]
    for n, (readings, entries) in enumerate(parts):
        gold.apply(readings, entries, f"batch {n}")
    before = {r["patient_id"]: r["aggregated_at"] for r in gold.rows().collect()}
    found = gold.apply(*parts[2], "batch 2")  # applied already
    full = summary.patient_summary(refine.refine_vitals(late), history).drop("aggregated_at")
    assert as_bag(found.drop("aggregated_at").collect()) == as_bag(full.collect())
    quiet = late.where("patient_id = 'M00001'").limit(1).withColumns({"heart_rate": F.lit(61.5), "spo2": F.lit(98.0)})
    changed = {r["patient_id"]: r["aggregated_at"] for r in gold.apply(quiet, history.limit(0), "one").collect()}
    assert {p for p in before if before[p] != changed[p]} <= {"M00001"}


def test_empty_feed_gives_empty_tables(spark, tmp_path):
    store = ReadingStore(str(tmp_path / "store"))
    assert store.readings(spark).count() == store.alerts(spark).count() == store.patients(spark).count() == 0
