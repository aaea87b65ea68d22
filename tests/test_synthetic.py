"""Synthetic cohorts are repeatable under any partitioning and follow their priors."""

from pyspark.sql import functions as F

from wardflow.operators import synthetic


def test_profiles_do_not_depend_on_partitioning(spark):
    a = synthetic.synth_patients(spark, 3000, 7, partitions=1)
    b = synthetic.synth_patients(spark, 3000, 7, partitions=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = synthetic.synth_patients(spark, 3000, 8, partitions=7)
    assert c.exceptAll(a).count() > 0


def test_profile_shares_follow_priors(spark):
    p = synthetic.synth_patients(spark, 20000, 42)
    stats = p.agg(F.avg("age").alias("age"), F.avg("bmi").alias("bmi"),
                  F.avg((F.col("gender") == "M").cast("double")).alias("male")).first()
    assert abs(stats.age - 54.6) < 1.0 and abs(stats.bmi - 24.5) < 0.2 and abs(stats.male - 0.48) < 0.02
    shares = {r.condition: r.share for r in p.groupBy("condition").agg(
        (F.count(F.lit(1)) / 20000.0).alias("share")).collect()}
    for name, prob in synthetic.CONDITIONS:
        assert abs(shares[name] - prob) < 0.02
    assert p.filter("patient_id = 'M00001'").count() == 1


def test_chains_are_bounded_and_repeatable(spark):
    patients = synthetic.synth_patients(spark, 40, 3)
    a = synthetic.synth_vitals_chain(patients.repartition(1), burn_in=200, samples=10, seed=3)
    b = synthetic.synth_vitals_chain(patients.repartition(5), burn_in=200, samples=10, seed=3)
    assert a.count() == 400
    assert a.exceptAll(b).count() == 0
    pri = synthetic.VitalPriors()
    for v, (lo, hi) in pri.bounds.items():
        out = a.filter((F.col(v) < lo) | (F.col(v) > hi)).count()
        assert out == 0, v
    assert a.filter("diastolic_bp <= 0").count() == 0
    readings = synthetic.cohort_readings(a)
    assert readings.select("patient_id", "timestamp").distinct().count() == 400
