"""Repeatable synthetic patient cohorts.

Every random draw is a pure function of (seed, patient index, step, field),
computed with a counter-based hash instead of a stateful generator. A row's
values therefore never depend on partitioning, batch sizes or task order, and
any slice of a cohort can be regenerated on its own.

Profiles are drawn with Spark expressions (`xxhash64` as the counter hash).
Vital chains are sequential per patient, so they run in `mapInPandas`, with
each batch of patients advanced together one step at a time in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Condition shares of the synthetic population, in draw order.
CONDITIONS = (
    ("hypertension", 0.28), ("diabetes", 0.14), ("cardiac_arrest", 0.02), ("stroke", 0.03),
    ("respiratory_failure", 0.05), ("trauma", 0.15), ("normal", 0.33),
)

_TWO53 = float(2**53)


def _uniform(seed: int, idx: Column, name: str) -> Column:
    """U(0,1), open at both ends, from the hash of (seed, index, field name)."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), idx.cast("bigint"), F.lit(name))
    return (F.shiftright(h, 11).bitwiseAND(F.lit(2**53 - 1)) + F.lit(0.5)) / F.lit(_TWO53)


def _normal(seed: int, idx: Column, name: str, mean: float, sd: float) -> Column:
    u1 = _uniform(seed, idx, f"{name}#1")
    u2 = _uniform(seed, idx, f"{name}#2")
    z = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * np.pi * u2)
    return F.lit(mean) + F.lit(sd) * z


def patient_key(idx: Column) -> Column:
    """'M' + the index zero-padded to at least five digits."""
    text = idx.cast("string")
    return F.concat(F.lit("M"), F.when(F.length(text) < 5, F.lpad(text, 5, "0")).otherwise(text))


def synth_patients(spark: SparkSession, n: int = 10_000, seed: int = 42,
                   partitions: int | None = None) -> DataFrame:
    """n patient profiles: age, gender, body-mass index and condition from fixed priors."""
    ids = spark.range(1, n + 1, numPartitions=partitions) if partitions else spark.range(1, n + 1)
    i = F.col("id")
    age = F.floor(F.least(F.greatest(_normal(seed, i, "age", 55.0, 18.0), F.lit(18.0)), F.lit(95.0)))
    bmi = F.round(F.least(F.greatest(_normal(seed, i, "bmi", 24.5, 3.8), F.lit(15.0)), F.lit(45.0)), 1)
    u = _uniform(seed, i, "condition")
    cond = None
    cum = 0.0
    for name, p in CONDITIONS[:-1]:
        cum += p
        cond = F.when(u < cum, name) if cond is None else cond.when(u < cum, name)
    cond = cond.otherwise(CONDITIONS[-1][0])
    return ids.select(
        patient_key(i).alias("patient_id"),
        age.cast("bigint").alias("age"),
        F.when(_uniform(seed, i, "gender") < 0.48, "M").otherwise("F").alias("gender"),
        bmi.alias("bmi"),
        cond.alias("condition"),
        i.alias("patient_index"),
    )


@dataclass(frozen=True)
class VitalPriors:
    """Means, deviations and bounds of the sampled vitals, and the diastolic ratio."""

    mean: dict = field(default_factory=lambda: {
        "heart_rate": 75.0, "systolic_bp": 120.0, "spo2": 97.0, "temperature": 36.8,
        "respiratory_rate": 16.0,
    })
    sd: dict = field(default_factory=lambda: {
        "heart_rate": 12.0, "systolic_bp": 15.0, "spo2": 1.5, "temperature": 0.4,
        "respiratory_rate": 3.0,
    })
    bounds: dict = field(default_factory=lambda: {
        "heart_rate": (40.0, 180.0), "systolic_bp": (80.0, 200.0), "spo2": (85.0, 100.0),
        "temperature": (35.0, 41.0), "respiratory_rate": (8.0, 40.0),
    })
    dbp_ratio: tuple = (0.65, 0.05)


CHAIN_VITALS = ("heart_rate", "systolic_bp", "spo2", "temperature", "respiratory_rate")


def _mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser, vectorised over uint64 arrays."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _counter_uniform(seed: int, idx: np.ndarray, step: int, stream: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        key = _mix(np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15) + idx.astype(np.uint64))
        key = _mix(key ^ (np.uint64(step) * np.uint64(0xD1B54A32D192ED03)))
        key = _mix(key ^ (np.uint64(stream) * np.uint64(0xABC98388FB8FAC03)))
    return ((key >> np.uint64(11)).astype(np.float64) + 0.5) / _TWO53


def _counter_normal(seed, idx, step, stream) -> np.ndarray:
    u1 = _counter_uniform(seed, idx, step, 2 * stream)
    u2 = _counter_uniform(seed, idx, step, 2 * stream + 1)
    return np.sqrt(-2.0 * np.log(u1)) * np.cos(2.0 * np.pi * u2)


def run_chains(idx: np.ndarray, priors: VitalPriors, burn_in: int, samples: int, seed: int):
    """Advance one chain per index; return (samples x vitals array dict, acceptance rate)."""
    m = {v: priors.mean[v] for v in CHAIN_VITALS}
    s = {v: priors.sd[v] for v in CHAIN_VITALS}
    lo = {v: priors.bounds[v][0] for v in CHAIN_VITALS}
    hi = {v: priors.bounds[v][1] for v in CHAIN_VITALS}
    cur = {v: np.full(idx.shape, m[v]) for v in CHAIN_VITALS}
    accepted = np.zeros(idx.shape)
    kept = {v: [] for v in CHAIN_VITALS}
    total = burn_in + samples
    for step in range(total):
        prop = {
            v: np.clip(cur[v] + 0.1 * s[v] * _counter_normal(seed, idx, step, k), lo[v], hi[v])
            for k, v in enumerate(CHAIN_VITALS)
        }
        fell = prop["systolic_bp"] < cur["systolic_bp"]
        rose = prop["systolic_bp"] > cur["systolic_bp"]
        up = 2.0 + 6.0 * _counter_uniform(seed, idx, step, 20)
        down = 1.0 + 4.0 * _counter_uniform(seed, idx, step, 21)
        hr = np.where(fell, prop["heart_rate"] + up, np.where(rose, prop["heart_rate"] - down,
                                                              prop["heart_rate"]))
        prop["heart_rate"] = np.clip(hr, lo["heart_rate"], hi["heart_rate"])
        rr_up = 2.0 + 4.0 * _counter_uniform(seed, idx, step, 22)
        prop["respiratory_rate"] = np.clip(
            np.where(prop["spo2"] < 94.0, prop["respiratory_rate"] + rr_up, prop["respiratory_rate"]),
            lo["respiratory_rate"], hi["respiratory_rate"],
        )
        delta = sum(
            ((cur[v] - m[v]) ** 2 - (prop[v] - m[v]) ** 2) / (2.0 * s[v] ** 2) for v in CHAIN_VITALS
        )
        accept = np.log(_counter_uniform(seed, idx, step, 23)) < delta
        accepted += accept
        for v in CHAIN_VITALS:
            cur[v] = np.where(accept, prop[v], cur[v])
        if step >= burn_in:
            for v in CHAIN_VITALS:
                kept[v].append(cur[v].copy())
    ratio = priors.dbp_ratio
    out = {v: np.stack(kept[v], axis=1) for v in CHAIN_VITALS}
    dbp_draw = np.stack(
        [ratio[0] + ratio[1] * _counter_normal(seed, idx, total + j, 40) for j in range(samples)], axis=1
    )
    out["diastolic_bp"] = np.maximum(np.round(out["systolic_bp"] * dbp_draw, 1), 0.1)
    return out, accepted / total


CHAIN_SCHEMA = (
    "patient_id string, sample int, heart_rate double, systolic_bp double, diastolic_bp double, "
    "spo2 double, temperature double, respiratory_rate double, acceptance_rate double"
)


def synth_vitals_chain(patients: DataFrame, priors: VitalPriors = VitalPriors(), burn_in: int = 1000,
                       samples: int = 50, seed: int = 42) -> DataFrame:
    """`samples` correlated vital readings per patient after `burn_in` steps of a random-walk chain."""

    def chains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if b.empty:
                continue
            idx = b["patient_index"].to_numpy(dtype=np.int64)
            out, rate = run_chains(idx, priors, burn_in, samples, seed)
            n = len(idx)
            frame = pd.DataFrame({
                "patient_id": np.repeat(b["patient_id"].to_numpy(), samples),
                "sample": np.tile(np.arange(1, samples + 1, dtype=np.int32), n),
                **{v: np.round(out[v].reshape(-1), 1)
                   for v in ("heart_rate", "systolic_bp", "diastolic_bp", "spo2", "temperature",
                             "respiratory_rate")},
                "acceptance_rate": np.repeat(rate, samples),
            })
            yield frame

    return patients.select("patient_id", "patient_index").mapInPandas(chains, CHAIN_SCHEMA)


def _truncate(col: str) -> Column:
    c = F.col(col)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("double")


def cohort_readings(chain: DataFrame, t0: str = "2026-01-01 00:00:00") -> DataFrame:
    """Chain samples as timed readings going back one minute per sample from `t0`.

    Vitals are truncated to whole numbers, temperature kept at one decimal,
    and the device score is left null, as a monitor export would have it.
    """
    start = F.lit(t0).cast("timestamp_ntz")
    back = F.make_dt_interval(F.lit(0), F.lit(0), F.col("sample") - 1)
    return chain.select(
        "patient_id",
        (start - back).alias("timestamp"),
        *[_truncate(v).alias(v) for v in ("heart_rate", "systolic_bp", "diastolic_bp", "spo2")],
        F.round("temperature", 1).alias("temperature"),
        _truncate("respiratory_rate").alias("respiratory_rate"),
        F.lit(None).cast("double").alias("risk_score"),
    )
