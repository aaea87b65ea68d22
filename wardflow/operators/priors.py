"""Population priors from national check-ups and cohort claims.

Both tables are summarised in one aggregate pass each: moments and approximate
percentiles of the check-up measures, and shares of age bands, sexes and
disease groups among the claims. The wide results are stacked into
(section, name, stat, value) rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Check-up measures summarised as vital-sign priors: output name -> column expression.
def checkup_measures() -> dict[str, Column]:
    h, w = F.col("HEIGHT"), F.col("WEIGHT")
    bmi = F.when(h.isNotNull() & w.isNotNull() & (h > 0), w / ((h / 100.0) * (h / 100.0)))
    return {
        "BP_systolic": F.col("BP_HIGH").cast("double"),
        "BP_diastolic": F.col("BP_LWST").cast("double"),
        "blood_glucose": F.col("BLDS").cast("double"),
        "total_cholesterol": F.col("TOT_CHOLE").cast("double"),
        "hemoglobin": F.col("HMG").cast("double"),
        "BMI": bmi,
    }


# Age bands over AGE_GROUP codes (five-year groups from age 0).
AGE_BANDS = (("0-19", 1, 4), ("20-39", 5, 8), ("40-59", 9, 12), ("60-79", 13, 16), ("80+", 17, 18))

# Disease groups by leading diagnosis-code characters.
DISEASE_PREFIXES = {
    "hypertension": ("I10", "I11", "I12", "I13", "I14", "I15"),
    "diabetes": ("E10", "E11", "E12", "E13", "E14"),
    "hyperlipidemia": ("E78",),
    "ischemic_heart": ("I20", "I21", "I22", "I23", "I24", "I25"),
    "cerebrovascular": tuple(f"I6{d}" for d in range(10)),
    "respiratory": ("J",),
}

PERCENTILE_ACCURACY = 10_000


def _stack(wide: DataFrame, rows: list[tuple[str, str, str, str]]) -> DataFrame:
    """(section, name, stat, wide column) entries as long rows."""
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("section"), F.lit(n).alias("name"), F.lit(t).alias("stat"),
                 F.col(c).cast("double").alias("value"))
        for s, n, t, c in rows
    ])).alias("r")).select("r.*")


def vital_sign_priors(checkups: DataFrame) -> DataFrame:
    measures = checkup_measures()
    aggs, rows = [], []
    for i, (name, c) in enumerate(measures.items()):
        aggs += [
            F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}"),
            F.percentile_approx(c, [0.05, 0.95], PERCENTILE_ACCURACY).alias(f"p{i}"),
        ]
    wide = checkups.agg(*aggs)
    wide = wide.select("*", *[F.col(f"p{i}")[k].alias(f"p{i}_{k}") for i in range(len(measures))
                               for k in (0, 1)])
    for i, name in enumerate(measures):
        rows += [("vital_signs", name, "mean", f"m{i}"), ("vital_signs", name, "std", f"s{i}"),
                 ("vital_signs", name, "p5", f"p{i}_0"), ("vital_signs", name, "p95", f"p{i}_1")]
    return _stack(wide, rows)


SKETCH_SIZE = 1_000  # of a quantile sketch: ranks are off by about 0.3 %


def checkup_state(checkups: DataFrame) -> DataFrame:
    """What must be kept of a year's check-ups: count, mean, squared deviation and a quantile sketch per measure."""
    measures = checkup_measures()
    wide = checkups.agg(*[F.struct(
        F.lit(name).alias("name"), F.count(c).alias("n"), F.avg(c).alias("mean"),
        (F.var_pop(c) * F.count(c)).alias("spread"), F.kll_sketch_agg_double(c, SKETCH_SIZE).alias("sketch")).alias(name)
        for name, c in measures.items()])
    return wide.select(F.inline(F.array(*measures)))


def priors_of_states(checkups: DataFrame, claims: DataFrame) -> DataFrame:
    """The priors of all years whose states (`checkup_state`, `claim_counts`) are given together."""
    known = checkups.where("n > 0")
    total = known.groupBy("name").agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    means = total.select("name", F.col("mean").alias("all_mean"))
    spread = known.join(F.broadcast(means), "name").groupBy("name").agg(  # one row a measure
        F.sum(F.col("spread") + F.col("n") * F.pow(F.col("mean") - F.col("all_mean"), 2)).alias("spread"))
    part = lambda share: F.kll_sketch_get_quantile_double("sketch", F.lit(share))
    stats = {"mean": F.col("mean"), "std": F.when(F.col("n") > 1, F.sqrt(F.col("spread") / (F.col("n") - 1))),
             "p5": part(0.05), "p95": part(0.95)}
    rows = total.join(spread, "name").select(
        F.lit("vital_signs").alias("section"), "name",
        F.inline(F.array(*[F.struct(F.lit(s).alias("stat"), c.alias("value")) for s, c in stats.items()])))
    counts = [c for c in claims.columns if c != "year"]
    return rows.unionByName(_shares(claims.agg(*[F.sum(c).alias(c) for c in counts])))


def claim_shares(claims: DataFrame) -> DataFrame:
    return _shares(claim_counts(claims))


def _claim_rows() -> list[tuple[str, str, str, str]]:
    """(section, name, counted column, column of the count that it is a share of)."""
    return [*[("age_distribution", band, f"a{i}", "n_age") for i, (band, _, _) in enumerate(AGE_BANDS)],
            ("gender_ratio", "M", "g0", "n_sex"), ("gender_ratio", "F", "g1", "n_sex"),
            *[("disease_prevalence", name, f"d{i}", "n_all") for i, name in enumerate(DISEASE_PREFIXES)]]


def claim_counts(claims: DataFrame) -> DataFrame:
    """One row with the number of claims in each age band, sex and disease group."""
    age = F.col("AGE_GROUP").try_cast("int")
    sex = F.col("SEX_TYPE")
    code = F.upper(F.trim(F.col("MAIN_SICK")))
    aggs = [F.count(F.lit(1)).alias("n_all"),
            F.count_if(age.between(1, 18)).alias("n_age"),
            F.count_if(sex.isin("1", "2")).alias("n_sex")]
    aggs += [F.count_if(age.between(lo, hi)).alias(f"a{i}") for i, (_, lo, hi) in enumerate(AGE_BANDS)]
    aggs += [F.count_if(sex == value).alias(f"g{i}") for i, value in enumerate("12")]
    for i, prefixes in enumerate(DISEASE_PREFIXES.values()):
        hit = reduce(lambda a, b: a | b, [code.startswith(p) for p in prefixes])
        aggs.append(F.count_if(F.coalesce(hit, F.lit(False))).alias(f"d{i}"))
    return claims.agg(*aggs)


def _shares(wide: DataFrame) -> DataFrame:
    rows = _claim_rows()
    shares = wide.select(*[
        F.when(F.col(den) > 0, F.col(num) / F.col(den)).alias(f"{num}_share") for _, _, num, den in rows
    ])
    return _stack(shares, [(s, n, "share", f"{num}_share") for s, n, num, _ in rows])


def population_priors(checkups: DataFrame, claims: DataFrame) -> DataFrame:
    return vital_sign_priors(checkups).unionByName(claim_shares(claims))


def priors_document(priors: DataFrame, param_name: str = "population_priors") -> DataFrame:
    """All priors as one JSON document row: (param_name, params_json, created_at).

    The document nests section -> name -> stat -> value; it is built with a
    grouped aggregate, so only the few hundred prior values meet in one row.
    """
    per_name = priors.groupBy("section", "name").agg(
        F.map_from_entries(F.collect_list(F.struct("stat", "value"))).alias("stats")
    )
    per_section = per_name.groupBy("section").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "stats"))).alias("names")
    )
    doc = per_section.agg(F.map_from_entries(F.collect_list(F.struct("section", "names"))).alias("d"))
    return doc.select(
        F.lit(param_name).alias("param_name"), F.to_json("d").alias("params_json"),
        F.current_timestamp().alias("created_at"),
    )
