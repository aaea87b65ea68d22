"""Ways for many candidates and for yearly population data, against the plain ways."""

import pytest
from wardflow.operators import priors
from wardflow.plans import jobs
from wardflow.plans.warehouse import Warehouse
from wardflow.sources.tables import read_table


def test_years_are_merged_without_reading_them_again(spark, data_root, tmp_path):
    checkups, claims = (read_table(spark, f"{data_root}/sf0.01", t) for t in ("checkups", "claims"))
    wh, halves = Warehouse(str(tmp_path)), "pmod(hash(*), 2) = {}"
    jobs.add_population_year(wh, 2023, checkups.limit(5), claims.limit(5))
    jobs.add_population_year(wh, 2024, checkups.where(halves.format(1)), claims.where(halves.format(1)))
    merged = jobs.add_population_year(wh, 2023, checkups.where(halves.format(0)), claims.where(halves.format(0)))
    found = {tuple(r[:3]): r["value"] for r in merged.collect()}
    expected = {tuple(r[:3]): r["value"] for r in priors.population_priors(checkups, claims).collect()}
    assert found.keys() == expected.keys()
    for key, value in expected.items():
        assert found[key] == pytest.approx(value, rel=0.03 if key[2] in ("p5", "p95") else 1e-9), key
