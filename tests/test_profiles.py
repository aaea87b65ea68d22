"""Data-quality profiles equal the same figures computed by DuckDB."""

import pytest

from tests.helpers import assert_same_rows, duck
from wardflow.operators import profiling
from wardflow.sources.tables import read_table

TABLES = ["vital_readings", "dispatches", "checkups", "claims", "history_records"]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", TABLES)
def test_null_profile(spark, data_root, folder, name):
    source = f"{data_root}/{folder}"
    df = read_table(spark, source, name)
    parts = [
        f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f"{len(df.columns)} AS column_count, count(*) - count(\"{c}\") AS null_count, "
        f"round(100.0 * (count(*) - count(\"{c}\")) / count(*), 2) AS null_pct FROM {name} "
        f"HAVING count(*) - count(\"{c}\") > 0"
        for c in df.columns
    ]
    cols, rows = duck(source, [name], " UNION ALL ".join(parts))
    assert_same_rows(profiling.null_profile(name, df), cols, rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", TABLES)
def test_describe_table(spark, data_root, folder, name):
    source = f"{data_root}/{folder}"
    df = read_table(spark, source, name)
    numeric = profiling.numeric_columns(df)
    if not numeric:
        assert profiling.describe_table(name, df).count() == 0
        return
    parts = []
    for c in numeric:
        v = f"CASE WHEN isnan(CAST(\"{c}\" AS DOUBLE)) THEN NULL ELSE CAST(\"{c}\" AS DOUBLE) END"
        parts.append(
            f"SELECT '{name}' AS table_name, '{c}' AS column_name, count({v}) AS value_count, "
            f"avg({v}) AS mean, CASE WHEN count({v}) >= 2 THEN stddev_samp({v}) END AS stddev, "
            f"min({v}) AS min, max({v}) AS max FROM {name}"
        )
    cols, rows = duck(source, [name], " UNION ALL ".join(parts))
    assert_same_rows(profiling.describe_table(name, df), cols, rows)
