"""Data-quality profiles of any table: inventory, null shares and numeric summaries.

Each profile is one aggregate pass over the table: every column's figures are
computed side by side in a single global aggregate (partial on the map side,
one small row per task to combine), then stacked into one row per column. No
table is ever collected to the driver, whatever its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions.numeric import round_half_up_ratio

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: row count, column count and column names in table order."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint"),
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                F.lit(", ".join(df.columns)).alias("column_names"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def null_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column holding a null: rows, columns, nulls and the null percentage (half up, 2 dp).

    NaN and empty strings are values; nested values count only when wholly null.
    An empty table gives no rows.
    """
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    stacked = wide.select(
        "__rows",
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                for i, c in enumerate(cols)
            ])
        ).alias("c"),
    )
    return stacked.filter(F.col("c.null_count") > 0).select(
        F.lit(name).alias("table_name"),
        F.col("c.column_name").alias("column_name"),
        F.col("__rows").cast("bigint").alias("row_count"),
        F.lit(len(cols)).cast("int").alias("column_count"),
        F.col("c.null_count").cast("bigint").alias("null_count"),
        round_half_up_ratio(F.col("c.null_count") * 100, F.col("__rows"), 2).alias("null_pct"),
    )


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def describe_table(name: str, df: DataFrame) -> DataFrame:
    """Per numeric column: count, mean, sample deviation, min and max of non-null, non-NaN values."""
    cols = numeric_columns(df)
    schema = "table_name string, column_name string, value_count bigint, mean double, " \
             "stddev double, min double, max double"
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`").cast("double")
        ok = F.when(~F.isnan(v), v)
        aggs += [
            F.count(ok).alias(f"c{i}"),
            F.avg(ok).alias(f"m{i}"),
            F.stddev_samp(ok).alias(f"s{i}"),
            F.min(ok).alias(f"lo{i}"),
            F.max(ok).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"c{i}").cast("bigint").alias("value_count"),
                F.col(f"m{i}").alias("mean"),
                F.when(F.col(f"c{i}") >= 2, F.col(f"s{i}")).alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(cols)
        ])
    )
    return wide.select(rows.alias("r")).select(F.lit(name).alias("table_name"), "r.*")


def profile_union(profile, tables: dict[str, DataFrame]) -> DataFrame:
    """Apply a per-table profile to several tables and stack the results."""
    return reduce(DataFrame.unionByName, [profile(n, df) for n, df in tables.items()])


def control_totals(df: DataFrame) -> DataFrame:
    """Per column: the table's rows, the column's nulls, and the sum of its numbers or the characters of its texts."""
    def total(field: T.StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            return F.coalesce(F.sum(F.char_length(value)), F.lit(0)).cast("double")
        if isinstance(field.dataType, T.NumericType):
            return F.coalesce(F.sum(F.when(~F.isnan(value.cast("double")), value)), F.lit(0)).cast("double")
        return F.lit(None).cast("double")

    figures = [F.struct(
        F.lit(f.name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(f"`{f.name}`").isNull()).alias("null_count"), total(f).alias("control_total"),
    ) for f in df.schema.fields]
    return df.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))
