"""Consecutive positions over a total order without funnelling rows through one task.

A window `row_number()` with no partition moves every row to a single task.
Here the rows are range-sorted across many partitions, materialised once with
a reliable checkpoint (so the partition boundaries cannot move between jobs),
counted per partition, and each row's position is its partition's offset plus
its index inside the partition. Only one count per partition reaches the
offset table, which is bounded by the partition count and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.session import shared_dir


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based bigint `name` numbering rows consecutively by `order`.

    `order` should be a total order; rows tied on every sort column are
    interchangeable only if they are identical.
    """
    spark = df.sparkSession
    shared_dir(spark)
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    first_id = sorted_df.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first")
    )
    offsets = first_id.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset", "_first")
    positioned = sorted_df.join(F.broadcast(offsets), "_part")
    pos = (F.col("_offset") + (F.col("_mono") - F.col("_first")) + 1).cast("bigint")
    return positioned.withColumn(name, pos).drop("_part", "_mono", "_offset", "_first")
