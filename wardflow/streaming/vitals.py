"""Continuous refinement, alerting and per-patient aggregation of the reading feed.

The feed is a folder where monitor exports land as Parquet files. One Structured Streaming query folds each batch of
new files into a `ReadingStore`, which holds the silver readings, their alerts and their patients' figures. The query
keeps its progress in a checkpoint, and the store knows the batches it holds, so stopping at any point loses and
repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.sources.tables import SCHEMAS
from wardflow.streaming.store import ReadingStore


def reading_feed(spark: SparkSession, feed_dir: str, pattern: str = "vital_readings*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    """The reading feed as a stream of the files, or folders of part files, named by `pattern` under `feed_dir`.

    All files that wait make one batch unless `files_per_batch` says otherwise.
    """
    feed = spark.readStream.schema(SCHEMAS["vital_readings"])
    if files_per_batch:
        feed = feed.option("maxFilesPerTrigger", files_per_batch)
    return feed.parquet(f"{feed_dir.rstrip('/')}/{pattern}")


def follow(spark: SparkSession, feed_dir: str, store: ReadingStore, files_per_batch: int | None = None) -> ReadingStore:
    """Fold every feed file not yet processed into the store, and return it.

    Each batch is compared with the stored readings of its days. A backlog therefore makes one batch: cut into many of
    the same days, it would read what it has just stored again and again.
    """
    query = (
        reading_feed(spark, feed_dir, files_per_batch=files_per_batch).writeStream
        .foreachBatch(lambda batch, number: store.merge(batch, f"{number:012d}"))
        .option("checkpointLocation", f"{store.root}/progress").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return store
