"""Journals of model replies, so that a run which stops halfway never asks the model twice.

A run's requests are worked off in parts, each stored as soon as it is answered. Parts grow while the model answers them
quickly, so a stop loses about a minute's work and large tables don't take a job for every few rows. The next run for the same table goes on
with the journal that is still open: it sends only requests without a stored reply. Once the table is written, its
journal is closed, and a later run starts a new one.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators.models import ModelSpec
from wardflow.plans.warehouse import Warehouse, children, has_data, make_file

PART = 1_000  # requests answered before the first commit, as long as that makes at most MOST parts
MOST = 1_000
QUICK = 30  # seconds; after a part that took less, twice as much is answered before the next commit


class Journal:
    """The stored replies under one folder of shared storage."""

    def __init__(self, spark: SparkSession, folder: str, part: int = PART):
        self.spark, self.folder, self.part = spark, folder, part

    def _stored(self) -> DataFrame | None:
        parts = [f"{self.folder}/{n}" for n in children(self.spark, self.folder) if n.startswith("replies-")]
        parts = [p for p in parts if has_data(self.spark, p)]
        return self.spark.read.parquet(*parts) if parts else None

    def answer(self, rows: DataFrame, inputs: list[str], spec: ModelSpec, ask: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """`ask(rows)`, which adds a column `reply`, with known replies taken from the journal.

        Rows with equal inputs for the same model and settings are one request, sent once.
        """
        model = F.lit(json.dumps([spec.name, spec.settings], sort_keys=True, default=str))
        named = F.to_json(F.struct(model.alias("model"), *inputs), {"ignoreNullFields": "false"})
        rows = rows.withColumn("request", F.sha2(named, 256))
        open_ = rows.select("request", *inputs).dropDuplicates(["request"])
        stored = self._stored()
        if stored is not None:
            open_ = open_.join(stored.select("request"), "request", "left_anti")
        open_ = open_.checkpoint()
        count = open_.count()
        parts = min(MOST, math.ceil(count / self.part))
        own = F.pmod(F.xxhash64("request"), F.lit(max(1, parts)))
        at, width = 0, 1
        while at < parts:
            begun = time.monotonic()
            asked = ask(open_.where(own.between(at, at + width - 1))).select("request", "reply")
            asked.write.parquet(f"{self.folder}/replies-{uuid.uuid4().hex}")
            at += width
            if time.monotonic() - begun < QUICK:
                width *= 2
        stored = self._stored()
        if stored is None:  # no rows at all
            return ask(rows).drop("request")
        return rows.join(stored.dropDuplicates(["request"]), "request").drop("request")


@contextmanager
def journal(spark: SparkSession, wh: Warehouse, table: str, part: int = PART) -> Iterator[Journal]:
    """The open journal of a results table; closed when the block ends without an error."""
    root = f"{wh.root}/_journals/{table}"
    runs = sorted(n for n in children(spark, root) if n.startswith("run-"))
    closed = bool(runs) and "closed" in children(spark, f"{root}/{runs[-1]}")
    name = runs[-1] if runs and not closed else f"run-{len(runs):09d}"
    yield Journal(spark, f"{root}/{name}", part)
    make_file(spark, f"{root}/{name}/closed")
