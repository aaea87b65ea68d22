"""The layered table store: bronze, silver, gold and results as Parquet datasets.

A warehouse is a root folder on shared storage with one sub-folder per layer and
one Parquet dataset per table. Jobs write a table and read it back, so every
later stage reads stored rows rather than re-running the lineage that made them,
and a lost executor re-reads files instead of recomputing earlier stages.
"""

from __future__ import annotations

import hashlib
import json
import logging
import re
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wardflow.session import shared_dir

LAYERS = {
    "bronze": "Raw clinical sources as received, stamped at ingest.",
    "silver": "Cleaned, scored and deduplicated readings and promoted sources.",
    "gold": "Per-patient summaries for reporting and model input.",
    "results": "Model outputs: diagnosis matches, notes and verdicts.",
}
FIGURES = "_figures.json"  # readers of Parquet folders skip names that start like this
LOG = logging.getLogger("wardflow")

_MADE: dict[str, list[str]] = {}  # versions of each table that this process wrote, oldest first
VERSION = re.compile("v[0-9]{20}")


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables under `root/<layer>/<table>`.

    A table that is replaced gets a new version folder, and readers take the newest complete one. So a result read
    earlier stays readable, a job may read the table it replaces, and a failed write changes nothing: a version counts
    once its last file, the success marker, is there.

    With `keep`, a process removes all but the newest so many of the versions that it wrote itself; results read from
    older ones can't be read any more. Versions of other runs stay until the deployment's own retention removes them.
    """

    root: str
    keep: int | None = None

    def create_layers(self, spark: SparkSession) -> None:
        """Create the layers that are missing: catalog databases located in the warehouse."""
        for layer, comment in LAYERS.items():
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} COMMENT '{comment}' "
                      f"LOCATION '{self.root}/{layer}'")

    def path(self, layer: str, table: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def database(self, layer: str) -> str:
        """The catalog database of a layer; warehouses of different sources have their own."""
        return f"{layer}_{source_key(self.root)[:8]}"

    def location(self, spark: SparkSession, layer: str, table: str) -> str:
        """The folder of the table's newest complete version, or the table's own folder if it has no versions."""
        path = self.path(layer, table)
        versions = sorted((n for n in children(spark, path) if VERSION.fullmatch(n)), reverse=True)
        done = (f"{path}/{n}" for n in versions if path_exists(spark, f"{path}/{n}/_SUCCESS"))
        return next(done, path)

    def write(self, df: DataFrame, layer: str, table: str, figures: Callable[[], dict] | None = None) -> DataFrame:
        """Replace `layer.table` with `df` and return the stored table.

        `figures` gives numbers that were gathered while the rows were written (see `observed`). They are logged and
        stored with the table's version.
        """
        spark = df.sparkSession
        path = f"{self.path(layer, table)}/v{time.time_ns():020d}"
        df.write.parquet(path)
        if figures:
            found = figures()
            make_file(spark, f"{path}/{FIGURES}", json.dumps(found))
            LOG.info("%s.%s: %s", layer, table, found)
        made = _MADE.setdefault(self.path(layer, table), [])
        made.append(path)
        while self.keep and len(made) > self.keep:
            _remove(spark, made.pop(0))
        name = f"{self.database(layer)}.{table}"
        if spark.catalog.databaseExists(self.database(layer)) and spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        return spark.read.parquet(path)

    def append(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Add rows to `layer.table`, which is made if absent, and return the stored table."""
        spark = df.sparkSession
        if not self.exists(spark, layer, table):
            return self.write(df, layer, table)
        df.write.mode("append").parquet(self.location(spark, layer, table))
        return self.read(spark, layer, table)

    def read(self, spark: SparkSession, layer: str, table: str) -> DataFrame:
        return spark.read.parquet(self.location(spark, layer, table))

    def figures(self, spark: SparkSession, layer: str, table: str) -> dict:
        """The numbers stored with the table's current version; none if it has none."""
        path = f"{self.location(spark, layer, table)}/{FIGURES}"
        if not path_exists(spark, path):
            return {}
        return json.loads(read_text(spark, path))

    def tables(self, spark: SparkSession, layer: str) -> list[str]:
        """The layer's stored tables."""
        return [n for n in sorted(children(spark, f"{self.root}/{layer}")) if self.exists(spark, layer, n)]

    def exists(self, spark: SparkSession, layer: str, table: str) -> bool:
        """True when the table holds a committed dataset (a success marker or data files)."""
        return has_data(spark, self.location(spark, layer, table))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []


def _remove(spark: SparkSession, path: str) -> None:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def observed(df: DataFrame, **figures: Column) -> tuple[DataFrame, Callable[[], dict]]:
    """`df`, and its aggregates `figures` once it has been written or collected, without another pass."""
    seen = Observation()
    return df.observe(seen, *[c.alias(name) for name, c in figures.items()]), lambda: dict(seen.get)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def make_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small file that must not exist yet; it appears with its whole text."""
    jvm = spark.sparkContext._jvm
    target, part = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(f"{path}.{time.time_ns()}.part")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(part, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(target) or not fs.rename(part, target):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    content = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(content, "UTF-8")
    finally:
        content.close()


def has_data(spark: SparkSession, path: str) -> bool:
    return any(n == "_SUCCESS" or n.endswith(".parquet") or "=" in n for n in children(spark, path))


def session_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse fed by `source_dir`, under the session's shared folder (`spark.checkpoint.dir`).

    Each source folder gets its own warehouse, so appending jobs (upserts,
    note generation, streams) never mix rows of different sources.
    """
    return Warehouse(f"{shared_dir(spark)}/warehouse/{source_key(source_dir)}")


def source_key(source_dir: str) -> str:
    """A short stable folder name for a source folder."""
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
