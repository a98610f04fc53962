"""Versioned Parquet tables: every write is a new snapshot folder, never an overwrite.

A table lives under ``<root>/<name>/``; each write goes to a fresh
``v=<utc time>-<id>`` folder and is complete once Spark's ``_SUCCESS`` marker is
there. Readers take the newest complete snapshot, so a job that fails half-way
leaves the previous version in force and a rerun simply writes another snapshot.
Nothing is ever deleted by these helpers.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def snapshots(spark: SparkSession, root: str, name: str) -> list[str]:
    """Complete snapshot folders of a table, oldest first."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        child = st.getPath()
        if st.isDirectory() and child.getName().startswith("v=") and fs.exists(
                child.suffix("/_SUCCESS")):
            out.append(child.toString())
    return sorted(out)


def write_snapshot(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of table ``name`` and return its path."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{root.rstrip('/')}/{name}/v={stamp}-{uuid.uuid4().hex[:8]}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame | None:
    """The newest complete snapshot of a table, or None when it has none."""
    snaps = snapshots(spark, root, name)
    if not snaps:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(snaps[-1])


def append(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Append rows to a log table (one folder per write; readers union all of them)."""
    return write_snapshot(df, root, name, partition_by)


def read_all(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Union of every complete write of an append-only log table."""
    snaps = snapshots(spark, root, name)
    if not snaps:
        return None
    # The common base path lets writes that are themselves partitioned be read together.
    base = f"{root.rstrip('/')}/{name}"
    return spark.read.option("mergeSchema", "true").option("basePath", base).parquet(*snaps).drop("v")


def job_root(spark: SparkSession, job: str) -> str:
    """A fresh output root for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
