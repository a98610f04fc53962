"""The long feature table: (entity_id, feature_name, ts, version, value), partitioned by date.

Writes are insert-if-absent on (entity_id, feature_name, ts, version): rows already
stored are dropped with an anti join before the append, so writing the same rows
again adds nothing. Each append is its own folder under the table, and readers
take the union of the complete ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import store

KEY = ["entity_id", "feature_name", "ts", "version"]
TABLE = "feature_values"


def read(spark: SparkSession, root: str) -> DataFrame | None:
    df = store.read_all(spark, root, TABLE)
    return None if df is None else df.select(*KEY, "value")


def append(spark: SparkSession, rows: DataFrame, root: str, files_per_date: int = 8) -> int:
    """Append the rows not stored yet; returns how many were written.

    Only stored dates that the incoming rows cover are read for the check, and each date is
    written by up to ``files_per_date`` tasks, which share its entities by hash.
    """
    new = rows.select(*KEY, "value").dropDuplicates(KEY).withColumn("date", F.to_date("ts")).persist()
    stored = store.read_all(spark, root, TABLE)
    incoming = new
    if stored is not None:
        first, last = new.agg(F.min("date"), F.max("date")).first()
        stored = stored.where(F.col("date").between(F.lit(first), F.lit(last)))
        new = new.join(stored.select(*KEY), KEY, "left_anti")
    new = new.repartition("date", F.pmod(F.xxhash64("entity_id"), F.lit(files_per_date))).persist()
    n = new.count()
    if n:
        store.append(new, root, TABLE, partition_by=["date"])
    new.unpersist()
    incoming.unpersist()
    return n
