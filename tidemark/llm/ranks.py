"""Consecutive numbers over a whole sorted table without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, *order, name: str = "number") -> DataFrame:
    """Add `name`: 0, 1, 2 ... in the given order.

    The rows are range-partitioned and numbered inside each partition; only the partitions'
    row counts, one row each, are summed in one task.
    """
    placed = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id())
    part, row = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    placed = placed.withColumns({"_part": part, "_row": row}).drop("_at").checkpoint()
    before = (placed.groupBy("_part").count()
              .withColumn("_before", F.sum("count").over(Window.orderBy("_part")) - F.col("count")).drop("count"))
    return placed.join(before, "_part").withColumn(name, F.col("_before") + F.col("_row")).drop("_part", "_row", "_before")
