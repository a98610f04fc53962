"""Connected components of an undirected graph as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of `edges` (longs `a`, `b`) to the smallest node it can reach: `id`, `component`.

    Two alternating steps link each node's larger, then its smaller neighbours to the
    smallest one, until every component is a star. Each step aggregates before it joins, so a
    node with many edges is combined in parts; checkpoints in the shared folder cut the lineage.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        links = (large.join(smallest, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select(F.col("b"), F.col("b")).distinct())
