"""Exact percentiles (linear interpolation) without holding a whole group in one task.

Spark's exact ``percentile`` merges every distinct value of a group into a single
buffer. Here a mergeable sketch (``percentile_approx``) first brackets the wanted
rank; a second aggregate counts the values below the bracket exactly and collects
only the different values inside it with their numbers, a small fraction of the group set by the
sketch accuracy, however often one value occurs. The order statistics either side of the rank are then read from
the sorted bracket, so the result equals ``percentile``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 100_000


def exact_percentiles(df: DataFrame, keys: list[str], value: str, qs: dict[str, float],
                      accuracy: int = ACCURACY) -> DataFrame:
    """Per group of ``keys``: one column per entry of ``qs`` (name -> quantile in [0, 1]).

    Null values are ignored, like ``percentile``; a group without values gets nulls.
    """
    x = F.col(value)
    names = list(qs)
    bounds, margin = [], 4.0 / accuracy
    for n in names:
        q = qs[n]
        bounds += [max(0.0, q - margin), min(1.0, q + margin)]
    sk = df.where(x.isNotNull()).groupBy(*keys).agg(
        F.count(x).alias("_n"), F.percentile_approx(x, bounds, accuracy).alias("_b"))
    sk = sk.select(*keys, "_n", *[F.col("_b")[2 * i].alias(f"_lo{i}") for i in range(len(names))],
                   *[F.col("_b")[2 * i + 1].alias(f"_hi{i}") for i in range(len(names))])
    counts = df.where(x.isNotNull()).groupBy(*keys, x.alias("_x")).agg(F.count("*").alias("_c"))
    x, times = F.col("_x"), F.col("_c")
    j = counts.join(sk, keys)
    aggs = [F.first("_n").alias("_n")]
    for i in range(len(names)):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        aggs += [F.coalesce(F.sum(F.when(x < lo, times)), F.lit(0)).alias(f"_below{i}"),
                 F.max(F.when(x < lo, x)).alias(f"_prev{i}"), F.min(F.when(x > hi, x)).alias(f"_next{i}"),
                 F.array_sort(F.collect_list(F.when((x >= lo) & (x <= hi), F.struct(x.alias("x"), times.alias("c"))))).alias(f"_w{i}")]
    agg = j.groupBy(*keys).agg(*aggs)
    cols = []
    for i, n in enumerate(names):
        r = F.lit(qs[n]) * (F.col("_n") - 1)
        lo_rank = F.floor(r).cast("long")
        hi_rank = F.ceil(r).cast("long")
        w, below = F.col(f"_w{i}"), F.col(f"_below{i}")

        def at(rank):
            # The bracket plus its two neighbours.
            pos = rank - below
            none = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("double").alias("x"))
            found = F.aggregate(w, none, lambda a, v: F.struct((a["seen"] + v["c"]).alias("seen"), F.when(
                (pos >= a["seen"]) & (pos < a["seen"] + v["c"]), v["x"].cast("double")).otherwise(a["x"]).alias("x")))
            return (F.when(pos == -1, F.col(f"_prev{i}")).when(pos == found["seen"], F.col(f"_next{i}")).otherwise(found["x"]))
        v0, v1 = at(lo_rank), at(hi_rank)
        # The interpolation Spark's percentile uses, so both give the same double.
        val = F.when((hi_rank == lo_rank) | (v0 == v1), v0).otherwise(
            (hi_rank - r) * v0 + (r - lo_rank) * v1)
        cols.append(val.alias(n))
    return agg.select(*keys, *cols)


def with_percentiles(stats: DataFrame, rows: DataFrame, keys: list[str], value: str,
                     qs: dict[str, float]) -> DataFrame:
    """Join exact percentiles of ``rows`` onto a per-group ``stats`` table."""
    return stats.join(exact_percentiles(rows, keys, value, qs), keys, "left")


def quantile_col(name: str) -> Column:
    return F.col(name)
