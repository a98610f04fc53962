"""Time-range joins that Catalyst cannot plan as equi-joins on its own.

Both joins turn the time condition into an extra equality key on a time bucket, so
Spark runs an ordinary shuffled hash or sort-merge join and a hot entity is spread
over as many partitions as it has buckets (adaptive skew handling splits the rest).
No window ever holds all rows of one entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_seconds(ts) / seconds).cast("long")


def within_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str,
                right_ts: str, seconds: int, how: str = "left") -> DataFrame:
    """Pairs with equal ``keys`` and ``abs(left_ts - right_ts) <= seconds`` (inclusive).

    The left row's bucket is ``floor(t / seconds)``; each right row is copied into the
    (at most three) buckets its ``[t - seconds, t + seconds]`` interval touches, so
    every matching pair meets in exactly one bucket and is produced once.
    """
    lb = left.withColumn("_bk", _bucket(F.col(left_ts), seconds))
    rt = F.col(right_ts)
    rb = right.withColumnsRenamed({k: f"_r_{k}" for k in keys}).withColumn(
        "_rbk", F.explode(F.sequence(
            _bucket(rt - F.make_interval(secs=F.lit(seconds)), seconds),
            _bucket(rt + F.make_interval(secs=F.lit(seconds)), seconds))))
    cond = [F.col(k) == F.col(f"_r_{k}") for k in keys] + [F.col("_bk") == F.col("_rbk")]
    diff = F.abs(F.unix_micros(F.col(left_ts)) - F.unix_micros(F.col(right_ts)))
    cond.append(diff <= seconds * 1_000_000)
    joined = lb.join(rb, on=_and(cond), how=how)
    return joined.drop("_bk", "_rbk", *[f"_r_{k}" for k in keys])


def _and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def asof_join(requests: DataFrame, values: DataFrame, keys: list[str], req_ts: str,
              val_ts: str, value_cols: list[str], bucket_seconds: int = 86400) -> DataFrame:
    """For each request, the value row with the greatest ``val_ts <= req_ts`` of the same keys.

    Each value row is valid from its own time until the next value of its keys. That
    interval is copied into the time buckets it covers, and requests are joined on
    ``(keys, bucket)`` plus the interval test. Value series are bounded per key by
    the calendar (one row per key and bar), so the copies stay proportional to them.
    Requests with no earlier value keep null value columns.
    """
    w = Window.partitionBy(*keys).orderBy(val_ts)
    last_req = requests.agg(F.max(req_ts).alias("_m"))
    v = values.withColumn("_next", F.lead(val_ts).over(w))
    v = v.crossJoin(F.broadcast(last_req))  # one row: the latest request time
    end = F.coalesce(F.col("_next"), F.greatest(F.col("_m"), F.col(val_ts)))
    v = v.withColumn("_bk", F.explode(F.sequence(_bucket(F.col(val_ts), bucket_seconds),
                                                 _bucket(end, bucket_seconds))))
    v = v.select(*[F.col(k).alias(f"_v_{k}") for k in keys], "_bk",
                 F.col(val_ts).alias("_vt"), F.col("_next").alias("_vn"),
                 *[F.col(c) for c in value_cols])
    r = requests.withColumn("_bk", _bucket(F.col(req_ts), bucket_seconds))
    cond = [r[k] == v[f"_v_{k}"] for k in keys] + [r["_bk"] == v["_bk"]]
    cond.append(v["_vt"] <= r[req_ts])
    cond.append(v["_vn"].isNull() | (r[req_ts] < v["_vn"]))
    joined = r.join(v, on=_and(cond), how="left")
    joined = joined.drop(r["_bk"]).drop(v["_bk"])
    return joined.drop(*[f"_v_{k}" for k in keys], "_vn").withColumnRenamed("_vt", f"{val_ts}_matched")
