"""Quotes as an event stream: one-minute OHLCV bars per symbol, each written once.

A bar is finished when no quote on time can still belong to it: a quote counts only if it
arrives within ``late`` of its own time, so the arrival clock, not the quotes' times, decides.
Every quote therefore also moves the watermark by its arrival time, even if it is
dropped as late, repeated or invalid. Heartbeats ("ticks") move it in quiet times and close a table that has ended.

Bars go to a streaming file sink. Its log of delivered batches makes a retried batch a no-op,
and other streams that read the table follow the same log.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import SCHEMAS

BAR_SCHEMA = ("symbol string, minute_start timestamp, open double, high double, low double, close double, "
              "volume long, n_quotes long")
LATE = "10 minutes"


def _late(late: str):
    return F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {late}")


def minute_bars(quotes: DataFrame, ticks: DataFrame, late: str = LATE) -> DataFrame:
    """Quotes and heartbeats (``received_at``), both streams, to finished bars.

    Quotes without a positive price, re-sends and late quotes are dropped. A re-send of a quote that has left
    the state is itself late.
    """
    fields = ["quote_id", "symbol", "price", "volume", "ts", "received_at"]
    events = (quotes.select(*fields, F.explode(F.array("ts", "received_at")).alias("at"))
              .unionByName(ticks.select(F.col("received_at").alias("at")), allowMissingColumns=True))
    # One condition on ``at``, or the optimiser would filter before the watermark has seen the arrivals.
    counts = F.when((F.col("price") > 0) & ~_late(late), F.col("ts")) == F.col("at")
    order = F.struct("ts", "quote_id")
    return (events.withWatermark("at", late).where(counts).dropDuplicates(["quote_id", "at"])
            .groupBy("symbol", F.window("at", "1 minute").alias("w"))
            .agg(F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"), F.sum(F.coalesce("volume", F.lit(0))).cast("long").alias("volume"),
                 F.count("*").alias("n_quotes"))
            .select("symbol", F.col("w.start").alias("minute_start"), "open", "high", "low", "close", "volume", "n_quotes"))


def append_all(stream: DataFrame, root: str, table: str) -> None:
    """Append what the stream has to offer now to ``<root>/<table>``, each batch once, and stop."""
    (stream.writeStream.format("parquet").outputMode("append").option("path", f"{root}/{table}")
     .option("checkpointLocation", f"{root}/checkpoints/{table}").trigger(availableNow=True).start().awaitTermination())


def for_each_batch(stream: DataFrame, root: str, name: str, sink: Callable[[DataFrame, int], None]) -> None:
    """Hand what the stream has to offer now to ``sink``, batch by batch, and stop."""
    (stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoints/{name}")
     .trigger(availableNow=True).start().awaitTermination())


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def _quotes(spark: SparkSession, path: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["quotes"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def tick(spark: SparkSession, root: str, at) -> None:
    """Tell the stream under ``root`` that everything received before ``at`` (a column) has been read."""
    spark.range(1).select(F.lit(at).cast("timestamp").alias("received_at")).where("received_at IS NOT NULL").write.mode("append").parquet(f"{root}/ticks")


def run_quote_counts(spark: SparkSession, quotes_path: str, root: str, late: str = LATE, files_per_trigger: int | None = None) -> None:
    """Keep the numbers of quotes read and dropped as late in ``<root>/quote_counts``, one row for every micro-batch."""
    def count(batch: DataFrame, batch_id: int) -> None:  # a retried batch writes the same row again
        (batch.agg(F.count("*").alias("quotes_read"), F.count_if(_late(late)).alias("late_quotes"))
         .write.mode("overwrite").parquet(f"{root}/quote_counts/batch_id={batch_id}"))

    for_each_batch(_quotes(spark, quotes_path, files_per_trigger).select("ts", "received_at"), root, "quote_counts", count)


def run_minute_bars(spark: SparkSession, quotes_path: str, root: str, late: str = LATE,
                    files_per_trigger: int | None = None, end: bool = False) -> None:
    """Read all new quote files, append finished bars to ``<root>/bars``, and stop.

    A further call resumes from the checkpoint. With ``end`` the table counts as complete, which
    finishes all open bars. With ``files_per_trigger`` files have to arrive in the order of their
    quotes.
    """
    tick(spark, root, None)  # the folder has to exist

    def bars() -> None:
        ticks = spark.readStream.schema("received_at timestamp").parquet(f"{root}/ticks")
        append_all(minute_bars(_quotes(spark, quotes_path, files_per_trigger), ticks, late), root, "bars")

    bars()
    run_quote_counts(spark, quotes_path, root, late, files_per_trigger)
    if end:
        last = spark.read.schema(SCHEMAS["quotes"]).parquet(quotes_path).agg(F.max(F.greatest("ts", "received_at"))).first()[0]
        if last is not None:
            tick(spark, root, F.lit(last) + F.expr(f"INTERVAL {late}") + F.expr("INTERVAL 1 minute"))
            bars()


def read_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(BAR_SCHEMA).parquet(f"{root}/bars")
