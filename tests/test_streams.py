"""Streams against batch computations of the same rows, also across stops, repeats and many micro-batches."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tidemark.plans import streams as smp
from tidemark.sources import store
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming import features as sf
from tidemark.streaming import quotes as qs

from .conftest import duck
from .helpers import assert_same_rows

START = dt.datetime(2023, 12, 1, 15, tzinfo=dt.timezone.utc)


def quote(number, symbol, at, delay=0, price=10.0, volume=1):
    """A made-up quote `at` seconds after the start that arrives `delay` seconds later."""
    return (number, symbol, "s", START + dt.timedelta(seconds=at), price, volume, None, None, START + dt.timedelta(seconds=at + delay))


@pytest.fixture
def root(spark):
    return store.job_root(spark, "stream-test")


def land(spark, root, rows):
    spark.createDataFrame(rows, SCHEMAS["quotes"]).coalesce(1).write.mode("append").parquet(f"{root}/landed")


def minutes(spark, root):
    bars = qs.read_minute_bars(spark, root).withColumn("minute", ((F.unix_timestamp("minute_start") - START.timestamp()) / 60).cast("int"))
    return sorted((r.symbol, r.minute, r.open, r.close, r.volume, r.n_quotes) for r in bars.collect())


def test_bars_are_written_once_when_finished(spark, root):
    land(spark, root, [quote(1, "A", 5), quote(1, "A", 5), quote(2, "A", 50, price=12.0), quote(3, "B", 30, 599), quote(4, "A", 70, price=None)])
    qs.run_minute_bars(spark, f"{root}/landed", root)
    assert minutes(spark, root) == []  # the clock stands at 629 seconds
    land(spark, root, [quote(5, "A", 59, 600, volume=None), quote(6, "A", 0, 659.5), quote(7, "A", 100)])
    qs.run_minute_bars(spark, f"{root}/landed", root)
    assert minutes(spark, root) == []  # a second before the first minute ends for good
    land(spark, root, [quote(8, "A", 50, 610, price=99.0)])  # late and dropped, but it moves the clock
    qs.run_minute_bars(spark, f"{root}/landed", root)
    first = [("A", 0, 10.0, 10.0, 2, 3), ("B", 0, 10.0, 10.0, 1, 1)]
    assert minutes(spark, root) == first
    qs.run_minute_bars(spark, f"{root}/landed", root, end=True)
    assert minutes(spark, root) == sorted([*first, ("A", 1, 10.0, 10.0, 1, 1)])
    counts = spark.read.parquet(f"{root}/quote_counts").agg(F.sum("quotes_read"), F.sum("late_quotes")).first()
    assert tuple(counts) == (9, 2)


def test_counts_survive_many_batches(spark, root):
    rows = spark.createDataFrame([quote(i, "A", i, 700 * (i % 2)) for i in range(104)], SCHEMAS["quotes"])
    rows.repartition(104, "quote_id").write.option("maxRecordsPerFile", 1).parquet(f"{root}/landed")
    qs.run_quote_counts(spark, f"{root}/landed", root, files_per_trigger=1)
    counts = spark.read.parquet(f"{root}/quote_counts")
    assert counts.count() > 100 and tuple(counts.agg(F.sum("quotes_read"), F.sum("late_quotes")).first()) == (104, 52)


def test_latest_predictions_ignore_a_repeated_batch(spark, data_dir, root):
    latest = smp.stream_latest(spark, os.path.join(data_dir, "sf0.001"), root=root).collect()
    log = spark.read.parquet(f"{root}/predictions")
    assert len(latest) == log.select("symbol").distinct().count()
    sf.publish_latest(spark, log, root, 1)
    sf.publish_latest(spark, log, root, 1)
    assert_same_rows(sf.read_latest(spark, root).select(*latest[0].__fields__).collect(), latest)


def test_features_equal_batch_and_follow_only_new_bars(spark, data_dir, root):
    base = os.path.join(data_dir, "sf0.001")
    got = smp.stream_features(spark, base, root=root).collect()
    assert_same_rows(got, sf.features_batch(smp.finished_minute_bars(spark, base)).collect(), tol=1e-9)
    assert smp.stream_features(spark, base, root=root).count() == len(got)  # nothing new, nothing repeated


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restart_delivers_every_bar_once(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    assert_same_rows(smp.stream_features_restart(spark, base).collect(), duck(base).execute(smp.STREAM_FEATURES_RESTART_SQL).fetchall())


def test_predictions_match_sql(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    assert_same_rows(smp.stream_predictions(spark, base).collect(), duck(base).execute(smp.STREAM_PREDICTIONS_SQL).fetchall())
