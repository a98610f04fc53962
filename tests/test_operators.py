"""Operator checks on small hand-made rows, including odd ones (nulls, ties, repeats)."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tidemark.operators import experiments as ex
from tidemark.operators import indicators as ind
from tidemark.operators import ingest as ig
from tidemark.operators import strategy as st


def bars_from(spark, closes, symbol="AAA"):
    d0 = dt.date(2023, 1, 2)
    rows = [(symbol, d0 + dt.timedelta(days=i), c, c, c, c, 1000) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, bar_date date, open double, high double, "
                                       "low double, close double, volume bigint")


def test_ewm_forms(spark):
    df = ind.add_ewm(bars_from(spark, [1.0, 2.0, 3.0, 4.0]),
                     [ind.Ewm("adj", "close", 3), ind.Ewm("rec", "close", 3, adjust=False)])
    rows = df.orderBy("bar_date").collect()
    assert [round(r.rec, 6) for r in rows] == [1.0, 1.5, 2.25, 3.125]
    assert [round(r.adj, 6) for r in rows] == [1.0, 1.666667, 2.428571, 3.266667]


def test_rsi_rising_series(spark):
    df = ind.rsi(bars_from(spark, [float(x) for x in range(1, 15)]), (14,))
    vals = [r.rsi_14 for r in df.orderBy("bar_date").collect()]
    assert vals[:13] == [None] * 13 and vals[13] == 100.0


def test_md5_buckets(spark):
    # Made-up user ids for the test.
    df = spark.createDataFrame([("test_user",), ("user_12345",), ("demo_user_001",)], "user_id string")
    got = {r.user_id: r.b for r in df.select("user_id", ex.md5_bucket(F.col("user_id")).alias("b")).collect()}
    assert got == {"test_user": 87, "user_12345": 61, "demo_user_001": 74}


def test_var_of_four_values(spark):
    df = spark.createDataFrame([("A", float(v)) for v in (1, 2, 3, 4)], "symbol string, ret double")
    assert df.agg(F.percentile("ret", 0.05)).first()[0] == pytest.approx(1.15)


def test_bar_upsert_is_order_free(spark):
    ts = dt.datetime(2023, 1, 3, 22, 0)
    rows = [(1, "AAA", dt.date(2023, 1, 3), 10.0, 11.0, 9.0, 10.5, 100, "vendor_a", ts),
            (2, "AAA", dt.date(2023, 1, 3), 10.0, 11.0, 9.0, 10.7, 100, "vendor_b", ts + dt.timedelta(hours=1)),
            (3, "AAA", dt.date(2023, 1, 3), 10.0, 9.0, 11.0, 10.9, 100, "vendor_b", ts + dt.timedelta(hours=2)),
            (2, "AAA", dt.date(2023, 1, 3), 10.0, 11.0, 9.0, 10.7, 100, "vendor_b", ts + dt.timedelta(hours=1)),
            (4, "BBB", dt.date(2023, 1, 3), None, 11.0, 9.0, float("nan"), None, "vendor_a", ts)]
    schema = ("bar_id long, symbol string, bar_date date, open double, high double, low double, "
              "close double, volume long, source string, ingested_at timestamp")
    df = spark.createDataFrame(rows, schema)
    once = ig.bar_store_view(ig.bar_candidates(df)).collect()
    a = spark.createDataFrame(rows[:2], schema)
    b = spark.createDataFrame(rows[2:], schema)
    twice = ig.bar_store_view(ig.merge_bar_states(ig.bar_candidates(b), ig.bar_candidates(a))).collect()
    assert sorted(once) == sorted(twice)
    assert len(once) == 1 and once[0].close == 10.7 and once[0].versions == 3


def test_symbol_normalisation(spark):
    df = spark.createDataFrame([([" qzx", "$QZX", "abc", "", None, " $zz "],)], "s array<string>")
    assert df.select(ig.normalise_symbols(F.col("s"))).first()[0] == ["ABC", "QZX", "ZZ"]


def test_trend_strategy_round_trip(spark):
    closes = [100.0] * 21 + [100.0 + 2 * i for i in range(1, 30)] + [150.0 - 5 * i for i in range(1, 10)]
    res = st.trend_strategy(bars_from(spark, closes)).first()
    assert res.trades >= 1
    assert res.buy_hold_return == pytest.approx(closes[-1] / closes[0] - 1.0)
    assert math.isfinite(res.strategy_return)


def test_exact_percentiles_equal_spark_percentile(spark):
    import random
    from tidemark.operators.quantiles import exact_percentiles
    rnd = random.Random(3)
    rows = ([("a", rnd.gauss(0, 1)) for _ in range(50000)] + [("b", float(rnd.randint(0, 5))) for _ in range(3000)]
            + [("c", 1.0), ("d", None)] + [("e", float(v)) for v in (1, 2, 3, 4)])
    df = spark.createDataFrame(rows, "k string, x double")
    qs = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p0": 0.0, "p1": 1.0}
    got = {r.k: r for r in exact_percentiles(df, ["k"], "x", qs).collect()}
    exp = {r.k: r for r in df.groupBy("k").agg(*[F.percentile("x", q).alias(n) for n, q in qs.items()]).collect()}
    for k in ("a", "b", "c", "e"):
        for n in qs:
            assert got[k][n] == exp[k][n], (k, n)
    assert "d" not in got


def test_feature_table_insert_if_absent(spark):
    from tidemark.sources import feature_table, store
    root = store.job_root(spark, "feature-table-test")
    ts = dt.datetime(2023, 12, 1, 21, 0)
    rows = spark.createDataFrame([("AAA", "sma_20", ts, "1.0", 10.0), ("AAA", "rsi_14", ts, "1.0", 55.0),
                                  ("AAA", "sma_20", ts, "1.0", 10.0)],
                                 "entity_id string, feature_name string, ts timestamp, version string, value double")
    assert feature_table.append(spark, rows, root) == 2
    assert feature_table.append(spark, rows, root) == 0
    assert feature_table.read(spark, root).count() == 2


def test_document_index_round_trip(spark, data_dir):
    import os
    from tidemark.plans import text as txp
    from tidemark.sources import store
    root = store.job_root(spark, "index-test")
    per_doc = txp.document_index(spark, os.path.join(data_dir, "sf0.001"), root=root)
    index = store.read_latest(spark, root, "chunk_index")
    doc = per_doc.orderBy("document_id").first()
    chunks = txp.fetch_document(index, doc.document_id).collect()
    assert len(chunks) == doc.n_chunks and [c.chunk_id for c in chunks] == sorted(c.chunk_id for c in chunks)
    assert all(len(c.embedding) == 384 for c in chunks)
    gone = txp.delete_documents(index, spark.createDataFrame([(doc.document_id,)], "document_id string"))
    assert gone.where(gone.document_id == doc.document_id).count() == 0
    assert gone.count() == index.count() - doc.n_chunks
