"""Macro observations as they were known on each day."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.operators.quantiles import exact_percentiles
from tidemark.plans import features

from .conftest import duck
from .helpers import assert_same_rows


def test_revisions_appear_from_their_publication_on(spark):
    day, at = lambda n: dt.date(2023, 3, n), lambda n, h=22: dt.datetime(2023, 3, n, h, tzinfo=dt.timezone.utc)
    series = [(1, "vix", day(1), 10.0, at(1)), (2, "vix", day(2), 20.0, at(2)), (3, "vix", day(1), 11.0, at(3)),  # an old day, revised
              (4, "vix", day(4), 40.0, at(4)), (5, "vix", day(4), 44.0, at(6, 0)), (6, "vix", day(5), None, at(5)), (7, "dxy", day(2), 1.0, at(3, 0))]
    got = features.macro_as_known(spark.createDataFrame(series, "obs_id long, series string, obs_date date, value double, published_at timestamp"),
                                  spark.createDataFrame([(dt.date(2023, 2, 28),), *((day(n),) for n in range(1, 8))], "bar_date date"))
    found = {r.bar_date.day: (r.vix, r.dollar_index, r.interest_rate) for r in got.collect()}
    assert found == {28: (None, None, None), 1: (10.0, None, None), 2: (20.0, None, None), 3: (20.0, 1.0, None), 4: (40.0, 1.0, None),
                     5: (40.0, 1.0, None), 6: (44.0, 1.0, None), 7: (44.0, 1.0, None)}


def test_macro_columns_match_sql(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_dir, folder)
        got = features.macro_features(spark, base).select("bar_date", "interest_rate", "vix", "vix_scaled", "dollar_index")
        assert_same_rows(got.collect(), duck(base).execute(features.MACRO_AS_KNOWN_SQL).fetchall())


def test_percentiles_of_many_equal_values(spark):
    rows = spark.range(30_000).selectExpr("'a' AS k", "CAST(CASE WHEN id < 20000 THEN 5 ELSE id END AS double) AS x").unionByName(
        spark.createDataFrame([("b", 1.0), ("b", 2.0), ("b", None), ("c", None)], "k string, x double"))
    got = {r.k: (r.q, r.m, r.top) for r in exact_percentiles(rows, ["k"], "x", {"q": 0.25, "m": 0.5, "top": 0.9}, accuracy=100).collect()}
    expected = {r.k: tuple(r.p) for r in rows.where("x IS NOT NULL").groupBy("k").agg(F.percentile("x", [0.25, 0.5, 0.9]).alias("p")).collect()}
    assert got == expected
