"""Jobs that keep tables: what a second, third or fifth run on the same store does."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import responses, text
from tidemark.plans import indicators
from tidemark.sources import feature_table, store


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "store")


def test_feature_table_takes_five_days_and_reads_each_value_once(spark, root):
    day = lambda n: dt.datetime(2023, 12, 20 + n)
    for n in range(5):
        rows = [(f"S{i}", "rsi", day(k), "1", float(i + k)) for i in range(30) for k in (n, max(0, n - 1))]
        written = feature_table.append(spark, spark.createDataFrame(rows, "entity_id string, feature_name string, ts timestamp, version string, value double"), root)
        assert written == 30
    stored = feature_table.read(spark, root)
    assert stored.count() == stored.dropDuplicates(feature_table.KEY).count() == 150


def test_snapshot_job_runs_on_successive_days(spark, sf_small, root):
    for day in ("2023-12-27", "2023-12-28", "2023-12-29"):
        indicators.indicator_snapshot(spark, sf_small, as_of=day, root=root)
    stored = feature_table.read(spark, root)
    assert stored.count() == stored.dropDuplicates(feature_table.KEY).count() > 0


@pytest.mark.parametrize("query,chunk", [(52, 13), (56, 14), (88, 22), (104, 26)])
def test_matches_exactly_at_the_threshold_are_found(spark, query, chunk):
    # the chunk holds a quarter of the query's terms, once each: cosine 0.5
    q = spark.createDataFrame([(1, f"t{i:03}", 1) for i in range(query)], "q long, term string, tf long")
    d = spark.createDataFrame([(2, f"t{i:03}", 1) for i in range(chunk)], "d long, term string, tf long")
    got = text.cosine_top_k(q, d, ["q"], ["d"], 0.5 - 1e-12, 3).collect()
    assert [(r.q, r.d) for r in got] == [(1, 2)] and abs(got[0].score - 0.5) < 1e-9


def test_answer_scores_by_hand(spark):
    # invented answers
    rows = [(1, "Volatility is high. Hedge the exposure now. Sell at $12.50.", "volatility outlook"), (2, "", "volatility"), (3, "Yes. Yes. Yes.", "")]
    df = spark.createDataFrame(rows, "id long, t string, p string")
    rubric = {r.id: r for r in df.select("id", *[c.alias(n) for n, c in responses.rubric(F.col("t")).items()]).collect()}
    quality = {r.id: r for r in df.select("id", *[c.alias(n) for n, c in responses.quality(F.col("t"), F.col("p")).items()]).collect()}
    assert rubric[1].risk_awareness == pytest.approx(0.9) and rubric[1].actionability == pytest.approx(0.5)
    assert rubric[1].length_score == pytest.approx(0.25)
    assert quality[1].relevance == pytest.approx(0.5) and quality[1].financial == pytest.approx(2 / 3)
    assert quality[3].clarity == pytest.approx(1 / 45)
    assert all(v == 0 for v in (*rubric[2][1:], *quality[2][1:]))
