"""Stored drift history, profile patches, the training matrix and the overfit report."""

import datetime as dt

import numpy as np
import pytest

from tidemark.operators import profiles
from tidemark.plans import  responses

from .helpers import assert_same_rows


def test_profile_messages_patch_the_master_in_any_batches(spark):
    master = spark.createDataFrame(
        [("A", "Old A", "Tech", "Chips", "X", 1.0), ("B", "Old B", None, "Food", "Y", 2.0)],
        "symbol string, company_name string, sector string, industry string, exchange string, market_cap double")
    day = lambda n: dt.datetime(2023, 1, n)
    # invented messages, some of them deliberately broken
    rows = [(2, "A", day(1), '{"longName": " New a ", "sector": null, "marketCap": 5}'), (1, "A", day(1), '{"longName": "Lost", "marketCap": 9}'),
            (3, "A", day(2), '{"industry": 7, "marketCap": "12"}'), (4, "A", day(3), "{}"), (5, "A", day(3), "{broken"),
            (6, "A", day(3), "[1]"), (7, "C", day(3), '{"sector": "S"}'), (8, "B", day(4), None)]
    updates = spark.createDataFrame(rows, "update_id long, symbol string, received_at timestamp, payload string")
    expected = [("A", " New a ", None, None, "X", None, 3, day(2)), ("B", "Old B", None, "Food", "Y", 2.0, 0, None)]
    assert_same_rows(profiles.apply_updates(master, updates).collect(), expected)
    half = profiles.apply_updates(master, updates.where("received_at < '2023-01-02'"))
    assert_same_rows(profiles.apply_updates(half, updates.where("received_at >= '2023-01-02'")).collect(), expected)


def test_prompt_variant_score_by_hand(spark, tmp_path):
    # an invented answer
    spark.createDataFrame([("v1", "t", "However, market risk - high"), ("v1", "u", "")], "prompt_variant string, task_type string, response_text string"
                          ).write.parquet(str(tmp_path / "llm_responses.parquet"))
    got = {r.task_type: (r.n, r.mean_score) for r in responses.prompt_variant_scores(spark, str(tmp_path)).collect()}
    assert got == {"t": (1, pytest.approx(0.5)), "u": (1, 0.0), None: (2, pytest.approx(0.25))}
