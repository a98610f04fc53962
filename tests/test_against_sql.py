"""Each query against its reference SQL run by DuckDB over the same Parquet tables."""

import os

import pytest
from tidemark.plans import streams as smp
from tidemark.plans import text as txp

from .conftest import duck
from .helpers import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_retrieval_at_lower_threshold_matches_brute_force(spark, data_dir, scale):
    from tidemark.plans import text as txp
    sf_dir = os.path.join(data_dir, scale)
    got = txp._retrieve(spark, sf_dir, 0.3, 3).select(
        "response_id", "rank", "article_id", "chunk_id", "score").collect()
    expected = duck(sf_dir).execute(txp.SIMILARITY_TOP_3_AT_03_SQL).fetchall()
    assert len(expected) > 0
    assert_same_rows(got, expected)
