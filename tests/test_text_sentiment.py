"""Sentiment per symbol from a classifier."""

from tidemark.plans.text import sentiment_model_scoring


def test_only_the_first_texts_count(spark, sf_small):
    whole = {r.symbol: r.n_texts for r in sentiment_model_scoring(spark, sf_small).collect()}
    first = {r.symbol: r.n_texts for r in sentiment_model_scoring(spark, sf_small, first_n=2).collect()}
    assert max(whole.values()) > 2 and first == {s: min(n, 2) for s, n in whole.items()}
