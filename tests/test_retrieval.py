"""Nearest texts: every pair is compared, whatever the number of shards."""

import re

import numpy as np

from pyspark.sql import functions as F

from tidemark.operators import text
from tidemark.plans.text import retrieval_context


def test_shards_and_unknown_words_change_no_match(spark):
    r = np.random.default_rng(4)
    words = [f"w{i}" for i in range(12)]
    docs = [(i, " ".join(r.choice(words, 20))) for i in range(90)] + [(90 + i, "w1 w2 w3") for i in range(8)]  # made up, with copies
    asked = [(i, " ".join([*r.choice(words, 4), f"only{i % 3}"])) for i in range(30)] + [(30, "nothing known")]
    q = text.terms(spark.createDataFrame(asked, "q long, t string"), ["q"], F.col("t"))
    d = spark.createDataFrame([(i, t.replace(" ", "\n")) for i, t in docs], "d long, _words string")
    count = lambda t: np.array([t.split().count(w) for w in words])
    expected = set()
    for i, t in asked:
        norm = sum(t.split().count(w) ** 2 for w in set(t.split()))
        score = [(count(t) @ count(u), j, count(u) @ count(u)) for j, u in docs]
        kept = sorted((-(s * s / n), j) for s, j, n in score if 100 * s * s >= 25 * norm * n)[:3]
        expected |= {(i, rank, j) for rank, (_, j) in enumerate(kept, 1)}
    assert len(expected) > 60
    for shard_rows in (7, 1000):
        got = text.most_similar(q, d, ["q"], ["d"], 0.5, 3, shard_rows).collect()
        assert {(x.q, x["rank"], x.d) for x in got} == expected and len(got) == len(expected)


def test_copies_of_the_queries_stay_few():
    assert [text.shard_count(n, 12) for n in (0, 8000, 8001, 100_000, 1_000_000)] == [1, 1, 2, 12, 16]
    assert text.shard_count(90, 2, 7) == 13


def test_context_leaves_article_texts_in_place(spark, tmp_path, capsys):
    r = np.random.default_rng(6)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "ru", "sa") for b in range(100)]
    news = [(i, " ".join(r.choice(words, 150)), f"feed {i % 3}") for i in range(1200)]  # made-up articles
    news += [(1200, "copper mines report higher output and lower costs this year", None), (1201, "tanker rates fall as more ships leave the yards this year", "feed 1")]
    asked = [(1, "copper mines output"), (2, "tanker rates"), (3, "copper mines output"), (3, "tanker rates"), (4, "nothing")]  # made-up prompts
    spark.createDataFrame(news, "article_id long, content string, source_name string").write.parquet(f"{tmp_path}/news_articles.parquet")
    spark.createDataFrame(asked, "response_id long, prompt_text string").write.parquet(f"{tmp_path}/llm_responses.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        df = retrieval_context(spark, str(tmp_path))
        df.explain()
        assert not re.search(r"Exchange hashpartitioning\(article_id#\d+L, chunk_id", capsys.readouterr().out)
        found = {x.response_id: x for x in df.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    copper, tanker = f"1. {news[1200][1]}", f"1. {news[1201][1]}"
    assert {i: (x.n_contexts, x.sources, x.context) for i, x in found.items()} == {
        1: (1, ["Unknown"], copper), 2: (1, ["feed 1"], tanker), 3: (2, ["Unknown", "feed 1"], f"{copper}\n{tanker}")}
