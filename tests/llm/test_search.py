"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from tidemark.llm import search

DOCS, QUERIES = "doc_id long, text string, query long, n string", "item_id string, text string, rank int"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, queries, k):
    held = [(id, Counter(terms(text))) for id, text, *_ in docs]
    sizes = [sum(c.values()) for _, c in held]
    full, length = sum(n > 0 for n in sizes), sum(sizes)
    frequency = Counter(t for _, c in held for t in c)
    out = Counter()
    for item, text in {q[:2] for q in queries}:
        scores = []
        for (id, c), n in zip(held, sizes):
            score = sum(math.floor(1000 * math.log((2 * full + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * (25 + 75 * n * full // length)))
                        for t in terms(text) if c[t])
            scores.append((-score, id is None, id or 0, id))
        out.update((item, rank, id, -score) for rank, (score, _, _, id) in enumerate(sorted(s for s in scores if s[0])[:k], 1))
    return out


@pytest.mark.parametrize("coordinates, batch_terms", [(1024, 20_000), (3, 60)])  # the second has loose bounds and many batches
def test_best_documents(spark, coordinates, batch_terms):
    r = random.Random(4)
    words = [f"w{int(r.paretovariate(0.7)) % 90}" for _ in range(3000)] + ["É", "É", "é"]
    docs = [(i, " ".join(r.choices(words, k=r.randrange(1, 60))).title(), 0, "x") for i in range(400)]
    docs += [(1000 + i, docs[7][1], 0, "x") for i in range(30)] + [(-1, None, 0, "x"), (-2, "", 0, "x"), (-3, "!?", 0, "x"), (None, docs[7][1], 0, "x"), (5000, "w1-" * 5000, 0, "x")]
    queries = [(f"q{i}", " ".join(r.choices(words, k=r.randrange(1, 12))), 0) for i in range(30)]
    queries += [("copy", docs[7][1], 0), ("none", None, 0), ("empty", "...", 0), ("unknown", "nowhere", 0), (None, "w1 w1 É", 0), queries[0], ("q0", "w2", 0)]
    got = search.search(spark.createDataFrame(docs, DOCS).repartition(4), spark.createDataFrame(queries, QUERIES), 7, coordinates=coordinates, batch_terms=batch_terms)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == expected(docs, queries, 7)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a", 0, "x")], DOCS), spark.createDataFrame([("q", "a", 0)], QUERIES)
    assert search.search(docs.limit(0), queries).count() == 0 and search.search(docs, queries.limit(0)).count() == 0
