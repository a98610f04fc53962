"""Groups of identical texts against a dictionary."""

from collections import Counter
from hashlib import sha256

import pytest

from tidemark.llm import copies

SCHEMA = "doc_id long, text string, head string, row int"


def expected(rows):
    groups, out = {}, Counter()
    for id, text, *_ in rows:
        groups.setdefault(text or "", []).append(id)
    for text, ids in groups.items():
        last, kept = max(ids, key=lambda i: (i is not None, i or 0)), False
        for id in ids:
            stays = id == last and not kept
            kept |= stays
            out[id, last, len(ids), stays, sha256(text.encode()).hexdigest()] += 1
    return out


@pytest.mark.parametrize("table_bytes", [1 << 20, 300])  # the second overflows many buckets
def test_groups(spark, table_bytes):
    rows = [(i, f"text {i * i % 40} " * (i % 4 + 1), "x", 0) for i in range(200)] + [(1000 + i, "a third of all rows", "x", 0) for i in range(100)]
    rows += [(-5, None, "x", 0), (-4, "", "x", 0), (None, "é" * 3000, "x", 0), (None, "é" * 3000, "x", 0), (None, "a third of all rows", "x", 0), rows[3], (7, "Text", "x", 0),
             (8, "text", "x", 0), (9, "text ", "x", 0)]
    got = copies.groups(spark.createDataFrame(rows, SCHEMA).repartition(5), table_bytes=table_bytes)
    assert Counter(map(tuple, got.collect())) == expected(rows)


def test_no_rows(spark):
    assert copies.groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_hashes_do_not_join_texts(monkeypatch):
    monkeypatch.setattr(copies.xxhash, "xxh3_64_intdigest", lambda text: 1)
    table = copies.TextTable()
    texts = [str(i).encode() for i in range(700)]
    assert [table.place(t) for t in texts + texts] == [*range(700), *range(700)]
