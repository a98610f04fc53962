"""Merkle manifests against a recursive computation on the driver."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidemark.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, pos int"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(out[-1][i : i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def siblings(tree, i):
    for level in tree[:-1]:
        run = i // 8 * 8
        yield level[run:i], level[i + 1 : run + 8]
        i //= 8


def expected(rows, received):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    keys = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    for k in keys:
        groups[k].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = [levels([leaf(r) for r in groups[k]]) for k in keys]
    top = levels([t[-1][0] for t in trees])
    for j, k in enumerate(keys):
        for i, row in enumerate(groups[k]):
            path = [*siblings(trees[j], i), *siblings(top, j)]
            folded = leaf(received(row))
            for left, right in path:
                folded = digest([*left, folded, *right])
            yield (row[0], trees[j][0][i], trees[j][-1][0], top[-1][0], digest(x for a, b in path for x in a + b), folded, folded == top[-1][0])


@pytest.mark.parametrize("height", [manifest.LEVELS, 1])  # superblocks of one level make many tables
def test_proofs_equal_a_recursive_computation(spark, height):
    rows = [(i, f"s{i % 3}", ["en", "de", None, "é"][min(i % 7, 3)], i, f"Text {i} é", "x", 0) for i in range(150)]
    rows += [(500, None, "", None, None, "x", 0), (None, "s", "en", 1, "A", "x", 0), (None, "s", "en", 1, "B", "x", 0), rows[5], (9, "s", "fr", 0, "", "x", 0)]
    changed = lambda r: (*r[:4], r[4].lower()) if r[0] is not None and r[0] % 4 == 0 and r[4] is not None else r
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = manifest.manifest(docs, received={"text": F.when(F.col("doc_id") % 4 == 0, F.lower("text")).otherwise(F.col("text"))}, height=height)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected(rows, changed)))


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, None, "x", 0)], SCHEMA)
    row = manifest.manifest(docs).first()
    assert row.leaf == row.subroot == row.root == leaf((1, None, None, None, None)) and row.verified
    assert manifest.manifest(docs.limit(0)).count() == 0
