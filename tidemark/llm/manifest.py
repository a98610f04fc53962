"""A Merkle manifest of a table: one root that pins down every row, with a proof for each.

Rows are the leaves of one tree per group, and the groups' roots are the leaves of a last
tree. Trees are cut into superblocks of a few levels. On the way up every superblock gives one
node to the next table, which is that many times smaller. On the way down the nodes of a superblock
meet the few outer nodes that they need and finish their proofs in one step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

FAN = 8
LEVELS = 4  # of a superblock, which then has 4096 nodes
_NODE = "tree string, pos long, total long, digest string"


def leaf(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values in order, each as its UTF-8 byte count, ":" and itself; null as "-"."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _hash(parts: Sequence[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _levels(nodes: pd.DataFrame, height: int) -> list[list[str]]:
    """A superblock's nodes and all levels above them, up to its own root or that of a smaller tree."""
    digests, total = nodes["digest"].tolist(), int(nodes["total"].iloc[0])
    levels = [digests]
    while total > 1 and len(levels) <= height:
        digests = [_hash(digests[i : i + FAN]) for i in range(0, len(digests), FAN)]
        levels.append(digests)
        total = -(-total // FAN)
    return levels


def _path(levels: list[list[str]], i: int) -> Iterator[str]:
    """The siblings of node `i` inside its superblock: for each level those on the left, then those on the right."""
    for level in levels[:-1]:
        run, k = level[i // FAN * FAN : i // FAN * FAN + FAN], i % FAN
        yield "".join(run[:k])
        yield "".join(run[k + 1 :])
        i //= FAN


def _lift(nodes: pd.DataFrame, height: int) -> pd.DataFrame:
    """The one node that a superblock gives to the next table."""
    nodes = nodes.sort_values("pos")
    first, block = nodes.iloc[0], FAN**height
    top = _levels(nodes, height)[-1][0]
    return pd.DataFrame({"tree": [first["tree"]], "pos": [first["pos"] // block], "total": [-(-first["total"] // block)], "digest": [top]})


def _descend(nodes: pd.DataFrame, outer: pd.DataFrame, height: int) -> pd.DataFrame:
    """Join the outer path of a superblock to the path of each of its nodes."""
    nodes, above = nodes.sort_values("pos"), outer.iloc[0]
    levels = _levels(nodes, height)
    rest = list(above["path"])
    return pd.DataFrame({"tree": nodes["tree"], "pos": nodes["pos"], "subroot": above["subroot"], "root": above["root"],
                         "path": [[*_path(levels, i), *rest] for i in range(len(nodes))]})


def _finish(nodes: pd.DataFrame, outer: pd.DataFrame, height: int) -> pd.DataFrame:
    """Reduce a superblock of leaves, complete their proofs and fold the received leaves up to the root."""
    nodes, above = nodes.sort_values("pos"), outer.iloc[0]
    levels = _levels(nodes, height)
    rest, proofs, folded = list(above["path"]), [], []
    for i, node in enumerate(nodes["received"]):
        path = [*_path(levels, i), *rest]
        proofs.append(_hash(path))
        for left, right in zip(path[::2], path[1::2]):
            node = _hash((left, node, right))
        folded.append(node)
    return pd.DataFrame({"id": nodes["id"], "leaf": nodes["digest"], "subroot": above["subroot"], "root": above["root"],
                         "proof_sha256": proofs, "folded_root": folded})


def _place(nodes: DataFrame, *order: str) -> DataFrame:
    """Add `pos`, the place in the tree, and `total`, the tree's number of nodes.

    Rows are range-partitioned; only counts per partition and tree are summed.
    """
    placed = nodes.orderBy("tree", *[F.col(c).asc_nulls_first() for c in order]).withColumn("at", F.monotonically_increasing_id())
    placed = placed.withColumn("part", F.shiftright("at", 33)).checkpoint()
    whole = Window.partitionBy("tree")
    parts = (placed.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
             .select("tree", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("total")))
    return placed.join(parts, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _tables(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes and every smaller table above them; the last holds one root per tree."""
    tables = [nodes]
    while (tables[-1].agg(F.max("total")).first()[0] or 0) > 1:
        blocks = tables[-1].select("tree", "pos", "total", "digest").groupBy("tree", F.expr(f"pos div {FAN**height}"))
        tables.append(blocks.applyInPandas(lambda nodes: _lift(nodes, height), _NODE).checkpoint())
    return tables


def _meet(nodes: DataFrame, outer: DataFrame, height: int, finish: Callable, schema: str) -> DataFrame:
    """Cogroup the nodes of every superblock with the outer path of its root."""
    blocks = nodes.groupBy("tree", F.expr(f"pos div {FAN**height}")).cogroup(outer.groupBy("tree", "pos"))
    return blocks.applyInPandas(lambda nodes, outer: finish(nodes, outer, height), schema)


def manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), id: str = "doc_id", group: str = "lang",
             received: Mapping[str, Column] | None = None, height: int = LEVELS) -> DataFrame:
    """The leaf of every row, its way to the root, and whether the row as received still leads there.

    Returns `id`, `leaf`, `subroot` of the row's group, `root`, `proof_sha256` over all siblings on the
    way up, `folded_root` and `verified`. `received` replaces columns by what came back from a copy
    of the table; without it every row is verified against itself.

    A leaf is a digest of `columns`. In each group, null included, leaves ascend by id, and
    runs of eight nodes become one until one is left. The groups' roots, null first, form the
    last tree in the same way. Rows without an id come first, and rows with the same id follow the order of
    their digests. An empty table has no rows and no root. A superblock has `height` levels.
    """
    checkpoint_dir(docs.sparkSession)
    now = {c: F.col(f"`{c}`") for c in columns} | dict(received or {})
    known = docs.select(
        F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0")).alias("tree"), F.col(id).cast("long").alias("id"),
        leaf([F.col(f"`{c}`") for c in columns]).alias("digest"), leaf([now[c] for c in columns]).alias("received"))
    # pandas would turn integers beside a null into floats
    leaves = _place(known, "id", "digest", "received").withColumn("id", F.col("id").cast("string")).checkpoint()
    trees = _tables(leaves, height)
    roots = trees[-1].select("digest", F.col("tree").alias("group"), F.lit("").alias("tree"))
    upper = _tables(_place(roots, "group").checkpoint(), height)

    way = "tree string, pos long, subroot string, root string, path array<string>"
    outer = upper[-1].select("tree", "pos", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast("array<string>").alias("path"))
    for nodes in upper[-2::-1]:
        outer = _meet(nodes.select("tree", "pos", "total", "digest"), outer, height, _descend, way)
    outer = (upper[0].select("pos", "group", "digest").join(outer.drop("subroot", "tree"), "pos")
             .select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("digest").alias("subroot"), "root", "path"))
    for nodes in trees[-2:0:-1]:
        outer = _meet(nodes, outer, height, _descend, way)
    done = _meet(leaves, outer, height, _finish, "id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return done.withColumns({"id": F.col("id").cast("long"), "verified": F.col("folded_root") == F.col("root")}).withColumnRenamed("id", id)
