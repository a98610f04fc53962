"""Secret scans: find credentials in texts and tell owners' own from widely copied examples.

A value that many owners or many different texts hold is a sample from a manual or a shared
library; one that a single owner holds in a few texts looks live. Both are counted over the
whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

_NAMES = r"(?:password|passwd|secret|token|api_?key)"
#: Kind, pattern, group that holds the value, shortest accepted value.
PATTERNS = (
    ("assign", rf"(?i){_NAMES}[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Long tokens without a telling name. They count only if they mix cases and digits and look live.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}+", 0, 24)
MAX_TEXTS = 10  # different texts in which an owner may use a credential of its own
_MIXED = "(?s)^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])"


def spans(text: Column, kind: str, pattern: str, group: int, shortest: int,
          shape: str = "") -> Column:
    """All matches of `pattern` whose value has the length and shape, as structs of start, end (code points, end exclusive), kind and SHA-256 of the value.

    The pieces between matches and the matches themselves alternate, so their running
    lengths give the positions.
    """
    matches, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    parts = F.arrays_zip(gaps.alias("gap"), F.transform(matches, lambda x: F.length(x)).alias("size"), values.alias("value"))
    item = "array<struct<start:int,end:int,kind:string,value:string>>"
    placed = F.aggregate(
        F.filter(parts, lambda p: p["size"].isNotNull()), F.struct(F.lit(0).alias("at"), F.array().cast(item).alias("found")),
        lambda s, p: F.struct(
            (s["at"] + p["gap"] + p["size"]).alias("at"),
            F.when((F.length(p["value"]) >= shortest) & p["value"].rlike(shape), F.concat(s["found"], F.array(F.struct(
                (s["at"] + p["gap"]).alias("start"), (s["at"] + p["gap"] + p["size"]).alias("end"),
                F.lit(kind).alias("kind"), F.sha2(p["value"], 256).alias("value"))))).otherwise(s["found"]).alias("found")),
        lambda s: s["found"])
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(item))


def scan(docs: DataFrame, text: str = "text", owner: str = "source", max_owners: int = 1,
         max_texts: int = MAX_TEXTS) -> DataFrame:
    """Add `secrets` to `docs`: every span of a credential with its kind and how many rows and owners hold the value.

    An element has `start`, `end`, `kind`, `documents`, `owners` and `live` (at most
    `max_owners` owners and `max_texts` different texts hold the value). Named and well-formed credentials are always
    listed; opaque tokens only if live. A null text has none, null owners count as one
    owner, and repeated rows are scanned one by one. Elements are ordered by start, then
    kind as listed in `PATTERNS`.

    The found values are written once; hashes are counted over distinct owners and texts before
    they are joined back, so a value copied into many documents stays one small row.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    found = docs.drop("secrets").select(
        F.struct(*[c for c in docs.columns if c not in (text, "secrets")]).alias("doc"), F.col(owner).alias("owner"),
        F.monotonically_increasing_id().alias("row"), F.xxhash64(body).alias("print"),
        F.concat(*[spans(body, *p) for p in PATTERNS], spans(body, *OPAQUE, _MIXED)).alias("found"))
    path = scratch_path(docs.sparkSession, "secrets")
    found.write.parquet(path)
    found = docs.sparkSession.read.schema(found.schema).parquet(path)
    single = found.select("row", "owner", "print", F.explode("found").alias("f")).select("row", "owner", "print", "f.*")
    holders = (single.groupBy("value", "owner", "print").agg(F.count_distinct("row").alias("documents"))
               .groupBy("value").agg(F.sum("documents").alias("documents"), F.count_distinct(F.struct("owner")).alias("owners"),
                                     F.count_distinct("print").alias("texts")))
    order = F.array_position(F.array(*[F.lit(p[0]) for p in (*PATTERNS, OPAQUE)]), F.col("kind"))
    judged = (single.join(holders, "value").withColumn("live", (F.col("owners") <= max_owners) & (F.col("texts") <= max_texts))
              .where(F.col("live") | (F.col("kind") != OPAQUE[0]))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  "start", order.alias("order"), "end", "kind", "documents", "owners", "live"))).alias("secrets")))
    return found.join(judged, "row", "left").select("doc.*", F.coalesce("secrets", F.expr(
        "CAST(array() AS array<struct<start:int,order:bigint,end:int,kind:string,documents:bigint,owners:bigint,live:boolean>>)")).alias("secrets"))
