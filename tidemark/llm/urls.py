"""URL rules: expand every URL into host-suffix and path-prefix expressions and look them up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES_SCHEMA = "host string, path string, verdict string"
#: Blocked and allowed sites; a path ends in "/".
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
_PREFIX = 8  # hexadecimal digits of a digest that the lookup joins on


def rules(spark: SparkSession, rows=RULES) -> DataFrame:
    return spark.createDataFrame(list(rows), RULES_SCHEMA)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) between the first "://" and the next "/", "?" or "#", and the path up to "?" or "#"; both empty without "://"."""
    rest = F.when(F.coalesce(F.instr(url, "://"), F.lit(0)) > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def judge(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to `urls`; columns of the same names are replaced.

    A rule (`host`, `path` ending in "/", `verdict`) fits its host and all subdomains where
    the URL's path starts with its own. The longest fitting rule wins, at equal length the
    one first in code-point order, and of two verdicts for one rule "block". URLs that no
    rule fits, null ones among them, get `default` and a null rule.

    Distinct URLs are expanded, so a URL that fills many rows is looked up once, and no deeper than
    the rules go. Expressions meet the rules on the first 32 bits of their SHA-256, and a full digest confirms each hit.
    """
    added = ("host", "path", "rule", "verdict")
    kept = [F.col(f"`{c}`") for c in urls.columns if c.lower() not in added]
    rows = urls.select(F.struct(*kept).alias("row"), F.col(url).alias("link"))
    host, path = (c.alias(n) for c, n in zip(host_and_path(F.col("link")), added))
    deepest = rules.agg(F.max(F.size(F.split("host", "[.]"))), F.max(F.size(F.split("path", "/")))).first()
    labels, parts = (max(n or 1, 1) for n in deepest)
    distinct = rows.select("link").where("link IS NOT NULL").distinct().select("link", host, path).where("host <> ''")
    suffixes = F.expr(f"transform(sequence(1, least({labels}, size(split(host, '[.]')))), i -> substring_index(host, '.', -i))")
    prefixes = F.expr(f"transform(sequence(1, size(split(path, '/', {parts})) - 1), i -> substring_index(path, '/', i) || '/')")
    expressions = (distinct.where("contains(path, '/')").select("link", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
                   .select("link", F.explode(F.transform("prefixes", lambda p: F.concat("suffix", p))).alias("expression"))
                   .withColumn("digest", F.sha2("expression", 256)))
    known = (rules.select(F.concat("host", "path").alias("rule"), F.col("verdict").alias("said"))
             .where("rule IS NOT NULL AND said IS NOT NULL").groupBy("rule").agg(F.max("said").alias("most"), F.max(F.col("said") == "block").alias("blocks"))
             .select("rule", F.when(F.col("blocks"), F.lit("block")).otherwise(F.col("most")).alias("said"), F.sha2("rule", 256).alias("full")))
    hits = expressions.join(known, F.substring("digest", 1, _PREFIX) == F.substring("full", 1, _PREFIX)).where("digest = full")
    best = hits.groupBy("link").agg(F.min(F.struct((-F.length("rule")).alias("n"), "rule", "said")).alias("best"))
    return rows.join(best, "link", "left").select("row.*", host, path, F.col("best.rule").alias("rule"), F.coalesce("best.said", F.lit(default)).alias("verdict"))
