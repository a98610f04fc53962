"""A/B experiment jobs over the experiment config and metric observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import experiments as ex
from .common import out, table


def _inputs(spark: SparkSession, base: str):
    return table(spark, base, "ab_tests"), table(spark, base, "ab_observations")


def ab_assignment(spark: SparkSession, base: str) -> DataFrame:
    tests, obs = _inputs(spark, base)
    return out(ex.assign(obs, tests), "test_id string, user_id string, bucket int, variant string")


def _welch(spark: SparkSession, base: str) -> DataFrame:
    tests, obs = _inputs(spark, base)
    stats = ex.arm_stats(ex.clean_observations(obs, tests), ["test_id", "metric_name"])
    return ex.welch(stats.where((F.col("n_a") >= 2) & (F.col("n_b") >= 2)))


def ab_welch_test(spark: SparkSession, base: str) -> DataFrame:
    df = _welch(spark, base).withColumnsRenamed({
        "n_a": "n_champion", "n_b": "n_challenger", "m_a": "mean_champion", "m_b": "mean_challenger"})
    return out(df, "test_id string, metric_name string, n_champion bigint, n_challenger bigint, "
                   "mean_champion double, mean_challenger double, difference double, "
                   "relative_difference double, t double, p double, cohens_d double, "
                   "ci_low double, ci_high double, power double")


def ab_test_verdict(spark: SparkSession, base: str, min_n: int = 1000) -> DataFrame:
    tests, obs = _inputs(spark, base)
    clean = ex.clean_observations(obs, tests).join(
        tests.select("test_id", F.col("success_metric").alias("metric_name")),
        ["test_id", "metric_name"])
    stats = ex.welch(ex.arm_stats(clean, ["test_id"]))
    df = tests.select("test_id").join(stats, "test_id", "left")
    n = F.coalesce(F.col("n_a"), F.lit(0)) + F.coalesce(F.col("n_b"), F.lit(0))
    df = df.withColumn("n", n)
    insufficient = (F.coalesce(F.col("n_a"), F.lit(0)) < 2) | (F.coalesce(F.col("n_b"), F.lit(0)) < 2) | (F.col("n") < min_n)
    status = F.when(insufficient, "insufficient_data").when(F.col("p") >= 0.05, "inconclusive").otherwise("significant")
    df = df.withColumn("status", status)
    winner = F.when(F.col("status") == "significant",
                    F.when(F.col("m_b") > F.col("m_a"), "challenger").otherwise("champion"))
    conf = (0.5 * (1.0 - F.col("p")) + 0.3 * F.least(F.abs(F.col("cohens_d")), F.lit(1.0))
            + 0.2 * F.least(F.col("n") / float(min_n), F.lit(1.0)))
    df = df.withColumns({"winner": winner, "confidence": F.when(~insufficient, conf)})
    return out(df, "test_id string, n bigint, status string, winner string, p double, confidence double")


def ab_pooled_test(spark: SparkSession, base: str, min_per_arm: int = 100) -> DataFrame:
    tests, obs = _inputs(spark, base)
    stats = ex.arm_stats(ex.clean_observations(obs, tests, nan_as_zero=True), ["test_id", "metric_name"])
    df = ex.pooled(stats.where((F.col("n_a") >= min_per_arm) & (F.col("n_b") >= min_per_arm)))
    return out(df, "test_id string, metric_name string, difference double, t double, p double, "
                   "ci_low double, ci_high double, significant boolean")


# Reference SQL (DuckDB): bucket of the MD5 digest as a 128-bit unsigned integer.
AB_ASSIGNMENT_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM ab_observations),
b AS (SELECT user_id, (('0x' || md5(user_id))::UHUGEINT % 100)::int AS bucket FROM u)
SELECT t.test_id, b.user_id, b.bucket,
  CASE WHEN b.bucket / 100.0 < t.traffic_split THEN 'challenger' ELSE 'champion' END
FROM b, ab_tests t
"""
