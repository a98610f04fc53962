"""A/B experiments: deterministic assignment and two-arm significance tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.stats import t_quantile, t_test_p

ARMS = ("champion", "challenger")


def md5_bucket(user: Column, buckets: int = 100) -> Column:
    """(MD5 of the UTF-8 text as an unsigned 128-bit integer) mod ``buckets``.

    The 32 hex digits are folded four 8-digit words at a time (Horner's rule mod
    ``buckets``), so every intermediate fits a 64-bit integer.
    """
    h = F.md5(user)
    r = F.lit(0).cast("long")
    for i in range(4):
        word = F.conv(F.substring(h, 8 * i + 1, 8), 16, 10).cast("long")
        r = (r * (1 << 32) + word) % buckets
    return r.cast("int")


def assign(users: DataFrame, tests: DataFrame) -> DataFrame:
    """Every (test, user): bucket and arm. ``tests`` is the experiment config (a few rows).

    The output is every pair by definition; each user row meets each test once.
    """
    u = users.select("user_id").distinct().withColumn("bucket", md5_bucket(F.col("user_id")))
    t = tests.select("test_id", "traffic_split")
    df = u.crossJoin(t)
    return df.withColumn("variant", F.when(F.col("bucket") / 100.0 < F.col("traffic_split"),
                                           "challenger").otherwise("champion"))


def clean_observations(obs: DataFrame, tests: DataFrame, nan_as_zero: bool = False) -> DataFrame:
    """Observations of configured tests inside their window, arms normalised, one per obs_id."""
    o = obs.dropDuplicates(["obs_id"])
    o = o.withColumn("variant", F.lower(F.trim(F.col("variant")))).where(F.col("variant").isin(*ARMS))
    t = tests.select("test_id", "start_at", "end_at")
    o = o.join(t, "test_id")
    o = o.where((F.col("observed_at") >= F.col("start_at"))
                & (F.col("end_at").isNull() | (F.col("observed_at") <= F.col("end_at"))))
    v = F.col("metric_value")
    if nan_as_zero:
        o = o.withColumn("metric_value", F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v))
    else:
        o = o.where(v.isNotNull() & ~F.isnan(v))
    return o


def arm_stats(obs: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: n, mean and sample variance of each arm, side by side."""
    v = F.col("metric_value")
    aggs = []
    for arm, tag in (("champion", "a"), ("challenger", "b")):
        x = F.when(F.col("variant") == arm, v)
        aggs += [F.count(x).alias(f"n_{tag}"), F.avg(x).alias(f"m_{tag}"), F.var_samp(x).alias(f"v_{tag}")]
    return obs.groupBy(*keys).agg(*aggs)


def welch(stats: DataFrame) -> DataFrame:
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    va, vb = F.col("v_a"), F.col("v_b")
    diff = F.col("m_b") - F.col("m_a")
    se2 = vb / nb + va / na
    t = F.try_divide(diff, F.sqrt(se2))
    dof = F.try_divide(se2 * se2, (vb / nb) ** 2 / (nb - 1.0) + (va / na) ** 2 / (na - 1.0))
    pooled_sd = F.sqrt((vb + va) / 2.0)
    df = stats.withColumns({
        "difference": diff,
        "relative_difference": F.when(F.col("m_a") == 0, 0.0).otherwise(diff / F.col("m_a")),
        "t": t, "_dof": dof,
        "cohens_d": F.when(pooled_sd == 0, 0.0).otherwise(F.try_divide(diff, pooled_sd)),
        "_tq": t_quantile(0.975, na + nb - 2.0), "_se": F.sqrt(se2)})
    df = df.withColumn("p", F.when(F.col("_se") == 0, F.when(F.col("difference") == 0, F.lit(1.0)).otherwise(0.0))
                       .otherwise(t_test_p(F.col("t"), F.col("_dof"))))
    return df.withColumns({
        "ci_low": F.col("difference") - F.col("_tq") * F.col("_se"),
        "ci_high": F.col("difference") + F.col("_tq") * F.col("_se"),
        "power": F.least(F.greatest(1.0 - F.col("p"), F.lit(0.05)), F.lit(0.99))})


def pooled(stats: DataFrame) -> DataFrame:
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    dof = na + nb - 2.0
    sp2 = ((nb - 1.0) * F.col("v_b") + (na - 1.0) * F.col("v_a")) / dof
    se = F.sqrt(sp2 * (1.0 / na + 1.0 / nb))
    diff = F.col("m_b") - F.col("m_a")
    df = stats.withColumns({"difference": diff, "t": F.try_divide(diff, se), "_se": se,
                            "_tq": t_quantile(0.975, dof), "_dof": dof})
    df = df.withColumn("p", t_test_p(F.col("t"), F.col("_dof")))
    return df.withColumns({"ci_low": F.col("difference") - F.col("_tq") * F.col("_se"),
                           "ci_high": F.col("difference") + F.col("_tq") * F.col("_se"),
                           "significant": F.col("p") < 0.05})
