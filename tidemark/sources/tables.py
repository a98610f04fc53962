"""Declared schemas and readers for the landed tables.

Every reader takes the folder that holds one Parquet file (or folder) per table,
so the same code reads a local copy or a cluster store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "securities": _schema(("symbol", S), ("company_name", S), ("sector", S), ("industry", S),
                          ("exchange", S), ("market_cap", D), ("pe_ratio", D),
                          ("dividend_yield", D), ("listed_on", DT)),
    "price_bars": _schema(("bar_id", L), ("symbol", S), ("bar_date", DT), ("open", D), ("high", D),
                          ("low", D), ("close", D), ("volume", L), ("source", S),
                          ("ingested_at", TS)),
    "quotes": _schema(("quote_id", L), ("symbol", S), ("source", S), ("ts", TS), ("price", D),
                      ("volume", L), ("bid", D), ("ask", D), ("received_at", TS)),
    "fundamentals": _schema(("snapshot_id", L), ("symbol", S), ("fetched_at", TS), ("vendor", S),
                            ("payload", S)),
    "news_articles": _schema(("article_id", L), ("url", S), ("title", S), ("description", S),
                             ("content", S), ("source_name", S), ("author", S),
                             ("published_at", S), ("symbols", T.ArrayType(S)),
                             ("fetched_at", TS)),
    "social_posts": _schema(("post_id", S), ("subreddit", S), ("author", S), ("title", S),
                            ("selftext", S), ("created_utc", L), ("score", L),
                            ("num_comments", L), ("symbols", T.ArrayType(S)),
                            ("fetched_at", TS)),
    "predictions": _schema(("prediction_id", L), ("model_version", S), ("symbol", S),
                           ("created_at", TS), ("horizon", S), ("current_price", D),
                           ("predicted_price", D), ("predicted_return", D), ("confidence", D),
                           ("latency_ms", D), ("features", T.ArrayType(D)),
                           ("actual_price", D)),
    "ab_tests": _schema(("test_id", S), ("test_name", S), ("champion_model", S),
                        ("challenger_model", S), ("traffic_split", D), ("success_metric", S),
                        ("start_at", TS), ("end_at", TS), ("min_sample_size", I),
                        ("status", S)),
    "ab_observations": _schema(("obs_id", L), ("test_id", S), ("user_id", S), ("variant", S),
                               ("metric_name", S), ("metric_value", D), ("observed_at", TS)),
    "feature_catalog": _schema(("feature_name", S), ("version", S), ("feature_type", S),
                               ("parent_features", T.ArrayType(S)),
                               ("transformation_code", S), ("ttl_seconds", I), ("owner", S),
                               ("registered_at", TS)),
    "request_logs": _schema(("log_id", L), ("ts", TS), ("service", S), ("operation", S),
                            ("model_version", S), ("deployment", S), ("symbol", S),
                            ("status", S), ("error_category", S), ("severity", S),
                            ("duration_ms", D), ("memory_mb", D), ("cpu_pct", D),
                            ("cache_hit", B)),
    "llm_responses": _schema(("response_id", L), ("created_at", TS), ("model_name", S),
                             ("task_type", S), ("prompt_variant", S), ("symbol", S),
                             ("prompt_text", S), ("response_text", S), ("tokens_used", L),
                             ("latency_ms", D), ("expected_metrics", S)),
}

RAW_TABLES = list(SCHEMAS)

# Feeds about the raw tables and the models, kept out of the raw table counts.
SCHEMAS |= {
    "profile_updates": _schema(("update_id", L), ("symbol", S), ("received_at", TS), ("payload", S)),
    "metric_samples": _schema(("sample_id", L), ("ts", TS), ("metric", S), ("model_version", S), ("symbol", S),
                              ("value", D)),
    "macro_series": _schema(("obs_id", L), ("series", S), ("obs_date", DT), ("value", D), ("published_at", TS)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table; known tables are read with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))
