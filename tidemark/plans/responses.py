"""Jobs over logged assistant answers: request queue, rubric, accuracy and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import ingest as ig
from ..operators import responses as rs
from ..operators.quantiles import exact_percentiles
from ..sources import store
from .common import out, table

TEMPERATURE = "0.3"


def _fmt2(c):
    return F.format_string("%.2f", F.round(c, 2))


def request_key(prompt, model) -> F.Column:
    return F.md5(F.concat(prompt, F.lit("|"), model, F.lit("|" + TEMPERATURE)))


def prompt_table(spark: SparkSession, base: str, model: str = "local-large",
                 root: str | None = None) -> DataFrame:
    """Explanation requests for logged forecasts, keyed by hash, minus those already answered or queued."""
    p = table(spark, base, "predictions").where(F.col("predicted_return").isNotNull())
    conf = F.when(F.col("confidence").isNull(), F.lit("n/a")).otherwise(_fmt2(F.col("confidence")))
    prompt = F.concat(F.lit("Explain the forecast for "), F.col("symbol"), F.lit(": price "),
                      _fmt2(F.col("current_price")), F.lit(" to "), _fmt2(F.col("predicted_price")),
                      F.lit(" ("), _fmt2(100.0 * F.col("predicted_return")), F.lit("%), confidence "),
                      conf, F.lit("."))
    req = p.select("prediction_id", prompt.alias("prompt")).withColumn(
        "request_key", request_key(F.col("prompt"), F.lit(model)))
    answered = table(spark, base, "llm_responses").select(
        request_key(F.col("prompt_text"), F.col("model_name")).alias("request_key"))
    req = req.join(answered, "request_key", "left_anti")
    req = req.groupBy("request_key").agg(F.min_by(F.struct("prediction_id", "prompt"), "prediction_id").alias("r"))
    res = out(req.select("request_key", "r.*"), "request_key string, prediction_id bigint, prompt string")
    root = root or store.job_root(spark, "prompt_table")
    queued = store.read_all(spark, root, "request_queue")
    if queued is not None:
        res = res.join(queued.select("request_key"), "request_key", "left_anti")
    path = store.append(res.withColumn("queued_at", F.current_timestamp()), root, "request_queue")
    return out(spark.read.parquet(path), "request_key string, prediction_id bigint, prompt string")


def response_rubric(spark: SparkSession, base: str) -> DataFrame:
    r = table(spark, base, "llm_responses")
    cols = rs.rubric(F.coalesce(F.col("response_text"), F.lit("")))
    return out(r.withColumns(cols), "response_id bigint, model_name string, task_type string, "
                                    "risk_awareness double, actionability double, market_context double, "
                                    "clarity double, length_score double, composite double")


def numeric_accuracy(spark: SparkSession, base: str) -> DataFrame:
    r = table(spark, base, "llm_responses").where(F.col("expected_metrics").isNotNull())
    v = F.try_parse_json("expected_metrics")
    r = r.where(v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT"))
    n, score = rs.numeric_accuracy(F.coalesce(F.col("response_text"), F.lit("")), F.col("expected_metrics"))
    return out(r.withColumns({"n_matched": n, "score": score}),
               "response_id bigint, n_matched int, score double")


def response_quality(spark: SparkSession, base: str) -> DataFrame:
    r = table(spark, base, "llm_responses")
    cols = rs.quality(F.coalesce(F.col("response_text"), F.lit("")), F.coalesce(F.col("prompt_text"), F.lit("")))
    return out(r.withColumns(cols), "response_id bigint, model_name string, task_type string, "
                                    "financial double, risk double, clarity double, action double, "
                                    "relevance double, accuracy double")


SUBJECT_TERMS = ("analysis", "risk", "market", "investment", "price", "performance")
REASONING_TERMS = ("therefore", "however", "conclusion", "recommendation")
LIST_MARKS = ("1.", "2.", "•", "-")


def prompt_variant_scores(spark: SparkSession, base: str) -> DataFrame:
    """Mean quality score of the logged answers per prompt variant, over all tasks (null) and per task.

    An answer earns 0.3 for 30 to 300 words, 0.2 for a list, up to 0.3 for subject terms and
    0.2 for a word of reasoning.
    """
    low = F.lower(F.coalesce("response_text", F.lit("")))

    def any_of(terms):
        return F.greatest(*[low.contains(t).cast("int") for t in terms])

    words = F.regexp_count(low, F.lit(r"\P{IsWhite_Space}+"))
    subject = sum((low.contains(t).cast("int") for t in SUBJECT_TERMS[1:]), low.contains(SUBJECT_TERMS[0]).cast("int"))
    score = (F.when(words.between(30, 300), 0.3).otherwise(0.0) + 0.2 * any_of(LIST_MARKS)
             + 0.3 * subject / len(SUBJECT_TERMS) + 0.2 * any_of(REASONING_TERMS))
    r = table(spark, base, "llm_responses").select("prompt_variant", "task_type", score.alias("score"))
    df = (r.rollup("prompt_variant", "task_type").agg(F.count("*").alias("n"), F.avg("score").alias("mean_score"),
                                                      F.grouping_id().alias("_g")).where(F.col("_g") < 2))
    return out(df, "prompt_variant string, task_type string, n bigint, mean_score double")


def response_leaderboard(spark: SparkSession, base: str, rate: float = 0.01, recent: int = 10) -> DataFrame:
    r = table(spark, base, "llm_responses")
    tok = F.col("tokens_used")
    aggs = [F.count("*").alias("n"), F.avg("latency_ms").alias("mean_latency_ms"), F.avg(tok).alias("mean_tokens"),
            F.avg(tok / 1000.0 * rate).alias("mean_cost")]
    main = (r.rollup("model_name", "task_type").agg(*aggs, F.grouping_id().alias("_g"))
            .where(F.col("_g") < 2).drop("_g"))

    def recent_mean(keys):
        w = Window.partitionBy(*keys).orderBy(F.col("created_at").desc(), F.col("response_id").desc())
        x = r.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= recent)
        return x.groupBy(*keys).agg(F.avg("latency_ms").alias("recent_latency_ms"))

    def p95(keys):
        return exact_percentiles(r, keys, "latency_ms", {"p95_latency_ms": 0.95})

    by_task = recent_mean(["model_name", "task_type"]).join(p95(["model_name", "task_type"]),
                                                            ["model_name", "task_type"], "left")
    by_model = (recent_mean(["model_name"]).join(p95(["model_name"]), "model_name", "left")
                .withColumn("task_type", F.lit(None).cast("string")))
    rec = by_task.unionByName(by_model)
    df = main.join(rec, [main.model_name == rec.model_name,
                         main.task_type.eqNullSafe(rec.task_type)], "left").select(
        main["*"], rec["recent_latency_ms"], rec["p95_latency_ms"])
    return out(df, "model_name string, task_type string, n bigint, mean_latency_ms double, "
                   "p95_latency_ms double, mean_tokens double, mean_cost double, recent_latency_ms double")


# Reference SQL (DuckDB) for answer queries, used by the tests.
RESPONSE_LEADERBOARD_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY model_name, task_type ORDER BY created_at DESC, response_id DESC) AS rt,
                     row_number() OVER (PARTITION BY model_name ORDER BY created_at DESC, response_id DESC) AS rm
           FROM llm_responses)
SELECT model_name, task_type, count(*), avg(latency_ms), quantile_cont(latency_ms, 0.95), avg(tokens_used),
  avg(tokens_used / 1000.0 * 0.01),
  CASE WHEN task_type IS NULL THEN avg(latency_ms) FILTER (WHERE rm <= 10) ELSE avg(latency_ms) FILTER (WHERE rt <= 10) END
FROM r GROUP BY GROUPING SETS ((model_name, task_type), (model_name))
"""

PROMPT_VARIANT_SCORES_SQL = r"""
WITH r AS (SELECT prompt_variant, task_type, lower(response_text) AS t,
  len(regexp_extract_all(response_text, '[^\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS w
  FROM llm_responses),
s AS (SELECT *, CASE WHEN w BETWEEN 30 AND 300 THEN 0.3 ELSE 0 END::double
    + CASE WHEN regexp_matches(t, '1\.|2\.|•|-') THEN 0.2 ELSE 0 END
    + 0.3 * len(list_filter(['analysis', 'risk', 'market', 'investment', 'price', 'performance'], lambda x: contains(t, x))) / 6
    + CASE WHEN regexp_matches(t, 'therefore|however|conclusion|recommendation') THEN 0.2 ELSE 0 END AS score FROM r)
SELECT prompt_variant, task_type, count(*), avg(score) FROM s
GROUP BY GROUPING SETS ((prompt_variant, task_type), (prompt_variant))
"""

PROMPT_TABLE_SQL = """
WITH p AS (SELECT prediction_id, 'Explain the forecast for ' || symbol || ': price '
             || printf('%.2f', round(current_price::DECIMAL(38, 10), 2)) || ' to '
             || printf('%.2f', round(predicted_price::DECIMAL(38, 10), 2)) || ' ('
             || printf('%.2f', round((100 * predicted_return)::DECIMAL(38, 10), 2)) || '%), confidence '
             || coalesce(printf('%.2f', round(confidence::DECIMAL(38, 10), 2)), 'n/a') || '.' AS prompt
           FROM predictions WHERE predicted_return IS NOT NULL),
k AS (SELECT md5(prompt || '|local-large|0.3') AS request_key, prediction_id, prompt FROM p),
a AS (SELECT md5(prompt_text || '|' || model_name || '|0.3') AS request_key FROM llm_responses)
SELECT request_key, min(prediction_id), arg_min(prompt, prediction_id) FROM k
WHERE request_key NOT IN (SELECT request_key FROM a) GROUP BY request_key
"""

NUMERIC_ACCURACY_SQL = r"""
WITH r AS (SELECT response_id, coalesce(response_text, '') AS txt, expected_metrics::JSON AS j FROM llm_responses
           WHERE expected_metrics IS NOT NULL AND json_valid(expected_metrics) AND json_type(expected_metrics::JSON) = 'OBJECT'),
n AS (SELECT response_id, list_filter(list_transform(regexp_extract_all(txt, '-?\d+(\.\d*)?'), lambda x: TRY_CAST(x AS DOUBLE)),
        lambda x: x IS NOT NULL) AS nums FROM r),
m AS (SELECT response_id, unnest(json_keys(j)) AS k, txt, j FROM r),
mv AS (SELECT response_id, k, TRY_CAST(json_extract(j, '$."' || k || '"') AS DOUBLE) AS v, txt FROM m),
acc AS (SELECT mv.response_id, mv.k, greatest(0, 1 - abs(
          list_sort(list_transform(nums, lambda x, i: {'d': abs(x - v), 'i': i, 'x': x}))[1].x - v) / abs(v)) AS a
        FROM mv JOIN n USING (response_id)
        WHERE v IS NOT NULL AND v <> 0 AND contains(lower(txt), lower(k)) AND len(nums) > 0)
SELECT r.response_id, count(acc.a)::int, coalesce(avg(acc.a), 0) FROM r LEFT JOIN acc USING (response_id) GROUP BY r.response_id, r.txt, r.j
"""
