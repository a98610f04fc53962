"""Symbols named in texts."""

from pyspark.sql import functions as F

from tidemark.plans.text import mention_matching


def test_mentions_of_very_many_symbols(spark, tmp_path):
    def save(name, rows):
        rows.write.parquet(f"{tmp_path}/{name}.parquet")

    save("securities", spark.range(500_001).select(F.concat(F.lit("Q"), F.col("id").cast("string")).alias("symbol")))
    save("news_articles", spark.createDataFrame([(1, "on q500000, up", None), (2, None, "q"), (3, "", "x")], "article_id long, title string, description string"))
    save("social_posts", spark.createDataFrame([("p", [" $q7"])], "post_id string, symbols array<string>"))
    got = {(r.symbol, r.item_id) for r in mention_matching(spark, str(tmp_path)).collect()}
    assert got == {("Q5", "1"), ("Q50", "1"), ("Q500", "1"), ("Q5000", "1"), ("Q50000", "1"), ("Q500000", "1"), ("Q7", "p")}
