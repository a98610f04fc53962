"""Ready jobs `f(spark, table_folder) -> DataFrame` over whole tables of documents, pages and vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from . import copies, manifest, mixing, near_duplicates as dedup, neighbours, packing, passages, personal, quality, search, secrets, urls, warc


def _table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept for training."""
    judged = quality.judge(_table(spark, folder, "documents", "doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that decides it."""
    judged = urls.judge(_table(spark, folder, "pages", "page_id", "url"), urls.rules(spark))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts and positions, and how many values only one source holds."""
    found = secrets.scan(_table(spark, folder, "documents", "doc_id", "source", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != secrets.OPAQUE[0])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(_joined(base), 256).alias("base_sha256"),
                        _joined(F.col("secrets")).alias("spans"), F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document."""
    size = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), quality.SPACE_PATTERN), "")).cast("long")
    mixed = mixing.copies(_table(spark, folder, "documents", "doc_id", "source", "text").select("doc_id", "source", size.alias("size")))
    return (mixed.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as WARC records and list what the archives hold."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages", "page_id", "url", "html"), path)
    page = lambda name: F.regexp_extract(name, "<urn:page:(-?[0-9]+)", 1).try_cast("long")
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.substring_index("digest", ":", -1).alias("payload_digest"), F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings", "vec_id", "embedding")
    return neighbours.nearest(vectors.where("vec_id % 20 = 0"), vectors)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to at least 85 percent."""
    return dedup.find(_table(spark, folder, "documents", "doc_id", "text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of 13 words from earlier documents, and a digest of the rest."""
    cut = passages.remove_repeats(_table(spark, folder, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packing.pack(_table(spark, folder, "documents", "doc_id", "text"), with_ids=False).drop("ids")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card and phone numbers."""
    found = personal.scan(_table(spark, folder, "documents", "doc_id", "text"))
    base = F.filter("personal", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal.KINDS), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("personal")).alias("spans"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for every document under one root, checked against a copy in which every third document lost its capitals."""
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    plain = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs = _table(spark, folder, "documents", "doc_id", "source", "lang", "n_chars", "text")
    return manifest.manifest(docs, received={"text": F.when(third, plain).otherwise(F.col("text"))})


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of identical texts that every document belongs to, and which one of them stays."""
    return copies.groups(_table(spark, folder, "documents", "doc_id", "text"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest in wording to every benchmark item."""
    return search.search(_table(spark, folder, "documents", "doc_id", "text"), _table(spark, folder, "benchmark", "item_id", "text"))
