"""Named corpus jobs: each takes a session and the folder of input tables
(``<folder>/<table>.parquet``) and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.llm import (bpe, decontaminate, exact_dedup, html_text, language_id, language_model,
                          repeated_strings, sharding, simhash, toxicity, url_filter)
from tagwatch.llm.common import hash_remainder, pick

SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = decontaminate.find_contamination(_table(spark, folder, "documents"),
                                             _table(spark, folder, "benchmark"))
    listed = F.array_join(F.array_sort("items"), ",").cast("binary")
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit",
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(listed, 256).alias("items_sha256"), "contaminated", "spans")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, its place there, and its shard after adding one."""
    placed = sharding.assign_shards(_table(spark, folder, "documents"), SHARDS)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32",
                         F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    groups = exact_dedup.duplicate_groups(_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document an earlier one has already, and a digest of the rest."""
    cut = repeated_strings.without_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["begin"])
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def encode_documents(docs: DataFrame) -> DataFrame:
    """Token ids of each document, their number, and digests of the ids and of the
    text they decode to, to compare runs and tokenizer versions."""
    coded = pick(docs, doc_id="doc_id", text="text").select(
        "doc_id", bpe.round_trip()(F.col("text")).alias("found")).select("doc_id", "found.*")
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"), "decoded_sha256", "ids")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return encode_documents(_table(spark, folder, "documents")).drop("ids")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents under a model that leaves out a seventh."""
    scored = language_model.score_texts(_table(spark, folder, "documents"),
                                        hash_remainder("id", 7) == 2)
    return scored.withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs, held_out = _table(spark, folder, "documents"), hash_remainder("id", 4) == 2
    identify = language_id.learn_languages(docs, ~held_out)
    return (pick(docs, id="doc_id", text="text")
            .select("id", held_out.alias("held_out"), identify("text").alias("found"))
            .select(F.col("id").alias("doc_id"), "held_out", F.col("found.lang").alias("lang_pred"),
                    F.col("found.score").alias("score")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from two thirds of the labels."""
    docs = pick(_table(spark, folder, "documents"), id="doc_id", text="text")
    labels = pick(_table(spark, folder, "labels"), id="doc_id", label="toxic")
    held_out = hash_remainder("id", 3) == 1
    model = toxicity.train(docs, labels.where(~held_out))
    scored = docs.select(F.col("id").alias("doc_id"), held_out.alias("held_out"),
                         toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    text = html_text.extractor()(F.col("html"))
    return (pick(_table(spark, folder, "pages"), page_id="page_id", url="url", html="html")
            .select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


# Sections of the crawl that were reviewed by hand.
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be crawled, by rule or by its host's reputation."""
    judged = url_filter.judge_urls(_table(spark, folder, "pages"), ALLOWED_URLS, BLOCKED_URLS)
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "bad_share")
