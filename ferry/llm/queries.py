"""The corpus operators over the tables ``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings``.

Each function takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import alignment, html, language, passages, personal, pieces, quality, sharding, simhash, toxicity, warc, whitening, winnowing
from ferry.llm.ftrl import held_out
from ferry.llm.storage import read_texts


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_texts(spark, f"{folder}/documents.parquet")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked at 4 or fewer bits."""
    found = simhash.near_duplicates(_documents(spark, folder), radius=4, words=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    at = sharding.new_map_folder(spark, f"slot-map-{uuid.uuid4().hex}")
    found = sharding.shard_records(_documents(spark, folder), 16, at)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version",
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as token count and digests."""
    model = pieces.read_model()
    ids = _documents(spark, folder).select("doc_id", pieces.encode(F.col("text"), model).alias("ids"))
    return ids.select("doc_id", "ids", pieces.decode(F.col("ids"), model).alias("decoded")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _documents(spark, folder)
    model = language.train(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.predict(F.col("text")).alias("x"))
    return found.select("doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in 13-word windows of benchmark items."""
    found = winnowing.contamination(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        winnowing.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(labels.where(~held_out(F.col("doc_id"))), "doc_id"))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses, card and phone numbers in every document."""
    docs = _documents(spark, folder)
    found = docs.select("doc_id", personal.find(F.col("text"), personal.train(docs)).alias("spans"))
    found = found.select("doc_id", "spans", F.filter("spans", lambda s: ~s.added).alias("base"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    counts = [F.size(F.expr(f"filter(base, s -> s.kind = '{k}')")).cast("long").alias(f"n_{k}") for k in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with cutoffs certified per language."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    found = quality.judge(_documents(spark, folder), labels)
    return found.select("doc_id", *quality.COUNTS, "base_failed", "kept", "rejected_by")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    pages = read_texts(spark, f"{folder}/pages.parquet")
    return pages.select("page_id", "url", html.visible_text(F.col("html")).alias("text"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the bytes of 200-byte strings that also start elsewhere."""
    found = passages.remove_repeats(_documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary correspond in every document."""
    found = alignment.align_documents(_documents(spark, folder))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading components of all distinct ones, with unit variance."""
    return whitening.whiten(read_texts(spark, f"{folder}/embeddings.parquet"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives, equal ones once, and what the archives' headers say of them."""
    pages = read_texts(spark, f"{folder}/pages.parquet")
    records = warc.archive_pages(pages, warc.new_archive(spark))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
