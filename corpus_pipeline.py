"""Prepares the documents for training, in stages that are written as Parquet and read again.

Documents without a language go, one document of each group of near copies stays,
contaminated documents go, personal data is masked, and the texts become token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import language, personal, pieces, simhash, winnowing
from ferry.llm.storage import shared_folder, small_batches

#: The least probability with which a document's language must be known.
SURE = 0.5


def with_row_key(docs: DataFrame) -> DataFrame:
    """The documents with ``row_key``, their id and a hash of their text: ids may be missing, or name several texts.

    Keys are ordered by id, those without one last.
    """
    return docs.withColumn("row_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("hash")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is identified; null texts and texts without a letter go."""
    small_batches(spark)
    found = language.train(docs).predict(F.col("text"))
    return docs.where((found.lang != language.UNKNOWN) & (found.score >= SURE))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each SimHash component, once; one without an id only stays where none has one."""
    small_batches(spark)
    keyed = with_row_key(docs)
    groups = simhash.near_duplicates(keyed, radius=4, words=4, key="row_key")
    firsts = groups.where("row_key = component_id").select("row_key").distinct()
    return keyed.join(firsts, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark windows."""
    small_batches(spark)
    keyed = with_row_key(docs)
    found = winnowing.contamination(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key="row_key")
    bad = found.where(winnowing.is_contaminated(F.col("n_hit"), F.col("n_words"))).select("row_key").distinct()
    return keyed.join(bad, "row_key", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the names of the kinds in place of addresses and numbers."""
    small_batches(spark)
    tagger = personal.train(docs)
    out = docs.select("*", personal.redact(F.col("text"), personal.find(F.col("text"), tagger)).alias("masked_text"))
    if "n_chars" in docs.columns:
        same = F.col("masked_text").eqNullSafe(F.col("text"))
        out = out.withColumn("n_chars", F.when(same, F.col("n_chars")).otherwise(F.length("masked_text").cast("long")))
    return out.withColumn("text", F.col("masked_text")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    small_batches(spark)
    found = docs.select("doc_id", pieces.encode_checked(F.col("text"), pieces.read_model()).alias("x"))
    return found.select("doc_id", F.size("x.ids").alias("n_tokens"), "x.ids", "x.intact")


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("PII", mask_personal_data),
    ("SentencePiece encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's output stays in the shared folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        out = stage(spark, docs, sf_dir)
        out.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(out.schema).parquet(f"{folder}/{number}")
    return docs
