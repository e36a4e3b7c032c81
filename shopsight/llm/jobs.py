"""Runnable training-data jobs: ``job(spark, data_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm import cap_join, decontaminate, divergence, mixing, quality, repeats, secrets, sharding, shingle_join, warc
from shopsight.llm.stored import stored
from shopsight.runtime import new_run_dir, table_path


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as eight shuffled shards and report where each one lies."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    shards = 8
    shuffled = sharding.write_shuffled_shards(docs, new_run_dir(spark, "shards"), "doc_id", "text", shards)
    return shuffled.select(
        "doc_id",
        sharding.text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix that follows the target weights of the sources."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source")
    return mixing.mixed_sources(docs, key="doc_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and list its records.

    The size and digest of a stored payload are taken from the payload as read.
    """
    path = new_run_dir(spark, "archive")
    warc.write_archive(spark.read.parquet(table_path(data_dir, "pages")), path)
    read = warc.read_archive(spark, path)
    return read.select(
        "page_id",
        F.coalesce(F.octet_length("payload"), F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts and places of pattern matches and random tokens."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = secrets.found_secrets(stored(secrets.scanned(docs), "secret-scan"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
        for k, name in enumerate(secrets.KINDS[:3])
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.span_list(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"),
    )


def _grades(labels: DataFrame) -> DataFrame:
    """Grade 0 for toxic documents, 1 for other poor ones and 2 for the rest; null if unknown."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(
        (F.col("toxic") == 0) & (F.col("quality") == 1), 2
    )
    return labels.select("doc_id", grade.alias("grade"))


def rated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with ratings by a model fitted to the labelled documents."""
    labels = _grades(spark.read.parquet(table_path(data_dir, "labels")))
    return quality.rated_documents(docs, quality.fitted_model(docs, labels))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is worth training on."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return rated(spark, docs, data_dir).select(
        "doc_id", "expected_grade", "p_best", (F.col("p_best") >= 0.5).alias("selected")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return shingle_join.near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the number of edits."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return decontaminate.contained_items(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of 0.98 or more."""
    return cap_join.linked_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated text, and a digest of what remains."""
    found = repeats.without_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    kept = F.when(F.col("kept").isNull(), F.col("sha256")).otherwise(F.sha2("kept", 256))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", kept.alias("kept_sha256"))


def source_vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return divergence.source_divergence(spark.read.parquet(table_path(data_dir, "documents")))
