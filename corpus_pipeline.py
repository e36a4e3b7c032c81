"""The corpus pipeline: raw documents in, a shuffled training mix out.

Each stage works on all that its predecessor kept and returns the columns it was given;
the last one adds the shard and the place in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm import jobs
from shopsight.llm.decontaminate import contained_items
from shopsight.llm.mixing import mixed_sources
from shopsight.llm.sharding import write_shuffled_shards
from shopsight.llm.shingle_join import near_duplicates
from shopsight.llm.stored import stored
from shopsight.operators.joins import small_side
from shopsight.runtime import new_run_dir, table_path


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are probably of the best grade: neither toxic nor otherwise poor."""
    return jobs.rated(spark, docs, sf_dir).filter("p_best >= 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    others = stored(near_duplicates(docs).filter("doc_id != component_id").select("doc_id"), "near-duplicates")
    return docs.join(small_side(others), "doc_id", "left_anti").select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    leaked = stored(contained_items(docs, items).select("doc_id").distinct(), "leaked")
    return docs.join(small_side(leaked), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order of the mix; small sources are repeated up to their weight."""
    return mixed_sources(docs, key="doc_id").repartitionByRange("position").sortWithinPartitions("position").select(*docs.columns)


def shuffle_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and slot."""
    return write_shuffled_shards(docs, new_run_dir(spark, "shards"), "doc_id", "text")


STAGES = [
    ("quality", select_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("mixing", mix_sources),
    ("sharding", shuffle_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each to what its predecessor stored."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
