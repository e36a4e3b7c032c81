"""Shuffling a corpus into shards by a two-pass external shuffle.

The first pass scatters the records into buckets by seeded hashes; a bucket is small
enough for one task's memory however large the corpus is.  The second pass applies a
Fisher-Yates shuffle to each bucket and writes it.  Buckets in order, each shuffled,
are a uniform random order of the whole shard.

A record's shard depends on its key and the number of shards alone: the shard whose
seeded hash with the key is largest.  With one more shard, records move only into it.

Rules for odd rows: a null text has size 1 and no checksum input other than the empty
string; records with equal keys share a shard and a bucket; an empty table gives no
rows.  Extra columns are kept; names of the added columns must be free (``ValueError``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopsight.operators.joins import small_side

BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard whose seeded hash with the key is the largest of all."""
    draws = F.array(*(F.struct(F.xxhash64(F.lit(seed), F.lit(s), key).alias("h"), F.lit(s).alias("s")) for s in range(shards)))
    return F.array_max(draws)["s"]


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text and one for its separator."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def write_shuffled_shards(
    df: DataFrame, path: str, key: str, text: str, shards: int = 8, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write ``df`` to ``path`` as shuffled shards and return the stored table.

    The files lie in one folder per shard.  Two columns are added: ``shard`` and
    ``slot``, the place of the record in its shard, counted from 0 without gaps.
    """
    if taken := sorted(set(df.columns) & {"shard", "slot", "bucket", "place"}):
        raise ValueError(f"columns {taken} exist already")
    spark = df.sparkSession
    total = df.agg(F.sum(text_bytes(F.col(text)))).first()[0] or 0
    per_shard = max(1, math.ceil(total / shards / bucket_bytes))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), F.col(key)), F.lit(per_shard))
    scattered = df.select(
        F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("record"),
        (shard_of(F.col(key), shards, seed) * per_shard + draw).cast("int").alias("bucket"),
    )
    # Buckets are numbered through all shards, and each one is a task of its own.
    buckets = (
        scattered.repartitionById(shards * per_shard, "bucket")
        .sortWithinPartitions("bucket", F.col("record")[key])
        .groupBy("bucket")
        .agg(F.shuffle(F.collect_list("record"), seed).alias("records"))
    )
    places = buckets.select(F.expr(f"bucket DIV {per_shard}").cast("int").alias("shard"), "bucket", F.posexplode("records").alias("place", "record"))
    places.select("record.*", "bucket", "place", "shard").write.partitionBy("shard").parquet(path)
    return read_shards(spark, path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The records of stored shards with their ``shard`` and ``slot``."""
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    joined = stored.join(small_side(offsets), ["shard", "bucket"])
    columns = [c for c in stored.columns if c not in ("shard", "bucket", "place")]
    return joined.select(*columns, F.col("shard").cast("int"), (F.col("offset") + F.col("place")).alias("slot"))
