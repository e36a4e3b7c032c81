"""Interleaving sources so that every stretch of the mix follows target weights.

Each source is cut into blocks of equally many rows.  By proportionate-fair
scheduling, block ``i`` of a source of weight ``w`` may run from slot ``floor(i / w)``
on and must run before slot ``ceil((i + 1) / w)``; giving every slot to the released
block with the earliest deadline keeps each source within one block of its target
share at every point of the mix.  Weights are exact fractions, and the schedule is made
for the whole mix, slot by slot, and stored in parts of ``SLOTS_AT_ONCE``; the driver
keeps one entry for each source.

No row is left out.  Sources that are too small for their weight are repeated
(``epoch`` 1, 2, ...) until the source that lasts longest is used up.

Rules for odd rows: a null source is a source of its own; equal rows are separate
rows; an empty table gives an empty mix.  Extra columns are kept, and names of the
added columns must not be taken already (``ValueError``).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shopsight.operators.joins import small_side
from shopsight.runtime import new_run_dir

ADDED = ("epoch", "block", "position")
BUCKET_ROWS = 1000
SLOTS_AT_ONCE = 1 << 20


def schedule(weights: Sequence[float], blocks: Sequence[int]) -> Iterator[tuple[int, int]]:
    """(source, block) of every slot, until each source has run its number of blocks."""
    if min(weights) <= 0:
        raise ValueError("weights must be positive")
    exact = [Fraction(w) for w in weights]
    scale = math.lcm(*(w.denominator for w in exact))
    parts = [int(w * scale) for w in exact]
    total = sum(parts)
    later = [(0, source) for source in range(len(parts))]
    ready: list[tuple[int, int]] = []
    done = [0] * len(parts)
    unfinished = len(parts)
    slot = 0
    while unfinished:
        while later and later[0][0] <= slot:
            _, source = heapq.heappop(later)
            heapq.heappush(ready, (-(-(done[source] + 1) * total // parts[source]), source))
        _, source = heapq.heappop(ready)
        yield source, done[source]
        done[source] += 1
        unfinished -= done[source] == blocks[source]
        heapq.heappush(later, (done[source] * total // parts[source], source))
        slot += 1


def _stored_schedule(spark: SparkSession, weights: list[float], blocks: list[int]) -> tuple[DataFrame, list[int]]:
    """The schedule as a table, and how many blocks of each source it holds."""
    path = new_run_dir(spark, "mix-schedule")
    run = schedule(weights, blocks)
    done = np.zeros(len(blocks), dtype=np.int64)
    first = 0
    while len(part := np.fromiter(islice(run, SLOTS_AT_ONCE), dtype=[("source", np.int64), ("block", np.int64)])):
        done += np.bincount(part["source"], minlength=len(done))
        slots = np.arange(first, first + len(part))
        table = pa.table({"_number": part["source"].copy(), "_block": part["block"].copy(), "_slot": slots})
        spark.createDataFrame(table).write.mode("append").parquet(path)
        first += len(part)
    return spark.read.schema("_number long, _block long, _slot long").parquet(path), done.tolist()


def tempered_weights(rows: dict[str | None, int], exponent: float = 0.7) -> dict[str | None, float]:
    """Weights in proportion to row counts to a power below 1, which lifts small sources."""
    total = sum(n**exponent for n in rows.values())
    return {source: n**exponent / total for source, n in rows.items()}


def mixed_sources(
    df: DataFrame,
    key: str,
    source: str = "source",
    weights: dict[str | None, float] | None = None,
    block_rows: int = 16,
    seed: int = 0,
) -> DataFrame:
    """``df`` with the ``epoch``, ``block`` and ``position`` of every row in the mix.

    ``weights`` names every source; by default they are :func:`tempered_weights` of the
    row counts.  Rows of a source are numbered in a seeded random order of ``key``: buckets
    of about ``BUCKET_ROWS`` rows get their offsets from the bucket counts and number
    their own rows, so even a source with most of the rows is spread over all tasks.  ``position`` orders the
    whole mix; it is unique up to rows with equal keys and has gaps only where the last
    block of a source is short.
    """
    if taken := sorted(set(df.columns) & set(ADDED)):
        raise ValueError(f"columns {taken} exist already")
    spark = df.sparkSession
    rows = {r[source]: r["count"] for r in df.groupBy(source).count().collect()}
    if not rows:
        return df.select("*", *(F.lit(None).cast("long").alias(c) for c in ADDED))
    wanted = weights or tempered_weights(rows)
    if missing := set(rows) - set(wanted):
        raise ValueError(f"no weight for sources {sorted(map(str, missing))}")
    blocks = [math.ceil(n / block_rows) for n in rows.values()]
    slots, done = _stored_schedule(spark, [wanted[s] for s in rows], blocks)
    # A source that runs just once ends with its last row, all others fill their last block.
    plan = spark.createDataFrame(
        [
            (s, i, n, n if done[i] == blocks[i] else done[i] * block_rows, math.ceil(n / BUCKET_ROWS))
            for i, (s, n) in enumerate(rows.items())
        ],
        T.StructType([
            T.StructField("_source", df.schema[source].dataType),
            T.StructField("_number", T.LongType()),
            T.StructField("_rows", T.LongType()),
            T.StructField("_wanted", T.LongType()),
            T.StructField("_buckets", T.LongType()),
        ]),
    )
    dealt = (
        df.withColumn("_order", F.xxhash64(F.lit(seed), F.col(key)))
        .join(F.broadcast(plan), F.col(source).eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("_bucket", F.pmod(F.shiftright("_order", 8), F.col("_buckets")))
    )
    sizes = dealt.groupBy(F.col(source).alias("_source"), F.col("_bucket").alias("_b")).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_source").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_source", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(source, "_bucket").orderBy("_order", key)
    numbered = (
        dealt.withColumn("_nth", F.row_number().over(within) - 1)
        .join(offsets, F.col(source).eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_b")))
        .drop("_source")
        .withColumn("_nth", F.col("_nth") + F.col("_offset"))
    )
    epochs = F.floor((F.col("_wanted") - 1 - F.col("_nth")) / F.col("_rows"))
    repeated = numbered.withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), epochs)))
    at = F.col("_nth") + F.col("epoch") * F.col("_rows")
    placed = (
        repeated.withColumn("block", F.floor(at / block_rows))
        .withColumnRenamed("_number", "_of")
        .join(small_side(slots), (F.col("_of") == F.col("_number")) & (F.col("block") == F.col("_block")))
    )
    return placed.withColumn("position", F.col("_slot") * block_rows + F.pmod(at, F.lit(block_rows))).select(
        *df.columns, *ADDED
    )
