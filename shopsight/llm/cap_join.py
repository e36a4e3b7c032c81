"""Linking nearly parallel vectors with spherical-cap filters.

A filter is a direction, and each vector is in the ``FILTERS`` filters with which its
product is largest.  Directions form a product code: the (randomly rotated) space is cut
into two halves with a random code each, and a direction is a pair of code words.  Its
product with a vector is the sum of two products, so the filters of a vector are decoded
from two short sorted lists instead of by trying every direction.  Vectors at a cosine of
0.98 share many of their filters, so missing all common ones is very unlikely.  The number
of filters grows with the number of vectors, which keeps unrelated vectors per filter at
about ``STRANGERS``; the filters per vector stay the same.

Vectors that share a filter are compared exactly.  All filters with the same first code
word meet in one group; groups are cut into blocks and each pair of blocks is one task,
which returns link counts and a spanning forest, never the pairs.

Rules for odd rows: vectors that are null, empty, all zero or hold null or non-finite
components link with nothing, nor do vectors with a null label or of different lengths;
equal vectors link; an empty table gives no rows.  Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.graph import components
from shopsight.llm.stored import stored

FILTERS = 80
STRANGERS = 50
BLOCK_VECTORS = 1024


@lru_cache(maxsize=8)
def _code(size: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation and two codes of unit vectors for vectors of a given size."""
    random = np.random.default_rng([size, words])
    rotation, _ = np.linalg.qr(random.standard_normal((size, size)))
    half = max(1, size // 2)
    codes = [random.standard_normal((words, n)) for n in (half, max(1, size - half))]
    return rotation, *(c / np.linalg.norm(c, axis=1, keepdims=True) for c in codes)


def code_words(vectors: int) -> int:
    """Words in each code for a number of vectors; filters are pairs of words."""
    return math.ceil(math.sqrt(FILTERS * max(STRANGERS * 50, vectors) / STRANGERS))


def decoded(vectors: np.ndarray, words: int) -> np.ndarray:
    """The sorted numbers of the ``FILTERS`` filters nearest to each unit vector."""
    size = vectors.shape[1]
    # In few dimensions more words would make filters narrower than the links they have to find.
    rotation, first, second = _code(size, min(words, 2 ** min(size, 30)))
    turned = vectors @ rotation
    best = min(FILTERS, len(first))

    def nearest(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chosen = np.argpartition(-products, best - 1, axis=1)[:, :best]
        falling = np.take_along_axis(chosen, np.argsort(-np.take_along_axis(products, chosen, axis=1), axis=1), axis=1)
        return falling, np.take_along_axis(products, falling, axis=1)

    heads, a = nearest(turned[:, : first.shape[1]] @ first.T)
    others, b = nearest(turned[:, size - second.shape[1] :] @ second.T)
    # The pair of the i-th and j-th best words has (i + 1) * (j + 1) - 1 pairs at least as good.
    rank = np.arange(1, best + 1)
    i, j = np.nonzero(np.outer(rank, rank) <= FILTERS)
    kept = min(FILTERS, len(i))
    chosen = np.argpartition(-(a[:, i] + b[:, j]), kept - 1, axis=1)[:, :kept]
    return np.sort(np.take_along_axis(heads[:, i] * words + others[:, j], chosen, axis=1), axis=1)


def _unit_vectors(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """(size, row, unit vector) of every usable vector."""
    for row, value in enumerate(column):
        if value.as_py() is None:
            continue
        vector = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
        with np.errstate(all="ignore"):
            largest = np.abs(vector).max(initial=0)
            if 0 < largest < np.inf:
                vector = vector / largest
                yield len(vector), row, vector / np.linalg.norm(vector)


def _compared(table: pa.Table, least_cosine: float, words: int) -> pa.Table:
    """Link counts and a spanning forest of one pair of blocks."""
    table = table.sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    head, i, j = (table[c][0].as_py() for c in ("head", "i", "j"))
    block = table["own"].to_numpy()
    vectors = np.stack([np.frombuffer(x.as_buffer(), dtype=np.float64) for x in table["vector"]])
    linked = vectors @ vectors.T >= least_cosine
    np.fill_diagonal(linked, False)
    busy = np.flatnonzero(linked.any(axis=1))
    if not len(busy):
        return pa.table({"vec_id": ids[:0], "n": ids[:0], "other": ids[:0]})
    ids, linked, block = ids[busy], linked[np.ix_(busy, busy)], block[busy]
    lists = [np.frombuffer(table["filters"][int(k)].as_buffer(), dtype=np.int64) for k in busy]
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    held = np.concatenate(lists)
    names, column, seen = np.unique(held, return_inverse=True, return_counts=True)

    def common(chosen: np.ndarray) -> np.ndarray:
        """Which vectors share one of the chosen filters."""
        chosen = np.flatnonzero(chosen & (seen > 1))
        shared = np.zeros((len(lists), len(lists)), dtype=bool)
        for part in np.array_split(chosen, len(chosen) // 4096 + 1):
            member = np.isin(column, part)
            inside = np.zeros((len(lists), len(part)), dtype=np.float32)
            inside[owner[member], np.searchsorted(part, column[member])] = 1
            shared |= inside @ inside.T > 0
        return shared

    # Filters decide who meets; a pair that meets in several groups counts in the first.
    linked &= common(names // words == head)
    counted = linked & ~common(names // words < head)
    if i != j:
        counted &= block[:, None] != block[None, :]
    label = np.arange(len(ids))
    while True:
        lower = np.minimum(label, np.where(linked, label[None, :], len(ids)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    return pa.table({"vec_id": ids, "n": counted.sum(axis=1), "other": ids[label]})


def linked_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Only vectors with equal labels are linked.  A component is named by its smallest id,
    and that vector is kept.
    """
    labelled = vectors.filter(F.col("label").isNotNull()).select("vec_id", "embedding", "label")
    words = code_words(labelled.count())

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes: dict[int, list] = {}
            for size, row, vector in _unit_vectors(batch["embedding"]):
                sizes.setdefault(size, []).append((row, vector))
            for size, found in sizes.items():
                rows = pa.array([row for row, _ in found])
                unit = np.stack([v for _, v in found])
                lists = decoded(unit, words)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["vec_id"].take(rows),
                        batch["label"].cast(pa.int64()).take(rows),
                        pa.array(np.full(len(found), size, dtype=np.int32)),
                        pa.array([v.tobytes() for v in unit], pa.binary()),
                        pa.array([x.astype(np.int64).tobytes() for x in lists], pa.binary()),
                        pa.array([np.unique(x // words).astype(np.int32) for x in lists], pa.list_(pa.int32())),
                    ],
                    ["vec_id", "label", "size", "vector", "filters", "heads"],
                )

    held = stored(
        labelled.mapInArrow(
            filtered, "vec_id long, label long, size int, vector binary, filters binary, heads array<int>"
        ),
        "filters",
    )
    group = ["label", "size", "head"]
    blocks = (
        held.select("label", "size", F.explode("heads").alias("head"))
        .groupBy(group)
        .agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    )
    members = held.withColumn("head", F.explode("heads")).drop("heads").join(blocks, group)
    dealt = members.withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    pairs = dealt.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
    links = stored(
        # Dealt out by pair of blocks: otherwise the join above leaves a whole group in one task.
        pairs.repartition(*group, "i", "j").groupBy(*group, "i", "j").applyInArrow(
            lambda table: _compared(table, least_cosine, words), "vec_id long, n long, other long"
        ),
        "vector-links",
    )
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    found = components(links.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    return (
        vectors.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(found.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
        )
    )
