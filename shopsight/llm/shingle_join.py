"""Exact Jaccard join of documents on sets of five-word shingles.

Two sets with a similarity of 3/4 or more differ in at most ``(|R| + |S|) / 7`` shingles.
The universe of shingle hashes is cut into more segments than that, so two such sets
agree in some segments entirely, and the hash of a segment's content is a key to join on.

* Segments are counted per size band; a set near the upper end of its band is also
  indexed in the next one.
* Sets of 3 to 7 shingles use a single segment with its one-deletion neighbourhood: the
  whole set and the set without each of its shingles.
* Which segments a set is indexed by depends on their cost: of ``n`` filled segments the
  ``n - H - 1`` most frequent ones are left out, where ``H`` is the largest possible
  difference.  Both partners leave out by the same order, so they still meet.  Common
  passages therefore cost nothing unless they make up most of a document.

Sets that meet form clusters.  Within a cluster, the similarity of every pair is computed
from the full sets; large clusters are cut into blocks, and each pair of blocks is one
task, which returns a spanning forest of its links instead of all pairs.

Rules for odd rows: equal sets are one set that all their documents share; a document
with one to four words has its whole word sequence as its only shingle; null texts and
texts without words link with nothing; an empty table gives no rows.  Extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopsight.llm import texts
from shopsight.llm.graph import components
from shopsight.llm.stored import stored
from shopsight.operators.joins import small_side

FIRST_BAND = 32
BAND_RATIO = 4
BLOCK_SETS = 512
BLOCK_COLUMNS = 4096


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """(document id, sorted distinct shingles) of every row."""
    ids = batch["doc_id"].to_numpy(zero_copy_only=False)
    for row, data, offsets in texts.chunks(batch["text"]):
        yield from zip(ids[row:].tolist(), texts.shingle_sets(texts.words(data, offsets)), strict=False)


def _segment_keys(shingles: np.ndarray, band: int) -> np.ndarray:
    """Hashes of the filled segments in a size band; band 0 has a segment for each shingle."""
    if band == 0:
        return texts.mixed(shingles)
    segments = 2 * FIRST_BAND * BAND_RATIO ** (band - 1)
    segment = texts.mixed(shingles) % np.uint64(segments)
    order = np.argsort(segment)
    segment = segment[order]
    heads = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
    return texts.mixed(np.add.reduceat(shingles[order], heads) * np.uint64(2 * band + 1) + segment[heads])


def index_keys(shingles: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """(family, number of most frequent keys to leave out, keys) of one set.

    A similar pair of sets has a common key in some family among those that are left.
    """
    n = len(shingles)
    families = []
    if 3 <= n <= 7:
        total = shingles.sum(dtype=np.uint64)
        families.append((0, 0, texts.mixed(np.append(total - shingles, total))))
    if n >= 6:
        band, upper = 0, FIRST_BAND
        while n >= upper:
            band, upper = band + 1, upper * BAND_RATIO
        for b in [band, band + 1] if 4 * n >= 3 * upper else [band]:
            keys = _segment_keys(shingles, b)
            left_out = len(keys) - n // 3 - 1
            families.append((2 * b + 1, max(0, left_out), keys))
            if left_out < 0:
                # Too few segments are filled; a partner for which this holds too is met by single shingles.
                families.append((2 * b + 2, 0, texts.mixed(shingles)))
    return [(family, out, keys - keys % np.uint64(64) + np.uint64(family)) for family, out, keys in families]


def shingle_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and a 128-bit key of the shingle set of every document."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (len(s), int(s.sum(dtype=np.uint64).view(np.int64)), int(texts.mixed(s).sum(dtype=np.uint64).view(np.int64)))
                for _, s in _sets(batch)
            ]
            columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", "n_shingles", "k1", "k2"])

    return docs.select("doc_id", "text").mapInArrow(keyed, "doc_id long, n_shingles long, k1 long, k2 long")


def _keys(docs: DataFrame) -> DataFrame:
    """Index rows of all documents; of equal sets in a batch only the smallest document is indexed."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[bytes] = set()
            order = batch.sort_by("doc_id")
            keys, owners, out = [], [], []
            for doc_id, shingles in _sets(order):
                name = shingles[:2].tobytes() + shingles.sum(dtype=np.uint64).tobytes()
                if name in seen:
                    continue
                seen.add(name)
                for _, left_out, found in index_keys(shingles):
                    keys.append(found)
                    owners.append((doc_id, len(found)))
                    out.append(left_out)
            if keys:
                sizes = [n for _, n in owners]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(keys).view(np.int64)),
                        pa.array(np.repeat([d for d, _ in owners], sizes)),
                        pa.array(np.repeat(np.array(out, dtype=np.int32), sizes)),
                    ],
                    ["key", "doc_id", "left_out"],
                )

    return docs.select("doc_id", "text").mapInArrow(indexed, "key long, doc_id long, left_out int")


def _clusters(docs: DataFrame, owners: DataFrame) -> DataFrame:
    """``node`` and ``component`` of sets that may have a similar one; ``owners`` has a document per set."""
    same_key = Window.partitionBy("key")
    shared = (
        _keys(docs)
        .select("*", F.min("doc_id").over(same_key).alias("low"), F.max("doc_id").over(same_key).alias("high"),
                F.count("*").over(same_key).alias("weight"))
        .filter("low < high")
        .drop("low", "high")
    )
    shared = stored(shared, "shared-keys").join(owners, "doc_id", "left_semi")
    by_cost = Window.partitionBy("doc_id", F.pmod("key", F.lit(64))).orderBy(F.desc("weight"), "key")
    kept = stored(
        shared.withColumn("nth", F.row_number().over(by_cost)).filter("nth > left_out").select("key", "doc_id"),
        "index",
    )
    hubs = kept.groupBy("key").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    return components(kept.join(hubs, "key").select(F.col("doc_id").alias("a"), "b"))


def _linked(ids: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between sets of similarity 3/4 or more."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    new = np.concatenate(([True], shingles[1:] != shingles[:-1]))
    column = np.cumsum(new) - 1
    common = np.bincount(column)[column] > 1
    owner = owner[common]
    column = np.cumsum(new[common]) - 1 if common.any() else column[:0]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_COLUMNS):
        a, b = np.searchsorted(column, [first, first + BLOCK_COLUMNS])
        part = np.zeros((len(sets), BLOCK_COLUMNS), dtype=np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        both += part @ part.T
    both = np.rint(both).astype(np.int64)
    similar = 100 * both >= 75 * (size[:, None] + size[None, :] - both)
    label = np.arange(len(sets))
    while True:
        # Sets are in order of their ids, so the smallest index is the smallest id.
        lower = np.minimum(label, np.where(similar, label[None, :], len(sets)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    joined = label != np.arange(len(sets))
    return ids[joined], ids[label[joined]]


def similar_links(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the similar documents of each cluster."""

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([s.tobytes() for _, s in _sets(batch)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["component"], batch["blocks"], rows],
                                             ["doc_id", "component", "blocks", "shingles"])

    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        sets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table["shingles"]]
        a, b = _linked(table["doc_id"].to_numpy(), sets)
        return pa.table({"a": a, "b": b})

    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    members = clusters.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "blocks")
    sets = docs.select("doc_id", "text").join(small_side(members), "doc_id").mapInArrow(
        gathered, "doc_id long, component long, blocks int, shingles binary"
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = dealt.select(
        "doc_id", "component", "shingles", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
    )
    return pairs.groupBy("component", "i", "j").applyInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    The component is named by the smallest document reachable by links of similarity
    3/4 or more.
    """
    counts = stored(shingle_counts(docs), "shingle-counts")
    owners = counts.filter("n_shingles > 0").groupBy("k1", "k2", "n_shingles").agg(F.min("doc_id").alias("owner"))
    clusters = _clusters(docs, owners.select(F.col("owner").alias("doc_id")))
    found = components(similar_links(docs, clusters))
    owned = owners.join(found, F.col("owner") == F.col("node"), "left").select(
        "k1", "k2", "n_shingles", F.coalesce("component", "owner").alias("component_id")
    )
    return counts.join(owned, ["k1", "k2", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
