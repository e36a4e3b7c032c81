"""Removing long passages that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else, in
the same document or in another one.

* Anchors find the places worth indexing: of every string of ``length`` bytes, the
  half-length substring with the smallest hash is an anchor, so equal strings have equal
  anchors.  Only text around anchors that occur twice is looked at further.
* Regions of text that share anchors form families, which are repetitive by nature.  For
  each family a suffix order gives the run-length Burrows-Wheeler transform.  Match
  lengths are computed at the run boundaries only; inside a run they fall by one per
  byte, so they are streamed from there.
* A large family is dealt out by anchor: equal strings have an anchor in common, so they meet
  in its part, which holds only the text around the anchors dealt to it.  The work therefore
  grows with the text.  Only if the text around a single anchor is too long, its part is cut
  into blocks and each pair of blocks is indexed by one task.

Rules for odd rows: a null text is an empty one; of equal texts of at least ``length``
bytes nothing remains; shorter documents are kept whole; matches never cross documents;
every row counts and is returned, also with a null or repeated id; an empty table gives no
rows.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm import texts
from shopsight.llm.graph import components
from shopsight.llm.stored import stored
from shopsight.operators.joins import small_side

#: Text that is indexed at once, or twice that for a pair of blocks.
BLOCK_BYTES = 1 << 20
#: Stretches around different anchors that hold the same byte, on average.
ANCHORS_AROUND = 6
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _sliding(smaller: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """The least (or largest) of every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        by = min(done, width - done)
        x = smaller(x[:-by], x[by:])
        done += by
    return x


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of all documents in a stretch."""
    part = length // 2
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data) - 1, _STEP)]), dtype=np.uint64)
    back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(data) - part, _BACK)]), dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(texts.random_table(256, 7)[data] * powers, dtype=np.uint64)])
    hashes = texts.mixed((sums[part:] - sums[:-part]) * back)
    least = _sliding(np.minimum, hashes, length - part + 1)
    end = np.repeat(offsets[1:], np.diff(offsets))
    least[np.arange(len(least)) + length > end[: len(least)]] = 0
    edge = np.zeros(length - part, dtype=np.uint64)
    reach = _sliding(np.maximum, np.concatenate([edge, least, edge]), length - part + 1)
    places = np.flatnonzero((reach == hashes) & (reach > 0))
    return places, hashes[places]


def _places_in_order(major: np.ndarray, minor: np.ndarray, bits: int) -> np.ndarray:
    """Places of the pairs (``major``, ``minor``) in ascending order; ``minor`` has ``bits`` bits at most.

    The place goes into the low bits of the sorted numbers where there is room, which is
    several times as fast as sorting places by number.
    """
    n = len(major)
    low = max(n - 1, 1).bit_length()
    if int(major.max(initial=0)).bit_length() + bits + low > 64:
        return np.lexsort((minor, major))
    keys = (major.astype(np.uint64) << np.uint64(bits + low)) | (minor.astype(np.uint64) << np.uint64(low))
    keys |= np.arange(n, dtype=np.uint64)
    keys.sort()
    return (keys & np.uint64((1 << low) - 1)).astype(np.int32)


def suffix_order(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All suffixes of several texts in order; ``ends`` is the end of the text at each byte.

    Starts from the order of the first four bytes and doubles the compared length, each
    time for the suffixes that are not yet told apart.  The end of a text sorts before any
    byte, ends of different texts by their place.
    """
    n = len(data)
    places = np.arange(n, dtype=np.int32)
    left = ends.astype(np.int32) - places
    key = np.zeros(n, dtype=np.int64)
    padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.int16) + 1
    for k in range(4):
        key = key * 257 + np.where(left > k, padded[k : k + n], 0)
    order = _places_in_order(key, np.zeros(n, np.int8), 0)
    key = key[order]
    new = np.concatenate(([True], key[1:] != key[:-1]))
    del key, padded
    rank = np.empty(n, dtype=np.int32)
    rank[order] = np.maximum.accumulate(np.where(new, places, 0))
    alone = new & np.concatenate((new[1:], [True]))
    open_slots = np.flatnonzero(~alone).astype(np.int32)
    compared = 4
    while len(open_slots):
        at = order[open_slots]
        # Past its end, a suffix is ordered by the place of its text.
        following = np.where(left[at] > compared, rank[np.minimum(at + compared, n - 1)] + n, at)
        own = rank[at]
        by = _places_in_order(own, following, (2 * n).bit_length())
        at, own, following = at[by], own[by], following[by]
        order[open_slots] = at
        new = np.concatenate(([True], (own[1:] != own[:-1]) | (following[1:] != following[:-1])))
        rank[at] = np.maximum.accumulate(np.where(new, open_slots, 0))
        alone = new & np.concatenate((new[1:], [True]))
        open_slots = open_slots[~alone]
        compared *= 2
    return order


def match_lengths(data: np.ndarray, ends: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each byte, how far its suffix agrees with the one before it in order, up to ``most``
    and more where a longer match is passed on within a run."""
    n = len(data)
    starts = np.concatenate(([True], ends[1:] != ends[:-1]))
    # The transform: the byte before each suffix; a text's start differs from everything.
    before = np.where(starts[order], 256 + np.arange(n), data[order - 1])
    heads = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))[1:]
    x, y = order[heads - 1], order[heads]
    length = np.zeros(len(heads), dtype=np.int64)
    room = np.minimum(ends[x] - x, ends[y] - y)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(n + 1, dtype="<u8", buffer=padded, strides=(1,))
    active = np.arange(len(heads))
    done = 0
    while len(active):
        differ = words[np.minimum(x[active] + done, n)] ^ words[np.minimum(y[active] + done, n)]
        same = np.full(len(active), 8)
        unequal = differ != 0
        lowest = differ[unequal] & (~differ[unequal] + np.uint64(1))
        same[unequal] = np.log2(lowest.astype(np.float64)).astype(np.int64) // 8
        length[active] = np.minimum(done + same, room[active])
        done += 8
        active = active[(same == 8) & (room[active] > done)]
    reach = np.zeros(n, dtype=np.int64)
    reach[y] = y + length
    reach[starts] = np.maximum(reach[starts], np.flatnonzero(starts))
    return np.maximum.accumulate(reach) - np.arange(n)


def repeated_spans(regions: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """Per region, the maximal spans covered by strings of ``length`` bytes that occur twice."""
    sizes = np.array([len(r) for r in regions])
    data = np.frombuffer(b"".join(regions), dtype=np.uint8)
    ends = np.repeat(np.cumsum(sizes), sizes)
    order = suffix_order(data, ends)
    far = match_lengths(data, ends, order, length)[order] >= length
    repeated = np.zeros(len(data), dtype=bool)
    repeated[order[far]] = True
    repeated[order[np.flatnonzero(far) - 1]] = True
    begins = np.flatnonzero(repeated)
    spans: list[list[tuple[int, int]]] = [[] for _ in regions]
    first = np.concatenate(([0], np.cumsum(sizes)))
    owner = np.searchsorted(first, begins, side="right") - 1
    if len(begins):
        cut = np.flatnonzero((np.diff(begins) > length) | (np.diff(owner) > 0)) + 1
        for a, b in zip(np.append(0, cut), np.append(cut, len(begins)), strict=True):
            base = first[owner[a]]
            spans[owner[a]].append((int(begins[a] - base), int(begins[b - 1] + length - base)))
    return spans


def _anchor_runs(docs: DataFrame, length: int) -> DataFrame:
    """Anchors of every document; equal ones that are near each other make one row."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in texts.chunks(batch["text"]):
                place, key = anchors(data, offsets, length)
                doc = np.searchsorted(offsets, place, side="right") - 1
                by = np.lexsort((place, key, doc))
                place, key, doc = place[by], key[by], doc[by]
                new = (doc[1:] != doc[:-1]) | (key[1:] != key[:-1]) | (place[1:] - place[:-1] > length)
                head = np.flatnonzero(np.concatenate(([True], new))) if len(place) else place
                last = np.append(head[1:], len(place)) - 1 if len(place) else place
                base = offsets[doc[head]]
                low = np.maximum(place[head] + length // 2 - length, base) - base
                high = np.minimum(place[last] + length, offsets[doc[head] + 1]) - base
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[head].view(np.int64)), batch["document"].take(pa.array(row + doc[head])), pa.array(low),
                     pa.array(high), pa.array((last - head + 1).astype(np.int64))],
                    ["anchor", "document", "low", "high", "n"],
                )

    return docs.select("document", "text").mapInArrow(found, "anchor long, document string, low long, high long, n long")


def _regions(shared: DataFrame, *within: str) -> DataFrame:
    """Overlapping stretches of a document merged, with the anchors that each region holds.

    Stretches that differ in the whole numbers ``within`` stay apart.
    """
    by = ["document", *within]
    spans = shared.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("low", "high", "anchor"))).alias("spans"))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, spans in enumerate(batch["spans"].to_pylist()):
                low, high, held = spans[0]["low"], spans[0]["high"], []
                for s in spans:
                    if s["low"] > high:
                        rows.append((row, low, high, held))
                        low, high, held = s["low"], s["high"], []
                    high = max(high, s["high"])
                    held.append(s["anchor"])
                rows.append((row, low, high, held))
            row, *columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(row, pa.int64())) for c in by), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                [*by, "low", "high", "anchors"],
            )

    kinds = "".join(f", {c} long" for c in within)
    return spans.mapInArrow(merged, f"document string{kinds}, low long, high long, anchors array<long>").withColumn(
        "region", F.xxhash64("document", "low")
    )


def _parts(shared: DataFrame, regions: DataFrame) -> DataFrame:
    """``document``, ``low`` and ``high`` of the text to be indexed together, by ``part``."""
    held = regions.select("region", F.explode("anchors").alias("anchor"))
    hubs = held.groupBy("anchor").agg(F.min("region").alias("b"))
    linked = components(held.join(hubs, "anchor").select(F.col("region").alias("a"), "b"))
    families = regions.join(linked, F.col("region") == F.col("node"), "left").select(
        "document", "low", "high", "anchors", F.coalesce("component", "region").alias("family")
    )
    sizes = families.groupBy("family").agg(F.sum(F.col("high") - F.col("low")).alias("size"))
    families = stored(families.join(sizes, "family"), "families")
    small = F.col("size") <= BLOCK_BYTES
    parts = F.ceil(F.col("size") * ANCHORS_AROUND / BLOCK_BYTES)
    dealt = families.filter(~small).select(F.explode("anchors").alias("anchor"), "family", parts.alias("parts")).distinct()
    dealt = dealt.select("anchor", F.xxhash64("family", F.pmod("anchor", "parts")).alias("part"))
    large = _regions(shared.join(dealt, "anchor"), "part")
    return families.filter(small).select("document", "low", "high", F.col("family").alias("part")).union(
        large.select("document", "low", "high", "part")
    )


def _repeats(cut: DataFrame, length: int) -> DataFrame:
    """``document``, ``low``, ``high`` of repeated stretches in pieces of text, compared within each ``part``."""
    sizes = cut.groupBy("part").agg(F.ceil(F.sum(F.octet_length("bytes")) / (2 * BLOCK_BYTES)).cast("int").alias("blocks"))
    dealt = cut.join(sizes, "part").withColumn("own", F.pmod(F.xxhash64("document", "low"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Every pair covers the matches inside its two blocks, so only a lone block goes by itself.
    dealt = dealt.filter("blocks = 1 OR own != other")
    pairs = dealt.select("part", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "document", "low", "bytes")

    def indexed(table: pa.Table) -> pa.Table:
        found = repeated_spans(table["bytes"].to_pylist(), length)
        rows = [(row, low + a, low + b) for row, (low, spans) in enumerate(zip(table["low"].to_pylist(), found, strict=True)) for a, b in spans]
        row, low, high = (pa.array(c, pa.int64()) for c in list(zip(*rows, strict=True)) or [()] * 3)
        return pa.table({"document": table["document"].take(row), "low": low, "high": high})

    # Dealt out by pair of blocks, as the join above leaves a whole part in one task.  The number
    # of tasks is given because indexing takes far longer than the few bytes of a task suggest.
    tasks = int(cut.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(tasks, "part", "i", "j").groupBy("part", "i", "j").applyInArrow(indexed, "document string, low long, high long")


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes) of every document.

    ``kept`` is null where the whole text remains; ``sha256`` is that of the whole text.
    """
    text = F.coalesce("text", F.lit(""))
    sha256 = F.sha2(text.cast("binary"), 256)
    # The id alone may be null or repeated; equal rows are equal texts, which need no comparison.
    document = F.concat_ws(":", F.col("doc_id").cast("string"), F.left(sha256, F.lit(8)))
    docs = docs.select("doc_id", text.alias("text"), document.alias("document"))
    whole = stored(docs.select("doc_id", "document", F.octet_length("text").cast("long").alias("n_bytes"), sha256.alias("sha256")), "text-digests")
    copies = whole.filter(F.col("n_bytes") >= length).groupBy("sha256").agg(F.min("document").alias("first"), F.count("*").alias("copies"))
    runs = stored(_anchor_runs(docs, length), "anchors").join(copies.select(F.col("first").alias("document")), "document", "left_semi")
    twice = runs.groupBy("anchor").agg(F.sum("n").alias("total")).filter("total > 1").select("anchor")
    shared = stored(runs.join(twice, "anchor").select("document", "anchor", "low", "high"), "shared-anchors")
    regions = stored(_regions(shared), "regions")
    chosen = stored(docs.join(small_side(regions.select("document").distinct()), "document").select("document", "text"), "repetitive-texts")
    cut = chosen.join(_parts(shared, regions), "document").select(
        "document", "low", "part",
        F.substring(F.col("text").cast("binary"), (F.col("low") + 1).cast("int"), (F.col("high") - F.col("low")).cast("int")).alias("bytes"),
    )
    spans = _repeats(cut, length).groupBy("document").agg(F.array_sort(F.collect_set(F.struct("low", "high"))).alias("spans"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                data, kept, at, n = text.encode(), [], 0, 0
                for s in spans:
                    if s["low"] > at or n == 0:
                        kept.append(data[at : s["low"]])
                        n += 1
                    at = max(at, s["high"])
                rows.append((b"".join([*kept, data[at:]]), n))
            yield pa.RecordBatch.from_arrays(
                [batch["document"], pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.int64())],
                ["document", "kept", "n_spans"],
            )

    repeated = whole.join(copies.filter("copies > 1").select("sha256", "copies"), "sha256", "left")
    once = repeated.filter("copies IS NULL").select("document")
    shortened = chosen.join(once, "document", "left_semi").join(spans, "document").mapInArrow(removed, "document string, kept binary, n_spans long")
    gone = F.col("copies").isNotNull()
    kept = F.when(gone, F.lit(b"")).otherwise(F.col("kept"))
    return repeated.join(shortened, "document", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce(F.col("n_bytes") - F.octet_length(kept), F.lit(0)).alias("n_removed"),
        F.when(gone, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        kept.alias("kept"),
        "sha256",
    )
