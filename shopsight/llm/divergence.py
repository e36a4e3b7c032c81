"""Auditing how far the sources of each language differ in their use of words.

A language's vocabulary holds the terms found in enough of its documents.  It is kept as minimal
acyclic transducers, built in one pass over the sorted terms: reading a term from one yields the
term's place in the sorted vocabulary (its ordinal), and terms outside the vocabulary are turned
away.  All texts are streamed through them for the final counts, which then need only ordinals
instead of strings; the order of ordinals is that of the terms, which settles ties.

Rules for odd rows: null text, language and source count as empty; an empty text has no terms
but its group still appears; repeated rows count each time; an empty table gives no rows.  Other
columns are ignored, whatever their names.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.llm.stored import stored

#: Terms in one transducer.
BLOCK_TERMS = 50_000
#: Bytes of transducers that are sent to all tasks at once; a larger vocabulary takes several passes.
PASS_BYTES = 64 << 20
#: Frequencies compared at once by one task.
GRID_CELLS = 100_000
#: Counters that a task holds before it passes them on.
MOST_COUNTERS = 1_000_000
SCALE = 1_000_000_000
SMOOTHING = 5

#: Letters A to Z (lower-cased) and all characters beyond ASCII, in UTF-8.
_TERM = re.compile(rb"[a-z\x80-\xff]+")


class Transducer(NamedTuple):
    """A minimal acyclic automaton; state ``s`` has the arcs ``first[s]`` to ``first[s + 1]``."""

    first: np.ndarray
    labels: bytes
    targets: np.ndarray
    skipped: np.ndarray
    """Terms that come before those behind an arc, among all that pass the arc's state."""
    final: bytes
    root: int

    def ordinal(self, term: bytes) -> int:
        """The term's place in the sorted vocabulary, -1 for a term outside it."""
        state, place = self.root, 0
        for byte in term:
            arc = self.labels.find(byte, self.first[state], self.first[state + 1])
            if arc < 0:
                return -1
            place += self.skipped[arc]
            state = self.targets[arc]
        return place if self.final[state] else -1

    def packed(self) -> bytes:
        sizes = np.array([len(self.final), len(self.labels), self.root], dtype=np.int64)
        arrays = [sizes, self.first.astype(np.int32), self.targets.astype(np.int32), self.skipped.astype(np.int32)]
        return b"".join([*(a.tobytes() for a in arrays), self.labels, self.final])


def unpacked(data: bytes) -> Transducer:
    states, arcs, root = np.frombuffer(data, np.int64, 3).tolist()
    numbers = np.frombuffer(data, np.int32, states + 1 + 2 * arcs, 24)
    at = 24 + numbers.nbytes
    first, targets, skipped = np.split(numbers, [states + 1, states + 1 + arcs])
    return Transducer(first.tolist(), data[at : at + arcs], targets.tolist(), skipped.tolist(), data[at + arcs :], root)


def transducer(terms: Iterable[bytes]) -> Transducer:
    """The minimal transducer of distinct terms in ascending order.

    Only the states along the latest term are open.  Once the next term leaves a state's
    branch, the state is complete and is replaced by an equal one if there is any.
    """
    known: dict[tuple, int] = {}
    states: list[tuple] = []
    passing: list[int] = []
    path: list[tuple[list, bool]] = [([], False)]
    latest = b""

    def closed(arcs: list, final: bool) -> int:
        state = (final, *arcs)
        number = known.setdefault(state, len(states))
        if number == len(states):
            states.append(state)
            passing.append(final + sum(passing[target] for _, target in arcs))
        return number

    def close_down_to(depth: int) -> None:
        while len(path) > depth + 1:
            number = closed(*path.pop())
            path[-1][0].append((latest[len(path) - 1], number))

    for term in terms:
        shared = 0
        while shared < min(len(term), len(latest)) and term[shared] == latest[shared]:
            shared += 1
        close_down_to(shared)
        path.extend(([], False) for _ in term[shared:])
        path[-1] = (path[-1][0], True)
        latest = term
    close_down_to(0)
    root = closed(*path[0])
    first, labels, targets, skipped = [0], [], [], []
    for final, *arcs in states:
        before = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            skipped.append(before)
            before += passing[target]
        first.append(len(labels))
    final = bytes(bool(s[0]) for s in states)
    return Transducer(np.array(first), bytes(labels), np.array(targets, int), np.array(skipped, int), final, root)


def kept_terms(docs: DataFrame, least_docs: int = 30) -> DataFrame:
    """``lang`` and ``term`` (bytes) of all terms that ``least_docs`` documents of the language hold."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter[bytes]] = defaultdict(Counter)

        def flushed() -> Iterator[pa.RecordBatch]:
            for lang, terms in held.items():
                columns = [pa.repeat(lang, len(terms)), pa.array(terms.keys(), pa.binary()), pa.array(terms.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "docs"])
            held.clear()

        for batch in batches:
            texts = pc.ascii_lower(batch["text"]).cast(pa.binary())
            for lang, text in zip(batch["lang"].to_pylist(), texts.to_pylist(), strict=True):
                held[lang].update(set(_TERM.findall(text)))
            if sum(map(len, held.values())) > MOST_COUNTERS:
                yield from flushed()
        yield from flushed()

    partial = docs.select("lang", "text").mapInArrow(found, "lang string, term binary, docs long")
    return partial.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs).select("lang", "term")


def vocabulary(terms: DataFrame) -> DataFrame:
    """``lang``, ``ordinal``, ``block`` and ``term`` of distinct terms, counted from 0 in each language.

    Sorted ranges of terms are numbered by themselves and then moved up by the length of those
    before them, so no task sees a whole language.
    """
    terms = stored(terms, "kept-terms")
    ranges = max(1, -(-terms.count() // BLOCK_TERMS))
    ranged = stored(terms.repartitionByRange(ranges, "lang", "term").withColumn("block", F.spark_partition_id()), "sorted-terms")
    sizes = ranged.groupBy("lang", "block").agg(F.count("*").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.partitionBy("lang").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    place = F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")) - 1
    numbered = ranged.withColumn("place", place).join(sizes.withColumn("before", before), ["lang", "block"])
    return stored(numbered.select("lang", (F.col("before") + F.col("place")).alias("ordinal"), "block", "term"), "vocabulary")


def transducers(terms: DataFrame) -> DataFrame:
    """One packed transducer for each language and block of a ``vocabulary``."""

    def built(block: pa.Table) -> pa.Table:
        block = block.sort_by("ordinal")
        packed = transducer(block["term"].to_pylist()).packed()
        first = block.slice(0, 1)
        return pa.table({"lang": first["lang"], "first": first["term"], "base": first["ordinal"], "packed": pa.array([packed], pa.binary())})

    return terms.groupBy("lang", "block").applyInArrow(built, "lang string, first binary, base long, packed binary")


def _recounted(docs: DataFrame, blocks: list) -> DataFrame:
    """Occurrences of the terms of some transducers, by language, source and ordinal."""
    packed: dict[str, list] = defaultdict(list)
    for b in sorted(blocks, key=lambda b: b["base"]):
        packed[b["lang"]].append((bytes(b["first"]), b["base"], bytes(b["packed"])))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = {lang: [(base, unpacked(p)) for _, base, p in parts] for lang, parts in packed.items()}
        firsts = {lang: [first for first, _, _ in parts] for lang, parts in packed.items()}
        counts: dict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)

        def places(lang: str) -> dict[bytes, int]:
            """Ordinals of all terms that texts of the language hold just now."""
            found = {}
            for term in set().union(*(terms for (of, _), terms in counts.items() if of == lang)):
                block = bisect_right(firsts[lang], term) - 1
                if block >= 0:
                    base, automaton = read[lang][block]
                    place = automaton.ordinal(term)
                    if place >= 0:
                        found[term] = base + place
            return found

        def flushed() -> Iterator[pa.RecordBatch]:
            ordinals = {lang: places(lang) for lang in packed}
            for (lang, source), terms in counts.items():
                rows = [(ordinals[lang][term], n) for term, n in terms.items() if term in ordinals[lang]]
                columns = np.array(rows, dtype=np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(rows)), pa.repeat(source, len(rows)), pa.array(columns[0]), pa.array(columns[1])],
                    ["lang", "source", "ordinal", "n"],
                )
            counts.clear()

        for batch in batches:
            texts = pc.ascii_lower(batch["text"]).cast(pa.binary())
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts.to_pylist(), strict=True):
                if lang in packed:
                    counts[lang, source].update(_TERM.findall(text))
            if sum(map(len, counts.values())) > MOST_COUNTERS:
                yield from flushed()
        yield from flushed()

    return docs.select("lang", "source", "text").mapInArrow(counted, "lang string, source string, ordinal long, n long")


def term_counts(docs: DataFrame, built: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``ordinal`` and occurrences ``n`` of all terms that the transducers accept."""
    size = built.agg(F.sum(F.octet_length("packed"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    counted = []
    for turn in range(passes):
        blocks = built.filter(F.pmod(F.xxhash64("lang", "base"), F.lit(passes)) == turn).collect()
        counted.append(_recounted(docs, blocks))
    return reduce(DataFrame.union, counted).groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def _frequency(n: str, total: str, size: str) -> Column:
    """Smoothed share of a term in parts of ``SCALE``, in whole numbers of any length."""
    above = f"CAST({SCALE} AS DECIMAL(18, 0)) * CAST({n} + {SMOOTHING} AS DECIMAL(19, 0))"
    return F.expr(f"1 + ({above}) DIV CAST({total} + {SMOOTHING} * {size} AS DECIMAL(19, 0))")


def _compared(cells: DataFrame) -> DataFrame:
    """Per language and ordered pair of sources, the summed difference over the terms of each block.

    ``cells`` has ``absent``, a source's frequency for terms without a ``frequency`` of their own,
    and a row without ``column`` for every source and block.
    """

    def differences(block: pa.Table) -> pa.Table:
        names = block["source"].combine_chunks().dictionary_encode()
        row, sources = names.indices.to_numpy(), names.dictionary
        columns = block["columns"][0].as_py()
        absent = np.zeros(len(sources), dtype=np.int64)
        absent[row] = block["absent"].to_numpy()
        table = np.repeat(absent[:, None], columns, axis=1)
        set_ = block["column"].is_valid().to_numpy()
        table[row[set_], block["column"].drop_null().to_numpy()] = block["frequency"].drop_null().to_numpy()
        values = np.concatenate([np.abs(table - own).sum(axis=1) for own in table])
        one, other = np.divmod(np.arange(len(values)), len(sources))
        apart = one != other
        return pa.table(
            {
                "lang": pa.repeat(block["lang"][0], int(apart.sum())),
                "source": sources.take(pa.array(one[apart])),
                "item": sources.take(pa.array(other[apart])),
                "value": pa.array(values[apart]),
            }
        )

    return cells.groupBy("lang", "block").applyInArrow(differences, "lang string, source string, item string, value long")


def source_divergence(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """How far each language's sources (columns ``lang``, ``source``, ``text``) are from each other.

    Frequencies are smoothed shares of the language's kept terms, as whole parts of ``SCALE``.
    Rows with ``part`` ``pair`` rank a source's distance to every other source ``item`` of the
    language, summed over all kept terms.  Those with ``part`` ``term`` rank the ``most_terms``
    terms that the source uses most above the language's average.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = vocabulary(kept_terms(docs, least_docs))
    counts = stored(term_counts(docs, stored(transducers(terms), "transducers")), "term-counts")
    sizes = terms.groupBy("lang").agg(F.count("*").alias("size"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(sizes, "lang", "left").join(totals, ["lang", "source"], "left")
    in_lang = Window.partitionBy("lang")
    groups = groups.fillna(0, ["size", "total"]).withColumns({"sources": F.count("*").over(in_lang), "lang_total": F.sum("total").over(in_lang)})
    columns = F.greatest(F.lit(1), F.floor(GRID_CELLS / F.col("sources")))
    absent = F.when(F.col("size") > 0, _frequency("0", "total", "size")).otherwise(0)
    groups = stored(groups.withColumn("width", columns).withColumn("absent", absent), "sources")

    used = counts.join(groups, ["lang", "source"]).withColumn("frequency", _frequency("n", "total", "size"))
    used = stored(used.withColumn("in_lang", F.sum("n").over(Window.partitionBy("lang", "ordinal"))), "frequencies")

    blocks = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("size") / F.col("width")) - 1).cast("long"))
    every = groups.withColumn("block", F.explode(blocks)).withColumns({"column": F.lit(None).cast("long"), "frequency": F.lit(None).cast("long")})
    own = used.withColumns({"block": F.expr("ordinal DIV width"), "column": F.expr("ordinal % width")})
    cells = [
        part.select(
            "lang", "source", "block", "column", "frequency", "absent",
            F.least("width", F.col("size") - F.col("block") * F.col("width")).alias("columns"),
        )
        for part in (every, own)
    ]
    pairs = _compared(cells[0].union(cells[1])).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))

    above = F.col("frequency") - _frequency("in_lang", "lang_total", "size")
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    top = used.withColumn("value", above).filter("value > 0").select("lang", "source", "ordinal", "value")
    top = top.withColumn("rank", F.row_number().over(by_value)).filter(F.col("rank") <= most_terms)
    named = top.join(terms, ["lang", "ordinal"])
    return pairs.union(named.select("lang", "source", F.lit("term"), F.col("term").cast("string"), "value", "rank"))
