"""Finding benchmark items inside documents, also with small edits.

* From every word of a text a random walk reads on (the CGK embedding): each step notes the
  present byte, and a coin fixed by the step and the byte tells whether to move on.  After an
  insertion or deletion two walks soon fall in step again, so a small edit distance becomes a
  small Hamming distance between their notes.
* A few of the notes, drawn at random, form a key; ``KEYS`` such samples are repeated.  A place in
  a document that shares a key with a word of an item is a candidate, and stays one if the notes
  of a longer walk differ little.
* The window of the document that the item would fill is then compared with the item by exact
  edit distance.  With one edit in ten bytes at least nine in ten items are found, and nearly all
  of those with fewer edits; unchanged items are always found.

Items that are too short for enough samples, or may have more edits, are found by unchanged
pieces instead.  An item that may have ``k`` edits is cut into ``k + 1`` pieces, taken in pairs;
with an odd number the last piece stays alone.  However ``k`` edits fall, some pair has one at
most or the last piece has none, so a half of a pair stands unchanged next to the other half with
at most one edit, or the last piece is unchanged.  That search misses nothing.

Texts are compared in lower case, with every white space character as a space; edits
count in UTF-8 bytes.  Rules for odd rows: a null or empty document holds no item; null
items and items without a word are held by no document; equal documents and equal items
are all reported; an empty table on either side gives no rows.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm import texts

#: Steps of the walk that keys are drawn from, notes in a key, and keys of each place.
STEPS, SAMPLED, KEYS = 44, 11, 9
#: Steps of the walk that candidates are compared by, and the share of notes that may differ.
LONG_STEPS, MOST_DIFFERENT = 96, 0.75
#: What walks need: bytes and words of an item, and the largest share of edits.
LEAST_BYTES, LEAST_WORDS, WALKED_EDITS = 80, 8, 0.1
GRAM = 8
ITEMS_AT_ONCE = 5000
COMPARED_AT_ONCE = 1 << 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


_COINS = (texts.random_table(LONG_STEPS << 8, 5) >> np.uint64(63)).astype(np.uint8).reshape(LONG_STEPS, 256)
# One note from each of SAMPLED stretches of the walk, so that no key is all about its start.
_DRAWN = np.arange(SAMPLED) * (STEPS // SAMPLED) + (texts.random_table(KEYS * SAMPLED, 6) % np.uint64(STEPS // SAMPLED)).astype(int).reshape(KEYS, SAMPLED)


def notes(padded: np.ndarray, start: np.ndarray, steps: int) -> Iterator[np.ndarray]:
    """The byte that the walks from each start note at each step; ``padded`` has eight bytes before the text."""
    at, note, moved = start + 8, np.empty(len(start), np.uint8), np.empty(len(start), np.uint8)
    for coins in _COINS[:steps]:
        np.take(padded, at, out=note, mode="clip")
        yield note
        np.take(coins, note, out=moved, mode="clip")
        at += moved


def walk_keys(padded: np.ndarray, start: np.ndarray) -> list[np.ndarray]:
    """The ``KEYS`` keys of the walks from each start."""
    keys = [np.full(len(start), k + 1, dtype=np.uint64) for k in range(KEYS)]
    for step, note in enumerate(notes(padded, start, STEPS)):
        drawing = [k for k in range(KEYS) if step in _DRAWN[k]]
        wide = note.astype(np.uint64) if drawing else None
        for k in drawing:
            keys[k] *= _SPREAD
            keys[k] += wide
    return keys


def seeds(length: int, edits: int) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, far end of the part beside it, edits allowed there) of an item's unchanged parts.

    The part beside follows the unchanged one if its far end is no smaller than ``end``, else it precedes it.
    """
    pairs, alone = divmod(edits + 1, 2)
    paired = 2 * pairs * min(GRAM, length // (edits + 1)) if alone else length
    for k in range(pairs):
        low, middle, high = (paired * (2 * k + i) // (2 * pairs) for i in range(3))
        low, high = max(low, middle - GRAM), min(high, middle + GRAM)
        yield low, middle, high, 1
        yield middle, high, low, 1
    if alone:
        yield paired, min(length, paired + GRAM), min(length, paired + 2 * GRAM), 0


def alike(part: np.ndarray, text: np.ndarray, size: np.ndarray, edits: np.ndarray) -> np.ndarray:
    """Whether ``text`` can begin with the ``size`` bytes of ``part`` after no or one edit."""
    first = texts.FIRST_BYTES
    differ = part ^ text
    same = np.zeros(len(part), dtype=np.int64)
    for k in range(1, GRAM + 1):
        same += (differ & first[k]) == 0
    replaced = differ & first[size] & ~first[np.minimum(same + 1, GRAM)]
    rest = first[np.maximum(size - 1, 0)] & ~first[same]
    removed = ((part >> np.uint64(8)) ^ text) & rest
    added = ((text >> np.uint64(8)) ^ part) & rest
    return ((differ & first[size]) == 0) | ((edits > 0) & ((replaced == 0) | (removed == 0) | (added == 0)))


def _plain(found: texts.Words) -> np.ndarray:
    """The lower-case bytes with all white space as spaces, and eight zero bytes before and after them."""
    data = found.data.copy()
    data[(data >= 9) & (data <= 13)] = 32
    return data


def least_edits(item: bytes, window: bytes) -> int:
    """The smallest edit distance between ``item`` and any part of ``window`` (bit-parallel)."""
    last, every = 1 << len(item) - 1, (1 << len(item)) - 1
    places: dict[int, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, score = every, 0, len(item)
    best = score
    for c in window:
        same = places.get(c, 0)
        level = same | down
        carry = (((same & up) + up) ^ up) | same
        rise, fall = down | (every & ~(carry | up)), up & carry
        score += bool(rise & last) - bool(fall & last)
        rise, fall = (rise << 1) & every, (fall << 1) & every
        up, down = fall | (every & ~(level | rise)), rise & level
        best = min(best, score)
    return best


def _index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a table that most other numbers are turned away by, sorted keys, their order)."""
    order = np.argsort(keys)
    filled = np.zeros(1 << 22, dtype=bool)
    filled[(keys * _SPREAD) >> np.uint64(42)] = True
    return filled, keys[order], order


def _matches(filled: np.ndarray, known: np.ndarray, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place in ``keys``, place in ``known``) of all equal numbers, some at a time."""
    place = np.flatnonzero(filled[(keys * _SPREAD) >> np.uint64(42)])
    low = np.searchsorted(known, keys[place], side="left")
    count = np.searchsorted(known, keys[place], side="right") - low
    for part in np.array_split(np.flatnonzero(count), count.sum() // COMPARED_AT_ONCE + 1):
        n = count[part]
        yield np.repeat(place[part], n), np.arange(n.sum()) + np.repeat(low[part] - np.cumsum(n) + n, n)


class Items:
    """Benchmark items, ready to be looked up in documents."""

    def __init__(self, ids: list, item_texts: list[str], most_edits: float):
        self.ids, self.text, self.slack = ids, [], []
        pieces, starts, walked = [], [], []
        for i, text in enumerate(item_texts):
            raw = np.frombuffer(text.encode(), dtype=np.uint8)
            found = texts.words(raw, np.array([0, len(raw)]))
            plain = _plain(found)[8:-8].tobytes()
            self.text.append(plain)
            self.slack.append(int(most_edits * len(plain)))
            if len(plain) >= LEAST_BYTES and len(found.start) >= LEAST_WORDS and most_edits <= WALKED_EDITS:
                starts.append(found.start)
                walked.append(i)
                continue
            for start, end, far, edits in seeds(len(plain), self.slack[i]) if len(found.start) else ():
                beside = plain[end:far] if far >= end else plain[far:start][::-1]
                gram = int.from_bytes(plain[start:end], "little")
                pieces.append((end - start, gram, i, start, int.from_bytes(beside, "little"), len(beside), far >= end, edits))
        self._add_walks(walked, starts)
        kinds = (np.int64, np.uint64, np.int64, np.int64, np.uint64, np.int64, bool, np.int64)
        columns = [np.array(c, dtype=t) for c, t in zip(list(zip(*pieces, strict=True)) or [()] * 8, kinds, strict=True)]
        self.by_size = []
        for size in np.unique(columns[0]).tolist():
            chosen = np.flatnonzero(columns[0] == size)
            filled, grams, order = _index(columns[1][chosen])
            self.by_size.append((size, filled, grams, [c[chosen][order] for c in columns[2:]]))

    def _add_walks(self, items: list[int], starts: list[np.ndarray]) -> None:
        """Index the walks from all words of some items, each item standing by itself."""
        keys, long = [], []
        for i, start in zip(items, starts, strict=True):
            padded = np.frombuffer(bytes(8) + self.text[i] + bytes(8), dtype=np.uint8)
            keys.append(np.stack(walk_keys(padded, start)))
            long.append(np.stack([n.copy() for n in notes(padded, start, LONG_STEPS)], axis=1))
        self.walked = np.repeat(np.array(items, dtype=np.int64), [len(s) for s in starts])
        self.word = np.concatenate([np.zeros(0, np.int64), *starts])
        self.notes = np.concatenate([np.zeros((0, LONG_STEPS), np.uint8), *long])
        self.by_key = [_index(k) for k in np.concatenate([np.zeros((KEYS, 0), np.uint64), *keys], axis=1)]

    def walk_candidates(self, padded: np.ndarray, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(place, item, place at which the item would start) of walks from ``words`` that resemble an item's."""
        if not len(self.walked):
            return
        for keys, (filled, known, order) in zip(walk_keys(padded, words), self.by_key, strict=True):
            for place, row in _matches(filled, known, keys):
                at, row = words[place], order[row]
                differ, seen = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
                for step, note in enumerate(notes(padded, at, LONG_STEPS)):
                    # Past its end, an item has nothing to compare.
                    inside = self.notes[row, step] > 0
                    differ += inside & (self.notes[row, step] != note)
                    seen += inside
                good = differ <= MOST_DIFFERENT * seen
                yield at[good], self.walked[row[good]], (at - self.word[row])[good]

    def piece_candidates(self, padded: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(place, item, place at which the item would start) wherever a part of an item and what is beside it agree."""
        eights = texts.eights(padded)
        for size, filled, grams, columns in self.by_size:
            keys = eights[8 : len(padded) - 8 - size + 1] & texts.FIRST_BYTES[size]
            for at, row in _matches(filled, grams, keys):
                item, start, beside, length, after, edits = (c[row] for c in columns)
                text = np.where(after, eights[at + 8 + size], eights[at].byteswap())
                good = alike(beside, text, length, edits)
                yield at[good], item[good], (at - start)[good]

    def held(self, data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], int]:
        """The least edits of every item in each document that holds it, by (document, item)."""
        found = texts.words(data, offsets)
        padded = _plain(found)
        best: dict[tuple[int, int], int] = {}
        compared: dict[tuple[int, int], int] = {}
        for at, items, starts in chain(self.walk_candidates(padded, found.start), self.piece_candidates(padded)):
            docs = np.searchsorted(offsets, at, side="right") - 1
            for doc, item, start in np.unique(np.stack([docs, items, starts], axis=1), axis=0).tolist():
                text, slack = self.text[item], self.slack[item]
                if best.get((doc, item)) == 0 or compared.get((doc, item)) == start:
                    continue
                compared[doc, item] = start
                low = max(int(offsets[doc]), start - slack)
                high = min(int(offsets[doc + 1]), start + len(text) + slack)
                edits = least_edits(text, padded[8 + low : 8 + high].tobytes())
                if edits <= slack:
                    best[doc, item] = min(edits, best.get((doc, item), edits))
        return best


def contained_items(docs: DataFrame, items: DataFrame, most_edits: float = 0.1, id_column: str = "doc_id") -> DataFrame:
    """Documents and the items they hold with at most ``most_edits`` (less than 1) edits per byte.

    Returns the document's id, ``item_id``, ``edits`` and ``item_bytes``.  Items are sent to
    the tasks in blocks of ``ITEMS_AT_ONCE``; each block reads the documents once.
    """
    if not 0 <= most_edits < 1:
        raise ValueError("most_edits must be at least 0 and less than 1")
    kept = items.filter(F.length(F.trim("text")) > 0).select("item_id", "text")
    blocks = kept.count() // ITEMS_AT_ONCE + 1
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"{id_column} {kind}, item_id long, edits int, item_bytes int"
    found = None
    for block in range(blocks):
        table = kept.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        known = docs.sparkSession.sparkContext.broadcast(
            Items(table["item_id"].to_pylist(), table["text"].to_pylist(), most_edits)
        )

        def search(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            index = known.value
            for batch in batches:
                rows = []
                for row, data, offsets in texts.chunks(batch["text"]):
                    rows += [(row + d, index.ids[i], e, len(index.text[i])) for (d, i), e in index.held(data, offsets).items()]
                columns = list(zip(*rows, strict=True)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [
                        batch[id_column].take(pa.array(columns[0], pa.int64())),
                        pa.array(columns[1], pa.int64()),
                        pa.array(columns[2], pa.int32()),
                        pa.array(columns[3], pa.int32()),
                    ],
                    [id_column, "item_id", "edits", "item_bytes"],
                )

        part = docs.select(id_column, "text").mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found
