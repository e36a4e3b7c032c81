"""Words and word shingles of many texts at once, as 64-bit hashes.

Texts are handled as one run of UTF-8 bytes with the offsets of its documents, the form
in which Arrow passes a column, so the work per character is a few vector operations.
A word is a run of bytes other than space and the control characters 9 to 13; A to Z
count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SHINGLE_WORDS = 5


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def random_table(size: int, seed: int) -> np.ndarray:
    """``size`` fixed pseudo-random 64-bit values."""
    return mixed((np.arange(size, dtype=np.uint64) + np.uint64(seed << 40)) * np.uint64(0x9E3779B97F4A7C15))


_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)
_IN_SHINGLE = random_table(SHINGLE_WORDS, 3) | np.uint64(1)


def chunks(text: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of stretches of rows of about ``size`` bytes; null counts as empty."""
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    text = text.cast(pa.large_string()).fill_null("")
    n = len(text)
    if n == 0:
        return
    _, offset_buffer, data_buffer = text.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[text.offset : text.offset + n + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    """Bytes at which each word starts and ends (exclusive)."""
    hash: np.ndarray
    first: np.ndarray
    """Index of each document's first word, and the number of words at the end."""
    data: np.ndarray
    """The lower-case text, with eight zero bytes before and after it."""

    def head(self, n: int) -> np.ndarray:
        """The first ``n`` (8 at most) bytes of each word as a number."""
        return _eight(self.data, self.start) & FIRST_BYTES[np.minimum(self.end - self.start, n)]

    def tail(self, n: int) -> np.ndarray:
        """The last ``n`` (8 at most) bytes of each word as a number."""
        return _eight(self.data, self.end - 8) >> (8 * (8 - np.minimum(self.end - self.start, n))).astype(np.uint64)


def eights(padded: np.ndarray) -> np.ndarray:
    """The eight bytes from each byte on, as a number."""
    return np.ndarray(len(padded) - 7, dtype="<u8", buffer=padded, strides=(1,))


def _eight(padded: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as a number; places count without the padding."""
    return eights(padded)[at + 8]


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of a stretch of documents."""
    padded = np.zeros(len(data) + 16, dtype=np.uint8)
    padded[8:-8] = _LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    begins, ends = inside.copy(), inside[:-1].copy()
    begins[1:] &= ~inside[:-1] | cut[1:]
    ends &= ~inside[1:] | cut[1:]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    length = end - start
    hashes = mixed(length.astype(np.uint64))
    rest = np.arange(len(start))
    done = 0
    while len(rest):
        block = _eight(padded, start[rest] + done) & FIRST_BYTES[np.minimum(length[rest] - done, 8)]
        hashes[rest] = mixed(hashes[rest] * np.uint64(0x9E3779B97F4A7C15) ^ block)
        done += 8
        rest = rest[length[rest] > done]
    return Words(start, end, hashes, np.searchsorted(start, offsets), padded)


def shingle_sets(found: Words) -> Iterator[np.ndarray]:
    """Each document's sorted distinct shingles of five words.

    With fewer words the whole sequence is the only shingle; without words there is none.
    """
    h, n = found.hash, SHINGLE_WORDS
    sums = np.zeros(max(0, len(h) - n + 1), dtype=np.uint64)
    for k in range(n if len(sums) else 0):
        sums += h[k : k + len(sums)] * _IN_SHINGLE[k]
    sums = mixed(sums)
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if b - a >= n:
            s = np.sort(sums[a : b - n + 1])
            yield s[np.concatenate(([True], s[1:] != s[:-1]))]
        elif b > a:
            short = (h[a:b] * _IN_SHINGLE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield mixed(np.array([short]))
        else:
            yield np.zeros(0, dtype=np.uint64)
