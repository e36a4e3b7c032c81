"""Selecting documents by graded ratings with ordinal regression.

The model is a cumulative link: one weight per hashed text feature, shared by all
grades, and ordered thresholds between the grades.  For a document with score ``s`` the
probability of a grade above ``j`` is ``sigmoid(s - threshold[j])``, which gives both the
expected grade and the probability of the best grades for selection.

Features are hashed and count once per document: words, their first four and five bytes
(stems), their last three bytes (decoration and inflection), and in steps how often words
repeat their predecessor.  The fit keeps only features whose
documents have a mean grade clearly off the overall mean, which keeps long documents
from drowning in chance weights.

Rules for odd rows: a null or empty text has no word features and is rated by the
thresholds alone; ratings that are null take no part in the fit; equal texts get equal
ratings; an empty table gives no rows.  Extra columns are kept; names of the added
columns must be free (``ValueError``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.llm import texts

FEATURE_BITS = 20
TELLING = 4.0
ADDED = ("expected_grade", "p_best")
_KIND = np.arange(5, dtype=np.uint64) << np.uint64(52)


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold, one row per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def _hashed(values: np.ndarray) -> np.ndarray:
    return (texts.mixed(values) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def features(text: pa.Array, kept: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(texts, text number, feature number) for stretches of texts, each pair once, in order.

    ``kept`` tells which feature numbers to report; by default all.
    """
    for _, data, offsets in texts.chunks(text):
        found = texts.words(data, offsets)
        h, first = found.hash, found.first
        document = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        if not len(h):
            yield len(offsets) - 1, document, document
            continue
        tagged = [h, found.head(4) + _KIND[1], found.head(5) + _KIND[2], found.tail(3) + _KIND[3]]
        parts = [_hashed(x) for x in tagged]
        repeats = np.concatenate([[0], np.cumsum((h[1:] == h[:-1]) & (document[1:] == document[:-1])), [0]])
        size = np.diff(first)
        filled = np.flatnonzero(size)
        share = (repeats[first[1:][filled] - 1] - repeats[first[:-1][filled]]) / size[filled]
        shape = _hashed(_KIND[4] + np.ceil(10 * share).astype(np.uint64))
        pairs = []
        for who, what in [*((document, part) for part in parts), (filled, shape)]:
            chosen = slice(None) if kept is None else kept[what]
            pairs.append((who[chosen] << FEATURE_BITS) | what[chosen])
        pairs = np.unique(np.concatenate(pairs))
        yield len(offsets) - 1, pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def fit_grades(
    document: np.ndarray, feature: np.ndarray, grades: np.ndarray, steps: int = 300, rate: float = 0.05, decay: float = 1e-3
) -> GradeModel:
    """Fit weights and ordered thresholds to graded documents by gradient descent.

    ``document`` and ``feature`` name the features of each document, ``grades`` their
    grades.  Only features whose mean grade is ``TELLING`` standard errors off the mean
    get a weight.
    """
    n, n_grades = len(grades), int(grades.max(initial=1)) + 1
    seen = np.bincount(feature, minlength=1 << FEATURE_BITS)
    graded = np.bincount(feature, weights=grades[document], minlength=1 << FEATURE_BITS)
    spread = max(float(grades.std()), 1e-9) if n else 1.0
    telling = (seen > 0) & (np.abs(graded - seen * (grades.mean() if n else 0)) >= TELLING * spread * np.sqrt(seen))
    names = np.flatnonzero(telling)
    size = len(names)
    document, column = document[telling[feature]], np.searchsorted(names, feature[telling[feature]])
    share = np.array([(grades > j).mean() if n else 0.5 for j in range(n_grades - 1)]).clip(1e-3, 1 - 1e-3)
    first, gaps = -np.log(share[0] / (1 - share[0])), np.diff(-np.log(share / (1 - share))).clip(1e-2)
    parameters = np.concatenate([np.zeros(size), [first], np.log(gaps)])
    moment, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, cuts = parameters[:size], parameters[size:]
        thresholds = np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))
        scores = np.bincount(document, weights=weights[column], minlength=n)
        p = GradeModel(weights, thresholds).above(scores)
        bounds = np.concatenate([np.ones((n, 1)), p, np.zeros((n, 1))], axis=1)
        at = np.arange(n)
        likelihood = np.maximum(bounds[at, grades] - bounds[at, grades + 1], 1e-12)
        slope = p * (1 - p)
        # A threshold is the lower bound of the grade above it and the upper bound of the one below.
        own = (np.arange(n_grades - 1)[None, :] == grades[:, None] - 1).astype(float)
        own -= np.arange(n_grades - 1)[None, :] == grades[:, None]
        by_threshold = slope * own / likelihood[:, None]
        by_score = by_threshold.sum(axis=1)
        gradient = np.empty_like(parameters)
        gradient[:size] = -np.bincount(column, weights=by_score[document], minlength=size) / max(n, 1) + decay * weights
        to_cut = by_threshold.sum(axis=0) / max(n, 1)
        later = np.cumsum(to_cut[::-1])[::-1]
        gradient[size:] = np.concatenate([later[:1], later[1:] * np.exp(cuts[1:])])
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        parameters -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights, cuts = np.zeros(1 << FEATURE_BITS, dtype=np.float32), parameters[size:]
    weights[names] = parameters[:size]
    return GradeModel(weights, np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])])))


def fitted_model(docs: DataFrame, ratings: DataFrame, most_rows: int = 10_000, key: str = "doc_id") -> GradeModel:
    """A model fitted to at most ``most_rows`` rated documents, chosen by a hash of the key.

    ``ratings`` has ``key`` and ``grade`` (0, 1, ...).  Only these documents' feature
    numbers reach the driver.
    """
    rated = ratings.filter(F.col("grade").isNotNull()).select(key, F.col("grade").cast("int").alias("grade"))
    chosen = rated.orderBy(F.xxhash64(key), key).limit(most_rows)
    sample = docs.select(key, "text").join(F.broadcast(chosen), key).select("grade", "text")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for n, document, feature in features(batch["text"]):
                bounds = pa.array(np.searchsorted(document, np.arange(n + 1)).astype(np.int32))
                lists = pa.ListArray.from_arrays(bounds, pa.array(feature.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch["grade"].slice(at, n), lists], ["grade", "features"])
                at += n

    table = sample.mapInArrow(extracted, "grade int, features array<int>").toArrow().combine_chunks()
    if not len(table):
        return fit_grades(np.zeros(0, int), np.zeros(0, int), np.zeros(0, int))
    lists = table["features"].combine_chunks()
    document = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    return fit_grades(document, lists.flatten().to_numpy(), table["grade"].to_numpy().astype(int))


def rated_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``docs`` with the ``expected_grade`` of each text and ``p_best``, that of the best grade."""
    if taken := sorted(set(docs.columns) & set(ADDED)):
        raise ValueError(f"columns {taken} exist already")
    schema = T.StructType([*docs.schema.fields, *(T.StructField(c, T.DoubleType()) for c in ADDED)])
    kept = model.weights != 0

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [
                np.bincount(document, weights=model.weights[feature], minlength=n)
                for n, document, feature in features(batch["text"], kept)
            ]
            above = model.above(np.concatenate([np.zeros(0), *scores]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(above.sum(axis=1)), pa.array(above[:, -1])], schema.names
            )

    return docs.mapInArrow(rate, schema)
