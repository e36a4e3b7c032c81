"""Finding credentials in text by patterns and by tests for randomness.

Three patterns find credentials by their form: values assigned to a telling name
(``assign``), cloud access keys (``access``) and long hexadecimal strings (``hex``).
Keys without a known form are found by what they have in common: they look like
uniform random draws from the alphabet of their encoding.  Each long token goes through

* a chi-squared test of uniform use of the inferred encoding's alphabet,
* a runs test of values above and below the middle of the alphabet,
* a test of serial correlation between neighbouring characters,

and must fail none of them.  Short tokens pass such tests easily, so a token must also
be unlike ordinary text: its likelihood under the corpus' own letter frequencies gives
a p-value, and the Benjamini-Hochberg rule, applied per length class over all tokens of
the corpus, keeps the expected share of false finds below ``false_share``.

Rules for odd rows: a null or empty text has no spans; equal texts get equal spans;
positions count code points, ends are exclusive; an empty table gives no rows.  Only
the id and text columns are read.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGNED = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# An equals sign parts a name from its value, except as padding at the end.
LONG_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?:=+(?![A-Za-z0-9+/_=-]))?")

ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}
RANK = {name: {c: i for i, c in enumerate(alphabet)} for name, alphabet in ENCODINGS.items()}

SPANS = "array<struct<start:int,kind:int,end:int>>"
TOKENS = "array<struct<start:int,end:int,encoding:string,surprise:int,p_random:double>>"
SURPRISE_STEPS = 20
MOST_SURPRISE = 38


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every pattern match, in order."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def inferred_encoding(token: str) -> str | None:
    """The first, and so smallest, encoding whose alphabet holds all characters."""
    used = set(token.rstrip("="))
    return next((name for name, rank in RANK.items() if used <= rank.keys()), None)


def _tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def randomness(token: str, encoding: str) -> float:
    """The p-value, corrected for three tests, of ``token`` being uniform random draws."""
    rank = RANK[encoding]
    x = np.array([rank[c] for c in token.rstrip("=")], dtype=float)
    n, k = len(x), len(rank)
    counts = np.bincount(x.astype(int), minlength=k)
    chi = float((counts**2).sum() * k / n - n) / (k - 1)
    spread = 2 / (9 * (k - 1))
    uniform = _tail((chi ** (1 / 3) - (1 - spread)) / math.sqrt(spread))
    high = x >= k / 2
    runs = 1 + int((high[1:] != high[:-1]).sum())
    alternating = 2 * _tail(abs(runs - (n + 1) / 2) / math.sqrt((n - 1) / 4))
    centred = (x - (k - 1) / 2) / math.sqrt((k * k - 1) / 12)
    serial = 2 * _tail(abs(float((centred[1:] * centred[:-1]).sum())) / math.sqrt(n - 1))
    return min(1.0, 3 * min(uniform, alternating, serial))


def character_counts(docs: DataFrame) -> dict[str, int]:
    """How often each ASCII character occurs in all texts (at most 128 values)."""

    def counted(batches: Iterator) -> Iterator[pd.DataFrame]:
        total = np.zeros(256, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                if text:
                    total += np.bincount(np.frombuffer(text.encode(), dtype=np.uint8), minlength=256)
        yield pd.DataFrame({"byte": np.arange(128), "n": total[:128]})

    rows = docs.select("text").mapInPandas(counted, "byte int, n long").groupBy("byte").agg(F.sum("n")).collect()
    return {chr(byte): n for byte, n in rows}


def _letter_models(counts: dict[str, int]) -> dict[str, tuple[dict[str, float], float, float]]:
    """Per encoding: the log-likelihood gain of random over ordinary text of each character,
    and its mean and deviation in ordinary text."""
    models = {}
    for name, alphabet in ENCODINGS.items():
        n = np.array([counts.get(c, 0) + 1.0 for c in alphabet])
        share = n / n.sum()
        gain = -np.log(share * len(alphabet))
        mean = float((share * gain).sum())
        deviation = math.sqrt(float((share * (gain - mean) ** 2).sum())) or 1.0
        models[name] = dict(zip(alphabet, gain.tolist(), strict=True)), mean, deviation
    return models


def scanned(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Pattern matches and tested tokens of every text.

    ``surprise`` is the token's distance from ordinary text in steps of a deviation.
    """
    models = _letter_models(character_counts(docs))

    def tested(text: str) -> list[tuple[int, int, str, int, float]]:
        found = []
        for m in LONG_TOKEN.finditer(text):
            token = m[0].rstrip("=")
            if (encoding := inferred_encoding(token)) is None:
                continue
            gain, mean, deviation = models[encoding]
            z = (sum(gain[c] for c in token) - len(token) * mean) / (deviation * math.sqrt(len(token)))
            steps = math.floor(min(max(z, 0), MOST_SURPRISE) * SURPRISE_STEPS)
            found.append((m.start(), m.end(), encoding, steps, randomness(token, encoding) if z > 1 else 0.0))
        return found

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            yield pd.DataFrame({
                id_column: batch[id_column],
                "base": [base_spans(t) for t in texts],
                "tokens": [tested(t) for t in texts],
            })

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, "text").mapInPandas(scan, f"{id_column} {kind}, base {SPANS}, tokens {TOKENS}")


def discovery_thresholds(tokens: DataFrame, false_share: float) -> dict[int, int]:
    """Per length class, the least ``surprise`` that keeps false finds below ``false_share``."""
    # One row per length class and step: a fixed number of rows, whatever the corpus.
    classes = tokens.groupBy("length_class", "surprise").count().collect()
    thresholds = {}
    for length_class in {r["length_class"] for r in classes}:
        steps = sorted(((r["surprise"], r["count"]) for r in classes if r["length_class"] == length_class), reverse=True)
        total = sum(n for _, n in steps)
        found = 0
        for surprise, n in steps:
            found += n
            if _tail(surprise / SURPRISE_STEPS) <= false_share * found / total:
                thresholds[length_class] = surprise
    return thresholds


def _length_class(token: Column) -> Column:
    return F.floor(F.log2(token["end"] - token["start"])).cast("int")


def found_secrets(
    scan: DataFrame, false_share: float = 0.01, least_p: float = 0.001, id_column: str = "doc_id"
) -> DataFrame:
    """``base`` and ``spans`` of every scanned text; ``spans`` adds the random-looking tokens.

    ``scan`` is read twice, so pass a stored table.
    """
    tokens = scan.select(F.explode("tokens").alias("t"))
    thresholds = discovery_thresholds(
        tokens.select(_length_class(F.col("t")).alias("length_class"), F.col("t.surprise")), false_share
    )
    least = F.create_map(*(F.lit(x) for pair in {**thresholds, -1: 0}.items() for x in pair))

    def random_looking(t: Column) -> Column:
        covered = F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
        unlike_text = t["surprise"] >= F.coalesce(F.try_element_at(least, _length_class(t)), F.lit(1 << 30))
        return unlike_text & (t["p_random"] >= least_p) & ~covered

    added = F.transform(
        F.filter("tokens", random_looking),
        lambda t: F.struct(t["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), t["end"].alias("end")),
    )
    return scan.select(id_column, "base", F.array_sort(F.concat("base", added)).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
