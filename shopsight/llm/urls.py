"""Filtering web addresses by rules and, where none fits, by boosted trees on lexical features.

The trees see only the text of a URL: its length and depth, the shares of digits and hyphens,
the entropy of the host's characters, the number of parameters, and how often labelled URLs
under the same host suffixes are to be blocked.

Rules for odd rows: a null URL, or one without ``://``, has an empty host and path and is judged
by the trees; equal URLs get equal verdicts; an empty table gives no rows.  Extra columns are
kept; names of the added columns must be free (``ValueError``).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.stored import stored

ADDED = ("host", "path", "rule", "p_block", "verdict")
SUFFIX_LABELS = (1, 2, 3)
LEXICAL = ("url_length", "host_length", "depth", "digits", "hyphens", "entropy", "parameters", "labels")
#: Labelled URLs that the average of all counts for in the statistics of a suffix.
PRIOR = 5


class Rule(NamedTuple):
    """A verdict for all URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host`` (A to Z lower-cased) and ``path``, both empty without a ``://``."""
    after = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.withColumns({"host": host, "path": F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)})


def fitting_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Number of the longest rule that fits, null without one; of equally long ones the first."""
    found = F.lit(None).cast("int")
    by_length = sorted(range(len(rules)), key=lambda k: (len(rules[k].host + rules[k].path), -k))
    for k in by_length:
        rule = rules[k]
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, k).otherwise(found)
    return found


def _suffix(labels: int) -> Column:
    """The last ``labels`` labels of the host."""
    return F.substring_index("host", ".", -labels)


def _with_features(urls: DataFrame) -> DataFrame:
    """``urls`` (with ``url``, ``host`` and ``path``) and its lexical features."""
    url = F.coalesce("url", F.lit(""))
    letters = F.split("host", "")
    length = F.greatest(F.length("host"), F.lit(1))

    def information(total: Column, letter: Column) -> Column:
        share = (F.length("host") - F.length(F.replace(F.col("host"), letter, F.lit("")))) / length
        return total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)

    def share_of(pattern: str) -> Column:
        return F.length(F.regexp_replace(url, pattern, "")) / F.greatest(F.length(url), F.lit(1))

    return urls.withColumns(
        {
            "url_length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "depth": F.length(F.regexp_replace("path", "[^/]", "")).cast("double"),
            "digits": share_of("[^0-9]").cast("double"),
            "hyphens": F.length(F.regexp_replace("host", "[^-]", "")).cast("double"),
            "entropy": F.aggregate(F.array_distinct(letters), F.lit(0.0), information),
            "parameters": F.length(F.regexp_replace(F.regexp_extract(url, r"\?([^#]*)", 1), "[^=]", "")).cast("double"),
            "labels": F.length(F.regexp_replace("host", "[^.]", "")).cast("double"),
        }
    )


class UrlModel(NamedTuple):
    trees: GBTClassificationModel | None
    """Null, like the suffixes, if all labels are equal: ``average`` is then the answer for every URL."""
    suffixes: DataFrame | None
    """``suffix``, ``block_rate`` of the labelled URLs; at most three rows for each of them."""
    average: float


def _with_rates(urls: DataFrame, suffixes: DataFrame, average: float) -> DataFrame:
    """``urls`` with the vector of all features.

    The suffixes come from a bounded number of labelled URLs, so they are broadcast.
    """
    for n in SUFFIX_LABELS:
        rates = F.broadcast(suffixes.select(F.col("suffix").alias(f"suffix_{n}"), F.col("block_rate").alias(f"rate_{n}")))
        urls = urls.withColumn(f"suffix_{n}", _suffix(n)).join(rates, f"suffix_{n}", "left").drop(f"suffix_{n}")
        urls = urls.withColumn(f"rate_{n}", F.coalesce(f"rate_{n}", F.lit(average)))
    columns = [*LEXICAL, *(f"rate_{n}" for n in SUFFIX_LABELS)]
    return VectorAssembler(inputCols=columns, outputCol="features").transform(urls).drop(*columns)


def fitted_model(labelled: DataFrame, most_rows: int = 20_000, trees: int = 10, depth: int = 4) -> UrlModel:
    """A model fitted to at most ``most_rows`` labelled URLs, chosen by a hash of the URL.

    ``labelled`` has ``url`` and ``blocked`` (boolean; null rows are left out).  One half of the
    hosts gives the suffix statistics of the other half's examples, so the trees learn how far to
    trust statistics about hosts they were not made from.
    """
    chosen = labelled.filter("blocked IS NOT NULL").select("url", F.col("blocked").cast("double").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("url"), "url", "label").limit(most_rows)
    chosen = stored(with_host_and_path(chosen).withColumn("half", F.pmod(F.crc32(F.col("host").cast("binary")), F.lit(2))), "labelled-urls")
    low, high, average = chosen.agg(F.min("label"), F.max("label"), F.avg("label")).first()

    def rates(rows: DataFrame) -> DataFrame:
        suffix = F.explode(F.array_distinct(F.array(*(_suffix(n) for n in SUFFIX_LABELS)))).alias("suffix")
        rate = (F.sum("label") + PRIOR * average) / (F.count("*") + PRIOR)
        return rows.select("label", suffix).groupBy("suffix").agg(rate.alias("block_rate"))

    if low == high:
        return UrlModel(None, None, average or 0.0)
    halves = [chosen.filter(F.col("half") == k) for k in (0, 1)]
    examples = [_with_rates(_with_features(halves[k]), rates(halves[1 - k]), average) for k in (0, 1)]
    table = stored(examples[0].union(examples[1]).select("label", "features"), "url-features")
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1).fit(table)
    return UrlModel(fitted, stored(rates(chosen), "url-suffixes"), average)


def judged_urls(urls: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()) -> DataFrame:
    """``urls`` with ``host``, ``path``, the ``rule`` that fits, ``p_block`` of the trees and ``verdict``.

    The verdict (``allow`` or ``block``) is that of the longest fitting rule, otherwise that of
    the trees.  ``rules`` become one expression; they are meant to be a list kept by hand.
    """
    if taken := sorted({c.lower() for c in urls.columns} & set(ADDED)):
        raise ValueError(f"columns {taken} exist already")
    one = urls.select(F.struct(*(F.col(f"`{c}`") for c in urls.columns)).alias("row"), "url")
    described = with_host_and_path(one)
    if model.trees:
        described = _with_rates(_with_features(described), model.suffixes, model.average)
        scored = model.trees.transform(described).withColumn("p_block", vector_to_array("probability")[1])
    else:
        scored = described.withColumn("p_block", F.lit(model.average))
    place = fitting_rule(rules, F.col("host"), F.col("path"))
    names = F.array(*(F.lit(r.host + r.path) for r in rules)) if rules else F.array().cast("array<string>")
    verdicts = F.array(*(F.lit(r.verdict) for r in rules)) if rules else F.array().cast("array<string>")
    found = scored.withColumn("place", place)
    return found.select(
        "row.*", "host", "path", F.get(names, F.col("place")).alias("rule"), "p_block",
        F.coalesce(F.get(verdicts, F.col("place")), F.when(F.col("p_block") > 0.5, "block").otherwise("allow")).alias("verdict"),
    )
