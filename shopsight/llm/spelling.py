"""Grouping spelling variants: rare words that are one letter away from a much more common one.

Two words are near if exactly one inserted, deleted or replaced letter turns one into the
other.  As multisets of letters such words differ in at most two elements.  The letters of
the alphabet are dealt into four parts, so at least two parts of near words hold equal
letters: the contents of every two parts are a signature, and near words share one.  An edit
also leaves the first or the last three letters of a word as they are, which is part of the
signature too.  Words that share a signature are compared exactly.

Rules for odd rows: a null or empty text has no words; repeated rows count each time; an
empty table gives no rows.  All columns but the text are ignored, whatever their names.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.llm.stored import stored

PARTS = 4
END_LETTERS = 3
MOST_COUNTERS = 500_000


def word_counts(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in all texts, for words that reach both limits.

    A word is a run of Latin letters (A to Z, a to z, U+00C0 to U+00FF); A to Z count as a to z.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flushed() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return rows

        for batch in batches:
            for text in pc.ascii_lower(batch["text"]):
                counts.update(run.findall(text.as_py() or ""))
                if len(counts) > MOST_COUNTERS:
                    yield flushed()
        yield flushed()

    partial = docs.select("text").mapInArrow(counted, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def signatures(word: Column) -> Column:
    """The signatures of a word of at least six letters; near words have one in common."""
    letters = F.array_sort(F.split(word, ""))

    def part(number: int) -> Column:
        return F.filter(letters, lambda letter: F.pmod(F.ascii(letter), F.lit(PARTS)) == number)

    parts = [part(number) for number in range(PARTS)]
    ends = [F.left(word, F.lit(END_LETTERS)), F.right(word, F.lit(END_LETTERS))]
    return F.array(
        *(
            F.xxhash64(F.lit(f"{i} {j} {e}"), parts[i], F.lit(" "), parts[j], end)
            for i, j in combinations(range(PARTS), PARTS - 2)
            for e, end in enumerate(ends)
        )
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two near words, in both directions."""
    # Words have twelve signatures each, which Spark's size estimate leaves out: without the hint
    # it may send all of them through the driver to every executor.
    signed = words.select("word", "n", F.explode(signatures(F.col("word"))).alias("signature")).hint("merge")
    a, b = signed.alias("a"), signed.alias("b")
    same = (F.col("a.signature") == F.col("b.signature")) & (F.col("a.word") < F.col("b.word"))
    pairs = a.join(b, same & (F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1)).select(
        F.struct("a.word", "a.n").alias("a"), F.struct("b.word", "b.n").alias("b")
    )
    ways = F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y"))))
    return pairs.distinct().select(ways.alias("way")).select(
        F.col("way.x.word").alias("word"), F.col("way.y.word").alias("near"), F.col("way.y.n").alias("near_n")
    )


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``, the end of its chain of at most ``steps`` forms, of words with a form."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next")).hint("merge")
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return roots


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Every word of ``docs`` (column ``text``) with the more common word that it is a variant of.

    ``form`` is the near word with most occurrences (of several, the first in code point order)
    if it has at least ``times`` as many as the word, else null; ``form_n`` is its number.
    ``root`` is the last word reached from form to form, ``n_near`` the number of near words.
    """
    if least_letters < 2 * END_LETTERS or times < 2:
        raise ValueError(f"words need {2 * END_LETTERS} letters or more, and forms twice the occurrences")
    words = stored(word_counts(docs, least_letters, least_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    found = stored(
        words.join(nearest, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    # Occurrences grow by the factor with every form, which bounds the length of a chain.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = _roots(found.filter("form IS NOT NULL"), math.ceil(math.log(most, times)))
    return found.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
