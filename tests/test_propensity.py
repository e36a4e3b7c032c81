"""Purchase propensity: held-out ranking quality and the training split."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopsight.plans import reports
from shopsight.plans.common import sessions_of
from shopsight.operators import propensity


def _auc(rows):
    pos = [s for label, s in rows if label == 1]
    neg = [s for label, s in rows if label == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_held_out_auc(spark, sf01):
    rows = [(r["label"], r["score"]) for r in reports.purchase_propensity(spark, sf01).collect()]
    assert rows and all(0.0 <= s <= 1.0 for _, s in rows)
    assert _auc(rows) >= 0.55


def test_split_keeps_held_out_users_out_of_training(spark, sf01):
    examples, last = propensity.user_examples(sessions_of(spark, sf01))
    train, held_out, cutoff = propensity.split_holdout(examples)
    assert train.where(F.col("first_visit") > F.lit(cutoff)).count() == 0
    assert held_out.where(F.col("first_visit") <= F.lit(cutoff)).count() == 0
    newest = examples.agg(F.max("first_visit")).first()[0]
    assert (last - newest).days >= propensity.LABEL_TO + 1
