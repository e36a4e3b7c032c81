"""An event log to share with outsiders, in which nobody stands out by a rare combination of traits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.runtime import checkpoint_dir

USER = "user_pseudo_id"
TRAITS = ("country", "device_category", "traffic_source", "traffic_medium", "language")
HIDDEN = "<Other>"


def user_traits(events: DataFrame) -> DataFrame:
    """Per non-NULL user, the traits of the earliest event; ties go to the smaller values, NULL last."""
    order = [x for t in TRAITS for x in (F.col(t).isNull().alias(f"no_{t}"), F.col(t))]
    first = F.min(F.struct("event_timestamp", *order)).alias("first")
    return events.where(F.col(USER).isNotNull()).groupBy(USER).agg(first).select(USER, *(F.col(f"first.{t}").alias(t) for t in TRAITS))


def shared_traits(users: DataFrame, least: int = 20) -> DataFrame:
    """Users with traits that at least ``least`` of them show, hiding as few traits as that takes.

    Traits are hidden from the last to the first for those users who still stand out; users who do so
    with all traits hidden are left out.
    """
    checkpoint_dir(users.sparkSession)
    rest, kept = users.checkpoint(), []
    for hidden in (None, *reversed(TRAITS)):
        if hidden:
            rest = rest.withColumn(hidden, F.lit(HIDDEN))
        # Counting by trait first lets a combination of very many users be spread over tasks.
        common = rest.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).drop("n")
        same = reduce(lambda a, b: a & b, (F.col(f"u.{t}").eqNullSafe(F.col(f"c.{t}")) for t in TRAITS))
        marked = rest.alias("u").join(common.withColumn("common", F.lit(True)).alias("c"), same, "left")
        marked = marked.select("u.*", F.coalesce("c.common", F.lit(False)).alias("common")).checkpoint()
        kept.append(marked.where("common").drop("common"))
        rest = marked.where("NOT common").drop("common")
    return reduce(DataFrame.union, kept)


def anonymised_events(events: DataFrame, secret: str, least: int = 20) -> DataFrame:
    """Events of all users who can be hidden among ``least`` with the same traits.

    ``visitor`` stands for the user.  It is a digest with ``secret``, which must be long and random and
    must not be kept: without it nobody can tell the visitor from the user's id.
    """
    visitors = shared_traits(user_traits(events), least).withColumn("visitor", F.sha2(F.concat(F.lit(secret), F.col(USER)), 256))
    return events.select(USER, "event_date", "event_name").join(visitors, USER).select("visitor", "event_date", "event_name", *TRAITS)
