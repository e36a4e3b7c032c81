"""Event sequences that many sessions share.

A session follows a path if it has the path's event names in that order, other events lying
between them or not.  Frequent paths are found by prefix projection: for each frequent path
the table holds what is left of the sessions behind its earliest match, and every name found
often enough in these rests prolongs the path.  Equal rests are counted together and names that
cannot prolong a path any more are taken out, so the table shrinks from level to level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.operators.joins import small_side
from shopsight.operators.sequence import DEFAULT_BUCKET_MICROS
from shopsight.runtime import checkpoint_dir


def _without_long_runs(names: Column, most: Column) -> Column:
    """``names`` without those that follow ``most`` equal ones."""
    return F.filter(
        names,
        lambda name, at: (at < most) | (F.get(names, at - most) != name)
        | (F.size(F.array_distinct(F.slice(names, at - most + 1, most))) > 1),
    )


def session_sequences(events: DataFrame, one_in: int, bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """``rest`` (names in order), ``n`` sessions with it and ``bought``, those of them with a purchase.

    Events are gathered in stretches of time before sessions are put together, and a run of one
    name is cut to the length that paths of one in ``one_in`` sessions can have, so a very long
    session is neither gathered nor kept in one piece.
    """
    bucket = F.floor(F.unix_micros("event_timestamp") / bucket_micros)
    in_order = F.array_sort(F.collect_list(F.struct("event_timestamp", "event_name")))
    pieces = (
        events.where(F.col("unique_session_id").isNotNull())
        .groupBy("unique_session_id", bucket.alias("bucket"))
        .agg(in_order["event_name"].alias("names"), F.max(F.col("event_name") == "purchase").alias("bought"))
        .checkpoint()
    )
    lengths = pieces.groupBy("unique_session_id").agg(F.sum(F.size("names")).alias("n"))
    # No frequent path is longer than this: too few sessions are.
    longest = lengths.agg(F.percentile_approx("n", 1 - 0.5 / one_in, 10_000)).first()[0] or 1
    most = F.lit(longest).cast("int")
    whole = pieces.withColumn("names", _without_long_runs(F.col("names"), most)).groupBy("unique_session_id").agg(
        F.flatten(F.array_sort(F.collect_list(F.struct("bucket", "names")))["names"]).alias("names"), F.max("bought").alias("bought")
    )
    return whole.groupBy(_without_long_runs(F.col("names"), most).alias("rest")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("bought").alias("bought")
    )


def frequent_paths(events: DataFrame, one_in: int = 20) -> DataFrame:
    """All paths, however long, that at least one in ``one_in`` sessions follow.

    ``events`` are flat events; those of equal time are ordered by name.  Returns ``path``,
    its number of ``steps``, the ``sessions`` that follow it, ``purchasing_sessions``, those with
    a purchase anywhere, and ``purchase_rate``.
    """
    checkpoint_dir(events.sparkSession)
    rests = session_sequences(events, one_in).withColumn("path", F.array().cast("array<string>")).checkpoint()
    total = rests.agg(F.sum("n")).first()[0] or 0
    levels = []
    while True:
        longer = rests.select("path", F.explode(F.array_distinct("rest")).alias("name"), "n", "bought")
        found = longer.groupBy("path", "name").agg(F.sum("n").alias("n"), F.sum("bought").alias("bought"))
        found = found.where(F.col("n") * one_in >= total).checkpoint()
        levels.append(found)
        if found.isEmpty():
            break
        names = small_side(found.groupBy("path").agg(F.collect_set("name").alias("names")))
        steps = rests.join(names, "path").withColumn("name", F.explode(F.array_intersect("rest", "names")))
        behind = F.slice("rest", F.array_position("rest", F.col("name")).cast("int") + 1, F.size("rest"))
        left = F.filter(behind, lambda name: F.array_contains("names", name))
        steps = steps.select(F.array_append("path", F.col("name")).alias("path"), left.alias("rest"), "n", "bought")
        rests = steps.where(F.size("rest") > 0).groupBy("path", "rest").agg(F.sum("n").alias("n"), F.sum("bought").alias("bought")).checkpoint()
    return reduce(DataFrame.union, levels).select(
        F.array_join(F.array_append("path", F.col("name")), " > ").alias("path"),
        (F.size("path") + 1).cast("long").alias("steps"),
        F.col("n").alias("sessions"),
        F.col("bought").alias("purchasing_sessions"),
        (F.col("bought") / F.col("n")).alias("purchase_rate"),
    )
