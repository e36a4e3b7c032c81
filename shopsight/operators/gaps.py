"""Sessions rebuilt from inactivity gaps, balanced even for users with huge event counts.

A new session starts at a user's first event and whenever the time since the
previous event exceeds the gap.  A per-user ``lag`` window would put an automated
browser's whole history into one task, so the timeline is cut into time buckets no
wider than the gap.  Two events of one bucket are then never further apart than the
gap, so a bucket lies within a single session:

1. per (user, bucket) the first and last timestamp are aggregated;
2. a window over those summary rows compares each bucket's first event with the
   last one of the user's previous non-empty bucket, and carries the latest session
   start forward;
3. every event takes the session start of its bucket.

Events are only aggregated and joined; the window over the summaries holds at most
(time span / bucket width) rows per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USER = "user_pseudo_id"
DEFAULT_GAP_MICROS = 30 * 60 * 1_000_000
DEFAULT_BUCKET_MICROS = 60 * 60 * 1_000_000


def with_gap_session_start(
    events: DataFrame,
    key: str = USER,
    gap_micros: int = DEFAULT_GAP_MICROS,
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Add ``_t`` (epoch microseconds) and ``_session_start_t`` to events with a non-NULL key.

    Buckets are ``bucket_micros`` wide, or as wide as the gap if that is less.
    """
    width = F.lit(min(bucket_micros, gap_micros + 1))
    e = (
        events.where(F.col(key).isNotNull() & F.col("event_timestamp").isNotNull())
        .withColumn("_t", F.unix_micros("event_timestamp"))
        .withColumn("_b", F.col("_t") - F.pmod("_t", width))
    )
    in_order = Window.partitionBy(key).orderBy("_b")
    idle = F.col("_first") - F.lag("_last").over(in_order)
    starts = (
        e.groupBy(key, "_b")
        .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
        .withColumn("_start_t", F.when(idle.isNull() | (idle > F.lit(gap_micros)), F.col("_first")))
        .select(
            key,
            "_b",
            F.max("_start_t").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("_session_start_t"),
        )
    )
    return e.join(starts, [key, "_b"]).drop("_b")


def gap_sessions(events: DataFrame, gap_micros: int = DEFAULT_GAP_MICROS) -> DataFrame:
    """One row per derived session: user, start, end, events, supplied session ids, purchases.

    ``events`` are flat events (with ``ga_session_id``).
    """
    tagged = with_gap_session_start(events, gap_micros=gap_micros)
    per_supplied = tagged.groupBy(USER, "_session_start_t", "ga_session_id").agg(
        F.max("_t").alias("_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == F.lit("purchase")).alias("purchases"),
    )
    sessions = per_supplied.groupBy(USER, "_session_start_t").agg(
        F.max("_end").alias("_end"),
        F.sum("events").alias("events"),
        F.count("ga_session_id").alias("supplied_sessions"),
        F.sum("purchases").alias("purchases"),
    )
    return sessions.select(
        USER,
        F.timestamp_micros("_session_start_t").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        "events",
        "supplied_sessions",
        "purchases",
    )
