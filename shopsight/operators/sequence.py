"""The next event of each event within its session, robust to very large sessions.

A plain ``lead`` over ``Window.partitionBy(session)`` puts a whole session into one
task.  Some sequences are huge -- all events without a session key form a single
sequence across users, and automated browsers produce sessions with a large share
of all events -- so the sequence is cut into time buckets instead:

1. each event gets ``bucket = floor(timestamp / bucket_width)``, and one shuffle by
   (session, bucket) puts each bucket in order, so that all events but the last of a
   bucket see their successor;
2. only the first and last event of each bucket go on to a window over the whole
   session, where a last event finds the first event of the next non-empty bucket.

No task holds more than one bucket of one session, or two rows per bucket of it.
Events without a key come from all users at once, so their buckets are narrower.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MICROS = 10 * 60 * 1_000_000
KEYLESS_SPLIT = 60


def with_next_event(
    events: DataFrame,
    key: str = "unique_session_id",
    ts: str = "event_timestamp",
    name: str = "event_name",
    out: str = "next_event",
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """Add ``out``: the ``name`` of the following event of the same ``key``.

    Events are ordered by ``ts`` then ``name``; all events with a NULL key form
    one sequence, cut into buckets narrower by ``KEYLESS_SPLIT``.  The last event of a
    sequence gets NULL.  Every input row is kept, repeats included.  ``ts`` is a
    timestamp column; the other columns must be of types that can be sorted, as they
    settle the order of events equal in time and name.
    """
    width = F.when(F.col(key).isNull(), F.lit(max(1, bucket_micros // KEYLESS_SPLIT))).otherwise(F.lit(bucket_micros))
    rest = [c for c in events.columns if c not in (key, ts, name)]
    inside = Window.partitionBy(key, "_bucket").orderBy(ts, name, *rest)
    placed = events.withColumn("_bucket", F.floor(F.unix_micros(F.col(ts)) / width)).withColumns(
        {
            out: F.lead(name).over(inside),
            "_first": F.lag(F.lit(1)).over(inside).isNull(),
            "_last": F.lead(F.lit(1)).over(inside).isNull(),
        }
    )
    edge = F.col("_first") | F.col("_last")
    across = Window.partitionBy(key).orderBy("_bucket", "_last")
    edges = placed.where(edge).withColumn(out, F.when(F.col("_last"), F.lead(name).over(across)).otherwise(F.col(out)))
    return placed.where(~edge).unionByName(edges).drop("_bucket", "_first", "_last")


def next_event_counts(
    events: DataFrame,
    anchor: str = "view_item",
    key: str = "unique_session_id",
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
) -> DataFrame:
    """How often each event name directly follows an ``anchor`` event.

    One row per next event name (NULL: the sequence ended), most frequent first.
    The anchor is matched exactly; the filter stays above the window, since the
    next event may be of any name.
    """
    nxt = with_next_event(
        events.select(key, "event_timestamp", "event_name"), key=key, bucket_micros=bucket_micros
    )
    return (
        nxt.where(F.col("event_name") == F.lit(anchor))
        .groupBy("next_event")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .orderBy(F.desc("occurrences"), F.asc_nulls_last("next_event"))
    )
