"""The session table: the shared base of every funnel, retention and cohort analysis.

A session row is one combination of session key, user, UTC date, source, medium
and device -- not one session: a session that crosses midnight or changes device
becomes several rows.  NULL is a value of its own in every key column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.exprs import flag, money, money_units
from shopsight.functions.schema import SESSION_KEYS, STAGES


def session_table(
    events: DataFrame, stages: Sequence[str] = STAGES, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Roll flat events up to session rows.

    Per row: a 0/1 flag per stage (some event has exactly that name), ``revenue``
    (sum of purchase_revenue over all events of any name, NULL as 0) and
    ``total_events_in_session`` (input rows, repeats included).  The aggregate is
    computed partially before the shuffle, so a key holding a large share of all
    events costs one row per map task on the wire.  ``extra_keys`` split rows
    further (by shard, say) into partial rows that :func:`merge_session_rows`
    combines later.
    """
    aggs = [F.max(flag(F.col("event_name") == F.lit(s))).alias(s) for s in stages]
    aggs.append(money("purchase_revenue").alias("revenue"))
    aggs.append(F.count(F.lit(1)).alias("total_events_in_session"))
    return events.groupBy(*extra_keys, *SESSION_KEYS).agg(*aggs)


def merge_session_rows(partials: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Combine partial session rows of the same key (from batches or shards) into one.

    Flags combine by maximum, revenue and event counts by sum; the result equals the
    session table over all underlying events.
    """
    aggs = [F.max(s).alias(s) for s in stages]
    aggs.append((F.sum(money_units("revenue")) / F.lit(1_000_000.0)).alias("revenue"))
    aggs.append(F.sum("total_events_in_session").alias("total_events_in_session"))
    return partials.groupBy(*SESSION_KEYS).agg(*aggs)


TOTAL_COLUMNS = (
    "sessions_started",
    "sessions_with_product_view",
    "sessions_with_cart",
    "sessions_with_checkout",
    "sessions_with_purchase",
)


def funnel_totals(sessions: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """One row: the number of session rows and the sum of each stage flag.

    With no input the row count is 0 and the sums are NULL.
    """
    aggs = [F.count(F.lit(1)).alias("total_sessions")]
    aggs += [F.sum(s).alias(name) for s, name in zip(stages, TOTAL_COLUMNS)]
    return sessions.agg(*aggs)
