"""The nightly job: stored sessions brought up to date and all published results replaced at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.exprs import money
from shopsight.operators import cohorts, funnel, segments, sequence
from shopsight.plans.common import prepare
from shopsight.plans.incremental import DAILY, processed_shards, refresh_sessions, stored_sessions
from shopsight.plans.pipelines import flat_with_shard, fresh_intraday
from shopsight.sources.events import flatten_events
from shopsight.sources.files import SnapshotWriter, snapshot_tables


def nightly_refresh(daily: DataFrame, intraday: DataFrame, root: str) -> None:
    """Take in what is new in the logs and publish all results anew under ``root``.

    ``daily`` and ``intraday`` are the two raw logs.  Only daily shards that earlier runs did not
    take in are added to the stored sessions; intraday shards after them may still grow and are
    taken in again.  The published tables are written beside the visible ones and replace them
    together in the last step.  A run that stops before it leaves them as they are; what it took
    in stays, and the next run goes on from there.

    Next actions need single events and are counted over both logs each time.
    """
    spark = daily.sparkSession
    prepare(spark)
    state = f"{root.rstrip('/')}/state"
    held = [r["shard_date"] or "" for r in processed_shards(spark, state).where(F.col("source") == DAILY).collect()]
    intraday = fresh_intraday(daily, intraday)
    added = daily.where(~F.coalesce("event_date", F.lit("")).isin(held))
    refresh_sessions(spark, flat_with_shard(added, False).unionByName(flat_with_shard(intraday, True)), state)

    published = SnapshotWriter(spark, f"{root.rstrip('/')}/published")
    sessions = published.store("session_table", stored_sessions(spark, state), ["event_date"])
    events = flatten_events(daily).unionByName(flatten_events(intraday))
    results = {
        "overall_funnel": funnel.overall_funnel(sessions),
        "device_funnel": funnel.funnel_by_dimension(sessions, "device_category"),
        "next_action": sequence.next_event_counts(events),
        "weekly_retention": cohorts.weekly_retention(sessions),
        "early_cohort_revenue": cohorts.early_cohort_revenue(sessions),
        "high_intent_segment": segments.high_intent_segments(sessions),
        "total_revenue": sessions.agg(money("revenue").alias("total_revenue")),
    }
    for name, result in results.items():
        published.store(name, result)
    published.commit()


def published_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The results of the latest complete :func:`nightly_refresh` under ``root`` by name."""
    return snapshot_tables(spark, f"{root.rstrip('/')}/published")


def publication_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per published table its number of ``rows`` and its summed ``revenue``, null without such a column."""

    def counted(name: str, table: DataFrame) -> DataFrame:
        amounts = [c for c in ("revenue", "total_revenue") if c in table.columns]
        revenue = money(amounts[0]) if amounts else F.lit(None).cast("double")
        return table.agg(F.count(F.lit(1)).alias("rows"), revenue.alias("revenue")).select(F.lit(name).alias("table_name"), "rows", "revenue")

    return reduce(DataFrame.union, (counted(*item) for item in published_tables(spark, root).items()))
