"""Physical plan checks and invariance under partitioning and bucket widths."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from shopsight.functions.exprs import row_digest
from shopsight.operators import cohorts, gaps, quality, sequence
from shopsight.plans.common import flat_events, sessions_of
from shopsight.plans.pipelines import distinct_events
from shopsight.sources.events import read_event_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("build", [cohorts.daily_retention, cohorts.weekly_retention, cohorts.cohort_revenue, cohorts.early_cohort_revenue])
def test_cohorts_shuffle_events_by_user_and_date_only(spark, sf01, build):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(build(cohorts.active_days(flat_events(spark, sf01))))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The session id is not even read, and only the first shuffle moves dates.
    assert not any("event_params" in line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert len(re.findall(r"hashpartitioning\([^)]*event_date", plan)) == 1


def test_results_do_not_depend_on_partitioning(spark, sf01):
    sessions = sessions_of(spark, sf01)
    a = sorted(tuple(r) for r in cohorts.weekly_retention(sessions).collect())
    b = sorted(tuple(r) for r in cohorts.weekly_retention(sessions.repartition(3)).collect())
    assert a == b


def test_gap_sessions_do_not_depend_on_bucket_width(spark, sf01):
    events = flat_events(spark, sf01)
    wide = sorted((tuple(r) for r in gaps.gap_sessions(events).collect()), key=lambda r: (r[0], r[1]))
    tagged = gaps.with_gap_session_start(events, bucket_micros=60_000_000)
    narrow = sorted(
        (
            (r["user_pseudo_id"], r["_session_start_t"])
            for r in tagged.select("user_pseudo_id", "_session_start_t").distinct().collect()
        )
    )
    assert [(r[0], int(r[1].timestamp() * 1_000_000)) for r in wide] == narrow


def test_gap_sessions_read_the_events_once_per_side_of_one_join(spark, sf01):
    plan = _plan(gaps.gap_sessions(flat_events(spark, sf01)))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 2, plan


def test_gap_sessions_of_repeated_exact_gap_and_missing_values(spark):
    # microseconds around 1970 made up for the test: pauses of exactly the gap, one microsecond more, repeats and NULLs
    gap = 1_800_000_000
    times = {"a": [-gap - 5, -5, -5, gap - 5, 2 * gap - 4, 9 * gap], "b": [0, 1, gap + 1, 2 * gap + 2], "c": [None], None: [7]}
    rows = [(u, t, "purchase" if t == -5 else "view_item", s) for u, ts in times.items() for t in ts for s in (None, 1)]
    events = spark.createDataFrame(rows, "user_pseudo_id string, t long, event_name string, ga_session_id long")
    events = events.withColumn("event_timestamp", F.timestamp_micros("t")).drop("t")
    got = gaps.gap_sessions(events).withColumns({c: F.unix_micros(c) for c in ("session_start", "session_end")})
    assert sorted(map(tuple, got.collect())) == [
        ("a", -gap - 5, gap - 5, 8, 1, 4),
        ("a", 2 * gap - 4, 2 * gap - 4, 2, 1, 0),
        ("a", 9 * gap, 9 * gap, 2, 1, 0),
        ("b", 0, gap + 1, 6, 1, 0),
        ("b", 2 * gap + 2, 2 * gap + 2, 2, 1, 0),
    ]


def test_next_events_do_not_depend_on_bucket_width(spark, sf01):
    events = flat_events(spark, sf01).select("unique_session_id", "event_timestamp", "event_name")
    a = sorted((tuple(r) for r in sequence.with_next_event(events).collect()), key=str)
    b = sorted((tuple(r) for r in sequence.with_next_event(events, bucket_micros=1_000_000).collect()), key=str)
    assert a == b


def test_row_digests_tell_rows_apart_as_grouping_does(spark):
    # Values are made up to look alike as text.
    rows = [
        ("a", [(None, 0.0)]), ("a", [(None, -0.0)]), ("a", []), ("a", None), ("a", [None]), (None, [("a", None)]),
        ("a", [("x", 1.0), ("y", 1.0)]), ("a", [("y", 1.0), ("x", 1.0)]), ("a", [(None, float("nan"))]), ("a", [("NaN", None)]),
        ('":-0.0,', None), ('":0.0,', None), ("null", None), (None, None), ("a", [("x", 1.0), ("y", 1.0)]),
    ]
    df = spark.createDataFrame(rows, "k string, v array<struct<s: string, d: double>>")
    with_digest = df.select("*", row_digest(df.columns).alias("digest"))
    groups = df.distinct().count()
    assert groups == 13
    assert with_digest.select("digest").distinct().count() == with_digest.distinct().count() == groups


def test_repeated_rows_are_counted_without_grouping_whole_rows(spark, sf01):
    raw = read_event_table(spark, sf01)
    grouped = [line for line in _plan(quality.event_log_quality({"daily": raw})).splitlines() if line.startswith("Keys")]
    assert grouped and not any("event_params" in line for line in grouped)


def test_repeated_events_are_dropped_without_grouping_whole_rows(spark, sf01):
    raw = read_event_table(spark, sf01)
    grouped = [line for line in _plan(distinct_events(raw, raw.limit(0))).splitlines() if line.startswith("Keys")]
    assert grouped and not any("event_params" in line for line in grouped)
