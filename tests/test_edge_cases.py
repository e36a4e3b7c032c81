"""Hand-made edge cases for the session semantics.

All rows here are made up for the test: a few users, sessions crossing midnight,
missing session ids, repeated transactions and revenue on a non-purchase event.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopsight.functions.exprs import ratio
from shopsight.functions.schema import RAW_EVENTS
from shopsight.operators import cohorts, sequence
from shopsight.operators.sessions import session_table
from shopsight.sources.events import flatten_events

EPOCH = dt.datetime(1970, 1, 1)


def _us(text: str) -> int:
    return int((dt.datetime.strptime(text, "%Y-%m-%d %H:%M") - EPOCH).total_seconds()) * 1_000_000


# (user, session id, time, event, device, transaction, revenue)
ROWS = [
    ("a", 1, "2024-01-07 23:50", "session_start", "desktop", None, None),
    ("a", 1, "2024-01-07 23:52", "view_item", "desktop", None, None),
    ("a", 1, "2024-01-07 23:55", "add_to_cart", "desktop", None, None),
    ("a", 1, "2024-01-07 23:58", "begin_checkout", "desktop", None, None),
    ("a", 1, "2024-01-08 00:02", "purchase", "desktop", "t1", 100.0),
    ("b", 1, "2024-01-01 10:00", "session_start", "mobile", None, None),
    ("b", 1, "2024-01-01 10:01", "view_item", "mobile", None, None),
    ("b", 1, "2024-01-01 10:02", "view_item", "mobile", None, None),
    ("b", 2, "2024-01-08 09:00", "begin_checkout", "mobile", None, None),
    ("b", 2, "2024-01-08 09:01", "purchase", "mobile", "t2", 20.0),
    ("b", 2, "2024-01-08 09:02", "purchase", "mobile", "t2", 20.0),
    ("b", 3, "2024-01-09 09:00", "purchase", "mobile", "t3", 5.0),
    ("c", None, "2024-01-08 12:00", "view_item", "tablet", None, None),
    ("d", None, "2024-01-08 12:01", "begin_checkout", "tablet", None, None),
    (None, 9, "2024-01-08 13:00", "purchase", "tablet", "t4", 7.0),
    ("c", 4, "2024-01-22 08:00", "page_view", "tablet", None, 3.0),
]


def _raw(spark, rows=ROWS, params=None):
    data = []
    for i, (user, sid, when, name, device, tid, revenue) in enumerate(rows):
        p = params[i] if params else ([{"key": "ga_session_id", "value": {"int_value": sid}}] if sid is not None else [])
        ecommerce = {"transaction_id": tid, "purchase_revenue": revenue} if (tid or revenue is not None) else None
        data.append(
            {
                "event_date": when[:10].replace("-", ""),
                "event_timestamp": _us(when),
                "event_name": name,
                "event_params": p,
                "user_pseudo_id": user,
                "device": {"category": device},
                "traffic_source": {"source": "google", "medium": "organic"},
                "ecommerce": ecommerce,
                "items": [],
            }
        )
    return spark.createDataFrame(data, RAW_EVENTS)


@pytest.fixture(scope="module")
def sessions(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return session_table(flatten_events(_raw(spark))).cache()


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_session_rows_and_keys(sessions):
    assert sessions.count() == 9
    assert sessions.select("unique_session_id").distinct().where(F.col("unique_session_id").isNotNull()).count() == 5


def test_next_action(spark):
    got = _rows(sequence.next_event_counts(flatten_events(_raw(spark))))
    assert sorted(got, key=str) == sorted(
        [("add_to_cart", 1), ("begin_checkout", 1), ("view_item", 1), (None, 1)], key=str
    )


def test_next_action_crosses_buckets(spark):
    # a tiny bucket width forces every event into its own bucket
    flat = flatten_events(_raw(spark))
    narrow = sequence.next_event_counts(flat, bucket_micros=1)
    wide = sequence.next_event_counts(flat)
    assert sorted(_rows(narrow), key=str) == sorted(_rows(wide), key=str)


def test_daily_retention(sessions):
    assert _rows(cohorts.daily_retention(sessions)) == [
        (0, 4, 100.0),
        (1, 1, 25.0),
        (7, 1, 25.0),
        (8, 1, 25.0),
        (14, 1, 25.0),
    ]


def test_weekly_retention(sessions):
    d = dt.date
    assert _rows(cohorts.weekly_retention(sessions)) == [
        (d(2024, 1, 1), 0, 2, 2, 100.0),
        (d(2024, 1, 1), 1, 2, 2, 100.0),
        (d(2024, 1, 8), 0, 2, 2, 100.0),
        (d(2024, 1, 8), 2, 1, 2, 50.0),
    ]


def test_cohort_revenue_and_early_window(sessions):
    d = dt.date
    assert _rows(cohorts.cohort_revenue(sessions)) == [(d(2024, 1, 1), 2, 145.0, 72.5), (d(2024, 1, 8), 2, 10.0, 5.0)]
    assert _rows(cohorts.early_cohort_revenue(sessions)) == [
        (d(2024, 1, 1), 2, 140.0, 70.0),
        (d(2024, 1, 8), 2, 7.0, 3.5),
    ]


def test_repeated_session_id_fails(spark):
    twice = [[{"key": "ga_session_id", "value": {"int_value": 1}}, {"key": "ga_session_id", "value": {"int_value": 2}}]]
    raw = _raw(spark, ROWS[:1], params=twice)
    with pytest.raises(Exception, match="more than once"):
        flatten_events(raw).collect()


def test_missing_and_text_session_ids_keep_the_row(spark):
    params = [
        None,
        [],
        [{"key": "ga_session_id", "value": {"string_value": "12"}}],
        [{"key": "engagement_time_msec", "value": {"int_value": 5}}, {"key": "engagement_time_msec", "value": {"int_value": 6}}],
    ]
    flat = flatten_events(_raw(spark, ROWS[:4], params=params))
    assert [r["ga_session_id"] for r in flat.collect()] == [None, None, None, None]


def test_rounding_and_weeks(spark):
    row = spark.range(1).select(
        ratio(F.lit(23), F.lit(40)).alias("r"),
        ratio(F.lit(1), F.lit(0)).alias("z"),
        F.trunc(F.lit("2021-01-01").cast("date"), "week").alias("monday"),
    ).first()
    assert row["r"] == 0.57 and row["z"] is None and row["monday"] == dt.date(2020, 12, 28)


def test_command_line_lists_jobs(capsys):
    from shopsight.__main__ import main

    assert main(["--list"]) == 0
    out = capsys.readouterr().out.split()
    assert "overall_funnel_report" in out and "dashboard_refresh" in out


def test_with_session_key_matches_flatten(spark):
    from shopsight.sources.events import with_session_key

    flat = flatten_events(_raw(spark))
    again = with_session_key(flat.drop("unique_session_id", "event_date")).select(*flat.columns)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, flat.collect()), key=str)
