"""Funnel, segment and channel results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from shopsight import runtime
from shopsight.functions.schema import SESSIONS
from shopsight.operators import approx
from shopsight.plans.pipelines import write_partitioned

DAY = dt.date(2025, 1, 6)


def row(key, user, flags, revenue=0.0, source="google", medium="cpc", device="mobile"):
    return (key, user, DAY, source, medium, device, *flags, revenue, 1)


@pytest.fixture(scope="module")
def sessions(spark):
    rows = [
        row("a1", "a", (1, 1, 1, 1, 1), 30.0),
        row("a2", "a", (1, 1, 0, 0, 0)),
        row("b1", "b", (1, 1, 1, 1, 0)),
        row("c1", "c", (1, 0, 0, 1, 1), 10.5, source="Google\t", medium=" CPC\n"),
        row("c1", "c", (0, 0, 0, 0, 0), device="desktop"),
        row(None, None, (1, 0, 0, 1, 1), 99.0),
    ]
    return spark.createDataFrame(rows, SESSIONS)


def test_few_daily_users_are_counted_exactly(spark):
    rows = [(DAY, "mobile", f"u{i % 900}") for i in range(2000)] + [(DAY, None, None)]
    events = spark.createDataFrame(rows, "event_date date, device_category string, user_pseudo_id string")
    got = {r.device_category: (r.users_estimate, r.events) for r in approx.approx_daily_active_users(events).collect()}
    assert got == {"mobile": (900.0, 2000), None: (0.0, 1)}


def test_partitioned_writes_make_few_files(spark, tmp_path):
    df = spark.range(0, 4000, 1, 16).selectExpr("id", "id % 5 AS day")
    write_partitioned(df, str(tmp_path / "t"), "day")
    assert len(list((tmp_path / "t").glob("day=*/*.parquet"))) <= 10


def test_cluster_jobs_need_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime._local_scratch("spark://host:7077")
