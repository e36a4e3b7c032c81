"""Results that jobs keep between runs: one visible copy, extended or replaced in place."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopsight.operators import users_sql
from shopsight.plans import pipelines, pipelines_sql, reports
from shopsight.sources import files
from tests.helpers import compare, duck


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _folder() -> str:
    return tempfile.mkdtemp(prefix="shopsight-stored-")


@pytest.mark.parametrize(
    "job,table", [(pipelines.result_snapshot, "sessions"), (pipelines.dashboard_refresh, "kpi_summary")]
)
def test_second_run_replaces_the_visible_copy(spark, sf001, odd_dir, monkeypatch, job, table):
    root = _folder()
    first = _rows(job(spark, sf001, root))
    assert _rows(files.read_snapshot(spark, root, table).select(*job(spark, sf001, root).columns)) == first

    # a commit marker that cannot be written stops the run after its tables
    with monkeypatch.context() as patch:
        patch.setattr(files, "COMMIT_MARKER", "no/such:/marker\0")
        with pytest.raises(Exception):
            job(spark, odd_dir, root)
    columns = job(spark, sf001).columns
    assert _rows(files.read_snapshot(spark, root, table).select(*columns)) == first
    second = _rows(job(spark, odd_dir, root))
    assert second != first
    assert _rows(files.read_snapshot(spark, root, table).select(*columns)) == second


def test_user_tables_take_in_late_rows_of_the_newest_date(spark, sf001):
    base, root, history = _folder(), _folder(), _folder()
    snapshots = spark.read.parquet(os.path.join(sf001, "web_users.parquet"))
    newest = F.col("snapshot_date") == F.lit(snapshots.agg(F.max("snapshot_date")).first()[0])
    late = newest & (F.pmod(F.xxhash64("user_pseudo_id"), F.lit(2)) == 0)
    snapshots.where(~late).write.parquet(f"{base}/early/web_users.parquet")
    reports.latest_user_profile(spark, f"{base}/early", root)
    reports.user_attribute_history(spark, f"{base}/early", history)
    assert snapshots.where(late).count()
    assert _rows(reports.latest_user_profile(spark, sf001, root)) == _rows(reports.latest_user_profile(spark, sf001))
    assert _rows(reports.user_attribute_history(spark, sf001, history)) == _rows(reports.user_attribute_history(spark, sf001))


def test_user_tables_take_in_newer_snapshots(spark, sf001):
    base, root, history = _folder(), _folder(), _folder()
    snapshots = spark.read.parquet(os.path.join(sf001, "web_users.parquet"))
    dates = [r[0] for r in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    early = F.col("snapshot_date") <= F.lit(dates[len(dates) // 2])
    snapshots.where(early).write.parquet(f"{base}/old/web_users.parquet")
    snapshots.where(~early).write.parquet(f"{base}/new/web_users.parquet")
    for part in ("old", "new", "new"):
        profiles = reports.latest_user_profile(spark, f"{base}/{part}", root)
        runs = reports.user_attribute_history(spark, f"{base}/{part}", history)
    assert _rows(profiles) == _rows(reports.latest_user_profile(spark, sf001, _folder()))
    compare(_rows(runs), duck(sf001).execute(users_sql.ATTRIBUTE_HISTORY_SQL).fetchall())


def test_merged_log_replaces_only_changed_dates(spark, sf001):
    base, state = _folder(), _folder()
    daily = spark.read.parquet(os.path.join(sf001, "web_events.parquet"))
    intraday = spark.read.parquet(os.path.join(sf001, "web_events_intraday.parquet"))
    last = daily.agg(F.max("event_date")).first()[0]
    daily.where(F.col("event_date") < last).write.parquet(f"{base}/web_events.parquet")
    # the last day is first known from the intraday log, with half of its rows
    half = daily.where(F.col("event_date") == last).sample(0.5, seed=1)
    intraday.unionByName(half.select(*intraday.columns)).write.parquet(f"{base}/web_events_intraday.parquet")
    before = pipelines.merge_intraday_events(spark, base, state)
    assert before.where(F.col("shard_date") == last).where("from_intraday").count() > 0

    want = duck(sf001).execute(pipelines_sql.MERGED_EVENTS_SQL).fetchall()
    for _ in range(2):
        compare(_rows(pipelines.merge_intraday_events(spark, sf001, state)), want)
    rewritten = spark.read.parquet(f"{state}/events").where("batch > '0000000002'").where("source = 'daily'")
    assert [r[0] for r in rewritten.select(F.col("shard_date").cast("string")).distinct().collect()] == [last]
