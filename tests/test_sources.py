"""Readers and writers: shard globs, CSV round trips and versioned snapshots."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions.schema import RAW_EVENTS, SESSIONS
from shopsight.sources.events import read_event_table
from shopsight.sources.files import (
    SnapshotWriter,
    export_csv,
    latest_snapshot_version,
    read_result_csv,
    read_snapshot,
    write_snapshot,
)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="shopsight-sources-")


def test_shards_with_extra_fields_and_other_tables(spark, sf001):
    base = _scratch()
    raw = spark.read.parquet(os.path.join(sf001, "web_events.parquet"))
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(f"{base}/web_events_20250101")
    second.withColumn("extra_field", F.lit("x")).write.parquet(f"{base}/web_events_20250102")
    raw.limit(5).write.parquet(f"{base}/web_events_intraday_20250103")
    got = read_event_table(spark, base)
    assert got.count() == raw.count()
    assert got.schema == RAW_EVENTS


def test_csv_round_trip_keeps_text_and_nulls(spark):
    # made-up session rows with awkward text
    rows = [
        ("1.7_1", "1.7", "2024-01-01", "a,b", 'say "hi"', "line\nbreak", 1, 0, 0, 0, 0, 0.1, 3),
        ("1.70_1", "1.70", "2024-01-02", "  padded  ", "", "Ünïcödé", 0, 1, 0, 0, 1, 1234.5678, 1),
        (None, None, None, None, None, None, 0, 0, 0, 0, 0, 0.0, 1),
    ]
    schema = SESSIONS
    df = spark.createDataFrame(
        [r[:2] + ((None if r[2] is None else __import__("datetime").date.fromisoformat(r[2])),) + r[3:] for r in rows],
        schema,
    )
    path = f"{_scratch()}/csv"
    export_csv(df, path)
    back = read_result_csv(spark, path, schema)
    assert back.schema == schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_snapshot_replaces_and_ignores_incomplete_versions(spark):
    root = f"{_scratch()}/snap"
    assert latest_snapshot_version(spark, root) is None
    one = spark.range(3).withColumnRenamed("id", "n")
    two = spark.range(5).withColumnRenamed("id", "n")
    v1 = write_snapshot({"t": one}, root)
    v2 = write_snapshot({"t": two}, root)
    assert v2 > v1
    assert read_snapshot(spark, root, "t").count() == 5
    # a version whose tables were written but whose marker was not is invisible
    two.union(two).write.parquet(f"{root}/99999999T000000000000-unfinished/t")
    assert latest_snapshot_version(spark, root) == v2
    assert read_snapshot(spark, root, "t").count() == 5


def test_partitioned_snapshot_round_trip(spark):
    root = f"{_scratch()}/snap"
    df = spark.createDataFrame(
        [("k", __import__("datetime").date(2024, 1, 1), 1), ("k", None, 2)],
        T.StructType(
            [
                T.StructField("key", T.StringType()),
                T.StructField("event_date", T.DateType()),
                T.StructField("n", T.LongType()),
            ]
        ),
    )
    writer = SnapshotWriter(spark, root)
    writer.store("s", df, ["event_date"])
    writer.commit()
    back = read_snapshot(spark, root, "s").select("key", "event_date", "n")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
