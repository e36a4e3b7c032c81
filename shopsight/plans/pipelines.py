"""Ingestion, export and snapshot jobs: ``job(spark, data_dir) -> DataFrame``.

These jobs write tables as well as returning rows.  Outputs go under the session's
output root (see :mod:`shopsight.runtime`): to a fresh folder per run, or to the job's
fixed folder where a run replaces or extends what an earlier one stored.  The
returned DataFrame is read back from what was written, so a result is only returned
once it is stored.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.exprs import MICROS_PER_DAY, row_digest
from shopsight.functions.schema import FLAT_EVENTS, SESSION_READ_SCHEMA, SESSIONS
from shopsight.operators import cohorts, dashboard, funnel, rates, star, users
from shopsight.operators.anonymous import TRAITS, anonymised_events
from shopsight.operators.automation import automated_users, traffic_by_date
from shopsight.operators.joins import small_side
from shopsight.operators.sessions import session_table
from shopsight.plans.common import EVENTS_TABLE, INTRADAY_TABLE, prepare
from shopsight.plans.incremental import (
    DAILY,
    INTRADAY,
    processed_shards,
    refresh_events,
    refresh_sessions,
    shard_batches,
    stored_events,
    stored_sessions,
)
from shopsight.runtime import new_run_dir, stored_dir
from shopsight.sources.events import flatten_events, read_event_table, with_event_param, with_session_key
from shopsight.sources.files import SnapshotWriter, export_csv, read_result_csv, read_snapshot, write_snapshot
from shopsight.sources.tables import read_channel_groups, read_users

SESSION_COLUMNS = [f.name for f in SESSIONS.fields]
FLAT_COLUMNS = [f.name for f in FLAT_EVENTS.fields]
EPOCH = dt.date(1970, 1, 1)


def write_partitioned(df: DataFrame, path: str, by: str = "event_date") -> None:
    """Write a table as Parquet partitioned by one column (a new folder).

    Rows are first gathered by that column, large values split over tasks, so that each
    value gets a few files and not one from every task.
    """
    df.hint("rebalance", F.col(by)).write.mode("errorifexists").partitionBy(by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema, columns: list[str]) -> DataFrame:
    """Read back a partitioned table with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def ingest_event_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all daily shards with the declared nested schema and store the flat event table.

    Fails on an event holding the session id parameter twice.  The flat table is
    partitioned by UTC event date; the rows returned are read back from it.
    """
    prepare(spark)
    flat = flatten_events(read_event_table(spark, data_dir, EVENTS_TABLE))
    out = new_run_dir(spark, "ingest_event_shards") + "/events"
    write_partitioned(flat, out)
    return read_partitioned(spark, out, FLAT_EVENTS, FLAT_COLUMNS)


def session_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shared session table from the raw log, store it and export it as CSV.

    The Parquet copy is partitioned by event_date; the CSV copy is UTF-8 with a
    header line.  Returns the session table read back from the Parquet copy.
    """
    prepare(spark)
    sessions = session_table(flatten_events(read_event_table(spark, data_dir, EVENTS_TABLE)))
    run = new_run_dir(spark, "session_table_build")
    write_partitioned(sessions, f"{run}/sessions")
    stored = read_partitioned(spark, f"{run}/sessions", SESSIONS, SESSION_COLUMNS)
    export_csv(stored, f"{run}/sessions_csv")
    return stored


def session_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the session table as CSV with header and read it back with declared types."""
    prepare(spark)
    sessions = session_table(flatten_events(read_event_table(spark, data_dir, EVENTS_TABLE)))
    path = new_run_dir(spark, "session_csv_roundtrip") + "/sessions_csv"
    export_csv(sessions, path)
    return read_result_csv(spark, path, SESSIONS).select(*SESSION_COLUMNS)


def event_param_value(
    spark: SparkSession, data_dir: str, key: str = "ga_session_number", field: str = "int_value"
) -> DataFrame:
    """Each event with one named value of its parameter list as ``param_value``."""
    raw = read_event_table(spark, data_dir, EVENTS_TABLE)
    return with_event_param(raw, key, field).select(
        "event_timestamp", "event_name", "user_pseudo_id", "param_value"
    )


def result_snapshot(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Store the session table with the funnel and weekly retention as one snapshot.

    The session table is partitioned by event_date.  The snapshot replaces that of the
    run before in ``snapshot_dir`` (default: the job's fixed folder) once it is
    complete; read it with :func:`shopsight.sources.files.read_snapshot`.  Returns the
    session table as stored.
    """
    prepare(spark)
    snapshot = SnapshotWriter(spark, snapshot_dir or stored_dir(spark, "result_snapshot", data_dir))
    built = session_table(flatten_events(read_event_table(spark, data_dir, EVENTS_TABLE)))
    sessions = snapshot.store("sessions", built.select(*SESSION_COLUMNS), ["event_date"])
    snapshot.store("overall_funnel_report", funnel.overall_funnel(sessions))
    snapshot.store("weekly_retention_report", cohorts.weekly_retention(sessions))
    snapshot.commit()
    return sessions


def dashboard_refresh(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Refresh every dashboard table from one stored session table; return the KPI row.

    The session table is built once and written, so all dashboard tables read the
    same stored rows (and the work survives the loss of executors).  All tables
    are stored together as one snapshot that replaces the previous one in
    ``snapshot_dir`` (default: the job's fixed folder).
    """
    prepare(spark)
    sessions = session_table(flatten_events(read_event_table(spark, data_dir, EVENTS_TABLE)))
    run = new_run_dir(spark, "dashboard_refresh")
    write_partitioned(sessions, f"{run}/sessions")
    shared = read_partitioned(spark, f"{run}/sessions", SESSIONS, SESSION_COLUMNS)
    root = snapshot_dir or stored_dir(spark, "dashboard_refresh", data_dir)
    version = write_snapshot(dashboard.dashboard_tables(shared), root)
    return read_snapshot(spark, root, "kpi_summary", version).select(
        "total_sessions", "purchases", "purchase_cvr", "total_revenue"
    )


def flat_with_shard(raw: DataFrame, from_intraday: bool, **extra: Column) -> DataFrame:
    """Flat events plus the raw shard date, the log they came from and any ``extra`` columns."""
    return flatten_events(
        raw,
        extra={"shard_date": F.col("event_date"), "from_intraday": F.lit(from_intraday), **extra},
    )


def fresh_intraday(daily: DataFrame, intraday: DataFrame) -> DataFrame:
    """Intraday rows of shard dates after the newest daily shard, which is one scalar.

    The daily log is final up to its newest shard date, so earlier intraday rows no longer count.
    """
    newest = daily.agg(F.max("event_date").alias("d")).first()["d"]
    return intraday if newest is None else intraday.where(F.col("event_date") > F.lit(newest))


def merge_logs(daily: DataFrame, intraday: DataFrame) -> DataFrame:
    """Flat events of the daily log and of the intraday rows that still count."""
    return flat_with_shard(daily, False).unionByName(flat_with_shard(fresh_intraday(daily, intraday), True))


def merge_intraday_events(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """One stored flat event table from the daily and intraday logs, no day counted twice.

    A run adds the daily shards that ``state_dir`` (default: the job's fixed folder) does
    not hold yet, which replace intraday rows up to their date, and stores the intraday
    shards after them anew, as these may still grow.  Other dates are left as they are.
    """
    prepare(spark)
    state = state_dir or stored_dir(spark, "merge_intraday_events", data_dir)
    held = [r["shard_date"] or "" for r in processed_shards(spark, state).where(F.col("source") == DAILY).collect()]
    daily = read_event_table(spark, data_dir, EVENTS_TABLE)
    intraday = fresh_intraday(daily, read_event_table(spark, data_dir, INTRADAY_TABLE))
    added = daily.where(~F.coalesce("event_date", F.lit("")).isin(held))
    refresh_events(spark, flat_with_shard(added, False).unionByName(flat_with_shard(intraday, True)), state)
    return stored_events(spark, state)


def distinct_events(daily: DataFrame, intraday: DataFrame) -> DataFrame:
    """Flat events of both raw logs, one for each distinct raw row of a log."""
    # Equal raw rows have equal flat rows, so flat rows with a digest of the raw ones are compared.
    flat = (
        flat_with_shard(raw, from_intraday, raw_row=row_digest(raw.columns))
        for raw, from_intraday in ((daily, False), (intraday, True))
    )
    keyless = DataFrame.unionByName(*flat).drop("unique_session_id", "event_date").distinct()
    return with_session_key(keyless).select(*FLAT_EVENTS.names, "shard_date", "from_intraday")


def deduplicated_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the merged log with rows delivered more than once kept once, by shard date.

    Only rows equal in every raw column, nested values included, count as one; a purchase
    that was sent again at another time stays.
    """
    prepare(spark)
    daily = read_event_table(spark, data_dir, EVENTS_TABLE)
    intraday = fresh_intraday(daily, read_event_table(spark, data_dir, INTRADAY_TABLE))
    clean = distinct_events(daily, intraday)
    out = new_run_dir(spark, "deduplicated_event_log") + "/events"
    write_partitioned(clean, out, by="shard_date")
    return read_partitioned(spark, out, clean.schema, clean.columns)


def incremental_session_refresh(
    spark: SparkSession, data_dir: str, shards_per_batch: int = 30, state_dir: str | None = None
) -> DataFrame:
    """Bring the stored session table up to date with the daily and intraday logs.

    Shards that ``state_dir`` (default: a new folder) has not processed yet are fed in
    arrival order, by date and an intraday shard before the daily shard that replaces it,
    in batches of ``shards_per_batch``.  After a stop, a run on the same folder goes on
    with the shards still missing.  Returns the stored table, equal to the session table
    of the merged log.
    """
    prepare(spark)
    state = state_dir or new_run_dir(spark, "incremental_session_refresh")
    logs = {
        from_intraday: flat_with_shard(read_event_table(spark, data_dir, table), from_intraday)
        for from_intraday, table in ((False, EVENTS_TABLE), (True, INTRADAY_TABLE))
    }
    done = {(r["shard_date"], r["source"] == INTRADAY) for r in processed_shards(spark, state).collect()}
    shards = {
        (r["shard_date"], from_intraday)
        for from_intraday, log in logs.items()
        for r in log.select("shard_date").distinct().collect()
    }
    for batch in shard_batches(shards - done, shards_per_batch):
        parts = [
            log.where(F.col("shard_date").isin([d for d, early in batch if early == from_intraday]))
            for from_intraday, log in logs.items()
        ]
        refresh_sessions(spark, parts[0].unionByName(parts[1]), state)
    return stored_sessions(spark, state)


def rates_by_any_dimensions(spark: SparkSession, data_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Session rates over trailing four weeks for every choice of dimensions, from stored daily summaries.

    ``summary_dir`` (default: a new folder) holds the summaries.  A run adds those of the UTC dates
    after the newest one stored, and reads only these dates' events; earlier dates count as final.
    """
    prepare(spark)
    path = summary_dir or new_run_dir(spark, "rates_by_any_dimensions")
    raw = read_event_table(spark, data_dir, EVENTS_TABLE, SESSION_READ_SCHEMA)
    if summary_dir and (newest := _newest_summary(spark, path)):
        raw = raw.where(F.col("event_timestamp") >= ((newest - EPOCH).days + 1) * MICROS_PER_DAY)
    rates.daily_summaries(session_table(flatten_events(raw))).write.mode("append").parquet(path)
    return rates.trailing_rates(spark.read.parquet(path))


def _newest_summary(spark: SparkSession, path: str) -> dt.date | None:
    """The latest summarised date, None before the first run."""
    try:
        return spark.read.parquet(path).agg(F.max("event_date")).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def human_traffic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the event log and sessions of people apart from the events of automated browsers; count all by date."""
    prepare(spark)
    flat = flatten_events(read_event_table(spark, data_dir, EVENTS_TABLE))
    run = new_run_dir(spark, "human_traffic_log")
    automated_users(flat).write.mode("errorifexists").parquet(f"{run}/automated_users")
    robots = small_side(spark.read.parquet(f"{run}/automated_users"))
    write_partitioned(flat.join(robots, "user_pseudo_id", "left_anti").select(*FLAT_COLUMNS), f"{run}/events")
    human = spark.read.schema(FLAT_EVENTS).parquet(f"{run}/events")
    automated = flat.join(robots, "user_pseudo_id", "left_semi").select(*FLAT_COLUMNS)
    automated.write.mode("errorifexists").parquet(f"{run}/automated_events")
    session_table(human).write.mode("errorifexists").parquet(f"{run}/sessions")
    return traffic_by_date(
        human, spark.read.parquet(f"{run}/automated_events"), spark.read.schema(SESSIONS).parquet(f"{run}/sessions")
    )


def purchase_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish purchases as facts with user, channel and date dimensions; return them with profiles."""
    prepare(spark)
    raw = read_event_table(spark, data_dir, EVENTS_TABLE)
    rules = read_channel_groups(spark, data_dir)
    published = SnapshotWriter(spark, new_run_dir(spark, "purchase_star_schema"))
    history = users.attribute_history(users.flat_snapshots(read_users(spark, data_dir)))
    profiles = published.store("users", star.user_dimension(history))
    first_visits = cohorts.user_first_visits(session_table(flatten_events(raw)))
    facts = published.store("purchases", star.purchase_facts(raw, first_visits, profiles, rules))
    published.store("channels", star.channel_dimension(rules))
    published.store("dates", star.date_dimension(facts))
    published.commit()
    return star.purchases_with_profiles({"users": profiles, "purchases": facts})


def anonymised_event_log(spark: SparkSession, data_dir: str, least: int = 20) -> DataFrame:
    """Write an event log in which every combination of traits is shared by at least ``least`` visitors.

    Fails if the written log holds a rarer one.
    """
    prepare(spark)
    traits = {"country": F.col("geo.country"), "language": F.col("device.language")}
    events = flatten_events(read_event_table(spark, data_dir, EVENTS_TABLE), extra=traits)
    path = new_run_dir(spark, "anonymised_event_log") + "/events"
    anonymised_events(events, secrets.token_hex(32), least).write.mode("errorifexists").parquet(path)
    shared = spark.read.parquet(path)
    rare = shared.select("visitor", *TRAITS).distinct().groupBy(*TRAITS).count().where(F.col("count") < least)
    if not rare.isEmpty():
        raise RuntimeError(f"{path} holds a combination of traits of fewer than {least} visitors")
    return shared
