"""Building blocks of the runnable jobs: loading the tables and publishing results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from shopsight.functions.schema import SESSION_READ_SCHEMA
from shopsight.operators.sessions import session_table
from shopsight.runtime import new_run_dir
from shopsight.sources.events import flatten_events, read_event_table
from shopsight.sources.files import export_csv, read_result_csv

EVENTS_TABLE = "web_events"
INTRADAY_TABLE = "web_events_intraday"


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on: dates and hours are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def flat_events(spark: SparkSession, data_dir: str, table: str = EVENTS_TABLE, **kwargs) -> DataFrame:
    """The flat, session-keyed events of one event table under ``data_dir``.

    Reads parameter values as integers only, which is all the session key needs.
    """
    prepare(spark)
    return flatten_events(read_event_table(spark, data_dir, table, SESSION_READ_SCHEMA), **kwargs)


def sessions_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session table of the daily event log under ``data_dir``."""
    return session_table(flat_events(spark, data_dir))


def publish_csv(
    spark: SparkSession, df: DataFrame, name: str, order: Sequence[str | Column] = ()
) -> DataFrame:
    """Write a small result as one UTF-8 CSV file with header and return it read back.

    Reports are bounded by the number of stages, dates, cohorts or categories,
    never by the number of events, so a single output file is cheap; the rows come
    back with the declared types and in the requested order.
    """
    path = new_run_dir(spark, name)
    export_csv(df, path, single_file=True)
    back = read_result_csv(spark, path, df.schema)
    return back.orderBy(*order) if order else back
