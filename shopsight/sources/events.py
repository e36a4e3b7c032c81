"""Reading the nested event log and flattening it into session-keyed events."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopsight.functions.exprs import key_count, micros_to_date, param_value
from shopsight.functions.schema import RAW_EVENTS

SESSION_ID_KEY = "ga_session_id"


def shard_glob(data_dir: str, table: str) -> str:
    """Glob of one event table under ``data_dir``.

    A table is stored either whole, as ``<table>.parquet``, or as daily shards
    ``<table>_YYYYMMDD[.parquet]``.  Requiring a digit after the underscore keeps
    other tables that share the prefix (such as ``<table>_intraday``) out.
    """
    root = data_dir.rstrip("/")
    return f"{root}/{table}{{.parquet,_[0-9]*}}"


def read_events(spark: SparkSession, paths: str | Iterable[str], schema: StructType = RAW_EVENTS) -> DataFrame:
    """Read every event shard matching ``paths`` as one nested table.

    The schema is declared, never inferred: extra fields in a shard are ignored and
    missing ones read as NULL.  Only the fields a query uses are read from disk.
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.schema(schema).parquet(*paths)


def read_event_table(
    spark: SparkSession, data_dir: str, table: str = "web_events", schema: StructType = RAW_EVENTS
) -> DataFrame:
    """All shards of one event table under a data folder (``schema`` may be a narrower one)."""
    return read_events(spark, shard_glob(data_dir, table), schema)


def session_id(params: str | Column = "event_params", on_repeat: str = "fail") -> Column:
    """The integer session id of an event; see :func:`param_value` for ``on_repeat``."""
    return param_value(params, SESSION_ID_KEY, "int_value", on_repeat=on_repeat)


def session_key(user: str | Column, sid: str | Column) -> Column:
    """``user + '_' + session id``; NULL when either part is NULL."""
    user_col = F.col(user) if isinstance(user, str) else user
    sid_col = F.col(sid) if isinstance(sid, str) else sid
    return F.concat(user_col, F.lit("_"), sid_col.cast("string"))


def flatten_events(
    raw: DataFrame,
    on_repeated_session_id: str = "fail",
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Project the nested log to flat, session-keyed events; no row is dropped.

    Columns: event_name, user_pseudo_id, event_timestamp (UTC timestamp),
    ga_session_id, traffic_source, traffic_medium, device_category,
    transaction_id, purchase_revenue, unique_session_id and event_date (the UTC
    date of the timestamp), followed by any ``extra`` columns.  An event holding
    the session id parameter twice fails the job unless ``on_repeated_session_id``
    says otherwise.
    """
    sid = session_id("event_params", on_repeat=on_repeated_session_id)
    cols = [
        F.col("event_name"),
        F.col("user_pseudo_id"),
        F.timestamp_micros("event_timestamp").alias("event_timestamp"),
        sid.alias("ga_session_id"),
        F.col("traffic_source.source").alias("traffic_source"),
        F.col("traffic_source.medium").alias("traffic_medium"),
        F.col("device.category").alias("device_category"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
        session_key("user_pseudo_id", sid).alias("unique_session_id"),
        micros_to_date("event_timestamp").alias("event_date"),
    ]
    for name, expr in (extra or {}).items():
        cols.append(expr.alias(name))
    return raw.select(*cols)


FLAT_COLUMNS = (
    "event_name",
    "user_pseudo_id",
    "event_timestamp",
    "ga_session_id",
    "traffic_source",
    "traffic_medium",
    "device_category",
    "transaction_id",
    "purchase_revenue",
    "unique_session_id",
    "event_date",
)


def with_session_key(events: DataFrame, user: str = "user_pseudo_id", sid: str = "ga_session_id") -> DataFrame:
    """Add ``unique_session_id`` and the UTC ``event_date`` to events with a session id.

    ``events`` carry ``event_timestamp`` as a timestamp (as produced by
    :func:`flatten_events`, which already adds both columns).
    """
    return events.withColumn("unique_session_id", session_key(user, sid)).withColumn(
        "event_date", micros_to_date(F.unix_micros("event_timestamp"))
    )


def with_event_param(
    raw: DataFrame, key: str, field: str = "int_value", name: str = "param_value", on_repeat: str = "fail"
) -> DataFrame:
    """Add one keyed value of the parameter list as a column (NULL when absent)."""
    return raw.withColumn(name, param_value("event_params", key, field, on_repeat=on_repeat))


def repeated_session_id_count(params: str | Column = "event_params") -> Column:
    """Number of session id entries in an event's parameter list."""
    return key_count(params, SESSION_ID_KEY)
