"""Validation of the raw log: defect counts per shard, and a quarantine split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.exprs import MICROS_PER_DAY, key_count, micros_to_date, row_digest
from shopsight.sources.events import SESSION_ID_KEY, session_id, session_key


def _text_session_id(params: str = "event_params") -> F.Column:
    return F.exists(
        params,
        lambda p: (p["key"] == F.lit(SESSION_ID_KEY))
        & p["value"]["int_value"].isNull()
        & p["value"]["string_value"].isNotNull(),
    )


def event_log_quality(logs: dict[str, DataFrame]) -> DataFrame:
    """Per log and raw shard date: rows, repeated rows and counts of each tolerated defect.

    ``logs`` maps a source name to a raw log.  Repeated rows are rows minus
    distinct rows over all columns, which are told apart by a digest.  Fails on an
    event holding the session id parameter twice, as the load would.
    """
    parts = []
    late = F.col("event_server_timestamp_offset")
    for source, raw in logs.items():
        checked = raw.select(
            "event_date",
            row_digest(raw.columns).alias("_row"),
            F.col("user_pseudo_id").isNull().alias("null_user"),
            session_id("event_params", on_repeat="fail").isNull().alias("no_session_id"),
            _text_session_id().alias("text_session_id"),
            F.col("event_params").isNull().alias("null_params"),
            (late.isNull() | (late > F.lit(MICROS_PER_DAY))).alias("late_rows"),
            F.col("ecommerce.purchase_revenue").isNotNull().alias("revenue_rows"),
        )
        parts.append(
            checked.groupBy("event_date")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                (F.count(F.lit(1)) - F.count_distinct("_row")).alias("repeated_rows"),
                *[F.count_if(c).alias(c) for c in checked.columns[2:]],
            )
            .select(F.lit(source).alias("source"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "source",
        "event_date",
        *[
            F.col(c).cast("long").alias(c)
            for c in (
                "rows",
                "repeated_rows",
                "null_user",
                "no_session_id",
                "text_session_id",
                "null_params",
                "late_rows",
                "revenue_rows",
            )
        ],
    ).orderBy("source", "event_date")


def refusal_reason() -> F.Column:
    """Why a raw row cannot be keyed, NULL when it can: the first of no timestamp,
    no event name, or the session id parameter more than once."""
    repeats = key_count("event_params", SESSION_ID_KEY) >= 2
    return (
        F.when(F.col("event_timestamp").isNull(), F.lit("no_timestamp"))
        .when(F.col("event_name").isNull(), F.lit("no_event_name"))
        .when(repeats, F.lit("repeated_session_id"))
    )


def quarantine_split(raw: DataFrame) -> DataFrame:
    """Every raw row, flattened, with ``accepted`` and the ``reason`` it was refused.

    Refused: no timestamp, no event name, or the session id parameter more than
    once (its session id is then NULL).  Rows with NULL user or session id are
    accepted, since the analyses keep them.
    """
    repeats = key_count("event_params", SESSION_ID_KEY) >= 2
    sid = F.when(repeats, F.lit(None).cast("long")).otherwise(session_id("event_params", on_repeat="first"))
    reason = refusal_reason()
    return raw.select(
        "event_name",
        "user_pseudo_id",
        F.timestamp_micros("event_timestamp").alias("event_timestamp"),
        sid.alias("ga_session_id"),
        session_key("user_pseudo_id", sid).alias("unique_session_id"),
        micros_to_date("event_timestamp").alias("event_date"),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


def quarantine_tables(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The flat event table of accepted rows, and the quarantined rows with their reason.

    Accepted rows are flattened as by :func:`shopsight.sources.events.flatten_events`;
    quarantined ones keep the identifying columns and the reason they were refused.
    """
    from shopsight.sources.events import flatten_events

    tagged = raw.withColumn("_reason", refusal_reason())
    accepted = flatten_events(tagged.where(F.col("_reason").isNull()).drop("_reason"))
    quarantined = quarantine_split(tagged.where(F.col("_reason").isNotNull()).drop("_reason")).drop("accepted")
    return accepted, quarantined
