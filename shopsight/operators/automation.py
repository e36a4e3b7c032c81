"""Telling automated browsers from people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USER = "user_pseudo_id"


def automated_users(events: DataFrame, most_events: int = 60, seconds: int = 600) -> DataFrame:
    """Users with ``most_events`` events within less than ``seconds``; a repeated row is one event.

    Such a stretch lies within two neighbouring spans of ``seconds``, so every two spans are looked
    at together and no task needs a user's whole history.
    """
    width = seconds * 1_000_000
    ts = F.unix_micros("event_timestamp")
    once = events.where(F.col(USER).isNotNull()).select(USER, ts.alias("ts"), "event_name").distinct()
    span = F.floor(F.col("ts") / width)
    twice = once.select(USER, "ts", F.explode(F.array(span, span + 1)).alias("span"))
    in_order = Window.partitionBy(USER, "span").orderBy("ts")
    stretch = F.col("ts") - F.lag("ts", most_events - 1).over(in_order)
    return twice.withColumn("stretch", stretch).where(F.col("stretch") < width).select(USER).distinct()


def traffic_by_date(human: DataFrame, automated: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per UTC date: automated users and rows, and rows, session rows, product views and purchases of people."""
    robots = automated.groupBy("event_date", USER).agg(F.count(F.lit(1)).alias("n")).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("automated_users"), F.sum("n").alias("automated_rows")
    )
    people = human.groupBy("event_date").agg(F.count(F.lit(1)).alias("human_rows"))
    visits = sessions.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("human_session_rows"),
        F.sum("view_item").alias("human_product_views"),
        F.sum("purchase").alias("human_purchases"),
    )
    return robots.join(people, "event_date", "full").join(visits, "event_date", "full").fillna(0).orderBy("event_date")
