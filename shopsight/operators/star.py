"""Purchases as facts with user, channel and date dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.exprs import monday
from shopsight.operators.funnel import channel_rules, with_channel_group
from shopsight.operators.joins import small_side
from shopsight.operators.transactions import kept_transactions
from shopsight.operators.users import USER

#: Row of the user dimension for purchases without a profile at their time.
UNKNOWN_PROFILE = "unknown"
UNASSIGNED = "Unassigned"


def user_dimension(history: DataFrame) -> DataFrame:
    """A row per user and stretch of unchanged attributes, and one for unknown profiles; ``profile_key`` names it."""
    key = F.sha2(F.to_json(F.struct(USER, "valid_from", "device_category", "country")), 256)
    # Stretches that end on the day they began hold on no whole day.
    known = history.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))).select(
        key.alias("profile_key"), USER, "valid_from", "valid_to", "device_category", "country"
    )
    unknown = known.sparkSession.range(1).select(F.lit(UNKNOWN_PROFILE).alias("profile_key"))
    return known.unionByName(unknown, allowMissingColumns=True)


def channel_dimension(channel_groups: DataFrame) -> DataFrame:
    """A row per channel group, and one for sources without a rule."""
    groups = channel_groups.select("channel_group").distinct().where(F.col("channel_group") != UNASSIGNED)
    return groups.unionByName(groups.sparkSession.range(1).select(F.lit(UNASSIGNED).alias("channel_group")))


def purchase_facts(raw: DataFrame, first_visits: DataFrame, profiles: DataFrame, channel_groups: DataFrame) -> DataFrame:
    """A row per transaction with its keys into the dimensions.

    ``profile_key`` is that of the user's profile on the event's local date; later snapshots never
    change it.
    """
    source = {"source": F.col("traffic_source.source"), "medium": F.col("traffic_source.medium"), "local_date": F.to_date("event_date", "yyyyMMdd")}
    kept = with_channel_group(kept_transactions(raw, source), channel_rules(channel_groups), "source", "medium")
    kept = kept.join(first_visits.where(F.col(USER).isNotNull()).select(USER, "cohort_week"), USER, "left")
    valid = profiles.where(F.col(USER).isNotNull()).select(USER, "valid_from", "valid_to", "profile_key").alias("p")
    at = (
        (F.col(f"k.{USER}") == F.col(f"p.{USER}"))
        & (F.col("p.valid_from") <= F.col("k.local_date"))
        & (F.col("p.valid_to").isNull() | (F.col("p.valid_to") > F.col("k.local_date")))
    )
    return kept.alias("k").join(valid, at, "left").select(
        "k.transaction_id",
        f"k.{USER}",
        F.timestamp_micros("k.ts").alias("purchased_at"),
        F.coalesce("k.revenue", F.lit(0.0)).alias("revenue"),
        "k.channel_group",
        "k.cohort_week",
        F.coalesce("p.profile_key", F.lit(UNKNOWN_PROFILE)).alias("profile_key"),
        F.col("k.event_date").alias("purchase_date"),
    )


def date_dimension(facts: DataFrame) -> DataFrame:
    """A row per date with a purchase: its week, month and weekday (1 for Monday)."""
    date = F.col("purchase_date")
    return facts.select(date).distinct().select(
        date, monday(date).alias("week_start"), F.trunc(date, "month").alias("month_start"), (F.weekday(date) + 1).alias("weekday")
    )


def purchases_with_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The facts with the buyer's device and country at the time of purchase."""
    profiles = small_side(tables["users"].select("profile_key", F.col("device_category").alias("profile_device"), F.col("country").alias("profile_country")))
    return tables["purchases"].join(profiles, "profile_key").select(
        "transaction_id", USER, "purchased_at", "revenue", "channel_group", "cohort_week",
        "profile_device", "profile_country", (F.col("profile_key") != UNKNOWN_PROFILE).alias("has_profile"),
    )
