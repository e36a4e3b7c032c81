"""Runnable analysis jobs: ``job(spark, data_dir) -> DataFrame``.

Each job reads the tables it needs from ``data_dir`` (``<table>.parquet`` or daily
shards ``<table>_YYYYMMDD``), runs one analysis and returns its result.  The report
jobs also publish the result as a UTF-8 CSV file with header (see
:func:`shopsight.plans.common.publish_csv`) and return the rows read back from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.schema import STAGES
from shopsight.operators import (
    approx,
    attribution,
    behaviour,
    cohorts,
    customers,
    dashboard,
    funnel,
    gaps,
    paths,
    quality,
    recommendations,
    returning,
    segments,
    sequence,
    shifts,
    significance,
    transactions,
    users,
)
from shopsight.operators.sessions import funnel_totals as _funnel_totals
from shopsight.plans.common import flat_events, publish_csv, sessions_of
from shopsight.runtime import new_run_dir
from shopsight.sources.files import latest_snapshot_version, read_snapshot, write_snapshot
from shopsight.sources.tables import read_channel_groups


def stage_order(c: str = "funnel_stage"):
    """Sort key putting stage names in funnel order."""
    return F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col(c))


# --- the eight core analyses -------------------------------------------------


def overall_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall purchase funnel: session rows reaching each stage and the step rate."""
    result = funnel.overall_funnel(sessions_of(spark, data_dir))
    return publish_csv(spark, result, "overall_funnel_report", [stage_order()])


def device_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts, step rates and revenue per device category."""
    result = funnel.funnel_by_dimension(sessions_of(spark, data_dir), "device_category")
    return publish_csv(spark, result, "device_funnel_report")


def next_action_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What directly follows each product view, most frequent first."""
    result = sequence.next_event_counts(flat_events(spark, data_dir), anchor="view_item")
    return publish_csv(spark, result, "next_action_report", [F.desc("occurrences"), F.asc_nulls_last("next_event")])


def daily_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active N days after their first visit, and their share, for every N."""
    result = cohorts.daily_retention(cohorts.active_days(flat_events(spark, data_dir)))
    return publish_csv(spark, result, "daily_retention_report", ["days_since_first_visit"])


def weekly_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohort retention per first-visit week and week number."""
    result = cohorts.weekly_retention(cohorts.active_days(flat_events(spark, data_dir)))
    return publish_csv(spark, result, "weekly_retention_report", ["cohort_week", "week_number"])


def cohort_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each weekly first-visit cohort over all observed time."""
    result = cohorts.cohort_revenue(cohorts.active_days(flat_events(spark, data_dir)))
    return publish_csv(spark, result, "cohort_revenue_report", ["cohort_week"])


def early_cohort_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort revenue limited to each user's first eight calendar days."""
    result = cohorts.early_cohort_revenue(cohorts.active_days(flat_events(spark, data_dir)))
    return publish_csv(spark, result, "early_cohort_revenue_report", ["cohort_week"])


def high_intent_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rate and revenue of checkout rows for one-time and returning users."""
    result = segments.high_intent_segments(sessions_of(spark, data_dir))
    return publish_csv(spark, result, "high_intent_segment_report")


# --- building blocks, exposed as jobs ----------------------------------------


def funnel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of funnel totals: all session rows and rows reaching each stage."""
    return _funnel_totals(sessions_of(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user labelled one-time or returning."""
    return segments.user_segments(sessions_of(spark, data_dir))


def high_intent_session_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkout-reaching session rows with the user's segment."""
    return segments.high_intent_session_rows(sessions_of(spark, data_dir))


def user_first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first visit, cohort week, active days, last visit and sessions."""
    return cohorts.user_first_visits(sessions_of(spark, data_dir))


def next_event_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the name of the event that follows it in its session."""
    events = flat_events(spark, data_dir).select(
        "unique_session_id", "user_pseudo_id", "event_timestamp", "event_name"
    )
    return sequence.with_next_event(events)


# --- dashboard tables ----------------------------------------------------------


def funnel_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel stages sorted by session row count, as the funnel chart shows them."""
    return dashboard.funnel_by_volume(funnel.overall_funnel(sessions_of(spark, data_dir)))


def segment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-intent segment measures as name/value pairs."""
    return dashboard.segment_scorecard(segments.high_intent_segments(sessions_of(spark, data_dir)))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention as a cohort-by-week matrix, weeks 1 to 13."""
    return dashboard.retention_matrix(cohorts.weekly_retention(cohorts.active_days(flat_events(spark, data_dir))))


def cohort_value_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early cohort value along cohort week."""
    return dashboard.cohort_value_series(cohorts.early_cohort_revenue(cohorts.active_days(flat_events(spark, data_dir))))


def session_rate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate measures per date and device over distinct sessions."""
    return dashboard.session_rate_measures(sessions_of(spark, data_dir))


# --- further funnel and cohort cuts ----------------------------------------------


def funnel_by_source_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel counts, step rates and revenue per (source, medium) pair."""
    return funnel.funnel_by_dimension(sessions_of(spark, data_dir), ["traffic_source", "traffic_medium"])


def funnel_by_channel_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel per marketing channel group of the session rows."""
    return funnel.funnel_by_channel_group(sessions_of(spark, data_dir), read_channel_groups(spark, data_dir))


def daily_funnel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage funnel for every UTC date."""
    return funnel.daily_funnel(sessions_of(spark, data_dir)).orderBy("event_date", stage_order())


def funnel_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage funnel for one-time and for returning users."""
    return segments.funnel_by_user_type(sessions_of(spark, data_dir)).orderBy("user_type", stage_order())


def next_action_after_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """What directly follows each add-to-cart event."""
    return sequence.next_event_counts(flat_events(spark, data_dir), anchor="add_to_cart")


def retention_by_first_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohort retention split by the device of the user's first event."""
    events = flat_events(spark, data_dir)
    firsts = cohorts.first_event_attribute(events, "device_category", "first_device")
    return cohorts.weekly_retention_by_first(sessions_of(spark, data_dir), firsts, "first_device").select(
        "cohort_week", "first_device", "week_number", "users", "initial_users", "weekly_retention"
    )


def cohort_revenue_by_first_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early cohort revenue per cohort week and the source of the user's first event."""
    events = flat_events(spark, data_dir)
    firsts = cohorts.first_event_attribute(events, "traffic_source", "first_source")
    return cohorts.early_revenue_by_first(sessions_of(spark, data_dir), firsts, "first_source")


def days_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of days from first visit to first purchase."""
    return cohorts.days_to_first_purchase(sessions_of(spark, data_dir))


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active users split into new and returning."""
    return cohorts.new_vs_returning_daily(sessions_of(spark, data_dir))


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and sessions per week and device."""
    return cohorts.weekly_active_users(sessions_of(spark, data_dir))


# --- transactions, products, pages and engagement --------------------------------


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    from shopsight.plans.common import prepare
    from shopsight.sources.events import read_event_table

    prepare(spark)
    return read_event_table(spark, data_dir)


def transaction_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transactions, revenue and purchasers, each transaction counted once."""
    return transactions.transaction_revenue_daily(_raw(spark, data_dir))


def refund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly gross revenue, refunded value and net revenue."""
    return transactions.refund_summary(_raw(spark, data_dir))


def top_items_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products with the most purchased revenue."""
    return transactions.top_items_by_revenue(_raw(spark, data_dir), 20)


def item_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchased units and revenue per item category and week, re-sent purchases counted once."""
    return transactions.item_category_revenue(_raw(spark, data_dir))


def checkout_abandonment_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that start checkout without buying, per device and week."""
    return behaviour.checkout_abandonment_by_device(_raw(spark, data_dir))


def cart_to_purchase_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from a session's first add-to-cart to its purchase, summarised per device."""
    return behaviour.cart_to_purchase_latency(_raw(spark, data_dir))


def weekly_revenue_by_traffic_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated transaction revenue per week and traffic medium of the purchase."""
    return transactions.weekly_revenue_by_traffic_medium(_raw(spark, data_dir))


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat buyers and days from first to second purchase, per first-purchase week."""
    return transactions.repeat_purchase_interval(_raw(spark, data_dir))


def returning_buyer_share_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of returning against first-time buyers per week."""
    return transactions.returning_buyer_share_weekly(_raw(spark, data_dir))


def refund_rate_by_item_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunded item value against purchased item revenue per item category and month."""
    return transactions.refund_rate_by_item_category(_raw(spark, data_dir))


def device_switch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of sessions whose events span more than one device category."""
    return behaviour.device_switch_sessions(_raw(spark, data_dir))


def search_to_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly purchase rate of sessions that use site search against those that don't."""
    return behaviour.search_to_purchase_rate(_raw(spark, data_dir))


def promotion_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly promotion views, clicks and purchases that follow a click in the same session."""
    return behaviour.promotion_click_through(_raw(spark, data_dir))


def item_category_funnel_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly view, cart and purchase sessions per item category, with step rates."""
    return behaviour.item_category_funnel_weekly(_raw(spark, data_dir))


def new_user_first_week_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and engaged seconds of new users in their first seven days, per first-visit week."""
    return behaviour.new_user_first_week_engagement(_raw(spark, data_dir))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, transactions and revenue per country."""
    return transactions.revenue_by_country(_raw(spark, data_dir))


def first_touch_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, buyers and revenue by the channel group of each user's first event."""
    rules = funnel.channel_rules(read_channel_groups(spark, data_dir))
    return transactions.first_touch_channel_revenue(_raw(spark, data_dir), rules)


def item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: sessions that viewed, carted and bought it."""
    return behaviour.item_funnel(flat_events(spark, data_dir, extra={"items": F.col("items")}))


def page_views_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views, viewers and sessions per page address."""
    return behaviour.page_views_by_path(_raw(spark, data_dir))


def engagement_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engaged-session share and engagement time per device."""
    return behaviour.engagement_by_device(_raw(spark, data_dir))


def session_duration_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session length and depth per device."""
    return behaviour.session_duration_by_device(flat_events(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed funnel: stages reached in order within each session."""
    return behaviour.ordered_funnel(flat_events(spark, data_dir))


# --- users, identities, gap sessions, data quality and estimates ----------------


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    from shopsight.sources.tables import read_users

    return read_users(spark, data_dir)


def _merge_snapshots(
    spark: SparkSession, data_dir: str, root: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame], date: str
) -> DataFrame:
    """Merge the user snapshots from the newest date in the table stored at ``root`` on into it.

    ``date`` is the table's column with the date of its snapshots.  That date is taken in again, as
    rows may still have come; earlier ones are final.  The merged table replaces the stored one once
    complete.
    """
    snapshots, stored = _users(spark, data_dir), None
    if latest_snapshot_version(spark, root):
        stored = read_snapshot(spark, root, "users")
        newest = stored.agg(F.max(date)).first()[0]
        if newest is not None:
            snapshots = snapshots.where(F.col("snapshot_date") >= F.lit(newest))
    version = write_snapshot({"users": merge(stored, snapshots)}, root)
    return read_snapshot(spark, root, "users", version)


def latest_user_profile(spark: SparkSession, data_dir: str, dimension_dir: str | None = None) -> DataFrame:
    """Current profile per user, as a stored dimension.

    With the ``dimension_dir`` of an earlier run its table takes in newer snapshots; by default
    a new one is built from all snapshots.
    """
    root = dimension_dir or new_run_dir(spark, "latest_user_profile")
    return _merge_snapshots(spark, data_dir, root, users.upsert_profiles, "snapshot_date").select(*users.PROFILE_COLUMNS)


def user_attribute_history(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Device and country history per user, as a stored table.

    With the ``history_dir`` of an earlier run its table takes in newer snapshots; by default
    a new one is built from all snapshots.
    """
    root = history_dir or new_run_dir(spark, "user_attribute_history")
    return _merge_snapshots(spark, data_dir, root, users.merge_history, "valid_from").select(*users.HISTORY_COLUMNS)


def user_ltv_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value from user snapshots per weekly first-visit cohort."""
    first = cohorts.user_first_visits(sessions_of(spark, data_dir))
    profiles = users.latest_profile(users.flat_snapshots(_users(spark, data_dir)))
    return users.ltv_by_cohort(first, profiles)


def identity_stitched_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Browser ids grouped into persons through shared signed-in ids."""
    raw = _raw(spark, data_dir)
    snaps = _users(spark, data_dir)
    links = raw.select("user_pseudo_id", "user_id").unionByName(snaps.select("user_pseudo_id", "user_id"))
    return users.identity_components(links, raw.select("user_pseudo_id"))


def gap_based_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions rebuilt from 30-minute inactivity gaps per user."""
    return gaps.gap_sessions(flat_events(spark, data_dir))


def event_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and defect counts per log and raw shard date."""
    from shopsight.plans.common import INTRADAY_TABLE, prepare
    from shopsight.sources.events import read_event_table

    prepare(spark)
    return quality.event_log_quality(
        {"daily": read_event_table(spark, data_dir), "intraday": read_event_table(spark, data_dir, INTRADAY_TABLE)}
    )


def quarantine_bad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw log into accepted rows and a quarantine, storing both; return all rows."""
    from shopsight.runtime import new_run_dir

    raw = _raw(spark, data_dir)
    run = new_run_dir(spark, "quarantine_bad_events")
    accepted, quarantined = quality.quarantine_tables(raw)
    accepted.write.mode("errorifexists").partitionBy("event_date").parquet(f"{run}/events")
    quarantined.write.mode("errorifexists").parquet(f"{run}/quarantine")
    columns = ["event_name", "user_pseudo_id", "event_timestamp", "ga_session_id", "unique_session_id", "event_date"]
    kept = spark.read.parquet(f"{run}/events").select(
        *columns, F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason")
    )
    refused = spark.read.parquet(f"{run}/quarantine").select(*columns, F.lit(False).alias("accepted"), "reason")
    return kept.unionByName(refused)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per UTC date and device."""
    return approx.approx_daily_active_users(flat_events(spark, data_dir))


def approx_session_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate revenue quantiles of revenue-bearing session rows per device."""
    return approx.approx_revenue_quantiles(sessions_of(spark, data_dir))


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with at least one percent of all page views."""
    return approx.top_pages(behaviour.page_views(_raw(spark, data_dir)))


def purchase_propensity(spark: SparkSession, data_dir: str, kind: str = "logistic") -> DataFrame:
    """Score held-out users' chance to buy in weeks 2 to 5 from their first eight days.

    The model is fitted on the older eligible users only and stored, together with
    its training cut-off, under the run's output folder.
    """
    from shopsight.operators import propensity
    from shopsight.runtime import new_run_dir

    examples, _ = propensity.user_examples(sessions_of(spark, data_dir))
    run = new_run_dir(spark, "purchase_propensity")
    examples.write.mode("errorifexists").parquet(f"{run}/examples")
    stored = spark.read.parquet(f"{run}/examples")
    train, held_out, cutoff = propensity.split_holdout(stored)
    model = propensity.fit(train, kind)
    model.write().save(f"{run}/model")
    spark.createDataFrame([(str(cutoff),)], "training_cutoff string").coalesce(1).write.mode("errorifexists").json(
        f"{run}/model_cutoff"
    )
    return propensity.score(model, held_out)


def funnel_by_landing_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and later funnel stages per landing page."""
    return behaviour.funnel_by_landing_page(_raw(spark, data_dir))


def cohort_retention_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohort retention split by the channel group of each user's first event."""
    raw = _raw(spark, data_dir)
    rules = funnel.channel_rules(read_channel_groups(spark, data_dir))
    firsts = funnel.with_channel_group(transactions.first_touch(raw), rules).select(
        "user_pseudo_id", F.col("channel_group").alias("first_channel_group")
    )
    return cohorts.weekly_retention_by_first(sessions_of(spark, data_dir), firsts, "first_channel_group").select(
        "cohort_week", "first_channel_group", "week_number", "users", "initial_users", "weekly_retention"
    )


# --- customers and journeys --------------------------------------------------------


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer scored from 1 to 5 by recency, frequency and value of purchases."""
    return customers.customer_value_scores(_raw(spark, data_dir))


def cart_reminder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that visitors left in their carts without buying afterwards."""
    return customers.cart_reminders(_raw(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the ten products that most share its viewers."""
    return recommendations.product_recommendations(_raw(spark, data_dir))


def frequent_event_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event sequences that a twentieth of all sessions follow, and how often these purchase."""
    return paths.frequent_paths(flat_events(spark, data_dir))


def return_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long users stay away before they come back, per first device."""
    return returning.return_time_curve(flat_events(spark, data_dir))


def conversion_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences in conversion and revenue between devices and user types, with bounds of chance."""
    return significance.conversion_differences(sessions_of(spark, data_dir))


def purchase_step_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases credited to the actions on the way to them."""
    return attribution.purchase_step_credit(flat_events(spark, data_dir))


def kpi_shift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates on which daily sessions, purchases or revenue moved to a new level."""
    return shifts.kpi_shifts(sessions_of(spark, data_dir))
