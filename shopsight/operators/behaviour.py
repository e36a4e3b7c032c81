"""Event-level behaviour: products, pages, engagement, session length, closed funnels.

All of these aggregate per session or per product with partial aggregation first,
so one very long session or one very popular page never lands whole in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions.exprs import micros_to_date, monday, param_value, ratio
from shopsight.functions.schema import STAGES
from shopsight.operators.aggregates import exact_distinct_counts
from shopsight.operators.funnel import stage_rows

KEY = "unique_session_id"


def item_funnel(events: DataFrame) -> DataFrame:
    """Per product: sessions that viewed, carted and bought it, and view-to-purchase rate.

    ``events`` are flat events with an ``items`` column.  item_name is the name
    seen most often with the id (ties: smaller text).
    """
    stages = {"view_item": "viewed", "add_to_cart": "carted", "purchase": "purchased"}
    elements = (
        events.where(F.col(KEY).isNotNull() & F.col("event_name").isin(list(stages)))
        .select(KEY, "event_name", F.explode("items").alias("it"))
        .where(F.col("it.item_id").isNotNull())
        .select(KEY, "event_name", F.col("it.item_id").alias("item_id"), F.col("it.item_name").alias("item_name"))
    )
    per_session = elements.select("item_id", "event_name", KEY).distinct()
    counts = per_session.groupBy("item_id").agg(
        *[F.count(F.when(F.col("event_name") == F.lit(e), F.lit(1))).alias(n) for e, n in stages.items()]
    )
    names = (
        elements.groupBy("item_id", "item_name")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("item_id")
        .agg(F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("item_name").isNull(), "item_name")).alias("_best"))
        .select("item_id", F.col("_best.item_name").alias("item_name"))
    )
    return counts.join(names, "item_id").select(
        "item_id",
        "item_name",
        "viewed",
        "carted",
        "purchased",
        ratio("purchased", "viewed", None).alias("purchase_rate"),
    )


def page_of(params: str | Column = "event_params") -> Column:
    """The page address of an event without query string or fragment; NULL if absent."""
    loc = param_value(params, "page_location", "string_value", on_repeat="first")
    return F.regexp_extract(loc, r"^[^?#]*", 0).alias("page")


def page_views(raw: DataFrame) -> DataFrame:
    """Page view events (named exactly 'page_view') with their page, user and session key."""
    from shopsight.sources.events import session_id, session_key

    return raw.where(F.col("event_name") == F.lit("page_view")).select(
        page_of(),
        "user_pseudo_id",
        session_key("user_pseudo_id", session_id()).alias(KEY),
    )


def page_views_by_path(raw: DataFrame) -> DataFrame:
    """Per page: views, distinct viewers and distinct sessions."""
    return exact_distinct_counts(
        page_views(raw), ["page"], {"viewers": "user_pseudo_id", "sessions": KEY}, rows="views"
    ).select("page", "views", "viewers", "sessions")


def _session_device(events: DataFrame) -> DataFrame:
    """Per session: the device category most frequent among its events.

    Ties go to the smaller value, NULL counting as a value and losing ties.
    """
    dev = F.col("device_category")
    return (
        events.groupBy(KEY, "device_category")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(KEY)
        .agg(F.min(F.struct((-F.col("_n")).alias("_neg"), dev.isNull().alias("_null"), dev)).alias("_best"))
        .select(KEY, F.col("_best.device_category").alias("device_category"))
    )


def engagement_by_device(raw: DataFrame) -> DataFrame:
    """Share of engaged sessions and mean engagement seconds per session device."""
    from shopsight.sources.events import session_id, session_key

    events = raw.select(
        session_key("user_pseudo_id", session_id()).alias(KEY),
        F.col("device.category").alias("device_category"),
        F.exists("event_params", lambda p: (p["key"] == "session_engaged") & (p["value"]["string_value"] == "1")).alias(
            "_engaged"
        ),
        F.aggregate(
            F.filter("event_params", lambda p: p["key"] == "engagement_time_msec"),
            F.lit(0).cast("long"),
            lambda acc, p: acc + F.coalesce(p["value"]["int_value"], F.lit(0).cast("long")),
        ).alias("_msec"),
    ).where(F.col(KEY).isNotNull())
    per_session = events.groupBy(KEY).agg(
        F.max(F.coalesce(F.col("_engaged"), F.lit(False)).cast("int")).alias("_engaged"),
        F.sum(F.coalesce("_msec", F.lit(0))).alias("_msec"),
    )
    joined = per_session.join(_session_device(events), KEY)
    return joined.groupBy("device_category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("_engaged").cast("long").alias("engaged_sessions"),
        (F.sum("_engaged") / F.count(F.lit(1))).alias("engaged_rate"),
        (F.avg("_msec") / F.lit(1000.0)).alias("avg_engagement_seconds"),
    )


def session_duration_by_device(events: DataFrame) -> DataFrame:
    """Per session device: sessions, mean and lower-median duration, mean events.

    ``events`` are flat events.  The lower median (the value at rank ceil(n/2)) is
    exact, found by :func:`shopsight.operators.quantiles.kth_smallest` on the
    duration in microseconds, so no device's sessions are gathered in one task.
    The per-session table is checkpointed once because the selection scans it
    repeatedly.
    """
    from shopsight.operators.quantiles import kth_smallest
    from shopsight.runtime import checkpoint_dir

    keyed = events.where(F.col(KEY).isNotNull())
    per_session = keyed.groupBy(KEY).agg(
        (F.unix_micros(F.max("event_timestamp")) - F.unix_micros(F.min("event_timestamp"))).alias("_us"),
        F.count(F.lit(1)).alias("events"),
    )
    checkpoint_dir(events.sparkSession)
    per_device = per_session.join(_session_device(keyed), KEY).checkpoint()
    summary = per_device.groupBy("device_category").agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.avg("_us") / F.lit(1e6)).alias("avg_duration_seconds"),
        F.avg("events").alias("avg_events"),
    )
    median = kth_smallest(per_device, ["device_category"], "_us", F.ceil(F.col("_n") / F.lit(2)), out="_median_us")
    joined = summary.join(median, summary["device_category"].eqNullSafe(median["device_category"]), "left")
    return joined.select(
        summary["device_category"],
        "sessions",
        "avg_duration_seconds",
        (F.col("_median_us") / F.lit(1e6)).alias("median_duration_seconds"),
        "avg_events",
    )


def ordered_funnel(events: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    """Closed funnel: sessions reaching each stage in order, each step at or after the last.

    The time a session reaches a stage is its earliest event of that name at or
    after the time it reached the previous stage.  Each step is an equi-join of
    that stage's events with one row per session that reached the previous stage,
    followed by a partial ``min``; adaptive execution splits the partitions of
    very large sessions in the join.  The sessions that reach a stage are checkpointed,
    so that each stage's events are read once.
    """
    from shopsight.runtime import checkpoint_dir

    checkpoint_dir(events.sparkSession)
    keyed = events.where(F.col(KEY).isNotNull()).select(
        KEY, "event_name", F.unix_micros("event_timestamp").alias("_t")
    )
    reached = keyed.where(F.col("event_name") == F.lit(stages[0])).groupBy(KEY).agg(F.min("_t").alias("_at")).checkpoint()
    counts = reached.select(F.lit(stages[0]).alias("_stage"))
    for stage in stages[1:]:
        step = keyed.where(F.col("event_name") == F.lit(stage)).join(reached, KEY)
        reached = step.where(F.col("_t") >= F.col("_at")).groupBy(KEY).agg(F.min("_t").alias("_at")).checkpoint()
        counts = counts.unionByName(reached.select(F.lit(stage).alias("_stage")))
    sums = counts.agg(*[F.count(F.when(F.col("_stage") == F.lit(s), F.lit(1))).alias(s) for s in stages])
    return stage_rows(sums, (), stages)


def funnel_by_landing_page(raw: DataFrame) -> DataFrame:
    """Per landing page: sessions and how many reach each later funnel stage.

    A session is a non-NULL session key over all its events; its landing page is
    the page address (without query string) of its earliest page view (ties: the
    smaller address, NULL last), NULL when it has none.  Stage flags are
    independent, as in the session funnel.  One partial aggregate per session and
    one per page.
    """
    from shopsight.sources.events import session_id, session_key

    stages = ("view_item", "add_to_cart", "begin_checkout", "purchase")
    events = raw.select(
        session_key("user_pseudo_id", session_id()).alias(KEY),
        "event_name",
        "event_timestamp",
        page_of(),
    ).where(F.col(KEY).isNotNull())
    view = F.col("event_name") == F.lit("page_view")
    first_view = F.min(
        F.when(view, F.struct(F.col("event_timestamp"), F.col("page").isNull().alias("_null"), F.col("page")))
    )
    per_session = events.groupBy(KEY).agg(
        first_view.alias("_landing"),
        *[F.max((F.col("event_name") == F.lit(s)).cast("int")).alias(s) for s in stages],
    )
    return (
        per_session.groupBy(F.col("_landing.page").alias("landing_page"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("view_item").cast("long").alias("sessions_with_product_view"),
            F.sum("add_to_cart").cast("long").alias("sessions_with_cart"),
            F.sum("begin_checkout").cast("long").alias("sessions_with_checkout"),
            F.sum("purchase").cast("long").alias("sessions_with_purchase"),
        )
        .withColumn("purchase_rate", ratio("sessions_with_purchase", "sessions", 4))
    )


def checkout_abandonment_by_device(raw: DataFrame) -> DataFrame:
    """Per session device and week: sessions that begin checkout but do not purchase.

    A session is a non-NULL session key; its week is the Monday on or before the
    UTC date of its first event and its device the most frequent device category
    among its events (ties: the smaller value, NULL losing).  checkout_sessions
    have a begin_checkout event, abandoned_sessions are those among them with no
    purchase event under the same key, and abandonment_rate is their share (4
    decimals).  One scan: the log is reduced per (session, device), then per
    session, with no join.
    """
    from shopsight.sources.events import session_id, session_key

    dev = F.col("device_category")
    per_device = (
        raw.select(
            session_key("user_pseudo_id", session_id()).alias(KEY),
            F.col("device.category").alias("device_category"),
            "event_name",
            "event_timestamp",
        )
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY, "device_category")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("event_timestamp").alias("_first"),
            F.max((F.col("event_name") == F.lit("begin_checkout")).cast("int")).alias("_checkout"),
            F.max((F.col("event_name") == F.lit("purchase")).cast("int")).alias("_purchase"),
        )
    )
    per_session = (
        per_device.groupBy(KEY)
        .agg(
            F.min(F.struct((-F.col("_n")).alias("_neg"), dev.isNull().alias("_null"), dev)).alias("_best"),
            F.min("_first").alias("_first"),
            F.max("_checkout").alias("_checkout"),
            F.max("_purchase").alias("_purchase"),
        )
        .where(F.col("_checkout") == 1)
    )
    return (
        per_session.groupBy(
            F.col("_best.device_category").alias("device_category"), monday(micros_to_date("_first")).alias("week_start")
        )
        .agg(
            F.count(F.lit(1)).alias("checkout_sessions"),
            F.sum((F.coalesce(F.col("_purchase"), F.lit(0)) == 0).cast("long")).alias("abandoned_sessions"),
        )
        .withColumn("abandonment_rate", ratio("abandoned_sessions", "checkout_sessions", 4))
    )


def cart_to_purchase_latency(raw: DataFrame) -> DataFrame:
    """Per session device: how long carts take to turn into purchases.

    For each session (non-NULL key) with an add_to_cart event, the latency is the
    time from its first add_to_cart to its first purchase at or after that moment;
    sessions without such a purchase have none.  Per device (the session's most
    frequent device category): cart_sessions, converted_sessions, and the mean,
    lower median (rank ceil(n/2)) and maximum latency in minutes over converted
    sessions.  The purchase lookup is an equi-join of purchase times with one row
    per carting session, and the median is the radix selection of
    :func:`shopsight.operators.quantiles.kth_smallest`, so no session or device is
    gathered in one task.
    """
    from shopsight.operators.quantiles import kth_smallest
    from shopsight.runtime import checkpoint_dir
    from shopsight.sources.events import session_id, session_key

    events = raw.select(
        session_key("user_pseudo_id", session_id()).alias(KEY),
        F.col("device.category").alias("device_category"),
        "event_name",
        "event_timestamp",
    ).where(F.col(KEY).isNotNull())
    carts = (
        events.where(F.col("event_name") == F.lit("add_to_cart"))
        .groupBy(KEY)
        .agg(F.min("event_timestamp").alias("_cart"))
    )
    buys = events.where(F.col("event_name") == F.lit("purchase")).select(KEY, F.col("event_timestamp").alias("_buy")).distinct()
    latency = (
        carts.join(buys, KEY)
        .where(F.col("_buy") >= F.col("_cart"))
        .groupBy(KEY)
        .agg((F.min("_buy") - F.first("_cart")).alias("_us"))
    )
    checkpoint_dir(raw.sparkSession)
    per_session = (
        carts.join(_session_device(events), KEY).join(latency, KEY, "left").select("device_category", "_us").checkpoint()
    )
    minutes = F.lit(60_000_000.0)
    summary = per_session.groupBy("device_category").agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.count("_us").alias("converted_sessions"),
        (F.avg("_us") / minutes).alias("avg_minutes"),
        (F.max("_us") / minutes).alias("max_minutes"),
    )
    median = kth_smallest(per_session, ["device_category"], "_us", F.ceil(F.col("_n") / F.lit(2)), out="_median_us")
    joined = summary.join(median, summary["device_category"].eqNullSafe(median["device_category"]), "left")
    return joined.select(
        summary["device_category"],
        "cart_sessions",
        "converted_sessions",
        "avg_minutes",
        (F.col("_median_us") / minutes).alias("median_minutes"),
        "max_minutes",
    )


def device_switch_sessions(raw: DataFrame) -> DataFrame:
    """Per week of the session's first event: sessions and those spanning several devices.

    A session is a non-NULL session key; it switches device when its events carry
    at least two distinct non-NULL device categories.  switch_rate is the share of
    such sessions (4 decimals).  The log is reduced per (session, device), then per
    session, so a session's events are never gathered in one place.
    """
    from shopsight.sources.events import session_id, session_key

    per_device = (
        raw.select(
            session_key("user_pseudo_id", session_id()).alias(KEY),
            F.col("device.category").alias("device_category"),
            "event_timestamp",
        )
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY, "device_category")
        .agg(F.min("event_timestamp").alias("_first"))
    )
    per_session = per_device.groupBy(KEY).agg(
        F.min("_first").alias("_first"), F.count("device_category").alias("_devices")
    )
    return (
        per_session.groupBy(monday(micros_to_date("_first")).alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum((F.col("_devices") >= 2).cast("long")).alias("multi_device_sessions"),
        )
        .withColumn("switch_rate", ratio("multi_device_sessions", "sessions", 4))
        .orderBy("week_start")
    )


def search_to_purchase_rate(raw: DataFrame) -> DataFrame:
    """Per week of the session's first event: purchase rate of sessions that search and of those that don't.

    A session is a non-NULL session key; it searches when it has a
    view_search_results event and converts when it has a purchase event.  Rates
    have 4 decimals and are NULL for an empty side.  One partial aggregate per
    session and one per week.
    """
    from shopsight.sources.events import session_id, session_key

    per_session = (
        raw.select(
            session_key("user_pseudo_id", session_id()).alias(KEY),
            "event_name",
            "event_timestamp",
        )
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.min("event_timestamp").alias("_first"),
            F.max((F.col("event_name") == F.lit("view_search_results")).cast("int")).alias("_search"),
            F.max((F.col("event_name") == F.lit("purchase")).cast("int")).alias("_buy"),
        )
    )
    searched = F.col("_search") == 1
    bought = F.col("_buy") == 1
    return (
        per_session.groupBy(monday(micros_to_date("_first")).alias("week_start"))
        .agg(
            F.sum(searched.cast("long")).alias("search_sessions"),
            F.sum((searched & bought).cast("long")).alias("search_purchases"),
            F.sum((~searched).cast("long")).alias("other_sessions"),
            F.sum((~searched & bought).cast("long")).alias("other_purchases"),
        )
        .select(
            "week_start",
            "search_sessions",
            "search_purchases",
            ratio("search_purchases", "search_sessions", 4).alias("search_purchase_rate"),
            "other_sessions",
            "other_purchases",
            ratio("other_purchases", "other_sessions", 4).alias("other_purchase_rate"),
        )
        .orderBy("week_start")
    )


def promotion_click_through(raw: DataFrame) -> DataFrame:
    """Per week of the session's first event: promotion views, clicks and purchases after a click.

    A session is a non-NULL session key.  promo_view_sessions have a
    view_promotion event; promo_click_sessions are those among them with a
    select_promotion event; purchase_after_click_sessions are click sessions with
    a purchase at or after their first select_promotion.  That holds exactly when
    the latest purchase is at or after the first click, so one partial aggregate
    per session decides it.  Rates have 4 decimals, NULL on an empty base.
    """
    from shopsight.sources.events import session_id, session_key

    name = F.col("event_name")
    ts = F.col("event_timestamp")
    per_session = (
        raw.select(session_key("user_pseudo_id", session_id()).alias(KEY), "event_name", "event_timestamp")
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.min("event_timestamp").alias("_first"),
            F.max((name == F.lit("view_promotion")).cast("int")).alias("_view"),
            F.min(F.when(name == F.lit("select_promotion"), ts)).alias("_click"),
            F.max(F.when(name == F.lit("purchase"), ts)).alias("_last_buy"),
        )
    )
    viewed = F.col("_view") == 1
    clicked = viewed & F.col("_click").isNotNull()
    converted = clicked & (F.col("_last_buy") >= F.col("_click"))
    return (
        per_session.groupBy(monday(micros_to_date("_first")).alias("week_start"))
        .agg(
            F.sum(viewed.cast("long")).alias("promo_view_sessions"),
            F.sum(clicked.cast("long")).alias("promo_click_sessions"),
            F.sum(F.coalesce(converted, F.lit(False)).cast("long")).alias("purchase_after_click_sessions"),
        )
        .select(
            "week_start",
            "promo_view_sessions",
            "promo_click_sessions",
            ratio("promo_click_sessions", "promo_view_sessions", 4).alias("click_through_rate"),
            "purchase_after_click_sessions",
            ratio("purchase_after_click_sessions", "promo_click_sessions", 4).alias("purchase_after_click_rate"),
        )
        .orderBy("week_start")
    )


def item_category_funnel_weekly(raw: DataFrame) -> DataFrame:
    """Per week and item category: sessions that view, add to cart and buy an item of the category.

    A session is a non-NULL session key.  A (session, category) pair counts at a
    stage when one of the session's events of that name lists an item of the
    category; its week is the Monday on or before the UTC date of the pair's
    earliest such event.  NULL categories are a group of their own.  Rates have
    4 decimals and are NULL on an empty base.  Items are folded to distinct
    categories per event before the (session, category) partial aggregate.
    """
    from shopsight.sources.events import session_id, session_key

    names = ("view_item", "add_to_cart", "purchase")
    pairs = (
        raw.where(F.col("event_name").isin(*names))
        .select(
            session_key("user_pseudo_id", session_id()).alias(KEY),
            "event_name",
            "event_timestamp",
            F.explode(F.array_distinct(F.transform("items", lambda x: x["item_category"]))).alias("item_category"),
        )
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY, "item_category")
        .agg(
            F.min("event_timestamp").alias("_first"),
            *[F.max((F.col("event_name") == F.lit(n)).cast("long")).alias(n) for n in names],
        )
    )
    return (
        pairs.groupBy(monday(micros_to_date("_first")).alias("week_start"), "item_category")
        .agg(
            F.sum("view_item").alias("viewed_sessions"),
            F.sum("add_to_cart").alias("carted_sessions"),
            F.sum("purchase").alias("purchased_sessions"),
        )
        .select(
            "week_start",
            "item_category",
            "viewed_sessions",
            "carted_sessions",
            "purchased_sessions",
            ratio("carted_sessions", "viewed_sessions", 4).alias("view_to_cart_rate"),
            ratio("purchased_sessions", "carted_sessions", 4).alias("cart_to_purchase_rate"),
        )
        .orderBy("week_start", F.asc_nulls_last("item_category"))
    )


def new_user_first_week_engagement(raw: DataFrame) -> DataFrame:
    """Per week of each user's first visit: new users, sessions and engaged seconds in days 0 to 6.

    Users are non-NULL user ids; the first visit is the UTC date of their
    earliest event.  A user's first week holds their events dated from the first
    visit to six days later; sessions counts distinct non-NULL session keys among
    them and engaged seconds sum the events' engagement_time_msec values.  The
    log is first reduced to one row per (user, session key, date), so the join
    with each user's first visit works on that smaller table.
    """
    from shopsight.sources.events import session_id, session_key

    msec = F.aggregate(
        F.filter("event_params", lambda p: p["key"] == "engagement_time_msec"),
        F.lit(0).cast("long"),
        lambda acc, p: acc + F.coalesce(p["value"]["int_value"], F.lit(0).cast("long")),
    )
    days = (
        raw.where(F.col("user_pseudo_id").isNotNull())
        .select(
            "user_pseudo_id",
            session_key("user_pseudo_id", session_id()).alias(KEY),
            micros_to_date("event_timestamp").alias("event_date"),
            msec.alias("_msec"),
        )
        .groupBy("user_pseudo_id", KEY, "event_date")
        .agg(F.sum("_msec").alias("_msec"))
    )
    first = days.groupBy("user_pseudo_id").agg(F.min("event_date").alias("first_visit"))
    week = (
        days.join(first, "user_pseudo_id")
        .where(F.datediff("event_date", "first_visit") <= 6)
        .groupBy("user_pseudo_id", "first_visit", KEY)
        .agg(F.sum("_msec").alias("_msec"))
    )
    per_user = week.groupBy("user_pseudo_id", "first_visit").agg(
        F.count(KEY).alias("_sessions"), F.sum("_msec").alias("_msec")
    )
    return (
        per_user.groupBy(monday("first_visit").alias("cohort_week"))
        .agg(
            F.count(F.lit(1)).alias("new_users"),
            F.avg("_sessions").alias("avg_sessions"),
            (F.avg("_msec") / F.lit(1000.0)).alias("avg_engaged_seconds"),
        )
        .orderBy("cohort_week")
    )
