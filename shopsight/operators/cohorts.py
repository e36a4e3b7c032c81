"""First visits, retention and cohort revenue.

A user's first visit is the earliest UTC date of their session rows (first seen in
the input, whatever the event).  Everything here starts from the user-date grain:
session rows are first reduced to one row per (user, date) -- a partial aggregate,
so a user with a huge share of events costs nothing extra -- and per-user windows
then run over at most one row per active date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.exprs import flag, money, monday, ratio
from shopsight.operators.aggregates import exact_distinct_counts

USER = "user_pseudo_id"
DATE = "event_date"


def user_dates(sessions: DataFrame, keep_null_user: bool = False) -> DataFrame:
    """One row per (user, date) with the revenue and purchase flag of that day."""
    src = sessions if keep_null_user else sessions.where(F.col(USER).isNotNull())
    return src.groupBy(USER, DATE).agg(
        money("revenue").alias("revenue"),
        F.max("purchase").alias("purchase"),
    )


def active_days(events: DataFrame) -> DataFrame:
    """Flat events summed up by user and UTC date, with the columns that :func:`user_dates` needs.

    Retention and cohort revenue ask for nothing finer, so they can start from these rows instead
    of the session table and save its shuffle by all session keys.
    """
    return events.groupBy(USER, DATE).agg(
        money("purchase_revenue").alias("revenue"), F.max(flag(F.col("event_name") == F.lit("purchase"))).alias("purchase")
    )


def with_first_visit(visits: DataFrame) -> DataFrame:
    """Add ``first_visit_date``: the user's earliest ``event_date`` (NULL user is one user)."""
    return visits.withColumn("first_visit_date", F.min(DATE).over(Window.partitionBy(USER)))


def with_visit_age(visits: DataFrame) -> DataFrame:
    """Add ``days_since_first_visit`` to rows carrying ``first_visit_date``."""
    return visits.withColumn(
        "days_since_first_visit", F.datediff(F.col(DATE), F.col("first_visit_date")).cast("long")
    )


def with_cohort_weeks(visits: DataFrame) -> DataFrame:
    """Add Monday-based ``cohort_week``, ``visit_week`` and their distance ``week_number``.

    Both are Mondays, so the day difference divides by 7 exactly: a Sunday visitor
    who returns on Monday is in week 1.
    """
    return (
        visits.withColumn("cohort_week", monday("first_visit_date"))
        .withColumn("visit_week", monday(DATE))
        .withColumn("week_number", (F.datediff("visit_week", "cohort_week") / F.lit(7)).cast("long"))
    )


def within_first_days(visits: DataFrame, days: int = 7) -> DataFrame:
    """Rows dated up to and including first visit + ``days`` (so ``days + 1`` dates)."""
    return visits.where(F.col(DATE) <= F.date_add("first_visit_date", days))


def daily_retention(sessions: DataFrame) -> DataFrame:
    """Distinct users active exactly N days after their first visit, and their share.

    ``retention_rate`` is ``users * 100 / day-0 users`` rounded to 4 places; the
    denominator is every user, including those too recent to reach day N.  Days
    without activity have no row.  Ordered by N.
    """
    ages = with_visit_age(with_first_visit(user_dates(sessions)))
    per_day = ages.groupBy("days_since_first_visit").agg(F.count(F.lit(1)).alias("users"))
    day0 = F.max(F.when(F.col("days_since_first_visit") == 0, F.col("users"))).over(Window.partitionBy())
    return (
        per_day.select(
            "days_since_first_visit",
            "users",
            ratio(F.col("users") * F.lit(100.0), day0, 4).alias("retention_rate"),
        )
        .orderBy("days_since_first_visit")
    )


def _weekly_cells(user_weeks: DataFrame, cohort_keys: list[str]) -> DataFrame:
    cells = user_weeks.groupBy(*cohort_keys, "week_number").agg(F.count(F.lit(1)).alias("users"))
    initial = F.max(F.when(F.col("week_number") == 0, F.col("users"))).over(Window.partitionBy(*cohort_keys))
    return cells.select(
        *cohort_keys,
        "week_number",
        "users",
        initial.alias("initial_users"),
    ).withColumn("weekly_retention", ratio(F.col("users") * F.lit(100.0), "initial_users", 2))


def weekly_retention(sessions: DataFrame) -> DataFrame:
    """Per first-visit week and week number: active users, cohort size, retention %.

    Ordered by cohort week, then week number.  Weeks without activity have no row.
    """
    weeks = with_cohort_weeks(with_first_visit(user_dates(sessions)))
    user_weeks = weeks.select(USER, "cohort_week", "week_number").distinct()
    return _weekly_cells(user_weeks, ["cohort_week"]).orderBy("cohort_week", "week_number")


def first_event_attribute(events: DataFrame, attribute: str, alias: str) -> DataFrame:
    """Per non-NULL user: ``attribute`` of their earliest event.

    Ties in time go to the smaller value, NULL last.  A partial aggregate, so it
    is balanced however many events one user has.
    """
    a = F.col(attribute)
    first = F.min(F.struct(F.col("event_timestamp"), a.isNull(), a)).alias("_first")
    return (
        events.where(F.col(USER).isNotNull())
        .groupBy(USER)
        .agg(first)
        .select(USER, F.col("_first")[attribute].alias(alias))
    )


def weekly_retention_by_first(sessions: DataFrame, firsts: DataFrame, split: str) -> DataFrame:
    """Weekly retention with cohorts split by a per-user attribute ``split`` of ``firsts``."""
    weeks = with_cohort_weeks(with_first_visit(user_dates(sessions)))
    user_weeks = weeks.select(USER, "cohort_week", "week_number").distinct()
    labelled = user_weeks.join(firsts, USER, "left")
    return _weekly_cells(labelled, ["cohort_week", split]).orderBy(
        "cohort_week", F.asc_nulls_first(split), "week_number"
    )


def user_revenue(sessions: DataFrame, days: int = 7, keep_null_user: bool = True) -> DataFrame:
    """Per user: first visit, cohort week, all revenue and revenue of days 0..``days``."""
    visits = with_first_visit(user_dates(sessions, keep_null_user=keep_null_user))
    early = F.when(F.col(DATE) <= F.date_add("first_visit_date", days), F.col("revenue"))
    return (
        visits.groupBy(USER)
        .agg(
            F.min("first_visit_date").alias("first_visit_date"),
            money("revenue").alias("revenue"),
            money(early).alias("early_revenue"),
        )
        .withColumn("cohort_week", monday("first_visit_date"))
    )


def _cohort_value(per_user: DataFrame, revenue_col: str, by: list[str]) -> DataFrame:
    return (
        per_user.groupBy(*by)
        .agg(F.count(USER).alias("users"), money(revenue_col).alias("total_revenue"))
        .withColumn("revenue_per_user", ratio("total_revenue", "users", 2))
        .orderBy(*[F.asc_nulls_first(c) for c in by])
    )


def cohort_revenue(sessions: DataFrame) -> DataFrame:
    """Per cohort week: distinct users, all observed revenue and revenue per user.

    The NULL user adds revenue (to the cohort of its own first visit) but no user.
    """
    return _cohort_value(user_revenue(sessions), "revenue", ["cohort_week"])


def early_cohort_revenue(sessions: DataFrame, days: int = 7) -> DataFrame:
    """As :func:`cohort_revenue`, counting only each user's days 0..``days`` (inclusive)."""
    return _cohort_value(user_revenue(sessions, days), "early_revenue", ["cohort_week"])


def early_revenue_by_first(sessions: DataFrame, firsts: DataFrame, split: str, days: int = 7) -> DataFrame:
    """Early cohort revenue per cohort week and a per-user attribute; non-NULL users only."""
    per_user = user_revenue(sessions, days, keep_null_user=False).join(firsts, USER, "left")
    return _cohort_value(per_user, "early_revenue", ["cohort_week", split]).select(
        "cohort_week", split, "users", "total_revenue", "revenue_per_user"
    )


def user_first_visits(sessions: DataFrame) -> DataFrame:
    """Per non-NULL user: first and last visit date, cohort week, active days, sessions."""
    users = sessions.where(F.col(USER).isNotNull())
    days = users.select(USER, DATE).distinct().select(USER, DATE, F.lit(None).cast("string").alias("_key"))
    keys = (
        users.where(F.col("unique_session_id").isNotNull())
        .select(USER, F.col("unique_session_id").alias("_key"))
        .distinct()
        .select(USER, F.lit(None).cast("date").alias(DATE), "_key")
    )
    return (
        days.unionByName(keys)
        .groupBy(USER)
        .agg(
            F.min(DATE).alias("first_visit_date"),
            F.count(DATE).alias("active_days"),
            F.max(DATE).alias("last_visit_date"),
            F.count("_key").alias("sessions"),
        )
        .select(
            USER,
            "first_visit_date",
            monday("first_visit_date").alias("cohort_week"),
            "active_days",
            "last_visit_date",
            "sessions",
        )
    )


def days_to_first_purchase(sessions: DataFrame) -> DataFrame:
    """Distribution of days from first visit to first purchase over purchasing users."""
    per_user = (
        sessions.where(F.col(USER).isNotNull())
        .groupBy(USER)
        .agg(
            F.min(DATE).alias("first_visit"),
            F.min(F.when(F.col("purchase") == 1, F.col(DATE))).alias("first_purchase"),
        )
        .where(F.col("first_purchase").isNotNull())
    )
    per_days = per_user.groupBy(F.datediff("first_purchase", "first_visit").cast("long").alias("days")).agg(
        F.count(F.lit(1)).alias("purchasers")
    )
    total = F.sum("purchasers").over(Window.partitionBy())
    return per_days.select("days", "purchasers", ratio("purchasers", total, None).alias("share")).orderBy("days")


def new_vs_returning_daily(sessions: DataFrame) -> DataFrame:
    """Daily active users split into new (first visit that day) and returning users."""
    visits = with_first_visit(user_dates(sessions))
    return (
        visits.groupBy(DATE)
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.sum(flag(F.col(DATE) == F.col("first_visit_date"))).alias("new_users"),
        )
        .select(
            DATE,
            "active_users",
            "new_users",
            (F.col("active_users") - F.col("new_users")).alias("returning_users"),
            ratio("new_users", "active_users", None).alias("new_share"),
        )
        .orderBy(DATE)
    )


def weekly_active_users(sessions: DataFrame) -> DataFrame:
    """Exact distinct users and sessions per Monday-based week and device category."""
    weekly = sessions.withColumn("week_start", monday(DATE))
    counts = exact_distinct_counts(
        weekly,
        ["week_start", "device_category"],
        {"active_users": USER, "sessions": "unique_session_id"},
        rows="session_rows",
    )
    return counts.select("week_start", "device_category", "active_users", "sessions", "session_rows").orderBy(
        "week_start", F.asc_nulls_first("device_category")
    )
