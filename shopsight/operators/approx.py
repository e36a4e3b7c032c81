"""Sketch-based estimates for very large logs.

These trade exactness for bounded memory and a single pass: theta sketches for
distinct users, the Greenwald-Khanna style ``percentile_approx`` for revenue
quantiles.  Both are mergeable aggregates, computed partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketches hold up to 2 ** LG_USERS users exactly and estimate larger sets from a sample.
LG_USERS = 15


def approx_daily_active_users(events: DataFrame, lg_users: int = LG_USERS) -> DataFrame:
    """Estimated distinct non-NULL users and exact event counts per UTC date and device.

    One pass with a theta sketch per group, which is exact until it is full and then has
    a relative error of about ``2 ** (-lg_users / 2)``.
    """
    users = F.theta_sketch_estimate(F.theta_sketch_agg("user_pseudo_id", lg_users))
    return events.groupBy("event_date", "device_category").agg(
        F.coalesce(users, F.lit(0)).cast("double").alias("users_estimate"), F.count(F.lit(1)).alias("events")
    )


def approx_revenue_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of revenue over revenue-bearing session rows per device.

    The returned values are actual revenue values with rank error at most
    ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        sessions.where(F.col("revenue") > 0)
        .groupBy("device_category")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "device_category",
            "rows",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def top_pages(page_views: DataFrame, share: float = 0.01) -> DataFrame:
    """Every page with at least ``share`` of all page views, largest first.

    Counts are aggregated map-side before the shuffle, so a page holding a large
    share of all views moves one row per task; the reported counts are exact,
    which is within any estimate tolerance.
    """
    counts = page_views.groupBy("page").agg(F.count(F.lit(1)).alias("_views"))
    total = page_views.count()
    return (
        counts.where(F.col("_views") >= F.lit(share * total))
        .select("page", F.col("_views").cast("double").alias("views_estimate"))
        .orderBy(F.desc("views_estimate"), F.asc_nulls_first("page"))
    )
