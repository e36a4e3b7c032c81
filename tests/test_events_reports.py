"""Transaction, product, page, engagement and closed-funnel reports against reference SQL."""

from __future__ import annotations

import pytest

from shopsight.operators import behaviour_sql, cohorts_sql, transactions_sql
from shopsight.plans import reports
from tests.helpers import compare, duck

CASES = [
    ("transaction_revenue_daily", reports.transaction_revenue_daily, transactions_sql.TRANSACTION_REVENUE_DAILY_SQL, True),
    ("refund_summary", reports.refund_summary, transactions_sql.REFUND_SUMMARY_SQL, True),
    ("top_items_by_revenue", reports.top_items_by_revenue, transactions_sql.TOP_ITEMS_SQL, True),
    ("item_category_revenue", reports.item_category_revenue, transactions_sql.ITEM_CATEGORY_REVENUE_SQL, True),
    (
        "weekly_revenue_by_traffic_medium",
        reports.weekly_revenue_by_traffic_medium,
        transactions_sql.WEEKLY_REVENUE_BY_MEDIUM_SQL,
        True,
    ),
    ("repeat_purchase_interval", reports.repeat_purchase_interval, transactions_sql.REPEAT_PURCHASE_INTERVAL_SQL, True),
    (
        "refund_rate_by_item_category",
        reports.refund_rate_by_item_category,
        transactions_sql.REFUND_RATE_BY_ITEM_CATEGORY_SQL,
        True,
    ),
    ("revenue_by_country", reports.revenue_by_country, transactions_sql.REVENUE_BY_COUNTRY_SQL, False),
    ("first_touch_channel_revenue", reports.first_touch_channel_revenue, transactions_sql.FIRST_TOUCH_CHANNEL_SQL, False),
    ("item_funnel", reports.item_funnel, behaviour_sql.ITEM_FUNNEL_SQL, False),
    ("page_views_by_path", reports.page_views_by_path, behaviour_sql.PAGE_VIEWS_SQL, False),
    ("engagement_by_device", reports.engagement_by_device, behaviour_sql.ENGAGEMENT_SQL, False),
    ("session_duration_by_device", reports.session_duration_by_device, behaviour_sql.SESSION_DURATION_SQL, False),
    ("ordered_funnel", reports.ordered_funnel, behaviour_sql.ORDERED_FUNNEL_SQL, True),
    (
        "checkout_abandonment_by_device",
        reports.checkout_abandonment_by_device,
        behaviour_sql.CHECKOUT_ABANDONMENT_SQL,
        False,
    ),
    ("cart_to_purchase_latency", reports.cart_to_purchase_latency, behaviour_sql.CART_TO_PURCHASE_LATENCY_SQL, False),
    ("device_switch_sessions", reports.device_switch_sessions, behaviour_sql.DEVICE_SWITCH_SQL, True),
    ("search_to_purchase_rate", reports.search_to_purchase_rate, behaviour_sql.SEARCH_TO_PURCHASE_SQL, True),
    ("promotion_click_through", reports.promotion_click_through, behaviour_sql.PROMOTION_CLICK_THROUGH_SQL, True),
    ("item_category_funnel_weekly", reports.item_category_funnel_weekly, behaviour_sql.ITEM_CATEGORY_FUNNEL_SQL, True),
    (
        "new_user_first_week_engagement",
        reports.new_user_first_week_engagement,
        behaviour_sql.FIRST_WEEK_ENGAGEMENT_SQL,
        True,
    ),
    ("funnel_by_landing_page", reports.funnel_by_landing_page, behaviour_sql.LANDING_PAGE_FUNNEL_SQL, False),
    ("cohort_retention_by_channel", reports.cohort_retention_by_channel, cohorts_sql.COHORT_RETENTION_BY_CHANNEL_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_report_matches_reference_sql(spark, request, which, name, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    got = [tuple(r) for r in job(spark, data_dir).collect()]
    want = duck(data_dir).execute(sql).fetchall()
    compare(got, want, ordered=ordered)
