"""Hand-made cases for item-category revenue, checkout abandonment, cart-to-purchase latency,
repeat purchases, item refunds, promotion click-through, item-category funnels and
new users' first week.

All rows here are made up for the test: re-sent purchases with other items,
purchases without a transaction id, NULL categories, prices and quantities, empty
item lists, sessions that cross midnight or switch device, and events without a
session id.
"""

from __future__ import annotations

import datetime as dt

from shopsight.functions.schema import RAW_EVENTS
from shopsight.operators.behaviour import (
    cart_to_purchase_latency,
    checkout_abandonment_by_device,
    item_category_funnel_weekly,
    new_user_first_week_engagement,
    promotion_click_through,
)

EPOCH = dt.datetime(1970, 1, 1)
D = dt.date


def _us(text: str) -> int:
    return int((dt.datetime.strptime(text, "%Y-%m-%d %H:%M") - EPOCH).total_seconds()) * 1_000_000


def _item(item_id, category, price, quantity):
    return {"item_id": item_id, "item_name": item_id, "item_category": category, "price": price, "quantity": quantity}


def _raw(spark, rows):
    """rows: (user, session id, time, event, device, transaction id, items[, refund value])."""
    data = []
    for user, sid, when, name, device, tid, items, *rest in rows:
        if name == "purchase":
            ecommerce = {"transaction_id": tid, "purchase_revenue": 1.0}
        elif name == "refund":
            ecommerce = {"transaction_id": tid, "refund_value": rest[0] if rest else 1.0}
        else:
            ecommerce = None
        data.append(
            {
                "event_date": when[:10].replace("-", ""),
                "event_timestamp": _us(when),
                "event_name": name,
                "event_params": [{"key": "ga_session_id", "value": {"int_value": sid}}] if sid is not None else [],
                "user_pseudo_id": user,
                "device": {"category": device},
                "traffic_source": {"source": "google", "medium": "organic"},
                "ecommerce": ecommerce,
                "items": items,
            }
        )
    return spark.createDataFrame(data, RAW_EVENTS)


def test_checkout_abandonment_by_session_device_and_week(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = [
        # Sunday session crossing midnight, mostly on desktop: abandoned, week of 2024-01-01
        ("a", 1, "2024-01-07 23:50", "session_start", "desktop", None, []),
        ("a", 1, "2024-01-07 23:58", "begin_checkout", "desktop", None, []),
        ("a", 1, "2024-01-08 00:05", "view_item", "mobile", None, []),
        # bought in the same session: not abandoned
        ("b", 1, "2024-01-08 09:00", "begin_checkout", "mobile", None, []),
        ("b", 1, "2024-01-08 09:05", "purchase", "mobile", "t1", []),
        ("b", 2, "2024-01-09 09:00", "begin_checkout", "mobile", None, []),
        # device tie: the smaller value wins
        ("c", 1, "2024-01-10 12:00", "begin_checkout", "mobile", None, []),
        ("c", 1, "2024-01-10 12:01", "view_item", "desktop", None, []),
        # no session id: not a session
        ("d", None, "2024-01-10 13:00", "begin_checkout", "tablet", None, []),
        # never reaches checkout
        ("e", 1, "2024-01-10 14:00", "view_item", "tablet", None, []),
        # NULL device is the most frequent one
        ("f", 1, "2024-01-11 15:00", "begin_checkout", None, None, []),
        ("f", 1, "2024-01-11 15:01", "view_item", None, None, []),
        ("f", 1, "2024-01-11 15:02", "purchase", "tablet", "t2", []),
    ]
    got = sorted(
        (tuple(r) for r in checkout_abandonment_by_device(_raw(spark, rows)).collect()),
        key=lambda r: (r[0] is None, r[0] or "", r[1]),
    )
    assert got == [
        ("desktop", D(2024, 1, 1), 1, 1, 1.0),
        ("desktop", D(2024, 1, 8), 1, 1, 1.0),
        ("mobile", D(2024, 1, 8), 2, 1, 0.5),
        (None, D(2024, 1, 8), 1, 0, 0.0),
    ]


def test_cart_to_purchase_latency_uses_first_cart_and_next_purchase(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = [
        # a purchase before the first cart does not count; the next one after it does
        ("a", 1, "2024-01-08 09:00", "purchase", "desktop", "t0", []),
        ("a", 1, "2024-01-08 09:10", "add_to_cart", "desktop", None, []),
        ("a", 1, "2024-01-08 09:15", "add_to_cart", "desktop", None, []),
        ("a", 1, "2024-01-08 09:40", "purchase", "desktop", "t1", []),
        ("a", 1, "2024-01-08 10:40", "purchase", "desktop", "t2", []),
        # crosses midnight: 20 minutes
        ("b", 1, "2024-01-08 23:50", "add_to_cart", "desktop", None, []),
        ("b", 1, "2024-01-09 00:10", "purchase", "desktop", "t3", []),
        # cart without purchase
        ("c", 1, "2024-01-09 10:00", "add_to_cart", "desktop", None, []),
        # purchase in another session of the same user does not count
        ("d", 1, "2024-01-09 11:00", "add_to_cart", "mobile", None, []),
        ("d", 2, "2024-01-09 11:05", "purchase", "mobile", "t4", []),
        # no session id: not a session
        ("e", None, "2024-01-09 12:00", "add_to_cart", "mobile", None, []),
        ("e", None, "2024-01-09 12:01", "purchase", "mobile", "t5", []),
        # cart and purchase in the same minute: zero latency
        ("f", 1, "2024-01-09 13:00", "add_to_cart", "tablet", None, []),
        ("f", 1, "2024-01-09 13:00", "purchase", "tablet", "t6", []),
    ]
    got = sorted(tuple(r) for r in cart_to_purchase_latency(_raw(spark, rows)).collect())
    assert got == [
        ("desktop", 3, 2, 25.0, 20.0, 30.0),
        ("mobile", 1, 0, None, None, None),
        ("tablet", 1, 1, 0.0, 0.0, 0.0),
    ]


def test_promotion_click_through_needs_a_view_and_a_later_purchase(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = [
        ("a", 1, "2024-01-08 10:00", "view_promotion", "desktop", None, []),
        ("a", 1, "2024-01-08 10:01", "select_promotion", "desktop", None, []),
        ("a", 1, "2024-01-08 10:05", "purchase", "desktop", "t1", []),
        # purchase only before the click: not a purchase after it
        ("b", 1, "2024-01-09 09:00", "view_promotion", "mobile", None, []),
        ("b", 1, "2024-01-09 09:01", "purchase", "mobile", "t2", []),
        ("b", 1, "2024-01-09 09:10", "select_promotion", "mobile", None, []),
        # a click without a promotion view is not counted
        ("c", 1, "2024-01-10 09:00", "select_promotion", "mobile", None, []),
        ("c", 1, "2024-01-10 09:05", "purchase", "mobile", "t3", []),
        ("d", 1, "2024-01-11 09:00", "view_promotion", "tablet", None, []),
        # no session id: not a session
        ("e", None, "2024-01-11 10:00", "view_promotion", "tablet", None, []),
        ("f", 1, "2024-01-15 09:00", "page_view", "tablet", None, []),
    ]
    got = [tuple(r) for r in promotion_click_through(_raw(spark, rows)).collect()]
    assert got == [
        (D(2024, 1, 8), 3, 2, 0.6667, 1, 0.5),
        (D(2024, 1, 15), 0, 0, None, 0, None),
    ]


def test_item_category_funnel_weekly_counts_session_category_pairs(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    bag_a, bag_b, hat = _item("A", "Bags", 1.0, 1), _item("B", "Bags", 1.0, 1), _item("C", "Hats", 1.0, 1)
    rows = [
        ("a", 1, "2024-01-08 10:00", "view_item", "desktop", None, [bag_a, bag_b]),
        ("a", 1, "2024-01-08 10:01", "add_to_cart", "desktop", None, [bag_a]),
        ("a", 1, "2024-01-08 10:02", "purchase", "desktop", "t1", [bag_a, hat]),
        # Sunday cart before a Monday view: the pair's week is the Sunday's
        ("b", 1, "2024-01-14 23:59", "add_to_cart", "mobile", None, [bag_b]),
        ("b", 1, "2024-01-15 00:01", "view_item", "mobile", None, [bag_b]),
        # no session id: not a session
        ("c", None, "2024-01-09 10:00", "view_item", "mobile", None, [bag_a]),
        ("d", 1, "2024-01-16 10:00", "view_item", "tablet", None, [_item("D", None, 1.0, 1)]),
        # items on other events are not funnel stages
        ("e", 1, "2024-01-16 11:00", "view_cart", "tablet", None, [hat]),
    ]
    got = [tuple(r) for r in item_category_funnel_weekly(_raw(spark, rows)).collect()]
    assert got == [
        (D(2024, 1, 8), "Bags", 2, 2, 1, 1.0, 0.5),
        (D(2024, 1, 8), "Hats", 0, 0, 1, None, None),
        (D(2024, 1, 15), None, 1, 0, 0, 0.0, None),
    ]


def test_new_user_first_week_engagement_keeps_days_zero_to_six(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")

    def event(user, sid, when, msec):
        params = [{"key": "ga_session_id", "value": {"int_value": sid}}] if sid is not None else []
        if msec is not None:
            params.append({"key": "engagement_time_msec", "value": {"int_value": msec}})
        return {
            "event_date": when[:10].replace("-", ""),
            "event_timestamp": _us(when),
            "event_name": "user_engagement",
            "event_params": params,
            "user_pseudo_id": user,
            "items": [],
        }

    rows = [
        event("a", 1, "2024-01-08 10:00", 1000),
        # no session id: engagement counts, no session
        event("a", None, "2024-01-09 10:00", 500),
        event("a", 2, "2024-01-14 10:00", 2000),
        # day 7: outside the first week
        event("a", 3, "2024-01-15 10:00", 5000),
        # one session across midnight counts once
        event("b", 1, "2024-01-10 23:59", 100),
        event("b", 1, "2024-01-11 00:01", 100),
        # no user: not a new user
        event(None, 1, "2024-01-10 12:00", 9000),
        event("c", 1, "2024-01-15 12:00", None),
    ]
    got = [tuple(r) for r in new_user_first_week_engagement(spark.createDataFrame(rows, RAW_EVENTS)).collect()]
    assert got == [
        (D(2024, 1, 8), 2, 1.5, 1.85),
        (D(2024, 1, 15), 1, 1.0, 0.0),
    ]
