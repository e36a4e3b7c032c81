"""Return curves, differences, purchase credit, level shifts, trailing rates and automation.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest

from shopsight.functions.schema import SESSIONS
from shopsight.operators import attribution, automation, returning, shifts, significance

DAY0 = dt.date(2025, 1, 6)


def day(n: int) -> dt.date:
    return DAY0 + dt.timedelta(days=n)


def test_return_curve_is_a_life_table(spark):
    visits = {"a": (0, 2, 9), "b": (0, 3), "c": (0,), "d": (8,), "e": (4, 6), "f": (1, 3), "last": (10,)}
    rows = [(u, dt.datetime.combine(day(n), dt.time(9)), day(n), "phone") for u, days in visits.items() for n in days]
    rows += [("a", dt.datetime.combine(day(0), dt.time(8)), day(0), "phone"), ("a", dt.datetime.combine(day(0), dt.time(9)), day(0), "desk")]
    rows += [(None, dt.datetime.combine(day(10), dt.time(9)), day(10), "phone")]
    events = spark.createDataFrame(rows, "user_pseudo_id string, event_timestamp timestamp, event_date date, device_category string")
    got = [tuple(r) for r in returning.return_time_curve(events).collect()]
    # Day 2: a, e and f return; c, b and d (watched for just two days) are at risk with them.
    # Day 3: b returns while only c is still away and watched.
    assert [r[:4] for r in got] == [("phone", 2, 6, 3), ("phone", 3, 2, 1)]
    assert [r[4] for r in got] == pytest.approx([1 / 2, 1 / 4])


def session_rows(spark, rows):
    """rows: (user, session, day, device, viewed, purchased, revenue)."""
    return spark.createDataFrame(
        [(s, u, day(d), "src", None, dev, 1, v, 0, 0, p, float(rev), 1) for u, s, d, dev, v, p, rev in rows], SESSIONS
    )


def test_bounds_match_drawing_users_one_by_one(spark):
    rng = np.random.default_rng(3)
    rows = []
    for u in range(400):
        device = "phone" if u % 3 else "desk"
        for s in range(rng.integers(1, 5)):
            bought = int(rng.random() < (0.1 if device == "phone" else 0.3))
            rows.append((f"u{u}", f"u{u}_{s}", 0, device, int(rng.random() < 0.5), bought, bought * rng.integers(1, 90)))
    found = {(r.breakdown, r.group_value, r.measure): r for r in significance.conversion_differences(session_rows(spark, rows)).collect()}
    assert len(found) == 12
    own = np.array([[sum(x) for x in zip(*[(p, 1) for u, _, _, d, _, p, _ in rows if u == f"u{i}" and d == "desk"])] or [0, 0] for i in range(400)])
    rest = np.array([[sum(x) for x in zip(*[(p, 1) for u, _, _, d, _, p, _ in rows if u == f"u{i}" and d != "desk"])] or [0, 0] for i in range(400)])
    draws = rng.multinomial(400, [1 / 400] * 400, 20_000)
    a, b = draws @ own, draws @ rest
    differences = a[:, 0] / a[:, 1] - b[:, 0] / b[:, 1]
    r = found["device_category", "desk", "purchase_rate"]
    assert r.difference == pytest.approx(own[:, 0].sum() / own[:, 1].sum() - rest[:, 0].sum() / rest[:, 1].sum())
    assert 0.01 < (differences < r.low).mean() < 0.045 and 0.01 < (differences > r.high).mean() < 0.045
    one_kind = significance.conversion_differences(session_rows(spark, [("u", "s", 0, None, 1, 0, 0)])).collect()
    assert {(r.value, r.others_value, r.difference, r.low, r.high) for r in one_kind if r.measure == "product_view_rate"} == {(1.0, None, None, None, None)}


def test_removal_effects_by_hand(spark):
    # start -> view (3 of 4) or exit; view -> cart (1/2), view -> purchase (1/4), view -> exit (1/4);
    # cart -> purchase.  P = 3/4 * 3/4; without cart half of the views are lost.
    moves = [(None, "view", 3), (None, None, 1), ("view", "cart", 2), ("view", "purchase", 1), ("view", None, 1), ("cart", "purchase", 5)]
    assert attribution.removal_effects(moves) == pytest.approx({"view": 1.0, "cart": 2 / 3})
    assert attribution.removal_effects([(None, "view", 1), ("view", None, 1)]) == {"view": None}

    at = dt.datetime(2025, 1, 6)
    paths = {"a": "session_start view cart purchase view late", "b": "view view", "c": "first_visit", "d": "purchase", None: "view purchase"}
    rows = [(k, at + dt.timedelta(minutes=i), n) for k, names in paths.items() for i, n in enumerate(names.split())]
    events = spark.createDataFrame(rows, "unique_session_id string, event_timestamp timestamp, event_name string")
    got = {r.event_name: r for r in attribution.purchase_step_credit(events).collect()}
    assert {n: r.sessions for n, r in got.items()} == {"view": 2, "cart": 1}
    # Without views only d's purchase is left; every purchase by way of the cart is one by way of a view.
    assert {n: r.removal_effect for n, r in got.items()} == pytest.approx({"view": 0.5, "cart": 0.5})
    assert {n: r.credited_purchases for n, r in got.items()} == pytest.approx({"view": 1.0, "cart": 1.0})


def test_cuts_match_trying_all(spark):
    rng = np.random.default_rng(4)
    for n in (5, 11, 12):
        for _ in range(20):
            x = rng.normal(size=n) + np.where(np.arange(n) >= n // 2, rng.choice([0, 6]), 0)
            price = 3 * math.log(n) * np.mean(np.diff(x) ** 2) / 2

            def cost(cuts):
                parts = np.split(x, cuts)
                return sum(((p - p.mean()) ** 2).sum() for p in parts) + price * len(cuts)

            tried = [c for k in range(4) for c in combinations(range(1, n), k) if min(np.diff([0, *c, n])) >= 3]
            assert cost(shifts.best_cuts(x, 3)) == pytest.approx(min(map(cost, tried)))
    assert shifts.best_cuts(np.full(90, 4.0)) == []
    weekly = np.tile([9.0, 1, 1, 1, 1, 1, 5], 12)
    weekdays = np.tile(np.arange(7), 12)
    assert shifts.best_cuts(shifts.without_weekdays(weekly, weekdays)) == []
    rows = [(f"u{d}{i}", f"s{d}{i}", d, "desk", 0, 0, 0) for d in range(42) for i in range(3 if d < 21 else 9)]
    found = [tuple(r) for r in shifts.kpi_shifts(session_rows(spark, rows)).collect()]
    assert {(r[0], r[1], *r[2:4]) for r in found} == {
        (c, v, "sessions", day(21)) for c, v in (("all", None), ("device_category", "desk"), ("traffic_source", "src"), ("traffic_medium", None))
    }
    assert all(r[4:] == pytest.approx((3, 9)) for r in found)


def test_automated_users_by_the_densest_stretch(spark):
    def user(name, seconds):
        return [(name, dt.datetime(2025, 1, 6, 23, 55) + dt.timedelta(seconds=s), "page_view") for s in seconds]

    rows = user("robot", [10 * i for i in range(59)] + [599]) + user("slow", [10 * i for i in range(59)] + [600])
    rows += user("repeats", [i for i in range(59)] * 3) + user(None, range(200)) + user("gaps", [11 * i for i in range(500)])
    events = spark.createDataFrame(rows, "user_pseudo_id string, event_timestamp timestamp, event_name string")
    assert [r[0] for r in automation.automated_users(events).collect()] == ["robot"]
