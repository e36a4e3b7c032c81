"""Carts, buyer scores, shared viewers and frequent paths on rows made up for these tests."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from shopsight.functions.schema import RAW_EVENTS
from shopsight.operators import customers, recommendations
from shopsight.operators.paths import frequent_paths

DAY = 86_400_000_000


def raw(spark, rows):
    """rows: (user, time in microseconds, event name, items as (id, price)[, transaction id, revenue])."""
    data = []
    for user, ts, name, items, *bought in rows:
        data.append(
            {
                "event_timestamp": ts,
                "event_name": name,
                "user_pseudo_id": user,
                "items": None if items is None else [i if i is None else {"item_id": i[0], "price": i[1]} for i in items],
                "ecommerce": {"transaction_id": bought[0], "purchase_revenue": bought[1]} if bought else None,
            }
        )
    fields = [f.name for f in RAW_EVENTS.fields]
    return spark.createDataFrame([tuple(d.get(f) for f in fields) for d in data], RAW_EVENTS)


def test_cart_reminders_by_hand(spark):
    rows = [
        ("ann", 10, "add_to_cart", [("pen", 1.0), ("ink", None)]),
        ("ann", 20, "add_to_cart", [("pen", 2.0), ("pen", 3.0), (None, 9.0), None]),
        ("ann", 20, "add_to_cart", [("pen", None)]),
        ("ann", 15, "remove_from_cart", [("pen", 1.0)]),
        ("ann", 5, "purchase", [("pen", 1.0)], "t1", 1.0),
        # closed at the very moment it was put in
        ("bob", 10, "add_to_cart", [("pen", 1.0), ("cap", 4.0)]),
        ("bob", 10, "remove_from_cart", [("pen", 1.0)]),
        # a purchase closes the whole cart, whatever it lists
        ("cat", 10, "add_to_cart", [("pen", 1.0), ("cap", 4.0)]),
        ("cat", 10, "purchase", [("hat", 1.0)], "t2", 1.0),
        ("cat", 11, "add_to_cart", [("cap", 5.0)]),
        ("dan", 10, "Add_to_cart", [("pen", 1.0)]),
        ("eve", 10, "add_to_cart", None),
        (None, 10, "add_to_cart", [("pen", 1.0)]),
    ]
    found = customers.cart_reminders(raw(spark, rows + rows)).collect()
    got = sorted((r.user_pseudo_id, r.item_id, r.added_at.microsecond, r.price) for r in found)
    assert got == [("ann", "ink", 10, None), ("ann", "pen", 20, 3.0), ("bob", "cap", 10, 4.0), ("cat", "cap", 11, 5.0)]
    assert customers.cart_reminders(raw(spark, [])).count() == 0


def test_customer_scores_by_hand(spark):
    rows = [(f"u{i}", i * DAY, "purchase", [], f"t{i}", float(i // 2)) for i in range(10)]
    rows += [("u0", 0, "purchase", [], "t0", 50.0), ("u9", 9 * DAY, "purchase", [], None, None), (None, 0, "purchase", [], "x", 9.0)]
    rows += [("guest", 11 * DAY, "page_view", None)]
    found = {r.user_pseudo_id: tuple(r)[1:] for r in customers.customer_value_scores(raw(spark, rows)).collect()}
    # u0 keeps the larger revenue of its re-sent transaction; u9 has a second one without an id.
    assert found["u0"] == (11, 1, 50.0, 1, 1, 5)
    assert found["u9"] == (2, 2, 4.0, 5, 5, 4)
    assert found["u1"] == (10, 1, 0.0, 1, 1, 1)
    assert found["u2"] == (9, 1, 1.0, 2, 1, 1)
    assert len(found) == 10
    assert customers.customer_value_scores(raw(spark, [])).count() == 0


def test_scores_of_many_values_match_counting(spark):
    rng = random.Random(1)
    values = [rng.choice([rng.randint(0, 5), rng.randint(0, 10**6)]) for _ in range(3000)]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    limits = customers.score_limits(rows, {"v": rows.v, "low": -rows.v})
    for name, sign in (("v", 1), ("low", -1)):
        for v in set(values[:200]):
            worse = sum(sign * x < sign * v for x in values)
            assert 1 + sum(sign * v >= limit for limit in limits[name]) == 1 + 5 * worse // len(values)


@pytest.mark.parametrize("at_once", [500, 2])
def test_shared_viewers_match_brute_force(spark, at_once):
    rng = random.Random(2)
    viewed = {(f"u{rng.randint(0, 12)}", f"i{rng.randint(0, 15)}") for _ in range(120)}
    table = spark.createDataFrame(sorted(viewed), "user_pseudo_id string, item_id string")
    of = defaultdict(set)
    for user, item in viewed:
        of[item].add(user)
    want = {(a, b, len(of[a] & of[b])) for a, b in combinations(sorted(of), 2) if of[a] & of[b]}
    got = [tuple(r) for r in recommendations.shared_viewers(table, at_once).collect()]
    assert set(got) == want and len(got) == len(want)


def test_recommendations_rank_by_score_and_id(spark):
    views = {"a": "uvwx", "b": "uvwx", "c": "uvwx", "d": "uv", "e": "u"}
    rows = [(u, 1, "view_item", [(item, 1.0), (None, 1.0)]) for item, users in views.items() for u in users]
    rows += [("v", 1, "view_item", None), (None, 1, "view_item", [("e", 1.0)]), ("v", 1, "View_item", [("e", 1.0)])]
    got = [tuple(r) for r in recommendations.product_recommendations(raw(spark, rows + rows), most=2).collect()]
    assert sorted(got) == [
        ("a", 1, "b", 4, 1.0), ("a", 2, "c", 4, 1.0),
        ("b", 1, "a", 4, 1.0), ("b", 2, "c", 4, 1.0),
        ("c", 1, "a", 4, 1.0), ("c", 2, "b", 4, 1.0),
        ("d", 1, "a", 2, 0.5), ("d", 2, "b", 2, 0.5),
    ]


def follows(session: list[str], path: tuple[str, ...]) -> bool:
    at = iter(session)
    return all(name in at for name in path)


def test_frequent_paths_match_brute_force(spark):
    rng = random.Random(3)
    sessions = [[rng.choice(["view", "cart", "purchase", "x"]) for _ in range(rng.randint(1, 6))] for _ in range(40)]
    # a very long session, and long paths that only a few sessions follow
    sessions += [["view"] * 3000 + ["cart", "view"] * 50, ["view"] * 30]
    minute = 60_000_000
    rows = [(f"s{i}", t * minute, name) for i, names in enumerate(sessions) for t, name in enumerate(names)]
    rows += [(None, 1, "view")] * 50
    events = spark.createDataFrame(rows, "unique_session_id string, us long, event_name string").selectExpr(
        "unique_session_id", "timestamp_micros(us) AS event_timestamp", "event_name"
    )
    found = {r.path: tuple(r)[1:] for r in frequent_paths(events, one_in=6).collect()}
    want, level = {}, [()]
    while level:
        longer = [(*p, name) for p in level for name in ("view", "cart", "purchase", "x")]
        level = []
        for path in longer:
            held = [s for s in sessions if follows(s, path)]
            if 6 * len(held) >= len(sessions):
                bought = sum("purchase" in s for s in held)
                want[" > ".join(path)] = (len(path), len(held), bought, bought / len(held))
                level.append(path)
    assert found == want and max(n for n, *_ in want.values()) >= 3
    assert frequent_paths(events.limit(0)).count() == 0
