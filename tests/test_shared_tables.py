"""Star schema, anonymised log and erasure on rows made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopsight.functions.schema import RAW_EVENTS
from shopsight.operators import anonymous, star
from shopsight.plans.erasure import erase_people, linked_ids

MARCH = dt.date(2025, 3, 1)


def raw(spark, rows):
    """rows: dicts with some fields of the raw log."""
    names = [f.name for f in RAW_EVENTS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_EVENTS)


def micros(day: int) -> int:
    return int(dt.datetime(2025, 3, day, 12, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_facts_keep_the_profile_of_their_day(spark):
    def bought(user, day, tid, source="google"):
        return {
            "event_date": f"202503{day:02d}", "event_timestamp": micros(day), "event_name": "purchase", "user_pseudo_id": user,
            "traffic_source": {"source": source, "medium": "cpc"}, "ecommerce": {"transaction_id": tid, "purchase_revenue": 5.0},
        }

    events = raw(spark, [bought("a", d, f"t{d}") for d in (1, 5, 9)] + [bought("b", 5, "t0", None), bought(None, 5, None)])
    history = spark.createDataFrame(
        [
            ("a", dt.date(2025, 3, 2), dt.date(2025, 3, 5), "phone", "DE"),
            ("a", dt.date(2025, 3, 5), dt.date(2025, 3, 5), "desk", "DE"),
            ("a", dt.date(2025, 3, 5), dt.date(2025, 3, 9), None, "FR"),
            ("a", dt.date(2025, 3, 9), None, "desk", None),
        ],
        "user_pseudo_id string, valid_from date, valid_to date, device_category string, country string",
    )
    visits = spark.createDataFrame([("a", dt.date(2025, 2, 24)), (None, MARCH)], "user_pseudo_id string, cohort_week date")
    rules = spark.createDataFrame([(1, "google", "cpc", "Paid", True)], "rule_id long, source string, medium string, channel_group string, is_paid boolean")
    profiles = star.user_dimension(history)
    facts = star.purchase_facts(events, visits, profiles, rules)
    found = star.purchases_with_profiles({"users": profiles, "purchases": facts}).collect()
    got = {(r.user_pseudo_id, r.purchased_at.day): (r.channel_group, r.cohort_week, r.profile_device, r.profile_country, r.has_profile) for r in found}
    week = dt.date(2025, 2, 24)
    assert len(found) == 5 and got == {
        ("a", 1): ("Paid", week, None, None, False),
        ("a", 5): ("Paid", week, None, "FR", True),
        ("a", 9): ("Paid", week, "desk", None, True),
        ("b", 5): ("Unassigned", None, None, None, False),
        (None, 5): ("Paid", None, None, None, False),
    }
    channels = {r[0] for r in star.channel_dimension(rules).collect()}
    assert {r.channel_group for r in found} <= channels == {"Paid", "Unassigned"}
    assert star.date_dimension(facts).count() == 3


def test_rare_traits_are_hidden_from_the_last_on(spark):
    traits = {"a": "DE phone x m de", "b": "DE phone x m de", "c": "DE phone x m fr", "d": "DE phone x m it", "e": "DE desk y n en", "f": "US desk z n en", "g": "FR tv z n en"}
    rows = [(u, dt.datetime(2025, 3, 1, 9), MARCH, "view", *t.split()) for u, t in traits.items()]
    rows += [("a", dt.datetime(2025, 3, 1, 8), MARCH, "start", *traits["a"].split()), ("a", dt.datetime(2025, 3, 2), MARCH, "view", *["z"] * 5)]
    rows += [(None, dt.datetime(2025, 3, 1), MARCH, "view", *["z"] * 5)]
    schema = "user_pseudo_id string, event_timestamp timestamp, event_date date, event_name string, country string, device_category string, traffic_source string, traffic_medium string, language string"
    events = spark.createDataFrame(rows, schema)
    found = anonymous.anonymised_events(events, "s" * 32, least=2).collect()
    shown = sorted(" ".join(tuple(r)[3:]) for r in found)
    other = anonymous.HIDDEN
    assert shown == sorted(["DE phone x m de"] * 4 + [f"DE phone x m {other}"] * 2 + [" ".join([other] * 5)] * 3)
    assert len({r.visitor for r in found}) == 7 and not {r.visitor for r in found} & set(traits)
    assert anonymous.anonymised_events(events, "s", least=8).count() == 0


def test_erasure_follows_links_of_any_length(spark, tmp_path):
    chain = [(f"p{i}", f"u{i + k}") for i in range(12) for k in (0, 1)]
    links = spark.createDataFrame([*chain, ("q", "v"), ("u3", None), (None, "w")], "user_pseudo_id string, user_id string")
    browsers, signed_in = linked_ids(links, spark.createDataFrame([("u12",), ("w",)], "user_id string"))
    assert {r[0] for r in browsers.collect()} == {f"p{i}" for i in range(12)}
    assert {r[0] for r in signed_in.collect()} == {f"u{i}" for i in range(13)} | {"w"}

    def event(day, user, signed):
        return {"event_date": f"202503{day:02d}", "event_timestamp": micros(day), "event_name": "view", "user_pseudo_id": user, "user_id": signed}

    daily = raw(spark, [event(1, "p", None), event(1, "p", None), event(1, "q", "v"), event(2, "q", None), event(2, None, None), event(3, None, "u")])
    intraday = raw(spark, [event(4, "p", "u")])
    tables, days = {"web_events": daily, "web_events_intraday": intraday}, dict.fromkeys(["web_events", "web_events_intraday"], F.col("event_date"))
    asked = spark.createDataFrame([("u",)], "user_id string")
    got = {tuple(r) for r in erase_people(tables, days, asked, f"{tmp_path}/1").collect()}
    assert got == {("web_events", "20250301", 2, 1), ("web_events", "20250303", 1, 0), ("web_events_intraday", "20250304", 1, 0)}
    stored = {t: spark.read.schema(RAW_EVENTS).parquet(f"{tmp_path}/1/{t}") for t in tables}
    assert erase_people(stored, days, asked, f"{tmp_path}/2").count() == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        erase_people(stored, days, asked, f"{tmp_path}/2")
