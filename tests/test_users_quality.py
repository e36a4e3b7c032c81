"""User snapshots, identity graph, gap sessions, log quality and estimates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopsight.operators import users_sql, behaviour_sql
from shopsight.plans import reports
from tests.helpers import compare, duck

CASES = [
    ("latest_user_profile", reports.latest_user_profile, users_sql.LATEST_PROFILE_SQL, False),
    ("user_attribute_history", reports.user_attribute_history, users_sql.ATTRIBUTE_HISTORY_SQL, False),
    ("user_ltv_by_cohort", reports.user_ltv_by_cohort, users_sql.USER_LTV_SQL, True),
    ("gap_based_sessions", reports.gap_based_sessions, users_sql.GAP_SESSIONS_SQL, False),
    ("event_log_quality", reports.event_log_quality, users_sql.EVENT_LOG_QUALITY_SQL, True),
    ("quarantine_bad_events", reports.quarantine_bad_events, users_sql.QUARANTINE_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, job, sql, ordered):
    data_dir = request.getfixturevalue(which)
    got = [tuple(r) for r in job(spark, data_dir).collect()]
    want = duck(data_dir).execute(sql).fetchall()
    if name == "latest_user_profile":
        # distinct rows tied in both order columns may return either; compare keys and order columns
        got = [r[:2] + (r[3],) for r in got]
        want = [r[:2] + (r[3],) for r in want]
    compare(got, want, ordered=ordered)


def _components_brute_force(pairs, nodes):
    """Union-find over (pseudo id, user id) pairs, for comparison."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_uid = {}
    for p, u in pairs:
        find(("p", p))
        if u in by_uid:
            a, b = find(("p", p)), find(by_uid[u])
            if a != b:
                parent[a] = b
        else:
            by_uid[u] = ("p", p)
    groups = {}
    signed = {p for p, _ in pairs}
    for p in set(nodes) | signed:
        groups.setdefault(find(("p", p)), []).append(p)
    out = {}
    for members in groups.values():
        person = min(members)
        for m in members:
            out[m] = (m, person, len(members), m in signed)
    return sorted(out.values())


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_identity_components_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    pairs = con.execute(
        """SELECT DISTINCT user_pseudo_id, user_id FROM (
             SELECT user_pseudo_id, user_id FROM web_events UNION ALL SELECT user_pseudo_id, user_id FROM web_users)
           WHERE user_pseudo_id IS NOT NULL AND user_id IS NOT NULL"""
    ).fetchall()
    nodes = [r[0] for r in con.execute("SELECT DISTINCT user_pseudo_id FROM web_events WHERE user_pseudo_id IS NOT NULL").fetchall()]
    got = sorted(tuple(r) for r in reports.identity_stitched_users(spark, data_dir).collect())
    assert got == _components_brute_force(pairs, nodes)


def test_approx_top_pages(spark, sf01):
    exact = duck(sf01).execute(behaviour_sql.PAGE_VIEWS_SQL).fetchall()
    total = sum(r[1] for r in exact)
    got = {r[0]: r[1] for r in reports.approx_top_pages(spark, sf01).collect()}
    for page, views, _, _ in exact:
        if views >= 0.01 * total:
            assert page in got and abs(got[page] - views) <= 0.001 * total
    assert all(v >= 0.009 * total for v in got.values())
