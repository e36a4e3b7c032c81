"""Every analysis against independently written DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from shopsight.operators import segments_sql
from shopsight.plans import reports
from tests.helpers import compare, duck


@pytest.mark.parametrize(
    "job,sql",
    [
        (reports.next_action_report, segments_sql.NEXT_ACTION_SQL),
        (reports.next_action_after_cart, segments_sql.NEXT_ACTION_AFTER_CART_SQL),
    ],
    ids=["next_action_report", "next_action_after_cart"],
)
def test_next_action_counts(spark, sf01, job, sql):
    got = [tuple(r) for r in job(spark, sf01).collect()]
    want = duck(sf01).execute(sql).fetchall()
    compare(got, want)
    counts = [r[1] for r in got]
    assert counts == sorted(counts, reverse=True)
