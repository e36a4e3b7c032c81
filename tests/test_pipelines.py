"""Ingestion, export, snapshot, merge and incremental jobs against reference SQL."""

from __future__ import annotations

import pytest
from shopsight.plans import pipelines, pipelines_sql
from tests.helpers import compare, duck


def test_incremental_refresh_small_batches(spark, sf001):
    got = [tuple(r) for r in pipelines.incremental_session_refresh(spark, sf001, shards_per_batch=9).collect()]
    want = duck(sf001).execute(pipelines_sql.MERGED_SESSION_TABLE_SQL).fetchall()
    compare(got, want)
