"""Nightly publication: complete sets only, and nothing lost or doubled after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shopsight.operators.sessions import session_table
from shopsight.plans.nightly import nightly_refresh, publication_summary, published_tables
from shopsight.plans.pipelines import merge_logs
from shopsight.sources.events import read_event_table


def _published(spark, root):
    return sorted(map(str, publication_summary(spark, root).collect())), sorted(
        str(sorted(r.asDict().items())) for r in published_tables(spark, root)["session_table"].collect()
    )


@pytest.mark.parametrize("stop_at", ["/contrib/", "/commits/", "/session_table", "/total_revenue", "_committed"])
def test_a_stopped_night_leaves_the_old_set_and_the_next_one_completes_it(spark, sf001, tmp_path, monkeypatch, stop_at):
    few = F.col("user_pseudo_id").substr(-1, 1) == "7"
    daily, intraday = (read_event_table(spark, sf001, t).where(few) for t in ("web_events", "web_events_intraday"))
    root = str(tmp_path)
    nightly_refresh(daily.where("event_date < '20250301'"), intraday.limit(0), root)
    before = _published(spark, root)
    write = DataFrameWriter.parquet

    def stopping(self, path, *args, **kwargs):
        if stop_at in path:
            raise RuntimeError("stopped")
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(RuntimeError, match="stopped"):
            nightly_refresh(daily, intraday, root)
    assert _published(spark, root) == before
    nightly_refresh(daily, intraday, root)
    after = _published(spark, root)
    assert after != before
    want = session_table(merge_logs(daily, intraday)).collect()
    assert after[1] == sorted(str(sorted(r.asDict().items())) for r in want)
