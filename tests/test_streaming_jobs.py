"""Streaming jobs over small landing files the test writes, with a restart in between.

The rows are made up for the test: one session whose events arrive in two
batches, out of time order, so a view's next event only appears after the restart.
"""

from __future__ import annotations

import tempfile

from shopsight.functions.schema import RAW_EVENTS
from shopsight.operators.sequence import next_event_counts
from tests.test_edge_cases import ROWS, _raw

# the same rows in two arrival batches; row 3 (add_to_cart after a view) arrives late
FIRST = [0, 1, 3, 5, 6, 7, 12]
SECOND = [2, 4, 8, 9, 10, 11, 13, 14, 15]


def test_schema_of_landing_files(spark):
    assert _raw(spark, ROWS[:1]).schema == RAW_EVENTS
