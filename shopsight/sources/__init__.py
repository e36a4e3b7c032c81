"""Readers and writers: event shards, user snapshots, channel lookup, CSV, snapshots."""

from shopsight.sources.events import (
    flatten_events,
    read_event_table,
    read_events,
    session_id,
    session_key,
    shard_glob,
    with_event_param,
)
from shopsight.sources.files import (
    export_csv,
    latest_snapshot_version,
    read_result_csv,
    read_snapshot,
    write_snapshot,
)

__all__ = [
    "export_csv",
    "flatten_events",
    "latest_snapshot_version",
    "read_event_table",
    "read_events",
    "read_result_csv",
    "read_snapshot",
    "session_id",
    "session_key",
    "shard_glob",
    "with_event_param",
    "write_snapshot",
]
