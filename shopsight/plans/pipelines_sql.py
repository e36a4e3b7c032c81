"""Reference SQL (DuckDB dialect) for the ingestion and merge jobs."""

from shopsight.operators.sessions_sql import flat_events_cte, session_rows_cte

# Raw rows of the merged log: the daily log, plus intraday rows of shard dates
# after the newest daily shard date.
_MERGED_RAW = """(
  SELECT *, FALSE AS from_intraday FROM web_events
  UNION ALL BY NAME
  SELECT *, TRUE AS from_intraday FROM web_events_intraday
  WHERE event_date > (SELECT COALESCE(MAX(event_date), '') FROM web_events)
)"""

MERGED_EVENTS_SQL = (
    "WITH "
    + flat_events_cte(_MERGED_RAW, extra=",\n    event_date AS shard_date, from_intraday")
    + """SELECT event_name, user_pseudo_id, event_timestamp, ga_session_id, traffic_source, traffic_medium,
  device_category, transaction_id, purchase_revenue, unique_session_id, event_date, shard_date, from_intraday
FROM events"""
)

CLEAN_EVENTS_SQL = MERGED_EVENTS_SQL.replace(_MERGED_RAW, f"(SELECT DISTINCT * FROM {_MERGED_RAW})")

MERGED_SESSION_TABLE_SQL = "WITH " + session_rows_cte(_MERGED_RAW) + "SELECT * FROM sessions"

EVENT_PARAM_VALUE_SQL = """SELECT event_timestamp, event_name, user_pseudo_id,
  CASE WHEN len(list_filter(event_params, lambda p: p.key = 'ga_session_number')) > 1
       THEN error('repeated parameter')
       ELSE list_filter(event_params, lambda p: p.key = 'ga_session_number')[1].value.int_value END AS param_value
FROM web_events"""
