"""Reference SQL (DuckDB dialect) for user snapshots, gap sessions and log quality."""

from shopsight.operators.sessions_sql import flat_events_cte, session_rows_cte

_SNAPSHOTS_CTE = """
s AS (
  SELECT DISTINCT * FROM web_users
),
f AS (
  SELECT user_pseudo_id, snapshot_date, user_id, user_info.last_active_timestamp last_active_timestamp,
    user_info.user_first_touch_timestamp first_touch_timestamp, user_info.first_purchase_date first_purchase_date,
    device.category device_category, geo.country country, user_ltv.revenue ltv_revenue,
    user_ltv.currency ltv_currency
  FROM s
)
"""

LATEST_PROFILE_SQL = (
    "WITH "
    + _SNAPSHOTS_CTE
    + """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_pseudo_id
    ORDER BY snapshot_date DESC, last_active_timestamp DESC NULLS LAST) rn FROM f) WHERE rn = 1"""
)

ATTRIBUTE_HISTORY_SQL = (
    "WITH "
    + _SNAPSHOTS_CTE
    + """,
o AS (
  SELECT user_pseudo_id, snapshot_date, last_active_timestamp, device_category, country,
    lag(device_category) OVER w pd, lag(country) OVER w pc, row_number() OVER w rn
  FROM f
  WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY snapshot_date, last_active_timestamp NULLS FIRST,
               device_category NULLS FIRST, country NULLS FIRST)
),
st AS (
  SELECT * FROM o WHERE rn = 1 OR pd IS DISTINCT FROM device_category OR pc IS DISTINCT FROM country
)
SELECT user_pseudo_id, snapshot_date valid_from,
  lead(snapshot_date) OVER w2 valid_to, device_category, country, lead(1) OVER w2 IS NULL is_current
FROM st
WINDOW w2 AS (PARTITION BY user_pseudo_id ORDER BY snapshot_date, last_active_timestamp NULLS FIRST,
              device_category NULLS FIRST, country NULLS FIRST)"""
)

GAP_SESSIONS_SQL = (
    "WITH "
    + flat_events_cte()
    + """,
d AS (
  SELECT DISTINCT user_pseudo_id, ts_us FROM events WHERE user_pseudo_id IS NOT NULL AND ts_us IS NOT NULL
),
e AS (
  SELECT *, ts_us - lag(ts_us) OVER (PARTITION BY user_pseudo_id ORDER BY ts_us) gap FROM d
),
n AS (
  SELECT *, SUM(CASE WHEN gap IS NULL OR gap > 1800000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_pseudo_id ORDER BY ts_us ROWS UNBOUNDED PRECEDING) sn
  FROM e
),
g AS (
  SELECT events.*, n.sn FROM events JOIN n USING (user_pseudo_id, ts_us)
)
SELECT user_pseudo_id, make_timestamp(MIN(ts_us)) session_start, make_timestamp(MAX(ts_us)) session_end,
  CAST(COUNT(*) AS BIGINT) events, CAST(COUNT(DISTINCT ga_session_id) AS BIGINT) supplied_sessions,
  CAST(SUM(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) AS BIGINT) purchases
FROM g GROUP BY user_pseudo_id, sn"""
)


def _quality_part(source: str, table: str) -> str:
    return f"""
SELECT '{source}' source, event_date, CAST(COUNT(*) AS BIGINT) rows,
  CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table} d WHERE d.event_date = t.event_date)) AS BIGINT)
    repeated_rows,
  CAST(SUM(CASE WHEN user_pseudo_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) null_user,
  CAST(SUM(CASE WHEN list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value IS NULL
       THEN 1 ELSE 0 END) AS BIGINT) no_session_id,
  CAST(SUM(CASE WHEN len(list_filter(event_params, lambda p: p.key = 'ga_session_id'
       AND p.value.int_value IS NULL AND p.value.string_value IS NOT NULL)) > 0 THEN 1 ELSE 0 END) AS BIGINT)
    text_session_id,
  CAST(SUM(CASE WHEN event_params IS NULL THEN 1 ELSE 0 END) AS BIGINT) null_params,
  CAST(SUM(CASE WHEN event_server_timestamp_offset IS NULL OR event_server_timestamp_offset > 86400000000
       THEN 1 ELSE 0 END) AS BIGINT) late_rows,
  CAST(SUM(CASE WHEN ecommerce.purchase_revenue IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) revenue_rows
FROM {table} t GROUP BY event_date"""


EVENT_LOG_QUALITY_SQL = (
    "SELECT * FROM ("
    + _quality_part("daily", "web_events")
    + " UNION ALL "
    + _quality_part("intraday", "web_events_intraday")
    + ") ORDER BY source, event_date"
)

QUARANTINE_SQL = """SELECT event_name, user_pseudo_id, make_timestamp(event_timestamp) event_timestamp,
  CASE WHEN len(list_filter(event_params, lambda p: p.key = 'ga_session_id')) >= 2 THEN NULL
       ELSE list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value END ga_session_id,
  user_pseudo_id || '_' || CAST(CASE WHEN len(list_filter(event_params, lambda p: p.key = 'ga_session_id')) >= 2
       THEN NULL ELSE list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value END AS VARCHAR)
    unique_session_id,
  CAST(make_timestamp(event_timestamp) AS DATE) event_date,
  reason IS NULL accepted, reason
FROM (SELECT *, CASE WHEN event_timestamp IS NULL THEN 'no_timestamp' WHEN event_name IS NULL THEN 'no_event_name'
                     WHEN len(list_filter(event_params, lambda p: p.key = 'ga_session_id')) >= 2
                     THEN 'repeated_session_id' END reason FROM web_events)"""

USER_LTV_SQL = (
    "WITH "
    + session_rows_cte()
    + ","
    + _SNAPSHOTS_CTE
    + """,
lp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_pseudo_id
      ORDER BY snapshot_date DESC, last_active_timestamp DESC NULLS LAST) rn FROM f) WHERE rn = 1
),
fv AS (
  SELECT user_pseudo_id, date_trunc('week', MIN(event_date))::DATE cohort_week
  FROM sessions WHERE user_pseudo_id IS NOT NULL GROUP BY 1
)
SELECT cohort_week, CAST(COUNT(*) AS BIGINT) users, CAST(COUNT(lp.user_pseudo_id) AS BIGINT) profiled,
  CAST(COUNT(CASE WHEN lp.ltv_revenue > 0 THEN 1 END) AS BIGINT) payers,
  CAST(COALESCE(SUM(lp.ltv_revenue), 0) AS DOUBLE) total_ltv,
  CAST(COALESCE(SUM(lp.ltv_revenue), 0) AS DOUBLE) / NULLIF(COUNT(lp.user_pseudo_id), 0) ltv_per_profiled_user
FROM fv LEFT JOIN lp USING (user_pseudo_id) GROUP BY 1 ORDER BY 1"""
)
