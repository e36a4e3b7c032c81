"""Reference SQL (DuckDB dialect) for first visits, retention and cohort revenue."""

from shopsight.operators.sessions_sql import SESSION_ROWS_CTE

_FIRST_VISITS_CTE = """,
fv AS (
  SELECT s.*, MIN(event_date) OVER (PARTITION BY user_pseudo_id) first_visit_date FROM sessions s
)"""

DAILY_RETENTION_SQL = (
    "WITH "
    + SESSION_ROWS_CTE
    + _FIRST_VISITS_CTE
    + """,
d AS (
  SELECT CAST(date_diff('day', first_visit_date, event_date) AS BIGINT) days_since_first_visit,
    CAST(COUNT(DISTINCT user_pseudo_id) AS BIGINT) users
  FROM fv WHERE user_pseudo_id IS NOT NULL GROUP BY 1)
SELECT days_since_first_visit, users,
  round(users * 100.0 / (SELECT users FROM d WHERE days_since_first_visit = 0) * 10000) / 10000 retention_rate
FROM d ORDER BY 1"""
)

_WEEKS_CTE = """,
wk AS (
  SELECT user_pseudo_id, date_trunc('week', first_visit_date)::DATE cohort_week,
    CAST(date_diff('day', date_trunc('week', first_visit_date)::DATE, date_trunc('week', event_date)::DATE) / 7
      AS BIGINT) week_number
  FROM fv WHERE user_pseudo_id IS NOT NULL
)"""

WEEKLY_RETENTION_SQL = (
    "WITH "
    + SESSION_ROWS_CTE
    + _FIRST_VISITS_CTE
    + _WEEKS_CTE
    + """,
c AS (SELECT cohort_week, week_number, CAST(COUNT(DISTINCT user_pseudo_id) AS BIGINT) users FROM wk GROUP BY 1, 2),
i AS (SELECT cohort_week, users initial_users FROM c WHERE week_number = 0)
SELECT c.cohort_week, c.week_number, c.users, i.initial_users,
  round(c.users * 100.0 / i.initial_users * 100) / 100 weekly_retention
FROM c JOIN i USING (cohort_week) ORDER BY 1, 2"""
)


def _cohort_revenue(limit_days: str) -> str:
    return (
        "WITH "
        + SESSION_ROWS_CTE
        + _FIRST_VISITS_CTE
        + f""",
x AS (SELECT date_trunc('week', first_visit_date)::DATE cohort_week, user_pseudo_id, revenue
      FROM fv WHERE {limit_days})
SELECT cohort_week, CAST(COUNT(DISTINCT user_pseudo_id) AS BIGINT) users, CAST(SUM(revenue) AS DOUBLE) total_revenue,
  round(SUM(revenue) / NULLIF(COUNT(DISTINCT user_pseudo_id), 0) * 100) / 100 revenue_per_user
FROM x GROUP BY 1 ORDER BY 1"""
    )


COHORT_REVENUE_SQL = _cohort_revenue("TRUE")
EARLY_COHORT_REVENUE_SQL = _cohort_revenue("event_date <= first_visit_date + INTERVAL 7 DAY")

COHORT_VALUE_SERIES_SQL = (
    "SELECT cohort_week, users, revenue_per_user, total_revenue FROM ("
    + EARLY_COHORT_REVENUE_SQL
    + ") ORDER BY cohort_week"
)

RETENTION_MATRIX_SQL = (
    "SELECT cohort_week, "
    + ", ".join(
        f"MAX(CASE WHEN week_number = {w} THEN weekly_retention END) week_{w}_retention, "
        f"MAX(CASE WHEN week_number = {w} THEN users END) week_{w}_users, "
        f"MAX(CASE WHEN week_number = {w} THEN initial_users END) week_{w}_initial_users"
        for w in range(1, 14)
    )
    + " FROM ("
    + WEEKLY_RETENTION_SQL.replace(" ORDER BY 1, 2", "")
    + ") WHERE week_number BETWEEN 1 AND 13 GROUP BY cohort_week ORDER BY cohort_week"
)

USER_FIRST_VISITS_SQL = (
    "WITH "
    + SESSION_ROWS_CTE
    + """SELECT user_pseudo_id, MIN(event_date) first_visit_date, date_trunc('week', MIN(event_date))::DATE cohort_week,
  CAST(COUNT(DISTINCT event_date) AS BIGINT) active_days, MAX(event_date) last_visit_date,
  CAST(COUNT(DISTINCT unique_session_id) AS BIGINT) sessions
FROM sessions WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id"""
)

DAYS_TO_FIRST_PURCHASE_SQL = (
    "WITH "
    + SESSION_ROWS_CTE
    + """,
u AS (SELECT user_pseudo_id, MIN(event_date) f, MIN(CASE WHEN purchase = 1 THEN event_date END) p
      FROM sessions WHERE user_pseudo_id IS NOT NULL GROUP BY 1),
d AS (SELECT CAST(date_diff('day', f, p) AS BIGINT) AS "days", CAST(COUNT(*) AS BIGINT) purchasers
      FROM u WHERE p IS NOT NULL GROUP BY 1)
SELECT "days", purchasers, purchasers / SUM(purchasers) OVER () share FROM d ORDER BY 1"""
)

NEW_VS_RETURNING_SQL = (
    "WITH "
    + SESSION_ROWS_CTE
    + _FIRST_VISITS_CTE
    + """,
d AS (SELECT event_date, CAST(COUNT(DISTINCT user_pseudo_id) AS BIGINT) active_users,
        CAST(COUNT(DISTINCT CASE WHEN event_date = first_visit_date THEN user_pseudo_id END) AS BIGINT) new_users
      FROM fv WHERE user_pseudo_id IS NOT NULL GROUP BY 1)
SELECT event_date, active_users, new_users, active_users - new_users returning_users,
  CAST(new_users AS DOUBLE) / active_users new_share
FROM d ORDER BY 1"""
)

WEEKLY_ACTIVE_USERS_SQL = (
    "WITH "
    + SESSION_ROWS_CTE
    + """SELECT date_trunc('week', event_date)::DATE week_start, device_category,
  CAST(COUNT(DISTINCT user_pseudo_id) AS BIGINT) active_users,
  CAST(COUNT(DISTINCT unique_session_id) AS BIGINT) sessions, CAST(COUNT(*) AS BIGINT) session_rows
FROM sessions GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST"""
)


def _first_attribute_cte(attribute: str, alias: str) -> str:
    return f""",
fe AS (
  SELECT user_pseudo_id,
    (min(struct_pack(t := ts_us, n := {attribute} IS NULL, v := {attribute}))).v {alias}
  FROM events WHERE user_pseudo_id IS NOT NULL GROUP BY 1
)"""


RETENTION_BY_FIRST_DEVICE_SQL = (
    "WITH "
    + SESSION_ROWS_CTE
    + _FIRST_VISITS_CTE
    + _WEEKS_CTE
    + _first_attribute_cte("device_category", "first_device")
    + """,
c AS (SELECT cohort_week, first_device, week_number, CAST(COUNT(DISTINCT wk.user_pseudo_id) AS BIGINT) users
      FROM wk LEFT JOIN fe USING (user_pseudo_id) GROUP BY 1, 2, 3),
i AS (SELECT cohort_week, first_device, users initial_users FROM c WHERE week_number = 0)
SELECT c.cohort_week, c.first_device, c.week_number, c.users, i.initial_users,
  round(c.users * 100.0 / i.initial_users * 100) / 100 weekly_retention
FROM c JOIN i ON c.cohort_week = i.cohort_week AND c.first_device IS NOT DISTINCT FROM i.first_device
ORDER BY 1, 2 NULLS FIRST, 3"""
)

COHORT_REVENUE_BY_FIRST_SOURCE_SQL = (
    "WITH "
    + SESSION_ROWS_CTE
    + _FIRST_VISITS_CTE
    + _first_attribute_cte("traffic_source", "first_source")
    + """,
x AS (SELECT date_trunc('week', first_visit_date)::DATE cohort_week, fe.first_source, fv.user_pseudo_id,
        CASE WHEN event_date <= first_visit_date + INTERVAL 7 DAY THEN revenue ELSE 0 END revenue
      FROM fv JOIN fe USING (user_pseudo_id))
SELECT cohort_week, first_source, CAST(COUNT(DISTINCT user_pseudo_id) AS BIGINT) users,
  CAST(SUM(revenue) AS DOUBLE) total_revenue,
  round(SUM(revenue) / COUNT(DISTINCT user_pseudo_id) * 100) / 100 revenue_per_user
FROM x GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST"""
)

COHORT_RETENTION_BY_CHANNEL_SQL = (
    "WITH "
    + SESSION_ROWS_CTE
    + _FIRST_VISITS_CTE
    + _WEEKS_CTE
    + """,
ft AS (
  SELECT user_pseudo_id, (min(struct_pack(t := ts_us, sn := traffic_source IS NULL, s := traffic_source,
      mn := traffic_medium IS NULL, m := traffic_medium))) x
  FROM events WHERE user_pseudo_id IS NOT NULL GROUP BY 1
),
rules AS (
  SELECT lower(trim(source)) src, lower(trim(medium)) med, arg_min(channel_group, rule_id) channel_group
  FROM channel_groups GROUP BY 1, 2
),
fe AS (
  SELECT ft.user_pseudo_id, COALESCE(r.channel_group, 'Unassigned') first_channel_group FROM ft
  LEFT JOIN rules r ON lower(trim(ft.x.s)) = r.src AND lower(trim(ft.x.m)) = r.med
),
c AS (SELECT cohort_week, first_channel_group, week_number, CAST(COUNT(DISTINCT wk.user_pseudo_id) AS BIGINT) users
      FROM wk LEFT JOIN fe USING (user_pseudo_id) GROUP BY 1, 2, 3),
i AS (SELECT cohort_week, first_channel_group, users initial_users FROM c WHERE week_number = 0)
SELECT c.cohort_week, c.first_channel_group, c.week_number, c.users, i.initial_users,
  round(c.users * 100.0 / i.initial_users * 100) / 100 weekly_retention
FROM c JOIN i ON c.cohort_week = i.cohort_week AND c.first_channel_group IS NOT DISTINCT FROM i.first_channel_group
ORDER BY 1, 2 NULLS FIRST, 3"""
)
