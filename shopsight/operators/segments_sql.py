"""Reference SQL (DuckDB dialect) for user segments, high-intent rows and next events."""

from shopsight.operators.sessions_sql import FLAT_EVENTS_CTE, SESSION_ROWS_CTE

_SEGMENTS_CTE = """,
seg AS (
  SELECT user_pseudo_id, CAST(COUNT(DISTINCT unique_session_id) AS BIGINT) distinct_sessions,
    CASE WHEN COUNT(DISTINCT unique_session_id) = 1 THEN 'One-time' ELSE 'Returning' END user_type
  FROM sessions GROUP BY user_pseudo_id
)"""

USER_SEGMENTS_SQL = "WITH " + SESSION_ROWS_CTE + _SEGMENTS_CTE + " SELECT * FROM seg"

NEXT_EVENT_PER_EVENT_SQL = (
    "WITH "
    + FLAT_EVENTS_CTE
    + """SELECT unique_session_id, user_pseudo_id, event_timestamp, event_name,
  lead(event_name) OVER (PARTITION BY unique_session_id ORDER BY event_timestamp, event_name) next_event
FROM events"""
)


def next_event_counts_sql(anchor: str) -> str:
    """Counts of the next event name after each ``anchor`` event."""
    return (
        "WITH n AS ("
        + NEXT_EVENT_PER_EVENT_SQL
        + f""")
SELECT next_event, CAST(COUNT(*) AS BIGINT) occurrences FROM n WHERE event_name = '{anchor}'
GROUP BY next_event ORDER BY occurrences DESC"""
    )


NEXT_ACTION_SQL = next_event_counts_sql("view_item")
NEXT_ACTION_AFTER_CART_SQL = next_event_counts_sql("add_to_cart")
