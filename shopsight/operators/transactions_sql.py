"""Reference SQL (DuckDB dialect) for transaction, refund, product and country reports."""

# Kept purchase events: per transaction id the earliest event (ties: larger revenue,
# NULL last); events without an id are their own transactions.
KEPT_TRANSACTIONS_CTE = """
p AS (
  SELECT event_timestamp ts, ecommerce.transaction_id tid, ecommerce.purchase_revenue revenue,
    user_pseudo_id, geo.country country, items,
    traffic_source.source src, traffic_source.medium med
  FROM web_events WHERE event_name = 'purchase'
),
kept AS (
  SELECT * EXCLUDE (rn), CAST(make_timestamp(ts) AS DATE) event_date FROM (
    SELECT *, row_number() OVER (PARTITION BY tid ORDER BY ts, revenue DESC NULLS LAST, user_pseudo_id NULLS LAST) rn
    FROM p WHERE tid IS NOT NULL)
  WHERE rn = 1
  UNION ALL
  SELECT *, CAST(make_timestamp(ts) AS DATE) FROM p WHERE tid IS NULL
)
"""

TRANSACTION_REVENUE_DAILY_SQL = (
    "WITH "
    + KEPT_TRANSACTIONS_CTE
    + """SELECT event_date, CAST(COUNT(*) AS BIGINT) transactions, CAST(SUM(COALESCE(revenue, 0)) AS DOUBLE) revenue,
  CAST(COUNT(DISTINCT user_pseudo_id) AS BIGINT) purchasers
FROM kept GROUP BY event_date ORDER BY event_date"""
)

REFUND_SUMMARY_SQL = (
    "WITH "
    + KEPT_TRANSACTIONS_CTE
    + """,
r AS (SELECT DISTINCT * FROM web_events WHERE event_name = 'refund' AND ecommerce.refund_value IS NOT NULL),
u AS (
  SELECT date_trunc('week', event_date)::DATE week_start, COALESCE(revenue, 0) g, 0.0 f, 0 n FROM kept
  UNION ALL
  SELECT date_trunc('week', CAST(make_timestamp(event_timestamp) AS DATE))::DATE, 0.0, ecommerce.refund_value, 1 FROM r
)
SELECT week_start, CAST(SUM(g) AS DOUBLE) gross_revenue, CAST(SUM(f) AS DOUBLE) refunded,
  CAST(SUM(g) - SUM(f) AS DOUBLE) net_revenue, CAST(SUM(n) AS BIGINT) refunds
FROM u GROUP BY week_start ORDER BY week_start"""
)

TOP_ITEMS_SQL = (
    "WITH "
    + KEPT_TRANSACTIONS_CTE
    + """,
k AS (SELECT row_number() OVER () tx, items FROM kept),
e AS (SELECT tx, UNNEST(items) it FROM k),
agg AS (
  SELECT it.item_id item_id, CAST(SUM(COALESCE(it.quantity, 0)) AS BIGINT) units,
    CAST(SUM(COALESCE(it.price, 0) * COALESCE(it.quantity, 0)) AS DOUBLE) item_revenue,
    CAST(COUNT(DISTINCT tx) AS BIGINT) transactions
  FROM e WHERE it.item_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY item_revenue DESC, item_id) AS BIGINT) rank, item_id, units, item_revenue,
  transactions
FROM agg ORDER BY rank LIMIT 20"""
)

REVENUE_BY_COUNTRY_SQL = (
    "WITH "
    + KEPT_TRANSACTIONS_CTE
    + """,
u AS (SELECT geo.country country, CAST(COUNT(DISTINCT user_pseudo_id) AS BIGINT) users FROM web_events GROUP BY 1),
t AS (SELECT country, CAST(COUNT(*) AS BIGINT) n, SUM(COALESCE(revenue, 0)) r FROM kept GROUP BY 1)
SELECT u.country, u.users, COALESCE(t.n, 0) transactions, CAST(COALESCE(t.r, 0) AS DOUBLE) revenue
FROM u LEFT JOIN t ON u.country IS NOT DISTINCT FROM t.country"""
)

FIRST_TOUCH_CHANNEL_SQL = (
    "WITH "
    + KEPT_TRANSACTIONS_CTE
    + """,
f AS (
  SELECT user_pseudo_id, (min(struct_pack(t := event_timestamp, sn := traffic_source.source IS NULL,
      s := traffic_source.source, mn := traffic_source.medium IS NULL, m := traffic_source.medium))) x
  FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1
),
rules AS (
  SELECT lower(trim(source)) src, lower(trim(medium)) med, arg_min(channel_group, rule_id) channel_group
  FROM channel_groups GROUP BY 1, 2
),
lab AS (
  SELECT f.user_pseudo_id, COALESCE(r.channel_group, 'Unassigned') channel_group FROM f
  LEFT JOIN rules r ON lower(trim(f.x.s)) = r.src AND lower(trim(f.x.m)) = r.med
),
b AS (SELECT user_pseudo_id, COUNT(*) n, SUM(COALESCE(revenue, 0)) r FROM kept
      WHERE user_pseudo_id IS NOT NULL GROUP BY 1)
SELECT channel_group, CAST(COUNT(*) AS BIGINT) users, CAST(COUNT(b.n) AS BIGINT) buyers,
  CAST(COALESCE(SUM(b.r), 0) AS DOUBLE) revenue, CAST(COALESCE(SUM(b.r), 0) AS DOUBLE) / COUNT(*) revenue_per_user
FROM lab LEFT JOIN b USING (user_pseudo_id) GROUP BY channel_group"""
)

ITEM_CATEGORY_REVENUE_SQL = (
    "WITH "
    + KEPT_TRANSACTIONS_CTE
    + """,
k AS (SELECT row_number() OVER () tx, date_trunc('week', event_date)::DATE week_start, items FROM kept),
e AS (SELECT tx, week_start, UNNEST(items) it FROM k)
SELECT week_start, it.item_category item_category, CAST(SUM(COALESCE(it.quantity, 0)) AS BIGINT) units,
  CAST(SUM(COALESCE(it.price, 0) * COALESCE(it.quantity, 0)) AS DOUBLE) item_revenue,
  CAST(COUNT(DISTINCT tx) AS BIGINT) transactions
FROM e GROUP BY 1, 2 ORDER BY week_start, item_category NULLS LAST"""
)

WEEKLY_REVENUE_BY_MEDIUM_SQL = (
    "WITH "
    + KEPT_TRANSACTIONS_CTE
    + """SELECT date_trunc('week', event_date)::DATE week_start, lower(trim(med)) traffic_medium, CAST(COUNT(*) AS BIGINT) transactions,
  CAST(SUM(COALESCE(revenue, 0)) AS DOUBLE) revenue, CAST(COUNT(DISTINCT user_pseudo_id) AS BIGINT) purchasers
FROM kept GROUP BY 1, 2 ORDER BY week_start, traffic_medium NULLS LAST"""
)

REPEAT_PURCHASE_INTERVAL_SQL = (
    "WITH "
    + KEPT_TRANSACTIONS_CTE
    + """,
b AS (SELECT user_pseudo_id, ts, row_number() OVER (PARTITION BY user_pseudo_id ORDER BY ts) rn
      FROM kept WHERE user_pseudo_id IS NOT NULL),
f AS (SELECT user_pseudo_id, CAST(make_timestamp(MAX(CASE WHEN rn = 1 THEN ts END)) AS DATE) d1,
        CAST(make_timestamp(MAX(CASE WHEN rn = 2 THEN ts END)) AS DATE) d2
      FROM b GROUP BY 1)
SELECT date_trunc('week', d1)::DATE cohort_week, CAST(COUNT(*) AS BIGINT) buyers, CAST(COUNT(d2) AS BIGINT) repeat_buyers,
  round(COUNT(d2) / COUNT(*), 4) repeat_rate, AVG(datediff('day', d1, d2)) avg_days_to_second
FROM f GROUP BY 1 ORDER BY 1"""
)

RETURNING_BUYER_SHARE_SQL = (
    "WITH "
    + KEPT_TRANSACTIONS_CTE
    + """,
b AS (SELECT event_date, EXISTS (SELECT 1 FROM kept e WHERE e.user_pseudo_id = k.user_pseudo_id AND e.ts < k.ts) again
      FROM kept k WHERE user_pseudo_id IS NOT NULL)
SELECT date_trunc('week', event_date)::DATE week_start, COUNT(*) FILTER (NOT again), COUNT(*) FILTER (again),
  (COUNT(*) FILTER (again)) / COUNT(*)
FROM b GROUP BY 1 ORDER BY 1"""
)

REFUND_RATE_BY_ITEM_CATEGORY_SQL = (
    "WITH "
    + KEPT_TRANSACTIONS_CTE
    + """,
r AS (SELECT DISTINCT * FROM web_events WHERE event_name = 'refund' AND ecommerce.refund_value IS NOT NULL),
rk AS (SELECT row_number() OVER () rid, date_trunc('month', CAST(make_timestamp(event_timestamp) AS DATE))::DATE m, items
       FROM r),
ri AS (SELECT rid, m, UNNEST(items) it FROM rk),
ki AS (SELECT date_trunc('month', event_date)::DATE m, UNNEST(items) it FROM kept),
u AS (
  SELECT m, it.item_category c, COALESCE(it.price, 0) * COALESCE(it.quantity, 0) b, 0.0 f, NULL::BIGINT rid FROM ki
  UNION ALL
  SELECT m, it.item_category, 0.0, COALESCE(it.price, 0) * COALESCE(it.quantity, 0), rid FROM ri
)
SELECT m AS "month", c AS item_category, CAST(SUM(b) AS DOUBLE) purchased_revenue, CAST(SUM(f) AS DOUBLE) refunded_value,
  CAST(COUNT(DISTINCT rid) AS BIGINT) refunds,
  CASE WHEN SUM(b) = 0 THEN NULL ELSE round(SUM(f) / SUM(b), 4) END refund_rate
FROM u GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST"""
)
