"""Reference SQL (DuckDB dialect) for products, pages, engagement, duration and closed funnels."""

from shopsight.operators.sessions_sql import flat_events_cte

_KEYED_WITH_RAW = flat_events_cte(
    extra=""",
    items, event_params,
    list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location"""
)

ITEM_FUNNEL_SQL = (
    "WITH "
    + _KEYED_WITH_RAW
    + """,
e AS (SELECT unique_session_id, event_name, UNNEST(items) it FROM events
      WHERE unique_session_id IS NOT NULL AND event_name IN ('view_item', 'add_to_cart', 'purchase')),
x AS (SELECT unique_session_id, event_name, it.item_id item_id, it.item_name item_name FROM e
      WHERE it.item_id IS NOT NULL),
c AS (SELECT item_id,
        CAST(COUNT(DISTINCT CASE WHEN event_name = 'view_item' THEN unique_session_id END) AS BIGINT) viewed,
        CAST(COUNT(DISTINCT CASE WHEN event_name = 'add_to_cart' THEN unique_session_id END) AS BIGINT) carted,
        CAST(COUNT(DISTINCT CASE WHEN event_name = 'purchase' THEN unique_session_id END) AS BIGINT) purchased
      FROM x GROUP BY 1),
nm AS (SELECT item_id, item_name, COUNT(*) n FROM x GROUP BY 1, 2),
best AS (SELECT item_id, item_name FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY n DESC, item_name NULLS LAST) rn FROM nm) WHERE rn = 1)
SELECT c.item_id, best.item_name, viewed, carted, purchased, CAST(purchased AS DOUBLE) / NULLIF(viewed, 0) purchase_rate
FROM c JOIN best USING (item_id)"""
)

PAGE_VIEWS_SQL = (
    "WITH "
    + _KEYED_WITH_RAW
    + """,
v AS (SELECT regexp_extract(page_location, '^[^?#]*', 0) page, user_pseudo_id, unique_session_id
      FROM events WHERE event_name = 'page_view')
SELECT page, CAST(COUNT(*) AS BIGINT) views, CAST(COUNT(DISTINCT user_pseudo_id) AS BIGINT) viewers,
  CAST(COUNT(DISTINCT unique_session_id) AS BIGINT) sessions
FROM v GROUP BY page"""
)

_SESSION_DEVICE_CTE = """,
sd AS (
  SELECT unique_session_id, device_category FROM (
    SELECT unique_session_id, device_category,
      row_number() OVER (PARTITION BY unique_session_id ORDER BY COUNT(*) DESC, device_category NULLS LAST) rn
    FROM events WHERE unique_session_id IS NOT NULL GROUP BY 1, 2)
  WHERE rn = 1
)"""

ENGAGEMENT_SQL = (
    "WITH "
    + _KEYED_WITH_RAW
    + _SESSION_DEVICE_CTE
    + """,
s AS (
  SELECT unique_session_id,
    MAX(CASE WHEN len(list_filter(event_params, lambda p: p.key = 'session_engaged'
                                  AND p.value.string_value = '1')) > 0 THEN 1 ELSE 0 END) engaged,
    SUM(COALESCE(list_sum(list_transform(list_filter(event_params, lambda p: p.key = 'engagement_time_msec'),
                                         lambda p: COALESCE(p.value.int_value, 0))), 0)) msec
  FROM events WHERE unique_session_id IS NOT NULL GROUP BY 1
)
SELECT sd.device_category, CAST(COUNT(*) AS BIGINT) sessions, CAST(SUM(engaged) AS BIGINT) engaged_sessions,
  SUM(engaged) / COUNT(*) engaged_rate, AVG(msec) / 1000.0 avg_engagement_seconds
FROM s JOIN sd USING (unique_session_id) GROUP BY 1"""
)

SESSION_DURATION_SQL = (
    "WITH "
    + _KEYED_WITH_RAW
    + _SESSION_DEVICE_CTE
    + """,
s AS (SELECT unique_session_id, (MAX(ts_us) - MIN(ts_us)) / 1e6 d, COUNT(*) n
      FROM events WHERE unique_session_id IS NOT NULL GROUP BY 1),
j AS (SELECT sd.device_category, d, n,
        row_number() OVER (PARTITION BY sd.device_category ORDER BY d) r,
        COUNT(*) OVER (PARTITION BY sd.device_category) c
      FROM s JOIN sd USING (unique_session_id))
SELECT device_category, CAST(COUNT(*) AS BIGINT) sessions, AVG(d) avg_duration_seconds,
  MAX(CASE WHEN r = CAST(ceil(c / 2.0) AS BIGINT) THEN d END) median_duration_seconds, AVG(n) avg_events
FROM j GROUP BY 1"""
)

ORDERED_FUNNEL_SQL = (
    "WITH "
    + _KEYED_WITH_RAW
    + """,
k AS (SELECT unique_session_id u, event_name e, ts_us t FROM events WHERE unique_session_id IS NOT NULL),
s1 AS (SELECT u, MIN(t) t FROM k WHERE e = 'session_start' GROUP BY u),
s2 AS (SELECT k.u, MIN(k.t) t FROM k JOIN s1 ON k.u = s1.u AND k.t >= s1.t WHERE e = 'view_item' GROUP BY k.u),
s3 AS (SELECT k.u, MIN(k.t) t FROM k JOIN s2 ON k.u = s2.u AND k.t >= s2.t WHERE e = 'add_to_cart' GROUP BY k.u),
s4 AS (SELECT k.u, MIN(k.t) t FROM k JOIN s3 ON k.u = s3.u AND k.t >= s3.t WHERE e = 'begin_checkout' GROUP BY k.u),
s5 AS (SELECT k.u, MIN(k.t) t FROM k JOIN s4 ON k.u = s4.u AND k.t >= s4.t WHERE e = 'purchase' GROUP BY k.u),
c AS (SELECT (SELECT COUNT(*) FROM s1) a, (SELECT COUNT(*) FROM s2) b, (SELECT COUNT(*) FROM s3) c3,
        (SELECT COUNT(*) FROM s4) d, (SELECT COUNT(*) FROM s5) f)
SELECT funnel_stage, sessions, conversion_rate FROM (
  SELECT 1 o, 'session_start' funnel_stage, CAST(a AS BIGINT) sessions, 1.0::DOUBLE conversion_rate FROM c
  UNION ALL SELECT 2, 'view_item', b, round(b::DOUBLE / NULLIF(a, 0) * 100) / 100 FROM c
  UNION ALL SELECT 3, 'add_to_cart', c3, round(c3::DOUBLE / NULLIF(b, 0) * 100) / 100 FROM c
  UNION ALL SELECT 4, 'begin_checkout', d, round(d::DOUBLE / NULLIF(c3, 0) * 100) / 100 FROM c
  UNION ALL SELECT 5, 'purchase', f, round(f::DOUBLE / NULLIF(d, 0) * 100) / 100 FROM c
) ORDER BY o"""
)

LANDING_PAGE_FUNNEL_SQL = (
    "WITH "
    + _KEYED_WITH_RAW
    + """,
s AS (
  SELECT unique_session_id,
    (min(CASE WHEN event_name = 'page_view' THEN struct_pack(t := ts_us,
        n := regexp_extract(page_location, '^[^?#]*', 0) IS NULL,
        p := regexp_extract(page_location, '^[^?#]*', 0)) END)).p landing_page,
    MAX(CASE WHEN event_name = 'view_item' THEN 1 ELSE 0 END) v, MAX(CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE 0 END) c,
    MAX(CASE WHEN event_name = 'begin_checkout' THEN 1 ELSE 0 END) b, MAX(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) p
  FROM events WHERE unique_session_id IS NOT NULL GROUP BY 1
)
SELECT landing_page, CAST(COUNT(*) AS BIGINT) sessions, CAST(SUM(v) AS BIGINT) sessions_with_product_view,
  CAST(SUM(c) AS BIGINT) sessions_with_cart, CAST(SUM(b) AS BIGINT) sessions_with_checkout,
  CAST(SUM(p) AS BIGINT) sessions_with_purchase, round(SUM(p) / COUNT(*) * 10000) / 10000 purchase_rate
FROM s GROUP BY 1"""
)

CHECKOUT_ABANDONMENT_SQL = (
    "WITH "
    + _KEYED_WITH_RAW
    + _SESSION_DEVICE_CTE
    + """,
s AS (
  SELECT unique_session_id, MIN(ts_us) first_us,
    MAX(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) purchased
  FROM events WHERE unique_session_id IS NOT NULL GROUP BY 1
  HAVING MAX(CASE WHEN event_name = 'begin_checkout' THEN 1 ELSE 0 END) = 1
)
SELECT sd.device_category, date_trunc('week', CAST(make_timestamp(first_us) AS DATE))::DATE week_start,
  CAST(COUNT(*) AS BIGINT) checkout_sessions, CAST(SUM(1 - purchased) AS BIGINT) abandoned_sessions,
  round(SUM(1 - purchased) / COUNT(*), 4) abandonment_rate
FROM s JOIN sd USING (unique_session_id) GROUP BY 1, 2"""
)

CART_TO_PURCHASE_LATENCY_SQL = (
    "WITH "
    + _KEYED_WITH_RAW
    + _SESSION_DEVICE_CTE
    + """,
c AS (SELECT unique_session_id, MIN(ts_us) cart_us FROM events
      WHERE unique_session_id IS NOT NULL AND event_name = 'add_to_cart' GROUP BY 1),
p AS (SELECT c.unique_session_id, MIN(e.ts_us) - c.cart_us lat FROM c
      JOIN events e ON e.unique_session_id = c.unique_session_id AND e.event_name = 'purchase' AND e.ts_us >= c.cart_us
      GROUP BY c.unique_session_id, c.cart_us),
j AS (SELECT sd.device_category, p.lat FROM c JOIN sd USING (unique_session_id) LEFT JOIN p USING (unique_session_id)),
r AS (SELECT device_category, lat,
        row_number() OVER (PARTITION BY device_category ORDER BY lat) rk,
        COUNT(lat) OVER (PARTITION BY device_category) n
      FROM j WHERE lat IS NOT NULL)
SELECT j.device_category, CAST(COUNT(*) AS BIGINT) cart_sessions, CAST(COUNT(j.lat) AS BIGINT) converted_sessions,
  AVG(j.lat) / 60000000.0 avg_minutes,
  (SELECT MAX(lat) FROM r WHERE r.device_category IS NOT DISTINCT FROM j.device_category
     AND rk = CAST(ceil(n / 2.0) AS BIGINT)) / 60000000.0 median_minutes,
  MAX(j.lat) / 60000000.0 max_minutes
FROM j GROUP BY 1"""
)

DEVICE_SWITCH_SQL = (
    "WITH "
    + _KEYED_WITH_RAW
    + """,
s AS (SELECT unique_session_id, MIN(ts_us) first_us, COUNT(DISTINCT device_category) devices
      FROM events WHERE unique_session_id IS NOT NULL GROUP BY 1)
SELECT date_trunc('week', CAST(make_timestamp(first_us) AS DATE))::DATE week_start, CAST(COUNT(*) AS BIGINT) sessions,
  CAST(SUM(CASE WHEN devices >= 2 THEN 1 ELSE 0 END) AS BIGINT) multi_device_sessions,
  round(SUM(CASE WHEN devices >= 2 THEN 1 ELSE 0 END) / COUNT(*), 4) switch_rate
FROM s GROUP BY 1 ORDER BY 1"""
)

SEARCH_TO_PURCHASE_SQL = (
    "WITH "
    + _KEYED_WITH_RAW
    + """,
s AS (SELECT unique_session_id, MIN(ts_us) first_us,
        MAX(CASE WHEN event_name = 'view_search_results' THEN 1 ELSE 0 END) srch,
        MAX(CASE WHEN event_name = 'purchase' THEN 1 ELSE 0 END) buy
      FROM events WHERE unique_session_id IS NOT NULL GROUP BY 1),
w AS (SELECT date_trunc('week', CAST(make_timestamp(first_us) AS DATE))::DATE week_start,
        SUM(srch) ss, SUM(srch * buy) sp, SUM(1 - srch) os, SUM((1 - srch) * buy) op
      FROM s GROUP BY 1)
SELECT week_start, CAST(ss AS BIGINT) search_sessions, CAST(sp AS BIGINT) search_purchases,
  CASE WHEN ss = 0 THEN NULL ELSE round(sp / ss, 4) END search_purchase_rate,
  CAST(os AS BIGINT) other_sessions, CAST(op AS BIGINT) other_purchases,
  CASE WHEN os = 0 THEN NULL ELSE round(op / os, 4) END other_purchase_rate
FROM w ORDER BY 1"""
)

PROMOTION_CLICK_THROUGH_SQL = (
    "WITH "
    + _KEYED_WITH_RAW
    + """,
k AS (SELECT unique_session_id u, event_name e, ts_us t FROM events WHERE unique_session_id IS NOT NULL),
s AS (SELECT u, MIN(t) first_us, MAX(CASE WHEN e = 'view_promotion' THEN 1 ELSE 0 END) v,
        MIN(CASE WHEN e = 'select_promotion' THEN t END) c FROM k GROUP BY u),
f AS (SELECT s.u, s.first_us, s.v, s.c,
        CASE WHEN s.v = 1 AND s.c IS NOT NULL AND EXISTS (
          SELECT 1 FROM k WHERE k.u = s.u AND k.e = 'purchase' AND k.t >= s.c) THEN 1 ELSE 0 END p
      FROM s),
w AS (SELECT date_trunc('week', CAST(make_timestamp(first_us) AS DATE))::DATE week_start, SUM(v) vs,
        SUM(CASE WHEN v = 1 AND c IS NOT NULL THEN 1 ELSE 0 END) cs, SUM(p) ps FROM f GROUP BY 1)
SELECT week_start, CAST(vs AS BIGINT) promo_view_sessions, CAST(cs AS BIGINT) promo_click_sessions,
  CASE WHEN vs = 0 THEN NULL ELSE round(cs / vs, 4) END click_through_rate,
  CAST(ps AS BIGINT) purchase_after_click_sessions,
  CASE WHEN cs = 0 THEN NULL ELSE round(ps / cs, 4) END purchase_after_click_rate
FROM w ORDER BY 1"""
)

ITEM_CATEGORY_FUNNEL_SQL = (
    "WITH "
    + _KEYED_WITH_RAW
    + """,
e AS (SELECT unique_session_id u, event_name n, ts_us t, UNNEST(items) it FROM events
      WHERE unique_session_id IS NOT NULL AND event_name IN ('view_item', 'add_to_cart', 'purchase')),
s AS (SELECT u, it.item_category c, MIN(t) t0,
        MAX(CASE WHEN n = 'view_item' THEN 1 ELSE 0 END) v,
        MAX(CASE WHEN n = 'add_to_cart' THEN 1 ELSE 0 END) a,
        MAX(CASE WHEN n = 'purchase' THEN 1 ELSE 0 END) p
      FROM e GROUP BY u, c),
w AS (SELECT date_trunc('week', CAST(make_timestamp(t0) AS DATE))::DATE week_start, c, SUM(v) v, SUM(a) a, SUM(p) p
      FROM s GROUP BY 1, 2)
SELECT week_start, c AS item_category, CAST(v AS BIGINT) viewed_sessions, CAST(a AS BIGINT) carted_sessions,
  CAST(p AS BIGINT) purchased_sessions,
  CASE WHEN v = 0 THEN NULL ELSE round(a / v, 4) END view_to_cart_rate,
  CASE WHEN a = 0 THEN NULL ELSE round(p / a, 4) END cart_to_purchase_rate
FROM w ORDER BY 1, 2 NULLS LAST"""
)

FIRST_WEEK_ENGAGEMENT_SQL = (
    "WITH "
    + _KEYED_WITH_RAW
    + """,
e AS (SELECT user_pseudo_id, unique_session_id, event_date,
        COALESCE(list_sum(list_transform(list_filter(event_params, lambda p: p.key = 'engagement_time_msec'),
                                         lambda p: COALESCE(p.value.int_value, 0))), 0) msec
      FROM events WHERE user_pseudo_id IS NOT NULL),
f AS (SELECT user_pseudo_id, MIN(event_date) first_visit FROM e GROUP BY 1),
u AS (SELECT f.user_pseudo_id, f.first_visit, COUNT(DISTINCT e.unique_session_id) sessions, SUM(e.msec) msec
      FROM e JOIN f USING (user_pseudo_id) WHERE datediff('day', f.first_visit, e.event_date) <= 6
      GROUP BY 1, 2)
SELECT date_trunc('week', first_visit)::DATE cohort_week, CAST(COUNT(*) AS BIGINT) new_users,
  AVG(sessions) avg_sessions, AVG(msec) / 1000.0 avg_engaged_seconds
FROM u GROUP BY 1 ORDER BY 1"""
)
