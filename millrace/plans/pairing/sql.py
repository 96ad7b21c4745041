"""DuckDB reference SQL defining the expected results of the order join queries."""

from millrace.plans.shared_sql import HOUR_MS

_PAIRS = """
appliances AS (
    SELECT seq, record_key, epoch_ms(ts) AS ts_ms, payload.order_id, payload.appliance_id
    FROM appliance_orders
    WHERE record_key IS NOT NULL AND payload IS NOT NULL
),
electronics AS (
    SELECT seq, record_key, epoch_ms(ts) AS ts_ms, payload.order_id, payload.electronic_id,
           coalesce(payload.price, 0.0) AS price
    FROM user_electronic_orders
    WHERE record_key IS NOT NULL AND payload IS NOT NULL
),
both_kinds AS (
    SELECT 'appliance' AS side, * FROM appliances
    UNION ALL BY NAME
    SELECT 'electronic' AS side, * FROM electronics
),
nearby AS (
    SELECT a.seq AS appliance_seq, e.seq AS electronic_seq, record_key,
           greatest(a.ts_ms, e.ts_ms) AS ts_ms, e.ts_ms - a.ts_ms AS gap_ms,
           appliance_id, electronic_id, price,
           e.order_id AS electronic_order_id, a.order_id AS appliance_order_id
    FROM appliances AS a JOIN electronics AS e USING (record_key)
    WHERE abs(e.ts_ms - a.ts_ms) <= 7200000
),
pairs AS (SELECT * FROM nearby WHERE abs(gap_ms) <= 1800000),
users AS (
    SELECT record_key AS user_key, seq AS user_seq, epoch_ms(ts) AS user_ms, payload.name,
           payload IS NOT NULL AS is_live
    FROM user_updates
    QUALIFY seq = max(seq) OVER (PARTITION BY record_key, ts)
),
pairs_with_users AS (
    SELECT pairs.*, name, is_live
    FROM pairs ASOF LEFT JOIN users ON record_key = user_key AND ts_ms >= user_ms
)"""

COMBINED_ORDERS = f"""
WITH {_PAIRS}
SELECT appliance_seq, electronic_seq, record_key, ts_ms, is_live IS TRUE AS has_user,
       CASE WHEN is_live THEN electronic_order_id END AS electronic_order_id,
       CASE WHEN is_live THEN appliance_order_id END AS appliance_order_id,
       CASE WHEN is_live THEN appliance_id END AS appliance_id,
       CASE WHEN is_live THEN coalesce(name, '') END AS user_name,
       CASE WHEN is_live THEN 1710000000000 END AS time_ms
FROM pairs_with_users
"""

JOIN_ENRICH = COMBINED_ORDERS

JOIN_COMBINE = f"""
WITH {_PAIRS}
SELECT appliance_seq, electronic_seq, record_key, ts_ms, electronic_order_id, appliance_order_id,
       appliance_id, '' AS user_name, 1710000000000 AS time_ms
FROM pairs
"""

INTERVAL_JOIN = f"""
WITH {_PAIRS}
SELECT * EXCLUDE (electronic_order_id, appliance_order_id) FROM pairs
"""

RECENT_ORDER_PAIRS = INTERVAL_JOIN

COMBINED_ORDERS_REPAIR = f"""
WITH {_PAIRS},
orphans AS (SELECT * EXCLUDE (name) FROM pairs_with_users WHERE is_live IS NOT TRUE),
live_users AS (SELECT * EXCLUDE (is_live) FROM users WHERE is_live)
SELECT appliance_seq, electronic_seq, record_key,
       CASE WHEN NOT is_live THEN 'deleted'
            WHEN record_key IN (SELECT user_key FROM users) THEN 'not_yet'
            ELSE 'unknown' END AS cause,
       user_seq AS repair_seq, name AS user_name
FROM orphans ASOF LEFT JOIN live_users ON record_key = user_key AND ts_ms < user_ms
"""

COMBINED_HOURLY_TOTALS = f"""
WITH {_PAIRS}
SELECT appliance_id, ts_ms - ts_ms % {HOUR_MS} AS window_start_ms, count(*) AS n_pairs,
       sum(price) AS total
FROM pairs
GROUP BY ALL
"""

USER_ORDER_SESSIONS = f"""
WITH {_PAIRS},
paused AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY record_key ORDER BY ts_ms) AS pause_ms
    FROM both_kinds
),
numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 1800000) OVER (PARTITION BY record_key ORDER BY ts_ms)
               AS session_no
    FROM paused
)
SELECT record_key, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms,
       count(*) FILTER (side = 'appliance') AS n_appliance,
       count(*) FILTER (side = 'electronic') AS n_electronic, coalesce(sum(price), 0.0) AS total
FROM numbered
GROUP BY record_key, session_no
"""

UNMATCHED_ORDERS = f"""
WITH {_PAIRS}
SELECT own.side, own.seq, own.record_key, own.order_id,
       min(abs(own.ts_ms - other.ts_ms)) AS nearest_gap_ms
FROM both_kinds AS own
LEFT JOIN both_kinds AS other ON own.record_key = other.record_key AND own.side <> other.side
GROUP BY ALL
HAVING nearest_gap_ms IS NULL OR nearest_gap_ms > 1800000
"""

APPLIANCE_ATTACH_RATES = f"""
WITH {_PAIRS},
counts AS (
    SELECT appliance_id, count(*) AS n_orders,
           count(*) FILTER (seq IN (SELECT appliance_seq FROM pairs)) AS n_paired
    FROM appliances
    GROUP BY appliance_id
),
attached AS (
    SELECT appliance_id, sum(price) AS total
    FROM (SELECT DISTINCT appliance_id, electronic_seq, price FROM pairs)
    GROUP BY appliance_id
)
SELECT counts.*, n_paired / n_orders AS attach_rate, coalesce(total, 0.0) AS attached_total
FROM counts LEFT JOIN attached ON counts.appliance_id IS NOT DISTINCT FROM attached.appliance_id
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_PAIRS},
counts AS (
    SELECT appliance_id, electronic_id, count(DISTINCT record_key) AS n_users
    FROM pairs
    WHERE appliance_id IS NOT NULL AND electronic_id IS NOT NULL
    GROUP BY ALL
)
SELECT appliance_id,
       row_number() OVER (PARTITION BY appliance_id ORDER BY n_users DESC, electronic_id)::INT
           AS place,
       electronic_id, n_users
FROM counts
QUALIFY place <= 5
"""

JOIN_WINDOW_SIZING = f"""
WITH {_PAIRS},
sizes AS (SELECT unnest([60, 300, 900, 1800, 3600, 7200]) AS window_seconds)
SELECT window_seconds, count(appliance_seq) AS n_pairs,
       count(DISTINCT appliance_seq) AS n_appliance_matched,
       count(DISTINCT electronic_seq) AS n_electronic_matched
FROM sizes LEFT JOIN nearby ON abs(gap_ms) <= window_seconds * 1000
GROUP BY window_seconds
"""
