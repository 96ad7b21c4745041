"""DuckDB reference SQL for the all-time totals queries."""

from millrace.plans.shared_sql import DAY_MS, LATEST_MESSAGES, SALES

PRICE_TOTALS = f"""
WITH {SALES}
SELECT record_key, sum(price) AS total, max(seq) AS last_seq FROM sales GROUP BY ALL
"""

RUNNING_PRICE_TOTALS = f"""
WITH {SALES}
SELECT seq, record_key, sum(price) OVER (PARTITION BY record_key ORDER BY seq) AS total FROM sales
"""

RUNNING_AGGREGATE = RUNNING_PRICE_TOTALS

STREAM_MAP_REKEY = """
SELECT payload.user_id AS record_key, count(*) AS n_orders,
       sum(coalesce(payload.price, 0.0)) AS total
FROM electronic_orders
WHERE payload.user_id IS NOT NULL
GROUP BY payload.user_id
"""

KEYED_STATE = (
    f"WITH {SALES} SELECT record_key, sum(price) AS total FROM sales GROUP BY ALL"
)

STATE_SCAN = f"""
WITH {SALES}, {LATEST_MESSAGES}
SELECT 'totals' AS store_name, record_key, sum(price) AS total, NULL::VARCHAR AS text_value
FROM sales
GROUP BY record_key
UNION ALL
SELECT 'latest', record_key, NULL, payload FROM latest_messages WHERE payload IS NOT NULL
"""

INCREMENTAL_TOTALS_MERGE = f"""
WITH {SALES}
SELECT record_key, count(*) AS n_orders, sum(price) AS total,
       count(DISTINCT ts_ms // {DAY_MS}) AS n_days, max(ts_ms - ts_ms % {DAY_MS}) AS last_day_ms
FROM sales
GROUP BY ALL
"""

GROUP_BY_KEY = f"""
WITH {SALES}
SELECT record_key, count(*) AS n_orders, min(seq) AS first_seq, max(seq) AS last_seq
FROM sales
GROUP BY ALL
"""

KEYED_AGGREGATE = f"""
WITH {SALES}
SELECT record_key, count(*) AS n_orders, sum(price) AS total FROM sales GROUP BY ALL
"""

ADD_PRICE = f"""
WITH {SALES}
SELECT seq, record_key,
       coalesce(sum(price) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0)
           AS total_before,
       price, sum(price) OVER in_order AS total_after
FROM sales
WINDOW in_order AS (PARTITION BY record_key ORDER BY seq)
"""

NULL_DEFAULT = f"WITH {SALES} SELECT seq, record_key, price FROM sales"
