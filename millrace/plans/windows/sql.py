"""DuckDB reference SQL for the windowed aggregation queries."""

from millrace.plans.shared_sql import CLOSES_AFTER_MS, DAY_MS, HOUR_MS, SALES, WINDOWED

_SALES_ON_PAYLOAD_TIME = """
sales AS (
    SELECT seq, partition_no, record_key, payload.time AS ts_ms,
           coalesce(payload.price, 0.0) AS price
    FROM electronic_orders
    WHERE record_key IS NOT NULL AND payload.time >= 0
)"""

HOURLY_TOTALS = f"WITH {SALES}, {WINDOWED} SELECT * FROM final_totals"

EMIT_ON_CLOSE = HOURLY_TOTALS

HOURLY_TOTALS_PAYLOAD_TIME = (
    f"WITH {_SALES_ON_PAYLOAD_TIME}, {WINDOWED} SELECT * FROM final_totals"
)

HOURLY_TOTAL_UPDATES = f"""
WITH {SALES}, {WINDOWED}
SELECT seq, partition_no, record_key, window_start_ms,
       sum(price) OVER (PARTITION BY partition_no, record_key, window_start_ms ORDER BY seq)
           AS total
FROM windowed
WHERE NOT is_late
"""

DAILY_TOTALS_ROLLUP = f"""
WITH {SALES}, {WINDOWED}
SELECT record_key, window_start_ms - window_start_ms % {DAY_MS} AS day_start_ms,
       count(*) AS n_windows, sum(total) AS total, max(total) AS peak_total
FROM final_totals
GROUP BY ALL
"""

HOPPING_TOTALS = f"""
WITH {SALES},
hops AS (SELECT *, unnest([0, 1, 2, 3]) AS quarters_back FROM sales)
SELECT record_key, (ts_ms // 900000 - quarters_back) * 900000 AS window_start_ms,
       count(*) AS n_orders, sum(price) AS total
FROM hops
GROUP BY ALL
"""

TOP_PRODUCTS_PER_HOUR = f"""
WITH {SALES}, {WINDOWED},
totals AS (
    SELECT window_start_ms, record_key, round(sum(price), 2) AS total FROM windowed GROUP BY ALL
)
SELECT window_start_ms,
       row_number() OVER (PARTITION BY window_start_ms ORDER BY total DESC, record_key)::INT
           AS place,
       record_key, total
FROM totals
QUALIFY place <= 10
"""

WINDOWED_AGGREGATE = f"""
WITH {SALES}, {WINDOWED}
SELECT record_key, window_start_ms, window_start_ms + {HOUR_MS} AS window_end_ms,
       count(*) AS n_orders, sum(price) AS total
FROM windowed
GROUP BY ALL
"""

TRAILING_HOUR_TOTALS = f"""
WITH {SALES}
SELECT seq, record_key, count(*) OVER last_hour AS n_orders, sum(price) OVER last_hour AS total
FROM sales
WINDOW last_hour AS (
    PARTITION BY record_key ORDER BY ts_ms RANGE BETWEEN {HOUR_MS - 1} PRECEDING AND CURRENT ROW
)
"""

HOURLY_CLOSING_TOTALS = f"""
WITH hours AS ({WINDOWED_AGGREGATE}),
snapshots AS (SELECT DISTINCT window_end_ms AS snapshot_ms FROM hours)
SELECT snapshot_ms, record_key, sum(n_orders)::BIGINT AS n_orders, sum(total) AS total
FROM snapshots JOIN hours ON window_end_ms <= snapshot_ms
GROUP BY ALL
"""

RECORD_TIME = f"""
WITH {SALES}, {WINDOWED}
SELECT seq, partition_no, ts_ms, stream_time_ms FROM windowed
"""

PAYLOAD_TIME = f"""
WITH {_SALES_ON_PAYLOAD_TIME}, {WINDOWED}
SELECT seq, partition_no, ts_ms, stream_time_ms FROM windowed
"""

TUMBLING_WINDOW = f"""
WITH {SALES}, {WINDOWED}
SELECT seq, record_key, window_start_ms, is_late FROM windowed
"""

WINDOW_BOUNDS = f"""
WITH {SALES}, {WINDOWED}
SELECT DISTINCT record_key, window_start_ms, window_start_ms + {HOUR_MS} AS window_end_ms,
       window_start_ms + {CLOSES_AFTER_MS} AS closes_at_ms
FROM windowed
"""
