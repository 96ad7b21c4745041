"""Common table expressions (CTEs) shared by the plans' `sql` modules."""

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
CLOSES_AFTER_MS = 3_900_000

SALES = """
sales AS (
    SELECT seq, partition_no, record_key, epoch_ms(ts) AS ts_ms,
           coalesce(payload.price, 0.0) AS price, payload
    FROM electronic_orders
    WHERE record_key IS NOT NULL AND payload IS NOT NULL
)"""

# Requires a preceding CTE named `sales`.
WINDOWED = f"""
timed AS (
    SELECT *, ts_ms - ts_ms % {HOUR_MS} AS window_start_ms,
           max(ts_ms) OVER (PARTITION BY partition_no ORDER BY seq) AS stream_time_ms,
           max(ts_ms) OVER (PARTITION BY partition_no) AS final_time_ms
    FROM sales
),
windowed AS (
    SELECT *, window_start_ms + {CLOSES_AFTER_MS} <= stream_time_ms AS is_late,
           window_start_ms + {CLOSES_AFTER_MS} <= final_time_ms AS is_closed
    FROM timed
),
final_totals AS (
    SELECT partition_no, record_key, window_start_ms,
           window_start_ms + {HOUR_MS} AS window_end_ms, sum(price) AS total
    FROM windowed
    WHERE is_closed AND NOT is_late
    GROUP BY ALL
)"""

LATEST_MESSAGES = """
latest_messages AS (
    SELECT * FROM order_messages
    WHERE record_key IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY record_key)
)"""
