"""DuckDB reference SQL for the stateful processing queries."""

from millrace.plans.shared_sql import SALES, WINDOWED

_TICKS = f"""
WITH {SALES}, {WINDOWED},
ticks AS (
    SELECT partition_no, seq AS tick_seq, stream_time_ms AS tick_ms
    FROM timed
    QUALIFY stream_time_ms // 30000 IS DISTINCT FROM
            lag(stream_time_ms // 30000) OVER (PARTITION BY partition_no ORDER BY seq)
),
running AS (
    SELECT partition_no, record_key, seq,
           sum(price) OVER (PARTITION BY partition_no, record_key ORDER BY seq) AS total
    FROM sales
)"""

PERIODIC_PRICE_TOTALS = f"""{_TICKS},
products AS (SELECT DISTINCT partition_no, record_key FROM sales),
asked AS (SELECT * FROM ticks JOIN products USING (partition_no))
SELECT tick_seq, asked.record_key, asked.partition_no, tick_ms, total
FROM asked
ASOF JOIN running ON asked.partition_no = running.partition_no
                 AND asked.record_key = running.record_key AND tick_seq >= seq
"""

PERIODIC_SNAPSHOT = PERIODIC_PRICE_TOTALS

PERIODIC_CHANGED_TOTALS = f"""{_TICKS}
SELECT tick_seq, record_key, running.partition_no, tick_ms, arg_max(total, seq) AS total
FROM running
ASOF JOIN ticks ON running.partition_no = ticks.partition_no AND seq <= tick_seq
GROUP BY ALL
"""

IDLE_PRODUCT_ALERTS = f"""
WITH {SALES}, {WINDOWED},
arming AS (
    SELECT partition_no, record_key, seq, ts_ms + 3600000 AS due_ms
    FROM sales
    QUALIFY coalesce(ts_ms > max(ts_ms) OVER (
        PARTITION BY partition_no, record_key ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
),
timers AS (
    SELECT *, lead(seq) OVER (PARTITION BY partition_no, record_key ORDER BY seq) AS replaced_seq
    FROM arming
),
advances AS (SELECT partition_no, stream_time_ms, min(seq) AS reached_seq FROM timed GROUP BY ALL)
SELECT timers.partition_no, record_key, due_ms, greatest(seq, reached_seq) AS fired_seq
FROM timers
ASOF JOIN advances ON timers.partition_no = advances.partition_no AND due_ms <= stream_time_ms
WHERE replaced_seq IS NULL OR reached_seq < replaced_seq
"""

CUSTOM_FOLD = f"""
WITH {SALES},
lists AS (SELECT record_key, list(price ORDER BY seq) AS prices FROM sales GROUP BY ALL)
SELECT record_key, len(prices) AS n_orders,
       list_reduce(prices, lambda so_far, price: so_far + price, 0.0::DOUBLE) AS total,
       list_reduce(prices, lambda so_far, price: (so_far + price) / 2, 0.0::DOUBLE)
           AS smoothed_price
FROM lists
"""
