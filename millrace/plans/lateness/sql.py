"""DuckDB reference SQL for the lateness queries."""

from millrace.plans.shared_sql import CLOSES_AFTER_MS, HOUR_MS, SALES, WINDOWED

GRACE_LATE_DATA = f"""
WITH {SALES}, {WINDOWED}
SELECT seq, partition_no, record_key, window_start_ms, stream_time_ms,
       stream_time_ms - window_start_ms - {CLOSES_AFTER_MS} AS overdue_ms, price
FROM windowed
WHERE is_late
"""

LATE_TOTALS_MERGE = f"""
WITH {SALES}, {WINDOWED}
SELECT record_key, window_start_ms, count(*) FILTER (is_late) AS n_late,
       sum(price) FILTER (NOT is_late) AS total_before, sum(price) AS total_after
FROM windowed
GROUP BY ALL
HAVING n_late > 0
"""

GRACE_PERIOD_SIZING = f"""
WITH {SALES}, {WINDOWED},
graces AS (SELECT unnest([0, 1, 5, 15, 60, 240, 1440]) AS grace_minutes)
SELECT grace_minutes, count(seq) AS n_late, coalesce(sum(price), 0.0) AS late_total,
       count(DISTINCT (record_key, window_start_ms)) FILTER (seq IS NOT NULL) AS n_windows
FROM graces
LEFT JOIN windowed ON grace_minutes * 60000 <= stream_time_ms - window_start_ms - {HOUR_MS}
GROUP BY grace_minutes
"""

TOTALS_RECONCILIATION = f"""
WITH {SALES}, {WINDOWED}
SELECT record_key, sum(price) AS total,
       coalesce(sum(price) FILTER (NOT is_late AND is_closed), 0.0) AS published_total,
       coalesce(sum(price) FILTER (NOT is_late AND NOT is_closed), 0.0) AS pending_total,
       coalesce(sum(price) FILTER (is_late), 0.0) AS late_total
FROM windowed
GROUP BY ALL
"""

TIME_BASIS_COMPARISON = f"""
WITH {SALES},
placed AS (
    SELECT record_key, price, ts_ms - ts_ms % {HOUR_MS} AS by_record,
           payload.time - payload.time % {HOUR_MS} AS by_payload
    FROM sales
    WHERE payload.time >= 0
),
on_record AS (
    SELECT record_key, by_record AS window_start_ms, sum(price) AS total,
           count(*) FILTER (by_record <> by_payload) AS n_moved
    FROM placed GROUP BY ALL
),
on_payload AS (
    SELECT record_key, by_payload AS window_start_ms, sum(price) AS total,
           count(*) FILTER (by_record <> by_payload) AS n_moved
    FROM placed GROUP BY ALL
)
SELECT record_key, window_start_ms,
       coalesce(on_record.total, 0.0) AS record_time_total,
       coalesce(on_payload.total, 0.0) AS payload_time_total,
       coalesce(on_record.n_moved, 0) AS n_moved_out, coalesce(on_payload.n_moved, 0) AS n_moved_in
FROM on_record FULL JOIN on_payload USING (record_key, window_start_ms)
"""
