"""DuckDB reference SQL for the order message queries."""

from millrace.plans.shared_sql import HOUR_MS

_PARSED = """
WITH cut AS (
    SELECT *, epoch_ms(ts) AS ts_ms, starts_with(payload, 'orderNumber-') AS is_prefixed,
           regexp_replace(payload, '(?s)^.*?orderNumber-', '') AS rest,
           record_key IS NOT NULL AND seq = max(seq) OVER (PARTITION BY record_key) AS is_latest
    FROM order_messages
),
parsed AS (
    SELECT *, CASE WHEN is_prefixed AND regexp_full_match(rest, '[+-]?[0-9]+')
                   THEN try_cast(rest AS BIGINT) END AS number
    FROM cut
)"""

ORDER_SEPARATION = f"""{_PARSED}
SELECT seq, record_key, ts_ms, rest AS order_number FROM parsed WHERE number > 1000
"""

STREAM_PEEK = f"""{_PARSED}
SELECT stage, count(seq) AS n_records, count(seq) - count(record_key) AS n_null_keys
FROM (VALUES ('read'), ('prefixed'), ('numeric'), ('passed')) AS stages(stage)
LEFT JOIN parsed ON CASE stage WHEN 'read' THEN true
                               WHEN 'prefixed' THEN is_prefixed
                               WHEN 'numeric' THEN number IS NOT NULL
                               ELSE number > 1000 END
GROUP BY stage
"""

LATEST_ORDER_SEPARATION = f"""{_PARSED}
SELECT record_key, seq, ts_ms, rest AS order_number FROM parsed WHERE is_latest AND number > 1000
"""

QUALIFYING_KEY_COUNTS = f"""{_PARSED}
SELECT ts_ms - ts_ms % {HOUR_MS} AS hour_start_ms, count(*) AS n_keys,
       max(number) AS max_order_number
FROM parsed
WHERE is_latest AND number > 1000
GROUP BY ALL
"""

TABLE_TO_STREAM = f"""{_PARSED}
SELECT seq, record_key, ts_ms, CASE WHEN number > 1000 THEN rest END AS order_number
FROM parsed
WHERE record_key IS NOT NULL
"""

STREAM_FILTER = (
    f"{_PARSED} SELECT seq, record_key, payload FROM parsed WHERE is_prefixed"
)

STREAM_MAP_VALUES = f"{_PARSED} SELECT seq, record_key, rest AS payload FROM parsed"

TABLE_FILTER = f"""{_PARSED}
SELECT record_key, seq, payload FROM parsed WHERE is_latest AND is_prefixed
"""

TABLE_MAP_VALUES = f"""{_PARSED}
SELECT record_key, seq, rest AS payload FROM parsed WHERE is_latest AND rest IS NOT NULL
"""

STARTS_WITH = f"{_PARSED} SELECT seq, is_prefixed FROM parsed"

SUBSTRING_AFTER = f"{_PARSED} SELECT seq, rest FROM parsed"

TO_LONG = f"{_PARSED} SELECT seq, number AS order_number FROM parsed WHERE is_prefixed"

ABOVE_CUTOFF = f"""{_PARSED}
SELECT seq, number > 1000 AS is_above FROM parsed WHERE number IS NOT NULL
"""
