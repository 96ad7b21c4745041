"""DuckDB reference SQL for the expected results of the log maintenance queries."""

from millrace.plans.shared_sql import DAY_MS, LATEST_MESSAGES

_HEADERS = """
headers AS (
    SELECT 'order_messages' AS source_table, * EXCLUDE (payload) FROM order_messages
    UNION ALL SELECT 'electronic_orders', * EXCLUDE (payload) FROM electronic_orders
    UNION ALL SELECT 'user_electronic_orders', * EXCLUDE (payload) FROM user_electronic_orders
    UNION ALL SELECT 'appliance_orders', * EXCLUDE (payload) FROM appliance_orders
    UNION ALL SELECT 'user_updates', * EXCLUDE (payload) FROM user_updates
)"""

SCHEMA_DEFAULTS = """
SELECT DISTINCT submission_no, coalesce(s.price, 0.0) AS price, s.price IS NULL AS price_defaulted,
       concat_ws(',', CASE WHEN order_id IS NULL THEN 'order_id' END,
                      CASE WHEN electronic_id IS NULL THEN 'electronic_id' END,
                      CASE WHEN user_id IS NULL THEN 'user_id' END,
                      CASE WHEN time_ms IS NULL THEN 'time_ms' END) AS missing_fields,
       missing_fields = '' AS accepted
FROM order_submissions AS s
"""

LOG_REPLAY = f"""
WITH {_HEADERS}, cut AS (
    SELECT *, 8 * (row_number() OVER (PARTITION BY source_table ORDER BY seq) - 1)
              // count(*) OVER (PARTITION BY source_table) AS segment
    FROM headers
)
SELECT source_table, segment::INT AS segment_no, count(*) AS n_records, min(seq) AS min_seq,
       max(seq) AS max_seq,
       max(max(epoch_ms(ts))) OVER (PARTITION BY source_table ORDER BY segment) AS stream_time_ms
FROM cut
GROUP BY source_table, segment
"""

RECORD_VALIDATION = """
WITH records AS (
    SELECT 'electronic_orders' AS source_table, seq, record_key, payload IS NULL AS is_null,
           payload.order_id, payload.electronic_id AS product, payload.user_id, payload.time,
           payload.electronic_id AS own_key
    FROM electronic_orders
    UNION ALL
    SELECT 'user_electronic_orders', seq, record_key, payload IS NULL, payload.order_id,
           payload.electronic_id, payload.user_id, payload.time, payload.user_id
    FROM user_electronic_orders
    UNION ALL
    SELECT 'appliance_orders', seq, record_key, payload IS NULL, payload.order_id,
           payload.appliance_id, payload.user_id, payload.time, payload.user_id
    FROM appliance_orders
)
SELECT source_table, seq, 'null_key' AS problem FROM records WHERE record_key IS NULL
UNION ALL SELECT source_table, seq, 'null_payload' FROM records WHERE is_null
UNION ALL SELECT source_table, seq, 'negative_time' FROM records WHERE time < 0
UNION ALL SELECT source_table, seq, 'key_mismatch' FROM records WHERE record_key <> own_key
UNION ALL
SELECT source_table, seq, 'missing_field'
FROM records
WHERE NOT is_null AND (order_id IS NULL OR product IS NULL OR user_id IS NULL OR time IS NULL)
"""

RESENT_ORDER_REMOVAL = """
SELECT seq, record_key, epoch_ms(ts) AS ts_ms, payload.order_id, payload.price
FROM electronic_orders
QUALIFY seq = min(seq) OVER (PARTITION BY record_key, ts, payload)
"""

CHANGELOG_COMPACTION = f"""
WITH {LATEST_MESSAGES}
SELECT record_key, seq, partition_no, epoch_ms(ts) AS ts_ms, payload
FROM latest_messages
WHERE payload IS NOT NULL OR epoch_ms(ts) + {DAY_MS} >= (
    SELECT max(epoch_ms(ts)) FROM order_messages WHERE record_key IS NOT NULL
)
"""

COALESCED_UPDATES = """
SELECT record_key, epoch_ms(ts) // 2000 * 2000 AS interval_start_ms,
       count(*) OVER same_interval AS n_updates, seq, payload
FROM order_messages
WHERE record_key IS NOT NULL
WINDOW same_interval AS (PARTITION BY record_key, epoch_ms(ts) // 2000)
QUALIFY seq = max(seq) OVER same_interval
"""

PARTITION_PROGRESS = f"""
WITH {_HEADERS},
measured AS (
    SELECT *, max(ts) OVER (PARTITION BY source_table, partition_no ORDER BY seq) AS stream_time,
           max(ts) OVER (PARTITION BY source_table) AS newest,
           count(record_key) OVER (PARTITION BY source_table, partition_no, record_key) AS n_of_key
    FROM headers
)
SELECT source_table, partition_no, count(*) AS n_records, count(DISTINCT record_key) AS n_keys,
       max(n_of_key) AS top_key_records, max(seq) AS last_seq, epoch_ms(max(ts)) AS stream_time_ms,
       epoch_ms(max(newest)) - epoch_ms(max(ts)) AS behind_ms,
       count(*) FILTER (ts < stream_time) AS n_out_of_order
FROM measured
GROUP BY source_table, partition_no
"""

COPARTITION_CHECK = f"""
WITH {_HEADERS},
counts AS (
    SELECT record_key, partition_no, count(*) AS n
    FROM headers
    WHERE source_table IN ('appliance_orders', 'user_electronic_orders', 'user_updates')
      AND record_key IS NOT NULL
    GROUP BY ALL
)
SELECT record_key, count(*) AS n_partitions,
       first(partition_no ORDER BY n DESC, partition_no) AS main_partition,
       (sum(n) - max(n))::BIGINT AS n_stray
FROM counts
GROUP BY record_key
HAVING n_partitions > 1
"""

STREAM_SOURCE = """
SELECT seq, partition_no, record_key, epoch_ms(ts) AS ts_ms, payload.* FROM appliance_orders
"""

STREAM_SINK = """
SELECT seq, partition_no, record_key, epoch_ms(ts) AS ts_ms, payload FROM order_messages
"""

PROCESSING_TIME = """
SELECT partition_no, 1710000000000 AS clock_ms, 1710000000000 - epoch_ms(max(ts)) AS behind_ms
FROM electronic_orders
GROUP BY partition_no
"""

RECORD_FIELDS = """
SELECT seq, payload.order_id, payload.electronic_id, record_key AS user_id,
       coalesce(payload.price, 0.0) AS price, payload.time
FROM user_electronic_orders
WHERE record_key IS NOT NULL AND payload IS NOT NULL
"""
