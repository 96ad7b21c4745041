"""DuckDB reference SQL for the wire-format queries that require no decoding."""

from millrace.plans.shared_sql import DAY_MS

TOPIC_ARCHIVE = f"""
SELECT topic, epoch_ms(ts) - epoch_ms(ts) % {DAY_MS} AS day_start_ms, count(*) AS n_records,
       count(*) - count(value_bytes) AS n_null_values,
       coalesce(sum(octet_length(value_bytes)), 0)::BIGINT AS value_size,
       min(seq) AS min_seq, max(seq) AS max_seq
FROM (SELECT DISTINCT * FROM wire_records)
GROUP BY ALL
"""
