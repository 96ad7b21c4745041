"""DuckDB reference SQL for the expected results of the user queries."""

from millrace.plans.shared_sql import DAY_MS

_USERS = """
updates AS (
    SELECT record_key, seq, epoch_ms(ts) AS ts_ms, payload.name AS user_name, payload.address,
           payload IS NOT NULL AS is_live
    FROM user_updates
    WHERE record_key IS NOT NULL
),
latest AS (SELECT * FROM updates QUALIFY seq = max(seq) OVER (PARTITION BY record_key)),
users AS (SELECT * EXCLUDE (is_live) FROM latest WHERE is_live),
untied AS (SELECT * FROM updates QUALIFY seq = max(seq) OVER (PARTITION BY record_key, ts_ms)),
versions AS (
    SELECT record_key, ts_ms AS valid_from_ms,
           lead(ts_ms) OVER (PARTITION BY record_key ORDER BY ts_ms) AS valid_to_ms,
           seq, user_name, address
    FROM untied
    QUALIFY is_live
)"""

TABLE_SOURCE = f"WITH {_USERS} SELECT * FROM users"

USER_HISTORY = f"WITH {_USERS} SELECT * FROM versions"

USER_TABLE_UPSERT = f"""
WITH {_USERS},
counts AS (SELECT record_key, count(*) AS n_updates FROM updates GROUP BY ALL)
SELECT record_key, seq AS last_seq, n_updates, NOT is_live AS is_deleted, user_name, address
FROM latest JOIN counts USING (record_key)
"""

USER_CHANGE_FEED = f"""
WITH {_USERS}
SELECT seq, record_key,
       CASE WHEN lag(is_live) OVER in_order IS NOT TRUE THEN CASE WHEN is_live THEN 'insert' END
            WHEN NOT is_live THEN 'delete'
            WHEN user_name IS DISTINCT FROM lag(user_name) OVER in_order
              OR address IS DISTINCT FROM lag(address) OVER in_order THEN 'update'
       END AS change_type,
       lag(user_name) OVER in_order AS old_name, lag(address) OVER in_order AS old_address,
       user_name AS new_name, address AS new_address
FROM updates
WINDOW in_order AS (PARTITION BY record_key ORDER BY seq)
QUALIFY change_type IS NOT NULL
"""

USER_DAILY_SNAPSHOTS = f"""
WITH {_USERS},
days AS (SELECT DISTINCT ts_ms - ts_ms % {DAY_MS} AS day_start_ms FROM updates)
SELECT day_start_ms, record_key, seq, user_name, address
FROM days JOIN versions ON valid_from_ms < day_start_ms + {DAY_MS}
WHERE valid_to_ms IS NULL OR valid_to_ms >= day_start_ms + {DAY_MS}
"""

USER_SPEND_TABLE = f"""
WITH {_USERS}
SELECT record_key, user_name, count(payload) AS n_orders, coalesce(sum(payload.price), 0.0) AS total
FROM users LEFT JOIN user_electronic_orders USING (record_key)
GROUP BY ALL
"""

STREAM_TABLE_LEFT_JOIN = f"""
WITH {_USERS}
SELECT o.seq, o.record_key, epoch_ms(ts) AS ts_ms, v.seq AS user_seq, user_name, address
FROM user_electronic_orders AS o
LEFT JOIN versions AS v ON o.record_key = v.record_key AND epoch_ms(ts) >= valid_from_ms
                       AND epoch_ms(ts) < coalesce(valid_to_ms, 9223372036854775807)
WHERE o.record_key IS NOT NULL AND payload IS NOT NULL
"""

SNAPSHOT_ENRICHMENT = f"""
WITH {_USERS}
SELECT o.seq, record_key, payload.appliance_id, users.seq IS NOT NULL AS has_user,
       user_name, address
FROM appliance_orders AS o LEFT JOIN users USING (record_key)
WHERE record_key IS NOT NULL AND payload IS NOT NULL
"""

SCALAR_CALLBACK = r"""
SELECT seq, record_key,
       trim(regexp_replace(nfc_normalize(payload.name), '[ \t\r\n]+', ' ', 'g'), ' ') AS user_name
FROM user_updates
WHERE user_name <> ''
"""
