"""DataFrame transformations.

Operators share the log column names `seq`, `partition_no`, `record_key` and `payload`. Event-time
operators expect a `ts_ms` column, as added by `records.with_record_time` or
`records.with_payload_time`.
"""
