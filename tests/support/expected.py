"""Expected query results, computed with reference SQL if available and by brute force otherwise."""

import importlib
import importlib.util
import os
from collections.abc import Iterator
from contextlib import contextmanager

import duckdb
from pyspark.sql import DataFrame

from millrace.plans.catalog import all_queries
from millrace.plans.shop import TABLE_SCHEMAS, table_path
from tests.support import brute_force
from tests.support.compare import assert_rows_equal

QUERIES = all_queries()

_SPARK_TYPES = {"varchar": "string", "integer": "int"}

# Output topic partitions and offsets. Any values are valid as long as the offsets are unique.
_NONDETERMINISTIC_COLUMNS = {
    "topic_sink": ["partition_no", "seq"],
    "wire_periodic_totals": ["seq"],
}


def get_reference_sql(name: str) -> str | None:
    """Return the constant named after the query in its sibling `sql` module, or None."""
    module_name = QUERIES[name].__module__.replace(".queries", ".sql")
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


@contextmanager
def _connect_duckdb(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            path = table_path(data_dir, table)
            if os.path.exists(path):
                files = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
                conn.read_parquet(files).create_view(table)
        yield conn


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `data_dir` and return its rows."""
    with _connect_duckdb(data_dir) as conn:
        return conn.sql(sql).fetchall()


def expected_rows(name: str, data_dir: str) -> list[tuple]:
    if sql := get_reference_sql(name):
        return run_sql(sql, data_dir)
    return list(getattr(brute_force, name)(data_dir))


def expected_columns(name: str, data_dir: str) -> list[tuple[str, str]]:
    if not (sql := get_reference_sql(name)):
        return [
            tuple(column.split()) for column in brute_force.COLUMNS[name].split(",")
        ]
    with _connect_duckdb(data_dir) as conn:
        result = conn.sql(sql)
        dtypes = (str(dtype).lower() for dtype in result.types)
        return list(
            zip(result.columns, (_SPARK_TYPES.get(dtype, dtype) for dtype in dtypes))
        )


def assert_result(name: str, df: DataFrame, data_dir: str) -> None:
    """Assert that a query result has the expected column names, types and rows."""
    assert df.dtypes == expected_columns(name, data_dir)
    if name in _NONDETERMINISTIC_COLUMNS:
        assert df.select("seq").distinct().count() == df.count()
    assert_rows_equal(
        df.drop(*_NONDETERMINISTIC_COLUMNS.get(name, ())), expected_rows(name, data_dir)
    )


QUERIES_WITH_REFERENCE = [
    name for name in QUERIES if get_reference_sql(name) or hasattr(brute_force, name)
]

# Streaming queries whose results are independent of batch boundaries and restarts.
RESUMABLE_QUERIES = [
    "order_separation",
    "stream_peek",
    "latest_order_separation",
    "qualifying_key_counts",
    "stream_filter",
    "stream_map_values",
    "price_totals",
    "running_price_totals",
    "stream_map_rekey",
    "keyed_state",
    "state_scan",
    "hourly_totals",
    "hourly_totals_payload_time",
    "hourly_total_updates",
    "daily_totals_rollup",
    "hopping_totals",
    "top_products_per_hour",
    "periodic_price_totals",
    "periodic_changed_totals",
    "idle_product_alerts",
    "custom_processor",
    "combined_orders",
    "recent_order_pairs",
    "combined_hourly_totals",
    "user_order_sessions",
    "user_table_upsert",
    "user_change_feed",
    "user_spend_table",
    "wire_order_separation",
    "wire_price_totals",
    "wire_hourly_totals",
    "wire_combined_orders",
    "wire_latest_order_separation",
    "wire_periodic_totals",
    "topic_sink",
    "topic_archive",
    "resent_order_removal",
    "stream_sink",
]
