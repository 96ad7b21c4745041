"""Read and write small test logs without Spark. Rows are dicts, with `ts` in epoch milliseconds."""

import os
from collections.abc import Iterable
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.plans.shop import TABLE_SCHEMAS, table_path

SECOND = 1000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000

# Midnight UTC on 4 March 2024.
START_TIME_MS = 1_709_510_400_000


def log(
    entries: Iterable[tuple], first_seq: int = 1, partition_no: int = 0
) -> list[dict]:
    """Build records from (ms since `START_TIME_MS`, key, payload) tuples given in arrival order."""
    return [
        dict(
            seq=seq,
            partition_no=partition_no,
            ts=START_TIME_MS + offset_ms,
            record_key=key,
            payload=payload,
        )
        for seq, (offset_ms, key, payload) in enumerate(entries, first_seq)
    ]


def order(price: float | None = 1.0, **fields: object) -> dict:
    """Build an electronic order payload."""
    return (
        dict(
            order_id="o",
            electronic_id="tv",
            user_id="u",
            price=price,
            time=START_TIME_MS,
        )
        | fields
    )


def appliance(**fields: object) -> dict:
    """Build an appliance order payload."""
    return (
        dict(order_id="o", appliance_id="oven", user_id="u", time=START_TIME_MS)
        | fields
    )


def user(name: str | None, address: str | None = "somewhere") -> dict:
    """Build a user update payload."""
    return dict(name=name, address=address, user_id="u")


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each named table in `folder`, with increasing modification times."""
    for name, rows in tables.items():
        table_dir = Path(table_path(str(folder), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        path = table_dir / "_incoming"
        rows_us = [row | dict(ts=1000 * row.get("ts", 0)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(rows_us, to_arrow_schema(TABLE_SCHEMAS[name])), path
        )
        os.utime(path, (path.stat().st_mtime + file_index,) * 2)
        path.rename(table_dir / f"part-{file_index}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Return a log's records sorted by `seq`."""
    table = pq.read_table(table_path(data_dir, table_name))
    ts_ms = table["ts"].cast(pa.timestamp("ms", "UTC")).cast(pa.int64())
    rows = table.drop_columns("ts").append_column("ts", ts_ms).to_pylist()
    return sorted(rows, key=itemgetter("seq"))
