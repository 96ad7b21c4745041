"""Brute-force reference implementations for queries that can't be expressed in SQL.

Each reference function is named after its query, takes the data directory and processes one
record at a time.
"""

import re
import struct
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from decimal import Decimal

from millrace.plans.shop import FIXED_CLOCK_MS, SCHEMAS
from tests.support import frames
from tests.support.logs import HOUR, MINUTE, read_rows

COLUMNS = {
    "custom_processor": "first_seq bigint, record_key string, n_orders bigint, total double, "
    "reason string, closed_seq bigint",
    "linked_order_groups": "side string, seq bigint, record_key string, group_id bigint, "
    "group_size bigint",
    "shared_address_groups": "record_key string, group_id bigint, group_size bigint",
    "wire_dead_letters": "topic string, seq bigint, reason string, value_size int",
    "avro_ingest": "topic string, seq bigint, record_key string, ts_ms bigint, schema_id int, "
    "order_id string, electronic_id string, user_id string, price double, time_ms bigint",
    "scalar_records": "topic string, seq bigint, record_key string, ts_ms bigint, "
    "text_value string, double_value double",
    "wire_user_table": "record_key string, seq bigint, user_name string, address string",
    "wire_order_separation": "record_key string, order_number string",
    "wire_latest_order_separation": "record_key string, ts_ms bigint, value_hex string",
    "wire_periodic_totals": "partition_no int, tick_ms bigint, record_key string, total double, "
    "seq bigint",
    "topic_sink": "record_key string, update_no bigint, ts_ms bigint, total double, "
    "partition_no int, seq bigint",
    "dead_letter_replay": "topic string, seq bigint, ts_ms bigint, outcome string, "
    "record_key string, order_id string, price double",
    "wire_price_totals": "record_key string, total double",
    "wire_hourly_totals": "partition_no int, record_key string, window_start_ms bigint, "
    "total double",
    "wire_combined_orders": "appliance_seq bigint, electronic_seq bigint, record_key string, "
    "ts_ms bigint, value_hex string",
    "avro_export": "source_table string, seq bigint, key_hex string, value_hex string",
    "scalar_export": "seq bigint, ts_ms bigint, key_hex string, value_hex string",
}

_SCHEMA_IDS = {
    "user_update": [1],
    "appliance_order": [2],
    "electronic_order": [3, 4],
    "user_electronic_order": [3, 4],
}


def custom_processor(data_dir: str) -> Iterator[tuple]:
    stream_times, open_bundles = {}, defaultdict(dict)
    for row in _filter_complete_records(read_rows(data_dir, "user_electronic_orders")):
        partition = row["partition_no"]
        key = row["record_key"]
        now = stream_times[partition] = max(
            row["ts"], stream_times.get(partition, row["ts"])
        )
        bundles = open_bundles[partition]
        _, _, prices = bundles.setdefault(key, (row["seq"], now + HOUR, []))
        prices.append(row["payload"]["price"] or 0.0)
        for bundle_key, (first_seq, deadline, prices) in list(bundles.items()):
            if len(prices) == 3 or deadline <= now:
                reason = "full" if len(prices) == 3 else "timer"
                yield first_seq, bundle_key, len(prices), sum(prices), reason, row[
                    "seq"
                ]
                del bundles[bundle_key]


def linked_order_groups(data_dir: str) -> Iterator[tuple]:
    logs = (
        read_rows(data_dir, name)
        for name in ("appliance_orders", "user_electronic_orders")
    )
    edges = (
        [
            ("appliance", a["seq"], a["record_key"]),
            ("electronic", e["seq"], e["record_key"]),
        ]
        for a, e in _pairs(*logs)
    )
    for group in merge_overlapping(edges):
        group_id = min(seq for side, seq, _ in group if side == "appliance")
        yield from ((*member, group_id, len(group)) for member in group)


def shared_address_groups(data_dir: str) -> Iterator[tuple]:
    first_seq = {}
    users_by_address = defaultdict(list)
    for row in _filter_complete_records(read_rows(data_dir, "user_updates")):
        first_seq.setdefault(row["record_key"], row["seq"])
        if row["payload"]["address"]:
            users_by_address[row["payload"]["address"]].append(row["record_key"])
    for group in merge_overlapping(
        [*users_by_address.values(), *([key] for key in first_seq)]
    ):
        yield from ((key, min(map(first_seq.get, group)), len(group)) for key in group)


def wire_dead_letters(data_dir: str) -> Iterator[tuple]:
    for row in _read_captured_records(data_dir):
        if "reason" in row:
            size = None if row["value_bytes"] is None else len(row["value_bytes"])
            yield row["topic"], row["seq"], row["reason"], size


def avro_ingest(data_dir: str) -> Iterator[tuple]:
    for row in _sound(data_dir, "electronic_order", "user_electronic_order"):
        field_names = (
            "schema_id",
            "order_id",
            "electronic_id",
            "user_id",
            "price",
            "time",
        )
        values = map((row["payload"] or {}).get, field_names)
        yield row["topic"], row["seq"], row["record_key"], row["ts"], *values


def scalar_records(data_dir: str) -> Iterator[tuple]:
    for row in _sound(data_dir, "order_message", "price_quote"):
        is_text = row["topic"] == "order_message"
        values = (row["payload"], None) if is_text else (None, row["payload"])
        yield row["topic"], row["seq"], row["record_key"], row["ts"], *values


def wire_user_table(data_dir: str) -> Iterator[tuple]:
    latest_by_key = {row["record_key"]: row for row in _sound(data_dir, "user_update")}
    for row in _filter_complete_records(latest_by_key.values()):
        yield row["record_key"], row["seq"], row["payload"]["name"], row["payload"][
            "address"
        ]


def wire_order_separation(data_dir: str) -> Iterator[tuple]:
    for row in _sound(data_dir, "order_message"):
        if order_number := _parse_order_number(row["payload"]):
            yield row["record_key"], order_number


def wire_latest_order_separation(data_dir: str) -> Iterator[tuple]:
    latest_by_key = {
        row["record_key"]: row for row in _sound(data_dir, "order_message")
    }
    for key, row in latest_by_key.items():
        if key is not None:
            yield key, row["ts"], _hex(_parse_order_number(row["payload"]))


def wire_periodic_totals(data_dir: str) -> Iterator[tuple]:
    last_intervals = {}
    totals = defaultdict(lambda: defaultdict(float))
    for row in _filter_complete_records(_sound(data_dir, "electronic_order")):
        partition, interval = row["partition_no"], row["ts"] // 30_000
        totals[partition][row["record_key"]] += row["payload"]["price"]
        if partition not in last_intervals or interval > last_intervals[partition]:
            last_intervals[partition] = interval
            yield from (
                (partition, row["ts"], *entry) for entry in totals[partition].items()
            )


def topic_sink(data_dir: str) -> Iterator[tuple]:
    counts = defaultdict(int)
    totals = defaultdict(float)
    for row in _filter_complete_records(read_rows(data_dir, "electronic_orders")):
        key = row["record_key"]
        counts[key] += 1
        totals[key] += row["payload"]["price"] or 0.0
        yield key, counts[key], row["ts"], totals[key]


def dead_letter_replay(data_dir: str) -> Iterator[tuple]:
    for row in _read_captured_records(data_dir):
        if row["topic"] in ("electronic_order", "user_electronic_order"):
            order = row.get("payload") or {}
            outcome = "recovered" if order.get("schema_id") == 3 else "loaded"
            outcome = "quarantined" if "reason" in row else outcome
            decoded = row.get("record_key"), order.get("order_id"), order.get("price")
            yield row["topic"], row["seq"], row["ts"], outcome, *decoded


def wire_price_totals(data_dir: str) -> Iterable[tuple]:
    totals = defaultdict(float)
    for row in _filter_complete_records(_sound(data_dir, "electronic_order")):
        totals[row["record_key"]] += row["payload"]["price"]
    return totals.items()


def wire_hourly_totals(data_dir: str) -> Iterator[tuple]:
    stream_times = defaultdict(int)
    totals = defaultdict(float)
    for row in _filter_complete_records(_sound(data_dir, "electronic_order")):
        partition = row["partition_no"]
        event_time = row["payload"]["time"]
        stream_times[partition] = max(stream_times[partition], event_time)
        window_start = event_time - event_time % HOUR
        if event_time >= 0 and window_start + 65 * MINUTE > stream_times[partition]:
            totals[partition, row["record_key"], window_start] += row["payload"][
                "price"
            ]
    for (partition, key, window_start), total in totals.items():
        if window_start + 65 * MINUTE <= stream_times[partition]:
            yield partition, key, window_start, total


def wire_combined_orders(data_dir: str) -> Iterator[tuple]:
    updates = sorted(
        _sound(data_dir, "user_update"), key=lambda row: (row["ts"], row["seq"])
    )
    logs = (
        _sound(data_dir, topic)
        for topic in ("appliance_order", "user_electronic_order")
    )
    for a, e in _pairs(*logs):
        key, ts, value = a["record_key"], max(a["ts"], e["ts"]), None
        users = [
            row["payload"]
            for row in updates
            if row["record_key"] == key and row["ts"] <= ts
        ]
        if users and users[-1]:
            combined = dict(
                electronic_order_id=e["payload"]["order_id"],
                appliance_order_id=a["payload"]["order_id"],
                appliance_id=a["payload"]["appliance_id"],
                user_name=users[-1]["name"],
                time=FIXED_CLOCK_MS,
            )
            value = frames.encode(5, combined)
        yield a["seq"], e["seq"], key, ts, _hex(value)


def avro_export(data_dir: str) -> Iterator[tuple]:
    schema_ids = {"user_updates": 1, "appliance_orders": 2, "user_electronic_orders": 4}
    for table, schema_id in schema_ids.items():
        required = [
            field.name for field in SCHEMAS[schema_id].fields if field.name != "price"
        ]
        for row in read_rows(data_dir, table):
            payload = row["payload"]
            if payload is None or all(payload[name] is not None for name in required):
                value = payload and frames.encode(schema_id, payload)
                yield table, row["seq"], _hex(row["record_key"]), _hex(value)


def scalar_export(data_dir: str) -> Iterator[tuple]:
    for row in read_rows(data_dir, "electronic_orders"):
        price = row["payload"] and row["payload"]["price"]
        value = row["payload"] and struct.pack(">d", 0.0 if price is None else price)
        yield row["seq"], row["ts"], _hex(row["record_key"]), _hex(value)


def merge_overlapping(sets: Iterable[Iterable[Hashable]]) -> set[frozenset]:
    """Merge sets that share members and return the resulting connected components."""
    components = {}
    for members in sets:
        merged = frozenset(members).union(
            *(components.get(member, ()) for member in members)
        )
        components |= dict.fromkeys(merged, merged)
    return set(components.values())


def _parse_order_number(message: str | None) -> str | None:
    match = re.fullmatch("orderNumber-([+-]?[0-9]+)", message or "")
    return match[1] if match and 1000 < Decimal(match[1]) < 2**63 else None


def _filter_complete_records(rows: Iterable[dict]) -> list[dict]:
    return [
        row
        for row in rows
        if row["record_key"] is not None and row["payload"] is not None
    ]


def _pairs(
    appliances: list[dict], electronics: list[dict]
) -> Iterator[tuple[dict, dict]]:
    electronics_by_key = defaultdict(list)
    for e in _filter_complete_records(electronics):
        electronics_by_key[e["record_key"]].append(e)
    for a in _filter_complete_records(appliances):
        candidates = electronics_by_key[a["record_key"]]
        yield from ((a, e) for e in candidates if abs(a["ts"] - e["ts"]) <= 30 * MINUTE)


def _hex(value: str | bytes | None) -> str | None:
    if value is None:
        return None
    return (value.encode() if isinstance(value, str) else value).hex().upper()


def _sound(data_dir: str, *topics: str) -> list[dict]:
    return [
        row
        for row in _read_captured_records(data_dir)
        if row["topic"] in topics and "reason" not in row
    ]


def _read_captured_records(data_dir: str) -> list[dict]:
    """Read, deduplicate and decode the captured records.

    Adds `record_key` and `payload` to valid records, and an error `reason` to invalid ones.
    """
    deduplicated = {
        (row["topic"], row["seq"]): row for row in read_rows(data_dir, "wire_records")
    }
    return [
        row | _decode(row["topic"], row["key_bytes"], row["value_bytes"])
        for row in deduplicated.values()
    ]


def _decode(topic: str, key: bytes | None, value: bytes | None) -> dict:
    if topic not in ("order_message", "price_quote", *_SCHEMA_IDS):
        return dict(reason="unknown_topic")
    reason = "bad_key"
    try:
        record_key = None if key is None else key.decode()
        if value is None:
            payload = None
        elif topic == "order_message":
            reason = "bad_text"
            payload = value.decode()
        elif topic == "price_quote":
            reason = "bad_double"
            (payload,) = struct.unpack(">d", value)
        elif len(value) < 5 or value[0]:
            return dict(reason="bad_header")
        elif (schema_id := int.from_bytes(value[1:5], "big")) not in _SCHEMA_IDS[topic]:
            return dict(reason="wrong_schema")
        else:
            reason = "bad_body"
            payload = dict(schema_id=schema_id, price=0.0) | frames.decode(
                schema_id, value[5:]
            )
    except (ValueError, struct.error):
        return dict(reason=reason)
    return dict(record_key=record_key, payload=payload)
