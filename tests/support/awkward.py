"""Generate small versions of the shop's tables with a high density of edge cases.

All data, including the corrupt bytes, is synthetic. One hot key holds a third of the rows;
timestamps tie, arrive out of order and fall on window boundaries; keys differ only in case,
whitespace or Unicode normalization; any field may be null; and one price is large enough to cause
floating-point precision loss in a naive sum.
"""

import random
import struct
from collections.abc import Callable

from tests.support import frames
from tests.support.logs import HOUR, MINUTE, START_TIME_MS

_NEAR_DUPLICATE_KEYS = ["a", "A", "a ", "café", "cafe\N{COMBINING ACUTE ACCENT}"]
_KEYS = ["hot"] * 6 + [
    "",
    *_NEAR_DUPLICATE_KEYS,
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
    "b",
]
_MESSAGES = [
    *(
        f"orderNumber-{suffix}"
        for suffix in (999, 1000, 1001, 5000, "+2718", "002047", -7000)
    ),
    *(
        f"orderNumber-{suffix}"
        for suffix in (2**63 - 1, 2**63, "0" * 40 + "1234", "orderNumber-2000")
    ),
    *(
        f"orderNumber-{suffix}"
        for suffix in ("", "+", "1e4", "2000.0", " 2000", "2000\n", "٢٠٠٠")
    ),
    *("ordernumber-2000", " orderNumber-2000", "other-2000", "", None),
]
_NAMES = [
    "Ada",
    " Cy\t\r\nDee ",
    "Zoe\N{COMBINING DIAERESIS}",
    " ",
    "\t",
    "",
    "名前" * 70,
    None,
]
_ADDRESSES = [f"{number} Mill Lane" for number in range(120)] + ["", None] * 20
_TOPICS = {
    "order_message": ("order_messages", None),
    "price_quote": ("electronic_orders", None),
    "user_update": ("user_updates", [1]),
    "appliance_order": ("appliance_orders", [2]),
    "electronic_order": ("electronic_orders", [3, 4, 4]),
    "user_electronic_order": ("user_electronic_orders", [3, 4, 4]),
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return each table's rows in arrival order, keyed by table name."""
    rng = random.Random(seed)

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.06 else value

    def make_order(product_field: str, key: str | None, ts: int) -> dict | None:
        fields = {
            "order_id": f"order-{rng.randrange(50)}",
            product_field: rng.choice(
                ["", "hob", "Hob", "tv", "é", "fan", "radio", key]
            ),
            "user_id": rng.choice([key, key, "", "someone"]),
            "price": rng.choice(
                [0.0, -12.5, *(rng.randrange(10**5) / 100 for _ in range(8))]
            ),
            "time": rng.choice([ts] * 6 + [ts - 1, ts - 2 * HOUR, ts // 1000, 0, -1]),
        }
        return maybe_null({name: maybe_null(value) for name, value in fields.items()})

    def make_user(key: str | None, _: int) -> dict | None:
        fields = dict(
            name=rng.choice(_NAMES), address=rng.choice(_ADDRESSES), user_id=key
        )
        return rng.choice(
            [fields, fields, dict(name="Ada", address=None, user_id="u"), None]
        )

    tables = {
        "order_messages": _generate_log(rng, 200, lambda *_: rng.choice(_MESSAGES)),
        "electronic_orders": _generate_log(
            rng, 400, lambda *args: make_order("electronic_id", *args)
        ),
        "user_electronic_orders": _generate_log(
            rng, 300, lambda *args: make_order("electronic_id", *args)
        ),
        "appliance_orders": _generate_log(
            rng, 200, lambda *args: make_order("appliance_id", *args)
        ),
        "user_updates": _generate_log(rng, 150, make_user),
    }
    for name in ("electronic_orders", "user_electronic_orders"):
        hot_key_rows = [
            row for row in tables[name] if row["record_key"] == "hot" and row["payload"]
        ]
        hot_key_rows[len(hot_key_rows) // 2]["payload"]["price"] = 1e22
    tables["order_submissions"] = _generate_submissions(
        rng, tables["electronic_orders"]
    )
    tables["wire_records"] = _generate_captured_records(rng, tables)
    return tables


def _generate_log(
    rng: random.Random, n_rows: int, make_payload: Callable[[str | None, int], object]
) -> list[dict]:
    """Generate about 30 hours of records, with timestamps jittered around five-minute boundaries."""
    rows, seq = [], -1000
    for index in range(n_rows):
        seq += rng.choice([1, 1, 2, 10**9])
        if rows and rng.random() < 0.08:
            rows.append(rng.choice(rows) | dict(seq=seq, partition_no=rng.randrange(3)))
            continue
        steps = index * 360 // n_rows - rng.choice(
            [0] * 12 + [1, 1, 2, 6, 12, 13, 200, -3]
        )
        ts = (
            START_TIME_MS
            + 20 * HOUR
            + 5 * MINUTE * steps
            + rng.choice([0, 0, 0, 0, -1, 1, 30_000])
        )
        key = rng.choice(
            [*_KEYS, None, f"rare-{rng.randrange(30)}", f"rare-{rng.randrange(30)}"]
        )
        partition_no = len(key) % 3 if key and rng.random() < 0.9 else rng.randrange(3)
        header = dict(seq=seq, partition_no=partition_no, ts=ts, record_key=key)
        rows.append(header | dict(payload=make_payload(key, ts)))
    return rows


def _generate_submissions(rng: random.Random, orders: list[dict]) -> list[dict]:
    rows = [
        row["payload"] | dict(submission_no=row["seq"], time_ms=row["payload"]["time"])
        for row in orders
        if row["payload"]
    ]
    return rows + rng.sample(rows, 20)


def _generate_captured_records(
    rng: random.Random, tables: dict[str, list[dict]]
) -> list[dict]:
    rows = []
    for topic, (table, schema_ids) in _TOPICS.items():
        for record in tables[table]:
            key = record["record_key"]
            value = _encode_payload(rng, record["payload"], schema_ids)
            key_bytes = None if key is None else key.encode()
            row = record | dict(topic=topic, key_bytes=key_bytes, value_bytes=value)
            if value and rng.random() < 0.15:
                row |= _generate_corrupt_fields(rng, value)
            rows.append(row)
    rows.sort(key=lambda row: row["seq"])
    # Simulate redelivery by inserting duplicates at random later positions.
    for index in sorted(rng.sample(range(len(rows)), 100), reverse=True):
        rows.insert(rng.randint(index + 1, len(rows)), rows[index])
    return rows


def _encode_payload(
    rng: random.Random, payload: object, schema_ids: list[int] | None
) -> bytes | None:
    if payload is None:
        return None
    if isinstance(payload, str):
        return payload.encode()
    if schema_ids is None:
        return struct.pack(">d", payload["price"] or 0.0)
    defaults = dict.fromkeys(payload, "") | dict(price=0.0, time=-5)
    filled_payload = {
        name: defaults[name] if value is None else value
        for name, value in payload.items()
    }
    return frames.encode(rng.choice(schema_ids), filled_payload)


def _generate_corrupt_fields(rng: random.Random, value: bytes) -> dict:
    offset = rng.randrange(len(value))
    bit_flipped = value[:offset] + bytes([value[offset] ^ 0x80]) + value[offset + 1 :]
    corrupt_values = [
        b"",
        value[:offset],
        value + b"\0",
        b"\1" + value[1:],
        value[:4] + b"\5" + value[5:],
    ]
    return rng.choice(
        [
            *(
                dict(value_bytes=corrupt_value)
                for corrupt_value in [*corrupt_values, bit_flipped]
            ),
            dict(key_bytes=rng.choice([b"\xff", b"\xed\xa0\x80", b"\xc0\xaf"])),
            dict(topic=rng.choice(["", "007", "Order_Message", "a/b=c"])),
        ]
    )
