"""Tests for text, time and binary encoding column expressions."""

import math
import random
import struct
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from millrace.functions import avro, scalars, text, times
from millrace.plans.shop import ELECTRONIC_ORDER, SCHEMAS, USER
from millrace.schemas import Field, RecordSchema
from tests.support import frames
from tests.support.logs import order


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies column functions in sequence to values of a given Spark type."""

    def apply(values, dtype, *functions):
        df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
        for function in functions:
            df = df.select(function(F.col("value")).alias("value"))
        return [row.asDict(recursive=True)["value"] for row in df.collect()]

    return apply


def decoders(schemas):
    return (
        lambda frame: avro.split_frame(frame, schemas),
        lambda parts: avro.decode_record(parts, schemas),
    )


def test_substring_after_splits_on_first_delimiter(evaluate):
    cases = {
        "p-p-1": "p-1",
        "x": "x",
        "\N{GRINNING FACE}p-é": "é",
        "p-": "",
        None: None,
    }
    assert evaluate(cases, "string", lambda c: text.substring_after(c, "p-")) == [
        *cases.values()
    ]


def test_to_long_accepts_only_sign_and_digits(evaluate):
    valid = {"+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    invalid = dict.fromkeys(
        ["abc", "", "-", " 12 ", "12\n", "1.5", "٣", str(2**63), None]
    )
    cases = valid | invalid
    assert evaluate(cases, "string", text.to_long) == [*cases.values()]


def test_periods_align_for_pre_epoch_timestamps(evaluate):
    assert evaluate([-1, 0], "long", times.utc_date) == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]
    assert evaluate([-1, 3_600_000], "long", times.hour_of_day) == [23, 1]


def test_hopping_windows_allow_size_not_divisible_by_advance(evaluate):
    size = timedelta(milliseconds=10)
    advance = timedelta(milliseconds=4)
    starts = evaluate(
        [8, 9, 10], "long", lambda c: times.hopping_window_starts(c, size, advance)
    )
    assert starts == [[0, 4, 8], [0, 4, 8], [4, 8]]


@pytest.mark.parametrize(
    "duration", [timedelta(seconds=-1), timedelta(microseconds=1500)]
)
def test_rejects_invalid_durations(duration):
    with pytest.raises(ValueError, match="whole milliseconds"):
        times.millis(duration)


def test_double_round_trip_is_bit_exact(evaluate):
    rng = random.Random(0)
    numbers = [
        45.0,
        0.0,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        math.inf,
        -math.inf,
        math.nan,
        2e23,
    ]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randint(-300, 300) for _ in range(500)]
    encoded = [struct.pack(">d", number) for number in numbers]

    assert encoded[0].hex() == "4046800000000000"
    assert evaluate([*numbers, None], "double", scalars.encode_double) == [
        *encoded,
        None,
    ]
    decoded = evaluate(encoded, "binary", scalars.decode_double)
    assert [struct.pack(">d", number) for number in decoded] == encoded
    assert (
        evaluate([b"", b"\xff" * 9, None], "binary", scalars.decode_double)
        == [None] * 3
    )


def test_encode_frame_matches_known_bytes(evaluate):
    users = [("a", "b", "c"), ("a", None, "c"), None]
    dtype = USER.spark_type.simpleString()
    encoded = evaluate(
        users, dtype, lambda user: F.hex(avro.encode_frame(user, 1, USER))
    )
    assert encoded == ["0000000001026102620263", None, None]


def test_frames_round_trip_at_every_varint_length(evaluate):
    boundaries = [
        sign * 2**n + delta for n in range(63) for sign in (1, -1) for delta in (0, -1)
    ]
    orders = [order(-1.5, time=time) for time in [*boundaries, 2**63 - 1, -(2**63)]]
    orders += [
        order(order_id="é" * size, user_id="") for size in (0, 31, 32, 4096, 600_000)
    ]
    dtype = ELECTRONIC_ORDER.spark_type.simpleString()

    encoded = evaluate(
        orders, dtype, lambda record: avro.encode_frame(record, 4, ELECTRONIC_ORDER)
    )
    assert encoded == [frames.encode(4, record) for record in orders]
    assert evaluate(encoded, "binary", *decoders({4: ELECTRONIC_ORDER})) == orders


def test_decoder_distinguishes_corrupt_and_valid_frames(evaluate):
    # These synthetic frames are deliberately corrupted for the test.
    rng = random.Random(0)
    valid_frame = frames.encode(3, order(order_id="é名", time=0))
    varints = [
        b"\x80\x00",
        b"\xff" * 9 + b"\x01",
        b"\xff" * 9 + b"\x02",
        b"\x80" * 10 + b"\x00",
    ]
    samples = [valid_frame[:-1] + varint for varint in varints]
    samples += [
        valid_frame[:5] + frames.encode_long(size)
        for size in (-1, 2**31, 2**63 - 1, -(2**63))
    ]
    for _ in range(3000):
        offset = rng.randrange(5, len(valid_frame))
        noise = rng.randbytes(rng.randrange(3))
        samples.append(
            valid_frame[:offset] + noise + valid_frame[offset + rng.randrange(3) :]
        )

    def decode_with_reference(frame):
        try:
            return frames.decode(3, frame[5:]) | dict(price=0.0)
        except ValueError:
            return None

    expected = [decode_with_reference(frame) for frame in samples]
    assert 100 < expected.count(None) < len(samples) - 100
    schemas = {schema_id: SCHEMAS[schema_id] for schema_id in (3, 4)}
    assert evaluate([*samples, b"", None], "binary", *decoders(schemas)) == [
        *expected,
        None,
        None,
    ]


def test_from_avro_parses_and_validates_schema():
    fields = [
        {"name": "id", "type": "string"},
        {"name": "size", "type": "long", "default": 1},
    ]
    schema = RecordSchema.from_avro({"type": "record", "name": "Box", "fields": fields})
    assert schema == RecordSchema("Box", (Field("id"), Field("size", "long", 1)))
    with pytest.raises(ValueError, match="type must be one of"):
        RecordSchema.from_avro(
            {"name": "Box", "fields": [{"name": "id", "type": ["null"]}]}
        )
