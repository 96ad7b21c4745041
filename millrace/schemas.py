"""Record schemas, and Spark schemas for logs and captures.

A *log* has one row per record: `seq` (arrival position), `partition_no`, `ts` (producer
timestamp), `record_key` and `payload`. A *capture* holds raw encoded records from multiple topics.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SPARK_TYPES = {"string": StringType(), "long": LongType(), "double": DoubleType()}


@dataclass(frozen=True)
class Field:
    """One field of a record. A field without a default is required."""

    name: str
    type: str = "string"
    default: str | int | float | None = None

    def __post_init__(self) -> None:
        if not isinstance(self.type, str) or self.type not in SPARK_TYPES:
            raise ValueError(
                f"field {self.name}: type must be one of {', '.join(SPARK_TYPES)}"
            )

    @property
    def spark_type(self) -> DataType:
        return SPARK_TYPES[self.type]


@dataclass(frozen=True)
class RecordSchema:
    """A flat record schema. Schemas that share a name are versions of the same record type."""

    name: str
    fields: tuple[Field, ...]

    @classmethod
    def from_avro(cls, avro_schema: Mapping[str, Any]) -> RecordSchema:
        """Build the schema from a parsed Avro record declaration."""
        fields = (
            Field(f["name"], f["type"], f.get("default")) for f in avro_schema["fields"]
        )
        return cls(avro_schema["name"], tuple(fields))

    @property
    def spark_type(self) -> StructType:
        return StructType([StructField(f.name, f.spark_type) for f in self.fields])

    def without(self, field_name: str) -> RecordSchema:
        """Return a copy of this schema without the given field."""
        return RecordSchema(
            self.name, tuple(f for f in self.fields if f.name != field_name)
        )


SchemasById = Mapping[int, RecordSchema]


def log_schema(payload_type: DataType) -> StructType:
    """Return the Spark schema for a log with the given payload type."""
    return (
        StructType()
        .add("seq", LongType())
        .add("partition_no", IntegerType())
        .add("ts", TimestampType())
        .add("record_key", StringType())
        .add("payload", payload_type)
    )


CAPTURE_SCHEMA = (
    StructType()
    .add("seq", LongType())
    .add("topic", StringType())
    .add("partition_no", IntegerType())
    .add("ts", TimestampType())
    .add("key_bytes", BinaryType())
    .add("value_bytes", BinaryType())
)
