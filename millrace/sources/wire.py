"""Decode captured topics and tag each malformed record with a failure reason."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.avro import decode_record, frame_schema_id, split_frame
from millrace.functions.scalars import DOUBLE_SIZE, decode_double, decode_text
from millrace.schemas import CAPTURE_SCHEMA, SchemasById

TEXT = "string"
DOUBLE = "double"


def decode_capture(
    capture_df: DataFrame, topic_formats: Mapping[str, str], schemas: SchemasById
) -> DataFrame:
    """Decode keys and values in one pass. Malformed records never fail the job.

    `topic_formats` maps each topic to its value format: `TEXT`, `DOUBLE` or an Avro record name, in
    which case any schema with that name is accepted. The result has the capture's columns plus
    `record_key`, `text_value`, `double_value`, `schema_id`, `reason` and, if any topic uses Avro,
    `payload`. `reason` is null if and only if the record is valid; null keys and values are valid.
    """
    topic = F.col("topic")
    key = F.col("key_bytes")
    value = F.col("value_bytes")
    schemas = {
        schema_id: s
        for schema_id, s in schemas.items()
        if s.name in topic_formats.values()
    }
    record_names = {schema.name for schema in schemas.values()}
    missing_schemas = set(topic_formats.values()) - record_names - {TEXT, DOUBLE}
    if missing_schemas:
        raise ValueError(f"no schema is given for {', '.join(sorted(missing_schemas))}")

    def has_format(*formats: str) -> Column:
        return topic.isin(
            [
                name
                for name, value_format in topic_formats.items()
                if value_format in formats
            ]
        )

    decoded_df = capture_df.withColumns(
        {
            "record_key": decode_text(key),
            "text_value": F.when(has_format(TEXT), decode_text(value)),
            "double_value": F.when(has_format(DOUBLE), decode_double(value)),
            "schema_id": F.when(has_format(*record_names), frame_schema_id(value)),
        }
    )
    has_expected_schema = has_payload = F.lit(False)
    for schema_id, schema in schemas.items():
        has_expected_schema |= has_format(schema.name) & (
            F.col("schema_id") == schema_id
        )
    if schemas:
        decoded_df = decoded_df.withColumn(
            "payload", split_frame(F.when(has_expected_schema, value), schemas)
        )
        decoded_df = decoded_df.withColumn(
            "payload", decode_record(F.col("payload"), schemas)
        )
        has_payload = F.col("payload").isNotNull()
    reason = (
        F.when(~topic.isin(list(topic_formats)), "unknown_topic")
        .when(key.isNotNull() & F.col("record_key").isNull(), "bad_key")
        .when(value.isNull(), None)
        .when(has_format(TEXT), F.when(F.col("text_value").isNull(), "bad_text"))
        .when(has_format(DOUBLE), F.when(F.length(value) != DOUBLE_SIZE, "bad_double"))
        .when(F.col("schema_id").isNull(), "bad_header")
        .when(~has_expected_schema, "wrong_schema")
        .when(~has_payload, "bad_body")
    )
    return decoded_df.withColumn("reason", reason)


def select_valid_records(decoded_df: DataFrame) -> DataFrame:
    """Return the successfully decoded records without their raw bytes."""
    return decoded_df.filter(F.col("reason").isNull()).drop(
        "key_bytes", "value_bytes", "reason"
    )


def as_log(valid_df: DataFrame, value_format: str) -> DataFrame:
    """Convert one topic's valid records to a log, using the `value_format` value as `payload`."""
    value_column = {TEXT: "text_value", DOUBLE: "double_value"}.get(
        value_format, "payload"
    )
    return valid_df.select(
        "seq", "partition_no", "ts", "record_key", F.col(value_column).alias("payload")
    )


def select_dead_letters(decoded_df: DataFrame) -> DataFrame:
    """Return the distinct records that failed to decode, with raw bytes and failure reason."""
    return (
        decoded_df.filter(F.col("reason").isNotNull())
        .select(*CAPTURE_SCHEMA.names, "reason")
        .distinct()
    )
