"""Jobs that read or write keys and values as bytes.

Captures have at-least-once delivery, so records are deduplicated. The source of a streaming job
may be a directory or a broker address (see `millrace.sources.broker`).
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.avro import encode_frame
from millrace.functions.records import missing_fields
from millrace.functions.scalars import encode_double, encode_text
from millrace.functions.times import TumblingWindows, utc_date
from millrace.operators.records import (
    drop_null_keys,
    with_payload_time,
    partition_for_key,
    union_by_name,
)
from millrace.operators.tables import materialize_table, get_latest_per_key
from millrace.plans import shop
from millrace.plans.pairing import pairs
from millrace.plans.separation.rule import OrderNumberRule
from millrace.plans.users.changelog import contact_columns
from millrace.schemas import CAPTURE_SCHEMA, SchemasById, log_schema
from millrace.session import cached
from millrace.sources import broker
from millrace.sources.batches import BATCH_COLUMN
from millrace.sources.logs import read_log, read_column_schema
from millrace.sources.stored import DELETED, StoredTable
from millrace.sources.wire import (
    DOUBLE,
    TEXT,
    as_log,
    select_dead_letters,
    decode_capture,
    select_valid_records,
)
from millrace.streaming.batch import MicroBatch
from millrace.streaming.history import deduplicate_across_batches
from millrace.streaming.runner import Run
from millrace.streaming.settings import keeps_settings
from millrace.streaming.tables import aggregate_latest_by_key
from millrace.streaming.topics import publish_topic
from millrace.streaming.totals import emit_closed_windows, emit_tick_totals

logger = logging.getLogger(__name__)

_DEDUP_KEY_COLUMNS = ("seq", "topic")

# Encoders for exported keys and values, by Spark type name.
_ENCODERS = {"binary": lambda value: value, TEXT: encode_text, DOUBLE: encode_double}


@keeps_settings
def separate_latest_encoded_orders(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    run: Run,
    *,
    topic: str = "order_message",
    output_topic: str = "latest_order_number",
    partitions: int = shop.LOG_PARTITIONS,
    prefix: str = shop.ORDER_PREFIX,
    cutoff: int = shop.ORDER_CUTOFF,
    strict: bool = False,
) -> StreamingQuery:
    """Run `separate_latest_orders` on a string topic, publishing deletes as tombstones.

    Undecodable records are quarantined and never delete a key. Malformed messages are also
    quarantined, or fail the job if `strict` is set.
    """
    rule = OrderNumberRule(prefix, cutoff, strict)
    reason = F.col("reason")
    decoded = decode_capture(
        _stream_topics(spark, source, [topic], run), {topic: TEXT}, {}
    )
    changes = aggregate_latest_by_key(
        rule.on_table(drop_null_keys(as_log(select_valid_records(decoded), TEXT)))
    )
    malformed_reason = F.when(
        F.col("record_key").isNotNull() & rule.is_malformed(), "bad_number"
    )
    invalid = (
        decoded.withColumnRenamed("text_value", "payload")
        .select(
            *CAPTURE_SCHEMA.names, F.coalesce(reason, malformed_reason).alias("reason")
        )
        .filter(reason.isNotNull())
    )
    partition_no = partition_for_key(F.col("record_key"), partitions).alias(
        "partition_no"
    )
    value = encode_text(F.col("payload"))
    encoded = changes.filter("is_new").select(
        "seq", partition_no, "ts", *_key_value_columns(value)
    )

    def process_batch(batch: MicroBatch) -> None:
        records = batch.cache(batch.rows)
        dead_letters = deduplicate_across_batches(
            batch, select_dead_letters(records), _DEDUP_KEY_COLUMNS
        )
        batch.append(quarantine, batch.counted(dead_letters, records_set_aside=True))
        publish_topic(
            batch, records.filter(reason.isNull()), output, output_topic, ["seq"]
        )

    return run.in_batches(union_by_name(encoded, invalid), process_batch, mode="update")


@keeps_settings
def publish_encoded_periodic_totals(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    run: Run,
    *,
    topic: str = "electronic_order",
    output_topic: str = "periodic_total",
    schemas: SchemasById = shop.SCHEMAS,
    interval: timedelta = shop.TICK_INTERVAL,
) -> StreamingQuery:
    """Run `publish_periodic_totals` on framed Avro orders, writing a topic of 8-byte doubles.

    Each total keeps its source partition and uses its tick's stream time as the timestamp.
    """
    formats = {topic: shop.ELECTRONIC_ORDER.name}

    def process_batch(batch: MicroBatch) -> None:
        orders = shop.sales(_decode_batch(batch, formats, schemas, quarantine))
        batch.require_log_order(orders)
        snapshots = emit_tick_totals(batch, orders, interval).snapshots()
        ts = F.timestamp_millis("tick_ms").alias("ts")
        total = encode_double(F.col("total"))
        encoded = snapshots.select(
            "tick_seq", "partition_no", ts, *_key_value_columns(total)
        )
        publish_topic(batch, encoded, output, output_topic, ["tick_seq", "key_bytes"])

    return run.in_batches(
        _stream_topics(spark, source, list(formats), run), process_batch
    )


@keeps_settings
def total_encoded_prices(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    run: Run,
    *,
    topic: str = "electronic_order",
    schemas: SchemasById = shop.SCHEMAS,
) -> StreamingQuery:
    """Read framed Avro orders and emit updated product totals as string keys and 8-byte doubles."""
    formats = {topic: shop.ELECTRONIC_ORDER.name}

    def process_batch(batch: MicroBatch) -> None:
        orders = shop.sales(_decode_batch(batch, formats, schemas, quarantine))
        amounts = orders.select("record_key", "amount")
        store = batch.store("totals", amounts.schema, ["record_key"])
        totals = batch.cache(
            store.combined_with(amounts, F.sum("amount").alias("amount"))
        )
        store.upsert(totals)
        encoded = totals.select(*_key_value_columns(encode_double(F.col("amount"))))
        batch.append(output, batch.counted(encoded, records_out=True))

    return run.in_batches(
        _stream_topics(spark, source, list(formats), run), process_batch
    )


@keeps_settings
def total_encoded_windows(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    run: Run,
    *,
    topic: str = "electronic_order",
    schemas: SchemasById = shop.SCHEMAS,
    size: timedelta = shop.WINDOW_SIZE,
    grace: timedelta = shop.WINDOW_GRACE,
) -> StreamingQuery:
    """Window framed Avro orders by payload timestamp and emit the final totals as bytes."""
    formats = {topic: shop.ELECTRONIC_ORDER.name}

    def process_batch(batch: MicroBatch) -> None:
        orders = with_payload_time(
            _decode_batch(batch, formats, schemas, quarantine), shop.TIME.name
        )
        batch.require_log_order(orders)
        valid_orders = shop.filter_valid_orders(shop.select_order_amounts(orders))
        encoded = emit_closed_windows(
            batch, valid_orders, TumblingWindows(size, grace)
        ).select(
            "partition_no",
            "window_start_ms",
            *_key_value_columns(encode_double(F.col("total"))),
        )
        batch.append(output, batch.counted(encoded, records_out=True))

    return run.in_batches(
        _stream_topics(spark, source, list(formats), run), process_batch
    )


@keeps_settings
def combine_encoded_orders(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    run: Run,
    *,
    appliance_topic: str = "appliance_order",
    electronic_topic: str = "user_electronic_order",
    user_topic: str = "user_update",
    schemas: SchemasById = shop.SCHEMAS,
    output_schema_id: int = 5,
    within: timedelta = shop.JOIN_WINDOW,
    clock_ms: int | None = None,
) -> StreamingQuery:
    """Run `combine_orders` on three framed Avro topics and emit the results as framed Avro."""
    formats = {
        appliance_topic: shop.APPLIANCE_ORDER.name,
        electronic_topic: shop.ELECTRONIC_ORDER.name,
        user_topic: shop.USER.name,
    }
    value = encode_frame(F.col("payload"), output_schema_id, schemas[output_schema_id])

    def process_batch(batch: MicroBatch) -> None:
        records = _decode_batch(batch, formats, schemas, quarantine)
        inputs = pairs.union_join_inputs(
            *(records.filter(F.col("topic") == topic) for topic in formats)
        )
        combined = pairs.enrich_micro_batch(batch, inputs, within, clock_ms)
        batch.append(
            output,
            combined.select(*pairs.PAIR_KEY, "ts_ms", *_key_value_columns(value)),
        )

    return run.in_batches(
        _stream_topics(spark, source, list(formats), run), process_batch
    )


@keeps_settings
def archive_topics(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    *,
    topics: Sequence[str] = (),
) -> StreamingQuery:
    """Deduplicate captured records and archive them unchanged, partitioned by topic and UTC day.

    `topics` is an optional filter for a directory source and is required for a broker source.
    """
    # Partition directory names can't distinguish all strings, so also keep the topic in the files.
    partition_cols = {
        "topic_folder": F.col("topic"),
        "day": utc_date(F.unix_millis("ts")),
    }

    def process_batch(batch: MicroBatch) -> None:
        new_records = deduplicate_across_batches(
            batch, batch.rows.distinct(), _DEDUP_KEY_COLUMNS
        )
        output_df = batch.counted(new_records, records_out=True).withColumns(
            partition_cols
        )
        batch.append(output, output_df, partition_by=list(partition_cols))

    return run.in_batches(_stream_topics(spark, source, topics, run), process_batch)


@keeps_settings
def ingest_topic(
    spark: SparkSession,
    source: str,
    topic: str,
    output: str,
    quarantine: str,
    run: Run,
    *,
    form: str | None = None,
    schemas: SchemasById = shop.SCHEMAS,
) -> StreamingQuery:
    """Decode one topic into a typed log that downstream jobs can read as a stream.

    `form` is the value format: 'string', 'double' or a record name. It is optional for shop topics.
    """
    form = form or shop.TOPIC_FORMATS[topic]

    def process_batch(batch: MicroBatch) -> None:
        records = as_log(_decode_batch(batch, {topic: form}, schemas, quarantine), form)
        batch.append(output, batch.counted(records, records_out=True))

    return run.in_batches(_stream_topics(spark, source, [topic], run), process_batch)


@keeps_settings
def export_results(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    *,
    topic: str,
    partitions: int = shop.LOG_PARTITIONS,
    key_column: str = "record_key",
    value_column: str = "payload",
    time_column: str = "ts",
    order_columns: Sequence[str] = ("seq",),
    changelog_key: Sequence[str] = (),
) -> StreamingQuery:
    """Publish another job's output to a topic, preserving per-key ordering and record timestamps.

    Keys and values may be binary, string or double; null values remain tombstones. `time_column`
    holds a timestamp or epoch milliseconds. All rows are published, ordered by source batch and
    then by `order_columns`. If `changelog_key` is set, only the latest pending row for that key is
    published. The job fails before writing anything if a required column is missing.
    """
    if run.max_files:
        raise ValueError(
            "max_files would split the source's batches and lose their order"
        )
    required_cols = [
        key_column,
        value_column,
        time_column,
        *order_columns,
        *changelog_key,
    ]
    schema = read_column_schema(spark, source, required_cols).add(BATCH_COLUMN, "long")
    sort_cols = [BATCH_COLUMN, *order_columns]
    key = _encode_field(schema[key_column])
    ts = F.col(time_column)
    is_millis = isinstance(schema[time_column].dataType, IntegralType)
    output_cols = {
        "partition_no": partition_for_key(key, partitions),
        "ts": F.timestamp_millis(ts) if is_millis else ts,
        "key_bytes": key,
        "value_bytes": _encode_field(schema[value_column]),
        "position": F.struct(*sort_cols),
    }

    def process_batch(batch: MicroBatch) -> None:
        records = batch.rows
        to_publish = (
            get_latest_per_key(records, changelog_key, output_cols["position"])
            if changelog_key
            else records
        )
        publish_topic(
            batch,
            to_publish.withColumns(output_cols).select(*output_cols),
            output,
            topic,
            ["position"],
        )

    return run.in_batches(run.read(spark, source, schema), process_batch)


def decode_topics(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    *,
    topics: Sequence[str] = tuple(shop.TOPIC_FORMATS),
    schemas: SchemasById = shop.SCHEMAS,
) -> None:
    """Decode captured topics into one typed table and quarantine undecodable records."""
    formats = {topic: shop.TOPIC_FORMATS[topic] for topic in topics}
    capture = _read_topics(spark, source, topics).distinct()
    with cached(decode_capture(capture, formats, schemas)) as decoded:
        select_valid_records(decoded).write.parquet(output)
        select_dead_letters(decoded).write.parquet(quarantine)


def store_topics(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    *,
    topics: Sequence[str] = tuple(shop.TOPIC_FORMATS),
    schemas: SchemasById = shop.SCHEMAS,
) -> None:
    """Like `decode_topics`, but write two stored tables that `replay_dead_letters` can update."""
    formats = {topic: shop.TOPIC_FORMATS[topic] for topic in topics}
    capture = _read_topics(spark, source, topics).distinct()
    with cached(decode_capture(capture, formats, schemas)) as decoded:
        for path, df in (output, select_valid_records(decoded)), (
            quarantine,
            select_dead_letters(decoded),
        ):
            StoredTable(spark, path, df.schema, _DEDUP_KEY_COLUMNS).replace(df)


def replay_dead_letters(
    spark: SparkSession,
    quarantine: str,
    output: str,
    *,
    topics: Sequence[str] = tuple(shop.TOPIC_FORMATS),
    schemas: SchemasById = shop.SCHEMAS,
) -> None:
    """Retry records quarantined by `store_topics`, moving those that decode to its output table.

    The capture is not re-read. Records are upserted by topic and `seq` before being deleted from
    quarantine, so an interrupted replay is safe to rerun. Nothing is written if none are recovered.
    """
    output_table = StoredTable.open(spark, output)
    quarantine_table = StoredTable.open(spark, quarantine)
    formats = {topic: shop.TOPIC_FORMATS[topic] for topic in topics}
    decoded = decode_capture(quarantine_table.read().drop("reason"), formats, schemas)
    with cached(decoded.filter(F.col("reason").isNull())) as recovered:
        if not recovered.isEmpty():
            output_table.upsert(select_valid_records(recovered).to(output_table.schema))
            quarantine_table.upsert(recovered.withColumn(DELETED, F.lit(True)))


def decode_user_table(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    *,
    topic: str = "user_update",
    schemas: SchemasById = shop.SCHEMAS,
) -> None:
    """Write current users from the framed Avro changelog. Corrupt records never delete a user."""
    capture = _read_topics(spark, source, [topic])
    with cached(decode_capture(capture, {topic: shop.USER.name}, schemas)) as decoded:
        users = materialize_table(
            select_valid_records(decoded).select("record_key", "seq", "payload")
        )
        users.select("record_key", "seq", *contact_columns()).write.parquet(output)
        select_dead_letters(decoded).write.parquet(quarantine)


def find_dead_letters(
    spark: SparkSession,
    source: str,
    quarantine: str,
    *,
    schemas: SchemasById = shop.SCHEMAS,
) -> None:
    """Quarantine all undecodable records and log their counts by topic and reason."""
    capture = read_log(spark, source, CAPTURE_SCHEMA)
    dead_letters = select_dead_letters(
        decode_capture(capture, shop.TOPIC_FORMATS, schemas)
    )
    dead_letters.write.parquet(quarantine)
    # Group unknown topics together to bound the size of the report.
    topic = F.when(F.col("reason") != "unknown_topic", F.col("topic")).otherwise(
        "other topics"
    )
    counts = (
        read_log(spark, quarantine, dead_letters.schema)
        .groupBy(topic, "reason")
        .count()
    )
    for topic_name, reason, count in sorted(counts.collect()):
        logger.info("%s: %d records with %s", topic_name, count, reason)


def encode_log(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    schema_id: int,
    *,
    schemas: SchemasById = shop.SCHEMAS,
) -> None:
    """Write a typed log as framed Avro and quarantine payloads with missing required fields."""
    schema = schemas[schema_id]
    payload = F.col("payload")
    log = read_log(spark, source, log_schema(schema.spark_type))
    checked = log.withColumn("missing_fields", missing_fields(payload, schema))
    is_valid = F.col("missing_fields") == ""
    encoded_cols = _key_value_columns(encode_frame(payload, schema_id, schema))
    checked.filter(is_valid).select(
        "seq", "partition_no", "ts", *encoded_cols
    ).write.parquet(output)
    checked.filter(~is_valid).write.parquet(quarantine)


def encode_prices(spark: SparkSession, source: str, output: str) -> None:
    """Write each order's price as a record with a string key and an 8-byte double value."""
    encoded_cols = _key_value_columns(
        encode_double(shop.price_or_default(F.col("payload")))
    )
    orders = read_log(spark, source, shop.ELECTRONIC_LOG_SCHEMA)
    orders.select("seq", "partition_no", "ts", *encoded_cols).write.parquet(output)


def _read_topics(spark: SparkSession, source: str, topics: Sequence[str]) -> DataFrame:
    return read_log(spark, source, CAPTURE_SCHEMA).filter(
        F.col("topic").isin(list(topics))
    )


def _stream_topics(
    spark: SparkSession, source: str, topics: Sequence[str], run: Run
) -> DataFrame:
    if broker.is_broker_address(source):
        return broker.stream_topics(spark, source, topics)
    capture = run.read(spark, source, CAPTURE_SCHEMA)
    return capture.filter(F.col("topic").isin(list(topics))) if topics else capture


def _decode_batch(
    batch: MicroBatch, formats: Mapping[str, str], schemas: SchemasById, quarantine: str
) -> DataFrame:
    """Decode and deduplicate across batches; quarantine dead letters and return valid records."""
    decoded = decode_capture(batch.rows.distinct(), formats, schemas)
    new_records = deduplicate_across_batches(batch, decoded, _DEDUP_KEY_COLUMNS)
    batch.append(
        quarantine,
        batch.counted(select_dead_letters(new_records), records_undecodable=True),
    )
    return select_valid_records(new_records)


def _encode_field(field: StructField) -> Column:
    type_name = field.dataType.simpleString()
    if type_name not in _ENCODERS:
        raise ValueError(
            f"{field.name} is {type_name}; only {', '.join(_ENCODERS)} can be sent"
        )
    return _ENCODERS[type_name](F.col(field.name))


def _key_value_columns(value: Column) -> tuple[Column, Column]:
    return encode_text(F.col("record_key")).alias("key_bytes"), value.alias(
        "value_bytes"
    )
