"""Queries that run wire-format jobs on a directory of shop tables and return readable output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.scalars import decode_double, decode_text
from millrace.functions.times import DAY, period_start
from millrace.operators.records import with_record_time, union_by_name, union_with_label
from millrace.operators.scan import running_sum, scan
from millrace.operators.tables import get_latest_per_key
from millrace.plans.pairing.pairs import PAIR_KEY
from millrace.plans.separation.jobs import separate_orders
from millrace.plans.shop import FIXED_CLOCK_MS, SCHEMAS, table_path
from millrace.plans.totals.jobs import total_prices_per_order
from millrace.plans.wire import jobs
from millrace.plans.workspace import Workspace
from millrace.schemas import CAPTURE_SCHEMA
from millrace.sources.logs import read_log
from millrace.sources.stored import StoredTable, read_table
from millrace.sources.wire import DOUBLE
from millrace.streaming.runner import await_termination

_CAPTURE_TABLE = "wire_records"
_ELECTRONIC_TOPICS = ("electronic_order", "user_electronic_order")
_EXPORT_SCHEMA_IDS = {
    "user_updates": 1,
    "appliance_orders": 2,
    "user_electronic_orders": 4,
}


def wire_price_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest total per product, decoded from the wire-format job's output."""
    workspace = Workspace(spark)
    source = table_path(data_dir, _CAPTURE_TABLE)
    await_termination(
        jobs.total_encoded_prices(
            spark, source, workspace.output, workspace.quarantine, workspace.run
        )
    )
    return workspace.latest("key_bytes").select(_decode_key(), _decode_total())


def wire_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final hourly totals, decoded from the wire-format job's output."""
    workspace = Workspace(spark)
    source = table_path(data_dir, _CAPTURE_TABLE)
    await_termination(
        jobs.total_encoded_windows(
            spark, source, workspace.output, workspace.quarantine, workspace.run
        )
    )
    return workspace.rows().select(
        "partition_no", _decode_key(), "window_start_ms", _decode_total()
    )


def wire_combined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return combined orders from the wire-format join as hex-encoded Avro frames."""
    workspace = Workspace(spark)
    source = table_path(data_dir, _CAPTURE_TABLE)
    paths = source, workspace.output, workspace.quarantine
    await_termination(
        jobs.combine_encoded_orders(
            spark, *paths, workspace.run, clock_ms=FIXED_CLOCK_MS
        )
    )
    return workspace.latest(*PAIR_KEY).select(
        *PAIR_KEY, _decode_key(), "ts_ms", _hex("value")
    )


def wire_order_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain the ingest, order filter and export jobs, and return the decoded output."""
    ingested = Workspace(spark)
    filtered = Workspace(spark)
    exported = Workspace(spark)
    source = table_path(data_dir, _CAPTURE_TABLE)
    await_termination(
        jobs.ingest_topic(
            spark,
            source,
            "order_message",
            ingested.output,
            ingested.quarantine,
            ingested.run,
        )
    )
    await_termination(
        separate_orders(
            spark, ingested.output, filtered.output, filtered.quarantine, filtered.run
        )
    )
    paths = filtered.output, exported.output
    await_termination(
        jobs.export_results(spark, *paths, exported.run, topic="order_number")
    )
    return exported.rows().select(
        _decode_key(), decode_text(F.col("value_bytes")).alias("order_number")
    )


def wire_latest_order_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per key from the wire-format table filter, including tombstones."""
    workspace = Workspace(spark)
    source = table_path(data_dir, _CAPTURE_TABLE)
    paths = source, workspace.output, workspace.quarantine
    await_termination(jobs.separate_latest_encoded_orders(spark, *paths, workspace.run))
    latest = with_record_time(get_latest_per_key(workspace.rows(), ["key_bytes"]))
    return latest.select(_decode_key(), "ts_ms", _hex("value"))


def wire_periodic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all decoded snapshot records from the wire-format periodic totals job."""
    workspace = Workspace(spark)
    source = table_path(data_dir, _CAPTURE_TABLE)
    paths = source, workspace.output, workspace.quarantine
    await_termination(
        jobs.publish_encoded_periodic_totals(spark, *paths, workspace.run)
    )
    tick_ms = F.unix_millis("ts").alias("tick_ms")
    return workspace.rows().select(
        "partition_no", tick_ms, _decode_key(), _decode_total(), "seq"
    )


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the running totals through a topic and number the updates for each key."""
    totals = Workspace(spark)
    exported = Workspace(spark)
    ingested = Workspace(spark)
    source = table_path(data_dir, "electronic_orders")
    topic = "running_total"
    await_termination(total_prices_per_order(spark, source, totals.output, totals.run))
    settings = {"topic": topic, "value_column": "total", "time_column": "ts_ms"}
    await_termination(
        jobs.export_results(
            spark, totals.output, exported.output, exported.run, **settings
        )
    )
    paths = ingested.output, ingested.quarantine
    await_termination(
        jobs.ingest_topic(
            spark, exported.output, topic, *paths, ingested.run, form=DOUBLE
        )
    )

    updates = with_record_time(ingested.rows()).withColumnRenamed("payload", "total")
    numbered = scan(updates, ["record_key"], ["seq"], update_no=running_sum(F.lit(1)))
    return numbered.select(
        "record_key", "update_no", "ts_ms", "total", "partition_no", "seq"
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Avro order's outcome after a load without the older schema and then a replay."""
    workspace = Workspace(spark)
    source = table_path(data_dir, _CAPTURE_TABLE)
    paths = source, workspace.output, workspace.quarantine
    jobs.store_topics(spark, *paths, topics=_ELECTRONIC_TOPICS, schemas={4: SCHEMAS[4]})
    jobs.replay_dead_letters(
        spark, workspace.quarantine, workspace.output, topics=_ELECTRONIC_TOPICS
    )

    initial_load = StoredTable.open(spark, workspace.output).read(version=0)
    loaded = initial_load.select("topic", "seq", F.lit("loaded").alias("outcome"))
    records = union_by_name(
        workspace.table()
        .join(loaded, ["topic", "seq"], "left")
        .fillna({"outcome": "recovered"}),
        read_table(spark, workspace.quarantine).withColumn(
            "outcome", F.lit("quarantined")
        ),
    )
    return with_record_time(records).select(
        "topic",
        "seq",
        "ts_ms",
        "outcome",
        "record_key",
        "payload.order_id",
        "payload.price",
    )


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the capture and return summary statistics by topic and day."""
    workspace = Workspace(spark)
    await_termination(
        jobs.archive_topics(
            spark, table_path(data_dir, _CAPTURE_TABLE), workspace.output, workspace.run
        )
    )
    day_start = period_start(F.unix_millis("ts"), DAY).alias("day_start_ms")
    return (
        read_log(spark, workspace.output, CAPTURE_SCHEMA)
        .groupBy("topic", day_start)
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.col("value_bytes").isNull()).alias("n_null_values"),
            F.zeroifnull(F.sum(F.length("value_bytes"))).alias("value_size"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
    )


def avro_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode framed Avro electronic orders of both schema versions into one typed table."""
    orders = _run_decode(spark, data_dir, *_ELECTRONIC_TOPICS)
    schema_id = F.col("schema_id").cast("int")
    flattened = orders.select(
        "topic", "seq", "record_key", "ts_ms", schema_id, "payload.*"
    )
    return flattened.withColumnRenamed("time", "time_ms")


def scalar_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topics with string or double values into one typed table."""
    records = _run_decode(spark, data_dir, "order_message", "price_quote")
    return records.select(
        "topic", "seq", "record_key", "ts_ms", "text_value", "double_value"
    )


def wire_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current users, materialized from the framed Avro changelog."""
    workspace = Workspace(spark)
    jobs.decode_user_table(
        spark,
        table_path(data_dir, _CAPTURE_TABLE),
        workspace.output,
        workspace.quarantine,
    )
    return workspace.rows()


def wire_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every undecodable captured record with its failure reason."""
    workspace = Workspace(spark)
    jobs.find_dead_letters(
        spark, table_path(data_dir, _CAPTURE_TABLE), quarantine=workspace.output
    )
    return workspace.rows().select(
        "topic", "seq", "reason", F.length("value_bytes").alias("value_size")
    )


def avro_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the user-keyed logs as framed Avro and return the keys and values in hex."""
    workspace, exports = Workspace(spark), {}
    for table, schema_id in _EXPORT_SCHEMA_IDS.items():
        output = f"{workspace.output}/{table}"
        quarantine = f"{workspace.quarantine}/{table}"
        jobs.encode_log(
            spark, table_path(data_dir, table), output, quarantine, schema_id
        )
        exports[table] = spark.read.parquet(output).select(
            "seq", _hex("key"), _hex("value")
        )
    return union_with_label(exports, "source_table")


def scalar_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each order's key and price as unframed bytes and return them in hex."""
    workspace = Workspace(spark)
    jobs.encode_prices(
        spark, table_path(data_dir, "electronic_orders"), workspace.output
    )
    return with_record_time(workspace.rows()).select(
        "seq", "ts_ms", _hex("key"), _hex("value")
    )


def _run_decode(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    workspace = Workspace(spark)
    source = table_path(data_dir, _CAPTURE_TABLE)
    jobs.decode_topics(
        spark, source, workspace.output, workspace.quarantine, topics=topics
    )
    return with_record_time(workspace.rows())


def _decode_key() -> Column:
    return decode_text(F.col("key_bytes")).alias("record_key")


def _decode_total() -> Column:
    return decode_double(F.col("value_bytes")).alias("total")


def _hex(prefix: str) -> Column:
    return F.hex(f"{prefix}_bytes").alias(f"{prefix}_hex")
