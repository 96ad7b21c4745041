"""Jobs that create, validate, deduplicate, replay and compact logs."""

import json
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.records import missing_fields, with_defaults
from millrace.functions.times import DAY
from millrace.operators.records import rekey, union_with_label
from millrace.operators.scan import with_row_number
from millrace.operators.tables import compact_changelog
from millrace.plans import shop
from millrace.schemas import RecordSchema, log_schema
from millrace.sources.batches import BATCH_COLUMN, BatchDirectory
from millrace.sources.logs import check_schema, read_log
from millrace.sources.paths import SharedPath
from millrace.sources.stored import StoredTable
from millrace.streaming.batch import MicroBatch
from millrace.streaming.history import deduplicate_across_batches
from millrace.streaming.runner import Run
from millrace.streaming.settings import keeps_settings

# Spark stores timestamps as signed 64-bit microseconds.
_LATEST_TIMESTAMP_MS = (2**63 - 1) // 1000


def fit_submissions(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    *,
    strict: bool = False,
) -> None:
    """Conform submitted orders to the order schema and write them with defaults applied.

    Submissions missing a required field are quarantined, or fail the job if `strict` is set.
    """
    submissions = _read_submissions(spark, source)
    is_complete = F.col("missing_fields") == ""
    order = with_defaults(F.col("order"), shop.ELECTRONIC_ORDER, strict=strict).alias(
        "order"
    )
    price_defaulted = F.col("price").isNull().alias("price_defaulted")
    accepted = submissions if strict else submissions.filter(is_complete)
    conformed = accepted.select("submission_no", order, price_defaulted)
    conformed.select("submission_no", "order.*", "price_defaulted").write.parquet(
        output
    )
    submissions.filter(~is_complete).drop("order").write.parquet(quarantine)


def publish_submissions(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    *,
    key_field: str = "electronic_id",
    time_field: str = "time_ms",
    partitions: int = shop.LOG_PARTITIONS,
) -> None:
    """Write submitted orders as a keyed, timestamped, partitioned log.

    The submission number is used as `seq`, which preserves ordering without a sort. Submissions
    with missing fields or an invalid timestamp are quarantined.
    """
    submissions = _read_submissions(spark, source)
    has_valid_time = F.col(time_field).between(0, _LATEST_TIMESTAMP_MS).eqNullSafe(True)
    reason = F.when(F.col("missing_fields") != "", "missing_field").when(
        ~has_valid_time, "bad_time"
    )
    order = with_defaults(F.col("order"), shop.ELECTRONIC_ORDER)
    records = rekey(
        submissions.filter(reason.isNull()), F.col(key_field), order, partitions
    )
    records.withColumns(
        {"seq": F.col("submission_no"), "ts": F.timestamp_millis(time_field)}
    ).select(*shop.ELECTRONIC_LOG_SCHEMA.names).write.parquet(output)
    rejected = submissions.withColumn("reason", reason).dropna(subset="reason")
    rejected.drop("order").write.parquet(quarantine)


def validate_orders(
    spark: SparkSession, source: str, output: str, quarantine: str
) -> None:
    """Validate the three order logs in the `source` directory and write valid records to `output`.

    Invalid records go to `quarantine`, with the failed checks listed in `problems`. A record is
    invalid if the other jobs would skip it or if its key does not match its payload.
    """
    validated_logs = {
        table: _read_and_validate_log(
            spark, shop.table_path(source, table), schema, key_field
        )
        for table, schema, key_field in (
            ("electronic_orders", shop.ELECTRONIC_ORDER, "electronic_id"),
            ("user_electronic_orders", shop.ELECTRONIC_ORDER, "user_id"),
            ("appliance_orders", shop.APPLIANCE_ORDER, "user_id"),
        )
    }
    is_valid = F.col("problems") == ""
    for table, records in validated_logs.items():
        records.filter(is_valid).drop("problems").write.parquet(
            shop.table_path(output, table)
        )
    invalid_records = union_with_label(validated_logs, "source_table").filter(~is_valid)
    invalid_records.withColumn("problems", F.split("problems", ",")).write.parquet(
        quarantine
    )


@keeps_settings
def remove_resent_orders(
    spark: SparkSession, source: str, output: str, run: Run
) -> StreamingQuery:
    """Deduplicate orders by key, timestamp and payload across all batches, keeping the first."""

    def deduplicate_batch(batch: MicroBatch) -> DataFrame:
        deduplicated = batch.rows.groupBy("ts", "record_key", "payload").agg(
            F.min("seq").alias("seq"),
            F.min_by("partition_no", "seq").alias("partition_no"),
        )
        new_records = deduplicate_across_batches(
            batch, deduplicated, ["ts", "record_key", "payload"]
        )
        return new_records.select(*shop.ELECTRONIC_LOG_SCHEMA.names)

    return run.in_log_order(
        run.read(spark, source, shop.ELECTRONIC_LOG_SCHEMA), deduplicate_batch, output
    )


@keeps_settings
def copy_log(
    spark: SparkSession, source: str, output: str, table: str, run: Run
) -> StreamingQuery:
    """Append every record of a log to `output` exactly once. `table` selects the log schema."""
    return run.to_files(run.read(spark, source, shop.LOG_SCHEMAS[table]), output)


def cut_log(
    spark: SparkSession, source: str, output: str, *, segments: int = 8
) -> None:
    """Split a log into `segments` equal-sized segments in `seq` order, for `replay_log`.

    The `records` subdirectory of the output is itself a log, containing each record once, unchanged.
    """
    log = spark.read.parquet(source).drop(BATCH_COLUMN)
    root = SharedPath(spark, output)
    segment = F.call_function(
        "div", F.col("_rank") * segments, F.lit(max(log.count(), 1))
    )
    segmented = (
        with_row_number(log, ["seq"], "_rank")
        .withColumn(BATCH_COLUMN, segment)
        .drop("_rank")
    )
    segmented.write.partitionBy(BATCH_COLUMN).parquet(str(root / "records"))
    (root / "schema.json").write_text(log.schema.json())
    for segment_no in range(segments):
        (root / "segments" / str(segment_no)).write_text(f"{segment_no}\n")


@keeps_settings
def replay_log(
    spark: SparkSession, source: str, output: str, run: Run
) -> StreamingQuery:
    """Append the segments from `cut_log` to a log in order, one full segment per micro-batch.

    With `run.every` set, downstream jobs receive the historical data as a simulated live stream.
    """
    root = SharedPath(spark, source)
    schema = StructType.fromJson(json.loads((root / "schema.json").read_text()))

    def process_batch(batch: MicroBatch) -> None:
        segments = BatchDirectory(batch.spark, str(root / "records"))
        rows = segments.read_batches(
            {batch.number} & set(segments.numbers()), schema
        ).drop(BATCH_COLUMN)
        batch.append(output, batch.counted(rows, records_out=True))

    # A segment spans multiple files, so micro-batches are driven by one marker file per segment.
    markers = spark.readStream.option("maxFilesPerTrigger", 1).text(
        str(root / "segments")
    )
    return run.in_batches(markers, process_batch)


def compact_messages(
    spark: SparkSession, source: str, output: str, *, keep_deletions: timedelta = DAY
) -> None:
    """Compact the message changelog to the latest record per key and store the result.

    Recent tombstones are retained for lagging consumers. Each run writes a new version of the
    stored table, so the previous version remains readable if the run fails.
    """
    compacted = compact_changelog(
        read_log(spark, source, shop.MESSAGE_LOG_SCHEMA), keep_deletions
    )
    StoredTable(spark, output, shop.MESSAGE_LOG_SCHEMA, ["record_key"]).replace(
        compacted
    )


def _read_submissions(spark: SparkSession, source: str) -> DataFrame:
    """Read and deduplicate submissions, adding an `order` struct and a `missing_fields` column."""
    submission_schema = shop.SUBMITTED_ORDER
    order = F.struct(*submission_schema.spark_type.names)
    return (
        read_log(spark, source, shop.SUBMISSIONS_SCHEMA)
        .distinct()
        .withColumns(
            {
                "order": order.cast(shop.ELECTRONIC_ORDER.spark_type),
                "missing_fields": missing_fields(order, submission_schema),
            }
        )
    )


def _read_and_validate_log(
    spark: SparkSession, path: str, payload_schema: RecordSchema, key_field: str
) -> DataFrame:
    expected_schema = log_schema(payload_schema.spark_type)
    check_schema(spark, path, expected_schema)
    key = F.col("record_key")
    payload = F.col("payload")
    checks = {
        "null_key": key.isNull(),
        "null_payload": payload.isNull(),
        "missing_field": missing_fields(payload, payload_schema) != "",
        "negative_time": payload[shop.TIME.name] < 0,
        "key_mismatch": key != payload[key_field],
    }
    problems = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in checks.items())
    )
    return read_log(spark, path, expected_schema).withColumn("problems", problems)
