"""Read and write Kafka topics with Spark's `kafka` connector (a separate Spark package)."""

from collections.abc import Iterable, Sequence
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONNECTOR = "kafka"

_MAX_PARTITIONS = 1 << 16


def is_broker_address(address: str) -> bool:
    """Return whether `address` has the form `kafka://host:port[,host:port][?option=value&...]`."""
    return address.startswith(f"{CONNECTOR}://")


def parse_connector_options(address: str) -> dict[str, str]:
    """Parse the bootstrap servers and query-string connector options from a broker address."""
    url = urlsplit(address)
    return {"kafka.bootstrap.servers": url.netloc, **dict(parse_qsl(url.query))}


def stream_topics(
    spark: SparkSession, address: str, topics: Iterable[str]
) -> DataFrame:
    """Stream `topics` in the capture schema, starting from the earliest offsets by default."""
    options = {"subscribe": ",".join(topics), "startingOffsets": "earliest"}
    reader = spark.readStream.format(CONNECTOR).options(
        **options | parse_connector_options(address)
    )
    return from_kafka_messages(reader.load())


def from_kafka_messages(messages_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the capture schema.

    Offsets are only unique per partition, so `seq` combines offset and partition. It is unique
    within a topic and increases with the offset.
    """
    return messages_df.select(
        (F.col("offset") * _MAX_PARTITIONS + F.col("partition")).alias("seq"),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("ts"),
        F.col("key").alias("key_bytes"),
        F.col("value").alias("value_bytes"),
    )


def send(
    records_df: DataFrame, address: str, topic: str, order_by: Sequence[str]
) -> None:
    """Write encoded records to a Kafka topic, ordered by `order_by` within each key."""
    writer = (
        to_kafka_messages(records_df, order_by).write.format(CONNECTOR).mode("append")
    )
    writer.options(**{"topic": topic} | parse_connector_options(address)).save()


def to_kafka_messages(records_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Convert encoded records to the Kafka sink schema.

    Kafka preserves order per producer, so all records for a key are routed to the same task.
    Records with a null key need no ordering and are spread across tasks.
    """
    shuffle_key = F.when(F.col("key_bytes").isNull(), F.hash(*order_by)).otherwise(
        F.hash("key_bytes")
    )
    sorted_df = records_df.repartition(
        "partition_no", shuffle_key
    ).sortWithinPartitions(*order_by)
    return sorted_df.select(
        F.col("key_bytes").alias("key"),
        F.col("value_bytes").alias("value"),
        F.col("partition_no").alias("partition"),
        _time_header().alias("headers"),
    )


def _time_header() -> Column:
    """Build a header with `ts` in epoch millis, as the connector can't set message timestamps."""
    timestamp_bytes = F.unix_millis("ts").cast("string").cast("binary")
    return F.array(
        F.struct(F.lit("ts_ms").alias("key"), timestamp_bytes.alias("value"))
    )
