"""Publishing job results to a topic backed by a directory or a broker."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from millrace.operators.scan import with_row_number
from millrace.schemas import CAPTURE_SCHEMA
from millrace.sources import broker
from millrace.streaming.batch import MicroBatch


def publish_topic(
    batch: MicroBatch,
    records: DataFrame,
    destination: str,
    topic: str,
    order_by: Sequence[str],
) -> None:
    """Publish records with `partition_no`, `ts`, `key_bytes` and `value_bytes` in the given order.

    Directory output is exactly-once and uses `CAPTURE_SCHEMA`, with a `seq` that starts at 0 and
    continues across batches. Broker delivery is at-least-once.
    """
    if broker.is_broker_address(destination):
        broker.send(
            batch.counted(records, records_out=True), destination, topic, order_by
        )
        return
    first_seq = batch.marks_after(batch.number - 1).get("next_seq", 0)
    observation = Observation()
    sequenced = with_row_number(records, order_by, "seq", first_seq).withColumn(
        "topic", F.lit(topic)
    )
    capture = sequenced.select(*CAPTURE_SCHEMA.names).observe(
        observation, F.count("*").alias("n_records")
    )
    batch.append(destination, batch.counted(capture, records_out=True))
    batch.marks["next_seq"] = first_seq + observation.get["n_records"]
