"""The shop's record schemas, tables, topics and default settings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from millrace.functions.records import cast_with_default
from millrace.functions.times import TumblingWindows
from millrace.operators.records import drop_incomplete_records, with_record_time
from millrace.schemas import CAPTURE_SCHEMA, Field, RecordSchema, log_schema
from millrace.sources.logs import read_log
from millrace.sources.wire import DOUBLE, TEXT

# Default job settings.
ORDER_PREFIX = "orderNumber-"
ORDER_CUTOFF = 1000
JOIN_WINDOW = timedelta(seconds=1800)
WINDOW_SIZE = timedelta(minutes=60)
WINDOW_GRACE = timedelta(minutes=5)
TICK_INTERVAL = timedelta(seconds=30)
PUBLISH_INTERVAL = timedelta(seconds=2)
LOG_PARTITIONS = 12

HOURLY = TumblingWindows(WINDOW_SIZE, WINDOW_GRACE)

# Queries use this fixed processing time instead of the wall clock to keep results deterministic.
FIXED_CLOCK_MS = 1_710_000_000_000

# Record schemas, with fields in serialization order.
PRICE = Field("price", "double", default=0.0)
TIME = Field("time", "long")
USER = RecordSchema("User", (Field("name"), Field("address"), Field("user_id")))
APPLIANCE_ORDER = RecordSchema(
    "ApplianceOrder", (Field("order_id"), Field("appliance_id"), Field("user_id"), TIME)
)
ELECTRONIC_ORDER = RecordSchema(
    "ElectronicOrder",
    (Field("order_id"), Field("electronic_id"), Field("user_id"), PRICE, TIME),
)
SUBMITTED_ORDER = RecordSchema(
    "SubmittedOrder",
    (*ELECTRONIC_ORDER.without("time").fields, Field("time_ms", "long")),
)
COMBINED_ORDER = RecordSchema(
    "CombinedOrder",
    (
        Field("electronic_order_id"),
        Field("appliance_order_id"),
        Field("appliance_id"),
        Field("user_name", default=""),
        TIME,
    ),
)

# Schemas by the ID in the frame header, and the value format of each topic.
SCHEMAS = {
    1: USER,
    2: APPLIANCE_ORDER,
    3: ELECTRONIC_ORDER.without("price"),
    4: ELECTRONIC_ORDER,
    5: COMBINED_ORDER,
}
TOPIC_FORMATS = {
    "order_message": TEXT,
    "price_quote": DOUBLE,
    "user_update": USER.name,
    "appliance_order": APPLIANCE_ORDER.name,
    "electronic_order": ELECTRONIC_ORDER.name,
    "user_electronic_order": ELECTRONIC_ORDER.name,
}

MESSAGE_LOG_SCHEMA = log_schema(StringType())
ELECTRONIC_LOG_SCHEMA = log_schema(ELECTRONIC_ORDER.spark_type)
APPLIANCE_LOG_SCHEMA = log_schema(APPLIANCE_ORDER.spark_type)
USER_LOG_SCHEMA = log_schema(USER.spark_type)
SUBMISSIONS_SCHEMA = StructType(
    [StructField("submission_no", LongType()), *SUBMITTED_ORDER.spark_type]
)

LOG_SCHEMAS = {
    "order_messages": MESSAGE_LOG_SCHEMA,
    "electronic_orders": ELECTRONIC_LOG_SCHEMA,
    "user_electronic_orders": ELECTRONIC_LOG_SCHEMA,
    "appliance_orders": APPLIANCE_LOG_SCHEMA,
    "user_updates": USER_LOG_SCHEMA,
}
TABLE_SCHEMAS = {
    **LOG_SCHEMAS,
    "order_submissions": SUBMISSIONS_SCHEMA,
    "wire_records": CAPTURE_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the Parquet path of a table under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a shop table with its declared schema."""
    return read_log(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def price_or_default(order: Column) -> Column:
    """Return the order's price, or the default if unset. Null only if the order is null."""
    return F.when(order.isNotNull(), cast_with_default(order[PRICE.name], PRICE))


def select_order_amounts(orders: DataFrame) -> DataFrame:
    """Select the columns needed to aggregate timestamped orders, with the price as `amount`."""
    amount = price_or_default(F.col("payload")).alias("amount")
    return orders.select("seq", "partition_no", "record_key", "ts_ms", amount)


def sales(orders: DataFrame) -> DataFrame:
    """Return order amounts for records with a non-null key and payload, using record timestamps."""
    return select_order_amounts(with_record_time(drop_incomplete_records(orders)))


def filter_valid_orders(order_amounts: DataFrame) -> DataFrame:
    """Filter `select_order_amounts` output to rows with a non-null key, amount and event time."""
    key = F.col("record_key")
    amount = F.col("amount")
    time_ms = F.col("ts_ms")
    return order_amounts.filter(
        key.isNotNull() & amount.isNotNull() & time_ms.isNotNull()
    )


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product-keyed order log and apply `sales`."""
    return sales(load(spark, data_dir, "electronic_orders"))
