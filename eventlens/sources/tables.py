"""Declared schemas of the raw input tables and a reader for them.

Every input is read with an explicit schema, never inferred, so a drifted
file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_BEHAVIOR = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts_s", T.LongType()),
])

LOGIN_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("login_state", T.StringType()),
    T.StructField("ts_s", T.LongType()),
])

AD_CLICK_LOG = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ts_s", T.LongType()),
])

ORDER_LOG = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("ts_s", T.LongType()),
])

RECEIPT_LOG = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("pay_channel", T.StringType()),
    T.StructField("ts_s", T.LongType()),
])

APP_MARKETING = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

QUEUE_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

TICKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("tick_key", T.StringType()),
    T.StructField("tick_value", T.LongType()),
])

PEOPLE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("ip", T.StringType()),
])

COUNTRY_DICT = T.StructType([
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

BLOCKLIST = T.StructType([
    T.StructField("user_name", T.StringType()),
    T.StructField("flag", T.BooleanType()),
])

OFFSET_STORE = T.StructType([
    T.StructField("monitor_type", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("stored_offset", T.LongType()),
    T.StructField("update_time", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": USER_BEHAVIOR,
    "login_log": LOGIN_LOG,
    "ad_click_log": AD_CLICK_LOG,
    "order_log": ORDER_LOG,
    "receipt_log": RECEIPT_LOG,
    "app_marketing": APP_MARKETING,
    "queue_messages": QUEUE_MESSAGES,
    "ticks": TICKS,
    "people": PEOPLE,
    "country_dict": COUNTRY_DICT,
    "blocklist": BLOCKLIST,
    "offset_store": OFFSET_STORE,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def task_count(table: DataFrame, rows: int = 500_000) -> int:
    """Number of tasks that get about ``rows`` rows each when ``table`` is shuffled.

    With it the memory of a task after the shuffle stays the same while the
    table grows.  For a table as read, Spark counts the rows from the Parquet
    footers.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, ceil(table.count() / rows))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one Parquet table of ``folder`` as a file stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(folder, name))
