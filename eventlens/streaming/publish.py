"""Publish a stream of records to an output topic.

A micro-batch counts as done once all its records were sent.  A failed send is
tried again; when that does not help, the job stops, and its next run begins
with the micro-batch that was not sent.  So the topic holds every record, and
exact copies of records are the only repeats.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.enrichment import CODE_TOPIC, country_dict, latest_lookup, published_records
from eventlens.session import job_folder, use_utc
from eventlens.sinks.kafka import as_records, write_queue
from eventlens.sources import dictionary as dct
from eventlens.sources.tables import table_path
from eventlens.streaming.plumbing import END_MARKER, read_stream, run_until_caught_up

Send = Callable[[DataFrame], None]


def to_queue(servers: str, topic: str) -> Send:
    """Send records to a topic of a message queue, with their source position as headers."""
    return lambda records: write_queue(as_records(records, "key", "value", {
        name: name for name in ("source_partition", "source_offset")}), servers, topic)


def to_table(path: str) -> Send:
    """Append records to a table that takes the place of a topic."""
    return lambda records: records.write.mode("append").parquet(path)


def with_retries(send: Send, retries: int = 3, wait_s: float = 1.0) -> Send:
    """Try a failed send again, each time after twice the wait; the last error is raised."""
    def patient(records: DataFrame) -> None:
        for attempt in range(retries + 1):
            try:
                return send(records)
            except Exception:
                if attempt == retries:
                    raise
                time.sleep(wait_s * 2 ** attempt)
    return patient


def run_code_publisher(spark: SparkSession, sources: Sequence[str], dictionary: DataFrame, send: Send, run: str) -> None:
    """Send each country code message that has come since the last run, with its country."""
    use_utc(spark)
    codes = read_stream(spark, sources, "queue_messages").where(~F.col(END_MARKER) & (F.col("topic") == CODE_TOPIC)).select(
        "msg_partition", "msg_offset", "msg_ts", F.col("value").alias("code"))
    entries = dct.snapshot_entries(dictionary)

    def publish(batch: DataFrame, batch_id: int) -> None:
        send(published_records(latest_lookup(batch, entries)))

    run_until_caught_up(codes.writeStream.option("checkpointLocation", f"{run}/checkpoint").foreachBatch(publish))


def enriched_codes_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all code messages to a table; returns its records without copies."""
    run = job_folder(spark, "enriched_codes_publish")
    run_code_publisher(spark, [table_path(folder, "queue_messages")], country_dict(spark, folder),
                       with_retries(to_table(f"{run}/topic")), run)
    return spark.read.parquet(f"{run}/topic").distinct()
