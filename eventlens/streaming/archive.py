"""Text archives of a topic, written as its messages arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlens.plans.topics import hourly_text_rows, read_text_buckets, write_text_buckets
from eventlens.session import job_folder, use_utc
from eventlens.sources.tables import table_path
from eventlens.streaming.plumbing import END_MARKER, read_stream, run_until_caught_up


def text_export(spark: SparkSession, sources: Sequence[str], topic: str, out: str, checkpoint: str,
                pattern: str = "yyyy-MM-dd-HH") -> DataStreamWriter:
    """Writes each micro-batch of the topic's messages to files of its own, in a folder per local hour."""
    use_utc(spark)
    messages = read_stream(spark, sources, "queue_messages").where(~F.col(END_MARKER) & (F.col("topic") == topic))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_text_buckets(batch, out, str(batch_id))

    return (hourly_text_rows(messages, pattern).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint))


def follow_text_export(spark: SparkSession, sources: Sequence[str], topic: str, out: str, checkpoint: str,
                       every: str = "10 seconds") -> StreamingQuery:
    """Start an export that goes on until it is stopped, with new files at every interval."""
    return text_export(spark, sources, topic, out, checkpoint).trigger(processingTime=every).start()


def word_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the word messages there are and return what the written files hold."""
    run = job_folder(spark, "word_text_export")
    run_until_caught_up(text_export(spark, [table_path(folder, "queue_messages")], "words", f"{run}/out",
                                    f"{run}/checkpoint"))
    return read_text_buckets(spark, f"{run}/out")
