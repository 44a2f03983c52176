"""Message-queue (Kafka) output.

Rows become records with a text key and value; Spark's Kafka sink retries
failed sends and, with a checkpoint, delivers every record at least once
(consumers remove exact repeats).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRODUCER_DEFAULTS = {"kafka.acks": "all", "kafka.retries": "3"}


def as_records(df: DataFrame, key: Column | str | None, value: Column | str,
               headers: dict[str, Column | str] | None = None) -> DataFrame:
    """The ``key``/``value`` (and optional ``headers``) columns the sink takes."""
    def col(c):
        return F.col(c) if isinstance(c, str) else c

    cols = [(col(key).cast("string") if key is not None else F.lit(None).cast("string"))
            .alias("key"), col(value).cast("string").alias("value")]
    if headers:
        cols.append(F.array(*[F.struct(F.lit(name).alias("key"),
                                       col(c).cast("string").cast("binary").alias("value"))
                              for name, c in headers.items()]).alias("headers"))
    return df.select(*cols)


def write_queue(records: DataFrame, servers: str, topic: str, checkpoint: str | None = None,
                options: dict[str, str] | None = None):
    """Write records to ``topic``; a streaming DataFrame returns the started query."""
    opts = {**PRODUCER_DEFAULTS, "kafka.bootstrap.servers": servers, "topic": topic,
            **(options or {})}
    if records.isStreaming:
        writer = records.writeStream.format("kafka").options(**opts)
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    records.write.format("kafka").options(**opts).save()
    return None
