"""Message-queue (Kafka) input.

Records are read with Spark's Kafka source and decoded into the same columns
the jobs use for queue records: topic, msg_partition, msg_offset, msg_ts,
msg_key, value (text).  Start positions come from an explicit JSON map (for
instance built from a positions table), ``earliest``/``latest``, or a time;
after the first run the streaming checkpoint decides where to resume.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def decode_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows (binary key/value) as queue records with text."""
    return raw.select("topic", F.col("partition").alias("msg_partition"),
                      F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_ts"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"))


def starting_offsets_json(positions: dict[str, dict[int, int]]) -> str:
    """``{"topic": {"0": 42}}`` text for the ``startingOffsets`` option.

    ``positions`` is small (one number per partition), e.g. gathered from a
    positions table with one row per topic partition.
    """
    return json.dumps({t: {str(p): int(o) for p, o in parts.items()}
                       for t, parts in positions.items()})


def read_queue(spark: SparkSession, servers: str, topics: str, start: str = "latest",
               streaming: bool = True, options: dict[str, str] | None = None) -> DataFrame:
    """Records of ``topics`` (comma list) from a Kafka cluster.

    ``start`` is ``earliest``, ``latest`` or a JSON map of offsets.  New
    partitions are discovered by the source on every trigger.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", start))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return decode_records(reader.load())
