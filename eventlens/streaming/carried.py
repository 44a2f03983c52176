"""Streams that finish in event time with the batch operators.

A micro-batch adds its rows to those still waiting.  Whatever lies further back
than the allowed lateness is complete, so the batch operators can work on it as
they do on a whole table; the rest waits for the next micro-batch.  What a job
carries over is written as one snapshot per micro-batch, and each micro-batch
reads only the snapshot before it.  A repeated micro-batch replaces its own
snapshot and outputs, so a restart neither loses nor repeats anything.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.session import use_utc
from eventlens.streaming.plumbing import BATCH_ID, END_MARKER, read_batches, run_until_caught_up

HOUR_MS = 3_600_000
_NEWEST = "source int, newest long"


def names(columns: str) -> list[str]:
    """The names in a list of columns with plain types."""
    return [column.split()[0] for column in columns.split(",")]


@dataclass
class MicroBatch:
    """New rows (source, t in epoch ms, ...), and what is complete.

    All rows before ``until`` have arrived; those before ``since`` were
    complete in the last micro-batch already.  Both are None while a source
    has not begun.
    """

    spark: SparkSession
    run: str
    batch_id: int
    rows: DataFrame
    since: int | None = None
    until: int | None = None

    def carried(self, name: str, schema: T.StructType | str) -> DataFrame:
        """A table that the micro-batch before left; empty in the first one."""
        if self.batch_id == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.run}/state/{name}/{BATCH_ID}={self.batch_id - 1}")

    def carry(self, name: str, table: DataFrame) -> DataFrame:
        """Leave a table for the next micro-batch; returns it as written."""
        path = f"{self.run}/state/{name}/{BATCH_ID}={self.batch_id}"
        table.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def emit(self, name: str, table: DataFrame, folders: Sequence[str] = ()) -> None:
        """Write rows to an output, in one folder per value of ``folders``."""
        table.write.mode("overwrite").partitionBy(*folders).parquet(f"{self.run}/{name}/{BATCH_ID}={self.batch_id}")

    def complete(self, t: Column) -> Column:
        """Whether all rows up to the time ``t`` have arrived."""
        return F.lit(False) if self.until is None else t < F.lit(self.until)

    def on_time(self) -> DataFrame:
        """The rows that do not belong before what is complete already; the others go to output ``late``."""
        if self.since is None:
            return self.rows
        self.emit("late", self.rows.where(F.col("t") < self.since))
        return self.rows.where(F.col("t") >= self.since)


Step = Callable[[MicroBatch], None]


def run_carried(spark: SparkSession, events: Sequence[DataFrame], run: str, step: Step,
                lateness_ms: int = HOUR_MS, mode: str = "append") -> None:
    """Process all rows of the streams ``events`` (t, end_marker, ...; the same columns) available now.

    Rows may arrive up to ``lateness_ms`` behind the newest row of their
    stream.  ``mode`` is "update" for streams of keyed totals, of which a
    micro-batch gets those that changed.  ``run`` holds checkpoint, state and outputs; the same ``run``
    resumes where it stopped.
    """
    use_utc(spark)
    tagged = [rows.withColumn("source", F.lit(i)) for i, rows in enumerate(events, 1)]
    union = tagged[0]
    for rows in tagged[1:]:
        union = union.unionByName(rows)

    def horizon(newest: DataFrame) -> int | None:
        return newest.agg(F.when(F.count("newest") == len(tagged), F.min("newest") - lateness_ms)).first()[0]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            now = MicroBatch(spark, run, batch_id, batch.where(~F.col(END_MARKER)).drop(END_MARKER))
            before = now.carried("newest", _NEWEST)
            newest = now.carry("newest", before.unionByName(batch.select("source", F.col("t").alias("newest")))
                               .groupBy("source").agg(F.max("newest").alias("newest")))
            now.since, now.until = horizon(before), horizon(newest)
            step(now)
        finally:
            batch.unpersist()

    run_until_caught_up(union.writeStream.outputMode(mode).option("checkpointLocation", f"{run}/checkpoint")
                        .foreachBatch(write))


def output(spark: SparkSession, run: str, name: str, columns: str) -> DataFrame:
    """All rows that micro-batches wrote to an output."""
    return read_batches(spark, f"{run}/{name}", T.StructType.fromDDL(columns)).drop(BATCH_ID)
