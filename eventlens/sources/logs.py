"""Reading raw logs and separating valid rows from rejects.

Logs arrive as headerless comma-separated text (or as tables already split
into columns).  Rows are never silently dropped: every input row ends up in
exactly one of the valid output or the reject output, which carries the
reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.session import job_folder

CORRUPT = "_corrupt_record"


def read_event_log(spark: SparkSession, path: str, schema: T.StructType,
                   streaming: bool = False) -> DataFrame:
    """Read headerless, unquoted CSV by position with a declared schema.

    Lines that do not parse keep their text in ``_corrupt_record`` so a
    caller can route them to a reject output.
    """
    full = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    reader = spark.readStream if streaming else spark.read
    return (reader.schema(full)
            .option("header", "false")
            .option("quote", "\u0000")
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .csv(path))


def split_rejects(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split rows by ordered ``(reason, is_bad)`` rules.

    The first rule that holds names the reason.  A rule evaluating to null
    counts as failed validation too, so no row can fall between the outputs.
    """
    reason = F.lit(None).cast("string")
    for name, bad in reversed(list(rules)):
        reason = F.when(F.coalesce(bad, F.lit(True)), F.lit(name)).otherwise(reason)
    tagged = df.withColumn("reject_reason", reason)
    valid = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejects = tagged.where(F.col("reject_reason").isNotNull())
    return valid, rejects


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> None:
    """Write a DataFrame as a Parquet table (replacing an earlier run)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Lines of text files as a ``value`` column (a file stream when
    ``streaming``; new files in the folder are picked up on each trigger)."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(path)


def publish_split(valid: DataFrame, rejects: DataFrame, path: str) -> None:
    """Write the valid rows to ``path/valid`` and the rejects, with their
    reason, to ``path/rejects``."""
    write_table(valid, f"{path.rstrip('/')}/valid")
    write_table(rejects, f"{path.rstrip('/')}/rejects")


def published(valid: DataFrame, rejects: DataFrame, job: str) -> DataFrame:
    """Publish both outputs of a parser under the job's folder; returns the
    valid rows as written (``rejects`` lies beside their folder)."""
    path = job_folder(valid.sparkSession, job)
    publish_split(valid, rejects, path)
    return valid.sparkSession.read.schema(valid.schema).parquet(f"{path}/valid")
