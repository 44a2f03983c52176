"""File outputs: time-bucketed Parquet folders and routed outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from eventlens.session import job_folder


def clustered(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition rows on ``order`` before a partitioned write.

    Each task then holds a contiguous slice (say, of hours) and writes into
    few folders, instead of every task writing a small file into every
    folder; a busy folder is still split over several tasks because the
    ranges continue into the columns after the folder columns.
    """
    return df.repartitionByRange(*order)


def write_partitioned_parquet(df: DataFrame, path: str, partition_by: Sequence[str],
                              cluster_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write Parquet under one folder per value of ``partition_by``.

    With dynamic partition overwrite only the folders present in ``df`` are
    replaced, so re-running a slice of time never duplicates rows.
    """
    if cluster_by:
        df = clustered(df, list(cluster_by))
    (df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def write_routes(routed: DataFrame, route_col: str, path: str, mode: str = "overwrite") -> None:
    """Send each route (main and side outputs) to its own folder."""
    routed.write.mode(mode).partitionBy(route_col).parquet(path)


def delivered(df: DataFrame, output: Column, job: str) -> DataFrame:
    """Write each row to the folder ``output=...`` of its output, all in one
    pass, under the job's folder; returns the rows of all outputs as written."""
    path = job_folder(df.sparkSession, job)
    routed = df.withColumn("output", output)
    write_routes(routed, "output", path)
    return df.sparkSession.read.schema(routed.schema).parquet(path).select(*df.columns)
