"""What all streaming jobs share: sources, end markers, batch folders and runs to the end of the input."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.sources.tables import SCHEMAS

END_MARKER = "end_marker"
BATCH_ID = "batch_id"


def read_stream(spark: SparkSession, paths: Sequence[str], table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Union of file streams of one table with its declared schema.

    An optional ``end_marker`` boolean column is kept (false when absent).
    """
    schema = T.StructType(SCHEMAS[table].fields + [T.StructField(END_MARKER, T.BooleanType())])
    streams = []
    for path in paths:
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(reader.parquet(as_glob(path)))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out.withColumn(END_MARKER, F.coalesce(F.col(END_MARKER), F.lit(False)))


def as_glob(path: str) -> str:
    """A path pattern matching exactly one table, stored as a file or a folder.

    File streams follow a pattern, not a single file.  Putting the last
    character in brackets makes a pattern of any path, which matches that
    name only and so leaves its neighbours alone.
    """
    path = path.rstrip("/")
    return path if any(c in path for c in "*?[{") else f"{path[:-1]}[{path[-1]}]"


def without_markers(df: DataFrame, event_time: str) -> DataFrame:
    """Drop end markers below a watermark without losing their effect on it.

    A filter that does not mention the event-time column may be pushed
    below the watermark, which would hide the markers from it; referring to
    the column keeps the filter above.
    """
    return df.where(~F.col(END_MARKER) | F.col(event_time).isNull())


def batch_folder_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to
    ``path/batch_id=N``; a replayed batch overwrites its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_ID}={batch_id}")
    return write


def run_until_caught_up(writer) -> None:
    """Process everything available now, then stop (resumable later)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField(BATCH_ID, T.LongType())])
    return spark.read.schema(full).parquet(path)


def no_state_yet(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written so far.

    Any other error must fail the batch: taking it for a first run would
    start the state again.
    """
    return error.getCondition() == "PATH_NOT_FOUND"


def latest_rows(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For update-mode outputs: the row of each key from its latest batch."""
    cols = [c for c in batches.columns if c != BATCH_ID]
    latest = batches.groupBy(*keys).agg(
        F.max_by(F.struct(*[c for c in cols if c not in keys]), BATCH_ID).alias("_row"))
    return latest.select(*keys, "_row.*").select(*cols)
