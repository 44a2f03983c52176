"""Small helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import job_folder
from eventlens.sources.tables import table_path


def read(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table; further columns of the file are not read."""
    return spark.read.parquet(table_path(folder, name)).select(*columns)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage so that a lost executor costs a re-read, and gives Spark
    the table's real size, from which it chooses how to join it.
    """
    folder = job_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else (``lower`` also changes other letters)."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def with_key(docs: DataFrame) -> DataFrame:
    """Whole rows as struct ``row``, with the struct ``document`` to join them by.

    It holds doc_id and text_hash and is never null itself, so that rows without
    an id are matched too.
    """
    return docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
                       .alias("document"))
