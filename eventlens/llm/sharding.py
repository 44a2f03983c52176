"""Stable shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone.  With one
shard more, rows only ever move into the new shard, and only the share that it
needs to be as full as the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import read, stored

SHARDS = 8
#: Slots are numbered in blocks of a shard, so that no task sorts a whole shard.
BLOCKS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of ``key`` among ``shards``, from 0.

    Follows the key's jumps to ever higher shards, each drawn from a hash of
    the key and the shard it leaves, and stops before the first jump past the
    end.  A jump goes up by one at least, so ``shards`` steps always suffice.
    A null key is a key like any other.
    """
    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1) / F.lit(float(1 << 31))
        return F.when(state["next"] < shards, F.struct(
            state["next"].alias("shard"),
            F.floor((state["next"] + 1) / draw).alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump,
                       lambda state: state["shard"].cast("int"))


def with_slots(rows: DataFrame, order: list[str], blocks: int = BLOCKS) -> DataFrame:
    """Number the rows of each ``shard`` from 0 without a gap, as ``slot``.

    Rows are numbered within hashed blocks, and each block starts where the
    ones before it end.  Equal rows get different slots in either order.  A
    column ``slot`` is replaced; other columns may have any name.
    """
    columns = [name for name in rows.columns if name != "slot"]
    rows = stored(rows.select("shard", F.struct(*columns).alias("row"), F.pmod(F.xxhash64(*order), F.lit(blocks)).alias("block")),
                  "shard-rows")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "block").agg(F.count("*").alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy(*(f"row.{name}" for name in order)))
    return (rows.withColumn("place", place).join(starts, ["shard", "block"])
            .select("row.*", (F.col("start") + F.col("place") - 1).alias("slot")))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Every row of ``docs`` with its ``shard``; a column of that name is replaced."""
    return docs.withColumn("shard", jump_shard(F.col("doc_id"), shards))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Place all documents in eight shards and show where a ninth would take them.

    ``size`` is the text's UTF-8 length plus one; a null text has length 0 and
    the checksum of an empty text.
    """
    text = F.coalesce("text", F.lit(""))
    rows = shard_documents(read(spark, tables, "documents", "doc_id", "text")).select(
        "doc_id", (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), "shard",
        jump_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
    return with_slots(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
