"""From crawled documents to a sharded training corpus.

Each stage takes the documents that the one before it kept and is written to
the shared checkpoint folder before the next begins, so a lost executor never
costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.common import read, stored
from eventlens.llm.decontaminate import without_leaks
from eventlens.llm.mixing import temperature_mix
from eventlens.llm.near_dedup import without_near_copies
from eventlens.llm.quality import judge
from eventlens.llm.sharding import shard_documents


def keep_fit(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop junk and toxic documents."""
    labels = read(spark, tables, "labels", "doc_id", "quality", "toxic")
    return judge(docs, labels).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_leaks(docs, read(spark, tables, "benchmark", "item_id", "text"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat the documents of small sources, none more than twice."""
    return temperature_mix(docs).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Give every document its shard."""
    return shard_documents(docs)


STAGES = [
    ("quality", keep_fit),
    ("near-dedup", drop_near_copies),
    ("decontaminate", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("shard", assign_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table of documents in the folder ``tables``."""
    docs = read(spark, tables, "documents", "doc_id", "text", "lang", "source", "n_chars")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus-{name}")
    return docs
