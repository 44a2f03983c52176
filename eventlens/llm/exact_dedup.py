"""Exact duplicate documents, compared by content-defined chunk recipes.

A document is cut where its own content says so, each chunk gets a short
identifier, and documents are equal when their ordered identifier lists are.
Only the lists are shuffled, never the texts: a list takes eight bytes for
about a thousand characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import ascii_lower, read, stored

#: At least 1024 characters, then up to white space after a letter from a to m;
#: at most 8192, which also bounds chunks of text without white space.
CHUNK = r"(?s).{1024,8192}?(?:(?<=[a-m]\s)|\z)|.{1,8192}"


def identifier(digest: Column, seed: int) -> Column:
    """A 64-bit number for a chunk digest; another seed gives another number."""
    return F.xxhash64(F.lit(seed), digest)


def chunk_recipes(docs: DataFrame, name=identifier) -> DataFrame:
    """(doc_id, text_sha256, recipe): each text as its list of chunk identifiers.

    The identifiers are verified over the whole corpus: if one stands for two
    different chunk digests, all are made again from another seed.
    """
    text = ascii_lower(F.coalesce("text", F.lit("")))
    chunks = F.regexp_extract_all("normalised", F.lit(CHUNK), F.lit(0))
    digests = stored(
        docs.select("doc_id", text.alias("normalised"))
        .select("doc_id", F.sha2("normalised", 256).alias("text_sha256"),
                F.transform(chunks, lambda c: F.unhex(F.sha2(c, 256))).alias("digests")),
        "chunk-digests")
    distinct = digests.select(F.explode("digests").alias("digest")).distinct()
    seed = 0
    while distinct.groupBy(name(F.col("digest"), seed)).count().where("count > 1").count():
        seed += 1
    return digests.select("doc_id", "text_sha256",
                          F.transform("digests", lambda d: name(d, seed)).alias("recipe"))


def exact_copies(docs: DataFrame, name=identifier) -> DataFrame:
    """Say for every row of ``docs`` (doc_id, text) which copy of its text stays.

    Texts are equal when identical after lower-casing A-Z; a null text counts
    as empty.  Of equal texts the largest ``doc_id`` stays.  A null ``doc_id``
    ranks below every other; rows that repeat the staying row's id are kept
    with it.  Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    recipes = chunk_recipes(docs, name)
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"),
                                           F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Exact copies among all documents: one row per document, with the copy that stays."""
    return exact_copies(read(spark, tables, "documents", "doc_id", "text"))
