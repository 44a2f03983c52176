"""Near-duplicate documents by min-max hashing.

Each permutation of the shingles gives two signature values, the least and the
greatest shingle under it, so a signature needs half the hash evaluations.
Documents that agree in a band of values share a bucket.  Every bucket is
compared with its hub, the member that shares most buckets with others; what
the hub does not link is compared further only as far as a link is possible.
All links are confirmed on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.common import read, stored, with_key
from eventlens.llm.components import connected_components
from eventlens.llm.shingles import mixed, shingle_slices

#: Percent of the union that the intersection must reach.
SIMILAR = 75
#: 120 permutations give 240 values: 48 bands of 5.  Texts just similar enough
#: share no band with a probability of (1 - 0.75**5)**48, about 2 in a million.
PERMUTATIONS, BAND = 120, 5
#: 64-bit words of a set's parity bits, which bound how much two sets share.
PARITY_WORDS = 32

SIGNED = "doc_id long, text_hash long, n_shingles long, set_id long, bands array<long>"
SETS = "set_id long, n long, shingles binary"

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_SALT = _random.integers(0, 1 << 63, 2 * PERMUTATIONS // BAND, dtype=np.uint64)


def packed(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u8")


def band_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of bucket keys for each text; every text must have a shingle.

    The bands take least values first, then greatest ones, so that no band
    holds both values of one permutation.
    """
    values = np.empty((2 * PERMUTATIONS, len(bounds) - 1), np.uint64)
    for i, factor in enumerate(_FACTORS):
        placed = (hashes * factor) >> np.uint64(24)
        values[i] = np.minimum.reduceat(placed, bounds[:-1])
        values[i + PERMUTATIONS] = np.maximum.reduceat(placed, bounds[:-1])
    keys = np.repeat(_BAND_SALT[:, None], values.shape[1], 1)
    for i in range(BAND):
        keys = mixed(keys ^ values[i::BAND])
    return keys.T


def set_ids(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number for each set of shingles flat[starts[i]:starts[i + 1]], the same in any order."""
    sizes = np.diff(starts).astype(np.uint64)
    return mixed(np.add.reduceat(mixed(flat), starts[:-1]) + sizes).view(np.int64)


def distinct_shingles(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray], np.ndarray, np.ndarray]]:
    """(first row, sets, all shingles mixed, where each set begins); the last two leave out empty sets."""
    for row, hashes, bounds in shingle_slices(texts):
        sets = [np.unique(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
        sizes = [len(s) for s in sets if len(s)]
        yield row, sets, mixed(np.concatenate(sets)), np.cumsum([0, *sizes])


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, id and bucket keys of the shingle sets for (doc_id, text_hash, text)."""
    for batch in batches:
        for row, sets, flat, starts in distinct_shingles(batch.column("text")):
            bands: list = [None] * len(sets)
            ids: list = [None] * len(sets)
            if len(flat):
                keys, sums = band_keys(flat, starts).view(np.int64), set_ids(flat, starts)
                for i, at in enumerate(i for i, s in enumerate(sets) if len(s)):
                    bands[at], ids[at] = keys[i], int(sums[i])
            here = batch.slice(row, len(sets))
            yield pa.RecordBatch.from_arrays([
                here.column("doc_id"), here.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(ids, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "text_hash", "n_shingles", "set_id", "bands"])


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets of texts that have words."""
    for batch in batches:
        for _, sets, flat, starts in distinct_shingles(batch.column("text")):
            yield pa.RecordBatch.from_arrays([
                pa.array(set_ids(flat, starts)), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(map(packed, sets), pa.binary())], names=["set_id", "n", "shingles"])


@F.pandas_udf(T.LongType())
def overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    """Shingles that two packed sets share."""
    return pd.Series([len(np.intersect1d(unpacked(x), unpacked(y), assume_unique=True)) for x, y in zip(a, b)])


@F.pandas_udf(T.ArrayType(T.LongType()))
def shingle_list(sets: pd.Series) -> pd.Series:
    return sets.map(lambda s: unpacked(s).view(np.int64))


@F.pandas_udf(T.ArrayType(T.LongType()))
def parity(sets: pd.Series) -> pd.Series:
    """For each of 64 * ``PARITY_WORDS`` cells, whether an odd number of the set's shingles falls into it."""
    bits = 64 * PARITY_WORDS
    odd = lambda s: np.bincount((unpacked(s) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return sets.map(lambda s: np.packbits(odd(s).astype(bool)).view(np.int64))


def most_shared(a: str, b: str) -> Column:
    """The most shingles that two sets can share, by their parity bits.

    Where the bits differ, at least one shingle is in one of the sets only.
    """
    apart = reduce(add, (F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i]))
                         for i in range(PARITY_WORDS)))
    return F.floor((F.col(f"{a}.n") + F.col(f"{b}.n") - apart) / 2)


def similar(shared: Column, a: Column, b: Column) -> Column:
    """Whether sets of sizes ``a`` and ``b`` that share so many shingles are linked."""
    return 100 * shared >= SIMILAR * (a + b - shared)


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, linked) for distinct ``pairs`` (a, b) of set ids, on their full sets."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("n").alias(f"n_{name}"),
                                    F.col("shingles").alias(f"set_{name}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a").where(
        similar(F.least("n_a", "n_b"), F.col("n_a"), F.col("n_b")))
    linked = both.withColumn("shared", overlap("set_a", "set_b")).where(
        similar(F.col("shared"), F.col("n_a"), F.col("n_b")))
    return linked.select("a", "b")


def buckets(sets: DataFrame) -> DataFrame:
    """(bucket, set_id, hub) for buckets with two or more different sets."""
    members = sets.select("set_id", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(sizes, "bucket"), "near-buckets")
    company = shared.groupBy("set_id").agg(F.sum("size").alias("company"))
    hubs = shared.join(company, "set_id").groupBy("bucket").agg(
        F.max(F.struct("company", "set_id")).alias("hub")).select("bucket", F.col("hub.set_id").alias("hub"))
    return stored(shared.join(hubs, "bucket").select("bucket", "set_id", "hub"), "near-buckets")


def beyond_hubs(members: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of a bucket that could link two groups found so far.

    A set is outside when its group is not that of its bucket's hub.  A shingle
    that no other set of these buckets holds is in no intersection.  What is
    left bounds the similarity, first with the smallest set of the bucket, then
    for each pair, where parity bits tighten the bound.  Only pairs of different
    groups within the bounds are returned; no pair that is similar is left out.
    """
    of_hub = groups.select(F.col("set_id").alias("hub"), F.col("component").alias("hub_component"))
    marked = stored(members.where("set_id <> hub").join(groups, "set_id").join(of_hub, "hub").select(
        "bucket", "set_id", "component", (F.col("component") != F.col("hub_component")).alias("outside")),
        "near-members")
    split = marked.groupBy("bucket").agg(F.max("outside").alias("open"), F.count("*").alias("others")).where(
        "open and others > 1").select("bucket")
    marked = stored(marked.join(split, "bucket"), "near-outsiders")
    here = sets.join(marked.select("set_id").distinct(), "set_id")
    lone = here.select("set_id", F.explode(shingle_list("shingles")).alias("shingle")).groupBy("shingle").agg(
        F.count("*").alias("sets"), F.min("set_id").alias("set_id")).where("sets = 1")
    common = here.select("set_id", "n", parity("shingles").alias("parity")).join(
        lone.groupBy("set_id").agg(F.count("*").alias("lone")), "set_id", "left").select(
        "set_id", "n", "parity", (F.col("n") - F.coalesce("lone", F.lit(0))).alias("common"))
    sized = stored(marked.join(common, "set_id"), "near-outsiders")
    least = sized.groupBy("bucket").agg(F.min("n").alias("least"))
    outside = sized.where("outside").join(least, "bucket").where(
        similar(F.col("common"), F.col("n"), F.greatest("least", "common")))
    a, b = outside.alias("a"), sized.alias("b")
    bound = F.least("a.common", "b.common")
    return a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.component") != F.col("b.component"))
                  & similar(bound, F.col("a.n"), F.col("b.n"))
                  & similar(most_shared("a", "b"), F.col("a.n"), F.col("b.n"))).select(
        F.greatest("a.set_id", "b.set_id").alias("a"), F.least("a.set_id", "b.set_id").alias("b")).distinct()


def near_copies(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by chains of similar texts.

    Returns doc_id, text_hash, n_shingles, component_id (the smallest doc_id of
    the group), kept (doc_id is component_id) and first (true for one text of
    the group, also where ids are null or repeated).  Texts without words have
    no shingles and form a group each.
    """
    signed = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
                    .mapInArrow(sign, SIGNED), "near-signatures")
    full = signed.where("n_shingles > 0")
    members = buckets(full.select("set_id", "bands").dropDuplicates(["set_id"]))
    # Only sets that share a bucket are made in full, each from one of its documents.
    heads = stored(full.join(members.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("document")).select("document"), "near-heads")
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document"), "text")
    # The list of heads grows with the documents, so no task gets a copy of it.
    sets = stored(texts.join(heads.hint("merge"), "document").dropDuplicates(["document"]).select("text").mapInArrow(
        full_sets, SETS), "near-sets")
    links = stored(compare(members.where("set_id <> hub").select(
        F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct(), sets), "near-links")
    near_hubs = connected_components(links).select(F.col("node").alias("set_id"), "component")
    near_hubs = stored(sets.select("set_id").join(near_hubs, "set_id", "left").select(
        "set_id", F.coalesce("component", "set_id").alias("component")), "near-groups")
    more = compare(beyond_hubs(members, near_hubs, sets), sets)
    groups = connected_components(links.unionByName(more)).select(F.col("node").alias("set_id"), "component")
    rows = signed.select("doc_id", "text_hash", "n_shingles", "set_id")
    grouped = stored(rows.where("n_shingles > 0").join(groups, "set_id", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component", "set_id").alias("component")), "near-groups")
    heads = grouped.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.min(F.struct("doc_id", "text_hash")).alias("head"))
    placed = grouped.join(heads, "component").select(
        "doc_id", "text_hash", "n_shingles", "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        (F.struct("doc_id", "text_hash") == F.col("head")).alias("first"))
    alone = rows.where("n_shingles = 0").select(
        "doc_id", "text_hash", "n_shingles", F.col("doc_id").alias("component_id"),
        F.lit(True).alias("kept"), F.lit(True).alias("first"))
    return placed.unionByName(alone)


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) with one row left of each group."""
    groups = near_copies(docs).groupBy(F.struct("doc_id", "text_hash").alias("document"))
    # Most rows are alone and stay; only the others are looked up.
    marked = stored(groups.agg(F.count("*").alias("copies"), F.max("first").alias("first")).where(
        "not first or copies > 1").select("document", "first"), "near-marked")
    rows = with_key(docs).join(marked, "document", "left")
    repeated = rows.where("first").groupBy("document").agg(F.first("row").alias("row"))
    return rows.where("first is null").select("row.*").unionByName(repeated.select("row.*"))


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups over all documents, one row per document."""
    return near_copies(read(spark, tables, "documents", "doc_id", "text")).select(
        "doc_id", "n_shingles", "component_id", "kept")
