"""Find benchmark items inside documents by size-partitioned MinHash search.

A short item makes up a tiny part of a long document, too little for MinHash.
So items are partitioned by size, and for each partition documents are read in
overlapping windows of at most twice its largest item: any copied item lies in
one window and makes up a fair part of it.  Items so short that a document must
hold them whole are looked up by a shingle of theirs, without MinHash.  What the
search finds is verified by the exact share of the item's shingles that the
document holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read, stored, with_key
from eventlens.llm.shingles import WORDS, mixed, shingle_slices, word_count

#: Percent of an item's shingles that a document must hold.
CONTAINED = 75
#: A window with three quarters of an item is missed with a probability of
#: (1 - 0.176)**64 at worst, about 4 in a million.
PERMUTATIONS = 64
#: Of items with up to so many shingles a document must hold all.
WHOLE = 3
#: Items of the smallest partition have up to so many shingles; each further
#: partition takes items up to twice as large.
SMALLEST = 8
#: The filters that tasks get have so many bits for each entry, of which they
#: test so many, but at most 32 MiB.  A larger benchmark lets more documents
#: through to the exact comparison and changes no result.
ENTRY_BITS, PROBES, MOST_BITS = 32, 8, 1 << 28

ITEMS = "item_id long, n long, words long, level int, shingles array<long>, keys array<long>"
HITS = "doc_id long, text_hash long, keys array<long>, shingles array<long>"

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
_SALTS = _random.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)[:, None]


def least(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The least shingle from each start to the next, a row for each permutation."""
    return np.stack([np.minimum.reduceat(hashes * factor, starts) for factor in _FACTORS])


def search_keys(values: np.ndarray, level: int) -> np.ndarray:
    return mixed(values ^ (_SALTS + np.uint64(level)))


def describe_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, partition, shingles and search keys of (item_id, text); items without words are left out.

    Items to be found whole have a shingle as their key and, as their partition,
    minus the number of words in it.
    """
    for batch in batches:
        ids, texts, rows = batch.column("item_id").to_pylist(), batch.column("text").to_pylist(), []
        for row, hashes, bounds in shingle_slices(batch.column("text")):
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                if b > a:
                    own, words = np.unique(hashes[a:b]), word_count(texts[row + i])
                    if len(own) <= WHOLE:
                        level, keys = -min(words, WORDS), own[:1]
                    else:
                        level = max(0, int(np.ceil(np.log2((b - a) / SMALLEST))))
                        keys = search_keys(least(own, np.array([0])), level)[:, 0]
                    rows.append({"item_id": ids[row + i], "n": len(own), "words": words, "level": level,
                                 "shingles": own.view(np.int64), "keys": keys.view(np.int64)})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("item_id", pa.int64()), ("n", pa.int64()), ("words", pa.int64()), ("level", pa.int32()),
            ("shingles", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))]))


def bit_filter(numbers: DataFrame) -> np.ndarray:
    """Bits, eight to a byte, that are set at ``PROBES`` places for every value of column ``number``."""
    bits = 1 << 16
    while bits < min(ENTRY_BITS * numbers.count(), MOST_BITS):
        bits *= 2
    start, step = F.col("number").bitwiseAND(F.lit(bits - 1)), F.shiftrightunsigned("number", 32).bitwiseOR(F.lit(1))
    # Bitmap buckets of 32768 places count from 1.
    places = F.array(*((start + i * step).bitwiseAND(F.lit(bits - 1)) + 1 for i in range(PROBES)))
    place = numbers.select(F.explode(places).alias("place"))
    parts = place.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    filled = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for part, data in parts:
        filled[part - 1] = np.frombuffer(data, np.uint8)
    return filled.ravel()


def among(numbers: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which numbers a filter may hold; each probe looks only at what the one before left."""
    flat = numbers.ravel()
    left, mask = np.arange(len(flat)), np.uint64(8 * len(bits) - 1)
    for i in range(PROBES):
        here = flat[left]
        place = (here + np.uint64(i) * ((here >> np.uint64(32)) | np.uint64(1))) & mask
        left = left[(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0]
    found = np.zeros(len(flat), bool)
    found[left] = True
    return found.reshape(numbers.shape)


def window_search(levels: list[int], fewest: int, wanted_keys: np.ndarray, wanted_shingles: np.ndarray) -> Callable:
    """A function for mapInArrow: documents with windows that may hold an item.

    Returns the search keys found and the
    document's shingles that may belong to an item, if they would do for an item
    of ``fewest`` shingles.
    """
    whole = WORDS in [-level for level in levels]
    shorter = sorted(-level for level in levels if -WORDS < level < 0)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slices in zip(*(shingle_slices(batch.column("text"), size) for size in [WORDS, *shorter])):
                row, hashes, bounds = slices[0]
                found: dict[int, list] = {}
                singles: dict[int, list] = {}
                for _, single, limits in slices if whole else slices[1:]:
                    near = np.flatnonzero(among(single, wanted_keys))
                    owners = np.searchsorted(limits, near, "right") - 1
                    for i, value in set(zip(owners.tolist(), single[near].tolist())):
                        found.setdefault(i, []).append(value)
                        singles.setdefault(i, []).append(value)
                sizes = np.diff(bounds)
                docs = np.flatnonzero(sizes)
                if not len(docs):
                    continue
                step, level = SMALLEST, 0
                blocks = -(-sizes[docs] // step)
                owner = np.repeat(np.arange(len(docs)), blocks)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                values = least(hashes, bounds[docs][owner] + place * step)
                while True:
                    if level in levels:
                        windows = values.copy()
                        same = owner[1:] == owner[:-1]
                        windows[:, :-1] = np.where(same, np.minimum(values[:, :-1], values[:, 1:]), values[:, :-1])
                        windows = search_keys(windows, level)
                        for k, at in zip(*np.nonzero(among(windows, wanted_keys))):
                            found.setdefault(int(docs[owner[at]]), []).append(windows[k, at])
                    if level >= max(levels, default=0):
                        break
                    level += 1
                    even = np.flatnonzero(place % 2 == 0)
                    values, owner, place = np.minimum.reduceat(values, even, 1), owner[even], place[even] // 2
                own = {i: np.unique(np.append(hashes[bounds[i]:bounds[i + 1]], np.array(singles.get(i, []), np.uint64)))
                       for i in sorted(found)}
                own = {i: h[among(h, wanted_shingles)] for i, h in own.items()}
                at = [i for i, h in own.items() if 100 * len(h) >= CONTAINED * fewest]
                if at:
                    yield pa.RecordBatch.from_arrays([
                        batch.column("doc_id").take(pa.array([row + i for i in at])),
                        batch.column("text_hash").take(pa.array([row + i for i in at])),
                        pa.array([np.unique(np.array(found[i], np.uint64)).view(np.int64) for i in at], pa.list_(pa.int64())),
                        pa.array([own[i].view(np.int64) for i in at], pa.list_(pa.int64()))],
                        names=["doc_id", "text_hash", "keys", "shingles"])
    return search


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents (doc_id, text) that hold items of ``benchmark`` (item_id, text).

    Returns a row for each document and item with doc_id, text_hash, item_id,
    shared (shingles of the item in the document), n (all of the item's), words
    (of the item) and containment.  Null and empty texts hold nothing and are found nowhere; an
    item of less than five words is one shingle of that length.
    """
    items = stored(benchmark.select("item_id", "text").mapInArrow(describe_items, ITEMS), "benchmark-items")
    levels = items.groupBy("level").agg(F.min("n").alias("fewest")).collect()
    fewest = min((r["fewest"] for r in levels), default=0)
    filters = [bit_filter(items.select(F.explode(c).alias("number"))) for c in ("keys", "shingles")]
    hits = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
                  .mapInArrow(window_search([r["level"] for r in levels], fewest, *filters), HITS), "benchmark-hits")
    named = items.select("item_id", F.xxhash64("shingles").alias("item"), F.explode("keys").alias("key"))
    candidates = hits.select("doc_id", "text_hash", F.explode("keys").alias("key")).join(named, "key").select(
        F.struct("doc_id", "text_hash").alias("doc"), F.struct("item_id", "item").alias("item")).distinct()
    sets = items.select(F.struct("item_id", F.xxhash64("shingles").alias("item")).alias("item"), "n", "words",
                        F.col("shingles").alias("item_shingles")).dropDuplicates(["item"])
    found = hits.select(F.struct("doc_id", "text_hash").alias("doc"), "shingles").dropDuplicates(["doc"])
    return (candidates.join(sets, "item").join(found, "doc")
            .withColumn("shared", F.size(F.array_intersect("shingles", "item_shingles")).cast("long"))
            .where(100 * F.col("shared") >= CONTAINED * F.col("n"))
            .select("doc.doc_id", "doc.text_hash", "item.item_id", "shared", "n", "words",
                    (F.col("shared") / F.col("n")).alias("containment")))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, ...) that hold no item of ``benchmark``.

    Items of fewer than five words, such as a name that answers a question,
    occur in many texts by chance and cost no document its place.
    """
    leaking = stored(leaks(docs, benchmark).where(F.col("words") >= WORDS).select(F.struct("doc_id", "text_hash").alias("document")).distinct(),
                     "benchmark-leaks")
    return with_key(docs).join(leaking, "document", "left_anti").select("row.*")


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return leaks(read(spark, tables, "documents", "doc_id", "text"),
                 read(spark, tables, "benchmark", "item_id", "text")).drop("text_hash")
