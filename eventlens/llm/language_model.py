"""Score texts by a language model of words and pairs of words.

The model is a trie in Elias-Fano levels (``elias_fano``), cut into shards
that grow in number, not in size, with the corpus.  Documents are read once,
in blocks.  Each block asks every shard for its distinct words and pairs and
brings its own counts along, so that one exchange both builds and queries the
model, and a frequent word costs each block no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute, fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import elias_fano
from eventlens.llm.common import read, stored
from eventlens.llm.shingles import mixed, shingle_slices
from eventlens.llm.warc import open_folder
from eventlens.session import job_folder

#: Tokens of a block, and bytes of text for each shard of a level.
BLOCK_TOKENS, SHARD_BYTES = 3_000_000, 24 << 20
#: How many occurrences of a word the estimate without the word before it counts for.
PRIOR = 500.0
CODEC = pa.Codec("zstd", compression_level=1)
LEVELS = {1: elias_fano.Words, 2: elias_fano.Pairs}

#: The end of a text is a token; its start only stands before the first one.
END, START = np.uint64(0x5DEECE66D1234567), np.uint64(0x2545F4914F6CDD1D)
BLOCK = pa.schema([("doc_id", pa.list_(pa.int64())), ("learned", pa.list_(pa.bool_())),
                   ("sizes", pa.list_(pa.int64())), ("tokens", pa.list_(pa.uint32())),
                   ("words", pa.list_(pa.uint64()))])
ASKED = "level int, shard long, block string, size long, keys binary"
ANSWERS = "level int, shard long, block string, found binary, tokens long, words long"
SCORES = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


def pair_keys(tokens: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One key for each token and the token before it."""
    bits = np.uint64(elias_fano.WORD_BITS)
    before = np.append(mixed(words), START)
    previous = np.append(len(words), tokens[:-1])
    previous[np.cumsum(sizes)[:-1]] = len(words)
    return (before[previous] >> bits << bits) | (words[tokens] & ((np.uint64(1) << bits) - np.uint64(1)))


def by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of ``keys`` by shard, the shards in it, and where each begins."""
    shard = (mixed(keys) % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    here, starts = np.unique(shard[order], return_index=True)
    return order, here, np.append(starts, len(keys))


def packed(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Ascending keys as their differences, and their counts; equal bytes lie side by side."""
    steps = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    return CODEC.compress(steps.tobytes() + counts.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes(),
                          asbytes=True)


def unpacked(data: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(CODEC.decompress(data, 12 * size), np.uint8).reshape(12, size)
    return np.cumsum(planes[:8].T.copy().view(np.uint64).ravel()), planes[8:].T.copy().view(np.uint32).ravel()


def write_block(store: fs.FileSystem, path: str, columns: list) -> None:
    """Keep a block; a repeated task replaces its file by an equal one."""
    lists = [pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), pa.array(column).cast(kind.type.value_type))
             for column, kind in zip(columns, BLOCK)]
    draft = f"{path}.{TaskContext.get().taskAttemptId()}"
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with store.open_output_stream(draft) as file, pa.ipc.new_file(file, BLOCK, options=options) as writer:
        writer.write_batch(pa.RecordBatch.from_arrays(lists, schema=BLOCK))
    store.move(draft, path)


def read_block(store: fs.FileSystem, path: str) -> list[pa.Array]:
    with store.open_input_file(path) as file:
        return [column.flatten() for column in pa.ipc.open_file(file).get_batch(0).columns]


def block_taker(folder: str, shards: int, block_tokens: int):
    """A function for mapInArrow: keep blocks of texts and ask for their words and pairs."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        number = 0

        def close(ids: list, learned: list, sizes: list, hashes: list) -> Iterator[pa.RecordBatch]:
            name = f"{TaskContext.get().partitionId()}-{number}"
            sizes, learned = np.concatenate(sizes), np.concatenate(learned)
            words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
            write_block(store, f"{root}/{name}", [pa.concat_arrays(ids), learned, sizes, tokens, words])
            taught = np.repeat(learned, sizes)
            pairs, places = np.unique(pair_keys(tokens, sizes, words), return_inverse=True)
            for level, keys, at in ((1, words, tokens), (2, pairs, places)):
                counts = np.bincount(at[taught], minlength=len(keys))
                order, here, starts = by_shard(keys, shards)
                parts = [order[a:b] for a, b in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array([level] * len(here), pa.int32()), pa.array(here), pa.array([name] * len(here)),
                    pa.array(np.diff(starts)), pa.array([packed(keys[part], counts[part]) for part in parts], pa.binary())],
                    names=["level", "shard", "block", "size", "keys"])

        ids, learned, sizes, hashes, taken = [], [], [], [], 0
        for batch in batches:
            for row, found, bounds in shingle_slices(batch.column("text"), 1):
                here = batch.slice(row, len(bounds) - 1)
                ids.append(here.column("doc_id"))
                learned.append(here.column("learned").to_numpy(zero_copy_only=False))
                sizes.append(np.diff(bounds) + 1)
                hashes.append(np.insert(found, bounds[1:], END))
                taken += len(hashes[-1])
                if taken >= block_tokens:
                    yield from close(ids, learned, sizes, hashes)
                    ids, learned, sizes, hashes, taken, number = [], [], [], [], 0, number + 1
        if taken:
            yield from close(ids, learned, sizes, hashes)
    return take


def shard_answerer(folder: str):
    """A function for applyInArrow: build one shard of a level and answer every block from it."""
    def answer(key: tuple, asked: pa.Table) -> pa.Table:
        level, shard = key[0].as_py(), key[1].as_py()
        keys, counts = zip(*map(unpacked, asked.column("keys").to_pylist(), asked.column("size").to_pylist()))
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, np.concatenate(counts)).astype(np.int64)
        del at
        seen = totals > 0
        data = elias_fano.to_bytes(LEVELS[level].pack(distinct[seen], totals[seen]))
        trie = LEVELS[level](elias_fano.views(mapped(folder, f"level-{level}-{shard}", data)))
        found = [trie.values(part).tobytes() for part in keys]
        size = asked.num_rows
        known = [int(totals.sum()), int(seen.sum())] if level == 1 else [0, 0]
        return pa.table({
            "level": asked.column("level"), "shard": asked.column("shard"), "block": asked.column("block"),
            "found": pa.array(found, pa.binary()), "tokens": pa.array([known[0]] + [0] * (size - 1), pa.int64()),
            "words": pa.array([known[1]] + [0] * (size - 1), pa.int64())})
    return answer


def mapped(folder: str, name: str, data: bytes) -> memoryview:
    """Write a part of the model and map it into memory, or read it where the store has no maps."""
    store, root = open_folder(folder)
    draft = f"{root}/{name}.{TaskContext.get().taskAttemptId()}"
    with store.open_output_stream(draft) as file:
        file.write(data)
    store.move(draft, f"{root}/{name}")
    if isinstance(store, fs.LocalFileSystem):
        return memoryview(pa.memory_map(f"{root}/{name}").read_buffer())
    return memoryview(store.open_input_file(f"{root}/{name}").read_buffer())


def gathered(answers: pa.Table, level: int, keys: np.ndarray, shards: int, kind: type) -> np.ndarray:
    """What the shards found for ``keys``, in the order of the keys."""
    rows = answers.filter(compute.equal(answers.column("level"), level)).sort_by("shard")
    values = np.empty(len(keys), kind)
    values[by_shard(keys, shards)[0]] = np.concatenate(
        [np.frombuffer(part.as_buffer(), kind) for part in rows.column("found")])
    return values


def block_scorer(folder: str, shards: int, train_tokens: int, train_words: int):
    """A function for applyInArrow: the scores of a block's texts from the answers to it."""
    total = train_tokens + 0.5 * (train_words + 1)

    def score(key: tuple, answers: pa.Table) -> pa.Table:
        store, root = open_folder(folder)
        ids, learned, sizes, tokens, words = read_block(store, f"{root}/{key[0].as_py()}")
        sizes, tokens, words = sizes.to_numpy(), tokens.to_numpy().astype(np.int64), words.to_numpy()
        counts = gathered(answers, 1, words, shards, np.int64)
        alone = (counts + 0.5) / total
        starts = np.cumsum(sizes) - sizes
        pairs, at = np.unique(pair_keys(tokens, sizes, words), return_inverse=True)
        together = elias_fano.frequencies(gathered(answers, 2, pairs, shards, np.uint8))[at]
        before = np.append(0, counts[tokens[:-1]])
        before[starts] = counts[np.searchsorted(words, END)]
        after = (together + PRIOR * alone[tokens]) / (before + PRIOR)
        sums = lambda values: np.add.reduceat(values, starts)
        return pa.table({
            "doc_id": ids, "learned": learned, "n_tokens": pa.array(sizes),
            "n_known": pa.array(sums((counts > 0)[tokens].astype(np.int64))),
            "base_score": pa.array(sums(np.log10(alone)[tokens])), "score": pa.array(sums(np.log10(after)))})
    return score


def score_texts(docs: DataFrame, learned: Column, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by a model of the rows where ``learned`` holds.

    Words stand between ASCII white space, with A-Z in lower case; the end of
    the text is a token too.  Returns doc_id, learned, n_tokens, n_known (tokens
    that the training texts hold), train_tokens, base_score (log10 probability
    from word frequencies alone) and score (given the word before as well).

    Rows with equal ids are scored each by itself.  A null or empty text has
    one token, its end.  A null in ``learned`` counts as false.  With nothing to
    learn from, every token is unknown and has probability one.
    """
    folder = job_folder(docs.sparkSession, "language-model")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.coalesce(learned, F.lit(False)).alias("learned"))
    shards = 1 + (docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // SHARD_BYTES
    asked = rows.mapInArrow(block_taker(folder, shards, block_tokens), ASKED)
    # As many partitions as shards, so that a task's share stays the same as the corpus grows.
    answers = stored(asked.repartition(int(2 * shards), "level", "shard").groupBy("level", "shard").applyInArrow(
        shard_answerer(folder), ANSWERS), "language-model-answers")
    tokens, words = answers.agg(F.sum("tokens"), F.sum("words")).first()
    return answers.select("block", "level", "shard", "found").groupBy("block").applyInArrow(
        block_scorer(folder, shards, tokens or 0, words or 0), SCORES).withColumn(
        "train_tokens", F.lit(tokens or 0).cast("long"))


def held_out_scores(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, scored by a model that has not seen a fifth of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    return score_texts(read(spark, tables, "documents", "doc_id", "text"), ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
