"""Fill-in-the-middle training texts, kept as piece tables.

A document is a list of pieces: stretches of two buffers that never change,
its own text and the sentinels.  Cutting a document splits pieces, an
arrangement is a permutation of them with sentinels between, and the inverse
permutation restores the document.  No text is copied until it is written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read

#: What stands before the prefix, the suffix and the middle; all in one buffer.
SENTINELS = b"<P><S><M>"
MARK = 3
PREFIX, SUFFIX, MIDDLE = range(3)
#: The order of the parts in each form; the plain form leaves the text as it is.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}


@dataclass(frozen=True)
class Rates:
    """Percent of the texts that are cut, and of these, how many put the suffix first."""

    cut: int = 90
    suffix_first: int = 20


@dataclass(frozen=True)
class Piece:
    """``length`` bytes from ``start`` on in the text, or in the sentinels."""

    sentinel: bool
    start: int
    length: int


def token_starts(text: np.ndarray) -> np.ndarray:
    """Where the tokens of UTF-8 bytes begin: runs of A-Z and a-z, and every other character."""
    letter = ((text | 32) >= 97) & ((text | 32) <= 122)
    begins = (text & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(begins)


def arrange(parts: dict[int, Piece], form: str) -> list[Piece]:
    """The pieces of the output, each part after its sentinel."""
    return [piece for part in FORMS[form] for piece in (Piece(True, MARK * part, MARK), parts[part])]


def restore(output: memoryview, form: str) -> list[Piece]:
    """The original text as pieces of an output; the sentinels tell where its parts are."""
    if form == "plain":
        return [Piece(False, 0, len(output))]
    data = bytes(output)
    marks = [data.index(SENTINELS[MARK * part:MARK * (part + 1)]) for part in FORMS[form]]
    parts = {part: Piece(False, start + MARK, end - start - MARK)
             for part, start, end in zip(FORMS[form], marks, [*marks[1:], len(data)])}
    return [parts[part] for part in (PREFIX, MIDDLE, SUFFIX)]


def stretches(pieces: list[Piece], text: memoryview) -> Iterator[memoryview]:
    """The bytes of each piece, not copied."""
    for piece in pieces:
        yield (memoryview(SENTINELS) if piece.sentinel else text)[piece.start:piece.start + piece.length]


def digest(pieces: list[Piece], text: memoryview) -> str:
    """SHA-256 of the text that the pieces stand for."""
    state = hashlib.sha256()
    for stretch in stretches(pieces, text):
        state.update(stretch)
    return state.hexdigest()


def characters(text: memoryview) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def transform(text: memoryview, draws: list[int], rates: Rates) -> tuple[dict, list[Piece]]:
    """Cut and arrange one text; ``draws`` are four random numbers."""
    starts = np.append(token_starts(np.frombuffer(text, np.uint8)), len(text))
    tokens = len(starts) - 1
    whole = bytes(text)
    row = {"n": tokens, "form": "plain", "prefix_chars": None, "middle_chars": None}
    marked = any(SENTINELS[at:at + MARK] in whole for at in range(0, len(SENTINELS), MARK))
    if not tokens or marked or draws[2] % 100 >= rates.cut:
        return row, [Piece(False, 0, len(text))]
    first, second = (int(starts[at]) for at in sorted(draw % (tokens + 1) for draw in draws[:2]))
    row |= {"form": "spm" if draws[3] % 100 < rates.suffix_first else "psm",
            "prefix_chars": characters(text[:first]), "middle_chars": characters(text[first:second])}
    parts = {PREFIX: Piece(False, 0, first), MIDDLE: Piece(False, first, second - first),
             SUFFIX: Piece(False, second, len(text) - second)}
    return row, arrange(parts, row["form"])


def texts_of(column: pa.Array) -> Iterator[memoryview]:
    """The UTF-8 bytes of each text, not copied; a null is an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else [0]
    data = memoryview(data) if data else memoryview(b"")
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield data[start:end]


def fill_in_middle(docs: DataFrame, keep: tuple[str, ...] = ("*",), seed: int = 1, rates: Rates = Rates(),
                   outputs: bool = True) -> DataFrame:
    """Rearrange the texts of ``docs`` (doc_id, text, ...) for fill-in-the-middle training.

    Returns ``row`` (the columns ``keep`` of the input row), n (tokens), form
    (plain, psm or spm), prefix_chars and middle_chars (null if plain), output
    (the new text, null without ``outputs``), output_sha256, and restored_sha256
    of the text put together again from output and form.

    The cuts follow from ``seed`` and doc_id, so rows with equal ids and texts
    come out equal; a null id counts as an empty text.  Empty and null texts, and texts that
    already hold a sentinel, stay plain.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = docs.select(F.struct(*keep).alias("row"), drawn.alias("drawn"), "text")
    result = pa.schema([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.string()), ("output_sha256", pa.string()),
                        ("restored_sha256", pa.string())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for text, drawn in zip(texts_of(batch.column("text")), batch.column("drawn").to_pylist()):
                row, pieces = transform(text, [int(drawn[at:at + 8], 16) for at in range(0, 32, 8)], rates)
                output = memoryview(b"".join(stretches(pieces, text)))
                made.append(row | {"output": str(output, "utf-8") if outputs else None,
                                   "output_sha256": digest(pieces, text),
                                   "restored_sha256": digest(restore(output, row["form"]), output)})
            columns = pa.RecordBatch.from_pylist(made, result).columns
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], names=["row", *result.names])

    kept = rows.select("row").schema.fields[0].dataType.simpleString()
    return rows.mapInArrow(work, f"row {kept}, n long, form string, prefix_chars long, middle_chars long, "
                                 "output string, output_sha256 string, restored_sha256 string")


def rearranged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How each document is cut and arranged, with digests of the new and of the restored text."""
    docs = read(spark, tables, "documents", "doc_id", "text")
    return fill_in_middle(docs, keep=("doc_id",), outputs=False).select(
        "row.doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
