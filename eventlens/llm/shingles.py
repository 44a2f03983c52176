"""Hashes of word shingles, computed for many texts at once.

Words are runs without ASCII white space, after lower-casing A-Z.  A text's
shingles are its runs of five words (or another number); a text with fewer
words has one shingle, all its words.  Works on the bytes of an Arrow column, so that no Python
object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
#: Texts are hashed in slices of about this many bytes, which bounds the memory
#: for any number of texts; one longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_WORD = _random.integers(0, 1 << 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Which bytes part words: ASCII white space, or everything in ASCII but letters and digits.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, *range(9, 14)]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one to one)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _slice_shingles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int,
                    parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of the texts data[start:end], and how many each text has."""
    gap = np.concatenate([[True], parts[data], [True]])
    first = gap[:-2] & ~gap[1:-1]
    last = gap[2:] & ~gap[1:-1]
    inner = starts[(starts > 0) & (starts < len(data))]  # a word also ends where its text does
    first[inner] |= ~gap[1:-1][inner]
    last[inner - 1] |= ~gap[1:-1][inner - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * _powers(_BASE, len(data)))])
    words = mixed((sums[end] - sums[begin]) * _powers(_INVERSE, len(data) + 1)[begin])
    from_word, to_word = np.searchsorted(begin, starts), np.searchsorted(begin, ends)
    n_words = to_word - from_word
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    at = np.repeat(from_word - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
    left = np.repeat(to_word, counts) - at
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.minimum(left, size).astype(np.uint64)
    for i in range(size):
        total += np.where(i < left, padded[at + i], np.uint64(0)) * _WORD[i]
    return mixed(total), counts


def shingle_slices(texts: pa.Array, size: int = WORDS, parts: np.ndarray = WHITE_SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes, bounds): row i of a slice has hashes[bounds[i]:bounds[i + 1]].

    Hashes come in text order, repeated ones too.  A null text has none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        bounds = offsets[row:stop + 1] - offsets[row]
        hashes, counts = _slice_shingles(data[offsets[row]:offsets[stop]], bounds[:-1], bounds[1:], size, parts)
        yield row, hashes, np.concatenate([[0], np.cumsum(counts)])
        row = stop


def word_count(text: str) -> int:
    """Words between ASCII white space."""
    return len(text.encode("utf-8", "surrogatepass").split())


def text_shingles(text: str | None) -> set[int]:
    """The distinct shingle hashes of one text."""
    return {int(h) for _, hashes, _ in shingle_slices(pa.array([text], pa.string())) for h in hashes}
