"""Sorted numbers in few bits, and a two-level trie made of them.

A sequence is split into low bytes, kept as they are, and high parts, kept in
unary as a bitmap.  Everything lies in flat arrays, which a file can hold and
a reader can map into memory as they are.  All lookups take whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: A pair's key: this many low bits for the word, the others for the word before it.
WORD_BITS = 36
#: Steps for each doubling of a count, in a byte; a code of 0 stands for a pair that never occurs.
STEPS = 7


def select_in_word(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Where the set bit number ``rank`` (from 0) of each 64-bit word is."""
    place = np.zeros(len(words), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        low = words & np.uint64((1 << width) - 1)
        ones = np.bitwise_count(low).astype(np.int64)
        above = rank >= ones
        rank = np.where(above, rank - ones, rank)
        words = np.where(above, words >> np.uint64(width), low)
        place += above * width
    return place


class Sequence:
    """Ascending unsigned numbers, read by place or searched by value."""

    def __init__(self, arrays: Iterator[np.ndarray]):
        self.size, self.shift = (int(number) for number in next(arrays).view(np.int64))
        self.low, self.bits, self.ones = next(arrays), next(arrays).view(np.uint64), next(arrays).view(np.int64)
        self.low = self.low.reshape(self.shift // 8, self.size)
        self.zeros = 64 * np.arange(len(self.ones)) - self.ones

    @staticmethod
    def pack(values: np.ndarray) -> list[np.ndarray]:
        """The arrays for a sequence of unsigned 64-bit numbers."""
        spread = int(values[-1]) // len(values) if len(values) else 0
        shift = min(56, -(-spread.bit_length() // 8) * 8)
        low = np.array([(values >> np.uint64(at)).astype(np.uint8) for at in range(0, shift, 8)], np.uint8)
        set_bits = (values >> np.uint64(shift)).astype(np.int64) + np.arange(len(values))
        bitmap = np.zeros((int(set_bits[-1]) // 64 + 2) * 64 if len(values) else 64, bool)
        bitmap[set_bits] = True
        bits = np.packbits(bitmap, bitorder="little").view("<u8")
        ones = np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
        return [np.array([len(values), shift]), low.ravel(), bits, ones]

    def high_start(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have a high part below ``high``."""
        zero = np.minimum(high, self.zeros[-1] + 64) - 1
        word = np.searchsorted(self.zeros, zero, "right") - 1
        place = 64 * word + select_in_word(~self.bits[word], zero - self.zeros[word])
        return np.where(high > 0, np.minimum(place - zero, self.size), 0)

    def low_part(self, at: np.ndarray) -> np.ndarray:
        value = np.zeros(len(at), np.uint64)
        for i, plane in enumerate(self.low):
            value |= plane[at].astype(np.uint64) << np.uint64(8 * i)
        return value

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, at, "right") - 1
        place = 64 * word + select_in_word(self.bits[word], at - self.ones[word])
        return ((place - at).astype(np.uint64) << np.uint64(self.shift)) | self.low_part(at)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """The place of the first number not below each value; the size if there is none."""
        high = (values >> np.uint64(self.shift)).astype(np.int64)
        low = values & np.uint64((1 << self.shift) - 1)
        left, right = self.high_start(high), self.high_start(high + 1)
        while (open_ := np.flatnonzero(left < right)).size:
            middle = (left[open_] + right[open_]) // 2
            below = self.low_part(middle) < low[open_]
            left[open_] = np.where(below, middle + 1, left[open_])
            right[open_] = np.where(below, right[open_], middle)
        return left

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value; -1 where it is absent."""
        at = self.successor(values)
        there = np.flatnonzero(at < self.size)
        found = np.full(len(values), -1)
        found[there] = np.where(self[at[there]] == values[there], at[there], -1)
        return found


class Words:
    """The trie's first level: words and how often they occur."""

    def __init__(self, arrays: Iterator[np.ndarray]):
        self.words, self.counts = Sequence(arrays), next(arrays).view(np.int64)

    @staticmethod
    def pack(keys: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        return [*Sequence.pack(keys), counts.astype(np.int64)]

    def values(self, keys: np.ndarray) -> np.ndarray:
        at = self.words.find(keys)
        return np.where(at >= 0, np.append(self.counts, 0)[at], 0)


class Pairs:
    """The second level: for each word the words that follow it, with their quantised frequency.

    A pointer leads from a word to its successors.  These ascend within a word
    only, so each run is raised by the number that the run before it ends with.
    """

    def __init__(self, arrays: Iterator[np.ndarray]):
        self.contexts, self.pointers, self.successors = Sequence(arrays), Sequence(arrays), Sequence(arrays)
        self.codes = next(arrays)

    @staticmethod
    def pack(keys: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        context, word = keys >> np.uint64(WORD_BITS), keys & np.uint64((1 << WORD_BITS) - 1)
        starts = np.flatnonzero(np.append(True, context[1:] != context[:-1])[:len(keys)])
        ends = np.append(starts, len(keys))[1:]
        lengths = word[ends - 1] + np.uint64(1)
        raised = word + np.repeat(np.cumsum(lengths) - lengths, ends - starts)
        codes = np.minimum(1 + np.floor(STEPS * np.log2(counts) + 1e-9), 255).astype(np.uint8)
        return [*Sequence.pack(context[starts]), *Sequence.pack(np.append(starts, len(keys)).astype(np.uint64)),
                *Sequence.pack(raised), codes]

    def values(self, keys: np.ndarray) -> np.ndarray:
        codes = np.zeros(len(keys), np.uint8)
        context = self.contexts.find(keys >> np.uint64(WORD_BITS))
        known = np.flatnonzero(context >= 0)
        start = self.pointers[context[known]].astype(np.int64)
        end = self.pointers[context[known] + 1].astype(np.int64)
        base = np.zeros(len(known), np.uint64)
        later = np.flatnonzero(start > 0)
        base[later] = self.successors[start[later] - 1] + np.uint64(1)
        at = self.successors.find(base + (keys[known] & np.uint64((1 << WORD_BITS) - 1)))
        hit = (at >= start) & (at < end)
        codes[known[hit]] = self.codes[at[hit]]
        return codes


def frequencies(codes: np.ndarray) -> np.ndarray:
    """The counts that codes stand for: at most the true ones, and at least nine tenths of them."""
    return np.where(codes > 0, np.exp2((codes.astype(float) - 1) / STEPS), 0.0)


def to_bytes(arrays: list[np.ndarray]) -> bytes:
    """Arrays one after the other, each from a multiple of eight bytes on, behind their lengths."""
    sizes = np.array([len(arrays), *(array.nbytes for array in arrays)], np.int64)
    padded = (array.tobytes() + bytes(-array.nbytes % 8) for array in arrays)
    return sizes.tobytes() + b"".join(padded)


def views(data: memoryview) -> Iterator[np.ndarray]:
    """The arrays in ``data`` as bytes, not copied."""
    data = np.frombuffer(data, np.uint8)
    count = int(data[:8].view(np.int64)[0])
    at = 8 * (count + 1)
    for size in data[8:at].view(np.int64).tolist():
        yield data[at:at + size]
        at += size + -size % 8
