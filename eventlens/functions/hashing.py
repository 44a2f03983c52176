"""Hash expressions used by the visitor bitmap and by salting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.time import col_

# Multiplier of the visitor bitmap hash, and its width in bits.
BITMAP_HASH_SEED = 61
BITMAP_BITS = 29


def bitmap_position(user_id: Column | str, bits: int = BITMAP_BITS,
                    seed: int = BITMAP_HASH_SEED) -> Column:
    """Bit position of a user in the one-hash visitor bitmap.

    The user id is written as decimal text; ``h = h * seed + code(char)``
    over its characters with 64-bit wrap-around, then masked to ``bits``.
    Only the low ``bits`` bits of a wrapped product depend on the low bits of
    its factors, so masking at every step gives the same answer without
    overflow.
    """
    mask = (1 << bits) - 1
    chars = F.split(col_(user_id).cast("string"), "", -1)
    codes = F.transform(chars, lambda c: F.ascii(c).cast("long"))
    return F.aggregate(codes, F.lit(0).cast("long"),
                       lambda h, c: (h * seed + c).bitwiseAND(F.lit(mask)))


def salt(row_key: Column, buckets: int) -> Column:
    """Deterministic salt in ``[0, buckets)`` from a row's own columns."""
    return F.pmod(F.xxhash64(row_key), F.lit(buckets)).cast("int")
