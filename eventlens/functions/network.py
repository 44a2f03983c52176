"""Per-row helpers for people records: IPv4 numbers and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.text import split_fields
from eventlens.functions.time import col_


def ip_number(ip: Column | str) -> Column:
    """Dotted IPv4 text as one 64-bit number.

    Spaces and double quotes are removed first.  Other than four parts gives
    -1; a part that is not a decimal integer gives null; there is no range
    check, so ``0.0.1.256`` is 256.
    """
    cleaned = F.translate(col_(ip), ' "', "")
    parts = split_fields(cleaned, ".")
    nums = F.transform(
        parts,
        lambda p: F.when(p.rlike(r"^[+-]?[0-9]+\z"), p.try_cast("long")))
    combined = (F.shiftleft(F.get(nums, 0), 24)
                .bitwiseOR(F.shiftleft(F.get(nums, 1), 16))
                .bitwiseOR(F.shiftleft(F.get(nums, 2), 8))
                .bitwiseOR(F.get(nums, 3)))
    return (F.when(col_(ip).isNull(), F.lit(None).cast("long"))
            .when(F.size(parts) != 4, F.lit(-1).cast("long"))
            .otherwise(combined))


def prefixed_label(prefix: str, value: Column | str) -> Column:
    """``prefix`` followed by the value; null stays null."""
    return F.concat(F.lit(prefix), col_(value))
