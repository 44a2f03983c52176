"""Text splitting and tokenising expressions.

``split_fields`` follows the rule the logs were written with: split on a
literal separator, keep empty pieces between separators, drop trailing empty
pieces (so ``"a  b "`` gives ``a``, ``""``, ``b`` and an empty text gives no
field at all).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions.time import col_

# Characters that separate normalised word tokens: anything but ASCII letters,
# ASCII digits and underscore.
NON_WORD = "[^A-Za-z0-9_]+"


def split_fields(text: Column | str, sep: str = " ") -> Column:
    """Split on a literal separator, dropping trailing empty pieces."""
    quoted = re.escape(sep)
    stripped = F.regexp_replace(col_(text), f"({quoted})+$", "")
    return F.when(stripped == "", F.array().cast("array<string>")) \
        .otherwise(F.split(stripped, quoted, -1))


def field(fields: Column, index: int) -> Column:
    """Zero-based field, null when absent."""
    return F.get(fields, index)


def before_first_tab(text: Column | str) -> Column:
    """The part of a text before its first tab (all of it without a tab)."""
    return F.substring_index(col_(text), "\t", 1)


def word_tokens(text: Column | str) -> Column:
    """Lower-case and split on runs of non-word characters; no empties."""
    pieces = F.split(F.lower(col_(text)), NON_WORD, -1)
    return F.filter(pieces, lambda p: p != "")
