"""Top-N per group.

``row_number() <= n`` over a window lets Spark plan a partial group limit
before the exchange (``WindowGroupLimit``), so only ``n`` candidates per group
and input partition are shuffled.  Ties are broken by the extra order columns
so that results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``; adds ``rank``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))
