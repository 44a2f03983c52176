"""Count-based windows and triggers over an arrival-ordered feed.

Row numbers, running sums and running minima come from bucketed prefix
scans (``eventlens.operators.scan``), so neither an unkeyed feed nor a hot key
is sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import bucketed_prefix


def count_window(df: DataFrame, order: Sequence[Column], bucket: Column, n: int,
                 label: str, value: str, keys: Sequence[str] = ()) -> DataFrame:
    """Cut the feed (per key) into consecutive groups of ``n`` rows.

    One row per full group: ``group_no`` (from 1), ``first_order`` (the first
    row's first order value), the first row's ``label`` and the sum of
    ``value`` (null when all are null).  An incomplete last group is not
    emitted.
    """
    numbered = bucketed_prefix(df, keys, bucket, order, {"_rn": ("count", F.lit(1))})
    first_col = order[0]
    grouped = (numbered.withColumn("group_no", F.floor((F.col("_rn") - 1) / n).cast("long") + 1)
               .withColumn("_first", first_col)
               .groupBy(*keys, "group_no")
               .agg(F.count(F.lit(1)).alias("_rows"),
                    F.min_by("_first", "_rn").alias("first_order"),
                    F.min_by(label, "_rn").alias(label),
                    F.sum(value).alias("value_sum")))
    return grouped.where(F.col("_rows") == n).drop("_rows")


def count_trigger_sums(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       bucket: Column, value: str, evict: Column, n: int = 5) -> DataFrame:
    """Fire on every ``n``-th row of a key with the running totals of the rows
    kept so far (evicted rows are removed before each firing).

    Returns keys, ``firing_no``, ``_rn`` (row number), ``kept_sum`` and
    ``kept_rows`` for the firing rows.
    """
    keep = ~F.coalesce(evict, F.lit(False))
    running = bucketed_prefix(df, keys, bucket, order, {
        "_rn": ("count", F.lit(1)),
        "kept_sum": ("sum", F.when(keep, F.col(value))),
        "kept_rows": ("count", F.when(keep, F.lit(1))),
    })
    return (running.where(F.col("_rn") % n == 0)
            .withColumn("firing_no", (F.col("_rn") / n).cast("long"))
            .withColumn("kept_sum", F.coalesce(F.col("kept_sum"), F.lit(0)).cast("long")))


def count_trigger_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                       bucket: Column, evict: Column, n: int = 5) -> DataFrame:
    """Rows re-emitted by a count trigger that fires every ``n`` rows of a key
    and re-emits every kept row seen so far.

    A kept row at position ``r`` is part of every firing from ``ceil(r / n)``
    to the key's last firing.  Writing each firing out repeats every row once
    per later firing (quadratic in the key's length), so the result lists
    each kept row once with ``first_firing`` and ``last_firing``; expand it
    with ``expand_firings`` where the repeated form is needed.
    """
    keep = ~F.coalesce(evict, F.lit(False))
    numbered = bucketed_prefix(df, keys, bucket, order, {"_rn": ("count", F.lit(1))})
    totals = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_total"))
    kept = numbered.where(keep).join(totals, list(keys))
    return (kept.withColumn("first_firing", F.ceil(F.col("_rn") / n).cast("long"))
            .withColumn("last_firing", F.floor(F.col("_total") / n).cast("long"))
            .where(F.col("first_firing") <= F.col("last_firing"))
            .drop("_total"))


def expand_firings(rows: DataFrame) -> DataFrame:
    """One row per (firing, kept row), from ``count_trigger_rows`` output."""
    return rows.withColumn("firing_no", F.explode(F.sequence("first_firing", "last_firing")))


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   bucket: Column, value: str) -> DataFrame:
    """Running sum and minimum of ``value`` per key (null while none)."""
    return bucketed_prefix(df, keys, bucket, order, {
        "running_sum": ("sum", F.col(value)),
        "running_min": ("min", F.col(value)),
    })
