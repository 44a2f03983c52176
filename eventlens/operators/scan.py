"""Running (prefix) aggregates that do not funnel a key into one task.

A running total per key is normally ``sum(...).over(partitionBy(key)
.orderBy(ts))``, which sorts every row of a key in one task.  With one key
holding a third of the data that task becomes the job.  Here the ordered
stream of each key is cut into buckets (a monotone function of the order,
such as the hour of the event time or ``seq`` divided by a block size):

1. running aggregates are computed inside each (key, bucket) in parallel;
2. one total per (key, bucket) is aggregated (map-side combined);
3. the totals of earlier buckets are accumulated over that small table;
4. the carry is joined back and combined with the local running value.

Only ``sum``, ``count``, ``min`` and ``max`` are supported, as they combine
across buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = "_scan_group"

_LOCAL = {
    "sum": lambda c: F.sum(c),
    "count": lambda c: F.count(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
}
# How bucket totals accumulate into a carry.
_CARRY = {
    "sum": lambda c: F.sum(c),
    "count": lambda c: F.sum(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
}


def _combine(fn: str, carry: Column, local: Column) -> Column:
    if fn == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if fn == "sum":
        return F.when(carry.isNull() & local.isNull(), F.lit(None)) \
            .otherwise(F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0)))
    if fn == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


def bucketed_prefix(df: DataFrame, keys: Sequence[str], bucket: Column,
                    order: Sequence[Column], specs: dict[str, tuple[str, Column]],
                    inclusive: bool = True) -> DataFrame:
    """Add running aggregates per key in ``order``.

    ``specs`` maps an output column to ``(fn, value)``; ``fn`` is one of
    ``sum``, ``count``, ``min``, ``max`` and ``value`` a column (``F.lit(1)``
    counts rows).  ``bucket`` must not decrease along ``order`` within a key.
    With ``inclusive=False`` the current row is left out (earlier rows only).
    """
    # One struct of keys and bucket, itself never null, serves window, totals and
    # join alike: null keys match, and the rows are shuffled only once.
    group = F.struct(F.struct(F.lit(0).alias("all"), *keys).alias("key"), bucket.alias("bucket"))
    data = df.withColumn(GROUP, group)
    frame_end = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy(GROUP).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, frame_end))
    local_cols = {f"_local_{name}": _LOCAL[fn](value).over(local_w)
                  for name, (fn, value) in specs.items()}
    data = data.withColumns(local_cols)

    totals = df.withColumn(GROUP, group).groupBy(GROUP).agg(
        *[_LOCAL[fn](value).alias(f"_total_{name}") for name, (fn, value) in specs.items()])
    carry_w = (Window.partitionBy(f"{GROUP}.key").orderBy(f"{GROUP}.bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(
        GROUP,
        *[_CARRY[fn](F.col(f"_total_{name}")).over(carry_w).alias(f"_carry_{name}")
          for name, (fn, _) in specs.items()])

    out = data.join(carry, GROUP, "left").withColumns({
        name: _combine(fn, F.col(f"_carry_{name}"), F.col(f"_local_{name}"))
        for name, (fn, _) in specs.items()})
    return out.select(*df.columns, *[name for name in specs if name not in df.columns])


def block_of(value: Column, size: int) -> Column:
    """Bucket of a non-decreasing integer order column, ``size`` wide."""
    return F.floor(value / F.lit(size)).cast("long")
