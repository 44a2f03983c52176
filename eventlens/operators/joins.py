"""Joins: time-range matching, dictionary lookups and blocklists.

Range joins are bucketed: each side gets an equi-join bucket of event time,
and the side with the range is exploded into the (at most two) buckets that
its range touches.  The join is then an equi-join on (key, bucket) with an
exact range filter, so a hot key is spread over its time buckets instead of
comparing every pair of its rows.

Dictionary lookups are salted, so that a hot key is spread over several tasks
where Spark finds the dictionary too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.hashing import salt


def _bucket(ts: Column, width: int) -> Column:
    return F.floor(ts / F.lit(width)).cast("long")


def _range_buckets(lo: Column, hi: Column, width: int) -> Column:
    return F.explode(F.sequence(_bucket(lo, width), _bucket(hi, width)))


def range_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
               lower: int, upper: int, how: str = "inner", bucket_width: int = 60) -> DataFrame:
    """Rows of ``left`` and ``right`` with equal ``key`` and
    ``left_ts + lower <= right_ts <= left_ts + upper`` (both inclusive).

    ``how`` is ``inner``, ``left_anti`` (left rows without a partner) or
    ``right_anti`` (right rows without a partner).  Column names other than
    ``key`` must not clash between the sides.
    """
    if bucket_width < upper - lower:
        raise ValueError("bucket width must cover the range")
    if how == "right_anti":
        return range_join(right, left, key, right_ts, left_ts, -upper, -lower,
                          "left_anti", bucket_width)
    lk, rk = f"_l_{key}", f"_r_{key}"
    lhs = left.withColumn(lk, F.col(key)).withColumn("_lb", _bucket(F.col(left_ts), bucket_width))
    rhs = (right.withColumnRenamed(key, rk)
           .withColumn("_rb", _range_buckets(F.col(right_ts) - upper, F.col(right_ts) - lower,
                                             bucket_width)))
    cond = ((F.col(lk) == F.col(rk)) & (F.col("_lb") == F.col("_rb"))
            & (F.col(right_ts) >= F.col(left_ts) + lower)
            & (F.col(right_ts) <= F.col(left_ts) + upper))
    if how == "left_anti":
        return lhs.join(rhs, cond, "left_anti").drop(lk, "_lb")
    if how != "inner":
        raise ValueError(f"unsupported join type {how}")
    return lhs.join(rhs, cond, "inner").drop(lk, rk, "_lb", "_rb")


def _join(events: DataFrame, dim: DataFrame, on: Sequence[str], condition, how: str,
          extra: Sequence[str] = ()) -> DataFrame:
    renamed = dim
    for k in list(on) + list(extra):
        renamed = renamed.withColumnRenamed(k, f"_d_{k}")
    conds = [events[k] == renamed[f"_d_{k}"] for k in list(on) + list(extra)]
    if condition is not None:
        conds.append(condition(events, renamed))
    out = events.join(renamed, reduce(lambda a, b: a & b, conds), how)
    return out.drop(*[f"_d_{k}" for k in list(on) + list(extra)])


def lookup(events: DataFrame, dim: DataFrame, on: Sequence[str], condition=None,
           how: str = "left", salts: int = 8) -> DataFrame:
    """Join events with a dictionary on ``on``, plus an optional extra
    ``condition(events_cols, dim_cols)``.

    Each dictionary row is copied ``salts`` times and each event picks one
    copy by a hash of its own columns.  Spark broadcasts a small dictionary;
    a large one is shuffled, with a hot key spread over ``salts`` tasks.
    """
    salted_events = events.withColumn("_salt", salt(F.struct(*events.columns), salts))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return _join(salted_events, salted_dim, on, condition, how, extra=["_salt"]).drop("_salt")
