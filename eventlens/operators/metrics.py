"""Traffic metrics over the shop behaviour log: page views and visitors.

All metrics aggregate per epoch-aligned window.  Spark runs them as a
partial (map-side) aggregate, one exchange on the window, and a final
aggregate, so a crawler that produces a tenth of all rows is combined before
the shuffle.  Distinct counts are planned by Spark as a two-level
aggregation over (window, user), which keeps heavy users cheap as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.hashing import BITMAP_BITS, bitmap_position
from eventlens.functions.time import floor_to

HOUR_S = 3600
BEHAVIORS = ("pv", "cart", "fav", "buy")


def page_views(df: DataFrame, behavior: str = "pv") -> DataFrame:
    """Rows of one exact behaviour with a known event time."""
    return df.where((F.col("behavior") == behavior) & F.col("ts_s").isNotNull())


def with_window(df: DataFrame, size_s: int = HOUR_S, ts_col: str = "ts_s") -> DataFrame:
    """Add the epoch-aligned window start (in epoch seconds) as ``_win``."""
    return df.withColumn("_win", floor_to(F.col(ts_col), size_s))


def finish_window(df: DataFrame, size_s: int = HOUR_S) -> DataFrame:
    return (df.withColumn("window_start", F.timestamp_seconds(F.col("_win")))
            .withColumn("window_end", F.timestamp_seconds(F.col("_win") + size_s))
            .drop("_win"))


def windowed_page_views(df: DataFrame, size_s: int = HOUR_S) -> DataFrame:
    """Page-view rows per window: window_start, window_end, pv_count."""
    counted = with_window(page_views(df), size_s).groupBy("_win").agg(
        F.count(F.lit(1)).alias("pv_count"))
    return finish_window(counted, size_s).select("window_start", "window_end", "pv_count")


def windowed_unique_visitors(df: DataFrame, size_s: int = HOUR_S) -> DataFrame:
    """Exact distinct users among page views per window."""
    counted = with_window(page_views(df), size_s).groupBy("_win").agg(
        F.count_distinct("user_id").alias("uv_count"))
    return finish_window(counted, size_s).select("window_start", "window_end", "uv_count")


def windowed_unique_visitors_approx(df: DataFrame, size_s: int = HOUR_S,
                                    rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct page-view users per window.

    Each window holds one fixed-size sketch, whatever the number of users.
    """
    counted = with_window(page_views(df), size_s).groupBy("_win").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("uv_estimate"))
    return finish_window(counted, size_s).select("window_start", "window_end", "uv_estimate")


def windowed_bitmap_count(df: DataFrame, size_s: int = HOUR_S,
                          bits: int = BITMAP_BITS) -> DataFrame:
    """Distinct one-hash bitmap positions of page-view users per window.

    Colliding users share a position, so the count can only undercount.
    """
    counted = with_window(page_views(df), size_s).groupBy("_win").agg(
        F.count_distinct(bitmap_position(F.col("user_id"), bits)).alias("bit_count"))
    return finish_window(counted, size_s).select("window_start", "window_end", "bit_count")


def traffic_dashboard(df: DataFrame, size_s: int = HOUR_S) -> DataFrame:
    """Per window: pv, distinct pv users and cart, fav, buy counts."""
    rows = with_window(df.where(F.col("ts_s").isNotNull()
                                & F.col("behavior").isin(*BEHAVIORS)), size_s)

    def n(b: str) -> Column:
        return F.count(F.when(F.col("behavior") == b, F.lit(1))).alias(f"{b}_count")

    counted = rows.groupBy("_win").agg(
        n("pv"),
        F.count_distinct(F.when(F.col("behavior") == "pv", F.col("user_id"))).alias("uv_count"),
        n("cart"), n("fav"), n("buy"))
    return finish_window(counted, size_s).select(
        "window_start", "window_end", "pv_count", "uv_count", "cart_count",
        "fav_count", "buy_count")


def running_window_visitors(df: DataFrame, size_s: int = HOUR_S) -> DataFrame:
    """Running page views and distinct visitors within each window.

    One row per window and second that brings a page view.  A user counts
    from the first second it is seen in the window: the first-seen second of
    each (window, user) is found by aggregation, so the running distinct
    count becomes a running sum of "new user" counts per second.  Running
    sums are per window, which bounds each sort to one hour of data.
    """
    from pyspark.sql import Window

    pv = with_window(page_views(df), size_s)
    per_second = pv.groupBy("_win", "ts_s").agg(F.count(F.lit(1)).alias("_pv"))
    first_seen = (pv.groupBy("_win", "user_id").agg(F.min("ts_s").alias("ts_s"))
                  .groupBy("_win", "ts_s").agg(F.count(F.lit(1)).alias("_new")))
    w = (Window.partitionBy("_win").orderBy("ts_s")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = per_second.join(first_seen, ["_win", "ts_s"], "left")
    return joined.select(
        F.timestamp_seconds("_win").alias("window_start"),
        F.timestamp_seconds("ts_s").alias("as_of"),
        F.sum("_pv").over(w).cast("long").alias("running_pv"),
        F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(w).cast("long").alias("running_uv"))
