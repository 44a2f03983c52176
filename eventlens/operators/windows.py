"""Tumbling, sliding and session windows over event time.

Windows are half-open ``[start, end)`` and aligned to the epoch plus an
optional offset.  Wide sliding windows (a one-hour window sliding every five
seconds puts each row in 720 windows) are computed from panes: rows are first
combined into panes of ``gcd(size, slide)`` and only the pane aggregates are
fanned out to their windows, so the fan-out is bounded by the number of
non-empty panes, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.time import floor_to
from eventlens.operators.scan import bucketed_prefix

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

# Aggregates that can be combined from pane partials: fn -> (pane agg, merge agg).
_PANE_AGGS = {
    "count": (lambda c: F.count(c), lambda c: F.sum(c)),
    "sum": (lambda c: F.sum(c), lambda c: F.sum(c)),
    "min": (lambda c: F.min(c), lambda c: F.min(c)),
    "max": (lambda c: F.max(c), lambda c: F.max(c)),
}


def tumbling(df: DataFrame, ts_ms: Column, size_ms: int, keys: Sequence[str | Column],
             aggs: Sequence[Column], offset_ms: int = 0) -> DataFrame:
    """Aggregate per key and tumbling window; adds window_start/window_end."""
    start_ms = floor_to(ts_ms, size_ms, offset_ms)
    return (df.withColumn("_win_ms", start_ms)
            .groupBy(*keys, "_win_ms")
            .agg(*aggs)
            .withColumn("window_start", F.timestamp_millis(F.col("_win_ms")))
            .withColumn("window_end", F.timestamp_millis(F.col("_win_ms") + size_ms))
            .drop("_win_ms"))


def sliding(df: DataFrame, ts_ms: Column, size_ms: int, slide_ms: int,
            keys: Sequence[str], aggs: dict[str, tuple[str, Column]],
            sweep_above: int = 16) -> DataFrame:
    """Aggregate per key and sliding window.

    ``aggs`` maps output names to ``(fn, column)`` with ``fn`` in count, sum,
    min, max.  Only windows holding at least one row are produced.  When a
    row falls in more than ``sweep_above`` windows and all aggregates are
    counts or integer sums, the sweep form is used; otherwise panes are fanned
    out to their windows and re-aggregated.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    invertible = all(fn in ("count", "sum") for fn, _ in aggs.values())
    integral = all(fn == "count" or isinstance(df.select(c).schema[0].dataType, _INTEGRAL)
                   for fn, c in aggs.values())
    if size_ms // slide_ms > sweep_above and invertible and integral:
        return sliding_sweep(df, ts_ms, size_ms, slide_ms, keys, aggs)
    pane = gcd(size_ms, slide_ms)
    panes = (df.withColumn("_pane", floor_to(ts_ms, pane))
             .groupBy(*keys, "_pane")
             .agg(*[_PANE_AGGS[fn][0](c).alias(name) for name, (fn, c) in aggs.items()]))
    first = floor_to(F.col("_pane") + pane - size_ms + slide_ms - 1, slide_ms)
    last = floor_to(F.col("_pane"), slide_ms)
    fanned = panes.withColumn("_win", F.explode(F.sequence(first, last, F.lit(slide_ms))))
    return (fanned.groupBy(*keys, "_win")
            .agg(*[_PANE_AGGS[fn][1](F.col(name)).alias(name) for name, (fn, _) in aggs.items()])
            .withColumn("window_start", F.timestamp_millis(F.col("_win")))
            .withColumn("window_end", F.timestamp_millis(F.col("_win") + size_ms))
            .drop("_win"))


def sliding_sweep(df: DataFrame, ts_ms: Column, size_ms: int, slide_ms: int,
                  keys: Sequence[str], aggs: dict[str, tuple[str, Column]]) -> DataFrame:
    """Sliding-window counts and integer sums by a sweep over change points.

    Rows are combined into panes of one slide.  A pane enters the windows
    starting at ``pane - size + slide`` and leaves from ``pane + slide`` on, so
    it becomes two change points (+measures, -measures).  A running sum over a
    key's change points gives the measures for every window start up to the
    next change point, and only windows holding rows are generated.  The work
    before the output is proportional to the number of panes, and each output
    row is produced once, instead of fanning every pane out to
    ``size / slide`` windows and aggregating again.

    The running sum is ordered per key over its change points: two per
    non-empty pane, so bounded by the key's time span divided by the slide,
    however many rows the key has.
    """
    measures = {"_rows": F.count(F.lit(1))}
    for name, (fn, c) in aggs.items():
        measures[name] = F.count(c) if fn == "count" else F.sum(c)
        if fn == "sum":
            measures[f"_nn_{name}"] = F.count(c)
    panes = (df.withColumn("_pane", floor_to(ts_ms, slide_ms)).groupBy(*keys, "_pane")
             .agg(*[m.alias(n) for n, m in measures.items()]))
    sign = F.explode(F.array(
        F.struct((F.col("_pane") - size_ms + slide_ms).alias("pt"), F.lit(1).alias("sign")),
        F.struct((F.col("_pane") + slide_ms).alias("pt"), F.lit(-1).alias("sign"))))
    deltas = (panes.select(*keys, *measures, sign.alias("_d"))
              .groupBy(*keys, F.col("_d.pt").alias("_pt"))
              .agg(*[F.sum(F.col(n) * F.col("_d.sign")).alias(n) for n in measures]))
    w = Window.partitionBy(*keys).orderBy("_pt")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = deltas.select(*keys, "_pt", F.lead("_pt").over(w).alias("_next"),
                           *[F.sum(n).over(running).alias(n) for n in measures])
    out = (levels.where(F.col("_rows") > 0)
           .withColumn("_win", F.explode(F.sequence(F.col("_pt"), F.col("_next") - slide_ms,
                                                    F.lit(slide_ms)))))
    cols = []
    for name, (fn, _) in aggs.items():
        if fn == "sum":
            cols.append(F.when(F.col(f"_nn_{name}") > 0, F.col(name)).cast("long").alias(name))
        else:
            cols.append(F.col(name).cast("long").alias(name))
    return out.select(*keys, *cols,
                      F.timestamp_millis(F.col("_win")).alias("window_start"),
                      F.timestamp_millis(F.col("_win") + size_ms).alias("window_end"))


def sessions(df: DataFrame, ts_ms: str, keys: Sequence[str], gap_ms: Column | int,
             aggs: Sequence[Column], bucket_ms: int = 3_600_000) -> DataFrame:
    """Event-time sessions per key with a fixed or per-row gap.

    A row covers ``[ts, ts + gap]``; rows whose covers overlap or touch form
    one session.  A row that starts after all earlier covers have ended opens
    a session, and its time is carried forward to the session's other rows.
    Both are bucketed running maxima, so a busy key is spread over its time
    buckets.  Rows without a time belong to no session.
    """
    bucket = F.floor(F.col(ts_ms) / bucket_ms)
    gap = F.lit(gap_ms) if isinstance(gap_ms, int) else gap_ms
    rows = df.where(F.col(ts_ms).isNotNull()).withColumn("_cover_end", F.col(ts_ms) + gap)
    covered = bucketed_prefix(rows, keys, bucket, [F.col(ts_ms)],
                              {"_covered": ("max", F.col("_cover_end"))}, inclusive=False)
    opened = covered.withColumn("_opens", F.when(
        F.col("_covered").isNull() | (F.col(ts_ms) > F.col("_covered")), F.col(ts_ms)))
    tagged = bucketed_prefix(opened, keys, bucket, [F.col(ts_ms), F.col("_opens").desc_nulls_last()],
                             {"_start": ("max", F.col("_opens"))})
    return (tagged.groupBy(*keys, "_start").agg(F.max("_cover_end").alias("_end"), *aggs)
            .withColumn("session_start", F.timestamp_millis("_start"))
            .withColumn("session_end", F.timestamp_millis("_end"))
            .drop("_start", "_end"))


def session_starts(df: DataFrame, key: str, ts: str, gap: int, tasks: int | None = None,
                   totals: dict[str, Column] | None = None) -> DataFrame:
    """Tag every row with the start of its session (``session_start``).

    Per key, a row more than ``gap`` after the previous row starts a new
    session.  Time is cut into slots as long as the gap, so the rows of a key
    in one slot always share a session, and the first and last time of each
    slot tell where sessions start.  Only these are ordered per key: as many
    as its time span has slots, however many rows the key has.  The rows
    themselves stay spread over keys and slots.  For a large table, ``tasks``
    sets the number of tasks, so that each gets a fixed number of rows.

    With ``totals``, aggregates by name, the result has one row per key and
    slot in place of the single rows: the last time in it and these totals.  A
    job that only sums up sessions needs no more, and nothing is joined.
    """
    def dealt(rows: DataFrame, *by: str, share: int = 1) -> DataFrame:
        return rows.repartition(share * tasks, *by) if tasks else rows

    def started(times: DataFrame, by: str, order: str, *kept: str) -> DataFrame:
        w = Window.partitionBy(by).orderBy(order)
        pause = F.col("_first") - F.lag("_last").over(w)
        opens = F.when(pause.isNull() | (pause > gap), F.col("_first"))
        # A task that also sums up sessions gets half the rows, as it holds their sums besides.
        opened = dealt(times, by, share=2 if totals else 1).select(*kept, opens.alias("_opens"))
        return opened.select(*kept, F.max("_opens").over(w).alias("session_start"))

    slot = F.floor(F.col(ts) / max(gap, 1))
    ends = [F.min(ts).alias("_first"), F.max(ts).alias("_last")]
    if totals:
        slots = (dealt(df.withColumn("_slot", slot), key, "_slot").groupBy(key, "_slot")
                 .agg(*ends, *[c.alias(name) for name, c in totals.items()]))
        return (started(slots, key, "_slot", key, "_slot", "_last", *totals)
                .select(key, F.col("_last").alias(ts), *totals, "session_start"))
    # One struct of key and slot, itself never null, lets null keys match.
    rows = dealt(df.withColumn("_slot", F.struct(F.col(key).alias("key"), slot.alias("slot"))), "_slot")
    starts = started(rows.groupBy("_slot").agg(*ends), "_slot.key", "_slot.slot", "_slot")
    return rows.join(starts, "_slot").drop("_slot")
