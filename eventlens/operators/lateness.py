"""Arrival-order lateness: watermarks replayed over a bounded log.

The watermark seen by a row is the largest event time among rows that
arrived before it (minus a delay).  That is an exclusive running maximum in
arrival order, computed with a bucketed prefix scan so no single task has to
sort the whole log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import floor_to
from eventlens.operators.scan import bucketed_prefix


def with_watermark_trace(df: DataFrame, event_ms: Column, arrival: Sequence[Column],
                         bucket: Column, delay_ms: int = 0,
                         keys: Sequence[str] = (), marker: Column | None = None) -> DataFrame:
    """Add ``max_before_ms`` (largest earlier event time) and
    ``watermark_ms`` (that minus ``delay_ms``), both null for the first row.

    With ``marker`` (a boolean column) only marker rows move the watermark,
    as with punctuated watermarks carried in the data itself.
    """
    moving = event_ms if marker is None else F.when(marker, event_ms)
    traced = bucketed_prefix(df.withColumn("_event_ms", moving), keys, bucket, arrival,
                             {"max_before_ms": ("max", F.col("_event_ms"))}, inclusive=False)
    return (traced.withColumn("watermark_ms", F.col("max_before_ms") - F.lit(delay_ms))
            .drop("_event_ms"))


def classify_lateness(traced: DataFrame, event_ms: Column, size_ms: int,
                      lateness_ms: int) -> DataFrame:
    """Status of each row for tumbling windows of ``size_ms``.

    With ``m = window_end - 1 ms``: ``on_time`` if ``watermark < m`` (or no
    watermark yet), ``late_accepted`` if ``watermark < m + lateness``, else
    ``dropped``.  Adds ``window_start_ms`` and ``status``.
    """
    start = floor_to(event_ms, size_ms)
    m = start + size_ms - 1
    w = F.col("watermark_ms")
    status = (F.when(w.isNull() | (w < m), "on_time")
              .when(w < m + lateness_ms, "late_accepted")
              .otherwise("dropped"))
    return traced.withColumn("window_start_ms", start).withColumn("status", status)
