"""Sensor-tick jobs: event-time windows, count windows, triggers and
lateness over the keyed tick feed.

``seq`` gives arrival order and ``ts_ms`` event time.  Order-dependent jobs
(count windows, running totals, watermarks) use bucketed prefix scans over
``seq`` blocks or event-time hours, so neither the unkeyed feed nor a hot key
is sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_date_of_millis
from eventlens.operators import counting, lateness
from eventlens.operators.scan import block_of
from eventlens.operators.windows import sessions, sliding, tumbling
from eventlens.plans.topics import activities
from eventlens.session import use_utc
from eventlens.sinks.files import delivered
from eventlens.sources.tables import read_table

SEQ_BLOCK = 1 << 16
HOUR_MS = 3600 * 1000


def ticks(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "ticks")


def window_sums(df: DataFrame, size_ms: int, offset_ms: int = 0) -> DataFrame:
    sums = tumbling(df, F.col("ts_ms"), size_ms, ["tick_key"],
                    [F.count(F.lit(1)).alias("tick_count"), F.sum("tick_value").alias("value_sum")],
                    offset_ms)
    return sums.select("tick_key", "window_start", "window_end", "tick_count", "value_sum")


def tick_tumbling_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, 10 s windows starting 3 s past each multiple of 10 s."""
    return window_sums(ticks(spark, folder), 10_000, 3_000)


def _tumbling_sql(size: int, offset: int) -> str:
    start = f"(ts_ms - (((ts_ms - {offset}) % {size}) + {size}) % {size})"
    return f"""
SELECT tick_key, make_timestamp({start} * 1000) AS window_start,
       make_timestamp(({start} + {size}) * 1000) AS window_end,
       count(*) AS tick_count, CAST(sum(tick_value) AS BIGINT) AS value_sum
FROM ticks GROUP BY 1, 2, 3
"""


TICK_TUMBLING_SUMS_SQL = _tumbling_sql(10_000, 3_000)


def tick_sliding_sums(spark: SparkSession, folder: str) -> DataFrame:
    sums = sliding(ticks(spark, folder), F.col("ts_ms"), 10_000, 5_000, ["tick_key"],
                   {"tick_count": ("count", F.lit(1)), "value_sum": ("sum", F.col("tick_value"))})
    return sums.select("tick_key", "window_start", "window_end",
                       F.col("tick_count").cast("long"), F.col("value_sum").cast("long"))


TICK_SLIDING_SUMS_SQL = """
WITH w AS (SELECT tick_key, tick_value, (ts_ms - ((ts_ms % 5000) + 5000) % 5000) - 5000 * k AS ws
           FROM ticks, range(0, 2) t(k))
SELECT tick_key, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) AS tick_count, CAST(sum(tick_value) AS BIGINT) AS value_sum
FROM w GROUP BY 1, 2, 3
"""


def tick_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per key; a tick's gap is 2.5 s for multiples of 5, else 2 s."""
    gap_ms = F.when(F.col("tick_value") % 5 == 0, 2500).otherwise(2000)
    out = sessions(ticks(spark, folder), "ts_ms", ["tick_key"], gap_ms,
                   [F.count(F.lit(1)).alias("tick_count"), F.sum("tick_value").alias("value_sum")])
    return out.select("tick_key", "session_start", "session_end", "tick_count", "value_sum")


TICK_SESSIONS_SQL = """
WITH g AS (
  SELECT *, ts_ms + CASE WHEN tick_value % 5 = 0 THEN 2500 ELSE 2000 END AS cover_end FROM ticks
), s AS (
  SELECT *, CASE WHEN ts_ms <= max(cover_end) OVER (PARTITION BY tick_key ORDER BY ts_ms, seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS new_s
  FROM g
), n AS (
  SELECT *, sum(new_s) OVER (PARTITION BY tick_key ORDER BY ts_ms, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM s
)
SELECT tick_key, make_timestamp(min(ts_ms) * 1000) AS session_start,
       make_timestamp(max(cover_end) * 1000) AS session_end, count(*) AS tick_count,
       CAST(sum(tick_value) AS BIGINT) AS value_sum
FROM n GROUP BY tick_key, sid
"""


def tick_count_window_pairs(spark: SparkSession, folder: str, n: int = 2,
                            block: int = SEQ_BLOCK) -> DataFrame:
    """Groups of ``n`` consecutive ticks in arrival order: first key and sum."""
    groups = counting.count_window(ticks(spark, folder), [F.col("seq")],
                                   block_of(F.col("seq"), block), n, "tick_key", "tick_value")
    return groups.select("group_no", F.col("first_order").alias("first_seq"), "tick_key",
                         "value_sum")


TICK_COUNT_WINDOW_PAIRS_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY seq) AS rn FROM ticks),
g AS (SELECT *, (rn - 1) // 2 + 1 AS group_no FROM r)
SELECT group_no, min(seq) AS first_seq, arg_min(tick_key, seq) AS tick_key,
       CAST(sum(tick_value) AS BIGINT) AS value_sum
FROM g GROUP BY group_no HAVING count(*) = 2
"""


def _evicted():
    return F.col("tick_value") % 5 == 0


def tick_count_trigger_sums(spark: SparkSession, folder: str, n: int = 5,
                            block: int = SEQ_BLOCK) -> DataFrame:
    """Every ``n``-th tick of a key: running sum and count of kept ticks."""
    fired = counting.count_trigger_sums(ticks(spark, folder), ["tick_key"], [F.col("seq")],
                                        block_of(F.col("seq"), block), "tick_value",
                                        _evicted(), n)
    return fired.select("tick_key", "firing_no", F.col("seq").alias("trigger_seq"),
                        "kept_sum", "kept_rows")


TICK_COUNT_TRIGGER_SUMS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY tick_key ORDER BY seq) AS rn,
    coalesce(sum(CASE WHEN tick_value % 5 = 0 THEN NULL ELSE tick_value END)
      OVER (PARTITION BY tick_key ORDER BY seq ROWS UNBOUNDED PRECEDING), 0) AS kept_sum,
    count(CASE WHEN tick_value % 5 = 0 THEN NULL ELSE 1 END)
      OVER (PARTITION BY tick_key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS kept_rows
  FROM ticks
)
SELECT tick_key, rn // 5 AS firing_no, seq AS trigger_seq, CAST(kept_sum AS BIGINT) AS kept_sum,
       kept_rows
FROM r WHERE rn % 5 = 0
"""


def tick_count_trigger_rows(spark: SparkSession, folder: str, n: int = 5,
                            block: int = SEQ_BLOCK) -> DataFrame:
    """Kept ticks re-emitted by the every-fifth-tick trigger, with the range
    of firings that re-emit each one."""
    rows = counting.count_trigger_rows(ticks(spark, folder), ["tick_key"], [F.col("seq")],
                                       block_of(F.col("seq"), block), _evicted(), n)
    return rows.select("tick_key", "seq", "ts_ms", "tick_value", "first_firing", "last_firing")


TICK_COUNT_TRIGGER_ROWS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY tick_key ORDER BY seq) AS rn,
         count(*) OVER (PARTITION BY tick_key) AS total
  FROM ticks
)
SELECT tick_key, seq, ts_ms, tick_value, CAST(ceil(rn / 5) AS BIGINT) AS first_firing,
       total // 5 AS last_firing
FROM r WHERE (tick_value IS NULL OR tick_value % 5 <> 0) AND ceil(rn / 5) <= total // 5
"""


def tick_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    out = counting.running_totals(ticks(spark, folder), ["tick_key"],
                                  [F.col("ts_ms"), F.col("seq")],
                                  F.floor(F.col("ts_ms") / HOUR_MS), "tick_value")
    return out.select("seq", "tick_key", "ts_ms", F.col("running_sum").cast("long"),
                      F.col("running_min").cast("long"))


TICK_RUNNING_TOTALS_SQL = """
SELECT seq, tick_key, ts_ms,
  CAST(sum(tick_value) OVER (PARTITION BY tick_key ORDER BY ts_ms, seq
                             ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_sum,
  min(tick_value) OVER (PARTITION BY tick_key ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING)
    AS running_min
FROM ticks
"""


def classified_ticks(df: DataFrame, size_ms: int = 2000, lateness_ms: int = 2000,
                     delay_ms: int = 0, block: int = SEQ_BLOCK) -> DataFrame:
    traced = lateness.with_watermark_trace(df, F.col("ts_ms"), [F.col("seq")],
                                           block_of(F.col("seq"), block), delay_ms)
    return lateness.classify_lateness(traced, F.col("ts_ms"), size_ms, lateness_ms)


def tick_lateness_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each tick as on time, accepted late or dropped (2 s windows, 2 s
    lateness).  Dropped ticks are written to an output of their own."""
    classified = classified_ticks(ticks(spark, folder)).select(
        "seq", "ts_ms", "tick_key", F.timestamp_millis("window_start_ms").alias("window_start"),
        "watermark_ms", "status")
    output = F.when(F.col("status") == "dropped", "late").otherwise("kept")
    return delivered(classified, output, "tick_lateness_classes")


_CLASSES = """
  SELECT *, CASE WHEN w IS NULL OR w < ws + 1999 THEN 'on_time'
                 WHEN w < ws + 1999 + 2000 THEN 'late_accepted' ELSE 'dropped' END AS status
  FROM (SELECT *, ts_ms - ((ts_ms % 2000) + 2000) % 2000 AS ws,
               max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
        FROM ticks)
"""

TICK_LATENESS_CLASSES_SQL = f"""
SELECT seq, ts_ms, tick_key, make_timestamp(ws * 1000) AS window_start, w AS watermark_ms, status
FROM ({_CLASSES})
"""


def tick_window_sums_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """2 s window sums per key counting accepted late ticks; dropped ones are
    reported, not summed."""
    classified = classified_ticks(ticks(spark, folder))
    kept = F.col("status") != "dropped"
    out = (classified.groupBy("tick_key", "window_start_ms")
           .agg(F.sum(F.when(kept, F.col("tick_value"))).alias("value_sum"),
                F.count(F.when(F.col("status") == "late_accepted", 1)).alias("late_accepted"),
                F.count(F.when(F.col("status") == "dropped", 1)).alias("dropped")))
    return out.select("tick_key", F.timestamp_millis("window_start_ms").alias("window_start"),
                      F.timestamp_millis(F.col("window_start_ms") + 2000).alias("window_end"),
                      "value_sum", "late_accepted", "dropped")


TICK_WINDOW_SUMS_WITH_LATENESS_SQL = f"""
SELECT tick_key, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 2000) * 1000) AS window_end,
       CAST(sum(tick_value) FILTER (WHERE status <> 'dropped') AS BIGINT) AS value_sum,
       count(*) FILTER (WHERE status = 'late_accepted') AS late_accepted,
       count(*) FILTER (WHERE status = 'dropped') AS dropped
FROM ({_CLASSES}) GROUP BY tick_key, ws
"""


def late_row_audit(spark: SparkSession, folder: str, block: int = SEQ_BLOCK) -> DataFrame:
    """Rows behind the newest event time already seen, per feed and UTC day."""
    tick_trace = lateness.with_watermark_trace(
        ticks(spark, folder), F.col("ts_ms"), [F.col("seq")], block_of(F.col("seq"), block))
    act = activities(spark, folder).withColumn("_t", F.unix_millis("event_time"))
    act_trace = lateness.with_watermark_trace(
        act, F.col("_t"), [F.col("msg_ts"), F.col("msg_partition"), F.col("msg_offset")],
        F.floor(F.unix_seconds("msg_ts") / 3600))
    feeds = (tick_trace.select(F.lit("ticks").alias("feed"), F.col("ts_ms").alias("_t"),
                               "max_before_ms")
             .unionByName(act_trace.select(F.lit("activities").alias("feed"), "_t",
                                           "max_before_ms")))
    lag = F.when(F.col("_t") < F.col("max_before_ms"), F.col("max_before_ms") - F.col("_t"))
    return (feeds.withColumn("_lag", lag)
            .groupBy("feed", utc_date_of_millis("_t").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count("_lag").alias("late_rows"),
                 F.max("_lag").alias("max_lag_ms")))


def _audit_sql() -> str:
    from eventlens.plans.topics import ACTIVITY_PARSE_SQL
    return f"""
WITH t AS (
  SELECT 'ticks' AS feed, ts_ms AS e,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM ticks
  UNION ALL
  SELECT 'activities', epoch_ms(event_time),
         max(epoch_ms(event_time)) OVER (ORDER BY msg_ts, msg_partition, msg_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  FROM ({ACTIVITY_PARSE_SQL})
)
SELECT feed, CAST(make_timestamp(e * 1000) AS DATE) AS event_date, count(*) AS total_rows,
       count(*) FILTER (WHERE e < m) AS late_rows, max(m - e) FILTER (WHERE e < m) AS max_lag_ms
FROM t GROUP BY 1, 2
"""


LATE_ROW_AUDIT_SQL = _audit_sql()
