"""Jobs over message-queue records: words, tickets, activities and clicks.

Records arrive as (topic, partition, offset, time, key, value text).  Each
topic has its own text format, parsed with built-in expressions; values that
do not parse go to a reject output instead of being dropped silently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import before_first_tab, split_fields, word_tokens
from eventlens.functions.time import SHANGHAI, floor_to, local_format
from eventlens.operators.lateness import with_watermark_trace
from eventlens.operators.ranking import top_n
from eventlens.operators.scan import bucketed_prefix
from eventlens.operators.windows import sliding
from eventlens.session import job_folder, use_utc
from eventlens.sinks.files import write_partitioned_parquet
from eventlens.sources.logs import published, split_rejects
from eventlens.sources.tables import read_table

# Ticket types kept by the ticket report.
REPORT_TICKET_TYPES = ("5101", "6101", "7102")
TICKET_MIN_FIELDS = 22


def queue_messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "queue_messages")


def topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return queue_messages(spark, folder).where(F.col("topic") == name)


# ---------------------------------------------------------------- words


def word_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Word messages with a value; ``text`` is the part before the first tab."""
    return (topic(spark, folder, "words").where(F.col("value").isNotNull())
            .withColumn("text", before_first_tab("value")))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Words split on single spaces, case and punctuation kept."""
    words = word_texts(spark, folder).select(F.explode(split_fields("text", " ")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


_WORD_TEXT = ("SELECT msg_partition, msg_offset, msg_ts, split_part(value, chr(9), 1) AS text "
              "FROM queue_messages WHERE topic = 'words' AND value IS NOT NULL")
_WORD_FIELDS = ("CASE WHEN regexp_replace(text, ' +$', '') = '' THEN [] "
                "ELSE string_split(regexp_replace(text, ' +$', ''), ' ') END")

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS word_count
FROM (SELECT unnest({_WORD_FIELDS}) AS word FROM ({_WORD_TEXT}))
GROUP BY 1
"""


def windowed_word_count(spark: SparkSession, folder: str, size_s: int = 5) -> DataFrame:
    """Normalised words per tumbling window of message time."""
    tokens = word_texts(spark, folder).select(
        floor_to(F.unix_seconds("msg_ts"), size_s).alias("_win"),
        F.explode(word_tokens("text")).alias("word"))
    return (tokens.groupBy("_win", "word").agg(F.count(F.lit(1)).alias("word_count"))
            .select(F.timestamp_seconds("_win").alias("window_start"),
                    F.timestamp_seconds(F.col("_win") + size_s).alias("window_end"),
                    "word", "word_count"))


_TOKENS = ("list_filter(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+'), lambda x: x <> '')")

WINDOWED_WORD_COUNT_SQL = f"""
SELECT time_bucket(INTERVAL 5 SECOND, CAST(msg_ts AS TIMESTAMP)) AS window_start,
       time_bucket(INTERVAL 5 SECOND, CAST(msg_ts AS TIMESTAMP)) + INTERVAL 5 SECOND AS window_end,
       word, count(*) AS word_count
FROM (SELECT msg_ts, unnest({_TOKENS}) AS word FROM ({_WORD_TEXT}))
GROUP BY 1, 2, 3
"""


def word_tokens_query(spark: SparkSession, folder: str) -> DataFrame:
    """One row per normalised token with its 1-based position."""
    return word_texts(spark, folder).select(
        "msg_partition", "msg_offset",
        F.posexplode(word_tokens("text")).alias("position", "token")
    ).withColumn("position", (F.col("position") + 1).cast("int"))


WORD_TOKENS_QUERY_SQL = f"""
SELECT msg_partition, msg_offset, CAST(generate_subscripts(t, 1) AS INTEGER) AS position,
       unnest(t) AS token
FROM (SELECT msg_partition, msg_offset, {_TOKENS} AS t FROM ({_WORD_TEXT}))
"""


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Messages read and space-separated tokens over all word messages."""
    return word_texts(spark, folder).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.coalesce(F.sum(F.size(split_fields("text", " "))), F.lit(0)).cast("long")
        .alias("token_count"))


def observe_token_totals(words: DataFrame, name: str = "token_totals") -> DataFrame:
    """Attach job-wide message and token counters to a word-message
    DataFrame (batch or stream) without a separate pass: the totals are
    reported through ``pyspark.sql.Observation`` or a stream's progress."""
    text = before_first_tab("value")
    return words.observe(name, F.count(F.col("value")).alias("message_count"),
                         F.sum(F.when(F.col("value").isNotNull(),
                                      F.size(split_fields(text, " ")))).alias("token_count"))


TOKEN_TOTALS_SQL = f"""
SELECT count(*) AS message_count,
       CAST(coalesce(sum(len({_WORD_FIELDS})), 0) AS BIGINT) AS token_count
FROM ({_WORD_TEXT})
"""

_TWELVE_HOUR = r"^([^\t]*)\t(\d{4}-\d{2}-\d{2}) (0[1-9]|1[0-2]):([0-5]\d):([0-5]\d)\z"


def parse_word_log(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Words and event time from ``WORDS<TAB>yyyy-MM-dd hh:mm:ss``.

    The time is a 12-hour clock without AM/PM in UTC+8: the hour is read as
    morning (12 means 00).
    """
    def grp(i: int):
        return F.regexp_extract("value", _TWELVE_HOUR, i)

    matches = F.coalesce(F.col("value").rlike(_TWELVE_HOUR), F.lit(False))
    hour24 = F.lpad((grp(3).cast("int") % 12).cast("string"), 2, "0")
    local = F.try_to_timestamp(
        F.concat_ws(" ", grp(2), F.concat_ws(":", hour24, grp(4), grp(5))),
        F.lit("yyyy-MM-dd HH:mm:ss"))
    parsed = words.withColumn("words", F.when(matches, grp(1))) \
        .withColumn("event_time", F.when(matches, local - F.expr("INTERVAL 8 HOURS")))
    good, bad = split_rejects(parsed, [("unparseable value", F.col("event_time").isNull())])
    return (good.select("msg_partition", "msg_offset", "words", "event_time"),
            bad.select("msg_partition", "msg_offset", "msg_ts", "value", "reject_reason"))


def word_log_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed word-log messages; unparseable ones go to a reject table."""
    return published(*parse_word_log(topic(spark, folder, "words")), "word_log_parse")


_LOCAL_TEXT = ("g.d || ' ' || lpad(CAST(CAST(g.h AS INTEGER) % 12 AS VARCHAR), 2, '0') || ':' "
               "|| g.mi || ':' || g.s")

WORD_LOG_PARSE_SQL = f"""
WITH m AS (
  SELECT msg_partition, msg_offset,
         regexp_extract(value, '{_TWELVE_HOUR}', ['w', 'd', 'h', 'mi', 's']) AS g
  FROM queue_messages WHERE topic = 'words' AND regexp_matches(value, '{_TWELVE_HOUR}')
)
SELECT msg_partition, msg_offset, g.w AS words,
       CAST(try_strptime({_LOCAL_TEXT}, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS TIMESTAMP)
         AS event_time
FROM m WHERE try_strptime({_LOCAL_TEXT}, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""


def running_line_counts(words: DataFrame, zone: str = SHANGHAI) -> DataFrame:
    """Running count of each distinct line in arrival order, with the
    year / month_day / hour folders of the message time in ``zone``."""
    lines = words.where(F.col("value").isNotNull()).withColumn("line", before_first_tab("value"))
    counted = bucketed_prefix(
        lines, ["line"], F.floor(F.unix_seconds("msg_ts") / 3600),
        [F.col("msg_ts"), F.col("msg_partition"), F.col("msg_offset")],
        {"running_count": ("count", F.lit(1))})
    return counted.select("msg_partition", "msg_offset", "line", "running_count",
                          local_format("msg_ts", zone, "yyyy").alias("year"),
                          local_format("msg_ts", zone, "MMdd").alias("month_day"),
                          local_format("msg_ts", zone, "HH").alias("hour"))


def word_line_running_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running line counts written as Parquet in year / month_day / hour
    folders of Shanghai time; returns what the folders hold."""
    path = job_folder(spark, "word_line_running_counts")
    counts = running_line_counts(topic(spark, folder, "words"))
    write_partitioned_parquet(counts, path, ["year", "month_day", "hour"],
                              ["year", "month_day", "hour", "msg_partition", "msg_offset"])
    return spark.read.schema(counts.schema).parquet(path).select(*counts.columns)


WORD_LINE_RUNNING_COUNTS_SQL = """
SELECT msg_partition, msg_offset, line,
       count(*) OVER (PARTITION BY line ORDER BY msg_ts, msg_partition, msg_offset
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count,
       strftime(msg_ts + INTERVAL 8 HOUR, '%Y') AS year,
       strftime(msg_ts + INTERVAL 8 HOUR, '%m%d') AS month_day,
       strftime(msg_ts + INTERVAL 8 HOUR, '%H') AS hour
FROM (SELECT *, split_part(value, chr(9), 1) AS line,
             CAST(msg_ts AS TIMESTAMP) AS ts FROM queue_messages
      WHERE topic = 'words' AND value IS NOT NULL)
"""


# ---------------------------------------------------------------- tickets


def parse_tickets(tickets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report date, type and id of gateway lines with at least 22 fields."""
    fields = split_fields("value", " ")
    with_f = tickets.withColumn("_f", fields)
    good, bad = split_rejects(with_f, [("missing value", F.col("value").isNull()),
                                       ("short line", F.size("_f") < TICKET_MIN_FIELDS)])
    parsed = good.select("msg_partition", "msg_offset",
                         F.replace(F.col("_f")[1], F.lit("-"), F.lit("")).alias("report_date"),
                         F.col("_f")[21].alias("ticket_id"),
                         F.col("_f")[17].alias("ticket_type"))
    return parsed, bad.drop("_f")


def ticket_report(spark: SparkSession, folder: str,
                  types: tuple[str, ...] = REPORT_TICKET_TYPES) -> DataFrame:
    """Ticket lines of the reported types; short lines go to a reject table."""
    parsed, rejects = parse_tickets(topic(spark, folder, "tickets"))
    return published(parsed.where(F.col("ticket_type").isin(*types)), rejects, "ticket_report")


_TICKET_FIELDS = """
  SELECT msg_partition, msg_offset, f FROM (
    SELECT msg_partition, msg_offset,
           CASE WHEN regexp_replace(value, ' +$', '') = '' THEN []
                ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS f
    FROM queue_messages WHERE topic = 'tickets' AND value IS NOT NULL)
  WHERE len(f) >= 22
"""

TICKET_REPORT_SQL = f"""
SELECT msg_partition, msg_offset, replace(f[2], '-', '') AS report_date, f[22] AS ticket_id,
       f[18] AS ticket_type
FROM ({_TICKET_FIELDS}) WHERE f[18] IN ('5101', '6101', '7102')
"""


def ticket_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    parsed, _ = parse_tickets(topic(spark, folder, "tickets"))
    return (parsed.groupBy("report_date", "ticket_type")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct("ticket_id").alias("ticket_count")))


TICKET_DAILY_COUNTS_SQL = f"""
SELECT replace(f[2], '-', '') AS report_date, f[18] AS ticket_type, count(*) AS line_count,
       count(DISTINCT f[22]) AS ticket_count
FROM ({_TICKET_FIELDS}) GROUP BY 1, 2
"""


# ---------------------------------------------------------------- activities

_ACTIVITY = r"^([^|]+)\|(\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2})\z"


def parse_activities(activities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Item and UTC event time from ``ITEM|yyyy/MM/dd HH:mm:ss``."""
    ts = F.try_to_timestamp(F.regexp_extract("value", _ACTIVITY, 2), F.lit("yyyy/MM/dd HH:mm:ss"))
    matches = F.coalesce(F.col("value").rlike(_ACTIVITY), F.lit(False))
    parsed = (activities.withColumn("item", F.when(matches, F.regexp_extract("value", _ACTIVITY, 1)))
              .withColumn("event_time", F.when(matches, ts)))
    good, bad = split_rejects(parsed, [("malformed value", F.col("event_time").isNull())])
    return (good.select("msg_partition", "msg_offset", "msg_ts", "item", "event_time"),
            bad.select("msg_partition", "msg_offset", "msg_ts", "value", "reject_reason"))


def activities(spark: SparkSession, folder: str) -> DataFrame:
    good, _ = parse_activities(topic(spark, folder, "activities"))
    return good


def activity_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed activity messages; malformed ones go to a reject table."""
    return published(*parse_activities(topic(spark, folder, "activities")), "activity_parse")


_ACTIVITY_ROWS = r"""
  SELECT msg_partition, msg_offset, CAST(msg_ts AS TIMESTAMP) AS msg_ts,
         regexp_extract(value, '^([^|]+)\|(\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2})$', 1) AS item,
         try_strptime(regexp_extract(value, '^([^|]+)\|(\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2})$', 2),
                      '%Y/%m/%d %H:%M:%S') AS event_time
  FROM queue_messages
  WHERE topic = 'activities'
    AND regexp_matches(value, '^([^|]+)\|(\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2})$')
"""

ACTIVITY_PARSE_SQL = f"SELECT * FROM ({_ACTIVITY_ROWS}) WHERE event_time IS NOT NULL"


def hot_activity_top_n(spark: SparkSession, folder: str, n: int = 3, size_s: int = 10,
                       slide_s: int = 5) -> DataFrame:
    """Top ``n`` items per sliding window by event count, ties by item."""
    acts = activities(spark, folder)
    counts = sliding(acts, F.unix_millis("event_time"), size_s * 1000, slide_s * 1000, ["item"],
                     {"event_count": ("count", F.lit(1))})
    ranked = top_n(counts, ["window_end"], [F.desc("event_count"), F.asc("item")], n)
    return ranked.select("window_end", F.col("rank").cast("int"), "item",
                         F.col("event_count").cast("long"))


HOT_ACTIVITY_TOP_N_SQL = f"""
WITH a AS ({ACTIVITY_PARSE_SQL}),
w AS (SELECT item, time_bucket(INTERVAL 5 SECOND, event_time) - INTERVAL (5 * k) SECOND AS ws
      FROM a, range(0, 2) t(k)),
c AS (SELECT ws + INTERVAL 10 SECOND AS window_end, item, count(*) AS event_count
      FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY event_count DESC, item) AS rk
      FROM c)
SELECT window_end, CAST(rk AS INTEGER) AS rank, item, event_count FROM r WHERE rk <= 3
"""


def revised_top_n(acts: DataFrame, n: int = 3, size_s: int = 60, slide_s: int = 5,
                  delay_s: int = 1, lateness_s: int = 3) -> tuple[DataFrame, DataFrame]:
    """Top ``n`` per sliding window counting rows up to ``lateness_s`` late.

    The watermark before a row is the largest event time of earlier arrivals
    (by message time, partition, offset) minus ``delay_s``.  A row counts in
    each of its windows whose end minus 1 ms plus the lateness is still
    ahead of that watermark; a row counted nowhere goes to the late output.
    Returns (final rankings, late rows).
    """
    size, slide = size_s * 1000, slide_s * 1000
    traced = with_watermark_trace(
        acts.withColumn("_t", F.unix_millis("event_time")), F.col("_t"),
        [F.col("msg_ts"), F.col("msg_partition"), F.col("msg_offset")],
        F.floor(F.unix_seconds("msg_ts") / 3600), delay_s * 1000)
    first = floor_to(F.col("_t") - size + slide, slide)
    last = floor_to(F.col("_t"), slide)
    fanned = traced.withColumn("_ws", F.explode(F.sequence(first, last, F.lit(slide))))
    counted = fanned.where(F.col("watermark_ms").isNull()
                           | (F.col("watermark_ms") < F.col("_ws") + size - 1 + lateness_s * 1000))
    late = traced.where(F.col("watermark_ms").isNotNull()
                        & (F.col("watermark_ms") >= last + size - 1 + lateness_s * 1000))
    counts = counted.groupBy("_ws", "item").agg(F.count(F.lit(1)).alias("event_count"))
    ranked = top_n(counts, ["_ws"], [F.desc("event_count"), F.asc("item")], n)
    final = ranked.select(F.timestamp_millis(F.col("_ws") + size).alias("window_end"),
                          F.col("rank").cast("int"), "item", "event_count")
    return final, late.drop("_t", "max_before_ms")


def hot_activity_top_n_late(spark: SparkSession, folder: str) -> DataFrame:
    final, _ = revised_top_n(activities(spark, folder))
    return final


HOT_ACTIVITY_TOP_N_LATE_SQL = f"""
WITH a AS (
  SELECT *, epoch_ms(event_time) AS t,
         max(epoch_ms(event_time)) OVER (ORDER BY msg_ts, msg_partition, msg_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS w
  FROM ({ACTIVITY_PARSE_SQL})
), f AS (
  SELECT item, (t - ((t % 5000) + 5000) % 5000) - 5000 * k AS ws, w FROM a, range(0, 12) t(k)
), c AS (
  SELECT ws, item, count(*) AS event_count FROM f
  WHERE w IS NULL OR w < ws + 60000 - 1 + 3000 GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY event_count DESC, item) AS rk FROM c)
SELECT make_timestamp((ws + 60000) * 1000) AS window_end, CAST(rk AS INTEGER) AS rank, item,
       event_count
FROM r WHERE rk <= 3
"""


# ---------------------------------------------------------------- clicks


def click_user(value: str = "value"):
    """Second single-space field of a click line (null for one field)."""
    return F.get(split_fields(value, " "), 1)


def drop_blocklisted(lines: DataFrame, blocklist: DataFrame, user) -> DataFrame:
    """Lines whose user is not flagged true in the blocklist.

    Only flagged names are kept from the blocklist and made distinct, so
    repeated entries never repeat or drop extra lines.
    """
    flagged = (blocklist.where(F.col("flag") == F.lit(True))
               .select(F.col("user_name").alias("_blocked")).distinct())
    return (lines.withColumn("_user", user)
            .join(flagged, F.col("_user") == F.col("_blocked"), "left_anti")
            .drop("_user"))


def blocklisted_click_filter(spark: SparkSession, folder: str) -> DataFrame:
    clicks = topic(spark, folder, "user_clicks").where(F.col("value").isNotNull())
    kept = drop_blocklisted(clicks, read_table(spark, folder, "blocklist"), click_user())
    return kept.select("msg_partition", "msg_offset", "value")


BLOCKLISTED_CLICK_FILTER_SQL = """
SELECT msg_partition, msg_offset, value FROM queue_messages q
WHERE topic = 'user_clicks' AND value IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM blocklist b WHERE b.flag
      AND b.user_name = (CASE WHEN regexp_replace(q.value, ' +$', '') = '' THEN []
                              ELSE string_split(regexp_replace(q.value, ' +$', ''), ' ') END)[2])
"""


def hourly_text_rows(df: DataFrame, pattern: str, zone: str = SHANGHAI) -> DataFrame:
    """(bucket, line) rows of non-null values, bucketed by message time."""
    return df.where(F.col("value").isNotNull()).select(
        local_format("msg_ts", zone, pattern).alias("bucket"), F.col("value").alias("line"))


def write_text_buckets(rows: DataFrame, path: str, run: str = "all", max_bytes: int = 10 << 20) -> None:
    """Write lines as UTF-8 text, one folder per bucket with one per run in it.

    A running size over each bucket's lines decides the file of a line, so no
    file is larger than ``max_bytes``, unless one line alone takes over half
    of that.  Writing the same run again replaces its lines; those of other
    runs and other buckets stay.
    """
    order = F.xxhash64("line")
    sized = bucketed_prefix(rows, ["bucket"], F.shiftright(order, 56), [order],
                            {"_end": ("sum", F.octet_length("line") + 1)})
    files = sized.select("bucket", F.lit(run).alias("run"), "line",
                         F.floor(F.col("_end") / (max_bytes // 2)).alias("part"))
    (files.repartition("bucket", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket", "run", "part").text(path))


def read_text_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all runs."""
    return (spark.read.schema("value string, bucket string, run string, part long").text(path)
            .select("bucket", F.col("value").alias("line")))


def click_line_hourly_rows(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_text_rows(topic(spark, folder, "user_clicks"), "yyyyMMddHH")


CLICK_LINE_HOURLY_ROWS_SQL = """
SELECT strftime(CAST(msg_ts AS TIMESTAMP) + INTERVAL 8 HOUR, '%Y%m%d%H') AS bucket, value AS line
FROM queue_messages WHERE topic = 'user_clicks' AND value IS NOT NULL
"""


def word_text_rows(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_text_rows(topic(spark, folder, "words"), "yyyy-MM-dd-HH")


def click_line_hourly_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive non-null click lines into hourly ``yyyyMMddHH`` text folders
    and return what the written files hold."""
    path = job_folder(spark, "click_line_hourly_archive")
    write_text_buckets(click_line_hourly_rows(spark, folder), path)
    return read_text_buckets(spark, path)


WORD_TEXT_ROWS_SQL = """
SELECT strftime(CAST(msg_ts AS TIMESTAMP) + INTERVAL 8 HOUR, '%Y-%m-%d-%H') AS bucket, value AS line
FROM queue_messages WHERE topic = 'words' AND value IS NOT NULL
"""


# ---------------------------------------------------------------- positions


def first_offsets_at(messages: DataFrame, instant: dt.datetime) -> DataFrame:
    """Per topic partition, the first offset whose message time is at or
    after ``instant``: where to restart a replay."""
    return (messages.where(F.col("msg_ts") >= F.lit(instant))
            .groupBy("topic", "msg_partition").agg(F.min("msg_offset").alias("msg_offset")))


REPLAY_INSTANT = dt.datetime(2026, 3, 15, tzinfo=dt.timezone.utc)


def offsets_at_time(spark: SparkSession, folder: str,
                    instant: dt.datetime = REPLAY_INSTANT) -> DataFrame:
    return first_offsets_at(queue_messages(spark, folder), instant)


OFFSETS_AT_TIME_SQL = """
SELECT topic, msg_partition, min(msg_offset) AS msg_offset FROM queue_messages
WHERE msg_ts >= TIMESTAMPTZ '2026-03-15 00:00:00+00' GROUP BY 1, 2
"""


def stamp_ingest_time(df: DataFrame, window: str = "5 seconds") -> DataFrame:
    """Stamp rows with the processing time and its tumbling window.

    ``current_timestamp()`` is fixed per query (per micro-batch in a
    stream), so all rows handled together share one stamp.
    """
    return (df.withColumn("ingest_time", F.current_timestamp())
            .withColumn("ingest_window", F.window("ingest_time", window)))


def ingest_time_stamping(spark: SparkSession, folder: str) -> DataFrame:
    """Message counts per topic and processing-time window."""
    stamped = stamp_ingest_time(queue_messages(spark, folder))
    return (stamped.groupBy(F.col("ingest_window.start").alias("window_start"),
                            F.col("ingest_window.end").alias("window_end"), "topic")
            .agg(F.count(F.lit(1)).alias("message_count")))
