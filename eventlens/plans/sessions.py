"""Cross-feed user sessions: login events and app marketing events.

Both feeds are merged per user in event time; a pause longer than the gap
ends a session.  Session starts are found with ``session_starts`` (by time
slots, so one very active user does not occupy a single task), and the session id
then serves as an equi-join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.windows import session_starts
from eventlens.plans.logins import login_log
from eventlens.plans.marketing import app_marketing

LOGIN, MARKETING = 1, 2


def login_events(logins: DataFrame, *columns: str) -> DataFrame:
    """Login rows as (user_id, t in epoch ms, value, channel) and further ``columns``."""
    return logins.where(F.col("ts_s").isNotNull()).select(
        "user_id", (F.col("ts_s") * 1000).alias("t"), F.col("login_state").alias("value"),
        F.lit(None).cast("string").alias("channel"), *columns)


def marketing_events(marketing: DataFrame, *columns: str) -> DataFrame:
    """Marketing rows in the same form."""
    return marketing.where(F.col("ts_ms").isNotNull()).select(
        "user_id", F.col("ts_ms").alias("t"), F.col("behavior").alias("value"), "channel", *columns)


def merged_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Login rows (source 1) and marketing rows (source 2) in epoch ms."""
    return login_events(login_log(spark, folder)).withColumn("source", F.lit(LOGIN)).unionByName(
        marketing_events(app_marketing(spark, folder)).withColumn("source", F.lit(MARKETING)))


def sessionized(spark: SparkSession, folder: str, gap_ms: int) -> DataFrame:
    return session_starts(merged_feed(spark, folder), "user_id", "t", gap_ms)


def login_session_flush(spark: SparkSession, folder: str, gap_ms: int = 3000) -> DataFrame:
    """One row per session after a pause of more than ``gap_ms``."""
    return merged_sessions(sessionized(spark, folder, gap_ms))


def merged_sessions(feed: DataFrame) -> DataFrame:
    """The values of each session of both feeds, joined by tabs in time, source, value order."""
    ordered = F.array_sort(F.collect_list(F.struct(
        "t", "source", F.coalesce("value", F.lit("")).alias("value"))))
    out = feed.groupBy("user_id", "session_start").agg(
        F.max("t").alias("_end"), ordered.alias("_events"), F.count(F.lit(1)).alias("event_count"))
    return out.select("user_id", F.timestamp_millis("session_start").alias("session_start"),
                      F.timestamp_millis("_end").alias("session_end"),
                      F.array_join(F.transform("_events", lambda e: e["value"]), "\t")
                      .alias("merged"), "event_count")


def _session_sql(gap: int) -> str:
    return f"""
  SELECT *, max(CASE WHEN prev IS NULL OR t - prev > {gap} THEN t END)
              OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS s
  FROM (SELECT *, lag(t) OVER (PARTITION BY user_id ORDER BY t) AS prev FROM (
    SELECT user_id, ts_s * 1000 AS t, 1 AS source, login_state AS value,
           CAST(NULL AS VARCHAR) AS channel
    FROM login_log WHERE ts_s IS NOT NULL
    UNION ALL
    SELECT user_id, ts_ms, 2, behavior, channel FROM app_marketing WHERE ts_ms IS NOT NULL))
"""


LOGIN_SESSION_FLUSH_SQL = f"""
SELECT user_id, make_timestamp(s * 1000) AS session_start, make_timestamp(max(t) * 1000)
         AS session_end,
       string_agg(coalesce(value, ''), chr(9) ORDER BY t, source, coalesce(value, '')) AS merged,
       count(*) AS event_count
FROM ({_session_sql(3000)}) GROUP BY user_id, s
"""


def login_marketing_session_join(spark: SparkSession, folder: str,
                                 gap_ms: int = 10_000) -> DataFrame:
    return session_pairs(sessionized(spark, folder, gap_ms))


def session_pairs(feed: DataFrame) -> DataFrame:
    """Every (login, marketing) pair of one user inside one shared session."""
    logins = feed.where(F.col("source") == LOGIN).select(
        "user_id", "session_start", F.col("t").alias("_lt"), F.col("value").alias("login_state"))
    marketing = feed.where(F.col("source") == MARKETING).select(
        "user_id", "session_start", F.col("t").alias("_mt"), F.col("value").alias("behavior"),
        "channel")
    pairs = logins.join(marketing, ["user_id", "session_start"])
    return pairs.select("user_id", F.timestamp_millis("session_start").alias("session_start"),
                        F.timestamp_millis("_lt").alias("login_ts"), "login_state",
                        F.timestamp_millis("_mt").alias("marketing_ts"), "behavior", "channel")


LOGIN_MARKETING_SESSION_JOIN_SQL = f"""
WITH f AS ({_session_sql(10000)})
SELECT l.user_id, make_timestamp(l.s * 1000) AS session_start,
       make_timestamp(l.t * 1000) AS login_ts, l.value AS login_state,
       make_timestamp(m.t * 1000) AS marketing_ts, m.value AS behavior, m.channel
FROM f l JOIN f m ON l.user_id = m.user_id AND l.s = m.s
WHERE l.source = 1 AND m.source = 2
"""


def login_marketing_session_cogroup(spark: SparkSession, folder: str,
                                    gap_ms: int = 10_000) -> DataFrame:
    return session_lists(sessionized(spark, folder, gap_ms))


def session_lists(feed: DataFrame) -> DataFrame:
    """Per user and session, the login states and marketing behaviours seen
    (in time, then value order); either list may be empty."""

    def side(source: int):
        items = F.collect_list(F.when(F.col("source") == source,
                                      F.struct("t", F.col("value").isNull().alias("_n"), "value")))
        return F.transform(F.array_sort(items), lambda e: e["value"])

    out = feed.groupBy("user_id", "session_start").agg(
        F.max("t").alias("_end"), side(LOGIN).alias("login_states"),
        side(MARKETING).alias("behaviors"))
    return out.select("user_id", F.timestamp_millis("session_start").alias("session_start"),
                      F.timestamp_millis("_end").alias("session_end"), "login_states",
                      "behaviors")


LOGIN_MARKETING_SESSION_COGROUP_SQL = f"""
SELECT user_id, make_timestamp(s * 1000) AS session_start,
       make_timestamp(max(t) * 1000) AS session_end,
       coalesce(list(value ORDER BY t, value NULLS LAST) FILTER (WHERE source = 1), [])
         AS login_states,
       coalesce(list(value ORDER BY t, value NULLS LAST) FILTER (WHERE source = 2), [])
         AS behaviors
FROM ({_session_sql(10000)}) GROUP BY user_id, s
"""
