"""App marketing jobs: channel promotion counts and funnels.

The one-hour windows slide every five seconds, so each event belongs to 720
windows.  Events are first counted per five-second pane, and window counts
come from a sweep over pane change points (``eventlens.operators.windows``),
so the work follows the number of panes and output windows, not 720 copies
of every event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_date_of_millis
from eventlens.operators.windows import sliding
from eventlens.session import use_utc
from eventlens.sources.tables import read_table

HOUR_MS = 3600 * 1000
SLIDE_MS = 5000


def app_marketing(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "app_marketing")


def without_uninstalls(df: DataFrame) -> DataFrame:
    """Drop rows whose behaviour is exactly UNINSTALL; nulls are kept."""
    return df.where(~F.col("behavior").eqNullSafe("UNINSTALL"))


def channel_promotion_counts(spark: SparkSession, folder: str, size_ms: int = HOUR_MS,
                             slide_ms: int = SLIDE_MS) -> DataFrame:
    events = without_uninstalls(app_marketing(spark, folder)).where(F.col("ts_ms").isNotNull())
    counts = sliding(events, F.col("ts_ms"), size_ms, slide_ms, ["channel", "behavior"],
                     {"event_count": ("count", F.lit(1))})
    return counts.select("channel", "behavior", "window_start", "window_end",
                         F.col("event_count").cast("long").alias("event_count"))


_PANES = """
  SELECT channel, behavior, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS pane, count(*) AS n
  FROM app_marketing
  WHERE behavior IS DISTINCT FROM 'UNINSTALL' AND ts_ms IS NOT NULL
  GROUP BY ALL
"""

CHANNEL_PROMOTION_COUNTS_SQL = f"""
WITH p AS ({_PANES}),
w AS (SELECT channel, behavior, pane - 5000 * k AS ws, n FROM p, range(0, 720) t(k))
SELECT channel, behavior, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 3600000) * 1000) AS window_end, CAST(sum(n) AS BIGINT) AS event_count
FROM w GROUP BY 1, 2, 3, 4
"""


def marketing_totals(spark: SparkSession, folder: str, size_ms: int = HOUR_MS,
                     slide_ms: int = SLIDE_MS) -> DataFrame:
    events = without_uninstalls(app_marketing(spark, folder)).where(F.col("ts_ms").isNotNull())
    counts = sliding(events, F.col("ts_ms"), size_ms, slide_ms, [],
                     {"event_count": ("count", F.lit(1))})
    return counts.select(F.lit("total").alias("channel"), F.lit("total").alias("behavior"),
                         "window_start", "window_end",
                         F.col("event_count").cast("long").alias("event_count"))


MARKETING_TOTALS_SQL = f"""
WITH p AS ({_PANES}),
w AS (SELECT pane - 5000 * k AS ws, n FROM p, range(0, 720) t(k))
SELECT 'total' AS channel, 'total' AS behavior, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 3600000) * 1000) AS window_end, CAST(sum(n) AS BIGINT) AS event_count
FROM w GROUP BY 3, 4
"""


def promotion_counts_with_totals(spark: SparkSession, folder: str, size_ms: int = HOUR_MS,
                                 slide_ms: int = SLIDE_MS) -> DataFrame:
    """Channel / behaviour counts and the all-channel totals in one pass.

    Rows are read and combined into panes once; the total of each pane is
    added as one more key (channel and behaviour both ``total``) before the
    windows are computed, the way a grouping set adds a grand total.
    """
    events = without_uninstalls(app_marketing(spark, folder)).where(F.col("ts_ms").isNotNull())
    panes = (events.groupBy("channel", "behavior",
                            (F.col("ts_ms") - F.pmod("ts_ms", F.lit(slide_ms))).alias("_pane"))
             .agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_total", F.lit(False)))
    totals = (panes.groupBy("_pane").agg(F.sum("_n").alias("_n"))
              .select(F.lit("total").alias("channel"), F.lit("total").alias("behavior"),
                      "_pane", "_n", F.lit(True).alias("_total")))
    both = panes.unionByName(totals)
    # The _total flag keeps a channel that happens to be named "total" apart.
    counts = sliding(both, F.col("_pane"), size_ms, slide_ms, ["channel", "behavior", "_total"],
                     {"event_count": ("sum", F.col("_n"))})
    return counts.select("channel", "behavior", "window_start", "window_end",
                         F.col("event_count").cast("long").alias("event_count"))


def marketing_daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    events = app_marketing(spark, folder).where(F.col("ts_ms").isNotNull())

    def n(b: str, name: str):
        return F.count(F.when(F.col("behavior") == b, 1)).alias(name)

    daily = events.groupBy(utc_date_of_millis("ts_ms").alias("event_date"), "channel").agg(
        n("CLICK", "clicks"), n("DOWNLOAD", "downloads"), n("INSTALL", "installs"),
        n("UNINSTALL", "uninstalls"))
    return daily.withColumn(
        "install_rate",
        F.when(F.col("clicks") > 0, F.col("installs").cast("double") / F.col("clicks")))


MARKETING_DAILY_FUNNEL_SQL = """
SELECT *, CASE WHEN clicks > 0 THEN installs / clicks END AS install_rate FROM (
  SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS event_date, channel,
         count(*) FILTER (WHERE behavior = 'CLICK') AS clicks,
         count(*) FILTER (WHERE behavior = 'DOWNLOAD') AS downloads,
         count(*) FILTER (WHERE behavior = 'INSTALL') AS installs,
         count(*) FILTER (WHERE behavior = 'UNINSTALL') AS uninstalls
  FROM app_marketing WHERE ts_ms IS NOT NULL GROUP BY 1, 2)
"""


def channel_install_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and UTC day of a user's first CLICK on it: users who
    clicked, users who then installed (first INSTALL at or after the first
    CLICK), and the mean and longest time from click to install in seconds.

    Each user's installs on a channel are joined to that user's first click
    there (one row per user and channel, so the join adds no pairs) and the
    earliest install not before the click is kept; the daily figures are
    then aggregated per (day, channel).
    """
    events = app_marketing(spark, folder).where(F.col("ts_ms").isNotNull())
    clicks = (events.where(F.col("behavior") == "CLICK").groupBy("user_id", "channel")
              .agg(F.min("ts_ms").alias("click_ms")))
    installs = events.where(F.col("behavior") == "INSTALL").select(
        F.col("user_id").alias("_u"), F.col("channel").alias("_c"),
        F.col("ts_ms").alias("install_ms"))
    same_user = ((F.col("user_id") == F.col("_u")) & F.col("channel").eqNullSafe(F.col("_c"))
                 & (F.col("install_ms") >= F.col("click_ms")))
    per_user = (clicks.join(installs, same_user, "left")
                .groupBy("user_id", "channel", "click_ms")
                .agg(F.min("install_ms").alias("install_ms")))
    latency = (F.col("install_ms") - F.col("click_ms")) / 1000.0
    return (per_user.groupBy(utc_date_of_millis("click_ms").alias("click_date"), "channel")
            .agg(F.count(F.lit(1)).alias("clickers"),
                 F.count("install_ms").alias("installers"),
                 F.avg(latency).alias("avg_latency_s"),
                 F.max(latency).alias("max_latency_s")))


CHANNEL_INSTALL_LATENCY_SQL = """
WITH c AS (
  SELECT user_id, channel, min(ts_ms) AS click_ms FROM app_marketing
  WHERE behavior = 'CLICK' AND ts_ms IS NOT NULL GROUP BY ALL
), i AS (
  SELECT c.user_id, c.channel, c.click_ms, min(a.ts_ms) AS install_ms
  FROM c LEFT JOIN app_marketing a
    ON a.user_id = c.user_id AND a.channel IS NOT DISTINCT FROM c.channel
   AND a.behavior = 'INSTALL' AND a.ts_ms >= c.click_ms
  GROUP BY ALL
)
SELECT CAST(make_timestamp(click_ms * 1000) AS DATE) AS click_date, channel,
       count(*) AS clickers, count(install_ms) AS installers,
       avg((install_ms - click_ms) / 1000.0) AS avg_latency_s,
       max((install_ms - click_ms) / 1000.0) AS max_latency_s
FROM i GROUP BY 1, 2
"""
