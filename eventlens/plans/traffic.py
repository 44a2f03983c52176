"""Shop traffic jobs over the behaviour log.

Each job takes the folder holding the input tables and returns a DataFrame;
nothing is collected.  The ``*_SQL`` constants state the same results in
DuckDB SQL over the raw tables and serve as reference answers in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import from_seconds, utc_date_of_seconds
from eventlens.operators import metrics
from eventlens.operators.ranking import top_n
from eventlens.session import use_utc
from eventlens.sources.logs import published, split_rejects
from eventlens.sources.tables import read_table, task_count

VALID_BEHAVIORS = ("pv", "cart", "fav", "buy")


def behavior_log(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "user_behavior")


def split_behavior_log(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid typed events and rejects (with a reason) of the behaviour log."""
    rules = [
        ("missing user_id", F.col("user_id").isNull()),
        ("missing item_id", F.col("item_id").isNull()),
        ("missing category_id", F.col("category_id").isNull()),
        ("missing behavior", F.col("behavior").isNull()),
        ("missing ts_s", F.col("ts_s").isNull()),
        ("unknown behavior", ~F.col("behavior").isin(*VALID_BEHAVIORS)),
    ]
    valid, rejects = split_rejects(df, rules)
    events = valid.select("user_id", "item_id", "category_id", "behavior",
                          from_seconds("ts_s").alias("event_time"))
    return events, rejects


def behavior_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed behaviour events with an event time, written as a table; invalid
    rows go to a reject table with their reason."""
    events, rejects = split_behavior_log(behavior_log(spark, folder))
    return published(events, rejects, "behavior_log_ingest")


BEHAVIOR_LOG_INGEST_SQL = """
SELECT user_id, item_id, category_id, behavior,
       make_timestamp(ts_s * 1000000) AS event_time
FROM user_behavior
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
  AND ts_s IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
"""


def behavior_log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct log row with the number of copies delivered.

    Few rows have copies, so counting them before the shuffle would only fill
    memory; the number of tasks after it follows the size of the log.
    """
    cols = ["user_id", "item_id", "category_id", "behavior", "ts_s"]
    log = behavior_log(spark, folder)
    return log.repartition(task_count(log), *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


BEHAVIOR_LOG_DEDUP_SQL = """
SELECT user_id, item_id, category_id, behavior, ts_s, count(*) AS copies
FROM user_behavior GROUP BY ALL
"""


def hourly_page_views(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.windowed_page_views(behavior_log(spark, folder))


_HOUR = "(ts_s - ((ts_s % 3600) + 3600) % 3600)"

HOURLY_PAGE_VIEWS_SQL = f"""
SELECT make_timestamp({_HOUR} * 1000000) AS window_start,
       make_timestamp(({_HOUR} + 3600) * 1000000) AS window_end,
       count(*) AS pv_count
FROM user_behavior WHERE behavior = 'pv' AND ts_s IS NOT NULL
GROUP BY 1, 2
"""


def hourly_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.windowed_unique_visitors(behavior_log(spark, folder))


HOURLY_UNIQUE_VISITORS_SQL = f"""
SELECT make_timestamp({_HOUR} * 1000000) AS window_start,
       make_timestamp(({_HOUR} + 3600) * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv_count
FROM user_behavior WHERE behavior = 'pv' AND ts_s IS NOT NULL
GROUP BY 1, 2
"""


def hourly_unique_visitors_approx(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.windowed_unique_visitors_approx(behavior_log(spark, folder))


def hourly_visitor_bitmap_count(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.windowed_bitmap_count(behavior_log(spark, folder))


HOURLY_VISITOR_BITMAP_COUNT_SQL = f"""
WITH RECURSIVE pv AS (
  SELECT DISTINCT {_HOUR} AS win, CAST(user_id AS VARCHAR) AS txt
  FROM user_behavior WHERE behavior = 'pv' AND ts_s IS NOT NULL
), h(win, txt, i, h) AS (
  SELECT win, txt, 0, CAST(0 AS BIGINT) FROM pv
  UNION ALL
  SELECT win, txt, i + 1, (h * 61 + ascii(substr(txt, i + 1, 1))) % 536870912
  FROM h WHERE i < length(txt)
)
SELECT make_timestamp(win * 1000000) AS window_start,
       make_timestamp((win + 3600) * 1000000) AS window_end,
       count(DISTINCT h) AS bit_count
FROM h WHERE i = length(txt)
GROUP BY 1, 2
"""


def hourly_traffic_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.traffic_dashboard(behavior_log(spark, folder))


HOURLY_TRAFFIC_DASHBOARD_SQL = f"""
SELECT make_timestamp({_HOUR} * 1000000) AS window_start,
       make_timestamp(({_HOUR} + 3600) * 1000000) AS window_end,
       count(*) FILTER (WHERE behavior = 'pv') AS pv_count,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS uv_count,
       count(*) FILTER (WHERE behavior = 'cart') AS cart_count,
       count(*) FILTER (WHERE behavior = 'fav') AS fav_count,
       count(*) FILTER (WHERE behavior = 'buy') AS buy_count
FROM user_behavior
WHERE ts_s IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
GROUP BY 1, 2
"""


def hot_items_hourly(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """The ``n`` most viewed items of every hour, ties by item id."""
    pv = metrics.page_views(behavior_log(spark, folder)).where(F.col("item_id").isNotNull())
    counts = (metrics.with_window(pv).groupBy("_win", "item_id")
              .agg(F.count(F.lit(1)).alias("view_count")))
    ranked = top_n(counts, ["_win"], [F.desc("view_count"), F.asc("item_id")], n)
    return ranked.select(F.timestamp_seconds(F.col("_win") + 3600).alias("window_end"),
                         F.col("rank").cast("int").alias("rank"), "item_id", "view_count")


HOT_ITEMS_HOURLY_SQL = f"""
WITH c AS (
  SELECT {_HOUR} AS win, item_id, count(*) AS view_count
  FROM user_behavior
  WHERE behavior = 'pv' AND ts_s IS NOT NULL AND item_id IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY win ORDER BY view_count DESC, item_id) AS rk
  FROM c
)
SELECT make_timestamp((win + 3600) * 1000000) AS window_end, CAST(rk AS INTEGER) AS rank,
       item_id, view_count
FROM r WHERE rk <= 3
"""


def early_hourly_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Running page views and visitors inside each hour, per second."""
    return metrics.running_window_visitors(behavior_log(spark, folder))


EARLY_HOURLY_VISITORS_SQL = f"""
WITH pv AS (
  SELECT {_HOUR} AS win, ts_s, user_id FROM user_behavior
  WHERE behavior = 'pv' AND ts_s IS NOT NULL
), secs AS (SELECT DISTINCT win, ts_s FROM pv)
SELECT make_timestamp(s.win * 1000000) AS window_start,
       make_timestamp(s.ts_s * 1000000) AS as_of,
       (SELECT count(*) FROM pv WHERE pv.win = s.win AND pv.ts_s <= s.ts_s) AS running_pv,
       (SELECT count(DISTINCT user_id) FROM pv WHERE pv.win = s.win AND pv.ts_s <= s.ts_s)
         AS running_uv
FROM secs s
"""


def daily_category_views(spark: SparkSession, folder: str) -> DataFrame:
    pv = metrics.page_views(behavior_log(spark, folder))
    return (pv.groupBy(utc_date_of_seconds("ts_s").alias("view_date"), "category_id")
            .agg(F.count(F.lit(1)).alias("pv_count"),
                 F.count_distinct("user_id").alias("uv_count")))


DAILY_CATEGORY_VIEWS_SQL = """
SELECT CAST(make_timestamp(ts_s * 1000000) AS DATE) AS view_date, category_id,
       count(*) AS pv_count, count(DISTINCT user_id) AS uv_count
FROM user_behavior WHERE behavior = 'pv' AND ts_s IS NOT NULL
GROUP BY 1, 2
"""
