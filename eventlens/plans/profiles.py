"""User-day profile across the shop, login and marketing logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_date_of_millis, utc_date_of_seconds
from eventlens.plans.logins import login_log
from eventlens.plans.marketing import app_marketing
from eventlens.plans.traffic import behavior_log
from eventlens.sources.tables import task_count

PROFILE_COLUMNS = ["page_views", "purchases", "distinct_items", "login_fails",
                   "login_successes", "marketing_events"]


def user_daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user and UTC day seen in any of the three logs.

    Each log is aggregated to (day, user) on its own, the three partial rows
    are unioned, and one more aggregation merges them: no full outer joins, one
    shuffle for the merge.  Shop behaviour is first counted per item, in tasks
    whose number follows the size of the log.
    """
    def zeros(*present: str):
        return [F.lit(0).cast("long").alias(c) for c in PROFILE_COLUMNS if c not in present]

    log = behavior_log(spark, folder)
    item = ["activity_date", "user_id", "item_id"]
    items = (log.where(F.col("ts_s").isNotNull())
             .select(utc_date_of_seconds("ts_s").alias("activity_date"), "user_id", "item_id", "behavior")
             .repartition(task_count(log), *item).groupBy(*item)
             .agg(F.count(F.when(F.col("behavior") == "pv", 1)).alias("views"),
                  F.count(F.when(F.col("behavior") == "buy", 1)).alias("bought")))
    shop = (items.groupBy("activity_date", "user_id")
            .agg(F.sum("views").alias("page_views"), F.sum("bought").alias("purchases"),
                 F.count(F.when(F.col("views") > 0, F.col("item_id"))).alias("distinct_items")))
    logins = (login_log(spark, folder).where(F.col("ts_s").isNotNull())
              .groupBy(utc_date_of_seconds("ts_s").alias("activity_date"), "user_id")
              .agg(F.count(F.when(F.col("login_state") == "fail", 1)).alias("login_fails"),
                   F.count(F.when(F.col("login_state") == "success", 1)).alias("login_successes")))
    marketing = (app_marketing(spark, folder).where(F.col("ts_ms").isNotNull())
                 .groupBy(utc_date_of_millis("ts_ms").alias("activity_date"), "user_id")
                 .agg(F.count(F.lit(1)).alias("marketing_events")))
    parts = [
        shop.select("activity_date", "user_id", "page_views", "purchases", "distinct_items",
                    *zeros("page_views", "purchases", "distinct_items")),
        logins.select("activity_date", "user_id", "login_fails", "login_successes",
                      *zeros("login_fails", "login_successes")),
        marketing.select("activity_date", "user_id", "marketing_events",
                         *zeros("marketing_events")),
    ]
    unioned = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return (unioned.groupBy("activity_date", "user_id")
            .agg(*[F.sum(c).cast("long").alias(c) for c in PROFILE_COLUMNS]))


USER_DAILY_PROFILE_SQL = """
WITH s AS (
  SELECT CAST(make_timestamp(ts_s * 1000000) AS DATE) AS d, user_id,
         count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'buy') AS b,
         count(DISTINCT item_id) FILTER (WHERE behavior = 'pv') AS di
  FROM user_behavior WHERE ts_s IS NOT NULL GROUP BY 1, 2
), l AS (
  SELECT CAST(make_timestamp(ts_s * 1000000) AS DATE) AS d, user_id,
         count(*) FILTER (WHERE login_state = 'fail') AS lf,
         count(*) FILTER (WHERE login_state = 'success') AS ls
  FROM login_log WHERE ts_s IS NOT NULL GROUP BY 1, 2
), m AS (
  SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS d, user_id, count(*) AS me
  FROM app_marketing WHERE ts_ms IS NOT NULL GROUP BY 1, 2
), k AS (SELECT d, user_id FROM s UNION SELECT d, user_id FROM l UNION SELECT d, user_id FROM m)
SELECT k.d AS activity_date, k.user_id, coalesce(pv, 0) AS page_views, coalesce(b, 0) AS purchases,
       coalesce(di, 0) AS distinct_items, coalesce(lf, 0) AS login_fails,
       coalesce(ls, 0) AS login_successes, coalesce(me, 0) AS marketing_events
FROM k LEFT JOIN s USING (d, user_id) LEFT JOIN l USING (d, user_id) LEFT JOIN m USING (d, user_id)
"""
