"""Ad click fraud jobs: a daily click cap per user and ad, and its reports.

Clicks are numbered per (user, ad, local day in Asia/Shanghai) in time
order; the first 100 are accepted, the 101st raises a warning and the rest
are dropped.  Numbering is a bucketed running count, so a click farm does not
pin one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import SHANGHAI, from_seconds, local_date, utc_date
from eventlens.operators import patterns
from eventlens.operators.windows import sliding
from eventlens.plans.logins import adjacent_failures, login_log
from eventlens.session import use_utc
from eventlens.sources.tables import read_table

CAP = 100


def ad_clicks(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "ad_click_log")


def dated_clicks(clicks: DataFrame, zone: str = SHANGHAI) -> DataFrame:
    return (clicks.withColumn("click_ts", from_seconds("ts_s"))
            .withColumn("local_date", local_date("click_ts", zone)))


def daily_cap(clicks: DataFrame, cap: int = CAP, zone: str = SHANGHAI) -> DataFrame:
    """Each click with its local date and status (accepted, warning, dropped)."""
    return patterns.capped_sequence(
        dated_clicks(clicks, zone), ["user_id", "ad_id", "local_date"],
        [F.col("ts_s"), F.col("province").asc_nulls_first(), F.col("city").asc_nulls_first()],
        F.floor(F.col("ts_s") / 3600), cap)


def ad_click_daily_cap(spark: SparkSession, folder: str) -> DataFrame:
    capped = daily_cap(ad_clicks(spark, folder))
    return capped.select("user_id", "ad_id", "province", "city", "click_ts", "local_date",
                         "status")


_NUMBERED = """
  SELECT *, make_timestamp(ts_s * 1000000) AS click_ts,
         CAST(make_timestamp((ts_s + 28800) * 1000000) AS DATE) AS local_date,
         row_number() OVER (
           PARTITION BY user_id, ad_id, CAST(make_timestamp((ts_s + 28800) * 1000000) AS DATE)
           ORDER BY ts_s, province NULLS FIRST, city NULLS FIRST) AS rn
  FROM ad_click_log
"""

AD_CLICK_DAILY_CAP_SQL = f"""
SELECT user_id, ad_id, province, city, click_ts, local_date,
       CASE WHEN rn <= 100 THEN 'accepted' WHEN rn = 101 THEN 'warning' ELSE 'dropped' END
         AS status
FROM ({_NUMBERED})
"""


def cap_warnings(clicks: DataFrame, cap: int = CAP, zone: str = SHANGHAI) -> DataFrame:
    """One warning per (user, ad, local day) that went past the cap."""
    keys = ["user_id", "ad_id", "local_date"]
    day_clicks = dated_clicks(clicks, zone).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("day_clicks")).where(F.col("day_clicks") > cap)
    warnings = daily_cap(clicks, cap, zone).where(F.col("status") == "warning").select(
        *keys, F.col("click_ts").alias("warning_ts"))
    return warnings.join(day_clicks, keys).select(*keys, "warning_ts", "day_clicks")


def ad_click_blacklist_warnings(spark: SparkSession, folder: str) -> DataFrame:
    return cap_warnings(ad_clicks(spark, folder))


AD_CLICK_BLACKLIST_WARNINGS_SQL = f"""
WITH n AS ({_NUMBERED})
SELECT user_id, ad_id, local_date, max(click_ts) FILTER (WHERE rn = 101) AS warning_ts,
       count(*) AS day_clicks
FROM n GROUP BY 1, 2, 3 HAVING count(*) > 100
"""


def ad_clicks_by_province(spark: SparkSession, folder: str, size_s: int = 3600,
                          slide_s: int = 300) -> DataFrame:
    """Accepted clicks per province over sliding windows (panes of the slide)."""
    accepted = daily_cap(ad_clicks(spark, folder)).where(F.col("status") == "accepted")
    counts = sliding(accepted, F.col("ts_s") * 1000, size_s * 1000, slide_s * 1000,
                     ["province"], {"click_count": ("count", F.lit(1))})
    return counts.select("province", "window_start", "window_end",
                         F.col("click_count").cast("long").alias("click_count"))


AD_CLICKS_BY_PROVINCE_SQL = f"""
WITH a AS (SELECT province, ts_s FROM ({_NUMBERED}) WHERE rn <= 100),
w AS (
  SELECT province, ts_s - ((ts_s % 300) + 300) % 300 - 300 * k AS ws
  FROM a, range(0, 12) t(k)
)
SELECT province, make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 3600) * 1000000) AS window_end, count(*) AS click_count
FROM w GROUP BY 1, 2, 3
"""


def ad_fraud_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    capped = daily_cap(ad_clicks(spark, folder))

    def n(status: str):
        return F.count(F.when(F.col("status") == status, 1)).alias(f"{status}_clicks")

    return capped.groupBy("local_date").agg(
        F.count(F.lit(1)).alias("total_clicks"), n("accepted"), n("warning"), n("dropped"),
        F.count_distinct(F.when(F.col("status") == "warning", F.col("user_id")))
        .alias("capped_users"))


AD_FRAUD_DAILY_REPORT_SQL = f"""
SELECT local_date, count(*) AS total_clicks,
       count(*) FILTER (WHERE rn <= 100) AS accepted_clicks,
       count(*) FILTER (WHERE rn = 101) AS warning_clicks,
       count(*) FILTER (WHERE rn > 101) AS dropped_clicks,
       count(DISTINCT user_id) FILTER (WHERE rn = 101) AS capped_users
FROM ({_NUMBERED}) GROUP BY 1
"""


def suspicious_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Users with both a close login-failure pair and a click-cap warning on a UTC day."""
    alerts = (adjacent_failures(login_log(spark, folder))
              .groupBy(utc_date("second_fail_ts").alias("alert_date"), "user_id")
              .agg(F.count(F.lit(1)).alias("login_alerts")))
    warns = (cap_warnings(ad_clicks(spark, folder))
             .groupBy(utc_date("warning_ts").alias("alert_date"), "user_id")
             .agg(F.count(F.lit(1)).alias("click_warnings")))
    return alerts.join(warns, ["alert_date", "user_id"]).select(
        "alert_date", "user_id", "login_alerts", "click_warnings")


SUSPICIOUS_USERS_DAILY_SQL = f"""
WITH o AS (
  SELECT user_id, ts_s, login_state = 'fail' AND login_state IS NOT NULL AS hit,
         row_number() OVER (PARTITION BY user_id
           ORDER BY ts_s, CASE WHEN login_state = 'fail' THEN 1 ELSE 0 END) AS rn
  FROM login_log WHERE ts_s IS NOT NULL
), alerts AS (
  SELECT a.user_id, CAST(make_timestamp(b.ts_s * 1000000) AS DATE) AS d, count(*) AS n
  FROM o a JOIN o b ON a.user_id = b.user_id AND b.rn = a.rn + 1
  WHERE a.hit AND b.hit AND b.ts_s - a.ts_s <= 2 GROUP BY 1, 2
), warns AS (
  SELECT user_id, CAST(click_ts AS DATE) AS d, count(*) AS n
  FROM ({_NUMBERED}) WHERE rn = 101 GROUP BY 1, 2
)
SELECT alerts.d AS alert_date, alerts.user_id, alerts.n AS login_alerts,
       warns.n AS click_warnings
FROM alerts JOIN warns ON alerts.user_id = warns.user_id AND alerts.d = warns.d
"""
