"""What shoppers do: their visits, and the ads that their purchases follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import from_seconds
from eventlens.operators.scan import bucketed_prefix
from eventlens.operators.windows import session_starts
from eventlens.plans.ads import AD_CLICK_DAILY_CAP_SQL, ad_clicks, daily_cap
from eventlens.plans.traffic import behavior_log
from eventlens.sources.tables import task_count

VISIT_GAP_S = 30 * 60
CREDIT_S = 24 * 3600


def shop_visits(spark: SparkSession, folder: str, gap: int = VISIT_GAP_S) -> DataFrame:
    """Visits of each shopper: runs of events with no pause of more than ``gap`` seconds."""
    log = behavior_log(spark, folder)
    events = log.where(F.col("ts_s").isNotNull()).select("user_id", "behavior", "ts_s")
    totals = {"event_count": F.count(F.lit(1)),
              "page_views": F.count(F.when(F.col("behavior") == "pv", 1)),
              "purchases": F.count(F.when(F.col("behavior") == "buy", 1))}
    return (session_starts(events, "user_id", "ts_s", gap, task_count(log), totals).groupBy("user_id", "session_start")
            .agg(F.max("ts_s").alias("end_s"), *[F.sum(c).alias(c) for c in totals])
            .select("user_id", from_seconds("session_start").alias("visit_start"),
                    from_seconds("end_s").alias("visit_end"), "event_count", "page_views", "purchases"))


SHOP_VISITS_SQL = """
WITH e AS (
  SELECT user_id, behavior, ts_s, ts_s - lag(ts_s) OVER (PARTITION BY user_id ORDER BY ts_s) AS pause
  FROM user_behavior WHERE ts_s IS NOT NULL
), v AS (
  SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > 1800)
              OVER (PARTITION BY user_id ORDER BY ts_s RANGE UNBOUNDED PRECEDING) AS visit FROM e
)
SELECT user_id, make_timestamp(min(ts_s) * 1000000) AS visit_start, make_timestamp(max(ts_s) * 1000000) AS visit_end,
       count(*) AS event_count, count(*) FILTER (WHERE behavior = 'pv') AS page_views,
       count(*) FILTER (WHERE behavior = 'buy') AS purchases
FROM v GROUP BY user_id, visit
"""


def credited_purchases(clicks: DataFrame, purchases: DataFrame, within: int = CREDIT_S) -> DataFrame:
    """(user_id, ad_id) of each purchase that follows a click of its user by at most ``within`` seconds.

    The latest click counts, of those in one second the one with the smallest
    ad_id.  The latest click so far is a running maximum over both logs.
    """
    click = F.struct("ts_s", (-F.col("ad_id")).alias("minus_ad"))
    both = (clicks.select("user_id", "ts_s", F.lit(False).alias("bought"), click.alias("click"))
            .union(purchases.select("user_id", "ts_s", F.lit(True), F.lit(None))))
    seen = bucketed_prefix(both, ["user_id"], F.floor(F.col("ts_s") / 3600), [F.col("ts_s"), F.col("bought")],
                           {"last_click": ("max", F.col("click"))})
    return (seen.where(F.col("bought") & (F.col("ts_s") - F.col("last_click.ts_s") <= within))
            .select("user_id", (-F.col("last_click.minus_ad")).alias("ad_id")))


def purchase_ad_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and buyers that each ad brought; clicks beyond the daily cap do not count."""
    clicks = daily_cap(ad_clicks(spark, folder)).where(F.col("status") == "accepted")
    bought = behavior_log(spark, folder).where((F.col("behavior") == "buy") & F.col("ts_s").isNotNull())
    credit = credited_purchases(clicks, bought).groupBy("ad_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_ad = credit.groupBy("ad_id").agg(F.sum("n").alias("purchases"), F.count(F.lit(1)).alias("buyers"))
    return (clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks")).join(per_ad, "ad_id", "left")
            .na.fill(0, ["purchases", "buyers"]))


PURCHASE_AD_ATTRIBUTION_SQL = f"""
WITH c AS (SELECT user_id, ad_id, epoch(click_ts)::BIGINT AS t FROM ({AD_CLICK_DAILY_CAP_SQL}) WHERE status = 'accepted'),
b AS (SELECT row_number() OVER () AS id, user_id, ts_s FROM user_behavior WHERE behavior = 'buy' AND ts_s IS NOT NULL),
p AS (
  SELECT b.id, b.user_id, c.ad_id FROM b JOIN c ON b.user_id = c.user_id AND c.t BETWEEN b.ts_s - 86400 AND b.ts_s
  QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY c.t DESC, c.ad_id) = 1
)
SELECT ad_id, clicks, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers
FROM (SELECT ad_id, count(*) AS clicks FROM c GROUP BY 1)
LEFT JOIN (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM p GROUP BY 1) USING (ad_id)
"""
