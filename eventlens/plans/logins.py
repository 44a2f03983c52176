"""Login risk jobs: failure bursts, adjacent and consecutive failures.

Failures are rows whose ``login_state`` is exactly ``fail``; the checks look
back only seconds, so each job splits users' histories into hourly buckets
with a small halo (see ``eventlens.operators.patterns``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import from_seconds, utc_date_of_seconds
from eventlens.operators import patterns
from eventlens.operators.scan import bucketed_prefix
from eventlens.session import use_utc
from eventlens.sources.tables import read_table

FAIL = "fail"
SUCCESS = "success"


def login_log(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "login_log")


def is_fail():
    return F.coalesce(F.col("login_state") == FAIL, F.lit(False))


def is_success():
    return F.coalesce(F.col("login_state") == SUCCESS, F.lit(False))


def adjacent_failures(logins: DataFrame, within: int = 2) -> DataFrame:
    pairs = patterns.adjacent_pairs(logins.where(F.col("ts_s").isNotNull()),
                                    "user_id", "ts_s", is_fail(), within)
    return pairs.select("user_id", from_seconds("first_ts").alias("first_fail_ts"),
                        from_seconds("second_ts").alias("second_fail_ts"))


def login_adjacent_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Two neighbouring attempts of a user that both fail at most 2 s apart."""
    return adjacent_failures(login_log(spark, folder))


_ORDERED = """
  SELECT user_id, ts_s, login_state = 'fail' AND login_state IS NOT NULL AS hit,
         row_number() OVER (PARTITION BY user_id
           ORDER BY ts_s, CASE WHEN login_state = 'fail' THEN 1 ELSE 0 END) AS rn
  FROM login_log WHERE ts_s IS NOT NULL
"""

LOGIN_ADJACENT_FAILURES_SQL = f"""
WITH o AS ({_ORDERED})
SELECT a.user_id, make_timestamp(a.ts_s * 1000000) AS first_fail_ts,
       make_timestamp(b.ts_s * 1000000) AS second_fail_ts
FROM o a JOIN o b ON a.user_id = b.user_id AND b.rn = a.rn + 1
WHERE a.hit AND b.hit AND b.ts_s - a.ts_s <= 2
"""


def login_consecutive_failures(spark: SparkSession, folder: str, n: int = 3,
                               within: int = 5) -> DataFrame:
    """``n`` strictly consecutive failures of a user spanning under ``within`` s."""
    runs = patterns.consecutive_runs(login_log(spark, folder).where(F.col("ts_s").isNotNull()),
                                     "user_id", "ts_s", is_fail(), n, within)
    return runs.select("user_id", from_seconds("first_ts").alias("first_fail_ts"),
                       from_seconds("last_ts").alias("last_fail_ts"))


LOGIN_CONSECUTIVE_FAILURES_SQL = f"""
WITH o AS ({_ORDERED})
SELECT a.user_id, make_timestamp(a.ts_s * 1000000) AS first_fail_ts,
       make_timestamp(c.ts_s * 1000000) AS last_fail_ts
FROM o a JOIN o b ON a.user_id = b.user_id AND b.rn = a.rn + 1
         JOIN o c ON a.user_id = c.user_id AND c.rn = a.rn + 2
WHERE a.hit AND b.hit AND c.hit AND c.ts_s - a.ts_s < 5
"""


def login_failure_bursts(spark: SparkSession, folder: str, n: int = 2,
                         within: int = 2) -> DataFrame:
    """Bursts of at least ``n`` failures within ``within`` s of a first failure
    with no success in between."""
    logins = login_log(spark, folder).where(F.col("ts_s").isNotNull())
    bursts = patterns.failure_bursts(logins, "user_id", "ts_s", is_fail(), is_success(),
                                     n, within)
    return bursts.select("user_id", from_seconds("first_ts").alias("first_fail_ts"),
                         from_seconds("last_ts").alias("last_fail_ts"), "fail_count")


LOGIN_FAILURE_BURSTS_SQL = """
WITH RECURSIVE ev AS (
  SELECT user_id, ts_s AS ts, CASE WHEN login_state = 'success' THEN 0 ELSE 1 END AS kind,
         row_number() OVER (PARTITION BY user_id
           ORDER BY ts_s, CASE WHEN login_state = 'success' THEN 0 ELSE 1 END) AS rn
  FROM login_log WHERE login_state IN ('fail', 'success') AND ts_s IS NOT NULL
), st(user_id, rn, s, c, l, ef, el, ec) AS (
  SELECT DISTINCT user_id, CAST(0 AS BIGINT), CAST(NULL AS BIGINT), CAST(0 AS BIGINT),
         CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
  FROM ev
  UNION ALL
  SELECT st.user_id, st.rn + 1,
    CASE WHEN e.kind = 1 AND st.s IS NOT NULL AND e.ts <= st.s + 2 THEN st.s
         WHEN e.kind = 1 THEN e.ts
         WHEN st.s IS NOT NULL AND e.ts <= st.s + 2 THEN NULL
         ELSE st.s END,
    CASE WHEN e.kind = 1 AND st.s IS NOT NULL AND e.ts <= st.s + 2 THEN st.c + 1
         WHEN e.kind = 1 THEN 1
         WHEN st.s IS NOT NULL AND e.ts <= st.s + 2 THEN 0
         ELSE st.c END,
    CASE WHEN e.kind = 1 THEN e.ts
         WHEN st.s IS NOT NULL AND e.ts <= st.s + 2 THEN NULL
         ELSE st.l END,
    CASE WHEN e.kind = 1 AND NOT (st.s IS NOT NULL AND e.ts <= st.s + 2)
              AND st.s IS NOT NULL AND st.c >= 2 THEN st.s END,
    CASE WHEN e.kind = 1 AND NOT (st.s IS NOT NULL AND e.ts <= st.s + 2)
              AND st.s IS NOT NULL AND st.c >= 2 THEN st.l END,
    CASE WHEN e.kind = 1 AND NOT (st.s IS NOT NULL AND e.ts <= st.s + 2)
              AND st.s IS NOT NULL AND st.c >= 2 THEN st.c END
  FROM st JOIN ev e ON e.user_id = st.user_id AND e.rn = st.rn + 1
), last AS (
  SELECT st.* FROM st JOIN (SELECT user_id, max(rn) AS rn FROM ev GROUP BY 1) m
    ON st.user_id = m.user_id AND st.rn = m.rn
)
SELECT user_id, make_timestamp(ef * 1000000) AS first_fail_ts,
       make_timestamp(el * 1000000) AS last_fail_ts, ec AS fail_count
FROM st WHERE ef IS NOT NULL
UNION ALL
SELECT user_id, make_timestamp(s * 1000000), make_timestamp(l * 1000000), c
FROM last WHERE s IS NOT NULL AND c >= 2
"""


def login_risk_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and UTC day: failures, successes, failing addresses, close pairs."""
    logins = login_log(spark, folder).where(F.col("ts_s").isNotNull())
    daily = (logins.groupBy(utc_date_of_seconds("ts_s").alias("login_date"), "user_id")
             .agg(F.count(F.when(is_fail(), 1)).alias("fail_count"),
                  F.count(F.when(is_success(), 1)).alias("success_count"),
                  F.count_distinct(F.when(is_fail() & (F.col("ip") != ""), F.col("ip")))
                  .alias("fail_ip_count")))
    pairs = (adjacent_failures(logins)
             .groupBy(F.to_date("second_fail_ts").alias("login_date"), "user_id")
             .agg(F.count(F.lit(1)).alias("close_pairs")))
    return (daily.join(pairs, ["login_date", "user_id"], "left")
            .select("login_date", "user_id", "fail_count", "success_count", "fail_ip_count",
                    F.coalesce("close_pairs", F.lit(0)).cast("long").alias("close_pairs")))


LOGIN_RISK_DAILY_SQL = f"""
WITH o AS ({_ORDERED}),
pairs AS (
  SELECT a.user_id, CAST(make_timestamp(b.ts_s * 1000000) AS DATE) AS d, count(*) AS n
  FROM o a JOIN o b ON a.user_id = b.user_id AND b.rn = a.rn + 1
  WHERE a.hit AND b.hit AND b.ts_s - a.ts_s <= 2 GROUP BY 1, 2
), daily AS (
  SELECT CAST(make_timestamp(ts_s * 1000000) AS DATE) AS login_date, user_id,
         count(*) FILTER (WHERE login_state = 'fail') AS fail_count,
         count(*) FILTER (WHERE login_state = 'success') AS success_count,
         count(DISTINCT ip) FILTER (WHERE login_state = 'fail' AND ip <> '') AS fail_ip_count
  FROM login_log WHERE ts_s IS NOT NULL GROUP BY 1, 2
)
SELECT daily.*, coalesce(pairs.n, 0) AS close_pairs
FROM daily LEFT JOIN pairs ON daily.user_id = pairs.user_id AND daily.login_date = pairs.d
"""


def account_takeovers(logins: DataFrame) -> DataFrame:
    """Successful logins after bursts of failures, and whether their address is new to the user.

    A login is a second with a success.  The failures and bursts since the
    user's login before it are its own; they are told apart by how many logins
    came before them, a running count.
    """
    rows = logins.where(F.col("ts_s").isNotNull())
    address = F.when(F.col("ip") != "", F.col("ip"))
    successes = rows.where(is_success())
    found = successes.groupBy("user_id", "ts_s").agg(F.min(address).alias("login_ip"))
    fails = rows.where(is_fail()).groupBy("user_id", "ts_s").agg(F.count(F.lit(1)).alias("fails"))
    bursts = patterns.failure_bursts(rows, "user_id", "ts_s", is_fail(), is_success())
    none = F.lit(0).cast("long")
    events = (found.select("user_id", "ts_s", F.lit(1).alias("login"), "login_ip", none.alias("fails"), none.alias("bursts"))
              .union(fails.select("user_id", "ts_s", F.lit(0), F.lit(None), "fails", none))
              .union(bursts.select("user_id", "first_ts", F.lit(0), F.lit(None), none, F.lit(1).cast("long"))))
    spans = bucketed_prefix(events, ["user_id"], F.floor(F.col("ts_s") / 86400), [F.col("ts_s"), F.col("login").desc()],
                            {"span": ("sum", F.col("login"))}, inclusive=False)
    attacked = (spans.groupBy("user_id", F.coalesce("span", F.lit(0)).alias("span"))
                .agg(F.max(F.when(F.col("login") == 1, F.col("ts_s"))).alias("ts_s"), F.max("login_ip").alias("login_ip"),
                     F.sum("bursts").alias("burst_count"), F.sum("fails").alias("fail_count"))
                .where(F.col("ts_s").isNotNull() & (F.col("burst_count") > 0)))
    known = (successes.groupBy("user_id", F.col("ip").alias("login_ip")).agg(F.min("ts_s").alias("known_s")))
    return attacked.join(known, ["user_id", "login_ip"], "left").select(
        "user_id", from_seconds("ts_s").alias("login_ts"), "login_ip", "burst_count", "fail_count",
        (F.col("known_s") >= F.col("ts_s")).alias("new_address"))


def account_takeover_report(spark: SparkSession, folder: str) -> DataFrame:
    """Logins that may be account takeovers."""
    return account_takeovers(login_log(spark, folder))


ACCOUNT_TAKEOVER_REPORT_SQL = f"""
WITH s AS (SELECT user_id, ts_s, ip FROM login_log WHERE login_state = 'success' AND ts_s IS NOT NULL),
l AS (
  SELECT user_id, ts_s, min(ip) FILTER (WHERE ip <> '') AS ip,
         coalesce(lag(ts_s) OVER (PARTITION BY user_id ORDER BY ts_s), -1) AS since
  FROM s GROUP BY user_id, ts_s
), b AS (SELECT user_id, epoch(first_fail_ts)::BIGINT AS t FROM ({LOGIN_FAILURE_BURSTS_SQL}))
SELECT * FROM (
  SELECT user_id, make_timestamp(ts_s * 1000000) AS login_ts, ip AS login_ip,
         (SELECT count(*) FROM b WHERE b.user_id = l.user_id AND b.t >= l.since AND b.t < l.ts_s) AS burst_count,
         (SELECT count(*) FROM login_log f WHERE f.login_state = 'fail' AND f.user_id = l.user_id
            AND f.ts_s >= l.since AND f.ts_s < l.ts_s) AS fail_count,
         CASE WHEN ip IS NOT NULL THEN
           (SELECT count(*) FROM s WHERE s.user_id = l.user_id AND s.ip = l.ip AND s.ts_s < l.ts_s) = 0 END AS new_address
  FROM l) WHERE burst_count > 0
"""
