"""Order payment jobs: timeouts, order status, receipt matching and
reconciliation against the payment provider's receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import from_seconds, utc_date
from eventlens.operators.joins import range_join
from eventlens.session import use_utc
from eventlens.sinks.files import delivered
from eventlens.sources.logs import published, split_rejects
from eventlens.sources.tables import read_table

TIMEOUT_S = 900
RECEIPT_BEFORE_S = 3
RECEIPT_AFTER_S = 5


def order_log(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "order_log")


def receipt_log(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "receipt_log")


# ---------------------------------------------------------------- timeouts


def pay_timeouts(orders: DataFrame, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """Each create with the first pay at or after it and under ``timeout_s``.

    Creates are reduced to distinct (order, time) with their multiplicity,
    matched to pays by a bucketed range join, and expanded back, so repeated
    creates each give a row without repeating the join work.
    """
    creates = (orders.where((F.col("event_type") == "create") & F.col("ts_s").isNotNull())
               .groupBy("order_id", "ts_s").agg(F.count(F.lit(1)).alias("_copies")))
    pays = (orders.where((F.col("event_type") == "pay") & F.col("ts_s").isNotNull())
            .select("order_id", F.col("ts_s").alias("pay_s")).distinct())
    first_pay = (range_join(creates.select("order_id", "ts_s"), pays, "order_id", "ts_s",
                            "pay_s", 0, timeout_s - 1, bucket_width=4 * timeout_s)
                 .groupBy("order_id", "ts_s").agg(F.min("pay_s").alias("pay_s")))
    matched = creates.join(first_pay, ["order_id", "ts_s"], "left")
    return (matched
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))))
            .select("order_id", from_seconds("ts_s").alias("create_ts"),
                    from_seconds("pay_s").alias("pay_ts"),
                    F.when(F.col("pay_s").isNotNull(), "paid").otherwise("timeout").alias("result"),
                    from_seconds(F.col("ts_s") + timeout_s).alias("deadline")))


def order_pay_timeout(spark: SparkSession, folder: str) -> DataFrame:
    """Pay timeouts of all orders; paid and timed-out orders are written to an
    output each."""
    return delivered(pay_timeouts(order_log(spark, folder)), F.col("result"), "order_pay_timeout")


ORDER_PAY_TIMEOUT_SQL = """
WITH c AS (SELECT order_id, ts_s FROM order_log WHERE event_type = 'create' AND ts_s IS NOT NULL),
p AS (SELECT order_id, ts_s FROM order_log WHERE event_type = 'pay' AND ts_s IS NOT NULL)
SELECT c.order_id, make_timestamp(c.ts_s * 1000000) AS create_ts,
       make_timestamp((SELECT min(p.ts_s) FROM p WHERE p.order_id = c.order_id
                         AND p.ts_s >= c.ts_s AND p.ts_s - c.ts_s < 900) * 1000000) AS pay_ts,
       CASE WHEN EXISTS (SELECT 1 FROM p WHERE p.order_id = c.order_id AND p.ts_s >= c.ts_s
                         AND p.ts_s - c.ts_s < 900) THEN 'paid' ELSE 'timeout' END AS result,
       make_timestamp((c.ts_s + 900) * 1000000) AS deadline
FROM c
"""


# ---------------------------------------------------------------- status


def order_statuses(orders: DataFrame, timeout_s: int = TIMEOUT_S,
                   grace_s: int | None = None) -> DataFrame:
    """Paid, paid late, timed out or paid without create, per order.

    The earliest create ``c`` and earliest pay ``p`` of an order pair up;
    the pair is ``paid`` when ``p - c < timeout_s`` (a pay before its create
    included) and ``paid_late`` otherwise.  With ``grace_s`` (how long a
    stream waits for the other side) they pair only if ``p`` lies in
    ``[c - grace_s, c + timeout_s + grace_s]``; otherwise the order gives
    both a ``timeout`` row and a ``paid_without_create`` row.  Without
    ``grace_s`` any create and pay pair up.
    """
    per_order = (orders.where(F.col("event_type").isin("create", "pay") & F.col("ts_s").isNotNull())
                 .groupBy("order_id")
                 .agg(F.min(F.when(F.col("event_type") == "create", F.col("ts_s"))).alias("c"),
                      F.min(F.when(F.col("event_type") == "pay", F.col("ts_s"))).alias("p")))
    both = F.col("c").isNotNull() & F.col("p").isNotNull()
    if grace_s is not None:
        both = both & (F.col("p") >= F.col("c") - grace_s) \
            & (F.col("p") <= F.col("c") + timeout_s + grace_s)
    pair = F.struct(F.when(F.col("p") - F.col("c") < timeout_s, "paid")
                    .otherwise("paid_late").alias("status"),
                    F.col("c").alias("c"), F.col("p").alias("p"))
    alone = F.array_compact(F.array(
        F.when(F.col("c").isNotNull(), F.struct(F.lit("timeout").alias("status"),
                                                F.col("c").alias("c"),
                                                F.lit(None).cast("long").alias("p"))),
        F.when(F.col("p").isNotNull(), F.struct(F.lit("paid_without_create").alias("status"),
                                                F.lit(None).cast("long").alias("c"),
                                                F.col("p").alias("p")))))
    rows = per_order.select("order_id", F.explode(
        F.when(both, F.array(pair)).otherwise(alone)).alias("_r"))
    return rows.select("order_id", F.col("_r.status").alias("status"),
                       from_seconds("_r.c").alias("create_ts"), from_seconds("_r.p").alias("pay_ts"))


def order_status(spark: SparkSession, folder: str) -> DataFrame:
    return order_statuses(order_log(spark, folder))


_STATUS = """
  SELECT order_id,
    CASE WHEN c IS NOT NULL AND p IS NOT NULL THEN
           CASE WHEN p - c < 900 THEN 'paid' ELSE 'paid_late' END
         WHEN c IS NOT NULL THEN 'timeout' ELSE 'paid_without_create' END AS status,
    make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts
  FROM (SELECT order_id, min(ts_s) FILTER (WHERE event_type = 'create') AS c,
               min(ts_s) FILTER (WHERE event_type = 'pay') AS p
        FROM order_log WHERE event_type IN ('create', 'pay') AND ts_s IS NOT NULL GROUP BY 1)
"""

ORDER_STATUS_SQL = _STATUS


def order_funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    st = order_statuses(order_log(spark, folder))

    def n(s: str):
        return F.count(F.when(F.col("status") == s, 1)).alias(s)

    return (st.groupBy(utc_date(F.coalesce("create_ts", "pay_ts")).alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"), n("paid"), n("paid_late"), n("timeout"),
                 n("paid_without_create")))


ORDER_FUNNEL_DAILY_SQL = f"""
SELECT CAST(coalesce(create_ts, pay_ts) AS DATE) AS order_date, count(*) AS orders,
       count(*) FILTER (WHERE status = 'paid') AS paid,
       count(*) FILTER (WHERE status = 'paid_late') AS paid_late,
       count(*) FILTER (WHERE status = 'timeout') AS timeout,
       count(*) FILTER (WHERE status = 'paid_without_create') AS paid_without_create
FROM ({_STATUS}) GROUP BY 1
"""


# ---------------------------------------------------------------- receipts


def payments(orders: DataFrame) -> DataFrame:
    """Pay rows that carry a transaction id (null and empty ids are dropped)."""
    return (orders.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull()
                         & (F.col("tx_id") != "") & F.col("ts_s").isNotNull())
            .select("tx_id", "order_id", F.col("ts_s").alias("pay_s")))


def receipts(rec: DataFrame) -> DataFrame:
    return (rec.where(F.col("tx_id").isNotNull() & F.col("ts_s").isNotNull())
            .select("tx_id", "pay_channel", F.col("ts_s").alias("receipt_s")))


def matched_receipts(pay: DataFrame, rec: DataFrame, before: int = RECEIPT_BEFORE_S,
                     after: int = RECEIPT_AFTER_S) -> DataFrame:
    pairs = range_join(pay, rec, "tx_id", "pay_s", "receipt_s", -before, after)
    return pairs.select("tx_id", "order_id", from_seconds("pay_s").alias("pay_ts"),
                        from_seconds("receipt_s").alias("receipt_ts"), "pay_channel")


def tx_receipt_match(spark: SparkSession, folder: str) -> DataFrame:
    """Every payment and receipt of one transaction within [-3 s, +5 s]."""
    return matched_receipts(payments(order_log(spark, folder)),
                            receipts(receipt_log(spark, folder)))


_PAIRS = """
  SELECT o.tx_id, o.order_id, make_timestamp(o.ts_s * 1000000) AS pay_ts,
         make_timestamp(r.ts_s * 1000000) AS receipt_ts, r.pay_channel
  FROM order_log o JOIN receipt_log r ON o.tx_id = r.tx_id
   AND r.ts_s BETWEEN o.ts_s - 3 AND o.ts_s + 5
  WHERE o.event_type = 'pay' AND o.tx_id <> '' AND o.ts_s IS NOT NULL
"""

TX_RECEIPT_MATCH_SQL = _PAIRS

RECON_COLUMNS = ["status", "tx_id", "order_id", "pay_ts", "receipt_ts", "pay_channel"]


def reconciliation(pay: DataFrame, rec: DataFrame, before: int = RECEIPT_BEFORE_S,
                   after: int = RECEIPT_AFTER_S) -> DataFrame:
    """Matched pairs, payments without receipt and receipts without payment.

    One full outer join by transaction finds all three; a transaction has few
    rows, so its times need no buckets.
    """
    receipt = rec.withColumnRenamed("tx_id", "receipt_tx")
    delay = F.col("receipt_s") - F.col("pay_s")
    joined = pay.join(receipt, (F.col("tx_id") == F.col("receipt_tx")) & delay.between(-before, after), "full")
    status = (F.when(F.col("receipt_s").isNull(), "no_receipt").when(F.col("pay_s").isNull(), "no_payment")
              .otherwise("matched"))
    return joined.select(status.alias("status"), F.coalesce("tx_id", "receipt_tx").alias("tx_id"), "order_id",
                         from_seconds("pay_s").alias("pay_ts"), from_seconds("receipt_s").alias("receipt_ts"),
                         "pay_channel")


def reconcile(pay: DataFrame, rec: DataFrame, before: int = RECEIPT_BEFORE_S,
              after: int = RECEIPT_AFTER_S) -> dict[str, DataFrame]:
    """The reconciliation as one DataFrame for each outcome."""
    rows = reconciliation(pay, rec, before, after)
    return {status: rows.where(F.col("status") == status) for status in ("matched", "no_receipt", "no_payment")}


def reconciled(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all three reconciliation outcomes."""
    return reconciliation(payments(order_log(spark, folder)), receipts(receipt_log(spark, folder)))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Payments against receipts; matched pairs, payments without receipt and
    receipts without payment are written to an output each."""
    return delivered(reconciled(spark, folder), F.col("status"), "payment_reconciliation")


_PAY = "SELECT * FROM order_log WHERE event_type = 'pay' AND tx_id <> '' AND ts_s IS NOT NULL"

PAYMENT_RECONCILIATION_SQL = f"""
SELECT 'matched' AS status, * FROM ({_PAIRS})
UNION ALL
SELECT 'no_receipt', o.tx_id, o.order_id, make_timestamp(o.ts_s * 1000000), NULL, NULL
FROM ({_PAY}) o WHERE NOT EXISTS (
  SELECT 1 FROM receipt_log r WHERE r.tx_id = o.tx_id AND r.ts_s BETWEEN o.ts_s - 3 AND o.ts_s + 5)
UNION ALL
SELECT 'no_payment', r.tx_id, NULL, NULL, make_timestamp(r.ts_s * 1000000), r.pay_channel
FROM receipt_log r WHERE NOT EXISTS (
  SELECT 1 FROM ({_PAY}) o WHERE r.tx_id = o.tx_id AND r.ts_s BETWEEN o.ts_s - 3 AND o.ts_s + 5)
"""


def reconciliation_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    rows = reconciled(spark, folder)

    def n(s: str):
        return F.count(F.when(F.col("status") == s, 1)).alias(s)

    return (rows.groupBy(utc_date(F.coalesce("pay_ts", "receipt_ts")).alias("recon_date"))
            .agg(n("matched"), n("no_receipt"), n("no_payment")))


RECONCILIATION_DAILY_SUMMARY_SQL = f"""
SELECT CAST(coalesce(pay_ts, receipt_ts) AS DATE) AS recon_date,
       count(*) FILTER (WHERE status = 'matched') AS matched,
       count(*) FILTER (WHERE status = 'no_receipt') AS no_receipt,
       count(*) FILTER (WHERE status = 'no_payment') AS no_payment
FROM ({PAYMENT_RECONCILIATION_SQL}) GROUP BY 1
"""


def payment_channel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Matched payments per provider channel and day, with the day's share."""
    from pyspark.sql import Window

    pairs = tx_receipt_match(spark, folder)
    daily = (pairs.groupBy(utc_date("pay_ts").alias("pay_date"), "pay_channel")
             .agg(F.count(F.lit(1)).alias("matched")))
    day_total = F.sum("matched").over(Window.partitionBy("pay_date"))
    return daily.withColumn("share", F.col("matched") / day_total)


PAYMENT_CHANNEL_DAILY_SQL = f"""
SELECT pay_date, pay_channel, matched, matched / sum(matched) OVER (PARTITION BY pay_date) AS share
FROM (SELECT CAST(pay_ts AS DATE) AS pay_date, pay_channel, count(*) AS matched
      FROM ({_PAIRS}) GROUP BY 1, 2)
"""


# ---------------------------------------------------------------- ingest


def split_order_logs(orders: DataFrame, rec: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean typed rows of both logs and the rejected rows (pay without tx id)."""
    order_rows = orders.select(
        F.lit("order").alias("source"), "order_id", "event_type",
        F.when(F.col("tx_id") != "", F.col("tx_id")).alias("tx_id"),
        F.lit(None).cast("string").alias("pay_channel"), "ts_s")
    receipt_rows = rec.select(
        F.lit("receipt").alias("source"), F.lit(None).cast("long").alias("order_id"),
        F.lit(None).cast("string").alias("event_type"),
        F.when(F.col("tx_id") != "", F.col("tx_id")).alias("tx_id"), "pay_channel", "ts_s")
    rules = [("pay without tx_id", (F.col("source") == "order") & (F.col("event_type") == "pay")
              & F.col("tx_id").isNull())]
    valid, rejects = split_rejects(order_rows.unionByName(receipt_rows), rules)
    clean = valid.select("source", "order_id", "event_type", "tx_id", "pay_channel",
                         from_seconds("ts_s").alias("event_time"))
    return clean, rejects


def order_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of both logs, written as a table; unusable rows go to a
    reject table with their reason."""
    clean, rejects = split_order_logs(order_log(spark, folder), receipt_log(spark, folder))
    return published(clean, rejects, "order_log_ingest")


ORDER_LOG_INGEST_SQL = """
SELECT 'order' AS source, order_id, event_type, nullif(tx_id, '') AS tx_id,
       CAST(NULL AS VARCHAR) AS pay_channel, make_timestamp(ts_s * 1000000) AS event_time
FROM order_log WHERE NOT (event_type = 'pay' AND coalesce(tx_id, '') = '')
UNION ALL
SELECT 'receipt', NULL, NULL, nullif(tx_id, ''), pay_channel, make_timestamp(ts_s * 1000000)
FROM receipt_log
"""


def receipt_channel_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Matched receipts per provider channel as stored, next to its
    normalised form (trimmed, lower case), so spellings such as ``Wallet``
    and ``wallet`` that split one channel in reports become visible.

    One row per stored channel text (null is its own row): pay_channel,
    normalised_channel, matched (pairs), and is_normal (stored text equals
    the normalised form).
    """
    pairs = tx_receipt_match(spark, folder)
    normal = F.lower(F.trim(F.col("pay_channel")))
    return (pairs.groupBy("pay_channel").agg(F.count(F.lit(1)).alias("matched"))
            .select("pay_channel", normal.alias("normalised_channel"), "matched",
                    (F.col("pay_channel") == normal).alias("is_normal")))


RECEIPT_CHANNEL_SPELLINGS_SQL = f"""
SELECT pay_channel, lower(trim(pay_channel)) AS normalised_channel, count(*) AS matched,
       pay_channel = lower(trim(pay_channel)) AS is_normal
FROM ({_PAIRS}) GROUP BY pay_channel
"""


# ---------------------------------------------------------------- settlement


def order_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """How far each order got: unpaid, unconfirmed, settled, refunded or refunded without payment.

    A payment is settled by a receipt of its transaction from 3 s before to
    5 s after it.  Times are the earliest of their kind.
    """
    log, events = order_log(spark, folder), ("create", "pay", "refund")
    firsts = log.where(F.col("event_type").isin(*events)).groupBy("order_id").agg(
        *[F.min(F.when(F.col("event_type") == e, F.col("ts_s"))).alias(f"{e}_s") for e in events])
    confirmed = (range_join(payments(log).withColumnRenamed("pay_s", "paid_s"), receipts(receipt_log(spark, folder)),
                            "tx_id", "paid_s", "receipt_s", -RECEIPT_BEFORE_S, RECEIPT_AFTER_S)
                 .groupBy("order_id").agg(F.min("receipt_s").alias("receipt_s")))
    paid, refunded = F.col("pay_s").isNotNull(), F.col("refund_s").isNotNull()
    settlement = (F.when(refunded & ~paid, "refund_without_payment").when(refunded, "refunded")
                  .when(paid & F.col("receipt_s").isNotNull(), "settled").when(paid, "unconfirmed")
                  .otherwise("unpaid"))
    return firsts.join(confirmed, "order_id", "left").select(
        "order_id", settlement.alias("settlement"),
        *[from_seconds(f"{e}_s").alias(f"{e}_ts") for e in ("create", "pay", "receipt", "refund")])


ORDER_SETTLEMENT_SQL = f"""
WITH o AS (
  SELECT order_id, min(ts_s) FILTER (WHERE event_type = 'create') AS c,
         min(ts_s) FILTER (WHERE event_type = 'pay') AS p, min(ts_s) FILTER (WHERE event_type = 'refund') AS f
  FROM order_log WHERE event_type IN ('create', 'pay', 'refund') GROUP BY 1
), r AS (SELECT order_id, min(receipt_ts) AS receipt_ts FROM ({_PAIRS}) GROUP BY 1)
SELECT o.order_id,
       CASE WHEN f IS NOT NULL AND p IS NULL THEN 'refund_without_payment' WHEN f IS NOT NULL THEN 'refunded'
            WHEN receipt_ts IS NOT NULL THEN 'settled' WHEN p IS NOT NULL THEN 'unconfirmed'
            ELSE 'unpaid' END AS settlement,
       make_timestamp(c * 1000000) AS create_ts, make_timestamp(p * 1000000) AS pay_ts, receipt_ts,
       make_timestamp(f * 1000000) AS refund_ts
FROM o LEFT JOIN r USING (order_id)
"""
