"""Streams that keep a total for each key: order status, line counts and count windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.text import before_first_tab
from eventlens.functions.time import SHANGHAI, local_format
from eventlens.operators.counting import count_window
from eventlens.operators.scan import block_of, bucketed_prefix
from eventlens.plans.orders import TIMEOUT_S, order_statuses
from eventlens.plans.ticks import SEQ_BLOCK
from eventlens.sinks.files import clustered
from eventlens.streaming.carried import HOUR_MS, MicroBatch, output, run_carried
from eventlens.streaming.plumbing import END_MARKER, latest_rows, read_batches, read_stream

# ---------------------------------------------------------------- order status

STATUSES = "order_id long, status string, create_ts timestamp, pay_ts timestamp"


def run_order_status(spark: SparkSession, sources: Sequence[str], run: str, timeout_s: int = TIMEOUT_S) -> DataFrame:
    """The status of every order: paid, paid_late, timeout or paid_without_create.

    Spark's state holds the first create and pay of each order, so a pay counts
    however late it comes, and then replaces a timeout.  An order with one of
    the two waits until the other is overdue.  Only orders that wait are carried
    from one micro-batch to the next.  Output ``unpaid`` has every status other
    than paid when it arises; an order can appear there again once it changes.
    """
    kind = lambda name: F.min(F.when(F.col("event_type") == name, F.col("ts_s")))
    log = read_stream(spark, sources, "order_log").where(F.col("event_type").isin("create", "pay") | F.col(END_MARKER))
    orders = log.groupBy("order_id", END_MARKER).agg(
        kind("create").alias("create"), kind("pay").alias("pay"), (F.max("ts_s") * 1000).alias("t"))

    def step(batch: MicroBatch) -> None:
        changed = batch.rows.select("order_id", "create", "pay", F.lit(False).alias("reported"))
        waiting = batch.carried("orders", "order_id long, create long, pay long, reported boolean").where("not reported")
        overdue = batch.complete(F.coalesce(F.col("create") + timeout_s, "pay") * 1000)
        orders = batch.carry("orders", waiting.join(changed, "order_id", "left_anti").unionByName(changed).withColumn(
            "reported", overdue | (F.col("create").isNotNull() & F.col("pay").isNotNull())))
        events = [orders.where("reported").select("order_id", F.lit(name).alias("event_type"), F.col(name).alias("ts_s"))
                  for name in ("create", "pay")]
        statuses = order_statuses(events[0].unionByName(events[1]), timeout_s)
        batch.emit("statuses", statuses)
        batch.emit("unpaid", statuses.where("status <> 'paid'"))

    run_carried(spark, [orders], run, step, mode="update")
    return latest_rows(read_batches(spark, f"{run}/statuses", T.StructType.fromDDL(STATUSES)), ["order_id"])


# ---------------------------------------------------------------- running counts

_LINES = "msg_partition int, msg_offset long, msg_ts timestamp, line string, t long, source int, counted boolean"


def run_line_counts(spark: SparkSession, sources: Sequence[str], run: str, topic: str = "words",
                    zone: str = SHANGHAI) -> DataFrame:
    """How often each line of a topic has come so far, in folders per year, day and hour of ``zone``.

    Messages are counted in the order of their time, so each waits until no
    earlier one can arrive.
    """
    def step(batch: MicroBatch) -> None:
        waiting = batch.carried("messages", _LINES).where("not counted").drop("counted")
        rows = batch.carry("messages", waiting.unionByName(batch.on_time()).withColumn("counted", batch.complete(F.col("t"))))
        due = rows.where("counted")
        before = batch.carried("counts", "line string, line_count long")
        numbered = bucketed_prefix(due, ["line"], F.floor(F.col("t") / HOUR_MS),
                                   [F.col("msg_ts"), F.col("msg_partition"), F.col("msg_offset")],
                                   {"number": ("count", F.lit(1))}).join(before, "line", "left")
        folders = {"year": "yyyy", "month_day": "MMdd", "hour": "HH"}
        batch.emit("lines", clustered(numbered.select(
            "msg_partition", "msg_offset", "line", (F.coalesce("line_count", F.lit(0)) + F.col("number")).alias("running_count"),
            *[local_format("msg_ts", zone, pattern).alias(name) for name, pattern in folders.items()]),
            [*folders, "msg_partition", "msg_offset"]), list(folders))
        batch.carry("counts", before.unionByName(due.groupBy("line").agg(F.count("*").alias("line_count")))
                    .groupBy("line").agg(F.sum("line_count").alias("line_count")))

    messages = read_stream(spark, sources, "queue_messages").where(
        F.col(END_MARKER) | ((F.col("topic") == topic) & F.col("value").isNotNull()))
    run_carried(spark, [messages.select("msg_partition", "msg_offset", "msg_ts", before_first_tab("value").alias("line"),
                                        F.unix_millis("msg_ts").alias("t"), END_MARKER)], run, step)
    return output(spark, run, "lines", "msg_partition int, msg_offset long, line string, running_count long, year string, "
                                       "month_day string, hour string")


# ---------------------------------------------------------------- count windows


def run_tick_counts(spark: SparkSession, sources: Sequence[str], run: str, n: int = 5) -> DataFrame:
    """A key's running sum at every ``n``-th of its ticks, without values divisible by five.

    Ticks arrive in ``seq`` order.  Output ``pairs`` has the sums of every two
    ticks of the whole feed.  What is carried is one total per key and the tick
    that still lacks its second.
    """
    totals = "tick_key string, ticks long, rows_so_far long, sum_so_far long"
    single = "pairs long, seq long, tick_key string, tick_value long"
    order = [F.col("seq")]

    def step(batch: MicroBatch) -> None:
        block = block_of(F.col("seq"), SEQ_BLOCK)
        kept = F.coalesce(F.col("tick_value") % 5 != 0, F.lit(True))
        rows = batch.rows.withColumn("kept", kept.cast("long")).withColumn("value", F.when(kept, F.col("tick_value")))
        before = batch.carried("totals", totals)
        numbered = bucketed_prefix(rows, ["tick_key"], block, order, {
            "number": ("count", F.lit(1)), "rows": ("sum", F.col("kept")), "sum": ("sum", F.col("value"))}).join(
            before, "tick_key", "left")
        so_far = lambda new, old: (F.coalesce(new, F.lit(0)) + F.coalesce(old, F.lit(0))).cast("long")
        counted = numbered.withColumn("number", so_far("number", "ticks")).where(F.col("number") % n == 0)
        batch.emit("sums", counted.select(
            "tick_key", (F.col("number") / n).cast("long").alias("firing_no"), F.col("seq").alias("trigger_seq"),
            so_far("sum", "sum_so_far").alias("kept_sum"), so_far("rows", "rows_so_far").alias("kept_rows")))
        batch.carry("totals", before.unionByName(rows.groupBy("tick_key").agg(
            F.count("*").alias("ticks"), F.sum("kept").alias("rows_so_far"), F.sum("value").alias("sum_so_far")))
            .groupBy("tick_key").agg(*[F.sum(c).alias(c) for c in ("ticks", "rows_so_far", "sum_so_far")]))

        last = batch.carried("single", single)
        done = last.agg(F.coalesce(F.max("pairs"), F.lit(0))).first()[0]
        feed = last.where("seq is not null").drop("pairs").unionByName(
            batch.rows.select("seq", "tick_key", F.col("tick_value").cast("long").alias("tick_value")))
        pairs = count_window(feed, order, block, 2, "tick_key", "tick_value")
        batch.emit("pairs", pairs.select((F.col("group_no") + done).alias("group_no"), F.col("first_order").alias("first_seq"),
                                         "tick_key", "value_sum"))
        newest = feed.agg(F.count("*").alias("n"), F.max(F.struct("seq", "tick_key", "tick_value")).alias("tick"))
        batch.carry("single", newest.select((done + F.floor(F.col("n") / 2)).alias("pairs"), F.when(
            F.col("n") % 2 == 1, F.col("tick")).alias("tick")).select("pairs", "tick.*"))

    run_carried(spark, [read_stream(spark, sources, "ticks").withColumn("t", F.col("ts_ms"))], run, step)
    return output(spark, run, "sums", "tick_key string, firing_no long, trigger_seq long, kept_sum long, kept_rows long")
