"""Streams that follow event time: logs cut anywhere, with late rows and a restart
after each part, give what the reference SQL gives over the whole table."""

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventlens.plans import ads, enrichment, logins, marketing, orders, sessions, ticks, topics
from eventlens.sources.tables import read_table
from eventlens.streaming import behaviour, publish, totals
from oracle import assert_same

HOUR = {"ts_s": 3600, "ts_ms": 3_600_000, "msg_ts": dt.timedelta(hours=1)}
END = {"ts_s": 4_102_444_800, "ts_ms": 4_102_444_800_000, "msg_ts": dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)}


class Feed:
    """A table that arrives in parts, rows up to an hour late, then a made-up row that ends it."""

    def __init__(self, folder: str, table: str, time: str, parts: int = 2, late: bool = True):
        source = pq.read_table(os.path.join(folder, f"{table}.parquet"))
        rng = random.Random(5)
        at = source[time].to_pylist()
        order = sorted(range(len(at)), key=lambda i: at[i] + HOUR[time] * rng.random()) if late else range(len(at))
        source = source.take(pa.array(order))
        step = -(-source.num_rows // parts)
        self.parts = [source.slice(i * step, step) for i in range(parts)]
        self.parts = [p.append_column("end_marker", pa.array([False] * p.num_rows)) for p in self.parts]
        end = {name: [None] for name in source.column_names} | {time: [END[time]], "end_marker": [True]}
        self.parts.append(pa.table(end, schema=self.parts[0].schema))
        self.path = tempfile.mkdtemp(prefix="feed-")

    def arrive(self, i: int) -> None:
        pq.write_table(self.parts[i], f"{self.path}/part-{i}.parquet")


def replay(run_job, *feeds):
    """Run a job anew after each part; returns its last result and its folder."""
    run = tempfile.mkdtemp(prefix="run-")
    for i in range(len(feeds[0].parts)):
        for feed in feeds:
            feed.arrive(i)
        result = run_job(*[[feed.path] for feed in feeds], run)
    return result, run


ONE_LOG = {
    "login alerts": (behaviour.run_login_alerts, "login_log", "ts_s", logins.LOGIN_ADJACENT_FAILURES_SQL),
    "login bursts": (behaviour.run_login_bursts, "login_log", "ts_s", logins.LOGIN_FAILURE_BURSTS_SQL),
    "channel counts": (behaviour.run_channel_counts, "app_marketing", "ts_ms", marketing.CHANNEL_PROMOTION_COUNTS_SQL),
    "order status": (totals.run_order_status, "order_log", "ts_s", orders.ORDER_STATUS_SQL),
    "line counts": (totals.run_line_counts, "queue_messages", "msg_ts", topics.WORD_LINE_RUNNING_COUNTS_SQL),
}


@pytest.mark.parametrize("name", ONE_LOG)
def test_stream_of_one_log(spark, small_dir, name):
    job, table, time, sql = ONE_LOG[name]
    result, _ = replay(lambda *args: job(spark, *args), Feed(small_dir, table, time))
    assert_same(result, sql, small_dir)


def two_logs(folder):
    return Feed(folder, "login_log", "ts_s"), Feed(folder, "app_marketing", "ts_ms")


def test_activity_is_flushed_after_silence(spark, small_dir):
    result, _ = replay(lambda *args: behaviour.run_activity_flush(spark, *args), *two_logs(small_dir))
    assert_same(result, sessions.LOGIN_SESSION_FLUSH_SQL, small_dir)


def test_session_join_also_writes_all_sessions(spark, small_dir):
    result, run = replay(lambda *args: behaviour.run_session_join(spark, *args), *two_logs(small_dir))
    assert_same(result, sessions.LOGIN_MARKETING_SESSION_JOIN_SQL, small_dir)
    lists = spark.read.schema(behaviour.SESSION_LISTS).parquet(f"{run}/sessions").drop("batch_id")
    assert_same(lists, sessions.LOGIN_MARKETING_SESSION_COGROUP_SQL, small_dir)


def test_click_cap_warns_once_a_day(spark, small_dir):
    result, run = replay(lambda *args: behaviour.run_click_cap(spark, *args), Feed(small_dir, "ad_click_log", "ts_s", 3))
    assert_same(result, ads.AD_CLICKS_BY_PROVINCE_SQL, small_dir)
    warnings = spark.read.parquet(f"{run}/warnings").select("user_id", "ad_id", "local_date", "warning_ts")
    assert_same(warnings, f"SELECT user_id, ad_id, local_date, warning_ts FROM ({ads.AD_CLICK_BLACKLIST_WARNINGS_SQL})", small_dir)


def test_late_pay_replaces_a_reported_timeout(spark):
    folder, run = tempfile.mkdtemp(prefix="orders-"), tempfile.mkdtemp(prefix="run-")
    columns = "order_id long, event_type string, tx_id string, ts_s long, end_marker boolean"
    seen = []
    # Made-up orders: 1 is paid after a day, 2 never, 3 at once.
    for part in ([(1, "create", None, 0, False), (2, "create", None, 5, False), (3, "create", None, 6, False),
                  (3, "pay", "t3", 9, False)], [(4, "pay", "t4", 50_000, False)], [(1, "pay", "t1", 86_400, False)],
                 [(None, None, None, END["ts_s"], True)]):
        spark.createDataFrame(part, columns).coalesce(1).write.mode("append").parquet(folder)
        seen.append({r.order_id: r.status for r in totals.run_order_status(spark, [folder], run).collect()})
    assert seen[0] == {3: "paid"}
    assert seen[1] == {1: "timeout", 2: "timeout", 3: "paid"}
    assert seen[-1] == {1: "paid_late", 2: "timeout", 3: "paid", 4: "paid_without_create"}


def test_count_windows_go_on_over_batches(spark, small_dir):
    table = pq.read_table(os.path.join(small_dir, "ticks.parquet")).sort_by("seq")
    folder = tempfile.mkdtemp(prefix="ticks-")
    pq.write_table(table, f"{folder}/ticks.parquet")
    result, run = replay(lambda *args: totals.run_tick_counts(spark, *args), Feed(folder, "ticks", "ts_ms", 3, late=False))
    assert_same(result, ticks.TICK_COUNT_TRIGGER_SUMS_SQL, small_dir)
    pairs = spark.read.parquet(f"{run}/pairs").drop("batch_id")
    assert_same(pairs, ticks.TICK_COUNT_WINDOW_PAIRS_SQL, small_dir)


def test_publisher_goes_on_with_the_first_unsent_batch(spark, small_dir):
    feed, run = Feed(small_dir, "queue_messages", "msg_ts"), tempfile.mkdtemp(prefix="run-")
    send, failures = publish.to_table(f"{run}/topic"), [True, False, True, True]

    def unreliable(records):
        """Delivers, but then fails as if the answer got lost."""
        send(records)
        if failures and failures.pop(0):
            raise ConnectionError("no answer")

    for i in range(len(feed.parts)):
        feed.arrive(i)
        job = lambda: publish.run_code_publisher(spark, [feed.path], read_table(spark, small_dir, "country_dict"),
                                                 publish.with_retries(unreliable, 1, 0), run)
        if i == 1:
            with pytest.raises(Exception, match="no answer"):
                job()
        else:
            job()
    topic = spark.read.parquet(f"{run}/topic")
    assert topic.count() > topic.distinct().count()
    assert_same(topic.distinct(), enrichment.ENRICHED_CODES_PUBLISH_SQL, small_dir)
