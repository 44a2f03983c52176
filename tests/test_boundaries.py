"""Boundary cases of the operators on small rows built here."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.hashing import bitmap_position
from eventlens.functions.network import ip_number
from eventlens.functions.text import split_fields
from eventlens.operators import counting, lateness, patterns
from eventlens.operators.joins import range_join
from eventlens.operators.ranking import top_n
from eventlens.operators.scan import bucketed_prefix
from eventlens.operators.windows import sessions, tumbling
from eventlens.plans.ads import daily_cap
from eventlens.plans.enrichment import as_of_lookup
from eventlens.plans.orders import pay_timeouts, reconcile
from eventlens.plans.people import average
from eventlens.plans.topics import drop_blocklisted

UTC = dt.timezone.utc


def ts(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, UTC)


def test_tumbling_with_offset(spark):
    df = spark.createDataFrame([(2999,), (3000,), (12999,), (13000,)], "ts_ms long")
    out = tumbling(df, F.col("ts_ms"), 10_000, [], [F.count(F.lit(1)).alias("n")], 3_000)
    got = sorted((r.window_start.timestamp(), r.n) for r in out.collect())
    assert got == [(-7.0, 1), (3.0, 2), (13.0, 1)]


def test_sessions_merge_rows_exactly_one_gap_apart(spark):
    df = spark.createDataFrame([("k", 0), ("k", 2000), ("k", 4001)], "k string, ts_ms long")
    out = sessions(df, "ts_ms", ["k"], 2000, [F.count(F.lit(1)).alias("n")])
    got = sorted((r.session_start.timestamp(), r.session_end.timestamp(), r.n)
                 for r in out.collect())
    assert got == [(0.0, 4.0, 2), (4.001, 6.001, 1)]


@pytest.mark.parametrize("bucket_ms", [700, 5000, 3_600_000])
def test_sessions_do_not_depend_on_time_buckets(spark, bucket_ms):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "a", "b", None]), rnd.randrange(-20_000, 150_000), rnd.randrange(100, 2500))
            for _ in range(300)]
    df = spark.createDataFrame(rows + rows[:20] + [("a", None, 100)], "k string, ts_ms long, gap long")
    count = F.count(F.lit(1)).alias("n")
    gap = F.concat(F.col("gap"), F.lit(" milliseconds"))
    expected = df.groupBy("k", F.session_window(F.timestamp_millis("ts_ms"), gap).alias("s")).agg(count)
    got = sessions(df, "ts_ms", ["k"], F.col("gap"), [count], bucket_ms)
    assert sorted(map(repr, got.select("k", "session_start", "session_end", "n").toLocalIterator())) == sorted(
        map(repr, expected.select("k", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                                  "n").toLocalIterator()))


def test_lateness_classes(spark):
    df = spark.createDataFrame([(1, 10_000), (2, 9_000), (3, 7_000)], "seq long, ts_ms long")
    traced = lateness.with_watermark_trace(df, F.col("ts_ms"), [F.col("seq")], F.lit(0))
    out = lateness.classify_lateness(traced, F.col("ts_ms"), 2000, 2000)
    assert [r.status for r in out.orderBy("seq").collect()] == \
        ["on_time", "late_accepted", "dropped"]


def _logins(spark, rows):
    return spark.createDataFrame(rows, "user_id long, ts_s long, state string")


def _fail():
    return F.col("state") == "fail"


def test_failure_bursts(spark):
    df = _logins(spark, [(1, t, "fail") for t in range(5)])
    out = patterns.failure_bursts(df, "user_id", "ts_s", _fail(), F.col("state") == "success")
    assert sorted(tuple(r)[1:] for r in out.collect()) == [(0, 2, 3), (3, 4, 2)]
    df = _logins(spark, [(1, 0, "fail"), (1, 1, "fail"), (1, 2, "success")])
    out = patterns.failure_bursts(df, "user_id", "ts_s", _fail(), F.col("state") == "success")
    assert out.count() == 0


def test_failure_bursts_across_small_buckets(spark):
    rows = [(1, t, "fail") for t in (0, 1, 2, 3, 4, 10, 11, 12, 20)] + [(1, 11, "success")]
    df = _logins(spark, rows)
    big = patterns.failure_bursts(df, "user_id", "ts_s", _fail(), F.col("state") == "success")
    small = patterns.failure_bursts(df, "user_id", "ts_s", _fail(), F.col("state") == "success",
                                    bucket_size=3)
    assert sorted(big.collect()) == sorted(small.collect())


def test_failure_bursts_leave_out_rows_without_key_or_time(spark):
    rows = [(u, t, "fail") for u in (1, None) for t in (0, 1, 1, 50, 100, None, None)]
    out = patterns.failure_bursts(_logins(spark, rows), "user_id", "ts_s", _fail(), F.col("state") == "success")
    assert [tuple(r) for r in out.collect()] == [(1, 0, 1, 3)]


def test_failure_bursts_deal_their_rows_once(spark):
    df = _logins(spark, [(u, 100 * t, "fail") for u in range(20) for t in range(30)] + [(1, 101, "fail")])
    out = patterns.failure_bursts(df.repartition(2), "user_id", "ts_s", _fail(), F.col("state") == "success")
    assert [tuple(r) for r in out.collect()] == [(1, 100, 101, 2)]
    final_plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final_plan.count("Scan ExistingRDD") == 1


def test_adjacent_failures(spark):
    df = _logins(spark, [(1, t, "fail") for t in (0, 2, 5, 6)])
    out = patterns.adjacent_pairs(df, "user_id", "ts_s", _fail(), 2)
    assert sorted((r.first_ts, r.second_ts) for r in out.collect()) == [(0, 2), (5, 6)]


def test_adjacent_failures_same_with_tiny_buckets(spark):
    rows = [(1, t, "fail") for t in (0, 1, 3, 4, 6, 8, 9, 9)] + [(1, 9, "success"), (2, 5, "fail")]
    df = _logins(spark, rows)
    a = patterns.adjacent_pairs(df, "user_id", "ts_s", _fail(), 2, bucket_size=3600)
    b = patterns.adjacent_pairs(df, "user_id", "ts_s", _fail(), 2, bucket_size=2)
    assert sorted(a.collect()) == sorted(b.collect())


def test_consecutive_failures(spark):
    df = _logins(spark, [(1, t, "fail") for t in (0, 1, 2, 3)])
    out = patterns.consecutive_runs(df, "user_id", "ts_s", _fail(), 3, 5)
    assert sorted((r.first_ts, r.last_ts) for r in out.collect()) == [(0, 2), (1, 3)]
    df = _logins(spark, [(1, t, "fail") for t in (0, 1, 5)])
    assert patterns.consecutive_runs(df, "user_id", "ts_s", _fail(), 3, 5).count() == 0


def test_pay_timeout_boundary(spark):
    df = spark.createDataFrame([(1, "create", None, 0), (1, "pay", "t", 899),
                                (2, "create", None, 0), (2, "pay", "u", 900)],
                               "order_id long, event_type string, tx_id string, ts_s long")
    got = {r.order_id: r.result for r in pay_timeouts(df).collect()}
    assert got == {1: "paid", 2: "timeout"}


def test_daily_cap_resets_at_local_midnight(spark):
    base = int(dt.datetime(2026, 3, 1, 12, 0, tzinfo=UTC).timestamp())
    midnight_shanghai = int(dt.datetime(2026, 3, 1, 16, 0, tzinfo=UTC).timestamp())
    rows = [(1, 7, "p", "c", base + i) for i in range(4)] + [(1, 7, "p", "c", midnight_shanghai)]
    df = spark.createDataFrame(rows, "user_id long, ad_id long, province string, city string, "
                                     "ts_s long")
    out = daily_cap(df, cap=2).orderBy("ts_s")
    assert [r.status for r in out.collect()] == \
        ["accepted", "accepted", "warning", "dropped", "accepted"]


def test_expiring_as_of_lookup(spark):
    entries = spark.createDataFrame([(ts(1), "X", "A"), (ts(4), "X", "B")],
                                    "snapshot_ts timestamp, code string, country string")
    msgs = spark.createDataFrame([(i, ts(t), "X") for i, t in enumerate((0, 1, 4, 9))],
                                 "msg_offset long, msg_ts timestamp, code string")
    out = as_of_lookup(msgs, entries, ttl="5 seconds").orderBy("msg_offset")
    assert [r.country for r in out.collect()] == ["no match", "A", "B", "no match"]


def test_blocklist(spark):
    blocklist = spark.createDataFrame([("a", True), ("b", False), ("a", True), ("c", None)],
                                      "user_name string, flag boolean")
    lines = spark.createDataFrame([("t a 1",), ("t b 1",), ("t c 1",), ("t",)], "value string")
    kept = drop_blocklisted(lines, blocklist, F.get(split_fields("value", " "), 1))
    assert sorted(r.value for r in kept.collect()) == ["t", "t b 1", "t c 1"]


def test_interval_match_and_reconcile(spark):
    pay = spark.createDataFrame([("t", 1, 100)], "tx_id string, order_id long, pay_s long")
    rec = spark.createDataFrame([("t", "card", s) for s in (96, 97, 105, 106)],
                                "tx_id string, pay_channel string, receipt_s long")
    pairs = range_join(pay, rec, "tx_id", "pay_s", "receipt_s", -3, 5)
    assert sorted(r.receipt_s for r in pairs.collect()) == [97, 105]
    routes = reconcile(pay, rec)
    assert routes["no_receipt"].count() == 0
    assert sorted(r.receipt_ts.timestamp() for r in routes["no_payment"].collect()) == [96, 106]


def test_running_totals_of_null_keys(spark):
    rows = [(None, i, i) for i in range(9)] + [("a", i, 1) for i in range(9)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = bucketed_prefix(df, ["k"], F.floor(F.col("t") / 2), [F.col("t")], {"total": ("sum", F.col("v"))})
    assert {(r.k, r.t): r.total for r in got.collect()} == (
        {(None, i): sum(range(i + 1)) for i in range(9)} | {("a", i): i + 1 for i in range(9)})


def test_count_window(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "a", 3), (4, "b", 4), (5, "c", 100)],
                               "seq long, label string, v long")
    out = counting.count_window(df, [F.col("seq")], F.floor(F.col("seq") / 2), 2, "label", "v")
    assert sorted((r.label, r.value_sum) for r in out.collect()) == [("a", 3), ("a", 7)]


def test_count_trigger(spark):
    df = spark.createDataFrame([("k", i, i) for i in range(1, 13)], "k string, seq long, v long")
    evict = F.col("v") % 5 == 0
    sums = counting.count_trigger_sums(df, ["k"], [F.col("seq")], F.floor(F.col("seq") / 4),
                                       "v", evict)
    assert sorted((r.kept_rows, r.kept_sum) for r in sums.collect()) == [(4, 10), (8, 40)]
    rows = counting.count_trigger_rows(df, ["k"], [F.col("seq")], F.floor(F.col("seq") / 4), evict)
    per_firing = counting.expand_firings(rows).groupBy("firing_no").count()
    assert sorted(tuple(r) for r in per_firing.collect()) == [(1, 4), (2, 8)]


def test_top_n_ties_by_item(spark):
    df = spark.createDataFrame([("w", "a", 2), ("w", "b", 2), ("w", "c", 3), ("w", "d", 1)],
                               "w string, item string, n long")
    out = top_n(df, ["w"], [F.desc("n"), F.asc("item")], 3).orderBy("rank")
    assert [r.item for r in out.collect()] == ["c", "a", "b"]


def test_bitmap_positions(spark):
    df = spark.createDataFrame([(1,), (2,), (14,)], "user_id long")
    got = [r.p for r in df.select(bitmap_position("user_id", bits=4).alias("p")).collect()]
    assert got == [1, 2, 1]


def test_average(spark):
    ages = spark.createDataFrame([(a,) for a in (24, 100, 39, 20, 15, 1, 25, 30)] + [(None,)],
                                 "age long")
    assert average(ages, "age").first()[0] == 31.75
    vals = spark.createDataFrame([(1.5,), (2.0,)], "v double")
    assert average(vals, "v", truncate_sum=True).first()[0] == 1.5


def test_split_keeps_inner_empties(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("   ",)], "t string")
    got = [r.f for r in df.select(split_fields("t", " ").alias("f")).collect()]
    assert got == [["a", "", "b"], [], []]


def test_ip_numbers(spark):
    ips = ["192.168.0.8", "1.2.3.4.", "1.2.3", "0.0.1.256", "a.b.c.d", ' "10. 0.0.1" ', None]
    df = spark.createDataFrame([(i,) for i in ips], T.StructType([T.StructField("ip",
                                                                               T.StringType())]))
    got = [r.n for r in df.select(ip_number("ip").alias("n")).collect()]
    assert got == [3232235528, 16909060, -1, 256, None, 167772161, None]


def test_order_status_with_grace(spark):
    rows = [(1, "create", None, 0), (1, "pay", "a", 899),
            (2, "create", None, 0), (2, "pay", "b", 900),
            (3, "create", None, 0), (3, "pay", "c", 961)]
    df = spark.createDataFrame(rows, "order_id long, event_type string, tx_id string, ts_s long")
    from eventlens.plans.orders import order_statuses

    got = sorted((r.order_id, r.status) for r in order_statuses(df, grace_s=60).collect())
    assert got == [(1, "paid"), (2, "paid_late"), (3, "paid_without_create"), (3, "timeout")]
    unlimited = sorted((r.order_id, r.status) for r in order_statuses(df).collect())
    assert unlimited == [(1, "paid"), (2, "paid_late"), (3, "paid_late")]


def test_punctuated_watermark(spark):
    df = spark.createDataFrame([(1, 10_000, False), (2, 20_000, True), (3, 15_000, False),
                                (4, 30_000, False)], "seq long, ts_ms long, mark boolean")
    traced = lateness.with_watermark_trace(df, F.col("ts_ms"), [F.col("seq")], F.lit(0),
                                           1000, marker=F.col("mark"))
    got = [r.watermark_ms for r in traced.orderBy("seq").collect()]
    assert got == [None, None, 19_000, 19_000]
