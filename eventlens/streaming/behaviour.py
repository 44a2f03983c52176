"""Login, marketing and ad-click streams whose results follow event time.

Each equals its batch form over the whole log, however the log is cut into
micro-batches, as long as rows come at most an hour late.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import floor_to, from_seconds
from eventlens.operators.patterns import adjacent_pairs, failure_bursts
from eventlens.operators.windows import session_starts, sliding
from eventlens.plans.ads import CAP, daily_cap
from eventlens.plans.marketing import SLIDE_MS, without_uninstalls
from eventlens.plans.sessions import (login_events, marketing_events, merged_sessions, session_lists,
                                      session_pairs)
from eventlens.streaming.carried import HOUR_MS, MicroBatch, Step, names, output, run_carried
from eventlens.streaming.plumbing import END_MARKER, read_stream

# ---------------------------------------------------------------- sessions

_EVENTS = ("user_id long, t long, value string, channel string, source int, session_start long, "
           "closed boolean")
SESSION_LISTS = ("user_id long, session_start timestamp, session_end timestamp, login_states array<string>, "
                 "behaviors array<string>")


def session_step(gap_ms: int, results: Callable[[DataFrame], dict[str, DataFrame]]) -> Step:
    """Hand the rows of each user's finished sessions to ``results``, which returns a table per output.

    A session is finished when no row can arrive that is at most ``gap_ms``
    after its last one.  All rows of a session that is still open wait.
    """
    def step(batch: MicroBatch) -> None:
        waiting = batch.carried("events", _EVENTS).where(~F.col("closed")).drop("session_start", "closed")
        rows = session_starts(waiting.unionByName(batch.on_time()), "user_id", "t", gap_ms)
        ends = rows.groupBy("user_id", "session_start").agg(F.max("t").alias("last"))
        marked = rows.join(ends, ["user_id", "session_start"]).withColumn("closed", batch.complete(F.col("last") + gap_ms))
        events = batch.carry("events", marked.select(*names(_EVENTS)))
        for name, table in results(events.where("closed")).items():
            batch.emit(name, table)
    return step


def login_stream(spark: SparkSession, sources: Sequence[str]) -> DataFrame:
    return login_events(read_stream(spark, sources, "login_log"), END_MARKER)


def marketing_stream(spark: SparkSession, sources: Sequence[str]) -> DataFrame:
    return marketing_events(read_stream(spark, sources, "app_marketing"), END_MARKER)


def run_login_alerts(spark: SparkSession, sources: Sequence[str], run: str, within_s: int = 2) -> DataFrame:
    """Alerts for neighbouring failed logins of a user at most ``within_s`` apart."""
    def alerts(rows: DataFrame) -> dict[str, DataFrame]:
        failed = F.coalesce(F.col("value") == "fail", F.lit(False))
        pairs = adjacent_pairs(rows, "user_id", "t", failed, within_s * 1000, HOUR_MS)
        return {"alerts": pairs.select("user_id", F.timestamp_millis("first_ts").alias("first_fail_ts"),
                                       F.timestamp_millis("second_ts").alias("second_fail_ts"))}

    run_carried(spark, [login_stream(spark, sources)], run, session_step(within_s * 1000, alerts))
    return output(spark, run, "alerts", "user_id long, first_fail_ts timestamp, second_fail_ts timestamp")


def run_login_bursts(spark: SparkSession, sources: Sequence[str], run: str, n: int = 2, within_s: int = 2) -> DataFrame:
    """Bursts of ``n`` failed logins within ``within_s``; a success cancels one, also if it comes late."""
    def bursts(rows: DataFrame) -> dict[str, DataFrame]:
        found = failure_bursts(rows.withColumn("ts_s", F.floor(F.col("t") / 1000)), "user_id", "ts_s",
                               F.col("value") == "fail", F.col("value") == "success", n, within_s)
        return {"bursts": found.select("user_id", from_seconds("first_ts").alias("first_fail_ts"),
                                       from_seconds("last_ts").alias("last_fail_ts"), F.col("fail_count").cast("long"))}

    logins = login_stream(spark, sources).where(F.col("value").isin("fail", "success") | F.col(END_MARKER))
    run_carried(spark, [logins], run, session_step(within_s * 1000, bursts))
    return output(spark, run, "bursts", "user_id long, first_fail_ts timestamp, last_fail_ts timestamp, fail_count long")


def run_activity_flush(spark: SparkSession, logins: Sequence[str], marketing: Sequence[str], run: str,
                       gap_ms: int = 3000) -> DataFrame:
    """A user's logins and marketing events as one text, once both have been silent for ``gap_ms``."""
    run_carried(spark, [login_stream(spark, logins), marketing_stream(spark, marketing)], run,
                session_step(gap_ms, lambda rows: {"texts": merged_sessions(rows)}))
    return output(spark, run, "texts", "user_id long, session_start timestamp, session_end timestamp, merged string, "
                                       "event_count long")


def run_session_join(spark: SparkSession, logins: Sequence[str], marketing: Sequence[str], run: str,
                     gap_ms: int = 10_000) -> DataFrame:
    """Pairs of logins and marketing events of one session; output ``sessions`` lists all sessions."""
    run_carried(spark, [login_stream(spark, logins), marketing_stream(spark, marketing)], run, session_step(
        gap_ms, lambda rows: {"pairs": session_pairs(rows), "sessions": session_lists(rows)}))
    return output(spark, run, "pairs", "user_id long, session_start timestamp, login_ts timestamp, login_state string, "
                                       "marketing_ts timestamp, behavior string, channel string")


# ---------------------------------------------------------------- sliding windows


def final_windows(batch: MicroBatch, counts: DataFrame, keys: Sequence[str], size_ms: int, slide_ms: int) -> DataFrame:
    """Windows that became complete, from ``counts`` (keys, pane, n) of this micro-batch and those carried.

    Only counts of panes are carried, and each only as long as an open window needs it.
    """
    schema = counts.select(*keys, "pane", F.col("n").cast("long").alias("n")).schema
    panes = batch.carry("panes", batch.carried("panes", schema).where(
        F.lit(batch.since is None) | (F.col("pane") + size_ms > F.lit(batch.since or 0)))
        .unionByName(counts.select(*schema.names)).groupBy(*keys, "pane").agg(F.sum("n").alias("n")))
    windows = sliding(panes, F.col("pane"), size_ms, slide_ms, keys, {"n": ("sum", F.col("n"))})
    end = F.unix_millis("window_end")
    fresh = F.lit(True) if batch.since is None else end > batch.since
    return windows.where(fresh & batch.complete(end - 1))


def run_channel_counts(spark: SparkSession, sources: Sequence[str], run: str, size_ms: int = HOUR_MS,
                       slide_ms: int = SLIDE_MS) -> DataFrame:
    """Marketing events per channel and behaviour over sliding windows, each written once it is complete."""
    def step(batch: MicroBatch) -> None:
        panes = batch.on_time().groupBy("channel", F.col("value").alias("behavior"), floor_to(F.col("t"), slide_ms).alias("pane")) \
            .agg(F.count("*").alias("n"))
        batch.emit("counts", final_windows(batch, panes, ["channel", "behavior"], size_ms, slide_ms).select(
            "channel", "behavior", "window_start", "window_end", F.col("n").alias("event_count")))

    events = read_stream(spark, sources, "app_marketing")
    run_carried(spark, [marketing_events(without_uninstalls(events), END_MARKER)], run, step)
    return output(spark, run, "counts", "channel string, behavior string, window_start timestamp, window_end timestamp, "
                                        "event_count long")


# ---------------------------------------------------------------- click cap

_CLICKS = "user_id long, ad_id long, province string, city string, ts_s long, t long, source int"
_DAYS = "user_id long, ad_id long, local_date date, clicks long"


def run_click_cap(spark: SparkSession, sources: Sequence[str], run: str, cap: int = CAP, size_ms: int = HOUR_MS,
                  slide_ms: int = 300_000) -> DataFrame:
    """Clicks per province over sliding windows, without those past a user's daily cap for an ad.

    Clicks are numbered in time order, so they wait until nothing can arrive
    before them.  Then the day's count so far is carried on.  Output
    ``warnings`` has the first click past each cap.
    """
    keys = ["user_id", "ad_id", "local_date"]

    def step(batch: MicroBatch) -> None:
        clicks = batch.carried("clicks", _CLICKS).unionByName(batch.on_time().select(*names(_CLICKS)))
        clicks = batch.carry("clicks", clicks.where(F.lit(batch.since is None) | (F.col("t") >= F.lit(batch.since or 0))))
        days = batch.carried("days", _DAYS)
        numbered = daily_cap(clicks.where(batch.complete(F.col("t"))), cap).join(days, keys, "left").withColumn(
            "number", F.col("seq_no") + F.coalesce("clicks", F.lit(0)))
        numbered = batch.carry("numbered", numbered.select(*keys, "province", "click_ts", "t", "number"))
        # A day is over for good once a whole further day is complete.
        recent = F.lit(True) if batch.until is None else F.unix_millis(F.col("local_date").cast("timestamp")) > batch.until - 72 * HOUR_MS
        batch.carry("days", days.unionByName(numbered.groupBy(*keys).agg(F.max("number").alias("clicks")))
                    .groupBy(*keys).agg(F.max("clicks").alias("clicks")).where(recent))
        batch.emit("warnings", numbered.where(F.col("number") == cap + 1).select(*keys, F.col("click_ts").alias("warning_ts")))
        panes = numbered.where(F.col("number") <= cap).groupBy("province", floor_to(F.col("t"), slide_ms).alias("pane")).agg(
            F.count("*").alias("n"))
        batch.emit("counts", final_windows(batch, panes, ["province"], size_ms, slide_ms).select(
            "province", "window_start", "window_end", F.col("n").alias("click_count")))

    clicks = read_stream(spark, sources, "ad_click_log").withColumn("t", F.col("ts_s") * 1000)
    run_carried(spark, [clicks], run, step)
    return output(spark, run, "counts", "province string, window_start timestamp, window_end timestamp, click_count long")
