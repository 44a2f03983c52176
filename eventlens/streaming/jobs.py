"""Structured Streaming jobs.

Every job reads its logs with a declared schema as file streams, keeps its
progress in a checkpoint folder and writes results idempotently: file sinks
are exactly-once through the checkpoint, and ``foreachBatch`` writers replace
the folder of their batch id, so a batch replayed after a failure overwrites
instead of duplicating.  Restarting with the same checkpoint resumes where
the last run stopped.

Jobs that close event-time windows or wait for late rows accept an
``END_MARKER`` column: a row flagged true only advances event time (for
example a far-future row appended when a bounded replay is over) and never
reaches the output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.plans.enrichment import CODE_TOPIC, as_of_lookup
from eventlens.plans.orders import RECON_COLUMNS
from eventlens.plans.positions import records_from_positions
from eventlens.plans.topics import click_user
from eventlens.session import job_folder, use_utc
from eventlens.sources import dictionary as dct
from eventlens.sources.tables import read_table, table_path
from eventlens.streaming.plumbing import (BATCH_ID, END_MARKER, batch_folder_writer, latest_rows,
                                          no_state_yet, read_batches, read_stream,
                                          run_until_caught_up, without_markers)


# ---------------------------------------------------------------- page views


PAGE_VIEW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("pv_count", T.LongType()),
])


def page_view_counts(events: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Hourly page-view counts of a behaviour stream, in update mode."""
    pv = (events.where(~F.col(END_MARKER) & (F.col("behavior") == "pv") & F.col("ts_s").isNotNull())
          .withColumn("event_time", F.timestamp_seconds("ts_s"))
          .withWatermark("event_time", lateness))
    return (pv.groupBy(F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("pv_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "pv_count"))


def run_page_views(spark: SparkSession, sources: Sequence[str], out: str, checkpoint: str,
                   lateness: str = "1 day") -> DataFrame:
    """Maintain hourly page views from the behaviour log stream; returns the
    current table (latest value per window)."""
    use_utc(spark)
    counts = page_view_counts(read_stream(spark, sources, "user_behavior"), lateness)
    run_until_caught_up(counts.writeStream.outputMode("update")
                        .option("checkpointLocation", checkpoint)
                        .foreachBatch(batch_folder_writer(out)))
    return latest_rows(read_batches(spark, out, PAGE_VIEW_SCHEMA), ["window_start"])


def page_views_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = job_folder(spark, "page_views_stream")
    return run_page_views(spark, [table_path(folder, "user_behavior")], f"{run}/out",
                          f"{run}/checkpoint")


# ---------------------------------------------------------------- blocklist


def run_blocklist_filter(spark: SparkSession, sources: Sequence[str], blocklist: DataFrame,
                         out: str, checkpoint: str) -> DataFrame:
    """Append click lines whose user is not flagged in the (static)
    blocklist; exactly-once through the file sink's checkpoint."""
    use_utc(spark)
    clicks = read_stream(spark, sources, "queue_messages").where(
        ~F.col(END_MARKER) & (F.col("topic") == "user_clicks") & F.col("value").isNotNull())
    flagged = (blocklist.where(F.col("flag") == F.lit(True))
               .select(F.col("user_name").alias("_blocked")).distinct())
    kept = (clicks.withColumn("_user", click_user())
            .join(flagged, F.col("_user") == F.col("_blocked"), "left_anti")
            .select("msg_partition", "msg_offset", "value"))
    run_until_caught_up(kept.writeStream.format("parquet").outputMode("append")
                        .option("checkpointLocation", checkpoint).option("path", out))
    return spark.read.schema(kept.schema).parquet(out)


def blocklisted_click_stream(spark: SparkSession, folder: str) -> DataFrame:
    run = job_folder(spark, "blocklisted_click_stream")
    return run_blocklist_filter(spark, [table_path(folder, "queue_messages")],
                                read_table(spark, folder, "blocklist"), f"{run}/out",
                                f"{run}/checkpoint")


# ---------------------------------------------------------------- tick windows


def tick_window_sums(ticks: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Per key 10 s windows offset by 3 s, emitted once final (append)."""
    t = (ticks.withColumn("event_time", F.timestamp_millis("ts_ms"))
         .withWatermark("event_time", lateness))
    t = without_markers(t, "event_time")
    sums = (t.groupBy("tick_key",
                      F.window("event_time", "10 seconds", "10 seconds", "3 seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("tick_count"), F.sum("tick_value").alias("value_sum")))
    return sums.select("tick_key", F.col("w.start").alias("window_start"),
                       F.col("w.end").alias("window_end"), "tick_count", "value_sum")


def run_tick_windows(spark: SparkSession, sources: Sequence[str], out: str, checkpoint: str,
                     lateness: str = "10 minutes") -> DataFrame:
    use_utc(spark)
    sums = tick_window_sums(read_stream(spark, sources, "ticks"), lateness)
    run_until_caught_up(sums.writeStream.format("parquet").outputMode("append")
                        .option("checkpointLocation", checkpoint).option("path", out))
    return spark.read.schema(sums.schema).parquet(out)


# ---------------------------------------------------------------- reconciliation


RECON_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("pay_ts", T.TimestampType()),
    T.StructField("receipt_ts", T.TimestampType()),
    T.StructField("pay_channel", T.StringType()),
])


def reconciliation_stream(orders: DataFrame, receipts: DataFrame, before_s: int = 3,
                          after_s: int = 5, lateness: str = "1 hour") -> DataFrame:
    """Full outer interval join of payments and receipts on tx_id; unmatched
    sides are emitted once the watermark rules out a partner."""
    pays = (orders.where(F.col(END_MARKER)
                         | ((F.col("event_type") == "pay") & F.col("tx_id").isNotNull()
                            & (F.col("tx_id") != "") & F.col("ts_s").isNotNull()))
            .select(F.when(~F.col(END_MARKER), F.col("tx_id")).alias("p_tx"), "order_id",
                    F.timestamp_seconds("ts_s").alias("pay_ts"),
                    F.col(END_MARKER).alias("p_end"))
            .withWatermark("pay_ts", lateness))
    recs = (receipts.where(F.col(END_MARKER) | (F.col("tx_id").isNotNull()
                                                & F.col("ts_s").isNotNull()))
            .select(F.when(~F.col(END_MARKER), F.col("tx_id")).alias("r_tx"), "pay_channel",
                    F.timestamp_seconds("ts_s").alias("receipt_ts"),
                    F.col(END_MARKER).alias("r_end"))
            .withWatermark("receipt_ts", lateness))
    cond = F.expr(f"p_tx = r_tx AND receipt_ts >= pay_ts - INTERVAL {before_s} SECONDS "
                  f"AND receipt_ts <= pay_ts + INTERVAL {after_s} SECONDS")
    joined = pays.join(recs, cond, "full_outer")
    status = (F.when(F.col("pay_ts").isNotNull() & F.col("receipt_ts").isNotNull(), "matched")
              .when(F.col("pay_ts").isNotNull(), "no_receipt").otherwise("no_payment"))
    return (joined.where(~F.coalesce(F.col("p_end"), F.lit(False))
                         & ~F.coalesce(F.col("r_end"), F.lit(False)))
            .select(status.alias("status"), F.coalesce("p_tx", "r_tx").alias("tx_id"),
                    "order_id", "pay_ts", "receipt_ts", "pay_channel"))


def route_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Write each status of a micro-batch to its own output folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for status in ("matched", "no_receipt", "no_payment"):
                (batch.where(F.col("status") == status).write.mode("overwrite")
                 .parquet(f"{path}/{status}/{BATCH_ID}={batch_id}"))
        finally:
            batch.unpersist()
    return write


def run_reconciliation(spark: SparkSession, order_sources: Sequence[str],
                       receipt_sources: Sequence[str], out: str, checkpoint: str) -> DataFrame:
    use_utc(spark)
    rows = reconciliation_stream(read_stream(spark, order_sources, "order_log"),
                                 read_stream(spark, receipt_sources, "receipt_log"))
    run_until_caught_up(rows.writeStream.outputMode("append")
                        .option("checkpointLocation", checkpoint)
                        .foreachBatch(route_writer(out)))
    parts = [read_batches(spark, f"{out}/{s}", RECON_SCHEMA).select(*RECON_COLUMNS)
             for s in ("matched", "no_receipt", "no_payment")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------- enrichment


VERSION_SCHEMA = T.StructType([
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("content_ts", T.TimestampType()),
    T.StructField("digest", T.StringType()),
    T.StructField("line_count", T.LongType()),
])
ENTRY_SCHEMA = T.StructType([
    T.StructField("content_ts", T.TimestampType()),
    T.StructField("code", T.StringType()),
    T.StructField("country", T.StringType()),
])


def dictionary_version_writer(spark: SparkSession, state: str):
    """``foreachBatch`` function that records every dictionary version and
    parses only versions whose content changed.

    ``state/versions`` maps each version to the version whose content it
    repeats (itself when changed) with the content digest; ``state/entries``
    holds parsed entries of changed versions only.  The last digest of the
    previous batches is read back, so a restart never re-emits a version.
    """
    from pyspark.sql import Window

    def write(batch: DataFrame, batch_id: int) -> None:
        try:
            seen = read_batches(spark, f"{state}/versions", VERSION_SCHEMA).where(
                F.col(BATCH_ID) < batch_id)
            last = seen.orderBy(F.desc("snapshot_ts")).select("digest", "content_ts").limit(1)
            prior = last.collect()
        except AnalysisException as error:
            if not no_state_yet(error):
                raise
            prior = []
        prev_digest = prior[0]["digest"] if prior else None
        prev_content = prior[0]["content_ts"] if prior else None
        digests = dct.version_digests(batch.where(~F.col(END_MARKER)))
        w = Window.orderBy("snapshot_ts")
        prev = F.lag("digest").over(w)
        if prev_digest is not None:
            prev = F.coalesce(prev, F.lit(prev_digest))
        marked = digests.withColumn("_changed", prev.isNull() | (prev != F.col("digest")))
        carried = F.max(F.when(F.col("_changed"), F.col("snapshot_ts"))).over(
            w.rowsBetween(Window.unboundedPreceding, 0))
        if prev_content is not None:
            carried = F.coalesce(carried, F.lit(prev_content))
        versions = marked.withColumn("content_ts", carried)
        versions.persist()
        try:
            (versions.select(*[f.name for f in VERSION_SCHEMA.fields]).write.mode("overwrite")
             .parquet(f"{state}/versions/{BATCH_ID}={batch_id}"))
            changed = versions.where("_changed").select("snapshot_ts")
            entries = dct.snapshot_entries(batch.join(changed, "snapshot_ts"))
            (entries.select(F.col("snapshot_ts").alias("content_ts"), "code", "country")
             .write.mode("overwrite").parquet(f"{state}/entries/{BATCH_ID}={batch_id}"))
        finally:
            versions.unpersist()

    return write


def run_dictionary_watch(spark: SparkSession, sources: Sequence[str], run: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch dictionary files; return the versions whose content changed
    (snapshot_ts, line_count), remembered across restarts of ``run``."""
    use_utc(spark)
    state = f"{run}/dictionary"
    run_until_caught_up(read_stream(spark, sources, "country_dict", max_files_per_trigger)
                        .writeStream
                        .option("checkpointLocation", f"{run}/dict_ckpt")
                        .foreachBatch(dictionary_version_writer(spark, state)))
    versions = read_batches(spark, f"{state}/versions", VERSION_SCHEMA)
    return (versions.where(F.col("snapshot_ts") == F.col("content_ts"))
            .select("snapshot_ts", "line_count"))


def dictionary_change_detection(spark: SparkSession, folder: str) -> DataFrame:
    return run_dictionary_watch(spark, [table_path(folder, "country_dict")],
                                job_folder(spark, "dictionary_change_detection"))


def dictionary_entries(spark: SparkSession, state: str) -> DataFrame:
    """Entries of every recorded version (repeated versions share content)."""
    versions = read_batches(spark, f"{state}/versions", VERSION_SCHEMA).select(
        "snapshot_ts", "content_ts")
    entries = read_batches(spark, f"{state}/entries", ENTRY_SCHEMA).drop(BATCH_ID)
    return versions.join(entries, "content_ts").select("snapshot_ts", "code", "country")


def code_lookup_writer(spark: SparkSession, state: str, out: str, ttl: str | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        enriched = as_of_lookup(batch, dictionary_entries(spark, state), ttl)
        (enriched.select("msg_partition", "msg_offset", "msg_ts", "code", "country",
                         "dict_version")
         .write.mode("overwrite").parquet(f"{out}/{BATCH_ID}={batch_id}"))
    return write


ENRICHED_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("code", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("dict_version", T.TimestampType()),
])


def run_code_enrichment(spark: SparkSession, dict_sources: Sequence[str],
                        message_sources: Sequence[str], run: str, ttl: str | None = None) -> DataFrame:
    """Watch the dictionary folder for new versions, then enrich the code
    topic stream against the versions seen so far (as-of message time).

    With ``ttl`` an entry serves messages only for that long after the version
    that wrote it."""
    use_utc(spark)
    state = f"{run}/dictionary"
    dict_stream = read_stream(spark, dict_sources, "country_dict")
    run_until_caught_up(dict_stream.writeStream.option("checkpointLocation", f"{run}/dict_ckpt")
                        .foreachBatch(dictionary_version_writer(spark, state)))
    messages = (read_stream(spark, message_sources, "queue_messages")
                .where(~F.col(END_MARKER) & (F.col("topic") == CODE_TOPIC))
                .select("msg_partition", "msg_offset", "msg_ts", F.col("value").alias("code")))
    run_until_caught_up(messages.writeStream.option("checkpointLocation", f"{run}/msg_ckpt")
                        .foreachBatch(code_lookup_writer(spark, state, f"{run}/out", ttl)))
    return read_batches(spark, f"{run}/out", ENRICHED_SCHEMA).drop(BATCH_ID)


def country_code_stream_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    run = job_folder(spark, "country_code_stream_enrichment")
    return run_code_enrichment(spark, [table_path(folder, "country_dict")],
                               [table_path(folder, "queue_messages")], run)


def country_code_expiring_stream(spark: SparkSession, folder: str, ttl: str = "3 days") -> DataFrame:
    run = job_folder(spark, "country_code_expiring_stream")
    return run_code_enrichment(spark, [table_path(folder, "country_dict")],
                               [table_path(folder, "queue_messages")], run, ttl).drop("msg_ts")


# ---------------------------------------------------------------- topic ingest


def run_topic_ingest(spark: SparkSession, sources: Sequence[str], positions: DataFrame,
                     topic: str, out: str, checkpoint: str) -> DataFrame:
    """Land a topic's records from the stored group positions onward; the
    checkpoint makes a restart continue without loss or repeats."""
    use_utc(spark)
    messages = read_stream(spark, sources, "queue_messages").where(~F.col(END_MARKER))
    records = records_from_positions(messages, positions, topic)
    run_until_caught_up(records.writeStream.format("parquet").outputMode("append")
                        .option("checkpointLocation", checkpoint).option("path", out))
    return spark.read.schema(records.schema).parquet(out)


def queue_topic_ingest(spark: SparkSession, folder: str, topic: str = "words") -> DataFrame:
    run = job_folder(spark, "queue_topic_ingest")
    return run_topic_ingest(spark, [table_path(folder, "queue_messages")],
                            read_table(spark, folder, "offset_store"), topic, f"{run}/out",
                            f"{run}/checkpoint")


# ---------------------------------------------------------------- visitors


def unique_visitor_counts(events: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Exact distinct page-view users per hour from a behaviour stream.

    Users are deduplicated per hour within the watermark, then counted; an
    hour is emitted once the watermark passes its end (append mode).
    """
    pv = (events.where((F.col("behavior") == "pv") & F.col("ts_s").isNotNull()
                       | F.col(END_MARKER))
          .withColumn("event_time", F.timestamp_seconds("ts_s"))
          .withWatermark("event_time", lateness))
    pv = without_markers(pv, "event_time")
    firsts = (pv.withColumn("w", F.window("event_time", "1 hour"))
              .dropDuplicates(["user_id", "w"]))
    return (firsts.groupBy("w").agg(F.count(F.lit(1)).alias("uv_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "uv_count"))


def run_unique_visitors(spark: SparkSession, sources: Sequence[str], out: str,
                        checkpoint: str, lateness: str = "1 day") -> DataFrame:
    use_utc(spark)
    counts = unique_visitor_counts(read_stream(spark, sources, "user_behavior"), lateness)
    run_until_caught_up(counts.writeStream.format("parquet").outputMode("append")
                        .option("checkpointLocation", checkpoint).option("path", out))
    return spark.read.schema(counts.schema).parquet(out)


# ---------------------------------------------------------------- revised top-N


RANKING_SCHEMA = T.StructType([
    T.StructField("window_end", T.TimestampType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("item", T.StringType()),
    T.StructField("event_count", T.LongType()),
])
_WINDOW_COUNT_STATE = T.StructType([
    T.StructField("ws", T.LongType()),
    T.StructField("item", T.StringType()),
    T.StructField("event_count", T.LongType()),
])
_MAX_STATE = T.StructType([T.StructField("max_event_ms", T.LongType())])


def revised_top_n_writer(spark: SparkSession, run: str, n: int = 3, size_s: int = 60,
                         slide_s: int = 5, delay_s: int = 1, lateness_s: int = 3):
    """``foreachBatch`` function keeping top-``n`` rankings of sliding
    windows up to date as (late) activity messages arrive.

    Per batch: the watermark before each row is the largest event time of
    earlier arrivals (earlier batches, then earlier rows of this batch) minus
    ``delay_s``; a row counts in each of its windows still open for lateness;
    rows counted nowhere go to ``late/``.  Counts per (window, item) are
    added to the stored counts, and every window the batch changed is ranked
    again and written to ``rankings/`` as a revision.  All outputs are
    written per batch id, so a replayed batch replaces its own files.
    Micro-batches are taken to arrive in message order, as they do when the
    source delivers messages (or files) in the order they were produced.
    """
    from eventlens.functions.time import floor_to
    from eventlens.operators.lateness import with_watermark_trace
    from eventlens.operators.ranking import top_n
    from eventlens.plans.topics import parse_activities

    size, slide = size_s * 1000, slide_s * 1000

    def write(batch: DataFrame, batch_id: int) -> None:
        def earlier(name: str, schema: T.StructType) -> DataFrame:
            try:
                return read_batches(spark, f"{run}/{name}", schema).where(
                    F.col(BATCH_ID) < batch_id)
            except AnalysisException as error:
                if not no_state_yet(error):
                    raise
                return spark.createDataFrame(
                    [], T.StructType(schema.fields + [T.StructField(BATCH_ID, T.LongType())]))

        acts, _ = parse_activities(batch)
        acts = acts.withColumn("_t", F.unix_millis("event_time"))
        prev_max = earlier("max", _MAX_STATE).agg(F.max("max_event_ms")).first()[0]
        traced = with_watermark_trace(
            acts, F.col("_t"), [F.col("msg_ts"), F.col("msg_partition"), F.col("msg_offset")],
            F.floor(F.unix_seconds("msg_ts") / 3600), 0)
        seen = F.greatest(F.col("max_before_ms"), F.lit(prev_max).cast("long"))
        traced = traced.withColumn("watermark_ms", seen - delay_s * 1000)
        traced.persist()
        try:
            last = floor_to(F.col("_t"), slide)
            open_for = F.col("watermark_ms").isNull() | (
                F.col("watermark_ms") < F.col("_ws") + size - 1 + lateness_s * 1000)
            fanned = traced.withColumn(
                "_ws", F.explode(F.sequence(floor_to(F.col("_t") - size + slide, slide), last,
                                            F.lit(slide))))
            deltas = (fanned.where(open_for).groupBy(F.col("_ws").alias("ws"), "item")
                      .agg(F.count(F.lit(1)).alias("_delta")))
            late = traced.where(F.col("watermark_ms").isNotNull() & (
                F.col("watermark_ms") >= last + size - 1 + lateness_s * 1000))
            late.drop("_t", "max_before_ms").write.mode("overwrite").parquet(
                f"{run}/late/{BATCH_ID}={batch_id}")
            before = latest_rows(earlier("counts", _WINDOW_COUNT_STATE), ["ws", "item"])
            touched = deltas.select("ws").distinct()
            counts = (before.join(touched, "ws")
                      .join(deltas, ["ws", "item"], "full_outer")
                      .select("ws", "item", (F.coalesce("event_count", F.lit(0))
                                             + F.coalesce("_delta", F.lit(0))).alias("event_count")))
            counts.persist()
            try:
                counts.write.mode("overwrite").parquet(f"{run}/counts/{BATCH_ID}={batch_id}")
                ranked = top_n(counts, ["ws"], [F.desc("event_count"), F.asc("item")], n)
                (ranked.select(F.timestamp_millis(F.col("ws") + size).alias("window_end"),
                               F.col("rank").cast("int"), "item", "event_count")
                 .write.mode("overwrite").parquet(f"{run}/rankings/{BATCH_ID}={batch_id}"))
            finally:
                counts.unpersist()
            (traced.agg(F.max("_t").alias("max_event_ms"))
             .select(F.greatest("max_event_ms", F.lit(prev_max).cast("long"))
                     .alias("max_event_ms"))
             .write.mode("overwrite").parquet(f"{run}/max/{BATCH_ID}={batch_id}"))
        finally:
            traced.unpersist()

    return write


def current_rankings(spark: SparkSession, run: str) -> DataFrame:
    """The latest revision of every window's ranking."""
    revisions = read_batches(spark, f"{run}/rankings", RANKING_SCHEMA)
    latest = revisions.groupBy("window_end").agg(F.max(BATCH_ID).alias("_latest"))
    return (revisions.join(latest, "window_end")
            .where(F.col(BATCH_ID) == F.col("_latest"))
            .select("window_end", "rank", "item", "event_count"))


def run_revised_top_n(spark: SparkSession, sources: Sequence[str], run: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Revised top-3 rankings of the activity topic, resumable from ``run``."""
    use_utc(spark)
    messages = read_stream(spark, sources, "queue_messages", max_files_per_trigger).where(
        ~F.col(END_MARKER) & (F.col("topic") == "activities"))
    run_until_caught_up(messages.writeStream.option("checkpointLocation", f"{run}/checkpoint")
                        .foreachBatch(revised_top_n_writer(spark, run)))
    return current_rankings(spark, run)


def hot_activity_top_n_late_stream(spark: SparkSession, folder: str) -> DataFrame:
    return run_revised_top_n(spark, [table_path(folder, "queue_messages")],
                             job_folder(spark, "hot_activity_top_n_late"))
