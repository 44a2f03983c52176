"""Streaming jobs: batch equals stream, and a stop and restart from the
checkpoint neither loses nor repeats rows."""

import os
import tempfile

import pyarrow.parquet as pq

from eventlens.plans import topics, traffic
from eventlens.sources.tables import read_table
from eventlens.streaming import jobs
from oracle import assert_same


def _split_table(src: str, dest: str, parts: int) -> list[str]:
    """Write ``parts`` files holding the rows of ``src`` in order."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_page_views_resume_after_stop(spark, small_dir):
    run = tempfile.mkdtemp(prefix="pv-stream-")
    feed = os.path.join(run, "feed")
    staged = os.path.join(run, "staged")
    os.makedirs(feed)
    os.makedirs(staged)
    parts = _split_table(os.path.join(small_dir, "user_behavior.parquet"), staged, 3)
    for p in parts[:2]:
        os.rename(p, os.path.join(feed, os.path.basename(p)))
    jobs.run_page_views(spark, [feed], f"{run}/out", f"{run}/ckpt")
    os.rename(parts[2], os.path.join(feed, os.path.basename(parts[2])))
    final = jobs.run_page_views(spark, [feed], f"{run}/out", f"{run}/ckpt")
    assert_same(final, traffic.HOURLY_PAGE_VIEWS_SQL, small_dir)


def test_blocklist_stream_no_repeats_after_restart(spark, small_dir):
    run = tempfile.mkdtemp(prefix="bl-stream-")
    feed = os.path.join(run, "feed")
    staged = os.path.join(run, "staged")
    os.makedirs(feed)
    os.makedirs(staged)
    parts = _split_table(os.path.join(small_dir, "queue_messages.parquet"), staged, 2)
    os.rename(parts[0], os.path.join(feed, os.path.basename(parts[0])))
    blocklist = read_table(spark, small_dir, "blocklist")
    jobs.run_blocklist_filter(spark, [feed], blocklist, f"{run}/out", f"{run}/ckpt")
    jobs.run_blocklist_filter(spark, [feed], blocklist, f"{run}/out", f"{run}/ckpt")
    os.rename(parts[1], os.path.join(feed, os.path.basename(parts[1])))
    final = jobs.run_blocklist_filter(spark, [feed], blocklist, f"{run}/out", f"{run}/ckpt")
    assert_same(final, topics.BLOCKLISTED_CLICK_FILTER_SQL, small_dir)


def test_code_enrichment_stream_equals_as_of_lookup(spark, small_dir):
    from eventlens.plans import enrichment

    out = jobs.country_code_stream_enrichment(spark, small_dir)
    assert_same(out, enrichment.COUNTRY_CODE_TEMPORAL_LOOKUP_SQL, small_dir)


def test_unique_visitors_stream(spark, small_dir):
    from pyspark.sql import types as T

    from eventlens.sources.tables import USER_BEHAVIOR

    run = tempfile.mkdtemp(prefix="uv-stream-")
    marker = os.path.join(run, "marker")
    # A made-up end-of-input row far in the future closes the last hours.
    schema = T.StructType(USER_BEHAVIOR.fields + [T.StructField("end_marker", T.BooleanType())])
    spark.createDataFrame([(None, None, None, None, 4_102_444_800, True)], schema) \
        .write.parquet(marker)
    out = jobs.run_unique_visitors(spark, [os.path.join(small_dir, "user_behavior.parquet"),
                                           marker], f"{run}/out", f"{run}/ckpt")
    assert_same(out, traffic.HOURLY_UNIQUE_VISITORS_SQL, small_dir)


def test_revised_top_n_stream_ends_at_batch_rankings(spark, small_dir):
    run = tempfile.mkdtemp(prefix="topn-stream-")
    feed = os.path.join(run, "feed")
    os.makedirs(feed)
    import pyarrow.compute as pc

    table = pq.read_table(os.path.join(small_dir, "queue_messages.parquet"))
    table = table.filter(pc.equal(table["topic"], "activities")).sort_by("msg_ts")
    third = table.num_rows // 3
    for i in range(3):
        path = os.path.join(feed, f"part-{i}.parquet")
        pq.write_table(table.slice(i * third, third if i < 2 else None), path)
        # Files land one after another; the file source orders them by time.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out = jobs.run_revised_top_n(spark, [feed], f"{run}/job", max_files_per_trigger=1)
    assert_same(out, topics.HOT_ACTIVITY_TOP_N_LATE_SQL, small_dir)
    revisions = spark.read.parquet(f"{run}/job/rankings")
    assert revisions.select("batch_id").distinct().count() == 3


def test_dictionary_watch_remembers_digest_across_restarts(spark, small_dir):
    from eventlens.plans import enrichment

    run = tempfile.mkdtemp(prefix="dict-watch-")
    feed = os.path.join(run, "feed")
    os.makedirs(feed)
    table = pq.read_table(os.path.join(small_dir, "country_dict.parquet")).sort_by(
        [("snapshot_ts", "ascending"), ("line_no", "ascending")])
    stamps = sorted(set(table["snapshot_ts"].to_pylist()))
    for i, stamp in enumerate(stamps):
        import pyarrow.compute as pc

        part = table.filter(pc.equal(table["snapshot_ts"], stamp))
        path = os.path.join(feed, f"v{i:03d}.parquet")
        pq.write_table(part, path)
        # Versions land one after another; the file source orders them by time.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        if i in (len(stamps) // 2, len(stamps) - 1):
            changed = jobs.run_dictionary_watch(spark, [feed], f"{run}/job", 1)
    assert_same(changed, enrichment.DICTIONARY_CHANGE_DETECTION_SQL, small_dir)
    batches = spark.read.parquet(f"{run}/job/dictionary/versions").select("batch_id")
    assert batches.distinct().count() == len(stamps)
