"""File and JDBC round trips, on rows built here."""

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from eventlens.plans.topics import read_text_buckets, write_text_buckets
from eventlens.sources.logs import read_event_log, split_rejects
from eventlens.sources.tables import USER_BEHAVIOR

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_csv_event_log_keeps_bad_lines_for_rejects(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "log.csv"), "w") as fh:
        fh.write("1,2,3,pv,100\n1,2,x,pv,100\nnot a line\n4,5,6,buy,200\n")
    df = read_event_log(spark, folder, USER_BEHAVIOR)
    valid, rejects = split_rejects(df, [("unparsed", F.col("_corrupt_record").isNotNull())])
    assert len(valid.collect()) == 2
    assert len(rejects.collect()) == 2


def test_text_buckets_round_trip_and_rerun(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="text-"), "out")
    rows = spark.createDataFrame([("2026030100", "a b"), ("2026030100", "c"),
                                  ("2026030101", "dé")], "bucket string, line string")
    write_text_buckets(rows, path)
    write_text_buckets(rows, path)
    back = read_text_buckets(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    folders = sorted(n for n in os.listdir(path) if n.startswith("bucket="))
    assert folders == ["bucket=2026030100", "bucket=2026030101"]


def test_queue_record_encoding(spark):
    from eventlens.sinks.kafka import as_records
    from eventlens.sources.queue import decode_records, starting_offsets_json

    rows = spark.createDataFrame([("CN", "China", 0, 5), (None, "no match", 1, 6)],
                                 "code string, country string, p int, o long")
    recs = as_records(rows, "code", "country", {"source_offset": "o"})
    assert recs.columns == ["key", "value", "headers"]
    assert {(r.key, r.value) for r in recs.collect()} == {("CN", "China"), (None, "no match")}
    raw = spark.createDataFrame(
        [("t", 0, 7, None, bytearray(b"k"), bytearray(b"v"))],
        "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    assert decode_records(raw).first().value == "v"
    assert starting_offsets_json({"words": {0: 13, 1: 4}}) == '{"words": {"0": 13, "1": 4}}'


def test_ingest_outputs_written_as_tables(spark, small_dir):
    from eventlens.plans import orders, traffic
    from eventlens.sources.logs import publish_split

    path = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "behavior")
    valid, rejects = traffic.split_behavior_log(traffic.behavior_log(spark, small_dir))
    publish_split(valid, rejects, path)
    back_valid = spark.read.parquet(f"{path}/valid")
    back_rejects = spark.read.parquet(f"{path}/rejects")
    total = spark.read.parquet(os.path.join(small_dir, "user_behavior.parquet")).count()
    assert back_valid.count() + back_rejects.count() == total
    assert back_rejects.where("reject_reason IS NULL").count() == 0

    routes = orders.reconcile(orders.payments(orders.order_log(spark, small_dir)),
                              orders.receipts(orders.receipt_log(spark, small_dir)))
    out = output_folder(orders.payment_reconciliation(spark, small_dir))
    for name, df in routes.items():
        assert spark.read.parquet(f"{out}/output={name}").count() == df.count()


def output_folder(written):
    """The folder above the outputs that a job wrote."""
    return os.path.dirname(os.path.dirname(written.inputFiles()[0].removeprefix("file://")))


def test_parsers_send_every_row_to_one_of_two_outputs(spark, odd_dir):
    from eventlens.plans import enrichment, orders, topics, traffic

    messages = spark.read.parquet(os.path.join(odd_dir, "queue_messages.parquet"))
    table = lambda name: spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).count()
    topic = lambda name: messages.where(messages.topic == name).count()
    for job, rows in [(traffic.behavior_log_ingest, table("user_behavior")),
                      (orders.order_log_ingest, table("order_log") + table("receipt_log")),
                      (topics.word_log_parse, topic("words")), (topics.activity_parse, topic("activities"))]:
        valid = job(spark, odd_dir)
        rejects = spark.read.parquet(f"{output_folder(valid)}/rejects")
        assert valid.count() + rejects.count() == rows
        assert rejects.where("reject_reason IS NULL").count() == 0

    tickets = spark.read.parquet(f"{output_folder(topics.ticket_report(spark, odd_dir))}/rejects")
    parsed, _ = topics.parse_tickets(topics.topic(spark, odd_dir, "tickets"))
    assert parsed.count() + tickets.count() == topic("tickets")
    lines = spark.read.parquet(f"{output_folder(enrichment.dictionary_snapshot_parse(spark, odd_dir))}/rejects")
    assert lines.count() == lines.where("size(split(rtrim(coalesce(line, '')), ' ')) < 3").count()


def test_routed_jobs_write_an_output_for_each_route(spark, small_dir):
    from eventlens.plans import enrichment, orders, ticks

    for job, column, outputs in [
            (orders.order_pay_timeout, "result", {"paid": ["paid"], "timeout": ["timeout"]}),
            (enrichment.country_code_side_route, "route", {"main": ["main"], "side": ["side"]}),
            (ticks.tick_lateness_classes, "status", {"kept": ["on_time", "late_accepted"], "late": ["dropped"]})]:
        rows = job(spark, small_dir)
        for output, values in outputs.items():
            written = spark.read.parquet(f"{output_folder(rows)}/output={output}")
            assert written.count() == rows.where(rows[column].isin(values)).count() > 0


def test_values_ending_in_a_line_break_are_rejected(spark):
    from eventlens.plans.topics import parse_activities, parse_word_log

    columns = "msg_partition int, msg_offset long, msg_ts timestamp, value string"
    for parse, value in [(parse_word_log, "a b\t2026-03-01 01:02:03"), (parse_activities, "a|2026/03/01 01:02:03")]:
        good, bad = parse(spark.createDataFrame([(0, 0, None, value), (0, 1, None, value + "\n")], columns))
        assert [r.msg_offset for r in good.collect()] == [0]
        assert [r.msg_offset for r in bad.collect()] == [1]


def test_ingest_time_windows_cover_all_messages(spark, small_dir):
    from eventlens.plans import topics

    counts = topics.ingest_time_stamping(spark, small_dir)
    total = spark.read.parquet(os.path.join(small_dir, "queue_messages.parquet")).count()
    assert sum(r.message_count for r in counts.collect()) == total
    assert counts.where("window_end <= window_start").count() == 0


def test_missing_dictionary_lines_are_rejects(spark):
    from eventlens.sources.dictionary import parse_lines

    entries, rejects = parse_lines(spark.createDataFrame([("AB Foo Bar",), ("",), (None,)], "line string"))
    assert [(r.code, r.country) for r in entries.collect()] == [("AB", "Foo-Bar")]
    assert rejects.count() == 2
