"""Data-quality report over the parsers' reject outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import utc_date, utc_date_of_seconds
from eventlens.plans import enrichment, orders, topics, traffic
from eventlens.sources.dictionary import parse_lines


def ingest_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per source, reason and UTC day of the row's time (null
    when the row has no usable time), over the behaviour-log, order-log,
    word-log, activity, ticket and dictionary parsers.

    Each parser sends every input row to exactly one of its valid and reject
    outputs, so the counts here plus the valid rows equal the inputs.
    """
    _, behavior = traffic.split_behavior_log(traffic.behavior_log(spark, folder))
    _, order_rows = orders.split_order_logs(orders.order_log(spark, folder),
                                            orders.receipt_log(spark, folder))
    _, words = topics.parse_word_log(topics.topic(spark, folder, "words"))
    _, acts = topics.parse_activities(topics.topic(spark, folder, "activities"))
    _, tickets = topics.parse_tickets(topics.topic(spark, folder, "tickets"))
    _, lines = parse_lines(enrichment.country_dict(spark, folder))
    parts = [
        behavior.select(F.lit("user_behavior").alias("source"), "reject_reason",
                        utc_date_of_seconds("ts_s").alias("reject_date")),
        order_rows.select(F.concat(F.col("source"), F.lit("_log")).alias("source"),
                          "reject_reason", utc_date_of_seconds("ts_s").alias("reject_date")),
        words.select(F.lit("words").alias("source"), "reject_reason",
                     utc_date("msg_ts").alias("reject_date")),
        acts.select(F.lit("activities").alias("source"), "reject_reason",
                    utc_date("msg_ts").alias("reject_date")),
        tickets.select(F.lit("tickets").alias("source"), "reject_reason",
                       utc_date("msg_ts").alias("reject_date")),
        lines.select(F.lit("country_dict").alias("source"), "reject_reason",
                     utc_date("snapshot_ts").alias("reject_date")),
    ]
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    return unioned.groupBy("source", "reject_reason", "reject_date").agg(
        F.count(F.lit(1)).alias("rejected_rows"))
