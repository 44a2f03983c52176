"""Reject summary laws, SQL label functions and observed counters."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from eventlens.plans import orders, people, quality, topics, traffic
from oracle import duck


def test_rejects_plus_valid_equal_inputs(spark, odd_dir):
    summary: dict[str, int] = {}
    for r in quality.ingest_reject_summary(spark, odd_dir).collect():
        summary[r.source] = summary.get(r.source, 0) + r.rejected_rows
    con = duck(odd_dir)
    n = {t: con.sql(f"SELECT count(*) FROM {t}").fetchall()[0][0]
         for t in ("user_behavior", "order_log", "receipt_log")}
    valid_behavior = traffic.behavior_log_ingest(spark, odd_dir).count()
    assert valid_behavior + summary.get("user_behavior", 0) == n["user_behavior"]
    clean = orders.order_log_ingest(spark, odd_dir).count()
    assert clean + summary.get("order_log", 0) + summary.get("receipt_log", 0) == \
        n["order_log"] + n["receipt_log"]
    words = topics.topic(spark, odd_dir, "words").count()
    assert topics.word_log_parse(spark, odd_dir).count() + summary.get("words", 0) == words
    unusable = con.sql("SELECT count(*) FROM country_dict "
                       "WHERE len(string_split(rtrim(coalesce(line, ''), ' '), ' ')) < 3").fetchall()[0][0]
    assert summary.get("country_dict", 0) == unusable


def test_label_functions_in_sql(spark):
    people.register_label_functions(spark)
    row = spark.sql("SELECT name_label('Ann') AS n, ip_label(NULL) AS i").first()
    assert (row.n, row.i) == ("name:Ann", None)


def test_observed_token_totals(spark):
    # Made-up word messages for the test.
    df = spark.createDataFrame([("a b c\t2026-03-01 01:00:00",), ("d e f",), (None,)],
                               "value string")
    obs = Observation("tokens")
    out = df.observe(obs, F.count(F.col("value")).alias("messages"))
    topics.observe_token_totals(out).collect()
    assert obs.get["messages"] == 2
