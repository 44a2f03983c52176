"""Quality, mixing, sharding, url rules, web archives and licenses."""

import hashlib
import math
import os
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

import corpus_pipeline
from eventlens.llm import licenses, mixing, quality, sharding, url_filter, warc
from eventlens.llm.common import read


def test_quality_on_held_out_documents(spark):
    """Also in a session where a metric was observed before, and for toxic texts of each language."""
    metric = Observation()
    spark.range(5).observe(metric, F.count("*").alias("rows")).collect()
    assert metric.get["rows"] == 5
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = read(spark, tables, "documents", "doc_id", "text", "source", "lang")
    labels = read(spark, tables, "labels", "doc_id", "quality", "toxic")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    judged = quality.judge(docs, labels.where(~held_out)).select("row.doc_id", "row.lang", "kept").join(
        labels.where(held_out), "doc_id")
    rows = judged.withColumn("right", F.col("kept") == ((F.col("quality") == 1) & (F.col("toxic") == 0))).collect()
    share = lambda of: sum(r["right"] for r in of) / len(of)
    assert share([r for r in rows if (r["quality"], r["toxic"]) == (1, 0)]) > 0.97
    assert share([r for r in rows if (r["quality"], r["toxic"]) == (0, 0)]) > 0.9
    assert share([r for r in rows if r["toxic"]]) > 0.8
    # There are too few toxic Spanish labels to learn from, or to test by.
    toxic = {lang: share([r for r in rows if r["toxic"] and r["lang"] == lang]) for lang in ("en", "de", "fr")}
    assert min(toxic.values()) > 0.7, toxic


def test_quality_without_labels_keeps_texts_with_words(spark):
    docs = spark.createDataFrame([(1, "words", "a", None), (2, None, None, None), (3, "?!", "a", "b")],
                                 "doc_id long, text string, source string, lang string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r["row"]["doc_id"] for r in quality.judge(docs, none).where("kept").collect()] == [1]
    assert quality.judge(docs.limit(0), none).count() == 0


def test_mix_shows_every_row_and_small_sources_more(spark):
    rows = [(i, "one two three", "large", 0) for i in range(800)] + [(1000 + i, "one two", None, 0) for i in range(200)]
    rows += [(2000, None, "large", 0), (2000, None, "large", 0)]
    mixed = mixing.temperature_mix(spark.createDataFrame(rows, "doc_id long, text string, source string, tokens int"))
    shown = Counter(r["doc_id"] for r in mixed.select("row.doc_id").collect())
    assert all(shown[i] == 1 for i in range(800)) and shown[2000] == 2
    assert all(shown[i] == 2 for i in range(1000, 1200))


def test_mix_shows_a_short_text_beside_a_huge_one(spark):
    keys = [f"source {i}" for i in range(8)]  # the short block comes last in some of them
    sizes = spark.createDataFrame([(k, b, n) for k in keys for b, n in enumerate([2, 2_000_000])],
                                  "key string, block long, block_tokens long")
    weights = spark.createDataFrame([(k, 1.0, 2_000_002, 0.125) for k in keys],
                                    "key string, epochs double, tokens long, weight double")
    assert mixing.block_schedule(sizes, weights).count() == 16


def test_mix_keeps_to_a_budget_and_reaches_an_entropy(spark):
    sources = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "key string, tokens long")
    exponent = mixing.bisect_exponent(sources, entropy=1.2)
    weights = [r["weight"] for r in mixing.mix(sources, [exponent], None).collect()]
    assert 1.2 == pytest.approx(-sum(w * math.log2(w) for w in weights), abs=1e-3)
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.lit("s").alias("source"))
    assert abs(mixing.temperature_mix(docs, budget=500.0).count() - 250) <= 50


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(8000).withColumn("old", sharding.jump_shard(F.col("id"), 8)).withColumn(
        "new", sharding.jump_shard(F.col("id"), 9)).collect()
    assert all(r["new"] in (r["old"], 8) for r in keys)
    assert all(abs(n - 1000) < 150 for n in Counter(r["old"] for r in keys).values())
    assert abs(sum(r["new"] == 8 for r in keys) - 8000 / 9) < 150


def test_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i % 50 or None,) for i in range(500)], "doc_id long")
    slots = sharding.with_slots(sharding.shard_documents(rows), ["doc_id"], 16).groupBy("shard").agg(
        F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    assert all(r["slots"] == list(range(len(r["slots"]))) for r in slots)


def test_url_rules_and_links(spark):
    link = '<a href="http://bad.net/">x</a>'
    pages = [(1, "http://WWW.Example.com/en/1", ""), (2, "http://x.example.com/en/1", ""), (3, "http://x.com", ""),
             (4, None, None), (5, "no url", link), (6, "http://bad.net/es/1?q=://y", ""), (7, "http://friend.org/1", link),
             (8, "http://other.org/a#b", "<a href='/es'>"), (9, "http://net.org/es/", "")]
    found = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == {
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("x.example.com", "/en/1", "example.com/en/", "block"), 3: ("x.com", "", None, "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("bad.net", "/es/1", "net/es/", "block"),
        7: ("friend.org", "/1", None, "block"), 8: ("other.org", "/a", None, "allow"),
        9: ("net.org", "/es/", None, "allow")}


@pytest.mark.parametrize("range_bytes", [50, 700, 1 << 20])
def test_archives_round_trip(spark, tmp_path, range_bytes):
    large = "é" * 600
    pages = [(1, "http://a/ b", large), (2, None, large), (3, "u\r\nx: y", "small"), (4, "u", "small"), (5, "u", None),
             (None, "u", large), (6, "u", "\x1f\x8b\x08" * 300), (7, "u", "long " * 50_000)]
    folder = str(tmp_path / "archive")
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    if range_bytes < 1000:
        files = files.where("bytes < 20000")
    found = warc.read_archives(files, folder, range_bytes=range_bytes).collect()
    assert len(found) == files.agg(F.sum("records")).first()[0]
    by_id = {p[0]: p for p in pages}
    for r in found:
        data = (by_id[r["page_id"]][2] or "").encode()
        assert (r["url"], r["payload_bytes"], r["payload_digest"]) == (
            by_id[r["page_id"]][1], len(data), hashlib.sha1(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if r["page_id"] == 1 else ("response", None))
        assert r["payload"] == (None if r["page_id"] == 1 else data.decode())


def test_license_spans(spark):
    text = "É intro. LICENSED under the Apache   license, version 2.0! More. All rights reserved."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "All the rights"), (4, "")], "doc_id long, text string")
    found = {(r["doc_id"], r["license"]): text[r["start"]:r["end"]] for r in licenses.license_spans(docs).collect()}
    assert found == {(1, "Apache-2.0"): "LICENSED under the Apache   license, version 2.0",
                     (1, "rights-reserved"): "All rights reserved"}


def test_license_texts_and_headers(spark):
    texts = dict(t for t in licenses.known_templates() if len(t[1]) > 600)
    later = {name: texts[name][len(texts[name]) // 2:] for name in ("MIT", "BSD-2-Clause", "Apache-2.0")}
    gnu = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
           "General Public License as published by the Free Software Foundation; either version 2.1 of the License")
    sharing = "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."
    cases = [*texts.items(), *later.items(), ("LGPL-2.1", gnu), ("CC-BY-SA-4.0", sharing), ("MIT", texts["MIT"] * 2)]
    docs = spark.createDataFrame([(i, "Some words before. " + t) for i, (_, t) in enumerate(cases)], "doc_id long, text string")
    found = {i: [] for i in range(len(cases))}
    for r in licenses.license_spans(docs).collect():
        found[r["doc_id"]].append((r["license"], r["coverage"]))
    assert {i: {name for name, _ in f} for i, f in found.items()} == {i: {name} for i, (name, _) in enumerate(cases)}
    assert all(found[i] == [(name, 1.0)] for i, name in enumerate(texts))
    assert all(0.3 < found[len(texts) + i][0][1] < 0.7 for i in range(3)) and len(found[len(cases) - 1]) == 2


def test_short_notices_with_a_changed_word(spark):
    docs = spark.createDataFrame([(1, "Released under an MIT License"), (2, "Released by the press")], "doc_id long, text string")
    assert [(r["doc_id"], r["license"], r["coverage"]) for r in licenses.license_spans(docs).collect()] == [(1, "MIT", 0.8)]


def test_pipeline_stages_keep_the_columns(spark, odd_dir):
    docs = read(spark, odd_dir, "documents", "doc_id", "text", "lang", "source", "n_chars")
    result = corpus_pipeline.run(spark, odd_dir)
    assert result.columns == [*docs.columns, "shard"]
    assert 0 < result.select("doc_id").distinct().count() < docs.count()


@pytest.mark.parametrize("text, words", [("a b", 2), ("a b\n", 2), ("\n\ta b", 2), ("\n", 0), ("", 0), (None, 0)])
def test_words_beside_line_breaks(spark, text, words):
    frame = spark.createDataFrame([(text,)], "text string")
    assert frame.select(mixing.word_count(F.col("text"))).first()[0] == words


def test_slots_with_any_other_columns(spark):
    rows = [(i, i % 3, f"s{i}", i, -i) for i in range(50)]
    frame = spark.createDataFrame(rows, "doc_id long, shard int, start string, block int, place int")
    found = sharding.with_slots(frame, ["doc_id"]).collect()
    assert sorted((r["doc_id"], r["shard"], r["start"], r["block"], r["place"]) for r in found) == rows
    for shard in range(3):
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(sum(r[1] == shard for r in rows)))
