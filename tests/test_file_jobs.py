"""File jobs keep what earlier runs wrote and read only the table they are given."""

import pytest
from pyspark.errors import AnalysisException

from eventlens.functions.network import ip_number
from eventlens.plans.topics import read_text_buckets, write_text_buckets
from eventlens.streaming.archive import text_export
from eventlens.streaming.plumbing import as_glob, no_state_yet, run_until_caught_up


def lines(spark, path):
    return sorted(tuple(r) for r in read_text_buckets(spark, path).collect())


def test_hourly_runs_both_survive_and_a_rerun_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "archive")
    hour = lambda name: spark.createDataFrame([(name, f"line of {name}")], "bucket string, line string")
    for run in ("00", "01", "01"):
        write_text_buckets(hour(f"20260301{run}"), path, run)
    assert lines(spark, path) == [("2026030100", "line of 2026030100"), ("2026030101", "line of 2026030101")]


@pytest.mark.parametrize("name", ["user", "user.parquet"])
def test_a_stream_ignores_sibling_folders(spark, tmp_path, name):
    spark.range(3).write.parquet(str(tmp_path / name))
    spark.range(5).write.parquet(str(tmp_path / f"{name}_old"))
    stream = spark.readStream.schema("id long").parquet(as_glob(str(tmp_path / name)))
    query = stream.writeStream.format("memory").queryName("siblings").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("siblings").count() == 3


def test_only_a_missing_path_counts_as_no_state(spark, tmp_path):
    with pytest.raises(AnalysisException) as missing:
        spark.read.schema("id long").parquet(str(tmp_path / "none"))
    with pytest.raises(AnalysisException) as other:
        spark.sql("SELECT nothing_like_this")
    assert no_state_yet(missing.value) and not no_state_yet(other.value)


def test_ip_parts_of_any_length(spark):
    row = spark.createDataFrame([("0.0.0.0000000000000000000256",)], "ip string").select(ip_number("ip")).first()
    assert row[0] == 256


def test_text_files_stay_within_their_size(spark, tmp_path):
    rows = spark.range(3000).selectExpr("if(id % 10 = 0, 'b', 'a') AS bucket", "repeat(cast(id % 7 AS string), 90) AS line")
    write_text_buckets(rows, str(tmp_path / "out"), max_bytes=20_000)
    sizes = [f.stat().st_size for f in (tmp_path / "out").rglob("*.txt")]
    assert max(sizes) <= 20_000 and sum(sizes) == 3000 * 91 and len(sizes) < 40
    assert lines(spark, str(tmp_path / "out")) == sorted(tuple(r) for r in rows.collect())


def test_text_export_resumes_with_new_files(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    columns = ["'words' AS topic", "0 AS msg_partition", "id AS msg_offset", "timestamp'2026-03-01 00:00:00' AS msg_ts",
               "'' AS msg_key", "concat('line ', id) AS value"]
    for batch in range(2):
        spark.range(batch * 5, batch * 5 + 5).selectExpr(*columns).write.mode("append").parquet(source)
        run_until_caught_up(text_export(spark, [source], "words", out, str(tmp_path / "checkpoint")))
    assert lines(spark, out) == [("2026-03-01-08", f"line {i}") for i in range(10)]
    assert sorted(p.name for p in (tmp_path / "out").rglob("run=*")) == ["run=0", "run=1"]
