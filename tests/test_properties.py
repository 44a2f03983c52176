"""Properties: bucketing, salting and panes change how work is split, never
the answer."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators.joins import lookup
from eventlens.operators.scan import bucketed_prefix
from eventlens.operators.windows import sliding

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_st = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 200),
                             st.one_of(st.none(), st.integers(-50, 50))),
                   min_size=1, max_size=60)


@SETTINGS
@given(rows=rows_st, block=st.integers(1, 50), inclusive=st.booleans())
def test_bucketed_prefix_equals_plain_window(spark, rows, block, inclusive):
    df = spark.createDataFrame([(k, t, i, v) for i, (k, t, v) in enumerate(rows)],
                               "k string, t long, seq long, v long")
    specs = {"s": ("sum", F.col("v")), "mn": ("min", F.col("v")), "mx": ("max", F.col("v")),
             "n": ("count", F.lit(1))}
    got = bucketed_prefix(df, ["k"], F.floor(F.col("t") / block),
                          [F.col("t"), F.col("seq")], specs, inclusive)
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy("k").orderBy("t", "seq").rowsBetween(Window.unboundedPreceding, end)
    want = df.select("seq", F.sum("v").over(w).alias("s"), F.min("v").over(w).alias("mn"),
                     F.max("v").over(w).alias("mx"), F.count(F.lit(1)).over(w).alias("n"))
    assert sorted(tuple(r) for r in got.select("seq", "s", "mn", "mx", "n").collect()) == \
        sorted(tuple(r) for r in want.collect())


@SETTINGS
@given(codes=st.lists(st.sampled_from(["AM", "CN", "US", "xx", ""]), min_size=1, max_size=40),
       salts=st.integers(1, 6))
def test_lookup_equals_a_plain_join(spark, codes, salts):
    events = spark.createDataFrame([(i, c) for i, c in enumerate(codes)], "id long, code string")
    dim = spark.createDataFrame([("AM", "Armenia"), ("CN", "China"), ("US", "States")],
                                "code string, country string")
    a = events.join(dim, "code", "left").select("id", "code", "country").collect()
    b = lookup(events, dim, ["code"], salts=salts).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


@SETTINGS
@given(times=st.lists(st.integers(0, 120_000), min_size=1, max_size=40),
       size_slide=st.sampled_from([(10_000, 5_000), (30_000, 10_000), (20_000, 20_000),
                                   (100_000, 5_000)]))
def test_panes_equal_spark_sliding_window(spark, times, size_slide):
    size, slide = size_slide
    df = spark.createDataFrame([("k" if t % 3 else None, t, t % 7 if t % 5 else None)
                                for t in times], "k string, ts_ms long, v long")
    got = sliding(df, F.col("ts_ms"), size, slide, ["k"],
                  {"n": ("count", F.lit(1)), "s": ("sum", F.col("v"))})
    want = (df.groupBy("k", F.window(F.timestamp_millis("ts_ms"), f"{size // 1000} seconds",
                                     f"{slide // 1000} seconds").alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"))
            .select("k", F.col("w.start").alias("window_start"), "n", "s"))
    def key(row):
        return tuple((v is None, v if v is not None else 0) for v in row)

    assert sorted((tuple(r) for r in got.select("k", "window_start", "n", "s").collect()),
                  key=key) == sorted((tuple(r) for r in want.collect()), key=key)


def test_counts_with_totals_in_one_pass(spark, small_dir):
    from eventlens.plans import marketing

    one = marketing.promotion_counts_with_totals(spark, small_dir)
    two = marketing.channel_promotion_counts(spark, small_dir).unionByName(
        marketing.marketing_totals(spark, small_dir))
    assert one.exceptAll(two).count() == 0
    assert two.exceptAll(one).count() == 0


def test_shuffled_dictionary_lookups_equal_broadcast_ones(spark, odd_dir):
    from eventlens.plans import enrichment
    from eventlens.sources import dictionary

    messages = enrichment.code_messages(spark, odd_dir)
    entries = dictionary.snapshot_entries(enrichment.country_dict(spark, odd_dir))
    for run in (enrichment.latest_lookup, enrichment.as_of_lookup):
        broadcast = sorted(map(repr, run(messages, entries).collect()))
        threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            shuffled = run(messages, entries)
            assert "Broadcast" not in shuffled._jdf.queryExecution().executedPlan().toString()
            assert sorted(map(repr, shuffled.collect())) == broadcast
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def _bursts_by_hand(rows, n, within):
    """Sequential reference: rows are (ts, kind) with kind 0 reset, 1 failure."""
    out, start, count, last = [], None, 0, None
    for t, kind in sorted(rows):
        inside = start is not None and t <= start + within
        if kind == 1 and inside:
            count, last = count + 1, t
        elif kind == 1:
            if start is not None and count >= n:
                out.append((start, last, count))
            start, count, last = t, 1, t
        elif inside:
            start, count, last = None, 0, None
    if start is not None and count >= n:
        out.append((start, last, count))
    return sorted(out)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 40), st.sampled_from([0, 1, 1, 1])),
                     min_size=1, max_size=50),
       chunk=st.integers(2, 9))
def test_failure_bursts_match_sequential_fold(spark, rows, chunk):
    from eventlens.operators.patterns import failure_bursts

    df = spark.createDataFrame([(1, t, k) for t, k in rows], "u long, t long, k int")
    got = failure_bursts(df, "u", "t", F.col("k") == 1, F.col("k") == 0, n=2, within=2,
                         bucket_size=chunk)
    assert sorted((r.first_ts, r.last_ts, r.fail_count) for r in got.collect()) == \
        _bursts_by_hand(rows, 2, 2)
