"""Sequence patterns over keyed, time-ordered events.

Patterns look back a bounded time (``within``), so a key's history does not
have to sit in one task.  Events are cut into time buckets per key and every
bucket also receives a halo: copies of the previous bucket's rows that lie
within the look-back of its start.  Window functions then run per (key,
bucket), which splits a hot key across many tasks while every row still sees
all neighbours that can matter.  Halo copies only serve as context and never
produce output rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_to
from eventlens.operators.scan import bucketed_prefix

HALO = "_is_halo"
TBUCKET = "_tbucket"


def with_halo(df: DataFrame, ts: str, bucket_size: int, halo: int) -> DataFrame:
    """Add ``_tbucket`` and ``_is_halo``; rows near a bucket's end are copied
    into the next bucket as context."""
    if halo > bucket_size:
        raise ValueError("the halo must not exceed the bucket size")
    own = df.withColumn(TBUCKET, floor_to(F.col(ts), bucket_size)).withColumn(HALO, F.lit(False))
    near_end = own.where(F.col(ts) - F.col(TBUCKET) >= bucket_size - halo)
    copies = near_end.withColumn(TBUCKET, F.col(TBUCKET) + bucket_size).withColumn(HALO, F.lit(True))
    return own.unionByName(copies)


def adjacent_pairs(df: DataFrame, key: str, ts: str, is_hit: Column, within: int,
                   bucket_size: int = 3600) -> DataFrame:
    """Neighbouring rows (per key, by ``ts``, non-hits first at equal times)
    that are both hits at most ``within`` apart.

    Returns key, ``first_ts``, ``second_ts`` (epoch values of ``ts``).
    """
    rows = with_halo(df.select(key, ts, is_hit.alias("_hit")), ts, bucket_size, within)
    w = Window.partitionBy(key, TBUCKET).orderBy(F.col(ts), F.col("_hit").cast("int"))
    prev = rows.withColumn("_prev_ts", F.lag(ts).over(w)).withColumn("_prev_hit", F.lag("_hit").over(w))
    return (prev.where(~F.col(HALO) & F.col("_hit") & F.col("_prev_hit")
                       & (F.col(ts) - F.col("_prev_ts") <= within))
            .select(key, F.col("_prev_ts").alias("first_ts"), F.col(ts).alias("second_ts")))


def consecutive_runs(df: DataFrame, key: str, ts: str, is_hit: Column, n: int, within: int,
                     bucket_size: int = 3600) -> DataFrame:
    """Every ``n`` consecutive rows (per key, non-hits first at equal times)
    that are all hits and span less than ``within``.

    Returns key, ``first_ts``, ``last_ts``.
    """
    rows = with_halo(df.select(key, ts, is_hit.alias("_hit")), ts, bucket_size, within)
    w = Window.partitionBy(key, TBUCKET).orderBy(F.col(ts), F.col("_hit").cast("int"))
    frame = w.rowsBetween(1 - n, 0)
    marked = (rows.withColumn("_hits", F.sum(F.col("_hit").cast("int")).over(frame))
              .withColumn("_first_ts", F.lag(ts, n - 1).over(w)))
    return (marked.where(~F.col(HALO) & (F.col("_hits") == n) & F.col("_first_ts").isNotNull()
                         & (F.col(ts) - F.col("_first_ts") < within))
            .select(key, F.col("_first_ts").alias("first_ts"), F.col(ts).alias("last_ts")))


_CHUNK_FOLD = """
aggregate(
  filter(events, e -> NOT e.halo OR (cand IS NOT NULL AND (e.ts > cand OR (e.ts = cand AND e.kind = 1)))),
  named_struct('s', CAST(NULL AS BIGINT), 'c', CAST(0 AS BIGINT), 'l', CAST(NULL AS BIGINT),
               'out', CAST(array() AS ARRAY<STRUCT<f: BIGINT, l: BIGINT, c: BIGINT>>)),
  (acc, e) -> CASE
    WHEN e.kind = 1 AND acc.s IS NOT NULL AND e.ts <= acc.s + {within}
      THEN named_struct('s', acc.s, 'c', acc.c + e.n, 'l', e.ts, 'out', acc.out)
    WHEN e.kind = 1
      THEN named_struct('s', e.ts, 'c', e.n, 'l', e.ts, 'out',
             CASE WHEN acc.s IS NOT NULL AND acc.c >= {n}
                  THEN array_append(acc.out, named_struct('f', acc.s, 'l', acc.l, 'c', acc.c))
                  ELSE acc.out END)
    WHEN acc.s IS NOT NULL AND e.ts <= acc.s + {within}
      THEN named_struct('s', CAST(NULL AS BIGINT), 'c', CAST(0 AS BIGINT),
                        'l', CAST(NULL AS BIGINT), 'out', acc.out)
    ELSE acc END,
  acc -> named_struct(
    'out', CASE WHEN acc.s IS NOT NULL AND acc.s + {within} < chunk_end AND acc.c >= {n}
                THEN array_append(acc.out, named_struct('f', acc.s, 'l', acc.l, 'c', acc.c))
                ELSE acc.out END,
    'exit', CASE WHEN acc.s IS NOT NULL AND acc.s + {within} >= chunk_end THEN acc.s END))
"""

# Walks a key's chunks in order and keeps, per chunk, the entry state that the
# chosen run of the previous chunk handed over (none unless it was the chunk
# just before).
_CHOOSE_PATH = """
aggregate(
  array_sort(runs),
  named_struct('last_chunk', CAST(NULL AS BIGINT), 'last_exit', CAST(NULL AS BIGINT),
               'chosen', CAST(array() AS ARRAY<STRUCT<chunk: BIGINT, cand: BIGINT>>)),
  (acc, r) -> CASE
    WHEN acc.last_chunk IS NOT NULL AND r.chunk = acc.last_chunk THEN acc
    WHEN r.cand <=> (CASE WHEN acc.last_chunk = r.chunk - {chunk} THEN acc.last_exit END)
      THEN named_struct('last_chunk', r.chunk, 'last_exit', r.exit,
                        'chosen', array_append(acc.chosen,
                                               named_struct('chunk', r.chunk, 'cand', r.cand)))
    ELSE acc END,
  acc -> acc.chosen)
"""


def failure_bursts(df: DataFrame, key: str, ts: str, is_fail: Column, is_reset: Column,
                   n: int = 2, within: int = 2, bucket_size: int = 3600) -> DataFrame:
    """Bursts of at least ``n`` failures inside ``[t0, t0 + within]``.

    The first failure outside an open burst opens one; a reset inside it
    cancels it.  Rows of other kinds are ignored, and so are rows without a
    key or time.  Rows of one kind and second are counted first, so a chunk has
    at most two entries a second.  Rows with no other failure within ``within``
    change no burst; they are left out before the rest is gathered, except at
    the edges of a chunk, where its neighbour's rows are not in sight.

    Where a burst starts depends on all earlier failures of a key, so the
    rows are cut into chunks of ``bucket_size`` per key and each chunk is
    folded (JVM-side ``aggregate``) once per possible state at its start: no
    open burst, or a burst opened by one of the failures in the last
    ``within`` of the previous chunk (those rows reach the chunk as a halo).
    A chunk emits the bursts that close inside it and hands an open one to
    the next chunk.  A final pass per key follows the hand-overs from chunk
    to chunk; it holds one small row per chunk and start state, so it grows
    with the key's time span, not with its number of rows.

    Returns key, ``first_ts``, ``last_ts``, ``fail_count``.
    """
    rel = (df.where((is_fail | is_reset) & F.col(key).isNotNull() & F.col(ts).isNotNull())
           .groupBy(key, ts, F.when(is_reset, 0).otherwise(1).alias("_kind"))
           .agg(F.count(F.lit(1)).alias("_n")))
    rows = with_halo(rel, ts, bucket_size, within)
    fails = F.when(F.col("_kind") == 1, F.col("_n")).otherwise(0)
    around = Window.partitionBy(key, TBUCKET).orderBy(ts).rangeBetween(-within, within)
    at_edge = F.col(HALO) | (F.col(ts) >= F.col(TBUCKET) + bucket_size - within)
    close = (rows.withColumn("_around", F.sum(fails).over(around))
             .where(at_edge | (F.col("_around") > fails) | (fails >= n)))
    chunks = (close.groupBy(key, F.col(TBUCKET).alias("chunk"))
              .agg(F.array_sort(F.collect_list(F.struct(
                  F.col(ts).alias("ts"), F.col("_kind").alias("kind"),
                  F.col(HALO).alias("halo"), F.col("_n").alias("n")))).alias("events")))
    starts = F.array_union(
        F.array(F.lit(None).cast("long")),
        F.array_distinct(F.transform(
            F.filter("events", lambda e: e["halo"] & (e["kind"] == 1)), lambda e: e["ts"])))
    runs = (chunks.withColumn("cand", F.explode(starts))
            .withColumn("chunk_end", F.col("chunk") + bucket_size)
            .withColumn("_run", F.expr(_CHUNK_FOLD.format(n=n, within=within)))
            .select(key, "chunk", "cand", F.col("_run.exit").alias("exit"),
                    F.col("_run.out").alias("out")))
    path = (runs.groupBy(key)
            .agg(F.collect_list(F.struct("chunk", "cand", "exit")).alias("runs"))
            .select(key, F.explode(F.expr(_CHOOSE_PATH.format(chunk=bucket_size))).alias("_p"))
            .select(key, F.struct("_p.chunk", "_p.cand").alias("_run")))
    # A struct is never null, so the join adds no filter to one of its sides and both share their shuffles.
    chosen = runs.withColumn("_run", F.struct("chunk", "cand")).join(path, [key, "_run"], "left_semi")
    bursts = chosen.select(key, F.explode("out").alias("_b"))
    return bursts.select(key, F.col("_b.f").alias("first_ts"), F.col("_b.l").alias("last_ts"),
                         F.col("_b.c").alias("fail_count"))


def capped_sequence(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    bucket: Column, cap: int) -> DataFrame:
    """Number rows per key in ``order`` and mark them against a cap.

    Rows 1..cap are ``accepted``, row cap+1 is ``warning``, later rows are
    ``dropped``.  The numbering is a bucketed running count, so one hot key
    is spread over its buckets.  Adds ``seq_no`` and ``status``.
    """
    numbered = bucketed_prefix(df, keys, bucket, order, {"seq_no": ("count", F.lit(1))})
    return numbered.withColumn(
        "status",
        F.when(F.col("seq_no") <= cap, "accepted")
        .when(F.col("seq_no") == cap + 1, "warning")
        .otherwise("dropped"))
