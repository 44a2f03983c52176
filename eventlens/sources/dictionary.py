"""Versioned country-code dictionary: parsing, change detection and
validity intervals.

A dictionary version is every line published with one ``snapshot_ts``.  A
line ``CODE PART1 PART2`` maps ``CODE`` to ``PART1-PART2``; lines with fewer
than three space-separated fields are rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.text import split_fields


def parse_lines(lines: DataFrame, text: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split dictionary lines into entries (code, country) and rejects."""
    fields = split_fields(F.col(text), " ")
    with_fields = lines.withColumn("_fields", fields)
    ok = F.coalesce(F.size("_fields") >= 3, F.lit(False))
    entries = (with_fields.where(ok)
               .withColumn("code", F.col("_fields")[0])
               .withColumn("country", F.concat_ws("-", F.col("_fields")[1], F.col("_fields")[2]))
               .drop("_fields"))
    rejects = (with_fields.where(~ok).drop("_fields")
               .withColumn("reject_reason", F.lit("fewer than three fields")))
    return entries, rejects


def snapshot_entries(country_dict: DataFrame) -> DataFrame:
    """One row per (snapshot_ts, code); a code listed twice in a version takes
    the line with the larger line_no."""
    entries, _ = parse_lines(country_dict)
    return (entries.groupBy("snapshot_ts", "code")
            .agg(F.max_by("country", "line_no").alias("country")))


def latest_entries(entries: DataFrame) -> DataFrame:
    """Each code with its value from the newest version listing it."""
    return (entries.groupBy("code")
            .agg(F.max_by("country", "snapshot_ts").alias("country"),
                 F.max("snapshot_ts").alias("dict_version")))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Per code, the value in force from each listing version until the code's
    next listing version (open-ended for the last).  A code missing from a
    newer version keeps its older value."""
    w = Window.partitionBy("code").orderBy("snapshot_ts")
    return entries.withColumn("valid_to", F.lead("snapshot_ts").over(w)) \
        .withColumnRenamed("snapshot_ts", "valid_from")


def version_digests(country_dict: DataFrame) -> DataFrame:
    """Order-sensitive content digest and line count of every version.

    The digest adds up 64-bit hashes of (line_no, line), split into two
    32-bit halves so the sums cannot overflow.  It is a plain aggregate, so
    versions of any size are digested in parallel with map-side combining.
    """
    h = F.xxhash64("line_no", "line")
    return (country_dict.groupBy("snapshot_ts")
            .agg(F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))).alias("_d_low"),
                 F.sum(F.shiftrightunsigned(h, 32)).alias("_d_high"),
                 F.count(F.lit(1)).alias("line_count"))
            .withColumn("digest", F.concat_ws(":", "_d_low", "_d_high", "line_count"))
            .drop("_d_low", "_d_high"))


def changed_versions(digests: DataFrame, previous_digest: str | None = None) -> DataFrame:
    """Versions whose digest differs from the version before.

    ``previous_digest`` is the digest of the last version seen by an earlier
    run, so a restart does not emit that version's content again.
    """
    w = Window.orderBy("snapshot_ts")
    prev = F.lag("digest").over(w)
    if previous_digest is not None:
        prev = F.coalesce(prev, F.lit(previous_digest))
    return (digests.withColumn("_prev", prev)
            .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("digest")))
            .drop("_prev"))


def version_changes(country_dict: DataFrame) -> DataFrame:
    """Codes added, removed or changed between consecutive versions."""
    w = Window.orderBy("snapshot_ts")
    versions = (country_dict.select("snapshot_ts").distinct()
                .withColumn("prev_ts", F.lag("snapshot_ts").over(w))
                .withColumn("next_ts", F.lead("snapshot_ts").over(w)))
    entries = snapshot_entries(country_dict)
    old = (entries.join(versions.where(F.col("next_ts").isNotNull()), "snapshot_ts")
           .select(F.col("next_ts").alias("snapshot_ts"), "code",
                   F.col("country").alias("old_country")))
    new = (entries.join(versions.where(F.col("prev_ts").isNotNull()), "snapshot_ts")
           .select("snapshot_ts", "code", F.col("country").alias("new_country")))
    both = old.join(new, ["snapshot_ts", "code"], "full_outer")
    change = (F.when(F.col("old_country").isNull(), "added")
              .when(F.col("new_country").isNull(), "removed")
              .when(F.col("old_country") != F.col("new_country"), "changed"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select("snapshot_ts", "code", "change", "old_country", "new_country"))
