"""Country-code enrichment against a dictionary that is republished over time.

Messages of the ``country_codes`` topic carry a code; the dictionary maps
codes to countries.  The dictionary is small and bounded (one entry per code
and version), so lookups broadcast it after a size check and never shuffle
the message stream; a few very common codes therefore cost nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.text import split_fields
from eventlens.functions.time import floor_to
from eventlens.operators.joins import lookup
from eventlens.session import use_utc
from eventlens.sinks.files import delivered
from eventlens.sources import dictionary as dct
from eventlens.sources.logs import published
from eventlens.sources.tables import read_table

NO_MATCH = "no match"
CODE_TOPIC = "country_codes"


def country_dict(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "country_dict")


def code_messages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return (read_table(spark, folder, "queue_messages")
            .where(F.col("topic") == CODE_TOPIC)
            .select("msg_partition", "msg_offset", "msg_ts", F.col("value").alias("code")))


# ---------------------------------------------------------------- dictionary


def dictionary_snapshot_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Codes and countries of every dictionary version, written as a table;
    unusable lines go to a reject table with their reason."""
    lines = country_dict(spark, folder)
    _, rejects = dct.parse_lines(lines)
    return published(dct.snapshot_entries(lines), rejects, "dictionary_snapshot_parse")


_FIELDS = "string_split(regexp_replace(line, ' +$', ''), ' ')"
_ENTRIES = f"""
  SELECT snapshot_ts, code, arg_max(country, line_no) AS country FROM (
    SELECT snapshot_ts, line_no, f[1] AS code, f[2] || '-' || f[3] AS country
    FROM (SELECT *, {_FIELDS} AS f FROM country_dict)
    WHERE regexp_replace(line, ' +$', '') <> '' AND len(f) >= 3)
  GROUP BY 1, 2
"""

DICTIONARY_SNAPSHOT_PARSE_SQL = f"""
SELECT CAST(snapshot_ts AS TIMESTAMP) AS snapshot_ts, code, country FROM ({_ENTRIES})
"""


DICTIONARY_CHANGE_DETECTION_SQL = """
WITH v AS (
  SELECT snapshot_ts, string_agg(line, chr(10) ORDER BY line_no) AS content,
         count(*) AS line_count
  FROM country_dict GROUP BY 1
)
SELECT CAST(snapshot_ts AS TIMESTAMP) AS snapshot_ts, line_count FROM (
  SELECT *, lag(content) OVER (ORDER BY snapshot_ts) AS prev FROM v)
WHERE prev IS NULL OR prev <> content
"""


def dictionary_changes(spark: SparkSession, folder: str) -> DataFrame:
    return dct.version_changes(country_dict(spark, folder))


DICTIONARY_CHANGES_SQL = f"""
WITH e AS ({_ENTRIES}),
v AS (SELECT snapshot_ts, lag(snapshot_ts) OVER (ORDER BY snapshot_ts) AS prev_ts
      FROM (SELECT DISTINCT snapshot_ts FROM country_dict)),
cur AS (SELECT v.snapshot_ts, e.code, e.country FROM v JOIN e USING (snapshot_ts)
        WHERE v.prev_ts IS NOT NULL),
old AS (SELECT v.snapshot_ts, e.code, e.country FROM v JOIN e ON e.snapshot_ts = v.prev_ts)
SELECT CAST(coalesce(cur.snapshot_ts, old.snapshot_ts) AS TIMESTAMP) AS snapshot_ts,
       coalesce(cur.code, old.code) AS code,
       CASE WHEN old.code IS NULL THEN 'added' WHEN cur.code IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old.country AS old_country, cur.country AS new_country
FROM cur FULL OUTER JOIN old ON cur.snapshot_ts = old.snapshot_ts AND cur.code = old.code
WHERE old.code IS NULL OR cur.code IS NULL OR old.country <> cur.country
"""


# ---------------------------------------------------------------- lookups


def latest_lookup(messages: DataFrame, entries: DataFrame) -> DataFrame:
    """Each message with the country of the newest version listing its code."""
    latest = dct.latest_entries(entries).select("code", "country")
    joined = lookup(messages, latest, ["code"])
    return joined.withColumn("country", F.coalesce("country", F.lit(NO_MATCH)))


def country_code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    enriched = latest_lookup(code_messages(spark, folder),
                             dct.snapshot_entries(country_dict(spark, folder)))
    return enriched.select("msg_partition", "msg_offset", "code", "country")


_LATEST = f"SELECT code, arg_max(country, snapshot_ts) AS country FROM ({_ENTRIES}) GROUP BY 1"
_MSGS = "SELECT msg_partition, msg_offset, msg_ts, value AS code FROM queue_messages " \
        "WHERE topic = 'country_codes'"

COUNTRY_CODE_LOOKUP_SQL = f"""
SELECT m.msg_partition, m.msg_offset, m.code, coalesce(l.country, 'no match') AS country
FROM ({_MSGS}) m LEFT JOIN ({_LATEST}) l ON m.code = l.code
"""


def as_of_lookup(messages: DataFrame, entries: DataFrame, ttl: str | None = None) -> DataFrame:
    """Each message with the value in force at its time (as-of lookup).

    The entry found is the latest version at or before ``msg_ts`` listing
    the code.  With ``ttl`` (an interval such as ``"3 days"``) an entry older
    than ``ttl`` at message time gives no match.
    """
    intervals = dct.validity_intervals(entries)

    def in_force(m, d) -> Column:
        return (d["valid_from"] <= m["msg_ts"]) & \
            (d["valid_to"].isNull() | (m["msg_ts"] < d["valid_to"]))

    joined = lookup(messages, intervals.select("code", "country", "valid_from", "valid_to"),
                    ["code"], in_force)
    expired = F.lit(False)
    if ttl is not None:
        expired = F.col("msg_ts") >= F.col("valid_from") + F.expr(f"INTERVAL {ttl}")
    found = F.col("valid_from").isNotNull() & ~expired
    return (joined
            .withColumn("country", F.when(found, F.col("country")).otherwise(F.lit(NO_MATCH)))
            .withColumn("dict_version", F.when(found, F.col("valid_from")))
            .drop("valid_from", "valid_to"))


def country_code_temporal_lookup(spark: SparkSession, folder: str) -> DataFrame:
    enriched = as_of_lookup(code_messages(spark, folder),
                            dct.snapshot_entries(country_dict(spark, folder)))
    return enriched.select("msg_partition", "msg_offset", "msg_ts", "code", "country",
                           "dict_version")


_ASOF = f"""
  SELECT m.msg_partition, m.msg_offset, m.msg_ts, m.code,
         (SELECT max(e.snapshot_ts) FROM ({_ENTRIES}) e
          WHERE e.code = m.code AND e.snapshot_ts <= m.msg_ts) AS v
  FROM ({_MSGS}) m
"""

COUNTRY_CODE_TEMPORAL_LOOKUP_SQL = f"""
SELECT a.msg_partition, a.msg_offset, CAST(a.msg_ts AS TIMESTAMP) AS msg_ts, a.code,
       coalesce(e.country, 'no match') AS country, CAST(a.v AS TIMESTAMP) AS dict_version
FROM ({_ASOF}) a LEFT JOIN ({_ENTRIES}) e ON e.code = a.code AND e.snapshot_ts = a.v
"""


def country_code_expiring_lookup(spark: SparkSession, folder: str,
                                 ttl: str = "3 days") -> DataFrame:
    enriched = as_of_lookup(code_messages(spark, folder),
                            dct.snapshot_entries(country_dict(spark, folder)), ttl)
    return enriched.select("msg_partition", "msg_offset", "code", "country", "dict_version")


COUNTRY_CODE_EXPIRING_LOOKUP_SQL = f"""
SELECT a.msg_partition, a.msg_offset, a.code,
       CASE WHEN a.msg_ts - a.v < INTERVAL 3 DAY THEN e.country ELSE 'no match' END AS country,
       CASE WHEN a.msg_ts - a.v < INTERVAL 3 DAY THEN CAST(a.v AS TIMESTAMP) END AS dict_version
FROM ({_ASOF}) a LEFT JOIN ({_ENTRIES}) e ON e.code = a.code AND e.snapshot_ts = a.v
"""


def side_routes(enriched: DataFrame, marker: str = "AM") -> DataFrame:
    """Every row on route ``main``, plus a ``side`` copy of rows whose code
    contains ``marker`` (case-sensitive)."""
    routes = F.array_compact(F.array(
        F.lit("main"), F.when(F.col("code").contains(marker), F.lit("side"))))
    return enriched.withColumn("route", F.explode(routes))


def country_code_side_route(spark: SparkSession, folder: str) -> DataFrame:
    """Code lookups on their routes; each route is written to its own output."""
    routed = side_routes(country_code_lookup(spark, folder))
    return delivered(routed.select("route", "msg_partition", "msg_offset", "code", "country"),
                     F.col("route"), "country_code_side_route")


COUNTRY_CODE_SIDE_ROUTE_SQL = f"""
WITH l AS ({COUNTRY_CODE_LOOKUP_SQL})
SELECT 'main' AS route, * FROM l
UNION ALL
SELECT 'side', * FROM l WHERE contains(code, 'AM')
"""


def country_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    enriched = country_code_temporal_lookup(spark, folder)
    hour = F.timestamp_seconds(floor_to(F.unix_seconds("msg_ts"), 3600))
    return (enriched.groupBy(hour.alias("window_start"), "country")
            .agg(F.count(F.lit(1)).alias("message_count")))


COUNTRY_HOURLY_COUNTS_SQL = f"""
SELECT date_trunc('hour', msg_ts) AS window_start, country, count(*) AS message_count
FROM ({COUNTRY_CODE_TEMPORAL_LOOKUP_SQL}) GROUP BY 1, 2
"""


def published_records(enriched: DataFrame) -> DataFrame:
    """Output-topic records: the code as key, the country as value, and the
    source position carried along."""
    return enriched.select(F.col("msg_partition").alias("source_partition"),
                           F.col("msg_offset").alias("source_offset"),
                           F.col("code").alias("key"), F.col("country").alias("value"))


ENRICHED_CODES_PUBLISH_SQL = f"""
SELECT msg_partition AS source_partition, msg_offset AS source_offset, code AS key,
       country AS value
FROM ({COUNTRY_CODE_LOOKUP_SQL})
"""


# ---------------------------------------------------------------- tagged union


def tagged_union(dict_lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Dictionary lines and code messages as one time-ordered feed.

    Texts with three or more fields update a code; single-field texts look
    a code up and get the last update before them (updates first at equal
    times, then by line number).  The lookup is an as-of join against the
    update intervals.
    """
    feed = (dict_lines.select(F.col("snapshot_ts").alias("source_time"), "line_no",
                              F.col("line").alias("text"))
            .unionByName(messages.where(F.col("code").isNotNull())
                         .select(F.col("msg_ts").alias("source_time"),
                                 F.lit(None).cast("int").alias("line_no"),
                                 F.col("code").alias("text"))))
    fields = feed.withColumn("_f", split_fields(F.col("text"), " "))
    updates = (fields.where(F.size("_f") >= 3)
               .select(F.col("_f")[0].alias("code"), "source_time", "line_no",
                       F.concat_ws("-", F.col("_f")[1], F.col("_f")[2]).alias("country"))
               .groupBy("code", F.col("source_time").alias("snapshot_ts"))
               .agg(F.max_by("country", F.struct(F.col("line_no").isNull(), "line_no"))
                    .alias("country")))
    lookups = fields.where(F.size("_f") == 1).select(
        "source_time", F.col("_f")[0].alias("code"), F.col("source_time").alias("msg_ts"))
    return as_of_lookup(lookups, updates).select("source_time", "code", "country")


def dictionary_tagged_union(spark: SparkSession, folder: str) -> DataFrame:
    return tagged_union(country_dict(spark, folder), code_messages(spark, folder))


DICTIONARY_TAGGED_UNION_SQL = """
WITH feed AS (
  SELECT snapshot_ts AS t, line_no, line AS txt FROM country_dict
  UNION ALL
  SELECT msg_ts, NULL, value FROM queue_messages WHERE topic = 'country_codes' AND value IS NOT NULL
), f AS (
  SELECT t, line_no, CASE WHEN regexp_replace(txt, ' +$', '') = '' THEN []
                          ELSE string_split(regexp_replace(txt, ' +$', ''), ' ') END AS f
  FROM feed
), upd AS (
  SELECT f[1] AS code, t, arg_max(f[2] || '-' || f[3], coalesce(line_no, 2147483647)) AS country
  FROM f WHERE len(f) >= 3 GROUP BY 1, 2
), look AS (SELECT t, f[1] AS code FROM f WHERE len(f) = 1)
SELECT CAST(l.t AS TIMESTAMP) AS source_time, l.code,
       coalesce((SELECT arg_max(u.country, u.t) FROM upd u WHERE u.code = l.code AND u.t <= l.t),
                'no match') AS country
FROM look l
"""
