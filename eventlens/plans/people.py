"""People records (name, age, ip) as read from JSON lines: IPv4 numbers,
display labels, the mean age and the adults, the last through Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.network import ip_number, prefixed_label
from eventlens.session import use_utc
from eventlens.sources.tables import PEOPLE, read_table


def people(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "people")


def ip_address_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return people(spark, folder).select("name", "ip", ip_number("ip").alias("ip_number"))


IP_ADDRESS_NUMBERS_SQL = r"""
WITH c AS (
  SELECT name, ip, regexp_replace(replace(replace(ip, ' ', ''), '"', ''), '\.+$', '') AS s
  FROM people
), p AS (
  SELECT name, ip, CASE WHEN s = '' THEN [] ELSE string_split(s, '.') END AS parts FROM c
), n AS (
  SELECT name, ip, parts,
         list_transform(parts, lambda x: CASE WHEN regexp_matches(x, '^[+-]?[0-9]{1,18}$')
                                             THEN CAST(x AS BIGINT) END) AS v
  FROM p
)
SELECT name, ip,
  CASE WHEN ip IS NULL THEN NULL
       WHEN len(parts) <> 4 THEN -1
       ELSE (v[1] << 24) | (v[2] << 16) | (v[3] << 8) | v[4] END AS ip_number
FROM n
"""


def people_labels(spark: SparkSession, folder: str) -> DataFrame:
    return people(spark, folder).select(
        "name", "ip", prefixed_label("name:", "name").alias("name_label"),
        prefixed_label("ip: ", "ip").alias("ip_label"))


PEOPLE_LABELS_SQL = "SELECT name, ip, 'name:' || name AS name_label, 'ip: ' || ip AS ip_label " \
                    "FROM people"


# SQL functions for SQL users of the people view: display labels.
LABEL_FUNCTIONS = {
    "name_label": "CREATE OR REPLACE TEMPORARY FUNCTION name_label(name STRING) "
                  "RETURNS STRING RETURN concat('name:', name)",
    "ip_label": "CREATE OR REPLACE TEMPORARY FUNCTION ip_label(ip STRING) "
                "RETURNS STRING RETURN concat('ip: ', ip)",
}


def register_label_functions(spark: SparkSession) -> None:
    """Make ``name_label`` and ``ip_label`` callable from Spark SQL."""
    for statement in LABEL_FUNCTIONS.values():
        spark.sql(statement)


def average(df: DataFrame, column: str, truncate_sum: bool = False) -> DataFrame:
    """Mean of a column as a 64-bit integer sum over the count of non-null
    values (nulls skipped); ``truncate_sum`` truncates a fractional sum to an
    integer first."""
    total = F.sum(column)
    if truncate_sum:
        total = total.cast("long")
    return df.agg((total.cast("double") / F.count(column)).alias(f"mean_{column}"))


def mean_age(spark: SparkSession, folder: str) -> DataFrame:
    return average(people(spark, folder), "age")


MEAN_AGE_SQL = "SELECT CAST(sum(age) AS DOUBLE) / count(age) AS mean_age FROM people"

ADULTS_QUERY = "SELECT name, age, ip FROM people WHERE age >= 18"


def adults_from_json(spark: SparkSession, json_path: str, view: str = "people") -> DataFrame:
    """Read people from JSON lines with the declared schema, register them
    as a temporary view for SQL users, and select those aged 18 or more."""
    spark.read.schema(PEOPLE).json(json_path).createOrReplaceTempView(view)
    return spark.sql(ADULTS_QUERY.replace("FROM people", f"FROM {view}"))


ADULT_PEOPLE_SQL = ADULTS_QUERY
