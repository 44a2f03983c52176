"""Judge pages by url rules, and hosts without a rule by their links.

Rules name a host and a path; the most specific one decides.  Hosts whose
pages are mostly allowed (or blocked) by rules are the seeds of two
personalised PageRanks over the graph of links between hosts: trust flows
along the links, distrust flows back to whoever links to blocked hosts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import ascii_lower, read, stored


@dataclass(frozen=True)
class Rule:
    """Judges the host and its subdomains where the url's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]
#: Share of a host's rank that comes from its links; the rest from the seeds.
DAMPING = 0.85
ROUNDS, ROUNDS_PER_TABLE = 20, 5
#: A host is blocked when distrust makes up more than this part of its rank.
DISTRUST = 0.5

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """After the first ``://`` up to the path, with A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """struct(rule, verdict) of the longest rule that fits, else null.

    Of rules with equal length the one with the longer host wins.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(str(r)), len(r.host), str(r))):
        fits = F.concat(F.lit("."), host).endswith(f".{rule.host}") & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, share): links between different hosts, as shares of the source's."""
    links = pages.select(
        host_of(F.col("url")).alias("source"),
        F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link"))
    between = links.select("source", host_of(F.regexp_replace("link", "^(?i)(https?:)?//", "http://"))
                           .alias("target")).where("source <> target and source <> '' and target <> ''")
    counted = between.groupBy("source", "target").agg(F.count("*").alias("links"))
    totals = counted.groupBy("source").agg(F.sum("links").alias("total"))
    return counted.join(totals, "source").select("source", "target", (F.col("links") / F.col("total")).alias("share"))


def propagate(seeds: DataFrame, links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Personalised PageRank of trust and of reversed distrust: (kind, host, rank).

    ``seeds`` has (kind, host, rank); trust follows a link from source to
    target, distrust goes from target to source.
    """
    back = links.groupBy("target").agg(F.sum("share").alias("total"))
    reverse = links.join(back, "target").select(
        F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"),
        (F.col("share") / F.col("total")).alias("share"))
    edges = stored(links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"),
                                F.col("target").alias("next"), "share").unionByName(reverse), "host-edges")
    start = seeds.withColumn("rank", F.col("rank") * (1 - DAMPING))
    ranks = start
    for done in range(1, rounds + 1):
        moved = ranks.join(edges, ["kind", "host"]).select(
            "kind", F.col("next").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"))
        ranks = start.unionByName(moved).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if done % ROUNDS_PER_TABLE == 0 or done == rounds:
            ranks = stored(ranks, "host-ranks")
    return ranks


def judge_pages(pages: DataFrame, rules: list[Rule] = RULES, rounds: int = ROUNDS) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html) with host, path, rule and verdict.

    A url that is null or has no ``://`` has an empty host and path, fits no
    rule and is allowed.  Hosts that neither seed reaches are allowed too.
    """
    ruled = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = stored(ruled.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules)), "page-rules")
    share = lambda verdict: F.avg(F.when(F.col("match.verdict") == verdict, 1.0).otherwise(0.0))
    hosts = ruled.where("host <> ''").groupBy("host").agg(
        share("allow").alias("trust"), share("block").alias("distrust"), F.count("*").alias("pages"))
    seeds = stored(hosts.select("pages", "host", F.explode(F.create_map(
        F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "share"))
        .where("share > 0.5").select("kind", "host", (F.col("share") * F.col("pages")).alias("rank")), "host-seeds")
    ranks = propagate(seeds, host_links(pages), rounds)
    part = F.sum(F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(0.0)) / F.sum("rank")
    judged = stored(ranks.groupBy("host").agg((part > DISTRUST).alias("distrusted")), "host-verdicts")
    return ruled.join(judged, "host", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.when(F.col("distrusted"), "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every crawled page."""
    return judge_pages(read(spark, tables, "pages", "page_id", "url", "html"))
