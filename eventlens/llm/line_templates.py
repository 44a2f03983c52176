"""Drop lines that repeat a template seen in an earlier document.

Lines are sorted into a tree of fixed depth: by their number of tokens, then by
their first tokens, where numbers, dates and the like count as variable fields.
Lines that are equal but for these fields have one template.  A leaf can hold
many templates: where lines with such fields, as in logs, agree in nearly all
tokens across documents, the tokens that fewest of them share are fields as
well.  Prose that differs in a word states different facts and stays.  Lines that are little more than fields (prices, links, rows of numbers) carry their meaning
in them, so they repeat only what is equal to the letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read, stored

#: Leading tokens that a leaf's lines share.
LEADING = 3
#: Part of a line's tokens that its template fixes, and in how many documents
#: lines must agree so before other words than numbers count as fields.
AGREEMENT, DOCUMENTS = 0.875, 5
FIELD = "<*>"
#: A digit with the ASCII characters around it.  Scripts without spaces keep the
#: text next to a number.
VARIABLE = r"(?<![!-~])[!-/:-~]*+\d[!-~]*+"
#: A template has so many letters outside of its fields for each field, and once more.
LETTERS = 4
#: Leaves are first told apart by so many parts of their hash; the table of
#: wanted parts never has more rows, so every task can have a copy.
LEAF_PARTS = 1 << 20


def masked(text: Column) -> Column:
    return F.regexp_replace(text, VARIABLE, FIELD)


def letters(text: Column) -> Column:
    return F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", ""))


def fields(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(FIELD), F.lit("")))) / len(FIELD)


def tree_lines(docs: DataFrame) -> DataFrame:
    """(document, id, place, leaf, line_hash, line) of every line with a token.

    ``id`` orders documents: the doc_id, or a hash of the text where it is null.
    """
    text = F.coalesce("text", F.lit(""))
    lines = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document"),
        F.coalesce("doc_id", F.xxhash64("text")).alias("id"),
        F.posexplode(F.split(text, "\n")).alias("place", "line")).where("trim(line) <> ''")
    tokens = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    leading = masked(F.substring_index("line", " ", LEADING))
    return lines.select("document", "id", "place", F.xxhash64(tokens, leading).alias("leaf"),
                        F.xxhash64("line").alias("line_hash"), "line")


def line_templates(texts: DataFrame) -> DataFrame:
    """(leaf, line_hash, text_hash, template) of distinct lines (leaf, line_hash, text) with enough fixed text.

    ``text_hash`` stands for the line with its numbers as fields.  ``template`` is a hash of the tokens left when the rarest of the line, by
    how many lines of the leaf have them at their place, become fields too.
    Lines of one template so agree in all other places.  It is null for lines without numbers.
    """
    token = F.col("token")
    tokens = texts.select("leaf", "line_hash", F.xxhash64("leaf", "text").alias("text_hash"), F.posexplode(F.split("text", " ")).alias("position", "token")).select(
        "leaf", "line_hash", "text_hash", "position", F.xxhash64("leaf", "position", "token").alias("place_hash"),
        letters(token).alias("letters"), fields(token).alias("fields"))
    votes = tokens.groupBy("place_hash").agg(F.count("*").alias("lines")).where("lines > 1")
    voted = tokens.join(votes, "place_hash", "left").withColumn("lines", F.coalesce("lines", F.lit(1)))
    shared = F.col("lines") > 1
    ranked = voted.groupBy("leaf", "line_hash", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("lines", "position", "place_hash"))).alias("tokens"),
        F.sum(F.when(shared, F.col("letters")).otherwise(0)).alias("letters"), F.sum("fields").alias("numbers"),
        F.sum(F.when(shared, F.col("fields")).otherwise(1)).alias("fields"))
    rare = F.floor(F.size("tokens") * (1 - AGREEMENT)).cast("int")
    fixed = F.slice("tokens", rare + 1, F.size("tokens") - rare)
    in_order = F.array_sort(F.transform(fixed, lambda t: F.struct(t["position"], t["place_hash"])))
    return ranked.where(F.col("letters") >= LETTERS * (1 + F.col("fields"))).select(
        "leaf", "line_hash", "text_hash", F.when(F.col("numbers") > 0, F.xxhash64(in_order)).alias("template"))


def first_documents(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """(leaf, line_hash, first): the first document with the line or its template."""
    repeats = stored(lines.groupBy("leaf", "line_hash").agg(F.min("id").alias("first")), "line-repeats")
    varied = stored(repeats.groupBy("leaf").agg(
        F.count("*").alias("lines"), F.min("first").alias("low"), F.max("first").alias("high"))
        .where("lines > 1 and low <> high").select("leaf"), "line-leaves")
    part = F.pmod("leaf", F.lit(LEAF_PARTS)).alias("part")
    parts = F.broadcast(varied.select(part).distinct())
    wanted = tree_lines(docs).withColumn("part", part).join(parts, "part", "left_semi").withColumn(
        "text", masked(F.col("line"))).where(letters(F.col("text")) > 0)
    texts = stored(wanted.join(varied, "leaf").select("leaf", "line_hash", "text")
                   .dropDuplicates(["leaf", "line_hash"]), "line-texts")
    alike = stored(line_templates(texts).join(repeats, ["leaf", "line_hash"]), "line-alike")
    kinds = F.array(F.struct(F.col("text_hash").alias("hash"), F.lit(2).alias("documents")),
                    F.struct(F.col("template").alias("hash"), F.lit(DOCUMENTS).alias("documents")))
    alike = alike.select("leaf", "line_hash", "first", F.explode(kinds).alias("kind")).where("kind.hash is not null")
    shared = alike.groupBy("kind").agg(F.count_distinct("first").alias("found"), F.min("first").alias("template_first")).where(
        "found >= kind.documents")
    of_template = alike.join(shared, "kind").groupBy("leaf", "line_hash").agg(F.min("template_first").alias("template_first"))
    return repeats.join(of_template, ["leaf", "line_hash"], "left").select(
        "leaf", "line_hash", F.coalesce("template_first", "first").alias("first"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without the lines that an earlier document has.

    Of all lines with one template those of the smallest doc_id stay.  Returns
    doc_id, text (null stays null), lines and dropped, both counts of lines;
    blank lines always stay.  Rows with the same id are one document.
    """
    lines = stored(tree_lines(docs).drop("line"), "line-tree")
    repeated = lines.join(first_documents(lines, docs), ["leaf", "line_hash"]).where("id <> first")
    places = stored(repeated.groupBy("document").agg(F.collect_set("place").alias("places")), "line-drops")
    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document"),
                       "doc_id", F.split("text", "\n").alias("all"))
    none = F.array().cast("array<int>")
    return rows.join(places, "document", "left").withColumn("places", F.coalesce("places", none)).select(
        "doc_id",
        F.array_join(F.filter("all", lambda _, i: ~F.array_contains("places", i)), "\n").alias("text"),
        F.coalesce(F.size("all"), F.lit(0)).alias("lines"), F.size("places").alias("dropped"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the lines that repeat an earlier document's template."""
    return drop_repeated_lines(read(spark, tables, "documents", "doc_id", "text"))
