"""Keep documents fit for training, judged by their text and their site.

A text classifier, trained on labelled documents, gives each document its own
evidence.  Sites add theirs: each host's share of fit documents is shrunk
towards the share of all, each path's towards its host's, the more so the
fewer documents it has (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read, stored
from eventlens.session import job_folder

#: Labelled documents to learn from at most, picked by a hash of their id.
TRAINING_ROWS = 20_000
#: The most frequent words and stems of the training texts, if in so many of them.
WORD_FEATURES, WORD_TEXTS = 1 << 15, 8
#: Letters of a stem.  Inflected and compound words are rare one by one, above
#: all in languages with few documents; their stems are not.
STEM = 5
#: The penalty leaves weights only to words that tell good from bad texts.
PENALTY, ITERATIONS = 1e-3, 40
#: A document stays when it is fit with at least this probability.
FIT = 0.5


@dataclass(frozen=True)
class Prior:
    """Share of fit documents and how many documents' worth it counts against a site's own."""

    share: float
    weight: float


def with_features(docs: DataFrame) -> DataFrame:
    """Add the columns that the classifier reads, from ``text`` (null counts as empty)."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: F.length(w) > 0)
    size = F.greatest(F.length(text), F.lit(1))
    counted = docs.withColumn("words", words)
    stems = F.transform(F.filter("words", lambda w: F.length(w) > STEM), lambda w: F.concat(F.left(w, F.lit(STEM)), F.lit("-")))
    return counted.withColumns({
        "parts": F.array_distinct(F.concat("words", stems)),
        "letter_share": F.length(F.array_join("words", "")) / size,
        "capital_share": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) / size,
        "distinct_share": F.size(F.array_distinct("words")) / F.greatest(F.size("words"), F.lit(1)),
    })


def train(labelled: DataFrame) -> PipelineModel:
    """A sparse linear classifier of (text, label) by word presence and the text's shape.

    The model is saved and loaded again: one that was just fitted still holds
    the session, which may not be sent to tasks.
    """
    folder = job_folder(labelled.sparkSession, "quality-model")
    featured = with_features(labelled)
    words = CountVectorizer(vocabSize=WORD_FEATURES, minDF=WORD_TEXTS, binary=True,
                            inputCol="parts", outputCol="word_vector").fit(featured)
    joined = VectorAssembler(inputCols=["word_vector", "letter_share", "capital_share", "distinct_share"],
                             outputCol="features")
    # Every step of the regression sends out its input's plan: without the stored
    # vectors that holds a description of each feature.
    vectors = joined.transform(words.transform(featured)).select("label", "features").withMetadata("features", {})
    regression = LogisticRegression(labelCol="label", maxIter=ITERATIONS, regParam=PENALTY, elasticNetParam=1.0)
    PipelineModel([words, joined, regression.fit(stored(vectors, "quality-vectors"))]).save(folder)
    return PipelineModel.load(folder)


def training_rows(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents; 1 is good and not toxic."""
    label = ((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("double")
    picked = labels.select("doc_id", label.alias("label")).dropna().dropDuplicates(["doc_id"]).orderBy(
        F.xxhash64("doc_id")).limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label").repartition(4)


def log_odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def site_prior(sites: DataFrame) -> Prior:
    """Estimate the prior from how much sites (n, fit) differ beyond chance."""
    share = sites.agg(F.sum("fit") / F.greatest(F.sum("n"), F.lit(1))).first()[0]
    share = min(max(share if share is not None else 0.5, 1e-3), 1 - 1e-3)
    spread, noise = sites.agg(
        F.sum(F.col("n") * F.pow(F.col("fit") / F.col("n") - share, 2)) / F.sum("n"),
        F.count("*") * share * (1 - share) / F.sum("n")).first()
    between = max((spread or 0.0) - (noise or 0.0), 1e-6)
    return Prior(share, max(share * (1 - share) / between - 1, 1.0))


def judge(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
          columns: Sequence[str] = ("*",)) -> DataFrame:
    """Rows of ``docs`` as struct ``row``, with evidence, site_share, fitness and kept.

    ``columns`` are those that ``row`` holds.  The rows are stored once they are
    scored, as sites and then the rows themselves need the scores.

    ``evidence`` is the classifier's probability for the text alone,
    ``site_share`` the posterior share of fit documents at the row's host and
    path without the row itself.  Null hosts and paths are sites like any
    other.  A text without letters is never kept.  Without labels of both
    kinds there is nothing to learn, and every other text is kept.
    """
    sample = stored(training_rows(docs, labels), "quality-training")
    texts = docs.select(F.struct(*columns).alias("row"), "text", F.struct(host).alias("host"),
                        F.struct(host, path).alias("site"))
    if sample.select("label").distinct().count() == 2:
        scored = train(sample).transform(with_features(texts)).withColumn(
            "evidence", vector_to_array("probability")[1])
    else:
        scored = with_features(texts).withColumn("evidence", F.lit(1.0))
    scored = stored(scored.select("row", "host", "site", "evidence", (F.size("words") > 0).alias("worded")),
                    "quality-scores")
    sites = stored(scored.groupBy("host", "site").agg(F.count("*").alias("n"), F.sum("evidence").alias("fit")),
                   "quality-sites")
    hosts = stored(sites.groupBy("host").agg(F.sum("n").alias("n"), F.sum("fit").alias("fit")), "quality-hosts")
    of_all, of_host = site_prior(hosts), site_prior(sites)
    shares = stored(sites.join(hosts.withColumnsRenamed({"n": "host_n", "fit": "host_fit"}), "host")
                    .drop("host"), "quality-shares")
    host_share = (F.col("host_fit") - F.col("evidence") + of_all.share * of_all.weight) / (
        F.col("host_n") - 1 + of_all.weight)
    site_share = (F.col("fit") - F.col("evidence") + F.col("host_share") * of_host.weight) / (
        F.col("n") - 1 + of_host.weight)
    odds = log_odds(F.col("evidence")) + log_odds(F.col("site_share")) - log_odds(F.lit(of_all.share))
    return (scored.join(shares, "site").withColumn("host_share", host_share).withColumn("site_share", site_share)
            .withColumn("fitness", 1 / (1 + F.exp(-odds)))
            .select("row", "evidence", "site_share", "fitness",
                    (F.col("worded") & (F.col("fitness") >= FIT)).alias("kept")))


def fit_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that stay, with the evidence for them."""
    docs = read(spark, tables, "documents", "doc_id", "text", "source", "lang")
    judged = judge(docs, read(spark, tables, "labels", "doc_id", "quality", "toxic"),
                   columns=["doc_id", "source", "lang"])
    return judged.where("kept").select("row.doc_id", "row.source", "row.lang", "evidence", "site_share",
                                       "fitness", "kept")
