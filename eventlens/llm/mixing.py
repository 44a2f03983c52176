"""Mix sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent: 1 keeps
the shares, 0 makes all sources equal.  The exponent is bisected to the most
even mix that repeats no source more often than allowed (or to a wanted
entropy).  The weights are then realised as whole and part passes over each
source, every pass in a new order of the source's blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import read, stored

#: No document is shown more often than this.
MAX_EPOCHS = 2.0
#: Blocks hold about this many tokens, but a source has ``MIN_BLOCKS`` at least;
#: a part pass is exact to one block.
BLOCK_TOKENS = 10_000_000
MIN_BLOCKS = 64
#: Exponents tried at once in a step of the bisection, and the steps.
PROBES, STEPS = 16, 6


def word_count(text: Column) -> Column:
    """Words between white space; none in an empty or null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def mix(sources: DataFrame, exponents: list[float], budget: float | None) -> DataFrame:
    """Weights and passes of every source under each exponent.

    ``budget`` is the number of tokens to draw; None draws the fewest with
    which every source is seen once in full.
    """
    tokens = sources.agg(F.sum("tokens")).first()[0] or 1
    tried = sources.withColumn("exponent", F.explode(F.array(*map(F.lit, exponents))))
    raised = tried.withColumn("raised", F.pow(F.col("tokens") / tokens, F.col("exponent")))
    sums = raised.groupBy("exponent").agg(F.sum("raised").alias("sum"), F.max(F.col("tokens") / F.col("raised")).alias("most"))
    weighed = raised.join(F.broadcast(sums), "exponent").withColumn("weight", F.col("raised") / F.col("sum"))
    total = F.lit(float(budget)) if budget is not None else F.col("sum") * F.col("most")
    return weighed.withColumn("epochs", total * F.col("weight") / F.col("tokens")).drop("raised", "sum", "most")


def bisect_exponent(sources: DataFrame, max_epochs: float = MAX_EPOCHS,
                    entropy: float | None = None, budget: float | None = None) -> float:
    """The smallest exponent in [0, 1] that keeps to ``max_epochs``.

    With ``entropy`` (in bits) the largest exponent whose weights reach it.
    If no exponent meets the target, 1 (or 0 for the entropy) is returned.
    """
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        step = (high - low) / PROBES
        probes = [low + step * i for i in range(PROBES + 1)]
        tried = mix(sources, probes, budget).groupBy("exponent").agg(
            F.max("epochs").alias("epochs"),
            (-F.sum(F.col("weight") * F.log2("weight"))).alias("entropy"))
        if entropy is None:
            good = [r["exponent"] for r in tried.where(F.col("epochs") <= max_epochs + 1e-9).collect()]
            high = min(good, default=1.0)
            low = max(0.0, high - step)
        else:
            good = [r["exponent"] for r in tried.where(F.col("entropy") >= entropy - 1e-9).collect()]
            low = max(good, default=0.0)
            high = min(1.0, low + step)
        if not good:
            break
    return high if entropy is None else low


def block_schedule(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """When each block of a source is shown: (key, block, epoch, turn).

    ``turn`` is the block's place in that pass's own permutation.  The last
    pass ends with the block that reaches the source's part of the budget.  Later
    passes leave out what rounding errors alone would add; the first one never
    does, so that a source shown once is shown in full.
    """
    passes = sizes.join(weights.select("key", "epochs", "tokens", "weight"), "key").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("epochs") - 1e-6) - 1, F.lit(0)).cast("int"))))
    order = Window.partitionBy("key", "epoch").orderBy(F.xxhash64("epoch", "key", "block"), "block")
    before = F.coalesce(F.sum("block_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = (F.col("epochs") - F.col("epoch")) * F.col("tokens")
    rounding = F.when(F.col("epoch") > 0, 1e-6 * F.col("tokens")).otherwise(0.0)
    first_in_full = (F.col("epoch") == 0) & (F.col("epochs") >= 1 - 1e-9)
    return (passes.withColumn("turn", F.row_number().over(order) - 1).withColumn("before", before)
            .where(first_in_full | (F.col("before") < left - rounding))
            .select("key", "block", "epoch", "turn", "weight"))


def temperature_mix(docs: DataFrame, max_epochs: float = MAX_EPOCHS, entropy: float | None = None,
                    budget: float | None = None) -> DataFrame:
    """Rows of ``docs`` (doc_id, text, source, ...), repeated to the sources' weights.

    Returns ``row`` (the whole input row), tokens, epoch, block, turn and
    weight.  Without a ``budget`` every row comes at least once.  A null source
    is a source of its own; rows without words come once.
    """
    counted = docs.select(F.struct("*").alias("row")).select(
        "row", F.struct("row.source").alias("key"), word_count(F.col("row.text")).alias("tokens"),
        F.xxhash64("row.doc_id", "row.text").alias("hash"))
    light = stored(counted.select("key", "tokens", "hash"), "mix-sizes")
    sources = stored(light.groupBy("key").agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "mix-sources")
    exponent = bisect_exponent(sources, max_epochs, entropy, budget)
    weights = mix(sources, [exponent], budget).withColumn(
        "blocks", F.greatest(F.lit(MIN_BLOCKS), F.ceil(F.col("tokens") / BLOCK_TOKENS)))
    weights = stored(weights, "mix-weights")

    def in_blocks(rows: DataFrame) -> DataFrame:
        return rows.join(weights.select("key", "blocks"), "key").withColumn(
            "block", F.pmod("hash", F.col("blocks")))

    sizes = in_blocks(light).groupBy("key", "block").agg(F.sum("tokens").alias("block_tokens"))
    schedule = stored(block_schedule(sizes, weights), "mix-schedule")
    worded = in_blocks(counted.where("tokens > 0")).join(schedule, ["key", "block"]).select(
        "row", "tokens", "epoch", "block", "turn", "weight")
    wordless = counted.where("tokens = 0").select(
        "row", "tokens", F.lit(0).alias("epoch"), F.lit(0).cast("long").alias("block"),
        F.lit(0).alias("turn"), F.lit(0.0).alias("weight"))
    return worded.unionByName(wordless)


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Every showing of every document in a mix that repeats small sources up to twice."""
    return temperature_mix(read(spark, tables, "documents", "doc_id", "text", "source")).select(
        "row.doc_id", "row.source", "tokens", "epoch", "block", "turn", "weight")
