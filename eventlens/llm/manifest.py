"""A Merkle manifest of a dataset, with proofs for every row.

Rows are leaves; the nodes of a level are hashed in runs until one is left,
first within each group, then over the groups.  A parent keeps a copy of its
hash state before each child, so that a changed child costs the hashing of
itself and of the children to its right, and no more.

Leaves are numbered within their group and cut into blocks that are whole
subtrees.  A task hashes one block at a time, whatever the size of the group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.common import read, stored

#: Children of a node, and levels that are hashed within one task.
FAN_OUT, LEVELS = 2, 10

NODES = "tree struct<of:{tree}>, at long, height int, digest string"
PATHS = "tree struct<of:{tree}>, at long, before array<string>, after array<string>, subroot string, root string"
PROOFS = ("tree struct<of:{tree}>, at long, subroot string, root string, proof_sha256 string, folded_root string")


def field(value: Column) -> Column:
    """A value as the manifest hashes it: its length in bytes and itself, or ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(values: Sequence[Column]) -> Column:
    """The digest of a row."""
    return F.sha2(F.concat(*map(field, values)), 256)


class Parent:
    """A node that keeps its hash state before each child, and the children to the right of each."""

    def __init__(self, children: Sequence[str]):
        state = hashlib.sha256()
        self.states, self.children = [], children
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def fold(self, slot: int, child: str) -> str:
        """The digest with another child in ``slot``."""
        state = self.states[slot].copy()
        for part in (child, *self.children[slot + 1:]):
            state.update(part.encode())
        return state.hexdigest()


def grow(digests: Sequence[str], height: int) -> list[list[Parent]]:
    """The ``height`` levels of parents over ``digests``, from the bottom up."""
    levels = []
    for _ in range(height):
        levels.append([Parent(digests[at:at + FAN_OUT]) for at in range(0, len(digests), FAN_OUT)])
        digests = [parent.digest for parent in levels[-1]]
    return levels


def path(levels: list[list[Parent]], at: int) -> tuple[list[str], list[str]]:
    """What is hashed before and after the node's own branch on each level."""
    before, after = [], []
    for parents in levels:
        at, slot = divmod(at, FAN_OUT)
        before.append("".join(parents[at].children[:slot]))
        after.append("".join(parents[at].children[slot + 1:]))
    return before, after


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Number the rows of each ``tree`` from 0 in ``order`` as ``at``; add the tree's ``height``.

    Rows are dealt by ranges of the order, so that no task sorts a whole tree.
    Rows that agree in the order may stand in any order, but keep it afterwards.
    """
    dealt = stored(rows.repartitionByRange("tree", *order, F.rand(1)).withColumn("part", F.spark_partition_id()),
                   "manifest-rows")
    sizes = dealt.groupBy("tree", "part").agg(F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("tree", "part", F.coalesce(before, F.lit(0)).alias("start"), F.sum("n").over(tree).alias("size"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    # The least height with FAN_OUT ** height >= size, in whole numbers.
    height = reduce(lambda h, power: h + (F.col("size") > FAN_OUT ** power).cast("int"),
                    range(int(62 // (FAN_OUT - 1).bit_length())), F.lit(0))
    return stored(dealt.withColumn("place", place).join(starts, ["tree", "part"]).withColumns(
        {"at": F.col("start") + F.col("place") - 1, "height": height}).drop("part", "place", "start", "size"),
        "manifest-leaves")


def in_blocks(nodes: DataFrame) -> DataFrame:
    """Nodes with their ``block``, and ``rise``, the levels from them to the block's own node."""
    return nodes.withColumns({"block": F.floor(F.col("at") / FAN_OUT ** LEVELS),
                              "rise": F.least("height", F.lit(LEVELS))})


def build(leaves: DataFrame) -> list[DataFrame]:
    """Nodes (tree, at, height, digest) after every ``LEVELS`` levels, the leaves first.

    ``height`` is the number of levels still to come; the last table holds one node for each tree.
    """
    tree = leaves.schema["tree"].dataType.fields[0].dataType.simpleString()

    def top(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        height, rise = (int(nodes[name].iloc[0]) for name in ("height", "rise"))
        levels = grow(nodes.sort_values("at")["digest"].tolist(), rise)
        root = levels[-1][0].digest if levels else nodes["digest"].iloc[0]
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "height": [height - rise], "digest": [root]})

    tables = [leaves.select("tree", "at", "height", "digest")]
    left = leaves.agg(F.max("height")).first()[0] or 0
    while left > 0:
        tables.append(stored(in_blocks(tables[-1]).groupBy("tree", "block").applyInPandas(
            top, NODES.format(tree=tree)), "manifest-nodes"))
        left -= LEVELS
    return tables


def joined(lower: DataFrame, upper: DataFrame):
    """Nodes with the path above their block, by block."""
    return in_blocks(lower).groupBy("tree", "block").cogroup(
        upper.withColumnRenamed("at", "block").groupBy("tree", "block"))


def descend(tables: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Paths of the nodes of ``tables[0]``, from the ``paths`` above each tree's top node."""
    tree = paths.schema["tree"].dataType.fields[0].dataType.simpleString()

    def extend(key: tuple, nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        nodes, above = nodes.sort_values("at"), above.iloc[0]
        levels = grow(nodes["digest"].tolist(), int(nodes["rise"].iloc[0]))
        own = [path(levels, i) for i in range(len(nodes))]
        subroot = above["subroot"]
        return pd.DataFrame({
            "tree": [key[0]] * len(nodes), "at": nodes["at"].tolist(),
            "before": [before + list(above["before"]) for before, _ in own],
            "after": [after + list(above["after"]) for _, after in own],
            "subroot": subroot, "root": above["root"]})

    for nodes in reversed(tables[:-1]):
        paths = stored(joined(nodes, paths).applyInPandas(extend, PATHS.format(tree=tree)), "manifest-paths")
    return paths


def prove(key: tuple, leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Proofs for a block of leaves, and the root that ``seen`` leads to in place of each leaf.

    The states on the way from the block to the root are set up once and
    resumed for every leaf.
    """
    leaves, above = leaves.sort_values("at"), above.iloc[0]
    levels = grow(leaves["digest"].tolist(), int(leaves["rise"].iloc[0]))
    upper = [(hashlib.sha256(before.encode()), after.encode()) for before, after in zip(above["before"], above["after"])]
    siblings_above = "".join(before + after for before, after in zip(above["before"], above["after"])).encode()
    proofs, roots = [], []
    for i, digest in enumerate(leaves["seen"]):
        proof, at = hashlib.sha256(), i
        for parents in levels:
            at, slot = divmod(at, FAN_OUT)
            for place, child in enumerate(parents[at].children):
                if place != slot:
                    proof.update(child.encode())
            digest = parents[at].fold(slot, digest)
        proof.update(siblings_above)
        for state, after in upper:
            state = state.copy()
            state.update(digest.encode() + after)
            digest = state.hexdigest()
        proofs.append(proof.hexdigest())
        roots.append(digest)
    return pd.DataFrame({"tree": [key[0]] * len(leaves), "at": leaves["at"].tolist(), "subroot": above["subroot"],
                         "root": above["root"], "proof_sha256": proofs, "folded_root": roots})


def manifest(rows: DataFrame, order: Sequence[str], group: str) -> DataFrame:
    """Prove every row (leaf, seen, ``order``, ``group``, ...) of a dataset.

    ``leaf`` is the digest of the row as recorded, ``seen`` that of the row as
    found now.  Within a group leaves ascend by ``order``, nulls first; groups
    ascend bytewise, null first.  Adds subroot, root, proof_sha256 (digest of
    all siblings from the leaf to the root), folded_root (the root with
    ``seen`` in place of ``leaf``) and verified.  Rows that are equal in
    ``order`` and ``leaf`` take neighbouring places.  Columns named tree, at,
    digest or height are replaced.
    """
    leaves = numbered(rows.withColumns({"tree": F.struct(F.col(group).alias("of")), "digest": F.col("leaf")}),
                      [*order, "digest"])
    trees = build(leaves)
    groups = numbered(trees[-1].select(F.struct(F.lit(0).alias("of")).alias("tree"), F.col("tree").alias("member"),
                                       "digest"), ["member"])
    top = build(groups)
    none = F.array().cast("array<string>")
    start = top[-1].select("tree", "at", none.alias("before"), none.alias("after"),
                           F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    heads = descend(top, start).drop("subroot", "tree").join(
        groups.select("at", "member", F.col("digest").alias("subroot")), "at").select(
        F.col("member").alias("tree"), F.lit(0).cast("long").alias("at"), "before", "after", "subroot", "root")
    # Leaves of a tree without parents are their tree's top; all others lie below a block.
    paths = descend(trees[1:], heads) if len(trees) > 1 else heads
    tree = leaves.schema["tree"].dataType.fields[0].dataType.simpleString()
    proofs = joined(leaves.select("tree", "at", "height", "digest", "seen"), paths).applyInPandas(
        prove, PROOFS.format(tree=tree))
    return leaves.join(proofs, ["tree", "at"]).withColumn("verified", F.col("folded_root") == F.col("root")).drop(
        "tree", "at", "digest", "height")


def document_proofs(spark: SparkSession, tables: str) -> DataFrame:
    """The manifest of all documents by language, tried on a copy where some have another n_chars."""
    docs = read(spark, tables, "documents", "doc_id", "source", "lang", "n_chars", "text")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    values = lambda n_chars: [F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")]
    recorded = docs.select("doc_id", "lang", leaf(values(F.col("n_chars"))).alias("leaf"),
                           F.when(tampered, leaf(values(F.col("n_chars") + 1))).alias("changed"))
    rows = recorded.select("doc_id", "lang", "leaf", F.coalesce("changed", "leaf").alias("seen"))
    return manifest(rows, ["doc_id"], "lang").select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
