"""Fill-in-the-middle texts and the manifest, against plain versions and round trips."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from eventlens.llm import fill_middle, manifest


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: nulls, marks in the text, letters of other scripts, a very long one."""
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcXYZ  .,é漢😀\n\0") for _ in range(n))
    return ([(i, text(rng.randint(1, 60))) for i in range(300)]
            + [(1000, None), (1001, ""), (1002, "has <S> inside"), (1003, "<P"), (1004, text(300_000)), (None, "no id"),
               (None, None), (7, "again"), (7, "again"), (-5, "x"), (1005, "é"), (1006, "word")])


def cut_plainly(doc_id, text):
    """Token by token, on whole strings."""
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    drawn = sha(f"1:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(tokens)
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_equals_plain_cuts_and_restores(spark, odd_texts):
    docs = spark.createDataFrame([(*row, 3) for row in odd_texts], "doc_id long, text string, n int")
    rows = fill_middle.fill_in_middle(docs).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        expected = cut_plainly(r["row"]["doc_id"], r["row"]["text"])
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected
        assert r["output_sha256"] == sha(r["output"]) and r["restored_sha256"] == sha(r["row"]["text"] or "")
        assert r["row"]["n"] == 3
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_fill_in_middle_of_nothing(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def climb(level):
    """All levels of a tree over ``level``, each run of two hashed to one."""
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels, at):
    found = []
    for level in levels[:-1]:
        found += [level[at ^ 1]] if at ^ 1 < len(level) else []
        at //= 2
    return found


def rebuild(levels, at, leaf):
    for level in levels[:-1]:
        run = level[at - at % 2:at - at % 2 + 2]
        run[at % 2] = leaf
        leaf, at = sha(*run), at // 2
    return leaf


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_equals_plain_tree(spark, monkeypatch, levels):
    """Several passes of few levels, and one pass, over groups of 0 to 41 rows."""
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {None: 5, "": 1, "de": 41, "en": 16, "é": 2, "z": 1}
    ids = list(range(sum(sizes.values())))
    random.Random(2).shuffle(ids)
    rows = [(ids.pop(), lang, 1) for lang, n in sizes.items() for _ in range(n)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, tree int")
    digest = manifest.leaf([F.col("doc_id"), F.col("lang")])
    seen = F.when(F.col("doc_id") % 3 == 0, F.sha2(digest, 256)).otherwise(digest)
    found = manifest.manifest(frame.withColumns({"leaf": digest, "seen": seen}), ["doc_id"], "lang").collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    members = {lang: sorted(i for i, of, _ in rows if of == lang) for lang in sizes}
    trees = {lang: climb([sha(field(i), field(lang)) for i in members[lang]]) for lang in sizes}
    top = climb([trees[lang][-1][0] for lang in order])
    assert len(found) == len(rows)
    for r in found:
        tree, at, group = trees[r["lang"]], members[r["lang"]].index(r["doc_id"]), order.index(r["lang"])
        assert (r["leaf"], r["subroot"], r["root"]) == (tree[0][at], tree[-1][0], top[-1][0])
        assert r["proof_sha256"] == sha(*siblings(tree, at), *siblings(top, group))
        changed = sha(r["leaf"]) if r["doc_id"] % 3 == 0 else r["leaf"]
        assert r["folded_root"] == rebuild(top, group, rebuild(tree, at, changed))
        assert r["verified"] == (r["doc_id"] % 3 != 0)


def test_manifest_of_odd_rows(spark):
    """Repeated rows and nulls prove like others; a single row is its own root; no rows, no proofs."""
    rows = [(1, None), (1, None), (None, "a"), (None, "a"), (None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string")
    digest = manifest.leaf([F.col("doc_id"), F.col("lang")])
    with_leaf = frame.withColumns({"leaf": digest, "seen": digest})
    assert [r["verified"] for r in manifest.manifest(with_leaf, ["doc_id"], "lang").collect()] == [True] * 5
    one = manifest.manifest(with_leaf.where("doc_id is null and lang is null"), ["doc_id"], "lang").first()
    assert one["root"] == one["leaf"] == one["folded_root"] and one["proof_sha256"] == sha("")
    assert manifest.manifest(with_leaf.limit(0), ["doc_id"], "lang").count() == 0
