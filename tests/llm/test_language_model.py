"""The trie's levels against dictionaries, and scores against a plain count."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.llm import elias_fano, language_model

NUMBERS = st.one_of(st.integers(0, 300), st.integers(0, (1 << 64) - 1))


@settings(max_examples=200, deadline=None)
@given(st.lists(NUMBERS), st.lists(NUMBERS, min_size=1))
def test_sequence_equals_sorted_list(values, asked):
    values = np.sort(np.array(values, np.uint64))
    packed = elias_fano.Sequence(elias_fano.views(elias_fano.to_bytes(elias_fano.Sequence.pack(values))))
    assert packed[np.arange(len(values))].tolist() == values.tolist()
    wanted = np.array(asked + values.tolist(), np.uint64)
    assert packed.successor(wanted).tolist() == np.searchsorted(values, wanted).tolist()
    assert ((packed.find(wanted) >= 0) == np.isin(wanted, values)).all()


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.tuples(st.integers(0, 40), st.sampled_from([0, 1, 2, 77, (1 << 36) - 1])),
                       st.integers(1, 10 ** 9)))
def test_pairs_equal_dictionary(counts):
    key = lambda pair: pair[0] << elias_fano.WORD_BITS | pair[1]
    keys = np.array(sorted(map(key, counts)), np.uint64)
    totals = {key(pair): n for pair, n in counts.items()}
    packed = elias_fano.Pairs.pack(keys, np.array([totals[int(k)] for k in keys], np.int64))
    pairs = elias_fano.Pairs(elias_fano.views(elias_fano.to_bytes(packed)))
    asked = np.array([key((a, b)) for a in range(42) for b in (0, 1, 2, 3, 77, (1 << 36) - 1)], np.uint64)
    for k, found in zip(asked.tolist(), elias_fano.frequencies(pairs.values(asked))):
        assert found <= totals.get(k, 0) + 1e-6 * found and found >= totals.get(k, 0) * 0.9


def tokens_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "</s>"]


@pytest.mark.parametrize("block", [40, 3_000_000])
def test_scores_equal_plain_counts(spark, block):
    """Made-up texts with odd rows, in one block or in several of them."""
    rng = random.Random(9)
    word = lambda: rng.choice(["The", "the", "é", "É", "cat,", " x", "漢字"]) + rng.choice(["", "", str(rng.randint(0, 9))])
    rows = [(i, rng.choice([" ", "\n", "\t "]).join(word() for _ in range(rng.randint(0, 30)))) for i in range(120)]
    rows += [(500, None), (501, ""), (502, " \n "), (None, "the cat, unseen"), (3, "the"), (3, "the"),
             (503, " ".join(word() for _ in range(20_000)))]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, shard int").coalesce(2)
    learned = F.col("doc_id") % 3 != 0
    taught = [tokens_of(text) for i, text in rows if i is not None and i % 3]
    words = Counter(t for text in taught for t in text)
    pairs = Counter(pair for text in taught for pair in zip(["<s>", *text], text))
    total = sum(words.values())
    alone = lambda t: (words[t] + 0.5) / (total + 0.5 * (len(words) + 1))
    follows = lambda a, b: (pairs[a, b] + language_model.PRIOR * alone(b)) / (
        (words["</s>"] if a == "<s>" else words[a]) + language_model.PRIOR)
    expected = sorted(((-1 if i is None else i), len(t), sum(x in words for x in t), round(sum(map(math.log10, map(alone, t))), 6),
                       sum(math.log10(follows(a, b)) for a, b in zip(["<s>", *t], t)))
                      for i, t in ((i, tokens_of(text)) for i, text in rows))
    found = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 6), r["score"])
                   for r in language_model.score_texts(docs, learned, block_tokens=block).collect())
    assert [r[:4] for r in found] == [r[:4] for r in expected]
    assert [r[4] for r in found] == pytest.approx([r[4] for r in expected], rel=0.02)


def test_nothing_to_learn_or_to_score(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = language_model.score_texts(docs, F.lit(None).cast("boolean")).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["score"]) == (3, 0, 0, 0.0)
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
