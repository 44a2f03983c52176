"""Exact and near copies, repeated lines and benchmark leaks against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import decontaminate, exact_dedup, line_templates, near_dedup

LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})
DOCS = "doc_id long, text string, extra int"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies with changed words, odd rows, one very long text."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    base = [word() for _ in range(150)]
    rows = []
    for i in range(60):  # one large group around a text, some members just outside of it
        words = list(base)
        for _ in range(rng.randint(0, 7)):
            words[rng.randrange(len(words))] = rng.choice(base)
        rows.append((i, " ".join(words)))
    rows += [(100 + i, " ".join(word() for _ in range(rng.randint(1, 90)))) for i in range(40)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "One two"), (204, "one  TWO"), (205, rows[60][1].upper()),
             (206, " ".join(word() for _ in range(20_000))), (None, "no id at all"), (None, "no id at all"),
             (3, rows[3][1]), (3, rows[3][1])]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1) for r in rows], DOCS)


def test_exact_copies(spark, texts):
    found = exact_dedup.exact_copies(frame(spark, texts)).collect()
    groups = {}
    for doc_id, text in texts:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [(i, keep, len(ids), i == keep, digest) for i in ids]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_ambiguous_chunk_identifiers_are_made_again(spark, texts):
    def weak(digest, seed):
        return exact_dedup.identifier(digest, seed) if seed else F.lit(7).cast("long")
    strong = exact_dedup.exact_copies(frame(spark, texts)).collect()
    assert sorted(map(str, exact_dedup.exact_copies(frame(spark, texts), weak).collect())) == sorted(map(str, strong))


def test_parity_bits_never_hide_a_shared_shingle(spark):
    rng = np.random.default_rng(5)
    sets = []
    for size in (1, 40, 700, 9_000):  # more shingles than cells, too
        base = rng.choice(1 << 40, 2 * size, replace=False).astype(np.uint64)
        sets += [base[:size], base[size // 3:size + size // 3], base[size:]]
    frame = spark.createDataFrame([(i, len(s), near_dedup.packed(s)) for i, s in enumerate(sets)],
                                  "i int, n int, shingles binary").withColumn("parity", near_dedup.parity("shingles"))
    pairs = frame.alias("a").join(frame.alias("b"), F.col("a.i") <= F.col("b.i")).select(
        F.col("a.i"), F.col("b.i"), near_dedup.most_shared("a", "b")).collect()
    shared = {(a, b): len(np.intersect1d(sets[a], sets[b])) for a, b, _ in pairs}
    assert all(bound >= shared[a, b] for a, b, bound in pairs)
    assert all(bound == len(sets[a]) for a, b, bound in pairs if a == b)
    assert next(bound for a, b, bound in pairs if (a, b) == (3, 5)) < 5  # two sets of 40 with nothing in common


def test_shingle_sets_keep_all_bits():
    hashes = np.array([5, 5 + (1 << 40), 5 + (1 << 63)], np.uint64)
    assert near_dedup.unpacked(near_dedup.packed(hashes)).tolist() == hashes.tolist()


def test_near_copies(spark, texts):
    sets = [shingles(t) for _, t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    expected = []
    for i, (doc_id, _) in enumerate(texts):
        ids = [texts[j][0] for j, g in enumerate(group) if g == group[i] and texts[j][0] is not None]
        first = min(ids, default=None)
        expected.append((doc_id, len(sets[i]), first, doc_id == first))
    found = near_dedup.near_copies(frame(spark, texts)).select("doc_id", "n_shingles", "component_id", "kept")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    kept = near_dedup.without_near_copies(frame(spark, texts))
    assert kept.columns == ["doc_id", "text", "extra"]
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + sum(
        1 for _ in {t for (_, t), s in zip(texts, sets) if not s})


def test_leaks(spark, texts):
    long_text = texts[106][1].split()
    items = [(1, " ".join(long_text[7000:7030])), (2, " ".join(long_text[50:250])), (3, "never said by anyone in these"),
             (4, None), (5, ""), (6, "one two"), (None, " ".join(long_text[10:22])), (1, " ".join(long_text[7000:7030]))]
    found = decontaminate.leaks(frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    expected = {(d, i) for d, t in texts for i, item in items
                if shingles(item) and 100 * len(shingles(item) & shingles(t)) >= 75 * len(shingles(item))}
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
    assert {(206, 1), (206, 2), (206, None), (203, 6)} <= expected


def test_filter_lets_few_others_through(spark):
    numbers = np.random.default_rng(4).integers(-(1 << 63), 1 << 63, 220_000)
    held, others = numbers[:20_000], numbers[20_000:]
    bits = decontaminate.bit_filter(spark.createDataFrame([(int(n),) for n in held], "number long"))
    assert decontaminate.among(held.view(np.uint64), bits).all()
    assert decontaminate.among(others.view(np.uint64), bits).mean() < 1e-4


def test_single_words_cost_no_document_its_place(spark):
    docs = frame(spark, [(1, "Paris is a city"), (2, "a question of seven words and its answer")])
    items = spark.createDataFrame([(1, "Paris"), (2, "question of seven words and its answer")], "item_id long, text string")
    assert decontaminate.leaks(docs, items).count() == 2
    assert [r["doc_id"] for r in decontaminate.without_leaks(docs, items).collect()] == [1]


def test_leaks_of_few_words(spark):
    rng = random.Random(5)
    words = [f"w{rng.randrange(10 ** 6)}" for _ in range(40_000)]
    docs = [(i, " ".join(words[200 * i:200 * i + 200])) for i in range(200)]
    items = [(10 * i + n, " ".join(words[200 * i + 90:200 * i + 90 + n]).upper()) for i in range(200) for n in range(1, 8)]
    found = decontaminate.leaks(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    held = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert {(i, 10 * i + n) for i in range(200) for n in range(1, 8)} <= held
    texts = {i: f" {t} " for i, t in docs}
    wanted = dict(items)
    assert all(f" {wanted[i].lower()} " in texts[d] for d, i in held)


def test_repeated_lines(spark):
    # made-up log lines and notices
    rows = [(1, "Session 17 opened for user anna on host 4\nfirst own line\nShared notice"),
            (2, "Session 99 opened for user anna on host 8\nsecond own line\n\nShared notice"),
            (3, None), (4, ""), (None, "Shared notice"), (5, "Shared notice")]
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_repeated_lines(frame(spark, rows)).collect()}
    assert found[1] == rows[0][1] or found[None] == "Shared notice"
    assert found[2] == "second own line\n"
    assert found[3] is None and found[4] == "" and found[5] == ""


def test_templates_that_begin_alike(spark):
    # made-up log lines
    kinds = ["connection from {} closed by peer", "{} has started to copy files", "cache of {} is full again",
             "no answer from {} within time"]
    names = ["anna", "berta", "carla", "dora", "emma"]
    rows = [(d, "\n".join(f"2024-01-0{d} 10:0{d}:17 INFO " + kind.format(name) for kind in kinds))
            for d, name in enumerate(names, 1)]
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_repeated_lines(frame(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "", 3: "", 4: "", 5: ""}


def test_lines_that_state_different_facts_stay(spark):
    # made-up facts
    capitals = {"Spain": "Madrid", "France": "Paris", "Italy": "Rome", "Peru": "Lima", "Kenya": "Nairobi", "Japan": "Tokyo"}
    rows = [(i, f"The capital of {land} is the city {city}\nShe grew up in the old city of {city}\nBorn in {city}, painter")
            for i, (land, city) in enumerate(capitals.items())]
    rows += [(10, "She was born in London and later became a famous chemist"),
             (11, "She was born in Vienna and later became a famous painter")]
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_repeated_lines(frame(spark, rows)).collect()}
    assert found == dict(rows)


def test_random_lines_against_brute_force(spark):
    """Lines of words only repeat equal lines; the first document keeps them."""
    rng = random.Random(8)
    line = lambda: " ".join(rng.choice(["red", "green", "blue", "tree"]) for _ in range(rng.randint(1, 5)))
    rows = [(i, "\n".join(line() for _ in range(6))) for i in range(60)]
    first = {}
    for i, text in rows:
        for part in text.split("\n"):
            first.setdefault(part, i)
    expected = {i: "\n".join(part for part in text.split("\n") if first[part] == i) for i, text in rows}
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_repeated_lines(frame(spark, rows)).collect()}
    assert found == expected


def test_lines_of_little_but_fields_repeat_only_equal_lines(spark):
    # made-up prices, dates, links, rows of numbers and paragraphs without spaces
    lines = [("$12.50", "$13.75"), ("2024-01-02", "2023-05-06"), ("http://a.example/1", "http://b.example/2"),
             ("12 7 9 44", "3 8 1 52"), ("我们在2024年去了北京的长城", "他们从1999年起住在上海的郊区")]
    rows = [(1, "\n".join(a for a, _ in lines)), (2, "\n".join(b for _, b in lines)), (3, "$12.50\n版权所有2023年某某出版有限公司"),
            (4, "版权所有2024年某某出版有限公司")]
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_repeated_lines(frame(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: rows[1][1], 3: "版权所有2023年某某出版有限公司", 4: ""}


@pytest.mark.parametrize("job", [
    exact_dedup.exact_copies, near_dedup.near_copies, near_dedup.without_near_copies, line_templates.drop_repeated_lines])
def test_empty_tables(spark, job):
    assert job(frame(spark, [])).count() == 0


def test_empty_benchmark(spark, texts):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.leaks(frame(spark, texts), none).count() == 0
    assert decontaminate.leaks(frame(spark, []), none).count() == 0
