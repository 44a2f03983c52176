"""Find license notices and license texts in documents.

The templates are whole license texts and the usual short notices, both kept in
the folder ``license_texts``.  Documents that share some words with a template
are candidates.  For a short notice a banded alignment then says how much of it
a document really has, and where; for a long text, its runs of three words do.
Of templates found at one place, the one with the most words there counts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.common import read
from eventlens.llm.shingles import PUNCTUATION, shingle_slices

TEXTS = Path(__file__).with_name("license_texts")
#: Templates are looked up by runs of three words, those of up to ``SHORT`` words
#: by single words, as a changed word may leave no such run.
WORDS, SHORT = 3, 12
#: Templates of more words are long texts, of which a passage will do.
LONG, PASSAGE = 80, 20
#: Words that may be missing or added on the way, in a notice and in a long text,
#: and part of a notice that must match.
BAND, DRIFT, COVERAGE = 4, 50, 0.75

FOUND = "doc_id long, license string, coverage double, start long, end long"
_WORD = re.compile(r"(?:[^\W_]|[^\x00-\x7f])+")

#: License, matched words, coverage, first and last word.
Match = tuple[str, int, float, int, int]


def known_templates() -> list[tuple[str, str]]:
    """(license, text) of all templates; licenses go by their SPDX names where there is one."""
    notices = (TEXTS / "notices.tsv").read_text("utf-8").splitlines()
    texts = [(path.stem, path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    return texts + [tuple(line.split("\t", 1)) for line in notices]


def words_of(text: str) -> list[tuple[str, int, int]]:
    """Words with their spans; everything in ASCII but letters and digits parts them."""
    return [(m[0].lower(), m.start(), m.end()) for m in _WORD.finditer(text)]


def hashes_of(text: str, size: int) -> np.ndarray:
    return next(shingle_slices(pa.array([text]), size, PUNCTUATION))[1]


def template_index(templates: Sequence[tuple[str, str]], size: int) -> dict[int, list[tuple[int, int]]]:
    """Hash of ``size`` words to the templates (by number) that are looked up by it, and at which word.

    With single words, a short notice is looked up by its longest ones: one more
    than may be missing, so that one of them is always there.
    """
    index = defaultdict(list)
    for number, (_, text) in enumerate(templates):
        words = [w for w, _, _ in words_of(text)]
        if (len(words) <= SHORT) != (size == 1):
            continue
        places = range(len(words) - size + 1)
        if size == 1:
            missing = int(len(words) * (1 - COVERAGE))
            places = sorted(places, key=lambda i: -len(words[i]))[:missing + 1]
        hashes = hashes_of(text, size)
        for place in places:
            index[int(hashes[place])].append((number, place))
    return dict(index)


def align(notice: list[str], words: list[str], offset: int, band: int = BAND) -> tuple[int, int, int]:
    """(matched words, first, last) of the best alignment near ``offset``.

    Word i of the notice may meet the words from i + offset - band to
    i + offset + band.  Of equal alignments the shortest wins.
    """
    none = (0, 0, 0)  # matched, minus the length so far, first word
    width = 2 * band + 1
    above = [none] * width
    for i, wanted in enumerate(notice):
        row: list[tuple[int, int, int]] = []
        for k in range(width):
            at = i + offset + k - band
            best = above[k]
            if 0 <= at < len(words) and words[at] == wanted:
                first = best[2] if best[0] else at
                best = (best[0] + 1, first - at, first)
            if k + 1 < width:
                best = max(best, above[k + 1])
            if k:
                best = max(best, row[k - 1])
            row.append(best)
        above = row
    matched, length, first = max(above)
    return matched, first, first - length


def notice_matches(name: str, notice: list[str], words: list[str], offsets: set[int]) -> Iterator[Match]:
    """Where ``words`` have enough of a short notice, near the given offsets."""
    done = -BAND - len(notice)
    for offset in sorted(offsets):
        if offset < done:
            continue
        matched, first, last = align(notice, words, offset)
        if matched >= COVERAGE * len(notice):
            done = last + 1
            yield name, matched, matched / len(notice), first, last


def passage_matches(name: str, size: int, hits: np.ndarray) -> Iterator[Match]:
    """Passages of a text of ``size`` words, given (place in it, place in the document) of equal runs.

    Runs that the text has once tell its copies apart: those of one copy have
    about the same offset.
    """
    places, offsets = hits[:, 0], hits[:, 1] - hits[:, 0]
    _, back, times = np.unique(hits[:, 1], return_inverse=True, return_counts=True)
    sure = np.sort(offsets[times[back] == 1])
    for copy in np.split(sure, np.flatnonzero(np.diff(sure) > DRIFT) + 1):
        if not len(copy):
            continue
        own = (offsets >= copy[0]) & (offsets <= copy[-1])
        matched = len(np.unique(places[own][:, None] + np.arange(WORDS)))
        first, last = int(hits[own, 1].min()), int(hits[own, 1].max()) + WORDS - 1
        if matched >= PASSAGE and 2 * matched >= last - first + 1:
            yield name, matched, matched / size, first, last


def best_matches(matches: list[Match]) -> list[Match]:
    """Of matches that overlap, the one with the most words, then with the largest part of its template."""
    best: list[Match] = []
    for match in sorted(matches, key=lambda m: (-m[1], -m[2], m[0], m[3])):
        if all(match[4] < other[3] or other[4] < match[3] for other in best):
            best.append(match)
    return sorted(best, key=lambda m: m[3])


def scan_text(text: str, hits: dict[int, list[tuple[int, int]]],
              templates: list[tuple[str, list[str]]]) -> Iterator[dict]:
    """Licenses found in ``text``, given the places that it shares with each template."""
    spans = words_of(text)
    words = [w for w, _, _ in spans]
    matches: list[Match] = []
    for number, places in hits.items():
        name, template = templates[number]
        if len(template) > LONG:
            matches += passage_matches(name, len(template), np.array(places))
        else:
            matches += notice_matches(name, template, words, {at - place for place, at in places})
    for name, _, coverage, first, last in best_matches(matches):
        yield {"license": name, "coverage": coverage, "start": spans[first][1], "end": spans[last][2]}


def license_scanner(templates: Sequence[tuple[str, str]]):
    """A function for mapInArrow over (doc_id, text)."""
    indexes = [(size, template_index(templates, size)) for size in (1, WORDS)]
    split = [(name, [w for w, _, _ in words_of(text)]) for name, text in templates]
    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()),
                        ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = np.uint64((1 << 22) - 1)
        filters = []
        for size, index in indexes:
            known = np.array(sorted(index), np.uint64)
            few = np.zeros(1 << 22, bool)
            few[known & mask] = True
            filters.append((size, index, known, few))
        for batch in batches:
            rows = []
            hits: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
            for size, index, known, few in filters:
                for row, hashes, bounds in shingle_slices(batch.column("text"), size, PUNCTUATION):
                    near = np.flatnonzero(few[hashes & mask])
                    near = near[np.isin(hashes[near], known)]
                    owners = np.searchsorted(bounds, near, "right") - 1
                    for owner, at, value in zip(owners.tolist(), (near - bounds[owners]).tolist(), hashes[near].tolist()):
                        for number, place in index[value]:
                            hits[row + owner][number].append((place, at))
            for at in sorted(hits):
                rows += [{"doc_id": batch.column("doc_id")[at].as_py()} | found
                         for found in scan_text(batch.column("text")[at].as_py(), hits[at], split)]
            yield pa.RecordBatch.from_pylist(rows, schema)
    return scan


def license_spans(docs: DataFrame, templates: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """(doc_id, license, coverage, start, end) for each license found in ``docs`` (doc_id, text).

    ``templates`` are pairs of license and text, by default all known ones.
    ``coverage`` is the part of the template's words found, start and end are
    character positions in the text.  A null text has no licenses.
    """
    return docs.select("doc_id", "text").mapInArrow(license_scanner(templates or known_templates()), FOUND)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License notices in all documents."""
    return license_spans(read(spark, tables, "documents", "doc_id", "text"))
