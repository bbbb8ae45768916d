"""Licence notices in documents: winnowed word n-grams pick candidates, alignment confirms them."""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.llm.license_templates import NAMES, TEMPLATES, VARIANTS

GRAM_WORDS = 3                 # fewer for templates where the words that may be missing can break all of these
BAND = 8                       # words that a match may have gained or lost against its template
MIN_COVERAGE = 0.8             # of the template's words

TOKEN = re.compile(r"[^\W_]+")


class Match(NamedTuple):
    """A licence found in a text: the share of its template that matches, and where (characters)."""

    license: str
    template: int
    coverage: float
    start: int
    end: int


def telling_words(words: Sequence[str]) -> set[str]:
    """Names, variants and version numbers: the words that tell licences apart."""
    return {w for w in words if w in NAMES or any(map(str.isdigit, w))}


class TemplateIndex:
    """Words of every template and an inverted index from its winnowed n-grams to their places.

    Of each window of neighbouring n-grams the one with the least hash is kept. Windows are no longer than the run of
    words that every match shares with its template, so each match has a kept n-gram; short templates keep them all.
    """

    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float = MIN_COVERAGE):
        self.names = [name for name, _ in templates]
        self.words = [TOKEN.findall(text.lower()) for _, text in templates]
        self.telling = [telling_words(words) for words in self.words]
        self.places: dict[tuple[str, ...], list[tuple[int, int]]] = defaultdict(list)
        for template, words in enumerate(self.words):
            run = shared_run(len(words), min_coverage)
            size = min(GRAM_WORDS, run)
            for at in winnowed([tuple(words[at:at + size]) for at in range(len(words) - size + 1)], run - size + 1):
                self.places[tuple(words[at:at + size])].append((template, at))
        self.sizes: dict[str, set[int]] = defaultdict(set)
        for gram in self.places:
            self.sizes[gram[0]].add(len(gram))


def winnowed(grams: Sequence[tuple[str, ...]], window: int) -> list[int]:
    """Places of the n-grams that have the least hash in some window of ``window`` neighbours (the last of equals)."""
    hashes = [(zlib.crc32(" ".join(gram).encode()), -at) for at, gram in enumerate(grams)]
    return sorted({-min(hashes[at:at + window])[1] for at in range(max(1, len(grams) - window + 1))})


def shared_run(words: int, min_coverage: float) -> int:
    """Some run of a template's words is at least as long in every match.

    The words that may be missing part the others into runs, and the longest has at least their mean length.
    """
    missing = words - math.ceil(min_coverage * words)
    return max(1, math.ceil((words - missing) / (missing + 1)))


def align(template: list[str], words: list[str], offset: int) -> tuple[int, int, int]:
    """Most template words that occur in order in ``words`` near the diagonal ``offset``.

    Returns their number and the first and last matching word. Only places within ``BAND`` words
    of the diagonal are compared, so the work grows with the template and not with its square.
    """
    best = {0: (0, 0, -1)}  # by place relative to the diagonal: matches, minus first word, last word
    row = {d: (0, 0, -1) for d in range(-BAND, BAND + 2)}
    for i, word in enumerate(template):
        new = {}
        for d in range(-BAND, BAND + 1):
            at = i + offset + d
            found = max(row.get(d + 1, (0, 0, -1)), new.get(d - 1, (0, 0, -1)))
            if 0 <= at < len(words) and words[at] == word:
                count, first, _ = row[d]
                found = max(found, (count + 1, first if count else -at, at))
            new[d] = found
        new[BAND + 1] = (0, 0, -1)
        row = new
    best = max(row.values())
    return best[0], -best[1], best[2]


def find_licenses(text: str | None, index: TemplateIndex, min_coverage: float = MIN_COVERAGE) -> list[Match]:
    """Every place where a text has ``min_coverage`` of a template's words in order, and all those
    that tell its licence from others.

    Of overlapping matches the one with more matching words is reported.
    """
    spans = [(m[0], m.start(), m.end()) for m in TOKEN.finditer(text or "")]
    words = [w.lower() for w, _, _ in spans]
    diagonals: dict[int, set[int]] = defaultdict(set)
    for at, word in enumerate(words):
        for size in index.sizes.get(word, ()):
            for template, place in index.places.get(tuple(words[at:at + size]), ()):
                diagonals[template].add(at - place)
    found = []
    for template, offsets in diagonals.items():
        for offset in sorted(offsets):
            template_words, telling = index.words[template], index.telling[template]
            if not telling.issubset(words[max(0, offset - BAND):max(0, offset + len(template_words) + BAND)]):
                continue
            count, first, last = align(template_words, words, offset)
            if count < min_coverage * len(template_words):
                continue
            there = set(words[first:last + 1])
            if telling <= there and not (there & VARIANTS) - telling:
                found.append((count, -first, last, template))
    taken: list[tuple[int, int]] = []
    matches = []
    for count, first, last, template in sorted(found, reverse=True):
        if all(last < a or -first > b for a, b in taken):
            taken.append((-first, last))
            matches.append(Match(index.names[template], template, count / len(index.words[template]),
                                 spans[-first][1], spans[last][2]))
    return sorted(matches, key=lambda m: m.start)


def licenses_in(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES,
                min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id`` and ``licenses`` of every row: licence, template, coverage, start and end of each match.

    Texts without a notice, null and empty ones included, have an empty list; repeated rows are scanned again.
    """
    kinds = pa.list_(pa.struct([("license", pa.string()), ("template", pa.int32()), ("coverage", pa.float64()),
                                ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates, min_coverage)
        for batch in batches:
            found = [[m._asdict() for m in find_licenses(t.as_py(), index, min_coverage)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kinds)], ["doc_id", "licenses"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, licenses array<struct<license: string, template: int, coverage: double, start: int, end: int>>")
