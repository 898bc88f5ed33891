"""License notices in documents, found by patience alignment with templates.

Long words of each template show where a notice may stand.  The words around
such a place are aligned with the template: words that occur once in both are
anchors, the longest run of anchors in the same order is kept, and the gaps
between them are aligned in the same way.  The share of the template's words
that find a partner is its coverage.

Neighbouring licenses differ in a word or a number only.  So the words that name
a license, in braces in its template, must all find a partner, with no other
word among or right before them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.llm.license_templates import notices

#: Templates by SPDX identifier.
NOTICES = notices()
WORD = re.compile(r"\w+(?:\.\d+)*")
VERSION = re.compile(r"v?(\d+(?:\.\d+)*?)(?:\.0)*")
SEEDS = 3       # words of a template that may show a notice
COVERAGE = 0.8
#: Words that may stand among or before those that name a license.
PLAIN = frozenset("a an the of and or v version under to by with via in is terms conditions either".split())
#: Words that make another license of the one named before them.
QUALIFIERS = frozenset("nc nd sa clear style like".split())
FOUND = "doc_id long, license string, start long, length long, coverage double, notice string"


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places of equal words in ``a`` and ``b`` in common order, by patience alignment."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        low_a, high_a, low_b, high_b = gaps.pop()
        while low_a < high_a and low_b < high_b and a[low_a] == b[low_b]:
            pairs.append((low_a, low_b))
            low_a, low_b = low_a + 1, low_b + 1
        while low_a < high_a and low_b < high_b and a[high_a - 1] == b[high_b - 1]:
            high_a, high_b = high_a - 1, high_b - 1
            pairs.append((high_a, high_b))
        anchors = _in_order(_unique_to_both(a, low_a, high_a, b, low_b, high_b))
        if anchors:
            edges = [(low_a - 1, low_b - 1), *anchors, (high_a, high_b)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
            pairs += anchors
    return sorted(pairs)


def _unique_to_both(a, low_a, high_a, b, low_b, high_b) -> list[tuple[int, int]]:
    in_a, in_b = Counter(a[low_a:high_a]), Counter(b[low_b:high_b])
    place = {w: j for j, w in enumerate(b[low_b:high_b], low_b) if in_b[w] == 1}
    return [(i, place[w]) for i, w in enumerate(a[low_a:high_a], low_a) if in_a[w] == 1 and w in place]


def _in_order(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``anchors`` that rises in both places."""
    tops: list[int] = []
    top_of: list[int] = []
    before: list[int] = []
    for n, (_, j) in enumerate(anchors):
        pile = bisect_left(tops, j)
        before.append(top_of[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [j]
        top_of[pile:pile + 1] = [n]
    chain, n = [], top_of[-1] if top_of else -1
    while n >= 0:
        chain.append(anchors[n])
        n = before[n]
    return chain[::-1]


def plain_word(word: str) -> str:
    """``word`` in lower case and one spelling: v2.0 is 2."""
    word = word.lower()
    version = VERSION.fullmatch(word) if word[-1].isdigit() else None
    return version[1] if version else "license" if word == "licence" else word


class Template:
    """The words of a notice, and the places of those that name the license."""

    def __init__(self, name: str, text: str):
        self.name, self.words, self.names = name, [], []
        for n, part in enumerate(re.split("[{}]", text)):
            start = len(self.words)
            self.words += map(plain_word, WORD.findall(part))
            if n % 2:
                self.names.append([j for j in range(start, len(self.words)) if self.words[j] not in PLAIN])
        self.distinct = frozenset(self.words)
        self.needed = frozenset(self.words[j] for places in self.names for j in places)

    def named_in(self, words: list[str], pairs: list[tuple[int, int]]) -> bool:
        """Whether the aligned ``words`` name this license and no neighbour of it."""
        partner = {j: i for i, j in pairs}
        for places in self.names:
            own = [partner.get(j, -1) for j in places]
            if -1 in own or sum(w not in PLAIN for w in words[own[0]:own[-1] + 1]) != len(own):
                return False
            before, after = words[max(0, own[0] - 1)], words[own[-1] + 1:own[-1] + 2]
            if places[0] and own[0] and before not in PLAIN and before not in self.distinct:
                return False
            if not QUALIFIERS.isdisjoint(after):
                return False
        return True


class Scanner:
    """Finds the notices of ``templates`` in whole texts."""

    def __init__(self, templates: Mapping[str, list[str]], coverage: float):
        self.coverage = coverage
        self.templates = [Template(name, t) for name, texts in templates.items() for t in texts]
        uses = Counter(w for t in self.templates for w in t.distinct)
        self.by_seed: dict[str, list[tuple[int, int]]] = {}
        for n, template in enumerate(self.templates):
            # A needed word is always there, so the rarest one will do.
            seeds = ([min(template.needed, key=lambda w: (w[0].isdigit(), uses[w], w))] if template.needed else
                     sorted(template.distinct, key=lambda w: (template.words.count(w), -len(w), w))[:SEEDS])
            for seed in seeds:
                self.by_seed.setdefault(seed, []).extend(
                    (n, j) for j, w in enumerate(template.words) if w == seed and (
                        not template.needed or any(j in places for places in template.names)))

    def scan(self, text: str) -> list[tuple[str, int, int, float]]:
        """``(license, first character, length, coverage)`` of each notice; the best of overlapping ones."""
        if self.by_seed.keys().isdisjoint(map(plain_word, set(WORD.findall(text)))):
            return []
        places = list(WORD.finditer(text))
        words = [plain_word(p[0]) for p in places]
        hits, tried = [], set()
        for at, word in enumerate(words):
            for n, offset in self.by_seed.get(word, ()):
                template = self.templates[n]
                if (n, at - offset) in tried:
                    continue
                tried.add((n, at - offset))
                size = len(template.words)
                low = max(0, at - offset - size // 5)
                window = words[low:at - offset + size + size // 5]
                there = set(window)
                if not template.needed <= there or len(template.distinct - there) > size - self.coverage * size:
                    continue
                pairs = align(window, template.words)
                if len(pairs) >= self.coverage * size and template.named_in(window, pairs):
                    first, last = low + pairs[0][0], low + pairs[-1][0]
                    hits.append((2 * len(pairs) - size, len(pairs) / size, first, last, template.name))
        chosen: list[tuple] = []
        for hit in sorted(hits, key=lambda h: (-h[0], -h[1], h[2], h[4])):
            if all(hit[3] < other[2] or hit[2] > other[3] for other in chosen):
                chosen.append(hit)
        return [(name, places[first].start(), places[last].end() - places[first].start(), share)
                for _, share, first, last, name in sorted(chosen, key=lambda h: h[2])]


def scan_licenses(docs: DataFrame, templates: Mapping[str, list[str]] = NOTICES,
                  coverage: float = COVERAGE) -> DataFrame:
    """``(doc_id, license, start, length, coverage, notice)``, one row per notice found.

    ``start`` and ``length`` count characters of the text.  Of overlapping
    notices the one with most aligned words, less its missing ones, is named.  Null and empty texts hold
    none, repeated rows are reported each, and a null ``doc_id`` stays null.
    Other columns are ignored.
    """
    names = [column.split()[0] for column in FOUND.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, coverage)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                rows += [(doc_id, name, start, length, share, text[start:start + length])
                         for name, start, length, share in scanner.scan(text)]
            columns = zip(*rows) if rows else ((),) * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, FOUND)
