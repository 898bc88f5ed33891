"""Phrase mining against a plain count of all phrases."""

import collections
import random
import re

import numpy as np
import pytest

from ballotlake.llm import collocations
from ballotlake.llm.word_blocks import BREAK, word_blocks


def count_phrases(rows, longest):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts, totals


def brute_collocations(rows, least, longest=3, covered=50, top=2000):
    counts, totals = count_phrases(rows, longest)
    result = []
    for lang, f in counts.items():
        found = []
        frequent = [p for p in f if len(p) > 1 and f[p] >= least]
        longer = collections.Counter()
        for p in frequent:
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i:i + size]] = max(longer[p[i:i + size]], f[p])
        for p in frequent:
            score, k = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if not longer[p] or 100 * longer[p] < covered * f[p]:
                found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def made_up_rows():
    """Texts with set phrases, breaks, several languages and rare words, made up for the test."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(30)]
    rows = []
    for i in range(150):
        text = []
        for _ in range(60):
            text += rng.choice([["New", "York", "City"], ["old", "town"], [rng.choice(words)], [rng.choice(words)],
                                [f"rare{rng.randrange(500)}"], ["a,", "b"], ["x.\n"], ["ÜBER", "der\x0b"], ["\t \xa0z"]])
        rows.append((rng.choice(["en", "de", None, "und"]), " ".join(text)))
    return rows + [("en", None), ("en", ""), (None, " \n., "), ("fr", "one two"), ("en", "word " * 5000), ("en", "x" * 9000)]


@pytest.mark.parametrize("head, longest", [({1: 1 << 17, 2: 1 << 19}, 3), ({1: 12, 2: 9}, 4), ({1: 0, 2: 0}, 3)])
def test_collocations_equal_a_plain_count(spark, monkeypatch, head, longest):
    monkeypatch.setattr(collocations, "HEAD", head)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, w0 long")
    got = collocations.collocations(spark, docs, 10, longest, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_collocations(rows, 10, longest, top=40)


def test_an_empty_table_has_no_collocations(spark):
    assert collocations.collocations(spark, spark.createDataFrame([], "lang string, text string")).isEmpty()


def test_tiles_count_like_a_dictionary(monkeypatch):
    monkeypatch.setattr(collocations, "DENSE", 50)
    rng = np.random.default_rng(1)
    rows, columns = rng.zipf(1.3, 20_000) % 5000, rng.zipf(1.3, 20_000) % 5000
    a, b, n = collocations.tile_counts(rows, columns)
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == collections.Counter(zip(rows.tolist(), columns.tolist()))
    assert all(len(part) == 0 for part in collocations.tile_counts(rows[:0], rows[:0]))


def test_blocks_hold_each_run_of_words_once():
    text = b" ".join(b"%d" % i for i in range(500)).replace(b" 77 ", b"\xff")
    whole = text.replace(BREAK, b" \xff ").split()
    for overlap in (0, 1, 2):
        runs = [tuple(block[i:i + overlap + 1]) for block in word_blocks(text, overlap, 64) for i in range(len(block) - overlap)]
        assert runs == [tuple(whole[i:i + overlap + 1]) for i in range(len(whole) - overlap)]
