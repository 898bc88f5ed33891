"""Operators on documents against plain Python versions, with odd rows."""

import collections
import itertools
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotlake.llm import license_scan, line_dedup, mixing, near_duplicates, packing, quality_model, quality_rules
from tests.llm.support import DOCS, documents, odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_groups(texts, size):
    group = {i: i for i in texts}
    sets = {i: shingle_set(t, size) for i, t in texts.items()}
    for a, b in itertools.combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * both >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_near_duplicates_equal_all_pairs(spark):
    texts = dict(enumerate(odd_texts()))
    for i in range(20, 90):  # copies of one text, each with its own changed words
        words = prose(9, 150)
        for k in range(i % 5):
            words[(i * 7 + k * 31) % 150] = f"new{i}_{k}"
        texts[i] = " ".join(words)
    rows = near_duplicates.near_duplicate_groups(spark, documents(spark, texts), 4).collect()
    assert {r.doc_id: r.component_id for r in rows} == brute_groups(texts, 4)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(shingle_set(t, 4)) for i, t in texts.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_rows_without_id_are_kept_apart(spark):
    text = " ".join(prose(1, 30))
    docs = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    rows = sorted(map(tuple, near_duplicates.near_duplicate_groups(spark, docs).select("doc_id", "kept").collect()),
                  key=str)
    assert rows == [(1, True), (1, True), (2, False), (None, True), (None, True)]


def one_word_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_line_dedup_equals_comparison_of_all_lines(spark):
    line = prose(4, 14)
    texts = {1: "\n".join([" ".join(line), "short line", " ".join(prose(5, 20))]),
             2: "\n".join(["short line", " ".join(line[:6] + ["changed"] + line[7:]), "own words stay here all right"]),
             3: "\n".join([" ".join(line[:3] + line[4:]), " ".join(line[:3] + line[5:]), " ".join(prose(5, 20))]),
             4: " ".join(line + ["added"]), 5: None, 6: "", 7: "\n\n".join(["five words are quite enough"] * 2),
             8: "\n".join(" ".join(prose(6, 11)[:-1] + [f"n{i}"]) for i in range(300))}
    gone, seen = collections.Counter(), []
    kept = {}
    for i, text in texts.items():
        left = []
        for part in (text or "").split("\n"):
            words = part.split()
            again = bool(words) and any(
                words == w or len(words) >= 10 and len(w) >= 10 and one_word_apart(words, w) for w in seen)
            gone[i] += again
            left += [] if again else [part]
            if words:
                seen.append(words)
        kept[i] = "\n".join(left) if "".join(left).strip() else ""
    rows = line_dedup.deduplicate_lines(spark, documents(spark, texts)).collect()
    assert {r.doc_id: r.n_removed for r in rows} == {i: gone[i] for i in texts}
    assert {r.doc_id: r.text.strip("\n") for r in rows if r.text} == {i: t.strip("\n") for i, t in kept.items() if t}
    assert [r.text for r in rows if r.doc_id == 5] == [None]


def test_packing_is_a_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = odd_texts()
    rows = packing.pack_documents(documents(spark, texts).repartition(2), path, 256, 4).collect()
    full = packing.WordIds(path).full
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == full.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in pieces] == [0, *np.cumsum([r.length for r in pieces])[:-1]]
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(r.length for r in rows) >= 256 * (len(sequences) - 2)


def test_closest_fill_equals_trying_everything():
    rng = np.random.default_rng(1)
    for _ in range(60):
        lengths = rng.integers(1, 40, 7).tolist()
        chosen = packing.closest_fill(collections.Counter(lengths), 60)
        rest = sorted(lengths)[:-1]
        best = max(s for n in range(7) for c in itertools.combinations(rest, n) if (s := sum(c) + max(lengths)) <= 60)
        assert sum(k * n for k, n in chosen.items()) == best
        assert not collections.Counter(chosen) - collections.Counter(lengths)


def test_text_statistics_equal_plain_counts(spark):
    texts = odd_texts() + ["a b c d e f a b c d e g", "# $ a\nb\nb\n b\n\n"]
    rows = quality_rules.judge(spark, documents(spark, texts)).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        runs = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(repeated))
        assert r.base_failed == (len(words) < 10 or 5 * len(repeated) > len(words))
        assert not (r.base_failed and r.kept)


def test_cascade_gives_the_same_verdict_in_any_order(spark):
    rows = quality_rules.text_statistics(documents(spark, odd_texts() + ["LOUD! WORDS! HERE! " * 9, "a | b | " * 9]))
    rules = quality_rules.standard_rules()
    first, second = ([r[0] for r in rows.select(quality_rules.cascade(rules, order).isNull()).collect()]
                     for order in (list(rules), list(rules)[::-1]))
    assert first == second and first[-2:] == [False, False]


def brute_targets(sizes, weights, share, most):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), share * sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in sizes if s not in full)
        over = {s for s in sizes if s not in full and rest * weight[s] / free > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else rest * weight[s] / free for s in sizes}
        full |= over


def test_mix_meets_its_targets(spark):
    texts = {i: " ".join(prose(i, 3 + i % 40)) for i in range(900)} | {900: None, 901: ""}
    docs = documents(spark, texts)
    rows, _ = mixing.mixing_plan(spark, docs)
    rows = rows.collect()
    sizes = collections.Counter()
    taken = collections.Counter()
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.doc_id] or "")) and r.taken in (0, r.size, 2 * r.size)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    targets = brute_targets(sizes, (5, 2, 1), 1.5, 2)
    assert {r.source: r.target for r in rows} == pytest.approx(targets)
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in targets.items())
    mixed = mixing.mix_documents(spark, docs)
    assert mixed.columns == docs.columns
    counts = dict(mixed.groupBy("doc_id").count().collect())
    assert all(counts.get(r.doc_id, 0) == len(r.shards) for r in rows)


def test_quality_model_learns_held_out_labels():
    clean = [". ".join(" ".join(prose(i * 50 + k, 9)) for k in range(6)) for i in range(150)]
    junk = [" ".join(w + "###" for w in prose(i, 50)) if i % 2 else " ".join([prose(i, 1)[0]] * 60) for i in range(150)]
    net = quality_model.train(clean[:100] + junk[:100], np.repeat([1.0, 0.0], 100).astype(np.float32), steps=200)
    assert (quality_model.score(net, clean[100:]) >= 0.5).mean() > 0.9
    assert (quality_model.score(net, junk[100:]) < 0.5).mean() > 0.9
    assert all(0 <= p <= 1 for p in quality_model.score(net, odd_texts()))
    assert quality_model.score(quality_model.train([], np.zeros(0, np.float32)), ["x"])[0] == 0.5


def test_license_scan_finds_whole_and_altered_notices(spark):
    mit = license_scan.NOTICES["MIT"]
    texts = odd_texts() + [
        f"Intro. {mit[0]}. More words. {mit[0].upper()}!", mit[1].replace("free of charge", "without charge"),
        "A license to fish is not software.", "x " * 3000 + license_scan.NOTICES["Apache-2.0"][0]]
    rows = license_scan.scan_licenses(documents(spark, texts)).collect()
    first = len(odd_texts())
    assert sorted((r.doc_id - first, r.license) for r in rows) == [(0, "MIT"), (0, "MIT"), (1, "MIT"), (3, "Apache-2.0")]
    assert all(texts[r.doc_id][r.start:r.start + r.length] == r.notice for r in rows)


def test_neighbouring_licenses_keep_their_names():
    scanner = license_scan.Scanner(license_scan.NOTICES, license_scan.COVERAGE)
    names = {
        "Released under the BSD License": ["LicenseRef-BSD"], "Released under the Foo License": [],
        "This work is licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 3": ["GPL-3.0"],
        "Licensed under the GNU Lesser General Public License v2.1": ["LGPL-2.1"],
        "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"], "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "Licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"], "Licensed under CC BY 3.0.": ["CC-BY-3.0"],
        "Released under the Changed MIT License": [], "SPDX-License-Identifier: MPL-2.0": ["MPL-2.0"]}
    assert {text: [hit[0] for hit in scanner.scan(f"Some words. {text} and more.")] for text in names} == names
    notice = "Licensed under the Apache License, Version 2.0"
    assert scanner.scan(f"The end of the story. {notice}") == [("Apache-2.0", 22, len(notice), 1.0)]


def test_whole_license_texts_are_told_apart():
    scanner = license_scan.Scanner(license_scan.NOTICES, license_scan.COVERAGE)
    whole = {name: max(texts, key=len) for name, texts in license_scan.NOTICES.items() if len(max(texts, key=len)) > 500}
    assert {"GPL-2.0", "LGPL-2.1", "AGPL-3.0", "MPL-2.0", "BSD-2-Clause", "ISC", "Unlicense"} <= set(whole)
    for name, text in whole.items():
        hit = max(scanner.scan(f"Some words. {text} And more."), key=lambda h: h[2])
        assert (hit[0], hit[3]) == (name, 1.0)


def test_alignment_keeps_common_order():
    assert license_scan.align("a x b c d".split(), "a b y c d".split()) == [(0, 0), (2, 1), (3, 3), (4, 4)]
    assert license_scan.align("one two".split(), "two one".split()) in ([(0, 1)], [(1, 0)])


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [near_duplicates.near_duplicate_groups(spark, none), line_dedup.deduplicate_lines(spark, none),
               packing.pack_documents(none, path), quality_rules.judge(spark, none), mixing.mix_documents(spark, none),
               quality_model.score_documents(none, quality_model.fit(none, labels)), license_scan.scan_licenses(none)]
    assert [r.count() for r in results] == [0] * len(results)
    assert results[0].where(F.lit(True)).columns == ["doc_id", "n_shingles", "component_id", "kept"]
