"""Hashing long texts piece by piece, and keeping near copies whole."""

import numpy as np

from ballotlake.llm import line_dedup, mixing, spans
from tests.llm.support import documents, prose


def test_long_texts_hash_like_short_ones(monkeypatch):
    text = (" ".join(prose(1, 3000)) + " \n " + "x" * 9000 + " end").encode()
    data, offsets = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    whole = spans.word_hashes(data, offsets)
    monkeypatch.setattr(spans, "BLOCK_BYTES", 500)
    pieces = spans.word_hashes(data, offsets)
    assert all(np.array_equal(a, b) for a, b in zip(whole, pieces))


def test_power_tables_stay_short():
    assert len(spans.powers(spans.KEPT_POWERS * 3)) == spans.KEPT_POWERS * 3
    assert all(len(table) <= spans.KEPT_POWERS for table in spans._powers.values())


def test_texts_that_would_lose_most_lines_stay_whole(spark):
    lines = [" ".join(prose(i, 12)) for i in range(10)]
    texts = {1: "\n".join(lines), 2: "\n".join(lines[:9] + ["something of its own"]), 3: "\n".join(lines[:4] + lines[:1]),
             4: "\n".join(lines[:3] + [" ".join(prose(70 + i, 12)) for i in range(7)])}
    docs = documents(spark, texts).selectExpr("*", "'mine' AS _gone")
    rows = {r.doc_id: r for r in line_dedup.deduplicate_lines(spark, docs, most_lost=0.5).collect()}
    assert rows[1].text == texts[1] and rows[2].text == texts[2] and rows[2].n_removed == 0
    assert rows[3].text == "" and rows[4].text == "\n".join(texts[4].split("\n")[3:])
    assert {r._gone for r in rows.values()} == {"mine"}


def test_a_very_long_document_does_not_keep_a_source_from_its_target(spark):
    sizes = [5000] + [100 + 7 * i for i in range(40)]
    rows = [(i, "word " * n, "a" if i < 30 else "b") for i, n in enumerate(sizes)]
    plan, _ = mixing.mixing_plan(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for source in "ab":
        mine = [r for r in plan.collect() if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 100
