"""Fingerprints against a plain Python version."""

import re

from pyspark.sql import functions as F

from ballotlake.llm import fingerprints as fp
from tests.llm.support import odd_texts, prose


def brute_chains(text):
    """The chains of content words, as text."""
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    content = [w for w in words if w not in fp.ANCHORS]
    starts, before = {0}, 0
    for word in words:
        if word in fp.ANCHORS:
            starts.add(before)
        else:
            before += 1
    chains = {" ".join(content[i:i + fp.CHAIN]) for i in starts if i < len(content)}
    return chains or {text or ""}


def test_signatures_are_those_of_the_chains(spark):
    texts = [*odd_texts(), "The cat sat on the old mat.", "  the of, and", "!?", "und der  die\tHund,beißt", "a_b the c"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, fingerprint string")
    rows = fp.fingerprint_documents(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        chains = brute_chains(row.text)
        hashed = spark.createDataFrame([(c,) for c in chains], "c string").select(F.hash("c")).collect()
        assert row.signatures == sorted({h[0] for h in hashed})
        assert row.fingerprint == "".join(f"{s & 0xFFFFFFFF:08X}" for s in row.signatures)


def test_likeness_is_jaccard_down_to_a_floor(spark):
    sets = [(list(range(10)), list(range(5, 15))), ([1], [1]), ([1], [2]), ([1], list(range(100))),
            (list(range(10)), list(range(9, 60))), (list(range(20)), [*range(19), 70])]
    rows = spark.createDataFrame(sets, "a array<int>, b array<int>").select(
        "a", "b", fp.likeness(F.col("a"), F.col("b"), 0.05).alias("near")).collect()
    for a, b, near in rows:
        exact = len(set(a) & set(b)) / len(set(a) | set(b))
        assert near == (exact if exact >= 0.05 else 0)


def test_edits_change_only_the_chains_around_them(spark):
    words = prose(3, 600)
    changed = words[:100] + ["new"] + words[101:400] + words[402:]
    docs = spark.createDataFrame([(" ".join(words), " ".join(changed), " ".join(prose(4, 600)))], "a string, b string, c string")
    a, b, c = (fp.chain_signatures(F.regexp_replace(name, "the[0-9]+", "the")) for name in "abc")
    near, far = docs.select(fp.likeness(a, b), fp.likeness(a, c)).first()
    assert near > 0.7 and far == 0
    assert docs.select(fp.chain_signatures(F.lit(None).cast("string"))).first()[0]
