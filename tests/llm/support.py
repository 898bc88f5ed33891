"""Small document tables with odd rows, made up for the tests."""

import random

WORDS = "the river takes old stones down past seven quiet mills where people once made paper and rope for ships".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, line string, size long, region string"


def prose(seed, n):
    rng = random.Random(seed)
    return [rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n)]


def documents(spark, texts):
    """A table with columns whose names the operators also use inside."""
    rows = [(i, t, "en", None if i % 5 == 4 else f"s{i % 3}", len(t or ""), "x", 7, None)
            for i, t in (texts.items() if isinstance(texts, dict) else enumerate(texts))]
    return spark.createDataFrame(rows, DOCS)


def odd_texts():
    base = prose(1, 120)
    changed = base[:50] + ["other"] + base[51:]
    return [" ".join(base), None, "", "  \n\t ", "word", " ".join(base), " ".join(changed), "x" * 50_000,
            "\n".join([" ".join(prose(2, 12))] * 3), "Ünïcödé ﬁ \x00 text \U0001f600", " ".join(prose(3, 9000))]
