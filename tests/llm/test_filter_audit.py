"""The filter audit against running every order step by step."""

import itertools
import re

from ballotlake.llm import filter_audit
from tests.llm.support import prose


def brute_audit(docs, labels):
    """Apply the five filters one after another, in all orders."""
    first = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)

    def fails(name, doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                "E": first[text] < doc_id}[name]

    result = []
    for part in {lang or "" for _, _, lang in docs}:
        rows = [(i, {f for f in "ABCDE" if fails(f, i, t or "")}) for i, t, lang in docs if (lang or "") == part]
        shapley, audit = dict.fromkeys("ABCDE", 0), []
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                removed = [i for i, failed in left if name in failed]
                left = [(i, failed) for i, failed in left if name not in failed]
                shapley[name] += len(removed)
                audit.append((name, (part, "".join(order), step, len(left), len(removed),
                                     sum(name in failed for _, failed in rows) - len(removed),
                                     sum(failed == {name} for _, failed in rows),
                                     sum(labels.get(i, (0, 0))[0] == 1 for i in removed),
                                     sum(labels.get(i, (0, 0))[1] == 1 for i in removed))))
        result += [(*row, shapley[name]) for name, row in audit]
    return sorted(result)


def test_audit_equals_filtering_in_every_order(spark):
    long = " ".join(prose(1, 400))
    texts = [long, long, None, "", long.upper(), long + " #", "same " * 300, "same " * 300, "Ab\x0bc\x85d é", long + "\n",
             " ".join(f"word{i}" for i in range(250)), "x" * 5000, " ".join(f"W{i}" for i in range(250)), long]
    docs = [(90 - i, text, ["en", "de", None, ""][i % 4]) for i, text in enumerate(texts)]
    labels = {90 - i: (i % 2, None if i == 4 else i % 3 == 0) for i in range(0, 12)}
    table = spark.createDataFrame([(*d, True, "x") for d in docs],
                                  "doc_id int, text string, lang string, copy boolean, part string")
    marks = spark.createDataFrame([(i, q, None if t is None else int(t)) for i, (q, t) in labels.items()] * 2,
                                  "doc_id long, quality int, toxic int")
    got = filter_audit.audit_documents(table, marks)
    assert sorted(map(tuple, got.collect())) == brute_audit(docs, labels)


def test_rows_without_id_or_repeated_are_no_copies(spark):
    rows = [(None, "a"), (None, "a"), (3, "a"), (3, "a"), (4, "a"), (5, None)]
    marked = filter_audit.mark_later_copies(spark.createDataFrame(rows, "doc_id long, k string"), "k", "copy").collect()
    assert sorted((str(r.doc_id), r.copy) for r in marked) == [
        ("3", False), ("3", False), ("4", True), ("5", False), ("None", False), ("None", False)]


def test_an_empty_table_has_no_audit(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit_documents(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()
