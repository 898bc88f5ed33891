"""What each document filter removes, in every order in which the filters can run.

Documents differ only in which filters they fail, so Spark first counts them by
that mask.  For each mask and each order, the step that removes a document is
the smallest place in the order of any filter that it fails: a matrix product
with minimum in place of sum over the masks and the places.  Weighted counts
scattered to those steps give all figures of the audit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.llm.word_blocks import translation, word_blocks

SPACES = translation(spaces=b"\t\n\v\f\r")
CAPITALS = bytes(range(65, 91))
SYMBOL = re.compile(rb"[#$%&*|]")

AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def failed_text_filters(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, short, repetitive, capitals, symbols, text_key)`` of every document.

    ``short`` is under 200 words, ``repetitive`` has different words for less than
    half of all, ``capitals`` has over 3 percent of A-Z, ``symbols`` holds one of
    ``#$%&*|``.  ``text_key`` is equal for equal texts.  Null texts are empty, a null
    ``lang`` is the part ``''``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(2).cast(pa.large_binary()), b"")
            rows = []
            for text, length in zip(texts, pc.utf8_length(texts.cast(pa.large_string())).to_pylist()):
                text = text.as_buffer()
                data = text.to_pybytes()
                n_words, different = 0, set()
                for words in word_blocks(data.translate(SPACES)):
                    n_words += len(words)
                    different.update(words)
                capitals = len(data) - len(data.translate(None, CAPITALS))
                rows.append((n_words < 200, 100 * len(different) < 50 * n_words, 100 * capitals > 3 * length,
                             SYMBOL.search(data) is not None, blake2b(data, digest_size=16).digest()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *map(pa.array, zip(*rows))],
                ["doc_id", "part", "short", "repetitive", "capitals", "symbols", "text_key"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")),
                        F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, part string, short boolean, repetitive boolean, capitals boolean, "
                             "symbols boolean, text_key binary"))


def mark_later_copies(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` with a boolean ``name``: another row with the same ``key`` has a smaller ``doc_id``.

    Rows without a ``doc_id`` or key are no copies and have none.
    """
    first = rows.groupBy(key).agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    return (rows.join(first.where("doc_id IS NOT NULL"), [key, "doc_id"], "left")
            .withColumn(name, F.col("doc_id").isNotNull() & F.col(key).isNotNull() & F.col("_first").isNull()).drop("_first"))


def _audit_part(part: str, masks: np.ndarray, counts: np.ndarray, names: str) -> list[tuple]:
    """The audit rows of one part: ``masks[i]`` tells the filters that ``counts[:, i]`` documents fail."""
    n = len(names)
    orders = list(permutations(range(n)))
    place = np.argsort(np.array(orders), axis=1)
    fails = masks[:, None] >> np.arange(n) & 1 == 1
    # The step that removes each mask in each order; n for documents that stay.
    removal = np.where(fails[None], place[:, None, :], n).min(2)
    lost = np.zeros((len(counts), len(orders), n + 1), np.int64)
    for weight, total in zip(counts, lost):
        np.add.at(total, (np.arange(len(orders))[:, None], removal), weight)
    kept = counts[0].sum() - lost[0].cumsum(1)
    failing = counts[0] @ fails
    alone = counts[0] @ (fails & (fails.sum(1) == 1)[:, None])
    order = np.array(orders)
    removed = lost[0][:, :n]
    shapley = np.zeros(n, np.int64)
    np.add.at(shapley, order, removed)
    columns = [kept[:, :n], removed, failing[order] - removed, alone[order], lost[1][:, :n], lost[2][:, :n], shapley[order]]
    return [(part, "".join(names[f] for f in filters), step + 1, *[int(c[o, step]) for c in columns])
            for o, filters in enumerate(orders) for step in range(n)]


def removal_audit(failures: DataFrame, filters: Sequence[str], names: str) -> DataFrame:
    """Audit rows for every part, every order of the filters and every step.

    ``failures`` holds ``part``, one boolean per column of ``filters`` (null: not
    failed) and the booleans ``good`` and ``toxic``; ``names`` has one letter per
    filter.  Rows count documents of the part: ``kept`` after the step, ``removed``
    by it, ``redundant`` failing its filter but removed earlier, ``unique_fails``
    failing no other filter, ``good_lost`` and ``toxic_lost`` among the removed.
    ``shapley`` sums what the filter removes over all orders.

    Time and rows grow with the factorial of the number of filters.  An empty
    table gives no rows; other columns are ignored.
    """
    mask = sum((F.coalesce(F.col(c), F.lit(False)).cast("int") * (1 << i) for i, c in enumerate(filters)), F.lit(0))
    counted = failures.groupBy("part", mask.alias("mask")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    by_part = counted.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, masks in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                mask, *counts = np.array([[m["mask"], m["n"], m["good"], m["toxic"]] for m in masks], np.int64).T
                rows = _audit_part(part, mask, np.array(counts), names)
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32())] + [
        (name, pa.int64()) for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")])
    return by_part.mapInArrow(run, AUDIT)


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of five filters over ``docs``, by language.

    A: ``short``, B: ``repetitive``, C: ``capitals``, D: ``symbols`` (see
    ``failed_text_filters``), E: the same text as a document with a smaller id.
    ``labels(doc_id, quality, toxic)`` says which documents are good or toxic;
    unlabelled ones are neither, and repeated label rows count once.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = mark_later_copies(failed_text_filters(docs), "text_key", "copy").join(known, "doc_id", "left")
    return removal_audit(rows, ["short", "repetitive", "capitals", "symbols", "copy"], "ABCDE")
