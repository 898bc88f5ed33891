"""Removal of lines that repeat an earlier line, exactly or but for one word.

Lines are compared as sequences of words.  The edit bound is one inserted,
removed or replaced word, and candidates come from a deletion neighbourhood:
every line emits each variant that one deletion can make of it as a hashed key,
and lines meet where keys are equal.

* A variant that remembers where the word was taken out joins lines that differ
  in that word only, so everyone who shares the key is within the bound.
* A variant without a mark joins a line with another one that equals it.

Each key therefore needs only its earliest members, which plain minima find; no
group of lines is ever gathered or paired with itself.  Long texts would emit
one variant per word, so first a cheaper test picks the lines that can have a
partner at all: one edit leaves the first or the last half of a line intact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.functions.joins import checked_broadcast
from ballotlake.llm.memory import release_memory, tidy
from ballotlake.llm.spans import BASE, RunHashes, powers, scramble, text_blocks, word_hashes
from ballotlake.plans.storage import materialize

LEAST_EDITED = 10      # words a line needs for matching with an edit
MARK = np.uint64(0xA5A5F00DCAFE1234)
HALVES = ["head", "tail", "short_head", "short_tail"]


def _salted(values: np.ndarray, length: np.ndarray, kind: int) -> np.ndarray:
    salt = scramble(np.atleast_1d(length).astype(np.uint64) * np.uint64(8) + np.uint64(kind))
    return scramble(values ^ salt).view(np.int64)


class Lines:
    """The lines of a block of texts: owner row, first and last word, and hash."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.words, starts = word_hashes(data, offsets, lower=False)
        self.bounds = np.union1d(offsets, np.flatnonzero(data == 10) + 1)[:-1] if len(data) else offsets[:0]
        cuts = np.searchsorted(starts, self.bounds)
        self.start, self.end = cuts, np.append(cuts[1:], len(self.words))
        self.owner = np.searchsorted(offsets, self.bounds, "right") - 1
        self.count = self.end - self.start
        self.runs = RunHashes(self.words)
        self.hash = _salted(self.runs(self.start, self.end), self.count, 0)

    def halves(self) -> list[np.ndarray]:
        """Keys shared by lines of which one edit makes the other, for either order of lengths."""
        keys = []
        for shorter in (0, 1):
            length = self.count - shorter
            half = length // 2
            keys.append(_salted(self.runs(self.start, self.start + half), length, 1))
            keys.append(_salted(self.runs(self.end - half, self.end), length, 2))
        return keys


def line_keys(docs: DataFrame) -> DataFrame:
    """``(doc_id, line, head, tail, short_head, short_tail)``: each document's distinct lines."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for row, data, offsets in text_blocks(batch.column(1)):
                lines = Lines(data, offsets)
                at = np.flatnonzero(lines.count > 0)
                order = np.lexsort((lines.hash[at], lines.owner[at]))
                at = at[order]
                new = np.ones(len(at), bool)
                new[1:] = (np.diff(lines.owner[at]) != 0) | (np.diff(lines.hash[at]) != 0)
                at = at[new]
                short = lines.count[at] < LEAST_EDITED
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row + lines.owner[at]]), pa.array(lines.hash[at]),
                     *(pa.array(k[at], mask=short) for k in lines.halves())], ["doc_id", "line", *HALVES])

    return docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        tidy(run), "doc_id long, line long, " + ", ".join(f"{k} long" for k in HALVES))


def variants(docs: DataFrame) -> DataFrame:
    """``(key, role, line, doc_id, number, words)`` for the listed lines of ``docs(doc_id, text, lines)``.

    Role 0 is a line itself, 1 a line without one word, 2 a line with one word
    masked.  ``number`` is the line's place in its text; only role 0 has words.
    """
    names = ["key", "role", "line", "doc_id", "number", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, chosen = np.asarray(batch.column(0)), batch.column(2)
            for row, data, offsets in text_blocks(batch.column(1)):
                lines = Lines(data, offsets)
                first_line = np.searchsorted(lines.owner, np.arange(len(offsets)))
                parts, words = [], []
                for i in range(len(offsets) - 1):
                    mine = np.arange(first_line[i], first_line[i + 1])
                    mine = mine[np.isin(lines.hash[mine], np.asarray(chosen[row + i].values))]
                    for at in mine[np.unique(lines.hash[mine], return_index=True)[1]]:
                        keys, roles = _line_variants(lines, at)
                        own = np.array([lines.hash[at], ids[row + i], at - first_line[i]])
                        parts.append((keys, roles, *np.repeat(own[:, None], len(keys), 1)))
                        words += [lines.words[lines.start[at]:lines.end[at]].tobytes()] + [None] * (len(keys) - 1)
                if parts:
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(np.concatenate(c)) for c in zip(*parts)), pa.array(words, pa.binary())], names)

    return docs.select("doc_id", "text", "lines").mapInArrow(
        tidy(run), "key long, role long, line long, doc_id long, number long, words binary")


def _line_variants(lines: Lines, at: int) -> tuple[np.ndarray, np.ndarray]:
    start, end, n = lines.start[at], lines.end[at], int(lines.count[at])
    place, power = np.arange(start, end), powers(n)
    left = lines.runs(np.full(n, start), place)
    right = lines.runs(place + 1, np.full(n, end))
    itself = _salted(lines.runs(place[:1], np.array([end])), n, 3)
    removed = _salted(left + right * power, n - 1, 3)
    masked = _salted(left + (MARK + right * BASE) * power, n, 4)
    return np.concatenate([itself, removed, masked]), np.repeat([0, 1, 2], [1, n, n])


def within_one_word(a: np.ndarray, b: np.ndarray) -> bool:
    """True if one inserted, removed or replaced word at most turns ``a`` into ``b``."""
    short = min(len(a), len(b))
    if max(len(a), len(b)) - short > 1:
        return False
    head = np.flatnonzero(a[:short] != b[:short])
    tail = np.flatnonzero(a[::-1][:short] != b[::-1][:short])
    same = (head[0] if len(head) else short) + (tail[0] if len(tail) else short)
    return same >= max(len(a), len(b)) - 1


def edited_lines(spark: SparkSession, docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``(line)``: lines that an earlier line equals but for one word."""
    halves = (lines.where("head IS NOT NULL")
              .select("line", "doc_id", F.explode(F.array(*HALVES)).alias("half")))
    shared = (halves.groupBy("half").agg(F.min("line").alias("low"), F.max("line").alias("high"))
              .where("low <> high").select("half"))
    wanted = materialize(spark, halves.join(shared, "half", "left_semi")
                         .groupBy("line").agg(F.min("doc_id").alias("doc_id"))
                         .groupBy("doc_id").agg(F.collect_list("line").alias("lines")), "lines")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        checked_broadcast(wanted.select("doc_id")), "doc_id", "left_semi").join(wanted, "doc_id")
    emitted = materialize(spark, variants(texts), "variants")

    order = F.struct("doc_id", "number", "line")
    first = lambda role: F.min(F.when(F.col("role") == role, order))
    groups = (emitted.groupBy("key")
              .agg(first(0).alias("whole"), first(1).alias("removed"), first(2).alias("masked"),
                   F.min("line").alias("low"), F.max("line").alias("high"))
              .where("low <> high").drop("low", "high"))
    partner = F.when(F.col("role") == 0, F.col("removed")).when(F.col("role") == 1, F.col("whole")).otherwise(
        F.col("masked"))
    pairs = (emitted.join(groups, "key").select("line", order.alias("own"), partner.alias("partner"))
             .where("partner < own").groupBy("line").agg(F.min("partner").alias("partner"))
             .select("line", F.col("partner.line").alias("partner")))
    words = emitted.where("role = 0").select("line", "words").dropDuplicates(["line"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [within_one_word(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64))
                    for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield batch.select([0]).filter(pa.array(near, pa.bool_()))

    return (pairs.join(words, "line")
            .join(words.select(F.col("line").alias("partner"), F.col("words").alias("others")), "partner")
            .select("line", "words", "others").mapInArrow(tidy(verify), "line long"))


def _unused(name: str, columns: list[str]) -> str:
    """``name``, lengthened until no column has it."""
    taken = {c.lower() for c in columns}
    while name in taken:
        name += "_"
    return name


def deduplicate_lines(spark: SparkSession, docs: DataFrame, most_lost: float = 1.0) -> DataFrame:
    """``docs`` without repeated lines, plus ``n_lines`` and ``n_removed``.

    A line goes if an earlier line has the same words, or, from ``LEAST_EDITED``
    words on, all but one of them.  Earlier
    means a smaller ``doc_id``, then a higher place in the text; whether the
    earlier line itself stays does not matter.  ``n_lines`` counts the lines
    with words; blank ones stay.

    Null texts stay null.  Rows without ``doc_id`` have no place in the order
    and stay as they are.  Rows that share a ``doc_id`` count as one document,
    so repeated rows keep the same lines.  A text that loses all its lines
    becomes empty.  A text that would lose more than ``most_lost`` of its bytes, but
    not all, stays as it is.  All other columns are kept; existing columns with the
    two new names are replaced.
    """
    lines = materialize(spark, line_keys(docs), "line_keys")
    again = (lines.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first <> last").select("line", "first"))
    edited = edited_lines(spark, docs, lines).withColumn("first", F.lit(None).cast("long"))
    # Written first: a join of two plain tables can split a line that very many documents share.
    gone = materialize(spark, again.union(edited).groupBy("line").agg(
        F.min("first").alias("first"), F.max(F.col("first").isNull()).alias("everywhere")), "gone")
    owner, listed, done = (_unused(name, docs.columns) for name in ("_doc_id", "_gone", "_cut"))
    removed = (lines.select("line", "doc_id").join(gone, "line").where("everywhere OR doc_id > first")
               .groupBy(F.col("doc_id").alias(owner)).agg(F.collect_set("line").alias(listed)))

    def cut(texts: pa.Array, gone: pa.Array, known: pa.Array) -> pa.Array:
        shape = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_removed", pa.int64())])
        blocks = [pa.array([], shape)]
        for row, data, offsets in text_blocks(texts):
            rows = []
            lines = Lines(data, offsets)
            ends = np.append(lines.bounds[1:], len(data))
            for i in range(len(offsets) - 1):
                low, high = np.searchsorted(lines.owner, [i, i + 1])
                hashes, worded = lines.hash[low:high], lines.count[low:high] > 0
                text, drop = texts[row + i].as_py(), np.zeros(high - low, bool)
                if known[row + i].as_py():
                    drop[:] = True
                    drop[np.unique(hashes, return_index=True)[1]] = False
                    if gone[row + i].is_valid:
                        drop |= np.isin(hashes, np.asarray(gone[row + i].values))
                    drop &= worded
                if drop.any():
                    kept = b"".join(data[lines.bounds[at]:ends[at]].tobytes() for at in low + np.flatnonzero(~drop))
                    if kept.strip() and len(kept) < (1 - most_lost) * (offsets[i + 1] - offsets[i]):
                        drop[:] = False
                    else:
                        text = kept.decode().removesuffix("\n") if kept.strip() else ""
                rows.append({"text": text, "n_lines": int(worded.sum()), "n_removed": int(drop.sum())})
            blocks.append(pa.array(rows, shape))
        return pa.concat_arrays(blocks)

    @F.arrow_udf("text string, n_lines long, n_removed long")
    def cut_all(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, gone, known in columns:
            yield cut(texts, gone, known)
        release_memory()

    return (docs.join(removed, F.col("doc_id").cast("long") == F.col(owner), "left")
            .withColumn(done, cut_all(F.col("text").cast("string"), listed, F.col("doc_id").isNotNull()))
            .withColumns({k: F.col(f"{done}.{k}") for k in ("text", "n_lines", "n_removed")})
            .drop(done, listed, owner))
