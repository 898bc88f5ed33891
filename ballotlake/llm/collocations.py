"""Phrases whose words occur together more often than their parts suggest.

1. Words are counted per language.  Frequent ones get their frequency rank as
   id, so the most frequent words have the lowest ids.
2. Neighbouring ids are the coordinates of a table of pairs.  It is split into
   square tiles: tiles with many occurrences are counted by direct address in a
   dense array, the others as sorted coordinates with run lengths.
3. Frequent pairs are ranked in turn, and a pair's rank and the word behind it
   are the coordinates of a table of triples, and so on up to the longest phrase.

Only the ``HEAD`` most frequent words and phrases are ranked and sent to every
task.  The others keep a hash as id and are counted as sorted coordinates; a
filter of fixed size leaves out most that are rare.  Both ways give exact counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlake.llm.id_filter import add, filter_bits, may_hold
from ballotlake.llm.spans import scramble
from ballotlake.llm.word_blocks import BREAK, translation, word_blocks
from ballotlake.plans.storage import materialize

HEAD = {1: 1 << 17, 2: 1 << 19}  # ranked words, and ranked phrases of each longer length
HEAD_BYTES = 64                  # longer words are never ranked
TILE = 512                       # ids along each side of a tile
DENSE = TILE * TILE // 4         # occurrences from which a tile is counted by direct address
BUFFER = 1 << 21                 # phrase occurrences counted at a time
TYPES = 300_000                  # different words that a task counts before it passes them on
HASHED = 1 << 62                 # ids from here on are hashes

NORMAL = translation(spaces=b" \t", breaks=b".,;:!?\n\v\f\r", lower=True)


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for low in range(0, batch.num_rows, 500):
            texts: dict[str, list[bytes]] = {}
            part = batch.slice(low, 500)
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.large_binary())):
                if text.is_valid:
                    texts.setdefault(lang, []).append(text.as_buffer().to_pybytes())
            for lang, several in texts.items():
                yield lang, BREAK.join(several).translate(NORMAL)


# ---------------------------------------------------------------- words

def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial ``(lang, word, f)``; a null word stands for all words together."""
    counts: dict[str, Counter] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            found.pop(BREAK, None)
            words = [None, *found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words)), pa.array(words, pa.binary()).cast(pa.string()),
                 pa.array([found.total(), *found.values()], pa.int64())], ["lang", "word", "f"])
        counts.clear()

    for lang, text in _texts_by_language(batches):
        for words in word_blocks(text):
            counts.setdefault(lang, Counter()).update(words)
            if sum(map(len, counts.values())) > TYPES:
                yield from rows()
    yield from rows()


class WordIds(dict):
    """Ids of one language's words: the rank, or a hash for words without one."""

    def __init__(self, lang: str, ranks: dict[bytes, int]):
        super().__init__(ranks)
        self.lang = lang.encode()
        self[BREAK] = -1

    def __missing__(self, word: bytes) -> int:
        digest = blake2b(self.lang + BREAK + word, digest_size=8).digest()
        return int.from_bytes(digest, "little") >> 2 | HASHED


def _most_frequent(df: DataFrame, most: int) -> DataFrame:
    """Rows of ``df(f, ...)`` above a frequency that ``most`` rows at most exceed."""
    steps = (df.groupBy(F.floor(F.log2("f") * 64).cast("int").alias("step")).count()
             .orderBy(F.desc("step")).collect())
    total, least = 0, None
    for row in steps:
        total += row["count"]
        if total > most:
            break
        least = row.step
    return df.where(F.lit(False) if least is None else F.floor(F.log2("f") * 64) >= least)


# ---------------------------------------------------------------- phrases

def _phrase_hash(columns: list[np.ndarray]) -> np.ndarray:
    mixed = np.zeros(len(columns[0]), np.uint64)
    for ids in columns:
        mixed = scramble(mixed + ids.astype(np.uint64) + np.uint64(1))
    return (mixed >> np.uint64(2)).astype(np.int64) | HASHED


class RankedPhrases:
    """Frequent phrases of one length: ``words`` holds the word ids of each, most frequent first."""

    def __init__(self, shorter: RankedPhrases | None, words: np.ndarray, bits: np.ndarray):
        first = words[:, 0] if shorter is None else shorter.find(list(words[:, :-1].T))
        add(bits, _phrase_hash(list(words[first >= HASHED].T)))
        self.words, self.bits = words[first < HASHED], bits
        address = first[first < HASHED] << 32 | self.words[:, -1]
        self.rank = np.argsort(address)
        self.address = address[self.rank]
        self.shorter = shorter

    def extend(self, first: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
        """Ids of the phrases in ``columns``, given those of their parts without the last word; -1 if rare."""
        last = columns[-1]
        ids = np.full(len(last), -1)
        ranked = (first >= 0) & (first < HASHED) & (last >= 0) & (last < HASHED)
        if len(self.address):
            address = first[ranked] << 32 | last[ranked]
            at = np.minimum(np.searchsorted(self.address, address), len(self.address) - 1)
            ids[ranked] = np.where(self.address[at] == address, self.rank[at], -1)
        rest = np.flatnonzero((ids < 0) & (first >= 0) & (last >= 0))
        hashes = _phrase_hash([c[rest] for c in columns])
        ids[rest] = np.where(may_hold(self.bits, hashes), hashes, -1)
        return ids

    def find(self, columns: list[np.ndarray]) -> np.ndarray:
        first = columns[0] if self.shorter is None else self.shorter.find(columns[:-1])
        return self.extend(first, columns)


def _runs(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct coordinates in sorted order, and how often each occurs."""
    order = np.lexsort(columns[::-1]) if len(columns) > 1 else np.argsort(columns[0])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    starts = np.flatnonzero(new)
    return [c[starts] for c in columns], np.diff(starts, append=len(order))


def tile_counts(rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct cells among (row, column) coordinates, and how often each occurs."""
    tile = (rows // TILE) << 32 | columns // TILE
    (tiles,), sizes = _runs([tile])
    found = []
    for dense in tiles[sizes >= DENSE]:
        here = tile == dense
        cells = np.bincount(rows[here] % TILE * TILE + columns[here] % TILE)
        filled = np.flatnonzero(cells)
        found.append(((dense >> 32) * TILE + filled // TILE, (dense & 0xFFFFFFFF) * TILE + filled % TILE, cells[filled]))
    sparse = ~np.isin(tile, tiles[sizes >= DENSE])
    (cells,), counts = _runs([rows[sparse] << 32 | columns[sparse]])
    found.append((cells >> 32, cells & 0xFFFFFFFF, counts))
    return tuple(np.concatenate(part) for part in zip(*found))


def _phrase_counter(size: int, ranks, word_bits, tables):
    """A function that turns documents into partial ``(w0, w1, ..., f)`` counts of frequent words' phrases."""
    names = [f"w{i}" for i in range(size)] + ["f"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, WordIds] = {}
        waiting: list[list[np.ndarray]] = []

        def rows() -> Iterator[pa.RecordBatch]:
            if not waiting:
                return
            first, *columns = (np.concatenate(part) for part in zip(*waiting))
            waiting.clear()
            ranked = (first < HASHED) & (columns[-1] < HASHED)
            heads, last, counts = tile_counts(first[ranked], columns[-1][ranked])
            begin = [heads] if size == 2 else list(tables.value[-1].words[heads].T)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*begin, last, counts)], names)
            cells, counts = _runs([c[~ranked] for c in columns])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*cells, counts)], names)

        for lang, text in _texts_by_language(batches):
            if lang not in languages:
                languages[lang] = WordIds(lang, ranks.value.get(lang, {}))
            for words in word_blocks(text, overlap=size - 1):
                ids = np.fromiter(map(languages[lang].__getitem__, words), np.int64, len(words))
                hashed = np.flatnonzero(ids >= HASHED)
                ids[hashed[~may_hold(word_bits.value, ids[hashed])]] = -1
                # A phrase can only be frequent if both its parts of one word less are.
                part = ids
                for length, table in enumerate(tables.value, 2):
                    if len(part) < 2:
                        break
                    part = table.extend(part[:-1], [ids[i:len(ids) - length + 1 + i] for i in range(length)])
                at = np.flatnonzero((part[:-1] >= 0) & (part[1:] >= 0))
                waiting.append([part[at], *[ids[at + i] for i in range(size)]])
                if sum(len(w[0]) for w in waiting) > BUFFER:
                    yield from rows()
        yield from rows()

    return count, ", ".join(f"{name} long" for name in names)


def _hash_phrases(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i).to_numpy() for i in range(size)]
            yield pa.RecordBatch.from_arrays([pa.array(_phrase_hash(columns))], ["id"])
    return run


def frequent_phrases(spark: SparkSession, docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, dict]:
    """Frequent words and phrases of ``docs(lang, text)``.

    Returns ``words(lang, word, f, id)``, where a null word counts all words of a
    language, and for every length from 2 on ``(w0, w1, ..., f)`` over word ids.
    """
    context = spark.sparkContext
    counted = (docs.mapInArrow(_count_words, "lang string, word string, f long")
               .groupBy("lang", "word").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | F.col("word").isNull()))
    counted = materialize(spark, counted, "words")
    head = _most_frequent(counted.where(F.col("word").isNotNull() & (F.octet_length("word") <= HEAD_BYTES)), HEAD[1])
    ranked: dict[str, dict[bytes, int]] = {}
    for rank, row in enumerate(head.toArrow().to_pandas().sort_values(
            ["f", "lang", "word"], ascending=[False, True, True]).itertuples()):
        ranked.setdefault(row.lang, {})[row.word.encode()] = rank
    ranks = context.broadcast(ranked)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = {lang: WordIds(lang, words) for lang, words in ranks.value.items()}
        for batch in batches:
            ids = [None if word is None else (languages.get(lang) or WordIds(lang, {}))[word.encode()]
                   for lang, word in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.int64())], ["lang", "word", "f", "id"])

    words = materialize(spark, counted.mapInArrow(number, "lang string, word string, f long, id long"), "word-ids")
    word_bits = context.broadcast(filter_bits(words.where(F.col("id") >= HASHED)))

    phrases, tables = {}, []
    for size in range(2, longest + 1):
        count, schema = _phrase_counter(size, ranks, word_bits, context.broadcast(tables))
        ids = [f"w{i}" for i in range(size)]
        found = docs.mapInArrow(count, schema).groupBy(*ids).agg(F.sum("f").alias("f")).where(F.col("f") >= least)
        phrases[size] = materialize(spark, found, f"phrases-of-{size}")
        if size < longest:
            plain = F.lit(True)
            for name in ids:
                plain &= F.col(name) < HASHED
            head = _most_frequent(phrases[size].where(plain), HEAD[2])
            top = head.toArrow().to_pandas().sort_values(["f", *ids], ascending=[False] + [True] * size)
            rest = phrases[size].join(F.broadcast(head.select(*ids)), ids, "left_anti")
            bits = filter_bits(rest.select(*ids).mapInArrow(_hash_phrases(size), "id long"))
            tables = [*tables, RankedPhrases(tables[-1] if tables else None, top[ids].to_numpy(np.int64), bits)]
    return words, phrases


def collocations(spark: SparkSession, docs: DataFrame, least: int = 10, longest: int = 3, covered: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language, best first: ``(lang, rank, phrase, a, l, r, n, score)``.

    Texts are lower-cased (A-Z) and split at ``. , ; : ! ?`` and line breaks;
    phrases of 2 to ``longest`` words never cross such a break.  A phrase that
    occurs ``a >= least`` times is cut in two where ``a * a / (l * r)`` is
    lowest, ``l`` and ``r`` being the counts of both parts; the score is a million
    times that, rounded down.  Phrases inside a longer frequent one that makes up
    ``covered`` percent of their occurrences are left out.  ``n`` counts all words
    of the language.

    Null and blank texts have no words; a null ``lang`` is ``und``.  Repeated rows
    count again, other columns are ignored, and an empty table gives no rows.
    Words beyond the most frequent ones are told apart by 62-bit hashes.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    words, phrases = frequent_phrases(spark, docs, least, longest)
    totals = words.where("word IS NULL").select("lang", F.col("f").alias("n"))
    singles = words.where("word IS NOT NULL")
    counts = {1: singles.select(F.col("id").alias("w0"), "f"), **phrases}

    def part_count(rows: DataFrame, start: int, size: int, name: str) -> DataFrame:
        part = counts[size].select(*[F.col(f"w{i}").alias(f"w{start + i}") for i in range(size)], F.col("f").alias(name))
        return rows.join(part, [f"w{start + i}" for i in range(size)])

    scored = []
    for size in range(2, longest + 1):
        ids = [f"w{i}" for i in range(size)]
        rows = phrases[size].withColumnRenamed("f", "a")
        cuts = []
        for k in range(1, size):
            rows = part_count(part_count(rows, 0, k, f"l{k}"), k, size - k, f"r{k}")
            score = F.expr(f"CAST(CAST(1000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0)) "
                           f"div (CAST(l{k} AS DECIMAL(19,0)) * CAST(r{k} AS DECIMAL(18,0))) AS LONG)")
            cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"),
                                 F.col(f"r{k}").alias("r")))
        rows = rows.select(*ids, "a", (F.least(*cuts) if len(cuts) > 1 else cuts[0]).alias("cut"))
        if size < longest:
            longer = phrases[size + 1]
            around = None
            for start in (0, 1):
                inside = longer.select(*[F.col(f"w{start + i}").alias(f"w{i}") for i in range(size)], "f")
                around = inside if around is None else around.union(inside)
            around = around.groupBy(*ids).agg(F.max("f").alias("longer"))
            rows = rows.join(around, ids, "left").where(
                f"longer IS NULL OR CAST(100 AS DECIMAL(3,0)) * longer < CAST({covered} AS DECIMAL(3,0)) * a")
        for i in range(size):
            rows = rows.join(singles.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"word{i}"),
                                            *(["lang"] if i == 0 else [])), f"w{i}")
        scored.append(rows.select("lang", F.concat_ws(" ", *[f"word{i}" for i in range(size)]).alias("phrase"),
                                  "a", "cut.l", "cut.r", "cut.score"))
    everything = scored[0]
    for rows in scored[1:]:
        everything = everything.union(rows)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = everything.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
