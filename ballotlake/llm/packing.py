"""Packing documents into fixed-length training sequences with little padding.

Each task tokenizes the documents of its partition and packs them itself, so
packing needs no shuffle and a lost task is simply run again.  A document is
cut at every full window; full windows are sequences of their own.  What is
left of each document waits in a pool, and every further sequence is filled by
minimum bin slack: a subset-sum table over the pool's lengths, held as one
bitset per length, finds the multiset of remainders that comes closest to the
window, and walking back through the bitsets tells how many of each length it
takes.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.llm.memory import tidy

END_ID = 1           # closes every document
WORD_CACHE = 1_000_000  # words whose ids a task remembers
POOL_TOKENS = 1 << 22  # ids that wait in a task's pool at most before sequences are filled

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


#: Byte-level vocabularies show printable Latin-1 bytes as themselves and the others as characters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: chr(b) for b in PRINTABLE} | {
    b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}
#: Latin letters and signs that normalisation leaves alone and that lower-case one by one.
PLAIN = re.compile("[!-\u012f\u0131-\u024f]*")


class WordIds(dict):
    """Ids of words as little-endian 32-bit bytes, worked out once per word.

    The vocabulary never joins text across ASCII white space, so the ids of a
    text are those of its words in order.  Plain words go straight to the
    vocabulary's merge table, piece by piece; others through the full tokenizer.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import regex
        from tokenizers import Tokenizer

        super().__init__()
        self.full = Tokenizer.from_file(path)
        self.full.encode_special_tokens = True
        self.merges = self.full.model
        split = json.loads(self.full.to_str())["pre_tokenizer"]["pretokenizers"][0]
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall

    def __missing__(self, word: str) -> bytes:
        if not PLAIN.fullmatch(word):
            ids = np.array(self.full.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        elif (pieces := self.pieces(word.lower())) == [word]:
            shown = word if word.isascii() else "".join(map(BYTE_CHARS.__getitem__, word.encode()))
            ids = np.array([token.id for token in self.merges.tokenize(shown)], "<u4").tobytes()
        else:
            ids = b"".join(map(self.__getitem__, pieces))
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > WORD_CACHE:
            self.clear()
        return b"".join(map(self.__getitem__, re.split("[ \n\t\r]+", text)))


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths with the largest sum up to ``capacity``.

    The longest length takes part once for certain, which keeps long
    remainders from piling up.  ``counts`` says how often each length is there.
    """
    longest = max(counts)
    room = capacity - longest
    reach, steps = 1, []
    mask = (1 << room + 1) - 1
    for length in sorted(counts, reverse=True):
        there = min(counts[length] - (length == longest), room // length)
        if there <= 0:
            continue
        before = reach
        for _ in range(there):
            wider = reach | reach << length & mask
            if wider == reach:
                break
            reach = wider
        steps.append((length, before))
        if reach >> room:
            break
    total = reach.bit_length() - 1
    taken = {longest: 1}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


def pack(pieces: Iterable[tuple], capacity: int, slack: int) -> Iterator[list[tuple]]:
    """Group ``(doc_id, start, ids, doc_tokens)`` pieces into sequences of ``capacity`` ids at most.

    When no choice of remainders comes within ``slack`` ids of the window, one
    more piece is cut to fill it.
    """
    pool: dict[int, list[tuple]] = defaultdict(list)
    waiting = 0

    def put(piece: tuple) -> int:
        pool[len(piece[2]) // 4].append(piece)
        return len(piece[2]) // 4

    def take(length: int) -> tuple:
        piece = pool[length].pop()
        if not pool[length]:
            del pool[length]
        return piece

    def fill() -> list[tuple]:
        chosen = closest_fill({k: len(v) for k, v in pool.items()}, capacity)
        sequence = [take(k) for k, n in chosen.items() for _ in range(n)]
        gap = capacity - sum(k * n for k, n in chosen.items())
        if gap > slack and pool:
            doc_id, start, ids, total = take(max(pool))
            sequence.append((doc_id, start, ids[:4 * gap], total))
            put((doc_id, start + gap, ids[4 * gap:], total))
        return sequence

    for piece in pieces:
        if len(piece[2]) == 4 * capacity:
            yield [piece]
            continue
        waiting += put(piece)
        while waiting > POOL_TOKENS:
            sequence = fill()
            waiting -= sum(len(p[2]) // 4 for p in sequence)
            yield sequence
    while pool:
        yield fill()


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, slack: int = 16) -> DataFrame:
    """One row per piece: its document, ids, and place in a sequence.

    ``ids`` holds little-endian 32-bit ids; pieces of a sequence follow each
    other without gaps from ``offset`` 0.  Each row of ``docs`` is packed whole,
    repeated rows too; null and empty texts are their end id alone.  A null
    ``doc_id`` stays null.  Other columns are ignored.  ``tokenizer_path`` must
    be readable on every executor.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        words = WordIds(tokenizer_path)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = words.encode(text or "") + end
                    for start in range(0, len(ids) // 4, capacity):
                        yield doc_id, start, ids[4 * start:4 * (start + capacity)], len(ids) // 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in PIECES.split(", ")]
        number = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        for number, sequence in enumerate(pack(cut(batches), capacity, slack), number):
            offset = 0
            for doc_id, start, ids, total in sequence:
                length = len(ids) // 4
                rows.append((doc_id, start, length, ids, total, number, offset))
                offset += length
            if len(rows) >= 2000:
                yield _batch(rows, names)
                rows = []
        yield _batch(rows, names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(tidy(run), PIECES)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((),) * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if name == "ids" else pa.int64()) for name, c in zip(names, columns)], names)
