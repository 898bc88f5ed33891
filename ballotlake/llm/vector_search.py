"""Approximate nearest neighbours by an inverted multi-index.

The two halves of a vector are quantised separately, so ``k`` centroids a half
make ``k * k`` cells.  A query visits cells by the summed distance of their two
centroids, taken from a heap, until it has met a set share of all vectors, and
the entries of the visited cells are ranked by their exact inner product.

Distance and inner product agree only among vectors of equal norm.  So each vector
gets one more coordinate that raises its norm to the greatest of all; queries get 0
there, which leaves every inner product as it was.

Cells are gathered into blocks of bounded size; a cell with very many entries is
spread over several.  Queries meet the entries block by block, and only each
block's best are merged.

Vectors of different lengths have no inner product, so each length has its own
centroids, cells and blocks within the same index.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlake.plans.storage import materialize

BLOCK_ROWS = 8192   # entries in a block, about
QUERY_ROWS = 1024   # queries that meet a block at once, about


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, vector)`` without null, zero or non-finite vectors; one row for each id."""
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(
        sound & F.exists(values, lambda x: x != 0))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(values).alias("vector")))


def centroids(half: np.ndarray, k: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """k-means of one half of the sample."""
    rng = np.random.default_rng(seed)
    found = half[rng.choice(len(half), k, replace=False)].copy()
    for _ in range(rounds):
        nearest = _nearest(half, found)
        for c in np.unique(nearest):
            found[c] = half[nearest == c].mean(0)
    return found


def _nearest(half: np.ndarray, found: np.ndarray) -> np.ndarray:
    return np.argmin((found ** 2).sum(1) - 2 * half @ found.T, 1)


def raised(rows: np.ndarray, longest: float) -> np.ndarray:
    """``rows`` with one more coordinate, so that all have the squared norm ``longest``."""
    return np.column_stack([rows, np.sqrt(np.maximum(longest - (rows ** 2).sum(1), 0))])


def _halves(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of both halves of raised vectors of one length."""
    middle, k = (points.shape[1] - 1) // 2, max(1, min(k, len(points) // 16))
    return centroids(points[:, :middle], k), centroids(points[:, middle:], k)


def visited_cells(distances: tuple[np.ndarray, np.ndarray], sizes: np.ndarray, enough: float) -> np.ndarray:
    """Flags of the cells visited by rising summed distance until they hold ``enough`` entries."""
    orders = [np.argsort(d, kind="stable") for d in distances]
    first, second = (d[o] for d, o in zip(distances, orders))
    k, met = len(first), 0
    visited = np.zeros(k * k, bool)
    heap = [(first[0] + second[0], 0, 0)]
    while heap and met < enough:
        _, i, j = heapq.heappop(heap)
        cell = orders[0][i] * k + orders[1][j]
        visited[cell] = True
        met += sizes[cell]
        if j + 1 < k:
            heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
        if j == 0 and i + 1 < k:
            heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))
    return visited


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, is_query: Column, top: int = 20, k: int = 32,
                       share: float = 0.6, least: int = 200, sample_rows: int = 20_000) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``top`` other vectors by inner product.

    ``is_query`` picks the queries among ``vectors(vec_id, embedding)`` by
    ``vec_id``.  Centroids are fitted on up to ``sample_rows`` vectors; all are
    indexed.  A query visits cells until they hold ``share`` of all different
    vectors of its length, and ``least`` of them in any case.

    Unusable vectors (see ``usable``) neither ask nor answer; all others are
    compared with those of their own length.  Ties go to the smaller id.  An
    empty table gives an empty result.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    sound = materialize(spark, usable(vectors), "vectors")
    sample = [r[0] for r in sound.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").collect()]
    if not sample:
        return spark.createDataFrame([], schema)
    of_length: dict[int, list] = {}
    for vector in sample:
        of_length.setdefault(len(vector), []).append(vector)
    # One row for each number of components.
    longest = {r[0]: r[1] for r in sound.groupBy(F.size("vector")).agg(
        F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).collect()}
    books = {size: _halves(raised(np.array(points), longest[size]), k) for size, points in of_length.items()}

    def books_of(size: int) -> tuple[np.ndarray, np.ndarray]:
        # A length too rare for the sample has a single cell.
        return books.get(size) or (np.zeros((1, size // 2)), np.zeros((1, size - size // 2 + 1)))

    @F.pandas_udf("int")
    def cell_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            cells, sizes = np.zeros(len(batch), np.int32), batch.map(len).to_numpy(int)
            for size in np.unique(sizes):
                at, (first, second) = np.flatnonzero(sizes == size), books_of(size)
                rows = raised(np.stack(batch.iloc[at]), longest[size])
                cells[at] = _nearest(rows[:, :size // 2], first) * len(second) + _nearest(rows[:, size // 2:], second)
            yield pd.Series(cells)

    index = materialize(spark, sound.withColumn("size", F.size("vector")).withColumn("cell", cell_of("vector")), "index")
    # One row for each of at most k * k cells of a length.
    cells = (index.groupBy("size", "cell", F.xxhash64("vector").alias("same")).agg(F.count("*").alias("n"))
             .groupBy("size", "cell").agg(F.sum("n").alias("n"), F.count("*").alias("different"))
             .orderBy("size", "cell").toPandas())
    cells["parts"] = -(-cells["n"] // BLOCK_ROWS)
    cells["block"] = cells.groupby("size")["n"].cumsum() // BLOCK_ROWS
    cells["block"] = cells.groupby(["size", "block"]).ngroup()
    layout = F.broadcast(spark.createDataFrame(
        cells[["size", "cell", "block", "parts"]].astype(int).values.tolist(), "size int, cell int, block int, parts int"))
    different, blocks = {}, {}
    for size, own in cells.groupby("size"):
        different[size] = np.zeros(len(books_of(size)[0]) ** 2, np.int64)
        different[size][own["cell"]] = own["different"]
        blocks[size] = [(int(b), c["cell"].to_numpy(), int(c["parts"].max())) for b, c in own.groupby("block")]

    asking = index.where(is_query)
    groups = max(1, -(-asking.count() // QUERY_ROWS))
    entries = (index.join(layout, ["size", "cell"])
               .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
               .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))

    @F.pandas_udf("array<struct<block int, part int, cells binary>>")
    def route(queries: pd.Series) -> pd.Series:
        routes = []
        for q in queries:
            size = len(q)
            # The length of a query doesn't change which vectors suit it best.
            q = np.append(q * np.sqrt(longest[size] / (q ** 2).sum()), 0)
            halves = q[:size // 2], q[size // 2:]
            visited = visited_cells(tuple((b ** 2).sum(1) / 2 - b @ h for b, h in zip(books_of(size), halves)),
                                    different[size], max(least, share * different[size].sum()))
            flags = np.packbits(visited).tobytes()
            routes.append([{"block": b, "part": p, "cells": flags} for b, own, parts in blocks[size]
                           if visited[own].any() for p in range(parts)])
        return pd.Series(routes)

    routed = (asking.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"),
                            F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"),
                            F.explode(route("vector")).alias("to"))
              .select("query_id", "query", "group", "to.*"))

    def best(entries: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(entries) and len(queries):
            entries = entries.sort_values("vec_id")
            ids, cell, rows = entries["vec_id"].to_numpy(), entries["cell"].to_numpy(), np.stack(entries["vector"])
            for query_id, query, flags in zip(queries["query_id"], queries["query"], queries["cells"]):
                open_rows = np.unpackbits(np.frombuffer(flags, np.uint8))[cell].astype(bool) & (ids != query_id)
                at = np.flatnonzero(open_rows)
                rough = rows[at] @ query
                if len(at) > top:
                    at = at[rough >= np.partition(rough, -top)[-top] - 1e-9 * np.abs(rough).max()]
                # Summed row by row, equal vectors get equal scores.
                score = (rows[at] * query).sum(1)
                order = np.lexsort((ids[at], -score))[:top]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at][order], "score": score[order]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["block", "part", "group"]
    merged = (entries.select(*keys, "vec_id", "vector", "cell").groupBy(*keys)
              .cogroup(routed.groupBy(*keys)).applyInPandas(best, "query_id long, vec_id long, score double"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return merged.withColumn("rank", place).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
