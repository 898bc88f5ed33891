"""Where each party's voters went at the next election, estimated from municipalities.

If a share t(p, q) of party p's voters moves to party q everywhere, each
municipality's later shares are its earlier ones times the table t.  The best
table minimises the weighted squared error over all municipalities.  That error
depends on the data only through sums of products of party shares, so Spark
adds those up and only matrices of parties x parties reach the solver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Parties whose matrices are gathered at most; elections have some tens.
MAX_PARTIES = 2000


def neighbouring_years(election_years: DataFrame) -> DataFrame:
    """``(prev_year, year)`` for each two election years that follow each other."""
    earlier = F.lag("year").over(Window.orderBy("year"))
    return (election_years.select("year").distinct().select(earlier.alias("prev_year"), "year")
            .where(F.col("prev_year").isNotNull()))


def _share_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial sums of weighted share products, per pair of years and parties.

    A ``side`` of ``from`` multiplies two earlier shares, ``to`` an earlier and a
    later one.
    """
    names = ["prev_year", "year", "side", "p", "q", "total"]
    for batch in batches:
        by_years: dict[tuple, list] = {}
        for row in batch.to_pylist():
            by_years.setdefault((row["prev_year"], row["year"]), []).append((dict(row["before"]), dict(row["after"])))
        for (prev_year, year), pairs in by_years.items():
            parties = sorted({name for pair in pairs for votes in pair for name in votes})
            at = {name: i for i, name in enumerate(parties)}
            shares = np.zeros((2, len(pairs), len(parties)))
            weight = np.array([float(sum(after.values())) for _, after in pairs])
            for i, pair in enumerate(pairs):
                for side, votes in zip(shares, pair):
                    total = sum(votes.values())
                    for name, count in votes.items():
                        side[i, at[name]] = count / total
            x, y = shares
            for side, product in (("from", (x * weight[:, None]).T @ x), ("to", (x * weight[:, None]).T @ y),
                                  ("later", np.diag(weight @ y))):
                p, q = np.nonzero(product)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([prev_year] * len(p), pa.int32()), pa.array([year] * len(p), pa.int32()),
                     pa.array([side] * len(p)), pa.array([parties[i] for i in p], pa.string()),
                     pa.array([parties[i] for i in q], pa.string()), pa.array(product[p, q])], names)


def share_products(votes: DataFrame, years: DataFrame) -> DataFrame:
    """``(prev_year, year, side, p, q, total)``: products of party shares summed over municipalities.

    ``votes`` holds ``year, municipality_id, party_name, votes``; municipalities
    count with their later votes, if they have votes in both years.
    """
    counted = votes.where(F.col("votes") > 0)
    by_place = counted.groupBy("year", "municipality_id").agg(
        F.map_from_entries(F.collect_list(F.struct("party_name", "votes"))).alias("shares"))
    pairs = F.broadcast(years)
    after = by_place.join(pairs, "year").select("municipality_id", "prev_year", "year", F.col("shares").alias("after"))
    before = by_place.select("municipality_id", F.col("year").alias("prev_year"), F.col("shares").alias("before"))
    both = after.join(before, ["municipality_id", "prev_year"]).select("prev_year", "year", "before", "after")
    return (both.mapInArrow(_share_products, "prev_year int, year int, side string, p string, q string, total double")
            .groupBy("prev_year", "year", "side", "p", "q").agg(F.sum("total").alias("total")))


def _onto_simplex(rows: np.ndarray) -> np.ndarray:
    """The nearest point to each row that has no negative part and sums to 1."""
    falling = -np.sort(-rows, axis=1)
    excess = (falling.cumsum(1) - 1) / np.arange(1, rows.shape[1] + 1)
    last = (falling > excess).sum(1) - 1
    return np.maximum(rows - excess[np.arange(len(rows)), last][:, None], 0)


def transition_shares(before: np.ndarray, across: np.ndarray, accuracy: float = 1e-8, steps: int = 500_000) -> np.ndarray:
    """Rows on the simplex that minimise ``trace(t' before t) - 2 trace(t' across)``.

    Accelerated projected gradient steps; momentum restarts when it points uphill.
    Stops once the loss is provably within ``accuracy`` times the total weight of
    the least possible one.
    """
    t = ahead = np.full(across.shape, 1 / across.shape[1])
    step, speed = 1 / max(np.linalg.eigvalsh(before)[-1], 1e-300), 1.0
    allowed = accuracy * before.sum()
    for i in range(steps):
        new = _onto_simplex(ahead - step * (before @ ahead - across))
        faster = (1 + (1 + 4 * speed * speed) ** 0.5) / 2
        if ((ahead - new) * (new - t)).sum() > 0:
            ahead, speed = new, 1.0
        else:
            ahead, speed = new + (speed - 1) / faster * (new - t), faster
        t = new
        if i % 50 == 0:
            slope = 2 * (before @ t - across)
            # No table can lie lower than the best corner along the slope.
            if (slope * t).sum() - slope.min(1).sum() <= allowed:
                break
    return t / t.sum(1, keepdims=True)


def voter_transitions(spark: SparkSession, votes: DataFrame, election_years: DataFrame) -> DataFrame:
    """``(prev_year, year, from_party, to_party, share)`` for every two neighbouring elections.

    A party appears as origin (destination) if it has votes in the earlier (later)
    year in the municipalities that have votes in both.  Shares of an origin sum to 1.
    """
    products = share_products(votes, neighbouring_years(election_years))
    found = products.limit(3 * MAX_PARTIES ** 2 + 1).toArrow().to_pandas()
    if len(found) > 3 * MAX_PARTIES ** 2:
        raise ValueError(f"voter transitions hold a matrix of all parties; more than {MAX_PARTIES} are too many")
    result = []
    for (prev_year, year), rows in found.groupby(["prev_year", "year"]):
        sides = {side: part.pivot(index="p", columns="q", values="total") for side, part in rows.groupby("side")}
        origins, destinations = sorted(sides["from"].index), sorted(sides["later"].index)
        before = sides["from"].reindex(index=origins, columns=origins).fillna(0).to_numpy()
        across = sides["to"].reindex(index=origins, columns=destinations).fillna(0).to_numpy()
        shares = transition_shares(before, across)
        result += [(int(prev_year), int(year), p, q, float(shares[i, j]))
                   for i, p in enumerate(origins) for j, q in enumerate(destinations)]
    return spark.createDataFrame(result, "prev_year int, year int, from_party string, to_party string, share double")
