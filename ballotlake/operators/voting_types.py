"""Municipalities grouped into a few types by how they voted (k-means on party shares).

The result of k-means depends on where it starts, so many starts are tried side by
side on a weighted selection of municipalities.  The selection prefers unusual
ones and makes up for it by weight; a country of up to some ten thousand
municipalities is selected whole.  The best centres are then moved on with all
municipalities of the year.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlake.functions.joins import checked_broadcast
from ballotlake.plans.storage import materialize

TYPES = 8
SELECTED = 20_000   # municipalities selected a year, about
STARTS = 64
STEPS = 3           # moves of the best centres with all municipalities


def party_profiles(votes: DataFrame) -> DataFrame:
    """``(year, municipality_id, parties, profile)``: shares in the order of the year's ``parties``.

    ``votes`` holds ``year, municipality_id, party_id, votes``; municipalities
    without votes above 0 are left out.
    """
    parties = votes.groupBy("year").agg(F.sort_array(F.collect_set("party_id")).alias("parties"))
    by_town = votes.where(F.col("votes") > 0).groupBy("year", "municipality_id", "party_id").agg(F.sum("votes").alias("votes"))
    shown = by_town.groupBy("year", "municipality_id").agg(
        F.sum("votes").cast("double").alias("total"),
        F.map_from_entries(F.collect_list(F.struct("party_id", "votes"))).alias("shown"))
    share = F.transform("parties", lambda party: F.coalesce(F.try_element_at("shown", party), F.lit(0)) / F.col("total"))
    return shown.join(checked_broadcast(parties), "year").select("year", "municipality_id", "parties", share.alias("profile"))


def _distance(a, b):
    """Squared distance of two profiles."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, d: total + d)


def mean_profiles(rows: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, centre)``: the mean profile of each group."""
    return (rows.select(*keys, F.posexplode("profile").alias("at", "share")).groupBy(*keys, "at")
            .agg(F.avg("share").alias("share")).groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct("at", "share")))["share"].alias("centre")))


def selected_profiles(profiles: DataFrame, size: int) -> DataFrame:
    """About ``size`` profiles a year with the ``weight`` that each stands for.

    Half of the chance to be selected is equal for all, half grows with the
    squared distance from the year's mean.
    """
    apart = profiles.join(F.broadcast(mean_profiles(profiles, "year")), "year").select(
        "year", "municipality_id", "profile", _distance("profile", "centre").alias("apart"))
    sums = apart.groupBy("year").agg(F.count("*").alias("towns"), F.sum("apart").alias("all_apart"))
    far = F.when(F.col("all_apart") > 0, F.col("apart") / F.col("all_apart")).otherwise(0)
    chance = F.least(F.lit(1.0), size * (0.5 / F.col("towns") + 0.5 * far))
    drawn = F.pmod(F.xxhash64("municipality_id", "year"), F.lit(1 << 30)) / float(1 << 30)
    return (apart.join(F.broadcast(sums), "year").withColumn("chance", chance).where(drawn < F.col("chance"))
            .select("year", "profile", (1 / F.col("chance")).alias("weight")))


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([((points - c) ** 2).sum(1) for c in centres], 1)


def k_means(points: np.ndarray, weight: np.ndarray, k: int, seed: int, steps: int = 100) -> tuple[np.ndarray, float]:
    """Centres and weighted loss of one start; each first centre is drawn far from those before it."""
    rng = np.random.default_rng(seed)
    centres = points[[rng.choice(len(points), p=weight / weight.sum())]]
    while len(centres) < k:
        pull = weight * _distances(points, centres).min(1)
        if pull.sum() <= 0:
            break
        # Of a few draws the one that lowers the loss most is taken.
        drawn = points[rng.choice(len(points), 4, p=pull / pull.sum())]
        losses = [(weight * _distances(points, np.vstack([centres, d])).min(1)).sum() for d in drawn]
        centres = np.vstack([centres, drawn[int(np.argmin(losses))]])
    before = None
    for _ in range(steps):
        nearest = _distances(points, centres).argmin(1)
        if before is not None and (nearest == before).all():
            break
        before = nearest
        for c in np.unique(nearest):
            own = nearest == c
            centres[c] = np.average(points[own], axis=0, weights=weight[own])
    return centres, float((weight * _distances(points, centres).min(1)).sum())


def first_centres(selected: DataFrame, k: int, starts: int) -> DataFrame:
    """``(year, centres)`` of the start with the least loss."""
    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        points, weight = np.stack(rows["profile"]), rows["weight"].to_numpy()
        # Rows arrive in any order; sorted, they give the same draws in each run.
        order = np.lexsort(points.T)
        centres, loss = k_means(points[order], weight[order], k, seed=key[1])
        return pd.DataFrame({"year": [key[0]], "start": [key[1]], "loss": [loss], "centres": [centres.tolist()]})

    tried = selected.withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(starts))))
    return (tried.groupBy("year", "start")
            .applyInPandas(fit, "year int, start int, loss double, centres array<array<double>>")
            .groupBy("year").agg(F.min(F.struct("loss", "start", "centres"))["centres"].alias("centres")))


def nearest_type(profiles: DataFrame, centres: DataFrame) -> DataFrame:
    """``profiles`` with ``type``, the position of the nearest centre of their year."""
    apart = F.transform("centres", lambda centre, i: F.struct(_distance(F.col("profile"), centre).alias("d"), i.alias("i")))
    return profiles.join(F.broadcast(centres), "year").withColumn("type", F.array_min(apart)["i"]).drop("centres")


def municipality_types(spark: SparkSession, votes: DataFrame, k: int = TYPES, selected: int = SELECTED,
                       starts: int = STARTS) -> DataFrame:
    """``(year, municipality_id, type, parties, profile)``; type 1 has the most municipalities.

    Each year stands alone and has at most ``k`` types, fewer if it has fewer
    different profiles.
    """
    profiles = materialize(spark, party_profiles(votes), "party_profiles")
    centres = materialize(spark, first_centres(selected_profiles(profiles, selected), k, starts), "type_centres")
    for _ in range(STEPS):
        moved = mean_profiles(nearest_type(profiles, centres), "year", "type")
        centres = materialize(spark, moved.groupBy("year").agg(F.collect_list("centre").alias("centres")), "type_centres")
    typed = materialize(spark, nearest_type(profiles, centres), "municipality_types")
    by_size = Window.partitionBy("year").orderBy(F.col("towns").desc(), "type")
    ranks = (typed.groupBy("year", "type").agg(F.count("*").alias("towns"))
             .select("year", "type", F.row_number().over(by_size).alias("rank")))
    return typed.join(F.broadcast(ranks), ["year", "type"]).select(
        "year", "municipality_id", F.col("rank").alias("type"), "parties", "profile")


def type_centres(typed: DataFrame, parties: DataFrame) -> DataFrame:
    """``(year, type, party_id, party_name, share)``: the mean party shares of each type."""
    names = parties.groupBy("party_id").agg(F.min("party_name").alias("party_name"))
    shares = typed.select("year", "type", F.inline(F.arrays_zip(F.col("parties").alias("party_id"),
                                                                F.col("profile").alias("share"))))
    return (shares.toDF("year", "type", "party_id", "share").groupBy("year", "type", "party_id")
            .agg(F.avg("share").alias("share")).join(checked_broadcast(names), "party_id")
            .select("year", "type", "party_id", "party_name", "share"))
