"""Completing municipality party rows: party sets, missing parties, zero rows.

A municipality key is ``(year, region_id, district_id, municipality_id)``;
a null district equals a null district.  The zero fill emits one row per
(key, party) that the key's page lacks, so its output is as large as the
missing part of the municipalities x parties grid -- but only the per-year
party list is ever broadcast (after a bounded count), and the grid itself is
produced and anti-joined in partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.functions.joins import is_small
from ballotlake.schemas import GEO_COLUMNS

KEY = ["year", "region_id", "district_id", "municipality_id"]
KEY_NAMES = ["region_name", "district_name", "municipality_name"]


def _null_safe(left: DataFrame, right: DataFrame, columns) -> F.Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def link_keys(yearly_links: DataFrame) -> DataFrame:
    """Distinct municipality keys of the yearly links, with the names of one link row each."""
    return (yearly_links.groupBy(*KEY).agg(F.min(F.struct(*KEY_NAMES)).alias("_names"))
            .select(*KEY, *[F.col(f"_names.{c}").alias(c) for c in KEY_NAMES]))


def distinct_parties(party_rows: DataFrame) -> DataFrame:
    """Distinct ``(year, party_name)``; names compared exactly."""
    return party_rows.select("year", "party_name").distinct()


# Distinct (year, party) pairs up to which the per-year party list is
# broadcast; beyond it the fan-out becomes a salted shuffle join.
MAX_BROADCAST_PARTIES = 100_000
SALT_BUCKETS = 64


def _key_year_parties(keys: DataFrame, parties: DataFrame) -> DataFrame:
    """Every key paired with every party name of its year, for party lists too large to broadcast.

    The join key is the year alone, which has very few values, so a plain
    shuffle join would put a whole year in one task.  The list is replicated
    over salt buckets and each key is hashed to one bucket, spreading a year
    over ``SALT_BUCKETS`` tasks.
    """
    salted = parties.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in KEY]), F.lit(SALT_BUCKETS)).cast("int")
    return (keys.withColumn("_salt", bucket)
            .join(salted, ["year", "_salt"], "inner").drop("_salt"))


def parties_per_municipality(yearly_links: DataFrame, party_rows: DataFrame) -> DataFrame:
    """Each key with the sorted array of distinct party names its page showed."""
    keys = yearly_links.select(*KEY).distinct()
    sets = party_rows.groupBy(*KEY).agg(F.array_sort(F.collect_set("party_name")).alias("party_names"))
    joined = keys.join(sets, _null_safe(keys, sets, KEY), "left")
    return joined.select(*[keys[c] for c in KEY],
                         F.coalesce(sets["party_names"], F.array().cast("array<string>")).alias("party_names"))


def missing_parties_with_names(yearly_links: DataFrame, party_rows: DataFrame) -> DataFrame:
    """Missing (key, party) pairs, carrying the key's names from one of its link rows.

    Each key meets the set of parties on its page and takes what its year's
    checked, broadcast party list has beyond it, so only keys are shuffled and
    never the grid of keys and parties.
    """
    keys = link_keys(yearly_links)
    parties = distinct_parties(party_rows)
    if is_small(parties, MAX_BROADCAST_PARTIES):
        of_year = parties.groupBy("year").agg(F.collect_list("party_name").alias("_all"))
        shown = party_rows.groupBy(*KEY).agg(F.collect_set("party_name").alias("_shown"))
        known = (keys.join(shown, _null_safe(keys, shown, KEY), "left")
                 .select(*[keys[c] for c in KEY + KEY_NAMES],
                         F.coalesce("_shown", F.array().cast("array<string>")).alias("_shown")))
        return known.join(F.broadcast(of_year), "year").select(
            *KEY, *KEY_NAMES, F.explode(F.array_except("_all", "_shown")).alias("party_name"))
    grid = _key_year_parties(keys, parties).select(*KEY, *KEY_NAMES, "party_name")
    present = party_rows.select(*KEY, "party_name").distinct()
    return grid.join(present, _null_safe(grid, present, KEY + ["party_name"]), "left_anti")


def missing_parties(yearly_links: DataFrame, party_rows: DataFrame) -> DataFrame:
    """``(year, region_id, district_id, municipality_id, party_name)`` absent from a page."""
    return missing_parties_with_names(yearly_links, party_rows).select(*KEY, "party_name")


def fill_missing_parties(yearly_links: DataFrame, party_rows: DataFrame) -> DataFrame:
    """Party rows plus one zero row per missing (key, party).

    Existing rows, repeated ones included, keep their text and get
    ``is_filled`` false; zero rows have votes and percent ``"0"`` and
    ``is_filled`` true.  Filling the result again adds nothing.
    """
    columns = ["year", *GEO_COLUMNS, "party_name", "votes", "vote_pct"]
    kept = party_rows.select(*columns).withColumn("is_filled", F.lit(False))
    zeros = (missing_parties_with_names(yearly_links, party_rows)
             .withColumn("votes", F.lit("0")).withColumn("vote_pct", F.lit("0"))
             .select(*columns).withColumn("is_filled", F.lit(True)))
    return kept.unionByName(zeros)
