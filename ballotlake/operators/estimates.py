"""Estimated votes of municipalities whose result page is missing or failed.

A municipality's total is taken from its nearest other election, or else from the
region's mean.  Its parties share that total partly as in the whole region this
year and partly as the municipality leaned away from its region last time.  How
much of that leaning to keep is measured: the known municipalities are estimated
as if they were missing, and the setting with the least mean error is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.functions.joins import checked_broadcast
from ballotlake.operators.completion import KEY
from ballotlake.operators.page_votes import votes_by_folded_name
from ballotlake.plans.storage import materialize

PLACE = KEY[1:]
LEANINGS = (0.0, 0.25, 0.5, 0.75, 1.0)


def key_votes(yearly_links: DataFrame, party_rows: DataFrame) -> DataFrame:
    """Every linked key with ``total`` and ``shown``, a map of its votes by party; null without party rows.

    ``party_rows`` are those of the municipality pages by ``url``; each distinct
    URL of a key counts once.
    """
    by_url = (votes_by_folded_name(party_rows, "url").groupBy("url")
              .agg(F.collect_list(F.struct("party_name", "votes")).alias("votes")))
    rows = yearly_links.select(*KEY, "url").distinct().join(by_url, "url", "left")
    summed = (rows.select(*KEY, F.explode_outer("votes").alias("_v")).groupBy(*KEY, "_v.party_name")
              .agg(F.sum("_v.votes").alias("votes")))
    named = F.when(F.col("party_name").isNotNull(), F.struct("party_name", "votes"))
    # collect_list leaves nulls out, so keys without party rows get an empty map.
    shown = summed.groupBy(*KEY).agg(F.sum("votes").alias("total"), F.map_from_entries(F.collect_list(named)).alias("shown"))
    return shown.withColumn("shown", F.when(F.size("shown") > 0, F.col("shown")))


def region_votes(keys: DataFrame) -> DataFrame:
    """Votes by party of each region and year, with its mean and number of municipalities that have votes."""
    parties = (keys.select("year", "region_id", F.explode("shown").alias("party_name", "votes"))
               .groupBy("year", "region_id", "party_name").agg(F.sum("votes").alias("votes"))
               .groupBy("year", "region_id").agg(
                   F.map_from_entries(F.collect_list(F.struct("party_name", "votes"))).alias("region_shown")))
    totals = keys.where("total > 0").groupBy(F.col("year").alias("_y"), F.col("region_id").alias("_r")).agg(
        F.sum("total").alias("region_total"), F.count("*").alias("region_towns"))
    same = F.col("year").eqNullSafe(F.col("_y")) & F.col("region_id").eqNullSafe(F.col("_r"))
    return parties.join(totals, same, "left").select(
        "year", "region_id", "region_shown", F.coalesce("region_total", F.lit(0)).alias("region_total"),
        F.coalesce("region_towns", F.lit(0)).alias("region_towns"))


def with_background(keys: DataFrame, regions: DataFrame) -> DataFrame:
    """Keys with their region's votes of the year and ``past``, their nearest other year with votes."""
    here = checked_broadcast(regions.withColumnsRenamed({"year": "_y", "region_id": "_r"}))
    same = F.col("year").eqNullSafe(F.col("_y")) & F.col("region_id").eqNullSafe(F.col("_r"))
    located = keys.join(here, same).drop("_y", "_r")
    columns = [c for c in located.columns if c not in PLACE]
    # A place has one row for each election year, so these lists stay short.
    places = located.groupBy(*PLACE).agg(F.collect_list(F.struct(*columns)).alias("years"))
    each = places.select(*PLACE, "years", F.explode("years").alias("now"))
    others = F.filter("years", lambda y: (y["year"] != F.col("now.year")) & (y["total"] > 0))
    nearest = F.array_min(F.transform(others, lambda y: F.struct(
        F.abs(y["year"] - F.col("now.year")).alias("apart"), y["year"].alias("year"))))["year"]
    return (each.withColumn("_nearest", nearest)
            .withColumn("past", F.get(F.filter("years", lambda y: y["year"] == F.col("_nearest")), 0))
            .select("now.year", *PLACE, *[f"now.{c}" for c in columns if c != "year"], "past"))


def _share(votes: Column, name: Column, total: Column) -> Column:
    return F.when(total > 0, F.coalesce(F.try_element_at(votes, name), F.lit(0)) / total).otherwise(F.lit(0.0))


def estimated_votes(leaning: float) -> Column:
    """``array<struct<party_name, votes>>`` for a row of ``with_background``, without using its own votes."""
    own_total = F.coalesce("total", F.lit(0))
    rest = F.col("region_total") - own_total
    towns = F.col("region_towns") - F.when(own_total > 0, 1).otherwise(0)
    total = F.coalesce(F.col("past.total").cast("double"), F.when(towns > 0, rest / towns), F.lit(0.0))

    def share(name: Column, votes: Column) -> Column:
        own = F.coalesce(F.try_element_at(F.col("shown"), name), F.lit(0))
        usual = F.when(rest > 0, (votes - own) / rest).otherwise(F.lit(0.0))
        if not leaning:
            return F.struct(name.alias("party_name"), usual.alias("share"))
        leant = (_share(F.col("past.shown"), name, F.col("past.total"))
                 - _share(F.col("past.region_shown"), name, F.col("past.region_total")))
        return F.struct(name.alias("party_name"),
                        F.greatest(usual + leaning * F.coalesce(leant, F.lit(0.0)), F.lit(0.0)).alias("share"))

    shares = F.transform(F.map_entries("region_shown"), lambda e: share(e["key"], e["value"]))

    def scaled(shares: Column) -> Column:
        whole = F.aggregate(shares, F.lit(0.0), lambda acc, s: acc + s["share"])
        return F.transform(shares, lambda s: F.struct(
            s["party_name"].alias("party_name"), F.when(whole > 0, total * s["share"] / whole).otherwise(F.lit(0.0)).alias("votes")))

    return F.transform(F.array(shares), scaled)[0]


def mean_errors(known: DataFrame, leanings: tuple[float, ...] = LEANINGS) -> list[float]:
    """The mean relative error over keys with votes for each leaning, each key estimated from the others."""
    def error(leaning: float) -> Column:
        wrong = F.aggregate(estimated_votes(leaning), F.lit(0.0), lambda acc, e: acc + F.abs(
            e["votes"] - F.coalesce(F.try_element_at("shown", e["party_name"]), F.lit(0))))
        return F.avg(wrong / F.col("total"))

    return list(known.where("total > 0 AND region_total > total").agg(*[error(x) for x in leanings]).first())


def estimate_missing_results(spark: SparkSession, yearly_links: DataFrame, party_rows: DataFrame) -> DataFrame:
    """``(*key, party_name, votes)`` for every key without party rows and each party its region has that year."""
    keys = materialize(spark, key_votes(yearly_links, party_rows), "key_votes")
    regions = materialize(spark, region_votes(keys), "region_votes")
    rows = materialize(spark, with_background(keys, regions), "estimate_background")
    errors = mean_errors(rows)
    best = min(zip(errors, LEANINGS))[1] if errors[0] is not None else 0.0
    return rows.where(F.col("shown").isNull()).select(*KEY, F.inline(estimated_votes(best)))
