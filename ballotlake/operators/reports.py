"""Vote reports over the results fact table and its dimensions.

``results`` is the large table (one row per precinct, party and year) and is
skewed: the capital alone holds about a tenth of it.  Every report therefore

* joins the fixed dimensions (``parties``, ``regions``) by broadcast, after
  a bounded count has proven them small, so the fact table is never
  shuffled for them;
* aggregates the fact table on its own keys first -- partial aggregation
  happens map-side, so a hot municipality collapses to a handful of rows per
  task before any shuffle -- and joins the growing ``summaries`` table only
  to those pre-aggregated rows (sums distribute over the join, so the
  multiplicity of repeated summary or region rows is kept exactly).

Two export routes exist and they differ on purpose: the *name route*
(``region_votes``) selects municipalities by a region's 2021 summaries,
folds region codes to upper case and merges party ids that share a name; the
*view route* (``votes_summary``) joins each year's own summaries on exact
codes and keeps party ids apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotlake.functions.joins import checked_broadcast, is_small
from ballotlake.functions.text import normalize_code_argument, normalize_key

DEFAULT_REGION = "CZ0201"
SELECTION_YEAR = 2021
TOP_K = 5
SWING_K = 3
PREVIEW_ROWS = 10

# ---------------------------------------------------------------- shared pieces


def named_results(results: DataFrame, parties: DataFrame) -> DataFrame:
    """Results rows whose party id is registered, with the party's name."""
    names = checked_broadcast(parties.select("party_id", "party_name"))
    return results.join(names, "party_id", "inner")


def votes_by_municipality_party(results: DataFrame, parties: DataFrame) -> DataFrame:
    """Votes per (year, municipality_id, party_name) over the whole country.

    Null votes count 0, so an all-null group totals 0; zero totals are kept.
    Party ids sharing a name are merged.
    """
    return (named_results(results.select("year", "municipality_id", "party_id", "votes"), parties)
            .groupBy("year", "municipality_id", "party_name")
            .agg(F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("votes")))


def party_totals(results: DataFrame, parties: DataFrame) -> DataFrame:
    """Each party name's national total over all years, largest first."""
    totals = (named_results(results.select("party_id", "votes"), parties)
              .groupBy("party_name")
              .agg(F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("votes")))
    return totals.orderBy(F.col("votes").desc(), F.col("party_name").asc())


def party_trend_national(results: DataFrame, parties: DataFrame) -> DataFrame:
    """Votes per (party_name, year) across the country; zero totals kept."""
    return (named_results(results.select("year", "party_id", "votes"), parties)
            .groupBy("party_name", "year")
            .agg(F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("votes")))


def municipality_winners(results: DataFrame, parties: DataFrame) -> DataFrame:
    """Leading party of each (year, municipality) with a positive total.

    Ties go to the party name first in code-point order; ``share`` is the
    winner's votes over the municipality's total.
    """
    per_party = votes_by_municipality_party(results, parties)
    group = Window.partitionBy("year", "municipality_id")
    ranked = (per_party
              .withColumn("total_votes", F.sum("votes").over(group))
              .withColumn("_rn", F.row_number().over(
                  group.orderBy(F.col("votes").desc(), F.col("party_name").asc()))))
    return (ranked.where((F.col("_rn") == 1) & (F.col("total_votes") > 0))
            .select("year", "municipality_id", "party_name", "votes",
                    F.col("total_votes").cast("bigint").alias("total_votes"),
                    (F.col("votes") / F.col("total_votes")).cast("double").alias("share")))


# ---------------------------------------------------------------- name route


def region_municipalities(summaries: DataFrame, code: str = DEFAULT_REGION,
                          year: int = SELECTION_YEAR) -> DataFrame:
    """Summary rows of ``year`` whose upper-cased region code equals ``code``.

    ``code`` is stripped and upper-cased; stored codes are not trimmed.
    """
    code = normalize_code_argument(code)
    return (summaries.where((F.col("year") == year) & (normalize_key("region_id") == code))
            .select("year", "municipality_id", "municipality_name", "region_id"))


def preview_municipalities(summaries: DataFrame, code: str = DEFAULT_REGION,
                           year: int = SELECTION_YEAR, n: int = PREVIEW_ROWS) -> DataFrame:
    """First ``n`` selected municipalities by id, then name (nulls first)."""
    return (region_municipalities(summaries, code, year)
            .orderBy(F.col("municipality_id").asc(), F.col("municipality_name").asc_nulls_first())
            .limit(n)
            .select("municipality_id", "municipality_name"))


def _summary_weights(summaries: DataFrame, regions: DataFrame) -> DataFrame:
    """How many times the name route counts a results row of (year, municipality).

    Once per summary row of that year and municipality, and for each such
    row once per region row with the same upper-cased code (once if none).
    """
    region_rows = checked_broadcast(
        regions.groupBy(normalize_key("region_id").alias("_code"))
        .agg(F.count(F.lit(1)).alias("_n")))
    per_summary = (summaries.select("year", "municipality_id", normalize_key("region_id").alias("_code"))
                   .join(region_rows, "_code", "left")
                   .select("year", "municipality_id",
                           F.greatest(F.coalesce(F.col("_n"), F.lit(0)), F.lit(1)).alias("_w")))
    return per_summary.groupBy("year", "municipality_id").agg(F.sum("_w").alias("_weight"))


def _weighted_positive(per_party: DataFrame, summaries: DataFrame, regions: DataFrame) -> DataFrame:
    weights = _summary_weights(summaries, regions)
    return _apply_weights(per_party, weights)


def _apply_weights(per_party: DataFrame, weights: DataFrame) -> DataFrame:
    weighted = per_party.join(weights, ["year", "municipality_id"], "left")
    votes = (F.col("votes") * F.coalesce(F.col("_weight"), F.lit(1))).cast("bigint")
    return weighted.withColumn("votes", votes).where(F.col("votes") > 0).drop("_weight")


def _votes_within(results: DataFrame, keys: DataFrame) -> DataFrame:
    """Votes per (year, municipality, party id) of the municipalities in ``keys``.

    Small key sets are broadcast and cut the fact rows before they are summed.
    Larger ones are joined to the sums, so the capital's many rows never meet
    in one task.
    """
    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("year", "municipality_id", "party_id").agg(F.sum("votes").alias("votes"))

    if is_small(keys):
        return summed(results.join(F.broadcast(keys), keys.columns, "left_semi"))
    return summed(results).join(keys, keys.columns, "left_semi")


def region_votes(results: DataFrame, summaries: DataFrame, regions: DataFrame,
                 parties: DataFrame, code: str = DEFAULT_REGION) -> DataFrame:
    """Positive votes per (year, municipality, party name) of one region.

    Municipalities are selected by the region's 2021 summaries (codes
    compared upper-cased) and their results of every year are summed; rows
    are weighted by the number of matching summary and region rows.
    """
    selected = region_municipalities(summaries, code).select("municipality_id").distinct()
    per_party = votes_by_municipality_party(_votes_within(results, selected), parties)
    weights = _summary_weights(summaries.join(selected, "municipality_id", "left_semi"), regions)
    return (_apply_weights(per_party, weights)
            .select("municipality_id", "party_name", "votes", "year"))


def region_votes_all_regions(results: DataFrame, summaries: DataFrame, regions: DataFrame,
                             parties: DataFrame) -> DataFrame:
    """``region_votes`` for every upper-cased 2021 region code at once.

    A municipality whose 2021 summaries carry two codes appears under both.
    """
    selection = (summaries.where((F.col("year") == SELECTION_YEAR) & F.col("region_id").isNotNull())
                 .select(normalize_key("region_id").alias("region_id"), "municipality_id")
                 .distinct())
    per_party = votes_by_municipality_party(results, parties)
    weighted = _weighted_positive(per_party, summaries, regions)
    return (weighted.join(selection, "municipality_id", "inner")
            .select("region_id", "year", "municipality_id", "party_name", "votes"))


def top_k_by_votes(totals: DataFrame, k: int) -> DataFrame:
    ordered = totals.orderBy(F.col("votes").desc(), F.col("party_name").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("votes").desc(), F.col("party_name").asc()))
    return ordered.select(rank.cast("int").alias("rank"), "party_name", "votes")


def top_parties(region_rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` party names with the largest totals, ties by name; rank 1 first."""
    totals = region_rows.groupBy("party_name").agg(F.sum("votes").cast("bigint").alias("votes"))
    return top_k_by_votes(totals, k)


def party_trend(region_rows: DataFrame) -> DataFrame:
    """Votes per (party_name, year) within a region's export rows."""
    return (region_rows.groupBy("party_name", "year")
            .agg(F.sum("votes").cast("bigint").alias("votes")))


def top_parties_by_region(all_region_rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per region code, the ``k`` strongest party names over all years."""
    totals = (all_region_rows.groupBy("region_id", "party_name")
              .agg(F.sum("votes").cast("bigint").alias("votes")))
    w = Window.partitionBy("region_id").orderBy(F.col("votes").desc(), F.col("party_name").asc())
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("region_id", "rank", "party_name", "votes"))


# ---------------------------------------------------------------- view route

VIEW_KEY = ["year", "municipality_id", "party_id", "party_name",
            "region_id", "region_name", "municipality_name"]
VIEW_COLUMNS = ["municipality_id", "party_id", "party_name", "region_id",
                "region_name", "municipality_name", "votes", "year"]


def summary_regions(summaries: DataFrame, regions: DataFrame) -> DataFrame:
    """Summaries inner-joined to regions on exactly equal code text."""
    return (summaries.select("year", "municipality_id", "municipality_name", "region_id")
            .join(checked_broadcast(regions.select("region_id", "region_name")), "region_id", "inner"))


def votes_detail(results: DataFrame, summaries: DataFrame, regions: DataFrame,
                 parties: DataFrame) -> DataFrame:
    """Vote rows joined to their summary, region and party; unaggregated.

    Each combination of matching rows is one output row.  The join to
    summaries is a shuffle join on (year, municipality_id); the capital's
    oversized partition is split by adaptive skew-join handling.
    """
    named = results.join(checked_broadcast(parties.select("party_id", "party_name")), "party_id", "inner")
    joined = named.join(summary_regions(summaries, regions), ["year", "municipality_id"], "inner")
    return joined.select("year", "municipality_id", "precinct_no", "party_id", "party_name",
                         "region_id", "region_name", "municipality_name", "votes")


def _view_rows(results: DataFrame, summaries: DataFrame, regions: DataFrame,
               parties: DataFrame, code: str | None = None) -> DataFrame:
    # Pre-aggregate the fact table per (year, municipality, party id); the
    # sum is null when every vote is null, as the view's SUM is.  For one
    # region code the fact table is first cut to that region's (year,
    # municipality) keys, so the rest of the country is never aggregated.
    geo = summary_regions(summaries, regions)
    if code is None:
        per_party = results.groupBy("year", "municipality_id", "party_id").agg(F.sum("votes").alias("votes"))
    else:
        geo = geo.where(F.col("region_id") == F.lit(code))
        per_party = _votes_within(results, geo.select("year", "municipality_id").distinct())
    named = per_party.join(checked_broadcast(parties.select("party_id", "party_name")), "party_id", "inner")
    return named.join(geo, ["year", "municipality_id"], "inner")


def votes_summary(results: DataFrame, summaries: DataFrame, regions: DataFrame,
                  parties: DataFrame, code: str | None = None) -> DataFrame:
    """The unified vote view: votes per municipality, party id and names.

    Repeated summary or region rows multiply votes; ``year`` is text.  With
    ``code`` only that exact region code's rows are computed.
    """
    rows = _view_rows(results, summaries, regions, parties, code)
    summed = rows.groupBy(*VIEW_KEY).agg(F.sum("votes").cast("bigint").alias("votes"))
    return summed.withColumn("year", F.col("year").cast("string")).select(*VIEW_COLUMNS)


def votes_summary_export(view: DataFrame, code: str = DEFAULT_REGION) -> DataFrame:
    """View rows of exactly one region code with positive votes."""
    return view.where((F.col("region_id") == F.lit(code)) & (F.col("votes") > 0))


def votes_summary_region_export(results: DataFrame, summaries: DataFrame, regions: DataFrame,
                                parties: DataFrame, code: str = DEFAULT_REGION) -> DataFrame:
    """``votes_summary_export`` computed for the one region only.

    Gives the same rows as filtering the whole view, but aggregates only the
    fact rows of that region's municipalities.
    """
    return votes_summary_export(votes_summary(results, summaries, regions, parties, code), code)


def votes_summary_positive(view: DataFrame) -> DataFrame:
    """All view rows with positive votes (null votes left out)."""
    return view.where(F.col("votes") > 0)


def party_share_by_region_year(results: DataFrame, summaries: DataFrame, regions: DataFrame,
                               parties: DataFrame) -> DataFrame:
    """Each party's votes and share of its region's votes per year.

    Null votes count 0; a region code with two names counts as two regions.
    Equivalent to summing the unified view at this coarser grain.
    """
    rows = _view_rows(results, summaries, regions, parties)
    key = ["year", "region_id", "region_name", "party_id", "party_name"]
    per_party = rows.groupBy(*key).agg(F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("votes"))
    region = Window.partitionBy("year", "region_id", "region_name")
    with_total = per_party.withColumn("region_total", F.sum("votes").over(region).cast("bigint"))
    share = F.when(F.col("region_total") != 0, F.col("votes") / F.col("region_total")).cast("double")
    return with_total.select(*key, "votes", "region_total", share.alias("share"))


def _election_intervals(election_years: DataFrame) -> DataFrame:
    """``(prev_year, _until)``: years in ``(prev_year, _until]`` follow ``prev_year``.

    The intervals cover every year exactly once: the first runs from minus
    infinity (``prev_year`` null) to the first election, the last from the
    last election on (``_until`` null). One row per election year plus one,
    so the broadcast is checked against a small bound.
    """
    years = election_years.select("year").distinct()
    bounds = years.select(F.col("year").alias("_until")).unionByName(
        years.select(F.lit(None).cast("int").alias("_until")).distinct())
    order = Window.orderBy(F.col("_until").asc_nulls_last())
    return checked_broadcast(
        bounds.select(F.lag("_until").over(order).cast("int").alias("prev_year"), "_until"), 100_000)


def party_vote_change(shares: DataFrame, election_years: DataFrame) -> DataFrame:
    """Change of each regional party total since the nearest earlier election.

    Rows of the first election year are not output; ``prev_votes`` and
    ``change`` are null when the party had no row in the earlier year.
    The shares are read once: a range lookup against the broadcast election
    intervals gives each row its previous election year, and one window per
    region and party finds that year's row (each window holds one row per
    year).
    """
    key = ["region_id", "region_name", "party_id", "party_name"]
    intervals = _election_intervals(election_years)
    year = F.col("year")
    inside = ((intervals["prev_year"].isNull() | (year > intervals["prev_year"]))
              & (intervals["_until"].isNull() | (year <= intervals["_until"])))
    located = (shares.select("year", *key, "votes").join(intervals, inside, "inner")
               .withColumn("_election", F.coalesce(year == F.col("_until"), F.lit(False))))
    before = Window.partitionBy(*key).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    last_election = F.last(F.when(F.col("_election"), F.struct("year", "votes")), ignorenulls=True).over(before)
    with_prev = located.withColumn("_last", last_election).where(F.col("prev_year").isNotNull())
    prev_votes = F.when(F.col("_last.year") == F.col("prev_year"), F.col("_last.votes"))
    return (with_prev.withColumn("prev_votes", prev_votes.cast("bigint"))
            .select("year", *key, "prev_year", "votes", "prev_votes",
                    (F.col("votes") - F.col("prev_votes")).cast("bigint").alias("change")))


def region_swing(shares: DataFrame, election_years: DataFrame, k: int = SWING_K) -> DataFrame:
    """Per region and pair of consecutive election years, the biggest share movers.

    ``direction`` is ``rose`` for the ``k`` parties whose share grew most and
    ``fell`` for the ``k`` whose share dropped most; ``rank`` counts from 1
    within each direction, ties broken by party name, then id. Pairs come
    from ``election_years`` alone, so vote rows of other years are never
    compared. A party without a row in one of the two years has share 0
    there. Only regions with a nonzero vote total in both years are compared.
    """
    region = ["region_id", "region_name"]
    party = [*region, "party_id", "party_name"]
    earlier = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    pairs = (election_years.select("year").distinct()
             .select("year", F.max("year").over(earlier).alias("prev_year"))
             .where(F.col("prev_year").isNotNull()))
    # Each share row plays up to two roles: the later year of one pair and
    # the earlier year of the next; tagging instead of self-joining reads
    # the shares once.
    roles = checked_broadcast(
        pairs.select(F.col("year").alias("_src"), "year", "prev_year", F.lit(True).alias("_later"))
        .unionByName(pairs.select(F.col("prev_year").alias("_src"), "year", "prev_year",
                                  F.lit(False).alias("_later"))), 100_000)
    tagged = shares.select(F.col("year").alias("_src"), *party, "share").join(roles, "_src", "inner")
    later, known = F.col("_later"), F.col("share").isNotNull()
    pairs_side_by_side = tagged.groupBy("year", "prev_year", *party).agg(
        F.max(F.when(later, F.col("share"))).alias("share"),
        F.max(F.when(~later, F.col("share"))).alias("prev_share"),
        F.max(later & known).alias("_in_later"),
        F.max(~later & known).alias("_in_earlier"))
    group = Window.partitionBy("year", *region)
    swing = (pairs_side_by_side
             .withColumn("_both", F.max("_in_later").over(group) & F.max("_in_earlier").over(group))
             .where(F.col("_both"))
             .select("year", "prev_year", *party,
                     F.coalesce("prev_share", F.lit(0.0)).alias("prev_share"),
                     F.coalesce("share", F.lit(0.0)).alias("share"))
             .withColumn("share_change", F.col("share") - F.col("prev_share")))
    # Ranking all rows of a region pair by change puts the risers first in
    # descending order and the fallers first in ascending order.
    up = F.row_number().over(group.orderBy(F.col("share_change").desc(), "party_name", "party_id"))
    down = F.row_number().over(group.orderBy(F.col("share_change").asc(), "party_name", "party_id"))
    ranked = swing.withColumn("_up", up).withColumn("_down", down)
    rose = (F.col("share_change") > 0) & (F.col("_up") <= k)
    fell = (F.col("share_change") < 0) & (F.col("_down") <= k)
    return (ranked.where(rose | fell)
            .select("year", "prev_year", *region,
                    F.when(rose, F.lit("rose")).otherwise(F.lit("fell")).alias("direction"),
                    F.when(rose, F.col("_up")).otherwise(F.col("_down")).alias("rank"),
                    "party_id", "party_name", "prev_share", "share", "share_change"))


def compare_region_votes_routes(name_rows: DataFrame, view_export: DataFrame) -> DataFrame:
    """Keys where the name route and the view route disagree on votes.

    A key missing on one side counts as null there, and null differs from
    every number.
    """
    a = name_rows.select("year", "municipality_id", "party_name",
                         F.col("votes").alias("votes_by_name_route"))
    b = (view_export.select(F.col("year").cast("int").alias("year"), "municipality_id",
                            "party_name", "votes")
         .groupBy("year", "municipality_id", "party_name")
         .agg(F.sum("votes").cast("bigint").alias("votes_by_view_route")))
    keys = ["year", "municipality_id", "party_name"]
    joined = a.join(b, keys, "full_outer")
    return (joined.where(~F.col("votes_by_name_route").eqNullSafe(F.col("votes_by_view_route")))
            .select(*keys, "votes_by_name_route", "votes_by_view_route"))


def party_share_by_municipality(results: DataFrame, parties: DataFrame) -> DataFrame:
    """Each party name's share of its municipality's votes per year.

    ``share`` is null when the municipality's total is 0.
    """
    per_party = votes_by_municipality_party(results, parties)
    group = Window.partitionBy("year", "municipality_id")
    with_total = per_party.withColumn("total_votes", F.sum("votes").over(group).cast("bigint"))
    share = F.when(F.col("total_votes") != 0, F.col("votes") / F.col("total_votes")).cast("double")
    return with_total.select("year", "municipality_id", "party_name", "votes", "total_votes",
                             share.alias("share"))
