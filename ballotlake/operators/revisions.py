"""Checks of municipality pages against themselves: over time, and party rows against turnout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotlake.functions.text import count_text_to_long, lenient_int
from ballotlake.schemas import TURNOUT_COLUMNS


def linked_places(yearly_links: DataFrame) -> DataFrame:
    """The distinct ``(year, municipality_id, url)`` of the yearly links."""
    return yearly_links.select("year", "municipality_id", "url").distinct()


def vote_revisions(yearly_links: DataFrame, fetch_facts: DataFrame) -> DataFrame:
    """Party votes that differ between a fetch of a page and the nearest earlier one.

    ``fetch_facts`` holds ``url, fetched_at, party_rows`` for every stored fetch.
    Fetches without party rows, such as error answers, are passed over.  A party
    that one of the two fetches lacks has null votes there, which differ from any
    number.  Only the fetch times of a page are put in order; its votes meet those
    of the next fetch by key, so a page fetched very often is no single task.
    """
    usable = fetch_facts.where(F.size("party_rows") > 0)
    in_time = Window.partitionBy("url").orderBy("fetched_at")
    fetches = usable.select("url", "fetched_at", F.lag("fetched_at").over(in_time).alias("earlier"),
                            F.lead("fetched_at").over(in_time).alias("later"))
    votes = (usable.select("url", "fetched_at", F.explode("party_rows").alias("row"))
             .groupBy("url", "fetched_at", F.col("row.party_name").alias("party_name"))
             .agg(F.sum(lenient_int("row.votes")).alias("votes")))
    # Each sum stands for its own fetch and once more as what the next fetch is compared with.
    nothing = F.lit(None).cast("bigint")
    sides = F.explode(F.array(
        F.struct(F.col("earlier").alias("prev_fetched_at"), F.col("fetched_at").alias("at"), nothing.alias("prev_votes"),
                 F.col("votes").alias("votes")),
        F.struct(F.col("fetched_at").alias("prev_fetched_at"), F.col("later").alias("at"),
                 F.col("votes").alias("prev_votes"), nothing.alias("votes"))))
    compared = (votes.join(fetches, ["url", "fetched_at"]).select("url", "party_name", sides.alias("side"))
                .select("url", "party_name", "side.*").where("prev_fetched_at IS NOT NULL AND at IS NOT NULL")
                .groupBy("url", "party_name", "prev_fetched_at", F.col("at").alias("fetched_at"))
                .agg(F.max("prev_votes").alias("prev_votes"), F.max("votes").alias("votes"))
                .where(~F.col("prev_votes").eqNullSafe(F.col("votes"))))
    return linked_places(yearly_links).join(compared, "url").select(
        "year", "municipality_id", "url", "party_name", "prev_fetched_at", "fetched_at", "prev_votes", "votes")


def _party_votes(party_rows: Column) -> Column:
    return F.aggregate(party_rows, F.lit(0).cast("bigint"), lambda total, row: total + lenient_int(row["votes"]))


def page_vote_mismatches(yearly_links: DataFrame, facts: DataFrame) -> DataFrame:
    """Pages with turnout figures whose valid votes differ from the sum of their party rows.

    Valid votes that can't be read as a count are null, and so is ``difference``.
    Every page counts once; a party row repeated on the page counts each time.
    """
    valid_votes = count_text_to_long(F.col("turnout")[TURNOUT_COLUMNS.index("valid_votes")])
    sums = (facts.where(F.col("turnout").isNotNull())
            .select("url", valid_votes.alias("valid_votes"), _party_votes(F.col("party_rows")).alias("party_votes"))
            .where(~F.col("valid_votes").eqNullSafe(F.col("party_votes"))))
    return linked_places(yearly_links).join(sums, "url").select(
        "year", "municipality_id", "url", "valid_votes", "party_votes",
        (F.col("valid_votes") - F.col("party_votes")).alias("difference"))
