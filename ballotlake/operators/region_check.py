"""Region pages against the municipality pages below them.

A region page shows the sums of its municipalities.  Where the municipality
pages add up to less, the crawl lacks some; the counts of linked and empty pages
beside each difference tell whether missing pages can explain it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.operators.page_votes import votes_by_folded_name
from ballotlake.operators.pages import REGION_NUMBERS


def region_urls(yearly_links: DataFrame, year: int) -> DataFrame:
    """``(region_no, url)``: the distinct linked URLs of ``year`` by the region number they ask for."""
    number = F.regexp_extract("url", r"[?&]xkraj=([1-9][0-9]?)(?:[&#]|$)", 1).try_cast("int")
    return (yearly_links.where(F.col("year") == year).select(number.alias("region_no"), "url").distinct()
            .where(F.col("region_no").between(*REGION_NUMBERS)))


def reconcile_region_pages(region_rows: DataFrame, urls: DataFrame, municipality_rows: DataFrame) -> DataFrame:
    """Votes per region and party on the region page and on its municipality pages, with their difference.

    ``region_rows`` are the party rows of the region pages by ``region_no``,
    ``municipality_rows`` those of the municipality pages by ``url``.  A side
    without the party is null.  ``urls`` and ``urls_without_parties`` count the
    region's linked pages and those that gave no party row.
    """
    located = urls.join(municipality_rows, "url", "left")
    counts = (located.groupBy("region_no", "url").agg(F.count("party_name").alias("rows")).groupBy("region_no")
              .agg(F.count("*").alias("urls"), F.count_if(F.col("rows") == 0).alias("urls_without_parties")))
    below = votes_by_folded_name(located.where(F.col("party_name").isNotNull()), "region_no")
    above = votes_by_folded_name(region_rows, "region_no")
    both = (above.withColumnRenamed("votes", "region_votes")
            .join(below.withColumnRenamed("votes", "municipality_votes"), ["region_no", "party_name"], "full"))
    return both.join(counts, "region_no", "left").select(
        "region_no", "party_name", "region_votes", "municipality_votes",
        (F.col("region_votes") - F.col("municipality_votes")).alias("difference"),
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("urls", "urls_without_parties")])
