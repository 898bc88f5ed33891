"""Municipality pages: pairing yearly links with parsed pages.

Each distinct yearly-link URL's latest fetch is parsed once; the extracted rows
are keyed by URL and joined back to the link rows, so a repeated link row repeats
its rows without parsing the page again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.operators import extract
from ballotlake.operators.page_reading import newest_fetches, page_facts
from ballotlake.schemas import GEO_COLUMNS, TURNOUT_COLUMNS


def linked_urls(yearly_links: DataFrame) -> DataFrame:
    """Distinct URLs of the yearly link rows."""
    return yearly_links.select("url").distinct()


def linked_page_facts(yearly_links: DataFrame, pages: DataFrame, scope: str = "results") -> DataFrame:
    """Compact facts (turnout, party rows) of every linked URL's latest page."""
    return page_facts(pages, newest_fetches(pages, linked_urls(yearly_links)),
                      lambda parsed: extract.municipality_page_facts(parsed, scope))


def linked_fetch_facts(yearly_links: DataFrame, pages: DataFrame) -> DataFrame:
    """Compact facts of every stored fetch of the linked URLs, copies counted once."""
    return page_facts(pages, linked_urls(yearly_links), extract.municipality_page_facts)


def municipality_turnout_rows(yearly_links: DataFrame, facts: DataFrame) -> DataFrame:
    """Turnout rows with ``year`` and the six geo columns of each link row."""
    per_url = extract.municipality_turnout(facts)
    return (yearly_links.join(per_url, "url", "inner")
            .select("year", *GEO_COLUMNS, *TURNOUT_COLUMNS))


def municipality_party_rows(yearly_links: DataFrame, facts: DataFrame) -> DataFrame:
    """Party rows with ``year`` and the six geo columns of each link row."""
    per_url = extract.municipality_party_results(facts)
    return (yearly_links.join(per_url, "url", "inner")
            .select("year", *GEO_COLUMNS, "party_name", "votes", "vote_pct"))


def municipality_rejects(yearly_links: DataFrame, facts: DataFrame) -> DataFrame:
    """Rejects of the municipality extractors, one per failing (url, extractor)."""
    judged = (linked_urls(yearly_links).join(facts, "url", "left")
              .withColumn("has_page", F.col("status").isNotNull()))
    return extract.municipality_rejects(judged)
