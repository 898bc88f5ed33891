"""Reading page bodies late: first choose the fetches, then parse only those.

Page bodies make up nearly all of the page store.  Which fetches a job needs
shows in the narrow columns ``url`` and ``fetched_at``, so those are chosen first.
Unless very many are chosen, no shuffle carries the body of any other page.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotlake.functions.joins import is_small
from ballotlake.operators.html_parse import parse_pages
from ballotlake.operators.pages import parse_parallelism

FETCH = ["url", "fetched_at"]

# Pages that one task parses when a whole page store is dealt out.
PAGES_PER_TASK = 2000


def newest_fetches(pages: DataFrame, urls: DataFrame | None = None) -> DataFrame:
    """``(url, fetched_at)`` of each URL's latest fetch, of all URLs or those in ``urls``."""
    fetches = pages.select(*FETCH)
    if urls is not None:
        fetches = fetches.join(urls, "url", "left_semi")
    return fetches.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))


def dealt_for_parsing(pages: DataFrame) -> DataFrame:
    """``pages`` dealt evenly over as many tasks as their number asks for.

    Html compresses so well that a few stored files, each read by one task, can
    hold most of a large page store.
    """
    tasks = max(parse_parallelism(pages.sparkSession), pages.count() // PAGES_PER_TASK)
    return pages.repartition(tasks, *FETCH)


def page_facts(pages: DataFrame, chosen: DataFrame, facts: Callable[[DataFrame], DataFrame], **parser) -> DataFrame:
    """``facts`` of the parsed pages whose key columns are in ``chosen``, one row per fetch.

    ``facts`` must keep ``url`` and ``fetched_at``; ``parser`` goes to the page parser.
    A list of chosen pages that is proven small filters the scan, and the bodies
    left are dealt evenly for parsing.  With a longer list every page is dealt out
    and parsed, and the choice is made among the compact facts.
    """
    stored = pages.select("url", "status", "fetched_at", "html")
    keys = chosen.columns
    if is_small(chosen):
        wanted = stored.join(F.broadcast(chosen), keys, "left_semi")
        found = facts(parse_pages(wanted.repartition(parse_parallelism(pages.sparkSession), *FETCH), **parser))
    else:
        found = facts(parse_pages(dealt_for_parsing(stored), **parser)).join(chosen, keys, "left_semi")
    return found.dropDuplicates(FETCH)
