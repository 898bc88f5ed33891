"""The page store and the link list: latest fetches, yearly links, pairing.

A page row is ``(url, status, html, fetched_at)``.  A URL may be stored
several times (re-fetches, double writes); every job reads the latest fetch
of each URL, chosen by one shuffle on ``url`` and a per-URL top-1 that Spark
pre-filters before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotlake.functions.joins import checked_broadcast
from ballotlake.functions.text import format_template, rewrite_url_for_year
from ballotlake.schemas import GEO_COLUMNS

# URL template of the region result pages; ``{}`` is the region number.
REGION_URL_TEMPLATE = "https://results.example/pls/ps2017nss/ps311?xjazyk=CZ&xkraj={}"
REGION_NUMBERS = (1, 15)          # first and last region number, inclusive
BASE_YEAR_TOKEN = "ps2017nss"     # path token of the link list's own year
PAGE_COLUMNS = ["url", "status", "html", "fetched_at"]

# Upper bound on the number of election years fanned out per link.
MAX_ELECTION_YEARS = 1000


def parse_parallelism(spark: SparkSession) -> int:
    """Partition count for stages that parse pages in Python.

    Parsing costs CPU per byte, so such stages must keep at least one task
    per core; adaptive execution would otherwise merge a well-compressed
    page shuffle into very few partitions.
    """
    configured = spark.conf.get("spark.sql.shuffle.partitions", "200")
    shuffle = int(configured) if configured.isdigit() else 0
    return max(spark.sparkContext.defaultParallelism, shuffle)


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per distinct URL: its fetch with the greatest ``fetched_at``.

    Rows equal in ``url`` and ``fetched_at`` are copies, so the pick is
    unique in content.  The filter on ``row_number() = 1`` lets Spark insert a
    partial top-1 per URL before the shuffle.
    """
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc())
    return (pages.select(*PAGE_COLUMNS)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .drop("_rn"))


def region_manifest(spark: SparkSession, template: str = REGION_URL_TEMPLATE,
                    first: int = REGION_NUMBERS[0], last: int = REGION_NUMBERS[1]) -> DataFrame:
    """The region page URLs: ``(region_no int, url string)`` for each number."""
    return (spark.range(first, last + 1)
            .select(F.col("id").cast("int").alias("region_no"),
                    format_template(template, F.col("id")).alias("url")))


def is_error_status(status) -> F.Column:
    """HTTP statuses 400 to 599, on which municipality pages are unusable."""
    return F.col(status).between(400, 599) if isinstance(status, str) else status.between(400, 599)


def ok_pages(pages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Latest fetches usable for extraction.

    Region pages (URLs of ``manifest``) need status 200; every other page is
    kept unless its status is an error (400 to 599), so 204 pages stay.
    """
    latest = latest_pages(pages)
    regions = F.broadcast(manifest.select("url").distinct().withColumn("_region", F.lit(True)))
    flagged = latest.join(regions, "url", "left")
    keep = F.when(F.col("_region"), F.col("status") == 200).otherwise(~is_error_status("status"))
    return flagged.where(keep).select(*PAGE_COLUMNS)


def valid_links(links: DataFrame) -> DataFrame:
    """Link rows that have a URL; only null is dropped, repeated rows kept."""
    return links.where(F.col("url").isNotNull())


def year_list(election_years: DataFrame) -> DataFrame:
    """A one-row DataFrame holding all election years as an array.

    The array is built by Spark, checked to stay small, and fanned out per
    row with ``explode``; the join that attaches it matches exactly one row.
    """
    years = election_years.select("year", "token")
    years = checked_broadcast(years, MAX_ELECTION_YEARS)
    return F.broadcast(years.agg(
        F.sort_array(F.collect_list(F.struct("year", "token"))).alias("_years")))


def links_by_year(links: DataFrame, election_years: DataFrame,
                  base_token: str = BASE_YEAR_TOKEN) -> DataFrame:
    """Repeat every link with a URL once per election year.

    The URL's base-year token is replaced by the year's token (every
    occurrence, case-sensitive), so the base year keeps its URL.
    """
    fanned = (valid_links(links).crossJoin(year_list(election_years))
              .select(*GEO_COLUMNS, "url", F.explode("_years").alias("_y")))
    return fanned.select(
        F.col("_y.year").alias("year"), *GEO_COLUMNS,
        rewrite_url_for_year(F.col("url"), F.col("_y.token"), base_token).alias("url"))


def link_pages(yearly_links: DataFrame, pages: DataFrame) -> DataFrame:
    """Every yearly link row with the latest fetch of its URL, if any.

    Links whose URL was never fetched keep null page columns and
    ``has_page`` false.  The page side is reduced to the URLs that are
    linked before it is joined.
    """
    urls = checked_broadcast(yearly_links.select("url").distinct())
    latest = latest_pages(pages.join(urls, "url", "left_semi"))
    joined = yearly_links.join(latest, "url", "left")
    return joined.withColumn("has_page", F.col("fetched_at").isNotNull())


def fetch_status_summary(pages: DataFrame, election_years: DataFrame) -> DataFrame:
    """Stored fetches per (year, page kind, status): all rows and latest per URL.

    ``year`` is the election year whose token stands between two slashes of
    the URL; ``kind`` is ``region`` for URLs with ``xkraj=`` but no
    ``obec=``, else ``municipality``.
    """
    w = Window.partitionBy("url").orderBy(F.col("fetched_at").desc())
    rows = pages.select("url", "status", "fetched_at").withColumn(
        "_latest", (F.row_number().over(w) == 1).cast("long"))
    with_years = rows.crossJoin(year_list(election_years))
    matching = F.filter("_years", lambda y: F.col("url").contains(F.concat(F.lit("/"), y["token"], F.lit("/"))))
    kind = F.when(F.col("url").contains("xkraj=") & ~F.col("url").contains("obec="),
                  F.lit("region")).otherwise(F.lit("municipality"))
    classified = with_years.select(
        F.get(matching, 0)["year"].alias("year"), kind.alias("kind"), "status", "_latest")
    return (classified.groupBy("year", "kind", "status")
            .agg(F.count(F.lit(1)).alias("fetches"), F.sum("_latest").alias("latest")))
