"""Region extraction: the fifteen region pages to turnout, party and reject tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.operators import extract
from ballotlake.operators.html_parse import parse_pages
from ballotlake.operators.pages import REGION_NUMBERS, REGION_URL_TEMPLATE, latest_pages, region_manifest
from ballotlake.plans.storage import materialize, output_dir, subdir
from ballotlake.sources.csv import write_csv


def parsed_region_pages(spark: SparkSession, pages: DataFrame,
                        template: str = REGION_URL_TEMPLATE,
                        first: int = REGION_NUMBERS[0], last: int = REGION_NUMBERS[1]) -> DataFrame:
    """Region manifest left-joined to the latest fetch of each URL, parsed.

    Columns: ``region_no``, ``url``, ``status``, ``has_page`` and the parsed
    page columns.  The scan itself is filtered to the region URLs, so no other
    page's body is read.
    """
    manifest = region_manifest(spark, template, first, last)
    urls = [template.replace("{}", str(number)) for number in range(first, last + 1)]
    latest = latest_pages(pages.where(F.col("url").isin(urls)))
    judged = (F.broadcast(manifest).join(latest, "url", "left")
              .withColumn("has_page", F.col("fetched_at").isNotNull())
              .select("region_no", "url", "status", "has_page", "html"))
    return parse_pages(judged)


@dataclass
class RegionExtraction:
    turnout: DataFrame
    party_rows: DataFrame
    rejects: DataFrame
    out_dir: str


def extract_regions(spark: SparkSession, pages: DataFrame, out_dir: str | None = None,
                    template: str = REGION_URL_TEMPLATE,
                    first: int = REGION_NUMBERS[0], last: int = REGION_NUMBERS[1]) -> RegionExtraction:
    """Parse the region pages once and write turnout, party rows and rejects.

    Turnout and party rows are written as CSV with a header
    (``<out>/region_turnout``, ``<out>/region_party_results``) and the
    rejects as CSV too (``<out>/page_rejects``).  A bad page is reported in
    the rejects and never stops the run.
    """
    root = output_dir(spark, out_dir, "extract_regions")
    parsed = materialize(spark, parsed_region_pages(spark, pages, template, first, last),
                         "parsed_region_pages")
    turnout = extract.region_turnout(parsed)
    party_rows = extract.region_party_results(parsed)
    rejects = extract.region_rejects(parsed)
    write_csv(turnout, subdir(root, "region_turnout"), single_file=True, order_by=["region_no"])
    write_csv(party_rows, subdir(root, "region_party_results"), single_file=True)
    write_csv(rejects, subdir(root, "page_rejects"), single_file=True)
    return RegionExtraction(turnout, party_rows, rejects, root)
