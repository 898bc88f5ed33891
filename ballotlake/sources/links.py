"""The link list as CSV: municipality geo columns and the result-page URL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotlake.schemas import LINKS
from ballotlake.sources.csv import read_csv


def read_links_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read link rows from UTF-8 CSV with a header, all columns as text.

    Columns are matched by header name; empty fields are null, all other
    text (leading, trailing and no-break spaces too) is kept exactly.
    """
    return read_csv(spark, path, LINKS)
