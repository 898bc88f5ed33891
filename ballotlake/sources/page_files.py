"""Loading saved result pages from a folder of raw files and a fetch manifest.

The manifest is a CSV of ``(file, url, status, fetched_at)``; ``file`` names
a file in the page folder (empty when the fetch had no body).  Files are read
as bytes and decoded as UTF-8, invalid byte sequences becoming U+FFFD.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotlake.sources.csv import read_csv

MANIFEST = T.StructType([
    T.StructField("file", T.StringType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
])


def page_files_scan(spark: SparkSession, files_dir: str, manifest_path: str) -> DataFrame:
    """One page row per manifest line: ``(url, status, html, fetched_at)``.

    Files are matched to manifest lines by file name, which must be unique
    in the folder.  ``html`` is null when the line names no file.
    """
    manifest = read_csv(spark, manifest_path, MANIFEST)
    files = (spark.read.format("binaryFile").load(files_dir)
             .select(F.element_at(F.split("path", "/"), -1).alias("_name"),
                     F.make_valid_utf8(F.col("content").cast("string")).alias("html")))
    joined = manifest.join(files, manifest["file"] == files["_name"], "left")
    return joined.select("url", "status", "html", "fetched_at")
