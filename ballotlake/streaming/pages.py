"""Municipality party rows kept current while result pages arrive as a stream.

Each micro-batch keeps the pages of linked URLs, parses each URL's newest
fetch in the batch once, and merges one row per fetch -- ``(url, fetched_at,
rows)`` with the extracted party rows as an array, empty for a failed page --
into a stored table that holds the newest fetch of every URL.  The current rows
are that table, exploded and joined to the yearly links: right after every
micro-batch, whatever order fetches arrive in, and without reading earlier ones.
A replayed micro-batch changes nothing, and a restart resumes after the last
committed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotlake.operators.municipal import linked_page_facts
from ballotlake.plans.newest_table import merge_newest, read_newest
from ballotlake.plans.storage import materialize
from ballotlake.schemas import GEO_COLUMNS, RESULT_PAGES

PARTY_ROW = T.StructType([
    T.StructField("party_name", T.StringType(), True),
    T.StructField("votes", T.StringType(), True),
    T.StructField("vote_pct", T.StringType(), True),
])
FETCHES = T.StructType([
    T.StructField("url", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("rows", T.ArrayType(PARTY_ROW, True), True),
])


def extract_fetches(batch: DataFrame, yearly_links: DataFrame) -> DataFrame:
    """Compact rows of one batch of pages: newest fetch per linked URL."""
    facts = linked_page_facts(yearly_links, batch)
    return facts.select("url", "fetched_at", F.col("party_rows").alias("rows"))


def current_rows(spark: SparkSession, fetches_dir: str, yearly_links: DataFrame) -> DataFrame:
    """Party rows of every URL's newest fetch so far, joined to its links."""
    newest = read_newest(spark, fetches_dir, FETCHES).select("url", F.explode("rows").alias("_r"))
    return (yearly_links.join(newest, "url", "inner")
            .select("year", *GEO_COLUMNS, "_r.party_name", "_r.votes", "_r.vote_pct"))


def stream_page_extraction(spark: SparkSession, source_dir: str, yearly_links: DataFrame,
                           fetches_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the extraction query over page files arriving in ``source_dir``."""
    reader = spark.readStream.schema(RESULT_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    pages = reader.parquet(source_dir)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # Written once, so that pages aren't parsed again for each use.
        merge_newest(spark, fetches_dir, materialize(spark, extract_fetches(batch, yearly_links), "fetches"), FETCHES)

    writer = (pages.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(merge_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_page_extraction(spark: SparkSession, source_dir: str, yearly_links: DataFrame,
                        out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every page file now in ``source_dir``; write and return current rows.

    The newest fetch of each URL sits in ``<out_dir>/newest_fetches``; the current
    rows are written to ``<out_dir>/current`` after the run.
    """
    fetches_dir = f"{out_dir.rstrip('/')}/newest_fetches"
    query = stream_page_extraction(spark, source_dir, yearly_links, fetches_dir, checkpoint_dir,
                                   max_files_per_trigger)
    query.awaitTermination()
    target = f"{out_dir.rstrip('/')}/current"
    current_rows(spark, fetches_dir, yearly_links).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
