"""Streaming jobs: stop and restart partway, fetches arriving out of order."""

import glob
import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from ballotlake import jobs
from ballotlake.operators import extract
from ballotlake.operators.municipal import linked_page_facts
from ballotlake.operators.pages import links_by_year
from ballotlake.sources.tables import Tables
from ballotlake.streaming.pages import current_rows, run_page_extraction
from ballotlake.streaming.totals import run_totals

from .support import rows_of


def _parts(df, folder, n):
    df.repartition(n).write.parquet(folder)
    return sorted(glob.glob(os.path.join(folder, "part-*.parquet")))


def _arrive(files, source):
    os.makedirs(source, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(source, os.path.basename(f)))


def test_totals_survive_a_restart(spark, scratch, sf001):
    t = Tables(spark, sf001)
    files = _parts(t.results.orderBy(F.rand(3)), os.path.join(scratch, "staged"), 6)
    source, out, ckpt = (os.path.join(scratch, n) for n in ("source", "out", "ckpt"))
    _arrive(files[:2], source)
    run_totals(spark, source, t.parties, out, ckpt, max_files_per_trigger=1)
    _arrive(files[2:], source)
    got = run_totals(spark, source, t.parties, out, ckpt, max_files_per_trigger=2)
    expected = (t.results.join(t.parties, "party_id", "left").groupBy("year", "party_id", "party_name")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.coalesce(F.sum("votes"), F.lit(0)).cast("bigint").alias("votes")))
    assert rows_of(got) == rows_of(expected.select("year", "party_id", "party_name", "n_rows", "votes"))


def test_page_stream_keeps_latest_fetch_whatever_the_order(spark, scratch, sf001):
    t = Tables(spark, sf001)
    pages = t.result_pages
    newest_first = pages.withColumn("_rank", F.percent_rank().over(Window.orderBy(F.col("fetched_at").desc())))
    early = _parts(newest_first.where("_rank < 0.5").drop("_rank"), os.path.join(scratch, "a"), 2)
    late = _parts(newest_first.where("_rank >= 0.5").drop("_rank"), os.path.join(scratch, "b"), 3)
    source, out, ckpt = (os.path.join(scratch, n) for n in ("source", "out", "ckpt"))
    yearly = links_by_year(t.links, t.election_years)
    _arrive(early, source)
    run_page_extraction(spark, source, yearly, out, ckpt, max_files_per_trigger=1)
    so_far = extract.municipality_party_results(linked_page_facts(yearly, spark.read.parquet(*early)))
    assert current_rows(spark, os.path.join(out, "newest_fetches"), yearly).count() == yearly.join(so_far, "url").count()
    _arrive(late, source)
    got = run_page_extraction(spark, source, yearly, out, ckpt, max_files_per_trigger=2)
    assert rows_of(got) == rows_of(jobs.municipality_party_results(spark, sf001))
