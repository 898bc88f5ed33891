"""Loads without rows, stopped writes, and plans for key sets too large to broadcast."""

import glob
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ballotlake import jobs
from ballotlake.functions.text import lenient_int
from ballotlake.operators import completion, reports
from ballotlake.schemas import LINKS
from ballotlake.sources.tables import Tables

from .support import rows_of


def _files(table):
    return {os.path.join(at, name) for at, _, names in os.walk(table) for name in names if name.endswith(".parquet")
            and "bucket=" in at}


def test_coverage_lists_every_election_year(spark, data_root, scratch):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    for name in ("links", "result_pages"):
        getattr(t, name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    t.election_years.write.parquet(f"{scratch}/election_years.parquet")
    assert rows_of(jobs.extraction_coverage(spark, scratch)) == [(y, 0, 0, 0, 0, 0) for y in (2013, 2017, 2021)]


def test_vote_text_is_truncated(spark):
    texts = {"0.99999999999": 0, "12.99999999999": 12, "-1.99999999999": -1, "1.5e3": 1500, "1.29e1": 12, ".9": 0,
             "12.": 12, "9007199254740993": 9007199254740993, "1 234": 1234, "12,5": 0, "-": 0, "": 0}
    df = spark.createDataFrame(list(texts.items()), "text string, n bigint")
    assert {r.text: r.got for r in df.withColumn("got", lenient_int("text")).collect()} == texts


def test_zero_rows_take_all_names_from_one_link(spark):
    links = spark.createDataFrame(
        [("R", "A region", "D", "Z district", "1", "Town", "u/1"), ("R", "B region", "D", "Y district", "1", "Town", "u/1"),
         ("R", "A region", "D", "Z district", "2", "Other", "u/2")], LINKS).withColumn("year", F.lit(2017))
    shown = [(2017, "R", "A region", "D", "Z district", "2", "Other", "P", "5", "1")]
    columns = ["year", *LINKS.fieldNames()[:-1], "party_name", "votes", "vote_pct"]
    filled = completion.fill_missing_parties(links, spark.createDataFrame(shown, columns)).where("is_filled").collect()
    assert [(r.region_name, r.district_name) for r in filled] in ([("A region", "Z district")], [("B region", "Y district")])


def test_large_key_sets_meet_summed_votes(spark, sf001, monkeypatch):
    expected = rows_of(jobs.region_votes(spark, sf001)), rows_of(jobs.votes_summary_export(spark, sf001))
    monkeypatch.setattr(reports, "is_small", lambda df: False)
    assert (rows_of(jobs.region_votes(spark, sf001)), rows_of(jobs.votes_summary_export(spark, sf001))) == expected
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t = Tables(spark, sf001)
        keys = t.summaries.select("municipality_id").distinct()
        plan = reports._votes_within(t.results, keys)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("Join LeftSemi") < plan.index("Aggregate [year")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_region_export_file_is_in_order(spark, sf001, scratch):
    rows = jobs.region_votes(spark, sf001, out_dir=os.path.join(scratch, "out"))
    [path] = glob.glob(os.path.join(scratch, "out", "part-*.csv"))
    written = spark.read.option("header", "true").csv(path).select(*rows.columns)
    lines = [(int(r.year), r.municipality_id, r.party_name, int(r.votes)) for r in written.collect()]
    assert lines == sorted((r.year, r.municipality_id, r.party_name, r.votes) for r in rows.collect())


def test_region_pages_are_filtered_in_the_scan(spark, sf001):
    plan = jobs.region_turnout(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(url" in plan
