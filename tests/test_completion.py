"""Zero fill properties and the distinct-count sketch's accuracy."""

from pyspark.sql import functions as F

from ballotlake import jobs
from ballotlake.operators import completion
from ballotlake.operators.pages import links_by_year
from ballotlake.schemas import GEO_COLUMNS
from ballotlake.sources.tables import Tables

from .support import rows_of

KEY = ["year", "region_id", "district_id", "municipality_id"]


def test_fill_is_idempotent_and_complete(spark, data_root):
    base = f"{data_root}/odd"
    t = Tables(spark, base)
    yearly = links_by_year(t.links, t.election_years)
    filled = jobs.fill_missing_parties(spark, base)
    rows = filled.select("year", *GEO_COLUMNS, "party_name", "votes", "vote_pct")
    again = completion.fill_missing_parties(yearly, rows)
    assert again.where("is_filled").count() == 0
    per_key = filled.groupBy(*KEY).agg(F.countDistinct("party_name").alias("n"))
    per_year = filled.groupBy("year").agg(F.countDistinct("party_name").alias("total"))
    gaps = per_key.join(per_year, "year").where("n <> total").count()
    assert gaps == 0
    original = jobs.municipality_party_results(spark, base)
    assert rows_of(filled.where("NOT is_filled").drop("is_filled")) == rows_of(original)


def test_null_district_is_one_key(spark):
    links = spark.createDataFrame(
        [("R", "Rn", None, None, "1", "M", "u/ps2017nss/1")] * 2 + [("R", "Rn", "D", "Dn", "2", "N", "u/ps2017nss/2")],
        "region_id string, region_name string, district_id string, district_name string, "
        "municipality_id string, municipality_name string, url string")
    years = spark.createDataFrame([(2017, "ps2017nss")], "year int, token string")
    yearly = links_by_year(links, years)
    rows = spark.createDataFrame([(2017, "R", "Rn", "D", "Dn", "2", "N", "P", "5", "1,0")],
                                 "year int, region_id string, region_name string, district_id string, "
                                 "district_name string, municipality_id string, municipality_name string, "
                                 "party_name string, votes string, vote_pct string")
    filled = completion.fill_missing_parties(yearly, rows).where("is_filled").collect()
    assert [(r.district_id, r.municipality_id, r.party_name, r.votes) for r in filled] == [(None, "1", "P", "0")]


def test_reach_estimate_is_close(spark, sf001):
    est = jobs.approx_party_reach(spark, sf001)
    results = Tables(spark, sf001).results
    exact = results.groupBy("year", "party_id").agg(
        F.countDistinct(F.when(F.col("votes") > 0, F.col("municipality_id"))).alias("exact"))
    joined = est.join(exact, ["year", "party_id"], "full_outer").collect()
    assert all(r.reach is not None and r.exact is not None and r.reach >= 0 for r in joined)
    close = [abs(r.reach - r.exact) <= 0.05 * r.exact for r in joined]
    assert sum(close) >= 0.95 * len(joined)


def test_salted_fan_out_matches_broadcast(spark, data_root, monkeypatch):
    base = f"{data_root}/odd"
    expected = rows_of(jobs.missing_parties(spark, base))
    monkeypatch.setattr(completion, "is_small", lambda df, bound: False)
    assert rows_of(jobs.missing_parties(spark, base)) == expected
