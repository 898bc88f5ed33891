"""The name route and the view route on a small hand-worked example."""

import pytest

from ballotlake.operators import reports

from .support import norm, rows_of


@pytest.fixture()
def tables(spark):
    regions = spark.createDataFrame([("CZ0201", "Alpha"), ("CZ0311", "Beta")], "region_id string, region_name string")
    parties = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A")], "party_id bigint, party_name string")
    summaries = spark.createDataFrame(
        [(2013, "m1", "M1", "CZ0201"), (2013, "m2", "M2", "CZ0201"), (2013, "m3", "M3", "cz0201"),
         (2021, "m1", "M1", "CZ0201"), (2021, "m3", "M3", "cz0201"), (2021, "m4", "M4", "CZ0311")],
        "year int, municipality_id string, municipality_name string, region_id string")
    results = spark.createDataFrame(
        [(2013, "m1", 1, 1, 10), (2013, "m1", 1, 3, 5), (2013, "m1", 1, 2, 0), (2013, "m2", 1, 1, 7),
         (2013, "m3", 1, 2, 4), (2017, "m1", 1, 2, 6), (2021, "m1", 1, 1, 20), (2021, "m1", 1, 9, 99),
         (2021, "m4", 1, 2, 8)],
        "year int, municipality_id string, precinct_no int, party_id bigint, votes bigint")
    return results, summaries, regions, parties


def test_name_route(tables):
    rows = reports.region_votes(*tables, code=" cz0201 ")
    assert rows_of(rows) == [("m1", "A", 15, 2013), ("m1", "A", 20, 2021), ("m1", "B", 6, 2017), ("m3", "B", 4, 2013)]
    assert rows_of(reports.top_parties(rows)) == [(1, "A", 35), (2, "B", 10)]


def test_view_route(tables):
    view = reports.votes_summary(*tables)
    export = reports.votes_summary_export(view, "CZ0201")
    got = rows_of(export.select("municipality_id", "party_id", "votes", "year"))
    assert got == [("m1", 1, 10, "2013"), ("m1", 1, 20, "2021"), ("m1", 3, 5, "2013"), ("m2", 1, 7, "2013")]


def test_repeated_dimension_rows_multiply_votes(spark, tables):
    results, summaries, regions, parties = tables
    doubled = summaries.unionByName(summaries.where("municipality_id = 'm1' AND year = 2013"))
    rows = dict(((r.municipality_id, r.party_name, r.year), r.votes)
                for r in reports.region_votes(results, doubled, regions, parties, "CZ0201").collect())
    assert rows[("m1", "A", 2013)] == 30
    view = reports.votes_summary(results, doubled, regions, parties)
    assert {r.votes for r in view.where("municipality_id = 'm1' AND year = '2013' AND party_id = 1").collect()} == {20}


def test_null_votes_only_group(spark, tables):
    results, summaries, regions, parties = tables
    nulls = spark.createDataFrame([(2013, "m9", 1, 1, None)], results.schema)
    per = reports.votes_by_municipality_party(results.unionByName(nulls), parties)
    assert per.where("municipality_id = 'm9'").collect()[0].votes == 0
    view = reports.votes_summary(results.unionByName(nulls), summaries.unionByName(
        spark.createDataFrame([(2013, "m9", "M9", "CZ0201")], summaries.schema)), regions, parties)
    assert view.where("municipality_id = 'm9'").collect()[0].votes is None


@pytest.mark.parametrize("code", ["CZ0201", "cz0201", "CZ0311", "XX"])
def test_region_export_equals_filtered_view(tables, code):
    view = reports.votes_summary(*tables)
    expected = rows_of(reports.votes_summary_export(view, code))
    assert rows_of(reports.votes_summary_region_export(*tables, code=code)) == expected


def test_region_swing(spark, tables):
    years = spark.createDataFrame([("a", 2013), ("b", 2021)], "token string, year int")
    shares = reports.party_share_by_region_year(*tables)
    got = rows_of(reports.region_swing(shares, years).select(
        "year", "prev_year", "region_id", "direction", "rank", "party_id", "prev_share", "share", "share_change"))
    # Alpha: A(1) goes 17/22 -> 1, A(3) goes 5/22 -> absent, B(2) stays at 0;
    # Beta has no votes in 2013 and is not compared.
    expected = [(2021, 2013, "CZ0201", "fell", 1, 3, 5 / 22, 0.0, 0.0 - 5 / 22),
                (2021, 2013, "CZ0201", "rose", 1, 1, 17 / 22, 1.0, 1.0 - 17 / 22)]
    assert got == [tuple(norm(v) for v in row) for row in expected]
    all_years = spark.createDataFrame([("a", 2013), ("c", 2017), ("b", 2021)], "token string, year int")
    assert reports.region_swing(shares, all_years).count() == 0


def test_party_vote_change_between_and_after_elections(spark):
    years = spark.createDataFrame([("a", 2013), ("b", 2017), ("c", 2021)], "token string, year int")
    shares = spark.createDataFrame(
        [(2010, "R", "N", 1, "A", 1), (2013, "R", "N", 1, "A", 10), (2013, "R", "N", 2, "B", 5),
         (2015, "R", "N", 1, "A", 7), (2017, "R", "N", 1, "A", 12), (2019, "R", "N", 2, "B", 3),
         (2021, "R", "N", 2, "B", 9), (2025, "R", "N", 1, "A", 4), (2017, "S", "N", 1, "A", 2)],
        "year int, region_id string, region_name string, party_id bigint, party_name string, votes bigint")
    got = rows_of(reports.party_vote_change(shares, years).select(
        "year", "region_id", "party_id", "prev_year", "votes", "prev_votes", "change"))
    # 2010 and 2013 have no earlier election; 2015 and 2019 fall between
    # elections; 2025 follows the last one, where A has no row.
    assert got == [(2015, "R", 1, 2013, 7, 10, -3), (2017, "R", 1, 2013, 12, 10, 2),
                   (2017, "S", 1, 2013, 2, None, None), (2019, "R", 2, 2017, 3, None, None),
                   (2021, "R", 2, 2017, 9, None, None), (2025, "R", 1, 2021, 4, None, None)]
