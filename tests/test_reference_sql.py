"""Library queries against their reference SQL, on sf0.01 and the odd data set."""

import os

import pytest

from ballotlake import jobs
from ballotlake.operators import pages_sql, precincts, quality_sql, reports_sql

from .support import duck, rows_of, sql_rows

CASES = {
    "votes_by_municipality_party": reports_sql.VOTES_BY_MUNICIPALITY_PARTY_SQL,
    "party_totals": reports_sql.PARTY_TOTALS_SQL,
    "party_trend_national": reports_sql.PARTY_TREND_NATIONAL_SQL,
    "municipality_winners": reports_sql.MUNICIPALITY_WINNERS_SQL,
    "region_municipalities": reports_sql.REGION_MUNICIPALITIES_SQL,
    "preview_municipalities": reports_sql.PREVIEW_MUNICIPALITIES_SQL,
    "region_votes": reports_sql.REGION_VOTES_SQL,
    "top_parties": reports_sql.TOP_PARTIES_SQL,
    "party_trend": reports_sql.PARTY_TREND_SQL,
    "region_votes_all_regions": reports_sql.REGION_VOTES_ALL_REGIONS_SQL,
    "top_parties_by_region": reports_sql.TOP_PARTIES_BY_REGION_SQL,
    "party_share_by_municipality": reports_sql.PARTY_SHARE_BY_MUNICIPALITY_SQL,
    "results_with_party_names": quality_sql.RESULTS_WITH_PARTY_NAMES_SQL,
    "results_with_summaries": quality_sql.RESULTS_WITH_SUMMARIES_SQL,
    "summaries_with_regions": quality_sql.SUMMARIES_WITH_REGIONS_SQL,
    "orphan_results": quality_sql.ORPHAN_RESULTS_SQL,
    "unknown_party_results": quality_sql.UNKNOWN_PARTY_RESULTS_SQL,
    "duplicate_dimension_keys": quality_sql.DUPLICATE_DIMENSION_KEYS_SQL,
    "summary_gaps": quality_sql.SUMMARY_GAPS_SQL,
    "region_code_issues": quality_sql.REGION_CODE_ISSUES_SQL,
    "repeated_result_rows": quality_sql.REPEATED_RESULT_ROWS_SQL,
    "suspect_precinct_votes": precincts.SUSPECT_PRECINCT_VOTES_SQL,
    "latest_pages": pages_sql.LATEST_PAGES_SQL,
    "ok_pages": pages_sql.OK_PAGES_SQL,
    "valid_links": pages_sql.VALID_LINKS_SQL,
    "links_by_year": pages_sql.LINKS_BY_YEAR_SQL,
    "link_pages": pages_sql.LINK_PAGES_SQL,
    "fetch_status_summary": pages_sql.FETCH_STATUS_SUMMARY_SQL,
    "yearly_links_csv": pages_sql.YEARLY_LINKS_CSV_SQL,
}
ORDERED = {"party_totals"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, base, name):
    df = getattr(jobs, name)(spark, base)
    columns, expected = sql_rows(duck(base), CASES[name], ordered=name in ORDERED)
    assert df.columns == columns
    assert rows_of(df, ordered=name in ORDERED) == expected
