"""Page extractors against brute-force versions over an explicit element tree.

Runs on the sf0.01 data set and on the small odd data set (nulls, repeated
rows and keys).
"""

import os

import pytest

from ballotlake import jobs
from ballotlake.operators import reports_sql
from ballotlake.sources.tables import Tables

from . import brute
from .support import duck, multiset, rows_of, sql_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    t = Tables(spark, base)
    pages = [r.asDict() for r in t.result_pages.collect()]
    links = [r.asDict() for r in t.links.collect()]
    years = [r.asDict() for r in t.election_years.collect()]
    return base, pages, links, years


def test_region_turnout(spark, case):
    base, pages, _, _ = case
    assert rows_of(jobs.region_turnout(spark, base)) == multiset(brute.region_turnout(pages))


def test_region_party_results(spark, case):
    base, pages, _, _ = case
    assert rows_of(jobs.region_party_results(spark, base)) == multiset(brute.region_party_results(pages))


def test_region_party_results_all_tables(spark, case):
    base, pages, _, _ = case
    expected = brute.region_party_results(pages, all_tables=True)
    assert rows_of(jobs.region_party_results_all_tables(spark, base)) == multiset(expected)


def test_municipality_turnout(spark, case):
    base, pages, links, years = case
    expected = brute.municipality_turnout(links, years, pages)
    assert rows_of(jobs.municipality_turnout(spark, base)) == multiset(expected)


@pytest.mark.parametrize("scope", ["results", "page"])
def test_municipality_party_results(spark, case, scope):
    base, pages, links, years = case
    job = jobs.municipality_party_results if scope == "results" else jobs.municipality_party_results_page_scope
    expected = brute.municipality_party_rows(links, years, pages, scope)
    assert rows_of(job(spark, base)) == multiset(expected)


def test_fill_missing_parties(spark, case):
    base, pages, links, years = case
    got = rows_of(jobs.fill_missing_parties(spark, base))
    assert got == multiset(brute.fill_missing_parties(links, years, pages))


def test_extract_municipalities_equals_fill(spark, case):
    base, pages, links, years = case
    got = rows_of(jobs.extract_municipalities(spark, base))
    assert got == multiset(brute.fill_missing_parties(links, years, pages))


def test_page_rejects(spark, case):
    base, pages, links, years = case
    assert rows_of(jobs.page_rejects(spark, base)) == multiset(brute.page_rejects(links, years, pages))


def test_page_heading(spark, case):
    base, pages, _, _ = case
    assert rows_of(jobs.page_heading(spark, base)) == multiset(brute.page_heading(pages))


def test_load_results_from_pages(spark, case, scratch):
    base, pages, links, years = case
    got = jobs.load_results_from_pages(spark, base, out_dir=scratch)
    assert rows_of(got) == multiset(brute.load_results_from_pages(links, years, pages))


def test_turnout_change_by_region(spark, case):
    base, _, _, _ = case
    by_region = {(r.year, r.region_id): r.turnout_pct for r in jobs.turnout_by_region_year(spark, base).collect()}
    prev = {2017: 2013, 2021: 2017}
    expected = []
    for (year, region), pct in by_region.items():
        if year in prev:
            before = by_region.get((prev[year], region))
            change = None if pct is None or before is None else pct - before
            expected.append((year, region, prev[year], pct, before, change))
    assert rows_of(jobs.turnout_change_by_region(spark, base)) == multiset(expected)


def test_pages_to_top_parties(spark, case, scratch):
    base, pages, links, years = case
    totals = {}
    for r in brute.fill_missing_parties(links, years, pages):
        if r[1] is not None and r[1].upper() == "CZ0201":
            totals[r[7]] = totals.get(r[7], 0) + brute.lenient_int(r[8])
    ranked = sorted(((n, v) for n, v in totals.items() if v > 0), key=lambda nv: (-nv[1], nv[0]))[:5]
    expected = [(i, n, v) for i, (n, v) in enumerate(ranked, start=1)]
    got = jobs.pages_to_top_parties(spark, base, out_dir=scratch)
    assert rows_of(got, ordered=True) == expected or rows_of(got) == multiset(expected)


def test_reconcile_pages_with_results(spark, case):
    base, pages, links, years = case
    page_votes = {}
    for r in brute.fill_missing_parties(links, years, pages):
        if r[7] is not None:
            key = (r[0], r[5], r[7])
            page_votes[key] = page_votes.get(key, 0) + brute.lenient_int(r[8])
    _, db_rows = sql_rows(duck(base), reports_sql.VOTES_BY_MUNICIPALITY_PARTY_SQL)
    db_votes = {(y, m, p): v for y, m, p, v in db_rows}
    expected = [(*k, page_votes.get(k), db_votes.get(k)) for k in set(page_votes) | set(db_votes)
                if page_votes.get(k) != db_votes.get(k)]
    assert rows_of(jobs.reconcile_pages_with_results(spark, base)) == multiset(expected)
