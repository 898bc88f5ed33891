"""Revisions and mismatches of municipality pages, and late reading of page bodies."""

import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from ballotlake import jobs
from ballotlake.operators import extract, page_reading, revisions
from ballotlake.operators.municipal import linked_page_facts
from ballotlake.sources.tables import Tables

from . import brute
from .support import multiset, rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    t = Tables(spark, base)
    return base, *([r.asDict() for r in df.collect()] for df in (t.result_pages, t.links, t.election_years))


def party_votes(page):
    """Votes per party name that one fetch shows."""
    votes = Counter()
    if page["html"] is not None and not 400 <= page["status"] <= 599:
        for name, count, _ in brute.page_party_rows(brute.dom(page["html"])):
            votes[name] += brute.lenient_int(count)
    return votes


def places(links, years):
    return {(link["year"], link["municipality_id"], link["url"]) for link in brute.yearly_links(links, years)}


def test_revisions_equal_comparing_fetch_after_fetch(spark, case):
    base, pages, links, years = case
    linked, series = places(links, years), defaultdict(dict)
    for page in pages:
        if page["url"] in {url for _, _, url in linked}:
            series[page["url"]][page["fetched_at"]] = page
    expected = []
    for year, town, url in linked:
        fetches = [(at, votes) for at, page in sorted(series[url].items()) if (votes := party_votes(page))]
        for (before, old), (after, new) in zip(fetches, fetches[1:]):
            expected += [(year, town, url, name, before, after, old.get(name), new.get(name))
                         for name in old.keys() | new.keys() if old.get(name) != new.get(name)]
    assert multiset(jobs.vote_revisions(spark, base).collect()) == multiset(expected)


def test_mismatches_equal_adding_up_each_page(spark, case):
    base, pages, links, years = case
    shown = {(r.year, r.municipality_id): r.valid_votes for r in jobs.typed_municipality_turnout(spark, base).collect()}
    newest = brute.latest(pages)
    turnout = {(r[0], r[5]) for r in brute.municipality_turnout(links, years, pages)}
    expected = []
    for year, town, url in places(links, years):
        if (year, town) in turnout and url in newest:
            valid, summed = shown[year, town], party_votes(newest[url]).total()
            if valid != summed:
                expected.append((year, town, url, valid, summed, None if valid is None else valid - summed))
    assert multiset(jobs.page_vote_mismatches(spark, base).collect()) == multiset(expected)


def test_a_party_vanishes_and_returns_across_a_failed_fetch(spark):
    """Fetches made up for the test: an error answer between two versions, and a party that comes and goes."""
    def fetch(day, *rows):
        return "u", datetime(2025, 3, day), [(name, votes, "0") for name, votes in rows]

    facts = spark.createDataFrame(
        [fetch(1, ("A", "10"), ("B", "0")), fetch(2), fetch(3, ("A", "7"), ("A", "3")), fetch(4, ("A", "1\xa000"), ("B", "-"))],
        "url string, fetched_at timestamp, party_rows array<struct<party_name:string, votes:string, vote_pct:string>>")
    links = spark.createDataFrame([(2017, "m", "u"), (2017, "m", "u"), (2021, "m", "v")], "year int, municipality_id string, url string")
    got = revisions.vote_revisions(links, facts).select("party_name", "prev_fetched_at", "fetched_at", "prev_votes", "votes")
    assert sorted((r[0], r[1].day, r[2].day, r[3], r[4]) for r in got.collect()) == [
        ("A", 3, 4, 10, 100), ("B", 1, 3, 0, None), ("B", 3, 4, None, 0)]


def test_only_chosen_bodies_are_shuffled(spark, sf001):
    """Every shuffle that carries ``html`` lies above the filter to the chosen fetches."""
    t = Tables(spark, sf001)
    plan = linked_page_facts(jobs.links_by_year(spark, sf001), t.result_pages)._jdf.queryExecution()
    above, below = plan.executedPlan().toString().split("MapInArrow", 1)[1].split("LeftSemi", 1)
    assert above.count("Exchange") == 1 and "BroadcastHashJoin" in above
    pages_side = below.split("BroadcastExchange", 1)[0]
    assert "html" in pages_side and "Exchange" not in pages_side


def test_both_ways_to_read_bodies_agree(spark, sf001, monkeypatch):
    t, links = Tables(spark, sf001), jobs.links_by_year(spark, sf001)

    def facts():
        return rows_of(extract.municipality_party_results(linked_page_facts(links, t.result_pages)))

    few = facts()
    monkeypatch.setattr(page_reading, "is_small", lambda df: False)
    assert facts() == few and few
