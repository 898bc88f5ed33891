"""The vote view and the reports built on it, against plain Python joins and sums."""

import os
from collections import Counter, defaultdict

import pytest

from ballotlake import jobs

from .support import multiset, rows_of

CODE = "CZ0201"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    base = os.path.join(data_root, request.param)

    def read(name, *columns):
        return [tuple(r) for r in spark.read.parquet(f"{base}/{name}.parquet").select(*columns).collect()]

    regions = read("regions", "region_id", "region_name")
    places = defaultdict(list)
    for year, town, name, region in read("summaries", "year", "municipality_id", "municipality_name", "region_id"):
        for code, region_name in regions:
            if code == region and code is not None:
                places[year, town].append((region, region_name, name))
    parties = defaultdict(list)
    for number, name in read("parties", "party_id", "party_name"):
        parties[number].append(name)
    detail = [(year, town, precinct, party, party_name, *place, votes)
              for year, town, precinct, party, votes in read("results", "year", "municipality_id", "precinct_no",
                                                             "party_id", "votes")
              for place in places.get((year, town), ()) for party_name in parties.get(party, ())]
    years = sorted({y for y, in read("election_years", "year")})
    return base, detail, years


def total(values):
    there = [v for v in values if v is not None]
    return sum(there) if there else None


def view(detail):
    groups = defaultdict(list)
    for year, town, _, party, party_name, region, region_name, name, votes in detail:
        groups[town, party, party_name, region, region_name, name, year].append(votes)
    return [(*key[:6], total(votes), str(key[6])) for key, votes in groups.items()]


def shares(detail):
    votes, all_votes = Counter(), Counter()
    for _, party, party_name, region, region_name, _, n, year in view(detail):
        votes[int(year), region, region_name, party, party_name] += n or 0
        all_votes[int(year), region, region_name] += n or 0
    return {k: (n, all_votes[k[:3]], n / all_votes[k[:3]] if all_votes[k[:3]] else None) for k, n in votes.items()}


def test_detail_view_and_exports(spark, case):
    base, detail, _ = case
    rows = view(detail)
    assert rows_of(jobs.votes_detail(spark, base)) == multiset(detail)
    assert rows_of(jobs.votes_summary(spark, base)) == multiset(rows)
    assert rows_of(spark.table("votes_summary")) == multiset(rows)
    positive = [r for r in rows if (r[6] or 0) > 0]
    assert rows_of(jobs.votes_summary_export_all_regions(spark, base)) == multiset(positive)
    assert rows_of(jobs.votes_summary_export(spark, base)) == multiset([r for r in positive if r[3] == CODE])


def test_shares_and_their_changes(spark, case):
    base, detail, years = case
    by_key = shares(detail)
    assert rows_of(jobs.party_share_by_region_year(spark, base)) == multiset([(*k, *v) for k, v in by_key.items()])
    before = {y: max((e for e in years if e < y), default=None) for y in {k[0] for k in by_key}}
    change = []
    for (year, *rest), (votes, _, _) in by_key.items():
        if before[year] is not None:
            old = by_key.get((before[year], *rest), (None,))[0]
            change.append((year, *rest, before[year], votes, old, None if old is None else votes - old))
    assert rows_of(jobs.party_vote_change(spark, base)) == multiset(change)


def test_biggest_swings(spark, case):
    base, detail, years = case
    by_key = {k: v[2] for k, v in shares(detail).items()}
    expected = []
    for old, new in zip(years, years[1:]):
        regions = [{k[1:3] for k, s in by_key.items() if k[0] == y and s is not None} for y in (old, new)]
        for region in regions[0] & regions[1]:
            parties = {k[3:] for k in by_key if k[0] in (old, new) and k[1:3] == region}
            moves = []
            for party in parties:
                was, now = (by_key.get((y, *region, *party)) or 0.0 for y in (old, new))
                moves.append((now - was, party, was, now))
            for word, sign in (("rose", 1), ("fell", -1)):
                moved = sorted((m for m in moves if sign * m[0] > 0), key=lambda m: (-sign * m[0], m[1][1], m[1][0]))
                expected += [(new, old, *region, word, n, *m[1], m[2], m[3], m[0]) for n, m in enumerate(moved[:3], 1)]
    assert rows_of(jobs.region_swing(spark, base)) == multiset(expected)


def test_routes_differ_where_the_definitions_do(spark, case):
    base, detail, _ = case
    by_view = Counter()
    for town, _, party_name, region, _, _, votes, year in view(detail):
        if region == CODE and (votes or 0) > 0:
            by_view[int(year), town, party_name] += votes
    by_name = {(r.year, r.municipality_id, r.party_name): r.votes for r in jobs.region_votes(spark, base).collect()}
    expected = [(*k, by_name.get(k), by_view.get(k)) for k in by_name.keys() | by_view.keys()
                if by_name.get(k) != by_view.get(k)]
    assert rows_of(jobs.compare_region_votes_routes(spark, base)) == multiset(expected)
