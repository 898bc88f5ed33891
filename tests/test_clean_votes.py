"""Clean votes, seats and voter transitions against plain Python."""

import os
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from ballotlake import jobs
from ballotlake.operators import seats, transitions
from ballotlake.plans.publish import publish_clean_votes, read_published
from ballotlake.sources.tables import Tables

from .support import multiset

SPACE = re.compile(r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$")


def strip(text):
    return None if text is None else SPACE.sub("", text)


def brute_clean(tables):
    """Accepted and rejected rows, judged one by one."""
    results, summaries, regions, parties = ([tuple(r) for r in df.collect()] for df in tables)
    names = defaultdict(set)
    for code, name in regions:
        names[strip(code).upper()].add(strip(name))
    places = defaultdict(lambda: (set(), set()))
    for year, town, name, code in summaries:
        codes, titles = places[year, town]
        codes.add(strip(code).upper() if code is not None and strip(code).upper() in names else None)
        titles.add(strip(name) or None)
    parties, clean, rejected = dict(parties), [], []
    for year, town, precinct, party, votes in set(results):
        codes, titles = (x - {None} for x in places.get((year, town), (set(), set())))
        reason = ("bad_votes" if votes is None or votes < 0 else "unknown_party" if party not in parties else
                  "unknown_municipality" if (year, town) not in places else "unknown_region" if not codes else None)
        if reason:
            rejected.append((year, town, precinct, party, votes, reason))
        else:
            clean.append((year, min(codes), min(names[min(codes)]), town, min(titles, default=None), precinct, party,
                          parties[party], votes))
    return clean, rejected


def brute_seats(clean, total=200, threshold=5):
    """Hand out one seat after the other."""
    by_region, result = defaultdict(Counter), []
    for year, region, _, _, _, _, party, name, votes in clean:
        by_region[year, region][party, name] += votes
    for year in {y for y, _ in by_region}:
        here = {r: votes for (y, r), votes in by_region.items() if y == year}
        everything, national = sum(v.total() for v in here.values()), sum(here.values(), Counter())
        if not everything:
            continue
        share = {r: Fraction(total * v.total(), everything) for r, v in here.items()}
        given = {r: int(s) for r, s in share.items()}
        for r in sorted(share, key=lambda r: (int(share[r]) - share[r], r))[:total - sum(given.values())]:
            given[r] += 1
        for region, votes in here.items():
            competing = {p: n for p, n in votes.items() if n > 0 and 100 * national[p] >= threshold * everything}
            won = Counter()
            for _ in range(given[region] if competing else 0):
                won[min(competing, key=lambda p: (-Fraction(competing[p], won[p] + 1), -competing[p], p[0]))] += 1
            result += [(year, region, *p, n, won[p]) for p, n in competing.items()]
    return result


def lake(spark, base):
    t = Tables(spark, base)
    return t.results, t.summaries, t.regions, t.parties


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_votes_and_seats_equal_plain_python(spark, data_root, folder, scratch):
    base = os.path.join(data_root, folder)
    clean, rejected = brute_clean(lake(spark, base))
    published = publish_clean_votes(spark, *lake(spark, base), os.path.join(scratch, "votes"))
    assert multiset(published.clean.collect()) == multiset(clean)
    assert multiset(published.rejected.collect()) == multiset(rejected)
    assert len(clean) + len(rejected) == Tables(spark, base).results.distinct().count()
    assert multiset(jobs.seat_allocation(spark, base).collect()) == multiset(brute_seats(clean))


def made_up_tables(spark):
    """Codes in several spellings, disagreeing summaries and every reason to reject, made up for the test."""
    regions = spark.createDataFrame([("a1 ", " Alpha "), ("A1", "Aleph"), ("B2", "Beta")], "region_id string, region_name string")
    parties = spark.createDataFrame([(1, "A"), (2, "A")], "party_id bigint, party_name string")
    summaries = spark.createDataFrame(
        [(2013, "m1", " Town ", "b2"), (2013, "m1", "", " a1"), (2013, "m1", None, "X9"), (2013, "m2", None, "X9"),
         (2013, "m3", " ", "B2 ")], "year int, municipality_id string, municipality_name string, region_id string")
    results = spark.createDataFrame(
        [(2013, "m1", 1, 1, 5), (2013, "m1", 1, 1, 5), (2013, "m1", None, 2, 5), (2013, "m1", None, 2, 5), (2013, "m1", 1, 1, 6),
         (2013, "m1", 1, 9, None), (2013, "m1", 1, 1, -1), (2013, "m1", 1, 9, 1), (2017, "m1", 1, 1, 1), (2013, "m2", 1, 1, 1),
         (2013, "m3", 1, 1, 0)], "year int, municipality_id string, precinct_no int, party_id bigint, votes bigint")
    return results, summaries, regions, parties


def test_every_reason_and_repaired_code(spark, scratch):
    tables = made_up_tables(spark)
    published = publish_clean_votes(spark, *tables, os.path.join(scratch, "votes"))
    clean, rejected = brute_clean(tables)
    assert multiset(published.clean.collect()) == multiset(clean) == multiset([
        (2013, "A1", "Aleph", "m1", "Town", 1, 1, "A", 5), (2013, "A1", "Aleph", "m1", "Town", 1, 1, "A", 6),
        (2013, "A1", "Aleph", "m1", "Town", None, 2, "A", 5), (2013, "B2", "Beta", "m3", None, 1, 1, "A", 0)])
    assert multiset(published.rejected.collect()) == multiset(rejected)
    assert {r.reason for r in published.rejected.collect()} == {
        "bad_votes", "unknown_party", "unknown_municipality", "unknown_region"}
    assert read_published(spark, published.out_dir).clean.count() == 4


def test_seats_go_one_by_one_also_in_ties(spark):
    rng = np.random.default_rng(3)
    clean = [(year, region, "", "m", "", 1, party, f"P{party % 7}", int(rng.choice([0, 60, 90, 120, 180, rng.integers(1, 500)])))
             for year in (2013, 2017) for region in "abcdef" for party in range(1, 10)] + [(2021, "a", "", "m", "", 1, 1, "P", 0)]
    votes = spark.createDataFrame([(r[0], r[1], r[6], r[7], r[8]) for r in clean],
                                  "year int, region_id string, party_id bigint, party_name string, votes bigint")
    for total, threshold in ((200, 5), (7, 0), (61, 12)):
        got = seats.seat_allocation(votes, total, threshold)
        assert multiset(got.collect()) == multiset(brute_seats(clean, total, threshold))


def transition_loss(votes, rows, prev_year, year):
    """Loss of estimated shares, the total weight, and the share matrices behind it."""
    towns = sorted({t for y, t, _ in votes if y == prev_year} & {t for y, t, _ in votes if y == year})
    names = [sorted({p for y, t, p in votes if y == side and t in towns}) for side in (prev_year, year)]
    x, y = (np.array([[votes.get((side, t, p), 0) for p in parties] for t in towns], float)
            for side, parties in zip((prev_year, year), names))
    weight = y.sum(1)
    x, y = x / x.sum(1, keepdims=True), y / y.sum(1, keepdims=True)
    shares = np.array([[rows[p, q] for q in names[1]] for p in names[0]])
    assert len(rows) == shares.size and shares.min() >= 0 and np.allclose(shares.sum(1), 1, atol=1e-6)
    return (weight[:, None] * (y - x @ shares) ** 2).sum(), weight, x, y


def simple_solver(weight, x, y, steps=30_000):
    """Repeatedly move each origin towards the destination that lowers the loss most, with an exact step."""
    t = np.full((x.shape[1], y.shape[1]), 1 / y.shape[1])
    for _ in range(steps):
        slope = -(x * weight[:, None]).T @ (y - x @ t)
        corner = np.zeros_like(t)
        corner[np.arange(len(t)), slope.argmin(1)] = 1
        move = x @ (corner - t)
        down, curve = -(slope * (corner - t)).sum(), (weight[:, None] * move ** 2).sum()
        if down <= 1e-9 * weight.sum() or curve == 0:
            break
        t += min(1, down / curve) * (corner - t)
    return (weight[:, None] * (y - x @ t) ** 2).sum()


def test_transitions_reach_the_least_loss(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    votes = {(r.year, r.municipality_id, r.party_name): r.votes
             for r in jobs.votes_by_municipality_party(spark, base).collect() if r.votes > 0}
    rows = jobs.voter_transitions(spark, base).collect()
    pairs = {(r.prev_year, r.year) for r in rows}
    assert pairs == {(2013, 2017), (2017, 2021)}
    for pair in pairs:
        estimate = {(r.from_party, r.to_party): r.share for r in rows if (r.prev_year, r.year) == pair}
        loss, *data = transition_loss(votes, estimate, *pair)
        assert loss <= 1.001 * simple_solver(*data) + 1e-7 * data[0].sum()


def test_transitions_recover_known_moves(spark):
    rng = np.random.default_rng(1)
    moves = np.array([[0.9, 0.1, 0], [0.2, 0.5, 0.3]])
    rows = [(2021, "only later", "A", 5), (2017, "only earlier", "Z", 5)]
    for town in range(40):
        before = rng.integers(1, 90, 2) * 10
        rows += [(2017, str(town), p, int(n)) for p, n in zip("AB", before)]
        rows += [(2021, str(town), p, int(round(n))) for p, n in zip("ABC", before @ moves)]
    votes = spark.createDataFrame(rows, "year int, municipality_id string, party_name string, votes bigint")
    years = spark.createDataFrame([(2021,), (2017,), (2013,)], "year int")
    got = {(r.from_party, r.to_party): r.share for r in transitions.voter_transitions(spark, votes, years).collect()}
    assert set(got) == {(p, q) for p in "AB" for q in "ABC"}
    assert all(abs(got[p, q] - moves["AB".index(p), "ABC".index(q)]) < 0.01 for p, q in got)
