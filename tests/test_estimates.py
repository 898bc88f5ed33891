"""Estimates of missing pages on hidden known pages, and the fit of voting types."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotlake import jobs
from ballotlake.operators import estimates, extract, voting_types
from ballotlake.operators.municipal import linked_page_facts
from ballotlake.plans.storage import materialize
from ballotlake.sources.tables import Tables

from .support import multiset


def plain_estimate(key, votes):
    """The nearest other year's total, or the region's mean, shared out as in the region this year."""
    year, region = key[0], key[1]
    totals = {k: v.total() for k, v in votes.items()}
    others = [(abs(k[0] - year), k[0], t) for k, t in totals.items() if k[1:] == key[1:] and k[0] != year and t > 0]
    here = [k for k in votes if k[:2] == (year, region)]
    shares = sum((votes[k] for k in here), Counter())
    filled = [totals[k] for k in here if totals[k] > 0]
    if not filled:
        return None
    total = min(others)[2] if others else sum(filled) / len(filled)
    return {name: total * n / shares.total() for name, n in shares.items()}


def key_votes(rows):
    return {tuple(r[:4]): Counter(r["shown"]) for r in rows if r["shown"] is not None}


def off(estimate, true):
    return sum(abs(estimate.get(name, 0) - true[name]) for name in estimate.keys() | true.keys()) / true.total()


def test_hidden_pages_are_estimated_as_well_as_by_the_plain_rule(spark, sf001):
    t = Tables(spark, sf001)
    yearly = jobs.links_by_year(spark, sf001)
    rows = materialize(spark, extract.municipality_party_results(linked_page_facts(yearly, t.result_pages)), "party_rows")
    true = key_votes(estimates.key_votes(yearly, rows).collect())
    hidden = set(random.Random(3).sample(sorted((k for k, v in true.items() if v.total()), key=str), len(true) // 10))
    urls = [r.url for r in yearly.collect() if (r.year, r.region_id, r.district_id, r.municipality_id) in hidden]
    got = defaultdict(dict)
    for *key, name, votes in estimates.estimate_missing_results(spark, yearly, rows.where(~F.col("url").isin(urls))).collect():
        assert votes >= 0 and name not in got[tuple(key)]
        got[tuple(key)][name] = votes
    left = {k: v for k, v in true.items() if k not in hidden}
    plain = {k: e for k in hidden if (e := plain_estimate(k, left)) is not None}
    assert len(plain) > 20 and plain.keys() <= got.keys() and not got.keys() & left.keys()
    error = np.mean([off(got[k], true[k]) for k in plain])
    assert error <= 1.02 * np.mean([off(e, true[k]) for k, e in plain.items()])


def test_a_region_lists_its_parties_for_each_missing_key(spark):
    """Places made up for the test: a null district, a repeated link, a region without any votes."""
    links = spark.createDataFrame(
        [(2017, "R", None, "a", "u1"), (2017, "R", None, "a", "u1"), (2017, "R", "D", "b", "u2"), (2021, "R", "D", "b", "u3"),
         (2017, "S", "D", "c", "u4")],
        "year int, region_id string, district_id string, municipality_id string, url string")
    rows = spark.createDataFrame([("u1", "X", "30"), ("u1", "Y ", "10"), ("u1", "Y", "-"), ("u3", "Z", "8")],
                                 "url string, party_name string, votes string")
    got = estimates.estimate_missing_results(spark, links, rows).collect()
    assert multiset(got) == multiset([(2017, "R", "D", "b", "X", 6.0), (2017, "R", "D", "b", "Y", 2.0)])


def least_loss(points, k, starts=300):
    """The best of many plain random starts."""
    best, rng = np.inf, np.random.default_rng(11)
    for _ in range(starts):
        centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
        for _ in range(40):
            apart = ((points[:, None] - centres) ** 2).sum(2)
            nearest = apart.argmin(1)
            centres = np.array([points[nearest == c].mean(0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
        best = min(best, apart.min(1).sum())
    return best


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_types_fit_nearly_as_well_as_any(spark, data_root, scratch, folder):
    base = os.path.join(data_root, folder)
    typed = jobs.municipality_types(spark, base, k=4, out_dir=scratch).collect()
    votes, found = defaultdict(Counter), defaultdict(dict)
    for r in jobs.publish_clean_votes(spark, base).collect():
        votes[r.year, r.municipality_id][r.party_id] += r.votes
    for year, town, kind in typed:
        assert town not in found[year]
        found[year][town] = kind
    assert {(y, m) for y in found for m in found[y]} == {k for k, v in votes.items() if v.total()}
    centres = {(r.year, r.type, r.party_id): r.share for r in spark.read.parquet(os.path.join(scratch, "centres")).collect()}
    for year, towns in found.items():
        parties = sorted({p for (y, _), v in votes.items() if y == year for p in v})
        points = np.array([[votes[year, m][p] / votes[year, m].total() for p in parties] for m in towns])
        kinds, loss = np.array(list(towns.values())), 0
        for kind in set(kinds):
            own = points[kinds == kind]
            loss += ((own - own.mean(0)) ** 2).sum()
            assert np.allclose(own.mean(0), [centres[year, kind, p] for p in parties])
        sizes = np.bincount(kinds)[1:]
        assert len(sizes) <= 4 and (sizes > 0).all() and (np.diff(sizes) <= 0).all()
        assert loss <= 1.1 * least_loss(points, 4) + 1e-6


def test_few_different_profiles_give_few_types(spark):
    votes = spark.createDataFrame([(2017, town, party, n) for town, party, n in
                                   [("a", 1, 5), ("b", 1, 50), ("c", 2, 3), ("d", 2, 0), ("e", 1, 7)]],
                                  "year int, municipality_id string, party_id long, votes long")
    typed = voting_types.municipality_types(spark, votes, k=8)
    assert sorted((r.municipality_id, r.type) for r in typed.collect()) == [("a", 1), ("b", 1), ("c", 2), ("e", 1)]
    assert voting_types.municipality_types(spark, votes.where("votes < 0")).count() == 0
