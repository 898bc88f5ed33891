"""Region pages against the municipality pages below them, in plain Python."""

import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from ballotlake import jobs
from ballotlake.sources.tables import Tables

from . import brute
from .support import multiset


def fold(name):
    return " ".join(unicodedata.normalize("NFC", name).split())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_region_votes_against_the_sum_of_municipality_pages(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    t = Tables(spark, base)
    pages, links, years = ([r.asDict() for r in df.collect()] for df in (t.result_pages, t.links, t.election_years))
    above, below, urls = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for number, _, _, _, name, votes, _ in brute.region_party_results(pages, all_tables=True):
        above[number][fold(name)] += brute.lenient_int(votes)
    for link in brute.yearly_links(links, years):
        number = re.search(r"[?&]xkraj=(\d+)(?:&|$)", link["url"])
        if link["year"] == 2017 and number and 1 <= int(number[1]) <= 15:
            urls[int(number[1])].add(link["url"])
    newest, empty = brute.latest(pages), Counter()
    for number, linked in urls.items():
        for url in linked:
            page = newest.get(url)
            usable = page and page["html"] is not None and not 400 <= page["status"] <= 599
            rows = brute.page_party_rows(brute.dom(page["html"])) if usable else []
            empty[number] += not rows
            for name, votes, _ in rows:
                below[number][fold(name)] += brute.lenient_int(votes)
    expected = []
    for number in above.keys() | below.keys():
        for name in above[number].keys() | below[number].keys():
            a, b = above[number].get(name), below[number].get(name)
            expected.append((number, name, a, b, None if a is None or b is None else a - b,
                             len(urls[number]), empty[number]))
    assert expected
    assert multiset(jobs.reconcile_region_pages(spark, base).collect()) == multiset(expected)
