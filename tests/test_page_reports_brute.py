"""Reports on municipality pages, and the files that extraction writes, against plain Python."""

import csv
import glob
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from ballotlake import jobs
from ballotlake.sources.tables import Tables

from . import brute
from .support import multiset, rows_of

KEY = [0, 1, 3, 5]  # year, region, district and municipality in a page row


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    t = Tables(spark, base)
    return base, *([r.asDict() for r in df.collect()] for df in (t.links, t.election_years, t.result_pages))


def key(row):
    return tuple(row[i] for i in KEY)


def link_keys(links, years):
    return {(r["year"], r["region_id"], r["district_id"], r["municipality_id"]) for r in brute.yearly_links(links, years)}


def typed(row):
    def number(text, i):
        text = re.sub("[\xa0 ]", "", text)
        if i not in (2, 5, 8):
            return int(text) if re.fullmatch("[+-]?[0-9]+", text) else None
        text = text.replace(",", ".") if text.count(",") <= 1 else text
        return float(text) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text) else None

    return (*row[:7], *[number(text, i) for i, text in enumerate(row[7:])])


def test_turnout_reports(spark, case):
    base, *tables = case
    rows = [typed(r) for r in brute.municipality_turnout(*tables)]
    assert rows_of(jobs.typed_municipality_turnout(spark, base)) == multiset(rows)
    by_region = defaultdict(list)
    for row in set(rows):
        by_region[row[0], row[1]].append([row[7 + i] or 0 for i in (3, 4, 7)])
    expected = []
    for region, counts in by_region.items():
        voters, envelopes, valid = map(sum, zip(*counts))
        expected.append((*region, len(counts), voters, envelopes, valid, 100 * envelopes / voters if voters else None))
    assert rows_of(jobs.turnout_by_region_year(spark, base)) == multiset(expected)


def test_party_reports(spark, case):
    base, *tables = case
    rows, filled = brute.municipality_party_rows(*tables), brute.fill_missing_parties(*tables)
    names = {k: set() for k in link_keys(*tables[:2])}
    for row in rows:
        names[key(row)].add(row[7])
    assert rows_of(jobs.parties_per_municipality(spark, base)) == multiset((*k, sorted(v)) for k, v in names.items())
    districts = Counter()
    for row in filled:
        districts[row[0], row[1], row[3], row[7]] += brute.lenient_int(row[8])
    assert rows_of(jobs.district_party_votes(spark, base)) == multiset((*k, v) for k, v in districts.items())
    texts = Counter(row[8] for row in filled if not re.fullmatch(" *[+-]?[0-9]+ *", row[8]))
    assert rows_of(jobs.unparseable_vote_text(spark, base)) == multiset(
        (text, n, brute.lenient_int(text)) for text, n in texts.items())

    def fold(name):
        return " ".join(unicodedata.normalize("NFC", name).split())

    registered = {r.party_name for r in Tables(spark, base).parties.collect()}
    found = Counter(row[7] for row in rows if row[7] not in registered)
    assert rows_of(jobs.party_name_variants(spark, base)) == multiset(
        (name, right, n) for name, n in found.items() for right in registered if fold(right) == fold(name))


def test_extraction_coverage(spark, case):
    base, links, years, pages = case
    tables = links, years, pages
    fetched = set(brute.latest(pages))
    with_page = {(r["year"], r["region_id"], r["district_id"], r["municipality_id"])
                 for r in brute.yearly_links(links, years) if r["url"] in fetched}
    counts = [link_keys(links, years), with_page, {key(r) for r in brute.municipality_turnout(*tables)},
              {key(r) for r in brute.municipality_party_rows(*tables)}]
    added = Counter(r[0] for r in brute.fill_missing_parties(*tables))
    added.subtract(Counter(r[0] for r in brute.municipality_party_rows(*tables)))
    expected = [(y["year"], *[sum(k[0] == y["year"] for k in keys) for keys in counts], added[y["year"]]) for y in years]
    assert rows_of(jobs.extraction_coverage(spark, base)) == multiset(expected)


def read_csv_folder(folder):
    rows = []
    for path in glob.glob(os.path.join(folder, "**", "*.csv"), recursive=True):
        with open(path, newline="", encoding="utf-8") as file:
            part = list(csv.reader(file))
        year = re.findall("year=([0-9]+)", path)
        rows += [(*map(int, year), *(x or None for x in row)) for row in part[1:]]
    return rows


def as_text(rows):
    return multiset(tuple(None if x in (None, "") else str(x) for x in row) for row in rows)


def test_region_files(spark, case, scratch):
    base, _, _, pages = case
    got = jobs.extract_regions(spark, base, out_dir=scratch)
    party_rows, turnout = brute.region_party_results(pages), brute.region_turnout(pages)
    assert rows_of(got) == multiset(party_rows)
    files = {name: as_text(read_csv_folder(os.path.join(scratch, name))) for name in os.listdir(scratch)}
    assert as_text(party_rows) in files.values() and as_text(turnout) in files.values()
    rejects = [r for r in jobs.page_rejects(spark, base).collect() if r.extractor.startswith("region")]
    assert as_text(rejects) in files.values()


def test_municipality_files(spark, case, scratch):
    base, links, years, pages = case
    jobs.extract_municipalities(spark, base, out_dir=scratch)
    expected = [(r["year"], *[r[c] for c in brute.GEO], r["url"]) for r in brute.yearly_links(links, years)]
    assert as_text(read_csv_folder(os.path.join(scratch, "links"))) == as_text(expected)
    stored = spark.read.parquet(os.path.join(scratch, "turnout"))
    assert rows_of(stored) == multiset(brute.municipality_turnout(links, years, pages))
    rejects = [r for r in brute.page_rejects(links, years, pages) if r[1].startswith("municipality")]
    assert rows_of(spark.read.parquet(os.path.join(scratch, "page_rejects"))) == multiset(rejects)
