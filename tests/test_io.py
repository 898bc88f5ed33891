"""Round trips through CSV, a database table, page files and stored tables."""

import os

from ballotlake.operators.pages import latest_pages
from ballotlake.schemas import LINKS, RESULT_PAGES
from ballotlake.sources.csv import write_csv
from ballotlake.sources.links import read_links_csv
from ballotlake.sources.page_files import page_files_scan
from ballotlake.sources.tables import Tables

from .support import rows_of

NB = "\u00a0"

# Made up for the test: link rows with every kind of awkward text.
ODD_LINKS = [
    ("CZ0201", 'Kraj "Alfa", sever', "D1", " lead space", "1", f"trail nbsp{NB}", "https://x/ps2017nss/a?b=1,2"),
    ("CZ0202", "line\nbreak", None, None, "2", "Ó diakritika – pomlčka", None),
    ("CZ0203", "a,b", "D3", "quote \" inside", "3", "  ", "https://x/ps2017nss/c"),
]


def test_links_csv_reads_by_header_name(spark, scratch):
    path = os.path.join(scratch, "links.csv")
    header = ["url", "municipality_name", "municipality_id", "district_name", "district_id",
              "region_name", "region_id"]

    def field(v):
        if v is None:
            return ""
        return '"' + v.replace('"', '""') + '"' if any(c in v for c in ',"\n') else v

    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(",".join(header) + "\n")
        for row in ODD_LINKS:
            record = dict(zip(LINKS.fieldNames(), row))
            out.write(",".join(field(record[h]) for h in header) + "\n")
    got = read_links_csv(spark, path)
    assert got.columns == LINKS.fieldNames()
    assert rows_of(got) == sorted(ODD_LINKS, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_links_csv_write_read_round_trip(spark, scratch, sf001):
    links = Tables(spark, sf001).links
    write_csv(links, os.path.join(scratch, "out"), single_file=True)
    back = read_links_csv(spark, os.path.join(scratch, "out"))
    assert rows_of(back) == rows_of(links)
    odd = spark.createDataFrame(ODD_LINKS, LINKS)
    write_csv(odd, os.path.join(scratch, "odd"), single_file=True)
    assert rows_of(read_links_csv(spark, os.path.join(scratch, "odd"))) == rows_of(odd)


def test_page_files_scan_decodes_invalid_bytes(spark, scratch):
    files = os.path.join(scratch, "files")
    os.makedirs(files)
    with open(os.path.join(files, "a.html"), "wb") as out:
        out.write("<h3>Kraj: Č</h3>".encode("utf-8"))
    with open(os.path.join(files, "b.html"), "wb") as out:
        out.write(b"<p>bad \xff\xfe byte</p>")
    manifest = os.path.join(scratch, "manifest.csv")
    with open(manifest, "w", encoding="utf-8") as out:
        out.write("file,url,status,fetched_at\n")
        out.write("a.html,https://x/a,200,2025-03-01T10:00:00.123456Z\n")
        out.write("b.html,https://x/b,200,2025-03-02T10:00:00Z\n")
        out.write(",https://x/c,204,2025-03-03T10:00:00Z\n")
    got = {r.url: r for r in page_files_scan(spark, files, manifest).collect()}
    assert got["https://x/a"].html == "<h3>Kraj: Č</h3>"
    assert got["https://x/b"].html == "<p>bad \ufffd\ufffd byte</p>"
    assert got["https://x/c"].html is None and got["https://x/c"].status == 204
    assert got["https://x/a"].fetched_at.microsecond == 123456


def test_yearly_links_csv_round_trip(spark, sf001, scratch):
    from ballotlake import jobs
    back = jobs.yearly_links_csv(spark, sf001, out_dir=os.path.join(scratch, "yearly"))
    assert rows_of(back) == rows_of(jobs.links_by_year(spark, sf001))
    folders = sorted(n for n in os.listdir(os.path.join(scratch, "yearly")) if n.startswith("year="))
    assert folders == ["year=2013", "year=2017", "year=2021"]
