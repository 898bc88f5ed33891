"""Page text, WARC derivatives and vector search on made-up rows."""

import glob
import json
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotlake.llm import page_text, vector_search, warc

PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header>
<nav><ul><li>Home</ul></nav><article><header><h1>News &amp; more {n}</h1></header><p>First  <b>bold</b>
line {n}<br>goes on<p>Second<div><span>Read our magazine</span></div><ul><li>a<li>b</ul>
<div class="comment-list"><p>Nice</p></div><form>Mail</form></article><footer>End</footer></body></html>"""
PAGES = "page_id long, url string, html string, host string, text string"


def test_page_text_drops_frame_and_site_templates(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.format(n=i), "x", None) for i in range(8)]
    rows += [(20, "https://b.example/", PAGE.format(n=20), None, None), (21, None, "<p>No host", None, None),
             (22, "https://a.example/none", None, None, None), (23, "::", "", None, None), (23, "::", "", None, None)]
    out = page_text.extract_main_text(spark, spark.createDataFrame(rows, PAGES)).collect()
    text = {r.page_id: r.text for r in out}
    assert len(out) == len(rows)
    assert text[3] == "News & more 3\n\nFirst bold line 3 goes on\n\nSecond\n\na\n\nb"
    assert text[20] == "News & more 20\n\nFirst bold line 20 goes on\n\nSecond\n\nRead our magazine\n\na\n\nb"
    assert (text[21], text[22], text[23]) == ("No host", "", "")
    assert all(r.n_chars == len(r.text) for r in out)


def test_copies_of_a_page_are_no_template(spark):
    page = "<body><article><div><p>The same long story</p></div></article></body>"
    rows = [(i, "https://a.example/x", page, None, None) for i in range(30)]
    out = page_text.extract_main_text(spark, spark.createDataFrame(rows, PAGES)).select("text").distinct().collect()
    assert [r.text for r in out] == ["The same long story"]


def test_templates_of_large_sites_go_too(spark):
    notice = "<div><p>Our offices moved</p></div>"
    rows = [(i, f"https://a.example/{i}", f"<body><p>Story {i}</p>{notice if i < 5 else ''}</body>", None, None)
            for i in range(700)]
    out = page_text.extract_main_text(spark, spark.createDataFrame(rows, PAGES)).collect()
    assert {r.page_id: r.text for r in out} == {i: f"Story {i}" for i in range(700)}


def test_warc_derivatives_refer_to_their_source(spark, scratch):
    block = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-A: 1\r\nX-A: 2\r\n\r\n"
             "<title>Caf\xe9</title><p>Un caf\xe9 <a href='/b?x=1&amp;y'>b</a>").encode("latin-1")
    rows = [("<urn:1>", "https://a.example/p", "2025-01-01T00:00:00Z", bytearray(block), 1), (None, None, None, None, 2),
            ("<urn:3>", "https://[bad", None, bytearray(b"no headers"), 3)]
    table = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, block binary, content int")
    records = warc.derivative_records(table)
    found = {(r.refers_to, r.record_type): r for r in records.collect()}
    assert len(found) == 6
    about = json.loads(found["<urn:1>", "metadata"].content)
    assert about["links"] == ["https://a.example/b?x=1&y"] and about["headers"]["x-a"] == "1, 2"
    assert about["payload_digest"] == warc.digest(block.partition(b"\r\n\r\n")[2])
    assert found["<urn:1>", "conversion"].content == "Un café b"

    warc.write_warc(records, scratch + "/out")
    data = b"".join(open(p, "rb").read() for p in sorted(glob.glob(scratch + "/out/part-*")))
    count = 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert head.startswith(b"WARC/1.1") and rest[size:size + 4] == b"\r\n\r\n"
        data, count = rest[size + 4:], count + 1
    assert count == 6


def test_vector_search_recall_and_ties(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 16)) + 3 * rng.normal(size=(12, 16))[rng.integers(0, 12, 1500)]
    points[100:400] = points[100]  # one very common vector
    rows = [(i, p.tolist(), 1) for i, p in enumerate(points)]
    odd = [(2000, None, 1), (2020, [0.0] * 16, 1), (2040, [float("nan")] * 16, 1), (2060, [None] * 16, 1), (None, [1.0] * 16, 1)]
    table = spark.createDataFrame(rows + rows[:50] + odd, "vec_id long, embedding array<double>, cell int")
    found = vector_search.nearest_neighbours(spark, table, F.col("vec_id") % 20 == 0, least=300).collect()
    hits = []
    for q in range(0, 1500, 20):
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        score = (points * points[q]).sum(1)
        score[q] = -np.inf
        assert [r.rank for r in mine] == list(range(1, 21)) and all(abs(r.score - score[r.vec_id]) < 1e-9 for r in mine)
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        hits.append(len({r.vec_id for r in mine} & set(np.lexsort((np.arange(1500), -score))[:20])) / 20)
    assert np.mean(hits) >= 0.9 and len(found) == 75 * 20
    assert vector_search.nearest_neighbours(spark, table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("spread", [0.3, 1.5])
def test_vector_search_finds_the_largest_products_of_unequal_norms(spark, spread):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(4000, 32)) * np.exp(spread * rng.normal(size=(4000, 1)))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(spark, table, F.col("vec_id") % 20 == 0).collect()
    products = points[::20] @ points.T
    products[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    best = {(20 * q, int(i)) for q, row in enumerate(products) for i in np.argsort(-row)[:20]}
    assert len({(r.query_id, r.vec_id) for r in found} & best) >= 0.9 * len(best)


def test_vectors_meet_their_own_length(spark):
    rng = np.random.default_rng(8)
    points = {i: rng.normal(size=1 if i == 7 else 3 if i % 50 == 0 else 16) for i in range(600)}
    table = spark.createDataFrame([(i, p.tolist()) for i, p in points.items()], "vec_id long, embedding array<double>")
    for sample_rows in (20_000, 5):
        found = vector_search.nearest_neighbours(
            spark, table, F.col("vec_id") % 25 == 0, top=5, least=600, sample_rows=sample_rows).collect()
        for q in range(0, 600, 25):
            others = [i for i in points if i != q and len(points[i]) == len(points[q])]
            best = sorted(others, key=lambda i: -points[i] @ points[q])[:5]
            assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == best


def test_small_tables_are_searched_like_large_ones(spark):
    points = np.random.default_rng(4).normal(size=(1200, 64))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    usual, by_share, full = (
        set(map(tuple, vector_search.nearest_neighbours(spark, table, F.col("vec_id") % 20 == 0, **least).collect()))
        for least in ({}, {"least": 0}, {"least": 1200}))
    assert usual == by_share != full


STORY = "<h1>Title</h1>" + "<p>The story goes on and on for quite a while.</p>" * 6


@pytest.mark.parametrize("page", [
    f'<body><div class="elementor-widget-container">{STORY}</div></body>',
    f'<body><div class="content no-sidebar">{STORY}</div><div class="sidebar">Menu</div></body>',
    f'<body><article class="post comments-open">{STORY}</article><div id="comments">{"<p>I like it</p>" * 90}</div></body>',
    f'<body><svg/><title-card>x</title-card>{STORY}</body>'.replace(">x<", "><"),
    f'<body><form action="/"><div>{STORY}</div><form class="search">Find</form></form></body>',
    f'<body><div>{STORY}</div><article class="teaser related">Read this too</article></body>',
    f'<body><svg viewBox="0 0 1 1"><text>no</text></svg><iframe src="x"/>{STORY}<footer>End</footer></body>',
])
def test_common_layouts_keep_their_story(page):
    text = [t for _, t in page_text.main_blocks(page_text.read_page(page))]
    assert text == ["Title"] + ["The story goes on and on for quite a while."] * 6


@pytest.mark.parametrize("part", ["<a ", "<script ", "<!x ", "<p class='", '<a b="', "<", "</div", "<svg/ "])
def test_broken_markup_takes_linear_time(part):
    start = time.process_time()
    page_text.read_page(part * (100_000 // len(part)))
    assert time.process_time() - start < 1


def test_no_pages_give_no_texts(spark):
    assert page_text.extract_main_text(spark, spark.createDataFrame([], PAGES)).isEmpty()
