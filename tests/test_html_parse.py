"""The page parser: structure, lenient tree rules, fast path equal to the full tokenizer."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotlake.operators.html_parse import parse_html, parse_html_stdlib, parse_pages, parts_by_size

NB = "\u00a0"

# Made up for the test: a page in the layout of the results site.
FIXTURE = """<h3> Kraj: Alpha </h3>
<table id="ps311_t1" class="table">
  <tr><th>Precincts</th></tr><tr><th>Total</th></tr>
  <tr><td class="cislo">3</td><td class="cislo">3</td><td class="cislo">100,00</td>
      <td class="cislo">2&nbsp;500</td><td class="cislo">1&nbsp;500</td><td class="cislo">60,00</td>
      <td class="cislo">1&nbsp;500</td><td class="cislo">1&nbsp;490</td><td class="cislo">99,33</td></tr>
</table>
<table class="table wide">
  <tr><th>Party</th></tr><tr><th>Number</th></tr>
  <tr><td>1</td><td><b>A</b> &amp; Co</td><td>1&nbsp;200</td><td>80,54</td></tr>
  <tr><td>2</td><td>B</td><td>&nbsp;</td><td></td></tr>
  <tr><td colspan="4">note</td></tr>
</table>
<table class="table">
  <tr><th>Party</th></tr><tr><th>Number</th></tr>
  <tr><td>3</td><td>C</td><td>290</td><td>19,46</td></tr>
</table>"""


def _texts(parsed, row):
    return [parsed[3][i]["text"] for i in row["cells"]]


def test_fixture_structure():
    headings, tables, rows, cells = parse_html(FIXTURE)
    assert dict(headings)["h3"] == " Kraj: Alpha "
    assert [t["id"] for t in tables] == ["ps311_t1", None, None]
    assert [t["classes"] for t in tables] == [["table"], ["table", "wide"], ["table"]]
    assert len(rows) == 11 and rows[0]["cells"] == [] and rows[0]["tables"] == [0]
    assert _texts((headings, tables, rows, cells), rows[2])[3] == f"2{NB}500"
    assert _texts((headings, tables, rows, cells), rows[5]) == ["1", "A & Co", f"1{NB}200", "80,54"]
    assert _texts((headings, tables, rows, cells), rows[6]) == ["2", "B", NB, ""]


def test_unclosed_cells_nest_and_uppercase_tags():
    _, _, rows, cells = parse_html("<TABLE><TR><TD>1<TD>A<td>5<td>1</TR></TABLE>")
    assert [cells[i]["text"] for i in rows[0]["cells"]] == ["1A51", "A51", "51", "1"]


def test_nested_table_rows_belong_to_both_tables():
    _, tables, rows, cells = parse_html(
        "<table id=o><tr><td>x<table id=i><tr><td>y</td></tr></table></td></tr></table>")
    assert [t["id"] for t in tables] == ["o", "i"]
    assert rows[0]["tables"] == [0] and rows[0]["cells"] == [0, 1]
    assert rows[1]["tables"] == [0, 1]
    assert cells[0]["text"] == "xy"


def test_comments_scripts_and_stray_end_tags_carry_no_structure():
    html = ("<!-- <table><tr><td>fake</td></tr></table> --></td></tr>"
            "<script>var t='<table>';</script><table><tr><td>ok</td></tr></table>")
    _, tables, rows, cells = parse_html(html)
    assert len(tables) == 1 and [c["text"] for c in cells] == ["ok"]


def test_missing_html_and_heading():
    assert parse_html(None) == (None, None, None, None)
    headings, tables, _, _ = parse_html("<p>nothing</p>")
    assert headings == [] and tables == []


def test_void_elements_and_self_closing():
    _, _, rows, cells = parse_html("<table><tr><td>a<br>b</td><td/><td>c<img src=x>d</td></tr></table>")
    assert [cells[i]["text"] for i in rows[0]["cells"]] == ["ab", "", "cd"]


def test_few_pages_are_held_parsed_at_once():
    pages = ["a" * 40, None, "é" * 30, "", "b" * 250, "c", None]
    batch = pa.record_batch({"url": [str(i) for i in range(7)], "html": pages})
    parts = [part.column("html").to_pylist() for part in parts_by_size(batch, "html", limit=100)]
    assert parts == [pages[:3], pages[3:5], pages[5:]]
    assert list(parts_by_size(batch.slice(0, 0), "html")) == []


def test_pages_parsed_in_parts_keep_their_columns(spark):
    rows = [(i, None if i % 7 == 0 else f"<table><tr><td>{i}{'x' * 60_000}</td></tr></table>") for i in range(50)]
    parsed = parse_pages(spark.createDataFrame(rows, "id int, html string").coalesce(1))
    found = {r.id: r.text for r in parsed.selectExpr("id", "rtrim('x', cells[0].text) AS text").collect()}
    assert found == {i: None if i % 7 == 0 else str(i) for i in range(50)}


_pieces = st.sampled_from([
    "<table>", "</table>", "<table id=\"ps311_t1\" class=\"table\">", "<table class='table x'>",
    "<tr>", "</tr>", "<TR>", "<td>", "</td>", "<td class=cislo>", "<TD CLASS=\"cislo a\">", "</TD>",
    "<h3>", "</h3>", "<b>", "</b>", "<br>", "<br/>", "<!-- x <td> -->", "&amp;", "&nbsp;", "&#x41;",
    "Kraj: ", "1 234", " ", "\n", "<", "a<b", "</p>", "<div class=\"blok\">", "</div>", "<td/>",
    "<script>x</script>", "<![CDATA[y]]>", "<?pi?>", "<!DOCTYPE html>", "text", "&unknown;",
])


@settings(max_examples=400, deadline=None)
@given(st.lists(_pieces, max_size=40))
def test_fast_path_equals_full_tokenizer(pieces):
    html = "".join(pieces)
    assert parse_html(html) == parse_html_stdlib(html)
