"""Parsing stored result pages into structured columns.

This is the one Python stage of the extraction jobs.  Each page is parsed
once, inside an Arrow-batched ``mapInArrow`` task, into four columns that
every extractor then reads with built-in Spark expressions:

``headings``  map<string,string>
    Text of the first element of each requested heading tag (``h3`` ...),
    all nested text joined and entities decoded, not stripped.
``tables``    array<struct<id: string, classes: array<string>>>
    Every ``<table>`` in document order.
``rows``      array<struct<tables: array<int>, cells: array<int>>>
    Every ``<tr>`` in document order; ``tables`` lists the indexes of all
    enclosing tables and ``cells`` the indexes of all ``<td>`` inside the row
    (at any depth, nested cells counted separately), in document order.
``cells``     array<struct<text: string, classes: array<string>, tables: array<int>>>
    Every ``<td>`` in document order, with all text inside it (nested cells'
    text included) and the indexes of all enclosing tables.

Tree building follows the lenient rules of the standard library's
``html.parser`` as used by common scraping code: tag names are case
insensitive; an end tag closes the most recent open element of that name and
everything opened after it, and is ignored when no such element is open; a
new ``<td>`` does not close an open one, so unclosed cells nest; void
elements (``<br>``, ``<img>`` ...) never contain anything; comments and the
bodies of ``<script>`` and ``<style>`` carry no text.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ballotlake.llm.memory import tidy

# The parsing code runs on executors; shipping it by value means executors
# need only pyspark and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Parsed pages take many times the memory of their html while they are Python
# objects, so only pages of about this size together are held parsed at once.
PART_BYTES = 1024 * 1024

DEFAULT_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# Elements that can never have content.
VOID_ELEMENTS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen",
    "link", "menuitem", "meta", "param", "source", "track", "wbr",
    "basefont", "bgsound", "command", "frame", "image", "isindex",
    "nextid", "spacer",
})

# Elements whose body is not document text.
NON_TEXT_ELEMENTS = frozenset({"script", "style", "template"})

TABLE_TYPE = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("classes", T.ArrayType(T.StringType(), False), False),
])
ROW_TYPE = T.StructType([
    T.StructField("tables", T.ArrayType(T.IntegerType(), False), False),
    T.StructField("cells", T.ArrayType(T.IntegerType(), False), False),
])
CELL_TYPE = T.StructType([
    T.StructField("text", T.StringType(), False),
    T.StructField("classes", T.ArrayType(T.StringType(), False), False),
    T.StructField("tables", T.ArrayType(T.IntegerType(), False), False),
])
PARSED_FIELDS = [
    T.StructField("headings", T.MapType(T.StringType(), T.StringType(), False), True),
    T.StructField("tables", T.ArrayType(TABLE_TYPE, False), True),
    T.StructField("rows", T.ArrayType(ROW_TYPE, False), True),
    T.StructField("cells", T.ArrayType(CELL_TYPE, False), True),
]


# Tokens of the common, well-formed subset of HTML.  Pages made only of these
# are tokenized by one regular expression, several times faster than the
# standard library's tokenizer; any other page (script or style bodies,
# marked sections, stray markup) is handed to ``html.parser`` unchanged.
_FAST_TOKEN = re.compile(r"""
    (?P<text>[^<]+)
  | (?P<start><(?P<sname>[a-zA-Z][^\t\n\r\f />\x00]*)
        (?P<attrs>(?:\s+[^\s/>="'<]+(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'=<>`]+))?)*)
        \s*(?P<close>/?)>)
  | (?P<end></(?P<ename>[a-zA-Z][^\t\n\r\f />\x00]*)[^>]*>)
  | (?P<comment><!--.*?--\s*>)
  | (?P<decl><![a-zA-Z][^>]*>|<\?[^>]*>)
  | (?P<lt><(?![a-zA-Z/!?]))
""", re.S | re.X)
_FAST_ATTR = re.compile(r"""([^\s/>="'<]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'=<>`]+))?""")
_STRUCTURE_TAGS = frozenset({"table", "tr", "td"})
_NEEDS_FULL_PARSER = re.compile(r"<(?:script|style)[\s/>]|<!\[", re.I)


def _fast_attrs(text):
    attrs = []
    for name, value in _FAST_ATTR.findall(text):
        if value[:1] in ("'", '"'):
            value = value[1:-1]
        attrs.append((name.lower(), unescape(value) if value else value))
    return attrs


_TABLE, _ROW, _CELL = 1, 2, 3


class PageParser(HTMLParser):
    """Builds the table, row and cell structure of one page.

    Open elements are kept on a stack of ``(tag, kind, index, heading,
    skips_text)`` tuples; elements close in last-opened-first order, so the
    lists of open tables, rows, cells and headings are always popped from
    their ends.
    """

    def __init__(self, heading_tags=DEFAULT_HEADING_TAGS):
        super().__init__(convert_charrefs=True)
        self.heading_tags = frozenset(t.lower() for t in heading_tags)
        self.stack: list[tuple] = []
        self.open_counts: dict[str, int] = {}
        self.tables: list[dict] = []
        self.row_tables: list[tuple] = []
        self.row_cells: list[list[int]] = []
        self.cell_classes: list[list[str]] = []
        self.cell_tables: list[tuple] = []
        self.cell_text: list[list[str]] = []
        self.headings: dict[str, list[str]] = {}
        self.open_tables: list[int] = []
        self.open_rows: list[int] = []
        self.open_cells: list[int] = []
        self.open_headings: list[str] = []
        self.skip_depth = 0

    @staticmethod
    def _attrs(attrs):
        values = {}
        for name, value in attrs:
            values[name] = "" if value is None else value
        return values

    def handle_starttag(self, tag, attrs):
        if tag in VOID_ELEMENTS:
            return
        kind = index = None
        if tag in _STRUCTURE_TAGS:
            values = self._attrs(attrs) if attrs else {}
            if tag == "td":
                kind, index = _CELL, len(self.cell_text)
                self.cell_classes.append(values.get("class", "").split())
                self.cell_tables.append(tuple(self.open_tables))
                self.cell_text.append([])
                row_cells = self.row_cells
                for row in self.open_rows:
                    row_cells[row].append(index)
                self.open_cells.append(index)
            elif tag == "tr":
                kind, index = _ROW, len(self.row_cells)
                self.row_tables.append(tuple(self.open_tables))
                self.row_cells.append([])
                self.open_rows.append(index)
            else:
                kind, index = _TABLE, len(self.tables)
                self.tables.append({"id": values.get("id"),
                                    "classes": values.get("class", "").split()})
                self.open_tables.append(index)
        heading = None
        if tag in self.heading_tags and tag not in self.headings:
            heading = tag
            self.headings[tag] = []
            self.open_headings.append(tag)
        skips = tag in NON_TEXT_ELEMENTS
        if skips:
            self.skip_depth += 1
        self.stack.append((tag, kind, index, heading, skips))
        counts = self.open_counts
        counts[tag] = counts.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        counts = self.open_counts
        if not counts.get(tag):
            return
        stack = self.stack
        while stack:
            name, kind, _, heading, skips = stack.pop()
            counts[name] -= 1
            if kind == _CELL:
                self.open_cells.pop()
            elif kind == _ROW:
                self.open_rows.pop()
            elif kind == _TABLE:
                self.open_tables.pop()
            if heading is not None:
                self.open_headings.pop()
            if skips:
                self.skip_depth -= 1
            if name == tag:
                break

    def handle_data(self, data):
        if self.skip_depth or not data:
            return
        cell_text = self.cell_text
        for cell in self.open_cells:
            cell_text[cell].append(data)
        for tag in self.open_headings:
            self.headings[tag].append(data)

    def feed_fast(self, html: str) -> bool:
        """Tokenize ``html`` with the fast tokenizer; False if it cannot.

        Returns False before emitting anything when the page needs the full
        tokenizer, and False midway on an unexpected construct (the caller
        then starts over with a fresh parser).
        """
        if _NEEDS_FULL_PARSER.search(html):
            return False
        pos = 0
        handle_data = self.handle_data
        for m in _FAST_TOKEN.finditer(html):
            if m.start() != pos:
                return False
            pos = m.end()
            kind = m.lastgroup
            if kind == "text":
                if self.open_cells or self.open_headings:
                    text = m.group(1)
                    handle_data(unescape(text) if "&" in text else text)
            elif kind == "start":
                tag = m.group(3).lower()
                attrs = _fast_attrs(m.group(4)) if tag in _STRUCTURE_TAGS else ()
                if m.group(5):
                    self.handle_startendtag(tag, attrs)
                else:
                    self.handle_starttag(tag, attrs)
            elif kind == "end":
                self.handle_endtag(m.group(7).lower())
            elif kind == "lt":
                handle_data("<")
        return pos == len(html)

    def result(self):
        headings = [(tag, "".join(parts)) for tag, parts in self.headings.items()]
        rows = [{"tables": list(tables), "cells": cells}
                for tables, cells in zip(self.row_tables, self.row_cells)]
        cells = [{"text": "".join(parts), "classes": classes, "tables": list(tables)}
                 for parts, classes, tables in zip(self.cell_text, self.cell_classes, self.cell_tables)]
        return headings, self.tables, rows, cells


def parse_html(html: str | None, heading_tags=DEFAULT_HEADING_TAGS):
    """Parse one page; returns ``(headings, tables, rows, cells)`` or Nones."""
    if html is None:
        return None, None, None, None
    parser = PageParser(heading_tags)
    if not parser.feed_fast(html):
        parser = PageParser(heading_tags)
        parser.feed(html)
        parser.close()
    return parser.result()


def parse_html_stdlib(html: str | None, heading_tags=DEFAULT_HEADING_TAGS):
    """``parse_html`` using only the standard library's tokenizer."""
    if html is None:
        return None, None, None, None
    parser = PageParser(heading_tags)
    parser.feed(html)
    parser.close()
    return parser.result()


def _parsed_arrow_types():
    from pyspark.sql.pandas.types import to_arrow_type
    return [to_arrow_type(f.dataType) for f in PARSED_FIELDS]


def parts_by_size(batch: pa.RecordBatch, column: str, limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices that end where the texts of ``column`` reach ``limit`` bytes."""
    start = size = 0
    for end, length in enumerate(pc.binary_length(batch.column(column)).to_pylist(), 1):
        size += length or 0
        if size >= limit or end == batch.num_rows:
            yield batch.slice(start, end - start)
            start, size = end, 0


def parse_pages(pages: DataFrame, html_col: str = "html",
                heading_tags=DEFAULT_HEADING_TAGS, keep_html: bool = False) -> DataFrame:
    """Add the parsed page columns to a DataFrame of pages.

    All other columns pass through unchanged; ``html`` is dropped unless
    ``keep_html``.  Select only the columns needed downstream before calling:
    column pruning cannot reach through this Python stage.  A null ``html``
    gives null parsed columns.
    """
    heading_tags = tuple(heading_tags)
    passthrough = [f for f in pages.schema.fields if keep_html or f.name != html_col]
    out_schema = T.StructType(passthrough + PARSED_FIELDS)
    names = [f.name for f in passthrough]

    def parse_batches(batches):
        arrow_types = _parsed_arrow_types()
        for batch in (part for whole in batches for part in parts_by_size(whole, html_col)):
            parsed = [[], [], [], []]
            for html in batch.column(html_col).to_pylist():
                headings, tables, rows, cells = parse_html(html, heading_tags)
                parsed[0].append(headings)
                parsed[1].append(tables)
                parsed[2].append(rows)
                parsed[3].append(cells)
            columns = [batch.column(n) for n in names]
            columns += [pa.array(values, type=t) for values, t in zip(parsed, arrow_types)]
            yield pa.RecordBatch.from_arrays(columns, names=names + [f.name for f in PARSED_FIELDS])

    return pages.mapInArrow(tidy(parse_batches), out_schema)
