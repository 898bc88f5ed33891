"""Extractors over parsed pages (see ``html_parse``), all in Spark SQL.

Every extractor reads the ``headings``, ``tables``, ``rows`` and ``cells``
columns with higher-order functions, so after the single parsing stage the
work stays in the JVM.  Element lookups mirror the page layout of the results
site: the turnout table has id ``ps311_t1``; party tables carry the class
token ``table``; turnout cells carry the class token ``cislo``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotlake.functions.text import default_if_empty, remove_label, remove_nbsp, strip_text
from ballotlake.operators.pages import is_error_status
from ballotlake.schemas import TURNOUT_COLUMNS

TURNOUT_TABLE_ID = "ps311_t1"
PARTY_TABLE_CLASS = "table"
TURNOUT_CELL_CLASS = "cislo"
REGION_LABEL = "Kraj: "
HEADING_TAG = "h3"
TURNOUT_ROW = 2               # 0-based position of the figures row in the turnout table
PARTY_HEADER_ROWS = 2         # header rows at the top of each party table
MIN_PARTY_CELLS = 4
MIN_TURNOUT_CELLS = 9


# ---------------------------------------------------------------- lookups

def heading_text(tag: str = HEADING_TAG) -> Column:
    """Raw text of the page's first element with ``tag`` (null if none)."""
    return F.try_element_at(F.col("headings"), F.lit(tag.lower()))


def table_index_by_id(table_id: str = TURNOUT_TABLE_ID) -> Column:
    """Index of the first table with the id, or -1."""
    return F.array_position(F.col("tables")["id"], table_id).cast("int") - 1


def table_indexes_by_class(token: str = PARTY_TABLE_CLASS) -> Column:
    """Indexes of all tables whose class has ``token``, in document order."""
    indexed = F.transform("tables", lambda t, i: F.struct(i.alias("i"), t["classes"].alias("c")))
    return F.transform(F.filter(indexed, lambda s: F.array_contains(s["c"], token)),
                       lambda s: s["i"])


def rows_of_table(table: Column) -> Column:
    """The ``<tr>`` rows inside a table (at any depth), in document order."""
    return F.filter("rows", lambda r: F.array_contains(r["tables"], table))


def cell_texts(row: Column) -> Column:
    """Texts of a row's cells, in document order."""
    return F.transform(row["cells"], lambda i: F.get(F.col("cells"), i)["text"])


def cells_of_table(table: Column, token: str | None = None) -> Column:
    """Texts of the ``<td>`` cells inside a table, optionally by class token."""
    inside = F.filter("cells", lambda c: F.array_contains(c["tables"], table))
    if token is not None:
        inside = F.filter(inside, lambda c: F.array_contains(c["classes"], token))
    return F.transform(inside, lambda c: c["text"])


def region_name(tag: str = HEADING_TAG, label: str = REGION_LABEL) -> Column:
    """The heading stripped of white space, with every ``label`` removed."""
    return remove_label(strip_text(heading_text(tag)), label)


def _strip_nbsp(c: Column) -> Column:
    return remove_nbsp(strip_text(c))


# ---------------------------------------------------------------- headings

def page_heading(parsed: DataFrame, tag: str = HEADING_TAG, label: str = REGION_LABEL) -> DataFrame:
    """``(url, status, fetched_at, heading)`` of pages with a body: first heading text, stripped, label removed."""
    return (parsed.where(F.col("tables").isNotNull())
            .select("url", "status", "fetched_at", region_name(tag, label).alias("heading")))


# ---------------------------------------------------------------- region pages

def _region_turnout_cells() -> Column:
    t = table_index_by_id()
    return cell_texts(F.get(rows_of_table(t), TURNOUT_ROW))


def region_turnout(parsed_regions: DataFrame) -> DataFrame:
    """One turnout row per usable region page.

    Input: region pages with ``region_no``, ``status`` and parsed columns.
    Needs status 200, a heading, the turnout table, its third row and nine
    cells in it.  Values are stripped with every no-break space removed.
    """
    cells = _region_turnout_cells()
    usable = (parsed_regions
              .where((F.col("status") == 200) & heading_text().isNotNull())
              .select("region_no", region_name().alias("region_name"), cells.alias("_cells"))
              .where(F.size("_cells") >= MIN_TURNOUT_CELLS))
    return usable.select("region_no", "region_name",
                         *[_strip_nbsp(F.col("_cells")[i]).alias(name)
                           for i, name in enumerate(TURNOUT_COLUMNS)])


def _party_rows(rows: Column) -> Column:
    rows = F.filter(rows, lambda r, i: i >= PARTY_HEADER_ROWS)
    return F.filter(F.transform(rows, cell_texts), lambda texts: F.size(texts) >= MIN_PARTY_CELLS)


def region_party_results(parsed_regions: DataFrame) -> DataFrame:
    """Party rows from the second party table of each usable region page.

    Its first two rows are headers; each later row with four or more cells
    gives number, name, votes and percent.  Later tables are not read.
    """
    second = F.get(table_indexes_by_class(), 1)
    rows = F.when(second.isNotNull(), _party_rows(rows_of_table(second)))
    usable = (parsed_regions
              .where((F.col("status") == 200) & heading_text().isNotNull())
              .select("region_no", region_name().alias("region_name"),
                      F.explode(rows).alias("_c")))
    return usable.select(
        "region_no", "region_name",
        strip_text(F.col("_c")[0]).alias("party_no"),
        strip_text(F.col("_c")[1]).alias("party_name"),
        _strip_nbsp(F.col("_c")[2]).alias("votes"),
        _strip_nbsp(F.col("_c")[3]).alias("vote_pct"))


def region_party_results_all_tables(parsed_regions: DataFrame) -> DataFrame:
    """Party rows from every party table after the first one.

    ``table_no`` is 1 for the page's second party table, 2 for the third and
    so on.  A row of a nested table belongs to every enclosing table read.
    """
    later = F.filter(table_indexes_by_class(), lambda t, i: i >= 1)
    tables = F.transform(later, lambda t, i: F.struct(
        (i + 1).alias("table_no"), _party_rows(rows_of_table(t)).alias("rows")))
    usable = (parsed_regions
              .where((F.col("status") == 200) & heading_text().isNotNull())
              .select("region_no", region_name().alias("region_name"),
                      F.explode(tables).alias("_t"))
              .select("region_no", "region_name", F.col("_t.table_no").alias("table_no"),
                      F.explode("_t.rows").alias("_c")))
    return usable.select(
        "region_no", "region_name", "table_no",
        strip_text(F.col("_c")[0]).alias("party_no"),
        strip_text(F.col("_c")[1]).alias("party_name"),
        _strip_nbsp(F.col("_c")[2]).alias("votes"),
        _strip_nbsp(F.col("_c")[3]).alias("vote_pct"))


# ---------------------------------------------------------------- municipality pages

PARTY_ROW_FIELDS = ["party_name", "votes", "vote_pct"]


def _party_row_struct(texts: Column) -> Column:
    return F.struct(strip_text(texts[1]).alias("party_name"),
                    default_if_empty(strip_text(texts[2])).alias("votes"),
                    default_if_empty(strip_text(texts[3])).alias("vote_pct"))


def municipality_page_facts(parsed_pages: DataFrame, scope: str = "results") -> DataFrame:
    """Reduce each parsed municipality page to what the extractors need.

    One row per page, its other columns (``url``, ``status`` ...) kept;
    ``turnout``, the first nine
    ``cislo`` cells of the first turnout table, stripped (null unless the
    page is usable and has nine); ``turnout_problem``, ``missing_table`` or
    ``too_few_cells`` when the turnout figures cannot be read; and
    ``party_rows``, an array of (party_name, votes, vote_pct) from every row
    with four or more cells (empty votes or percent become ``"0"``).  With
    ``scope="results"`` rows inside the turnout table are skipped; with
    ``scope="page"`` every row is read.  Pages with an error status (400 to
    599) or no html have no turnout and no party rows.  This compact table is
    what multi-output jobs store, instead of the whole parsed structure.
    """
    if scope not in ("results", "page"):
        raise ValueError("scope must be 'results' or 'page'")
    t = table_index_by_id()
    cislo = F.when(t >= 0, cells_of_table(t, TURNOUT_CELL_CLASS))
    rows = F.col("rows")
    if scope == "results":
        rows = F.filter(rows, lambda r: ~F.array_contains(r["tables"], t))
    party_rows = F.transform(
        F.filter(F.transform(rows, cell_texts), lambda texts: F.size(texts) >= MIN_PARTY_CELLS),
        _party_row_struct)
    usable = ~is_error_status("status") & F.col("tables").isNotNull()
    has_turnout = usable & (F.coalesce(F.size(cislo), F.lit(0)) >= MIN_TURNOUT_CELLS)
    problem = (F.when(F.col("tables").isNull() | (t < 0), F.lit("missing_table"))
               .when(F.size(cislo) < MIN_TURNOUT_CELLS, F.lit("too_few_cells")))
    parsed_columns = {"headings", "tables", "rows", "cells"}
    passthrough = [c for c in parsed_pages.columns if c not in parsed_columns]
    return parsed_pages.select(
        *passthrough,
        F.when(has_turnout, F.transform(F.slice(cislo, 1, MIN_TURNOUT_CELLS), strip_text)).alias("turnout"),
        problem.alias("turnout_problem"),
        F.when(usable, party_rows).otherwise(F.array().cast(party_rows_type())).alias("party_rows"))


def party_rows_type() -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(n, T.StringType(), True) for n in PARTY_ROW_FIELDS]))


def municipality_turnout(facts: DataFrame) -> DataFrame:
    """``(url, nine turnout columns)`` for pages with the turnout figures."""
    return (facts.where(F.col("turnout").isNotNull())
            .select("url", *[F.col("turnout")[i].alias(name) for i, name in enumerate(TURNOUT_COLUMNS)]))


def municipality_party_results(facts: DataFrame) -> DataFrame:
    """``(url, party_name, votes, vote_pct)`` rows of each page."""
    return (facts.select("url", F.explode("party_rows").alias("_r"))
            .select("url", *[F.col("_r")[n].alias(n) for n in PARTY_ROW_FIELDS]))


# ---------------------------------------------------------------- rejects

def _first_reason(*checks) -> Column:
    expr = None
    for condition, reason in checks:
        expr = F.when(condition, F.lit(reason)) if expr is None else expr.when(condition, F.lit(reason))
    return expr


def region_rejects(parsed_regions: DataFrame) -> DataFrame:
    """``(url, extractor, reason)`` for region pages an extractor cannot use.

    Input: the region manifest left-joined to latest pages (``has_page``)
    and parsed.
    """
    missing = ~F.col("has_page")
    bad_status = F.col("status") != 200
    no_heading = heading_text().isNull()
    turnout_reason = _first_reason(
        (missing, "missing_page"), (bad_status, "bad_status"), (no_heading, "missing_heading"),
        (F.col("tables").isNull() | (table_index_by_id() < 0), "missing_table"),
        (F.coalesce(F.size(_region_turnout_cells()), F.lit(0)) < MIN_TURNOUT_CELLS, "too_few_cells"))
    party_reason = _first_reason(
        (missing, "missing_page"), (bad_status, "bad_status"), (no_heading, "missing_heading"),
        (F.coalesce(F.size(table_indexes_by_class()), F.lit(0)) < 2, "missing_table"))
    return _rejects(parsed_regions, [("region_turnout", turnout_reason),
                                     ("region_party_results", party_reason)])


def municipality_rejects(judged_facts: DataFrame) -> DataFrame:
    """``(url, extractor, reason)`` for yearly link URLs an extractor cannot use.

    Input: distinct yearly link URLs left-joined to their page facts, with
    ``has_page``.
    """
    missing = ~F.col("has_page")
    bad_status = is_error_status("status")
    turnout_reason = _first_reason(
        (missing, "missing_page"), (bad_status, "bad_status"),
        (F.col("turnout_problem") == "missing_table", "missing_table"),
        (F.col("turnout_problem") == "too_few_cells", "too_few_cells"))
    party_reason = _first_reason((missing, "missing_page"), (bad_status, "bad_status"))
    return _rejects(judged_facts, [("municipality_turnout", turnout_reason),
                                   ("municipality_party_results", party_reason)])


def _rejects(parsed: DataFrame, extractors) -> DataFrame:
    judged = parsed.select("url", F.explode(F.array(*[
        F.struct(F.lit(name).alias("extractor"), reason.alias("reason"))
        for name, reason in extractors])).alias("_r"))
    return (judged.select("url", "_r.extractor", "_r.reason")
            .where(F.col("reason").isNotNull()))
