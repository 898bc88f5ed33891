"""Main text of web pages, with the templates of their sites removed.

Sites repeat the same markup around different articles.  Every container of a
page is hashed with all it holds, Spark counts on how many different pages of a
host each hash occurs, and containers that recur across many of them are deleted
before the text is taken.  Copies of a page count once, so a text that a site
publishes twice is no template.  Elements whose role is plain from their tag,
role or class (menus, footers, adverts, comments and the like) go as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.functions.joins import checked_broadcast
from ballotlake.llm.html_text import Node, Page, read_page, subtree_hashes, text_hash
from ballotlake.plans.storage import materialize

LEAST_PAGES = 5       # different pages a template occurs on at least

#: Containers without a meaning of their own; lists and tables that recur may belong to the articles.
REMOVABLE = frozenset(["div", "section", "center", "details"])
#: Elements and roles that never hold the article.
ASIDE_TAGS = frozenset("head nav aside footer form menu dialog select button search".split())
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu".split())
#: Words in a class or id that mark such parts.
ASIDE_WORDS = frozenset("""
    ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices pagination popup promo
    promoted promotion related search share sharing sidebar signup skip social sponsor sponsored subscribe subscription
    toolbar widget widgets
""".split())
COMMENT_WORDS = frozenset(["comment", "comments", "disqus"])
#: Words that turn such a name into a statement about the page, as in "no-sidebar" or "comments-open".
STATE_WORDS = frozenset("no not without with has is open opened closed enabled disabled left right".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _names(node: Node) -> set[str]:
    """The words in a node's classes and id, less those that state something about the page."""
    found = set()
    for name in f"{node.attrs.get('class', '')} {node.attrs.get('id', '')}".split():
        words = {w.lower() for w in NAME_PARTS.findall(name)}
        if not words & STATE_WORDS:
            found |= words
    return found


def _text_sizes(page: Page) -> list[int]:
    """Characters of text in each node and all it holds."""
    sizes = [sum(map(len, node.texts)) for node in page.nodes]
    for i in range(len(sizes) - 1, 0, -1):
        sizes[page.nodes[i].parent] += sizes[i]
    return sizes


def _aside(page: Page, inside: list[bool]) -> list[bool]:
    """Whether each node is, or lies in, a part beside the article.

    A form or a class name marks a part only if most of the page's text lies outside
    it, for pages may stand in one form or in a container for widgets.  Comments may
    outgrow the article, so they go at any size unless they hold the main heading.
    """
    sizes, out = _text_sizes(page), []
    headed = {0}
    for i, node in enumerate(page.nodes):
        if node.tag == "h1":
            while i > 0 and i not in headed:
                headed.add(i)
                i = page.nodes[i].parent
    for i, node in enumerate(page.nodes):
        names = _names(node)
        small = 2 * sizes[i] <= sizes[0]
        own = (node.tag in ASIDE_TAGS and (small or node.tag != "form") or node.attrs.get("role") in ASIDE_ROLES
               or "hidden" in node.attrs or (node.tag == "header" or "header" in names) and not inside[i])
        named = (bool(names & ASIDE_WORDS) and (small or bool(names & COMMENT_WORDS) and i not in headed)
                 and node.tag not in ("html", "body", "main"))
        out.append((node.parent >= 0 and out[node.parent]) or own or named)
    return out


def _main(page: Page) -> list[bool]:
    """Whether each node is, or lies in, the element that holds the article."""
    out = []
    for node in page.nodes:
        out.append((node.parent >= 0 and out[node.parent]) or node.tag in ("article", "main")
                   or node.attrs.get("role") == "main")
    return out


def main_blocks(page: Page) -> list[tuple[int, str]]:
    """Node and text of the article's blocks in page order."""
    inside = _main(page)
    gone = _aside(page, inside)
    left = [(i, text) for i, text in page.blocks if not gone[i]]
    marked = [(i, text) for i, text in left if inside[i]]
    # An element for the article that holds little of the text is a teaser for another page.
    return marked if 4 * sum(len(text) for _, text in marked) > sum(len(text) for _, text in left) else left


def containers(page: Page, hashes: list[int], node: int) -> list[int]:
    """Hashes of the removable containers that hold ``node``, itself included."""
    found = []
    while node >= 0:
        if page.nodes[node].tag in REMOVABLE:
            found.append(hashes[node])
        node = page.nodes[node].parent
    return found


def page_templates(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``(host, source, templates)``: which containers of each of ``pages(host, source, html)`` recur on its host."""
    @F.pandas_udf("struct<page long, parts array<long>>")
    def parts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for sources in batches:
            rows = []
            for source in sources:
                page = read_page(source)
                hashes = subtree_hashes(page)
                whole = text_hash("\0".join(text for _, text in main_blocks(page)))
                rows.append((whole, list({h for n, h in zip(page.nodes, hashes) if n.tag in REMOVABLE})))
            yield pd.DataFrame(rows, columns=["page", "parts"])

    held = materialize(spark, pages.select("host", "source", parts("html").alias("found")).select(
        "host", "source", "found.page", F.explode("found.parts").alias("part")), "parts")
    recurring = materialize(spark, held.select("host", "part", "page").distinct().groupBy("host", "part").agg(
        F.count("*").alias("pages")).where(F.col("pages") >= LEAST_PAGES).select("host", "part"), "recurring")
    return held.join(checked_broadcast(recurring), ["host", "part"]).groupBy("host", "source").agg(
        F.collect_set("part").alias("templates"))


def extract_main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)``, one row per row of ``pages(page_id, url, html)``.

    Blocks are joined by an empty line, white space inside a block is one space.
    Null and empty pages give an empty text.  Pages without a host in their URL
    are read without templates.  Other columns are ignored, and an empty table gives
    an empty one.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    html = F.col("html").cast("string")
    hosted = pages.select("page_id", "url", html.alias("html"), host.alias("host"), F.xxhash64(html).alias("source"))
    templates = materialize(spark, page_templates(spark, hosted.where("host <> '' AND html IS NOT NULL")), "templates")

    @F.pandas_udf("array<struct<text string, parts array<long>>>")
    def blocks(sources: pd.Series) -> pd.Series:
        found = []
        for source in sources:
            page = read_page(source)
            hashes = subtree_hashes(page)
            found.append([{"text": text, "parts": containers(page, hashes, i)} for i, text in main_blocks(page)])
        return pd.Series(found, dtype=object)

    known = F.coalesce("templates", F.array().cast("array<long>"))
    own = F.filter("blocks", lambda block: ~F.arrays_overlap(block["parts"], known))
    return (hosted.select("page_id", "url", "host", "source", blocks("html").alias("blocks"))
            .join(checked_broadcast(templates), ["host", "source"], "left")
            .select("page_id", "url", F.array_join(F.transform(own, lambda block: block["text"]), "\n\n").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
