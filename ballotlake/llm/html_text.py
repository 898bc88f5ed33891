"""Text blocks of a web page with the containers they lie in.

A forgiving reader for whole pages: one pass over the markup keeps a stack of
open block elements and collects the text between block boundaries.  Inline
elements leave no trace.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field
from hashlib import blake2b

#: What may stand in a tag.  It never gives back what it has taken and ends at the next tag, so that
#: markup without a closing bracket takes no longer than other text.
INSIDE = r"""(?:"[^"]*"|'[^']*'|[^<>"'])*+"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^<>]*+>"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|textarea|title)(?=[\s/>])" + INSIDE +
    r"(?:(?<=/)>|>.*?(?:</(?P=raw)\s*>|\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>" + INSIDE + ")>", re.S | re.I)
ATTRIBUTE = re.compile(r"""([a-z][\w:-]*)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
SPACE = re.compile(r"\s+")

TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote tr caption figcaption summary address".split())
CONTAINERS = frozenset(
    "html head body main article section div header footer nav aside form ul ol dl table thead tbody tfoot "
    "figure details dialog fieldset menu center hgroup search select button".split())
BREAKS = frozenset("br hr td th option img input".split())
#: Elements that a new element of the same kind closes, up to the element that may hold several.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table", "thead", "tbody", "tfoot"}),
}


@dataclass
class Node:
    """A block element; ``texts`` are the blocks that lie directly in it."""

    tag: str
    parent: int
    attrs: dict[str, str]
    texts: list[str] = field(default_factory=list)


@dataclass
class Page:
    nodes: list[Node]
    blocks: list[tuple[int, str]]  # node and text, in page order
    links: list[str]
    title: str


def _clean(text: str) -> str:
    return SPACE.sub(" ", html.unescape(text)).strip()


def read_page(source: str | None) -> Page:
    """Read any string; nothing in it is an error."""
    source = source or ""
    page = Page([Node("", -1, {})], [], [], "")
    open_nodes, text, at = [0], [], 0

    def flush() -> None:
        if text:
            if block := _clean("".join(text)):
                page.blocks.append((open_nodes[-1], block))
                page.nodes[open_nodes[-1]].texts.append(block)
            text.clear()

    def close(tags: set[str], until: set[str] | frozenset[str]) -> None:
        for depth in range(len(open_nodes) - 1, 0, -1):
            tag = page.nodes[open_nodes[depth]].tag
            if tag in tags:
                flush()
                del open_nodes[depth:]
                return
            if tag in until:
                return

    for found in MARKUP.finditer(source):
        if found.start() > at:
            text.append(source[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if (found["raw"] or "").lower() == "title" and not page.title:
            page.title = _clean(re.sub("<[^>]*>", "", found[0]))
        if not tag:
            continue
        if tag in BREAKS:
            text.append(" ")
        elif tag == "a" and not found["end"]:
            if href := attributes(found["attrs"]).get("href"):
                page.links.append(href)
        elif tag not in TEXT_BLOCKS and tag not in CONTAINERS:
            continue
        elif found["end"]:
            flush()
            close({tag}, CONTAINERS - {tag} if tag in TEXT_BLOCKS else frozenset())
        else:
            flush()
            close({"p"}, CONTAINERS)
            if tag in CLOSES:
                close(*CLOSES[tag])
            page.nodes.append(Node(tag, open_nodes[-1], attributes(found["attrs"])))
            open_nodes.append(len(page.nodes) - 1)
    text.append(source[at:])
    flush()
    return page


def attributes(text: str) -> dict[str, str]:
    if not text.strip(" /"):
        return {}
    return {name.lower(): html.unescape(a or b or c) for name, a, b, c in ATTRIBUTE.findall(text)}


def text_hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def subtree_hashes(page: Page) -> list[int]:
    """A 64-bit hash of each node's tag, texts and children."""
    inner: list[list[bytes]] = [[n.tag.encode(), *(t.encode("utf-8", "replace") for t in n.texts)] for n in page.nodes]
    hashes = [0] * len(page.nodes)
    for i in range(len(page.nodes) - 1, -1, -1):
        digest = blake2b(b"\0".join(inner[i]), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little", signed=True)
        if page.nodes[i].parent >= 0:
            inner[page.nodes[i].parent].append(digest)
    return hashes
