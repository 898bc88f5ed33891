"""Brute-force versions of the page extractors, for tests.

An explicit element tree (nodes with children) is built with the standard
library's tokenizer under the same lenient tree rules, and every extractor
is written as plain Python over ``find_all`` searches -- independent of the
index-based structure and the Spark expressions of the library.
"""

from __future__ import annotations

from html.parser import HTMLParser

NBSP = "\u00a0"
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem",
        "meta", "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame",
        "image", "isindex", "nextid", "spacer"}
REGION_TEMPLATE = "https://results.example/pls/ps2017nss/ps311?xjazyk=CZ&xkraj={}"


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, attrs, parent, []


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("[root]", {}, None)
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs}, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        if any(n.tag in ("script", "style", "template") for n in self.open):
            return
        self.open[-1].children.append(data)


def dom(html: str) -> Node:
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


def find_all(node, tag):
    out = []
    for child in node.children:
        if isinstance(child, Node):
            if child.tag == tag:
                out.append(child)
            out.extend(find_all(child, tag))
    return out


def text(node) -> str:
    return "".join(c if isinstance(c, str) else text(c) for c in node.children)


def has_class(node, token) -> bool:
    return token in node.attrs.get("class", "").split()


def latest(pages):
    best = {}
    for p in pages:
        cur = best.get(p["url"])
        if cur is None or p["fetched_at"] > cur["fetched_at"]:
            best[p["url"]] = p
    return best


def region_name(root):
    h3 = find_all(root, "h3")
    return text(h3[0]).strip().replace("Kraj: ", "") if h3 else None


def _region_pages(pages):
    best = latest(pages)
    for n in range(1, 16):
        page = best.get(REGION_TEMPLATE.format(n))
        if page is None or page["status"] != 200 or page["html"] is None:
            continue
        root = dom(page["html"])
        if not find_all(root, "h3"):
            continue
        yield n, root


def region_turnout(pages):
    out = []
    for n, root in _region_pages(pages):
        tables = [t for t in find_all(root, "table") if t.attrs.get("id") == "ps311_t1"]
        if not tables:
            continue
        trs = find_all(tables[0], "tr")
        if len(trs) < 3:
            continue
        tds = find_all(trs[2], "td")
        if len(tds) < 9:
            continue
        out.append((n, region_name(root), *[text(td).strip().replace(NBSP, "") for td in tds[:9]]))
    return out


def _party_row(tds):
    return (text(tds[0]).strip(), text(tds[1]).strip(),
            text(tds[2]).strip().replace(NBSP, ""), text(tds[3]).strip().replace(NBSP, ""))


def region_party_results(pages, all_tables=False):
    out = []
    for n, root in _region_pages(pages):
        tables = [t for t in find_all(root, "table") if has_class(t, "table")]
        chosen = list(enumerate(tables[1:], start=1)) if all_tables else [(1, t) for t in tables[1:2]]
        for table_no, table in chosen:
            for tr in find_all(table, "tr")[2:]:
                tds = find_all(tr, "td")
                if len(tds) >= 4:
                    row = _party_row(tds)
                    out.append((n, region_name(root), table_no, *row) if all_tables
                               else (n, region_name(root), *row))
    return out


GEO = ["region_id", "region_name", "district_id", "district_name", "municipality_id", "municipality_name"]


def yearly_links(links, years):
    return [dict(l, year=y["year"], url=l["url"].replace("ps2017nss", y["token"]))
            for l in links if l["url"] is not None for y in years]


def _usable_municipality_pages(pages):
    for url, page in latest(pages).items():
        if 400 <= page["status"] <= 599 or page["html"] is None:
            continue
        yield url, dom(page["html"])


def municipality_turnout(links, years, pages):
    per_url = {}
    for url, root in _usable_municipality_pages(pages):
        tables = [t for t in find_all(root, "table") if t.attrs.get("id") == "ps311_t1"]
        if not tables:
            continue
        cells = [td for td in find_all(tables[0], "td") if has_class(td, "cislo")]
        if len(cells) >= 9:
            per_url[url] = [text(td).strip() for td in cells[:9]]
    return [(l["year"], *[l[g] for g in GEO], *per_url[l["url"]])
            for l in yearly_links(links, years) if l["url"] in per_url]


def _inside(node, ancestor):
    while node is not None:
        if node is ancestor:
            return True
        node = node.parent
    return False


def page_party_rows(root, scope="results"):
    turnout = [t for t in find_all(root, "table") if t.attrs.get("id") == "ps311_t1"]
    rows = []
    for tr in find_all(root, "tr"):
        if scope == "results" and turnout and _inside(tr, turnout[0]):
            continue
        tds = find_all(tr, "td")
        if len(tds) >= 4:
            votes, pct = text(tds[2]).strip(), text(tds[3]).strip()
            rows.append((text(tds[1]).strip(), votes or "0", pct or "0"))
    return rows


def municipality_party_rows(links, years, pages, scope="results"):
    per_url = {url: page_party_rows(root, scope) for url, root in _usable_municipality_pages(pages)}
    return [(l["year"], *[l[g] for g in GEO], *row)
            for l in yearly_links(links, years) for row in per_url.get(l["url"], [])]


def fill_missing_parties(links, years, pages):
    party_rows = municipality_party_rows(links, years, pages)
    yl = yearly_links(links, years)
    key = lambda r: (r[0], r[1], r[3], r[5])
    names_by_key = {}
    for l in yl:
        k = (l["year"], l["region_id"], l["district_id"], l["municipality_id"])
        names = (l["region_name"], l["district_name"], l["municipality_name"])
        # Any one row's names will do; the smallest row makes the choice definite.
        names_by_key[k] = min(names_by_key.get(k, names), names, key=lambda row: [(n is not None, n or "") for n in row])
    year_parties, key_parties = {}, {}
    for r in party_rows:
        year_parties.setdefault(r[0], set()).add(r[7])
        key_parties.setdefault(key(r), set()).add(r[7])
    out = [(*r, False) for r in party_rows]
    for k, (rn, dn, mn) in names_by_key.items():
        for party in year_parties.get(k[0], set()) - key_parties.get(k, set()):
            out.append((k[0], k[1], rn, k[2], dn, k[3], mn, party, "0", "0", True))
    return out


def page_rejects(links, years, pages):
    best = latest(pages)
    out = []
    for n in range(1, 16):
        url = REGION_TEMPLATE.format(n)
        page = best.get(url)
        root = dom(page["html"]) if page and page["html"] is not None else None
        for extractor in ("region_turnout", "region_party_results"):
            if page is None:
                reason = "missing_page"
            elif page["status"] != 200:
                reason = "bad_status"
            elif root is None or not find_all(root, "h3"):
                reason = "missing_heading"
            elif extractor == "region_turnout":
                tables = [t for t in find_all(root, "table") if t.attrs.get("id") == "ps311_t1"]
                trs = find_all(tables[0], "tr") if tables else []
                if not tables:
                    reason = "missing_table"
                elif len(trs) < 3 or len(find_all(trs[2], "td")) < 9:
                    reason = "too_few_cells"
                else:
                    reason = None
            else:
                reason = None if len([t for t in find_all(root, "table") if has_class(t, "table")]) >= 2 \
                    else "missing_table"
            if reason:
                out.append((url, extractor, reason))
    for url in sorted({l["url"] for l in yearly_links(links, years)}):
        page = best.get(url)
        for extractor in ("municipality_turnout", "municipality_party_results"):
            if page is None:
                reason = "missing_page"
            elif 400 <= page["status"] <= 599:
                reason = "bad_status"
            elif extractor == "municipality_party_results":
                reason = None
            elif page["html"] is None:
                reason = "missing_table"
            else:
                root = dom(page["html"])
                tables = [t for t in find_all(root, "table") if t.attrs.get("id") == "ps311_t1"]
                if not tables:
                    reason = "missing_table"
                elif len([td for td in find_all(tables[0], "td") if has_class(td, "cislo")]) < 9:
                    reason = "too_few_cells"
                else:
                    reason = None
            if reason:
                out.append((url, extractor, reason))
    return out


def page_heading(pages, tag="h3", label="Kraj: "):
    out = []
    for url, page in latest(pages).items():
        if page["status"] != 200 or page["html"] is None:
            continue
        found = find_all(dom(page["html"]), tag)
        out.append((url, text(found[0]).strip().replace(label, "") if found else None))
    return out


def lenient_int(text):
    """Vote text as a number: no-break spaces removed, decimal or exponent, truncated."""
    import re
    from decimal import Decimal, InvalidOperation
    if text is None:
        return 0
    t = text.replace(NBSP, "")
    if not re.fullmatch(r"[ \t\n\r\f]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*", t):
        return 0
    try:
        return int(Decimal(t.strip(" \t\n\r\f")))
    except InvalidOperation:
        return 0


def load_results_from_pages(links, years, pages):
    rows = fill_missing_parties(links, years, pages)
    ids = {name: i for i, name in enumerate(sorted({r[7] for r in rows}), start=1)}
    return [(r[0], r[5], ids[r[7]], lenient_int(r[8])) for r in rows]
