"""Decoding one passport page: sections, titles and span-expanded table grids.

Pure Python (standard library only), run inside Spark tasks one page at a time. The tree
is built the way a lenient HTML tree builder over ``html.parser`` builds it: no implied
end tags (``td``/``tr`` stay open until closed), void elements never take children, an
end tag closes back to its nearest open element of that name and is ignored when there
is none, and script/style content is raw text, never markup.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import repeat

# Elements that never have content.
VOID_ELEMENTS = frozenset((
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem", "meta", "param",
    "source", "track", "wbr", "basefont", "bgsound", "command", "frame", "image", "isindex", "nextid", "spacer",
))
# Elements whose text is not document text (code, styles, templates, ruby annotations).
NON_TEXT_CONTAINERS = frozenset(("script", "style", "template", "rt", "rp"))

SECTION_TAG = "div"
SECTION_CLASS = "innerCell"
TITLE_TAG = "h3"
MAX_COLSPAN = 1000
MAX_SPAN_DIGITS = 9

_SPAN_RE = re.compile(r"[+-]?[0-9]+")


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []

    def iter(self):
        """Descendant elements in document order (not including self)."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))

    def find(self, tag):
        for e in self.iter():
            if e.tag == tag:
                return e
        return None

    def find_all(self, tags):
        return [e for e in self.iter() if e.tag in tags]

    def text(self) -> str:
        """Text nodes stripped one by one and concatenated; comments and code skipped."""
        out = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                stack.extend(reversed(node.children))
            elif node[0]:
                s = "".join(node[1]).strip()
                if s:
                    out.append(s)
        return "".join(out)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.stack = [self.root]
        self.closed_void = []
        self.non_text_depth = 0
        self.last_text = None

    def _push(self, tag, attrs, close):
        d = {}
        for k, v in attrs:
            d[k] = "" if v is None else v
        e = Element(tag, d)
        self.stack[-1].children.append(e)
        self.last_text = None
        if close:
            return
        self.stack.append(e)
        if tag in NON_TEXT_CONTAINERS:
            self.non_text_depth += 1

    def _pop_to(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                for e in self.stack[i:]:
                    if e.tag in NON_TEXT_CONTAINERS:
                        self.non_text_depth -= 1
                del self.stack[i:]
                return

    def handle_starttag(self, tag, attrs):
        void = tag in VOID_ELEMENTS
        self._push(tag, attrs, void)
        if void:
            self.closed_void.append(tag)

    def handle_startendtag(self, tag, attrs):
        self._push(tag, attrs, True)

    def handle_endtag(self, tag):
        self.last_text = None
        if tag in self.closed_void:
            self.closed_void.remove(tag)
            return
        self._pop_to(tag)

    def _text(self, data, is_text):
        if self.last_text is not None and self.last_text[0] == is_text:
            self.last_text[1].append(data)
            return
        node = (is_text, [data])
        self.stack[-1].children.append(node)
        self.last_text = node

    def handle_data(self, data):
        self._text(data, self.non_text_depth == 0)

    def handle_comment(self, data):
        self.last_text = None

    def handle_decl(self, decl):
        self.last_text = None

    def handle_pi(self, data):
        self.last_text = None

    def parse_html_declaration(self, i):
        """Read marked sections with an unknown keyword as comments, as browsers do."""
        if self.rawdata.startswith("<![", i) and self.rawdata[i + 3:i + 9].upper() != "CDATA[":
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def unknown_decl(self, data):
        self.last_text = None
        if data.upper().startswith("CDATA["):
            node = (self.non_text_depth == 0, [data[len("CDATA["):]])
            self.stack[-1].children.append(node)
        self.last_text = None


def parse(html: str) -> Element:
    b = _TreeBuilder()
    b.feed(html)
    b.close()
    return b.root


def has_class(e: Element, token: str) -> bool:
    cls = e.attrs.get("class")
    return cls is not None and (token in cls.split() or cls == token)


class SpanError(ValueError):
    def __init__(self, kind):
        super().__init__(kind)
        self.kind = kind


def _span(cell: Element, name: str) -> int:
    raw = cell.attrs.get(name)
    if raw is None:
        return 1
    if not _SPAN_RE.fullmatch(raw.strip()):
        raise SpanError("bad_span")
    digits = raw.strip().lstrip("+-0")
    if len(digits) > MAX_SPAN_DIGITS:  # more than any table holds, and maybe more than int() reads
        digits = "9" * MAX_SPAN_DIGITS
    return int(digits or 0) * (-1 if raw.strip().startswith("-") else 1)


def span_error(table: Element, max_colspan: int = MAX_COLSPAN):
    """'bad_span', 'span_too_wide' or None for the td/th cells of one table."""
    wide = False
    for cell in table.find_all(("td", "th")):
        try:
            colspan = _span(cell, "colspan")
            _span(cell, "rowspan")
        except SpanError as e:
            return e.kind
        if colspan > max_colspan:
            wide = True
    return "span_too_wide" if wide else None


def expand_grid(table: Element, most_rows: int | None = None) -> list[list[str]]:
    """Rows of a table as lists of cell texts, merged cells copied across and down.

    With ``most_rows``, only so many from the top.

    A cell with a rowspan leaves a supply of its text above the columns it covers, one
    text for each further row. Whenever a row comes to a column with a supply left, it
    takes from that before anything else; a colspan that runs over such a column leaves
    the supply for a later row. Nested tables add their rows and cells. Rows are filled
    up to the largest number of cells in any row.
    """
    rows = [row.find_all(("td", "th")) for row in table.find_all(("tr",))]
    least = max(map(len, rows), default=0)
    above: dict[int, Iterator[str]] = {}

    def from_above(column: int) -> str | None:
        return next(above.get(column, iter(())), None)

    grid = []
    for cells in rows[:most_rows]:
        line: list[str] = []
        for cell in cells:
            while (text := from_above(len(line))) is not None:
                line.append(text)
            covered = range(len(line), len(line) + max(_span(cell, "colspan"), 0))
            further = _span(cell, "rowspan") - 1
            text = cell.text()
            if further > 0:
                above.update((column, repeat(text, further)) for column in covered)
            line.extend(text for _ in covered)
        while len(line) < least:
            line.append(from_above(len(line)) or "")
        grid.append(line)
    return grid


def decode_page(html, section_tag=SECTION_TAG, section_class=SECTION_CLASS, title_tag=TITLE_TAG,
                max_colspan=MAX_COLSPAN, table_rows=None):
    """(error, sections) of one page.

    error is 'unreadable' (no text, or markup that can't be parsed), 'bad_span' or 'span_too_wide' (checked in the first
    table of each titled section), else None. Each section is a dict with its position,
    title (None without a title element), has_table, table_has_tr, the first-row header
    cell texts (each cell once) and the expanded grid (titled sections of a page without
    error only; the first ``table_rows`` rows, or all).
    """
    if html is None:
        return "unreadable", []
    try:
        root = parse(html.replace("\r\n", "\n").replace("\r", "\n"))
    except Exception:  # whatever markup the parser gives up on costs this page only
        return "unreadable", []
    sections = []
    error = None
    for idx, cell in enumerate(e for e in root.iter() if e.tag == section_tag and has_class(e, section_class)):
        title_el = cell.find(title_tag)
        title = title_el.text() if title_el is not None else None
        table = cell.find("table")
        sec = {
            "section_idx": idx, "title": title, "has_table": table is not None,
            "table_has_tr": table is not None and table.find("tr") is not None,
            "header_cells": None, "grid": None,
        }
        if title and table is not None:
            err = span_error(table, max_colspan)
            if err == "bad_span" or (err and error is None):
                error = err
            first_tr = table.find("tr")
            if first_tr is not None:
                sec["header_cells"] = [c.text() for c in first_tr.find_all(("td", "th"))]
        sections.append((sec, cell, table))
    out = []
    for sec, cell, table in sections:
        if error is None and sec["title"] and table is not None and table_rows != 0:
            sec["grid"] = expand_grid(table, table_rows)
        out.append(sec)
    return error, out
