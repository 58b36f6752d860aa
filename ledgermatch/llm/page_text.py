"""Main text of web pages, found by scoring the page's tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgermatch.sources.tables import read_table

# Elements that begin a new line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose text is never part of an article.
CLUTTER = frozenset(
    "aside audio button canvas datalist dialog fieldset footer form head iframe input label menu nav noscript object "
    "script select style svg template textarea title video".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words of class, id and role attributes that mark clutter; class and id also name layouts ("has-sidebar").
CLUTTER_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alertdialog banner breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo promoted promotion related reply replies respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Elements that a new element of the same group closes when their end tag was left out.
SIBLINGS = {t: group for group in ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}) for t in group}
# Elements that can't hold a whole article themselves; their points go to what surrounds them.
TEXT_ELEMENTS = frozenset("p pre blockquote li dt dd h1 h2 h3 h4 h5 h6 figcaption caption td th tr tbody".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Node:
    """One block element, with the points and the amount of text below it."""

    __slots__ = ("tag", "parent", "clutter", "named", "points", "chars", "link_chars", "links")

    def __init__(self, tag: str, parent: Node | None, clutter: bool, named: bool = False):
        self.tag, self.parent, self.clutter, self.named = tag, parent, clutter, named
        self.points = 0.0
        self.chars = self.link_chars = self.links = 0

    def path(self) -> Iterator[Node]:
        """The element and all around it."""
        node = self
        while node:
            yield node
            node = node.parent

    @property
    def link_density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_density)


class PageTree(HTMLParser):
    """The page's block elements, and its lines of text in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, False)
        self.nodes, self.open = [self.root], Counter()
        self.lines: list[tuple[Node, str]] = []
        self.text: list[str] = []
        self.link_text = self.links = 0
        self.in_link = False
        self.feed(html)
        self.close()
        self.end_line()
        if any(node.named for node in self.nodes):
            self.drop_named()

    def parse_html_declaration(self, i: int) -> int:
        """Browsers read a marked section as a comment, whatever its keyword."""
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((self.at, line))
            self.at.chars += len(line)
            self.at.link_chars += min(self.link_text, len(line))
            self.at.links += self.links
        self.text, self.link_text, self.links, self.in_link = [], 0, 0, False

    def leave(self, tags: set[str], within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags`` and all in it, unless one of ``within`` surrounds it."""
        if not any(self.open[t] for t in tags):
            return
        node = self.at
        while node.parent and node.tag not in tags:
            if node.tag in within:
                return
            node = node.parent
        if not node.parent:
            return
        if node.tag in BLOCKS:
            self.end_line()
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        elif tag == "a":
            self.in_link = True
            self.links += 1
        elif tag in BLOCKS or tag in CLUTTER:
            if tag in BLOCKS:
                self.leave({"p"}, frozenset({"td", "th", "button"}))
                if tag in SIBLINGS:
                    self.leave(SIBLINGS[tag], frozenset({"ul", "ol", "dl", "table"}))
                self.end_line()
            if tag not in VOID and tag not in ("html", "body"):
                self.at = Node(tag, self.at, self.at.clutter or self.is_clutter(tag, dict(attrs)), self.is_named(tag, dict(attrs)))
                self.nodes.append(self.at)
                self.open[tag] += 1

    def is_clutter(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in CLUTTER or "hidden" in attrs or attrs.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", attrs.get("style") or ""):
            return True
        if tag == "header":  # an article's own header holds its title
            return not (self.open["article"] or self.open["main"])
        if tag in ("article", "main"):
            names = attrs.get("class") or ""
            return "comment" in names.lower().split()
        return self.has_clutter_word(attrs.get("role"))

    def is_named(self, tag: str, attrs: dict[str, str | None]) -> bool:
        """Whether class or id speak of clutter. A heading named "header" in an article is its title."""
        titles = frozenset({"header"}) if tag in HEADINGS and (self.open["article"] or self.open["main"]) else frozenset()
        return tag not in ("article", "main", "header") and any(self.has_clutter_word(attrs.get(name), titles) for name in ("class", "id"))

    @staticmethod
    def has_clutter_word(names: str | None, allowed: frozenset[str] = frozenset()) -> bool:
        return any(w.lower() in CLUTTER_NAMES - allowed for w in NAME_WORDS.findall(names or ""))

    def drop_named(self) -> None:
        """Make clutter of what is named so, but not of what surrounds the article.

        That is the largest article element in the largest main element, or the one of
        these that there is. An element in it with over half of the page's text stays too.
        """
        size = {node: node.chars - node.link_chars for node in self.nodes}
        for node in reversed(self.nodes[1:]):
            size[node.parent] += size[node]
        article = self.root
        for tag in ("main", "article"):
            found = (n for n in self.nodes if n.tag == tag and not n.clutter and size[n] and article in n.path())
            article = max(found, key=size.get, default=article)
        around, inside = set(article.path()), {article}
        for node in self.nodes[1:]:  # parents first
            if node.parent in inside:
                inside.add(node)
            stays = node in around or node in inside and size[node] * 2 > size[self.root]
            node.clutter = node.clutter or node.parent.clutter or node.named and not stays
            if node.clutter:
                node.chars = node.link_chars = node.links = 0
        self.lines = [(node, line) for node, line in self.lines if not node.clutter]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif self.open[tag]:
            self.leave({tag})

    def handle_data(self, data: str) -> None:
        if not self.at.clutter:
            self.text.append(data)
            if self.in_link:
                self.link_text += len(data.strip())


def main_text(html: str | None) -> str:
    """The article of a page, a line for each block.

    Each paragraph gives points for its length and its commas to the element around it
    and half of them to the next; an element's score is its points less the share of
    its text in links. The best element is kept with those of its siblings that score
    a fifth as much, hold a paragraph or head the article; lists of links in them are not.
    """
    page = PageTree(html or "")
    for node, line in page.lines:
        if node.tag not in HEADINGS:
            points = 1 + line.count(",") + line.count("、") + line.count("，") + min(len(line) / 100, 3)
            holder = node
            while holder.parent and holder.tag in TEXT_ELEMENTS:
                holder = holder.parent
            holder.points += points
            if holder.parent:
                holder.parent.points += points / 2
    for node in reversed(page.nodes[1:]):  # children come after their parents
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.links += node.links
    best = max((n for n in page.nodes if not n.clutter), key=lambda n: n.score)
    article = best
    while article and article.tag != "article":
        article = article.parent
    best = article or best

    def is_kept(node: Node) -> bool:
        """Whether a child of the best element's parent belongs to the article."""
        if node is best or node.tag in HEADINGS:
            return True
        return node.link_density < 0.5 and (node.score >= best.score / 5 if node.tag not in TEXT_ELEMENTS else node.chars > 0)

    kept = {best: True}
    for node in page.nodes:  # parents first
        if node in kept or node.clutter:
            continue
        if node.parent in kept:
            is_menu = node.links > 2 and node.link_density > 0.5 and node.tag not in ("p", *HEADINGS)
            kept[node] = kept[node.parent] and not is_menu
        elif node.parent is best.parent and node.parent:
            kept[node] = is_kept(node)
    return "\n".join(line for node, line in page.lines if kept.get(node))


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace each page's markup by its main text, in ``text_col`` after the other columns.

    A null, empty or textless page gives an empty text; rows are neither dropped nor
    merged, and a column already named ``text_col`` is replaced.
    """
    others = [c for c in pages.columns if c not in (html_col, text_col)]
    chosen = pages.select(*others, html_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(len(others))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*others, text_col])

    schema = chosen.withColumnRenamed(html_col, text_col).schema
    schema[text_col].nullable = True
    return chosen.mapInArrow(extract, schema)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, for use as training text."""
    texts = extract_text(read_table(spark, data_dir, "pages", spread=True))
    return texts.selectExpr("page_id", "url", "text", "cast(length(text) as bigint) as n_chars")
