"""Main text of web pages, by the container that a host's pages agree on.

Each page scores its containers and votes for the path of the best one: the
tags and classes from the body down to it, with numbers taken out.  The votes
are counted per host in Spark.  Then each page gives the text of the containers
on its host's winning path, or of its own best one where it has none there.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import Scratch, read

#: Elements that can hold an article.
CONTAINERS = {"body", "main", "article", "section", "div", "td", "table", "center", "blockquote", "figure", "details"}
#: Elements whose text is never part of one.
SKIPPED = {
    "head", "nav", "header", "footer", "aside", "form", "script", "style", "noscript", "template", "button", "select", "textarea",
    "svg", "iframe", "object", "dialog", "menu",
}
#: Elements that don't end a block of text.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Words in a class, id or role that mark what isn't the article.
SIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies", "consent", "notice",
    "comment", "comments", "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "header", "related",
    "share", "social", "newsletter", "subscribe", "popup", "modal", "widget", "disqus", "login", "search",
}
#: Words before a side word that say what a layout has: "with-sidebar" marks no sidebar.
LAYOUT_WORDS = {"with", "without", "has", "no", "show", "hide"}
#: Words after a side word that make it part of the content: a share price is no button to share.
CONTENT_WORDS = {
    "share": {"price", "prices", "capital"}, "search": {"result", "results"}, "social": {"security", "science", "sciences"}, "ad": {"hoc"},
}
#: Block elements that end an open paragraph.
ENDS_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "center", "details", "dialog", "div", "dl", "fieldset", "figcaption", "figure", "footer",
    "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
}
#: Elements that end when one of these starts, and those around them beyond which none is ended.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
} | dict.fromkeys(ENDS_PARAGRAPH, ({"p"}, {"td", "th", "caption", "button", "object", "template"}))
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
TABLE_PARTS = {"caption", "tbody", "thead", "tfoot", "tr", "td", "th"}
#: Share of a page's text that its best container must hold; the innermost such container is where the search starts.
MOST = 0.8


class _Element(NamedTuple):
    tag: str
    container: int  # the innermost one, or 0
    side: int  # the innermost one, or 0
    skipped: bool


class _Block(NamedTuple):
    text: str
    linked: int  # characters in links
    container: int
    side: int


class _Page(HTMLParser):
    """Blocks of text in page order, and the trees of containers and of side elements.

    Both trees are lists of parents, which come before their children; number
    0 stands for none.  A path is a number too: that of the path around it
    and the step from there have one number on the whole page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []  # without inline elements
        self.tags: Counter[str] = Counter()  # of the open elements
        self.skipping = 0  # open elements whose text is left out
        self.containers, self.paths_of = [0], [0]
        self.paths: dict[tuple[int, str], int] = {}
        self.sides, self.side_only = [0], [False]  # whether all its names have a side word
        self.blocks: list[_Block] = []
        self.parts: list[str] = []
        self.linked = self.links = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections such as <![if ...]> are comments up to the next bracket, as in browsers."""
        return self.rawdata.find(">", i) + 1 or -1

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            inner = self.open[-1] if self.open else _Element("", 0, 0, False)
            self.blocks.append(_Block(text, min(self.linked, len(text)), inner.container, inner.side))
        self.parts, self.linked = [], 0

    def _close(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of `tags`, and all in it, unless one of `within` is in between."""
        if not any(self.tags[tag] for tag in tags):
            return
        for at in reversed(range(len(self.open))):
            if self.open[at].tag in tags:
                self._end_block()
                for element in self.open[at:]:
                    self.tags[element.tag] -= 1
                    self.skipping -= element.skipped
                del self.open[at:]
                return
            if self.open[at].tag in within:
                return

    def _add_side(self, tag: str, attrs: list[tuple[str, str | None]], outer: int) -> int:
        if tag in ("html", "body", "main", "article"):
            return outer
        names = " ".join(value or "" for key, value in attrs if key in ("class", "id", "role")).lower().split()
        marked = []
        for name in names:
            words = re.split(r"[^a-z]+", name)
            around = zip(["", *words], words, [*words[1:], ""], strict=False)
            marked.append(any(x in SIDE_WORDS and before not in LAYOUT_WORDS and after not in CONTENT_WORDS.get(x, ()) for before, x, after in around))
        if not any(marked):
            return outer
        self.sides.append(outer)
        self.side_only.append(all(marked))
        return len(self.sides) - 1

    def _add_container(self, tag: str, attrs: list[tuple[str, str | None]], outer: int) -> int:
        classes = next((value or "" for key, value in attrs if key == "class"), "")
        step = self.paths_of[outer], ".".join([tag, *sorted(re.sub(r"[0-9]+", "", classes).lower().split())])
        self.containers.append(outer)
        self.paths_of.append(self.paths.setdefault(step, len(self.paths) + 1))
        return len(self.containers) - 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a" and not self.skipping
            return
        if tag == "body" or (self.open and self.open[-1].tag == "head" and tag not in IN_HEAD):
            self._close({"head"}, set())
        if tag in ENDED_BY:
            self._close(*ENDED_BY[tag])
        self._end_block()
        if tag in VOID:
            return
        container, side = (self.open[-1].container, self.open[-1].side) if self.open else (0, 0)
        if not self.skipping:
            side = self._add_side(tag, attrs, side)
            if tag in CONTAINERS:
                container = self._add_container(tag, attrs, container)
        self.open.append(_Element(tag, container, side, tag in SKIPPED))
        self.tags[tag] += 1
        self.skipping += tag in SKIPPED

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - (not self.skipping))
        elif tag not in INLINE:
            self._end_block()
            # An end tag in a cell ends nothing around the table.
            around = set() if tag in ("table", "body", "html") else {"table"} if tag in TABLE_PARTS else {"td", "th", "caption"}
            self._close({tag}, around)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1].tag == "head" and data.strip():
            self._close({"head"}, set())
        if not self.skipping:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0

    def drop_sides(self) -> None:
        """Leave out the blocks in side elements.

        An element with MOST of the page's text is none if it also has a name
        without a side word, or if there is no other text.
        """
        held = _held(self.sides, ((x.side, len(x.text)) for x in self.blocks))
        total, out = held[0], [False]
        for side in range(1, len(self.sides)):
            out.append(out[self.sides[side]] or held[side] < (total if self.side_only[side] else MOST * total))
        self.blocks = [x for x in self.blocks if not out[x.side]]

    def path_text(self, container: int) -> str:
        """The steps to a container, separated by spaces."""
        steps, path = [], self.paths_of[container]
        around = {number: step for step, number in self.paths.items()}
        while path:
            path, step = around[path]
            steps.append(step)
        return " ".join(reversed(steps))

    def inside(self, path: str) -> list[str]:
        """The blocks in containers on a path.  Of several such containers, those with nothing but clutter are left out."""
        number = 0
        for step in path.split():
            number = self.paths.get((number, step), -1)
        on_path = [0]
        for container in range(1, len(self.containers)):
            on_path.append(container if self.paths_of[container] == number else on_path[self.containers[container]])
        useful = {on_path[x.container] for x in self.blocks if not _is_clutter(x)}
        found = [x for x in self.blocks if on_path[x.container]]
        return [x.text for x in found if on_path[x.container] in useful] or [x.text for x in found]


def _held(parents: list[int], sizes: Iterable[tuple[int, int]]) -> list[int]:
    """The sum of sizes in each node of a tree and all nodes below it."""
    held = [0] * len(parents)
    for node, size in sizes:
        held[node] += size
    for node in range(len(parents) - 1, 0, -1):
        held[parents[node]] += held[node]
    return held


def parse_page(html: str) -> _Page:
    """The page with its blocks outside side elements."""
    page = _Page()
    page.feed(html)
    page.close()
    page._end_block()
    page.drop_sides()
    return page


def _is_clutter(block: _Block) -> bool:
    return 2 * block.linked >= len(block.text) or block.text.lower().startswith(("©", "(c)", "copyright"))


def best_container(page: _Page) -> tuple[str, int]:
    """The path of the container of the whole article, and the length of its text outside links.

    The innermost container that holds MOST of the page's text outside links
    can be a part of the article, so the outermost one around it wins that
    adds text, such as a title or a lead, and no clutter.
    """
    parents = page.containers
    held = _held(parents, ((x.container, len(x.text) - x.linked) for x in page.blocks))
    depth = [0]
    for node in range(1, len(parents)):
        depth.append(depth[parents[node]] + 1)
    used = _held(parents, ((x.container, 1) for x in page.blocks))
    good = [(depth[node], held[node], node) for node in range(1, len(parents)) if used[node] and held[node] >= MOST * held[0]]
    if not good:
        return "", held[0]
    best = node = max(good)[2]
    around = []
    while node:
        around.append(node)
        node = parents[node]
    # Where each container's way up meets the way up from the best one.
    meets, chain = [0], set(around)
    for node in range(1, len(parents)):
        meets.append(node if node in chain and node != best else best if node == best else meets[parents[node]])
    added = defaultdict(list)
    for block in page.blocks:
        added[meets[block.container]].append(_is_clutter(block))
    for outer in around[1:]:
        if any(added[outer]):
            break
        best = outer if added[outer] else best
    return page.path_text(best), held[best]


def main_text(html: str, path: str | None) -> str:
    """The text in containers on `path`, or in the page's own best ones if it has none there; blocks joined by a space."""
    page = parse_page(html)
    inside = page.inside(path) if path else []
    if not inside:
        own = best_container(page)[0]
        inside = page.inside(own) if own else [x.text for x in page.blocks]
    while len(inside) > 1 and inside[-1].lower().startswith(("©", "copyright")):  # a footer without the tag
        inside.pop()
    return " ".join(inside)


def _host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning path of each host, from rows (host, html): a page's vote weighs as much as its text is long, by logarithm."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [best_container(parse_page(x.as_py() or "")) for x in batch.column("html")]
            columns = pa.array([x[0] for x in best], pa.string()), pa.array([x[1].bit_length() for x in best], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("host"), *columns], ["host", "path", "votes"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, votes long").where("path <> ''")
    sums = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    return sums.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"))


def extract_pages(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The key, the url, `text` (empty if there is none) and `n_chars` for every page; null html counts as empty."""
    spark = pages.sparkSession
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), _host(F.col(url)).alias("host"), F.col(html).alias("html"))
    paths = Scratch(spark, "pages").save(host_paths(rows), "paths")
    joined = rows.join(paths, "host", "left")  # a small table of hosts goes to the pages

    @F.arrow_udf("string")
    def text(htmls: pa.Array, on: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "", y.as_py()) for x, y in zip(htmls, on, strict=True)], pa.string())

    out = joined.select(F.col("key").alias(key), F.col("url").alias(url), text("html", "path").alias("text"))
    return out.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read(spark, folder, "pages"))
