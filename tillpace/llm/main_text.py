"""Main text of web pages by minimum-cut labelling.

A page's text is cut into blocks. A small classifier says how much each block looks
like article or like boilerplate; these costs become capacities to the two ends of a
flow network. Neighbouring blocks, and blocks of one DOM element, are tied together
by smoothness edges. The minimum cut is the labelling with the least total cost.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements whose text is never shown as running text.
SILENT = {"script", "style", "noscript", "template", "title", "textarea", "select", "button", "iframe", "svg", "object", "math"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "br", "wbr", "img", "del", "ins", "math", "svg", "script", "style", "template"}
BOILERPLATE = {"nav", "footer", "aside", "menu", "dialog"}
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words in class, id or role that name parts around an article.
PARTS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|login|masthead|menu|modal|nav\w*|newsletter"
    r"|notices?|pager|pagination|popup|promo\w*|recommend\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
# What readers write can be longer than the article.
DISCUSSION = re.compile(r"(?:^|\s)(?:comments?|disqus|replies|respond)(?:$|\s)", re.I)
# A comment or tag that the end of a page cuts off.
UNFINISHED = re.compile(r"<!--(?:(?!-->).)*\Z|<[a-z/!][^<>]*\Z", re.I | re.S)
NEIGHBOURS, SAME_ELEMENT = 40, 25  # smoothness; a capacity of 100 is one strong hint
NAMED = 400  # against text in an element named as a part around the article


class Blocks(HTMLParser):
    """Collects blocks as [text parts, linked characters, hint, elements around it]."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []  # tag, hint so far, element number
        self.elements = [-1]  # parent of each element
        self.parts: dict[int, str] = {}  # names of elements that may be parts around the article
        self.articles: list[int] = []
        self.blocks: list[list] = []
        self.fresh, self.silent, self.links = True, 0, 0
        self.feed(UNFINISHED.sub("", html))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and not self.silent:
            self.fresh = True
        if tag == "br" and not self.fresh:
            self.blocks[-1][0].append(" ")
        if tag in VOID:
            return
        if tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and self.open and self.open[-1][0] == tag:
            self.handle_endtag(tag)
        hint = self.open[-1][1] if self.open else 0
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        part = tag == "form" or bool(names and tag not in ("html", "body", *ARTICLE) and PARTS.search(names))
        if tag in BOILERPLATE:
            hint -= 1000
        elif tag == "header":
            hint -= 150 if hint > 0 else 1000
        elif tag in ARTICLE:
            hint += 250
        elif tag in HEADINGS:
            hint += 150 if tag == "h1" else 50
        element = self.open[-1][2] if self.open else 0
        if tag not in INLINE or part:
            self.elements.append(element)
            element = len(self.elements) - 1
        if part:
            self.parts[element] = names
        if tag in ARTICLE:
            self.articles.append(element)
        self.open.append((tag, hint, element))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and not self.silent:
            self.fresh = True
        if not any(x[0] == tag for x in self.open):
            return
        while self.open:
            closed = self.open.pop()[0]
            self.silent -= closed in SILENT
            self.links -= closed == "a"
            if closed == tag:
                break

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        if self.fresh or not self.blocks:
            if not data.strip():
                return
            _, hint, element = self.open[-1] if self.open else ("", 0, 0)
            self.blocks.append([[], 0, hint, element])
            self.fresh = False
        self.blocks[-1][0].append(data)
        self.blocks[-1][1] += len(data) * (self.links > 0)


    def around(self, element: int) -> Iterator[int]:
        """An element and all that it lies in."""
        while element >= 0:
            yield element
            element = self.elements[element]


def without_wrappers(page: Blocks, blocks: list[tuple[str, int, int, int]]) -> set[int]:
    """The elements named as parts around the article that don't hold the article themselves.

    Names like "has-sidebar" also stand on elements around the whole page. Such an
    element holds the main article element or, on pages without any, most of the long
    text without links.
    """
    held: Counter[int] = Counter()
    long_text: Counter[int] = Counter()
    total = 0
    for text, linked, hint, element in blocks:
        if 2 * linked < len(text) and hint > -500:
            size = len(text) if text.count(" ") >= 11 else 0
            total += size
            for e in page.around(element):
                held[e] += len(text)
                long_text[e] += size
    parts_above = lambda e: sum(x in page.parts for x in page.around(e))
    # Comments and teasers can be article elements too, but lie deeper in parts or are shorter.
    main = max((e for e in page.articles if held[e]), key=lambda e: (-parts_above(e), held[e]), default=-1)
    if main >= 0:
        return set(page.parts).difference(page.around(main))
    return {e for e, names in page.parts.items() if 2 * long_text[e] <= total or DISCUSSION.search(names)}


def evidence(text: str, linked: int, hint: int) -> int:
    """How much a block looks like article (above zero) or boilerplate (below)."""
    words = text.count(" ") + 1
    shape = 150 if words >= 12 else 20 if words >= 6 else -30
    return hint + shape + 40 * (text[-1] in ".!?:\"'”»…") - int(400 * min(1, linked / len(text)))


def minimum_cut(scores: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """For each node, whether it falls on the side of positive scores.

    scores link nodes to the source (positive) or the sink (negative); ties are
    undirected edges (node, node, capacity). Augments along shortest paths by levels.
    """
    n = len(scores)
    source, sink = n, n + 1
    heads: list[list[int]] = [[] for _ in range(n + 2)]
    to, room = [], []

    def edge(a: int, b: int, there: int, back: int) -> None:
        heads[a].append(len(to))
        heads[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for i, s in enumerate(scores):
        if s > 0:
            edge(source, i, s, 0)
        elif s < 0:
            edge(i, sink, -s, 0)
    for a, b, capacity in ties:
        edge(a, b, capacity, capacity)
    while True:
        level = [-1] * (n + 2)
        level[source], queue = 0, deque([source])
        while queue:
            a = queue.popleft()
            for e in heads[a]:
                if room[e] and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried, path, a = [0] * (n + 2), [], source
        while True:
            if a == sink:
                pushed = min(room[e] for e in path)
                for e in path:
                    room[e] -= pushed
                    room[e ^ 1] += pushed
                path, a = [], source
            if tried[a] < len(heads[a]):
                e = heads[a][tried[a]]
                if room[e] and level[to[e]] == level[a] + 1:
                    path.append(e)
                    a = to[e]
                else:
                    tried[a] += 1
            elif path:
                a = to[path.pop() ^ 1]
                tried[a] += 1
            else:
                break


def extract(html: str) -> str:
    """The article of a page, one line per block; empty if there is none."""
    page = Blocks(html)
    blocks = [(" ".join("".join(parts).split()), linked, hint, element) for parts, linked, hint, element in page.blocks]
    blocks = [b for b in blocks if b[0]]
    if page.parts:
        parts = without_wrappers(page, blocks)
        blocks = [(t, n, min(hint, 0) - NAMED if not parts.isdisjoint(page.around(e)) else hint, e) for t, n, hint, e in blocks]
    scores = [evidence(*b[:3]) for b in blocks]
    ties = [(i, i + 1, NEIGHBOURS) for i in range(len(blocks) - 1)]
    # Each element around a block is a node without evidence of its own.
    nodes: dict[int, int] = {}
    for i, block in enumerate(blocks):
        below, element = i, block[3]
        while element >= 0:
            known = element in nodes
            at = nodes.setdefault(element, len(blocks) + len(nodes))
            ties.append((below, at, SAME_ELEMENT))
            if known:
                break
            below, element = at, page.elements[element]
    kept = minimum_cut(scores + [0] * len(nodes), ties)
    return "\n".join(b[0] for b, good in zip(blocks, kept) if good)


def main_text(html: Column | str) -> Column:
    """The main text of a page's whole html; null and pages without an article give an empty text."""

    @F.arrow_udf("string")
    def article(column: pa.Array) -> pa.Array:
        return pa.array([extract(x.as_py() or "") for x in column], pa.string())

    return article(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for each row of pages (page_id, url, html)."""
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
