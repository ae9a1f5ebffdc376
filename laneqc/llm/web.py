"""The main text of web pages.

A page becomes a flat list of text blocks.  Each block has a word count and a
link density (the share of its words inside links), and those of the blocks
before and after it; a decision tree trained on a small table of labelled pages
tells main text from the rest.  Two more features say whether a block lies in
an element that holds an article, or in one that holds something else.

An element holds something else by its tag, or by a name in its class, id or
role.  Names also stand on wrappers of whole pages, and so do forms.  Such an
element is judged by its content: if it holds all running text of the page, or
most of it with the article itself, its name says nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from laneqc.llm.rows import add_columns

#: A comment, a tag with its attributes, or another declaration.  Whatever is not closed runs to the end of the page,
#: as in browsers, and no part is read twice, so the time a page takes grows with its length only.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(/?)([a-z][^\s/>]*+)((?>[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|))*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
#: Elements whose content is not markup, and others whose content is no text of the page.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in "script style textarea title iframe noscript xmp".split()}
HIDDEN = set("template svg select button object math audio video canvas".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that the next one of their kind ends.
REPEATED = {"li", "td", "th", "tr", "dd", "dt", "option"}
ARTICLE = {"article", "main"}
ASIDE = {"nav", "footer", "aside", "dialog", "menu"}
NAMES = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*+=\s*+(?:"([^"]*+)|'([^']*+)|([^\s"'>]++))""", re.IGNORECASE)
#: Names that mark an element as something other than the article, alone or as the last part of a name (``site-footer``).
COMMENTS = {"comment", "comments", "disqus", "replies"}
ASIDE_NAMES = COMMENTS | set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs complementary consent cookie cookies "
    "footer login menu modal nav navbar navigation newsletter notice pagination popup promo promoted related "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Last parts after which the first part counts (``comment-list``), and first parts that only describe (``has-sidebar``).
BOXES = set("area articles bar block body box buttons container content form inner item items left links list message "
            "outer panel posts right section slot stories text thread top unit wrap wrapper".split())
DESCRIBING = {"has", "is", "no", "not", "with", "without", "js", "hide", "show"}

#: Labelled pages, block by block: words, link density, inside an article element, inside an element for something else,
#: and whether the block is main text.
PAGES = [
    # Pages without any structure to go by: menus, then text with a heading and short paragraphs, then links.
    [(1, 1, 0, 0, 0), (2, 1, 0, 0, 0), (3, 1, 0, 0, 0), (7, 0, 0, 0, 1), (80, 0.02, 0, 0, 1), (45, 0, 0, 0, 1), (2, 0, 0, 0, 1),
     (60, 0.1, 0, 0, 1), (35, 0.3, 0, 0, 1), (5, 0, 0, 0, 1), (3, 1, 0, 0, 0), (2, 1, 0, 0, 0)],
    [(9, 1, 0, 0, 0), (14, 1, 0, 0, 0), (140, 0.02, 0, 0, 1), (8, 0, 0, 0, 1), (30, 0.8, 0, 0, 0), (12, 0.7, 0, 0, 0), (9, 1, 0, 0, 0)],
    [(90, 0, 0, 0, 1)], [(9, 0, 0, 0, 1)], [(5, 0, 0, 0, 1), (10, 0, 0, 0, 1)], [(70, 0, 0, 0, 1), (3, 0, 0, 0, 1)],
    [(2, 1, 0, 0, 0), (11, 0, 0, 0, 1), (2, 1, 0, 0, 0)], [(1, 1, 0, 0, 0), (25, 0.04, 0, 0, 1), (6, 0, 0, 0, 1)],
    [(2, 0, 0, 0, 1), (21, 0, 0, 0, 1), (9, 0, 0, 0, 1), (2, 1, 0, 0, 0)], [(1, 1, 0, 0, 0), (1, 0, 0, 0, 1), (50, 0, 0, 0, 1), (4, 0, 0, 0, 1)],
    [(2, 1, 0, 0, 0), (3, 0, 0, 0, 1), (12, 0.2, 0, 0, 1), (3, 0, 0, 0, 1), (33, 0, 0, 0, 1), (1, 0, 0, 0, 1), (3, 1, 0, 0, 0)],
    # Labels between links.
    [(2, 1, 0, 0, 0), (1, 0, 0, 0, 0), (3, 1, 0, 0, 0), (4, 0, 0, 0, 0), (2, 1, 0, 0, 0), (2, 0.5, 0, 0, 0), (1, 1, 0, 0, 0)],
    # Blocks of an article element, however short or linked, and of elements around it, however long.
    [(1, 1, 0, 1, 0), (2, 1, 0, 1, 0), (12, 0, 0, 1, 0), (6, 0, 1, 0, 1), (1, 0, 1, 0, 1), (40, 0.3, 1, 0, 1), (4, 1, 1, 0, 1),
     (2, 0.6, 1, 0, 1), (3, 1, 1, 0, 1), (2, 1, 1, 0, 1), (60, 0, 1, 0, 1), (30, 0, 1, 1, 0), (6, 0.5, 1, 1, 0), (2, 1, 1, 1, 0),
     (80, 0, 0, 1, 0), (100, 0, 1, 1, 0), (9, 0, 0, 1, 0)],
    [(2, 1, 0, 0, 0), (1, 0, 1, 0, 1), (3, 1, 0, 0, 0)], [(1, 1, 0, 0, 0), (1, 1, 1, 0, 1), (2, 1, 1, 0, 1), (1, 1, 0, 0, 0)],
    [(45, 0, 0, 1, 0), (20, 0, 0, 1, 0)], [(70, 0, 0, 0, 1), (10, 0, 0, 1, 0)],
]


def features(page: list[tuple]) -> list[list[float]]:
    """For each block ``(words, link density, in an article, in something else)``, these and those of its neighbours."""
    around = zip([(0, 0)] + page, page, page[1:] + [(0, 0)], strict=False)
    return [[*own[:2], *before[:2], *after[:2], *own[2:4]] for before, own, after in around]


@dataclass
class Tree:
    """A decision tree: a leaf has a label, other nodes a feature and a threshold."""

    label: bool
    feature: int = -1
    threshold: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    @classmethod
    def grow(cls, rows: np.ndarray, depth: int = 6) -> Tree:
        """Split ``rows`` (features, then the label) where the Gini impurity falls most."""
        labels = rows[:, -1]
        node = cls(bool(labels.mean() >= 0.5))
        if depth == 0 or labels.min() == labels.max():
            return node
        impurity = lambda y: len(y) * y.mean() * (1 - y.mean()) if len(y) else 0.0
        splits = []
        for feature in range(rows.shape[1] - 1):
            values = np.unique(rows[:, feature])
            for threshold in (values[1:] + values[:-1]) / 2:
                high = rows[:, feature] > threshold
                splits.append((impurity(labels[high]) + impurity(labels[~high]), feature, float(threshold)))
        if splits:
            _, node.feature, node.threshold = min(splits)
            high = rows[:, node.feature] > node.threshold
            node.low, node.high = cls.grow(rows[~high], depth - 1), cls.grow(rows[high], depth - 1)
        return node

    def decide(self, row: list[float]) -> bool:
        node = self
        while node.low is not None:
            node = node.high if row[node.feature] > node.threshold else node.low
        return node.label


@dataclass
class Aside:
    """An element that may hold something other than the article."""

    parent: int
    sure: bool  #: its tag says so, or it holds comments
    article: bool = False  #: it holds the article's element or the page's heading
    words: float = 0.0  #: running words in it, but for those of elements that surely hold something else


def aside_name(name: str) -> bool:
    parts = re.split("[-_]+", name.strip("-_"))
    return parts[0] not in DESCRIBING and (parts[-1] in ASIDE_NAMES or parts[0] in ASIDE_NAMES and parts[-1] in BOXES)


@dataclass
class Page:
    """The text blocks of a page, gathered while its markup is read."""

    blocks: list[tuple[str, int, float, bool, int]] = field(default_factory=list)
    asides: list[Aside] = field(default_factory=lambda: [Aside(0, True)])  #: the first one is the page itself
    open: list[tuple[str, bool, int, bool]] = field(default_factory=list)  #: tag, in an article, innermost aside, hidden
    tags: Counter = field(default_factory=Counter)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    link: int | None = None  #: number of open elements when the open link began

    def inside(self) -> tuple[bool, int, bool]:
        return self.open[-1][1:] if self.open else (False, 0, False)

    def add(self, text: str) -> None:
        if text and not self.inside()[2]:
            self.parts.append(text)
            if self.link is not None:
                self.linked += len(text.split())

    def close_block(self) -> None:
        if text := " ".join(unescape("".join(self.parts)).split()):
            words = text.count(" ") + 1
            article, aside, _ = self.inside()
            density = min(self.linked / words, 1.0)
            self.blocks.append((text, words, density, article, aside))
            self.asides[aside].words += words * (1 - density)
        self.parts.clear()
        self.linked = 0

    def pop(self) -> str:
        tag = self.open.pop()[0]
        self.tags[tag] -= 1
        if self.link is not None and len(self.open) < self.link:
            self.link = None
        return tag

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.close_block()
        if tag == "a":
            self.link = None
        if self.tags[tag]:
            # An end tag also ends what was left open inside its element.
            while self.pop() != tag:
                pass

    def start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self.close_block()
            if self.open and (self.open[-1][0] == "p" or self.open[-1][0] == tag and tag in REPEATED):
                self.pop()
        elif tag == "br":
            self.add(" ")
        article, aside, hidden = self.inside()
        if tag in EMPTY or hidden and attributes.endswith("/"):
            return
        found = " ".join(x for m in NAMES.findall(attributes) for x in m).lower().split() if "=" in attributes else []
        named = tag not in ("html", "body", *ARTICLE) and [x for x in found if aside_name(x)]
        comments = bool(named) and any(COMMENTS & set(re.split("[-_]+", x)) for x in named)
        if tag in ARTICLE or tag == "h1" or "main" in found:
            self.asides[aside].article = True
        if other := named or tag in ASIDE or tag == "form" or tag == "header" and not article:
            self.asides.append(Aside(aside, comments or tag in ASIDE))
            aside = len(self.asides) - 1
        if tag == "a" and "href" in attributes.lower():
            self.link = len(self.open)
        if tag not in INLINE or other or self.tags[tag]:
            self.open.append((tag, article or tag in ARTICLE or "main" in found and tag != "body", aside, hidden or tag in HIDDEN))
            self.tags[tag] += 1

    def judged(self) -> list[bool]:
        """For each of ``asides``, whether it or one around it holds something other than the article."""
        for one in reversed(self.asides[1:]):
            if not one.sure:
                self.asides[one.parent].words += one.words
                self.asides[one.parent].article |= one.article
        total, out = self.asides[0].words, [False]
        for one in self.asides[1:]:
            wraps = one.words > 0 and (one.words >= total or one.article and 2 * one.words >= total)
            out.append(out[one.parent] or one.sure or not wraps)
        return out


def blocks(html: str) -> list[tuple[str, int, float, int, int]]:
    """The text blocks of a page: text, words, link density, in an article element, in something else."""
    page, end = Page(), 0
    while match := MARKUP.search(html, end):
        page.add(html[end : match.start()])
        end = match.end()
        tag = (match[2] or "").lower()
        if tag and match[1]:
            page.end(tag)
        elif tag in RAW:
            close = RAW[tag].search(html, end)
            end = close.start() if close else len(html)
        elif tag:
            page.start(tag, match[3])
    page.add(html[end:])
    page.close_block()
    other = page.judged()
    return [(text, words, density, int(article), int(other[aside])) for text, words, density, article, aside in page.blocks]


def trained() -> Tree:
    """The tree that the labelled pages give."""
    return Tree.grow(np.array([[*row, own[4]] for page in PAGES for row, own in zip(features(page), page, strict=True)]))


def main_text(html: str, tree: Tree) -> str:
    """The blocks of a page that the tree takes for main text, joined by an empty line."""
    page = blocks(html)
    rows = features([own[1:] for own in page])
    return "\n\n".join(own[0] for own, row in zip(page, rows, strict=True) if tree.decide(row))


def extract_text(df: DataFrame, html_col: str = "html") -> DataFrame:
    """``df`` without its markup and with ``text``, the main text of each page, and ``n_chars``, its length.

    A null or empty page, or one without main text, has an empty text.
    """
    tree = trained()

    def compute(pages: pa.Array) -> list[pa.Array]:
        texts = [main_text(page.as_py() or "", tree) for page in pages]
        return [pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())]

    return add_columns(df, [html_col], compute, T.StructType().add("text", "string").add("n_chars", "long"), drop=(html_col,))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per crawled page: the main text and its length in characters."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"))
