"""Main text of web pages from flat text blocks and a decision tree.

A page becomes a flat list of text blocks in page order. Each block is described
by its word count and link density, those of its neighbours, and what encloses
it. A decision tree trained on a small labelled table (``BLOCKS``) keeps the
article's blocks and leaves menus, notices, adverts and the like.

Class names that sound like side text also stand on wrappers of the whole page or
article. So such a name counts less the more of the page's words its element holds,
and less again if the page's heading is among them. What encloses the page's main
part is never side text.

A null or empty page, and a page without article blocks, gives an empty text.
Scripts, styles and comments never become blocks; broken markup is read as a
browser would, and text outside any element is a block like others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf

INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong"
    " sub sup time tt u var wbr br img".split()
)
UNSHOWN = {"script", "style", "noscript", "template", "head", "svg", "iframe", "object"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SIDE_ELEMENTS = {"nav", "footer", "aside", "button", "select", "dialog", "menu"}
SIDE_WORDS = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banners?|cookies?|consent|notices?|nav\w*|menus?|breadcrumbs?|sidebars?|widgets?"
    r"|footer|masthead|comments?|replies|respond|disqus|share|sharing|social|related|newsletter|subscribe|popup|modal"
)
# Words that may stand beside those without changing what the element is: site-footer, related-posts, comment-list.
PLAIN_WORDS = set(
    "site page global main primary secondary top bottom left right inner outer header article articles post posts entry"
    " entries story stories user reader list lists item items box block area container wrapper wrap section group panel"
    " bar row column links link buttons button icons icon form signup media js".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLE_ELEMENTS = {"article", "main"}

FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "in_article", "in_side"]
HEADING_SHARE = 0.6  # share of the page's words that the page's heading stands for
# Labelled blocks: the features in the order above, then 1 for article text and 0 for the rest.
BLOCKS = [
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 1, 0),
    (2, 1.0, 1, 1.0, 3, 1.0, 0, 1, 0),
    (4, 1.0, 2, 1.0, 12, 0.0, 0, 1, 0),
    (12, 0.0, 4, 1.0, 9, 0.0, 0, 1, 0),
    (45, 0.0, 2, 1.0, 60, 0.0, 0, 1, 0),
    (80, 0.1, 30, 0.0, 0, 0.0, 0, 1, 0),
    (6, 0.0, 90, 0.0, 40, 0.0, 1, 1, 0),
    (35, 0.0, 120, 0.0, 22, 0.0, 1, 1, 0),
    (3, 1.0, 50, 0.0, 4, 1.0, 1, 1, 0),
    (9, 0.0, 12, 0.0, 70, 0.0, 1, 0, 1),
    (1, 0.0, 60, 0.0, 55, 0.0, 1, 0, 1),
    (2, 0.0, 1, 0.0, 3, 0.0, 1, 0, 1),
    (110, 0.0, 9, 0.0, 80, 0.1, 1, 0, 1),
    (75, 0.2, 110, 0.0, 14, 0.0, 1, 0, 1),
    (14, 0.5, 75, 0.1, 8, 0.2, 1, 0, 1),
    (3, 1.0, 40, 0.0, 65, 0.0, 1, 0, 1),
    # Lists of links within an article.
    (4, 1.0, 50, 0.0, 3, 1.0, 1, 0, 1),
    (3, 1.0, 4, 1.0, 6, 1.0, 1, 0, 1),
    (6, 1.0, 3, 1.0, 2, 1.0, 1, 0, 1),
    (2, 1.0, 6, 1.0, 45, 0.0, 1, 0, 1),
    (5, 1.0, 7, 1.0, 0, 0.0, 1, 0, 1),
    (90, 0.0, 8, 0.0, 70, 0.1, 0, 0, 1),
    (60, 0.1, 90, 0.0, 45, 0.0, 0, 0, 1),
    (25, 0.0, 60, 0.0, 75, 0.0, 0, 0, 1),
    (30, 0.2, 45, 0.0, 5, 0.0, 0, 0, 1),
    (8, 0.0, 4, 1.0, 90, 0.0, 0, 0, 1),
    (5, 0.0, 50, 0.0, 60, 0.0, 0, 0, 1),
    (2, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0),
    (1, 1.0, 3, 1.0, 8, 0.0, 0, 0, 0),
    (5, 0.8, 2, 1.0, 4, 1.0, 0, 0, 0),
    (12, 0.9, 6, 1.0, 9, 0.8, 0, 0, 0),
    (3, 1.0, 80, 0.0, 2, 1.0, 0, 0, 0),
    # Wrappers with a side name, then side text with one.
    (40, 0.0, 3, 1.0, 55, 0.0, 0, 0.0, 1),
    (7, 0.0, 3, 1.0, 40, 0.0, 0, 0.05, 1),
    (65, 0.1, 40, 0.0, 30, 0.0, 0, 0.1, 1),
    (70, 0.0, 8, 0.0, 45, 0.0, 1, 0.1, 1),
    (12, 0.0, 50, 0.0, 60, 0.1, 1, 0.15, 1),
    (50, 0.0, 70, 0.0, 3, 1.0, 0, 0.15, 1),
    (2, 1.0, 1, 1.0, 3, 1.0, 0, 0.05, 0),
    (4, 1.0, 60, 0.0, 2, 1.0, 0, 0.1, 0),
    (4, 0.0, 0, 0.0, 2, 1.0, 0, 0.35, 0),
    (45, 0.0, 60, 0.0, 35, 0.0, 0, 0.35, 0),
    (30, 0.0, 45, 0.0, 50, 0.0, 1, 0.4, 0),
    (80, 0.1, 30, 0.0, 0, 0.0, 0, 0.7, 0),
    (7, 0.0, 90, 0.0, 40, 0.0, 1, 0.9, 0),
]


def is_side_name(name: str) -> bool:
    """Whether a class, id or role says as a whole that its element is side text.

    ``site-footer`` and ``relatedPosts`` do; ``has-sidebar``, ``comments-open``
    and ``share-price`` do not, as their other words change what they mean.
    """
    words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)
    side = [bool(SIDE_WORDS.fullmatch(word.lower())) for word in words]
    return any(side) and all(s or word.lower() in PLAIN_WORDS for s, word in zip(side, words, strict=True))


@dataclass(eq=False, slots=True)
class Element:
    """An open or closed element, and what the page says about it so far."""

    tag: str
    side: bool  # menus, footers and the like by their element
    named: bool  # side text by its class, id or role, or a form
    words: int = 0
    heading: bool = False


class BlockParser(HTMLParser):
    """Collects ``[text, words, words inside links, enclosing elements]`` for each block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = []
        self.words = 0
        self._open: list[Element] = []
        self._headed = False
        self._parts: list[tuple[Element, list[Element]]] = []  # outermost articles, with what encloses them
        self._text: list[str] = []
        self._linked: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._close("head")
        if tag not in INLINE:
            self._end_block()
        if tag == "br":
            self._text.append(" ")
        if tag not in VOID:
            # Page generators make a heading's id from its text, which may be any word.
            telling = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
            names = [name for k, v in attrs if k in telling for name in (v or "").split()]
            inside = any(e.tag in ARTICLE_ELEMENTS for e in self._open)
            side = tag in SIDE_ELEMENTS or (not inside and tag == "header")
            headed = not inside and any(name.lower() == "header" for name in names)
            named = tag == "form" or headed or any(map(is_side_name, names))
            element = Element(tag, side, named and tag not in ARTICLE_ELEMENTS | {"html", "body"})
            if tag == "p":
                self._close("p", within={"div", "article", "section", "li", "td", "blockquote", "aside", "footer", "nav"})
            if tag in ARTICLE_ELEMENTS and not inside:
                self._parts.append((element, list(self._open)))
            self._open.append(element)
            if tag == "h1" and not self._headed:
                self._headed = True
                for e in self._open:
                    e.heading = True

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._close(tag)

    def _close(self, tag: str, within: set[str] = frozenset()) -> None:
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at].tag == tag:
                del self._open[at:]
                return
            if self._open[at].tag in within:
                return

    def handle_data(self, data: str) -> None:
        if any(e.tag in UNSHOWN for e in self._open):
            return
        self._text.append(data)
        if any(e.tag == "a" for e in self._open):
            self._linked.append(data)

    def _end_block(self) -> None:
        words = "".join(self._text).split()
        if words:
            linked = len(" ".join(self._linked).split())
            self.blocks.append([" ".join(words), len(words), linked, list(self._open)])
            self.words += len(words)
            for element in self._open:
                element.words += len(words)
        self._text, self._linked = [], []

    def finish(self) -> list[list]:
        self.close()
        self._end_block()
        for part, around in self._parts:
            if part.tag == "main" or part.heading or 2 * part.words > self.words:
                for element in around:
                    element.side = element.named = False
        return self.blocks


def page_blocks(html: str | None) -> list[dict]:
    """A page's text blocks with the features of ``FEATURES``."""
    parser = BlockParser()
    parser.feed(html or "")
    blocks = parser.finish()
    outside = ["", 0, 0, []]

    def density(block: list) -> float:
        return block[2] / block[1] if block[1] else 0.0

    def in_side(block: list) -> float:
        """1 in side elements, 0 outside; for side names, the part of the page that the innermost such element leaves out."""
        if any(e.side for e in block[3]):
            return 1.0
        innermost = next((e for e in reversed(block[3]) if e.named), None)
        held = innermost.words / parser.words + HEADING_SHARE * innermost.heading if innermost else 1.0
        return max(0.0, 1 - held)

    return [
        {
            "text": now[0],
            "words": now[1],
            "links": density(now),
            "words_before": before[1],
            "links_before": density(before),
            "words_after": after[1],
            "links_after": density(after),
            "in_article": int(any(e.tag in ARTICLE_ELEMENTS for e in now[3])),
            "in_side": in_side(now),
        }
        for before, now, after in zip([outside, *blocks], blocks, [*blocks[1:], outside])
    ]


BLOCK_TYPE = "array<struct<text: string, " + ", ".join(f"{name}: double" for name in FEATURES) + ">>"


def blocks_of(html: Column) -> Column:
    """``page_blocks`` as a column."""

    @pandas_udf(BLOCK_TYPE)
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([page_blocks(page) for page in pages], dtype=object)

    return parse(html)


def train_tree(spark: SparkSession):
    """The root node of a decision tree fitted to the labelled blocks."""
    rows = [(Vectors.dense(row[:-1]), float(row[-1])) for row in BLOCKS]
    data = spark.createDataFrame(rows, ["features", "label"])
    return DecisionTreeClassifier(maxDepth=4, minInstancesPerNode=2, seed=1).fit(data)._java_obj.rootNode()


def is_article(node, block: Column) -> Column:
    """The tree below ``node`` as a condition on a block."""
    if node.subtreeDepth() == 0:
        return F.lit(node.prediction() == 1.0)
    split = node.split()
    return F.when(
        block[FEATURES[split.featureIndex()]] <= split.threshold(), is_article(node.leftChild(), block)
    ).otherwise(is_article(node.rightChild(), block))


def extract_text(df: DataFrame, html_col: str, out: str = "text") -> DataFrame:
    """``df`` with the main text of each page: its article blocks, joined by line breaks. ``out`` replaces a column of that name."""
    tree = train_tree(df.sparkSession)
    kept = F.filter(blocks_of(F.col(html_col)), lambda block: is_article(tree, block))
    return df.withColumn(out, F.array_join(F.transform(kept, lambda block: block["text"]), "\n"))
