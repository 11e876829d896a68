"""HTML extraction: the main text of a page, from flat text blocks and a decision tree.

A page is read into text blocks, without a tree of its elements: every tag that
breaks lines ends a block. A block is described by its words and the share of
them inside links, those of the blocks before and after it, and what kinds of
elements enclose it. What an article element holds is main text, except for adverts,
menus and the like. Elsewhere a decision tree, trained on the small labelled table
below, keeps the blocks of the article. Character references are decoded, and white
space inside a block becomes one space.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What the tree sees of a block. Kinds of enclosing elements are 0 or 1.
FEATURES = ("words", "link_share", "words_before", "link_share_before",
            "words_after", "link_share_after", "in_article", "in_chrome")

# Blocks of typical pages: the features above, then 1 for main text.
LABELLED_BLOCKS = (
    # headline and paragraphs of an article element, of any length
    (8, 0.0, 9, 0.0, 8, 0.0, 1, 0, 1), (1, 0.0, 40, 0.0, 35, 0.0, 1, 0, 1),
    (60, 0.0, 2, 0.0, 80, 0.1, 1, 0, 1), (45, 0.1, 60, 0.0, 3, 0.0, 1, 0, 1),
    (3, 0.0, 1, 1.0, 12, 0.0, 1, 0, 1), (2, 1.0, 30, 0.0, 25, 0.0, 1, 0, 1),
    (120, 0.0, 7, 0.0, 4, 0.3, 1, 0, 1), (5, 0.0, 5, 0.0, 5, 0.0, 1, 0, 1),
    (1, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1), (12, 0.5, 4, 1.0, 9, 0.0, 1, 0, 1),
    # adverts, comments, forms and notices inside an article element
    (9, 0.0, 50, 0.0, 44, 0.0, 1, 1, 0), (30, 0.0, 25, 0.0, 28, 0.0, 1, 1, 0),
    (2, 1.0, 60, 0.0, 2, 1.0, 1, 1, 0), (70, 0.0, 3, 0.0, 1, 0.0, 1, 1, 0),
    (1, 0.0, 1, 0.0, 55, 0.0, 1, 1, 0), (15, 0.2, 80, 0.0, 20, 0.0, 1, 1, 0),
    # menus, headers, footers, sidebars, adverts and notices around it
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (3, 1.0, 0, 0.0, 2, 1.0, 0, 1, 0),
    (9, 0.0, 1, 1.0, 10, 0.0, 0, 1, 0), (12, 0.1, 50, 0.0, 0, 0.0, 0, 1, 0),
    (40, 0.0, 3, 1.0, 25, 0.0, 0, 1, 0), (90, 0.0, 70, 0.0, 60, 0.0, 0, 1, 0),
    (6, 0.5, 4, 1.0, 5, 1.0, 0, 1, 0), (25, 0.0, 2, 0.0, 35, 0.0, 0, 1, 0),
    # pages without an article element: paragraphs and what is near them
    (50, 0.0, 6, 0.0, 60, 0.0, 0, 0, 1), (80, 0.1, 40, 0.0, 3, 1.0, 0, 0, 1),
    (25, 0.0, 2, 1.0, 70, 0.0, 0, 0, 1), (12, 0.0, 55, 0.0, 48, 0.1, 0, 0, 1),
    (6, 0.0, 1, 1.0, 50, 0.0, 0, 0, 1), (4, 0.0, 60, 0.0, 30, 0.0, 0, 0, 1),
    (2, 0.0, 35, 0.0, 40, 0.0, 0, 0, 1), (5, 0.0, 30, 0.0, 2, 1.0, 0, 0, 1),
    (18, 0.2, 15, 0.0, 20, 0.0, 0, 0, 1), (11, 0.0, 10, 0.0, 12, 0.0, 0, 0, 1),
    (14, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (3, 0.0, 0, 0.0, 16, 0.0, 0, 0, 1),
    (1, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0), (4, 1.0, 3, 1.0, 30, 0.0, 0, 0, 0),
    (7, 0.9, 45, 0.0, 5, 1.0, 0, 0, 0), (20, 0.8, 25, 0.7, 18, 0.9, 0, 0, 0),
    (2, 0.0, 1, 1.0, 1, 1.0, 0, 0, 0), (3, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0),
    (10, 1.0, 60, 0.0, 50, 0.0, 0, 0, 0), (3, 0.7, 2, 0.6, 2, 1.0, 0, 0, 0),
)

# Elements that are part of a line of text; all others end the block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label "
                   "mark nobr q ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements whose text is not shown as such.
HIDDEN = frozenset("head iframe noframes noscript object script style svg template title".split())
# Elements around an article, and forms.
CHROME = frozenset("aside button dialog footer form menu nav select textarea".split())
ARTICLE = frozenset(("article", "main"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id and role attributes that mark what isn't the article.
_CHROME_NAMES = re.compile(
    r"(?<![a-z])(ad|ads|adverts?|advertisements?|advertising|adsense|banner|breadcrumbs?|comments?|"
    r"commentlist|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notices?|notification|pagination|popup|promo|promoted|"
    r"recommended|related|replies|respond|share|sharing|sidebar|signup|site-header|social|sponsor|"
    r"sponsored|subscribe|subscription|toolbar|widgets?)(?![a-z])")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
# The tokenizer stops at sections of other kinds, which are comments in HTML.
_UNKNOWN_SECTION = re.compile(r"<!\[(?!(?:cdata|if|else|endif)(?![-_.a-z0-9]))", re.IGNORECASE)


class _Blocks(HTMLParser):
    """Collects a page's text blocks as (text, words, words in links, in_article, in_chrome)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, bool]] = []
        self.depth = {"hidden": 0, "article": 0, "chrome": 0, "a": 0}
        self.found: list[tuple[str, int, int, int, int]] = []
        self.parts: list[str] = []
        self.linked: list[str] = []

    def _end_block(self) -> None:
        if self.parts:
            words = "".join(self.parts).split()
            if words:
                self.found.append((" ".join(words), len(words), len("".join(self.linked).split()),
                                   int(self.depth["article"] > 0), int(self.depth["chrome"] > 0)))
            self.parts, self.linked = [], []

    def _count(self, entry: tuple[str, bool, bool, bool], by: int) -> None:
        for name, holds in zip(("hidden", "article", "chrome"), entry[1:]):
            self.depth[name] += by * holds
        self.depth["a"] += by * (entry[0] == "a")

    def handle_starttag(self, tag, attrs):
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")) if attrs else ""
        chrome = (tag in CHROME or tag == "header" and not self.depth["article"]
                  or bool(names) and tag not in ("html", "body")
                  and bool(_CHROME_NAMES.search(_CAMEL.sub("-", names).lower())))
        if tag not in INLINE or chrome:
            self._end_block()
        if tag in VOID:
            return
        if tag in ("p", "li") and self.open and self.open[-1][0] == tag:
            self._count(self.open.pop(), -1)
        entry = (tag, tag in HIDDEN, tag in ARTICLE, chrome)
        self.open.append(entry)
        self._count(entry, 1)

    def handle_endtag(self, tag):
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        closed = self.open[at:] if at is not None else []
        if tag not in INLINE or any(entry[3] for entry in closed):
            self._end_block()
        if at is None or tag in INLINE and any(e[0] not in INLINE for e in closed):
            return
        for entry in closed:
            self._count(entry, -1)
        del self.open[at:]

    def handle_data(self, data):
        if not self.depth["hidden"]:
            self.parts.append(data)
            if self.depth["a"]:
                self.linked.append(data + " ")


def text_blocks(html: str | None) -> list[tuple]:
    """A page's blocks in order: the text, then the values of ``FEATURES``.

    On a page with an article element, all blocks outside it count as chrome.
    """
    parser = _Blocks()
    parser.feed(_UNKNOWN_SECTION.sub("<! [", html or ""))
    parser.close()
    parser._end_block()
    found = parser.found
    if any(article and not chrome for _, _, _, article, chrome in found):
        found = [(*block[:4], int(block[4] or not block[3])) for block in found]
    shares = [(0, 0.0), *((n, min(1.0, linked / n)) for _, n, linked, _, _ in found), (0, 0.0)]
    return [(text, *map(float, (*shares[i + 1], *shares[i], *shares[i + 2], article, chrome)))
            for i, (text, _, _, article, chrome) in enumerate(found)]


def train_tree(spark: SparkSession, labelled: tuple = LABELLED_BLOCKS, depth: int = 6):
    """A function from a block (a struct of ``FEATURES``) to whether it is main text."""
    table = spark.createDataFrame([tuple(map(float, row)) for row in labelled], [*FEATURES, "main"])
    inputs = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = DecisionTreeClassifier(labelCol="main", maxDepth=depth, maxBins=64, seed=1).fit(
        inputs.transform(table.coalesce(1)))
    root = model._call_java("rootNode")

    def column(node, block: Column) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(node.prediction() == 1.0)
        split = node.split()
        return F.when(block[FEATURES[split.featureIndex()]] <= split.threshold(),
                      column(node.leftChild(), block)).otherwise(column(node.rightChild(), block))

    return lambda block: column(root, block)


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")
                      ) -> DataFrame:
    """The columns ``keep``, ``text`` and ``n_chars`` for every row of ``pages``.

    A null or empty page, and one without main text, has an empty text. A page
    that ends early is read as far as it goes. Repeated rows give repeated results.
    """
    fields = ", ".join(f"{name}: double" for name in FEATURES)
    kind = f"array<struct<text: string, {fields}>>"

    @F.pandas_udf(kind)
    def blocks(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in pages:
            yield html.map(lambda page: [dict(zip(("text", *FEATURES), b)) for b in text_blocks(page)]
                           if page else [])

    is_main = train_tree(pages.sparkSession)
    found = pages.select(*keep, blocks(F.col(html_col)).alias("blocks"))
    main = F.filter("blocks", lambda b: ((b["in_article"] == 1) & (b["in_chrome"] == 0)) | is_main(b))
    text = F.array_join(F.transform(main, lambda b: b["text"]), " ")
    return found.select(*keep, text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, root, "pages"))
