"""Main text of web pages, by a decision tree over flat text blocks.

A page is read as a flat list of text blocks. Each block is described by its word count and
link density, by those of the blocks before and after it, and by its place: inside an
article element, inside a container that its tag or name marks as page furniture (menus,
footers, adverts, notices, forms, reader comments), or neither. A form around an article or
around nearly all words of the page is no furniture: some site builders put whole pages into
one. A decision tree trained on the small table in ``labelled_pages`` keeps the blocks of the
article.

White space inside a block becomes one space; kept blocks are joined by a line feed in page
order. Odd input: null or blank html gives an empty text; unclosed and stray tags are read
as browsers do; repeated rows each get their text; an empty table gives an empty result;
other columns of the input play no part.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolake.llm.labelled_pages import LABELLED_PAGES

#: Elements that start a block of their own.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td "
    "tfoot th thead tr ul".split())
#: Elements whose text is never shown as part of the page.
HIDDEN_TAGS = frozenset("script style noscript template title textarea select button svg iframe object audio video canvas".split())
#: An end tag missing from these controls is made up for at the next start of one of these blocks.
CONTROLS = frozenset("select button".split())
AFTER_CONTROLS = frozenset("article aside footer form h1 h2 h3 h4 h5 h6 header main nav ol p section table ul".split())
#: Elements that may lack an end tag: what ends them when it starts, and around which elements it doesn't.
_CELLS, _ROWS = "td th", "tbody tfoot thead"
ENDED_BY = {
    "p": (BLOCK_TAGS - frozenset("body caption head html legend optgroup option tbody td tfoot th thead tr".split()), frozenset("caption td th".split())),
    "li": (frozenset({"li"}), frozenset("menu ol ul".split())),
    **{tag: (frozenset({"dt", "dd"}), frozenset({"dl"})) for tag in ("dt", "dd")},
    **{tag: (frozenset({"option", "optgroup"}), frozenset()) for tag in ("option",)},
    **{tag: (frozenset(f"{_CELLS} tr {_ROWS}".split()), frozenset({"table"})) for tag in _CELLS.split()},
    "tr": (frozenset(f"tr {_ROWS}".split()), frozenset({"table"})),
    **{tag: (frozenset(_ROWS.split()), frozenset({"table"})) for tag in _ROWS.split()},
}
#: The same by the element that starts.
ENDS = {tag: {open_tag: around for open_tag, (by, around) in ENDED_BY.items() if tag in by} for tag in BLOCK_TAGS}
#: Elements that never hold an article, whatever lies inside them; forms are an exception where they hold the page.
FURNITURE_TAGS = frozenset("nav aside footer form menu dialog search".split())
#: Words in the class or id of containers that hold page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie cookies copyright disclaimer footer gdpr "
    "login masthead menu modal nav navbar navigation newsletter notice notices overlay pager pagination popup promo promotion related "
    "share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split())
#: The same for remarks of readers; an article element inside them is one remark.
REMARK_NAMES = frozenset("comment comments commentlist disqus discussion replies reply respond".split())
ARTICLE_NAMES = frozenset("article entry post story".split())
#: Names such as "with-sidebar" tell what stands beside a container, not what it is.
BESIDE = re.compile(r"(?i)\b(?:with|without|has|no)[-_]\w+")

#: Share of a page's words from which a form holds the page.
WHOLE_PAGE = 0.9

ARTICLE, OPEN, FURNITURE, CLOSED = range(4)
#: Letters of scripts that put no spaces between words: Thai to Khmer, kana and Chinese characters. Each counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff]")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
FEATURES = ["place", "words", "links", "words_before", "links_before", "words_after", "links_after"]


class Block(NamedTuple):
    """A text block: its text, word count, share of linked words and place."""

    text: str
    words: int
    links: float
    place: int


def count_words(text: str) -> int:
    """Words between spaces, or letters where a script has no spaces."""
    return len(text.split()) + (0 if text.isascii() else len(UNSPACED.findall(text)))


class _BlockReader(HTMLParser):
    def __init__(self, page_forms: frozenset[int] = frozenset()):
        """``page_forms``: numbers of the forms, in page order, that hold the page."""
        super().__init__(convert_charrefs=True)
        self.page_forms = page_forms
        self.blocks: list[Block] = []
        # Open elements with their place and the number of the outermost form around them.
        self.open: list[tuple[str, int, int | None]] = []
        self.open_tags: Counter[str] = Counter()
        self.form: int | None = None
        self.forms = 0
        self.form_words: Counter[int] = Counter()
        self.article_forms: set[int] = set()
        self.place, self.hidden, self.linked = OPEN, "", False
        self.parts: list[str] = []
        self.link_parts: list[str] = []

    def end_block(self):
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                words = count_words(text)
                if self.form is not None:
                    self.form_words[self.form] += words
                linked = count_words(" ".join(self.link_parts))
                self.blocks.append(Block(text, words, min(1.0, linked / words), min(self.place, FURNITURE)))
            self.parts, self.link_parts = [], []

    def handle_starttag(self, tag, attrs):
        if self.hidden in CONTROLS and tag in AFTER_CONTROLS:
            self.hidden = ""
        if self.hidden:
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            self.linked = False
            for open_tag, around in ENDS[tag].items():
                if self.open_tags[open_tag]:
                    self.end_element(open_tag, around)
            if tag == "form":
                if self.form is None:
                    self.form = self.forms
                self.forms += 1
            elif tag in ("article", "main") and self.form is not None:
                self.article_forms.add(self.form)
            if tag != "form" or self.forms - 1 not in self.page_forms:
                self.place = self.place_of(tag, attrs)
            if tag != "hr":
                self.open.append((tag, self.place, self.form))
                self.open_tags[tag] += 1
        elif tag in HIDDEN_TAGS:
            self.hidden = tag
        elif tag == "a":
            self.linked = True
        elif tag == "br":
            self.parts.append(" ")

    def handle_startendtag(self, tag, attrs):
        # A slash at the end closes no HTML element but those that are empty anyway.
        if tag != "svg":
            self.handle_starttag(tag, attrs)

    def place_of(self, tag, attrs) -> int:
        if self.place == CLOSED or tag in FURNITURE_TAGS:
            return CLOSED
        names = set()
        if attrs and tag not in ("html", "body"):
            names = {w.lower() for k, v in attrs if v and k in ("class", "id", "role") for w in NAME_WORD.findall(BESIDE.sub("", v))}
        if names & REMARK_NAMES:
            return CLOSED
        if "content" in names and names & ARTICLE_NAMES:
            return ARTICLE
        if names & FURNITURE_NAMES:
            return FURNITURE
        if tag in ("article", "main") or names & ARTICLE_NAMES:
            return ARTICLE
        return FURNITURE if (tag == "header" or "header" in names) and self.place != ARTICLE else self.place

    def handle_endtag(self, tag):
        if self.hidden:
            if tag == self.hidden:
                self.hidden = ""
        elif tag == "a":
            self.linked = False
        elif tag in BLOCK_TAGS:
            self.end_block()
            if self.open_tags[tag]:
                self.end_element(tag)

    def end_element(self, tag, around=frozenset()):
        """End the innermost open ``tag`` and all inside it, unless one of ``around`` stands between."""
        at = len(self.open) - 1
        while self.open[at][0] != tag:
            if self.open[at][0] in around or not at:
                return
            at -= 1
        self.open_tags.subtract(name for name, *_ in self.open[at:])
        del self.open[at:]
        self.place, self.form = self.open[-1][1:] if self.open else (OPEN, None)

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)
            if self.linked:
                self.link_parts.append(data)


def _read(html: str, page_forms: frozenset[int] = frozenset()) -> _BlockReader:
    reader = _BlockReader(page_forms)
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order."""
    reader = _read(html or "")
    enough = WHOLE_PAGE * sum(b.words for b in reader.blocks)
    page_forms = reader.article_forms | {form for form, words in reader.form_words.items() if words >= enough}
    return _read(html, frozenset(page_forms)).blocks if page_forms else reader.blocks


def block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """The numbers named in ``FEATURES`` for each block of a page."""
    own = [(float(b.words), b.links) for b in blocks]
    edge = [(0.0, 0.0)]
    return [(float(b.place), *me, *before, *after) for b, me, before, after in zip(blocks, own, edge + own, own[1:] + edge)]


class Split(NamedTuple):
    """A node of the tree: goes on with ``low`` where the feature is at most ``limit``, else with ``high``."""

    feature: int
    limit: float
    low: Split | bool
    high: Split | bool


def fit(spark: SparkSession, labelled_pages: list[str] = LABELLED_PAGES) -> Split | bool:
    """Train the tree on pages whose article blocks start with ``+``."""
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.functions import array_to_vector

    rows = []
    for page in labelled_pages:
        blocks = page_blocks(page)
        rows += [(float(b.text.startswith("+")), list(f)) for b, f in zip(blocks, block_features(blocks))]
    table = spark.createDataFrame(rows, "label double, features array<double>").coalesce(1)
    tree = DecisionTreeClassifier(maxDepth=6, seed=1).fit(table.withColumn("features", array_to_vector("features")))
    return _read_tree(iter(tree.toDebugString.splitlines()[1:]))


def _read_tree(lines) -> Split | bool:
    line = next(lines)
    if "Predict" in line:
        return float(line.split(":")[1]) > 0.5
    feature, limit = re.search(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _read_tree(lines)
    next(lines)
    return Split(int(feature), float(limit), low, _read_tree(lines))


def is_article(features: tuple[float, ...], tree: Split | bool) -> bool:
    """The tree's verdict on one block."""
    while isinstance(tree, tuple):
        tree = tree.low if features[tree.feature] <= tree.limit else tree.high
    return tree


def article_text(html: str | None, tree: Split | bool) -> str:
    """The kept blocks of one page, joined by line feeds."""
    blocks = page_blocks(html)
    return "\n".join(b.text for b, f in zip(blocks, block_features(blocks)) if is_article(f, tree))


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``text_col``, in place of the html."""
    tree = fit(pages.sparkSession)

    @F.pandas_udf("string")
    def text_of(html: pd.Series) -> pd.Series:
        return pd.Series([article_text(h, tree) for h in html], dtype=object)

    others = [F.col(c) for c in pages.columns if c not in (html_col, text_col)]
    return pages.select(*others, text_of(F.col(html_col)).alias(text_col))
