"""Main-text extraction from HTML by a decision tree over flat text blocks.

A page is cut into blocks at block-level tags. Each block is described by its
word count and link density, those of its neighbours, and whether it stands in
a part of the page that is named as page furniture or as article. A small
decision tree, grown from the labelled blocks below, tells article text from
the rest. Extraction is per page, so it needs no shuffle.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lapwise.llm.common import table

FEATURES = ("words", "links", "previous_words", "previous_links", "next_words", "next_links", "furniture",
            "article", "heading")

#: Labelled blocks: the nine features in order, then 1 for article text or 0 for the rest.
LABELLED_BLOCKS = """
1 1.0 0 0.0 1 1.0 1 0 0 0
1 1.0 1 1.0 1 1.0 1 0 0 0
2 1.0 1 1.0 7 0.0 1 0 0 0
7 0.0 2 1.0 9 0.0 1 0 0 0
25 0.0 1 1.0 10 0.0 1 0 0 0
60 0.0 5 0.0 12 0.0 1 0 0 0
14 0.0 80 0.0 0 0.0 1 0 0 0
45 0.1 90 0.0 30 0.0 1 0 0 0
8 0.0 40 0.0 50 0.0 1 1 0 0
35 0.0 70 0.0 20 0.0 1 1 0 0
3 1.0 60 0.0 3 1.0 1 1 0 0
120 0.0 60 0.0 90 0.0 1 1 0 0
90 0.0 10 0.0 4 0.0 1 0 0 0
70 0.0 60 0.0 3 1.0 1 1 0 0
55 0.0 3 0.0 8 0.0 1 0 0 0
150 0.0 80 0.0 0 0.0 1 1 0 0
48 0.2 6 0.0 2 0.0 1 1 0 0
65 0.0 12 0.0 70 0.0 1 0 0 0
200 0.0 5 0.0 10 0.0 1 1 0 0
50 0.0 30 0.0 5 0.0 1 0 0 0
80 0.1 4 1.0 1 1.0 1 0 0 0
6 0.0 90 0.0 120 0.0 1 1 1 0
2 0.0 0 0.0 3 0.0 0 1 1 1
3 0.0 6 0.0 2 0.0 0 1 1 1
5 0.0 3 1.0 8 0.0 0 1 0 1
2 0.0 2 0.0 2 0.0 0 1 0 1
2 0.0 3 0.0 6 0.0 0 1 0 1
7 0.0 2 0.0 3 0.0 0 1 0 1
4 0.2 3 0.0 5 0.0 0 1 0 1
1 0.0 1 0.0 1 0.0 0 1 0 1
9 0.0 60 0.0 4 0.0 0 1 0 1
3 0.0 50 0.0 2 1.0 0 1 0 1
8 0.4 4 0.0 3 0.0 0 1 0 1
6 0.0 0 0.0 0 0.0 0 1 0 1
4 0.0 2 1.0 30 0.0 1 0 1 0
9 0.0 7 0.0 60 0.0 0 1 1 1
2 0.0 1 1.0 3 0.0 0 1 1 1
3 0.0 80 0.0 90 0.0 0 1 1 1
60 0.0 9 0.0 80 0.0 0 1 0 1
80 0.1 60 0.0 1 0.0 0 1 0 1
1 0.0 80 0.0 70 0.0 0 1 0 1
1 0.0 9 0.0 12 0.0 0 1 0 1
3 0.0 1 0.0 2 0.0 0 1 0 1
12 0.3 40 0.0 30 0.0 0 1 0 1
5 0.0 4 0.0 12 1.0 0 1 0 1
150 0.0 70 0.0 14 0.0 0 1 0 1
2 0.0 30 0.0 14 0.0 0 1 0 1
6 0.5 50 0.0 50 0.0 0 1 0 1
20 0.4 50 0.1 50 0.0 0 1 0 1
4 1.0 60 0.0 5 1.0 0 1 0 1
6 1.0 5 1.0 4 1.0 0 1 0 1
3 1.0 4 1.0 12 0.0 0 1 0 1
2 1.0 9 0.0 40 0.0 0 1 0 1
5 1.0 0 0.0 8 0.0 0 1 0 1
1 1.0 0 0.0 1 1.0 0 0 0 0
2 1.0 1 1.0 2 1.0 0 0 0 0
3 1.0 2 1.0 9 0.0 0 0 0 0
12 0.9 3 1.0 4 0.8 0 0 0 0
3 0.7 0 0.0 60 0.0 0 0 0 0
5 0.6 3 0.0 40 0.0 0 0 0 0
2 1.0 0 0.0 50 0.0 0 0 0 0
30 0.8 12 0.9 10 0.9 0 0 0 0
5 0.0 2 1.0 3 1.0 0 0 0 0
4 0.0 3 1.0 4 0.0 0 0 0 0
6 0.0 4 0.0 3 1.0 0 0 0 0
5 0.0 60 0.0 0 0.0 0 0 0 0
7 0.2 50 0.0 0 0.0 0 0 0 0
5 0.0 5 0.0 0 0.0 0 0 0 1
9 0.0 8 0.0 0 0.0 0 0 0 1
4 0.0 12 0.0 0 0.0 0 0 0 1
3 0.0 2 0.0 4 0.0 0 0 0 1
4 0.0 0 0.0 5 0.0 0 0 0 1
1 0.0 0 0.0 0 0.0 0 0 0 1
3 0.0 0 0.0 0 0.0 0 0 0 1
8 0.0 0 0.0 0 0.0 0 0 0 1
15 0.1 0 0.0 0 0.0 0 0 0 1
6 0.0 6 0.0 7 0.0 0 0 0 1
4 0.3 8 0.0 5 0.0 0 0 0 1
8 0.0 3 0.0 2 1.0 0 0 0 0
40 0.0 5 0.0 60 0.0 0 0 0 1
70 0.0 40 0.0 55 0.1 0 0 0 1
55 0.1 70 0.0 6 0.0 0 0 0 1
25 0.0 2 1.0 35 0.0 0 0 0 1
18 0.0 30 0.0 45 0.0 0 0 0 1
30 0.2 45 0.0 18 0.0 0 0 0 1
6 0.0 45 0.0 60 0.0 0 0 0 1
3 0.0 70 0.0 40 0.0 0 0 0 1
9 0.1 35 0.0 28 0.0 0 0 0 1
8 0.0 3 1.0 50 0.0 0 0 1 1
5 0.0 60 0.0 70 0.0 0 0 1 1
4 0.0 0 0.0 45 0.0 0 0 1 1
3 0.0 40 0.0 3 1.0 0 0 1 0
"""

_BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section "
    "summary table tbody td tfoot th thead tr ul".split())
_VOID = frozenset("hr br".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FURNITURE_TAGS = frozenset("nav footer aside form header menu dialog button fieldset search".split())
_ARTICLE_TAGS = frozenset("article main".split())
#: Opening one of these ends an open element of the second list, as browsers do for a missing end tag.
_ENDS_PARAGRAPH = _BLOCKS - {"body", "html", "head", "tbody", "td", "th", "tr", "thead", "tfoot", "caption", "option",
                             "button", "legend"}

#: Words in class, id or role that name page furniture, and those that name the article.
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|byline-links|captcha|comments?|commentlist|consent|"
    r"contentinfo|cookies?|copyright|discussion|disqus|footer|gdpr|header|login|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|overlay|pager|pagination|popup|promo\w*|recommended|related|replies|responses|"
    r"search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|subscription|tags|toolbar|topbar|widgets?|"
    r"complementary)(?=$|[\s_-])", re.I)
#: Names that tell what an element has, not what it is, and names of the wrapper around an article's title.
_NOT_ITS_OWN = re.compile(r"(?:^|(?<=\s))(?:\S*[_-])?(?:has|no|not|with|without)[_-]\S+", re.I)
_TITLE_NAMES = re.compile(r"(?:^|(?<=\s))(?:article|content|entry|page|post|story)[_-]+header(?=$|\s)", re.I)
_ARTICLE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:article|articlebody|content|entry|main|post|story)(?=$|[\s_-])", re.I)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|math|iframe|object|select|canvas|audio|video)\b"
    r"(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'){0,400}+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'){0,400}+)>"
    r"|<(/?)([a-z][a-z0-9:-]*)([^<>]*)>"
    r"|<[!?/][^<>]*>", re.I | re.S)


class _Blocks:
    """Collects a page's blocks while its tags are read in order."""

    def __init__(self) -> None:
        self.rows: list[tuple[str, int, int, bool, bool, bool]] = []
        self.open: list[tuple[str, bool, bool, bool, bool]] = []
        self.parts: list[str] = []
        self.link_parts: list[str] = []
        self.in_link = False

    def state(self) -> tuple[bool, bool, bool]:
        return self.open[-1][1:4] if self.open else (False, False, False)

    def text(self, chunk: str) -> None:
        if chunk:
            self.parts.append(chunk)
            if self.in_link:
                self.link_parts.append(chunk)

    def end_block(self) -> None:
        if self.parts:
            words = html.unescape("".join(self.parts)).split()
            if words:
                linked = len(html.unescape(" ".join(self.link_parts)).split()) if self.link_parts else 0
                self.rows.append((" ".join(words), len(words), min(linked, len(words)), *self.state()))
            self.parts, self.link_parts = [], []

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.text(" ")
        elif tag in _BLOCKS:
            self.end_block()
            if tag in _ENDS_PARAGRAPH and self.open and self.open[-1][0] == "p":
                self.open.pop()
            elif tag in ("li", "dd", "dt", "option", "td", "th", "tr") and self.open and self.open[-1][0] == tag:
                self.open.pop()
            if tag not in _VOID:
                self.open.append((tag, *self.inherit(tag, attributes)))
        elif attributes and self.named(attributes) in ("furniture", "title"):
            # An inline element, such as a span, that is named as furniture is a block of its own.
            self.end_block()
            self.open.append((tag, *self.inherit(tag, attributes)))

    def named(self, attributes: str) -> str:
        names = _NOT_ITS_OWN.sub("", " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)))
        if _HIDDEN.search(attributes) or names and _FURNITURE_NAMES.search(_TITLE_NAMES.sub("", names)):
            return "furniture"
        if names and _TITLE_NAMES.search(names):
            return "title"
        return "article" if names and _ARTICLE_NAMES.search(names) else ""

    def inherit(self, tag: str, attributes: str) -> tuple[bool, bool, bool, bool]:
        furniture, article, heading = self.state()
        name = self.named(attributes) if attributes else ""
        if tag in _ARTICLE_TAGS or tag in ("body", "html"):
            # Themes name whole pages and articles after their widgets, so only hidden ones are furniture.
            name = "furniture" if _HIDDEN.search(attributes) else ""
        own = tag in _FURNITURE_TAGS or name in ("furniture", "title")
        if tag in _HEADINGS and article and self.open and self.open[-1][4] and name != "furniture":
            # A title in the article's own header belongs to the article.
            own, furniture = False, any(x[1] for x in self.open[:-1])
        return furniture or own, article or tag in _ARTICLE_TAGS or name in ("article", "title"), heading or tag in _HEADINGS, \
            tag == "header" or name == "title"

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in _BLOCKS or any(x[0] == tag for x in self.open[-1:]):
            self.end_block()
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth][0] == tag:
                    del self.open[depth:]
                    self.in_link = False
                    break


def page_blocks(page: str) -> list[tuple[str, int, int, bool, bool, bool]]:
    """The page's text blocks in order: text, words, linked words, and the three place flags."""
    blocks, at = _Blocks(), 0
    for m in _MARKUP.finditer(page):
        blocks.text(page[at:m.start()])
        at = m.end()
        tag = m[3] or m[6]
        if tag:
            if m[2] or m[5]:
                blocks.end(tag.lower())
            else:
                blocks.start(tag.lower(), m[4] or m[7] or "")
    blocks.text(page[at:])
    blocks.end_block()
    return blocks.rows


def block_features(rows: list[tuple[str, int, int, bool, bool, bool]]) -> np.ndarray:
    """One row of :data:`FEATURES` per block; a missing neighbour counts as an empty block."""
    own = np.array([[r[1], r[2] / r[1]] for r in rows], dtype=float).reshape(-1, 2)
    none = np.zeros((1, 2))
    flags = np.array([r[3:] for r in rows], dtype=float).reshape(-1, 3)
    return np.hstack((own, np.vstack((none, own[:-1])), np.vstack((own[1:], none)), flags))


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 8) -> tuple | float:
    """A classification tree by Gini impurity: ``(feature, threshold, left, right)`` or a leaf's share of ones."""
    share = float(y.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = (len(y) * share * (1 - share) - 1e-9, None, None)
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for threshold in (values[1:] + values[:-1]) / 2:
            left = x[:, f] <= threshold
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (y[left], y[~left]))
            if impurity < best[0] - 1e-12:
                best = (impurity, f, threshold)
    if best[1] is None:
        return share
    left = x[:, best[1]] <= best[2]
    return (best[1], float(best[2]), grow_tree(x[left], y[left], depth - 1), grow_tree(x[~left], y[~left], depth - 1))


def apply_tree(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    feature, threshold, low, high = tree
    left, out = x[:, feature] <= threshold, np.empty(len(x))
    out[left], out[~left] = apply_tree(low, x[left]), apply_tree(high, x[~left])
    return out


def fit_block_tree(labelled: str = LABELLED_BLOCKS) -> tuple | float:
    rows = np.array([line.split() for line in labelled.strip().splitlines()], dtype=float)
    return grow_tree(rows[:, :-1], rows[:, -1])


def main_text(page: str | None, tree: tuple | float) -> str:
    rows = page_blocks(page) if page else []
    if not rows:
        return ""
    chosen = apply_tree(tree, block_features(rows)) >= 0.5
    return "\n\n".join(r[0] for r, keep in zip(rows, chosen, strict=True) if keep)


def extract_main_text(pages: DataFrame, html_col: str = "html", keys: tuple[str, ...] = ("page_id", "url"),
                      labelled: str = LABELLED_BLOCKS) -> DataFrame:
    """Each page's article text: its key columns, ``text`` and ``n_chars``.

    Pages without markup, a null page and an empty page give their plain text
    or an empty string. Repeated rows stay repeated; columns other than the
    keys and the page are not read. ``labelled`` holds the blocks to learn from.
    """
    tree = fit_block_tree(labelled)
    rows = pages.select(*keys, pages[html_col].cast("string").alias("__html"))
    schema = ", ".join([*(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys), "text string", "n_chars long"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, tree) for page in batch["__html"]]
            yield batch[list(keys)].assign(text=texts, n_chars=[len(t) for t in texts])

    return rows.mapInPandas(run, schema)


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every stored web page."""
    return extract_main_text(table(spark, root, "pages"))
