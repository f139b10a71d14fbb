"""The main text of web pages.

A page becomes a flat list of text blocks.  A decision tree tells the article's
blocks from the rest by the words and link density of a block and its neighbours
and by the kind of element it stands in.  The tree is grown from the small table of
labelled blocks below, so a case it gets wrong is mended by adding a row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skein.llm.corpus import stored

#: Elements whose text is never shown as text of the page.
UNSHOWN = {"head", "title", "script", "style", "noscript", "template", "svg", "math", "iframe", "object", "canvas",
           "textarea", "select", "button", "audio", "video", "datalist"}
#: Elements that run on within a line of text; any other element starts a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements, roles and words of class names or ids that mark what surrounds an article.
AROUND = {"nav", "footer", "aside", "form", "dialog", "menu"}
AROUND_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert"}
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!has[_-])(?<!with[_-])(?<!no[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|comments?|"
    r"replies|respond|disqus|cookies?|consent|gdpr|notice|alert|newsletter|subscribe|signup|login|share(?!-price)|sharing|"
    r"social|related|recommended|popup|modal|overlay|pagination)(?:$|[\s_-])", re.IGNORECASE)
#: Those among them in which an article element is no main text: a comment, or a
#: teaser of another page.  Around the others, it may wrap the whole page.
APART, APART_ROLES = {"nav", "footer", "aside", "menu"}, {"navigation", "contentinfo", "complementary"}
APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|comments?|replies|respond|disqus|related|recommended)(?:$|[\s_-])",
    re.IGNORECASE)
#: Elements that hold the article itself.
MAIN = {"article", "main"}

SURROUNDING, PLAIN, ARTICLE = 0, 1, 2

#: Labelled blocks: the element's kind, then words and link density of the block, of
#: the one before and of the one behind it, then whether it belongs to the article.
LABELLED_BLOCKS = [
    (SURROUNDING, 1, 1.0, 0, 0.0, 1, 1.0, 0),     # first entry of a menu
    (SURROUNDING, 2, 1.0, 1, 1.0, 9, 0.0, 0),     # last entry of a menu
    (SURROUNDING, 12, 0.0, 1, 1.0, 8, 0.0, 0),    # advert
    (SURROUNDING, 60, 0.0, 3, 1.0, 90, 0.0, 0),   # long advert before the article
    (SURROUNDING, 9, 0.1, 70, 0.0, 0, 0.0, 0),    # footer line
    (SURROUNDING, 45, 0.0, 80, 0.0, 30, 0.0, 0),  # reader comment
    (SURROUNDING, 120, 0.0, 45, 0.0, 60, 0.0, 0),  # long reader comment
    (SURROUNDING, 25, 0.2, 90, 0.0, 90, 0.0, 0),  # notice inside the article
    (ARTICLE, 8, 0.0, 12, 0.0, 70, 0.0, 1),       # heading
    (ARTICLE, 1, 0.0, 60, 0.0, 80, 0.0, 1),       # paragraph of one word
    (ARTICLE, 90, 0.0, 8, 0.0, 60, 0.0, 1),       # paragraph
    (ARTICLE, 70, 0.3, 90, 0.0, 50, 0.1, 1),      # paragraph with links
    (ARTICLE, 30, 0.0, 70, 0.0, 9, 0.1, 1),       # last paragraph
    (ARTICLE, 3, 0.0, 2, 1.0, 0, 0.0, 1),         # short article without neighbours
    (ARTICLE, 4, 1.0, 60, 0.0, 50, 0.0, 1),       # paragraph that is one link
    (ARTICLE, 9, 0.0, 2, 1.0, 8, 0.0, 1),         # heading behind a menu
    (ARTICLE, 1, 0.0, 20, 0.1, 1, 1.0, 1),        # short paragraph before a row of links
    (ARTICLE, 40, 0.0, 7, 1.0, 8, 1.0, 1),        # paragraph between rows of links
    (ARTICLE, 2, 0.0, 1, 0.0, 1, 0.0, 1),         # verse or list of single words
    (ARTICLE, 3, 0.0, 4, 0.0, 9, 0.1, 1),         # its end
    (ARTICLE, 1, 0.0, 3, 1.0, 5, 0.0, 1),         # article that opens with one word
    (ARTICLE, 12, 0.0, 6, 0.0, 1, 1.0, 1),        # last paragraph before further links
    (ARTICLE, 5, 1.0, 6, 1.0, 4, 1.0, 1),         # list of links within the article
    (ARTICLE, 7, 1.0, 5, 1.0, 9, 0.1, 1),         # its end
    (ARTICLE, 40, 0.0, 100, 0.0, 2, 0.0, 1),      # paragraph before a short one
    (ARTICLE, 60, 0.0, 7, 0.0, 2, 0.0, 1),        # paragraph between short ones
    (ARTICLE, 8, 0.0, 120, 0.0, 1, 0.0, 1),       # short paragraph before a word
    (ARTICLE, 3, 0.0, 90, 0.0, 2, 0.0, 1),        # a few words behind a long paragraph
    (ARTICLE, 10, 0.0, 60, 0.0, 0, 0.0, 1),       # short last paragraph
    (ARTICLE, 2, 0.0, 60, 0.0, 0, 0.0, 1),        # last paragraph of two words
    (PLAIN, 1, 1.0, 1, 1.0, 2, 1.0, 0),           # menu built without a menu element
    (PLAIN, 3, 1.0, 1, 1.0, 40, 0.0, 0),          # its end
    (PLAIN, 6, 0.0, 3, 1.0, 2, 1.0, 0),           # label between links
    (PLAIN, 7, 0.0, 50, 0.0, 0, 0.0, 0),          # copyright line at the end
    (PLAIN, 4, 0.0, 40, 0.0, 0, 0.0, 0),          # a shorter one
    (PLAIN, 14, 0.7, 60, 0.0, 5, 0.8, 0),         # link list behind the article
    (PLAIN, 7, 0.0, 3, 1.0, 60, 0.0, 1),          # heading
    (PLAIN, 4, 0.0, 55, 0.0, 70, 0.0, 1),         # short paragraph between long ones
    (PLAIN, 60, 0.0, 7, 0.0, 55, 0.0, 1),         # paragraph
    (PLAIN, 35, 0.1, 60, 0.0, 7, 0.0, 1),         # last paragraph
    (PLAIN, 20, 0.0, 36, 0.0, 3, 0.0, 1),         # last paragraph before the copyright line
    (PLAIN, 80, 0.2, 0, 0.0, 0, 0.0, 1),          # the only block
    (PLAIN, 5, 0.0, 0, 0.0, 0, 0.0, 1),           # the only block, a short one
    (PLAIN, 20, 0.0, 60, 0.0, 0, 0.0, 1),         # short last paragraph
    (PLAIN, 20, 0.0, 7, 0.0, 0, 0.0, 1),          # short only paragraph behind a heading
    (PLAIN, 12, 0.0, 90, 0.0, 0, 0.0, 1),         # shorter last paragraph
    (PLAIN, 10, 0.0, 40, 0.0, 0, 0.0, 1),         # behind a shorter one
    (PLAIN, 6, 0.0, 7, 0.0, 0, 0.0, 1),           # only paragraph of a few words
]


def grow_tree(rows: list[tuple]) -> tuple | int:
    """A decision tree over rows whose last value is the label, 0 or 1.

    A node is ``(column, limit, tree up to the limit, tree above it)``, a leaf its
    label.  Each split is the one that leaves the least Gini impurity.
    """
    labels = [r[-1] for r in rows]
    if len(set(labels)) == 1:
        return labels[0]

    def impurity(part: list[tuple]) -> float:
        share = sum(r[-1] for r in part) / len(part)
        return len(part) * share * (1 - share)

    best = None
    for column in range(len(rows[0]) - 1):
        values = sorted({r[column] for r in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            below = [r for r in rows if r[column] <= limit]
            above = [r for r in rows if r[column] > limit]
            score = impurity(below) + impurity(above)
            if best is None or score < best[0] - 1e-9:
                best = (score, column, limit, below, above)
    if best is None:
        return int(2 * sum(labels) >= len(labels))
    _, column, limit, below, above = best
    return column, limit, grow_tree(below), grow_tree(above)


def classify(tree: tuple | int, row: tuple) -> int:
    while isinstance(tree, tuple):
        column, limit, below, above = tree
        tree = below if row[column] <= limit else above
    return tree


class _Blocks(HTMLParser):
    """Collects ``(kind, text, words in links)`` for each block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str, int]] = []
        # tag, kind, unshown, in a link, apart from the article
        self.open: list[tuple[str, int, bool, bool, bool]] = [("", PLAIN, False, False, False)]
        self.pieces: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append((self.open[-1][1], text, self.linked))
            self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.pieces.append(" ")
        elif tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        parent, kind, unshown, in_link, apart = self.open[-1]
        named = dict(attrs) if attrs else {}
        names = f"{named.get('class') or ''} {named.get('id') or ''}" if named else ""
        if tag in MAIN and not apart:
            kind = ARTICLE
        elif tag == "form" and parent in ("", "html", "body"):
            pass  # some sites wrap the whole page in a form
        elif tag in AROUND or tag == "header" and kind != ARTICLE:
            kind = SURROUNDING
        elif named and tag not in ("html", "body", "article", "main", "a"):
            if named.get("role") in AROUND_ROLES or AROUND_NAMES.search(names):
                kind = SURROUNDING
        if kind == SURROUNDING and not apart:
            apart = tag in APART or named.get("role") in APART_ROLES or bool(APART_NAMES.search(names))
        hidden = "hidden" in named or "display:none" in (named.get("style") or "").replace(" ", "").lower()
        self.open.append((tag, kind, unshown or hidden or tag in UNSHOWN, in_link or tag == "a", apart))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a closing slash has no meaning in HTML

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break
            if tag in INLINE and self.open[depth][0] not in INLINE:
                break  # a stray end tag closes nothing outside its block

    def handle_data(self, data: str) -> None:
        _, _, unshown, in_link, _ = self.open[-1]
        if not unshown:
            self.pieces.append(data)
            if in_link:
                self.linked += len(data.split())


def text_blocks(html: str) -> list[tuple[int, str, int]]:
    """``(kind of element, text, words in links)`` of each block, in page order."""
    parser = _Blocks()
    parser.feed(html)
    if not parser.rawdata.startswith("<!--"):  # a comment that never ends hides the rest
        parser.close()
    parser.end_block()
    return parser.blocks


def main_text(html: str, tree: tuple | int) -> str:
    """The blocks of the article, one per line."""
    blocks = text_blocks(html)
    sizes = [(0, 0.0)]
    for _, text, linked in blocks:
        words = text.count(" ") + 1
        sizes.append((words, min(linked / words, 1.0)))
    sizes.append((0, 0.0))
    return "\n".join(text for i, (kind, text, _) in enumerate(blocks)
                     if classify(tree, (kind, *sizes[i + 1], *sizes[i], *sizes[i + 2])))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page of ``page_id, url, html``.

    Returns one row per page: ``page_id, url, text, n_chars``.  Character references
    are decoded, white space within a block is one blank, blocks are lines.  A null
    or empty page, or one without an article, has an empty text.
    """
    tree = grow_tree(LABELLED_BLOCKS)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "", tree) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id bigint, url string, text string, n_chars bigint")


def stored_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(stored(spark, data_dir, "pages"))
