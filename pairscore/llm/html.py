"""Main text of web pages from shallow features of their text blocks.

A page is read as a flat list of text blocks, the text between two block-level
tags. Each block has a few numbers: its words, the share of them inside links,
the same of the blocks before and after it, and whether its surroundings are
marked as page furniture (navigation, footers, forms, adverts, comments) or as
the article. A decision tree over these numbers tells main text from the rest.
It is grown once, when a job starts, from the small labelled table below.

Edge cases: a null or empty page has an empty text; unclosed, misnested and
unknown tags are tolerated, and text outside any tag is a block too; repeated
pages are each extracted. An empty table gives an empty result. Pages may be
of any length and are handled one at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pairscore.llm.inputs import pages

FEATURES = ("furniture", "article", "words", "links", "words_before", "links_before", "words_after", "links_after")

#: Labelled blocks: the features above, then 1 for main text. Furniture and
#: article tell what encloses the block, links are shares of its words.
LABELLED = [
    # paragraphs of an article, long and short, also next to other parts
    (0, 1, 60, 0.0, 45, 0.0, 70, 0.0, 1),
    (0, 1, 35, 0.1, 8, 0.0, 50, 0.0, 1),
    (0, 1, 1, 0.0, 40, 0.0, 30, 0.0, 1),
    (0, 1, 3, 0.0, 2, 0.0, 1, 0.0, 1),
    (0, 1, 8, 0.0, 6, 1.0, 60, 0.0, 1),
    (0, 1, 20, 0.0, 35, 0.0, 6, 0.2, 1),
    (0, 1, 12, 0.5, 50, 0.0, 40, 0.0, 1),
    (0, 1, 2, 1.0, 60, 0.1, 45, 0.0, 1),
    (0, 1, 9, 1.0, 6, 0.0, 12, 0.0, 1),
    (0, 1, 5, 1.0, 20, 0.0, 0, 0.0, 1),
    # lists of links inside an article: related stories, tags, sharing
    (0, 1, 4, 1.0, 5, 1.0, 6, 1.0, 0),
    (0, 1, 7, 1.0, 3, 1.0, 0, 0.0, 0),
    (0, 1, 2, 1.0, 4, 1.0, 2, 1.0, 0),
    # pages that mark no article: long plain blocks, and short ones beside them
    (0, 0, 55, 0.0, 30, 0.0, 60, 0.0, 1),
    (0, 0, 30, 0.1, 4, 0.0, 45, 0.1, 1),
    (0, 0, 18, 0.0, 40, 0.0, 2, 1.0, 1),
    (0, 0, 5, 0.0, 2, 1.0, 50, 0.0, 1),
    (0, 0, 3, 0.0, 35, 0.0, 40, 0.0, 1),
    (0, 0, 14, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 0, 3, 1.0, 2, 1.0, 3, 1.0, 0),
    (0, 0, 12, 0.9, 4, 1.0, 5, 1.0, 0),
    (0, 0, 4, 1.0, 40, 0.0, 3, 1.0, 0),
    (0, 0, 6, 0.8, 0, 0.0, 45, 0.0, 0),
    # furniture, whatever its length
    (1, 0, 2, 1.0, 1, 1.0, 2, 1.0, 0),
    (1, 0, 40, 0.0, 5, 0.0, 30, 0.0, 0),
    (1, 0, 8, 0.0, 3, 1.0, 12, 0.0, 0),
    (1, 0, 15, 0.2, 60, 0.0, 0, 0.0, 0),
    (1, 1, 30, 0.0, 55, 0.0, 20, 0.0, 0),
    (1, 1, 5, 0.0, 40, 0.0, 45, 0.0, 0),
    (1, 1, 70, 0.0, 10, 0.0, 65, 0.0, 0),
]

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|object|canvas|select|button|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
#: Tags inside a line of text; any other tag ends the block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE_TAGS = frozenset("nav header footer aside form menu dialog head fieldset figcaption".split())
_ARTICLE_TAGS = frozenset("article main".split())
#: Classes, roles and ids that mark furniture: those of the first line also as a
#: part of a longer name, such as ``comment-list``, the others only as a whole,
#: since ``article-header`` or ``with-sidebar`` may well hold the article.
_FURNITURE_NAMES = re.compile(
    r"(?:^|.*[\s_-])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|cookies?|consent|comments?|disqus|newsletter|footer)(?:$|[\s_-].*)|"
    r"(?:promo|banner|notice|popup|modal|nav|navbar|navigation|menu|breadcrumbs?|side-?bar|aside|widget|header|masthead|replies|respond|share|sharing|"
    r"social|related|recommended|subscribe|signup|login|search|copyright|legal|pagination|pager|toolbar|complementary|contentinfo)",
    re.I,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?until)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
#: Tags that an opening tag of the same kind closes when the author didn't.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _FURNITURE_TAGS:
        # An article's own header holds its heading.
        return not (tag in ("header", "figcaption") and in_article)
    if not attributes or tag in ("body", "html"):
        return False
    if _HIDDEN.search(attributes):
        return True
    if tag in _ARTICLE_TAGS:
        return False
    for kind, *values in (match.groups() for match in _NAMES.finditer(attributes)):
        # Inside an article, ids are the anchors of its sections.
        if not (in_article and kind.lower() == "id") and any(_FURNITURE_NAMES.fullmatch(name) for name in next(filter(None, values), "").split()):
            return True
    return False


def blocks(html: str) -> list[tuple[str, bool, bool, float]]:
    """The text blocks of a page: text, furniture, article, share of words in links."""
    found: list[tuple[str, bool, bool, float]] = []
    text: list[str] = []
    open_tags: list[tuple[str, bool, bool]] = []
    furniture = article = links = linked = 0

    def close() -> None:
        nonlocal linked
        words = unescape("".join(text)).split()
        if words:
            found.append((" ".join(words), furniture > 0, article > 0, min(1.0, linked / len(words))))
        text.clear()
        linked = 0

    def add(part: str) -> None:
        nonlocal linked
        text.append(part)
        if links:
            linked += len(part.split())

    def leave(upto: int) -> None:
        nonlocal furniture, article, links
        for name, was_furniture, was_article in open_tags[upto:]:
            furniture -= was_furniture
            article -= was_article
            links -= name == "a"
        del open_tags[upto:]

    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            add(html[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            if token[1]:
                text.append(" ")
            continue
        if tag not in _INLINE:
            close()
        elif tag == "br":
            text.append(" ")
        if token[2]:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == tag:
                    leave(k)
                    break
                if tag in _INLINE and open_tags[k][0] not in _INLINE:
                    break  # a stray closing tag of another block
        elif tag not in _VOID and not token[4].endswith("/"):
            if tag in _SELF_CLOSING or tag == "a":
                for k in range(len(open_tags) - 1, -1, -1):
                    if open_tags[k][0] == tag:
                        leave(k)
                        break
                    if open_tags[k][0] not in _INLINE:
                        break
            mark = (tag, _is_furniture(tag, token[4], article > 0), tag in _ARTICLE_TAGS)
            open_tags.append(mark)
            furniture += mark[1]
            article += mark[2]
            links += tag == "a"
    add(html[at:])
    close()
    return found


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | float:
    """A decision tree: nested (feature, limit, tree up to the limit, tree above it)."""
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, limit, low)
    if best is None:
        return share
    _, feature, limit, low = best
    return feature, float(limit), grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)


def decide(tree: tuple | float, rows: np.ndarray) -> np.ndarray:
    """Whether each row of features is main text."""
    if not isinstance(tree, tuple):
        return np.full(len(rows), tree > 0.5)
    feature, limit, below, above = tree
    low = rows[:, feature] <= limit
    result = np.empty(len(rows), dtype=bool)
    result[low], result[~low] = decide(below, rows[low]), decide(above, rows[~low])
    return result


def main_text(html: str, tree: tuple | float) -> str:
    """The blocks of the page that the tree takes for main text, one per line."""
    found = blocks(html)
    if not found:
        return ""
    own = np.array([(len(text.split()), links) for text, _, _, links in found], dtype=float)
    around = np.concatenate([[[0, 0]], own, [[0, 0]]])
    place = np.array([(furniture, article) for _, furniture, article, _ in found], dtype=float)
    rows = np.concatenate([place, own, around[:-2], around[2:]], axis=1)
    return "\n".join(found[k][0] for k in np.flatnonzero(decide(tree, rows)))


def extract(html_pages: DataFrame) -> DataFrame:
    """Main text and its length in characters for every page."""
    table = np.array(LABELLED, dtype=float)
    tree = grow(table[:, :-1], table[:, -1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                texts = [main_text(html or "", tree) for html in part.column("html").to_pylist()]
                lengths = pa.array([len(text) for text in texts], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), lengths],
                    names=["page_id", "url", "text", "n_chars"],
                )

    return html_pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    return extract(pages(spark, data_dir))
