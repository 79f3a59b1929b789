"""The main text of web pages: the best-scoring contiguous run of words and tags.

A page becomes a row of events, words and tags, in page order. Words score for
and tags against being article text, with weights learned from pages that mark
their own article. One scan finds the run of events with the highest sum.
Elements that never belong to an article (menus, buttons, scripts, adverts and
the like) are left out of the events first. Names that only hint at page
furniture, such as those of notices or reader comments, lower the score.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.plans.common import table_path
from landfall.session import ship_package

# Pages that mark their article, to learn weights from, about.
LABELLED_PAGES = 1000
# Scores of words, of words in links and of block tags whose element no labelled page shows.
WORD, LINKED_WORD, TAG = 4.0, -1.0, -1.0
# Score of words in marked furniture: low enough to end a text, and not to part one.
MARKED_WORD = -1.0

# A comment, a raw element with all it holds, a tag with its quoted values, or a declaration.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|xmp|noscript|template|iframe)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<more>(?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?)*+)>|<[!?/][^>]*+>""",
    re.IGNORECASE | re.DOTALL,
)
MARKS = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# Elements whose content is never article text, unless the article itself lies in them.
OUTSIDE = frozenset("head nav footer aside button select option dialog menu object svg math canvas audio video".split())
# Elements that can stand in a head; any other one ends it, also without its closing tag.
IN_HEAD = frozenset("head base basefont bgsound link meta noframes".split())
# Whole names in a class, id or role that mark adverts, which are left out like the elements above.
ADVERTS = frozenset("ad ads advert adverts advertisement ad-slot ad-container ad-banner sponsored".split())
# Whole names of reader comments, notices and teasers, which can be longer than the article.
REMARKS = frozenset(
    "comment comments comment-list comments-area comments-section replies respond cookie cookies cookie-banner cookie-notice consent related "
    "related-posts related-articles recommended".split()
)
# Whole names of other page furniture.
PLACES = "menu nav navbar navigation header footer sidebar".split()
FURNITURE = frozenset(
    "advertising sponsor promo promotion banner aside breadcrumb breadcrumbs masthead discussion notice notices alert popup modal newsletter "
    "newsletter-signup subscribe subscription signup login share share-buttons sharing social social-links social-share pagination pager widget "
    "toolbar search search-form form complementary contentinfo".split()
    + PLACES + [f"{side}-{place}" for side in "main site top bottom left right primary secondary".split() for place in PLACES]
)
# Elements whose id is an anchor, often made from their heading.
ANCHORED = frozenset("section h1 h2 h3 h4 h5 h6 p a span li dt dd".split())
# A header with such a name holds the title of a text.
OF_TEXT = re.compile(r"\b(?:entry|post|article|story|content|title)")
# What closes an open paragraph, list item, table part or definition.
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Mark(NamedTuple):
    """How an element is marked as page furniture."""

    left_out: bool  # or else its words only score low
    wraps: bool  # may turn out to be a wrapper by its share of the page's text alone


def _mark(name: str, more: str, in_article: bool) -> Mark | None:
    if name in OUTSIDE:
        return Mark(True, False)
    if name in ("html", "body", "main", "article") and "comment" not in more.lower():
        return None
    named, anchors = set(), set()
    for attribute, *values in MARKS.findall(more):
        (anchors if attribute.lower() == "id" else named).update("".join(values).lower().replace("_", "-").split())
    if name in ANCHORED or "section" in named:
        anchors &= REMARKS - {"related", "recommended"}
    names = named | anchors
    if not ADVERTS.isdisjoint(names):
        return Mark(True, False)
    if not REMARKS.isdisjoint(names) or name == "article" and any(n.startswith("comment") for n in names):
        return Mark(False, False)
    if name == "form" or not FURNITURE.isdisjoint(names) or name == "header" and not in_article and not OF_TEXT.search(" ".join(names)):
        return Mark(False, True)
    return None


class Piece(NamedTuple):
    """A word run or a tag of a page."""

    kind: str
    name: str  # of the tag, or of the element around the words
    text: str
    inside: bool  # an article element encloses it
    marked: bool  # an element marked as page furniture encloses it


def parse(page: str) -> list[Piece]:
    """The page's pieces, without those that are never article text.

    A mark does not count on an element that wraps the page's main part: its
    main element or longest article, or more than half of its text. Where the
    marked content can itself be that long or hold articles, both must hold.
    """
    pieces, open_, counts, at = [], [], Counter(), 0
    # Of each marked element: its mark, the marked element around it, and the length of its text. The first stands for none.
    marks, around, lengths = [Mark(False, True)], [0], [0]
    current, seen = 0, 0
    main_part = (False, 0, 0)  # whether it is a main element, the length of its text, and the marked element around it

    def close(closed: str) -> int:
        """Close elements up to and with ``closed``; gives the marked element that it is or lies in."""
        nonlocal current, main_part
        name, last = "", 0
        while name != closed:
            name, outer, start = open_.pop()
            counts[name] -= 1
            last, current = current, outer
            if last != outer:
                lengths[last] = seen - start
            elif name in ("main", "article"):
                main_part = max(main_part, (name == "main", seen - start, outer))
        return last

    def text(value: str) -> None:
        nonlocal seen
        if value:
            length = len(value.strip())
            if length and counts["head"]:
                close("head")
            seen += length
            element = next((name for name, *_ in reversed(open_[-8:]) if name not in INLINE or name == "a"), "body")
            pieces.append((current, "word", element, value, counts["article"] > 0))

    for found in MARKUP.finditer(page):
        text(page[at : found.start()])
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        of = current
        if found["close"]:
            if counts[name]:
                of = close(name)
        else:
            if counts["head"] and name not in IN_HEAD:
                close("head")
            ended = SELF_CLOSING.get(name, () if name in INLINE or name in VOID else ("p",))
            near = next((other for other, *_ in reversed(open_[-8:]) if other in ended), None)
            if near:
                close(near)
            outer = current
            if name not in VOID and not found["more"].endswith("/"):
                mark = _mark(name, found["more"], counts["article"] + counts["main"] > 0)
                if mark:
                    current = len(marks)
                    marks.append(mark)
                    around.append(outer)
                    lengths.append(0)
                open_.append((name, outer, seen))
                counts[name] += 1
            of = current
        pieces.append((of, "tag", name, "", counts["article"] > 0 and name != "article"))
    text(page[at:])
    while open_:
        close(open_[-1][0])

    holding, holder = {0}, main_part[2]
    while holder:
        holding.add(holder)
        holder = around[holder]
    left_out, marked = [False], [False]
    for i in range(1, len(marks)):
        signs = (i in holding and main_part[1] > 0, 2 * lengths[i] > seen)
        counted = not (any(signs) if marks[i].wraps else all(signs))
        left_out.append(left_out[around[i]] or counted and marks[i].left_out)
        marked.append(marked[around[i]] or counted)
    return [Piece(*piece, marked[of]) for of, *piece in pieces if not left_out[of]]


def block_texts(pieces: list[Piece]) -> list[str]:
    """The texts of the blocks in ``pieces``, decoded and with single spaces."""
    blocks, parts = [], []
    for kind, name, value, *_ in [*pieces, Piece("tag", "", "", False, False)]:
        if kind == "word":
            parts.append(value)
        elif name == "br":
            parts.append(" ")
        elif name not in INLINE and parts:
            blocks.append(" ".join(html.unescape("".join(parts)).split()))
            parts = []
    return [b for b in blocks if b]


def article_text(page: str | None, weights: dict[tuple[str, str], float]) -> str:
    """The page's main text, its blocks joined by line ends; empty if there is none.

    Parts marked as page furniture score low and are left out where they stand inside the text.
    ``weights`` hold a score for each kind and element that labelled pages show.
    """
    pieces = parse(page or "")
    inside = [p.inside for p in pieces if p.kind == "word" and not p.marked for _ in p.text.split()]
    if 2 * sum(inside) > len(inside):  # the page's text lies in articles, so what stands around them is none
        pieces = [p._replace(marked=p.marked or p.kind == "word" and not p.inside) for p in pieces]
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    for i, (kind, name, value, _, marked) in enumerate(pieces):
        if marked:
            score = MARKED_WORD * len(value.split())
        elif kind == "word":
            score = weights.get((kind, name), LINKED_WORD if name == "a" else WORD) * len(value.split())
        else:
            score = 0.0 if name in INLINE else weights.get((kind, name), TAG)
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, best_range = total, (start, i + 1)
    return "\n".join(block_texts([p for p in pieces[slice(*best_range)] if p.kind == "tag" or not p.marked]))


def learn_weights(pages: DataFrame, html_col: str = "html", labelled: int = LABELLED_PAGES) -> dict[tuple[str, str], float]:
    """Weights of words and tags by element, from about ``labelled`` pages that hold an article element.

    A weight is the log ratio of how often the event lies inside and outside of
    articles. Without such pages the result is empty, and the plain scores hold.
    """
    ship_package(pages.sparkSession)
    marked = pages.select(F.col(html_col).alias("html")).where(F.contains(F.lower("html"), F.lit("<article")))
    share = min(1.0, labelled / max(1, marked.count()))

    def events(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for page in batch["html"]:
                for kind, name, value, inside, marked in parse(page):
                    if marked:
                        continue
                    seen[kind, name, inside] += len(value.split()) if kind == "word" else 1
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["kind", "name", "inside", "n"])

    drawn = marked.where(F.pmod(F.xxhash64("html"), F.lit(1 << 30)) < share * (1 << 30))
    found = drawn.mapInPandas(events, "kind string, name string, inside boolean, n long")
    sums = found.groupBy("kind", "name").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("within"), F.sum("n").alias("n"))
    weights = {}
    for kind, name, within, n in sums.collect():  # one row for each element name in the drawn pages
        prior = 2.0 if kind == "word" else 0.5  # of inside to outside, before anything is seen
        weights[kind, name] = math.log((within + prior) / (n - within + 1.0))
    return weights


def main_text(weights: dict[tuple[str, str], float], html_col: str = "html") -> Column:
    """The main text of each page; empty for a null page or one without text."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([article_text(page, weights) for page in pages], dtype=object)

    return run(F.col(html_col))


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page: its article without page furniture and markup."""
    pages = spark.read.parquet(table_path(source_dir, "pages"))
    found = pages.select("page_id", "url", main_text(learn_weights(pages)).alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
