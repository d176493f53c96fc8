"""Main text of web pages by maximum-scoring subsequence.

A page is a row of words and tags.  Words score for the article and most tags
score against it; one linear scan finds the contiguous region with the highest
total.  Elements that are never article text (menus, adverts, forms, reader
comments and the like, by element name, class, id or role) count as one tag
each, and their words are left out wherever they stand.  Within an article
element every other tag costs next to nothing and link text counts as text, so
an article may begin or end with a list, a table, a caption or a link.

The scores are log-odds learned from labelled pages: pages whose markup names
its one article element.  A small prior keeps every score defined when a table
has few such pages, or none.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_PAGES = 2_000  # pages that the scores are learned from, at most
INNER_TAG = -0.01  # score of a tag within an article element

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td
tfoot th thead title tr ul""".split())
INLINE = frozenset("a abbr b br cite code em font i img mark q s small span strong sub sup time u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is not markup, and never text of the page.
RAW = frozenset("script style noscript template textarea title iframe svg math object select".split())
ARTICLE = frozenset(("article", "main"))
# Elements, and words of class, id and role, that mark what is not article text.
ASIDE_ELEMENTS = frozenset("nav footer aside form dialog menu button head".split())
ASIDE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies copyright disqus footer login menu modal nav navbar navigation newsletter notice
notices pager pagination popup promo promotion related replies responses search share sharing sidebar signup social
sponsor sponsored subscribe subscription toolbar widget""".split())
# Elements that hold an article's own text: there, "market share" is no share button.
TEXT_ELEMENTS = frozenset("""blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th
thead tr ul""".split())
# These introduce an article when they stand in it, and a site elsewhere.
HEADER_WORDS = frozenset("header masthead".split())

_ITEM = re.compile(
    r"<!--(?:.*?-->|.*)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)(?:>|$)", re.S)
_MARKS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$|/)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# What a labelled page would add: how often each kind stands inside and outside an article.
_PRIOR = {"word": (95.0, 45.0), "link word": (2.0, 10.0), "aside": (0.05, 4.0), "other": (0.5, 4.0),
          **{t: (1.0, 0.2) for t in ("p", "h1", "h2", "h3", "h4", "blockquote", "pre", "b", "i", "em", "strong", "br")}}


@dataclass
class Item:
    """A tag, an element that is no article text, or a run of words between tags."""

    kind: str
    text: str = ""
    words: int = 1
    block: int = 0
    labelled: bool = False


@dataclass
class Page:
    items: list[Item] = field(default_factory=list)
    articles: int = 0


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE_ELEMENTS or (name == "header" and not in_article):
        return True
    if not attributes:
        return False
    words = {w.lower() for marks in _MARKS.findall(attributes) for w in _PARTS.findall(marks)}
    if in_article and name in TEXT_ELEMENTS:
        return bool(words) and words <= ASIDE_WORDS or bool(_HIDDEN.search(attributes))
    return bool(words & ASIDE_WORDS) or (not in_article and bool(words & HEADER_WORDS)) \
        or bool(_HIDDEN.search(attributes))


def read_page(html: str) -> Page:
    """Items of a page in order; broken and cut-off markup is read as far as it goes."""
    page, block, place, links = Page(), 0, 0, 0
    opened: list[tuple[str, bool]] = []  # open elements, and whether each begins an aside
    asides = 0
    in_article = False
    length = len(html)

    def add_text(raw: str) -> None:
        if not asides and (words := len(raw.split())):
            page.items.append(Item("link word" if links else "word", raw, words, block, in_article))
        elif not asides and raw:
            page.items.append(Item("space", raw, 0, block, in_article))

    while place < length:
        start = html.find("<", place)
        if start < 0:
            add_text(html[place:])
            break
        found = _ITEM.match(html, start)
        if not found:  # a lone "<" is text
            start = html.find("<", start + 1)
            start = length if start < 0 else start
            add_text(html[place:start])
            place = start
            continue
        add_text(html[place:start])
        place = found.end()
        closing, name, attributes = found[1], (found[2] or "").lower(), found[3]
        if not name:
            continue
        if name in BLOCKS:
            block += 1
        if name in RAW and not closing:
            end = re.compile(rf"</{name}[\s/>]", re.I).search(html, place)
            place = end.start() if end else (length if name in ("script", "style") else place)
        if closing:
            if any(name == n for n, _ in opened):
                while opened:
                    last, aside = opened.pop()
                    asides -= aside
                    if last == name:
                        break
            if name in ARTICLE:
                in_article = False
            links = max(0, links - (name == "a"))
            if not asides:
                page.items.append(Item(name if name in BLOCKS | INLINE else "other", labelled=in_article))
            continue
        if name in ARTICLE and not (asides and in_article):
            opened, asides = [], 0  # an article ends whatever was left open before it
            page.articles += 1
        elif name in BLOCKS:  # a paragraph ends where the next block begins
            while opened and opened[-1][0] == "p":
                asides -= opened.pop()[1]
        aside = name not in ARTICLE and name not in ("body", "html") and _is_aside(name, attributes, in_article)
        if not asides:
            kind = "aside" if aside else name if name in BLOCKS | INLINE else "other"
            page.items.append(Item(kind, labelled=in_article))
        links += name == "a"
        if name not in VOID:
            opened.append((name, aside))
            asides += aside
        if name in ARTICLE:
            in_article = True
    return page


def score_of(item: Item, scores: dict[str, float]) -> float:
    """What an item adds to its region."""
    if not item.labelled:
        return scores.get(item.kind, scores["other"]) * item.words
    return scores["word"] * item.words if item.text else INNER_TAG


def best_region(items: list[Item], scores: dict[str, float]) -> tuple[int, int]:
    """(first, stop) of the contiguous items with the highest total score; empty if none is above 0."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for place, item in enumerate(items):
        if total <= 0:
            total, start = 0.0, place
        total += score_of(item, scores)
        if total > best:
            best, region = total, (start, place + 1)
    return region


def main_text(html: str | None, scores: dict[str, float]) -> str:
    """The text of a page's best region: one line per block, single spaces within it."""
    items = read_page(html or "").items
    first, stop = best_region(items, scores)
    blocks: dict[int, list[str]] = {}
    for item in items[first:stop]:
        if item.text:
            blocks.setdefault(item.block, []).append(item.text)
        elif item.kind == "br" and blocks:
            blocks[next(reversed(blocks))].append(" ")
    lines = (" ".join(unescape("".join(parts)).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def learn_scores(pages: DataFrame, html: str = "html", most: int = LABELLED_PAGES) -> dict[str, float]:
    """Log-odds of each kind of item standing in an article, from at most ``most`` labelled pages."""
    column = F.col(html)
    labelled = pages.where(column.contains("<article") & column.contains("</article")) \
        .select(F.xxhash64(column).alias("hash"), column.alias("html"))
    # Hashes choose the pages, so only the chosen ones leave their tasks, each once.
    last = labelled.select("hash").distinct().orderBy("hash").limit(most).agg(F.max("hash")).first()[0]
    labelled = labelled.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for html in batch.column("html").to_pylist():
                page = read_page(html)
                if page.articles == 1:
                    for item in page.items:
                        seen[item.kind, item.labelled] += item.words
        yield pa.RecordBatch.from_pylist(
            [{"kind": k, "inside": i, "seen": n} for (k, i), n in seen.items()],
            schema=pa.schema([("kind", pa.string()), ("inside", pa.bool_()), ("seen", pa.int64())]))

    # One row per tag name that HTML knows, so this is small.
    rows = labelled.mapInArrow(count, "kind string, inside boolean, seen bigint") \
        .groupBy("kind", "inside").agg(F.sum("seen").alias("seen")).collect()
    inside, outside = Counter(), Counter()
    for row in rows:
        (inside if row["inside"] else outside)[row["kind"]] += row["seen"]
    return log_odds(inside, outside)


def log_odds(inside: dict[str, float], outside: dict[str, float]) -> dict[str, float]:
    kinds = (set(inside) | set(outside) | set(_PRIOR)) - {"space"}
    within = {k: inside.get(k, 0) + _PRIOR.get(k, _PRIOR["other"])[0] for k in kinds}
    beyond = {k: outside.get(k, 0) + _PRIOR.get(k, _PRIOR["other"])[1] for k in kinds}
    all_in, all_out = sum(within.values()), sum(beyond.values())
    return {"space": 0.0, **{k: math.log(within[k] / all_in) - math.log(beyond[k] / all_out) for k in kinds}}


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text",
                      scores: dict[str, float] | None = None) -> DataFrame:
    """Add the main text of each page's whole markup.

    Null and empty pages, and pages without article text, have the empty text.
    Other columns stay, except one already named ``into``, which is replaced.
    ``scores`` default to those learned from the table's labelled pages.
    """
    scores = scores or learn_scores(pages, html)

    @F.pandas_udf("string")
    def text_of(markup):
        return markup.map(lambda page: main_text(page, scores))

    return pages.withColumn(into, text_of(F.coalesce(F.col(html), F.lit(""))))
