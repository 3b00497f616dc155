"""The main text of web pages, found by how text is distributed over their lines.

Markup is stripped, which leaves a line for each block element.  The lengths of
neighbouring lines are summed over a sliding window.  Where the sums surge the article
begins, where they dive to next to nothing it ends, and the text between is kept.  Links
weigh nothing, nor do parts that their element or name marks as something else, such as menus,
adverts or comments; these are left out wherever they stand.  Where a page marks its article
itself, lines elsewhere weigh nothing, and any text in it is a surge.
"""

from __future__ import annotations

import html
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfeed.llm.texts import Block, with_text_results

#: Lines in a window.
WINDOW = 3
#: Letters in a window from which on a page's text surges, if its fullest window has four times as many.
SURGE = 80

# What never ends runs to the end of the page, as in a browser, so each letter is read once.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title|svg|textarea|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9-]*)(?P<attributes>(?:[^>=]+|=\s*\"[^\"]*(?:\"|\Z)|=\s*'[^']*(?:'|\Z)|=)*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s\"'>]+))", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where one of these begins, unless a list or table of its own lies between.
_ENDED_BY = {
    "a": {"a"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
}
_OWN_PARTS = frozenset("ul ol menu dl table article main section".split())
_ELSEWHERE = frozenset("nav aside footer form button select menu dialog".split())
_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
#: Words in the class or id of elements that hold something else than the article.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice"
    " notices alert popup modal overlay newsletter subscribe subscription signup login menu nav navbar navigation breadcrumb"
    " breadcrumbs toolbar sidebar widget widgets related recommended teaser teasers share sharing social comment comments"
    " disqus replies reply respond footer masthead topbar pagination pager".split()
)
#: Words beside a mark that say that it is about something inside, or missing.
_ABOUT = frozenset("has with no without".split())


def _part(name: str, attributes: str, in_article: bool) -> str | None:
    """``article`` or ``elsewhere`` for elements that say what they hold."""
    given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
    role = given.get("role", "").lower()
    if name in ("article", "main") or role in ("main", "article") or given.get("itemprop") == "articleBody":
        kind = "article"
    elif name in _ELSEWHERE or role in _ROLES or (name == "header" and not in_article):
        return "elsewhere"
    else:
        kind = None
    if name in ("html", "body", "main"):
        return kind
    words = {w.lower() for key in ("class", "id") for w in _NAME_PART.findall(given.get(key, ""))}
    return "elsewhere" if words & _MARKS and not words & _ABOUT else kind


class _Page:
    """A page as lines of text, each with its weight and the article elements around it."""

    def __init__(self, page: str):
        self.lines: list[str] = []
        self.weights: list[int] = []
        self.articles: list[tuple[int, ...]] = []
        self._text: list[str] = []
        self._weight = 0
        self._open: list[tuple[str, str | None]] = []
        self._count: dict[str, int] = {}
        self._around: tuple[int, ...] = ()
        self._elsewhere = self._links = self._found = 0
        place = 0
        for token in _TOKEN.finditer(page):
            self._add(page[place : token.start()])
            place = token.end()
            if token["name"]:
                self._tag(token["name"].lower(), bool(token["end"]), token["attributes"])
        self._add(page[place:])
        self._end_line()

    def _add(self, text: str) -> None:
        if text and not self._elsewhere:
            self._text.append(text)
            self._weight += 0 if self._links else len(text.strip())

    def _end_line(self) -> None:
        text = " ".join(html.unescape("".join(self._text)).split())
        self.lines.append(text)
        self.weights.append(self._weight if text else 0)
        self.articles.append(self._around)
        self._text, self._weight = [], 0

    def _tag(self, name: str, end: bool, attributes: str) -> None:
        if name == "br":
            self._add(" ")
        elif name not in _INLINE:
            self._end_line()
        if name in _VOID:
            return
        if end:
            if self._count.get(name):
                while self._close() != name:
                    pass
            return
        self._end_open(name)
        part = _part(name, attributes, bool(self._around))
        if name in _INLINE and name != "a" and part is None:
            return
        self._open.append((name, part))
        self._count[name] = self._count.get(name, 0) + 1
        self._links += name == "a"
        self._elsewhere += part == "elsewhere"
        if part == "article":
            self._found += 1
            self._around = (*self._around, self._found)

    def _end_open(self, name: str) -> None:
        """End what the start of element ``name`` ends: a paragraph before any block, an item before the next."""
        if name not in _INLINE and self._count.get("p"):
            while self._close() != "p":
                pass
        for i in range(len(self._open) - 1, -1, -1):
            opened = self._open[i][0]
            if name in _ENDED_BY.get(opened, ()):
                while len(self._open) > i:
                    self._close()
            elif opened in _OWN_PARTS or name not in _ENDED_BY:
                return

    def _close(self) -> str:
        name, part = self._open.pop()
        self._count[name] -= 1
        self._links -= name == "a"
        self._elsewhere -= part == "elsewhere"
        if part == "article":
            self._around = self._around[:-1]
        return name


def _marked_article(page: _Page) -> int | None:
    """The innermost article element that holds most of the text within such elements."""
    sums: dict[int, int] = {}
    for weight, around in zip(page.weights, page.articles):
        for article in around:
            sums[article] = sums.get(article, 0) + weight
    most = max(sums.values(), default=0)
    return max((a for a, weight in sums.items() if 2 * weight > most), default=None) if most else None


def main_text(page: str) -> str:
    """The article of a page, a line for each of its blocks; nothing for a page without text."""
    parsed = _Page(page)
    article = _marked_article(parsed)
    # empty lines are only where elements meet
    lines = [x for x in zip(parsed.lines, parsed.weights, parsed.articles) if x[0]]
    if article is not None:
        lines = [(line, weight + 1, around) for line, weight, around in lines if article in around]
    weights = [weight for _, weight, _ in lines]
    sums = [sum(weights[i : i + WINDOW]) for i in range(max(len(lines) - WINDOW, 0) + 1)]
    limit = 0 if article is not None else min(SURGE, max(sums) / 4)
    wanted = sorted({j for i, total in enumerate(sums) if total > limit for j in range(i, min(i + WINDOW, len(lines)))})
    # a surge begins, and a dive ends, with a line that weighs something
    while wanted and not weights[wanted[0]]:
        wanted.pop(0)
    while wanted and not weights[wanted[-1]]:
        wanted.pop()
    return "\n".join(lines[i][0] for i in wanted)


def article_texts(pages: DataFrame, keep: list[str], page: str = "html") -> DataFrame:
    """The ``keep`` columns of ``pages``, and ``text`` and ``n_chars`` of the article in column ``page``.

    A missing page is an empty one.  Kept columns named like the results are replaced.
    """
    def extract(block: Block) -> dict:
        texts = [main_text(t) for t in block.texts()]
        return {"text": texts, "n_chars": [len(t) for t in texts]}

    kept = [c for c in keep if c not in ("text", "n_chars")]
    return with_text_results(pages.select(*kept, F.col(page).alias("text")), extract, "text string, n_chars bigint", kept)


def page_articles(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page."""
    return article_texts(spark.read.parquet(f"{location}/pages.parquet"), ["page_id", "url"])
