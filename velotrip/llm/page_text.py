"""Main text of web pages by line-block distribution.

Markup is stripped so that every block of the page becomes a line.  Menus,
adverts and other parts that a page marks as such become empty lines.

The main text is found by weight.  A line weighs as much as it has text
outside links.  Where a page marks its article, the lines in it weigh alike,
and all others become empty.  The weights are summed over a sliding window of
lines: the sum surges where the main text sets in and dives to nothing where
it ends.  All text between a surge and its dive is kept, short lines included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from velotrip.llm.batches import record_batches, text_groups

# Lines summed in a window, and so empty lines between separate parts.
WINDOW = 3

# A part surges if its highest window reaches this share of the page's highest.
SURGE = 0.25

# Elements whose content is not text of the page.
UNSEEN = "script|style|title|textarea|template|noscript|svg|annotation|iframe|object|select|canvas|video|audio"

# Elements that never hold the article's text.
BESIDES = {"nav", "footer", "aside", "form", "dialog", "button", "menu"}

# Words in an element's class, id or role that mark a part beside the article.
BESIDES_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "commentlist", "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "dialog",
    "disclaimer", "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "notices", "notification", "pager", "pagination", "popup", "promo", "promotion", 
    "recommended", "related", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "topbar",
}

# Of those, the words for parts that often hold more text than the article.
# Readers' comments may be marked as articles too.
OFTEN_LONG = {"comment", "comments", "commentlist", "consent", "cookie", "cookies", "disqus", "gdpr"}

# Names that tell what stands near or within an element, or that are phrases,
# like comment-free and menu-of-the-day.
STATE = re.compile(r"(?<![\w-])(?:(?:has|no|with|without)-[\w-]+|[\w-]+-(?:free|less|of|for|and|the)(?![a-z0-9])[\w-]*)")

# A header with one of these words belongs to the article.
OF_ARTICLE = {"article", "content", "entry", "post", "story"}

INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr",
    # Formulas.
    "math", "mi", "mn", "mo", "mrow", "ms", "mspace", "mtext", "mfrac", "mroot", "msqrt", "mstyle", "msub", "msubsup",
    "msup", "mover", "munder", "munderover", "mpadded", "semantics",
}

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNSEEN})\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""([^\s"'=<>/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@dataclass
class Line:
    text: str
    weight: int
    within: str  # "article", or else "main", if it stands in such an element


class Outline:
    """Where the elements of a page end, and which of them hold its article."""

    def __init__(self, html: str, marks: list[re.Match[str]]):
        self.ends: dict[int, int] = {}  # of each closed element, by the number of its mark
        self._firsts: dict[str, int] = {}
        self._unlinked = [0]  # characters outside links in front of each mark
        opened: dict[str, list[int]] = {}
        at, in_link = 0, False
        for i, found in enumerate(marks):
            text = 0 if in_link else len(html[at : found.start()].strip())
            self._unlinked.append(self._unlinked[-1] + text)
            at = found.end()
            if found[3] is None:
                continue
            tag = found[3].lower()
            if tag == "a":
                in_link = not found[2]
            if not found[2]:
                opened.setdefault(tag, []).append(i)
                if tag in ("article", "main", "h1"):
                    self._firsts.setdefault(tag, i)
            elif opened.get(tag):
                self.ends[opened[tag].pop()] = i
        self._total = self._unlinked[-1] + len(html[at:].strip())

    def wraps_article(self, i: int, often_long: bool = False) -> bool:
        """Whether the element holds the first headline or mark of the main
        text or, unless such elements are ``often_long``, the first article or
        most of the text outside links."""
        end = self.ends.get(i, i)
        if any(i < self._firsts.get(tag, i) < end for tag in ("main", "h1")):
            return True
        if often_long:
            return False
        text = self._unlinked[end + 1] - self._unlinked[i + 1]
        return i < self._firsts.get("article", i) < end or 2 * text > self._total


def _is_beside(tag: str, attributes: str, in_article: bool, outline: Outline, i: int) -> bool:
    """Whether an element, opened by the page's ``i``-th mark, stands beside
    the article's text."""
    if tag == "form" and outline.wraps_article(i):
        return False
    if tag in BESIDES or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    given = {name.lower(): "".join(values) for name, *values in ATTRIBUTE.findall(attributes)}
    if "hidden" in given or NOT_SHOWN.search(given.get("style", "")):
        return True
    names = " ".join(given.get(name, "") for name in ("class", "id", "role")).lower()
    words = set(re.split(r"[^a-z0-9]+", STATE.sub("", names)))
    named = not BESIDES_NAMES.isdisjoint(words) or "header" in words and not in_article and words.isdisjoint(OF_ARTICLE)
    return named and not outline.wraps_article(i, not OFTEN_LONG.isdisjoint(words))


def page_lines(html: str) -> list[Line]:
    """The page's blocks in order, with empty lines where parts were left out."""
    lines: list[Line] = []
    texts: list[str] = []
    linked = depth = 0
    opened = {"article": 0, "main": 0}
    in_link = False
    beside = ""  # the element being left out, and whether the page closes it
    closed = True

    def within() -> str:
        return next((tag for tag, n in opened.items() if n), "")

    def end_line() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(texts)).split())
        if text:
            lines.append(Line(text, max(0, len(text) - 2 * linked), within()))
        texts.clear()
        linked = 0

    def part() -> None:
        end_line()
        lines.extend(Line("", 0, within()) for _ in range(WINDOW))

    at = 0
    marks = list(MARKUP.finditer(html))
    outline = Outline(html, marks)
    for i, found in enumerate(marks):
        if not beside and found.start() > at:
            texts.append(html[at : found.start()])
            linked += in_link * (found.start() - at)
        at = found.end()
        if found[3] is None:
            continue
        ends, tag = bool(found[2]), found[3].lower()
        if beside:
            if tag == beside and tag not in VOID:
                depth += -1 if ends else 1
            if depth == 0 or not closed and not ends and tag in ("article", "main", "h1"):
                beside = ""
            if beside or tag not in ("article", "main", "h1"):
                continue
        if tag == "a":
            in_link = not ends
        elif tag in ("article", "main"):
            part()
            opened[tag] = max(0, opened[tag] + (-1 if ends else 1))
        elif not ends and tag not in VOID and _is_beside(tag, found[4], bool(within()), outline, i):
            if not within():
                part()
            elif tag not in INLINE:
                end_line()
            beside, depth, closed = tag, 1, i in outline.ends
        elif tag not in INLINE:
            end_line()
    if not beside:
        texts.append(html[at:])
    end_line()
    return lines


def main_text(html: str | None) -> str:
    """The main text of a page; empty for a null or empty page, or without one."""
    lines = page_lines(html or "")
    marks = {line.within for line in lines if line.text}
    if marks - {""}:
        # Beside an article, "main" also holds links to other pages.
        whole = "article" if "article" in marks else "main"
        inside = (line.text and (line.within == whole or line.within and line.weight) for line in lines)
        lines = [Line(line.text, 1, whole) if kept else Line("", 0, "") for line, kept in zip(lines, inside)]
    if not lines:
        return ""
    weights = np.array([line.weight for line in lines])
    sums = np.convolve(weights, np.ones(WINDOW, int))  # of the window that ends at each line
    # A part runs from where the sum leaves zero to where it is back there.
    rising = np.flatnonzero(np.diff(np.concatenate([[0], sums > 0, [0]]).astype(int)))
    highest = sums.max()
    kept = []
    for surge, dive in zip(rising[::2], rising[1::2], strict=True):
        if sums[surge:dive].max() >= SURGE * highest:
            kept += [line.text for line in lines[surge : dive - WINDOW + 1] if line.text]
    return " ".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are
    ignored.  ``text`` is empty where a page has no main text; rows are
    handled one by one, so repeated and null ids are kept as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for keys, pages in text_groups(batches):
                for (page_id, url), html in zip((key.values() for key in keys), pages, strict=True):
                    text = main_text(html)
                    yield page_id, url, text, len(text)

        schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "text": pa.string(), "n_chars": pa.int64()})
        yield from record_batches(rows(), schema, 500)

    return pages.selectExpr("struct(page_id, url) AS page", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )
