"""Main text of web pages, by the differences between neighbouring pages.

A page is read into lines, one for each block element. Menus, footers, adverts
and the like are left out by their elements and class names. Each page is then
compared with the one that has the nearest address of the same host: both pages'
lines are aligned by their longest common subsequence. Lines that only this page
has are its own, and shared lines belong to the site's template. Copies of a page
are passed over.

Articles may quote each other, so page structure has the last word: an article or
main element with a line of the page's own is kept whole, and nothing outside it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.urls import url_host, url_path

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
SKIPPED = frozenset(
    "aside button dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split()
)
CONTENT = frozenset(("article", "main"))
#: Start tags that end an open element of the same kind, up to the element that surrounds them, as end tags may be left out.
IMPLIED_END = {
    "p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"
} | dict.fromkeys("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split(), "p")
#: A name with one of these tells how a page is laid out, not what an element holds.
TELLING = frozenset("closed disabled has hide hidden is no off on open show with without".split())
#: An open element beyond these isn't ended by a start tag.
ENCLOSING = frozenset("article aside body button div dl main nav ol section table td th ul".split())
#: Class, id or role names, or their parts before or after a hyphen, that mark a part that isn't the page's own text.
SKIPPED_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu nav
    navbar navigation newsletter notice notices popup promo promotion related reply replies share sharing sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)


def _marked(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a class, id or role names a part beside the text. Names such as no-sidebar or has-comments only tell of one."""
    for name in " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().split():
        parts = re.split(r"[^a-z]+", name)
        if not TELLING.intersection(parts) and SKIPPED_WORDS.intersection(parts):
            return True
    return False


class _Reader(HTMLParser):
    """Collects (line, number of the article or main element around it, 0 outside of these)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # element, skipped, content
        self.parts: list[str] = []
        self.lines: list[tuple[str, int]] = []
        self.articles = 0

    def _state(self) -> tuple[bool, int]:
        return self.open[-1][1:] if self.open else (False, 0)

    def flush(self) -> None:
        line = " ".join("".join(self.parts).split())
        if line:
            self.lines.append((line, self._state()[1]))
        self.parts.clear()

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.flush()
        self._end_implied(tag)
        if tag in VOID:
            return
        skipped, content = self._state()
        if tag == "main" and not any(t in SKIPPED for t, *_ in self.open):
            skipped = False  # whatever names it and its surroundings have, this is what the page is about
        elif not skipped and tag not in ("html", "body"):
            skipped = tag in SKIPPED or (tag == "header" and not content) or _marked(attrs)
        if tag in CONTENT and not content:
            self.articles += 1
            content = self.articles
        self.open.append((tag, skipped, content))

    def _end_implied(self, tag: str) -> None:
        ended = IMPLIED_END.get(tag, "").split()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in ended:
                del self.open[i:]
                break
            if not ended or self.open[i][0] in ENCLOSING:
                break

    def handle_startendtag(self, tag, attrs):
        if tag not in INLINE:
            self.flush()

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if self.open[i][0] in ("article", "main", "nav", "div", "section", "body") and tag in INLINE | {"p", "li"}:
                break  # a stray end tag doesn't close what surrounds it

    def handle_data(self, data):
        if not self._state()[0]:
            self.parts.append(data)


def read_page(html: str | None) -> list[tuple[str, int]]:
    """Lines of a page in order, each with the number of the article or main element around it (0: none)."""
    reader = _Reader()
    reader.feed(html if isinstance(html, str) else "")
    reader.close()
    reader.flush()
    return reader.lines


def page_lines(html: str | None) -> tuple[list[str], bool]:
    """Lines of a page in order, and whether its structure says that they are its text."""
    lines = read_page(html)
    inside = [line for line, content in lines if content]
    return (inside, True) if inside else ([line for line, _ in lines], False)


def own_text(lines: list[str], articles: list[int], shared: set[int], quoted: set[str]) -> list[str]:
    """The lines of a page's text, given which ones it has in common with its neighbour.

    ``articles`` has the number of the article or main element around each line. Elements that
    hold nothing but shared lines are left out, unless all do. Of a page without such elements,
    shared lines stay only if they are ``quoted`` from the neighbour's article.
    """
    if any(articles):
        own = {a for i, a in enumerate(articles) if a and i not in shared} or set(articles) - {0}
        return [line for line, a in zip(lines, articles) if a in own]
    return [line for i, line in enumerate(lines) if i not in shared or line in quoted]


def shared_lines(one: list[str], other: list[str]) -> set[int]:
    """Places in ``one`` of a longest common subsequence of both lists."""
    low = 0
    while low < min(len(one), len(other)) and one[low] == other[low]:
        low += 1
    high = 0
    while high < min(len(one), len(other)) - low and one[-1 - high] == other[-1 - high]:
        high += 1
    places = set(range(low)) | set(range(len(one) - high, len(one)))
    number = {line: i for i, line in enumerate(dict.fromkeys(one + other))}
    b = np.array([number[x] for x in other[low : len(other) - high]], np.int64)
    common = set(other[low : len(other) - high])
    at = [i for i in range(low, len(one) - high) if one[i] in common]
    a = np.array([number[one[i]] for i in at], np.int64)
    if len(a) and len(b):
        best = np.zeros((len(a) + 1, len(b) + 1), np.int32)
        for i in range(len(a) - 1, -1, -1):  # the longest subsequence of a[i:] and b[j:]
            best[i, :-1] = np.maximum(best[i + 1, :-1], np.where(b == a[i], best[i + 1, 1:] + 1, 0))
            best[i] = np.maximum.accumulate(best[i][::-1])[::-1]
        i = j = 0
        while best[i, j]:
            if a[i] == b[j]:
                places.add(at[i])
                i, j = i + 1, j + 1
            elif best[i + 1, j] >= best[i, j + 1]:
                i += 1
            else:
                j += 1
    return places


def nearly_equal(one: list[str], other: list[str]) -> bool:
    """Whether two pages are copies: all but a twentieth of the longer one's characters are in shared lines."""
    if one == other:
        return True
    longer, found = max(sum(map(len, one)), sum(map(len, other))), set(other)
    if sum(len(line) for line in one if line in found) < 0.95 * longer:
        return False
    return sum(len(one[i]) for i in shared_lines(one, other)) >= 0.95 * longer


def _without_template(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of each page by its differences from the nearest page that isn't its copy, given pages in order of host and path.

    Copies stand next to each other and are compared with the pages around
    them. If a host has nothing but near copies, they are compared with each
    other; equal pages keep all lines. ``articles`` may be left out if no page has any.
    """

    def nearness(a, b) -> int:
        if a is None or b is None or a.host != b.host or not a.host:
            return -1
        same = 0
        for x, y in zip(a.path.split("/"), b.path.split("/")):
            if x != y:
                break
            same += 1
        return same

    def rows(before, copies, after) -> pd.DataFrame:
        first = copies[0]
        variant = next((x for x in copies if x.lines != first.lines), None)
        out = []
        for page in copies:
            partner = before if nearness(before, page) >= nearness(page, after) else after
            if nearness(page, partner) < 0:
                partner = variant if page.lines == first.lines else first
            shared, quoted = set(), set()
            if nearness(page, partner) >= 0:
                shared = shared_lines(page.lines, partner.lines)
                quoted = {line for line, article in zip(partner.lines, partner.articles) if article}
            out.append((page.page_id, page.url, " ".join(own_text(page.lines, page.articles, shared, quoted))))
        return pd.DataFrame(out, columns=["page_id", "url", "text"])

    before, copies = None, []
    for batch in batches:
        articles = batch["articles"] if "articles" in batch else [[0] * len(x) for x in batch["lines"]]
        batch = batch.assign(lines=[list(x) for x in batch["lines"]], articles=articles)
        blank = batch["lines"].str.len() == 0  # nothing can be told from them about their neighbours
        yield batch.loc[blank, ["page_id", "url"]].assign(text="")
        for page in batch[~blank].itertuples(index=False):
            if copies and not (nearness(copies[-1], page) >= 0 and nearly_equal(copies[-1].lines, page.lines)):
                yield rows(before, copies, page)
                before, copies = copies[-1], []
            copies.append(page)
    if copies:
        yield rows(before, copies, None)


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``; pages without text, or null, have an empty one.

    Pages without a host, or alone in their part of the address order, keep all lines.
    """
    key = pages.schema["page_id"].dataType.simpleString()

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def read() -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [read_page(html) for html in batch["html"]]
                yield batch.drop(columns="html").assign(lines=[[x for x, _ in page] for page in found], articles=[[a for _, a in page] for page in found])

        return _without_template(read())

    addressed = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    ordered = addressed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return ordered.mapInPandas(texts, f"page_id {key}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
