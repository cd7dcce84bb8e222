"""The main text of web pages.

The standard library's parser streams through a page once. Its events cut the page into lines
of text (one per paragraph, heading, list entry and so on), and each line gets the ratio of its
text to the tags around it: prose has long lines and few tags, menus the opposite. The ratios
are smoothed with a Gaussian, so a short paragraph between long ones counts as prose, and lines
above a threshold form clusters. The content region is the article (or else the main element)
that holds most of the clustered text, and on pages without one the smallest part that holds all
of it; all its lines are kept, however short. Parts whose element or class says that they are
something else (menus, footers, adverts, comments) never take part, but they can't hide an article
that is within them, nor text that follows because their end is missing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.corpus import read_corpus, texts_of

SMOOTHING_LINES = 1.0
# A line belongs to a cluster if its smoothed ratio is at least this share of the mean.
THRESHOLD = 0.5
# An article is the content region if it holds at least this share of the clustered text.
REGION_SHARE = 0.8

# Elements that never hold a page's own text.
_NO_TEXT = frozenset("head script style noscript template iframe object svg button select textarea".split())
# Elements that stand beside the article, unless the article is within them. Of these, a form can
# hold the text of a page without an article.
_ASIDE = frozenset("nav aside dialog menu footer header".split())
_FORMS = frozenset(["form", "fieldset"])
# Elements that group parts of a page; only these are followed as they open and close.
_GROUPS = _NO_TEXT | _ASIDE | _FORMS | frozenset("html body main article section div ul ol dl table figure".split())
# Elements that start and end a line. All others run on within it, unknown ones included.
_BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section summary table tbody "
    "td tfoot th thead title tr ul".split()
)
# Elements that can stand in a page's head; any other one ends it, as pages may leave out </head>.
_IN_HEAD = frozenset("head title meta link base style script noscript template".split())
# Words in an element's class, id or role that mark it as something beside the article.
_BESIDE = frozenset(
    "ad ads advert adverts advertisement sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs "
    "sidebar footer cookie cookies consent notice notices popup modal newsletter subscribe share social related "
    "recommended comment comments disqus complementary contentinfo".split()
)
_WORDS = re.compile(r"[a-z]+").findall


@dataclass
class Line:
    """A line of text, the tags since the last one, and the innermost group that it lies in."""

    text: str
    tags: int
    group: int


class PageLines(HTMLParser):
    """A page's lines of text and its groups; group 0 is the page.

    Groups are numbered as they open, so a group's number is higher than that of its ``parents``
    entry, and sums go up the tree in one pass. ``asides`` has the groups whose element stands
    beside the article, ``marked`` the forms and those whose class, id or role says so, and
    ``articles`` those that are an article or the main element.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parents = [0]
        self.asides: set[int] = set()
        self.marked: set[int] = set()
        self.articles: dict[int, str] = {}
        # Groups around the first article and the first main element, and these themselves.
        self.around: set[int] = set()
        self._first_line = [0]
        # Lines that an element without an end hides.
        self._hidden: set[int] = set()
        self._open: list[tuple[str, int]] = [("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._tags = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append(Line(text, self._tags, self._open[-1][1]))
            self._tags = 0
        self._text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end_line()
        if self._open_tags["head"] and (tag == "body" or self._open[-1][0] == "head" and tag not in _IN_HEAD):
            self._leave("head")
        self._tags += 1
        if tag not in _GROUPS:
            return
        inside_article = self._open_tags["article"] + self._open_tags["main"] > 0
        group = len(self.parents)
        self.parents.append(self._open[-1][1])
        self._first_line.append(len(self.lines))
        self._open.append((tag, group))
        self._open_tags[tag] += 1
        names = {word for key, value in attrs if key in ("class", "id", "role") and value for word in _WORDS(value.lower())}
        # An article within another one can be a comment; one of its own is never beside the text.
        whole = tag in ("html", "body", "main") or tag == "article" and not inside_article
        if tag in _ASIDE and not (tag == "header" and inside_article):
            self.asides.add(group)
        elif tag in _FORMS or not whole and not names.isdisjoint(_BESIDE):
            self.marked.add(group)
        if tag in ("article", "main"):
            if tag not in self.articles.values():
                self.around.update(number for _, number in self._open)
            self.articles[group] = tag

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag == "svg":
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_line()
        self._tags += 1
        if tag in _GROUPS:
            self._leave(tag)

    def _leave(self, tag: str) -> None:
        while self._open_tags[tag]:
            name, group = self._open.pop()
            self._open_tags[name] -= 1
            if name == tag:
                break
            self._left_open(name, group)

    def _left_open(self, tag: str, group: int) -> None:
        """Without an end, such an element would take in the text after it: only its first line counts."""
        if group in self.asides and tag != "footer":
            self.asides.remove(group)
            self._hidden.add(self._first_line[group])

    def handle_data(self, data: str) -> None:
        if not any(self._open_tags[tag] for tag in _NO_TEXT):
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()
        for tag, group in self._open:
            self._left_open(tag, group)

    def sums(self, lines: list[Line], values: Iterable[float]) -> list[float]:
        """For each group the sum over its lines, those of the groups within it included."""
        held = [0.0] * len(self.parents)
        for line, value in zip(lines, values, strict=True):
            held[line.group] += value
        for group in range(len(held) - 1, 0, -1):
            held[self.parents[group]] += held[group]
        return held

    def within(self, groups: set[int]) -> list[bool]:
        """For each group whether it is one of ``groups`` or lies in one."""
        inside = [0 in groups]
        for group in range(1, len(self.parents)):
            inside.append(group in groups or inside[self.parents[group]])
        return inside

    def own_lines(self) -> list[Line]:
        """The lines beside no article; the tags of what is left out count for the next line.

        No group that holds the first article or main element is left out. On a page without
        either, a mark doesn't count on a group that holds most of the text, unless lines as
        long as its own came before it, as they do before a long run of comments.
        """
        marked = self.marked - self.around
        if marked and not self.articles:
            lengths = [len(line.text) for line in self.lines]
            text, number = self.sums(self.lines, lengths), self.sums(self.lines, [1] * len(lengths))
            beside = self.within(marked | self.asides)
            longest = [0, *accumulate((0 if beside[line.group] else n for line, n in zip(self.lines, lengths, strict=True)), max)]
            for mark in [m for m in marked if 2 * text[m] > text[0]]:
                if longest[self._first_line[mark]] < text[mark] / number[mark]:
                    marked.remove(mark)
        beside, lines, tags = self.within(marked | self.asides - self.around), [], 0
        for i, line in enumerate(self.lines):
            tags += line.tags
            if not beside[line.group] and i not in self._hidden:
                lines.append(Line(line.text, tags, line.group))
                tags = 0
        return lines


def _smoothed(ratios: np.ndarray) -> np.ndarray:
    reach = int(3 * SMOOTHING_LINES)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING_LINES) ** 2)
    weight = np.convolve(np.ones(len(ratios)), kernel)[reach : reach + len(ratios)]
    return np.convolve(ratios, kernel)[reach : reach + len(ratios)] / weight


def _region(page: PageLines, held: list[float]) -> int:
    """The group that holds the content, given each group's clustered text."""
    # Groups are numbered as they open, so of those that hold enough the last is the innermost.
    group = max(group for group, length in enumerate(held) if length >= REGION_SHARE * held[0])
    articles = {}
    while group:
        articles[page.articles.get(group)] = group
        group = page.parents[group]
    return articles.get("article") or articles.get("main") or max(g for g, length in enumerate(held) if length >= held[0])


def main_text(html: str) -> str:
    """The lines of a page's content region, joined by line ends; empty if it has none.

    White space within a line becomes one space, and character references are decoded.
    """
    page = PageLines()
    page.feed(html)
    page.close()
    lines = page.own_lines()
    if not lines:
        return ""
    lengths = np.array([len(line.text) for line in lines], float)
    smoothed = _smoothed(lengths / np.array([max(1, line.tags) for line in lines]))
    clustered = np.where(smoothed >= THRESHOLD * smoothed.mean(), lengths, 0.0)
    inside = page.within({_region(page, page.sums(lines, clustered.tolist()))})
    return "\n".join(line.text for line in lines if inside[line.group])


def main_text_column():
    """A function from an HTML column to its main text; null counts as an empty page."""

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in texts_of(html)], pa.string())

    return extract.asNondeterministic()


def extract_pages(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``: ``page_id, url, text, n_chars``.

    Null pages count as empty and have an empty text. Repeated rows each get their own, an empty
    table gives none, and other columns play no part.
    """
    return pages.select("page_id", "url", main_text_column()(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def html_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_corpus(spark, folder, "pages"))
