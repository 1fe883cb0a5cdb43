"""The main text of web pages.

A streaming parse turns a page into lines, each with its text, its number of tags
and the elements around it.  The text-to-tag ratio of the lines, smoothed by a
Gaussian, separates running text from navigation; the elements that hold the
running text are the article, and their lines are the page's text, short ones too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HIDDEN = frozenset("head script style template noscript title svg math iframe object select textarea button".split())
#: Elements that can stand in a head; any other one ends it.
IN_HEAD = frozenset("head base basefont bgsound link meta noframes noscript script style template title".split())
CHROME = frozenset("nav footer aside form menu dialog".split())
CHROME_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu".split())
#: Words of a class or id that mark what surrounds an article.
CHROME_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies disclaimer disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices"
    " pager pagination popup promo promotion related replies reply share sharing sidebar signup social sponsor sponsored"
    " subscribe subscription toolbar widget".split()
)
#: Words that leave a name of chrome one: ``share-buttons`` is chrome, ``related-work`` need not be.
BESIDE_NAMES = frozenset(
    "area articles bar block bottom box button buttons container form inner item items left links list posts right section"
    " site slot stories text top unit wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that mark a page's content.
CONTENT = frozenset("article main".split())
PAGE_HEADER = frozenset("header masthead topbar".split())
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that end when a sibling of the same kind begins.
SIBLINGS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
}
#: Elements that such an implied end does not leave.
SCOPES = frozenset("ul ol dl table article section div main body html".split())


#: Blocks that hold others; a short text in one of its own beside the article is a header or footer.
CONTAINERS = frozenset("html body div section center fieldset table header footer main article aside".split())
#: How a notice of rights begins or ends.
RIGHTS = re.compile(r"(?i)(?:©|\(c\)|copyright\b).*|.*\ball rights reserved\W*")

#: Marks of chrome around a text.  Markup seldom nests chrome; what lies deeper than this adds none.
Marks = tuple[int | str, ...]
MOST_MARKS = 16


class Element(NamedTuple):
    """An open element, with what holds for all inside it.  Elements are numbered in page order."""

    tag: str
    number: int
    hidden: bool = False
    chrome: Marks = ()
    link: bool = False
    in_article: bool = False
    block: int = 0  #: the innermost block element, itself included
    container: int = 0  #: the innermost container


class Line(NamedTuple):
    """The text of a block, the tags before it, and where it stands."""

    text: str
    tags: int
    chrome: Marks
    linked: int  #: how much of the text is links
    block: int
    container: int
    in_article: bool


OUTSIDE = Element("", 0)


class PageLines(HTMLParser):
    """Collects ``lines``: the texts of a page's blocks, in page order.

    A mark is the number of an element that is chrome by its kind, the negative number of one
    that is by its whole name, or a name that only contains a word of chrome.  ``articles`` has
    the tags and marks of the outermost elements marked as the page's content.  ``around``
    leads from each block element to the one around it, and ``last`` to the last element
    inside it, so what a page needs grows with its length, however deep it nests.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.articles: list[tuple[str, Marks]] = []
        self.pages: set[int] = {0}  # the html and body elements
        self.around: dict[int, int] = {0: 0}
        self.last: dict[int, int] = {}
        self.open: list[Element] = []
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.tags = self.count = self.linked = 0

    @property
    def inner(self) -> Element:
        return self.open[-1] if self.open else OUTSIDE

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers are not needed

    def end_line(self) -> None:
        if not self.parts:
            return
        text = " ".join("".join(self.parts).split())
        if text:
            at = self.inner
            self.lines.append(Line(text, self.tags, at.chrome, self.linked, at.block, at.container, at.in_article))
            self.tags = 0
        self.parts.clear()
        self.linked = 0

    def leave(self, position: int) -> None:
        for element in self.open[position:]:
            self.open_tags[element.tag] -= 1
            if element.block == element.number:
                self.last[element.number] = self.count
        del self.open[position:]

    def holds(self, outer: int, inner: int) -> bool:
        """Whether a block element is, or lies around, another one."""
        return outer == 0 or outer <= inner <= self.last.get(outer, self.count)

    def common(self, blocks: list[int]) -> int:
        """The innermost block element around all ``blocks``; that around the first and last of them is."""
        a, b = min(blocks), max(blocks)
        while a != b:
            a, b = sorted((a, self.around[b]))
        return a

    def chrome_marks(self, tag: str, attrs: dict[str, str | None]) -> Marks:
        """The mark of the element that begins, if it has one."""
        if not attrs and tag not in ("form", "header"):  # most elements
            return (self.count,) if tag in CHROME else ()
        if tag in ("html", "body"):
            return ()
        role = (attrs.get("role") or "").lower()
        if tag == "form" or role == "form":
            return (f"<form> {self.count}",)  # may hold a whole page
        if tag in CHROME or role in CHROME_ROLES or "hidden" in attrs:
            return (self.count,)
        if tag in CONTENT:
            return ()
        in_article = self.inner.in_article
        if tag == "header" and not in_article:
            return (self.count,)
        chrome = CHROME_NAMES if in_article else CHROME_NAMES | PAGE_HEADER
        names = (attrs.get("class") or "").split()
        if tag not in HEADINGS:  # the id of a heading repeats its words
            names += (attrs.get("id") or "").split()
        partly: Marks = ()
        for name in names:
            words = {p.lower() for p in NAME_PART.findall(name)}
            if words & chrome:
                if words <= chrome | BESIDE_NAMES:
                    return (-self.count,)
                if not in_article:
                    partly = partly or (name,)
        return partly

    def end_head(self) -> None:
        """Leaves a head that is open without need for its end tag."""
        for i, element in enumerate(self.open[:3]):
            if element.tag == "head":
                self.leave(i)
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "body" or (self.inner.tag == "head" and tag not in IN_HEAD):
            self.end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCKS:
            self.end_line()
            ending = ("p", *SIBLINGS.get(tag, ()))
            if any(self.open_tags[t] for t in ending):
                for i in range(len(self.open) - 1, -1, -1):
                    if self.open[i].tag in ending:
                        self.leave(i)
                    elif self.open[i].tag in SCOPES:
                        break
        if tag in VOID:
            return
        at = self.inner
        self.count += 1
        if tag in CONTENT and not at.in_article:
            self.articles.append((tag, at.chrome))
        named = dict(attrs)
        marks = self.chrome_marks(tag, named) if len(at.chrome) < MOST_MARKS else ()
        if tag in BLOCKS:
            self.around[self.count] = at.block
        if tag in ("html", "body"):
            self.pages.add(self.count)
        self.open_tags[tag] += 1
        self.open.append(
            Element(
                tag,
                self.count,
                at.hidden or tag in HIDDEN,
                at.chrome + marks,
                at.link or (tag == "a" and "href" in named),
                at.in_article or tag in CONTENT,
                self.count if tag in BLOCKS else at.block,
                self.count if tag in CONTAINERS else at.container,
            )
        )

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # outside SVG and MathML the slash has no meaning

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        if not self.open_tags[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                self.leave(i)
                break
            if self.open[i].tag in BLOCKS and tag not in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        if self.inner.tag == "head" and data.strip():
            self.end_head()
        if not self.inner.hidden:
            self.parts.append(data)
            if self.inner.link:
                self.linked += len(data.strip())


def running_text(lengths: np.ndarray, tags: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which lines are running text: their smoothed text-to-tag ratio lies in the upper of two clusters."""
    ratio = lengths / np.maximum(1, tags)
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    smooth = np.convolve(np.pad(ratio, reach, mode="edge"), kernel / kernel.sum(), mode="valid")
    low, high = smooth.min(), smooth.max()
    ordered = np.sort(smooth)
    sums = np.concatenate([[0.0], np.cumsum(ordered)])
    at = 0
    while low < high:  # two means in one dimension; each step lowers the spread, so this ends
        border = int(np.searchsorted(ordered, (low + high) / 2))
        if border in (0, at):
            break
        at = border
        low, high = sums[at] / at, (sums[-1] - sums[at]) / (len(ordered) - at)
    return smooth >= (low + high) / 2


def outside_chrome(page: PageLines, sigma: float) -> list[Line]:
    """The lines outside the page's chrome.

    What is marked as chrome but holds the page's content is a wrapper.  A form, or an
    element that a mere word of its name marks, is one around the only article or most
    of the running text.  Other chrome can be long, as comments are; it is a wrapper only
    if it holds most of the text and no article stands outside such chrome, or if there
    is no text elsewhere.
    """

    def holders(lines: list[Line]) -> set[int | str]:
        """The marks around most of the running text of ``lines``."""
        lengths = np.array([len(line.text) for line in lines], float)
        chosen = running_text(lengths, np.array([line.tags for line in lines], float), sigma)
        held: Counter[int | str] = Counter()
        for line, size in zip(lines, lengths * chosen, strict=True):
            for mark in set(line.chrome):
                held[mark] += size
        return {mark for mark, size in held.items() if 2 * size > (lengths * chosen).sum()}

    wrappers: set[int | str] = set()
    around = [{mark for mark in marks if isinstance(mark, int)} for _, marks in page.articles]
    if page.lines and around and all(around):
        wrappers = holders(page.lines) & set().union(*around)
    lines = [line for line in page.lines if all(isinstance(m, str) or m in wrappers for m in line.chrome)]
    if any(line.chrome for line in lines):
        content = [marks for tag, marks in page.articles if tag == "main"] or [m for _, m in page.articles]
        only = set(content[0]) if len(content) == 1 else set()
        wrappers |= {mark for mark in only | holders(lines) if isinstance(mark, str)}
        lines = [line for line in lines if wrappers.issuperset(line.chrome)]
    if lines:
        return lines
    named = [
        line for line in page.lines if all(isinstance(m, str) or m < 0 for m in line.chrome) and 2 * line.linked <= len(line.text)
    ]
    wrappers = holders(named) if named else set()
    return [line for line in named if wrappers.issuperset(line.chrome)] or named


def main_text(html: str, sigma: float = 1.0) -> str:
    """The article of a page, its blocks joined by empty lines.

    Chrome (menus, headers, footers, sidebars, adverts, notices, forms, comments)
    is left out.  Of the rest, the article is what stands in ``article`` and
    ``main`` elements, if they hold most of the running text.  On other pages it is
    the innermost element around all running text, with the headings and texts
    beside it.  Left out there are lines of links, notices of rights, and short texts in
    containers of their own before or after the running text: headers and footers without a mark.
    """
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = outside_chrome(page, sigma)
    if not lines:
        return ""
    lengths = np.array([len(line.text) for line in lines], float)
    chosen = running_text(lengths, np.array([line.tags for line in lines], float), sigma)
    marked = np.array([line.in_article for line in lines])
    if 2 * lengths[chosen & marked].sum() > lengths[chosen].sum():
        return "\n\n".join(line.text for line in lines if line.in_article)
    running = np.flatnonzero(chosen)
    article = page.common([page.around[lines[i].block] or lines[i].block for i in running])

    def belongs(place: int, line: Line) -> bool:
        between = running[0] <= place <= running[-1]
        if page.holds(article, line.block) and (between or article not in page.pages):
            return True
        beside = line.container in page.pages or page.holds(line.container, article)
        return beside and 2 * line.linked <= len(line.text) and not RIGHTS.fullmatch(line.text)

    return "\n\n".join(line.text for place, line in enumerate(lines) if belongs(place, line))


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``page_id, url, text`` of every page, from its whole HTML.

    Pages are parsed one at a time on the executors, without a shuffle.  NULL,
    empty and text-free pages give an empty text; broken markup is read as far as
    it goes.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"),
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([main_text(html.as_py()) for html in batch.column("html")], pa.string())
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), found], ["page_id", "url", "text"])

    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return rows.mapInArrow(parse, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
