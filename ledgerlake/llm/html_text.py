"""Extract the main text of web pages by comparing pages of the same host.

A page is cut into text lines, one per block element.  Pages are sorted by host
and URL path, and each is paired with its neighbours there; such pages mostly come
from one template.  Their lines are aligned by longest common subsequence, and the
lines that a page shares with the neighbours on both sides are deleted as template.
Neighbours that share three quarters of their text are copies of one page, such as
its print view, and tell nothing about the template; they are passed over.

Templates also hold lines that differ from page to page, such as menus and adverts,
so elements that say by their name, class or role what they are (navigation,
sidebars, notices, form controls, reader comments and the like) are left out first,
unless they hold an article or most of the page's text: then they are its frame.  (A
footer or nav element is one however long it is, if it holds no article.)  And
pages may share real sentences, so a page with an article element keeps all lines
of it, shared or not.

Defined results for unusual rows: null and empty pages give empty text; a markup
that breaks off ends there; a page that has only copies beside it keeps
all lines; the first and last pages of a task compare with their one neighbour
there; repeated rows are all returned; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.url_rules import url_host, url_path

RAW = "script|style|title|noscript|template|textarea|iframe|svg|object|select"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*(?:>|\Z)|</?[a-z][^>]*(?:>|\Z)|<\Z",
    re.IGNORECASE | re.DOTALL,
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
OUTSIDE = frozenset("nav footer aside button dialog menu head datalist".split())
NEVER_STORY = frozenset("nav footer button menu head datalist label legend".split())
FORM_LABELS = frozenset(("label", "legend"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN = frozenset(("article", "main"))
CELLS = frozenset("td th caption".split())
TABLE_PARTS = frozenset("thead tbody tfoot tr td th caption".split())
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr main menu nav ol p pre search section table ul".split()
)
# Elements that an opening tag ends if their own closing tag was omitted, and
# the elements that it does not reach beyond.
LISTS = CELLS | {"ul", "ol", "menu", "dir", "dl", "table"}
ENDS = {
    **dict.fromkeys(ENDS_PARAGRAPH, (frozenset("p"), CELLS | {"table", "button"})),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (TABLE_PARTS, frozenset(("table",)))),
    **dict.fromkeys(("td", "th"), (frozenset(("td", "th", "caption")), frozenset(("tr", "table")))),
    "li": (frozenset(("li",)), LISTS),
    "dt": (frozenset(("dt", "dd")), LISTS),
    "dd": (frozenset(("dt", "dd")), LISTS),
    "tr": (frozenset(("tr", "td", "th", "caption")), frozenset(("table",))),
}
LABELS = frozenset(("class", "id", "role"))
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle sponsor sponsored "
    "promo promotion banner sidebar widget-area menu main-menu nav-menu nav navbar navigation main-nav main-navigation "
    "site-nav site-navigation post-navigation top-nav breadcrumb breadcrumbs footer site-footer page-footer masthead "
    "site-header cookie cookies cookie-banner cookie-consent cookie-notice consent notice gdpr newsletter newsletter-signup "
    "subscribe comment comments comments-area comment-list comment-form comment-respond disqus disqus-thread share sharing "
    "share-buttons social social-links social-share related related-articles related-posts popup modal pagination pager "
    "search search-form contentinfo complementary alert".split()
)
ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none")


class Page(NamedTuple):
    """One page on its way through the comparison."""

    key: object
    url: str | None
    host: str
    path: str
    lines: list[str]
    in_article: list[bool]


def stands_outside(name: str, attributes: str, in_article: bool, in_form: bool) -> bool:
    """Whether an element names itself as something beside the main text.  An
    article's own header holds its title and stays.  Ids in an article and on
    headings are link targets made from the text, and say nothing."""
    if name in OUTSIDE or (name == "header" and not in_article) or (in_form and name in FORM_LABELS):
        return True
    if not attributes or name in MAIN or name in ("html", "body"):
        return False
    for kind, *value in ATTRIBUTE.findall(attributes.lower()):
        text = "".join(value)
        if kind == "hidden" or (kind == "aria-hidden" and text.strip() == "true") or (kind == "style" and NOT_SHOWN.search(text)):
            return True
        if kind in LABELS and not (kind == "id" and (in_article or name in HEADINGS)):
            if not OUTSIDE_NAMES.isdisjoint(text.replace("_", "-").split()):
                return True
    return False


class Aside:
    """An element that names itself as something beside the main text."""

    def __init__(self, name: str, parent: Aside | None) -> None:
        self.name = name
        self.parent = parent
        self.has_article = False
        self.prose = 0
        self.left_out = False


class OpenElements:
    """The elements that are open at one place of a page, outermost first."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, Aside | None]] = []
        self.count: Counter[str] = Counter()
        self.asides: list[Aside] = []

    def open(self, name: str, aside: Aside | None) -> None:
        self.stack.append((name, aside))
        self.count[name] += 1
        if aside:
            self.asides.append(aside)

    def remove(self, start: int, stop: int) -> None:
        for name, aside in self.stack[start:stop]:
            self.count[name] -= 1
            if aside:
                self.asides.remove(aside)
        del self.stack[start:stop]

    def make_room(self, name: str) -> None:
        """End the elements that can't hold an element of this name."""
        names, limits = ENDS[name]
        if not any(self.count[n] for n in names):
            return
        start = len(self.stack)
        for at in range(len(self.stack) - 1, -1, -1):
            if self.stack[at][0] in names:
                start = at
            elif self.stack[at][0] in limits:
                break
        self.remove(start, len(self.stack))

    def close(self, name: str) -> None:
        """End the innermost element of this name and what is open in it.  A tag
        in a table cell ends nothing outside the cell, and an inline one no block."""
        if not self.count[name]:
            return
        limits = ("table",) if name in TABLE_PARTS else CELLS
        crossed = False
        for at in range(len(self.stack) - 1, -1, -1):
            found = self.stack[at][0]
            if found == name:
                self.remove(at, at + 1 if crossed else len(self.stack))
                return
            if found in limits and name != "table":
                return
            crossed = crossed or (name in INLINE and found not in INLINE)


def text_lines(markup: str) -> tuple[list[str], list[bool]]:
    """The text of each block outside left-out elements, white space joined, and
    whether it stands in an article or main element."""
    blocks: list[tuple[list[tuple[str, Aside | None]], bool]] = []
    pieces: list[tuple[str, Aside | None]] = []
    asides: list[Aside] = []
    elements = OpenElements()
    count = elements.count
    prose, at = 0, 0

    def add_text(text: str) -> None:
        nonlocal prose
        aside = elements.asides[-1] if elements.asides else None
        pieces.append((html.unescape(text), aside))
        if not count["a"]:  # menus are links, stories are not
            length = len(text.strip())
            prose += length
            if aside:
                aside.prose += length

    for tag in MARKUP.finditer(markup):
        if tag.start() > at:
            add_text(markup[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "br":
            add_text(" ")
        if name not in INLINE and pieces:
            blocks.append((pieces, count["article"] + count["main"] > 0))
            pieces = []
        if not tag[2] and name in ENDS:
            elements.make_room(name)
        if tag[2]:
            elements.close(name)
        elif name not in VOID:
            aside = None
            if name in MAIN and elements.asides:
                elements.asides[-1].has_article = True
            elif stands_outside(name, tag[4], count["article"] + count["main"] > 0, count["form"] > 0):
                aside = Aside(name, elements.asides[-1] if elements.asides else None)
                asides.append(aside)
            elements.open(name, aside)
    add_text(markup[at:])
    blocks.append((pieces, count["article"] + count["main"] > 0))

    for aside in reversed(asides):
        if aside.parent:
            aside.parent.prose += aside.prose
            aside.parent.has_article |= aside.has_article
    for aside in asides:
        # A long footer under a short story is still a footer.
        frame = aside.has_article or (aside.name not in NEVER_STORY and 2 * aside.prose > prose)
        aside.left_out = not frame or (aside.parent is not None and aside.parent.left_out)
    lines: list[str] = []
    in_article: list[bool] = []
    for pieces, protected in blocks:
        if line := " ".join("".join(text for text, aside in pieces if not (aside and aside.left_out)).split()):
            lines.append(line)
            in_article.append(protected)
    return lines, in_article


def shared_lines(lines: list[str], other: list[str]) -> list[bool]:
    """Which lines belong to a longest common subsequence with ``other``.

    Row by row, a number's bits mark where the subsequence grows, so a row costs
    a few operations on long integers."""
    where: dict[str, int] = {}
    for place, line in enumerate(other):
        where[line] = where.get(line, 0) | 1 << place
    everything = (1 << len(other)) - 1
    rows = [everything]
    for line in lines:
        matches = rows[-1] & where.get(line, 0)
        rows.append(((rows[-1] + matches) | (rows[-1] - matches)) & everything)
    shared, end = [False] * len(lines), len(other)
    for row in range(len(lines), 0, -1):
        # A cleared bit below end that the row before lacks: this line adds one.
        mask = (1 << end) - 1
        now, before = ~rows[row] & mask, ~rows[row - 1] & mask
        if now.bit_count() > before.bit_count():
            shared[row - 1] = True
            places = where[lines[row - 1]] & mask
            while (~rows[row - 1] & ((1 << places.bit_length() - 1) - 1)).bit_count() < before.bit_count():
                places &= (1 << places.bit_length() - 1) - 1
            end = places.bit_length() - 1
    return shared


def are_copies(page: Page, other: Page) -> bool:
    """Whether three quarters of the shorter page's text are lines of both."""
    if page.lines == other.lines:
        return True
    a, b = set(page.lines), set(other.lines)
    return 4 * sum(map(len, a & b)) >= 3 * min(sum(map(len, a)), sum(map(len, b)))


def main_text(page: Page, neighbours: list[Page]) -> str:
    """The page's lines without those outside its article that all its neighbours
    share; a sentence that only one of them quotes stays.  Copies of the page don't
    count as neighbours."""
    keep = [True] * len(page.lines)
    if not all(page.in_article):
        near = [n for n in neighbours if n.host == page.host and not are_copies(page, n)]
        if near:
            shared = zip(*[shared_lines(page.lines, other.lines) for other in near])
            keep = [protected or not all(x) for protected, x in zip(page.in_article, shared)]
    return "\n".join(line for line, kept in zip(page.lines, keep) if kept)


def page_texts(pages: Iterable[Page]) -> Iterator[tuple[object, str | None, str]]:
    """Key, url and main text of each of the sorted pages.

    Copies that follow each other wait together for the next other page.  They
    hold each line once, so many copies take little memory."""
    before: list[Page] = []
    copies: list[Page] = []
    fullest: list[Page] = []
    known: dict[str, str] = {}
    for page in pages:
        if not page.lines:
            yield page.key, page.url, ""
            continue
        if not (fullest and fullest[0].host == page.host and are_copies(fullest[0], page)):
            for copy in copies:
                yield copy.key, copy.url, main_text(copy, [*before, page])
            before, copies, fullest, known = fullest, [], [page], {}
        page = page._replace(lines=[known.setdefault(line, line) for line in page.lines])
        copies.append(page)
        # A short view may lack the template that the other copies show.
        if sum(map(len, page.lines)) > sum(map(len, fullest[0].lines)):
            fullest = [page]
    for copy in copies:
        yield copy.key, copy.url, main_text(copy, before)


def extract_text(pages: DataFrame) -> DataFrame:
    """id, url and text of every row of ``pages`` (id, url, html)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parsed() -> Iterator[Page]:
            for batch in batches:
                for row in range(batch.num_rows):
                    key, url, markup, host, path = (column[row].as_py() for column in batch.columns)
                    yield Page(key, url, host, path, *text_lines(markup or ""))

        def result(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [(), (), ()]
            types = (pa.int64(), pa.string(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["id", "url", "text"])

        rows: list[tuple] = []
        for row in page_texts(parsed()):
            rows.append(row)
            if len(rows) >= 500:
                yield result(rows)
                rows = []
        yield result(rows)

    keyed = pages.select("id", "url", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    order = ["host", "path", "id"]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order, "html").mapInArrow(run, "id long, url string, text string")
