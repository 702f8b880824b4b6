"""Main text of web pages by text density.

A page is read once as a stream of parser events. Each block element is a line: its text, the
number of tags in it, and the elements around it. A line's density is its text length by its
tags. The densities are smoothed with a Gaussian window and split by a threshold, their standard
deviation, into a dense and a thin cluster. The innermost element that holds nearly all text of
the dense lines is widened to the article or main element around it, or else to the outermost
element that adds no line made of links. Every line in it is returned in page order, so headings,
leads and short paragraphs stay. Elements that never hold an article's text (navigation, page headers,
footers, asides, forms, scripts, styles) and elements whose class, id or role names a menu, an advert,
a notice or comments are left out wherever they are. Such a name does not count on an element around
the page's article or around most of its text, as in a wrapper called ``with-sidebar``, nor an id made
from a heading, as in ``social-impact``. The header inside an article holds its title and stays.

Null and empty pages, and pages without content, give the empty text. Rows that repeat are each
returned; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMOOTHING = 1.0       # standard deviation of the window, in lines
REGION_SHARE = 0.9    # of the dense text that the content region must hold

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = frozenset("head script style noscript template nav header footer aside form button select textarea iframe "
                    "svg math canvas object audio video dialog menu title".split())
BLOCKS = frozenset("html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table thead "
                   "tbody tfoot tr td th caption figure figcaption address hr details summary fieldset center".split())
CONTENT = frozenset(("main", "article"))
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Words in a class, id or role that name something beside the article.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumbs?|sidebar|aside|header|masthead|footer|"
    r"comments?|replies|disqus|cookies?|consent|notices?|alert|popup|modal|overlay|newsletter|subscribe|signup|login|search|"
    r"share|sharing|social|related|recommended|widget|pagination|toolbar|contentinfo|complementary|navigation)(?:$|[\s_-])", re.I)


class _Lines(HTMLParser):
    """Collects (text, tags, innermost block element) of every line, and which are mostly links.

    Elements are numbered as they open, so those inside element e have the numbers from e to
    ``last[e]``; 0 stands for the page. Work and memory do not depend on how deep elements lie.
    """

    def __init__(self, ignored: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.ignored = ignored  # elements whose class, id and role do not count
        self.open: list[tuple[str, int, bool]] = []  # name, number, left out
        self.names: Counter = Counter()  # of the open elements
        self.skipped: set[int] = set()  # open elements that never hold an article's text
        self.blocks, self.named = [0], [0]  # open block elements, and those named like something beside the article
        self.parent, self.last = {0: 0}, {}  # of blocks and named elements: the next one around
        self.named_parent = {0: 0}
        self.named_text: Counter = Counter()  # characters by innermost named element
        self.articles: list[tuple[bool, int, int]] = []  # whether main, how many named elements around it, the innermost
        self.ids: dict[str, list[int]] = {}  # open elements that only their id names, by id
        self.headed: set[int] = set()  # those whose id repeats a heading in them
        self.lines: list[tuple[str, int, int]] = []
        self.text: list[str] = []
        self.heading: list[str] = []
        self.content: set[int] = set()  # article and main elements
        self.menu_like: list[bool] = []
        self.tags = self.made = self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.blocks[-1]))
            self.menu_like.append(2 * self.linked > len(text))
        self.text, self.tags, self.linked = [], 0, 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS or tag in SKIPPED:
            self.end_line()
            if self.names["p"]:  # a block ends an open paragraph
                self.leave(self.level("p"))
        if tag in BLOCKS and self.names["head"]:  # and the head, which need not be closed
            self.leave(self.level("head"))
        if tag in CONTENT and self.skipped:
            # An element that was never closed; an article does not lie in a menu or a header.
            self.leave(next(i for i, (_, number, _) in enumerate(self.open) if number in self.skipped))
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        self.made += 1
        # The header of an article holds its title; that of the page does not.
        skipped = tag in SKIPPED and not (tag == "header" and self.names["article"])
        beside = skipped or tag not in ("html", "body", *CONTENT, *HEADINGS) and self.made not in self.ignored and self.is_beside(attrs)
        if tag in BLOCKS:
            self.parent[self.made] = self.blocks[-1]
            self.blocks.append(self.made)
        if tag in CONTENT:
            self.content.add(self.made)
            self.articles.append((tag == "main", len(self.named), self.named[-1]))
        if beside and not skipped:
            self.named_parent[self.made] = self.named[-1]
            self.named.append(self.made)
        if tag in HEADINGS:
            self.heading = []
        self.names[tag] += 1
        if skipped:
            self.skipped.add(self.made)
        self.open.append((tag, self.made, beside or bool(self.open) and self.open[-1][2]))

    def is_beside(self, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether class, id or role name something beside the article."""
        values = {k: v for k, v in attrs if v}
        if BESIDE.search(f"{values.get('class', '')} {values.get('role', '')}"):
            return True
        if not BESIDE.search(values.get("id", "")):
            return False
        self.ids.setdefault(_slug(values["id"]), []).append(self.made)
        return True

    def level(self, tag: str) -> int:
        """Place of the innermost open ``tag``."""
        level = len(self.open) - 1
        while self.open[level][0] != tag:
            level -= 1
        return level

    def leave(self, level: int) -> None:
        for name, number, _ in self.open[level:]:
            self.names[name] -= 1
            self.skipped.discard(number)
            self.last[number] = self.made
        first = self.open[level][1]
        for stack in (self.blocks, self.named):
            while stack[-1] >= first:
                stack.pop()
        del self.open[level:]

    def handle_endtag(self, tag):
        self.tags += 1
        if not self.names[tag]:
            return
        level = self.level(tag)
        if any(name in BLOCKS or name in SKIPPED for name, _, _ in self.open[level:]):
            self.end_line()
        if tag in HEADINGS:
            self.headed.update(number for number in self.ids.get(_slug("".join(self.heading)), ()) if number not in self.last)
        self.leave(level)

    def handle_data(self, data):
        if self.names and any(self.names[h] for h in HEADINGS):
            self.heading.append(data)
        if not self.skipped:
            self.named_text[self.named[-1]] += len(data.strip())
        if not (self.open and self.open[-1][2]):
            self.text.append(data)
            if self.names["a"]:
                self.linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self.end_line()
        for _, number, _ in self.open:
            self.last[number] = self.made
        self.last[0] = self.made


def _slug(text: str) -> str:
    """A heading as ids spell it: lower-case words joined by hyphens."""
    return "-".join(re.findall(r"\w+", text.lower().replace("_", " ")))


def _summed(own: Counter, parent: dict[int, int]) -> Counter:
    """Sums over each element and those inside it."""
    total = Counter(own)
    for element in sorted(parent, reverse=True)[:-1]:  # what lies inside has the greater number; 0 is last
        total[parent[element]] += total[element]
    return total


def smooth(values: np.ndarray, deviation: float = SMOOTHING) -> np.ndarray:
    """Gaussian average over neighbouring lines; at the ends over those that exist."""
    reach = int(3 * deviation)
    window = np.exp(-0.5 * (np.arange(-reach, reach + 1) / deviation) ** 2)
    weight = np.convolve(np.ones(len(values)), window)[reach:reach + len(values)]
    return np.convolve(values, window)[reach:reach + len(values)] / weight


def _wrappers(parser: _Lines) -> frozenset[int]:
    """Named elements around the article that has the fewest of them, or around most of the text."""
    held = _summed(parser.named_text, parser.named_parent)
    total = held[0]
    if not parser.articles:
        return frozenset(element for element, n in held.items() if element and 2 * n > total)
    is_main, _, element = min(parser.articles, key=lambda a: (not a[0], a[1]))
    around = set()
    # Without a main element, articles beside a longer text can be comments.
    while element and (is_main or 2 * parser.named_text[0] <= total):
        around.add(element)
        element = parser.named_parent[element]
    return frozenset(around)


def _widened(region: int, parser: _Lines) -> int:
    """The article or main element around a region, or the outermost element that adds no menu-like line."""
    outward = [region]
    while parser.parent[outward[-1]]:
        outward.append(parser.parent[outward[-1]])
    content = next((element for element in outward if element in parser.content), None)
    if content is not None:
        return content
    menus = _summed(Counter(element for (_, _, element), menu in zip(parser.lines, parser.menu_like) if menu), parser.parent)
    for element in outward[1:]:
        if menus[element] > menus[region]:
            break
        region = element
    return region


def _read(html: str, ignored: frozenset[int] = frozenset()) -> _Lines:
    parser = _Lines(ignored)
    parser.feed(html)
    parser.close()
    return parser


def main_text(html: str | None) -> str:
    """The article's blocks, one per line, white space in a block turned into single spaces."""
    parser = _read(html or "")
    if parser.headed:
        ignored = frozenset(parser.headed)
        parser = _read(html or "", ignored)
    else:
        ignored = frozenset()
    wrappers = _wrappers(parser) if parser.named_text.keys() - {0} else None
    if wrappers:
        parser = _read(html or "", wrappers | ignored)
    lines = parser.lines
    if not lines:
        return ""
    density = smooth(np.array([len(text) / max(1, tags) for text, tags, _ in lines]))
    dense = density >= min(density.std(), density.max())
    own: Counter = Counter()
    for (text, _, element), is_dense in zip(lines, dense.tolist()):
        own[element] += len(text) * is_dense
    held = _summed(own, parser.parent)
    region = max(element for element, n in held.items() if n >= REGION_SHARE * held[0])

    def inside(element: int) -> bool:
        return region <= element <= parser.last[region]

    if region and len({element for _, _, element in lines if inside(element)}) == 1:
        # The region is one block: its parent holds the short blocks beside it.
        region = parser.parent[region] or region
    if region:
        region = _widened(region, parser)
    return "\n".join(text for text, _, element in lines if inside(element))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(h.as_py()) for h in batch.column("html")], pa.string())
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of every row of ``pages`` (``page_id``, ``url``, ``html``)."""
    rows = pages.select("page_id", "url", F.col("html"))
    id_type = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(_extract, f"page_id {id_type}, url string, text string")
