"""Extract the main text of web pages.

Parser events are turned into lines of text, one for each block of the page. Each line has a ratio of
text to tags; the ratios are smoothed with a Gaussian, and a threshold finds the region that holds the
article. Regions that markup names as menus, adverts and the like are left out beforehand, unless the
article itself stands in them: a page may wrap everything in a form, or name its body "has-sidebar".
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from editpulse.llm.arrays import pieces

SMOOTHING = 1.5

# Elements that never have content of the article.
LEFT_OUT = frozenset(
    "head title script style noscript template nav aside button select textarea iframe svg canvas object menu dialog footer".split()
)
# Names in class, id or role, or parts of names between hyphens and underscores, that mark such a region.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header "
    "hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
REGIONS = frozenset("article aside body div footer header main section table td".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_SPACE = re.compile(r"\s+")
_PARTS = re.compile(r"[-_]+")
# A new one of these ends the one before it.
_ITEMS = frozenset("li dt dd tr td th".split())
_LISTS = frozenset("ul ol dl".split())


class Line(NamedTuple):
    """A block of the page. ``doubtful`` is the innermost region around it that may have to be left out."""

    text: str
    tags: int
    region: int
    article: bool
    doubtful: int


class Element(NamedTuple):
    """An open element. ``last_region`` and ``last_list`` are the places of the innermost ones up to it."""

    tag: str
    region: int
    left_out: bool
    article: bool
    doubtful: int
    last_region: int
    last_list: int


class Lines(HTMLParser):
    """Collects a :class:`Line` for each block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.text: list[str] = []
        self.tags = 0
        # The region around each region, which has a lower number.
        self.around = [0]
        # For each doubtful region the one around it, and whether an article begins inside it.
        self.doubtful: list[int] = [0]
        self.has_article = [True]
        self.open = [Element("", 0, False, False, 0, 0, 0)]
        # Places of the open elements by tag, so that no end tag has to search for its start.
        self.places: dict[str, list[int]] = defaultdict(list)

    def end_line(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            top = self.open[-1]
            self.lines.append(Line(text, self.tags, top.region, top.article, top.doubtful))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self._end_implied(tag)
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        top = self.open[-1]
        region, doubtful, place = top.region, top.doubtful, len(self.open)
        # What stands inside an article is part of it, as is a section of what is around it.
        if tag in REGIONS and tag != "section" and not top.article:
            self.around.append(region)
            region = len(self.around) - 1
        names = {name for key, value in attrs if key in ("class", "id", "role") and value for name in value.lower().split()}
        begins_article = tag in ("article", "main") and names.isdisjoint(LEFT_OUT_NAMES)
        parts = {part for name in names for part in _PARTS.split(name)}
        if begins_article:
            while doubtful and not self.has_article[doubtful]:
                self.has_article[doubtful] = True
                doubtful = self.doubtful[doubtful]
            doubtful = top.doubtful
        elif tag == "form" or (tag not in ("html", "body") and not (names | parts).isdisjoint(LEFT_OUT_NAMES)):
            self.doubtful.append(doubtful)
            self.has_article.append(False)
            doubtful = len(self.doubtful) - 1
        left_out = top.left_out or tag in LEFT_OUT or (tag == "header" and not top.article)
        last_region = place if tag in REGIONS else top.last_region
        last_list = place if tag in REGIONS or tag in _LISTS else top.last_list
        self.open.append(Element(tag, region, left_out, top.article or begins_article, doubtful, last_region, last_list))
        self.places[tag].append(place)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        places = self.places[tag]
        if places and (tag in REGIONS or places[-1] > self.open[-1].last_region):
            self._close(places[-1])

    def handle_data(self, data: str) -> None:
        if not self.open[-1].left_out:
            self.text.append(data)

    def _end_implied(self, tag: str) -> None:
        """A new block ends an open paragraph, and a new list item the one before it."""
        place = max(places[-1] for places in (self.places["p"], self.places[tag] if tag in _ITEMS else [], [0]) if places)
        if place and place >= self.open[-1].last_list:
            self._close(place)

    def _close(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()


def _without_doubtful(parser: Lines) -> list[Line]:
    """The lines outside of regions that are named as no part of the article.

    A region around an article stays; on a page that marks none, so does one with most of the text.
    """
    n = len(parser.doubtful)
    size = [0] * n
    for line in parser.lines:
        size[line.doubtful] += len(line.text)
    for region in range(n - 1, 0, -1):
        size[parser.doubtful[region]] += size[region]
    marked = any(line.article for line in parser.lines)
    stays = [True] * n
    for region in range(1, n):
        holds_it = parser.has_article[region] if marked else 2 * size[region] > size[0]
        stays[region] = stays[parser.doubtful[region]] and holds_it
    return [line for line in parser.lines if stays[line.doubtful]]


def main_text(html: str) -> str:
    """The blocks of the main text, joined by line feeds.

    Lines with a smoothed ratio above the threshold, the standard deviation of all ratios or half of
    the largest one, whichever is less, are content. The smallest region around all of them is kept
    whole, short lines included. Where a page marks its article, only lines inside it count.
    """
    parser = Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = _without_doubtful(parser)
    if any(line.article for line in lines):
        lines = [line for line in lines if line.article]
    if not lines:
        return ""
    ratios = np.array([len(line.text) / max(line.tags, 1) for line in lines])
    reach = np.arange(-4, 5)
    kernel = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    smooth = np.convolve(np.pad(ratios, 4, mode="edge"), kernel / kernel.sum(), mode="valid")
    threshold = min(ratios.std(), smooth.max() / 2)
    content = [line.region for line, value in zip(lines, smooth) if value >= threshold]
    # Regions are numbered as they open, so those inside a region follow it up to its last one.
    last = list(range(len(parser.around)))
    for region in range(len(last) - 1, 0, -1):
        last[parser.around[region]] = max(last[parser.around[region]], last[region])
    chosen, furthest = min(content), max(content)
    while last[chosen] < furthest:
        chosen = parser.around[chosen]
    return "\n".join(line.text for line in lines if chosen <= line.region <= last[chosen])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for each row; null or empty html gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            texts = [main_text(html) if html else "" for html in piece.column("html").to_pylist()]
            columns = [piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
