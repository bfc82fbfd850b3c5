"""The main text of raw web pages, by scoring the tree of containers.

Page furniture that its tag, role or name gives away is left out.  Every
paragraph that remains gives points for its length and its commas, less the
share of its text that lies in links, to the containers around it, fewer the
farther away.  The container with the most points holds the article; siblings
with a fair share of its points, and headings and full paragraphs beside it, belong to it too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HTML's elements without content, and those that only mark up text within a block.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small strike strong sub sup time tt u var".split()
)
# Inline too, but can be large enough to be left out whole.
SPANS = frozenset("span label output".split())
CONTAINERS = frozenset("article body center div main section td th".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# What a start tag ends if it is still open.
ENDED_BY = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}

FURNITURE_TAGS = frozenset(
    "aside audio button canvas datalist dialog embed fieldset footer form frameset head iframe map math menu nav noframes noscript object script select style svg template textarea title video".split()
)
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words that name page furniture, as the first or last word of a class or id.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus "
    "footer gdpr header masthead menu nav navbar navigation newsletter notice notices notification pager pagination paywall popup promo promoted "
    "related replies reply respond share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets".split()
)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Containers above a paragraph that get points from it.
REACH = 5
# A sibling needs this share of the best container's points, and this many.
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
# A paragraph beside the best container needs this many characters.
FULL_PARAGRAPH = 80


class _Page(HTMLParser):
    """Blocks of text, each with the container it lies in.

    ``parents`` and ``tags`` describe the containers; the page itself is the first.
    """

    def __init__(self, html: str, by_name: bool = True):
        super().__init__(convert_charrefs=True)
        self.by_name = by_name
        self.parents, self.tags = [-1], ["body"]
        self.blocks: list[tuple[int, str, int, bool]] = []
        # Open elements: tag, container, whether left out, whether part of an article.
        self._open = [("body", 0, False, False)]
        self._text: list[str] = []
        self._linked = 0
        self._in_link = False
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            heading = any(tag in HEADINGS for tag, *_ in self._open[-3:])
            self.blocks.append((self._open[-1][1], text, self._linked, heading))
        self._text, self._linked = [], 0

    def _is_furniture(self, tag: str, attributes: dict[str, str | None]) -> bool:
        if tag in FURNITURE_TAGS or "hidden" in attributes or attributes.get("aria-hidden") == "true":
            return True
        in_article = self._open[-1][3]
        if tag == "header" and not in_article or (attributes.get("role") or "").lower() in FURNITURE_ROLES:
            return True
        if not self.by_name or tag in ("html", "body", "main", *HEADINGS):
            return False
        for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
            words = [word.lower() for word in _WORDS.findall(name)]
            # An article's own header holds its title.
            if words and {words[0], words[-1]} & FURNITURE_NAMES and not (in_article and words[-1] == "header"):
                return tag != "article" or len(words) == 1
        return False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self._in_link |= tag == "a" and any(name == "href" for name, _ in attrs)
        elif tag in VOID:
            self._text.append(" ")
            if tag == "hr":
                self._end_block()
        else:
            if tag not in SPANS:
                self._end_block()
                ended = ENDED_BY.get(tag, {"p"})
                while self._open[-1][0] in ended:
                    self._open.pop()
            _, container, left_out, in_article = self._open[-1]
            left_out = left_out or self._is_furniture(tag, dict(attrs))
            if tag in CONTAINERS and not left_out:
                self.parents.append(container)
                self.tags.append(tag)
                container = len(self.tags) - 1
            self._open.append((tag, container, left_out, in_article or tag in ("article", "main")))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self._in_link &= tag != "a"
            return
        if tag in VOID:
            self._text.append(" ")
            return
        for place in range(len(self._open) - 1, 0, -1):
            name = self._open[place][0]
            if name == tag:
                if tag not in SPANS:
                    self._end_block()
                    self._in_link = False
                del self._open[place:]
                return
            # A cell keeps what is in it; a span ends within its block.
            if name in ("td", "th") and tag not in ("tr", "table", "tbody", "thead", "tfoot") or tag in SPANS and name not in SPANS:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._text.append(data)
            if self._in_link:
                self._linked += len(data)


def _article_blocks(page: _Page) -> list[str]:
    points, length, linked = ([0.0] * len(page.tags) for _ in range(3))
    for container, text, in_links, _ in page.blocks:
        length[container] += len(text)
        linked[container] += min(in_links, len(text))
        given = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(1, in_links / len(text)))
        for distance in range(REACH):
            points[container] += given / (1, 2, 6, 9, 12)[distance]
            container = page.parents[container]
            if container < 0:
                break
    for container in range(len(page.tags) - 1, 0, -1):
        length[page.parents[container]] += length[container]
        linked[page.parents[container]] += linked[container]
    points = [p * (1 - linked[i] / length[i]) if length[i] else 0.0 for i, p in enumerate(points)]
    best = above = points.index(max(points))
    # What the page marks as one article stays together.
    while above >= 0:
        best, above = above if page.tags[above] == "article" else best, page.parents[above]
    parent, needed = page.parents[best], max(SIBLING_POINTS, SIBLING_SHARE * points[best])
    kept = [False] * len(page.tags)
    for i, up in enumerate(page.parents):
        kept[i] = i == best or up >= 0 and (kept[up] or up == parent and points[i] >= needed)
    beside = lambda text, in_links, heading: heading or len(text) >= FULL_PARAGRAPH and 4 * in_links < len(text)
    return [text for i, text, in_links, heading in page.blocks if kept[i] or i == parent and beside(text, in_links, heading)]


def main_text(html: str | None) -> str:
    """The article in a page: its blocks in order, two line feeds apart."""
    page = _Page(html or "")
    if not page.blocks:
        # All of it lies in something named like page furniture.
        page = _Page(html or "", by_name=False)
    return "\n\n".join(_article_blocks(page)) if page.blocks else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every row of ``pages`` (page_id, url, html).

    White space within a block becomes one blank.  A null, empty or textless
    page has an empty text.  Repeated rows and rows without id are all
    returned; other columns are not used.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    columns = [F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")]
    return pages.select(*columns).mapInArrow(extract, "page_id long, url string, text string, n_chars long")
