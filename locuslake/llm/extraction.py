"""Main text of web pages by text-to-tag ratios.

A page is parsed as a stream of events. Each block element yields a line with its text and the number
of tags in it. The ratio of text to tags is smoothed over neighbouring lines with a Gaussian kernel;
lines above one standard deviation are content. Content lines vote for the region they lie in (the
article or main element, else the nearest container), and each region whose text is mostly content is
kept whole, so that short paragraphs between long ones stay. So do lists, quotes and other blocks inside such
a region, and short blocks between content blocks of one container.

Menus, page headers and footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
never become lines; they are known by their element or role. Words in a class or id are a hint only: layout
wrappers have such names too, so an element that holds an article or most of the page's text stays, and inside an
article only names of adverts and sharing bars hide a paragraph. As in browsers, a tag that is cut off at the end of
the page is not text; the start of a comment that never ends hides nothing. Character references are decoded,
white space within a block becomes one space, and blocks are joined by line breaks. A null or empty page
and a page without content give the empty text. Pages are read one by one, repeated or not.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.llm.udfs import per_text

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr caption figcaption pre".split())
ARTICLES = frozenset(("article", "main"))
ASIDES = frozenset("aside button datalist dialog footer head iframe menu nav noscript object script select "
                   "style svg template textarea title".split())
ASIDE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words in class and id attributes that mark what surrounds an article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies discussion disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo "
    "promoted related replies reply respond share sharing sidebar social sponsor sponsored subscribe toolbar".split())
# Those that hide single paragraphs of an article, too.
ADVERT_WORDS = frozenset("ad ads advert advertisement advertising adverts newsletter promo promoted share sharing sponsor "
                         "sponsored subscribe".split())
SMOOTHING = 1.0

Hints = tuple[int, ...]  # numbers of the open elements that are named like surroundings


@dataclass
class Line:
    text: str
    tags: int
    region: int
    in_article: bool


class LineReader(HTMLParser):
    """Turns parser events into lines of visible text outside the surroundings of an article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[list[tuple[str, Hints]], int, int, bool]] = []  # parts, tags, region, inside an article
        self.open: list[tuple[str, bool, int, bool, Hints]] = []  # element, hidden, region, inside an article, hints
        self.parts: list[tuple[str, Hints]] = []
        self.hints = 0
        self.wrappers: set[int] = set()
        self.tags = 0
        self.parents = [0]  # of each region, the one around it; the page itself is region 0

    def _state(self) -> tuple[str, bool, int, bool, Hints]:
        return self.open[-1] if self.open else ("", False, 0, False, ())

    def end_line(self) -> None:
        if self.parts:
            _, _, region, in_article, _ = self._state()
            self.found.append((self.parts, self.tags, region, in_article))
        self.parts, self.tags = [], 0

    def lines(self) -> list[Line]:
        """The lines without the text of elements whose names mark them as surroundings."""
        size: dict[int, int] = defaultdict(int)
        total = 0
        for parts, *_ in self.found:
            for text, hints in parts:
                length = len("".join(text.split()))
                total += length
                for hint in hints:
                    size[hint] += length
        shown = self.wrappers | {hint for hint, length in size.items() if 2 * length > total}
        lines = []
        for parts, *place in self.found:
            text = " ".join("".join(text for text, hints in parts if shown.issuperset(hints)).split())
            if text:
                lines.append(Line(text, *place))
        return lines

    def _surrounds(self, tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
        if tag in ASIDES or tag == "header" and not in_article:
            return True
        if tag in ("html", "body", "main"):
            return False
        style = (attributes.get("style") or "").replace(" ", "").lower()
        return ("hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in style
                or (attributes.get("role") or "").lower() in ASIDE_ROLES)

    def _named_aside(self, tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
        # Some servers wrap the whole page in one form, so that a form is only a hint as well.
        telling = ADVERT_WORDS if in_article and tag in PARAGRAPHS else ASIDE_WORDS
        return tag == "form" or tag not in ("html", "body", "main") and not telling.isdisjoint(words)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # an unknown kind of section is a comment to browsers
            return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag not in VOID and tag != "td" and tag != "th" or tag == "hr":
            while self.open and (self.open[-1][0] in INLINE or tag in PARAGRAPHS | {"div", "section"} and self.open[-1][0] == "p"):
                self.end_line()
                self.open.pop()
            self.end_line()
        self.tags += 1
        if tag in VOID or tag in ("td", "th"):
            self.parts.append((" ", ()))
            return
        _, hidden, region, in_article, hints = self._state()
        aside = self._surrounds(tag, dict(attrs), in_article)
        named = self._named_aside(tag, dict(attrs), in_article)
        if tag in INLINE and not aside and not named:
            return
        if named:
            self.hints += 1
            hints = (*hints, self.hints)
        elif tag in ARTICLES and not hidden and not aside:
            self.wrappers.update(hints)
        if not in_article and tag not in INLINE | PARAGRAPHS | {"html", "body"}:
            self.parents.append(region)
            region = len(self.parents) - 1
        self.open.append((tag, hidden or aside, region, in_article or tag in ARTICLES, hints))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in ("td", "th"):
            self.end_line()
        self.tags += 1
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break
            if tag in INLINE or tag in PARAGRAPHS and self.open[depth][0] not in INLINE | PARAGRAPHS:
                break  # a stray end tag closes nothing further out

    def handle_data(self, data: str) -> None:
        _, hidden, _, _, hints = self._state()
        if not hidden:
            self.parts.append((data, hints))

    def close(self) -> None:
        super().close()
        self.end_line()


def without_open_ends(html: str) -> str:
    """The page without a tag that is cut off at its end and without starts of comments that never end.

    The parser would look for their ends again and again."""
    closed = max(html.rfind("-->") + 3, html.rfind("--!>") + 4, 4)
    html = html[:closed] + html[closed:].replace("<!--", " ") if "<!--" in html[closed:] else html
    cut = re.compile(r"<[a-zA-Z/!?]").search(html, html.rfind(">") + 1)
    return html[:cut.start()] if cut else html


def read_lines(html: str) -> tuple[list[Line], list[int]]:
    """The lines of a page, and for each region the one around it."""
    reader = LineReader()
    reader.feed(without_open_ends(html))
    reader.close()
    return reader.lines(), reader.parents


def smooth(values: list[float], width: float = SMOOTHING) -> list[float]:
    """Weighted means with a Gaussian kernel that ends after two widths; the borders are renormalised."""
    reach = math.ceil(2 * width)
    kernel = [math.exp(-(d * d) / (2 * width * width)) for d in range(-reach, reach + 1)]
    out = []
    for i in range(len(values)):
        low, high = max(0, i - reach), min(len(values), i + reach + 1)
        weights = kernel[low - i + reach:high - i + reach]
        out.append(sum(w * v for w, v in zip(weights, values[low:high])) / sum(weights))
    return out


def content_lines(lines: list[Line], parents: list[int]) -> list[Line]:
    """The lines of the regions whose text lies mostly in lines above the threshold, and of what they enclose."""
    if not lines:
        return []
    ratios = smooth([len(line.text) / max(1, line.tags) for line in lines])
    mean = sum(ratios) / len(ratios)
    threshold = min(math.sqrt(sum((r - mean) ** 2 for r in ratios) / len(ratios)), max(ratios))
    size: dict[int, int] = defaultdict(int)
    content: dict[int, int] = defaultdict(int)
    for line, ratio in zip(lines, ratios):
        size[line.region] += len(line.text)
        content[line.region] += len(line.text) * (ratio >= threshold)
    articles = {line.region for line in lines if line.in_article}
    candidates = articles or size.keys()
    kept = {region for region in candidates if 2 * content[region] >= size[region]}
    kept = kept or {max(candidates, key=lambda region: (size[region], -region))}
    if articles:
        return [line for line in lines if line.region in kept]
    inside = [False] * len(parents)
    for region in range(1, len(parents)):  # outer regions come first
        inside[region] = region in kept or inside[parents[region]]
    # Blocks that lie between the first and the last content block of their container belong to it.
    content_of: dict[int, list[int]] = defaultdict(list)
    for place, line in enumerate(lines):
        if line.region in kept:
            content_of[parents[line.region] if line.region else 0].append(place)
    return [line for place, line in enumerate(lines) if line.region in kept or inside[line.region]
            or (around := content_of.get(parents[line.region])) and around[0] < place < around[-1]]


def main_text(html: str) -> str:
    return "\n".join(line.text for line in content_lines(*read_lines(html)))


def extract_text(html: str = "html") -> Column:
    """The main text of each page in an HTML column."""
    return per_text(main_text, "string")(F.col(html))


def extract_pages(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per page: key, address, main ``text`` and its length ``n_chars`` in characters."""
    return (pages.select(F.col(key), F.col(url), extract_text(html).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))
