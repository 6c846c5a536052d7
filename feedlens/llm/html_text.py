"""Main text of web pages by tag-path ratios.

A page is read as text blocks, each with its path of tags from the root. Every
path gets the mean length and punctuation of the unlinked text on it; both
are smoothed over neighbouring blocks and fused into one score. Paths that reach a
share of the page's best score are content, and the smallest element that holds
their blocks is the article: all of its blocks belong to the text, but those
marked as something else and those that consist of links without being a heading or list item.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SHARE = 0.3
SMOOTHING = (0.25, 0.5, 0.25)

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]++|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
NAME_PARTS = re.compile(r"[-_0-9]+")
PUNCTUATION = re.compile(r"[.,;:!?…。、،؛]")

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end no block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark picture q rp rt ruby s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)
#: Elements whose content is not text of the page.
UNREAD = frozenset("script style template noscript svg math iframe object canvas audio video".split())
RAW_TEXT = frozenset("script style textarea title iframe noscript template svg".split())
#: Elements that are never part of an article.
FURNITURE = frozenset("head header nav footer aside button select textarea dialog menu".split()) | UNREAD
#: Class and id words that mark other parts of a page, unless the element holds the article. A name
#: such as social-history, which also has another word, marks nothing.
FURNITURE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo promoted promotion related reply replies respond share sharing sidebar signup skip social sponsor "
    "sponsored subscribe subscription toolbar widget".split()
)
NEUTRAL_NAMES = frozenset(
    "area bar block body bottom box btn button buttons center col column container content entries form group header icon icons inner "
    "item items js left link links list main message news outer page panel post posts right row section site stories text "
    "thread title top wrap wrapper".split()
)
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search alert dialog menu menubar".split())
HEADER_NAMES = frozenset(("header", "masthead"))
ARTICLE = frozenset(("article", "main"))
#: Elements that belong to an article even if all of their text is linked.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ITEMS = frozenset("li dt dd".split())
#: Opening one of these ends an open paragraph.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
#: Opening one of these ends an open element of the same group.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th")}
SIBLINGS |= {"th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("ul ol dl table select body article main section div nav aside footer header form".split())


class _Element:
    """An open element: its path, and whether its text can belong to an article."""

    __slots__ = (
        "article", "block", "free", "furniture", "heading", "item", "landmarks", "last", "link", "marked", "name", "order", "parent", "path"
    )

    def __init__(self, name: str, attributes: str, parent: _Element | None, order: int, paths: dict[tuple, int]) -> None:
        self.name, self.parent, self.order, self.last = name, parent, order, order
        given = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(attributes)} if attributes else {}
        for flag, names in (("article", ARTICLE), ("link", ("a",)), ("heading", HEADINGS), ("item", ITEMS)):
            setattr(self, flag, name in names or bool(parent and getattr(parent, flag)))
        hidden = "hidden" in given or re.search(r"display\s*:\s*none", given.get("style", "")) is not None
        own = name in FURNITURE and not (name == "header" and self.article)
        self.furniture = own or hidden or given.get("role") in FURNITURE_ROLES or bool(parent and parent.furniture)
        others = FURNITURE_NAMES if self.article else FURNITURE_NAMES | HEADER_NAMES
        named = any(
            not others.isdisjoint(parts := set(NAME_PARTS.split(word))) and parts <= others | NEUTRAL_NAMES | {""}
            for word in f"{given.get('class', '')} {given.get('id', '')}".split()
        )
        self.marked = name == "form" or given.get("role") == "form" or (named and name not in ("html", "body"))
        self.free = self.landmarks = 0
        # Paths are numbered, so that deep pages take no longer than flat ones.
        if parent and name in INLINE:
            self.block, self.path = parent.block, parent.path
        else:
            self.block = self
            self.path = paths.setdefault((parent and parent.path, name, given.get("class", "")), len(paths))


class _Block:
    """Text between two block boundaries."""

    __slots__ = ("element", "parts")

    def __init__(self, element: _Element) -> None:
        self.element, self.parts = element, []

    @property
    def text(self) -> str:
        return " ".join("".join(part for at, part in self.parts if not at.furniture).split())

    @property
    def linked(self) -> int:
        return sum(len(part.strip()) for at, part in self.parts if at.link and not at.furniture)


def _closed(at: _Element, names: tuple[str, ...], scopes: frozenset[str]) -> _Element:
    """The parent of the nearest open element with one of the names, within the scopes."""
    node = at
    while node.parent and node.name not in scopes:
        if node.name in names:
            return node.parent
        node = node.parent
    return node.parent if node.parent and node.name in names else at


def _opened(at: _Element, name: str) -> _Element:
    """Where a new element goes, after elements that its start tag ends."""
    if name in ENDS_PARAGRAPH:
        at = _closed(at, ("p",), SCOPES)
    if name in SIBLINGS:
        at = _closed(at, SIBLINGS[name], frozenset(("ul", "ol", "dl", "table", "select")))
    return at


def _leave_out_marked(elements: list[_Element]) -> None:
    """Make furniture of the elements marked by a name or as a form, but for those around the article.

    ``elements`` are in page order, with their own unlinked text in ``free``. A mark does not
    count on an element around the page's largest article or main element, if that has more text than
    stands outside of all marks; nor on one with most of the page's text, unless it has no
    article, main element or headed text and another part of the page has.
    """
    root = elements[0]
    for e in reversed(elements[1:]):
        if e.free and not e.marked and e.name in ARTICLE:
            e.landmarks += 1
        if e.name == "h1" and e.parent.free > 0:
            e.parent.landmarks += 1
        e.parent.last = max(e.parent.last, e.last)
        e.parent.free += e.free
        e.parent.landmarks += e.landmarks
    inside = {id(root): False}
    unmarked = root.free
    for e in elements[1:]:
        marked = e.marked and e.name not in ARTICLE
        unmarked -= e.free if marked and not inside[id(e.parent)] else 0
        inside[id(e)] = marked or inside[id(e.parent)]
    around = set()
    for name in ARTICLE:
        chief = max((e for e in elements if e.name == name and not e.marked), key=lambda e: e.free, default=None)
        while chief and chief.free >= unmarked and chief.parent:
            around.add(id(chief.parent))
            chief = chief.parent
    for e in elements[1:]:
        most = 2 * e.free > root.free and (e.landmarks > 0 or not root.landmarks)
        marked = e.marked and e.name not in ARTICLE and not most and id(e) not in around
        e.furniture = e.furniture or marked or e.parent.furniture


def blocks(html: str) -> list[_Block]:
    """The page's text blocks outside of furniture, in page order."""
    paths: dict[tuple, int] = {}
    root = at = _Element("", "", None, 0, paths)
    elements = [root]
    opened: Counter[str] = Counter()
    found: list[_Block] = []
    current: _Block | None = None
    begin = 0

    def text(upto: int) -> None:
        nonlocal current
        if upto > begin and not at.furniture:
            if current is None:
                current = _Block(at.block)
                found.append(current)
            part = unescape(html[begin:upto])
            current.parts.append((at, part))
            at.free += 0 if at.link else len(part.strip())

    while match := MARKUP.search(html, begin):
        text(match.start())
        begin = match.end()
        name = (match[2] or match[5] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            current = None
        if match[1] or match[4]:
            while opened[name]:
                opened[at.name] -= 1
                done, at = at.name, at.parent
                if done == name:
                    break
            continue
        if name in VOID:
            continue
        outer = _opened(at, name)
        while at is not outer:
            opened[at.name] -= 1
            at = at.parent
        at = _Element(name, match[3] or match[6] or "", at, len(elements), paths)
        opened[name] += 1
        elements.append(at)
        if name in RAW_TEXT:
            end = re.compile(f"</{name}\\b", re.IGNORECASE).search(html, begin)
            begin = end.start() if end else len(html)
    text(len(html))
    _leave_out_marked(elements)
    return found


def _path_scores(lengths: np.ndarray, marks: np.ndarray, paths: list[int]) -> np.ndarray:
    """Fused score of each block's path: mean text length times punctuation, smoothed in page order."""
    _, path, blocks = np.unique(paths, return_inverse=True, return_counts=True)

    def mean(values: np.ndarray) -> np.ndarray:
        return (np.bincount(path, values) / blocks)[path]

    def smooth(values: np.ndarray) -> np.ndarray:
        padded = np.pad(values, 1, mode="edge")
        return sum(w * padded[k : k + len(values)] for k, w in enumerate(SMOOTHING))

    return mean(np.where(lengths > 0, smooth(mean(lengths)) * (1 + smooth(mean(marks))), 0))


def main_text(html: str | None, min_share: float = MIN_SHARE) -> str:
    """The article of a page: its blocks in page order, joined by single spaces."""
    texts = [(b, t) for b in blocks(html or "") if (t := b.text)]
    if not texts:
        return ""
    free = np.array([max(0, len(t) - b.linked) for b, t in texts], float)
    marks = np.array([len(PUNCTUATION.findall(t)) for _, t in texts], float) * (free > 0)
    scores = _path_scores(free, marks, [b.element.path for b, _ in texts])
    best = scores.max()
    if best <= 0:
        return ""
    content = np.flatnonzero(scores >= min_share * best)
    places = [texts[k][0].element.order for k in content]
    article = texts[content[0]][0].element
    while article.parent and not article.order <= min(places) <= max(places) <= article.last:
        article = article.parent
    around = article
    while around.parent and around.name not in ARTICLE:
        around = around.parent
    if around.parent:
        article = around
    while article.parent and article.name not in SCOPES:
        article = article.parent
    whole_page = article.name in ("", "html", "body")

    def belongs(k: int, element: _Element) -> bool:
        if not article.order <= element.order <= article.last:
            return False
        # Around the text of a page without an element for its article, linked blocks are menus.
        within = content[0] < k < content[-1]
        return not whole_page or scores[k] > 0 or element.heading or (element.item and within)

    return " ".join(t for k, (b, t) in enumerate(texts) if belongs(k, b.element))


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_share: float = MIN_SHARE
) -> DataFrame:
    """The main text of each page: ``page_id``, ``url`` and ``text``, one row for each input row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out. Character references are decoded, and
    white space within a block becomes one space. A null or empty page, and a
    page without an article, gives an empty text. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, min_share) for html in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    id_type = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"page_id {id_type}, url string, text string")
