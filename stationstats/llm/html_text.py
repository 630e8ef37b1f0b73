"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered by the share of
them that is link text. Page furniture is left out first: elements with such a tag,
and those whose class, id or role hints at it, unless they hold most of the page's
text. The hint also lowers the density of those that stay. The container whose children's densities have the
largest sum holds the text. An article or main element around it belongs to the
text as a whole, whatever the density of its parts. The least density between the
container and the body is the threshold from which others belong to the text as well.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.llm.words import smaller_batches

_MARKUP = re.compile(r"<(?:!--.*?(?:--!?>|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*))", re.S)
_TAG_PART = re.compile(r""">|=\s*(["'])""")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style textarea title noscript template iframe".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_CONTAINERS = set("body html article main section div td th table tbody tr ul ol dl blockquote center fieldset details".split())
_ARTICLES = ("article", "main")
_WHOLE = ("body", "html", *_ARTICLES)
_FURNITURE = set(
    "head nav footer aside form button select option input dialog menu svg canvas object audio video map".split()
) | _RAW
#: Words in a class, id or role that hint at furniture.
_MARKS = set(
    "ad ads advert advertisement adverts sponsor sponsored promo banner cookie cookies consent gdpr notice "
    "notices popup modal overlay newsletter subscribe subscription signup login sidebar sidenav menu nav navbar "
    "breadcrumb breadcrumbs footer share sharing recommended "
    "pagination pager toolbar masthead skip".split()
)
#: Words in the class or id of what readers wrote, which never belongs to the text however long it is.
_COMMENTS = set("comment comments commenter respond disqus".split())
#: Words that turn such a name into a statement about the page.
_ABOUT = set("open closed on off enabled disabled allowed status count".split())
#: Words that name blocks of text as well: page builders call every block a widget, and sections are named after their topic.
_VAGUE_MARKS = set("widget discussion social related navigation advertising promotion".split())
#: Words of names that tell what stands beside an element, such as "has-sidebar".
_BESIDE = set("has no not with without".split())
_FEW_LINES = 250  # characters
_LOWERED = 0.5  # share of its density that an element with a hint keeps
#: Which open elements a start tag closes when their end tag was left out.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class _Element:
    __slots__ = ("name", "parent", "dropped", "in_article", "chars", "tags", "link_chars", "link_tags", "children", "order", "marks", "vague", "comments")

    def __init__(self, name: str, parent: _Element | None, dropped: bool, order: int) -> None:
        self.name, self.parent, self.dropped, self.order = name, parent, dropped, order
        self.in_article = parent is not None and (parent.in_article or parent.name in _ARTICLES)
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.children: list[_Element] = []
        self.marks: frozenset[str] = frozenset()
        self.vague = self.comments = False

    def density(self, link_share: float) -> float:
        """Characters per tag, adjusted by how much of the text and how many of the tags are links."""
        chars, tags = self.chars, max(self.tags, 1)
        links, link_tags = max(self.link_chars, 1), max(self.link_tags, 1)
        if not chars:
            return 0.0
        base = math.log(chars / max(chars - self.link_chars, 1) * links + link_share * chars + math.e)
        return chars / tags * math.log(max(chars / links * tags / link_tags, 1.0) + 1e-9 + 1) / math.log(base + 1)


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in _FURNITURE or name == "header" and not in_article:
        return True
    return bool(attributes and name not in _WHOLE and _HIDDEN.search(attributes))


def _hints(attributes: str, in_article: bool) -> tuple[frozenset[str], bool, bool]:
    """The classes, ids and roles that hint at furniture, whether there are vague hints, and whether they name readers' comments."""
    marks, vague, comments = set(), False, False
    for value in _NAMES.findall(attributes):
        for name in value.strip("\"'").split():
            words = {w.lower() for w in _WORD.findall(name)}
            if words & _BESIDE:
                continue
            if words & _MARKS or "header" in words and not in_article:
                marks.add(name)
            vague = vague or bool(words & _VAGUE_MARKS)
            comments = comments or bool(words & _COMMENTS) and not words & _ABOUT
    return frozenset(marks), vague, comments


def _drop_hinted(elements: list[_Element]) -> None:
    """Mark as dropped what hints and content show to be furniture.

    Readers' comments always go, with all they hold but an article that is none of them. Another element goes on a vague hint if over a quarter of its text is links, and on
    another one always, but never if it, or all elements of that name together,
    hold most of the page's text outside links. A few lines beside an article are
    not the page's text, however short the article is.
    """
    if not any(e.marks or e.vague or e.comments for e in elements):
        return
    text, links, article = [e.chars for e in elements], [0] * len(elements), [False] * len(elements)
    for e in reversed(elements[1:]):
        if e.name == "a":
            links[e.order] += text[e.order]
            text[e.order] = 0
        article[e.order] |= e.name in _ARTICLES and text[e.order] > 0 and not e.comments
        if e.comments and not article[e.order]:
            e.dropped = True
            continue
        text[e.parent.order] += text[e.order]
        links[e.parent.order] += links[e.order]
        article[e.parent.order] |= article[e.order]
    held: Counter[str] = Counter()
    around = [frozenset()] * len(elements)  # names already counted further up
    for e in elements[1:]:
        above = around[e.parent.order]
        for name in e.marks - above:
            held[name] += text[e.order]
        around[e.order] = above if e.marks <= above else above | e.marks
    for e in elements[1:]:
        if e.parent.dropped:
            e.dropped = True
        elif e.marks or e.vague:
            beside = article[0] and not article[e.order] and not e.in_article and text[e.order] < _FEW_LINES
            if beside or 2 * text[e.order] <= text[0]:
                e.dropped |= any(beside or 2 * held[name] <= text[0] for name in e.marks)
                e.dropped |= e.vague and 3 * links[e.order] > text[e.order]


class _Tags:
    """Finds where tags end, from left to right. A quote opens a value only right after an equals sign."""

    def __init__(self, html: str) -> None:
        self._html = html
        self._unclosed: set[str] = set()  # quotes that don't occur any more

    def end(self, at: int) -> int:
        """The position after the tag whose attributes start at ``at``, or -1 if it is never closed."""
        while found := _TAG_PART.search(self._html, at):
            at = found.end()
            quote = found[1]
            if not quote:
                return at
            if quote not in self._unclosed:
                close = self._html.find(quote, at)
                if close < 0:
                    self._unclosed.add(quote)
                else:
                    at = close + 1
        return -1


def _parse(html: str) -> tuple[list[_Element], list[tuple[_Element, str]]]:
    """The elements in page order, and the text blocks with the element that holds each."""
    root = _Element("html", None, False, 0)
    elements, blocks = [root], []
    node, pending, at, end = root, [], 0, len(html)
    runs: list[list[tuple[_Element, str]]] = []
    tags, opened = _Tags(html), Counter()

    def leave(above: _Element) -> None:
        """Close all open elements below ``above``."""
        nonlocal node
        while node is not above:
            opened[node.name] -= 1
            node = node.parent

    def close_block() -> None:
        nonlocal pending
        if pending:
            runs.append(pending)
            pending = []

    def add(text: str) -> None:
        if text and not node.dropped:
            pending.append((node, text))
            size = len(text.strip())
            node.chars += size
            if node.name == "a":
                node.link_chars += size

    while at < end:
        found = _MARKUP.search(html, at)
        if not found:
            add(html[at:])
            break
        if not found[2]:
            add(html[at : found.start()])
            at = found.end()
            continue
        tag_end = tags.end(found.end())
        if tag_end < 0:
            add(html[at:])
            break
        add(html[at : found.start()])
        at = tag_end
        name, attributes = found[2].lower(), html[found.end() : tag_end - 1]
        if name not in _INLINE:
            close_block()
        elif name == "br":
            add(" ")
        if found[1]:
            if opened[name]:
                above = node
                while above.name != name:
                    above = above.parent
                leave(above.parent)
            continue
        if name not in _INLINE:  # a new block ends an open paragraph and what was left open in it
            above = node
            while above.parent and (above.name in _INLINE or above.name == "p"):
                above = above.parent
            closes = _CLOSES.get(name, ())
            while above.name in closes and above.parent:
                above = above.parent
            leave(above)
        in_article = node.in_article or node.name in _ARTICLES
        element = _Element(name, node, node.dropped or _is_furniture(name, attributes, in_article), len(elements))
        if attributes and not element.dropped and name not in ("body", "html"):
            marks, vague, element.comments = _hints(attributes, in_article)
            if name not in _WHOLE:
                element.marks, element.vague = marks, vague
        if name == "a":
            element.link_tags = 1
        elements.append(element)
        node.children.append(element)
        if name in _RAW:
            close = re.compile(f"</{name}", re.I).search(html, at)
            at = close.start() if close else end
        if name in _RAW or name not in _VOID and not attributes.endswith("/"):
            node = element
            opened[name] += 1
    close_block()
    _drop_hinted(elements)
    for run in runs:
        kept = [(holder, text) for holder, text in run if not holder.dropped]
        text = " ".join(unescape("".join(text for _, text in kept)).split())
        if text:
            owner = kept[0][0]
            while owner.name in _INLINE and owner.parent:
                owner = owner.parent
            blocks.append((owner, text))
    return elements, blocks


def main_text(html: str | None) -> str:
    """The page's main text: its blocks in page order, an empty line between them; empty if there is none."""
    if not html:
        return ""
    elements, blocks = _parse(html)
    if not blocks:
        return ""
    for element in reversed(elements[1:]):
        if not element.dropped:
            above = element.parent
            above.chars += element.chars
            above.tags += element.tags + 1
            above.link_chars += element.link_chars if element.name != "a" else element.chars
            above.link_tags += element.link_tags
    link_share = elements[0].link_chars / max(elements[0].chars, 1)
    density = [0.0 if e.dropped else e.density(link_share) for e in elements]
    holders = [e for e in elements if e.name in _CONTAINERS and not e.dropped and e.chars]
    if not holders:
        return "\n\n".join(text for _, text in blocks)
    lowered = [d * _LOWERED if e.marks or e.vague else d for e, d in zip(elements, density)]
    best = max(holders, key=lambda e: sum(lowered[c.order] for c in e.children if c.name not in _INLINE) or lowered[e.order] / 2)
    threshold, path = density[best.order], best
    while path.parent:
        path = path.parent
        threshold = min(threshold, density[path.order])
    top = best
    while top.parent:
        if top.name in _ARTICLES:
            best = top
        top = top.parent
    top = best
    while top.parent:  # as far up as there is other text that is dense enough
        above = top.parent
        if any(c is not top and c.chars and not c.dropped and lowered[c.order] >= threshold for c in above.children):
            best = above
        top = above
    inside = {best.order}
    kept = []
    for element in elements[best.order + 1 :]:
        if element.parent.order in inside and not element.dropped:
            links = element.name in _CONTAINERS and 2 * element.link_chars > element.chars and density[element.order] < threshold
            if not links or element.in_article:
                inside.add(element.order)
    for holder, text in blocks:
        if holder.order in inside:
            kept.append(text)
    return "\n\n".join(kept)


def main_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with a column ``text`` in place of the html; every row is kept.

    Character references are decoded and white space within a block is one
    space. A null or empty page, and one without main text, has an empty text.
    """
    rest = [c for c in pages.columns if c not in (html_col, "text")]
    fields = pages.select(*rest, F.lit("").alias("text")).schema

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller_batches(batches, len(rest)):
            texts = pa.array([main_text(x) for x in batch.column(len(rest)).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*rest, "text"])

    return pages.select(*rest, F.col(html_col).cast("string").alias("html")).mapInArrow(rows, fields)
