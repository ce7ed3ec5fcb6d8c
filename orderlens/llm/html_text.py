"""The main text of web pages, by the distribution of text over their lines.

Markup is stripped so that every block of a page becomes a line. Summed over a sliding window, the
lengths of the lines surge where the article begins and dive where it ends; the text between stays.
Menus, adverts and the like, where their markup names them, and lines of links count as empty. An
article element adds weight to its lines if it holds as much text as the page has outside of any.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.common import document_columns, row_groups, with_columns

_COMMENT = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>", re.S)
_UNSEEN = re.compile(r"<(script|style|noscript|template|textarea|select|svg|iframe|title|object|canvas)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<!/)>.*?(?:</\1\s*>|\Z)", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>")
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none|visibility\s*:\s*hidden""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")

_BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = {"article", "main"}
#: Elements that hold no part of an article.
_OUTSIDE = set("nav header footer aside menu dialog button".split())
#: Words in class, id or role of elements that seldom do; nor do forms, unless the page is one.
_OUTSIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice popup promo promoted recommended"
    " related replies search share sharing sidebar signup social sponsor sponsored subscribe subscription widget".split()
)


class Line(NamedTuple):
    """A block of a page."""

    text: str
    free: int  # length of the text outside links
    outside: bool  # whether its markup puts it outside any article
    named: tuple[tuple[int, str], ...]  # elements around it that are outside by name: number, name
    article: int  # number of the outermost article element around it, or 0


def page_lines(page: str) -> list[Line]:
    """The page's blocks in order."""
    page = _UNSEEN.sub(" ", _COMMENT.sub("", page))
    lines: list[Line] = []
    open_tags: list[tuple[str, bool, str]] = []  # with whether, or by which name, it is outside the article
    named: list[tuple[int, str]] = []
    parts: list[str] = []
    free = links = outside = article = articles = 0

    def close_line() -> None:
        nonlocal free
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            lines.append(Line(text, free, outside > 0, tuple(named), articles if article else 0))
        parts.clear()
        free = 0

    def leave(tag: str, is_outside: bool, name: str) -> None:
        nonlocal links, outside, article
        links -= tag == "a"
        article -= tag in _ARTICLE
        outside -= is_outside
        if name:
            named.pop()

    end = 0
    for found in _TAG.finditer(page):
        text = page[end : found.start()]
        parts.append(text)
        free += 0 if links else len(text.strip())
        end = found.end()
        closing, tag, attributes = found[1], found[2].lower(), found[3]
        if tag in _BLOCKS:
            close_line()
        elif tag == "br":
            parts.append(" ")
        if closing:
            if any(opened[0] == tag for opened in open_tags):
                while True:
                    last = open_tags.pop()
                    leave(*last)
                    if last[0] == tag:
                        break
        elif tag not in _VOID and not attributes.endswith("/"):
            if tag in ("p", "li", "a") and open_tags and open_tags[-1][0] == tag:
                leave(*open_tags.pop())  # these end where the next one begins
            is_outside, name = _is_outside(tag, attributes, article > 0), _outside_name(tag, attributes)
            open_tags.append((tag, is_outside, name))
            outside += is_outside
            if name:
                named.append((found.start(), name))
            links += tag == "a"
            if tag in _ARTICLE:
                articles += not article
                article += 1
    parts.append(page[end:])
    free += 0 if links else len(page[end:].strip())
    close_line()
    return lines


def _is_outside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _OUTSIDE:
        return tag != "header" or not in_article
    return bool(attributes) and tag not in ("html", "body", "main") and bool(_HIDDEN.search(attributes))


def _outside_name(tag: str, attributes: str) -> str:
    """The first name in the attributes that speaks of something outside an article, or "form"."""
    if attributes and tag not in ("html", "body", "main"):
        for value in _NAMES.findall(attributes):
            for name in value.strip("\"'").split():
                if not _OUTSIDE_NAMES.isdisjoint(word.lower() for word in _WORD.findall(name)):
                    return name
    return "form" if tag == "form" else ""


def _misleading_names(lines: list[Line], least: int) -> set[str]:
    """Names that do not tell what is outside the article on this page.

    They are those around the element with the most text of its own, if that is more than all text
    that no name excludes and elements of its name hold at least `least` characters. A thread of comments, each in an
    element of its own, may so be longer than the article.
    """
    sizes: Counter[tuple[int, str] | None] = Counter()
    around: dict[tuple[int, str] | None, tuple[tuple[int, str], ...]] = {}
    for line in lines:
        if not line.outside:
            innermost = line.named[-1] if line.named else None
            sizes[innermost] += line.free
            around[innermost] = line.named
    rest = sizes.pop(None, 0)
    largest = max(sizes, key=sizes.__getitem__, default=None)
    if largest is None or sizes[largest] <= rest or sum(size for key, size in sizes.items() if key[1] == largest[1]) < least:
        return set()
    return {name for _, name in around[largest]}


def main_text(page: str | None, window: int = 3, surge: int = 80) -> str:
    """The article's blocks, joined by a line break; empty for a null page or one without text.

    A stretch of lines begins where the window ahead holds text and ends where it holds none; it is
    kept if some window in it reaches `surge` characters, or if no stretch does. Where an article
    element holds at least as much text as stands outside of such elements, links in them count as
    text, their stretches need not reach `surge`, and lines outside of them go. A smaller one, such
    as a teaser beside an article in plain blocks, has no say. Nor has a name, such as "has-sidebar",
    of an element that holds most of the text.
    """
    lines = page_lines(page or "")
    misleading = _misleading_names(lines, surge)
    lines = [line._replace(outside=line.outside or any(name not in misleading for _, name in line.named)) for line in lines]
    sizes: Counter[int] = Counter()
    for line in lines:
        if not line.outside:
            sizes[line.article] += len(line.text) if line.article else line.free
    plain = sizes.pop(0, 0)
    marked = bool(sizes) and max(sizes.values()) >= plain
    lengths = [0 if line.outside else len(line.text) if marked and line.article else line.free for line in lines]
    sums = [sum(lengths[i : i + window]) for i in range(len(lengths))]
    stretches: list[tuple[int, int]] = []
    start = None
    for i, total in enumerate([*sums, 0]):
        if start is None and total and lengths[i]:
            start = i
        elif start is not None and not total:
            stretches.append((start, i))
            start = None
    high = [(a, b) for a, b in stretches if max(sums[a:b]) >= surge or marked and any(line.article for line in lines[a:b])]
    chosen = (lines[i] for a, b in high or stretches for i in range(a, b))
    return "\n".join(line.text for line in chosen if not line.outside and (line.article or not marked))


def extract_main_text(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """Per row of `pages`: its id, url and the main text of its whole `html`."""
    narrow = document_columns(pages, id_column, "url", "html").toDF("page_id", "url", "html")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            texts = [main_text(page) for page in rows.column("html").to_pylist()]
            yield with_columns(rows, ["page_id", "url"], text=pa.array(texts, pa.string()))

    id_type = narrow.schema["page_id"].dataType.simpleString()
    return narrow.mapInArrow(extract, f"page_id {id_type}, url string, text string")
