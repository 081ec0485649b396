"""Main text of web pages by the text ratios of their tag paths.

Text stands under a path of tags from the root to its element. Paths that hold long, punctuated text are content; menus
and other short scraps are not. Content paths vote for the element that contains the article, and everything inside it
but boilerplate is kept, titles and short paragraphs too.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    # A quote opens a value only after an equals sign.
    r"|<(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

# Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements within a line of text; all others start and end a block.
_INLINE = frozenset(("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                     "small span strike strong sub sup time tt u var wbr").split())
# Elements that hold no article text.
_BOILERPLATE = frozenset("head nav header footer aside menu button dialog title".split())
# Words in class, id or role that mark menus, notices, adverts and comments.
_MARKED = frozenset((
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header menu nav navbar navigation newsletter notice pagination popup promo promoted related replies "
    "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget").split())
# Elements whose marks say what the page or article has, not what they are.
_FRAMES = frozenset("html body main article".split())
# An end tag closes no element outside these, unless it is one of them or boilerplate.
_SCOPES = frozenset("html body table td th article section main div".split())
_CLOSES_ALL = _SCOPES | _BOILERPLATE | {"form"}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TITLE = frozenset(["h1"])
# Elements that show that a form is wrapped around written text.
_WRITTEN = _HEADINGS | frozenset("article main p".split())
# Parts of an article, which never hold one.
_PARTS = _HEADINGS | frozenset("p li ul ol blockquote pre td tr".split())
_CLOSES_PARAGRAPH = frozenset("p div ul ol dl table h1 h2 h3 h4 h5 h6 section article blockquote pre hr main".split())


def _is_marked(tag: str, attributes: str) -> bool:
    return bool(attributes) and tag not in _FRAMES and any(
        word in _MARKED for names in _NAMES.findall(attributes) for word in re.split(r"[^a-z]+", "".join(names).lower()))


class Page:
    """A page's elements, numbered in page order, and its text as ``blocks`` of (element, text).

    Element 0 is the page itself. An element holds its parent's number, not its whole path, so that time and memory grow
    with the page's length however deep its elements lie.
    """

    def __init__(self, source: str) -> None:
        self.tags, self.parents = [""], [0]
        # Whether an element or an outer one is boilerplate by its tag, and the nearest marked element from it upwards.
        self.dropped, self.marks = [False], [0]
        self.blocks: list[tuple[int, str]] = []
        self._open = [0]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        at = 0
        for token in _TOKEN.finditer(source):
            self._parts.append(source[at : token.start()])
            at = token.end()
            if token[3]:
                self._read_tag(token[3].lower(), token[4], bool(token[2]))
        self._parts.append(source[at:])
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join(html.unescape("".join(self._parts)).split())
        self._parts.clear()
        if text and not self.dropped[self._open[-1]]:
            self.blocks.append((self._open[-1], text))

    @staticmethod
    def _groups(tag: str) -> tuple[str, ...]:
        return (tag, *(["SCOPE"] if tag in _SCOPES else []), *(["BLOCK"] if tag not in _INLINE else []))

    def _close(self, depth: int) -> None:
        """Close the open element at ``depth`` and all within it."""
        while len(self._open) > depth:
            for group in self._groups(self.tags[self._open.pop()]):
                self._depths[group].pop()

    def _innermost(self, group: str) -> int:
        """Depth of the innermost open element of a tag or group; 0 without one."""
        depths = self._depths.get(group)
        return depths[-1] if depths else 0

    def _read_tag(self, tag: str, attributes: str, ends: bool) -> None:
        if tag in _VOID:
            self._parts.append(" ")
            return
        marked = not ends and (tag == "form" or _is_marked(tag, attributes))
        if tag not in _INLINE or marked:
            self._end_block()
        if ends:
            depth = self._innermost(tag)
            if depth and (tag in _CLOSES_ALL or depth >= self._innermost("SCOPE")):
                if tag in _INLINE and self.marks[self._open[depth]] == self._open[depth]:
                    self._end_block()
                self._close(depth)
            return
        if tag in _CLOSES_PARAGRAPH or tag == "li":
            depth = self._innermost("BLOCK")
            if depth and self.tags[self._open[depth]] == ("li" if tag == "li" else "p"):
                self._close(depth)
        if tag in _INLINE and attributes.rstrip().endswith("/"):
            return
        number, parent = len(self.tags), self._open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.dropped.append(self.dropped[parent] or tag in _BOILERPLATE)
        self.marks.append(number if marked else self.marks[parent])
        for group in self._groups(tag):
            self._depths[group].append(len(self._open))
        self._open.append(number)

    def sums(self, values: Iterable[tuple[int, int]]) -> list[int]:
        """Per element, the sum of the (element, value) pairs in it and in all elements within it."""
        out = [0] * len(self.tags)
        for n, value in values:
            out[n] += value
        for n in range(len(out) - 1, 0, -1):
            out[self.parents[n]] += out[n]
        return out

    def handed_down(self, first: T, own: Callable[[int, T], T]) -> list[T]:
        """Per element, ``own`` of its number and its parent's value; ``first`` is the page's."""
        out = [first]
        for n in range(1, len(self.tags)):
            out.append(own(n, out[self.parents[n]]))
        return out

    def unmarked(self) -> list[tuple[int, str]]:
        """The blocks under no marked element, where a mark doesn't count if its element holds the page's content.

        That is an element with most of the text and either a main heading or hardly any unmarked text beside it; long
        comments under an article have neither. A form must hold a heading, an article or paragraphs as well, as forms
        around whole pages do.
        """
        if not any(self.marks):
            return self.blocks
        weight = self.sums((n, len(text)) for n, text in self.blocks)
        inside = {tags: self.sums((n, tag in tags) for n, tag in enumerate(self.tags)) for tags in (_TITLE, _WRITTEN)}
        beside: Counter[int] = Counter()
        for n, text in self.blocks:
            beside[self.marks[n]] += len(text)
        # Elements with most of the text lie within each other; the first one rightly marked drops all others.
        free, wrong = beside[0], {0}
        for n in range(1, len(self.tags)):
            if self.marks[n] == n and 2 * weight[n] > weight[0]:
                holds_content = 10 * free < weight[n] or inside[_TITLE][n]
                if not holds_content or (self.tags[n] == "form" and not inside[_WRITTEN][n]):
                    break
                wrong.add(n)
                free += beside[n]
        return [(n, text) for n, text in self.blocks if self.marks[n] in wrong]


def _smoothed(values: np.ndarray) -> np.ndarray:
    """Each value with half of its neighbours' in page order."""
    padded = np.pad(values, 1, mode="edge")
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4


def main_text(source: str) -> str:
    """The article's blocks joined by an empty line; empty if the page has no text outside boilerplate."""
    page = Page(source)
    blocks = page.unmarked()
    if not blocks:
        return ""
    # Elements with the same tags from the root on share a path; elements within a line don't count.
    numbers: dict[tuple[int, str], int] = {}
    paths = page.handed_down(0, lambda n, outer: outer if page.tags[n] in _INLINE else numbers.setdefault(
        (outer, page.tags[n]), len(numbers) + 1))
    path = np.array([paths[n] for n, _ in blocks])
    count = np.bincount(path)[path]
    length = np.bincount(path, [len(text) for _, text in blocks])[path]
    marks = np.bincount(path, [sum(map(text.count, ".,;:!?")) for _, text in blocks])[path]
    # Text per element and punctuation per element of each path, smoothed over the page and fused.
    fused = _smoothed(length / count) * _smoothed(1 + marks / count)
    root = _article(page, blocks, fused >= min(fused.mean(), fused.max() / 2))
    within = page.handed_down(root == 0, lambda n, outer: outer or n == root)
    return "\n\n".join(text for n, text in blocks if within[n])


def _article(page: Page, blocks: list[tuple[int, str]], content: np.ndarray) -> int:
    """The element that holds the whole article, with its title, lead and closing parts.

    That is the article or main element around nearly all content, the innermost that has a heading. On a page without
    one it is the smallest element around all content and the headings of the page's highest level.
    """
    weight = page.sums((n, len(text)) for (n, text), chosen in zip(blocks, content) if chosen)
    levels = page.handed_down("", lambda n, outer: page.tags[n] if page.tags[n] in _HEADINGS else outer)
    around = [n for n, tag in enumerate(page.tags) if tag in ("article", "main") and weight[n] >= 0.9 * weight[0]]
    if around:
        headings = page.sums((n, 1) for n, _ in blocks if levels[n])
        return max([n for n in around if headings[n]] or around)
    highest = min((levels[n] for n, _ in blocks if levels[n]), default=None)
    needed = page.sums((n, 1) for (n, _), chosen in zip(blocks, content) if chosen or levels[n] == highest)
    return max(n for n, tag in enumerate(page.tags)
               if needed[n] == needed[0] and tag not in _PARTS and tag not in _INLINE)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py() or "") for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def article_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page: the article without menus, notices, adverts, forms, scripts and comments.

    Character references are decoded; white space inside a block becomes one space; blocks are joined by an empty line.
    A null or empty page has an empty text. Repeated rows get equal texts; other columns are ignored.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages, with its length in characters."""
    return article_texts(spark.read.parquet(f"{folder}/pages.parquet")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
