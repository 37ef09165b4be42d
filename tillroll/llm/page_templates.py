"""Main texts of web pages, by deducing the template that the pages of a host share.

Page tokens are the tags and the texts of a page in their places (the nesting of their containers).
How often a token occurs on each page of its host is its occurrence vector, and tokens with one
vector form an equivalence class. Classes that occur equally often on every page are the host's
template. Classes with other vectors are valid if one of their tags holds another: these are records
that pages repeat, such as the comments below an article, nested in the template. What neither
explains are slots, and the container around the slots with prose is the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.batches import chunks
from tillroll.llm.components import written
from tillroll.llm.url_filter import url_host
from tillroll.session import ship_package

#: The attributes of a tag. Quotes count only after an equals sign, as in browsers.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+"""
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<svg\b" + _ATTRIBUTES.replace("[^>=]++", "[^>=/]++|/(?!>)")
                     + r"/>|<(script|style|noscript|template|svg|title|textarea|select)\b.*?(?:</\1\s*>|\Z)"
                     rf"|<(/?)([a-zA-Z][a-zA-Z0-9]*)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that hold other blocks; their nesting makes up a place in the page.
_CONTAINERS = frozenset("article aside body details dialog div footer form header main menu nav ol section table ul".split())
#: Elements inside a block, which don't end it.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements and words in class names that tell parts of a page beside the article.
_ASIDE = frozenset("aside dialog footer header menu nav".split())
_ASIDE_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                         "consent footer header login masthead menu nav navbar navigation newsletter notice pagination "
                         "popup promo related share sharing sidebar signup social sponsor sponsored subscribe widget".split())
#: How surely a container lies beside the article: by its element, by a name such as
#: "comments-list", or perhaps (forms, and names such as "has-comments").
_NOT, _PERHAPS, _NAMED, _ELEMENT = range(4)
#: Characters from which a text without a heading or paragraph counts as prose.
_PROSE = 16


class Block(NamedTuple):
    """A text of a page, with the number of its container and the element around it."""

    inside: int
    text: str
    prose: bool
    element: str


def _name(inside: int, token: str) -> int:
    """A 64-bit name for a tag or text in a place, which is itself such a name."""
    digest = blake2b(f"{inside}\t{token}".encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


class Page:
    """The containers of a page, numbered in page order, and its text blocks.

    White space in a block reads as one blank and character references are decoded.
    """

    def __init__(self, html: str):
        self.parent, self.place, self.aside, self.in_article = [0], [0], [_NOT], [False]
        self.blocks: list[Block] = []
        stack, opened = [("", 0)], Counter()
        parts: list[str] = []
        element, linked, free = "", False, False

        def close() -> None:
            text = " ".join(unescape("".join(parts)).split())
            parts.clear()
            if text:
                prose = element in _HEADINGS or free and (element == "p" or len(text) >= _PROSE)
                self.blocks.append(Block(stack[-1][1], text, prose, element))

        at = 0
        for m in _MARKUP.finditer(html):
            piece = html[at:m.start()]
            parts.append(piece)
            free = free or not linked and bool(piece.strip())
            at = m.end()
            tag = (m[3] or "").lower()
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                linked = not m[2]
            if not tag or tag in _INLINE:
                continue
            close()
            element, free = "" if m[2] else tag, False
            if tag == "h1" and not m[2]:
                self._keep_heading(stack[-1][1])
            if tag not in _CONTAINERS:
                continue
            if not m[2]:
                stack.append((tag, self._open(tag, m[4], stack[-1][1])))
                opened[tag] += 1
            elif opened[tag]:
                while True:
                    closed = stack.pop()[0]
                    opened[closed] -= 1
                    if closed == tag:
                        break
        piece = html[at:]
        parts.append(piece)
        free = free or not linked and bool(piece.strip())
        close()

    def _open(self, tag: str, attributes: str, parent: int) -> int:
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()
        inside = self.in_article[parent]
        words = _ASIDE_WORDS - {"header"} if inside and names else _ASIDE_WORDS
        if tag in ("article", "body", "main") or tag == "header" and inside:
            aside = _NOT
        elif tag in _ASIDE:
            aside = _ELEMENT
        elif any(re.split(r"[^a-z]+", n)[0] in words for n in names.split()):
            aside = _NAMED
        else:
            aside = _PERHAPS if tag == "form" or not words.isdisjoint(re.split(r"[^a-z]+", names)) else _NOT
        self.parent.append(parent)
        self.place.append(_name(self.place[parent], re.sub(r"\d+", "#", f"{tag}.{names}")))
        self.aside.append(aside)
        self.in_article.append(inside or tag in ("article", "main"))
        if tag == "main":
            while parent:
                self.aside[parent] = _NOT
                parent = self.parent[parent]
        return len(self.parent) - 1

    def _keep_heading(self, at: int) -> None:
        """What holds the main heading inside an article belongs to it, whatever its class."""
        while self.in_article[at]:
            if self.aside[at] != _ELEMENT:
                self.aside[at] = _NOT
            at = self.parent[at]

    def beside_menus(self) -> list[Block]:
        """The blocks outside of menus and the like.

        A container that holds the article is none of these, whatever its class: one that may lie
        beside the article but has more prose than all the rest, or one without which no prose is left.
        """
        while True:
            outer, sure = [0], [False]
            for i in range(1, len(self.parent)):
                up = self.parent[i]
                outer.append(outer[up] or (i if self.aside[i] else 0))
                sure.append(sure[up] or self.aside[i] >= _NAMED and outer[i] != i)
            seen = [b for b in self.blocks if not outer[b.inside]]
            if any(self.in_article[b.inside] for b in seen):
                return seen
            held: Counter[int] = Counter()
            for b in self.blocks:
                if b.prose and outer[b.inside] and not sure[b.inside] and self.aside[outer[b.inside]] != _ELEMENT:
                    held[outer[b.inside]] += len(b.text)
            left, nothing = sum(len(b.text) for b in seen), not any(b.prose for b in seen)
            wrappers = [i for i in held if nothing or self.aside[i] == _PERHAPS and held[i] > left]
            if not wrappers:
                return seen
            self.aside[max(wrappers, key=lambda i: (self.aside[i] == _PERHAPS, held[i]))] = _NOT

    def article(self, blocks: list[Block]) -> list[Block]:
        """Those of some blocks that stand in the article.

        It is what ``article`` and ``main`` elements hold, if that is half of the text or more, and
        else the innermost container around all prose.
        """
        marked = [b for b in blocks if self.in_article[b.inside]]
        if marked and 2 * sum(len(b.text) for b in marked) >= sum(len(b.text) for b in blocks):
            return marked
        around = {b.inside for b in blocks if b.prose} or {b.inside for b in blocks}
        # A container's number is higher than its parent's.
        while len(around) > 1:
            last = max(around)
            around.remove(last)
            around.add(self.parent[last])
        root = max(around, default=0)
        under = [True] * (root + 1)
        under[:root] = [False] * root
        for i in range(root + 1, len(self.parent)):
            under.append(under[self.parent[i]])
        return [b for b in blocks if under[b.inside]]


def _text_name(page: Page, block: Block) -> int:
    return _name(page.place[block.inside], "\t" + block.text)


_TEXT, _TAG, _PAGE = range(3)


def _tokens(html: str) -> tuple[int, Counter[tuple[int, int, int]]]:
    """A digest of a page's texts, and how often each token occurs: its kind, its name, and its place."""
    page = Page(html)
    blocks = page.beside_menus()
    found: Counter[tuple[int, int, int]] = Counter()
    held = {0}
    for b in blocks:
        place = page.place[b.inside]
        found[_TEXT, _text_name(page, b), place] += 1
        found[_TAG, _name(place, b.element), place] += 1
        at = b.inside
        while at not in held:
            held.add(at)
            found[_TAG, page.place[at], page.place[page.parent[at]]] += 1
            at = page.parent[at]
    if blocks:
        found[_PAGE, 0, 0] = 1
    return _name(0, "\n".join(b.text for b in blocks)), found


def host_templates(pages: DataFrame) -> DataFrame:
    """The template of each host with two pages or more: ``fixed`` texts and places of ``records``.

    ``pages`` has host and html. Pages with the same texts count as one, and pages without text
    don't count. Fixed texts stand equally often on every page. Records are containers that some
    page repeats and whose vector one of the tags in them shares, on a tenth of the pages or more.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, column = batch.columns
            for a, b in chunks(column):
                found = [_tokens(html or "") for html in column.slice(a, b - a).to_pylist()]
                sizes = [len(f) for _, f in found]
                rows = np.array([(*token, n) for _, f in found for token, n in f.items()], np.int64).reshape(-1, 4)
                yield pa.RecordBatch.from_arrays(
                    [hosts.take(pa.array(np.repeat(np.arange(a, b), sizes))),
                     pa.array(np.repeat(np.array([digest for digest, _ in found], np.int64), sizes)),
                     *(pa.array(c) for c in rows.T)], ["host", "page", "kind", "name", "place", "times"])

    schema = "host string, page long, kind long, name long, place long, times long"
    token = ["host", "kind", "name", "place"]
    # The sum over all pages names the vector, in whatever order they come.
    vector = F.sum(F.xxhash64("page", "times").cast("decimal(20,0)")).alias("vector")
    found = written(pages.select("host", "html").mapInArrow(tokens, schema).groupBy(*token, "page").agg(F.max("times").alias("times"))
                    .groupBy(*token).agg(F.count("*").alias("seen"), F.min("times").alias("least"), F.max("times").alias("most"), vector)
                    .where("seen > 1"), "page-tokens")
    hosts = found.where(F.col("kind") == _PAGE).select("host", F.col("seen").alias("pages"))
    fixed = found.where((F.col("kind") == _TEXT) & (F.col("least") == F.col("most"))).join(hosts, "host").where("seen = pages")
    tags = found.where(F.col("kind") == _TAG)
    inner = tags.select("host", "vector", F.col("place").alias("name")).distinct()
    records = (tags.where("most > 1").join(inner, ["host", "vector", "name"], "left_semi").join(hosts, "host")
               .where("10 * seen >= pages"))
    return (fixed.select("host", F.col("name").alias("fixed"), F.lit(None).cast("long").alias("record"))
            .union(records.select("host", F.lit(None).cast("long"), "name"))
            .groupBy("host").agg(F.collect_list("fixed").alias("fixed"), F.collect_set("record").alias("records")))


def _slots(page: Page, blocks: list[Block], fixed: frozenset[int]) -> list[Block]:
    """The blocks that the template leaves open, with fixed texts among them.

    A fixed text between two slots of its container belongs to them, and so does a heading before
    the first, such as "Background" in two articles.
    """
    first: dict[int, int] = {}
    last: dict[int, int] = {}
    free = [_text_name(page, b) not in fixed for b in blocks]
    for i, b in enumerate(blocks):
        if free[i]:
            first.setdefault(b.inside, i)
            last[b.inside] = i
    return [b for i, b in enumerate(blocks) if free[i] or i < last.get(b.inside, 0)
            and (i > first[b.inside] or b.element in _HEADINGS)]


def _without_records(page: Page, blocks: list[Block], records: frozenset[int]) -> list[Block]:
    """Blocks outside of repeated records, if these are half of the text or less.

    Records inside an article element, or beside texts in one container, are parts of the article.
    """
    direct = {b.inside for b in blocks}
    inside = [False]
    for i in range(1, len(page.parent)):
        up = page.parent[i]
        inside.append(inside[up] or page.place[i] in records and up not in direct and not page.in_article[i])
    rest = [b for b in blocks if not inside[b.inside]]
    enough = 2 * sum(len(b.text) for b in rest) >= sum(len(b.text) for b in blocks)
    return rest if enough and any(b.prose for b in rest) else blocks


def main_text(html: str, fixed: frozenset[int] = frozenset(), records: frozenset[int] = frozenset()) -> str:
    """The slots of a page's article.

    Where the template would take more than four fifths of the article, the pages are versions of
    one article, and all of it stays.
    """
    page = Page(html)
    seen = page.beside_menus()
    if records:
        seen = _without_records(page, seen, records)
    found = page.article(seen)
    if fixed:
        slots = _slots(page, found, fixed)
        if 5 * sum(len(b.text) for b in slots) >= sum(len(b.text) for b in found):
            found = page.article(slots)
    return "\n".join(b.text for b in found)


def extract_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """The main text of every page: id, url, text.

    Blocks stand in page order, one per line. A null or empty page, or one without an article,
    has an empty text. Pages without a host share one template. Repeated rows stay. Other
    columns are not read.
    """
    ship_package(pages.sparkSession)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        url_host(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    # Once written, the templates have a known size, and Spark broadcasts them only if they are
    # small. Then the pages need no shuffle.
    templates = written(host_templates(rows), "page-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, urls, *parts = batch.columns
            for a, b in chunks(parts[0]):
                texts = [main_text(html or "", frozenset(fixed or ()), frozenset(records or ()))
                         for html, fixed, records in zip(*(c.slice(a, b - a).to_pylist() for c in parts), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(a, b - a), urls.slice(a, b - a), pa.array(texts, pa.string())],
                    [id_col, url_col, "text"])

    schema = T.StructType([T.StructField(id_col, pages.schema[id_col].dataType),
                           T.StructField(url_col, T.StringType()), T.StructField("text", T.StringType())])
    return (rows.join(templates, "host", "left").select("id", "url", "html", "fixed", "records")
            .mapInArrow(extract, schema))
