"""Main text of web pages by a minimum cut between content and boilerplate.

A page is a row of text blocks. A classifier says how much each block looks
like content; that becomes its capacity to the source or the sink of a graph.
Neighbouring blocks, and neighbours under one parent element, are tied by
smoothness edges. The minimum cut labels all blocks at once, so a short line
amid paragraphs stays and a lone sentence in a menu goes.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.frames import read

#: The text classifier learns from at most this many pages, none longer than SAMPLE_BYTES.
SAMPLE_PAGES, SAMPLE_BYTES = 400, 262_144
#: Weight of a block's place in the page, most weight of its text, and weights of the smoothness edges.
PLACE, TEXT, NEXT, SIBLING = 6.0, 3.0, 0.5, 0.5

_UNSEEN = {"script", "style", "head", "template", "noscript", "svg", "iframe", "object", "canvas", "select", "textarea", "title"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
           "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_BOILERPLATE = {"nav", "footer", "aside", "form", "menu", "dialog", "button"}
#: Words in class, id and role attributes that mark boilerplate.
_MARKS = {"ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
          "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation",
          "newsletter", "notice", "pagination", "popup", "promo", "promotion", "related", "search", "share", "sharing", "sidebar", "signup", "social",
          "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Words that say a container is laid out for such a part, not that it is one, as in "has-sidebar".
_NEGATIONS = {"has", "no", "with", "without"}
#: Elements, and words in attributes, of parts that have articles of their own: teasers and comments.
_LISTS, _LIST_MARKS = {"nav", "footer", "aside"}, {"comment", "comments", "disqus", "related"}
#: What may stand in a head; anything else ends one whose end tag is missing.
_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CLOSES_P = {"p", "div", "ul", "ol", "dl", "table", "section", "article", "aside", "footer", "header", "nav", "main", "form", "blockquote", "pre",
             "h1", "h2", "h3", "h4", "h5", "h6", "hr"}


class Block(NamedTuple):
    """A run of text between block elements; `place` is 1 in content, -1 in boilerplate elements and 0 elsewhere."""

    text: str
    linked: int
    place: int
    parent: int
    tag: str


class _Open(NamedTuple):
    tag: str
    place: int
    number: int
    unseen: bool
    listed: bool


class _Blocks(HTMLParser):
    """Splits a page into blocks, closing what its author left open as browsers do.

    `wrappers` are the numbers of forms that hold the page itself.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [_Open("", 0, 0, False, False)]
        self.wrappers, self.in_forms = wrappers, Counter()
        self.elements = self.links = self.linked = 0
        self.pieces: list[str] = []

    def finish_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            around = next(o for o in reversed(self.open) if o.tag not in _INLINE)
            self.blocks.append(Block(text, min(self.linked, len(text)), around.place, around.number, around.tag))
            self.in_forms.update({o.number: len(text) for o in self.open if o.tag == "form"})
        self.pieces, self.linked = [], 0

    def place(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[int, bool]:
        """Place of an element about to open, and whether it is in a list of teasers or comments."""
        place, listed = self.open[-1].place, self.open[-1].listed
        if tag in ("html", "body") or listed and tag != "main":
            return place, listed
        words = {k: {w.lower() for w in _WORD.findall(v)} for k, v in attrs if v and k in ("class", "id", "role")}
        if place == 1 and not words.get("id", set()) <= _LIST_MARKS:
            del words["id"]  # names a section of the text, as in "related-work"
        marks = set().union(*words.values())
        if "elementor" in marks:
            marks.discard("widget")  # this page builder calls every element so
        marked = marks & _MARKS
        if tag == "main" or tag == "article" and (place >= 0 or not marked) or place >= 0 and "main" in marks and not marked:
            return 1, False
        if place >= 0 and (tag in _BOILERPLATE and self.elements + 1 not in self.wrappers or marked and not marks & _NEGATIONS
                           or place == 0 and (tag == "header" or "header" in marks)):
            place = -1
        return place, place < 0 and (tag in _LISTS or bool(marks & _LIST_MARKS))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in _HEAD:
            self.leave("head")
        if tag not in _INLINE:
            self.finish_block()
            if tag in _CLOSES_P and any(o.tag == "p" for o in self.open):
                self.leave("p")
        if tag in _VOID:
            return
        around, (place, listed) = self.open[-1], self.place(tag, attrs)
        self.elements += 1
        self.links += tag == "a"
        self.open.append(_Open(tag, place, self.elements, around.unseen or tag in _UNSEEN, listed))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.finish_block()
        if any(o.tag == tag for o in self.open):
            self.leave(tag)

    def leave(self, tag: str) -> None:
        while (last := self.open.pop()).tag != tag:
            self.links -= last.tag == "a"
        self.links -= tag == "a"

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.leave("head")
        if not self.open[-1].unseen:
            self.pieces.append(data)
            if self.links:
                self.linked += len(data)


def _parsed(html: str, wrappers: frozenset[int] = frozenset()) -> _Blocks:
    parser = _Blocks(wrappers)
    parser.feed(html)
    parser.close()  # the text after an unfinished tag
    parser.finish_block()
    return parser


def page_blocks(html: str | None) -> list[Block]:
    """The visible text blocks of a page in page order, character references decoded and white space single.

    A form with more than half of the page's text is not a part of the page but holds it.
    """
    parser = _parsed(html or "")
    half = sum(len(b.text) for b in parser.blocks) / 2
    wrappers = frozenset(form for form, size in parser.in_forms.items() if size > half)
    return _parsed(html or "", wrappers).blocks if wrappers else parser.blocks


def text_features(blocks: Sequence[Block]) -> np.ndarray:
    """What a block's text tells about it: length, share in links, punctuation, word length, kind of element."""
    rows = [(1.0, np.log1p(len(b.text)), b.linked / len(b.text), sum(map(b.text.count, ".,;:?!")) / len(b.text) * 20,
             len(b.text) / (b.text.count(" ") + 1) / 10, b.tag == "p", b.tag[:1] == "h", b.tag == "li") for b in blocks]
    return np.array(rows, float).reshape(-1, 8)


def minimum_cut(capacity: np.ndarray, edges: Sequence[tuple[int, int, float]]) -> list[bool]:
    """Source side of the minimum cut: True for each node kept with the source.

    A positive capacity ties a node to the source, a negative one to the sink;
    `edges` tie nodes to each other, both ways.
    """
    n = len(capacity)
    source, sink = n, n + 1
    heads: list[list[int]] = [[] for _ in range(n + 2)]
    to: list[int] = []
    room: list[float] = []

    def tie(a: int, b: int, forth: float, back: float) -> None:
        heads[a].append(len(to))
        heads[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((forth, back))

    for i, c in enumerate(capacity.tolist()):
        tie(*((source, i) if c > 0 else (i, sink)), abs(c), 0.0)
    for a, b, weight in edges:
        tie(a, b, weight, weight)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in heads[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [at >= 0 for at in level[:n]]
        at, path = [0] * (n + 2), []
        node = source
        while True:
            if node == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                path, node = [], source
                continue
            while at[node] < len(heads[node]):
                e = heads[node][at[node]]
                if room[e] > 1e-9 and level[to[e]] == level[node] + 1:
                    break
                at[node] += 1
            else:
                if node == source:
                    break
                node = to[path.pop() ^ 1]
                at[node] += 1
                continue
            path.append(e)
            node = to[e]


def content_text(blocks: Sequence[Block], weights: np.ndarray) -> str:
    """The blocks on the content side of the cut, joined by one space."""
    if not blocks:
        return ""
    capacity = np.clip(text_features(blocks) @ weights, -TEXT, TEXT) + PLACE * np.array([b.place for b in blocks])
    last: dict[int, int] = {}
    edges = []
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT))
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLING))
        last[block.parent] = i
    return " ".join(b.text for b, kept in zip(blocks, minimum_cut(capacity, edges)) if kept)


def train(pages: DataFrame, html: str = "html", id: str = "page_id") -> np.ndarray:
    """Weights of the text classifier, learned from blocks whose elements say what they are.

    Uses a bounded sample of pages, SAMPLE_PAGES in the order of a hash of
    their id. If it shows only one kind of block, longer texts count as content.
    """
    short = pages.where(F.octet_length(html) <= SAMPLE_BYTES)
    sample = short.orderBy(F.xxhash64(id), id).limit(SAMPLE_PAGES).select(html).collect()
    blocks = [b for row in sample for b in page_blocks(row[0]) if b.place]
    features, content = text_features(blocks), np.array([b.place > 0 for b in blocks], float)
    weights = np.array([-4.0, 1.0, -4.0, 0.5, 0, 0, 0, 0])
    if len(set(content.tolist())) < 2:
        return weights
    balance = np.where(content == 1, 0.5 / content.mean(), 0.5 / (1 - content.mean())) / len(content)
    for _ in range(50):  # Newton's method, with a ridge towards no evidence
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (balance * (chance - content)) + 1e-3 * weights
        bend = (features * (balance * chance * (1 - chance))[:, None]).T @ features + 1e-3 * np.eye(len(weights))
        weights = weights - np.clip(np.linalg.solve(bend, slope), -1, 1)
    return weights


def extract_main_text(pages: DataFrame, weights: np.ndarray, carry: Sequence[str] = (), html: str = "html") -> DataFrame:
    """`carried` (a struct of the columns named in `carry`) and text, the main text of each page; empty if it has none.

    Null and empty pages have no text. Broken markup is read as far as it goes.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights)
    carried = F.struct(*[F.col(c) for c in carry]) if carry else F.struct(F.lit(None).cast("int").alias("none"))
    given = pages.select(carried.alias("carried"), F.col(html).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [content_text(page_blocks(page.as_py()), shared.value) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["carried"], pa.array(texts, pa.string())], names=["carried", "text"])

    return given.mapInArrow(extract, f"carried {given.schema['carried'].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read(spark, location, "pages")
    texts = extract_main_text(pages, train(pages), carry=["page_id", "url"])
    return texts.select("carried.page_id", "carried.url", "text", F.length("text").cast("long").alias("n_chars"))
