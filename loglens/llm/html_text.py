"""Main text of web pages, without what a site repeats on its pages.

Where a page marks articles, only those are read. Every element is hashed with all that it
holds. Spark counts on how many different pages of a host each hash occurs, and elements that recur on many pages are
deleted with their text, unless they belong to the page's longest article. Elements that say themselves that they are no article
text, such as menus, forms and reader comments, go in either case.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm import files
from loglens.llm.staging import sent_if_small, staged
from loglens.sources.storage import join_path, run_folder

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"']++)*+)>""")
_TAG_WITHOUT_QUOTES = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_UNCLOSED = 8  # tags whose quotes may not close before quotes are ignored
_NAME = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_COPYRIGHT = re.compile(r"(?:copyright\s*)?(?:©|\(c\))|copyright\s+\d{4}", re.IGNORECASE)
_RAW = frozenset("script style textarea title noscript template iframe".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
_NO_ARTICLE = frozenset("aside button dialog footer form head menu nav select svg object canvas".split())
#: Names in class, id or role that mark an element as no part of the article. Outside the article a part of a
#: name, as in 'site-footer', is enough.
_NO_ARTICLE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent contentinfo "
    "cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notification pagination "
    "popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget "
    "comment-list comments-area cookie-banner cookie-notice related-posts share-buttons site-footer social-links".split()
)
_NO_ARTICLE_PARTS = _NO_ARTICLE_WORDS | {"header", "copyright"}
#: A layout 'with-sidebar' is no sidebar.
_LAYOUT_PARTS = frozenset("has no with without is not".split())
#: Marks of elements that some sites put around the whole page.
_MAY_FRAME = frozenset("form dialog widget modal popup".split())
_SMALL = 500_000  # hosts that may be sent to every task
_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits, and the number of the task above
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: An open element that a start tag of one of the others ends.
_ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "option": {"option"},
}


@dataclass
class _Element:
    tag: str
    marks: frozenset[str]  # what says that it is no article text
    inside: bool  # an element that is marked, and no mere frame
    article: bool
    link: bool
    first: int
    digest: xxhash.xxh64 = field(default_factory=xxhash.xxh64)


def _marks(tag: str, named: list[tuple[str, list[str]]], in_article: bool) -> frozenset[str]:
    """The tag and the words in class, id and role that mark an element as no article text."""
    if tag in ("html", "body", "main"):
        return frozenset()
    marks = {tag} if tag in _NO_ARTICLE or tag == "header" and not in_article else set()
    for kind, names in named:
        # The id of a heading or of an article's section is a place to link to.
        if kind == "id" and (tag in _HEADINGS or tag == "section" and in_article):
            continue
        for name in names:
            if name in _NO_ARTICLE_WORDS:
                marks.add(name)
            elif not in_article:
                parts = re.split("[-_]+", name)
                layout = next((i for i, part in enumerate(parts) if part in _LAYOUT_PARTS), len(parts))
                marks |= _NO_ARTICLE_PARTS.intersection(parts[:layout])
    return frozenset(marks)


class _Page:
    """Reads a page once and keeps its text blocks and the hash and blocks of each element."""

    def __init__(self, text: str) -> None:
        self.blocks: list[str] = []
        self.elements: list[tuple[int, int, int]] = []
        self.frames: list[tuple[int, int]] = []  # blocks of every element that could frame an article
        self.article: tuple[int, int] | None = None  # blocks of the longest article that the page marks
        self._parts: list[str | None] = []  # None ends a block
        self._sizes: list[int] = []  # letters outside links in each part
        self._marked: list[tuple[int, int, bool]] = []
        self._articles: list[tuple[int, int]] = []
        self._mains: list[tuple[int, int]] = []
        self._open = [_Element("", frozenset(), False, False, False, 0)]
        self._tags: Counter[str] = Counter([""])
        self._read(text)
        while self._open:
            self._end()
        self._join()

    def _read(self, text: str) -> None:
        done = at = 0
        last, unclosed = text.rfind(">"), 0
        while 0 <= (start := text.find("<", at)) < last:
            tag = None
            if text.startswith("<!--", start):
                end = text.find("-->", start + 4) + 3
                at = end if end > 2 else len(text)
            elif text[start + 1] in "!?":
                at = text.find(">", start) + 1
            else:
                tag = _TAG.match(text, start) if unclosed < _UNCLOSED else None
                if not tag:
                    tag = _TAG_WITHOUT_QUOTES.match(text, start)
                    unclosed += tag is not None
                if not tag:
                    at = start + 1
                    continue
                at = tag.end()
            self._text(text[done:start])
            if tag:
                name = tag[2].lower()
                if tag[1]:
                    self._close(name)
                elif name in _RAW:
                    end = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(text, at)
                    at = text.find(">", end.end()) + 1 if end else len(text)
                    at = at or len(text)
                else:
                    self._start(name, tag[3])
            done = at
        self._text(text[done:])

    def _text(self, text: str) -> None:
        if text:
            self._open[-1].digest.update(text.encode("utf-8", "surrogatepass"))
            self._add(text, 0 if self._open[-1].link else len(text.strip()))

    def _add(self, part: str | None, size: int = 0) -> None:
        self._parts.append(part)
        self._sizes.append(size)

    def _join(self) -> None:
        """Make blocks of the parts: those inside the article, or all if the page marks none, without marked elements.

        An element whose marks some sites put around whole pages stays if it holds an article or, on a page without one,
        over half of the text that is left. Text of links does not count there, as a menu can be longer than a short article.
        """

        def with_text(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
            return sorted(p for p in places if any(part and part.strip() for part in self._parts[slice(*p)]))

        articles = with_text(self._articles) or with_text(self._mains)
        firsts = [a for a, _ in articles]
        gone = _covered([(a, b) for a, b, frame in self._marked if not frame], len(self._parts))
        left = [0, *accumulate(0 if g else size for size, g in zip(self._sizes, gone))]

        def frames(a: int, b: int) -> bool:
            at = bisect_left(firsts, a)
            return at < len(firsts) and articles[at][1] <= b if articles else 2 * (left[b] - left[a]) > left[-1]

        also_gone = _covered([(a, b) for a, b, frame in self._marked if frame and not frames(a, b)], len(self._parts))
        kept = _covered(articles or [(0, len(self._parts))], len(self._parts))
        block, done = [], [0]
        for part, *of in zip(self._parts, kept, gone, also_gone):
            if part is None:
                text = " ".join(html.unescape("".join(block)).split())
                block = []
                if text and (articles or not _COPYRIGHT.match(text)):
                    self.blocks.append(text)
            elif of == [True, False, False]:
                block.append(part)
            done.append(len(self.blocks))
        if articles:
            a, b = max(articles, key=lambda p: left[p[1]] - left[p[0]])
            self.article = done[a], done[b]
        self.elements = [(h, done[a], done[b]) for h, a, b in self.elements if done[b] > done[a]]
        self.frames = [(done[a], done[b]) for a, b in self.frames]

    def _start(self, tag: str, attributes: str) -> None:
        while len(self._open) > 1 and (
            tag in _ENDED_BY.get(self._open[-1].tag, ()) or self._open[-1].tag == "p" and tag not in _INLINE | _VOID
        ):
            self._end()
        if tag == "br":
            self._add(" ")
        elif tag not in _INLINE:
            self._add(None)
        if tag in _VOID:
            return
        parent = self._open[-1]
        named = [(m[1].lower(), (m[2] or m[3] or m[4] or "").lower().split()) for m in _NAME.finditer(attributes)]
        names = {n for _, of in named for n in of}
        marks = _marks(tag, named, parent.article)
        inside = parent.inside or not marks <= _MAY_FRAME
        main = tag in ("article", "main") or not names.isdisjoint(("main", "main-content"))
        link = parent.link or tag in ("a", "button", "option")
        element = _Element(tag, marks, inside, not inside and (parent.article or main), link, len(self._parts))
        element.digest.update(f"<{tag} {' '.join(sorted(names))}>".encode("utf-8", "surrogatepass"))
        self._open.append(element)
        self._tags[tag] += 1

    def _close(self, tag: str) -> None:
        if self._tags[tag]:
            while self._open[-1].tag != tag:
                self._end()
            self._end()

    def _end(self) -> None:
        element = self._open[-1]
        if element.tag not in _INLINE:
            self._add(None)
        self._open.pop()
        self._tags[element.tag] -= 1
        place = element.first, len(self._parts)
        if element.marks:
            self._marked.append((*place, element.marks <= _MAY_FRAME))
        if element.article and element.tag == "article":
            self._articles.append(place)
        elif element.article and not self._open[-1].article:
            self._mains.append(place)
        digest = element.digest.intdigest()
        if self._open:
            self._open[-1].digest.update(digest.to_bytes(8, "little"))
        self.elements.append((digest - (digest >> 63 << 64), *place))
        if element.tag not in ("", "html", "body"):
            self.frames.append(place)
        self.digest = digest - (digest >> 63 << 64)


def _covered(places: list[tuple[int, int]], size: int) -> list[bool]:
    """Whether each of ``size`` parts lies in some of the places, which may overlap."""
    change = [0] * (size + 1)
    for a, b in places:
        change[a] += 1
        change[b] -= 1
    return [n > 0 for n in accumulate(change[:-1])]


def page_parts(text: str | None) -> tuple[int, list[str], list[tuple[int, int, int]]]:
    """A page's hash, its text blocks, and the elements that could be a site's template.

    An element is (hash, first block, end). The article is the longest one that the page marks, or else the innermost
    element with over half of the page's text. Elements in it or around it are left out, as copies of an article recur too. So are
    those with over half of the text.
    """
    page = _Page(text or "")
    before = [0]
    for block in page.blocks:
        before.append(before[-1] + len(block))

    def most(first: int, end: int) -> bool:
        return 2 * (before[end] - before[first]) > before[-1]

    # Elements end from the inside out, so the first one is the innermost.
    first, end = page.article or next((f for f in page.frames if most(*f)), (0, 0))
    elements = [e for e in page.elements if not most(*e[1:]) and (e[2] <= first or end <= e[1])]
    return page.digest, page.blocks, elements


def _write_deleted(deleted: DataFrame) -> str:
    """Write each row's (first, end) stretches of blocks in a folder per file of the rows' table; return its address for tasks."""
    path = run_folder(deleted.sparkSession, "html")
    part = F.shiftright("row", _ROW_BITS).alias("part")
    deleted.select(part, "row", "gone").repartition("part").write.partitionBy("part").parquet(path)
    return files.resolved(deleted.sparkSession, path)


def main_text(pages: DataFrame, least_pages: int = 5, least_share: float = 0.5) -> DataFrame:
    """The article text of every page.

    Character references are decoded, each run of white space inside a block becomes one space, and blocks are joined
    by one space in page order. If a page marks articles, or else a main part, only what is inside counts. Of that,
    elements outside the longest article that occur on at least ``least_pages`` different pages of a host, and on at least
    ``least_share`` of its different pages, are deleted, such as a teaser on every page; equal pages count once. Returns one row per input row: page_id, url and text, empty if
    nothing is left. Null html is empty; a page whose url names no host keeps all but what marks itself as no
    article; other columns are ignored.

    Texts are never shuffled: what to delete is written per file of parsed pages, and the task that reads a file loads it.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        element = pa.struct([("hash", pa.int64()), ("first", pa.int32()), ("end_at", pa.int32())])
        types = [pa.int64(), pa.list_(pa.string()), pa.list_(element)]
        for batch in batches:
            parts = [page_parts(t.as_py()) for t in batch.column(2)]
            columns = [pa.array([p[i] for p in parts], types[i]) for i in range(2)]
            elements = [[dict(zip(("hash", "first", "end_at"), e)) for e in p[2]] for p in parts]
            columns = [*batch.columns[:2], *columns, pa.array(elements, types[2])]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "page", "blocks", "elements"])

    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    parsed = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        parse,
        "page_id bigint, url string, page bigint, blocks array<string>, "
        "elements array<struct<hash: bigint, first: int, end_at: int>>",
    )
    parsed = staged(parsed.withColumns({"host": host, "row": F.monotonically_increasing_id()}), "html")
    held = parsed.where("host <> ''").select("row", "host", "page", F.explode("elements").alias("element"))
    held = held.select("row", "host", "page", "element.*")
    hosts = parsed.where("host <> ''").groupBy("host").agg(F.count_distinct("page").alias("host_pages"))
    hosts = staged(hosts.where(F.col("host_pages") >= least_pages), "html")
    template = held.groupBy("host", "hash").agg(F.count_distinct("page").alias("pages")).where(F.col("pages") >= least_pages)
    template = template.join(sent_if_small(hosts, _SMALL), "host").where(F.col("pages") >= least_share * F.col("host_pages"))
    deleted = held.join(template.select("host", "hash"), ["host", "hash"])
    path = _write_deleted(deleted.groupBy("row").agg(F.collect_set(F.struct("first", "end_at")).alias("gone")))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, gone = None, {}
        for batch in batches:
            texts = []
            for row, blocks in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if row >> _ROW_BITS != part:
                    part = row >> _ROW_BITS
                    found = files.table_rows(join_path(path, f"part={part}"), ["row", "gone"])
                    gone = {r["row"]: [(g["first"], g["end_at"]) for g in r["gone"]] for r in found}
                if row in gone:
                    blocks = [b for b, g in zip(blocks, _covered(gone[row], len(blocks))) if not g]
                texts.append(" ".join(blocks))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return parsed.select("page_id", "url", "row", "blocks").mapInArrow(join, "page_id bigint, url string, text string")
