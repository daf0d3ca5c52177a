"""Main text of web pages, using a style tree for each site.

The elements of all pages of a host are merged by their position: the chain of tags and classes
from the root. Each position is a branch with a content, all text below it, and a presentation, the
sequence of elements in it. How varied the two are over the pages of the site, measured as
entropy, tells articles from furniture that repeats. Branches of low importance are cut from
each page, and so are elements whose tag or class declares a menu, footer, advert and the like.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recsmith.operators.skew import join_spread

# Positions that fewer different pages of a site have are too rare to be judged, and stay.
LEAST_PAGES = 5
LEAST_IMPORTANCE = 0.3
# Share of that limit which holds for text within an article element.
ARTICLE_LIMIT = 0.3
# Pages of a host that one task cuts.
PAGES_PER_TASK = 10_000

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td"
    " tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
NOT_CONTENT = frozenset("head nav footer aside form menu dialog button select search".split()) | RAW
NOT_CONTENT_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies copyright"
    " disclaimer footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# An opening tag of the key ends an open element of these tags (up to the nearest list or table).
ENDS = {tag: {"p"} for tag in BLOCKS} | {
    "li": {"li", "p"},
    "dt": {"dt", "dd", "p"},
    "dd": {"dt", "dd", "p"},
    "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"},
    "th": {"td", "th", "p"},
}
SCOPES = frozenset("ul ol dl table article section div aside main nav footer header form body".split())

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.IGNORECASE)
_SEPARATORS = re.compile(r"[^a-z]+")
# "no-sidebar" or "has-comments" tell of something else on the page.
_TOLD_OF = re.compile(r"\b(?:no|has|with|without|hide|show)[-_]+[a-z]+")


class Block(NamedTuple):
    """Text between block tags: its position in the site, and whether it lies in a declared article."""

    position: int
    text: str
    in_article: bool


class Page(NamedTuple):
    """Text blocks of a page in order, and its elements by position.

    ``parents`` names the position around each position, outer ones first, and ``children`` lists the
    positions of the elements in it as they occur.
    """

    blocks: list[Block]
    parents: dict[int, int]
    children: dict[int, list[int]]

    def branches(self) -> Iterator[tuple[int, str, int]]:
        """``(position, kind, digest)`` for the content and the presentation of every branch with text."""
        parts: dict[int, list[int]] = {}
        for block in self.blocks:
            parts.setdefault(block.position, []).append(xxhash.xxh3_64_intdigest(block.text))
        for position in reversed(self.parents):
            if position in parts:
                content = xxhash.xxh3_64_intdigest(repr(parts[position])) >> 1
                yield position, "content", content
                parts.setdefault(self.parents[position], []).append(content)
                if position in self.children:
                    yield position, "presentation", xxhash.xxh3_64_intdigest(repr(self.children[position])) >> 1

    def without(self, cut: set[int], cut_in_article: set[int]) -> list[Block]:
        """The blocks outside the given branches; the second set holds for blocks within articles."""
        gone: dict[int, tuple[bool, bool]] = {}
        for position, parent in self.parents.items():
            outside, inside = gone.get(parent, (False, False))
            gone[position] = outside or position in cut, inside or position in cut_in_article
        return [b for b in self.blocks if not gone.get(b.position, (False, False))[b.in_article]]


def _open_elements(stack: list[tuple[str, int, bool, bool, tuple[int, ...]]], tag: str) -> None:
    """Close what an opening ``tag`` ends implicitly."""
    ends = ENDS.get(tag, ())
    for at in range(len(stack) - 1, 0, -1):
        name = stack[at][0]
        if name in ends:
            del stack[at:]
            ends = ends - {name}
        elif name in SCOPES:
            break


def read_page(source: str) -> Page:
    """The text blocks and elements of a page, without those declared as something else than content.

    A tag declares it for certain. A class, id or role is a hint, which doesn't count for an element
    that holds most of the page's text, unless an article lies outside it.
    """
    # An open element is (tag, hash of its position, dropped, within an article, hinted elements around it).
    stack: list[tuple[str, int, bool, bool, tuple[int, ...]]] = [("", 0, False, False, ())]
    blocks: list[Block] = []
    parents: dict[int, int] = {}
    children: dict[int, list[int]] = {}
    around: list[tuple[int, ...]] = []
    held: list[int] = []
    articles: list[int] = []
    pieces: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append(Block(stack[-1][1], text, stack[-1][3]))
            around.append(stack[-1][4])
            for hinted in around[-1]:
                held[hinted] += len(text)
                articles[hinted] += stack[-1][3]

    at = 0
    while True:
        tag = _TAG.search(source, at)
        if not stack[-1][2]:
            pieces.append(source[at : tag.start() if tag else len(source)])
        if not tag:
            end_block()
            most = sum(len(block.text) for block in blocks) / 2
            declared = sum(block.in_article for block in blocks)
            main = [size > most and inside == declared for size, inside in zip(held, articles)]
            kept = [block for block, hints in zip(blocks, around) if all(main[hinted] for hinted in hints)]
            return Page(kept, parents, children)
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name == "br":
            pieces.append(" ")
            continue
        if name in BLOCKS or name in RAW:
            end_block()
        if tag[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
            continue
        if name in RAW:
            close = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(source, at)
            at = close.end() if close else len(source)
            continue
        if name in VOID:
            continue
        if name in BLOCKS:
            _open_elements(stack, name)
        _, outer, dropped, in_article, hints = stack[-1]
        position = outer
        names = " ".join(_NAMES.findall(tag[3])).lower() if tag[3] else ""
        if name in BLOCKS or names:
            position = xxhash.xxh3_64_intdigest(f"{outer} {name} {names}") >> 1
        by_tag = name in NOT_CONTENT or (name == "header" and not in_article)
        dropped = dropped or by_tag or bool(tag[3] and _HIDDEN.search(tag[3]))
        if position != outer and not dropped:
            parents.setdefault(position, outer)
            children.setdefault(outer, []).append(position)
        if names and name != "body" and not NOT_CONTENT_NAMES.isdisjoint(_SEPARATORS.split(_TOLD_OF.sub("", names))):
            hints = (*hints, len(held))
            held.append(0)
            articles.append(0)
        stack.append((name, position, dropped, in_article or name == "article", hints))


def style_trees(pages: DataFrame) -> DataFrame:
    """``host, position, importance`` of every branch that enough different pages of a site have.

    Pages of a site with the same content count once: a copy doesn't show that a text is furniture.
    The importance of content, and that of presentation, is their entropy over the pages that have
    the branch, relative to all of them being different: 0 if every page is the same there, 1 if no
    two are. A branch has the mean of both; without elements in it, that of its content.
    """

    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1)):
                page = read_page(source.as_py() or "")
                copy = xxhash.xxh3_64_intdigest("\n".join(f"{b.position} {b.text}" for b in page.blocks)) >> 1
                rows += [(host, copy, *branch) for branch in page.branches()]
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64()]
            names = ["host", "page", "position", "kind", "value"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    seen = pages.select("host", "html").mapInArrow(branches, "host string, page long, position long, kind string, value long")
    same = seen.distinct().groupBy("host", "position", "kind", "value").count()
    # With counts c of n pages: entropy = log n - sum(c log c) / n, at most log n.
    return (
        same.groupBy("host", "position", "kind")
        .agg(F.sum("count").alias("pages"), F.sum(F.col("count") * F.log("count")).alias("repeated"))
        .where(F.col("pages") >= LEAST_PAGES)
        .groupBy("host", "position")
        .agg(F.avg(1 - F.col("repeated") / (F.col("pages") * F.log("pages"))).alias("importance"))
    )


def extract_main_text(pages: DataFrame, least_importance: float = LEAST_IMPORTANCE) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Character references are decoded, white space in a block becomes one space, and blocks are
    joined by newlines in page order. The site's style tree judges every page, with a lower limit
    for text within article elements; sites with fewer than ``LEAST_PAGES`` different pages lose only what
    is declared as furniture. A null or empty page gives an empty text, and pages without a host
    form a site of their own.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    # What a site's template repeats: as many positions as the template has, however many pages there are.
    furniture = (
        style_trees(pages).where(F.col("importance") < least_importance).groupBy("host").agg(
            F.collect_list("position").alias("cut"),
            F.collect_list(F.when(F.col("importance") < least_importance * ARTICLE_LIMIT, F.col("position"))).alias("cut_in_article"),
        )
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            cuts = (batch.column(name).to_pylist() for name in ("cut", "cut_in_article"))
            for source, outside, inside in zip(batch.column("html"), *cuts):
                blocks = read_page(source.as_py() or "").without(set(outside or ()), set(inside or ()))
                texts.append("\n".join(block.text for block in blocks))
            arrays = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=["page_id", "url", "text"])

    rows = join_spread(pages, furniture, "host", ["page_id", "url"], "left", PAGES_PER_TASK)
    kinds = {field.name: field.dataType.simpleString() for field in pages.schema.fields}
    texts = rows.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
