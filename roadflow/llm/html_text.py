"""Extract the main text of web pages with the help of a style tree for each host.

The different pages of a host are merged into one tree: for every place in the
markup it counts which child elements (presentation) and which texts (content)
occur there.  Copies of a page count once, as they say nothing about what the
host repeats on other pages.  Places where all pages look and read alike have a low entropy; such
branches are templates and are removed from each page, as are elements whose
tag or class says that they are no part of the article.
"""

from __future__ import annotations

import html as entities
import re
import zlib
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.session import cut_lineage

LEAST_PAGES = 10
LEAST_IMPORTANCE = 0.1
HOST_PARTS = 64
PART_PAGES = 10_000

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)",
    re.S,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_NO_TEXT = _RAW | {
    "aside", "button", "canvas", "dialog", "footer", "form", "head", "header", "menu", "nav", "object", "select", "svg",
}
_NO_TEXT_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disclaimer", "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
    "notices", "popup", "promo", "promotion", "related", "replies", "reply", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget", "contentinfo", "complementary", "search",
}
# Words that say where or how large a part is, but not what: "site-header" is a header, "has-header" and "search-term" are not.
_PLACE_NAMES = {
    "area", "bar", "block", "bottom", "box", "container", "content", "desktop", "fixed", "global", "inner", "left", "list", "main", "mobile",
    "outer", "page", "primary", "right", "secondary", "section", "site", "slot", "sticky", "top", "wrapper",
}
_CLOSED_BY_BLOCK = {"p"}
_CLOSED_BY_SAME = {"li", "dt", "dd", "tr", "td", "th", "option"}


def _names_noise(names: str, inside_article: bool) -> bool:
    """Whether a class, id or role as a whole names a part that is no text.  An article's own header holds its title."""
    for name in names.split():
        parts = {p for p in re.split(r"[-_0-9]+", name) if p}
        noise = parts & _NO_TEXT_NAMES - ({"header"} if inside_article else set())
        if noise and parts <= noise | _PLACE_NAMES:
            return True
    return False


def _end_of(page: str, tag: str, at: int) -> int:
    """Where the element ``tag`` that is open at ``at`` ends, elements of the same name inside it counted."""
    depth = 1
    for match in re.compile(rf"<(/?){re.escape(tag)}\b[^>]*>", re.I).finditer(page, at):
        depth += -1 if match.group(1) else 1
        if not depth:
            return match.end()
    return at


@dataclass
class _Element:
    tag: str
    place: int
    inline: bool
    noise: bool
    noise_tag: bool
    article: bool
    first_block: int
    children: list[str] = field(default_factory=list)


def blocks(page: str, removed: frozenset[int] = frozenset()) -> tuple[list[tuple[str, bool]], list[tuple[int, int, int]]]:
    """The text blocks of a page, each with whether it lies in the article, and the (place, style, content) of its elements.

    Elements at a place in ``removed`` are left out.  Unclosed and wrongly
    nested tags are closed like browsers do; a tag cut off at the end is no text.
    """
    found: list[tuple[str, bool]] = []
    nodes: list[tuple[int, int, int]] = []
    stack = [_Element("", 0, False, False, False, False, 0)]
    articles = 0
    text: list[str] = []

    def flush() -> None:
        if text:
            words = " ".join(entities.unescape("".join(text)).split())
            if words and not stack[-1].noise:
                found.append((words, stack[-1].article))
            text.clear()

    def close(depth: int) -> None:
        while len(stack) > depth:
            if not stack[-1].inline:
                flush()
            done = stack.pop()
            if not done.inline and not done.noise:
                content = "\n".join(b for b, _ in found[done.first_block :])
                nodes.append((done.place, zlib.crc32(" ".join(done.children).encode()), zlib.crc32(content.encode("utf-8", "replace"))))

    at = 0
    while match := _TAG.search(page, at):
        text.append(page[at : match.start()])
        at = match.end()
        end, tag, more = match.group(1, 2, 3) if match.group(2) else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        inline = tag in _INLINE
        if tag == "br":
            text.append(" ")
            continue
        if end:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if not inline:
                flush()
            if depth and not (inline and any(not e.inline for e in stack[depth + 1 :])):
                close(depth)
            continue
        if not inline:
            flush()
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in _CLOSED_BY_BLOCK or (tag in _CLOSED_BY_SAME and stack[k].tag == tag):
                    close(k)
                    break
                if not stack[k].inline:
                    break
        top = stack[-1]
        top.children.append(tag)
        if tag in _VOID:
            continue
        names = " ".join(x.strip("\"'") for x in _NAMES.findall(more)).lower() if more else ""
        place = top.place if inline else zlib.crc32(f"{tag}.{names}".encode("utf-8", "replace"), top.place)
        noise_tag = top.noise_tag or (tag in _NO_TEXT and not (tag == "header" and top.article))
        if tag in ("html", "body") or (tag in ("article", "main") and not articles):
            noise = noise_tag  # whatever the names of it and of what it lies in; later articles can be comments
        else:
            noise = top.noise or noise_tag or _names_noise(names, top.article) or (not inline and place in removed)
        articles += tag == "article"
        if noise and not top.noise and inline:  # a label or icon inside a block: what came before it is text
            at = _end_of(page, tag, at)
            continue
        article = top.article or tag in ("article", "main") or "main" in names.split()
        stack.append(_Element(tag, place, inline, noise, noise_tag, article, len(found)))
        if tag in _RAW:
            ending = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = ending.start() if ending else len(page)
    text.append(page[at:])
    close(1)
    flush()
    return found, nodes


def main_text(page: str, removed: frozenset[int] = frozenset()) -> str:
    """The blocks of the article, or of the whole page where it marks none, joined by empty lines."""
    found, _ = blocks(page, removed)
    inside = [b for b, article in found if article]
    return "\n\n".join(inside or [b for b, _ in found])


_NODE = ("place", "style", "content", "pages")
_NODES = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in _NODE]))


def _nodes(pages: pa.Array) -> pa.Array:
    """The elements of each page; ``pages`` is 1 for the first element at a place and 0 for the others there."""
    rows = []
    for page in pages:
        seen: set[int] = set()
        rows.append([])
        for node in blocks(page.as_py() or "")[1]:
            rows[-1].append(dict(zip(_NODE, (*node, int(node[0] not in seen)))))
            seen.add(node[0])
    return pa.array(rows, pa.list_(pa.struct([(n, pa.int64()) for n in _NODE])))


def _texts(pages: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py() or "", frozenset(t.as_py() or ())) for p, t in zip(pages, templates)], pa.string())


def template_places(pages: DataFrame, least_pages: int = LEAST_PAGES, least_importance: float = LEAST_IMPORTANCE) -> DataFrame:
    """The places of low importance in the style tree of each host: (host, places).

    A place's importance is the larger of the entropies of its styles and of its
    contents, each divided by the most it can be.  Pages with equal elements
    count once, and places on fewer than ``least_pages`` different pages are
    not judged.
    """
    trees = pages.select("host", F.arrow_udf(_nodes, _NODES)(F.col("html")).alias("nodes"))
    different = trees.withColumn("page", F.xxhash64("nodes")).dropDuplicates(["host", "page"])
    nodes = different.select("host", F.explode("nodes").alias("n")).select("host", "n.*")
    n_log_n = F.col("n") * F.log("n")
    contents = nodes.groupBy("host", "place", "style", "content").agg(F.count("*").alias("n"), F.sum("pages").alias("pages"))
    styles = contents.groupBy("host", "place", "style").agg(
        F.sum(n_log_n).alias("content_sum"), F.sum("n").alias("n"), F.sum("pages").alias("pages"))
    places = styles.groupBy("host", "place").agg(
        F.sum("content_sum").alias("content_sum"), F.sum(n_log_n).alias("style_sum"), F.sum("n").alias("n"),
        F.sum("pages").alias("pages"))
    entropy = [F.log("n") - F.col(c) / F.col("n") for c in ("content_sum", "style_sum")]
    low = places.filter((F.col("pages") >= least_pages) & (F.greatest(*entropy) < least_importance * F.log("n")))
    return low.groupBy("host").agg(F.collect_set("place").alias("places"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to pages (url, html), or replace it; null pages have none, and pages without a url form one host.

    Templates are stored first, so that Spark knows their size and sends small
    ones to all pages.  Where they are many, the pages of a host meet them in
    HOST_PARTS parts, or in more where the host has more than PART_PAGES pages for each.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://([^/?#]+)", 1))
    values = F.xxhash64(*(c for c, kind in pages.dtypes if "map<" not in kind and kind != "variant"))
    held = pages.select(F.struct(*pages.columns).alias("page"), host.alias("host"), values.alias("values"), "html")  # so that no name clashes
    large = held.groupBy("host").count().filter(F.col("count") > HOST_PARTS * PART_PAGES)
    large = cut_lineage(large.select("host", F.ceil(F.col("count") / PART_PAGES).alias("parts")))
    parts = F.coalesce("parts", F.lit(HOST_PARTS))
    # A large host takes up 640,000 pages, so there are few.
    held = held.join(F.broadcast(large), "host", "left").withColumn("part", F.pmod("values", parts))
    templates = cut_lineage(template_places(held)).join(F.broadcast(large), "host", "left").select(
        F.col("host").alias("_host"), "places", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("_part"))
    joined = held.join(templates, (F.col("host") == F.col("_host")) & (F.col("part") == F.col("_part")), "left")
    text = F.arrow_udf(_texts, T.StringType())(F.col("html"), F.col("places")).alias("text")
    return joined.select(*(F.col("page")[c].alias(c) for c in pages.columns if c != "text"), text)


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
