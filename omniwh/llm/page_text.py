"""Main text of web pages, found with a template inferred for each host.

The pages of one host share a template: a regular expression over tags and text without
alternatives. It is inferred by aligning the hosts' token streams. Tokens with the same path of
open tags are one part of the expression. A part that some pages lack is optional, one that
comes back inside its parent is repeated, and text that differs between pages is a slot. Aligning is a grouped
aggregate, so streams merge in any order and a host with very many pages costs no more than its
share. The innermost container around most slot text is where the host keeps its articles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omniwh.session import stored

_TOKEN = re.compile(
    r"<!--.*?(?:--!?>|\Z)"
    r"|<(script|style|textarea|title|template|noscript|iframe|svg|select)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*+)>"
    r"|</?[a-zA-Z!?][^>]*+>?"
    r"|([^<]++|<)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")

#: Elements without an end tag.
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not start a new block of text.
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
              "small span strike strong sub sup time tt u var wbr".split())
#: Elements that can hold an article.
_CONTAINERS = set("html body main article section div center table tbody tr td".split())
#: Elements that an unclosed one of the same kind ends at.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements around the article, and words in the names of such elements.
_ASIDE_TAGS = set("nav footer aside form button dialog menu head object audio video canvas".split())
_ASIDE_WORDS = set("ad ads advert adverts advertisement advertising sponsor sponsored promo banner menu nav navigation navbar "
                   "breadcrumb breadcrumbs sidebar comment comments disqus cookie cookies consent notice notices popup modal "
                   "newsletter subscribe signup login share sharing social related recommended footer masthead widget toolbar "
                   "pager pagination copyright complementary contentinfo search".split())
_MODIFIERS = {"has", "no", "with", "without", "is"}
_MAX_DEPTH = 48
_PATHS_HELD = 1 << 16


def _names(attributes: str) -> list[list[str]]:
    """Words of each class, id and role."""
    found = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    return [_WORD.findall(_HUMP.sub(" ", name).lower()) for name in found.split()] if found else []


def _is_aside(tag: str, names: list[list[str]], in_article: bool) -> bool:
    if tag in _ASIDE_TAGS or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main"):
        return False
    return any(words and words[0] not in _MODIFIERS and (words[0] in _ASIDE_WORDS or words[-1] in _ASIDE_WORDS
                                                         or words[-1] == "header" and not in_article) for words in names)


def text_blocks(html: str) -> list[tuple[str, str, int]]:
    """(path, text, characters in links) of every block of a page but those around the article.

    A path names the open containers, outermost first. White space in a block is one space.
    """
    blocks: list[tuple[str, str, int]] = []
    parts: list[str] = []
    # tag, path, inside something around the article, inside an article, inside a link
    stack = [("", "", False, False, False)]
    linked = 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                blocks.append((stack[-1][1], text, linked))
            parts.clear()
        linked = 0

    def close(depth: int) -> None:
        if any(s[0] not in _INLINE for s in stack[depth:]):
            end_block()
        del stack[depth:]

    open_tags: dict[str, int] = {}
    for token in _TOKEN.finditer(html):
        text = token[5]
        if text is not None:
            if not stack[-1][2]:
                text = unescape(text)
                parts.append(text)
                if stack[-1][4]:
                    linked += len(text)
            continue
        if token[3] is None:
            continue
        tag = token[3].lower()
        if token[2]:
            if open_tags.get(tag):
                depth = len(stack) - 1
                while stack[depth][0] != tag:
                    depth -= 1
                for s in stack[depth:]:
                    open_tags[s[0]] -= 1
                close(depth)
            elif tag not in _INLINE:
                end_block()
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in _INLINE:
            end_block()
            depth = len(stack)
            if open_tags.get("p"):
                while stack[depth - 1][0] != "p":
                    depth -= 1
                depth -= 1
            elif tag in _ENDED_BY:
                at = depth - 1
                while stack[at][0] in _INLINE or stack[at][0] in _ENDED_BY[tag]:
                    if stack[at][0] in _ENDED_BY[tag]:
                        depth = at
                    at -= 1
            for s in stack[depth:]:
                open_tags[s[0]] -= 1
            del stack[depth:]
        if tag in _EMPTY:
            continue
        _, path, aside, in_article, in_link = stack[-1]
        names = _names(token[4]) if token[4] and not token[4].isspace() else []
        aside = aside or _is_aside(tag, names, in_article)
        if tag in _CONTAINERS and not in_article and len(stack) < _MAX_DEPTH:
            path = f"{path}>{'.'.join([tag, *sorted('-'.join(n) for n in names if n)])}"
        stack.append((tag, path, aside, in_article or tag in ("article", "main") and not aside, in_link or tag == "a"))
        open_tags[tag] = open_tags.get(tag, 0) + 1
    end_block()
    return blocks


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each host's paths with pages, slot text and the least and greatest text seen there."""
    parts: dict[tuple[str, str], list] = {}

    def flush() -> pa.RecordBatch:
        columns = list(zip(*((*key, *value) for key, value in parts.items()))) or [()] * 6
        parts.clear()
        kinds = [pa.string(), pa.string()] + [pa.int64()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["host", "path", "pages", "chars", "least", "greatest"])

    for batch in batches:
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
            page: dict[str, list[int]] = {}
            for path, text, linked in text_blocks(html.as_py() or ""):
                own = page.setdefault(path, [0, 0])
                own[0] += max(len(text) - 2 * linked, 0)
                own[1] = _digest(text, own[1])
            for path, (chars, digest) in page.items():
                part = parts.setdefault((host, path), [0, 0, digest, digest])
                part[:] = part[0] + 1, part[1] + chars, min(part[2], digest), max(part[3], digest)
            if len(parts) >= _PATHS_HELD:
                yield flush()
    yield flush()


def _digest(text: str, before: int) -> int:
    from zlib import crc32
    return crc32(text.encode("utf-8", "surrogatepass"), before)


def article_places(pages: DataFrame) -> DataFrame:
    """(host, place): the path of the innermost container around most slot text of each host.

    ``pages`` has host and html. Text that all pages of a host share counts for a hundredth.
    """
    aligned = pages.select("host", "html").mapInArrow(
        _aligned, "host string, path string, pages long, chars long, least long, greatest long")
    parts = aligned.groupBy("host", "path").agg(F.sum("chars").alias("chars"), F.min("least").alias("least"),
                                                F.max("greatest").alias("greatest"))
    weight = F.col("chars") * F.when(F.col("least") == F.col("greatest"), 0.01).otherwise(1.0) + 1e-6
    tags = F.split("path", ">")
    around = F.transform(F.sequence(F.lit(1), F.size(tags)), lambda k: F.array_join(F.slice(tags, 1, k), ">"))
    sums = (parts.select("host", weight.alias("weight"), F.explode(around).alias("place"))
                 .groupBy("host", "place").agg(F.sum("weight").alias("weight")))
    whole = sums.where("place = ''").select("host", F.col("weight").alias("whole"))
    most = sums.join(whole, "host").where("weight > 0.7 * whole")
    return most.groupBy("host").agg(F.max_by("place", F.length("place")).alias("place"))


def _own_place(blocks: list[tuple[str, str, int]]) -> str:
    """The innermost container around most text of a single page."""
    weight: dict[str, int] = {}
    for path, text, linked in blocks:
        chars = max(len(text) - 2 * linked, 0) + 1
        while True:
            weight[path] = weight.get(path, 0) + chars
            if not path:
                break
            path = path.rpartition(">")[0]
    return max((p for p, w in weight.items() if w > 0.7 * weight[""]), key=len, default="")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for html, place in zip(batch.column(2), batch.column(3).to_pylist()):
            blocks = text_blocks(html.as_py() or "")
            inside = lambda at: [text for path, text, _ in blocks if path == at or path.startswith(f"{at}>")]
            found = inside(place) if place is not None else []
            out.append("\n".join(found or inside(_own_place(blocks))))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.string())], ["page_id", "url", "text"])


def extract_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text) of every row: the article's blocks in page order, joined by line feeds.

    Menus, page headers and footers, sidebars, notices, adverts, forms, scripts and reader comments
    are left out. A page without text where its host keeps articles is judged on its own. A null or
    empty page has an empty text. Pages without a host in their url form one group. Rows may repeat.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[^:/?#]*:?//([^/?#]*)", 1))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.col(html_col).cast("string").alias("html"), host.alias("host"))
    places = stored(article_places(rows), "templates")
    return (rows.join(places, "host", "left").select("page_id", "url", "html", "place")
                .mapInArrow(_extract, "page_id long, url string, text string"))


def page_articles(spark, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_articles(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("long"))
