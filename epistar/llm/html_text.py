"""Extract the main text of web pages, without what a site repeats around it.

Every element's source is hashed. Spark counts on how many pages of a host each hash
occurs, and elements found on at least ``TEMPLATE_SHARE`` of the host's pages (and on
``TEMPLATE_PAGES``) are deleted with all they hold. Elements that are furniture by their
tag, role or class (menus, headers, footers, sidebars, notices, adverts, forms, reader
comments) are deleted on any page, but not for their name alone if they hold the page's
article or its headline. If an ``article`` or ``main`` element is left, its text is the
page's text; otherwise it is all that is left. Pages of a host with equal texts count once,
so that a story found at many addresses is no template.

Rows: null and empty pages have an empty text; broken markup ends where the page ends;
equal pages are reported on each row; pages without host are not compared with each
other; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.url_rules import split_url
from epistar.llm.words import pieces

TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.5
#: Each host's pages are dealt to so many join keys, as one host may hold much of the crawl.
SHARES = 32

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+)>"""
                 r"""|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
ATTRIBUTE = re.compile(r"""([^\s"'=<>/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
UNSEEN = re.compile(r"display\s*:\s*none", re.I)
#: Elements whose content is text up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "object", "audio", "video"}
#: Furniture that some sites put around a whole page or article.
WRAPPERS = {"form", "aside", "header", "dialog"}
#: Whole names in class, id and role that mark furniture.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "recommended", "related", "replies", "search", "share",
    "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
    "comment-list", "comments-area", "cookie-banner", "related-posts", "share-buttons", "site-footer", "site-header",
    "social-share"}
COMMENT_NAMES = {"comment", "comments", "comment-list", "comments-area", "disqus", "replies"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
    "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var"}
MAIN = {"article", "main"}


def _is_hidden(attributes: str) -> bool:
    """Whether the element's own attributes hide it; values such as titles may hold any words."""
    if "hidden" not in (lower := attributes.lower()) and "none" not in lower:
        return False
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    return ("hidden" in found or found.get("aria-hidden", "").lower() == "true"
            or bool(UNSEEN.search(found.get("style", ""))))


def _names(attributes: str) -> set[str]:
    return {w for m in NAMED.finditer(attributes) for w in (m[1] or m[2] or m[3] or "").lower().split()}


def read_page(page: str) -> tuple[list[tuple[int, bool, str]], list[tuple[int, int]]]:
    """(blocks, elements): blocks of text with place and whether in the main part; spans of elements."""
    blocks, elements, named, articles, headlines = _read(page, set())
    holding = lambda places: {start for start, end in named if any(start < at < end for at in places)}
    size = lambda found, main: sum(len(words) for _, inside, words in found if inside or not main)
    if spared := holding(headlines):
        blocks, elements, *_ = _read(page, spared)
    around = {start for start, end in named if page[start + 1:start + 5].lower() == "form" and 2 * (end - start) > len(page)}
    if around - spared:  # a form around the page, as some web frameworks write it
        again = _read(page, spared | around)
        if size(again[0], False) > 2 * size(blocks, False):
            spared, blocks, elements = spared | around, *again[:2]
    if articles and (more := holding([max(articles, key=lambda a: a[1] - a[0])[0]]) - spared):
        again = _read(page, spared | more)
        if size(again[0], True) > size(blocks, False):  # else the article is a teaser beside the text
            blocks, elements = again[:2]
    return blocks, elements


def _read(page: str, spared: set[int]) -> tuple[list, ...]:
    """Blocks and elements without furniture, and what may save an element with a name of furniture.

    These are the spans of such elements, or of wrappers, and of articles, and the places of the articles'
    headlines. Elements that start at a place in ``spared`` are kept whatever their name.
    """
    named, articles, headlines, comments = [], [], [], 0
    blocks, elements, open_ = [], [], []
    number, text = Counter(), []
    dropped = inside = at = began = 0

    def close_block():
        nonlocal text
        if text and (words := " ".join(html.unescape("".join(text)).split())):
            blocks.append((began, inside > 0, words))
        text = []

    def close(start, tag, furniture, names, wrapper, end):
        nonlocal dropped, inside, comments
        comments -= bool(names & COMMENT_NAMES)
        if names or wrapper:
            named.append((start, end))
        if tag == "main" or tag == "article" and not comments and not furniture:
            articles.append((start, end))
        number[tag] -= 1
        dropped -= furniture
        inside -= tag in MAIN
        if tag not in INLINE and tag not in {"html", "body"}:
            elements.append((start, end))

    while found := TAG.search(page, at):
        if found.start() > at and not dropped:
            began = began if text else at
            text.append(page[at:found.start()])
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        if tag not in INLINE and tag != "br" and tag != "wbr":
            close_block()
        elif tag == "br":
            text.append(" " if text else "")
        if found[1] or found[4]:
            if number[tag]:
                while open_:
                    top = open_.pop()
                    close(*top, at)
                    if top[1] == tag:
                        break
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not (found[3] or found[6] or "").endswith("/"):
            if tag == "p" and open_ and open_[-1][1] == "p":
                close(*open_.pop(), found.start())
            attributes = found[3] or found[6] or ""
            names = _names(attributes) & FURNITURE_NAMES if attributes and tag not in {"html", "body", "main"} else set()
            if tag == "article":
                names &= COMMENT_NAMES
            by_tag = tag in FURNITURE or tag == "header" and not inside
            wrapper = by_tag and tag in WRAPPERS
            hidden = tag not in {"html", "body", *MAIN} and bool(attributes) and _is_hidden(attributes)
            furniture = hidden or by_tag and not wrapper or (wrapper or bool(names)) and found.start() not in spared
            comments += bool(names & COMMENT_NAMES)
            if tag == "h1" and inside and not comments:
                headlines.append(found.start())
            open_.append((found.start(), tag, furniture, names, wrapper))
            number[tag] += 1
            dropped += furniture
            inside += tag in MAIN
    if at < len(page) and not dropped:
        began = began if text else at
        text.append(page[at:])
    close_block()
    while open_:
        close(*open_.pop(), len(page))
    inner = [at for at in headlines if any(a < at < b for a, b in articles)]
    return blocks, elements, named, articles, inner


def _digest(source: str) -> int:
    return xxhash.xxh64_intdigest(source.encode("utf-8", "surrogatepass")) - (1 << 63)


def main_text(page: str, templates: set[int]) -> str:
    """The page's text blocks, joined by empty lines, without elements whose hash is in ``templates``."""
    blocks, elements = read_page(page)
    cut = sorted(e for e in elements if templates and _digest(page[slice(*e)]) in templates)
    kept, k, reach = [], 0, 0
    for place, main, words in blocks:
        while k < len(cut) and cut[k][0] <= place:
            reach, k = max(reach, cut[k][1]), k + 1
        if place >= reach:
            kept.append((main, words))
    any_main = any(main for main, _ in kept)
    return "\n\n".join(words for main, words in kept if main or not any_main)


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, templates): hashes of elements that recur on most of a host's pages; pages: host, html.

    An element on half of the pages or more can only be one of twice as many as a page holds.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            found, texts = [], []
            for p in batch.column("html").to_pylist():
                blocks, elements = read_page(p)
                any_main = any(main for _, main, _ in blocks)
                texts.append(_digest("\n".join(words for _, main, words in blocks if main or not any_main)))
                found.append([0, *{_digest(p[slice(*e)]) for e in elements}])
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(texts, pa.int64()),
                                              pa.array(found, pa.list_(pa.int64()))], names=["host", "text", "hashes"])
    counts = (pages.where("host != ''").mapInArrow(hashes, "host string, text long, hashes array<long>")
              .dropDuplicates(["host", "text"])
              .select("host", F.explode("hashes").alias("hash")).groupBy("host", "hash").count())
    totals = counts.where("hash = 0").select("host", F.col("count").alias("pages"))  # each text gives one 0
    return (counts.where((F.col("hash") != 0) & (F.col("count") >= TEMPLATE_PAGES)).join(totals, "host")
            .where(F.col("count") >= TEMPLATE_SHARE * F.col("pages"))
            .groupBy("host").agg(F.collect_list("hash").alias("templates")))


def extract(pages: DataFrame, url: str = "url", source: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the page's columns, or ``keep``) with its main text."""
    host: Column = split_url(F.col(url))[0]
    pages = pages.select(F.struct(*(keep or pages.columns)).alias("row"), host.alias("host"),
                         F.coalesce(F.col(source).cast("string"), F.lit("")).alias("html"))
    row = pages.schema["row"].dataType.simpleString()

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            found = [main_text(p, set(t or ())) for p, t in zip(batch.column("html").to_pylist(),
                                                                batch.column("templates").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.string())], names=["row", "text"])

    templates = site_templates(pages.select("host", "html")).withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return (pages.withColumn("share", F.pmod(F.hash("row", "html"), F.lit(SHARES)))
            .join(templates, ["host", "share"], "left")
            .select("row", "html", "templates").mapInArrow(texts, f"row {row}, text string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return (extract(pages, keep=["page_id", "url"])
            .select("row.*", "text", F.length("text").cast("long").alias("n_chars")))
