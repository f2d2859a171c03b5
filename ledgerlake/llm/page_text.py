"""Main text of web pages: site templates are found by counting subtrees per host.

Every element subtree of a page gets a hash of its tags and text.  A subtree that
recurs on many pages of a host belongs to the site's template, not to the page, and is
deleted with everything below it.  Pages count once per headline (without one, per longest
text block), so copies of one article don't make the article a template.

Templates cannot be seen on hosts with few pages, and menus can differ from page to
page, so elements that declare themselves to be page furniture (by tag, role or class)
are left out as well, unless they hold the article or most of the page's text.

Pages are parsed twice, once to count subtrees and once to take the text, so that no text is
stored or shuffled in between.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.functions.html import Element, parse_html
from ledgerlake.llm.words import byte_batches
from ledgerlake.session import scratch_dir

LEAST_PAGES = 5
# Template subtrees (16 bytes each) sent to every executor at once; more go in turns, each with the pages of its hosts.
BROADCAST_SUBTREES = 2_000_000
HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"

FURNITURE_TAGS = {"script", "style", "noscript", "template", "head", "title", "nav", "footer", "aside", "form", "button", "select",
                  "textarea", "iframe", "object", "svg", "canvas", "menu", "dialog"}
FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu", "menubar"}
FURNITURE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
                   "cookie", "cookies", "disqus", "footer", "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar",
                   "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promotion", "related", "replies", "search",
                   "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Words that may stand beside one of these in a class name, as in "sidebar-left"; others change its meaning, as in "has-sidebar".
NEUTRAL_NAMES = {"area", "articles", "bar", "block", "bottom", "box", "buttons", "container", "content", "global", "group", "icons", "inner", "items", "left", "link",
                 "links", "list", "main", "outer", "page", "panel", "posts", "primary", "right", "secondary", "section", "site", "stories", "thread", "top", "wrap", "wrapper"}
# Never the article, however much of the page they fill.
COMMENT_NAMES = {"comment", "comments", "disqus", "replies"}
# Their text is not shown.
UNSEEN_TAGS = {"script", "style", "noscript", "template", "head", "title", "select", "textarea", "iframe", "object", "svg", "canvas"}
BLOCK_TAGS = {"#document", "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
              "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol", "p", "pre", "section",
              "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "tr", "blockquote", "pre", "figcaption", "caption"}
_CAMEL_CASE = re.compile(r"(?<=[a-z])(?=[A-Z])")
_NAME_PARTS = re.compile(r"[^a-z0-9]+")


def _furniture_names(element: Element) -> set[str]:
    """The words by which a class or id declares page furniture."""
    found = set()
    for name in f"{element.attrs.get('class', '')} {element.attrs.get('id', '')}".split():
        parts = {p for p in _NAME_PARTS.split(_CAMEL_CASE.sub("-", name).lower()) if p.isalpha()}
        if parts <= FURNITURE_NAMES | NEUTRAL_NAMES:
            found |= parts & FURNITURE_NAMES
    return found


def _main_elements(root: Element) -> set[int]:
    """The largest ``article`` and ``main`` and all that holds them; without either, what holds most of the text."""
    sizes: dict[int, int] = {}
    elements = list(root.iter())
    for element in reversed(elements):
        own = sum(len(c) for c in element.children if isinstance(c, str))
        sizes[id(element)] = size = 0 if element.tag in UNSEEN_TAGS else sizes.get(id(element), 0) + own
        sizes[id(element.parent)] = sizes.get(id(element.parent), 0) + size
    held = set()
    for tag in ("article", "main"):
        node = max((e for e in elements if e.tag == tag), key=lambda e: sizes[id(e)], default=None)
        while node is not None and sizes[id(node)]:
            held.add(id(node))
            node = node.parent
    return held or {id(e) for e in elements if 2 * sizes[id(e)] > sizes[id(root)] and not _furniture_names(e) & COMMENT_NAMES}


def _is_furniture(element: Element, in_content: bool) -> bool:
    attrs = element.attrs
    if element.tag in FURNITURE_TAGS or (element.tag == "header" and not in_content):
        return True
    if not attrs or element.tag in ("html", "body"):
        return False
    if "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in attrs.get("style", "").replace(" ", "").lower():
        return True
    if attrs.get("role", "").lower() in FURNITURE_ROLES:
        return True
    # A header inside the article holds its headline.
    return bool(_furniture_names(element) - ({"header"} if in_content else set()))


def _stable_hash(text: str) -> int:
    """A signed 64-bit hash that is the same in every process."""
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def page_blocks(html: str | None) -> tuple[str, list[tuple[str, bool]], list[tuple[int, int, int]]]:
    """The page's headline, and its text blocks and subtrees outside page furniture.

    A block has its text (white space inside it is one space) and whether it is content: in an
    ``article`` or ``main`` element, or the last ``h1`` before one that has none.  A subtree has a hash of the tags and texts of its
    blocks, and the positions of its first and last block.  Single paragraphs and
    headings of the content are no subtrees: an article may quote another.
    """
    if not html:
        return "", [], []
    blocks: list[tuple[str, bool]] = []
    subtrees: list[tuple[int, int, int]] = []
    headline = {}
    parts: list[str] = []
    opened: list[list] = [["", 0, "#document"]]  # for each open element: what it holds, its first block, its tag
    content = [False]
    heading: range | None = None  # blocks of the last h1 before the content
    headed = False  # whether the content has its own

    def end_block() -> None:
        if parts:
            text = " ".join("".join(parts).split())
            parts.clear()
            if text:
                opened[-1][0] += f"\x1f{text}"
                blocks.append((text, content[-1]))

    # Entries: an element to enter, a text, or the end of an element.
    root = parse_html(html)
    main = _main_elements(root)
    stack: list[Element | str | None] = [root]
    while stack:
        node = stack.pop()
        if node is None:
            end_block()
            held, first, tag = opened.pop()
            in_content = content.pop()
            if first < len(blocks):
                if tag == "h1" and in_content:
                    headed = True
                elif tag == "h1" and not any(b[1] for b in blocks):
                    heading = range(first, len(blocks))
                value = _stable_hash(held)
                opened[-1][0] += f"\x1e{value}"
                if not (in_content and tag in TEXT_TAGS):
                    subtrees.append((value, first, len(blocks) - 1))
        elif isinstance(node, str):
            parts.append(node)
        elif node.tag == "head":
            headline.setdefault("title", " ".join("".join(c for e in node.iter() if e.tag == "title" for c in e.children if isinstance(c, str)).split()))
        elif node.tag == "br":
            parts.append(" ")
        elif id(node) in main or not _is_furniture(node, content[-1]):
            if node.tag == "h1":
                headline.setdefault("h1", " ".join((node.first_text() or "").split()))
            if node.tag in BLOCK_TAGS:
                end_block()
                opened.append([f"<{node.tag}>", len(blocks), node.tag])
                content.append(content[-1] or node.tag in ("article", "main"))
                stack.append(None)
            stack.extend(reversed(node.children))
    end_block()
    if heading and not headed and any(b[1] for b in blocks):
        for i in heading:
            blocks[i] = blocks[i][0], True
    return headline.get("h1") or headline.get("title") or "", blocks, subtrees


def _identity(headline: str, blocks: list[tuple[str, bool]]) -> int:
    """A hash that copies of one article share: of the headline, or else of the longest block, in the content if that is marked."""
    return _stable_hash(headline or max(blocks, key=lambda b: (b[1], len(b[0])), default=("", False))[0])


def _subtree_keys(site: int, subtrees: list[tuple[int, int, int]]) -> list[int]:
    """Hashes of subtrees that differ from host to host."""
    return [(value ^ site) * 0x9E3779B97F4A7C15 & 0x7FFFFFFFFFFFFFFF for value, _, _ in subtrees]


def _count_subtrees(batches):
    """One row for each different subtree of a page, with the page's identity."""
    for batch in byte_batches(batches):
        rows = []
        for site, html in zip(batch["site"].to_pylist(), batch["html"].to_pylist()):
            headline, blocks, subtrees = page_blocks(html)
            identity = _identity(headline, blocks)
            rows += [(site, key, identity) for key in set(_subtree_keys(site, subtrees))]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], names=["site", "subtree", "page"])


def _own_text(blocks: list[tuple[str, bool]], recurring: list[tuple[int, int]]) -> str:
    """The page's blocks outside recurring subtrees; of those only the content, if there is any."""
    changes = [0] * (len(blocks) + 1)
    for first, last in recurring:
        changes[first] += 1
        changes[last + 1] -= 1
    own = [block for block, covered in zip(blocks, accumulate(changes)) if not covered]
    return "\n\n".join([text for text, content in own if content] or [text for text, _ in own])


def _take_text(names: list[str], template):
    """``template`` holds the sorted keys of all template subtrees."""
    def take(batches):
        known = template.value
        for batch in byte_batches(batches):
            pages = [page_blocks(html) for html in batch["__html"].to_pylist()]
            keys = [_subtree_keys(site, page[2]) if site is not None else [] for site, page in zip(batch["__site"].to_pylist(), pages)]
            flat = np.array([k for page in keys for k in page], np.int64)
            recurs = iter((known[np.searchsorted(known, flat).clip(max=len(known) - 1)] == flat).tolist() if len(known) else [False] * len(flat))
            texts = [_own_text(blocks, [(first, last) for _, (_, first, last) in zip(found, subtrees) if next(recurs)])
                     for found, (_, blocks, subtrees) in zip(keys, pages)]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(texts, pa.string()), pa.array([*map(len, texts)], pa.int64())],
                                             names=[*names, "text", "n_chars"])
    return take


def extract_page_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` (its characters) to every page and drop the HTML.

    ``text`` joins the page's blocks by blank lines.  If the page marks its content as
    ``article`` or ``main``, only blocks in there and its headline count.

    A subtree is template if it recurs under LEAST_PAGES different headlines of its host,
    however many pages the host has.  Pages without a host (null or relative URL) share no
    template.  Null or empty pages have an empty text.  Existing columns named ``text`` or
    ``n_chars`` are replaced.
    """
    spark = pages.sparkSession
    scratch_dir(spark)
    host = F.nullif(F.lower(F.regexp_extract(url_col, HOST, 1)), F.lit(""))
    site = F.when(host.isNotNull(), F.xxhash64(host))
    seen = (pages.select(site.alias("site"), F.col(html_col).cast("string").alias("html")).where("site is not null")
            .mapInArrow(_count_subtrees, "site bigint, subtree bigint, page bigint").distinct())
    template = seen.groupBy("site", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES).select("site", "subtree").checkpoint()

    kept = [f for f in pages.schema if f.name not in ("text", "n_chars", html_col)]
    rows = pages.select(*[F.col(f"`{f.name}`") for f in kept], F.col(html_col).cast("string").alias("__html"), site.alias("__site"))
    turns = 1 + template.count() // BROADCAST_SUBTREES
    texts = []
    for turn in range(turns):
        def now(column: str) -> Column:
            return F.pmod(F.coalesce(column, F.lit(0)), F.lit(turns)) == turn

        keys = np.sort(template.where(now("site")).select("subtree").toArrow()["subtree"].to_numpy())
        texts.append(rows.where(now("__site")).mapInArrow(_take_text([f.name for f in kept], spark.sparkContext.broadcast(keys)),
                                                          StructType([*kept, *StructType.fromDDL("text string, n_chars bigint")])))
    return reduce(DataFrame.union, texts)


def run_page_text(spark, tables_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_page_text(spark.read.parquet(f"{tables_dir}/pages.parquet")).select("page_id", "url", "text", "n_chars")
