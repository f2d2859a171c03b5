"""Record extraction from stored HTML pages, as an Arrow-batched column function.

Each page is parsed with the standard library's tolerant ``html.parser`` into a
small element tree.  Script and style bodies stay text (markup inside them is
not an element), entities are decoded, void elements take no children, and the
usual implied end tags apply (a new ``li`` closes the open one, a block start
closes an open ``p``).  A record element may additionally close an unclosed
record of the same kind, so a block that lacks its end tag ends where the next
record begins.

Selectors are descendant chains of simple steps ``tag``, ``.class`` or
``tag.class``.  A field is the first direct text node of the first element its
selector finds (untrimmed), or an attribute of that element.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
        "track", "wbr"}
# Pages whose records are held in Python at once.
PAGES_AT_ONCE = 100
BLOCKS_CLOSING_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form",
                    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "nav", "ol", "p",
                    "pre", "section", "table", "ul"}


@dataclass
class Element:
    tag: str
    attrs: dict
    children: list = field(default_factory=list)
    parent: "Element | None" = None

    @property
    def classes(self) -> set:
        return set((self.attrs.get("class") or "").split())

    def iter(self):
        """Descendants in document order (not including self).

        Walks with an explicit stack, so pages with thousands of unclosed (and
        therefore nested) tags do not exhaust the interpreter's recursion limit.
        """
        stack = [iter(self.children)]
        while stack:
            child = next(stack[-1], None)
            if child is None:
                stack.pop()
            elif isinstance(child, Element):
                yield child
                stack.append(iter(child.children))

    def first_text(self) -> str | None:
        """The first direct text node, or None."""
        for child in self.children:
            if isinstance(child, str):
                return child
        return None


@dataclass(frozen=True)
class Step:
    tag: str | None
    cls: str | None

    def matches(self, el: Element) -> bool:
        return (self.tag is None or el.tag == self.tag) and (self.cls is None or self.cls in el.classes)


def parse_selector(selector: str) -> list[Step]:
    steps = []
    for part in selector.split():
        tag, _, cls = part.partition(".")
        steps.append(Step(tag or None, cls or None))
    return steps


class _TreeBuilder(HTMLParser):
    def __init__(self, record: Step | None):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]
        self.record = record
        self.open_tags = Counter()

    def _pop(self) -> None:
        self.open_tags[self.stack.pop().tag] -= 1

    def _close(self, el: Element) -> None:
        while self.stack and self.stack[-1] is not el:
            self._pop()
        if len(self.stack) > 1:
            self._pop()

    def _open(self, tag: str):
        if not self.open_tags[tag]:
            return None
        for el in reversed(self.stack):
            if el.tag == tag:
                return el
        return None

    def handle_starttag(self, tag, attrs):
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        el = Element(tag, attrs)
        if self.record is not None and self.record.matches(el):
            for open_el in reversed(self.stack):
                if self.record.matches(open_el):
                    self._close(open_el)
                    break
        if tag == "li":
            for open_el in reversed(self.stack):
                if open_el.tag in ("ul", "ol"):
                    break
                if open_el.tag == "li":
                    self._close(open_el)
                    break
        if tag in BLOCKS_CLOSING_P:
            p = self._open("p")
            if p is not None:
                self._close(p)
        parent = self.stack[-1]
        el.parent = parent
        parent.children.append(el)
        if tag not in VOID:
            self.stack.append(el)
            self.open_tags[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self._pop()

    def handle_endtag(self, tag):
        el = self._open(tag)
        if el is not None and el is not self.root:
            self._close(el)

    def parse_marked_section(self, i, report=1):
        # Sections such as "<![if IE]>" are comments in HTML; the base class rejects unknown ones.
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            children[-1] += data
        else:
            children.append(data)


def parse_html(text: str, record_selector: str | None = None) -> Element:
    """Parse a page into an element tree; see the module notes for the recovery rules.

    With ``record_selector``, an element matching its last step closes any
    still-open element matching it (records do not nest).
    """
    record = parse_selector(record_selector)[-1] if record_selector else None
    builder = _TreeBuilder(record)
    builder.feed(text or "")
    builder.close()
    return builder.root


def select(root: Element, selector: str | Sequence[Step]) -> list[Element]:
    """Elements below ``root`` matching a descendant chain, in document order."""
    steps = parse_selector(selector) if isinstance(selector, str) else list(selector)
    found = []
    for el in root.iter():
        if not steps[-1].matches(el):
            continue
        i = len(steps) - 2
        node = el.parent
        while i >= 0 and node is not None and node is not root:
            if steps[i].matches(node):
                i -= 1
            node = node.parent
        if i < 0:
            found.append(el)
    return found


def field_value(record: Element, selector: str, attr: str | None = None) -> str | None:
    hits = select(record, selector)
    if not hits:
        return None
    return hits[0].attrs.get(attr) if attr else hits[0].first_text()


def extract_records(html: str, record_selector: str,
                    fields: Mapping[str, tuple[str, str | None]],
                    flat_records: bool = False) -> list[dict]:
    """One dict per record element: its 1-based position and each field (None when absent).

    ``flat_records`` declares that records never nest, so an unclosed record
    ends where the next one begins.
    """
    root = parse_html(html, record_selector if flat_records else None)
    rows = []
    for pos, rec in enumerate(select(root, record_selector), start=1):
        row = {"position": pos}
        for name, (selector, attr) in fields.items():
            row[name] = field_value(rec, selector, attr)
        rows.append(row)
    return rows


def records_type(fields: Sequence[str]) -> ArrayType:
    return ArrayType(StructType([StructField("position", IntegerType())]
                                + [StructField(n, StringType()) for n in fields]))


def records_column(html: Column | str, record_selector: str,
                   fields: Mapping[str, tuple[str, str | None]], flat_records: bool = False) -> Column:
    """Array of record structs per page, computed in Arrow batches on the executors.

    Explode the result to get one row per record; the page's other columns stay
    on the row without passing through Python.
    """
    names = list(fields)

    @F.pandas_udf(records_type(names))
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            for start in range(0, len(pages), PAGES_AT_ONCE):
                yield pages.iloc[start:start + PAGES_AT_ONCE].map(lambda page: extract_records(page, record_selector, fields, flat_records))

    return extract(F.col(html) if isinstance(html, str) else html)
