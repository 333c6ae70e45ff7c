"""Rows of an HTML table, as a vectorised column function.

Stored web pages are not well-formed XML, so Spark's ``xpath`` cannot read
them. :func:`table_rows` parses each page with the standard library's
``html.parser`` inside an Arrow UDF and returns the rows of
one selected table as ``array<struct<cells: array<string>, hrefs:
array<string>>>``. Everything after that (which rows to keep, which cell
holds what) is done with Spark column expressions.

Selection rules: optionally the first ``form`` with a given ``name``; in it
(or in the page) the first ``table`` whose class list contains
``table_class``; optionally that table's first ``tbody`` if it has one. All
``tr`` elements below, at any depth and in document order, are returned.
A cell's text is each text node stripped of surrounding white space, joined
with nothing between, with character references decoded. ``hrefs`` holds
the ``href`` of the first ``a`` element with one in each cell.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Ship this module's code with the UDF, so Python workers need only the
# standard library and pyarrow, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_TYPE = StructType(
    [
        StructField("cells", ArrayType(StringType()), True),
        StructField("hrefs", ArrayType(StringType()), True),
    ]
)
ROWS_TYPE = ArrayType(ROW_TYPE)
ARROW_TYPE = to_arrow_type(ROWS_TYPE)
PAGES_AT_ONCE = 100

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIP_TEXT_TAGS = frozenset(("script", "style", "template"))


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "_Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def iter(self, tag: str):
        """Descendants named ``tag`` in document order (iterative, so deeply
        nested malformed pages cannot exhaust the stack)."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, _Node):
                if node.tag == tag:
                    yield node
                stack.extend(reversed(node.children))

    def find(self, tag: str, pred=None):
        for node in self.iter(tag):
            if pred is None or pred(node):
                return node
        return None


def _text_in_order(node: _Node) -> str:
    """Text nodes below ``node`` in document order, each stripped, joined."""
    out: list[str] = []
    stack = list(reversed(node.children))
    while stack:
        child = stack.pop()
        if isinstance(child, _Node):
            if child.tag not in SKIP_TEXT_TAGS:
                stack.extend(reversed(child.children))
        else:
            s = child.strip()
            if s:
                out.append(s)
    return "".join(out)


class _Done(Exception):
    """Raised to stop parsing once the selected element is complete."""


class _TreeBuilder(HTMLParser):
    """Builds a light element tree; stops at the end of the element that the
    selection needs (the first matching form, or the first top-level matching
    table). The selection depends only on what precedes that end tag, so the
    result is the same as after parsing the whole page, without the cost of
    the rest of a long page."""

    def __init__(self, table_class: str, form_name: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {}, None)
        self.cur = self.root
        self.table_class = table_class
        self.form_name = form_name
        self.form_seen = False

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID_TAGS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is None or node.parent is None:
            return
        self.cur = node.parent
        if self.form_name is not None:
            if tag == "form" and node.attrs.get("name") == self.form_name:
                raise _Done
        elif tag == "table" and _has_class(node, self.table_class) and not self._inside_match(node.parent):
            raise _Done

    def _inside_match(self, node: "_Node | None") -> bool:
        # Walks up the open ancestors only.
        while node is not None:
            if node.tag == "table" and _has_class(node, self.table_class):
                return True
            node = node.parent
        return False

    def handle_data(self, data):
        self.cur.children.append(data)


def _has_class(node: _Node, cls: str) -> bool:
    return cls in node.attrs.get("class", "").split()


def _build(html: str, table_class: str, form_name: str | None) -> _TreeBuilder:
    builder = _TreeBuilder(table_class, form_name)
    try:
        builder.feed(html)
        builder.close()
    except _Done:
        pass
    return builder


def parse_table_rows(
    html: str | None,
    table_class: str = "table-body",
    form_name: str | None = None,
    prefer_tbody: bool = False,
) -> list[dict] | None:
    """Rows of the selected table of one page; None when the page, form or
    table is missing."""
    if html is None:
        return None
    try:
        builder = _build(html, table_class, form_name)
    except AssertionError:
        # The standard parser rejects some marked sections ("<![foo[ ... ]]>");
        # read them as text and parse again.
        builder = _build(html.replace("<![", "&lt;!["), table_class, form_name)
    scope = builder.root
    if form_name is not None:
        scope = scope.find("form", lambda n: n.attrs.get("name") == form_name)
        if scope is None:
            return None
    table = scope.find("table", lambda n: _has_class(n, table_class))
    if table is None:
        return None
    if prefer_tbody:
        table = table.find("tbody") or table
    rows = []
    for tr in table.iter("tr"):
        cells, hrefs = [], []
        for td in tr.iter("td"):
            cells.append(_text_in_order(td))
            link = td.find("a", lambda n: "href" in n.attrs)
            hrefs.append(None if link is None else link.attrs["href"])
        rows.append({"cells": cells, "hrefs": hrefs})
    return rows


def parse_pages(
    pages: pa.Array,
    table_class: str = "table-body",
    form_name: str | None = None,
    prefer_tbody: bool = False,
) -> pa.Array:
    """:func:`parse_table_rows` of each page.

    Pages are unpacked a few at a time, as their texts and rows take many times
    the memory as Python objects that they take in Arrow.
    """
    found = [pa.array([], ARROW_TYPE)]
    for at in range(0, len(pages), PAGES_AT_ONCE):
        some = pages.slice(at, PAGES_AT_ONCE).to_pylist()
        found.append(pa.array([parse_table_rows(h, table_class, form_name, prefer_tbody) for h in some], ARROW_TYPE))
    return pa.concat_arrays(found)


def table_rows(
    html: str | Column,
    table_class: str = "table-body",
    form_name: str | None = None,
    prefer_tbody: bool = False,
) -> Column:
    """Column of the selected table's rows for each page (see module doc)."""

    @F.arrow_udf(ROWS_TYPE)
    def _rows(pages: pa.Array) -> pa.Array:
        return parse_pages(pages, table_class, form_name, prefer_tbody)

    # Marked non-deterministic so the optimiser never evaluates the parse
    # twice (for example in a filter it infers from a later explode).
    return _rows.asNondeterministic()(F.col(html) if isinstance(html, str) else html)
