"""Visible text of HTML pages, laid out as a browser would show it as plain text.

A small tree builder closes tags that HTML lets authors leave open, skips what
is hidden, and a renderer keeps blocks apart, marks list items and aligns the
cells of tables.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(?P<close>/)?(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|$)|'[^']*+(?:'|$))?+)*+)>?",
    re.DOTALL,
)
#: Content that is text up to the closing tag.
RAW = {t: re.compile(rf"</{t}(?=[\s/>])|$(?!\n)", re.IGNORECASE) for t in ("script", "style", "textarea", "title", "xmp", "noframes", "iframe")}
HIDDEN_TAGS = {"script", "style", "head", "title", "template", "noframes", "iframe", "object", "datalist", "svg", "canvas", "audio", "video"}
ATTRIBUTE = re.compile(r"([^\s/=>][^\s/=>]*)(?:\s*=\s*(?:\"([^\"]*)\"?|'([^']*)'?|([^\s>\"'][^\s>]*)))?")
HIDING_STYLE = re.compile(r"(?:^|[;\s/])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Blocks, and the blank lines that stand around them.
BLOCKS = dict.fromkeys(
    "address article aside body center dd details dialog div dl dt fieldset figcaption figure footer form header hgroup html "
    "legend li main menu nav ol optgroup option search section select summary ul".split(), 0
) | dict.fromkeys("blockquote h1 h2 h3 h4 h5 h6 hr p pre table".split(), 1)
#: Opening one of these closes an open one of those, unless a boundary lies between.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
ROW_GROUPS = {"thead", "tbody", "tfoot"}
#: Where parts of a table belong; whatever else is open inside that ends before them.
TABLE_PARTS = (
    dict.fromkeys(("td", "th"), {"tr", "table", "template"} | ROW_GROUPS)
    | {"tr": {"table", "template"} | ROW_GROUPS}
    | dict.fromkeys(("caption", *ROW_GROUPS), {"table", "template"})
)
SCOPES = {"table", "td", "th", "caption", "template", "html"}
SPACE = re.compile(r"[ \t\n\r\f]+")


class Node:
    __slots__ = ("tag", "hidden", "children", "columns", "rows")

    def __init__(self, tag: str, hidden: bool = False):
        self.tag, self.hidden, self.children = tag, hidden, []
        # How many of them a table cell takes.
        self.columns = self.rows = 1


def attributes(text: str | None) -> dict[str, str]:
    """Attributes of a tag by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(text or ""):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def _span(value: str | None, most: int) -> int:
    """The number at the start of an attribute, 1 if there is none."""
    number = re.match(r"\s*(\d{1,9})", value or "", re.ASCII)
    return min(max(int(number[1]), 1), most) if number else 1


def build_tree(page: str) -> Node:
    """The page's elements and texts, with implied end tags put in."""
    root = Node("html")
    stack = [root]
    n_open = Counter(["html"])

    def leave(depth: int) -> None:
        n_open.subtract(node.tag for node in stack[depth:])
        del stack[depth:]

    def close(tags: set[str], boundary: set[str]) -> None:
        """Close the open elements named in ``tags`` above the nearest ``boundary``."""
        depth = len(stack) - 1
        while depth and any(n_open[t] for t in tags) and stack[depth].tag not in boundary:
            if stack[depth].tag in tags:
                leave(depth)
            depth -= 1

    at = 0
    while at < len(page):
        less = page.find("<", at)
        m = TOKEN.match(page, less) if less >= 0 else None
        end = len(page) if less < 0 else less if m else less + 1
        if end > at:
            stack[-1].children.append(html.unescape(page[at:end]))
        at = m.end() if m else end
        if not m or not m["tag"]:
            continue
        tag = m["tag"].lower()
        if m["close"]:
            if tag == "br":
                stack[-1].children.append(Node("br"))
            elif n_open[tag]:
                # An end tag inside a cell closes nothing outside its table.
                depth = len(stack) - 1
                while depth and stack[depth].tag not in (tag, "table"):
                    depth -= 1
                if depth and stack[depth].tag == tag:
                    leave(depth)
            continue
        if tag in ("html", "body") and n_open[tag]:
            continue
        if tag in BLOCKS:
            close({"p"}, SCOPES | {"button", "object"})
            if tag != "head" and tag != "html":
                close({"head"}, set())
        if tag in IMPLIED:
            close(*IMPLIED[tag])
        if tag == "a":
            close({"a"}, SCOPES)
        if tag in TABLE_PARTS and n_open["table"]:
            depth = len(stack) - 1
            while depth and stack[depth].tag not in TABLE_PARTS[tag]:
                depth -= 1
            leave(depth + 1)
            if tag in ("td", "th") and (stack[-1].tag == "table" or stack[-1].tag in ROW_GROUPS):
                row = Node("tr")
                stack[-1].children.append(row)
                stack.append(row)
                n_open["tr"] += 1
        has = attributes(m["attrs"])
        node = Node(tag, tag in HIDDEN_TAGS or "hidden" in has or bool(HIDING_STYLE.search(has.get("style", ""))))
        stack[-1].children.append(node)
        if tag in ("td", "th"):
            node.columns, node.rows = _span(has.get("colspan"), 1000), _span(has.get("rowspan"), 65534)
        if tag == "img":
            node.children.append(has.get("alt", ""))
        elif tag in RAW:
            stop = RAW[tag].search(page, at)
            text = page[at : stop.start()]
            node.children.append(html.unescape(text) if tag in ("title", "textarea") else text)
            close_at = page.find(">", stop.start())
            at = len(page) if close_at < 0 else close_at + 1
        elif tag not in VOID:
            stack.append(node)
            n_open[tag] += 1
    return root


class Page:
    """Lines of text under way: white space is held back until text follows it."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.indent = 0, False, ""

    def block(self, blank: int) -> None:
        self.breaks, self.space = max(self.breaks, 1 + blank), False

    def text(self, text: str, keep: bool = False) -> None:
        if not keep:
            text = SPACE.sub(" ", text)
        if not text.strip(" ") and not keep:
            self.space = self.space or bool(text)
            return
        if self.breaks and self.parts:
            self.parts.append("\n" * self.breaks + self.indent)
        elif self.parts and (self.space or (text[0] == " " and not keep)):
            self.parts.append(" ")
        elif not self.parts:
            self.parts.append(self.indent)
        self.breaks, self.space = 0, False
        if keep:
            self.parts.append(text.strip("\n").replace("\n", "\n" + self.indent))
        else:
            self.parts.append(text.strip(" "))
            self.space = text[-1] == " "

    def whole(self) -> str:
        return "\n".join(line.rstrip() for line in "".join(self.parts).split("\n")).strip("\n")


def _rows(table: Node) -> Iterator[Node]:
    """The table's own rows in order, not those of tables inside its cells."""
    for child in table.children:
        if isinstance(child, Node) and not child.hidden:
            if child.tag == "tr":
                yield child
            elif child.tag in ROW_GROUPS:
                yield from _rows(child)


def _strays(table: Node) -> Iterator[Node | str]:
    """What stands in the table or its row groups, but in no row."""
    for child in table.children:
        if isinstance(child, str) or child.tag != "tr" and child.tag not in ROW_GROUPS:
            yield child
        elif child.tag in ROW_GROUPS and not child.hidden:
            yield from _strays(child)


def _lay_out(rows: list[list[tuple[Node, str]]]) -> Iterator[str]:
    """The lines of a table whose cells stand under each other; wide and high cells keep their room."""
    placed: list[list[tuple[int, int, list[str]]]] = []
    taken: dict[int, int] = {}  # columns into which cells of earlier rows reach, and for how many rows
    for cells in rows:
        at, own, below = 0, [], {c: n - 1 for c, n in taken.items() if n > 1}
        for cell, text in cells:
            while at in taken:
                at += 1
            own.append((at, at + cell.columns, text.split("\n")))
            if cell.rows > 1:
                below.update(dict.fromkeys(range(at, at + cell.columns), cell.rows - 1))
            at += cell.columns
        placed.append(own)
        taken = below
    # Only columns in which a cell begins take room.
    starts = sorted({start for own in placed for start, _, _ in own})
    widths = [0] * len(starts)
    spans = [(bisect_left(starts, a), bisect_left(starts, b), max(map(len, lines))) for own in placed for a, b, lines in own]
    for first, end, width in sorted(spans, key=lambda s: s[1] - s[0]):
        widths[end - 1] += max(0, width - sum(widths[first:end]) - 2 * (end - first - 1))
    left = dict(zip(starts, accumulate((w + 2 for w in widths), initial=0)))
    for own in placed:
        for k in range(max((len(lines) for _, _, lines in own), default=0)):
            line = ""
            for start, _, lines in own:
                if k < len(lines) and lines[k]:
                    line = line.ljust(left[start]) + lines[k]
            if line.strip():
                yield line.rstrip()


def render(node: Node, page: Page) -> None:
    """Write what is visible of ``node``; a stack of work instead of recursion bears any depth."""
    work: list[tuple] = [("open", node, False, None)]
    numbers: list[int | None] = []
    outside: list[tuple[Page, list[int | None]]] = []  # what goes on after the cells under way
    while work:
        step, item, pre, own = work.pop()
        if step == "text":
            page.text(item, pre)
            continue
        if step == "close":
            if item.tag in ("ul", "ol", "menu", "dl"):
                numbers.pop()
                page.indent = page.indent[:-2]
            page.block(BLOCKS[item.tag])
            continue
        if step == "cell":
            outside.append((page, numbers))
            page, numbers = Page(), []
            continue
        if step == "end of cell":
            own.append((item, page.whole()))
            page, numbers = outside.pop()
            continue
        if step == "rows":
            for line in _lay_out(own):
                page.block(0)
                page.text(line, keep=True)
            continue
        if item.hidden:
            continue
        tag = item.tag
        if tag == "br":
            page.breaks, page.space = page.breaks + 1, False
            continue
        if tag in BLOCKS:
            page.block(BLOCKS[tag])
            if tag in ("ul", "ol", "menu", "dl"):
                numbers.append(0 if tag == "ol" else None)
                page.indent += "  "
            work.append(("close", item, pre, None))
        if tag == "table":
            # Captions and stray text first, then the rows with their cells under each other.
            grid: list[list[tuple[Node, str]]] = []
            steps = [("open", Node("div"), False, list(_strays(item)))]
            for row in _rows(item):
                is_cell = [isinstance(c, Node) and c.tag in ("td", "th") for c in row.children]
                steps.append(("open", Node("div"), False, [c for c, cell in zip(row.children, is_cell) if not cell]))
                grid.append([])
                for c, cell in zip(row.children, is_cell):
                    if cell and not c.hidden:
                        steps += [("cell", c, False, None), ("open", Node("div"), False, c.children), ("end of cell", c, False, grid[-1])]
            work += reversed([*steps, ("rows", item, False, grid)])
            continue
        if tag == "li":
            mark = "-"
            if numbers and numbers[-1] is not None:
                numbers[-1] += 1
                mark = f"{numbers[-1]}."
            page.text(mark + " ")
        pre = pre or tag in ("pre", "textarea")
        for child in reversed(item.children if own is None else own):
            work.append(("text", child, pre, None) if isinstance(child, str) else ("open", child, pre, None))


def html_to_text(text: str | None) -> str:
    """All visible text of a page; empty for NULL."""
    page = Page()
    render(build_tree(text or ""), page)
    return page.whole()


def extract_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the visible text of ``html_col`` in the column ``into``.

    Every row is kept; NULL and empty pages give an empty text. Broken markup
    is read as browsers do: open elements end with the page, and a ``<`` that
    starts no tag is text. A column named ``into`` is replaced.
    """
    pages = pages.withColumn(into, F.lit(None).cast("string")) if into != html_col else pages
    at, to = pages.columns.index(html_col), pages.columns.index(into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([html_to_text(value.as_py()) for value in batch.column(at)], pa.string())
            columns = [texts if k == to else column for k, column in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return pages.mapInArrow(run, pages.schema)
