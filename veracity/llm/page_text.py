"""Render the visible text of HTML pages with its layout.

A tree builder closes tags that authors may leave out (``li``, ``p``, table
parts), and visibility rules drop what a browser doesn't show. The renderer
then keeps blocks apart, marks and indents list items, and aligns the cells of
tables. Navigation, captions and forms stay: all visible text is emitted.

Each page is rendered on its own; there is no shuffle. Elements may nest to any
depth: the renderer's steps wait on a list instead of Python's call stack.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Generator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head title script style template noscript datalist audio video canvas iframe object".split())
# Blocks with an empty line around them, and those that only start a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
LINED = frozenset(
    "html body div article section nav header footer main aside address li dt dd form fieldset legend figcaption "
    "details summary tr caption option thead tbody tfoot td th".split()
)
# A start tag closes these open elements, unless one of the barriers stands in between.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr"}, {"table"})),
    "body": ({"head"}, set()),
}
CLOSE_PARAGRAPH = SPACED | frozenset("div article section nav header footer main aside address form fieldset details li".split())
PARAGRAPH_BARRIERS = frozenset("td th table li button object caption".split())
COLUMN_GAP = "  "

_BLANKS = re.compile(r"[ \t\n\r\f]+")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.IGNORECASE)
# The largest spans that HTML allows.
_WIDEST_SPAN, _TALLEST_SPAN = 1000, 65_534


def _number(value: str | None, default: int) -> int:
    """An attribute's whole number; ``default`` where it holds none."""
    found = re.match(r"\s*([+-]?[0-9]{1,9})", value or "")
    return int(found[1]) if found else default


@dataclass
class Element:
    tag: str
    attrs: dict[str, str | None] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    # Whether its own text shows; elements inside a hidden one can be visible again.
    shown: bool = True

    def displayed(self) -> bool:
        if self.tag in HIDDEN or "hidden" in self.attrs:
            return False
        return not _NOT_DISPLAYED.search(self.attrs.get("style") or "")


class TreeBuilder(HTMLParser):
    """Builds the element tree of one page; broken mark-up never raises."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self._open = [self.root]
        self._open_tags = Counter()

    def _cut(self, at: int) -> None:
        self._open_tags.subtract(element.tag for element in self._open[at:])
        del self._open[at:]

    def _close(self, tags: set[str] | frozenset[str], barriers: set[str] | frozenset[str]) -> None:
        """Close the innermost open element among ``tags``, with all inside it, and again up to a barrier."""
        for at in range(len(self._open) - 1, 0, -1):
            if not any(self._open_tags[tag] for tag in tags):
                return
            tag = self._open[at].tag
            if tag in tags:
                self._cut(at)
            elif tag in barriers:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag in IMPLIED_END:
            self._close(*IMPLIED_END[tag])
        if tag in CLOSE_PARAGRAPH:
            self._close({"p"}, PARAGRAPH_BARRIERS)
        element = Element(tag, dict(attrs), shown=self._open[-1].shown)
        if visibility := _VISIBILITY.findall(element.attrs.get("style") or ""):
            element.shown = visibility[-1].lower() == "visible"
        self._open[-1].children.append(element)
        if tag not in VOID:
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        barriers = () if tag in ("table", "body", "html") else ("table",) if tag in ("td", "th", "tr") else ("td", "th", "table")
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at].tag == tag:
                self._cut(at)
                return
            if self._open[at].tag in barriers:
                return

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)


class _Lines:
    """Lines of text; blanks collapse, and breaks between blocks never pile up."""

    def __init__(self):
        self.lines = [""]

    def text(self, data: str, keep_blanks: bool) -> None:
        if keep_blanks:
            first, *more = data.split("\n")
            self.lines[-1] += first
            self.lines += more
            return
        data = _BLANKS.sub(" ", data)
        if data[:1] == " " and (not self.lines[-1] or self.lines[-1][-1] == " "):
            data = data[1:]
        self.lines[-1] += data

    def new_line(self) -> None:
        if self.lines[-1].strip():
            self.lines.append("")

    def blank_line(self) -> None:
        self.new_line()
        if len(self.lines) > 1 and self.lines[-2]:
            self.lines.append("")

    def block(self, lines: list[str]) -> None:
        self.new_line()
        self.lines[-1:] = [*lines, ""]

    def result(self) -> list[str]:
        lines = [line.rstrip() for line in self.lines]
        while lines and not lines[-1]:
            lines.pop()
        while lines and not lines[0]:
            lines.pop(0)
        return lines


Steps = Generator["Steps", object, object]


def _finished(steps: Steps) -> object:
    """What ``steps`` returns. Each step that it yields is finished first, and its result sent back."""
    waiting, result = [steps], None
    while waiting:
        try:
            waiting.append(waiting[-1].send(result))
            result = None
        except StopIteration as end:
            waiting.pop()
            result = end.value
    return result


def _render(element: Element, out: _Lines, keep_blanks: bool = False) -> Steps:
    number = _number(element.attrs.get("start"), 1)
    closed = element.tag == "details" and "open" not in element.attrs
    for child in element.children:
        if isinstance(child, str):
            if not closed and element.shown:
                out.text(child, keep_blanks)
            continue
        tag = child.tag
        if not child.displayed() or closed and tag != "summary":
            continue
        if tag == "br":
            out.lines.append("")
            continue
        edge = out.blank_line if tag in SPACED and not (tag in ("ul", "ol") and element.tag == "li") else out.new_line
        if tag in SPACED or tag in LINED:
            edge()
        if tag == "table":
            out.block((yield _table(child)))
        elif tag == "li":
            number = _number(child.attrs.get("value"), number)
            mark = f"{number}. " if element.tag == "ol" else "- "
            number += 1
            own = yield _rendered(child)
            out.block([mark + own[0], *(" " * len(mark) + line if line else "" for line in own[1:])] if own else [])
        else:
            yield _render(child, out, keep_blanks or tag in ("pre", "textarea"))
        if tag in SPACED or tag in LINED:
            edge()


def _rendered(element: Element) -> Steps:
    out = _Lines()
    yield _render(element, out)
    return out.result()


def _rows(table: Element) -> list[Element]:
    rows, waiting = [], table.children[::-1]
    while waiting:
        child = waiting.pop()
        if isinstance(child, Element) and child.displayed():
            if child.tag == "tr":
                rows.append(child)
            elif child.tag in ("thead", "tbody", "tfoot"):
                waiting += child.children[::-1]
    return rows


def _table(table: Element) -> Steps:
    """Cells of a column start at the same offset; text outside cells comes first."""
    loose = Element("div", {}, [c for c in table.children if isinstance(c, str) or c.tag not in ("tr", "thead", "tbody", "tfoot")])
    loose.shown = table.shown
    grid, widths = [], {}
    # For how many more rows a cell from above fills each column.
    filled: dict[int, int] = {}
    for row in _rows(table):
        cells, column, reaching = [], 0, {}
        for cell in row.children:
            if isinstance(cell, str) or not cell.displayed():
                if isinstance(cell, str) and cell.strip() and row.shown:
                    loose.children.append(cell)
                continue
            while column in filled:
                column += 1
            lines = yield _rendered(cell)
            span = min(max(1, _number(cell.attrs.get("colspan"), 1)), _WIDEST_SPAN)
            height = _number(cell.attrs.get("rowspan"), 1)
            # A span of 0 rows reaches to the end.
            height = _TALLEST_SPAN if height == 0 else min(max(1, height), _TALLEST_SPAN)
            cells.append((column, lines))
            if span == 1:
                widths[column] = max(widths.get(column, 0), *map(len, lines), 0)
            if height > 1:
                reaching |= dict.fromkeys(range(column, column + span), height)
            column += span
        filled = {column: rows - 1 for column, rows in (filled | reaching).items() if rows > 1}
        if cells:
            grid.append(cells)
    starts, at = {}, 0
    for column in range(max((c for cells in grid for c, _ in cells), default=-1) + 1):
        starts[column] = at
        at += widths.get(column, 0) + len(COLUMN_GAP)
    out = yield _rendered(loose)
    for cells in grid:
        for line in range(max(len(lines) for _, lines in cells)):
            text = ""
            for column, lines in cells:
                if line < len(lines) and lines[line]:
                    text = (text + COLUMN_GAP if len(text) > starts[column] else text.ljust(starts[column])) + lines[line]
            out.append(text)
    return out


def visible_text(html: str | None) -> str:
    """The text that a browser would show for ``html``, with its layout; empty for null."""
    builder = TreeBuilder()
    builder.feed(html or "")
    if not builder.rawdata.startswith("<!--"):  # a comment without an end hides the rest of the page
        builder.close()
    return "\n".join(_finished(_rendered(builder.root)))


def page_text(html: Column) -> Column:
    """The visible text of each page; the empty string for null, empty and invisible pages."""

    @F.pandas_udf("string")
    def render(pages: pd.Series) -> pd.Series:
        return pages.map(visible_text)

    return render(html)
