"""Extract the visible text from HTML pages, using a layout like a text-mode browser's."""

from __future__ import annotations

import re
import textwrap
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from thermcast.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse,
)

_MARGIN_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"caption", "optgroup", "option", "tr"}
_INDENT_BY_TAG = {"blockquote": "  ", "dd": "  "}
_WHITE_SPACE = re.compile(r"[ \t\n\r\f]+")
_COLUMN_GAP = 2

# Width limits that keep padding from making the output size quadratic in the input size.
# Wider cells are wrapped, and columns or indents past the maximum table width restart at the left.
_MAX_COLUMN_WIDTH = 120
_MAX_TABLE_WIDTH = 2_000

# The largest colspan that the HTML standard allows.
_MAX_SPAN = 1_000

# Layout uses a generator trampoline instead of recursion, so deep nesting cannot overflow the stack.
_Steps = Iterator["_Steps"]


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Add ``title`` and visible ``text`` columns extracted from the ``html`` column.

    Block elements get their own lines, and paragraphs, headings, lists and tables are surrounded
    by blank lines. List items are marked and indented, table cells are aligned in columns, and
    preformatted text is preserved. Scripts, styles, comments and content hidden by attributes or
    inline styles are dropped; style sheets are not applied. Malformed markup is repaired and never
    raises. Null or empty html gives empty text, and a missing title gives null. There is no limit
    on page length or nesting depth. Cells that end before the last column wrap at 120 characters.
    Duplicate rows get the same text, empty input gives empty output, and no shuffle is needed.
    """
    result_type = pa.struct({"title": pa.string(), "text": pa.string()})

    @arrow_udf("title string, text string")
    def render_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            documents = (
                (html.as_py() or b"").decode(errors="replace") for html in batch
            )
            yield pa.array(map(render, documents), result_type, size=len(batch))

    rendered = render_udf(col("html").cast("binary"))
    return pages_df.withColumns({"title": rendered["title"], "text": rendered["text"]})


def render(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    title, body = parse(html)
    lines: list[str] = []
    stack = [_render_nodes(body.children, False, lines)]
    while stack:
        if (child_steps := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(child_steps)
    return title, "\n".join(lines)


class _LineBuilder:
    """Build output lines, collapsing whitespace and the margins of adjacent blocks."""

    def __init__(self, lines: list[str]):
        self._lines = lines
        self._pieces: list[str] = []
        self._margin = self._in_list = False
        self._number: int | None = None
        # State of the innermost indented block: first line index, indent width and next line prefix.
        self._first_line = self._indent = 0
        self._lead = ""

    def add(self, nodes: Iterable[Element | str], preformatted: bool) -> _Steps:
        for node in nodes:
            if not isinstance(node, str):
                yield self._element(node, preformatted)
            elif preformatted:
                self._verbatim(node)
            else:
                self._words(node)

    def end_line(self, forced: bool = False) -> None:
        line = "".join(self._pieces).rstrip(" ")
        self._pieces.clear()
        if line:
            self._put([line])
        elif forced and self._has_begun() and not self._margin:
            self._lines.append("")

    def finish(self) -> None:
        self.end_line()
        while self._has_begun() and not self._lines[-1]:
            self._lines.pop()

    def _has_begun(self) -> bool:
        return len(self._lines) > self._first_line

    def _put(self, lines: list[str]) -> None:
        if not lines:
            return
        if self._margin and self._lines and self._lines[-1]:
            self._lines.append("")
        self._margin = False
        if self._lead:
            first_line, self._lead = self._lead + lines[0], " " * (
                self._indent % _MAX_TABLE_WIDTH
            )
            lines = [first_line, *(line and self._lead + line for line in lines[1:])]
        self._lines += lines

    def _words(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _WHITE_SPACE.sub(" ", text)
        if not self._pieces or self._pieces[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self._pieces.append(text)

    def _verbatim(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self.end_line(forced=True)
            self._pieces.append(line)

    def _element(self, element: Element, preformatted: bool) -> _Steps:
        tag = element.tag
        if white_space := element.style.get("white-space"):
            preformatted = white_space.startswith("pre")
        elif tag in ("pre", "textarea"):
            preformatted = True
        display = element.style.get(
            "display", "block" if tag in _LINE_BREAK_TAGS else "inline"
        )
        if tag == "br":
            self.end_line(forced=True)
        elif display.startswith(("inline", "contents")) and tag != "table":
            yield from self.add(element.children, preformatted)
        else:
            has_margin = tag in _MARGIN_TAGS and not (self._in_list and tag in LISTS)
            self._end_block(has_margin)
            yield from self._block(element, preformatted)
            self._end_block(has_margin)

    def _end_block(self, has_margin: bool) -> None:
        self.end_line()
        self._margin |= has_margin and self._has_begun()

    def _block(self, element: Element, preformatted: bool) -> _Steps:
        tag, children = element.tag, element.children
        if tag == "table":
            yield from _render_table(element, preformatted, lines := [])
            self._put(lines)
        elif tag == "li":
            yield from self._indented(element, preformatted, self._marker(element))
        elif tag in _INDENT_BY_TAG:
            yield from self._indented(element, preformatted, _INDENT_BY_TAG[tag])
        elif tag in LISTS:
            saved_number = self._number
            self._number = (
                _parse_int_attribute(element, "start", 1) if tag == "ol" else None
            )
            yield from self.add(children, preformatted)
            self._number = saved_number
        else:
            yield from self.add(children, preformatted)

    def _indented(self, element: Element, preformatted: bool, marker: str) -> _Steps:
        """Render an indented block without leaking its inner margins. Omit the marker if empty."""
        saved_state = self._first_line, self._indent, self._in_list, self._number
        self._first_line, self._in_list, self._number = (
            len(self._lines),
            element.tag == "li",
            None,
        )
        self._indent += len(marker)
        self._lead += marker
        yield from self.add(element.children, preformatted)
        self.finish()
        has_text = self._has_begun()
        self._first_line, self._indent, self._in_list, self._number = saved_state
        self._margin &= not has_text
        self._lead = (
            " " * (self._indent % _MAX_TABLE_WIDTH)
            if has_text
            else self._lead[: -len(marker)]
        )

    def _marker(self, item: Element) -> str:
        if self._number is None:
            return "* "
        self._number = _parse_int_attribute(item, "value", self._number) + 1
        return f"{self._number - 1}. "


def _render_nodes(
    nodes: Iterable[Element | str], preformatted: bool, lines: list[str]
) -> _Steps:
    """Render ``nodes`` into ``lines``, which must start empty."""
    builder = _LineBuilder(lines)
    yield from builder.add(nodes, preformatted)
    builder.finish()


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute) or "")
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    """Return the terminal width, counting combining marks as 0 and East Asian wide characters as 2."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(1 + (unicodedata.east_asian_width(char) in "WF") for char in base_chars)


class _Cell(NamedTuple):
    first: int
    end: int
    nodes: list[Element | str]
    lines: list[str]


def _render_table(table: Element, preformatted: bool, lines: list[str]) -> _Steps:
    """Render the caption and any other content outside cells, followed by the aligned rows."""
    non_cell_nodes: list[Element | str] = []
    rows = list(_place_cells(table, non_cell_nodes))
    cells = sorted((cell for row in rows for cell in row), key=lambda c: c.end)
    for cell in cells:
        yield from _render_nodes(cell.nodes, preformatted, cell.lines)
    non_final_cells = [cell for cell in cells if cell.end < cells[-1].end]
    for cell in non_final_cells:
        cell.lines[:] = [part for line in cell.lines for part in _wrap_line(line)]
    starts = _column_starts(non_final_cells, cells[-1].end if cells else 0)
    yield from _render_nodes(non_cell_nodes, preformatted, lines)
    for row in rows:
        for _, row_segment in groupby(
            row, lambda cell: starts[cell.first] // _MAX_TABLE_WIDTH
        ):
            lines += _render_row(
                [(starts[c.first] % _MAX_TABLE_WIDTH, c.lines) for c in row_segment]
            )


def _wrap_line(line: str) -> list[str]:
    if len(line) <= _MAX_COLUMN_WIDTH:
        return [line]
    return textwrap.wrap(line, _MAX_COLUMN_WIDTH, break_on_hyphens=False)


def _render_row(cells: list[tuple[int, list[str]]]) -> list[str]:
    """Merge cells, given as (start offset, lines) pairs, into the output lines of one row."""
    if len(cells) == 1 and not cells[0][0]:
        return cells[0][1]
    height = max(len(lines) for _, lines in cells)
    fragments = [[] for _ in range(height)]
    line_widths = [0] * height
    for start, lines in cells:
        for i, line in enumerate(lines):
            fragments[i].append(" " * (start - line_widths[i]) + line)
            line_widths[i] = start + _display_width(line)
    return ["".join(line).rstrip(" ") for line in fragments]


def _place_cells(group: Element, non_cell_nodes: list) -> Iterator[list[_Cell]]:
    """Yield each row's cells, skipping columns occupied by rowspans from earlier rows."""
    occupied_until: dict[int, int] = {}
    for row_index, row in enumerate(group.children):
        if isinstance(row, str) or row.tag not in ROW_GROUPS | {"tr"}:
            non_cell_nodes.append(row)
        elif row.tag in ROW_GROUPS:
            yield from _place_cells(row, non_cell_nodes)
        else:
            cells, column = [], 0
            for cell in row.children:
                if isinstance(cell, str) or cell.tag not in CELLS:
                    non_cell_nodes.append(cell)
                    continue
                while occupied_until.get(column, 0) > row_index:
                    column += 1
                end = column + min(
                    max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_SPAN
                )
                if (rowspan := _parse_int_attribute(cell, "rowspan", 1)) > 1:
                    occupied_until |= dict.fromkeys(
                        range(column, end), row_index + rowspan
                    )
                cells.append(_Cell(column, end, cell.children, []))
                column = end
            yield cells


def _column_starts(cells: list[_Cell], num_columns: int) -> list[int]:
    """Return each column's smallest offset past earlier ``cells``, which must be sorted by end."""
    starts = [0]
    for cell in cells:
        starts += [starts[-1]] * (cell.end + 1 - len(starts))
        if width := max(map(_display_width, cell.lines), default=0):
            starts[cell.end] = max(
                starts[cell.end], starts[cell.first] + width + _COLUMN_GAP
            )
    return starts + [starts[-1]] * (num_columns - len(starts))
