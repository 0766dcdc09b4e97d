"""Render an HTML tree as plain text, preserving blocks, lists and table alignment."""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from string import ascii_lowercase
from typing import NamedTuple
from unicodedata import combining, east_asian_width

from shelfcast.llm.html_tree import BLOCKS, CELLS, HEADINGS, LISTS, ROW_GROUPS, Element

MAX_COLUMN_WIDTH = 60
# These limits keep runtime and padding proportional to the input size. They never drop text.
MAX_PADDING = 256
_MAX_COLSPAN = 64
_SPANNED_COLUMNS = 256
_COLUMN_GAP = 2
_LINE, _PARAGRAPH = 1, 2
_SPACED_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_BREAKS = dict.fromkeys(BLOCKS | {"caption", "option", "textarea"}, _LINE)
_BREAKS |= dict.fromkeys(_SPACED_TAGS, _PARAGRAPH)
_BLOCK_DISPLAYS = {"block", "flex", "grid", "list-item", "table", "table-row"}
_INDENTS = {"blockquote": "  ", "dd": "  "}
# Roman numerals and their subtractive pairs, in descending order of value.
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)
_OTHER_SPACES = re.compile(r"[\t\n\f]")
_SPACE_RUNS = re.compile(r"  +")


def render_lines(nodes: list[Element | str]) -> list[str]:
    """Render elements and text nodes as lines, without wrapping or truncation."""
    writer = _PageWriter()
    writer.add(nodes)
    writer.end_line()
    return writer.lines


class _PageWriter:
    """Text writer that tracks completed lines, the current line and pending whitespace."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._parts: list[str] = []
        self._owes_space = self._owes_blank_line = False
        self._indent = self._lead = ""
        self._lists: list[_ListCounter | None] = []

    def add(self, nodes: list[Element | str]) -> None:
        """Write the nodes, using an explicit stack so deep nesting can't hit the recursion limit."""
        stack = [self._content(nodes)]
        while stack:
            if child := next(stack[-1], None):
                stack.append(self._element(child))
            else:
                stack.pop()

    def _content(
        self, nodes: list[Element | str], preformatted: bool = False
    ) -> Iterator[Element]:
        """Write text nodes and yield elements for the caller to render, in document order."""
        for node in nodes:
            if not isinstance(node, str):
                yield node
            elif preformatted:
                self._verbatim(node)
            else:
                self._flowing(node)

    def end_line(self, break_type: int = _LINE) -> None:
        if self._parts:
            self.lines.append("".join(self._parts).rstrip(" \t"))
            self._parts = []
        self._owes_blank_line |= break_type == _PARAGRAPH

    def _element(self, element: Element) -> Iterator[Element]:
        tag = element.tag
        break_type = _BREAKS.get(element.tag)
        if element.display.startswith("inline"):
            break_type = None
        elif (
            tag in LISTS
            and self._lists
            or not break_type
            and element.display in _BLOCK_DISPLAYS
        ):
            break_type = _LINE
        if break_type:
            self.end_line(break_type)
        if tag == "br":
            self.end_line(_LINE if self._parts else _PARAGRAPH)
        elif tag == "table":
            yield from self._table(element)
        elif tag in LISTS:
            self._lists.append(_ListCounter(element) if tag == "ol" else None)
            yield from self._content(element.children, element.preformatted)
            self._lists.pop()
        elif break_type and (tag == "li" or tag in _INDENTS):
            yield from self._indented(
                element, _INDENTS.get(tag) or self._marker(element)
            )
        else:
            yield from self._content(element.children, element.preformatted)
        if break_type:
            self.end_line(break_type)

    def _marker(self, item: Element) -> str:
        is_numbered = self._lists and self._lists[-1]
        return f"{self._lists[-1].label(item)}. " if is_numbered else "- "

    def _indented(self, element: Element, marker: str) -> Iterator[Element]:
        """Prefix the element's first line with the marker and indent the other lines to match."""
        self._lead += marker
        self._indent += " " * len(marker)
        yield from self._content(element.children, element.preformatted)
        self._lead, self._indent = (
            self._lead[: -len(marker)],
            self._indent[: -len(marker)],
        )

    def _table(self, table: Element) -> Iterator[Element]:
        """Render a table, placing captions and other content outside its cells before the rows."""
        non_cell_nodes: list[Element | str] = []
        rows = list(_rows(table, non_cell_nodes))
        yield from self._content(non_cell_nodes)
        for line in _format_table(rows):
            self.end_line()
            self._write(line)

    def _flowing(self, text: str) -> None:
        text = _SPACE_RUNS.sub(" ", _OTHER_SPACES.sub(" ", text))
        self._owes_space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._write(stripped)
            self._owes_space = text.endswith(" ")

    def _verbatim(self, text: str) -> None:
        *lines, rest = text.split("\n")
        for line in lines:
            self._write(line)
            self.end_line()
        if rest:
            self._write(rest)

    def _write(self, text: str) -> None:
        if not self._parts:
            if self._owes_blank_line and self.lines and self.lines[-1]:
                self.lines.append("")
            self._parts, self._lead = [self._lead], self._indent
        elif self._owes_space:
            self._parts.append(" ")
        self._parts.append(text.replace("\xa0", " "))
        self._owes_space = self._owes_blank_line = False


class _ListCounter:
    """Ascending or descending ordered-list counter using digits, letters or Roman numerals."""

    def __init__(self, list_element: Element) -> None:
        self._type = list_element.attributes.get("type", "1")
        self._step = 1
        default_start = 1
        if "reversed" in list_element.attributes:
            self._step = -1
            default_start = sum(
                isinstance(node, Element) and node.tag == "li"
                for node in list_element.children
            )
        self._next = _parse_int_attribute(list_element, "start", default_start)

    def label(self, item: Element) -> str:
        """Return the next item's label, using digits if the list type can't represent the number."""
        number = _parse_int_attribute(item, "value", self._next)
        self._next = number + self._step
        if self._type in ("a", "A") and number > 0:
            label = _to_letters(number)
        elif self._type in ("i", "I") and 0 < number < 4000:
            label = _to_roman(number)
        else:
            label = str(number)
        return label.upper() if self._type.isupper() else label


def _to_letters(number: int) -> str:
    quotient, remainder = divmod(number - 1, len(ascii_lowercase))
    return (_to_letters(quotient) if quotient else "") + ascii_lowercase[remainder]


def _to_roman(number: int) -> str:
    label = ""
    for numeral, value in _ROMAN_NUMERALS.items():
        count, number = divmod(number, value)
        label += numeral * count
    return label


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _rows(
    parent: Element, non_cell_nodes: list[Element | str]
) -> Iterator[list[Element]]:
    """Yield the cells of each row in ``parent``, appending other nodes to ``non_cell_nodes``."""
    cells = []
    for child in parent.children:
        tag = None if isinstance(child, str) else child.tag
        if tag == "tr" or tag in ROW_GROUPS:
            yield from _rows(child, non_cell_nodes)
        else:
            (cells if tag in CELLS else non_cell_nodes).append(child)
    if parent.tag == "tr":
        yield cells


def _build_table_grid(rows: list[list[Element]]) -> Iterator[list[_Cell]]:
    """Assign each row's cells to columns, skipping those occupied by an earlier rowspan.

    ``colspan`` and ``rowspan`` are ignored beyond the first ``_SPANNED_COLUMNS`` columns.
    """
    next_free_row: dict[int, int] = {}
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for cell in row:
            while next_free_row.get(column, 0) > row_index:
                column += 1
            span = 1
            if column < _SPANNED_COLUMNS:
                span = min(
                    max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_COLSPAN
                )
                end_row = row_index + (
                    _parse_int_attribute(cell, "rowspan", 1) or len(rows)
                )
                next_free_row.update(
                    dict.fromkeys(range(column, column + span), end_row)
                )
            lines = render_lines([cell])
            cells.append(_Cell(column, span, [line for line in lines if line]))
            column += span
        yield [cell for cell in cells if cell.lines]


def _format_table(rows: list[list[Element]]) -> Iterator[str]:
    """Yield aligned table lines. A cell wider than ``MAX_COLUMN_WIDTH`` shifts only its own row.

    Padding for consecutive empty cells is capped at ``MAX_PADDING`` spaces.
    """
    grid = list(_build_table_grid(rows))
    widths: dict[int, int] = defaultdict(int)
    for cell in sorted(
        (cell for row in grid for cell in row), key=lambda cell: cell.span
    ):
        required_width = (
            min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH) + _COLUMN_GAP
        )
        columns = range(cell.column, cell.column + cell.span)
        widths[columns[-1]] += max(
            required_width - sum(widths[column] for column in columns), 0
        )
    column_starts = list(
        accumulate((widths[c] for c in range(max(widths, default=0))), initial=0)
    )
    for row in grid:
        lines = defaultdict(list)
        line_widths = defaultdict(int)
        for cell in row:
            for line_index, text in enumerate(cell.lines):
                padding = min(
                    column_starts[cell.column] - line_widths[line_index], MAX_PADDING
                )
                gap = max(padding, _COLUMN_GAP if lines[line_index] else 0)
                lines[line_index].append(" " * gap + text)
                line_widths[line_index] += gap + _display_width(text)
        yield from map("".join, lines.values())


def _display_width(text: str) -> int:
    """Return the width of the text in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        2 if east_asian_width(c) in "WF" else 1 for c in text if not combining(c)
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
