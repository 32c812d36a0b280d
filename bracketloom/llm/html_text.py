"""Extract visible text from HTML with text-browser layout: paragraphs, lists and aligned tables."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, count, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from bracketloom.llm.batches import Columns, map_texts
from bracketloom.llm.html_markers import list_style, format_list_marker
from bracketloom.llm.html_style import apply_styles
from bracketloom.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    Page,
)
from bracketloom.llm.ragged import Ragged

# From the HTML standard's default stylesheet: elements that render no text, have vertical margins,
# or preserve whitespace.
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_PREFORMATTED_TAGS = frozenset(("listing", "pre", "textarea", "xmp"))

_DEFAULT_DISPLAY = {
    **dict.fromkeys(BLOCK_TAGS | {"option", "textarea"}, "block"),
    **dict.fromkeys(CELL_TAGS, "table-cell"),
    "table": "table",
    "caption": "table-caption",
    "thead": "table-header-group",
    "tbody": "table-row-group",
    "tfoot": "table-footer-group",
    "tr": "table-row",
}
# Display values of table sections in render order, followed by all display values that belong inside a table.
_TABLE_SECTION_DISPLAYS = (
    "table-caption",
    "table-header-group",
    "table-row-group",
    "table-footer-group",
)
_TABLE_INTERNAL_DISPLAYS = frozenset(
    (*_TABLE_SECTION_DISPLAYS, "table-row", "table-cell")
)

_INDENTS = {"blockquote": "  ", "dd": "  "}
# Cap indentation so that the padding for nested lists doesn't grow quadratically with page size.
_MAX_LINE_WIDTH = 1000
_COLUMN_GAP = "  "
# The HTML standard's limit.
_MAX_COLSPAN = 1000
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")

# A generator that lays out an element's content, yielding child generators that must finish before it resumes.
_Steps = Iterator["_Steps"]


def _run_trampoline(steps: _Steps) -> None:
    """Run nested generators on an explicit stack, so deeply nested pages don't hit the recursion limit."""
    stack = [steps]
    while stack:
        if child_steps := next(stack[-1], None):
            stack.append(child_steps)
        else:
            stack.pop()


def _resolve_display(node: Element | str) -> str:
    if isinstance(node, str):
        return "inline"
    if node.tag in _NON_RENDERED_TAGS:
        return "none"
    hidden = "hidden" in node.attributes or (
        node.tag == "dialog" and "open" not in node.attributes
    )
    return node.style.get(
        "display", "none" if hidden else _DEFAULT_DISPLAY.get(node.tag, "inline")
    )


def _visible_children(parent: Element) -> list[tuple[Element | str, str]]:
    """Return a (child, display) pair for each rendered child."""
    visible = [
        (child, display)
        for child in parent.children
        if (display := _resolve_display(child)) != "none"
    ]
    if parent.tag == "details" and "open" not in parent.attributes:
        return [entry for entry in visible if _has_tag(entry[0], "summary")][:1]
    return visible


def _has_tag(node: Element | str, tag: str) -> bool:
    return isinstance(node, Element) and node.tag == tag


def _is_blank(node: Element | str) -> bool:
    return isinstance(node, str) and not node.strip()


def _make_anonymous_box(display: str, children: list[Element | str]) -> Element:
    box = Element("")
    box.style, box.children = {"display": display}, children
    return box


def _normalize_table_children(
    parent: Element, allowed_displays: Sequence[str], wrapper_display: str
) -> list[Element]:
    """Return the visible children, wrapping each non-blank run outside ``allowed_displays`` in an anonymous box."""
    children = []
    for is_allowed, entries in groupby(
        _visible_children(parent), lambda entry: entry[1] in allowed_displays
    ):
        run = [child for child, _ in entries]
        children += (
            run
            if is_allowed
            else (
                []
                if all(map(_is_blank, run))
                else [_make_anonymous_box(wrapper_display, run)]
            )
        )
    return children


def _flow_children(parent: Element) -> Iterator[tuple[Element | str, str]]:
    """Yield the ``_visible_children``, wrapping each run of orphaned cells or rows in an anonymous table."""
    orphans: list[Element | str] = []
    for child, display in _visible_children(parent):
        if display in _TABLE_INTERNAL_DISPLAYS or (orphans and _is_blank(child)):
            orphans.append(child)
            continue
        if orphans:
            yield _make_anonymous_box("table", orphans), "table"
            orphans = []
        yield child, display
    if orphans:
        yield _make_anonymous_box("table", orphans), "table"


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the width of a line in monospace columns."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )


class _InheritedStyle(NamedTuple):
    """Style properties that an element inherits from its ancestors."""

    visible: bool = True
    white_space: str = "normal"
    list_style: str = "disc"

    def within(self, element: Element) -> _InheritedStyle:
        style = element.style
        visible = {"hidden": False, "collapse": False, "visible": True}.get(
            style.get("visibility"), self.visible
        )
        white_space = "pre" if element.tag in _PREFORMATTED_TAGS else self.white_space
        return _InheritedStyle(
            visible,
            style.get("white-space", white_space),
            list_style(element) or self.list_style,
        )


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _layout_row_group(
    group: Element, inherited: _InheritedStyle, rows: list[list[_Cell]]
) -> _Steps:
    """Append the rendered cells of each row in the group to ``rows``, accounting for rowspan and colspan."""
    group_rows = _normalize_table_children(group, ["table-row"], "table-row")
    spans_by_column = {}
    for row_idx, row in enumerate(group_rows):
        cells = []
        column = 0
        row_style = inherited.within(row)
        for cell in _normalize_table_children(row, ["table-cell"], "table-cell"):
            while (span_above := spans_by_column.get(column)) and span_above[
                0
            ] > row_idx:
                column += span_above[1]
            colspan = min(
                max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_COLSPAN
            )
            flow = _FlowLayout()
            spans_by_column[column] = (
                row_idx + (_parse_int_attribute(cell, "rowspan", 1) or len(group_rows)),
                colspan,
            )
            yield flow.lay_out(cell, row_style.within(cell))
            cells += [_Cell(column, colspan, flow.lines)] if flow.lines else []
            column += colspan
        rows.append(cells)


def _format_table_lines(rows: list[list[_Cell]]) -> list[str]:
    """Format a table as lines of text with left-aligned columns. Empty columns are dropped."""
    widths = dict.fromkeys(sorted({cell.column for cells in rows for cell in cells}), 0)
    lines = []
    if len(widths) == 1:
        return list(chain.from_iterable(cell.lines for cells in rows for cell in cells))
    for cell in sorted(
        (cell for cells in rows for cell in cells), key=lambda cell: cell.span
    ):
        spanned = [
            column
            for column in range(cell.column, cell.column + cell.span)
            if column in widths
        ]
        required_width = max(map(_display_width, cell.lines)) + len(_COLUMN_GAP)
        widths[spanned[-1]] += max(
            0, required_width - sum(widths[column] for column in spanned)
        )
    column_offsets = dict(zip(widths, accumulate(widths.values(), initial=0)))
    for cells in rows:
        for line_idx in count():
            if not (cells := [cell for cell in cells if line_idx < len(cell.lines)]):
                break
            parts, line_width = [], 0
            for cell in cells:
                parts.append(
                    " " * (column_offsets[cell.column] - line_width)
                    + cell.lines[line_idx]
                    + _COLUMN_GAP
                )
                line_width += _display_width(parts[-1])
            lines.append("".join(parts).rstrip(" "))
    return lines


class _FlowLayout:
    """Renders an element's content into ``lines``."""

    def __init__(self):
        self.lines: list[str] = []
        self._line: list[str] = []
        self._space = self._margin = False
        # Indent width of the enclosing blocks, and pending indents and list markers for blocks with no output yet.
        self._indent, self._prefixes = 0, []
        # One [next number, step] counter per enclosing list.
        self._counters: list[list[int]] = []

    def lay_out(self, root: Element, inherited: _InheritedStyle) -> _Steps:
        yield self._content(root, inherited)
        self._break()
        while self.lines and not self.lines[-1]:
            self.lines.pop()

    def _write(self, text: str) -> None:
        if not self._line:
            self.lines += [""] if self._margin and self.lines and self.lines[-1] else []
            self._line = [
                " " * min(self._indent, _MAX_LINE_WIDTH),
                "".join(self._prefixes),
            ]
            self._indent, self._prefixes = self._indent + len(self._line[1]), []
        elif self._space:
            self._line.append(" ")
        self._line.append(text)
        self._space = self._margin = False

    def _break(self, margin: bool = False, even_if_empty: bool = False) -> None:
        line = "".join(self._line).replace("\xa0", " ").rstrip()
        if line or (self.lines and (even_if_empty or (self._line and self.lines[-1]))):
            self.lines.append(line)
        self._line, self._margin = [], self._margin or margin

    def _text(self, text: str, white_space: str) -> None:
        preserve_spaces = white_space in ("pre", "pre-wrap", "break-spaces")
        for line_idx, line in enumerate(
            text.split("\n") if preserve_spaces or white_space == "pre-line" else [text]
        ):
            if line_idx:
                self._break(even_if_empty=True)
            line = line if preserve_spaces else _COLLAPSIBLE_WHITESPACE.sub(" ", line)
            content = line if preserve_spaces else line.strip(" ")
            self._space |= line[:1] != content[:1]
            if content:
                self._write(content)
                self._space = line[-1] != content[-1]

    def _content(self, parent: Element, inherited: _InheritedStyle) -> _Steps:
        if parent.tag in LIST_TAGS:
            is_reversed = "reversed" in parent.attributes
            default_start = (
                sum(_has_tag(child, "li") for child, _ in _visible_children(parent))
                if is_reversed
                else 1
            )
            self._counters.append(
                [
                    _parse_int_attribute(parent, "start", default_start),
                    -1 if is_reversed else 1,
                ]
            )
        if parent.tag == "input" and inherited.visible:
            if parent.attributes.get("type", "").lower() not in (
                "checkbox",
                "hidden",
                "password",
                "radio",
            ):
                self._text(f" {parent.attributes.get('value', '')} ", "normal")
        for child_idx, (child, display) in enumerate(_flow_children(parent)):
            if isinstance(child, str):
                strip_leading_newline = (
                    not child_idx and parent.tag in _PREFORMATTED_TAGS
                )
                if inherited.visible:
                    self._text(
                        child.removeprefix("\n") if strip_leading_newline else child,
                        inherited.white_space,
                    )
            elif child.tag == "br":
                self._break(even_if_empty=True)
            elif (
                display.startswith(("inline", "contents")) and display != "inline-table"
            ):
                yield self._content(child, inherited.within(child))
            else:
                yield from self._block(
                    child, inherited.within(child), is_table=display.endswith("table")
                )
        if parent.tag in LIST_TAGS:
            self._counters.pop()

    def _block(
        self, element: Element, inherited: _InheritedStyle, is_table: bool
    ) -> _Steps:
        margin = element.tag in _MARGIN_TAGS and not (
            element.tag in LIST_TAGS and self._counters
        )
        prefix = (
            self._marker(element, inherited)
            if element.tag == "li"
            else _INDENTS.get(element.tag, "")
        )
        self._break(margin)
        self._prefixes.append(prefix)
        yield (self._table if is_table else self._content)(element, inherited)
        self._break(margin)
        if self._prefixes:
            self._prefixes.pop()
        else:
            self._indent -= len(prefix)

    def _marker(self, item: Element, inherited: _InheritedStyle) -> str:
        counter = self._counters[-1] if self._counters else [1, 1]
        number = _parse_int_attribute(item, "value", counter[0])
        counter[0] = number + counter[1]
        return format_list_marker(inherited.list_style, number)

    def _table(self, table: Element, inherited: _InheritedStyle) -> _Steps:
        sections = _normalize_table_children(
            table, _TABLE_SECTION_DISPLAYS, "table-row-group"
        )
        rows = []
        for section in sorted(
            sections,
            key=lambda section: _TABLE_SECTION_DISPLAYS.index(
                _resolve_display(section)
            ),
        ):
            if _resolve_display(section) == "table-caption":
                yield self._block(section, inherited.within(section), is_table=False)
            else:
                yield _layout_row_group(section, inherited.within(section), rows)
        if lines := _format_table_lines(rows):
            self._write(lines[0])
            self._break()
            indent = " " * min(self._indent, _MAX_LINE_WIDTH)
            self.lines += (
                [line and indent + line for line in lines[1:]] if indent else lines[1:]
            )


def render(html: str) -> tuple[str | None, str]:
    """Return a page's title (``None`` if missing) and its visible text."""
    page, flow = Page(html), _FlowLayout()
    apply_styles(page)
    if _resolve_display(page.body) != "none":
        _run_trampoline(flow.lay_out(page.body, _InheritedStyle().within(page.body)))
    return page.title, "\n".join(flow.lines)


def extract_text(pages: DataFrame, carry: Sequence[str] = ("page_id",)) -> DataFrame:
    """Extract the title and all visible text from ``html`` in a single scan, passing through the ``carry`` columns.

    Boilerplate is not removed. Scripts, styles and comments are dropped, as is content hidden by a ``hidden``
    attribute, an inline style, an embedded stylesheet, or a closed dialog or details element. External stylesheets
    aren't fetched. Blocks start on new lines and paragraphs are separated by a blank line. List items are indented
    and prefixed with the marker for their list style, and table cells are padded into columns.

    Accepts any string, including malformed or deeply nested HTML. Null or empty HTML gives an empty text and a null
    title. Duplicate rows and rows with null IDs are preserved, and an empty DataFrame produces empty output.
    """

    def extract_batch(batch: Ragged) -> Columns:
        titles, texts = zip(*map(render, batch.to_strings()))
        return {"title": titles, "text": texts}

    return map_texts(
        pages, extract_batch, "title string, text string", carry, column="html"
    )
