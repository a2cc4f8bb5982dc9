"""Extract the visible text of web pages using the layout of a text-mode browser."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import zip_longest

from pyspark.sql import DataFrame

from footfall.llm.html_styles import Style, Styles
from footfall.llm.html_tree import (
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    descendants,
    parse,
    tags,
)
from footfall.llm.runtime import map_texts

# Elements that have a blank line above and below.
SPACED = HEADINGS | LISTS | tags("blockquote dl figure hr p pre table")
INDENTED = tags("blockquote dd")
BULLET, INDENT, COLUMN_GAP = "* ", "  ", "  "

# Maximum padding for indentation and alignment. Without a limit, a small page could produce gigabytes of output.
PAGE_WIDTH = 2000

# The HTML standard clamps colspan to this value.
_MAX_COLSPAN = 1000

_BLANKS = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")

# A layout task yields a subtask for each child element. Each subtask runs to completion before its parent resumes.
type _Work = Iterator[_Work]


def extract_text(pages: DataFrame, page_width: int | None = PAGE_WIDTH) -> DataFrame:
    """Add the ``title`` and all visible ``text`` of each page's ``html``, including navigation and footers.

    Paragraphs and headings are separated by blank lines, list items get markers and indentation, and table cells
    are aligned in columns. ``page_width`` limits padding but never truncates text; ``None`` removes the limit.
    Malformed markup is repaired rather than rejected, and there is no limit on page length or nesting depth.

    Null HTML produces null text, a page with no visible content produces empty text, and a missing title is null.
    Rows are processed independently, so duplicates and empty inputs need no special handling. Existing ``title``
    and ``text`` columns are overwritten.
    """
    return map_texts(
        pages,
        "html",
        "title string, text string",
        lambda html: render(html, page_width),
    )


def render(
    html: str | None, page_width: int | None = PAGE_WIDTH
) -> tuple[str | None, str | None]:
    """Return the title and visible text of a single page."""
    if html is None:
        return None, None
    root = parse(html)
    styles = Styles(
        element
        for element in descendants(root, tags("template"))
        if element.tag == "style"
    )
    layout = _Layout(styles, page_width)
    # Use an explicit stack so that deeply nested pages do not hit the recursion limit.
    stack = [layout.contents(Element("", children=[root]), Style({}))]
    while stack:
        if (task := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(task)
    titles = (
        element
        for element in descendants(root, tags("svg template"))
        if element.tag == "title"
    )
    return next(
        (" ".join("".join(title.children).split()) for title in titles), None
    ), "\n".join(layout.page.finish())


class _TextBuffer:
    """Line buffer that defers line breaks and spaces until text follows, so that consecutive ones collapse."""

    def __init__(self, width: int | None):
        self.width = width
        self.lines: list[list[str]] = []
        self._breaks, self._space = 1, False
        # The indentation of each open block, and the line prefixes that have not been written yet.
        self._indents, self._markers = [0], []

    def indent(self, prefix: str) -> None:
        self._indents.append(self._indents[-1] + len(prefix))
        self._markers.append(prefix)

    def dedent(self) -> None:
        self._indents.pop()
        del self._markers[-1:]

    def padding(self, columns: int) -> int:
        return columns if self.width is None else min(columns, self.width)

    def block(self, num_breaks: int) -> None:
        self._breaks = max(self._breaks, num_breaks)

    def line_break(self) -> None:
        self._breaks += 1

    def write(self, text: str, white_space: str = "normal") -> None:
        preserve_spaces = white_space in ("pre", "pre-wrap", "break-spaces")
        lines = (
            text.split("\n") if preserve_spaces or white_space == "pre-line" else [text]
        )
        for line_no, line in enumerate(lines):
            self._breaks += line_no > 0
            if preserve_spaces:
                self._append(line)
            else:
                line = _BLANKS.sub(" ", line)
                self._space |= line.startswith(" ")
                self._append(line.strip(" "))
                self._space |= line.endswith(" ")

    def paste(self, lines: list[str]) -> None:
        """Append pre-rendered lines as a single string, so that nested tables do not reprocess each line."""
        self.block(1)
        self._append(
            ("\n" + " " * self.padding(self._indents[-1])).join(filter(None, lines))
        )

    def finish(self) -> list[str]:
        text = "\n".join(
            "".join(parts).replace("\xa0", " ").rstrip(" ") for parts in self.lines
        ).strip("\n")
        return text.split("\n") if text else []

    def _append(self, text: str) -> None:
        if not text:
            return
        if self._breaks:
            margin = " " * self.padding(self._indents[-1 - len(self._markers)])
            self.lines += [[] for _ in range(self._breaks - 1)] + [
                [margin, *self._markers]
            ]
            # A list item's marker is only written on its first line.
            self._markers = []
        elif self._space:
            self.lines[-1].append(" ")
        self.lines[-1].append(text)
        self._breaks, self._space = 0, False


class _Layout:
    def __init__(self, styles: Styles, page_width: int | None):
        self.styles = styles
        self.page = _TextBuffer(page_width)
        # The next item number for each open list, or None for an unordered list.
        self._numbers: list[int | None] = []

    def contents(self, element: Element, style: Style) -> _Work:
        for child, child_style in self._displayed(element, style):
            if task := self._node(child, child_style):
                yield task

    def _displayed(
        self, element: Element, style: Style
    ) -> Iterator[tuple[Element | str, Style]]:
        collapsed = element.tag == "details" and "open" not in element.attributes
        for child in element.children:
            if isinstance(child, str):
                if not collapsed and style.properties.get("visibility") not in (
                    "hidden",
                    "collapse",
                ):
                    yield child, style
            elif not collapsed or child.tag == "summary":
                if (child_style := self.styles.of(child, style)).properties[
                    "display"
                ] != "none":
                    yield child, child_style

    def _node(self, node: Element | str, style: Style) -> _Work | None:
        if isinstance(node, str):
            return self.page.write(node, style.properties.get("white-space", "normal"))
        if node.tag == "br":
            return self.page.line_break()
        if node.tag in ("button", "option"):
            return self._set_apart(node, style)
        if (
            style.properties["display"].startswith(("inline", "contents"))
            and node.tag != "table"
        ):
            return self.contents(node, style)
        return self._block(node, style)

    def _set_apart(self, element: Element, style: Style) -> _Work:
        self.page.write(" ")
        yield self.contents(element, style)
        self.page.write(" ")

    def _block(self, element: Element, style: Style) -> _Work:
        tag = element.tag
        num_breaks = 2 if tag in SPACED and not (tag in LISTS and self._numbers) else 1
        self.page.block(num_breaks)
        self.page.indent(
            self._marker(element) if tag == "li" else INDENT if tag in INDENTED else ""
        )
        if tag == "table":
            yield self._table(element, style)
        elif tag in LISTS:
            self._numbers.append(
                _get_int_attribute(element, "start", 1) if tag == "ol" else None
            )
            yield self.contents(element, style)
            self._numbers.pop()
        else:
            yield self.contents(element, style)
        self.page.dedent()
        self.page.block(num_breaks)

    def _marker(self, item: Element) -> str:
        if not self._numbers or self._numbers[-1] is None:
            return BULLET
        number = _get_int_attribute(item, "value", self._numbers[-1])
        self._numbers[-1] = number + 1
        return f"{number}. "

    def _table(self, table: Element, style: Style) -> _Work:
        rows: list[dict[int, list[str]]] = []
        column_widths, rowspan_ends = Counter(), Counter()
        yield self._gather(table, style, {"tr"}, row_elements := [])
        for row_index, (row, row_style) in enumerate(row_elements):
            rows.append({})
            column = 0
            yield self._gather(row, row_style, CELLS, cells := [])
            for cell, cell_style in cells:
                while rowspan_ends[column] > row_index:
                    column += 1
                cell_layout = _Layout(self.styles, self.page.width)
                yield cell_layout.contents(cell, cell_style)
                rows[-1][column] = lines = cell_layout.page.finish()
                colspan = max(
                    min(_get_int_attribute(cell, "colspan", 1), _MAX_COLSPAN), 1
                )
                if colspan == 1:
                    column_widths[column] = max(
                        [column_widths[column], *map(len, lines)]
                    )
                if (rowspan := _get_int_attribute(cell, "rowspan", 1)) > 1:
                    for spanned_column in range(
                        column, self.page.padding(column + colspan)
                    ):
                        rowspan_ends[spanned_column] = row_index + rowspan
                column += colspan
        column_offsets, offset = {}, 0
        for column in sorted({column for cells in rows for column in cells}):
            column_offsets[column] = self.page.padding(offset)
            offset += column_widths[column] and column_widths[column] + len(COLUMN_GAP)
        for cells in rows:
            self.page.paste(_render_table_row(cells, column_offsets))

    def _gather(
        self,
        parent: Element,
        style: Style,
        target_tags,
        matches: list[tuple[Element, Style]],
    ) -> _Work:
        """Collect a table's rows or a row's cells. Other content, such as a caption, is rendered above the table."""
        for child, child_style in self._displayed(parent, style):
            if isinstance(child, Element) and child.tag in target_tags:
                matches.append((child, child_style))
            elif isinstance(child, Element) and (
                child.tag in ROW_GROUPS or child.tag == "form"
            ):
                yield self._gather(child, child_style, target_tags, matches)
            elif task := self._node(child, child_style):
                yield task


def _render_table_row(
    cells: dict[int, list[str]], column_offsets: dict[int, int]
) -> list[str]:
    """Render a table row as lines of text, aligning each cell to its column offset."""
    non_empty_cells = {column: lines for column, lines in cells.items() if lines}
    if [column_offsets[column] for column in non_empty_cells] == [0]:
        return non_empty_cells.popitem()[1]
    row_lines = []
    for texts in zip_longest(*non_empty_cells.values()):
        line = ""
        for column, text in zip(non_empty_cells, texts, strict=True):
            if text:
                line = (line and line + COLUMN_GAP).ljust(column_offsets[column]) + text
        row_lines.append(line)
    return row_lines


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*([+-]?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
