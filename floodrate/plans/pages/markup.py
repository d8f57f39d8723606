"""Parse tables and cells from HTML. This is the only table extraction step that runs in Python.

Nesting and spans require a sequential pass over the tags. Span expansion, column naming, type inference and cleaning
are Spark expressions.
"""

from collections import Counter
from contextlib import suppress
from html.parser import HTMLParser

from floodrate.plans.pages.grids import Cell, compute_table_layout

# Nesting level of each element within a table. All other elements are treated as inline cell content.
_TABLE, _SECTION, _ROW, _CELL, _INLINE = range(5)
_TAG_LEVELS = dict.fromkeys(("caption", "thead", "tbody", "tfoot"), _SECTION) | {
    "tr": _ROW,
    "td": _CELL,
    "th": _CELL,
}

# Elements that have no end tag, as defined by the HTML standard.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_RAW_TEXT_TAGS = {"script", "style"}


def tables_in(html: str, lenient: bool = False) -> list[dict]:
    """Return the first visible top-level table that has text, if any, in the ``grids.compute_table_layout`` format.

    Nested tables are flattened into the text of their parent cell. If ``lenient``, all tables, including nested ones,
    are returned in closing order, and rows outside any table implicitly open one. Each result also includes its
    nesting ``depth`` and the ``repairs`` applied.
    """
    parser = _TableFinder(lenient)
    with suppress(_StopParsing):
        parser.feed(html)
        parser.close()
    return parser.tables


class _StopParsing(Exception):
    """Raised to stop parsing early when the rest of the page is not needed."""


class _TableFinder(HTMLParser):
    def __init__(self, lenient: bool):
        super().__init__()
        self.lenient = lenient
        self.tables = []
        self.nest = []
        self.in_code = False

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        attributes = {name: value or "" for name, value in reversed(attributes)}
        self.in_code = tag in _RAW_TEXT_TAGS
        if self.lenient and not self.nest and tag in _TAG_LEVELS:
            self.nest.append(_TableBuilder(False, "missing_table_tag"))
        if tag == "table":
            parent_hidden = bool(self.nest) and self.nest[-1].hidden_level is not None
            self.nest.append(_TableBuilder(parent_hidden or _is_hidden(attributes)))
        elif self.nest:
            self.nest[-1].start(tag, attributes)

    # In HTML, a self-closing slash does not close the element.
    handle_startendtag = handle_starttag

    def handle_endtag(self, tag: str) -> None:
        self.in_code = False
        if self.nest and tag == "table":
            self._finish_innermost()
        elif self.nest:
            self.nest[-1].end(tag)

    def handle_data(self, text: str) -> None:
        if self.nest and not self.in_code:
            self.nest[-1].write(text)

    def close(self) -> None:
        super().close()
        while self.nest:
            self.nest[-1].repairs.add("unclosed_or_misnested_tags")
            self._finish_innermost()

    def _finish_innermost(self) -> None:
        table = self.nest.pop()
        if self.nest:
            self.nest[-1].write("".join(table.text))
        if (self.lenient or not self.nest) and (
            layout := compute_table_layout(*table.sections.values(), table.repairs)
        ):
            self.tables.append(
                layout | {"depth": len(self.nest), "repairs": sorted(table.repairs)}
            )
            if not self.lenient:
                raise _StopParsing


class _TableBuilder:
    """Parser state for one table. A start or end tag closes any open elements at the same or a deeper level."""

    def __init__(self, hidden: bool, *repairs: str):
        self.sections: dict[str, list[list[Cell]]] = {
            "thead": [],
            "tbody": [],
            "tfoot": [],
        }
        self.section = "tbody"
        self.row = None
        self.cell = None
        self.inline_tags = []
        self.inline_counts = Counter()
        self.text, self.repairs = [], set(repairs)
        self.hidden_level = _TABLE if hidden else None

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        level = _TAG_LEVELS.get(tag, _INLINE + len(self.inline_tags))
        if level < _INLINE:
            self.close(level, expected=self.cell is None)
        elif tag in _VOID_TAGS:
            self.write("\n" if tag == "br" and not _is_hidden(attributes) else "")
            return
        else:
            self.inline_tags.append(tag)
            self.inline_counts[tag] += 1
        if self.hidden_level is not None:
            return
        if attributes and _is_hidden(attributes):
            self.hidden_level = level
        elif tag in self.sections:
            self.section = tag
        elif level in (_ROW, _CELL):
            if self.row is None:
                self.row = []
                self.sections[self.section].append(self.row)
            if level == _CELL:
                self.cell = []
                self.row.append((tag, self.cell, attributes))

    def end(self, tag: str) -> None:
        if tag in _TAG_LEVELS:
            self.close(
                _TAG_LEVELS[tag],
                expected=self.cell is None or _TAG_LEVELS[tag] == _CELL,
            )
        elif self.inline_counts[tag]:
            depth = next(
                depth
                for depth in reversed(range(len(self.inline_tags)))
                if self.inline_tags[depth] == tag
            )
            self.close(_INLINE + depth, expected=self.inline_tags[-1] == tag)

    def close(self, level: int, expected: bool) -> None:
        if not expected:
            self.repairs.add("unclosed_or_misnested_tags")
        if self.hidden_level is not None and self.hidden_level >= level:
            self.hidden_level = None
        while self.inline_tags and _INLINE + len(self.inline_tags) > level:
            self.inline_counts[self.inline_tags.pop()] -= 1
        if level <= _CELL:
            self.cell = None
            self.row = self.row if level > _ROW else None
            self.section = self.section if level > _SECTION else "tbody"

    def write(self, text: str) -> None:
        if self.hidden_level is None:
            self.text.append(text)
            if self.cell is not None:
                self.cell.append(text)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "display:none" in attributes.get("style", "").replace(" ", "")
