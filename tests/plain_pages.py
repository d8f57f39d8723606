"""Reference table extraction using the standard library's HTML parser. Shares no logic with the Spark code."""

import itertools
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

from tests.tables import read_rows

COLUMN_TYPES = ("string", "bigint", "double", "boolean")

# Cell values that are treated as null.
NULL_VALUES = {
    *(
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
    ),
    *("<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"),
}
LABEL_PATTERN = re.compile(r"(Name|Title|Type|Description|Is\s+Searchable)\s+")
_NUMBER_PATTERN = re.compile(r"[+-]?([0-9][0-9,]*\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_CELLS = {"td", "th"}
_SECTIONS = {"thead", "tbody", "tfoot", "caption"}


@dataclass
class _Element:
    tag: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)

    def is_shown(self) -> bool:
        style = self.attributes.get("style") or ""
        return self.tag not in (
            "style",
            "script",
        ) and "display:none" not in style.replace(" ", "")

    def parts(self, *tags: str) -> list["_Element"]:
        return [
            child
            for child in self.children
            if getattr(child, "tag", None) in tags and child.is_shown()
        ]

    def text(self) -> str:
        inner_text = "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )
        return ("\n" if self.tag == "br" else inner_text) if self.is_shown() else ""


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open, self.tables = [_Element("page")], []

    def handle_starttag(self, tag, attributes):
        for tag_group in (_CELLS, _CELLS | {"tr"}, _CELLS | {"tr"} | _SECTIONS):
            if tag in tag_group:
                for unclosed_tag in tag_group:
                    self.handle_endtag(unclosed_tag)
                break
        element = _Element(tag, dict(attributes))
        self.open[-1].children.append(element)
        if tag == "table":
            self.tables.append(element)
        if tag not in ("br", "img", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        for depth in reversed(range(len(self.open))):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return
            if self.open[depth].tag == "table":
                return

    def handle_data(self, text):
        self.open[-1].children.append(text)


@dataclass
class Table:
    header: list[list[str]]
    data: list[list[str]]

    def names(self) -> list[str]:
        column_names = []
        for index in range(len((self.header + self.data)[0])):
            suffixes = [
                f"_level_{level}" if len(self.header) > 1 else ""
                for level in range(len(self.header))
            ]
            levels = [
                row[index] or f"Unnamed: {index}{suffix}"
                for row, suffix in zip(self.header, suffixes)
            ]
            column_names.append("_".join(levels) or str(index))
        for index, name in enumerate(column_names):
            if name in column_names[:index]:
                column_names[index] = next(
                    f"{name}.{n}"
                    for n in itertools.count(1)
                    if f"{name}.{n}" not in column_names
                )
        return column_names

    def columns(self) -> list[list[str]]:
        return [[row[index] for row in self.data] for index in range(len(self.names()))]

    def types(self) -> list[str]:
        return [_infer_column_type(cells) for cells in self.columns()]


def read_page_tables(data_dir: str) -> dict[str, Table | None]:
    """Map each page's source to its first table, or to None if it has no table."""
    pages = [
        page
        for page in read_rows(data_dir, "html_pages")
        if re.fullmatch(r"[^/]*\.html", page["source"])
    ]
    return {page["source"]: parse_first_table(page["html"]) for page in pages}


def parse_first_table(html: str) -> Table | None:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    for table in filter(_Element.is_shown, builder.tables):
        header, footer = (
            [row for part in table.parts(tag) for row in part.parts("tr")]
            for tag in ("thead", "tfoot")
        )
        body_parts = table.parts("tbody", "tr")
        body = [
            row
            for part in body_parts
            for row in ([part] if part.tag == "tr" else part.parts("tr"))
        ]
        if not header:
            header = list(itertools.takewhile(lambda row: not row.parts("td"), body))
            body = body[len(header) :]
        sections = [
            (_expand_cell_spans(rows), len(rows)) for rows in (header, body + footer)
        ]
        if any(text for cells, _ in sections for text in cells.values()):
            width = 1 + max(column for cells, _ in sections for _, column in cells)
            return Table(
                *(_build_grid(cells, height, width) for cells, height in sections)
            )
    return None


def strip_label(cell: str) -> str:
    match = LABEL_PATTERN.match(cell)
    return cell[match.end() :].strip() if match else cell


def cast_cell(cell: str, column_type: str):
    if cell in NULL_VALUES:
        return None
    text = (
        cell.replace(",", "") if _NUMBER_PATTERN.fullmatch(cell) else strip_label(cell)
    )
    converters = {
        "string": str,
        "bigint": int,
        "double": float,
        "boolean": lambda value: value.lower() == "true",
    }
    return converters[column_type](text)


def _build_grid(
    cells: dict[tuple[int, int], str], height: int, width: int
) -> list[list[str]]:
    return [
        [cells.get((row, column), "") for column in range(width)]
        for row in range(height)
    ]


def _expand_cell_spans(rows: list[_Element]) -> dict[tuple[int, int], str]:
    cells = {}
    for row_index, row in enumerate(rows):
        for cell in row.parts(*_CELLS):
            col_index = next(
                column
                for column in itertools.count()
                if (row_index, column) not in cells
            )
            row_offsets, col_offsets = (
                range(int(cell.attributes.get(span, 1)))
                for span in ("rowspan", "colspan")
            )
            text = re.sub(r"[\r\n]+|\s{2,}", " ", cell.text().strip())
            for row_offset, col_offset in itertools.product(row_offsets, col_offsets):
                cells.setdefault((row_index + row_offset, col_index + col_offset), text)
    return cells


def _is_bigint(cell: str) -> bool:
    return (
        bool(re.fullmatch(r"[+-]?[0-9][0-9,]*", cell))
        and -(2**63) <= int(cell.replace(",", "")) < 2**63
    )


def _infer_column_type(cells: list[str]) -> str:
    non_null_cells = [cell for cell in cells if cell not in NULL_VALUES]
    if not cells:
        return "string"
    if all(map(_is_bigint, cells)):
        return "bigint"
    if all(map(_NUMBER_PATTERN.fullmatch, non_null_cells)):
        return "double"
    return (
        "boolean"
        if set(non_null_cells) <= {"True", "TRUE", "true", "False", "FALSE", "false"}
        else "string"
    )
