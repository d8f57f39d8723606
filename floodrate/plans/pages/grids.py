"""Compute the grid positions of the table cells parsed by ``markup``.

A few bytes of span attributes can describe an enormous grid, so the grid is never materialized here. Each cell is
represented as a *box*: its ``top`` row, its number of ``rows``, its ``text``, and the column range from ``left`` to
``right`` (exclusive). Row indices start at the first header row. Adjacent columns with no cell boundary between them
are identical and form a *band*.
"""

import itertools
import re
from collections.abc import Iterator

# A cell's tag, text fragments and attributes.
Cell = tuple[str, list[str], dict[str, str]]
Box = tuple[int, int, str, int, int]

BOXES_TYPE = (
    "array<struct<top: int, rows: int, text: string, left: bigint, right: bigint>>"
)
LAYOUT_FIELDS = f"""header_rows: int, data_rows: int, width: bigint, wide_boxes: {BOXES_TYPE},
    bands: array<struct<left: bigint, right: bigint, boxes: {BOXES_TYPE}>>"""

_WHITESPACE_PATTERN = re.compile(r"[\r\n]+|\s{2,}")
_COLUMN_INDEX_LIMIT = 2**31


def compute_table_layout(
    header: list[list[Cell]],
    body: list[list[Cell]],
    footer: list[list[Cell]],
    repairs: set[str],
) -> dict | None:
    """Return a table's ``LAYOUT_FIELDS``, or None if it has no text. Any repairs applied are added to ``repairs``.

    Each box is listed once: in its band, or in ``wide_boxes`` if it spans several bands. If ``header`` is empty, the
    leading body rows without a ``td`` cell are used as the header.
    """
    if not header:
        header_row_count = next(
            (
                index
                for index, row in enumerate(body)
                if any(tag == "td" for tag, _, _ in row)
            ),
            len(body),
        )
        header, body = body[:header_row_count], body[header_row_count:]
    data_rows = body + footer
    boxes = sorted(
        [
            *_resolve_cell_spans(header, 0, repairs),
            *_resolve_cell_spans(data_rows, len(header), repairs),
        ]
    )
    if not any(text for _, _, text, _, _ in boxes):
        return None

    boundaries = sorted({boundary for box in boxes for boundary in box[3:]})
    bands = {column_range: [] for column_range in itertools.pairwise(boundaries)}
    wide_boxes = []
    for box in boxes:
        bands.get(box[3:], wide_boxes).append(box)
    if (
        sum(rowspan * (right - left) for _, rowspan, _, left, right in boxes)
        < (len(header) + len(data_rows)) * boundaries[-1]
    ):
        repairs.add("short_rows")
    shape = {
        "header_rows": len(header),
        "data_rows": len(data_rows),
        "width": boundaries[-1],
    }
    return shape | {
        "wide_boxes": wide_boxes,
        "bands": [
            (*column_range, band_boxes) for column_range, band_boxes in bands.items()
        ],
    }


def _resolve_cell_spans(
    rows: list[list[Cell]], first_row: int, repairs: set[str]
) -> Iterator[Box]:
    """Yield the boxes for each cell. Where spans overlap, the earlier cell wins and the later one gets the remainder."""
    end_row, occupied = first_row + len(rows), []
    for top, row in enumerate(rows, start=first_row):
        # Column ranges, as (left, right, first free row), still occupied by rowspans from earlier rows.
        pending, occupied, left = (
            [span for span in reversed(occupied) if span[2] > top],
            [],
            0,
        )
        for _, fragments, attributes in row:
            while pending and pending[-1][0] == left:
                occupied.append(pending.pop())
                left = occupied[-1][1]
            rowspan, colspan = (
                _spans(attributes, end_row - top) if attributes else (1, 1)
            )
            text = _normalize_cell_text(fragments)
            bottom = top + rowspan
            right = left + colspan
            while left < right:
                span_left, span_right, first_free_row = (
                    pending.pop() if pending else (right, right, top)
                )
                if span_left == left:
                    repairs.add("overlapping_spans")
                box_right, box_top = (
                    (min(span_right, right), first_free_row)
                    if span_left == left
                    else (min(span_left, right), top)
                )
                if box_right < span_right:
                    pending.append(
                        (max(span_left, box_right), span_right, first_free_row)
                    )
                if box_top < bottom:
                    yield box_top, bottom - box_top, text, left, box_right
                occupied.append((left, box_right, max(box_top, bottom)))
                left = box_right
        occupied += reversed(pending)


def _normalize_cell_text(fragments: list[str]) -> str:
    text = "".join(fragments).strip()
    return (
        text
        if text.isprintable() and "  " not in text
        else _WHITESPACE_PATTERN.sub(" ", text)
    )


def _spans(attributes: dict[str, str], remaining_rows: int) -> tuple[int, int]:
    """Parse (rowspan, colspan). A value that is not a positive number, or an out-of-range colspan, defaults to 1."""
    matches = (
        re.match(r"\s*\+?([0-9]+)", attributes.get(name, ""))
        for name in ("rowspan", "colspan")
    )
    rowspan, colspan = (max(float(match[1]), 1) if match else 1 for match in matches)
    return int(min(rowspan, remaining_rows)), int(
        colspan if colspan < _COLUMN_INDEX_LIMIT else 1
    )
