"""Detect and redact personal data (PII) using only SQL functions, without a shuffle.

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checks confirm them, and context words
adjust their scores. Matches of each kind are leftmost and non-overlapping, and substrings of a rejected match are not
retried. Offsets are 0-based code point positions, and ends are exclusive.

Rows are processed independently, so null and duplicate ids pass through and empty input returns no rows. A null or
empty text has no spans. Runtime grows with the text length, and as m log m for m matches.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    format_string,
    greatest,
    least,
    left,
    length,
    lit,
    log2,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from floodrate.functions.arrays import let
from floodrate.llm.corpus import select_texts, sanitized_text
from floodrate.llm.recognizers import NEGATIVE_CUES, RECOGNIZERS, Recognizer

MIN_SCORE = 0.5
CUE_WEIGHT = 0.3
CONTEXT_CHARS = 40

# Matches are delimited by a control character. Existing occurrences are replaced with a substitute during the search.
_MARK, _STAND_IN = "\x01", "\x02"
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_personal_data(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return each document's ``doc_id`` and the ``spans`` found by ``detect_spans``."""
    return select_texts(docs).select(
        "doc_id", detect_spans(col("text"), min_score, recognizers).alias("spans")
    )


def redact(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans share one placeholder.

    Texts without spans (including nulls) and all other columns are left unchanged.
    """

    def redact_text(spans: Column) -> Column:
        return when(size(spans) > 0, _replace_spans(sanitized_text(), spans)).otherwise(
            col("text")
        )

    return docs.withColumn(
        "text", let(detect_spans(sanitized_text(), min_score, recognizers), redact_text)
    )


def detect_spans(
    text: Column,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return an array of (``kind``, ``start``, ``end``, ``score``) structs, sorted by start and then longest first.

    Valid matches from recognizers marked ``certain`` are always included. Other matches must reach ``min_score`` and
    are dropped if they are contained in another span.
    """

    def dispatch(match: Column, build_expr: Callable[[Recognizer], Column]) -> Column:
        return coalesce(
            *(
                when(match["number"] == i, build_expr(recognizer))
                for i, recognizer in enumerate(recognizers)
            )
        )

    def is_valid_match(match: Column) -> Column:
        return dispatch(match, lambda recognizer: recognizer.is_valid(match["value"]))

    def score_match(match: Column) -> Column:
        score = dispatch(
            match,
            lambda recognizer: recognizer.score
            + CUE_WEIGHT * _contains_cue(match["context"], recognizer.cues),
        )
        score -= CUE_WEIGHT * _contains_cue(match["context"], NEGATIVE_CUES)
        return struct(
            match["start"].alias("start"),
            (-length(match["value"])).alias("shortness"),
            match["number"].alias("number"),
            (match["start"] + length(match["value"])).alias("end"),
            F.round(greatest(least(score, lit(1.0)), lit(0.0)), 6).alias("score"),
            lit([recognizer.certain for recognizer in recognizers])[
                match["number"]
            ].alias("certain"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
            )

        return let(_preceding_max_ends(spans), filter_spans)

    def to_output_struct(span: Column) -> Column:
        kind = lit([recognizer.kind for recognizer in recognizers])[span["number"]]
        return struct(
            kind.alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "score")),
        )

    spans = transform(
        F.filter(
            _find_matches(text, [recognizer.pattern for recognizer in recognizers]),
            is_valid_match,
        ),
        score_match,
    )
    accepted_spans = F.filter(
        spans, lambda span: span["certain"] | (span["score"] >= min_score)
    )
    return transform(
        let(sort_array(accepted_spans), drop_nested_spans), to_output_struct
    )


def _find_matches(text: Column, patterns: Sequence[str]) -> Column:
    """Return all matches as structs of ``number`` (the pattern index), ``start``, ``value`` and ``context``.

    Spark does not return match offsets, so they are computed by splitting the text into alternating gaps and matches
    and taking the cumulative sum of their lengths.
    """

    def split_on_matches(clean_text: Column) -> Column:
        return array(
            *(
                split(regexp_replace(clean_text, pattern, f"{_MARK}$0{_MARK}"), _MARK)
                for pattern in patterns
            )
        )

    def locate_matches(parts: Column, pattern_idx: Column) -> Column:
        def build_match(ends: Column, i: Column) -> Column:
            context = right(parts[i - 1], lit(CONTEXT_CHARS)), left(
                parts[i + 1], lit(CONTEXT_CHARS)
            )
            return struct(
                pattern_idx.alias("number"),
                ends[i - 1].alias("start"),
                parts[i].alias("value"),
                concat_ws(" ", *context).alias("context"),
            )

        match_idx = sequence(lit(1), size(parts) - 1, lit(2))
        ends = _prefix_scan(
            transform(parts, lambda part: length(part)), lambda acc, x: acc + x
        )
        return when(
            size(parts) > 1,
            let(
                ends, lambda ends: transform(match_idx, lambda i: build_match(ends, i))
            ),
        )

    matches_by_pattern = transform(
        let(replace(text, lit(_MARK), lit(_STAND_IN)), split_on_matches), locate_matches
    )
    return flatten(F.filter(matches_by_pattern, lambda matches: matches.isNotNull()))


def _contains_cue(context: Column, cues: Sequence[str]) -> Column:
    pattern = rf"(?iU)\b(?:{'|'.join(map(re.escape, cues))})\b"
    return context.rlike(pattern).cast("int") if cues else lit(0)


def _preceding_max_ends(spans: Column) -> Column:
    """Return an array whose element i is the maximum end offset of the first i spans."""
    return _prefix_scan(concat(array(lit(0)), spans["end"]), greatest)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by recursive doubling. Appending to an array would take quadratic time."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(items) + 1).cast("int")), items, scan_step
        )

    return let(values, scan)


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans`` in ``text`` with placeholders.

    Slices are taken from fixed-width UTF-32 bytes, because each string slice would have to scan from the start.
    """

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(_BYTE_ORDER_MARK),
                    utf32.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return let(
        encode(text, "UTF-32"),
        lambda utf32: let(
            _preceding_max_ends(spans), lambda max_ends: rebuild_text(utf32, max_ends)
        ),
    )
