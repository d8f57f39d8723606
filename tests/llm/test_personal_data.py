"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from floodrate.llm import queries
from floodrate.llm.personal_data import find_personal_data, redact
from tests.compare import assert_rows, get_final_plan
from tests.llm.samples import EDGE_CASE_ROWS, read_columns, with_conflicting_columns

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.sub("[^0-9]", "", match)]
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def detect_pii(corpus, texts: list[str]) -> list[list[tuple]]:
    rows = sorted(find_personal_data(corpus(texts)).collect())
    return [
        [(kind, texts[doc_id][start:end], score) for kind, start, end, score in spans]
        for doc_id, spans in rows
    ]


def test_query_matches_reference_without_python_udfs_or_shuffle(spark, sample_dir):
    expected = []
    for doc_id, text in read_columns(sample_dir, "documents", "doc_id", "text"):
        spans = reference_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialised_spans.encode()).hexdigest())
        )
    report_df = queries.personal_data_spans(spark, sample_dir)
    assert_rows(report_df.drop("spans"), expected)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_final_plan(report_df))


def test_spans_match_reference_on_random_text(corpus):
    fragments = [*"a_.@+- ()0125\x01é😀\n", "b.c", "255", "256", "0001"]
    fragments += ["1.2.3.", "+49 30 ", "4111 1111 1111 1111", "x@y.z"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3_000)
    ] + ["a@b.c_d@e.f"]
    for row in find_personal_data(corpus(texts)).collect():
        actual = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind in PATTERNS
        ]
        assert sorted(actual) == sorted(reference_spans(texts[row.doc_id])), texts[
            row.doc_id
        ]


def test_matches_are_validated_by_checksum(corpus):
    cases = {
        "to GB82 WEST 1234 5698 7654 32.": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "to GB82 WEST 1234 5698 7654 33.": [],
        "4111111111111111": [("card", "4111111111111111", 0.7)],
        "4111111111111112": [],
        "4111-1111-1111-1111 12/30": [("adjoining_card", "4111-1111-1111-1111", 0.6)],
        "routing 123456780": [("routing_number", "123456780", 0.6)],
        "routing 123456789": [],
        "SSN 000-12-3456": [],
    }
    assert detect_pii(corpus, list(cases)) == list(cases.values())


def test_context_words_adjust_score(corpus):
    cases = {
        "123-45-6789": [],
        "My SSN is 123-45-6789": [("ssn", "123-45-6789", 0.7)],
        "SSN" + " far" * 20 + " 123-45-6789": [],
        "(202) 555-0143 (Téléphone)": [("local_phone", "(202) 555-0143", 0.7)],
        "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 0.9)],
        "amex 378282246310005": [("short_card", "378282246310005", 0.7)],
        "amex order 378282246310005": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.3)],
    }
    assert detect_pii(corpus, list(cases)) == list(cases.values())


def test_redaction_only_replaces_detected_spans(corpus):
    cases = {
        "😀 a@b.example\ufeff and 10.0.0.1\x01": "😀 [EMAIL]\ufeff and [IP]\x01",
        "\ufeffx@10.0.0.1 +1 202 555 0143": "\ufeff[EMAIL] [PHONE]",
        "4111111111111111 27.1.2.3!": "[ADJOINING_CARD] [IP]!",
        "In 2024, 15% of 1,200 rose by 3.5.": "In 2024, 15% of 1,200 rose by 3.5.",
    }
    assert_rows(redact(corpus(cases)), enumerate(cases.values()))


def test_very_long_runs_and_very_many_matches(corpus):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "é a@b.c" * 20_000,
    ]
    assert [len(spans) for spans in detect_pii(corpus, texts)] == [0, 0, 0, 1, 20_000]
    assert redact(corpus(texts[-1:])).first().text == "é [EMAIL]" * 20_000


def test_edge_case_rows_and_empty_corpus(corpus):
    docs_df = with_conflicting_columns(corpus(EDGE_CASE_ROWS))
    assert_rows(
        find_personal_data(docs_df), [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
    )
    assert_rows(redact(docs_df), docs_df.collect())
    assert (
        find_personal_data(corpus([])).collect() == redact(corpus([])).collect() == []
    )
