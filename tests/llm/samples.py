"""Shared sample texts and test helpers. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from floodrate.sources.tables import table_path
from tests.compare import assert_rows

# Covers null and duplicate IDs, a fully duplicated row, and null, empty, blank and unusual texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one two three"),
    (4, "one two three"),
    (4, "another text under the same id"),
    (None, "a text without an id"),
    (None, "one  two three"),
    (None, None),
    (-7, "Ünïcödé 漢字 😀 \0 \x01 a\xa0b"),
    (2**63 - 1, "<|endoftext|>it's the largest id"),
]

# Fragments that exercise edge cases of the word-splitting regex when concatenated.
_TEXT_FRAGMENTS = [
    *"aerlstv1!-'é漢😀\0\x1c\x85\xa0\u3000 \n\t",
    *(
        "aa",
        "'re",
        "'ll",
        "  ",
        "23",
        "==",
        "the",
        " the",
        "ing",
        "<|",
        "<|endoftext|>",
    ),
]
edge_case_texts = st.lists(
    st.sampled_from(_TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=16
).map("".join)

_CONFLICTING_NAMES = """
    row row_key order group hash content count keep_id kept group_size spans counts n_tokens ids piece length offset
    sequence_id guess score lang_pred key token node size component payload copies rank query_id is_left a.b"""


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    return df.withColumns({name: lit("extra") for name in _CONFLICTING_NAMES.split()})


def prose(num_words: int, seed: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def read_columns(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str, table: str) -> None:
    connection = duckdb.connect()
    connection.read_parquet(table_path(data_dir, table)).create_view(table)
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    assert_rows(actual, expected.fetchall())
