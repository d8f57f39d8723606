"""Fixtures for small corpora and the reference tokenizer used to verify tokenization results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from floodrate.llm.vocabulary import Vocabulary, load_vocabulary
from floodrate.operators import joins


@pytest.fixture(scope="session")
def corpus(spark: SparkSession) -> Callable[[Iterable], DataFrame]:
    """Return a factory that builds a corpus from (id, text) pairs or from plain texts, which get IDs from 0."""

    def make_corpus(rows: Iterable) -> DataFrame:
        pairs = [
            row if isinstance(row, tuple) else (index, row)
            for index, row in enumerate(rows)
        ]
        ids = pa.array([pair[0] for pair in pairs], pa.int64())
        texts = pa.array([pair[1] for pair in pairs], pa.utf8())
        return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))

    return make_corpus


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch, configured) -> Iterator[None]:
    """Force the large-input code paths by disabling broadcast joins and salting even small groups."""
    monkeypatch.setattr(joins, "_size_in_bytes", lambda _: math.inf)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(settings):
        yield


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
