"""Language identification with a byte-level convolutional network trained on labelled documents.

Training uses a bounded sample. Prediction covers every byte of every text in fixed-length windows and needs no
shuffle. Rows are processed independently, so null and duplicate ids pass through and empty input gives empty output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit, octet_length, struct

from floodrate.llm.batches import flatten_bytes, positions_in_runs
from floodrate.llm.byte_network import (
    WINDOW_BYTES,
    ByteNetwork,
    extract_windows,
    fit_network,
    log_softmax,
)
from floodrate.llm.corpus import select_texts, sanitized_text
from floodrate.operators.joins import hint_if_small
from floodrate.operators.sampling import uniform_draw
from floodrate.workspace import reliable_checkpoint

UNDETERMINED = "und"
TRAINING_ROWS = 8_000
EXCERPT_BYTES = 1_024

_LETTER = r"\pL"
_WINDOWS_PER_BATCH = 8_192


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """A trained language classifier. ``languages`` is sorted ascending; if it is empty, ``network`` is None."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, text: Column) -> Column:
        """Predict the language of ``text`` as a struct of ``lang_pred`` and ``score``.

        The score is the normalised geometric mean of the per-window probabilities, and ties go to the first language.
        Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            return self._predict(texts.fill_null(""))

        # Mark the UDF as nondeterministic so Spark does not rerun inference for a filter on its result.
        return arrow_udf(
            predict_batch, "lang_pred string, score double"
        ).asNondeterministic()(text)

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.network:
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            probs = np.exp(log_softmax(self._mean_log_probabilities(texts)))[has_letter]
            label_indices[has_letter], scores[has_letter] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def _mean_log_probabilities(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(pc.utf8_lower(texts))
        sizes = np.diff(offsets)
        window_counts = -(-sizes // WINDOW_BYTES)
        all_text_indices = np.repeat(np.arange(len(texts)), window_counts)
        all_starts = offsets[all_text_indices] + WINDOW_BYTES * positions_in_runs(
            window_counts
        )
        means = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(all_text_indices), _WINDOWS_PER_BATCH):
            text_indices, starts = (
                array[batch_start : batch_start + _WINDOWS_PER_BATCH]
                for array in (all_text_indices, all_starts)
            )
            ends = offsets[text_indices + 1]
            weights = np.minimum(ends - starts, WINDOW_BYTES) / sizes[text_indices]
            np.add.at(
                means,
                text_indices,
                self.network.log_probabilities(extract_windows(data, starts, ends))
                * weights[:, None],
            )
        return means


def train_identifier(
    labelled_docs: DataFrame,
    max_rows: int = TRAINING_ROWS,
    steps: int = 800,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train on the rows with a non-null ``lang`` and at least one letter in ``text``; no other column is read.

    Uses at most ``max_rows`` distinct texts, roughly balanced across languages, and takes an excerpt of at most
    ``EXCERPT_BYTES`` from anywhere in each. Sampling is hash-based, so the model does not depend on partitioning.
    """
    sample = _sample_training_data(labelled_docs, max_rows, seed).collect()
    if not sample:
        return LanguageIdentifier((), None)
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    excerpts = pa.array([row.excerpt.decode(errors="replace") for row in sample])
    network = fit_network(*flatten_bytes(pc.utf8_lower(excerpts)), labels, steps, seed)
    return LanguageIdentifier(tuple(languages.tolist()), network)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row. See ``LanguageIdentifier.predict``."""
    predictions = select_texts(docs).select(
        "doc_id", identifier.predict(col("text")).alias("guess")
    )
    return predictions.select("doc_id", "guess.*")


def filter_by_language_score(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float
) -> DataFrame:
    """Return the rows whose language is identified with a score of at least ``min_score``, with all their columns.

    An identifier with no languages cannot score texts, so it only drops those without letters.
    """
    if not identifier.languages:
        return docs.filter(sanitized_text().rlike(_LETTER))
    predictions = docs.select(
        struct("*").alias("row"), identifier.predict(sanitized_text()).alias("guess")
    )
    is_determined = (col("guess.lang_pred") != UNDETERMINED) & (
        col("guess.score") >= min_score
    )
    return predictions.filter(is_determined).select("row.*")


def _sample_training_data(
    labelled_docs: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    texts = labelled_docs.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    ).filter("lang IS NOT NULL")
    language_counts = reliable_checkpoint(texts.groupBy("lang").count())
    rows_per_language = max_rows / max(language_counts.count(), 1)
    texts = texts.join(hint_if_small(language_counts), "lang").withColumn(
        "turn", uniform_draw(seed, "text") * col("count")
    )

    max_start = greatest(octet_length("text") - EXCERPT_BYTES, lit(0))
    start = (uniform_draw(seed + 1, "text") * max_start).cast("int")
    excerpt = col("text").cast("binary").substr(start + 1, lit(EXCERPT_BYTES))
    sample = texts.filter(
        (col("turn") < rows_per_language) & col("text").rlike(_LETTER)
    )
    return (
        sample.select("turn", "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("turn", "lang")
        .limit(max_rows)
    )
