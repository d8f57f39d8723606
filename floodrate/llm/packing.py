"""Pack tokenized documents into fixed-capacity training sequences using best-two-fit bin packing.

Best-two-fit (Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm", 1991) fills a bin with the longest
pieces that fit, then replaces its shortest piece with the best-fitting pair of unpacked pieces if that wastes less
space. Pieces of equal length are interchangeable, so the whole corpus is planned from a histogram of piece lengths. The
sizes of the histogram and the plan are bounded by the capacity, and partitioning adds no extra bins.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from floodrate.llm.batches import (
    split_batches_by_bytes,
    unflatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    positions_in_runs,
)
from floodrate.llm.bpe import Encoder
from floodrate.llm.corpus import select_texts
from floodrate.llm.vocabulary import Vocabulary
from floodrate.operators.joins import join_group_summary
from floodrate.workspace import reliable_checkpoint

ID_TYPE = np.dtype("<u4")

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Encode each text, append ``end_id``, and split it into pieces of ``capacity`` tokens.

    Only a document's first piece may be shorter. Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and
    ``ids`` (little-endian 32-bit integers). A null or empty text produces one piece containing only ``end_id``. Each
    row is treated as a separate document, regardless of its id.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in split_batches_by_bytes(batches, "text"):
            ids, offsets = flatten_lists(encoder.encode(batch["text"]))
            ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = positions_in_runs(piece_counts)
            ends = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": unflatten_bytes(
                        ids.view(np.uint8),
                        lengths_to_offsets(lengths) * ID_TYPE.itemsize,
                    ).cast(pa.binary()),
                }
            )

    return select_texts(docs).mapInArrow(
        encode_and_split, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence. ``length`` must be from 1 to ``capacity``.

    Other columns pass through and are included in the shuffle. Sequences are numbered from 0 and have no gaps.
    Duplicate rows each get their own position, and empty input returns no rows. The result does not depend on how
    the input is partitioned.
    """
    spark = pieces.sparkSession
    rows = reliable_checkpoint(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"), col("length").cast("long")
        )
    )
    length_counts = dict(
        rows.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in length_counts:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")

    slots = np.array(
        list(_generate_slots(plan_bins(length_counts, capacity))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    slots = spark.createDataFrame(pa.table(list(slots.T), names=_SLOT_COLUMNS))
    candidates = _rank_within_length(rows, length_counts).join(
        broadcast(slots), "length"
    )
    return candidates.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into each sequence's ``ids``, ``doc_ids`` and ``lengths``. The input must include ``ids``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = assigned_pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )


def plan_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield the best-two-fit bins in order, each as a pattern (piece count per length) and a repeat count."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(length_counts)] = list(length_counts.values())
    while remaining.any():
        greedy_pattern = _fill_greedily(remaining, capacity)
        pattern = _swap_shortest_for_two(greedy_pattern, remaining, capacity)
        # The same pattern repeats as long as every piece chosen by either step is still available.
        required = greedy_pattern | pattern
        repeats = 1 + min(
            int(remaining[length] - required[length]) // count
            for length, count in pattern.items()
        )
        remaining[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield pattern, repeats


def _fill_greedily(length_counts: np.ndarray, free_space: int) -> Counter:
    pattern, max_length = Counter(), free_space
    while len(candidates := np.flatnonzero(length_counts[: max_length + 1])):
        length = int(candidates[-1])
        pattern[length] = min(int(length_counts[length]), free_space // length)
        free_space -= length * pattern[length]
        max_length = min(free_space, length - 1)
    return pattern


def _swap_shortest_for_two(
    pattern: Counter, length_counts: np.ndarray, capacity: int
) -> Counter:
    """Replace the bin's shortest piece with the best-fitting pair of unpacked pieces if that wastes less space.

    A single-piece bin is left unchanged, since its piece is the longest remaining and would need its own bin anyway.
    """
    shortest = min(pattern)
    free_space = capacity - sum(pattern.elements())
    if not free_space or pattern.total() == 1:
        return pattern
    available = length_counts.copy()
    gap = free_space + shortest
    available[list(pattern)] -= list(pattern.values())
    lengths = np.flatnonzero(available[:gap])
    shorter = lengths[2 * lengths <= gap]
    longer = lengths[np.searchsorted(lengths, gap - shorter, "right") - 1]
    improves_fit = (shorter + longer > shortest) & (
        (shorter != longer) | (available[shorter] > 1)
    )
    if not improves_fit.any():
        return pattern
    # Break ties with the most balanced pair, which saves the shortest pieces for the smallest gaps.
    total, first = max(
        zip((shorter + longer)[improves_fit].tolist(), shorter[improves_fit].tolist())
    )
    return pattern - Counter([shortest]) + Counter([first, total - first])


def _generate_slots(bins: Iterator[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Yield ``_SLOT_COLUMNS`` rows that map a rank range of equal-length pieces to offsets in identical bins."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in bins:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, count, sequence_id, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _rank_within_length(rows: DataFrame, length_counts: Mapping[int, int]) -> DataFrame:
    """Add a 0-based ``rank`` among the rows of each length.

    Lengths can be heavily skewed, since most pieces of a corpus may be full-length. For n total rows, each length is
    salted into groups of about sqrt(n) rows, which bounds the size of every window partition.
    """
    rows_per_group = math.isqrt(sum(length_counts.values())) + 1
    histogram = np.array(list(length_counts.items()), np.int64).reshape(-1, 2)
    salt_counts = rows.sparkSession.createDataFrame(
        pa.table(
            {"length": histogram[:, 0], "n": histogram[:, 1] // rows_per_group + 1}
        )
    )
    salted = rows.join(broadcast(salt_counts), "length").withColumn(
        "group", pmod(xxhash64("row"), "n")
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - col("count")
    group_offsets = (
        salted.groupBy("length", "group").count().withColumn("before", preceding_count)
    )
    rank_in_group = row_number().over(
        Window.partitionBy("length", "group").orderBy("row")
    )
    with_offsets = join_group_summary(
        salted, group_offsets, ["length", "group"], "count", spread_by=["row"]
    )
    return with_offsets.select(
        "row", "length", (col("before") + rank_in_group - 1).alias("rank")
    )
