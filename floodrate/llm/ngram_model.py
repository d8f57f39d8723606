"""Train a word n-gram model of any size and store it as a folder of Elias-Fano tries.

The n-grams of each order are range-partitioned into *shards* that each cover about the same number of corpus tokens.
Tasks count the n-grams of a batch and send one packet to each shard, where a single task builds the trie. This avoids
skew even when one context precedes a third of all tokens. Only contexts at shard boundaries span several shards, and
their totals are summed when the model is opened. No word or n-gram is pruned.

The folder holds the Parquet tables ``words``, ``shards`` and ``totals``, and the files ``tries/ORDER-SHARD``.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from floodrate.llm.batches import (
    split_batches_by_bytes,
    flatten_lists,
    unflatten_lists,
    positions_in_runs,
    run_offsets,
)
from floodrate.llm.corpus import find_count_threshold, select_texts
from floodrate.llm.ngram_trie import SplitContext, Trie, encode_trie, has_context
from floodrate.llm.ngrams import Block, ShortIds, distinct_ngrams, tokenize
from floodrate.llm.packets import pack, unpack
from floodrate.operators.parallel import get_shuffle_partition_count
from floodrate.sources.folders import Folder
from floodrate.sources.paths import join_path, qualify_path
from floodrate.workspace import reliable_checkpoint, eager_shuffle_cleanup

SHARD_TOKENS = 2_500_000
BLOCK_BYTES = 6 << 20

# Size limits for the two lookup tables shipped with each task. Larger corpora get larger shards instead of more.
MAX_SHORT_IDS = 1 << 21
MAX_SHARDS = 1 << 20

_SAMPLES_PER_SHARD = 256
_SHARD_COLUMNS = "order int, shard int, first array<long>, edges array<long>"


@dataclass(frozen=True, eq=False)
class Shards:
    """The trie shards of one n-gram order. ``firsts`` has one row per shard, holding its lower-bound n-gram."""

    folder: str
    firsts: np.ndarray
    edges: (
        np.ndarray
    )  # The last three SplitContext fields, indexed by shard and boundary (lower or upper)

    def open(self, shard: int) -> Trie:
        """Memory-map the trie for ``shard``."""
        boundary_contexts = self.firsts[shard : shard + 2, :-1].tolist()
        splits = {
            tuple(words): SplitContext(words, *stats)
            for words, stats in zip(boundary_contexts, self.edges[shard].tolist())
        }
        words = np.frombuffer(
            Folder(self.folder).mapped(_trie_name(self.firsts.shape[1], shard)), "<i8"
        )
        return Trie(words, [split for split in splits.values() if split.total])


@dataclass(frozen=True, eq=False)
class NgramModel:
    """A loaded model. ``words`` holds the ``count`` of every ``token``; ``shards`` holds the tries from order 2 up."""

    words: DataFrame
    tokens: int
    distinct_tokens: int
    short_ids: ShortIds
    short_id_counts: np.ndarray
    shards: list[Shards]


def train_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    shard_tokens: int = SHARD_TOKENS,
    short_ids: int = MAX_SHORT_IDS,
) -> NgramModel:
    """Train on the full texts of ``docs`` and save the model to ``folder``, which must not already contain one.

    Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended per text. Null texts are
    treated as empty, duplicate rows are counted each time, and an empty corpus gives an empty vocabulary.
    """
    if order < 2:
        raise ValueError("The order of the model must be at least 2")
    spark = docs.sparkSession
    texts = select_texts(docs)
    folder = qualify_path(docs.sparkSession, folder)
    with eager_shuffle_cleanup(spark):
        words = _stored(_count_tokens(texts), folder, "words")
        total_columns = zeroifnull(F.sum("count")).alias("tokens"), count("*").alias(
            "distinct_tokens"
        )
        # For a word that occurs only once, a short id saves less than its lookup table entry costs.
        min_count = lit(max(find_count_threshold(words, short_ids), 2)).alias(
            "short_id_count"
        )
        totals = _stored(words.agg(*total_columns, min_count), folder, "totals").first()
        ids, _ = _assign_short_ids(words, totals.short_id_count)

        boundaries = _estimate_shard_boundaries(
            texts, ids, order, max(shard_tokens, totals.tokens / MAX_SHARDS)
        )
        _stored(
            _build_tries(_count_ngrams(texts, ids, boundaries), boundaries, folder),
            folder,
            "shards",
        )
    return open_model(spark, folder)


def open_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load the model that ``train_model`` saved to ``folder``."""
    folder = qualify_path(spark, folder)
    words, shards, totals = (
        spark.read.parquet(join_path(folder, name))
        for name in ("words", "shards", "totals")
    )
    shards, totals = shards.toArrow().sort_by("shard"), totals.first()
    orders = range(2, pc.max(shards["order"]).as_py() + 1)
    shards_by_order = [
        _assemble_shards(shards.filter(pc.field("order") == order), folder)
        for order in orders
    ]
    return NgramModel(
        words,
        totals.tokens,
        totals.distinct_tokens,
        *_assign_short_ids(words, totals.short_id_count),
        shards_by_order,
    )


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(join_path(folder, name))
    return df.sparkSession.read.schema(df.schema).parquet(join_path(folder, name))


def _trie_name(order: int, shard: int) -> str:
    return f"tries/{order}-{shard:07d}"


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BLOCK_BYTES):
            tokens = np.sort(tokenize(batch["text"])[0])
            offsets = run_offsets(tokens)
            yield pa.record_batch(
                {"token": tokens[offsets[:-1]], "count": np.diff(offsets)}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_per_batch, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _assign_short_ids(words: DataFrame, min_count: int) -> tuple[ShortIds, np.ndarray]:
    """Assign ids from 1 to frequent tokens by descending count, and return the mapping and the count of each id."""
    frequent_words = words.filter(col("count") >= min_count).toArrow().sort_by("token")
    tokens = frequent_words["token"].to_numpy()
    counts = frequent_words["count"].to_numpy()
    count_order = np.argsort(-counts, kind="stable")
    ids = np.empty(len(tokens), np.int32)
    ids[count_order] = np.arange(1, len(tokens) + 1)
    return ShortIds(tokens, ids), np.append(0, counts[count_order])


def _estimate_shard_boundaries(
    texts: DataFrame, ids: ShortIds, order: int, shard_tokens: float
) -> list[np.ndarray]:
    """Estimate the shards' lower bounds for each order from 2 up, using a uniform sample of the corpus tokens.

    The sample takes every ``stride``-th token of a text from a random offset, so most texts need not be tokenized.
    """
    stride = math.ceil(shard_tokens / _SAMPLES_PER_SHARD)

    def sample_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            block = Block(batch["text"], ids)
            sizes = np.diff(block.offsets)
            sample_indices = np.flatnonzero(
                positions_in_runs(sizes) % stride
                == batch["start"].to_numpy().repeat(sizes)
            )
            for length in range(2, order + 1):
                flat_ngrams = np.stack(
                    [
                        block.words[symbols[sample_indices]]
                        for symbols in block.ngrams(length)
                    ],
                    axis=1,
                ).ravel()
                yield pa.record_batch(
                    {
                        "ngram": unflatten_lists(
                            flat_ngrams, np.arange(0, len(flat_ngrams) + 1, length)
                        )
                    }
                )

    texts_with_start = texts.select(
        "text", pmod(xxhash64("doc_id", "text"), lit(stride)).alias("start")
    )
    sample = texts_with_start.filter(
        2 * col("start") <= octet_length("text") + 1
    ).mapInArrow(sample_ngrams, "ngram array<long>")
    sorted_sample = (
        reliable_checkpoint(sample)
        .orderBy(size("ngram"), "ngram")
        .withColumn("n", monotonically_increasing_id())
    )
    spacing = math.ceil(shard_tokens / stride)
    boundaries = (
        sorted_sample.filter((col("n") % spacing == 0) & (col("n") > 0))
        .toArrow()["ngram"]
        .combine_chunks()
    )

    def get_lower_bounds(length: int) -> np.ndarray:
        flat_bounds, _ = flatten_lists(
            boundaries.filter(pc.equal(boundaries.value_lengths(), length))
        )
        return np.unique(
            np.append(np.zeros(length, np.int64), flat_bounds).reshape(-1, length),
            axis=0,
        )

    return [get_lower_bounds(length) for length in range(2, order + 1)]


def _count_ngrams(
    texts: DataFrame, ids: ShortIds, boundaries: list[np.ndarray]
) -> DataFrame:
    """Return packets of distinct n-grams and their counts. Each order's first shard gets one even if it is empty."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            Block(batch["text"], ids)
            for batch in split_batches_by_bytes(batches, "text", BLOCK_BYTES)
        ):
            for order, lower_bounds in enumerate(boundaries, start=2):
                ngrams, counts = distinct_ngrams(block.ngrams(order))
                shards = block.shards(ngrams, lower_bounds).astype(np.int32)
                starts = run_offsets(shards)
                packets = pack([*map(block.words.take, ngrams), counts], starts)
                orders = np.full(len(packets), order, np.int32)
                yield pa.record_batch(
                    {"order": orders, "shard": shards[starts[:-1]], "packet": packets}
                )

    packets = texts.select("text").mapInArrow(
        count_per_batch, "order int, shard int, packet binary"
    )
    orders = texts.sparkSession.range(2, len(boundaries) + 2, numPartitions=1).select(
        col("id").cast("int")
    )
    return packets.union(orders.select("id", lit(0), lit(None)))


def _build_tries(
    packets: DataFrame, boundaries: list[np.ndarray], folder: str
) -> DataFrame:
    def build_shard(shard_packets: pa.Table) -> pa.Table:
        return _build_trie(shard_packets, boundaries, folder)

    repartitioned = packets.repartition(
        get_shuffle_partition_count(packets.sparkSession), "order", "shard"
    )
    return repartitioned.groupBy("order", "shard").applyInArrow(
        build_shard, _SHARD_COLUMNS
    )


def _build_trie(
    packets: pa.Table, boundaries: list[np.ndarray], folder: str
) -> pa.Table:
    """Write one shard's trie and return its metadata, including statistics for its two boundary contexts.

    The file is deterministic: its bytes depend only on the shard's n-grams.
    """
    order = packets["order"][0].as_py()
    shard = packets["shard"][0].as_py()
    *ngrams, counts = unpack(packets["packet"].combine_chunks(), order + 1)
    with Folder(folder).create(_trie_name(order, shard)) as stream:
        stream.write(encode_trie(ngrams, counts))

    shard_bounds = boundaries[order - 2][shard : shard + 2]
    boundary_stats = np.zeros((2, 2), np.int64)
    for stats, boundary in zip(boundary_stats, shard_bounds):
        context_mask = has_context(ngrams, boundary[:-1])
        stats[:] = counts[context_mask].sum(), len(pc.unique(ngrams[-1][context_mask]))
    metadata = packets.select(["order", "shard"]).slice(0, 1)
    return metadata.append_column("first", [[shard_bounds[0]]]).append_column(
        "edges", [[boundary_stats.ravel()]]
    )


def _assemble_shards(metadata: pa.Table, folder: str) -> Shards:
    lower_bounds = flatten_lists(metadata["first"].combine_chunks())[0].reshape(
        len(metadata), -1
    )
    local_stats = flatten_lists(metadata["edges"].combine_chunks())[0].reshape(-1, 2, 2)
    boundary_stats = np.zeros((len(metadata), 2, 3), np.int64)
    locations_by_context = defaultdict(list)
    for shard in range(len(metadata)):
        for side, boundary in enumerate(lower_bounds[shard : shard + 2]):
            locations_by_context[boundary[:-1].tobytes()].append((shard, side))
    for locations in locations_by_context.values():
        totals = sum(
            {shard: local_stats[shard, side] for shard, side in locations}.values()
        )
        for location in locations:
            boundary_stats[location] = local_stats[location][0], *totals
    return Shards(folder, lower_bounds, boundary_stats)
