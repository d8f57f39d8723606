"""Prune shingle sets that have too many unique shingles to match any other set.

With shingles ordered rarest first, such a set's entire prefix is unique. This holds for most sets, and finding them
costs only four bytes per shingle: short fingerprints are shuffled in packets with their set's *tag* (a short hash), and
only counts are returned. Fingerprint or tag collisions can only overestimate overlap, so there are no false negatives.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, count, substring, zeroifnull

from floodrate.llm.batches import (
    split_batches_by_bytes,
    unflatten_bytes,
    flatten_bytes,
    run_offsets,
)
from floodrate.llm.packets import pack, unpack
from floodrate.llm.partial_sums import (
    PARTIAL_SUMS_SCHEMA,
    merge_partial_sums,
    partial_sums,
)
from floodrate.llm.shingles import Similarity, digest_shingles
from floodrate.operators.parallel import get_shuffle_partition_count

SHARD_SHINGLES = 2_000_000

_BLOCK_BYTES = 6 << 20
_TAGS_PER_SET = 256
_SHARED_TAG = 0


def filter_candidate_sets(
    texts: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the ``sets`` that may match. Each row has the ``digest`` and ``size`` of a distinct set from ``texts``."""
    num_sets, num_shingles = sets.agg(count("*"), zeroifnull(F.sum("size"))).first()
    num_tags = _TAGS_PER_SET * num_sets + 1
    num_partitions = get_shuffle_partition_count(texts.sparkSession)
    num_shards = max(num_shingles // SHARD_SHINGLES + 1, num_partitions)

    def count_unique(packets: pa.Table) -> pa.Table:
        return pa.table(
            partial_sums(*_count_unique_per_tag(packets), buckets=num_shards)
        )

    partition_batches = functools.partial(
        _partition_fingerprints, similarity, num_tags, num_shards
    )
    packets = texts.select("text").mapInArrow(
        partition_batches, "shard long, prints binary, runs binary"
    )
    unique_counts = merge_partial_sums(
        packets.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(count_unique, PARTIAL_SUMS_SCHEMA)
    )

    tagged = sets.withColumn(
        "tag",
        conv(F.hex(substring("digest", 1, 7)), 16, 10).cast("long") % num_tags + 1,
    )
    counts_by_tag = (
        tagged.select("tag", "size")
        .union(unique_counts.selectExpr("key", "-amount"))
        .groupBy("tag")
    )
    with_shared_counts = tagged.join(
        counts_by_tag.agg(F.sum("size").alias("shared")), "tag"
    )
    return with_shared_counts.filter(
        f"size > 0 AND 100 * shared >= {similarity.percent} * size"
    ).select(*sets.columns)


def _partition_fingerprints(
    similarity: Similarity, tags: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch's fingerprints and pack them by shard. Those in multiple sets get ``_SHARED_TAG``."""
    for batch in split_batches_by_bytes(batches, "text", _BLOCK_BYTES):
        sets = {
            digest_shingles(shingles): shingles
            for shingles in similarity.sets_of(batch["text"])
        }
        set_tags = np.array(
            [_SHARED_TAG, *(int.from_bytes(digest[:7]) % tags + 1 for digest in sets)]
        )
        fingerprints = np.concatenate([*sets.values()]) % (shards << 32)
        order = np.argsort(fingerprints)
        offsets = run_offsets(fingerprints[order])
        set_ids = np.repeat(np.arange(1, len(sets) + 1), [*map(len, sets.values())])[
            order[offsets[:-1]]
        ]
        fingerprints = fingerprints[order[offsets[:-1]]]
        set_ids = np.where(np.diff(offsets) > 1, _SHARED_TAG, set_ids)

        order = np.argsort(sort_keys := fingerprints >> 32 << 32 | set_ids)
        fingerprints = fingerprints[order]
        set_ids = set_ids[order]
        sort_keys = sort_keys[order]
        shard_offsets = run_offsets(sort_keys >> 32)
        runs = run_offsets(sort_keys)
        yield pa.record_batch(
            {
                "shard": sort_keys[shard_offsets[:-1]] >> 32,
                "prints": unflatten_bytes(
                    fingerprints.astype("<u4").view(np.uint8), 4 * shard_offsets
                ).cast(pa.binary()),
                "runs": pack(
                    [set_tags[set_ids[runs[:-1]]], np.diff(runs)],
                    np.searchsorted(runs, shard_offsets),
                ),
            }
        )


def _count_unique_per_tag(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's tags and, for each tag, the number of distinct fingerprints that occur only with that tag."""
    fingerprints = (
        flatten_bytes(packets["prints"].combine_chunks())[0]
        .view("<u4")
        .astype(np.int64)
    )
    run_tags, run_lengths = unpack(packets["runs"].combine_chunks(), 2)
    tags, tag_idx = np.unique(run_tags, return_inverse=True)
    sorted_keys = np.sort(fingerprints << 32 | tag_idx.repeat(run_lengths))
    offsets = run_offsets(sorted_keys >> 32)
    first = sorted_keys[offsets[:-1]]
    last = sorted_keys[offsets[1:] - 1]
    return tags, np.bincount(first[first == last] & 0xFFFFFFFF, minlength=len(tags))
