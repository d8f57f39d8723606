"""Aggregate per-document partial sums across shards.

A document can receive partial sums from as many shards as it has words. They are therefore shuffled in packets, one per
hash bucket of keys, and only expanded to rows after aggregation.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floodrate.llm.batches import run_offsets
from floodrate.llm.packets import pack, unpack
from floodrate.llm.words import mix64

PARTIAL_SUMS_SCHEMA = "bucket long, amounts binary"


def partial_sums(
    keys: np.ndarray, amounts: np.ndarray, buckets: int
) -> dict[str, pa.Array]:
    """Pack non-negative ``keys`` and ``amounts`` by hash bucket into the columns of ``PARTIAL_SUMS_SCHEMA``."""
    bucket_ids = (mix64(keys.view(np.uint64)) % buckets).view(np.int64)
    sort_idx = np.argsort(bucket_ids)
    offsets = run_offsets(bucket_ids[sort_idx])
    return {
        "bucket": pa.array(bucket_ids[sort_idx[offsets[:-1]]]),
        "amounts": pack([keys[sort_idx], amounts[sort_idx]], offsets),
    }


def merge_partial_sums(partials: DataFrame) -> DataFrame:
    """Return the total ``amount`` per ``key`` from ``PARTIAL_SUMS_SCHEMA`` rows."""

    def sum_by_key(bucket: pa.Table) -> pa.Table:
        unpacked = pa.table(
            unpack(bucket["amounts"].combine_chunks(), 2), ["key", "amount"]
        )
        totals = unpacked.group_by("key", use_threads=False).aggregate(
            [("amount", "sum")]
        )
        return totals.rename_columns({"amount_sum": "amount"})

    return (
        partials.select("bucket", "amounts")
        .groupBy("bucket")
        .applyInArrow(sum_by_key, "key long, amount long")
    )
