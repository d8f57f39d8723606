"""Deterministic sampling. Random values are hashes of row IDs, so results do not depend on row order or retries."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    when,
    xxhash64,
)

from floodrate.operators.joins import broadcast_if_small, join_groups
from floodrate.operators.ranking import with_ranks

_MANTISSA_BITS = 53
_SAMPLE_BUCKETS = 1 << 12
_MAX_POISSON_DRAW = 12


def uniform_draw(seed: int, *id_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on ``seed`` and ``id_cols``."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *id_cols), 64 - _MANTISSA_BITS)
    return bits / float(1 << _MANTISSA_BITS)


def poisson_draw(uniform: Column) -> Column:
    """Convert a uniform draw to a Poisson(1) count, the number of times a unit occurs in one bootstrap resample."""
    cdf = itertools.accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_DRAW)
    )
    cases = (when(uniform < threshold, count) for count, threshold in enumerate(cdf))
    return coalesce(*cases, lit(_MAX_POISSON_DRAW))


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_col: str,
    sampling_interval: int,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ceil(n / ``sampling_interval``) of each stratum's n rows, adding ``stratum_size`` and ``weight``.

    Selects the rows with the lowest draws. The first pass counts the draws in narrow buckets and finds the cutoff
    bucket where each stratum reaches its sample size. The second drops rows past that bucket before the shuffle.
    """

    def sample_size(row_count: Column) -> Column:
        return ceil(row_count / sampling_interval)

    def is_cutoff_bucket(start: Column, end: Column, total: Column) -> Column:
        return (start < sample_size(total)) & (sample_size(total) <= end)

    # Only small strata need draws above twice the sampling rate, so those draws share one overflow bucket.
    draw_bucket = floor(
        least(col("_draw") * sampling_interval / 2, lit(1.0)) * _SAMPLE_BUCKETS
    )
    bucketed = df.withColumn("_draw", uniform_draw(seed, id_col)).withColumn(
        "_slice", draw_bucket
    )
    bucket_counts = bucketed.groupBy(
        *strata, col("_slice").alias("_last_slice")
    ).count()
    cutoffs = with_ranks(
        bucket_counts, strata, ["_last_slice"], col("count"), None, is_cutoff_bucket
    ).drop("count")
    candidates = join_groups(bucketed, broadcast_if_small(cutoffs), strata).filter(
        "_slice <= _last_slice"
    )

    stratum_size = col("total")
    rank_in_bucket = row_number().over(
        Window.partitionBy("_slice", *strata).orderBy("_draw", id_col)
    )
    is_sampled = (col("_slice") < col("_last_slice")) | (
        col("rank") + rank_in_bucket <= sample_size(stratum_size)
    )
    sampled = candidates.withColumn("_taken", is_sampled).filter("_taken")
    return sampled.select(
        *df.columns,
        stratum_size.alias("stratum_size"),
        (stratum_size / sample_size(stratum_size)).alias("weight")
    )
