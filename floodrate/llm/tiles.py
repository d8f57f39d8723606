"""Block-wise comparison of the left and right rows of each group, bounding the data held by any one task."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from floodrate.operators.joins import join_group_summary
from floodrate.operators.parallel import get_shuffle_partition_count

_TILE_KEYS = ("group", "left_block", "right_block")


def replicate_into_tiles(
    df: DataFrame, row_weight: Column, block_weight: int, spread_by: Sequence[str]
) -> DataFrame:
    """Replicate rows so that every left/right pair within a group appears in exactly one tile.

    ``df`` must have ``group`` and ``is_left`` columns. Each side of a group is hash-partitioned on ``spread_by``
    into blocks with a total ``row_weight`` of about ``block_weight``. A tile pairs one left block with one right
    block. Groups with an empty side are dropped.
    """

    def count_blocks(side_filter: Column) -> Column:
        return ceil(F.sum(when(side_filter, row_weight)) / block_weight)

    is_left = col("is_left")
    group_sizes_df = df.groupBy("group").agg(
        count_blocks(is_left).alias("lefts"),
        count_blocks(~is_left).alias("rights"),
        count("*").alias("members"),
    )
    joined_df = join_group_summary(
        df, group_sizes_df.dropna(), ["group"], "members", spread_by
    )
    block_id = pmod(
        xxhash64(*spread_by), when(is_left, col("lefts")).otherwise(col("rights"))
    )
    opposite_block_ids = sequence(
        lit(0), when(is_left, col("rights")).otherwise(col("lefts")) - 1
    )
    return joined_df.withColumn("opposite", explode(opposite_block_ids)).select(
        *df.columns,
        when(is_left, block_id).otherwise(col("opposite")).alias("left_block"),
        when(is_left, col("opposite")).otherwise(block_id).alias("right_block"),
    )


def compare_tiles(
    tiles_df: DataFrame,
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare_fn`` to the left and right rows of each tile and return the combined results."""

    def compare_sides(tile: pa.Table) -> pa.Table:
        is_left = tile["is_left"].to_numpy()
        return compare_fn(tile.filter(is_left), tile.filter(~is_left))

    repartitioned_df = tiles_df.repartition(
        get_shuffle_partition_count(tiles_df.sparkSession), *_TILE_KEYS
    )
    return repartitioned_df.groupBy(*_TILE_KEYS).applyInArrow(compare_sides, schema)
