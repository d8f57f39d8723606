"""Equi-joins that keep partitions balanced when join keys are skewed."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from floodrate.operators.parallel import get_shuffle_partition_count
from floodrate.workspace import reliable_checkpoint

# Only the hottest keys are salted. This caps the broadcast key list at a few hundred kilobytes, and any
# omitted key accounts for at most 1 / MAX_HOT_KEYS of the work.
MAX_HOT_KEYS = 10_000

MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 100_000
TILE_SIDE = 1_000

# Estimated size of a field in a broadcast table, excluding variable-length data.
_FIELD_BYTES = 16


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join, so null keys match each other as they do in ``groupBy``."""
    key_aliases = {key: f"_group_{key}" for key in keys}
    conditions = (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    joined = df.join(
        groups.withColumnsRenamed(key_aliases),
        functools.reduce(operator.and_, conditions),
        how,
    )
    return joined.drop(*key_aliases.values())


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (one row per key) so that adaptive query execution (AQE) can handle skew.

    AQE broadcasts the lookup table if it is small and otherwise splits the skewed partitions of ``df``. Splitting
    requires both sides to come directly from a shuffle, which a table just grouped by ``keys`` does not; the rebalance
    hint adds that shuffle. Unlike ``salted_lookup_join``, this does not need the hot keys in advance.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its estimated size is at most ``max_bytes``.

    AQE only switches to a broadcast join after the other side has been shuffled; this avoids that shuffle.
    """
    return hint_if_small(reliable_checkpoint(df), max_bytes)


def hint_if_small(
    checkpointed_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Like ``broadcast_if_small``, for a DataFrame that is already checkpointed."""
    return (
        broadcast(checkpointed_df)
        if _size_in_bytes(checkpointed_df) <= max_bytes
        else checkpointed_df
    )


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int, proxy_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed rows and rows of keys with over ``max_rows`` rows (None if there are no such keys).

    Keys are counted in ``df``, or in ``proxy_df`` if given: a cheaper DataFrame with similar row counts per key.
    """
    key_hash = xxhash64(*keys)
    key_counts = (
        (df if proxy_df is None else proxy_df)
        .groupBy(key_hash.alias("_key_hash"))
        .count()
    )
    skewed_keys = reliable_checkpoint(
        key_counts.filter(col("count") > max_rows).select("_key_hash")
    )
    if skewed_keys.isEmpty():
        return df, None
    hinted_keys = hint_if_small(skewed_keys)
    join_condition = key_hash == col("_key_hash")
    return df.join(hinted_keys, join_condition, "left_anti"), df.join(
        hinted_keys, join_condition, "left_semi"
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], cost: Column, work_per_piece: int
) -> DataFrame:
    """Find the keys whose total ``cost`` exceeds ``work_per_piece``, for use with ``salted_lookup_join``."""
    key_costs = df.groupBy(xxhash64(*keys).alias("_key_hash")).agg(
        F.sum(cost).alias("_work")
    )
    salt_counts = key_costs.select(
        "_key_hash", _pieces("_work", work_per_piece).alias("_pieces")
    )
    return _top_hot_keys(salt_counts.filter("_pieces > 1"), col("_pieces"))


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    spread_by: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (one row per key), salting the ``hot`` keys returned by ``find_hot_keys``.

    The salt is a hash of the ``spread_by`` columns, so it is deterministic across task retries. Only the lookup
    rows of hot keys are replicated.
    """
    _require_same_key_types(df, lookup_df, keys)
    num_salts = coalesce("_pieces", lit(1))
    salted_keys = [*keys, "_salt"]
    salted = (
        _join_hot_keys(df, hot, keys)
        .withColumn("_salt", _hash_salt(spread_by, num_salts))
        .drop("_pieces")
    )
    replicated = (
        _join_hot_keys(lookup_df, hot, keys)
        .withColumn("_salt", _explode_salts(num_salts))
        .drop("_pieces")
    )
    return repartitioned_join(salted, replicated, salted_keys, how, tasks).drop("_salt")


def repartitioned_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Force a sort-merge join over ``tasks`` partitions, even if the input is small enough to broadcast or coalesce."""
    tasks = tasks or get_shuffle_partition_count(left.sparkSession)
    return left.repartition(tasks, *keys).join(
        right.repartition(tasks, *keys).hint("merge"), list(keys), how
    )


def join_group_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    size: str,
    spread_by: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's ``summary``, without shuffling the whole group to one task as a window would.

    The summary is broadcast if it is small enough. Otherwise large groups, identified by its ``size`` column,
    are salted. With ``how="left"``, rows whose group has no summary are retained.
    """
    summary = reliable_checkpoint(summary)
    if _size_in_bytes(summary) <= max_broadcast_bytes:
        return df.join(broadcast(summary), list(keys), how)
    return salted_lookup_join(
        df,
        summary,
        keys,
        find_hot_keys(summary, keys, col(size), ROWS_PER_SALT),
        spread_by,
        how,
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_side: int = TILE_SIDE
) -> DataFrame:
    """Perform a many-to-many inner join that distributes the output of each hot key across tasks.

    A key with m left and n right rows yields m x n matches from very few input bytes, so AQE cannot detect the skew.
    Such a key is split into tiles of about ``tile_side`` rows from each side, and each tile is joined independently.
    """
    _require_same_key_types(left, right, keys)
    key_hash = xxhash64(*keys).alias("_key_hash")
    tagged_keys = left.select(key_hash, lit(True).alias("is_left")).union(
        right.select(key_hash, lit(False))
    )
    key_counts = tagged_keys.groupBy("_key_hash").agg(
        count_if("is_left").alias("_left_rows"),
        count_if(~col("is_left")).alias("_right_rows"),
    )
    match_count = col("_left_rows").cast("double") * col("_right_rows")
    cost = match_count + col("_left_rows") + col("_right_rows")
    hot = _top_hot_keys(key_counts.filter(cost > tile_side**2), cost)

    num_left_salts = _pieces("_left_rows", tile_side)
    num_right_salts = _pieces("_right_rows", tile_side)

    def assign_tiles(df: DataFrame, salt_cols: dict[str, Column]) -> DataFrame:
        return (
            _join_hot_keys(df, hot, keys)
            .withColumns(salt_cols)
            .drop("_left_rows", "_right_rows")
        )

    left_tiles = assign_tiles(
        left,
        {
            "_across": _hash_salt(left.columns, num_left_salts),
            "_down": _explode_salts(num_right_salts),
        },
    )
    right_tiles = assign_tiles(
        right,
        {
            "_across": _explode_salts(num_left_salts),
            "_down": _hash_salt(right.columns, num_right_salts),
        },
    )
    return repartitioned_join(
        left_tiles, right_tiles, [*keys, "_across", "_down"]
    ).drop("_across", "_down")


def _size_in_bytes(df: DataFrame) -> int:
    row_bytes = sum(
        _estimate_field_bytes(df[index], field.dataType)
        for index, field in enumerate(df.schema)
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _estimate_field_bytes(value: Column, kind: DataType) -> Column:
    base_bytes = lit(_FIELD_BYTES).cast("long")
    match kind:
        case StringType() | BinaryType():
            return base_bytes + zeroifnull(octet_length(value))
        case StructType():
            return sum(
                (
                    _estimate_field_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                base_bytes,
            )
        case ArrayType():
            array_bytes = aggregate(
                value,
                base_bytes,
                lambda acc, x: acc + _estimate_field_bytes(x, kind.elementType),
            )
            return coalesce(array_bytes, base_bytes)
    return base_bytes


def _top_hot_keys(key_stats: DataFrame, cost: Column) -> DataFrame:
    return key_stats.orderBy(cost.desc(), "_key_hash").limit(MAX_HOT_KEYS)


def _join_hot_keys(df: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Broadcast join the hot keys (at most ``MAX_HOT_KEYS``) to avoid a shuffle. Other keys get null columns."""
    return df.join(broadcast(hot), xxhash64(*keys) == col("_key_hash"), "left").drop(
        "_key_hash"
    )


def _pieces(size: str, rows_per_salt: int) -> Column:
    return greatest(ceil(col(size) / rows_per_salt), lit(1))


def _hash_salt(columns: Sequence[str], num_salts: Column) -> Column:
    return pmod(xxhash64(*columns), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return explode(sequence(lit(0), num_salts - 1))


def _require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Reject mismatched join key types: hot keys match by hash, and equal values can hash differently across types."""
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(f"Join key {key} must have the same type on both sides")
