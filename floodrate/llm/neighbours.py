"""Approximate nearest neighbours by cosine similarity, using multiprobe cross-polytope LSH and exact reranking.

Every vector is indexed in a few hash tables, whose bucket count grows with the data. Adjacent buckets form a *cell*,
and a query is shuffled once to each cell in which it probes a bucket. Oversized cells are split into tiles. The probe
depth is tuned on the data: a sample of the queries is answered by brute force, and the depth is set so that this
sample reaches the target recall.

Vectors and queries are rows of ``vec_id`` and ``embedding``. Rows are ignored if their id or vector is null, if the
vector is zero, or if it has a null or non-finite component. Shorter vectors are zero-padded. Duplicate rows count
once, and queries that share an id share their results. The result is empty if there are no vectors or no queries.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    dense_rank,
    desc,
    exists,
    forall,
    lit,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from floodrate.llm.batches import (
    split_batches_by_bytes,
    flatten_lists,
    unflatten_lists,
    run_offsets,
)
from floodrate.llm.cross_polytope import CrossPolytopes
from floodrate.llm.reranking import Vectors, find_top_k_matches
from floodrate.llm.tiles import compare_tiles, replicate_into_tiles
from floodrate.operators.parallel import get_shuffle_partition_count

SAMPLE_QUERIES = 200
BUCKET_ROWS = 32

# Approximate upper bound on the total number of vector components on each side of a tile.
TILE_NUMBERS = 1 << 21

_NUMBERS_PER_BATCH = 1 << 19
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    num_tables: int = 3,
    sample_queries: int = SAMPLE_QUERIES,
    tile_numbers: int = TILE_NUMBERS,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Vectors with the query's own id are excluded. The score is the exact cosine similarity in double precision, and
    ties go to the smaller id. The probe depth is tuned to reach ``recall`` on at most ``sample_queries`` queries. Each
    vector is shuffled once per hash table.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    count, dimension = _get_count_and_dimension(vectors, queries)
    lsh = CrossPolytopes(
        dimension, max((count // BUCKET_ROWS).bit_length(), 1), num_tables, seed
    )
    sample = _sample_queries(queries, sample_queries, seed)
    depth = _tune_probe_depth(
        recall,
        lsh,
        sample,
        _brute_force_search(vectors, sample, k, dimension).toArrow(),
    )

    # Larger cells reduce query replication, but there must be enough cells to keep all tasks busy.
    cell_rows = min(
        tile_numbers // dimension // 2,
        count * num_tables // get_shuffle_partition_count(vectors.sparkSession),
    )
    cell_bits = min((cell_rows // BUCKET_ROWS).bit_length(), lsh.bits)
    assignments = _assign_to_cells(queries, lsh, depth, cell_bits).withColumn(
        "is_left", lit(True)
    )
    assignments = assignments.union(
        _assign_to_cells(vectors, lsh, 1, cell_bits).withColumn("is_left", lit(False))
    )
    tiles = replicate_into_tiles(
        assignments, lit(dimension), tile_numbers, spread_by=["vec_id"]
    )
    matches = compare_tiles(
        tiles,
        functools.partial(_search_tile, k=k, dimension=dimension),
        _MATCHES_SCHEMA,
    )
    return _rank_top_k(matches, k).select("query_id", "rank", "vec_id", "score")


def measure_recall(
    matches: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    sample_queries: int = SAMPLE_QUERIES,
    seed: int = 1,
) -> float:
    """Return the recall@k of ``matches`` on at most ``sample_queries`` queries, or 1 if they have no neighbours."""
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    ground_truth = _brute_force_search(
        vectors,
        _sample_queries(queries, sample_queries, seed),
        k,
        _get_count_and_dimension(vectors, queries)[1],
    )
    hits = matches.select("query_id", "vec_id", lit(1).alias("hit"))
    recall = (
        ground_truth.join(hits, ["query_id", "vec_id"], "left")
        .agg(avg(zeroifnull("hit")))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_vectors.select(col("vec_id").cast("long"), "embedding")


def _get_count_and_dimension(vectors: DataFrame, queries: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and the maximum dimension across vectors and queries."""
    combined = vectors.withColumn("counted", lit(True)).union(
        queries.withColumn("counted", lit(False))
    )
    count, dimension = combined.agg(
        count_if("counted"), F.max(F.size("embedding"))
    ).first()
    return count, dimension or 1


def _sample_queries(queries: DataFrame, size: int, seed: int) -> pa.Table:
    return (
        queries.orderBy(xxhash64(lit(seed), "vec_id", "embedding"))
        .limit(size)
        .distinct()
        .toArrow()
    )


def _brute_force_search(
    vectors: DataFrame, sample: pa.Table, k: int, dimension: int
) -> DataFrame:
    """Return a small sample's exact neighbours, each with its ``embedding`` and its query's index (``place``)."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Vectors(sample, dimension)
        for batch in split_batches_by_bytes(batches, "embedding"):
            all_pairs_block = np.arange(len(sample)), np.arange(len(batch))
            query_indices, vector_indices, scores = find_top_k_matches(
                queries, Vectors(pa.table(batch), dimension), [all_pairs_block], k
            )
            matches = {
                "query_id": queries.ids[query_indices],
                "place": query_indices,
                "score": scores,
            }
            yield pa.record_batch(
                dict(zip(batch.schema.names, batch.take(vector_indices).columns))
                | matches
            )

    return _rank_top_k(
        vectors.mapInArrow(
            search_batches,
            _extend_schema(vectors, "query_id long, place long, score double"),
        ),
        k,
    )


def _tune_probe_depth(
    recall: float, lsh: CrossPolytopes, sample: pa.Table, ground_truth: pa.Table
) -> int:
    """Return the minimum number of probes per table that reaches ``recall`` on the sample."""
    unit_vectors = Vectors(sample, lsh.dimension).units
    query_indices = ground_truth["place"].to_numpy()
    neighbour_buckets = lsh.buckets(Vectors(ground_truth, lsh.dimension).units)
    min_depths = np.full(len(ground_truth), np.inf)
    target_hits = math.ceil(min(recall, 1) * len(ground_truth))
    depth = 1
    while np.isfinite(min_depths).sum() < target_hits:
        depth *= 4
        for query_index in np.unique(query_indices[np.isinf(min_depths)]):
            is_hit = (
                lsh.probes(unit_vectors[[query_index]], depth)
                == neighbour_buckets[query_indices == query_index, :, None]
            ).any(axis=1)
            min_depths[query_indices == query_index] = np.where(
                is_hit.any(axis=1), is_hit.argmax(axis=1) + 1, np.inf
            )
    return int(np.sort(min_depths)[:target_hits].max(initial=1))


def _assign_to_cells(
    vectors: DataFrame, lsh: CrossPolytopes, depth: int, cell_bits: int
) -> DataFrame:
    """Return one row per vector and probed cell (``group``), with the ``buckets`` probed in that cell.

    A cell has 2 ** ``cell_bits`` buckets. They must belong to one hash table, so no vector appears twice in a cell.
    """

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_size = _NUMBERS_PER_BATCH // max(lsh.dimension, depth * lsh.tables) + 1
        for batch in (
            chunk
            for input_batch in batches
            for chunk in pa.table(input_batch).to_batches(batch_size)
        ):
            unit_vectors = Vectors(pa.table(batch), lsh.dimension).units
            buckets = (
                lsh.buckets(unit_vectors)
                if depth == 1
                else lsh.probes(unit_vectors, depth).reshape(len(batch), -1)
            )
            buckets = np.sort(buckets, axis=1)
            cells = buckets >> cell_bits
            starts = np.flatnonzero(np.diff(cells, axis=1, prepend=-1))
            rows = batch.take(starts // buckets.shape[1])
            rows = rows.append_column("group", pa.array(cells.ravel()[starts]))
            yield rows.append_column(
                "buckets",
                unflatten_lists(buckets.ravel(), np.append(starts, buckets.size)),
            )

    return vectors.mapInArrow(
        assign_batches, _extend_schema(vectors, "group long, buckets array<long>")
    )


def _search_tile(asked: pa.Table, stored: pa.Table, k: int, dimension: int) -> pa.Table:
    queries = Vectors(asked, dimension)
    vectors = Vectors(stored, dimension)
    queries_by_bucket = _group_by_bucket(asked)
    vectors_by_bucket = _group_by_bucket(stored)
    blocks = (
        (queries_by_bucket[bucket], vector_indices)
        for bucket, vector_indices in vectors_by_bucket.items()
        if bucket in queries_by_bucket
    )
    query_indices, vector_indices, scores = find_top_k_matches(
        queries, vectors, blocks, k
    )
    return pa.table(
        {
            "query_id": queries.ids[query_indices],
            "vec_id": vectors.ids[vector_indices],
            "score": scores,
        }
    )


def _group_by_bucket(table: pa.Table) -> dict[int, np.ndarray]:
    buckets, offsets = flatten_lists(table["buckets"].combine_chunks())
    order = np.argsort(buckets)
    starts = run_offsets(buckets[order])[:-1]
    row_indices = np.repeat(np.arange(len(table)), np.diff(offsets))[order]
    return dict(zip(buckets[order[starts]].tolist(), np.split(row_indices, starts[1:])))


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Rank each query's matches and keep the top ``k``. Spark pushes this limit down before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        matches.withColumn("rank", dense_rank().over(rank_window))
        .filter(col("rank") <= k)
        .distinct()
    )


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])
