"""Connected components of an undirected graph by repeated contraction.

In each pass every node merges into the neighbour with the lowest pseudo-random priority, which shrinks even a long
chain by a constant factor (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions",
2018). Neighbours are only aggregated, never collected into a list, so there is no limit on node degree.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from floodrate.operators.joins import lookup_join
from floodrate.workspace import reliable_checkpoint

# Once the contracted graph has at most this many edges, a single task labels it faster than further passes would.
SINGLE_TASK_MAX_EDGES = 500_000


def connected_components(
    edges: DataFrame, single_task_max_edges: int = SINGLE_TASK_MAX_EDGES
) -> DataFrame:
    """Return one row per ``node`` in the edge list (``a``, ``b``), with its ``component`` label.

    Each component is labelled with the ID of one of its nodes. Nodes without an edge to another node are excluded.
    """
    graph = _canonicalize_edges(edges)
    contractions = []
    while graph.count() > single_task_max_edges:
        contractions.append(
            reliable_checkpoint(_min_priority_neighbours(graph, seed=len(contractions)))
        )
        graph = _canonicalize_edges(
            _relabel(_relabel(graph, "a", contractions[-1]), "b", contractions[-1])
        )

    schema = graph.select(col("a").alias("node"), col("b").alias("component")).schema
    labels = reliable_checkpoint(
        graph.coalesce(1).mapInArrow(_label_small_graph, schema)
    )
    for contraction in reversed(contractions):
        labels = reliable_checkpoint(_relabel(contraction, "component", labels))
    return labels


def find_component_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Map nodes 0 to ``num_nodes`` - 1 to the lowest node reachable through the edges (``a``, ``b``), in memory.

    Hooks each root to its lowest adjacent root and applies path compression, until no edge connects two trees.
    """
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return reliable_checkpoint(
        non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _min_priority_neighbours(graph: DataFrame, seed: int) -> DataFrame:
    def hash_priority(node_col: str):
        return xxhash64(lit(seed), node_col)

    min_endpoint = when(hash_priority("a") <= hash_priority("b"), col("a")).otherwise(
        col("b")
    )
    candidates = graph.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", hash_priority("offer")).alias("component")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    lookup_df = labels.select(
        col("node").alias(column), col("component").alias("_label")
    )
    return (
        lookup_join(df, lookup_df, [column], "left")
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_batches = list(batches)
    if not edge_batches:
        return
    nodes = pa.concat_arrays(
        [batch[endpoint] for endpoint in ("a", "b") for batch in edge_batches]
    ).dictionary_encode()
    root = find_component_roots(
        *np.split(nodes.indices.to_numpy(), 2), len(nodes.dictionary)
    )
    yield pa.record_batch(
        {"node": nodes.dictionary, "component": nodes.dictionary.take(root)}
    )
