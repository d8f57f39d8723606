"""An exact Jaccard self-join over word shingles, using prefix filtering under several global orderings.

1. Texts with identical shingle sets collapse into one node, and ``sifting`` prunes the nodes that are mostly unique.
2. The first ordering puts the rarest shingles first. Nodes that share a shingle in that prefix form a *bucket*, and
   one member of each bucket is chosen as its leader.
3. A member and its leader are a candidate pair if their prefixes also overlap under every other ordering. Only then
   are the full sets joined and compared. This connects a group of near-duplicates of any size in linear time.
4. Members that are still unconnected are filtered and compared with the rest of their bucket in bounded tiles, so no
   link that affects the components is missed.

Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width is a single shingle.
A null or blank text has no shingles and matches nothing. Rows are keyed by both text and id, so null and duplicate ids
are safe, and duplicate rows are linked. An empty corpus returns no rows. Shingles are compared by their 64-bit
hashes.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from floodrate.llm.batches import split_batches_by_bytes
from floodrate.llm.corpus import (
    keep_one_per_group,
    row_key,
    doc_id_sort_key,
    sanitized_text,
)
from floodrate.llm.shingles import HASH_ORDERS, Similarity, digest_shingles
from floodrate.llm.sifting import filter_candidate_sets
from floodrate.llm.tiles import compare_tiles, replicate_into_tiles
from floodrate.operators.components import connected_components, find_component_roots
from floodrate.operators.joins import (
    join_group_summary,
    broadcast_if_small,
    hint_if_small,
    lookup_join,
)
from floodrate.workspace import reliable_checkpoint, eager_shuffle_cleanup

# Approximate number of shingles per tile side. Each text adds a fixed overhead, which bounds the pairs per tile.
TILE_SHINGLES = 300_000
_SHINGLES_PER_TEXT = 256

_HASH_PREFIX_COLUMNS = [f"prefix_{order}" for order in range(HASH_ORDERS)]


class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Candidate filtering runs eagerly in the constructor, and its results are checkpointed.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 80,
        tile_shingles: int = TILE_SHINGLES,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the similarity must be from 1 to 100 percent"
            )
        self._docs = docs
        self._similarity = Similarity(width, percent)
        self._tile_shingles = tile_shingles
        texts = docs.select(row_key(), sanitized_text().alias("text"))
        with eager_shuffle_cleanup(docs.sparkSession):
            self._outlines = reliable_checkpoint(
                _summarize_shingle_sets(texts, self._similarity).withColumn(
                    "node", monotonically_increasing_id()
                )
            )
            self._copies = reliable_checkpoint(_find_duplicate_sets(self._outlines))
            nodes = filter_candidate_sets(
                texts,
                self._outlines.join(self._copies, "node", "left_anti"),
                self._similarity,
            )
            candidate_texts = texts.join(
                broadcast_if_small(nodes.select("row_key", "node")), "row_key"
            )
            self._sets = reliable_checkpoint(
                _build_sets_and_prefixes(
                    candidate_texts.select("node", "text").distinct(), self._similarity
                )
            )
            self._members = reliable_checkpoint(
                _bucket_members(
                    reliable_checkpoint(_rarest_first_prefixes(self._sets, percent))
                )
            )

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component."""
        nodes = self._outlines.select("row_key.doc_id", "size", "node").join(
            hint_if_small(self._labels), "node", "left"
        )
        min_ids = nodes.dropna(subset="component").groupBy("component")
        min_ids = min_ids.agg(
            F.min("doc_id").alias("smallest"), count("*").alias("members")
        )
        nodes = nodes.withColumn("component", coalesce("component", "node"))
        labelled_nodes = join_group_summary(
            nodes, min_ids, ["component"], "members", ["node"], how="left"
        )
        return labelled_nodes.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(smallest, doc_id) AS component_id"
        )

    def survivors(self) -> DataFrame:
        """Return the document with the smallest id (nulls last) in each component, with all its columns."""
        groups = self._outlines.join(hint_if_small(self._labels), "node").select(
            "row_key", "component"
        )
        return keep_one_per_group(
            self._docs, groups.distinct(), [col("component")], doc_id_sort_key()
        )

    def links(self) -> DataFrame:
        """Return every link as ``doc_id``, ``other_id`` and ``same_set``, with the smaller id first.

        Documents with identical sets are represented by the one with the smallest id, and the others link only to it.
        A group of n distinct near-duplicates has about n x n / 2 links, so prefer ``components`` where possible.
        """
        members = self._members.select(
            col("leader").alias("group"), "node", col("node").alias("label")
        ).distinct()
        edges = self._compare(
            members.withColumn("is_left", explode(lit([True, False]))), spanning=False
        )
        pairs = edges.filter("a < b").distinct().withColumn("same_set", lit(False))
        pairs = pairs.union(self._copies.select("node", "original", lit(True)))
        for endpoint in ("a", "b"):
            pairs = lookup_join(
                pairs,
                self._outlines.selectExpr(
                    f"node AS {endpoint}", f"row_key.doc_id AS {endpoint}_id"
                ),
                [endpoint],
            )
        ids = array_sort(array("a_id", "b_id"))
        return pairs.select(
            ids[0].alias("doc_id"), ids[1].alias("other_id"), "same_set"
        )

    @functools.cached_property
    def _labels(self) -> DataFrame:
        """The connected ``component`` of each ``node`` that has at least one link."""
        candidate_pairs = reliable_checkpoint(
            _find_candidate_pairs(self._members, self._sets)
        )
        endpoints = candidate_pairs.selectExpr(
            "leader AS group", "explode(array(leader, node)) AS node"
        ).distinct()
        endpoints = endpoints.selectExpr(
            "*", "node AS label", "node = group AS is_left"
        )
        leader_edges = reliable_checkpoint(self._compare(endpoints, spanning=True))
        remaining_edges = self._compare(
            _find_remaining_comparisons(
                self._members, connected_components(leader_edges)
            ),
            spanning=True,
        )
        return connected_components(
            leader_edges.union(remaining_edges).union(self._copies)
        )

    def _compare(self, nodes: DataFrame, spanning: bool) -> DataFrame:
        """Return edges (``a``, ``b``) between the ``label``s of similar left and right nodes in each ``group``.

        If ``spanning`` is set, each tile emits only a spanning forest that connects the same labels.
        """
        nodes = self._sets.drop(*_HASH_PREFIX_COLUMNS).join(
            broadcast_if_small(nodes), "node"
        )
        tiles = replicate_into_tiles(
            nodes,
            col("size") + _SHINGLES_PER_TEXT,
            self._tile_shingles,
            spread_by=["node"],
        )
        return compare_tiles(
            tiles,
            functools.partial(_link_tile, self._similarity, spanning),
            "a long, b long",
        )


def _summarize_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the ``size`` and 128-bit ``digest`` of each text's shingle set."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            sets = similarity.sets_of(batch["text"])
            summary = {
                "size": [*map(len, sets)],
                "digest": [*map(digest_shingles, sets)],
            }
            yield pa.record_batch({"row_key": batch["row_key"], **summary})

    return texts.mapInArrow(
        summarize_batches,
        f"row_key {dict(texts.dtypes)['row_key']}, size long, digest binary",
    )


def _build_sets_and_prefixes(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Build each node's shingle set and its prefix under each hash ordering.

    Prefixes keep 32 bits per shingle, which can cause false positives but never false negatives.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            sets = similarity.sets_of(batch["text"])
            prefixes = zip(
                *(
                    similarity.prefixes_of(shingles).astype(np.int32)
                    for shingles in sets
                )
            )
            columns = {
                "node": batch["node"],
                "size": [*map(len, sets)],
                "shingles": sets,
            }
            yield pa.record_batch(
                columns | dict(zip(_HASH_PREFIX_COLUMNS, map(list, prefixes)))
            )

    prefix_schema = ", ".join(f"{name} array<int>" for name in _HASH_PREFIX_COLUMNS)
    return texts.mapInArrow(
        shingle_batches, f"node long, size long, shingles array<long>, {prefix_schema}"
    )


def _find_duplicate_sets(summaries: DataFrame) -> DataFrame:
    """Map each duplicate ``node`` to its ``original``, the node with the same set and the smallest document id."""
    nodes = summaries.filter("size > 0").select("digest", "node", "row_key.doc_id")
    canonical_node = F.min(struct(doc_id_sort_key(), "node"))["node"]
    groups = (
        nodes.groupBy("digest")
        .agg(canonical_node.alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = join_group_summary(
        nodes, groups, ["digest"], "copies", spread_by=["node"]
    )
    return duplicates.filter("node != original").select("node", "original")


def _rarest_first_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per ``node`` and prefix ``shingle`` that also occurs in another node.

    ``reach`` is the positional filter's upper bound on the size of a matching set: if a shingle is the first that two
    sets share, their overlap is limited to the shingles from that position on.
    """
    entries = sets.select("node", "size", explode("shingles").alias("shingle"))
    shared_shingles = entries.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(
        desc("count"), desc("shingle")
    )
    entries = lookup_join(entries, shared_shingles, ["shingle"]).withColumn(
        "rest", row_number().over(frequency_window).cast("long")
    )
    prefixes = entries.filter(f"100 * rest >= {percent} * size")
    return prefixes.selectExpr(
        "shingle",
        "node",
        "size",
        f"rest * {100 + percent} DIV {percent} - size AS reach",
    )


def _bucket_members(entries: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``leader`` of every bucket in which it could have a match.

    The leader is the member with the highest ratio of ``reach`` to ``size``. ``may_follow`` is true if the node and
    the leader satisfy each other's size bounds.
    """
    buckets = entries.groupBy("shingle").agg(
        F.max(struct(col("reach") / col("size"), "node", "size", "reach")).alias(
            "best"
        ),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        count("*").alias("bucket_size"),
    )
    members = join_group_summary(
        entries,
        buckets.filter("bucket_size > 1"),
        ["shingle"],
        "bucket_size",
        spread_by=["node"],
    )
    members = members.filter("reach >= least_size AND size <= most_reach")
    return members.groupBy(col("best.node").alias("leader"), "node").agg(
        bool_or(expr("reach >= best.size AND size <= best.reach")).alias("may_follow"),
        F.max("bucket_size").alias("bucket_size"),
    )


def _find_candidate_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the (``leader``, ``node``) pairs whose prefixes also overlap under every hash ordering."""
    pairs = members.filter("may_follow AND node != leader").select("leader", "node")
    prefixes = sets.select("node", struct(*_HASH_PREFIX_COLUMNS))
    pairs = lookup_join(
        lookup_join(pairs, prefixes.toDF("node", "own"), ["node"]),
        prefixes.toDF("leader", "led"),
        ["leader"],
    )
    for name in _HASH_PREFIX_COLUMNS:
        pairs = pairs.filter(arrays_overlap(f"own.{name}", f"led.{name}"))
    return pairs.select("leader", "node")


def _find_remaining_comparisons(members: DataFrame, components: DataFrame) -> DataFrame:
    """Assign sides within each leader's group so members outside its largest component are compared with all."""
    remaining = members.filter("bucket_size > 2 AND node != leader").join(
        hint_if_small(components), "node", "left"
    )
    remaining = remaining.selectExpr(
        "leader AS group", "node", "coalesce(component, node) AS label"
    )
    largest_components = remaining.groupBy("group", "label").count().groupBy("group")
    largest_components = largest_components.agg(
        F.max(struct("count", "label")).alias("largest"),
        F.sum("count").alias("members"),
    )
    remaining = join_group_summary(
        remaining,
        largest_components.filter("largest.count < members"),
        ["group"],
        "members",
        spread_by=["node"],
    )
    sides = when(col("label") == col("largest.label"), lit([False])).otherwise(
        lit([True, False])
    )
    return remaining.select("group", "node", "label", explode(sides).alias("is_left"))


def _link_tile(
    similarity: Similarity, spanning: bool, left: pa.Table, right: pa.Table
) -> pa.Table:
    left_labels = left["label"].to_numpy()
    right_labels = right["label"].to_numpy()
    sets = (side["shingles"].to_numpy() for side in (left, right))
    i, j = np.nonzero(similarity.links(*sets, left_labels[:, None] != right_labels))
    if not spanning:
        return pa.table({"a": left_labels[i], "b": right_labels[j]})
    labels, label_indices = np.unique(
        np.concatenate([left_labels, right_labels]), return_inverse=True
    )
    roots = labels[
        find_component_roots(
            label_indices[i], label_indices[len(left) + j], len(labels)
        )
    ]
    return pa.table({"a": labels[roots != labels], "b": roots[roots != labels]})
