"""Score documents with a sharded n-gram model.

No executor holds the whole model. Each document's n-grams are shuffled in packets to the shards that store them, and
only per-document sums are returned. Scoring is stateless, so the packets for a hot shard are split across many tasks.
"""

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    least,
    lit,
    log10,
    pmod,
    rint,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from floodrate.llm.batches import (
    split_batches_by_bytes,
    flatten_lists,
    unflatten_lists,
    run_offsets,
)
from floodrate.llm.corpus import select_texts
from floodrate.llm.ngram_model import BLOCK_BYTES, NgramModel, Shards
from floodrate.llm.ngram_trie import Trie
from floodrate.llm.ngrams import (
    HASHED,
    Block,
    Ngrams,
    approximate_argsort,
    truncate_context,
    sort_keys,
)
from floodrate.llm.packets import pack, unpack
from floodrate.llm.partial_sums import (
    PARTIAL_SUMS_SCHEMA,
    merge_partial_sums,
    partial_sums,
)
from floodrate.operators.joins import hint_if_small, lookup_join
from floodrate.operators.parallel import get_shuffle_partition_count
from floodrate.workspace import reliable_checkpoint, eager_shuffle_cleanup

# Token scores are rounded to a multiple of this unit so that sums are exact and order-independent.
_SCORE_UNIT = -(2.0**-20)

# Each row populates the columns of a single message type and leaves the rest null.
_FREQUENT_TOKENS_SCHEMA = "key long, tokens long, base double"
_REQUEST_SCHEMA = (
    f"{_FREQUENT_TOKENS_SCHEMA}, route array<long>, ngrams binary, runs binary"
)
_RESPONSE_SCHEMA = f"{_FREQUENT_TOKENS_SCHEMA}, {PARTIAL_SUMS_SCHEMA}, token long, share double, weight double"


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs``.

    Both scores are log10 probabilities of the whole text, including its end token. ``base_score`` uses the unigram
    model, (c + 0.5) / (N + 0.5 (V + 1)), which treats all unseen tokens as one. A null or empty text has only the end
    token. Rows with null or duplicate ids are scored by their own text, and empty input returns no rows.
    """
    texts = _add_document_key(select_texts(docs))
    denominator = model.tokens + 0.5 * (model.distinct_tokens + 1)
    with eager_shuffle_cleanup(docs.sparkSession):
        responses = reliable_checkpoint(
            _query_shards(texts, model, (model.short_id_counts + 0.5) / denominator)
        )

    # For a token without a short id, the response holds the probability terms that do not depend on its count.
    unigram_prob = (zeroifnull("count") + 0.5) / denominator
    probability = least(col("share") + col("weight") * unigram_prob, lit(1.0))
    rare_scores = lookup_join(
        responses.dropna(subset="token"), model.words, ["token"], "left"
    ).select(
        "key",
        lit(1).alias("tokens"),
        isnull("count").cast("int").alias("unknown"),
        log10(unigram_prob).alias("base"),
        rint(log10(probability) / _SCORE_UNIT).cast("long").alias("amount"),
    )
    partials = [
        rare_scores,
        responses.select("key", "tokens", "base").dropna(),
        merge_partial_sums(responses.dropna(subset="bucket")),
    ]
    partials = functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), partials
    )
    totals = partials.groupBy("key").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in rare_scores.columns[1:])
    )
    return texts.join(totals, "key").selectExpr(
        "doc_id",
        "tokens DIV copies AS n_tokens",
        "(tokens - unknown) DIV copies AS n_known",
        "base / copies AS base_score",
        f"amount DIV copies * {_SCORE_UNIT} AS score",
    )


def _add_document_key(texts: DataFrame) -> DataFrame:
    """Add a join ``key`` below ``HASHED`` and ``copies``, the number of exact duplicate rows that share it.

    The key is the document id if that is unique and in range, and a hash of the id and text otherwise.
    """
    is_in_range = col("doc_id").between(0, HASHED - 1).eqNullSafe(True)
    invalid_ids = reliable_checkpoint(
        texts.groupBy("doc_id")
        .count()
        .where((col("count") > 1) | ~is_in_range)
        .selectExpr("doc_id AS id")
    )
    if invalid_ids.isEmpty():
        return texts.withColumns({"key": col("doc_id"), "copies": lit(1)})
    hinted_ids = hint_if_small(invalid_ids)
    id_matches = col("doc_id").eqNullSafe(col("id"))
    valid = texts.join(hinted_ids, id_matches, "left_anti").withColumns(
        {"key": col("doc_id"), "copies": lit(1)}
    )
    hashed = texts.join(hinted_ids, id_matches, "left_semi").withColumn(
        "key", pmod(xxhash64("doc_id", "text"), HASHED)
    )
    return valid.unionByName(
        lookup_join(
            hashed, hashed.groupBy("key").agg(count("*").alias("copies")), ["key"]
        )
    )


def _query_shards(
    texts: DataFrame, model: NgramModel, unigram_probs: np.ndarray
) -> DataFrame:
    """Look up each text's n-grams in the model shards and return ``_RESPONSE_SCHEMA`` rows.

    ``unigram_probs`` is indexed by short id.
    """
    short_ids, shards = model.short_ids, model.shards
    num_buckets = max(
        get_shuffle_partition_count(texts.sparkSession), len(shards[-1].firsts)
    )
    request_schema, response_schema = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (_REQUEST_SCHEMA, _RESPONSE_SCHEMA)
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", BLOCK_BYTES):
            block = Block(batch["text"], short_ids)
            keys = batch["key"].to_numpy()
            yield _build_record_batch(
                request_schema, _score_frequent_tokens(block, keys, unigram_probs)
            )
            yield _build_record_batch(
                request_schema, _build_request_packets(block, keys, shards)
            )

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie_loaders = [
            functools.lru_cache(maxsize=1)(order_shards.open) for order_shards in shards
        ]
        for batch in split_batches_by_bytes(batches, "ngrams", BLOCK_BYTES):
            yield _build_record_batch(
                response_schema,
                {name: batch[name].drop_null() for name in ("key", "tokens", "base")},
            )
            requests = batch.select(["route", "ngrams", "runs"]).drop_null()
            routes = flatten_lists(requests["route"])[0].reshape(-1, len(shards))
            for start, end in itertools.pairwise(run_offsets(sort_keys(routes.T))):
                tries = [
                    load_trie(shard)
                    for load_trie, shard in zip(trie_loaders, routes[start].tolist())
                ]
                ngrams, runs = unpack(
                    requests["ngrams"][start:end], len(shards) + 1
                ), unpack(requests["runs"][start:end], 2)
                yield from (
                    _build_record_batch(response_schema, columns)
                    for columns in _score_ngrams(
                        ngrams, *runs, tries, unigram_probs, num_buckets
                    )
                )

    requests_df = texts.select("key", "text").mapInArrow(
        build_requests, _REQUEST_SCHEMA
    )
    return (
        requests_df.hint("rebalance", "route", "key")
        .sortWithinPartitions("route")
        .mapInArrow(process_requests, _RESPONSE_SCHEMA)
    )


def _score_frequent_tokens(
    block: Block, keys: np.ndarray, unigram_probs: np.ndarray
) -> dict:
    """Count each text's tokens that have a short id and sum their contribution to its ``base`` score."""
    is_frequent, (symbols,), starts = (
        block.words < HASHED,
        block.ngrams(1),
        block.offsets[:-1],
    )
    log_probs = np.log10(unigram_probs[block.words * is_frequent]) * is_frequent
    token_counts = np.add.reduceat(is_frequent[symbols], starts, dtype=np.int64)
    return {
        "key": keys,
        "tokens": token_counts,
        "base": np.add.reduceat(log_probs[symbols], starts),
    }


def _build_request_packets(
    block: Block, keys: np.ndarray, shards: list[Shards]
) -> dict:
    """Build one packet per *route* (one shard of each n-gram order). ``runs`` holds its n-gram count per key."""
    ngrams = block.ngrams(len(shards) + 1)
    shard_ids = [
        block.shards(truncate_context(ngrams, order), order_shards.firsts)
        for order, order_shards in enumerate(shards, start=2)
    ]
    sort_idx = approximate_argsort(routes := sort_keys(shard_ids))
    routes = routes.take(sort_idx)
    doc_idx = (
        np.arange(len(keys), dtype=np.int32)
        .repeat(np.diff(block.offsets))
        .take(sort_idx)
    )
    packet_offsets = run_offsets(routes)
    doc_offsets = run_offsets(sort_keys([routes, doc_idx]))
    packet_routes = np.stack(
        [ids[sort_idx[packet_offsets[:-1]]] for ids in shard_ids], axis=1
    )
    return {
        "route": unflatten_lists(
            packet_routes.ravel(), np.arange(len(packet_offsets)) * len(shard_ids)
        ),
        "ngrams": pack(
            (block.words.take(symbols.take(sort_idx)) for symbols in ngrams),
            packet_offsets,
        ),
        "runs": pack(
            [keys[doc_idx[doc_offsets[:-1]]], np.diff(doc_offsets)],
            np.searchsorted(doc_offsets, packet_offsets),
        ),
    }


def _score_ngrams(
    ngrams: Ngrams,
    keys: np.ndarray,
    run_lengths: np.ndarray,
    tries: list[Trie],
    unigram_probs: np.ndarray,
    num_buckets: int,
) -> Iterator[dict]:
    """Yield the probability terms of rare tokens, then the partial score sums of frequent tokens.

    A token's probability is ``share + weight * unigram_prob``.
    """
    shares, weights, words = 0, 1, ngrams[-1]
    for order, trie in enumerate(tries, start=2):
        share, weight = trie.look_up(truncate_context(ngrams, order))
        shares = share + weight * shares
        weights = weight * weights

    key_idx = np.repeat(np.arange(len(keys)), run_lengths)
    is_rare = words >= HASHED
    rare = np.flatnonzero(is_rare)
    frequent = np.flatnonzero(~is_rare)
    yield {
        "key": keys[key_idx[rare]],
        "token": words[rare],
        "share": shares[rare],
        "weight": weights[rare],
    }

    # Quantization error can push a probability slightly above 1.
    probabilities = np.minimum(
        shares[frequent] + weights[frequent] * unigram_probs[words[frequent]], 1
    )
    score_sums = np.bincount(
        key_idx[frequent], np.rint(np.log10(probabilities) / _SCORE_UNIT), len(keys)
    )
    yield partial_sums(keys, score_sums.astype(np.int64), num_buckets)


def _build_record_batch(schema: pa.Schema, columns: dict) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema,
    )
