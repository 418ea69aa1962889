"""Exact top-k inner product search using Fagin's threshold algorithm over sorted per-dimension lists.

A query scans each dimension's list in descending order, or ascending if its own component is negative, and
computes the full score of every vector it encounters. No unseen vector can score above the threshold: the
query's inner product with the values at the current depth. The scan stops once the k-th best score exceeds it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, transform
from pyspark.sql.types import IntegralType

from feedweir.llm.vectors import (
    BLOCK_VALUES,
    EMBEDDING,
    SHARD_VALUES,
    VEC_ID,
    TopKBuffer,
    Index,
    ShardedIndex,
    filter_valid_vectors,
)

# Number of scores computed at once.
_SCORES_PER_STEP = 1 << 20


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Return the valid vectors with each component x quantized to floor(scale * x), which makes scores exact."""
    quantized = transform(EMBEDDING, lambda x: floor(x.cast("double") * scale))
    return filter_valid_vectors(vectors).withColumn(EMBEDDING, quantized)


def build_sorted_lists(
    vectors: DataFrame, shard_values: int = SHARD_VALUES, folder: str | None = None
) -> ShardedIndex:
    """Build an index by sorting each shard's vectors along every dimension.

    Rows without an id are dropped, as are vectors that are null, empty or contain a null or non-finite
    component. Rows are deduplicated, and an empty table produces an index that returns no matches.
    """
    return ShardedIndex.build(
        filter_valid_vectors(vectors),
        build_shard_lists,
        "lists array<int>",
        shard_values,
        folder,
    )


def top_inner_products(
    index: ShardedIndex,
    queries: DataFrame,
    k: int,
    exclude_own: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to ``k`` highest-scoring matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties go to the smaller ``vec_id``. The score is a bigint if both sides hold integers, otherwise a double.
    A query is compared with vectors of the same dimension, by default excluding the one with its own id.
    Invalid queries produce no rows, and duplicate queries count once.
    """
    element_types = (
        index.rows.schema["vectors"].dataType.elementType,
        queries.schema[EMBEDDING].dataType.elementType,
    )
    cost_type = (
        pa.int64()
        if all(isinstance(data_type, IntegralType) for data_type in element_types)
        else pa.float64()
    )
    matches = index.search(
        filter_valid_vectors(queries),
        k,
        search_lists,
        cost_type,
        exclude_own,
        block_values,
    )
    return matches.select("query_id", "rank", VEC_ID, (0 - col("cost")).alias("score"))


def build_shard_lists(vectors: np.ndarray) -> Index:
    """Return the vector positions for each dimension, sorted by ascending value in that dimension."""
    return {"lists": np.argsort(vectors, axis=0, kind="stable").astype(np.int32)}


def search_lists(index: Index, queries: np.ndarray, k: int) -> TopKBuffer:
    """Run the threshold algorithm on one shard, using negated scores as costs.

    The scan depth grows by half each round. Active queries share their candidates, so each round is
    scored as one matrix product.
    """
    dtype, relative_error = _choose_precision(index["vectors"], queries)
    vectors = index["vectors"].astype(dtype)
    queries = queries.astype(dtype)
    ascending = index["lists"].reshape(vectors.shape)
    descending = ascending[::-1]
    dimensions = np.arange(vectors.shape[1])
    tolerance = relative_error * (np.abs(queries) @ np.abs(vectors).max(axis=0))
    top_k = TopKBuffer(len(queries), k, dtype)
    seen = np.zeros(len(vectors), bool)
    active_indices, depth = np.arange(len(queries)), 0
    while len(active_indices):
        active_queries = queries[active_indices]
        next_depth = depth + depth // 2 + 1
        is_candidate = np.zeros(len(vectors), bool)
        is_candidate[
            descending[depth:next_depth, (active_queries >= 0).any(axis=0)]
        ] = True
        is_candidate[ascending[depth:next_depth, (active_queries < 0).any(axis=0)]] = (
            True
        )
        _look_up(
            top_k,
            active_indices,
            active_queries,
            vectors,
            np.flatnonzero(is_candidate & ~seen),
        )
        seen, depth = seen | is_candidate, next_depth
        if seen.all():
            break
        upper_bounds = vectors[descending[depth], dimensions]
        lower_bounds = vectors[ascending[depth], dimensions]
        threshold = (
            np.maximum(active_queries, 0) @ upper_bounds
            + np.minimum(active_queries, 0) @ lower_bounds
        )
        # An unseen vector that ties the k-th score could still win the tie-break on id.
        active_indices = active_indices[
            -top_k.worst(active_indices) <= threshold + tolerance[active_indices]
        ]
    return top_k


def _look_up(
    top_k: TopKBuffer,
    query_indices: np.ndarray,
    queries: np.ndarray,
    vectors: np.ndarray,
    candidates: np.ndarray,
) -> None:
    batch_size = max(1, _SCORES_PER_STEP // len(queries))
    for positions in (
        candidates[start : start + batch_size]
        for start in range(0, len(candidates), batch_size)
    ):
        costs = -(queries @ vectors[positions].T)
        rows, columns = np.nonzero(costs <= top_k.worst(query_indices)[:, None])
        top_k.offer(query_indices[rows], positions[columns], costs[rows, columns])
        top_k.examined += costs.size


def _choose_precision(vectors: np.ndarray, queries: np.ndarray) -> tuple[type, float]:
    """Return the fastest dtype that can represent the scores, and a bound on its relative rounding error."""
    score_bound = (
        np.abs(queries.astype(float)) @ np.abs(vectors.astype(float)).max(axis=0)
    ).max()
    is_integer = vectors.dtype.kind == queries.dtype.kind == "i"
    if score_bound >= (2.0**63 if is_integer else np.inf):
        raise OverflowError("the components are too large for their inner products")
    if not is_integer:
        return np.float64, 2 * (vectors.shape[1] + 1) * np.finfo(float).eps
    return np.float64 if score_bound < 2.0**52 else np.int64, 0
