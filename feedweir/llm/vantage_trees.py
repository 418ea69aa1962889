"""Nearest-neighbour search by Euclidean distance, with one vantage-point tree per shard.

A node splits its vectors at the median distance from its vantage point, and records the range of those
distances for each subtree. By the triangle inequality, the gap between that range and the query's distance
to the vantage point is a lower bound on the query's distance to any vector in the subtree. A subtree is
pruned if this bound, times ``relaxation``, exceeds the k-th distance found so far.

A tree is stored as two arrays. ``members`` orders vector positions so that every node is a contiguous slice:
vantage point, inner subtree, outer subtree. ``shells`` holds both distance ranges at each vantage point's index.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists

from feedweir.llm.vectors import (
    BLOCK_VALUES,
    EMBEDDING,
    SHARD_VALUES,
    TopKBuffer,
    Index,
    ShardedIndex,
    filter_valid_vectors,
)

LEAF_SIZE = 64

_TREE_SCHEMA = "members array<int>, shells array<double>, leaf_size array<int>"

# Relative tolerance on distance bounds, so that rounding error never prunes a true neighbour.
_ROUNDING_TOLERANCE = 1e-9
_VALUES_PER_STEP = 1 << 20


def build_vantage_trees(
    vectors: DataFrame,
    leaf_size: int = LEAF_SIZE,
    shard_values: int = SHARD_VALUES,
    folder: str | None = None,
) -> ShardedIndex:
    """Index all valid vectors. Nodes are split by rank, so identical vectors cannot unbalance a tree.

    Rows with a null id, and vectors that are null, empty, zero or have a null or non-finite component, are
    skipped. Duplicate rows are indexed once, and an empty table produces an index that returns no results.
    """
    if leaf_size < 2:
        raise ValueError("a leaf must have room for two vectors")
    return ShardedIndex.build(
        _filter_nonzero_vectors(vectors),
        partial(build_shard_tree, leaf_size),
        _TREE_SCHEMA,
        shard_values,
        folder,
    )


def nearest_neighbours(
    index: ShardedIndex,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    exclude_self: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``score`` is the exact distance in double precision, with ties broken by the smaller ``vec_id``. A
    ``relaxation`` of 1 gives an exact search. Larger values prune more, and each distance is then within that
    factor of the exact result at the same rank. Queries are compared with vectors of the same dimension,
    excluding their own id by default. Invalid queries return no rows, and repeated queries are deduplicated.
    """
    if not 1 <= relaxation < np.inf:
        raise ValueError("the relaxation must be finite and at least 1")
    search_shard = partial(search_tree, relaxation)
    neighbours_df = index.search(
        _filter_nonzero_vectors(queries),
        k,
        search_shard,
        pa.float64(),
        exclude_self,
        block_values,
    )
    return neighbours_df.withColumnRenamed("cost", "score")


def build_shard_tree(leaf_size: int, vectors: np.ndarray) -> Index:
    """Build one shard's tree. Each subtree's vantage point is its vector farthest from the parent vantage point."""
    vectors = vectors.astype(float)
    members = np.arange(len(vectors), dtype=np.int32)
    shells = np.zeros((len(vectors), 2, 2))
    stack = [(0, len(vectors))]
    while stack:
        start, stop = stack.pop()
        if stop - start <= leaf_size:
            continue
        members[[start, stop - 1]] = members[[stop - 1, start]]
        distances = _l2_norms(
            vectors[members[start + 1 : stop]] - vectors[members[start]]
        )
        order = np.argsort(distances, kind="stable")
        members[start + 1 : stop] = members[start + 1 : stop][order]
        for side, (child_start, child_stop) in enumerate(_child_ranges(start, stop)):
            shells[start, side] = distances[
                order[[child_start - start - 1, child_stop - start - 2]]
            ]
            stack.append((child_start, child_stop))
    return {
        "members": members,
        "shells": shells,
        "leaf_size": np.array([leaf_size], np.int32),
    }


def search_tree(
    relaxation: float, index: Index, queries: np.ndarray, k: int
) -> TopKBuffer:
    """Search one shard for a block of queries."""
    search = _TreeSearch(index, queries, k, relaxation)
    search.descend(0, len(search.members), np.arange(len(queries)))
    search.sweep(
        0, len(search.members), np.arange(len(queries)), np.zeros(len(queries))
    )
    return search.best


class _TreeSearch:
    """Vectorized tree traversal for a block of queries, so that each node costs a few array operations.

    ``descend`` first routes each query to its own leaf, which gives a tight k-th distance early.
    ``sweep`` then visits the remaining nodes with only the queries that cannot prune them.
    """

    def __init__(
        self, index: Index, queries: np.ndarray, k: int, relaxation: float
    ) -> None:
        self.vectors = index["vectors"].astype(float)
        self.queries = queries.astype(float)
        self.members = index["members"]
        self.shells = index["shells"].reshape(-1, 2, 2)
        self.leaf_size = index["leaf_size"][0]
        self.relaxation = relaxation
        self.best = TopKBuffer(len(queries), k)
        self.home = np.zeros(len(queries), int)

    def descend(self, start: int, stop: int, query_idx: np.ndarray) -> None:
        if stop - start <= self.leaf_size:
            self.home[query_idx] = start
            self._scan_leaf(start, stop, query_idx)
        elif len(query_idx):
            is_inner = (
                self._distances(start, query_idx)
                <= (self.shells[start, 0, 1] + self.shells[start, 1, 0]) / 2
            )
            for child, mask in zip(
                _child_ranges(start, stop), (is_inner, ~is_inner), strict=True
            ):
                self.descend(*child, query_idx[mask])

    def sweep(
        self, start: int, stop: int, query_idx: np.ndarray, lower_bounds: np.ndarray
    ) -> None:
        should_visit = lower_bounds * self.relaxation <= self.best.worst(query_idx)
        query_idx = query_idx[should_visit]
        lower_bounds = lower_bounds[should_visit]
        if stop - start <= self.leaf_size:
            self._scan_leaf(start, stop, query_idx[self.home[query_idx] != start])
        elif len(query_idx):
            distances = self._distances(start, query_idx)
            in_radius = distances <= self.best.worst(query_idx)
            self.best.offer(
                query_idx[in_radius],
                np.full(in_radius.sum(), self.members[start]),
                distances[in_radius],
            )
            for child, (inner, outer) in zip(
                _child_ranges(start, stop), self.shells[start], strict=True
            ):
                gap = np.maximum(
                    inner - distances, distances - outer
                ) - _ROUNDING_TOLERANCE * (distances + outer)
                self.sweep(*child, query_idx, np.fmax(lower_bounds, gap))

    def _distances(self, node: int, query_idx: np.ndarray) -> np.ndarray:
        self.best.examined += len(query_idx)
        return _l2_norms(self.queries[query_idx] - self.vectors[self.members[node]])

    def _scan_leaf(self, start: int, stop: int, query_idx: np.ndarray) -> None:
        """Prefilter query-vector pairs with a matrix product, then recompute distances for those that pass.

        The matrix product loses precision for nearby vectors.
        """
        positions = self.members[start:stop]
        queries = self.queries[query_idx]
        vectors = self.vectors[positions]
        sq_norms = np.square(queries).sum(axis=1)[:, None] + np.square(vectors).sum(
            axis=1
        )
        too_far = (
            1 - _ROUNDING_TOLERANCE
        ) * sq_norms - 2 * queries @ vectors.T > np.square(self.best.worst(query_idx))[
            :, None
        ]
        pairs = np.argwhere(~too_far)
        batch_size = max(1, _VALUES_PER_STEP // vectors.shape[1])
        for rows, columns in (
            pairs[offset : offset + batch_size].T
            for offset in range(0, len(pairs), batch_size)
        ):
            self.best.offer(
                query_idx[rows],
                positions[columns],
                _l2_norms(queries[rows] - vectors[columns]),
            )
        self.best.examined += too_far.size


def _child_ranges(start: int, stop: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + stop) // 2
    return (start + 1, middle), (middle, stop)


def _l2_norms(differences: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(differences).sum(axis=1))


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return filter_valid_vectors(vectors).filter(exists(EMBEDDING, lambda x: x != 0))
