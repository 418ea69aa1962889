"""Distributed top-k vector search, where neither the queries nor the vectors need to fit on one machine.

Vectors are hash-partitioned into shards of bounded size, each with its own index, and queries into
blocks. Each task searches one shard for one block, and the top-k results are merged per query.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from feedweir.llm.stored import store
from feedweir.llm.tasks import flat_values, list_array, ship_package

VEC_ID, EMBEDDING = "vec_id", "embedding"

# Target number of vector components per shard and per query block: 16,384 vectors of 64 dimensions.
SHARD_VALUES = BLOCK_VALUES = 1 << 20

Index = dict[str, np.ndarray]


class TopKBuffer:
    """Tracks the ``k`` lowest costs per query and their shard positions, breaking ties by lowest position."""

    def __init__(self, num_queries: int, k: int, dtype: type = np.float64) -> None:
        self.unfilled = np.iinfo(np.int64).max
        self.costs = np.full(
            (num_queries, k), np.inf if dtype == np.float64 else self.unfilled, dtype
        )
        self.positions = np.full((num_queries, k), self.unfilled)
        self.examined = 0

    def worst(self, query_idx: np.ndarray) -> np.ndarray:
        """Return each query's k-th lowest cost, the threshold for entering its top k."""
        return self.costs[query_idx, -1]

    def offer(
        self, query_idx: np.ndarray, positions: np.ndarray, costs: np.ndarray
    ) -> None:
        """Merge candidates, given as three parallel arrays, into the top k. Never pass the same candidate twice."""
        affected = np.unique(query_idx)
        k = self.costs.shape[1]
        query_idx = np.concatenate([np.repeat(affected, k), query_idx])
        positions = np.concatenate([self.positions[affected].ravel(), positions])
        costs = np.concatenate([self.costs[affected].ravel(), costs])
        order = np.lexsort((positions, costs, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], affected)[:, None] + np.arange(k)
        ]
        self.positions[affected], self.costs[affected] = positions[top_k], costs[top_k]


@dataclass(frozen=True)
class ShardedIndex:
    """A stored index with one row per shard and dimension: ascending ``vec_ids``, ``vectors`` and the index arrays."""

    rows: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        build_index: Callable[[np.ndarray], Index],
        index_schema: str,
        shard_values: int = SHARD_VALUES,
        folder: str | None = None,
    ) -> ShardedIndex:
        """Index each shard with ``build_index`` and store the result in a new ``folder``.

        ``vectors`` should be the output of ``filter_valid_vectors``.
        """

        def index_shard(key: tuple, shard: pa.Table) -> pa.Table:
            ids, matrix = _deduplicate_vectors(shard)
            arrays = {"vec_ids": ids, "vectors": matrix, **build_index(matrix)}
            list_columns = {
                name: list_array(array.ravel(), [array.size])
                for name, array in arrays.items()
            }
            return pa.table(
                {
                    "dimensions": pa.array(key[:1]),
                    "shard": pa.array(key[1:]),
                    **list_columns,
                }
            )

        ship_package(vectors.sparkSession)
        sharded_df, num_shards = _assign_partitions(vectors, "shard", shard_values)
        vector_type = vectors.schema[EMBEDDING].dataType.simpleString()
        schema = f"dimensions int, shard int, vec_ids array<bigint>, vectors {vector_type}, {index_schema}"
        return cls(
            store(
                sharded_df.groupBy("dimensions", "shard").applyInArrow(
                    index_shard, schema
                ),
                folder,
            ).rows,
            num_shards,
        )

    @classmethod
    def of_rows(cls, df: DataFrame) -> ShardedIndex:
        """Restore an index from previously stored rows."""
        return cls(df, (df.agg(F.max("shard")).first()[0] or 0) + 1)

    def search(
        self,
        queries: DataFrame,
        k: int,
        search_shard: Callable[[Index, np.ndarray, int], TopKBuffer],
        cost_type: pa.DataType,
        exclude_self: bool,
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Return the ``k`` lowest-cost matches per query across shards: ``query_id``, ``rank``, ``vec_id``, ``cost``."""
        if k < 1:
            raise ValueError("k must be at least 1")
        arrow_schema = pa.schema(
            {"query_id": pa.int64(), VEC_ID: pa.int64(), "cost": cost_type}
        )

        def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not shard.num_rows or not block.num_rows:
                return arrow_schema.empty_table()
            index = {
                field.name: flat_values(shard[field.name])
                for field in shard.schema
                if field.type.num_fields
            }
            index["vectors"] = index["vectors"].reshape(len(index["vec_ids"]), -1)
            query_ids, matrix = _deduplicate_vectors(block)
            top_k = search_shard(
                index, matrix, min(k + exclude_self, len(index["vec_ids"]))
            )
            query_ids = np.repeat(query_ids, top_k.positions.shape[1])
            costs = top_k.costs.ravel().astype(cost_type.to_pandas_dtype())
            return pa.table(
                [query_ids, index["vec_ids"][top_k.positions.ravel()], costs],
                schema=arrow_schema,
            )

        ship_package(queries.sparkSession)
        blocks_df, num_blocks = _assign_partitions(queries, "block", block_values)
        tile_keys = ("dimensions", "shard", "block")
        shard_tiles = self.rows.withColumn("block", _explode_range(num_blocks)).groupBy(
            *tile_keys
        )
        query_tiles = blocks_df.withColumn(
            "shard", _explode_range(self.shards)
        ).groupBy(*tile_keys)
        schema = f"query_id bigint, vec_id bigint, cost {'bigint' if cost_type == pa.int64() else 'double'}"
        candidates_df = shard_tiles.cogroup(query_tiles).applyInArrow(
            search_tile, schema
        )
        if exclude_self:
            candidates_df = candidates_df.where(col("query_id") != col(VEC_ID))
        rank = row_number().over(Window.partitionBy("query_id").orderBy("cost", VEC_ID))
        return candidates_df.select(
            "query_id", rank.alias("rank"), VEC_ID, "cost"
        ).where(col("rank") <= k)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a non-empty vector of finite values."""
    is_finite = forall(EMBEDDING, lambda x: F.abs(x.cast("double")) < float("inf"))
    valid_df = vectors.where(isnotnull(VEC_ID) & (size(EMBEDDING) > 0) & is_finite)
    return valid_df.select(col(VEC_ID).cast("bigint").alias(VEC_ID), EMBEDDING)


def recall(retrieved_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of query-vector pairs in ``exact_df`` that were retrieved, or 1 if ``exact_df`` is empty."""
    hits_df = retrieved_df.select("query_id", VEC_ID, lit(1).alias("hit"))
    hit_rate = (
        exact_df.join(hits_df, ["query_id", VEC_ID], "left")
        .agg(avg(coalesce("hit", lit(0))))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate


def _assign_partitions(
    vectors: DataFrame, partition_col: str, values_per_partition: int
) -> tuple[DataFrame, int]:
    num_partitions = max(
        1,
        -(
            -(vectors.agg(F.sum(size(EMBEDDING))).first()[0] or 0)
            // values_per_partition
        ),
    )
    partition_id = pmod(xxhash64(lit(partition_col), VEC_ID), lit(num_partitions)).cast(
        "int"
    )
    return (
        vectors.withColumns(
            {"dimensions": size(EMBEDDING), partition_col: partition_id}
        ),
        num_partitions,
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _deduplicate_vectors(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids, first_indices = np.unique(vectors[VEC_ID].to_numpy(), return_index=True)
    return (
        ids,
        flat_values(vectors[EMBEDDING]).reshape(vectors.num_rows, -1)[first_indices],
    )
