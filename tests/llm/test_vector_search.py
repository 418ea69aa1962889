import math

import numpy as np
import pytest
from pyspark.sql.functions import greatest, lit

from feedweir.llm.threshold_search import (
    build_sorted_lists,
    quantize,
    search_lists,
    build_shard_lists,
    top_inner_products,
)
from feedweir.llm.vantage_trees import (
    build_vantage_trees,
    nearest_neighbours,
    search_tree,
    build_shard_tree,
)
from feedweir.llm.vectors import ShardedIndex, recall
from tests.support import assert_rows_equal, get_executed_plan

SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    (900, None),
    (901, []),
    (902, [1.0, None, 0.0]),
    (903, [math.nan] * 3),
    (904, [0.0, math.inf, 1.0]),
]


def brute_force_top_k(rows, cost_fn, k):
    for query_id, query in rows:
        costs = sorted(
            (cost_fn(query, vector), i)
            for i, vector in rows
            if i != query_id and len(vector) == len(query)
        )
        yield from (
            (query_id, rank, i, value) for rank, (value, i) in enumerate(costs[:k], 1)
        )


@pytest.fixture
def rows():
    """Return coarsely quantized vectors with many ties. A third are identical, and two have a different dimension."""
    vectors = (np.random.default_rng(1).integers(-3, 4, (90, 3)) / 4).tolist()
    return list(
        enumerate(
            [*vectors, *[[0.5, -0.25, 0.75]] * 45, [0.0] * 3, [1.0, 2.0], [-0.3, 0.1]],
            -20,
        )
    )


def test_top_inner_products_match_brute_force_across_shards_and_blocks(documents, rows):
    vectors_df = quantize(
        documents([*rows, *rows[:5], *INVALID_VECTORS, (None, [9.0] * 3)], SCHEMA), 256
    )
    result_df = top_inner_products(
        build_sorted_lists(vectors_df, shard_values=100),
        vectors_df,
        5,
        block_values=200,
    )
    quantized_rows = [(i, [math.floor(256 * x) for x in vector]) for i, vector in rows]
    expected = brute_force_top_k(
        quantized_rows, lambda a, b: -sum(x * y for x, y in zip(a, b, strict=True)), 5
    )
    assert_rows_equal(result_df, [(*row[:3], -row[3]) for row in expected])
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert (
        "Broadcast" not in (plan := get_executed_plan(result_df))
        and "Cartesian" not in plan
    )


def test_relaxation_of_one_returns_exact_neighbours(documents, rows):
    vectors_df = documents(
        [*rows, *rows[:5], *INVALID_VECTORS, (None, [0.5] * 3)], SCHEMA
    )
    index = build_vantage_trees(vectors_df, leaf_size=2, shard_values=150)
    result_df = nearest_neighbours(index, vectors_df, 10, block_values=200)
    nonzero = [row for row in rows if any(row[1])]
    assert_rows_equal(
        result_df,
        brute_force_top_k(
            nonzero, lambda a, b: math.sqrt(np.square(np.subtract(a, b)).sum()), 10
        ),
    )


def test_persisted_index_serves_new_queries(spark, documents, rows, tmp_path):
    build_sorted_lists(
        documents(rows, SCHEMA), shard_values=100, folder=str(tmp_path / "index")
    )
    index = ShardedIndex.of_rows(spark.read.parquet(str(tmp_path / "index")))
    result_df = top_inner_products(
        index, documents([(116, [0.5, 0.25])], SCHEMA), 1, exclude_own=False
    )
    assert_rows_equal(result_df, [(116, 1, 116, 1.0)])


def test_empty_index_returns_no_results(documents):
    empty_df = documents([], SCHEMA)
    assert top_inner_products(build_sorted_lists(empty_df), empty_df, 3).isEmpty()
    assert nearest_neighbours(
        build_vantage_trees(empty_df), documents([(1, [1.0])], SCHEMA), 3
    ).isEmpty()


def test_recall_is_fraction_of_exact_pairs_retrieved(frame):
    exact_df = frame([(1, 2), (1, 3), (2, 1), (2, 3)], "query_id bigint, vec_id bigint")
    assert (
        recall(exact_df.withColumn("vec_id", greatest("vec_id", lit(2))), exact_df)
        == 0.75
    )


@pytest.mark.parametrize("scale", [1.0, 1000, 10**8])
def test_threshold_search_terminates_early_with_exact_results(scale):
    rng = np.random.default_rng(2)
    vectors, queries = (
        (rng.normal(size=(count, 3)) * scale).astype(type(scale))
        for count in (20_000, 30)
    )
    top_k = search_lists({"vectors": vectors, **build_shard_lists(vectors)}, queries, 5)
    assert (
        top_k.positions
        == np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :5]
    ).all()
    assert top_k.examined < 0.2 * len(vectors) * len(queries)


def test_int64_score_overflow_raises():
    vectors = np.array([[2**40, 1], [1, 2**40]])
    with pytest.raises(OverflowError):
        search_lists({"vectors": vectors, **build_shard_lists(vectors)}, vectors, 1)


def test_relaxation_examines_fewer_candidates_with_bounded_error():
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(8000, 6))
    queries = rng.normal(size=(50, 6))
    index = {"vectors": vectors, **build_shard_tree(16, vectors)}
    exact, relaxed = (
        search_tree(relaxation, index, queries, 10) for relaxation in (1.0, 2.0)
    )
    distances = np.linalg.norm(queries[:, None] - vectors, axis=2)
    assert (exact.positions == np.argsort(distances, axis=1)[:, :10]).all()
    assert relaxed.examined < 0.6 * exact.examined < 0.3 * distances.size
    assert (relaxed.costs <= 2 * exact.costs).all()
    assert (
        np.mean(
            [
                np.isin(a, b).mean()
                for a, b in zip(exact.positions, relaxed.positions, strict=True)
            ]
        )
        >= 0.9
    )


def test_tree_search_distinguishes_nearly_identical_vectors():
    vectors = 1e6 + np.random.default_rng(4).normal(size=(500, 8)) * 1e-6
    top_k = search_tree(
        1.0, {"vectors": vectors, **build_shard_tree(8, vectors)}, vectors[:20], 4
    )
    distances = np.linalg.norm(vectors[:20, None] - vectors, axis=2)
    assert (top_k.positions == np.argsort(distances, axis=1)[:, :4]).all()
