"""Distributed connected components using alternating large-star and small-star steps.

Both steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) reconnect edges to a smaller
node without increasing the edge count. They aggregate a minimum per node and join it back, so no task has to
collect a node's adjacency list.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    posexplode,
    when,
)

from feedweir.llm.stored import store
from feedweir.operators.joins import join_aggregate


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its root: the smallest reachable node.

    ``edges`` must have two integer columns. Each iteration is materialized under ``folder``.
    """
    endpoints = edges.toDF("one", "other").filter(col("one") != col("other"))
    edges = endpoints.select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    )
    for iteration in count():
        edges = store(edges.distinct(), f"{folder}/{iteration}").rows
        if _is_star_forest(edges):
            break
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    node_flags = endpoints.groupBy("node").agg(
        ((F.min("end") == 0) & (F.count("*") > 1)).alias("tangled")
    )
    return not node_flags.filter("tangled").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return join_aggregate(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    joined = join_aggregate(
        edges, edges.groupBy("high").agg(F.min("low").alias("least")), ["high"], "inner"
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low"))
