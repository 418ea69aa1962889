"""Resolve a self-referencing lookup table, such as codes superseded by other codes, to any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

from feedweir.functions.columns import quoted_col
from feedweir.operators.union import concat_tables
from feedweir.storage.locations import ManagedFolders, scratch_path
from feedweir.storage.parquet import read_files, write_observed

CURRENT = "current"
REPLACED = "replaced"
DANGLING = "dangling"
CYCLE = "cycle"

# Each pass joins to the previous pass's result this many times, so the distance covered quadruples.
_JUMPS_PER_PASS = 3


def resolve_chains(
    lookup_df: DataFrame, code_col: str, successor_col: str
) -> DataFrame:
    """Return each distinct code with the ``status``, ``final_code`` and ``hops`` of its successor chain.

    A code's successor is the minimum non-empty value among its rows. A chain ends at a code in the lookup
    (``current`` or ``replaced``), ends at a missing code (``dangling``), or never ends (``cycle``).

    Pointer jumping takes a number of passes logarithmic in the length of the longest chain. If any
    unresolved chain terminates, the next pass resolves at least the unresolved code nearest its end. So
    once a pass resolves nothing, all remaining chains must lead into cycles.
    """
    code = quoted_col(code_col)
    successor = F.min(nullif(quoted_col(successor_col), lit("")))
    chains_df = (
        lookup_df.filter(code.isNotNull())
        .groupBy(code.alias("code"))
        .agg(
            when(successor.isNull(), CURRENT).alias("status"),
            coalesce(successor, code).alias("reached"),
            successor.isNotNull().cast("bigint").alias("hops"),
        )
    )
    checkpoints = ManagedFolders(lookup_df.sparkSession)
    scratch_dir = scratch_path(lookup_df.sparkSession, "chains")
    prev_unresolved = None
    while True:
        stale_paths = list(checkpoints)
        checkpoint_path = checkpoints.new(scratch_dir)
        num_unresolved = write_observed(
            chains_df, checkpoint_path, {"open": count_if(isnull("status"))}
        )["open"]
        chains_df = checkpoint_df = read_files(
            lookup_df.sparkSession, [checkpoint_path], chains_df.schema
        )
        for path in stale_paths:
            checkpoints.remove(path)
        if num_unresolved in (0, prev_unresolved):
            break
        prev_unresolved = num_unresolved
        extended_df = checkpoint_df.filter(isnull("status"))
        for _ in range(_JUMPS_PER_PASS):
            extended_df = _extend_chains(extended_df, checkpoint_df)
        chains_df = concat_tables(
            [checkpoint_df.filter(isnotnull("status")), extended_df]
        )
    is_resolved = isnotnull("status")
    return chains_df.select(
        col("code").alias(code_col),
        coalesce("status", lit(CYCLE)).alias("status"),
        when(is_resolved, col("reached")).alias("final_code"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
    )


def _extend_chains(chains_df: DataFrame, checkpoint_df: DataFrame) -> DataFrame:
    """Extend each unresolved chain with the checkpointed chain that starts at its ``reached`` code."""
    next_df = checkpoint_df.toDF(
        "next_code", "next_status", "next_reached", "next_hops"
    )
    is_unresolved = isnull("status")
    status = (
        when(~is_unresolved, col("status"))
        .when(isnull("next_code"), DANGLING)
        .when(col("next_status") == CURRENT, REPLACED)
        .otherwise(col("next_status"))
    )
    return chains_df.join(next_df, col("reached") == col("next_code"), "left").select(
        "code",
        status.alias("status"),
        coalesce("next_reached", "reached").alias("reached"),
        (col("hops") + coalesce("next_hops", lit(0))).alias("hops"),
    )
