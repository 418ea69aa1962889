"""Join helpers for skewed keys and inputs that may be too large to broadcast.

A side is broadcast only after a size check. Otherwise both sides are shuffled, and adaptive query
execution (AQE) splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    equal_null,
    isnotnull,
    lit,
    octet_length,
)

from feedweir.crosswalk import LookupJoin
from feedweir.functions.columns import all_of, quoted_col, quote_identifier
from feedweir.session import get_broadcast_threshold, estimate_size_bytes

Lookups = Mapping[str, DataFrame]

# Hash table overhead per row and per value, excluding the data itself.
HASHED_ROW_BYTES = 64
HASHED_VALUE_BYTES = 16

# Broadcast limit for measured in-memory sizes. The session threshold is meant for compressed file sizes.
MAX_MEASURED_BROADCAST_BYTES = 128 << 20


def join_lookups(
    base_df: DataFrame, base_table: str, joins: Sequence[LookupJoin], lookups: Lookups
) -> DataFrame:
    """Left-join lookup tables, aliasing each table by its name. ``joins`` must list parents first.

    Null or unmatched keys produce nulls, and duplicate lookup keys fan out rows. A large nested lookup
    is joined to its parent lookup first, so the base table is shuffled once for both.
    Small lookups are joined last to keep their columns out of that shuffle.
    """
    lookup_dfs = {
        join.lookup: lookups[join.lookup].alias(join.lookup) for join in joins
    }
    for join in reversed(joins):
        if join.parent != base_table and not fits_broadcast(lookup_dfs[join.lookup]):
            lookup_dfs[join.parent] = _join_lookup(
                lookup_dfs[join.parent], lookup_dfs.pop(join.lookup), join
            )
    joined_df = base_df.alias(base_table)
    remaining_joins = [join for join in joins if join.lookup in lookup_dfs]
    for join in sorted(
        remaining_joins,
        key=lambda join: join.parent != base_table
        or fits_broadcast(lookup_dfs[join.lookup]),
    ):
        joined_df = _join_lookup(joined_df, lookup_dfs[join.lookup], join)
    return joined_df


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate with one row per key. Null keys never match.

    AQE splits a skewed partition only if both sides come directly from a shuffle, which an aggregate
    on the join key does not. A null-safe comparison forces Spark to shuffle the aggregate again.
    """
    non_null_df = aggregate_df.filter(
        all_of(isnotnull(quote_identifier(name)) for name in key)
    )
    return join_null_safe(df, non_null_df, key, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on shared key columns, keeping one copy of each."""
    key_aliases = {name: f"_right_{index}" for index, name in enumerate(key)}
    condition = all_of(
        equal_null(quote_identifier(name), alias) for name, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def prefilter_by_keys(
    df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter a large ``df`` to the keys in ``batch_df`` if they fit in a broadcast, otherwise return it as is.

    An outer or anti join cannot broadcast the side it preserves, so looking up a small batch would
    shuffle the entire large table. Prefiltering with a broadcast semi join requires only a scan.
    """
    keys_df = batch_df.select(*map(quote_identifier, key))
    if fits_broadcast(df) or not fits_broadcast(keys_df):
        return df
    if not fits_broadcast(keys_df, keys_df.agg(bytes_in_memory(key)).first()[0]):
        return df
    return df.join(broadcast(keys_df), list(key), "left_semi")


def bytes_in_memory(columns: Sequence[str]) -> Column:
    """Build an aggregate for the in-memory size of ``columns``. Spark's file-based estimate can be 100x smaller."""
    lengths = (
        coalesce(octet_length(quoted_col(name).cast("string")), lit(0))
        for name in columns
    )
    return coalesce(F.sum(sum(lengths, lit(HASHED_VALUE_BYTES * len(columns)))), lit(0))


def fits_broadcast(df: DataFrame, measured_bytes: int | None = None) -> bool:
    """Check whether ``measured_bytes``, or Spark's estimate if omitted, is within the session's broadcast threshold."""
    size_bytes = estimate_size_bytes(df) if measured_bytes is None else measured_bytes
    return size_bytes <= get_broadcast_threshold(df.sparkSession)


def hint_join_by_size(
    df: DataFrame, measured_bytes: int, max_bytes: int = MAX_MEASURED_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast or shuffle join hint based on measured size rather than compressed file size."""
    return broadcast(df) if measured_bytes <= max_bytes else hint_shuffle_join(df)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for data that grows with the feed, so neither side is broadcast even if highly compressed."""
    return df.hint("merge")


def _join_lookup(df: DataFrame, lookup_df: DataFrame, join: LookupJoin) -> DataFrame:
    key_pairs = zip(join.parent_keys, join.lookup_keys, strict=True)
    condition = all_of(
        quoted_col(join.parent, parent_key) == quoted_col(join.lookup, lookup_key)
        for parent_key, lookup_key in key_pairs
    )
    return df.join(lookup_df, condition, "left")
