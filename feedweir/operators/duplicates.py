"""Deduplicate rows by key and find duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    isnotnull,
    lit,
    row_number,
    when,
)

from feedweir.functions.columns import all_of, quoted_col, quote_identifier
from feedweir.operators.joins import join_null_safe
from feedweir.operators.union import concat_tables

# Minimum row count for a hot key, and the maximum number of hot keys to broadcast. Other keys use a regular join.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1_000


def drop_null_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any ``key`` column."""
    return rows.filter(has_non_null_key(key))


def has_non_null_key(key: Sequence[str]) -> Column:
    """Return a condition that is true when every ``key`` column is non-null."""
    return all_of(isnotnull(quote_identifier(name)) for name in key)


def deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], latest: Sequence[str] = ()
) -> DataFrame:
    """Keep one complete row per key, treating nulls as equal.

    Rows are ranked by ``latest`` descending, then by the remaining columns ascending from left to
    right, with nulls always last. The result is therefore independent of input order and partitioning.
    Hot keys do not cause skew: Spark also applies the rank limit before the shuffle, so each task
    emits at most one row per key.
    """
    value_columns = [name for name in rows.columns if name not in key]
    if not value_columns:
        return rows.distinct()
    rank = row_number().over(
        Window.partitionBy(*map(quote_identifier, key)).orderBy(
            *dedup_sort_order(value_columns, latest)
        )
    )
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def dedup_sort_order(
    value_columns: Sequence[str], latest: Sequence[str]
) -> list[Column]:
    """Return the sort order used by ``deduplicate_by_key``, which keeps the first row for each key."""
    sort_order = [
        desc_nulls_last(quote_identifier(name))
        for name in latest
        if name in value_columns
    ]
    return sort_order + [
        asc_nulls_last(quote_identifier(name))
        for name in value_columns
        if name not in latest
    ]


def deduplicate_hot_keys(
    rows: DataFrame, key: Sequence[str], latest: Sequence[str] = ()
) -> DataFrame:
    """Apply ``deduplicate_by_key`` to hot keys only. All other rows pass through without a shuffle.

    A single pass finds every key with frequency above ``1 / MAX_HOT_KEYS``, with possible false positives.
    """
    key_hash_sql = f"xxhash64({', '.join(map(quote_identifier, key))})"
    (frequent_hashes,) = (
        rows.selectExpr(f"{key_hash_sql} AS digest")
        .freqItems(["digest"], 1 / MAX_HOT_KEYS)
        .first()
    )
    if not frequent_hashes:
        return rows
    is_hot = expr(
        f"{key_hash_sql} IN ({', '.join(f'{value}L' for value in frequent_hashes)})"
    )
    return rows.filter(~is_hot).union(
        deduplicate_by_key(rows.filter(is_hot), key, latest)
    )


def count_keys(rows: DataFrame, stored_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each non-null key from either table, with its ``row_count`` in ``rows`` and an ``is_stored`` flag.

    Uses a single aggregation over the union of both tables instead of a join.
    """
    combined_df = concat_tables(
        df.select(*map(quote_identifier, key), lit(is_stored).alias("is_stored"))
        for df, is_stored in ((rows, False), (stored_df, True))
    )
    return (
        drop_null_keys(combined_df, key)
        .groupBy(*map(quote_identifier, key))
        .agg(
            count_if(~col("is_stored")).alias("row_count"),
            F.max("is_stored").alias("is_stored"),
        )
    )


def find_missing_keys(
    rows: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct non-null keys in ``rows`` that are missing from ``stored_df``."""
    return (
        count_keys(rows, stored_df, key)
        .filter("NOT is_stored")
        .select(*map(quote_identifier, key))
    )


def find_duplicate_rows(
    rows: DataFrame, key: Sequence[str], count_column: str = "count"
) -> DataFrame:
    """Return every row with a duplicate key, along with that key's row count. Nulls compare equal.

    Counts are aggregated and joined back, since a window would send all rows of a hot key to one
    task. Counts for the hottest keys are broadcast, so their rows are not shuffled at all.
    """
    counts_df = count_duplicate_keys(rows, key, count_column)
    sort_order = [desc(quote_identifier(count_column)), *map(quote_identifier, key)]
    hot_keys_df = broadcast(
        counts_df.filter(quoted_col(count_column) >= HOT_KEY_ROWS)
        .orderBy(sort_order)
        .limit(MAX_HOT_KEYS)
    )
    joined_df = join_null_safe(rows, hot_keys_df, key, "left")
    is_hot = isnotnull(quote_identifier(count_column))
    return joined_df.filter(is_hot).union(
        join_duplicate_counts(
            joined_df.filter(~is_hot).drop(count_column), counts_df, key
        )
    )


def count_duplicate_keys(
    rows: DataFrame, key: Sequence[str], count_column: str
) -> DataFrame:
    """Return each duplicate key with its row count as the last column. Nulls compare equal."""
    counts_df = rows.groupBy(*map(quote_identifier, key)).agg(
        count("*").alias(count_column)
    )
    return counts_df.filter(quoted_col(count_column) > 1)


def join_duplicate_counts(
    rows: DataFrame, counts_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join the output of ``count_duplicate_keys`` to ``rows``, keeping only matching rows.

    ``explode`` drops the unmatched rows. A filter would turn the join into an inner join, allowing
    Spark to broadcast all of ``rows`` if its files compress well.
    """
    count_column = counts_df.columns[-1]
    count_array = when(
        isnotnull(quote_identifier(count_column)), array(quote_identifier(count_column))
    )
    return join_null_safe(rows, counts_df, key, "left").withColumn(
        count_column, explode(count_array)
    )
