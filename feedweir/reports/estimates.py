"""Approximate statistics using mergeable sketches, which need one scan and shuffle sketches instead of raw values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from feedweir.functions.columns import quoted_col, quote_identifier
from feedweir.operators.duplicates import drop_null_keys
from feedweir.reports.columns import aggregate_per_column

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1% and use at most 16 KB.
_REGISTER_BITS = 14
_QUANTILE_ACCURACY = 1000


def estimate_column_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count for each column."""
    metrics = {
        name: {
            "filled_rows": count(quoted_col(name)),
            "distinct_estimate": _estimate_distinct_count(
                when(quoted_col(name).isNotNull(), xxhash64(quoted_col(name)))
            ),
        }
        for name in columns
    }
    return aggregate_per_column(df, metrics)


def estimate_merge_inserts(
    source: DataFrame, destination: DataFrame, key: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Estimate how many keys a merge would insert, grouped by the key columns ``by``, without a join.

    The estimate is the distinct key count of the union of both tables minus that of the destination.
    """

    def hash_keys(df: DataFrame, is_destination: bool) -> DataFrame:
        hash_expr = xxhash64(*map(quote_identifier, key))
        return df.select(
            *map(quote_identifier, by),
            hash_expr.alias("_key"),
            lit(is_destination).alias("_stored"),
        )

    key_hash = col("_key")
    is_dest_row = col("_stored")
    combined_df = hash_keys(drop_null_keys(source, key), False).union(
        hash_keys(destination, True)
    )
    source_key_count = _estimate_distinct_count(when(~is_dest_row, key_hash))
    dest_row_count = count_if(is_dest_row)
    raw_estimate = _estimate_distinct_count(key_hash) - _estimate_distinct_count(
        when(is_dest_row, key_hash)
    )
    new_key_count = least(greatest(raw_estimate, lit(0)), source_key_count)
    return combined_df.groupBy(*map(quote_identifier, by)).agg(
        dest_row_count.alias("dest_rows"),
        source_key_count.alias("source_keys"),
        new_key_count.alias("new_keys"),
        (dest_row_count + new_key_count).alias("final_rows"),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find all non-null values that occur in at least a ``min_support`` fraction of rows.

    False positives are possible, but none has a frequency below half of ``min_support``.
    The sketch tracks enough items to keep its frequency error below a tenth of ``min_support``.
    """
    threshold = 0.75 * min_support
    top_k = math.ceil(1 / threshold) + 1
    max_items_tracked = math.ceil(40 / min_support)
    strings_df = df.select(
        *(
            quoted_col(name).cast("string").alias(f"text_{index}")
            for index, name in enumerate(columns)
        )
    )
    metrics = {
        name: {
            "frequent": expr(
                f"approx_top_k(text_{index}, {top_k}, {max_items_tracked})"
            ),
            "total": count("*"),
        }
        for index, name in enumerate(columns)
    }
    return (
        aggregate_per_column(strings_df, metrics)
        .select("column_name", "total", inline("frequent"))
        .filter(isnotnull("item") & (col("count") >= threshold * col("total")))
        .select(
            "column_name",
            col("item").alias("key_value"),
            col("count").alias("row_estimate"),
        )
    )


def estimate_quantiles(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    sentinel_values: Sequence[float] = (),
) -> DataFrame:
    """Return the count and named approximate quantiles of a column's finite values per group.

    ``sentinel_values`` are excluded. Each quantile has a rank error of at most 0.1%.
    """
    value = quoted_col(column)
    valid_df = df.filter((F.abs(value) < float("inf")) & ~value.isin(*sentinel_values))
    estimates = percentile_approx(value, list(quantiles.values()), _QUANTILE_ACCURACY)
    return valid_df.groupBy(*map(quote_identifier, by)).agg(
        count("*").alias("value_count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def _estimate_distinct_count(hash_column: Column) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(hash_column, _REGISTER_BITS))
