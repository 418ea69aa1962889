"""Lookup join diagnostics: unmatched rows, fan-out and default value usage.

The export is aggregated before joining to a lookup, so each hot key is reduced to one row and cannot skew the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from feedweir.crosswalk import TableMapping
from feedweir.frames import create_local_df
from feedweir.functions.columns import (
    any_of,
    null_as_false,
    quoted_col,
    quote_identifier,
)
from feedweir.functions.conditions import Conditions, matches
from feedweir.operators.duplicates import has_non_null_key, drop_null_keys
from feedweir.operators.joins import Lookups, join_aggregate
from feedweir.operators.translate import evaluate_rules

DEFAULT_USAGE_SCHEMA = "dest_column string, default_value string, joined_rows bigint, defaulted_rows bigint, lookup_miss_rows bigint"


def find_lookup_misses(
    export: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    sample_column: str,
    arrival_column: str,
) -> DataFrame:
    """Return export keys missing from the lookup, with their row count, distinct sample count and latest arrival."""
    last_arrival_column = f"last_{arrival_column}"
    per_sample_df = export.groupBy(
        *map(quote_identifier, key), quoted_col(sample_column)
    ).agg(
        count("*").alias("row_count"),
        F.max(quoted_col(arrival_column)).alias(last_arrival_column),
    )
    per_key_df = per_sample_df.groupBy(*map(quote_identifier, key)).agg(
        *_row_and_sample_counts(sample_column),
        F.max(quoted_col(last_arrival_column)).alias(last_arrival_column),
    )
    return per_key_df.join(
        lookup.select(*map(quote_identifier, key)).distinct(), list(key), "left_anti"
    )


def compute_lookup_fanout(
    export: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return each duplicate lookup key with the number of extra rows it produces when joined to the export."""
    key_columns = [quoted_col(name) for name in key]
    duplicate_keys_df = (
        drop_null_keys(lookup, key)
        .groupBy(*map(quote_identifier, lookup.columns))
        .agg(count("*").alias("_copies"))
        .groupBy(*key_columns)
        .agg(F.sum("_copies").alias("lookup_rows"), count("*").alias("distinct_rows"))
        .filter(col("lookup_rows") > 1)
    )
    export_counts_df = export.groupBy(*key_columns).agg(count("*").alias("export_rows"))
    joined_df = duplicate_keys_df.join(export_counts_df, list(key), "left").fillna(
        0, "export_rows"
    )
    return joined_df.withColumn(
        "extra_rows", col("export_rows") * (col("lookup_rows") - 1)
    )


def count_unrouted_rows(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    routes: Iterable[Conditions],
    by: Sequence[str],
    sample_column: str,
) -> DataFrame:
    """Count rows with no lookup row matching any of the ``routes``, grouped by ``key`` and ``by``, with the reason."""
    is_routed = null_as_false(any_of(map(matches, routes)))
    routing_status_df = lookup.groupBy(*map(quote_identifier, key)).agg(
        F.max(is_routed).alias("_routed")
    )
    group_columns = [quoted_col(name) for name in (*key, *by)]
    per_sample_df = df.groupBy(*group_columns, quoted_col(sample_column)).agg(
        count("*").alias("row_count")
    )
    counts_df = per_sample_df.groupBy(*group_columns).agg(
        *_row_and_sample_counts(sample_column)
    )
    reason = (
        when(~has_non_null_key(key), "no_code")
        .when(isnull("_routed"), "unknown_code")
        .otherwise("other_method")
    )
    return (
        join_aggregate(counts_df, routing_status_df, key, "left")
        .filter(~col("_routed").eqNullSafe(True))
        .select(*group_columns, reason.alias("reason"), "row_count", "sample_count")
    )


def count_default_usage(
    staged_df: DataFrame,
    mapping: TableMapping,
    lookups: Lookups,
    conditions: Conditions | None = None,
) -> DataFrame:
    """Count how often each rule falls back to its default value, and how often a lookup miss is the cause."""
    miss_flags = {
        f"_missed_{join.lookup}": quoted_col(join.lookup, join.lookup_keys[0]).isNull()
        for join in mapping.joins
    }
    miss_flags[f"_missed_{mapping.base_table}"] = lit(False)
    joined_df = evaluate_rules(staged_df, mapping, lookups, conditions, miss_flags)
    usage_structs = [
        struct(
            lit(rule.dest_column).alias("dest_column"),
            lit(rule.default_value).alias("default_value"),
            count("*").alias("joined_rows"),
            count_if(quoted_col(rule.dest_column).isNull()).alias("defaulted_rows"),
            count_if(quoted_col(f"_missed_{rule.src_table}")).alias("lookup_miss_rows"),
        )
        for rule in mapping.rules
        if rule.has_default
    ]
    if not usage_structs:
        return create_local_df(staged_df.sparkSession, [], DEFAULT_USAGE_SCHEMA)
    return joined_df.agg(array(*usage_structs).alias("usage")).select(inline("usage"))


def _row_and_sample_counts(sample_column: str) -> list[Column]:
    return [
        F.sum("row_count").alias("row_count"),
        count(quoted_col(sample_column)).alias("sample_count"),
    ]
