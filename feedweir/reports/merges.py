"""Dry-run merge reports covering pending changes, protected rows and stale rows. No tables are modified."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from feedweir.catalog import TableSpec
from feedweir.frames import create_local_df
from feedweir.functions.columns import null_as_false, quoted_col, quote_identifier
from feedweir.functions.conditions import Conditions, matches
from feedweir.functions.folders import FOLDER_COLUMN, meets_cutoff_year
from feedweir.operators.duplicates import has_non_null_key
from feedweir.operators.joins import join_aggregate, hint_shuffle_join
from feedweir.operators.merge import (
    CHANGED,
    EFFECT,
    EFFECTS,
    MergePolicy,
    any_column_differs,
    destination_col,
    source_col,
    match_rows,
    get_updatable_columns,
)
from feedweir.operators.union import concat_tables
from feedweir.reports.columns import aggregate_per_column

IMPACT_SCHEMA = "column_name string, updated_rows bigint, altered bigint, filled bigint, emptied bigint"


def count_merge_effects(
    source: DataFrame,
    destination: DataFrame,
    spec: TableSpec,
    policy: MergePolicy,
    by: Sequence[str],
) -> DataFrame:
    """Count keys per merge effect, grouped by the key columns ``by``."""
    counts = (count_if(col(EFFECT) == effect).alias(effect) for effect in EFFECTS)
    return (
        match_rows(source, destination, spec, policy, "full")
        .groupBy(*map(quote_identifier, by))
        .agg(*counts)
    )


def build_change_log(
    source: DataFrame,
    destination: DataFrame,
    spec: TableSpec,
    policy: MergePolicy,
    output_columns: Sequence[str],
) -> DataFrame:
    """Return the rows whose values a merge would change.

    Each lists its changed columns, the old and new values of ``output_columns``, and the number of values set to null.
    """
    updatable_columns = get_updatable_columns(source, spec)
    nulled_flags = (
        (destination_col(name).isNotNull() & source_col(name).isNull()).cast("int")
        for name in updatable_columns
    )
    writable_df = match_rows(
        source, destination.filter(policy.may_overwrite), spec, policy, "inner"
    )
    return writable_df.filter(col(EFFECT) == CHANGED).select(
        *_get_identifier_columns(spec),
        concat_ws(
            ",", *(when(any_column_differs([name]), name) for name in updatable_columns)
        ).alias("changed_columns"),
        *(
            get_column(name).alias(f"{prefix}_{name}")
            for name in output_columns
            for prefix, get_column in (("old", destination_col), ("new", source_col))
        ),
        sum(nulled_flags, lit(0)).alias("nulled_values"),
    )


def compute_column_impact(
    source: DataFrame, destination: DataFrame, spec: TableSpec, policy: MergePolicy
) -> DataFrame:
    """For each updatable column, count the updates that would change a value, fill a null or set a value to null."""
    metrics, updated_row_count = {}, count("*")
    for name in get_updatable_columns(source, spec):
        old_value = destination_col(name)
        new_value = source_col(name)
        metrics[name] = {
            "updated_rows": updated_row_count,
            "altered": count_if(old_value != new_value),
            "filled": count(when(isnull(old_value), new_value)),
            "emptied": count(when(isnull(new_value), old_value)),
        }
    if not metrics:
        return create_local_df(source.sparkSession, [], IMPACT_SCHEMA)
    return aggregate_per_column(
        match_rows(
            source, destination.filter(policy.may_overwrite), spec, policy, "inner"
        ),
        metrics,
    )


def find_protected_conflicts(
    source: DataFrame,
    destination: DataFrame,
    spec: TableSpec,
    policy: MergePolicy,
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return overwrite-protected rows that differ from the source in any of ``compare_columns``, with both values."""
    conflicts_df = match_rows(
        source, destination.filter(~policy.may_overwrite), spec, policy, "inner"
    ).filter(any_column_differs(compare_columns))
    return conflicts_df.select(
        *_get_identifier_columns(spec),
        *(destination_col(name) for name in policy.guard if name not in spec.key),
        *(destination_col(name).alias(f"kept_{name}") for name in compare_columns),
        *(source_col(name).alias(f"feed_{name}") for name in compare_columns),
    )


def find_withdrawn_rows(
    owned_df: DataFrame,
    export: DataFrame,
    key: Sequence[str],
    sample_column: str,
    cutoff_year: int,
) -> DataFrame:
    """Return the rows of ``owned_df`` whose key is no longer staged, with a ``reason`` column.

    The reason is ``not_staged`` if the key appears only in excluded folders, ``result_withdrawn`` if the key
    is missing but its sample is still exported, or ``sample_withdrawn`` if the sample is missing too.
    """
    export_keys_df = export.groupBy(*map(quote_identifier, key)).agg(
        F.max(meets_cutoff_year(col(FOLDER_COLUMN), cutoff_year)).alias("_staged")
    )
    stale_df = owned_df.join(
        hint_shuffle_join(export_keys_df), list(key), "left"
    ).filter(~col("_staged").eqNullSafe(True))
    samples_df = (
        export.select(quoted_col(sample_column))
        .distinct()
        .withColumn("_sampled", lit(True))
    )
    reason = when(isnotnull("_staged"), "not_staged").when(
        col("_sampled"), "result_withdrawn"
    )
    return join_aggregate(stale_df, samples_df, [sample_column], "left").select(
        *map(quote_identifier, owned_df.columns),
        reason.otherwise("sample_withdrawn").alias("reason"),
    )


def reconcile_rows(
    export: DataFrame,
    destination: DataFrame,
    key: Sequence[str],
    guard: Conditions,
    cutoff_year: int,
    by: Sequence[str],
) -> DataFrame:
    """Count export rows by outcome, grouped by the key columns ``by``. The outcome counts sum to ``export_rows``.

    Unions both tables and aggregates by key to avoid a join.
    """
    key_columns = [quoted_col(name) for name in key]
    input_dfs = [
        export.select(
            *key_columns,
            meets_cutoff_year(col(FOLDER_COLUMN), cutoff_year).alias("_staged"),
        ),
        destination.select(
            *key_columns, null_as_false(matches(guard)).alias("_writable")
        ),
    ]
    per_key_df = (
        concat_tables(input_dfs)
        .groupBy(*key_columns)
        .agg(
            count("_staged").alias("_rows"),
            count_if("_staged").alias("_staged"),
            F.max("_writable").alias("_writable"),
        )
    )
    row_count = col("_rows")
    staged_count = col("_staged")
    is_writable = col("_writable")
    is_loaded = has_non_null_key(key) & (staged_count > 0)
    return (
        per_key_df.filter(row_count > 0)
        .groupBy(*map(quote_identifier, by))
        .agg(
            F.sum(row_count).alias("export_rows"),
            F.sum(row_count - staged_count).alias("not_staged"),
            F.sum(when(is_loaded, 0).otherwise(staged_count)).alias("null_key"),
            F.sum(when(is_loaded, staged_count - 1).otherwise(0)).alias("duplicates"),
            count_if(is_loaded & is_writable.isNull()).alias("inserted"),
            count_if(is_loaded & is_writable).alias("updated"),
            count_if(is_loaded & ~is_writable).alias("protected"),
        )
    )


def _get_identifier_columns(spec: TableSpec) -> list[Column | str]:
    return (
        [destination_col(spec.id_column), *map(quote_identifier, spec.key)]
        if spec.id_column
        else list(map(quote_identifier, spec.key))
    )
