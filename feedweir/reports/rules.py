"""Reports that help maintainers validate the entire crosswalk against the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    transform,
    trim,
    when,
)

from feedweir.crosswalk import select_rule_columns

DROPPED, INACTIVE = "dropped", "inactive"


def resolve_rules(crosswalk: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each distinct rule with its destination ``data_type``, its ``kind`` and the lookup it joins, if any."""
    is_declared = isnotnull("data_type")
    has_source_column = isnotnull("src_table") & isnotnull("src_column")
    kind = (
        when(~is_declared, DROPPED)
        .when(isnotnull("special_value"), "constant")
        .when(isnotnull("special_function"), "expression")
        .when(has_source_column & isnotnull("default_value"), "column_with_default")
        .when(has_source_column, "column")
        .otherwise(INACTIVE)
    )
    joined_table = when(
        is_declared & (col("src_table") != col("src_base_table")), col("src_table")
    )
    column_types_df = _select_catalog_attribute(catalog, "data_type")
    typed_rules_df = (
        select_rule_columns(crosswalk)
        .distinct()
        .join(column_types_df, ["dest_table", "dest_column"], "left")
    )
    return typed_rules_df.withColumns({"kind": kind, "joined_table": joined_table})


def filter_active_rules(resolved_df: DataFrame) -> DataFrame:
    """Return the resolved rules that populate a column. A merge leaves all other columns unchanged."""
    return resolved_df.filter(~col("kind").isin(DROPPED, INACTIVE))


def find_rule_errors(
    crosswalk: DataFrame, catalog: DataFrame, export_suffix: str = "_export"
) -> DataFrame:
    """Return the structural rule errors (``fault``) per destination, with the affected column or lookup (``subject``).

    Every lookup must be reachable through joins from a table whose name ends in ``export_suffix``.
    """
    resolved_df = resolve_rules(crosswalk, catalog)
    return _find_column_errors(resolved_df, catalog).union(
        _find_join_errors(resolved_df, export_suffix)
    )


def _select_catalog_attribute(catalog: DataFrame, attribute: str) -> DataFrame:
    key_columns = col("table_name").alias("dest_table"), col("column_name").alias(
        "dest_column"
    )
    return catalog.select(*key_columns, attribute).distinct()


def _find_column_errors(resolved_df: DataFrame, catalog: DataFrame) -> DataFrame:
    rule_counts_df = (
        filter_active_rules(resolved_df).groupBy("dest_table", "dest_column").count()
    )
    columns_df = _select_catalog_attribute(catalog, "is_key").join(
        rule_counts_df, ["dest_table", "dest_column"], "left"
    )
    error_conditions = {
        "key_without_rule": col("is_key") & isnull("count"),
        "repeated_column": col("count") > 1,
    }
    return _explode_errors(columns_df, "dest_column", error_conditions)


def _find_join_errors(resolved_df: DataFrame, export_suffix: str) -> DataFrame:
    base_keys, lookup_keys = (
        transform(split(key_list_column, ","), lambda name: trim(name))
        for key_list_column in ("base_join_columns", "src_join_columns")
    )
    lookups_df = (
        resolved_df.filter(isnotnull("joined_table"))
        .groupBy("dest_table", "joined_table")
        .agg(
            F.max(
                coalesce(array_size(base_keys) != array_size(lookup_keys), lit(True))
            ).alias("bad_keys"),
            collect_set(struct("src_base_table", base_keys, lookup_keys)).alias("ways"),
        )
    )
    dependency = struct(
        col("joined_table").alias("lookup"), col("ways.src_base_table").alias("parents")
    )
    join_graph_df = lookups_df.withColumn(
        "links", collect_list(dependency).over(Window.partitionBy("dest_table"))
    )
    error_conditions = {
        "bad_key_lists": col("bad_keys"),
        "conflicting_joins": array_size("ways") > 1,
        "unreachable_lookup": ~array_contains(
            _find_reachable_lookups(col("links"), export_suffix), col("joined_table")
        ),
    }
    return _explode_errors(join_graph_df, "joined_table", error_conditions)


def _find_reachable_lookups(dependencies: Column, export_suffix: str) -> Column:
    """Return the lookups reachable from an export table.

    Iterates once per lookup: a destination has few lookups, and their count bounds the length of any join chain.
    """

    def expand_reachable(reachable: Column, _: Column) -> Column:
        def is_reachable(parent: Column) -> Column:
            return parent.endswith(export_suffix) | array_contains(reachable, parent)

        return F.filter(
            dependencies, lambda dependency: exists(dependency.parents, is_reachable)
        ).lookup

    return aggregate(dependencies, array().cast("array<string>"), expand_reachable)


def _explode_errors(
    df: DataFrame, subject_column: str, error_conditions: dict[str, Column]
) -> DataFrame:
    errors = array_compact(
        array(
            *(
                when(condition, error_code)
                for error_code, condition in error_conditions.items()
            )
        )
    )
    return df.select(
        "dest_table",
        explode(errors).alias("fault"),
        col(subject_column).alias("subject"),
    )
