"""Queries for row IDs, surrogate IDs and ID counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedweir.catalog import CATALOG_TABLE, ID_COLUMN
from feedweir.operators import ids
from feedweir.operators.duplicates import find_missing_keys
from feedweir.operators.union import concat_tables
from feedweir.plans.counters import sync_counters, read_base_ids
from feedweir.queries.water import (
    CHEMISTRY_KEY,
    DESTINATIONS,
    load,
    filter_since_cutoff,
)
from feedweir.session import run_concurrently
from feedweir.storage.warehouse import Warehouse


def staging_row_ids_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign lab results sequential IDs from 0, ordered by key and load date so that restaging is deterministic."""
    sort_columns = [*CHEMISTRY_KEY, "loaddate"]
    results_df = load(spark, data_dir, "chemistry_export").select(*sort_columns)
    return ids.assign_sequential_ids(results_df, order_by=sort_columns).select(
        ID_COLUMN, *sort_columns
    )


def offset_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic IDs to keys missing from the chemistry table, above both its counter and its maximum ID."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    key = list(CHEMISTRY_KEY)
    table = "unified_chemistry"
    export_df, dest_df = warehouse.read_all(["chemistry_export", table])
    max_ids = run_concurrently(
        spark,
        lambda: read_base_ids(warehouse).get(table),
        lambda: ids.largest_id(dest_df),
    )
    return ids.assign_sequential_ids(
        find_missing_keys(export_df, dest_df, key),
        start=ids.get_high_water_mark(*max_ids) + 1,
        order_by=key,
    )


def id_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each destination's maximum stored or incoming ID and count the collisions a stale counter would cause."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    base_ids, dest_dfs, lab_count, benthic_count = run_concurrently(
        spark,
        lambda: read_base_ids(warehouse),
        lambda: dict(zip(DESTINATIONS, warehouse.read_all(DESTINATIONS), strict=True)),
        lambda: filter_since_cutoff(warehouse.read("chemistry_export")).count(),
        lambda: filter_since_cutoff(warehouse.read("benthic_export")).count(),
    )
    incoming_counts = {
        "unified_chemistry": lab_count,
        "unified_taxonomy": benthic_count,
        "unified_algae": benthic_count,
    }
    return concat_tables(
        ids.compute_id_high_water_mark(
            dest_dfs[table], base_ids.get(table), row_count
        ).select(lit(table).alias("table_name"), "*")
        for table, row_count in incoming_counts.items()
    )


def union_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct union of the chemistry table's IDs and those its counter would assign to staged rows."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    table = "unified_chemistry"
    dest_df, base_ids, incoming_count = run_concurrently(
        spark,
        lambda: warehouse.read(table),
        lambda: read_base_ids(warehouse),
        lambda: filter_since_cutoff(warehouse.read("chemistry_export")).count(),
    )
    if table not in base_ids:
        return ids.get_distinct_ids(dest_df)
    start_id = base_ids[table] + 1
    return ids.get_distinct_ids(
        dest_df, spark.range(start_id, start_id + incoming_count).toDF(ID_COLUMN)
    )


def advance_id_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each destination's counter to its maximum ID and return the previous and new counter values."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    return sync_counters(warehouse, DESTINATIONS, warehouse.read(CATALOG_TABLE))
