"""Merge lab results into a copy of the chemistry table, and preview or audit the merge."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedweir.catalog import CATALOG_TABLE, Catalog, TableSpec
from feedweir.functions.conditions import matches
from feedweir.operators.duplicates import drop_null_keys
from feedweir.operators.merge import INSERTED, UPDATED, MergePolicy, upsert
from feedweir.plans.destinations import WarehouseDestination
from feedweir.plans.merging import merge_into, merge_incremental
from feedweir.plans.refresh import PREVIOUS_VALUE, refresh_from_lookup
from feedweir.queries import water
from feedweir.queries.water import (
    CHEMISTRY_KEY,
    CUTOFF_YEAR,
    FEED_OWNED,
    FEED_POLICY,
    prepare_lab_results,
    load_all,
)
from feedweir.reports import merges
from feedweir.storage.warehouse import Warehouse

EXPORT = "chemistry_export"
DESTINATION = water.CHEMISTRY.table


def upsert_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new results and update only feed-owned rows. Return the table with each row's merge action."""
    return _run_merge(spark, data_dir, FEED_POLICY)


def upsert_guard_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert results, updating feed-owned and partner-owned rows only if they are still pending curator review."""
    guard = {
        "record_origin": [water.FEED_ORIGIN, "PARTNER"],
        "review_status": "pending",
    }
    return _run_merge(spark, data_dir, replace(FEED_POLICY, guard=guard))


def upsert_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert results, overwriting every matched row regardless of ownership."""
    return _run_merge(spark, data_dir, replace(FEED_POLICY, guard={}))


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert rows for keys missing from the table, leaving existing rows unchanged."""
    return _run_merge(spark, data_dir, replace(FEED_POLICY, update=False))


def upsert_with_edit_stamp(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Run a guarded merge that sets ``last_edited_date`` only on inserted rows and rows whose values change."""
    warehouse, source_df, spec = _prepare_merge_sandbox(spark, data_dir)
    merge_into(
        warehouse,
        spec,
        source_df,
        replace(FEED_POLICY, stamp={"last_edited_date": run_time}),
    )
    return warehouse.read(DESTINATION).select(*source_df.columns, "last_edited_date")


def incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only the results the publisher received since the last sync. Return the inserted and updated rows."""
    warehouse, source_df, spec = _prepare_merge_sandbox(spark, data_dir)
    merged_df = merge_incremental(
        warehouse, spec, source_df, FEED_POLICY, "loaddate"
    ).with_actions()
    return merged_df.filter(col("action").isin(INSERTED, UPDATED)).select(
        *source_df.columns, "action"
    )


def refresh_lookup_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the watershed of feed-owned rows from the station lookup. Return the changed rows."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    dest_df, stations_df = warehouse.read_all([DESTINATION, "lu_station"])
    changed_df = refresh_from_lookup(
        WarehouseDestination(warehouse, _build_destination_spec(dest_df)),
        stations_df,
        ["stationcode"],
        "watershed",
        warehouse.new_folder(DESTINATION),
        default="Not Recorded",
        guard=FEED_OWNED,
    )
    renamed_df = changed_df.withColumnsRenamed(
        {PREVIOUS_VALUE: "old_watershed", "watershed": "new_watershed"}
    )
    return renamed_df.select(
        "objectid", "stationcode", "old_watershed", "new_watershed"
    )


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the table after a guarded merge, including each row's action, without writing or allocating IDs."""
    source_df, dest_df, _ = _load_merge_inputs(spark, data_dir)
    return upsert(
        source_df,
        dest_df,
        Catalog(water.load(spark, data_dir, CATALOG_TABLE))[DESTINATION],
        FEED_POLICY,
    )


def merge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a guarded merge and count the inserted, changed, unchanged, protected and untouched keys per station."""
    return merges.count_merge_effects(
        *_load_merge_inputs(spark, data_dir), FEED_POLICY, by=["stationcode"]
    )


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a change log table with old and new values for each row that a guarded merge would change."""
    warehouse = Warehouse.sandbox(spark)
    table = f"{DESTINATION}_changes"
    warehouse.replace(
        table,
        merges.build_change_log(
            *_load_merge_inputs(spark, data_dir), FEED_POLICY, ["resultvalue", "qacode"]
        ),
    )
    return warehouse.read(table)


def protected_row_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows not owned by the feed whose result or unit conflicts with the feed's, for a curator to resolve."""
    return merges.find_protected_conflicts(
        *_load_merge_inputs(spark, data_dir), FEED_POLICY, ["resultvalue", "unitname"]
    )


def withdrawn_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed-owned rows missing from the staged export. Merges never delete, so these rows silently go stale."""
    export_df, dest_df = load_all(spark, data_dir, [EXPORT, DESTINATION])
    owned_df = dest_df.filter(matches(FEED_OWNED)).select(
        "objectid", *CHEMISTRY_KEY, "loaddate"
    )
    return merges.find_withdrawn_rows(
        owned_df,
        export_df.fillna({"labreplicate": 1}),
        CHEMISTRY_KEY,
        "sampleid",
        CUTOFF_YEAR,
    )


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's export rows by staging or merge outcome."""
    export_df, dest_df = load_all(spark, data_dir, [EXPORT, DESTINATION])
    return merges.reconcile_rows(
        export_df, dest_df, CHEMISTRY_KEY, FEED_OWNED, CUTOFF_YEAR, by=["stationcode"]
    )


def _run_merge(spark: SparkSession, data_dir: str, policy: MergePolicy) -> DataFrame:
    warehouse = Warehouse.sandbox(spark, data_dir)
    export_df, catalog_df, _ = warehouse.read_all([EXPORT, CATALOG_TABLE, DESTINATION])
    return merge_into(
        warehouse,
        Catalog(catalog_df)[DESTINATION],
        prepare_lab_results(export_df),
        policy,
    ).with_actions()


def _prepare_merge_sandbox(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame, TableSpec]:
    warehouse = Warehouse.sandbox(spark, data_dir)
    export_df, dest_df = warehouse.read_all([EXPORT, DESTINATION])
    return warehouse, prepare_lab_results(export_df), _build_destination_spec(dest_df)


def _load_merge_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, TableSpec]:
    export_df, dest_df = load_all(spark, data_dir, [EXPORT, DESTINATION])
    return (
        drop_null_keys(prepare_lab_results(export_df), CHEMISTRY_KEY),
        dest_df,
        _build_destination_spec(dest_df),
    )


def _build_destination_spec(dest_df: DataFrame) -> TableSpec:
    return TableSpec.from_schema(DESTINATION, dest_df.schema, CHEMISTRY_KEY)
