"""Repair a curated table without a full sync: reload quarantined rows, backfill new columns, or roll back a merge."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, isnull, lit, struct, when

from feedweir.catalog import CATALOG_TABLE, ID_COLUMN, Catalog, TableSpec
from feedweir.config import Feed, Target
from feedweir.crosswalk import TableMapping, UnusableRules, read_rules
from feedweir.functions.columns import null_as_false, quoted_col, quote_identifier
from feedweir.functions.conditions import matches
from feedweir.operators.clustering import KeyBounds
from feedweir.operators.constraints import (
    ACCEPTED,
    REASON_COLUMN,
    VERDICT_COLUMN,
    VERDICTS,
    validate_rows,
)
from feedweir.operators.duplicates import deduplicate_by_key
from feedweir.operators.joins import (
    HASHED_ROW_BYTES,
    hint_shuffle_join,
    hint_join_by_size,
)
from feedweir.operators.merge import ACTION, PROTECTED, UNTOUCHED, get_updatable_columns
from feedweir.operators.translate import STAGING_ROW, translate
from feedweir.plans.destinations import LAST_CHANGE, WarehouseDestination
from feedweir.plans.merging import MergeResult, merge
from feedweir.plans.translation import (
    Translation,
    load_lookups,
    publish_translation,
    quarantine_table_name,
)
from feedweir.storage.parquet import (
    PartitionedFiles,
    get_input_files,
    read_files,
    write_partitioned,
)
from feedweir.storage.warehouse import Warehouse, is_private_column

log = logging.getLogger(__name__)

REMOVED, RESTORED = "removed", "restored"


def reload_quarantine(warehouse: Warehouse, feed: Feed, target: Target) -> MergeResult:
    """Reprocess the last sync's quarantined rows with the current rules and constraints, and merge the valid ones.

    Recovered rows are deduplicated against previously loaded rows with the same key, so the result matches
    a second sync, provided the corrections affect no loaded row. Rows that still fail become the new
    quarantine table. It is replaced last, so an interrupted reload can be completed by rerunning it.
    """
    spark = warehouse.spark
    view = feed.view_of(target)
    spec = _get_table_spec(warehouse, target)
    mapping = TableMapping.of(
        read_rules(warehouse.read(target.crosswalk)), spec, feed.staging_table
    )
    quarantined_df = warehouse.read(quarantine_table_name(view))
    loaded_paths = sorted(
        {*warehouse.version(view).paths}
        - {*warehouse.version(quarantine_table_name(view)).paths}
    )
    loaded_df = read_files(spark, loaded_paths, quarantined_df.schema).filter(
        isnull(REASON_COLUMN)
    )
    row_ids_df = hint_join_by_size(
        quarantined_df.select(STAGING_ROW), quarantined_df.count() * HASHED_ROW_BYTES
    )
    staged_df = warehouse.read(feed.staging_table).join(
        row_ids_df.toDF(ID_COLUMN), ID_COLUMN, "left_semi"
    )
    retranslated_df = translate(
        staged_df, mapping, load_lookups(warehouse, mapping), target.conditions
    )
    if retranslated_df.dtypes != loaded_df.dtypes:
        raise ValueError(
            f"the rules for {spec.name} now fill other columns or types; sync the staged rows instead"
        )
    # A lookup join can fan out a staged row, and some of the resulting rows may already be loaded.
    already_loaded_df = loaded_df.join(row_ids_df, STAGING_ROW, "left_semi").select(
        *map(quote_identifier, retranslated_df.columns)
    )
    files = write_partitioned(
        validate_rows(retranslated_df.exceptAll(already_loaded_df), spec),
        warehouse.new_folder(view),
        VERDICT_COLUMN,
        VERDICTS,
    )
    recovered = Translation(view, files)
    same_key_df = loaded_df.join(
        KeyBounds.of(recovered.loadable_rows(), spec.key).side(), spec.key, "left_semi"
    )
    source_df = recovered.loadable_rows().unionByName(
        same_key_df.drop(REASON_COLUMN, STAGING_ROW)
    )
    with warehouse.lock(spec.name):
        result = merge(
            WarehouseDestination(warehouse, spec),
            source_df,
            target.policy,
            warehouse.new_folder(spec.name),
        )
    (quarantine_paths, quarantine_schema), (view_paths, view_schema) = (
        recovered.tables().values()
    )
    accepted_paths = [path for path in loaded_paths if path.endswith(f"={ACCEPTED}")]
    warehouse.publish(view, [*accepted_paths, *view_paths], view_schema)
    warehouse.publish(quarantine_table_name(view), quarantine_paths, quarantine_schema)
    publish_translation(warehouse, view, spec)
    return result


def backfill_columns(
    warehouse: Warehouse, staged_df: DataFrame, staging_table: str, target: Target
) -> list[str]:
    """Add catalog columns missing from the stored table, backfill them from a feed, and return their names.

    Rows that pass the target's guard take their values from the deduplicated source, as in a sync.
    Other rows get null, as do all rows if the rules are unusable. Existing columns are unchanged.
    """
    spec = _get_table_spec(warehouse, target)
    with warehouse.lock(spec.name):
        existing_columns = warehouse.read(spec.name).columns
        destination = WarehouseDestination(warehouse, spec)
        if not (
            new_columns := [name for name in spec.names if name not in existing_columns]
        ):
            return []
        if {*new_columns} & {*spec.key, spec.id_column}:
            raise ValueError(f"a key or id column cannot be added to {spec.name}")
        try:
            mapping = TableMapping.of(
                read_rules(warehouse.read(target.crosswalk)), spec, staging_table
            )
            translated_df = translate(
                staged_df, mapping, load_lookups(warehouse, mapping), target.conditions
            )
        except UnusableRules as error:
            log.error("%s", error)
            destination.swap([], [])
            return new_columns
        valid_df = validate_rows(translated_df, spec).filter(
            col(VERDICT_COLUMN) == ACCEPTED
        )
        valid_df = write_partitioned(
            valid_df, warehouse.new_folder(spec.name), VERDICT_COLUMN, [ACCEPTED]
        ).read(ACCEPTED)
        updatable_columns = get_updatable_columns(valid_df, spec)
        deduplicated_df = deduplicate_by_key(
            valid_df.select(*map(quote_identifier, spec.key + updatable_columns)),
            spec.key,
            target.policy.latest,
        )
        backfill_df = deduplicated_df.drop(
            *(name for name in updatable_columns if name not in new_columns)
        )
        policy = replace(target.policy, insert=False, update=True, latest=(), stamp={})
        merge(destination, backfill_df, policy, warehouse.new_folder(spec.name))
    return new_columns


@dataclass(frozen=True)
class UndoResult:
    """The outcome of a rollback for the rows affected by the merge."""

    destination: WarehouseDestination
    files: PartitionedFiles

    def with_actions(self) -> DataFrame:
        """Return the stored rows and the last state of the removed rows, each with its ``action``."""
        stored_df = self.destination.read()
        spec = self.destination.spec
        protected_df, restored_df, removed_df = (
            self.files.read(action).select(
                *map(quote_identifier, stored_df.columns), lit(action).alias(ACTION)
            )
            for action in (PROTECTED, RESTORED, REMOVED)
        )
        actions_df = hint_shuffle_join(
            protected_df.union(restored_df).select(
                *map(quote_identifier, spec.identity), ACTION
            )
        )
        return removed_df.unionByName(
            stored_df.join(actions_df, spec.identity, "left").fillna(UNTOUCHED, ACTION)
        )

    def __str__(self) -> str:
        return ", ".join(
            f"{count} {action}" for action, count in self.files.counts.items()
        )


def removed_rows_table_name(table: str) -> str:
    """Return the name of the table holding the rows that the last rollback removed from ``table``."""
    return f"{table}_removed"


def undo_last_merge(warehouse: Warehouse, target: Target) -> UndoResult:
    """Roll back the last merge that changed the target table by diffing the versions before and after it.

    Inserted rows are removed, and updated rows are restored in the columns that the merge wrote.
    Rows that no longer pass the guard, later edits to other columns and the id counter are preserved.
    A second rollback is a no-op. The replaced files must not have been released yet.
    """
    with warehouse.lock(target.table):
        destination = WarehouseDestination(
            warehouse, _get_table_spec(warehouse, target)
        )
        spec = destination.spec
        last_change = warehouse.version(target.table).properties.get(LAST_CHANGE)
        if not last_change:
            zero_counts = dict.fromkeys((PROTECTED, RESTORED, REMOVED), 0)
            return UndoResult(
                destination,
                PartitionedFiles(warehouse.spark, "", ACTION, spec.schema, zero_counts),
            )
        columns = [
            name for name in last_change["columns"] if not is_private_column(name)
        ]
        affected_df = destination.rows().join(
            _get_changed_rows(warehouse, spec, last_change["version"], columns),
            spec.identity,
        )
        action = when(~null_as_false(matches(target.policy.guard)), PROTECTED).when(
            isnull("_before"), REMOVED
        )
        affected_df = affected_df.withColumn(ACTION, action.otherwise(RESTORED))
        restore_exprs = {
            name: when(col(ACTION) == RESTORED, quoted_col("_before", name)).otherwise(
                quoted_col(name)
            )
            for name in columns
        }
        rollback_df = affected_df.withColumns(restore_exprs).drop("_before")
        files = write_partitioned(
            rollback_df,
            destination.new_folder(),
            ACTION,
            (PROTECTED, RESTORED, REMOVED),
        )
        warehouse.publish(
            removed_rows_table_name(spec.name), files.paths(REMOVED), spec.schema
        )
        old_files, new_paths = destination.rewrite(
            files.read(RESTORED, REMOVED),
            files.count(RESTORED, REMOVED),
            [files.read(RESTORED)],
        )
        destination.swap(old_files, new_paths, properties={LAST_CHANGE: None})
    return UndoResult(destination, files)


def _get_table_spec(warehouse: Warehouse, target: Target) -> TableSpec:
    return Catalog(warehouse.read(CATALOG_TABLE))[target.table]


def _get_changed_rows(
    warehouse: Warehouse, spec: TableSpec, version: int, columns: list[str]
) -> DataFrame:
    """Return the identity of each row inserted or updated in ``version``, with any previous values in ``_before``.

    Files shared with the previous version are not read.
    """
    snapshots = (
        warehouse.version(spec.name, number) for number in (version - 1, version)
    )
    old_files, new_files = (
        {*get_input_files(read_files(warehouse.spark, snapshot.paths, spec.schema))}
        for snapshot in snapshots
    )
    identity_columns = list(map(quote_identifier, spec.identity))
    row_struct = struct(*identity_columns, *map(quote_identifier, columns))
    before_df, after_df = (
        read_files(warehouse.spark, sorted(files), spec.schema).select(
            *identity_columns, row_struct.alias(name)
        )
        for name, files in (
            ("_before", old_files - new_files),
            ("_after", new_files - old_files),
        )
    )
    joined_df = after_df.join(hint_shuffle_join(before_df), spec.identity, "left")
    return hint_shuffle_join(
        joined_df.filter(~equal_null("_before", "_after")).drop("_after")
    )
