"""The translation job: store a target's translated rows, duplicates and quarantined rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import StructType

from feedweir.catalog import TableSpec
from feedweir.crosswalk import TableMapping
from feedweir.functions.columns import quote_identifier
from feedweir.functions.conditions import Conditions
from feedweir.operators.clustering import cluster_order
from feedweir.operators.constraints import (
    ACCEPTED,
    REASON_COLUMN,
    REFUSED,
    UNCONVERTIBLE,
    VERDICT_COLUMN,
    VERDICTS,
    convert_columns,
    filter_convertible_rows,
    validate_rows,
    with_defaults,
)
from feedweir.operators.duplicates import find_duplicate_rows
from feedweir.operators.joins import Lookups
from feedweir.operators.translate import STAGING_ROW, route_rows, translate
from feedweir.session import run_concurrently
from feedweir.sources.database import Database
from feedweir.storage.parquet import PartitionedFiles, write_partitioned
from feedweir.storage.warehouse import Warehouse


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for rows rejected while loading ``table``."""
    return f"{table}_quarantine"


def duplicates_view_name(view: str) -> str:
    """Return the name of the view listing the rows in ``view`` with duplicate keys."""
    return f"{view}_dup"


@dataclass(frozen=True)
class Translation:
    """A target's translated rows, partitioned by validation status."""

    view: str
    files: PartitionedFiles

    @property
    def row_count(self) -> int:
        """The number of rows in the view: all that passed type conversion, whether valid or not."""
        return self.files.count(ACCEPTED, REFUSED)

    @property
    def quarantined(self) -> int:
        return self.files.count(REFUSED, UNCONVERTIBLE)

    def tables(self) -> dict[str, tuple[list[str], StructType]]:
        """Return the paths and schemas of the quarantine table and the view, in publish order."""
        view_schema = StructType(
            [
                field
                for field in self.files.schema
                if field.name not in (REASON_COLUMN, STAGING_ROW)
            ]
        )
        return {
            quarantine_table_name(self.view): (
                self.files.paths(REFUSED, UNCONVERTIBLE),
                self.files.schema,
            ),
            self.view: (self.files.paths(ACCEPTED, REFUSED), view_schema),
        }

    def loadable_rows(self) -> DataFrame:
        return self.files.read(ACCEPTED).drop(REASON_COLUMN, STAGING_ROW)

    def __str__(self) -> str:
        return f"{self.row_count} rows in {self.view}, {self.quarantined} set aside in {quarantine_table_name(self.view)}"


def load_lookups(store: Warehouse | Database, mapping: TableMapping) -> Lookups:
    """Read the current version of each lookup table in the mapping, skipping any missing from the store."""

    def read_if_exists(name: str) -> DataFrame | None:
        return store.read(name) if store.exists(name) else None

    lookup_names = [join.lookup for join in mapping.joins]
    lookup_dfs = run_concurrently(
        store.spark, *(partial(read_if_exists, name) for name in lookup_names)
    )
    return {
        name: df
        for name, df in zip(lookup_names, lookup_dfs, strict=True)
        if df is not None
    }


def store_translation(
    warehouse: Warehouse,
    view: str,
    staged_df: DataFrame,
    mapping: TableMapping,
    lookups: Lookups,
    conditions: Conditions | None = None,
) -> Translation:
    """Overwrite the table ``view`` with the translated rows, and its quarantine table with the invalid rows.

    One write serves both tables, the duplicate report and the merge, so the lookup joins run once.
    Each file is sorted by key, which gives the best compression on disk and in later shuffles.
    """
    validated_df = validate_rows(
        translate(staged_df, mapping, lookups, conditions), mapping.spec
    )
    sorted_df = validated_df.sortWithinPartitions(
        VERDICT_COLUMN,
        *map(quote_identifier, cluster_order(validated_df.schema, mapping.spec.key)),
    )
    translation = Translation(
        view,
        write_partitioned(
            sorted_df, warehouse.new_folder(view), VERDICT_COLUMN, VERDICTS, dense=True
        ),
    )
    for table, (paths, schema) in translation.tables().items():
        warehouse.publish(table, paths, schema)
    return translation


def clear_translation(warehouse: Warehouse, view: str, spec: TableSpec) -> None:
    """Empty ``view``, its duplicates view and its quarantine table, so stale rows are not mistaken for current ones."""
    view_schema = StructType(
        [field for field in spec.schema if field.name != spec.id_column]
    )
    quarantine_schema = (
        StructType(list(view_schema))
        .add(STAGING_ROW, "long")
        .add(REASON_COLUMN, "string")
    )
    for table, default_schema in (
        (quarantine_table_name(view), quarantine_schema),
        (view, view_schema),
    ):
        warehouse.publish(table, [], warehouse.version(table).schema or default_schema)
    publish_translation(warehouse, view, spec)


def publish_translation(warehouse: Warehouse, view: str, spec: TableSpec) -> None:
    """Register temp views for a stored translation, plus a persistent duplicates view if the warehouse has a namespace."""
    publish_views(warehouse.read(view), view, spec)
    if warehouse.namespace:
        warehouse.namespace.show_repeats(duplicates_view_name(view), view, spec.key)


def publish_views(translated_df: DataFrame, view: str, spec: TableSpec) -> None:
    """Register temp views for the translated rows and for those with duplicate keys."""
    translated_df.createOrReplaceTempView(view)
    find_duplicate_rows(translated_df, spec.key).createOrReplaceTempView(
        duplicates_view_name(view)
    )


def write_routed_tables(
    warehouse: Warehouse, df: DataFrame, targets: Mapping[str, Conditions]
) -> dict[str, int]:
    """Overwrite each target table with the rows matching its conditions in a single pass, and return the row counts."""
    folder = warehouse.new_folder(min(targets))
    files = write_partitioned(
        route_rows(df, targets, "routed_to"), folder, "routed_to", list(targets)
    )
    for table in targets:
        warehouse.publish(table, files.paths(table), files.schema)
    return files.counts


def align_to_spec(warehouse: Warehouse, df: DataFrame, spec: TableSpec) -> DataFrame:
    """Align rows to the destination schema by column name only, and quarantine those that fail type conversion."""
    converted_df = convert_columns(df, spec)
    warehouse.replace(
        quarantine_table_name(spec.name), converted_df.filter(isnotnull(REASON_COLUMN))
    )
    return with_defaults(filter_convertible_rows(converted_df), spec)
