"""Warehouse and database merge destinations. Both apply a change set atomically."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, shiftright

from feedweir.catalog import TableSpec
from feedweir.frames import create_local_df
from feedweir.functions.columns import quote_identifier
from feedweir.functions.conditions import Conditions
from feedweir.operators.clustering import KeyBounds, cluster_by_key
from feedweir.operators.ids import assign_ids_by_position
from feedweir.operators.joins import (
    HASHED_ROW_BYTES,
    prefilter_by_keys,
    hint_join_by_size,
)
from feedweir.operators.union import concat_tables
from feedweir.plans.counters import (
    raise_counters,
    advance_database_counter,
    read_counter,
)
from feedweir.sources.database import Database
from feedweir.storage.parquet import (
    FILE,
    path_to_uri,
    get_input_files,
    uri_to_path,
    read_files,
    write_files,
)
from feedweir.storage.warehouse import (
    Properties,
    Warehouse,
    is_private_column,
    drop_private_columns,
)

Store = Warehouse | Database

# A row's position packs the file index into the high bits and the row index within that file into the low bits.
_POSITION = "_position"
_INDEX_BITS = 40

# A source with at least this many rows per stored file counts as a reload, even if its keys can be broadcast.
_RELOAD_ROWS_PER_FILE = 1000

# Table properties for the changed columns and the table size. Each records the ``version`` it applies to.
LAST_CHANGE = "last_change"
_KNOWN_SIZE = "known_size"


@dataclass(frozen=True)
class ChangeSet:
    """Full rows to insert and update. Updates apply to stored rows that pass ``guard`` and may change ``columns``.

    ``size`` is the table's row count and maximum id after the change, if known.
    """

    inserted: DataFrame
    changed: DataFrame
    inserted_count: int
    changed_count: int
    columns: Sequence[str]
    guard: Conditions
    size: tuple[int, int | None] | None = None

    def __bool__(self) -> bool:
        return self.inserted_count + self.changed_count > 0


@dataclass(frozen=True)
class MergeScope:
    """The stored rows that may match a source's keys. ``whole_files``, if set, lists the files to rewrite in full."""

    rows: DataFrame
    whole_files: Sequence[str] | None = None


class Destination(Protocol):
    """A curated table opened for a single change. A declared table that does not exist yet reads as empty."""

    spec: TableSpec

    def rows(self) -> DataFrame:
        """Return the rows before the change, with any extra columns that ``apply`` requires on changed rows."""

    def reach(self, source_df: DataFrame, may_rebuild: bool) -> MergeScope:
        """Return the subset of stored rows that a merge of ``source_df`` must scan."""

    def size(self) -> tuple[int, int | None]:
        """Return the row count and maximum surrogate id before the change."""

    def counter(self) -> Row | None:
        """Return the table's id counter, if it has one."""

    def apply(self, changes: ChangeSet) -> None:
        """Commit the changes."""

    def raise_counter(self, max_id: int) -> None:
        """Advance the counter to ``max_id``."""

    def read(self) -> DataFrame:
        """Read the table's current rows."""


class WarehouseDestination:
    """A warehouse table. Writes are clustered into sorted key ranges, so a change affects few files."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        self._warehouse = warehouse
        self._before = warehouse.version(spec.name)
        stored_fields = list(self._before.schema or ())
        self.spec = spec.with_fields(
            field for field in stored_fields if is_private_column(field.name)
        )
        declared_fields = {field.simpleString() for field in self.spec.schema}
        if undeclared_fields := sorted(
            {field.simpleString() for field in stored_fields} - declared_fields
        ):
            raise ValueError(
                f"{spec.name} stores columns that are not declared so: {', '.join(undeclared_fields)}"
            )
        self._stored = self._scan(self._before.paths, positions=True)

    @cached_property
    def files(self) -> list[str]:
        """The table's files before the change."""
        return get_input_files(self._stored)

    def rows(self) -> DataFrame:
        return self._with_position(self._stored)

    def reach(self, source_df: DataFrame, may_rebuild: bool) -> MergeScope:
        if len(self.files) <= 1:
            return (
                MergeScope(self._scan(self.files), self.files)
                if may_rebuild
                else MergeScope(self.rows())
            )
        key_bounds = KeyBounds.of(source_df, self.spec.key)
        is_reload = (
            not key_bounds.is_small
            or key_bounds.count >= _RELOAD_ROWS_PER_FILE * len(self.files)
        )
        if not (is_reload and may_rebuild):
            return MergeScope(self._with_position(key_bounds.narrow(self._stored)))
        file_uris = (
            self._stored.filter(key_bounds.in_range).select(FILE).distinct().collect()
        )
        files = sorted(uri_to_path(uri) for (uri,) in file_uris)
        return MergeScope(
            self._scan(self._before.paths if files == self.files else files), files
        )

    def size(self) -> tuple[int, int | None]:
        cached_size = self._before.properties.get(_KNOWN_SIZE)
        if cached_size and cached_size["version"] == self._before.number:
            return tuple(cached_size["size"])
        max_id = F.max(self.spec.id_column) if self.spec.id_column else lit(None)
        return tuple(self._stored.agg(count("*"), max_id).first())

    def counter(self) -> Row | None:
        return read_counter(self._warehouse, self.spec.name)

    def apply(self, changes: ChangeSet) -> None:
        added_dfs = (changes.inserted, changes.changed)
        old_files, new_paths = (
            self.rewrite(changes.changed, changes.changed_count, added_dfs)
            if changes
            else ([], [])
        )
        self.swap(old_files, new_paths, changes)

    def rewrite(
        self, stale_df: DataFrame, stale_count: int, added_dfs: Iterable[DataFrame]
    ) -> tuple[list[str], list[str]]:
        """Rewrite the affected files, dropping ``stale_df`` and adding ``added_dfs``. Return the old files and new paths."""
        output_dfs, old_files = list(added_dfs), []
        if stale_count:
            positions_df = stale_df.select(_POSITION)
            file_indexes = (
                positions_df.select(shiftright(_POSITION, _INDEX_BITS))
                .distinct()
                .collect()
            )
            old_files = [self.files[index] for (index,) in file_indexes]
            old_rows_df = self._with_position(self._scan(old_files, positions=True))
            output_dfs.append(
                old_rows_df.join(
                    hint_join_by_size(positions_df, stale_count * HASHED_ROW_BYTES),
                    _POSITION,
                    "left_anti",
                )
            )
        combined_df = concat_tables(
            df.selectExpr(*map(quote_identifier, self.spec.names)) for df in output_dfs
        )
        folder = self.new_folder()
        return old_files, (
            [folder]
            if write_files(cluster_by_key(combined_df, self.spec.key), folder)
            else []
        )

    def swap(
        self,
        old_files: Sequence[str],
        new_paths: Sequence[str],
        changes: ChangeSet | None = None,
        properties: Properties | None = None,
    ) -> None:
        """Publish ``new_paths`` in place of ``old_files``, with the declared schema and metadata about ``changes``."""
        table_properties = dict(properties or {})
        version = self._before.number + 1
        if changes:
            table_properties[LAST_CHANGE] = {
                "version": version,
                "columns": list(changes.columns),
            }
        if changes is not None and changes.size:
            table_properties[_KNOWN_SIZE] = {"version": version, "size": changes.size}
        base_version = replace(self._before, schema=self.spec.schema)
        self._warehouse.swap_paths(
            self.spec.name, base_version, old_files, new_paths, table_properties
        )

    def new_folder(self) -> str:
        """Return a new folder for files that may be committed to the table."""
        return self._warehouse.new_folder(self.spec.name)

    def raise_counter(self, max_id: int) -> None:
        raise_counters(self._warehouse, {self.spec.name: max_id})

    def read(self) -> DataFrame:
        return drop_private_columns(
            self._scan(self._warehouse.version(self.spec.name).paths)
        )

    def _scan(self, paths: Sequence[str], *, positions: bool = False) -> DataFrame:
        return read_files(
            self._warehouse.spark, paths, self.spec.schema, positions=positions
        )

    def _with_position(self, df: DataFrame) -> DataFrame:
        file_capacities = dict.fromkeys(map(path_to_uri, self.files), 1 << _INDEX_BITS)
        return assign_ids_by_position(df, file_capacities, id_column=_POSITION)


class DatabaseDestination:
    """A database table, updated in place in a single transaction.

    Exact key matching runs in Spark, and only new and changed rows are sent to the database.
    """

    def __init__(self, database: Database, spec: TableSpec) -> None:
        self.spec = spec
        self._database = database
        self._existed = database.exists(spec.name)

    def rows(self) -> DataFrame:
        return self.read()

    def reach(self, source_df: DataFrame, may_rebuild: bool) -> MergeScope:
        return MergeScope(prefilter_by_keys(self.read(), source_df, self.spec.key))

    def size(self) -> tuple[int, int | None]:
        return self._database.size(self.spec) if self._existed else (0, None)

    def counter(self) -> Row | None:
        return read_counter(self._database, self.spec.name)

    def apply(self, changes: ChangeSet) -> None:
        if not self._existed:
            self._database.create(self.spec)
        if changes:
            update_columns = changes.columns if changes.changed_count else ()
            self._database.insert_and_update(
                self.spec,
                changes.inserted,
                changes.changed,
                update_columns,
                changes.guard,
            )

    def raise_counter(self, max_id: int) -> None:
        advance_database_counter(self._database, self.spec.name, max_id)

    def read(self) -> DataFrame:
        if not self._database.exists(self.spec.name):
            return create_local_df(self._database.spark, [], self.spec.schema)
        cast_exprs = (
            f"CAST({quote_identifier(column.name)} AS {column.data_type.simpleString()})"
            for column in self.spec.columns
        )
        return (
            self._database.read(self.spec.name)
            .selectExpr(*cast_exprs)
            .toDF(*self.spec.names)
        )


def open_destination(store: Store, spec: TableSpec) -> Destination:
    """Open the table described by ``spec`` as a database or warehouse destination, depending on ``store``."""
    return (
        DatabaseDestination(store, spec)
        if isinstance(store, Database)
        else WarehouseDestination(store, spec)
    )
