"""Versioned Parquet tables with atomic commits.

Spark writes every change to a new folder. The change is committed by creating a small numbered
version file that lists the table's paths, so readers see either the old snapshot or the new
one, and never the partial output of a failed job::

    <root>/<table>/data/<random name>/part-*.parquet
    <root>/<table>/versions/00000001.json

Replaced files are retained for active readers. A job can delete its own with ``release_replaced``, and
``unreferenced_paths`` lists those left by earlier jobs so that a retention job can clean them up.
"""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedweir.functions.columns import quote_identifier
from feedweir.functions.conversion import typed_null
from feedweir.session import run_concurrently
from feedweir.storage.locations import Location, ManagedFolders, scratch_path
from feedweir.storage.names import Namespace
from feedweir.storage.parquet import get_input_files, read_files, write_files

Properties = Mapping[str, Any]
Result = TypeVar("Result")

MAX_COMMIT_ATTEMPTS = 10

# Table property that is set when the table's files are not Parquet.
FILE_FORMAT = "file_format"

# Prefix for internal metadata columns, which are hidden from readers.
PRIVATE_PREFIX = "_feedweir_"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``properties`` are committed atomically with the data they describe."""

    number: int = 0
    paths: Sequence[str] = ()
    schema: StructType | None = None
    properties: Properties = field(default_factory=dict)


class Warehouse:
    """A folder of versioned tables, each supporting one writer job at a time.

    ``seed`` is a folder of existing, unpartitioned tables named ``<table>.parquet``. They are read
    in place and never modified: a write creates a new version under ``root`` instead.

    ``namespace`` is a database in the Spark catalog where each written table is registered as a view of its
    current version, so other sessions and tools can query it by name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: str | None = None,
        namespace: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = str(Location(spark, root))
        self.seed = seed and str(Location(spark, seed))
        self.namespace = (
            Namespace(spark, namespace, f"{self.root}/_catalog") if namespace else None
        )
        self._own_folders = ManagedFolders(spark)
        self._seeded: dict[str, TableVersion] = {}
        self._locks: dict[str, threading.Lock] = {}

    @classmethod
    def sandbox(
        cls, spark: SparkSession, seed: str | None = None, namespace: str | None = None
    ) -> Warehouse:
        """Create a warehouse in the shared scratch folder, to run jobs without modifying the seed tables."""
        return cls(spark, scratch_path(spark, "warehouse"), seed, namespace)

    def version(self, table: str, number: int | None = None) -> TableVersion:
        """Return the given table version, by default the latest. Its schema is None if the table does not exist."""
        if number is None:
            number = Location(
                self.spark, f"{self._folder(table)}/versions"
            ).last_number(".json")
        if not number:
            return self._seed_version(table)
        manifest = json.loads(self._version_file(table, number).read_text())
        return TableVersion(
            number,
            manifest["paths"],
            StructType.fromJson(manifest["schema"]),
            manifest["properties"],
        )

    def exists(self, table: str) -> bool:
        return _is_valid_table_name(table) and self.version(table).schema is not None

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame."""
        version = self.version(table)
        if version.schema is None:
            raise LookupError(f"there is no table {table}")
        return drop_private_columns(
            read_files(self.spark, version.paths, version.schema)
        )

    def read_all(self, tables: Sequence[str]) -> list[DataFrame]:
        """Read several tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.read, table) for table in tables)
        )

    def replace(self, table: str, df: DataFrame) -> int:
        """Overwrite the table's data and schema, and return the number of rows written."""
        folder = self.new_folder(table)
        row_count = write_files(df, folder)
        self.publish(table, [folder], df.schema)
        return row_count

    def append(
        self, table: str, df: DataFrame, properties: Properties | None = None
    ) -> int:
        """Append rows by column name, filling missing columns with nulls, and return the number of rows written."""
        return self.swap_files(table, self.version(table), (), df, properties)

    def append_files(
        self,
        table: str,
        paths: Sequence[str],
        schema: StructType,
        properties: Properties | None = None,
    ) -> None:
        """Append existing files, which must match the table's schema."""
        base = self.version(table)
        if base.schema and base.schema.simpleString() != schema.simpleString():
            raise ValueError(f"{table} has other columns than {schema.simpleString()}")
        self.publish(table, [*base.paths, *paths], schema, properties, base)

    def swap_files(
        self,
        table: str,
        base: TableVersion,
        files: Collection[str],
        df: DataFrame,
        properties: Properties | None = None,
    ) -> int:
        """Replace ``files`` in the ``base`` version with the rows of ``df``. Other files are not rewritten."""
        schema = base.schema or df.schema
        folder = self.new_folder(table)
        row_count = write_files(_align_to_schema(df, schema, table), folder)
        self.swap_paths(
            table,
            replace(base, schema=schema),
            files,
            [folder] if row_count else [],
            properties,
        )
        return row_count

    def swap_paths(
        self,
        table: str,
        base: TableVersion,
        files: Collection[str],
        paths: Sequence[str],
        properties: Properties | None,
    ) -> None:
        """Replace ``files`` in the ``base`` version with the existing files and folders in ``paths``."""
        self.publish(
            table,
            [*self._paths_without(base, files), *paths],
            base.schema,
            properties,
            base,
        )

    def new_folder(self, table: str) -> str:
        """Return a new folder path for data files that can later be committed to the table."""
        return self._own_folders.new(f"{self._folder(table)}/data")

    def publish(
        self,
        table: str,
        paths: Sequence[str],
        schema: StructType,
        properties: Properties | None = None,
        base: TableVersion | None = None,
    ) -> None:
        """Commit ``paths`` as the table's next version. Fails if there has been another commit since ``base``."""
        base = base or self.version(table)
        properties = {**base.properties, **(properties or {})}
        manifest = {
            "paths": paths,
            "schema": schema.jsonValue(),
            "properties": properties,
        }
        self._version_file(table, base.number + 1).create_text(json.dumps(manifest))
        self.register(table)

    def register(self, table: str) -> None:
        """Register the table's current version as a view in ``namespace``, if one is configured."""
        if (
            self.namespace
            and (version := self.version(table)).schema
            and FILE_FORMAT not in version.properties
        ):
            self.namespace.show_files(
                table, version.paths, _drop_private_fields(version.schema)
            )

    def lock(self, table: str) -> threading.Lock:
        """Return the lock that guards read-modify-write operations on the table across this job's threads."""
        return self._locks.setdefault(table, threading.Lock())

    def unreferenced_paths(self) -> list[str]:
        """List data paths that no current table version references. Delete them only while no job or reader is running."""
        data_dirs = (f"{self.root}/{table}/data" for table in self._tables())
        return sorted(
            self._unused(
                f"{parent}/{name}"
                for parent in data_dirs
                for name in Location(self.spark, parent).names()
            )
        )

    def release_replaced(self) -> int:
        """Delete unreferenced data written by this instance and return the number of paths deleted.

        Call this between jobs: previously opened DataFrames and merge rollbacks still need the replaced
        files. Seeds, exports and data written by other processes or earlier runs are never deleted.
        """
        return sum(map(self._own_folders.remove, list(self._unused(self._own_folders))))

    def _tables(self) -> list[str]:
        return [
            name
            for name in Location(self.spark, self.root).names()
            if _is_valid_table_name(name)
        ]

    def _unused(self, folders: Iterable[str]) -> Iterator[str]:
        """Yield the topmost unreferenced paths in ``folders``, skipping ``_SUCCESS`` in partly referenced folders."""
        referenced = {
            path for table in self._tables() for path in self.version(table).paths
        }
        partly_referenced = {
            path[: slash.start()]
            for path in referenced
            for slash in re.finditer("/", path)
        } - referenced
        pending = list(folders)
        while pending:
            path = pending.pop()
            if path in partly_referenced:
                pending += [
                    f"{path}/{name}"
                    for name in Location(self.spark, path).names()
                    if name != "_SUCCESS"
                ]
            elif path not in referenced:
                yield path

    def _folder(self, table: str) -> str:
        if not _is_valid_table_name(table):
            raise ValueError(f"{table!r} is not a table name")
        return f"{self.root}/{table}"

    def _version_file(self, table: str, number: int) -> Location:
        return Location(self.spark, f"{self._folder(table)}/versions/{number:08d}.json")

    def _seed_version(self, table: str) -> TableVersion:
        if self.seed and table not in self._seeded:
            path = f"{self.seed}/{table}.parquet"
            location = Location(self.spark, path)
            if location.last_matching("*=*"):
                raise ValueError(
                    f"{path} is partitioned; load it with Warehouse.replace instead of seeding it"
                )
            if location.exists():
                self._seeded[table] = TableVersion(
                    0, [path], read_files(self.spark, [path]).schema
                )
        return self._seeded.get(table, TableVersion())

    def _paths_without(self, base: TableVersion, files: Collection[str]) -> list[str]:
        """Return the paths of ``base`` excluding ``files``, expanding each affected folder into its remaining files."""
        removed_files = set(files)
        prefixes = {
            path[: slash.start()]
            for path in removed_files
            for slash in re.finditer("/|$", path)
        }
        affected_paths = [path for path in base.paths if path in prefixes]
        existing_files = (
            set(get_input_files(read_files(self.spark, affected_paths, base.schema)))
            if affected_paths
            else set()
        )
        if unknown_files := removed_files - existing_files:
            raise ValueError(f"{min(unknown_files)} is not a file of the table")
        return [path for path in base.paths if path not in prefixes] + sorted(
            existing_files - removed_files
        )


def retry_on_conflict(operation: Callable[[], Result]) -> Result:
    """Run ``operation``, retrying on concurrent commit conflicts for up to ``MAX_COMMIT_ATTEMPTS`` attempts."""
    for _ in range(MAX_COMMIT_ATTEMPTS - 1):
        with suppress(FileExistsError):
            return operation()
    return operation()


def is_private_column(column: str) -> bool:
    """Return whether the column holds internal metadata."""
    return column.startswith(PRIVATE_PREFIX)


def drop_private_columns(df: DataFrame) -> DataFrame:
    """Drop the internal metadata columns that are hidden from readers."""
    private_columns = list(filter(is_private_column, df.columns))
    return df.drop(*private_columns) if private_columns else df


def _drop_private_fields(schema: StructType) -> StructType:
    return StructType(
        [column for column in schema if not is_private_column(column.name)]
    )


def _is_valid_table_name(name: str) -> bool:
    return re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name) is not None


def _align_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    target_dtypes = [(column.name, column.dataType.simpleString()) for column in schema]
    if df.dtypes == target_dtypes:
        return df
    if mismatched := [
        f"{name} {data_type}"
        for name, data_type in df.dtypes
        if (name, data_type) not in target_dtypes
    ]:
        raise ValueError(f"{table} has no columns {', '.join(mismatched)}")
    missing_columns = {
        column.name: typed_null(column.dataType)
        for column in schema
        if column.name not in df.columns
    }
    return df.withColumns(missing_columns).select(*map(quote_identifier, schema.names))
