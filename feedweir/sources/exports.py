"""Readers for the export formats in which publishers deliver feeds.

Year folders are pruned by name before any of their files are opened. Files are then grouped by
schema, so that Spark's vectorised reader scans each group with its own schema. Only the file
listing is collected to the driver, as it is for any Spark scan.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from posixpath import dirname
from typing import Protocol

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, floor, isnull, lit, timestamp_micros
from pyspark.sql.pandas.types import from_arrow_schema

from feedweir.frames import create_local_df
from feedweir.functions.columns import quoted_col
from feedweir.functions.folders import FOLDER_COLUMN, KEPT, REJECTED, folder_status
from feedweir.operators.staging import lowercase_columns
from feedweir.operators.union import union_by_name
from feedweir.session import NANOSECONDS_SETTING
from feedweir.sources import file_tasks
from feedweir.sources.csv import read_csv
from feedweir.storage.locations import Location, escape_glob
from feedweir.storage.parquet import path_to_uri, read_files

UNPACKED_BYTES_PER_TASK = 256 << 20

_PANDAS_INDEX = re.compile(r"__index_level_[0-9]+__")
_MEMBER_SPARK_SCHEMA = from_arrow_schema(file_tasks.MEMBER_SCHEMA)
_FOOTER_SPARK_SCHEMA = from_arrow_schema(file_tasks.FOOTER_SCHEMA)


@dataclass(frozen=True)
class Extract:
    """A feed's rows from the cutoff year onwards, with lowercase column names.

    When Parquet files are read in full, ``file_rows`` maps each file URI to its row count and the
    rows include their file positions. Together, these are enough to assign row numbers.
    """

    rows: DataFrame
    file_rows: Mapping[str, int] | None = None
    yearless_folders: Sequence[str] = ()


class Export(Protocol):
    """Interface for sources that a feed can be staged from."""

    def extract(self, spark: SparkSession, cutoff_year: int, scratch: str) -> Extract:
        """Return the rows to stage. They may depend on files in ``scratch``, a qualified path on shared storage."""


@dataclass(frozen=True)
class FolderExport:
    """A directory of Parquet files partitioned into year folders."""

    path: str

    def entries(
        self, spark: SparkSession, cutoff_year: int, only_kept_files: bool = False
    ) -> DataFrame:
        """List data files and top-level folders with their folder status. Folder rows have a null ``path``.

        With ``only_kept_files``, excluded folders are classified by name and their contents are not listed.
        """

        def with_status(rows: list[tuple]) -> DataFrame:
            listing_df = create_local_df(
                spark, rows, f"{FOLDER_COLUMN} string, path string"
            )
            return listing_df.withColumn(
                "status", folder_status(col(FOLDER_COLUMN), cutoff_year)
            )

        root = str(Location(spark, self.path))
        root_entries = file_tasks.list_tree(root, recursive=False)
        folders = [
            (entry.path, None)
            for entry in root_entries
            if entry.type == FileType.Directory
        ]
        files = [
            (name, f"{root}/{name}/{entry.path}")
            for name, _, status in with_status(folders).collect()
            if status == KEPT or not only_kept_files
            for entry in file_tasks.list_tree(f"{root}/{name}")
            if entry.is_file and file_tasks.is_data_file(f"{name}/{entry.path}")
        ]
        return with_status(folders + files)

    def extract(self, spark: SparkSession, cutoff_year: int, scratch: str) -> Extract:
        entries_df = self.entries(spark, cutoff_year, only_kept_files=True)
        files = describe_files(
            entries_df.where(col("status") == KEPT), scratch
        ).collect()
        root = Location(spark, self.path)
        has_copies = any(file.path.startswith(scratch) for file in files)
        folders = (
            []
            if has_copies
            else [f"{root}/{name}" for name in {file[FOLDER_COLUMN] for file in files}]
        )
        return _scan_described_files(
            spark, self.path, files, folders, entries_df.where(isnull("path")).collect()
        )


@dataclass(frozen=True)
class ZipExport:
    """A zip archive of Parquet files partitioned into year folders, or a directory of such archives.

    Compressed members are neither splittable nor seekable to the footer, so tasks only stream the selected
    members to shared storage. Spark then reads them with a regular scan, split by row group.
    """

    path: str

    def members(self, spark: SparkSession, cutoff_year: int) -> DataFrame:
        """Return one row per data file in the archives, with its folder status."""
        archives_df = create_local_df(
            spark, [(archive,) for archive in self._archives(spark)], "archive string"
        )
        members_df = archives_df.mapInArrow(
            file_tasks.list_members, _MEMBER_SPARK_SCHEMA
        )
        return members_df.withColumn(
            "status", folder_status(col(FOLDER_COLUMN), cutoff_year)
        )

    def extract(self, spark: SparkSession, cutoff_year: int, scratch: str) -> Extract:
        members_df = self.members(spark, cutoff_year)
        all_members = members_df.collect()
        selected_members = [member for member in all_members if member.status == KEPT]
        selected_df = create_local_df(spark, selected_members, members_df.schema)
        num_partitions = min(
            len(selected_members),
            sum(member.size for member in selected_members) // UNPACKED_BYTES_PER_TASK,
        )
        if num_partitions > spark.sparkContext.defaultParallelism:
            selected_df = selected_df.repartition(num_partitions).sortWithinPartitions(
                "archive"
            )
        files = selected_df.mapInArrow(
            partial(file_tasks.unpack_members, scratch=scratch), _FOOTER_SPARK_SCHEMA
        ).collect()
        return _scan_described_files(
            spark, self.path, files, {dirname(file.path) for file in files}, all_members
        )

    def _archives(self, spark: SparkSession) -> list[str]:
        root = str(Location(spark, self.path))
        filesystem, fs_path = file_tasks.open_path(root)
        file_type = filesystem.get_file_info(fs_path).type
        if file_type == FileType.NotFound:
            raise FileNotFoundError(f"the archive {self.path} does not exist")
        if file_type == FileType.File:
            return [root]
        tree = file_tasks.list_tree(root)
        return sorted(
            f"{root}/{entry.path}"
            for entry in tree
            if entry.is_file and entry.extension.lower() == "zip"
        )


@dataclass(frozen=True)
class CsvExport:
    """CSV files whose header matches the columns of ``schema``, in order. The cutoff year does not apply."""

    path: str
    schema: str
    line_end: str = "\n"

    def extract(self, spark: SparkSession, cutoff_year: int, scratch: str) -> Extract:
        df = read_csv(
            spark, [self.path], self.schema, header=True, line_end=self.line_end
        )
        return Extract(lowercase_columns(df))


@dataclass(frozen=True)
class TableExport:
    """A plain Parquet table. The cutoff year applies to ``date_column``, if set."""

    path: str
    date_column: str | None = None

    def extract(self, spark: SparkSession, cutoff_year: int, scratch: str) -> Extract:
        df = spark.read.parquet(escape_glob(self.path))
        if self.date_column:
            cutoff_date = lit(f"{cutoff_year:04d}-01-01").cast(
                df.schema[self.date_column].dataType
            )
            df = df.where(quoted_col(self.date_column) >= cutoff_date)
        return Extract(lowercase_columns(df))


def describe_files(entries_df: DataFrame, scratch: str | None = None) -> DataFrame:
    """Return each file's folder, path, row count and schema hash, reading the Parquet footers on executors.

    If Spark will scan the files, pass ``scratch`` to hold copies of those with names it does not support.
    """
    files_df = entries_df.where(col("path").isNotNull())
    return files_df.mapInArrow(
        partial(file_tasks.read_footers, scratch=scratch), _FOOTER_SPARK_SCHEMA
    )


def read_layout(
    spark: SparkSession,
    file_metadata: Row,
    paths: Iterable[str],
    *,
    positions: bool = False,
) -> DataFrame:
    """Read files or folders that share the schema of the file described by ``file_metadata``.

    For files written by pandas, drop unnamed index columns and truncate nanosecond timestamps to microseconds.
    Spark has no nanosecond timestamp type, so the session must be configured to read them as longs.
    """
    nanosecond_columns = file_metadata.nanosecond_columns
    if nanosecond_columns and spark.conf.get(NANOSECONDS_SETTING).lower() != "true":
        raise ValueError(
            f"set {NANOSECONDS_SETTING} to true to read the nanoseconds in {', '.join(nanosecond_columns)}"
        )
    df = read_files(spark, sorted(paths), positions=positions)
    return df.drop(*filter(_PANDAS_INDEX.fullmatch, df.columns)).withColumns(
        {
            name: timestamp_micros(
                floor(quoted_col(name).cast("decimal(19,0)") / 1000).cast("bigint")
            )
            for name in nanosecond_columns
            if name in df.columns
        }
    )


def _scan_described_files(
    spark: SparkSession,
    export_path: str,
    files: Sequence[Row],
    folders: Collection[str],
    entries: Sequence[Row],
) -> Extract:
    """Scan ``files`` grouped by schema. With a single schema, Spark lists ``folders`` instead of probing each file."""
    if not files:
        raise FileNotFoundError(
            f"{export_path} has no Parquet files from the cutoff year on"
        )
    files_by_schema = defaultdict(list)
    for file in sorted(files):
        files_by_schema[file.layout].append(file)
    scan_by_folder = folders and len(files_by_schema) == 1
    dfs = (
        read_layout(
            spark,
            group[0],
            folders if scan_by_folder else (file.path for file in group),
            positions=True,
        )
        for group in files_by_schema.values()
    )
    return Extract(
        union_by_name([lowercase_columns(df) for df in dfs]),
        file_rows={
            path_to_uri(file.path): file.row_count
            for file in sorted(files, key=lambda file: file[FOLDER_COLUMN])
        },
        yearless_folders=sorted(
            {entry[FOLDER_COLUMN] for entry in entries if entry.status == REJECTED}
        ),
    )
