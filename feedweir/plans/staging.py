"""The staging job: load a feed's export, from the cutoff year onward, into one normalized table with row ids."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from feedweir.functions.folders import (
    DEFAULT_CUTOFF_YEAR,
    FOLDER_COLUMN,
    folder_year,
    meets_cutoff_year,
)
from feedweir.operators.ids import assign_ids_by_position, assign_sequential_ids
from feedweir.operators.staging import blank_to_null, lowercase_columns, normalize
from feedweir.sources.exports import Export
from feedweir.storage.locations import Location, scratch_folder
from feedweir.storage.parquet import write_files, write_observed
from feedweir.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_STAGED = "staged"
_YEAR = "folder_year"
_MAX_YEAR = 2**63 - 1


@dataclass(frozen=True)
class StagingResult:
    """The row count of a staging run, and the folders skipped because their names contain no year."""

    table: str
    row_count: int
    yearless_folders: Sequence[str] = ()

    def __str__(self) -> str:
        skipped_message = (
            f"; left out folders without a year: {', '.join(self.yearless_folders)}"
        )
        return f"{self.row_count} rows loaded into {self.table}{skipped_message if self.yearless_folders else ''}"


def stage(
    warehouse: Warehouse,
    table: str,
    export: Export,
    cutoff_year: int = DEFAULT_CUTOFF_YEAR,
) -> StagingResult:
    """Overwrite a staging table's data and schema with the export, assigning a sequential ``objectid`` from 0.

    A Parquet export takes one pass and no shuffle, because its footers already contain the row counts.
    """
    with scratch_folder(warehouse.spark, "staging") as scratch:
        extract = export.extract(warehouse.spark, cutoff_year, scratch)
        if extract.file_rows is None:
            numbered_df = assign_sequential_ids(extract.rows, folder=f"{scratch}/rows")
        else:
            numbered_df = assign_ids_by_position(extract.rows, extract.file_rows)
        normalized_df = normalize(numbered_df)
        folder = warehouse.new_folder(table)
        result = StagingResult(
            table,
            write_files(normalized_df, folder, dense=True),
            extract.yearless_folders,
        )
    if extract.file_rows is not None and result.row_count != sum(
        extract.file_rows.values()
    ):
        raise RuntimeError(f"the export for {table} changed while it was being staged")
    warehouse.publish(table, [folder], normalized_df.schema, {_STAGED: asdict(result)})
    log.info("%s", result)
    return result


def get_last_staging_result(warehouse: Warehouse, table: str) -> StagingResult:
    """Return the result of the last successful ``stage`` run for a table."""
    properties = warehouse.version(table).properties
    if _STAGED not in properties:
        raise LookupError(f"{table} has not been staged yet")
    return StagingResult(**properties[_STAGED])


def build_staging_rows(export_df: DataFrame, cutoff_year: int) -> DataFrame:
    """Filter an export by cutoff year using its ``export_folder`` column, and normalize it for staging."""
    return normalize(
        export_df.filter(meets_cutoff_year(col(FOLDER_COLUMN), cutoff_year))
    )


def restage_years(
    warehouse: Warehouse, table: str, export_df: DataFrame, from_year: int
) -> StagingResult:
    """Overwrite the partitions from ``from_year`` onward in a staging table partitioned by year.

    Earlier partitions keep their files. The table keeps the export's data types, with blanks converted to
    null. It has no row ids, since they could not stay contiguous.
    """
    base_version = warehouse.version(table)
    retained_paths = [
        path
        for path in base_version.paths
        if _parse_partition_year(path, table) < from_year
    ]
    cleaned_df = blank_to_null(
        lowercase_columns(export_df).filter(
            meets_cutoff_year(col(FOLDER_COLUMN), from_year)
        )
    )
    if (
        retained_paths
        and cleaned_df.schema.simpleString() != base_version.schema.simpleString()
    ):
        raise ValueError(
            f"the export's columns no longer match {table}; restage all of its years"
        )
    folder = warehouse.new_folder(table)
    with_year_df = cleaned_df.withColumn(
        _YEAR, coalesce(folder_year(col(FOLDER_COLUMN)), lit(_MAX_YEAR))
    )
    metrics = write_observed(with_year_df, folder, {"rows": count("*")}, split_by=_YEAR)
    partition_paths = [
        f"{folder}/{name}"
        for name in Location(warehouse.spark, folder).names()
        if name.startswith(_YEAR)
    ]
    warehouse.publish(
        table,
        retained_paths + sorted(partition_paths),
        cleaned_df.schema,
        base=base_version,
    )
    return StagingResult(table, metrics["rows"])


def _parse_partition_year(path: str, table: str) -> int:
    _, separator, year = path.rpartition(f"/{_YEAR}=")
    if not separator:
        raise ValueError(f"{table} is not stored by year")
    return int(year)
