"""Bulk export and load of headerless CSV files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedweir.sources.csv import read_csv, write_csv
from feedweir.storage.warehouse import FILE_FORMAT, Warehouse

log = logging.getLogger(__name__)


def export_csv(warehouse: Warehouse, name: str, df: DataFrame) -> str:
    """Atomically replace the CSV export ``name`` and return its directory. Readers never see a partial write."""
    output_dir = warehouse.new_folder(name)
    write_csv(df, output_dir)
    warehouse.publish(name, [output_dir], df.schema, {FILE_FORMAT: "csv"})
    return output_dir


def read_exported_csv(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the current version of the CSV export ``name``."""
    version = warehouse.version(name)
    return read_csv(warehouse.spark, version.paths, version.schema)


def load_csv(
    warehouse: Warehouse, table: str, paths: Sequence[str], columns: Sequence[str]
) -> int:
    """Append headerless CSV files to ``table``, with fields in ``columns`` order, and return the row count.

    The table's other columns are set to null. Any malformed record fails the load, and no rows are added.
    """
    table_schema = warehouse.read(table).schema
    row_count = warehouse.append(
        table,
        read_csv(
            warehouse.spark, paths, StructType([table_schema[name] for name in columns])
        ),
    )
    log.info("%d rows loaded into %s", row_count, table)
    return row_count
