"""Table maintenance: compact small files produced by frequent appends and report warehouse storage usage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedweir.operators.clustering import cluster_by_key
from feedweir.storage.locations import Location, escape_glob
from feedweir.storage.parquet import read_files
from feedweir.storage.warehouse import Warehouse

SMALL_FILE_BYTES = 16 << 20


def compact(
    warehouse: Warehouse,
    table: str,
    small_file_bytes: int = SMALL_FILE_BYTES,
    key: Sequence[str] = (),
) -> int:
    """Compact a table's small files, clustering by ``key`` if given, and return the number of files replaced."""
    spark = warehouse.spark
    base_version = warehouse.version(table)
    if base_version.schema is None:
        raise LookupError(f"there is no table {table}")
    if not base_version.paths:
        return 0
    files_df = _list_files(spark, base_version.paths)
    small_files = [
        file.path
        for file in files_df.filter(col("length") < small_file_bytes)
        .select("path")
        .collect()
    ]
    if len(small_files) < 2:
        return 0
    df = read_files(spark, small_files, base_version.schema)
    warehouse.swap_files(
        table,
        base_version,
        small_files,
        cluster_by_key(df, key) if key else df.hint("rebalance"),
    )
    return len(small_files)


def get_storage_usage(warehouse: Warehouse) -> tuple[int, int]:
    """List the warehouse storage and return the unreferenced data file count and the total bytes of all files."""
    unreferenced_paths = warehouse.unreferenced_paths()
    stale_file_count = (
        _list_files(warehouse.spark, unreferenced_paths).count()
        if unreferenced_paths
        else 0
    )
    return stale_file_count, Location(warehouse.spark, warehouse.root).total_bytes()


def _list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.load(
        list(map(escape_glob, paths)), "binaryFile", recursiveFileLookup=True
    )
