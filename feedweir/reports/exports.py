"""Reports on an export's folders and files before staging."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
)

from feedweir.frames import collect_bounded, create_local_df
from feedweir.functions.columns import quoted_col
from feedweir.functions.folders import (
    FOLDER_COLUMN,
    KEPT,
    folder_status,
    folder_year,
    is_hidden,
    meets_cutoff_year,
)
from feedweir.operators.union import concat_tables, get_widened_type
from feedweir.sources.exports import FolderExport, describe_files, read_layout
from feedweir.storage.locations import scratch_folder

_LAYOUT_COLUMN_SCHEMA = (
    "column_name string, spelling string, source_type string, widened_type string, "
    "first_year bigint, last_year bigint, row_count bigint"
)


def build_folder_manifest(
    spark: SparkSession, export: FolderExport, cutoff_year: int
) -> DataFrame:
    """Return the year, cutoff status, file count and row count of each top-level folder."""
    entries_df = export.entries(spark, cutoff_year)
    metadata_df = concat_tables(
        [
            entries_df.filter(isnull("path")).select(FOLDER_COLUMN),
            describe_files(entries_df),
        ]
    )
    folder = col(FOLDER_COLUMN)
    return metadata_df.groupBy(FOLDER_COLUMN).agg(
        folder_year(folder).alias("folder_year"),
        folder_status(folder, cutoff_year).alias("status"),
        count("path").alias("file_count"),
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
    )


def detect_schema_drift(
    spark: SparkSession, export: FolderExport, cutoff_year: int
) -> DataFrame:
    """Report drift in column name casing, type and presence across the included files. Reads only file footers."""
    included_df = export.entries(spark, cutoff_year).filter(col("status") == KEPT)
    with scratch_folder(spark, "drift") as scratch_dir:
        layouts = _collect_layouts(describe_files(included_df, scratch_dir))
        columns_df = create_local_df(
            spark, _iter_layout_columns(spark, layouts), _LAYOUT_COLUMN_SCHEMA
        )
    return columns_df.groupBy("column_name").agg(
        array_join(sort_array(collect_set("spelling")), ",").alias("spellings"),
        array_join(sort_array(collect_set("source_type")), ",").alias("source_types"),
        F.min("widened_type").alias("widened_type"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        (sum(layout.rows for layout in layouts) - F.sum("row_count")).alias(
            "missing_rows"
        ),
    )


def count_misfiled_rows(
    export: DataFrame, date_column: str, cutoff_year: int
) -> DataFrame:
    """Count rows in the wrong year's folder and report whether the cutoff wrongly excludes or includes them."""
    folder = col(FOLDER_COLUMN)
    year = col("sample_year")
    is_staged = meets_cutoff_year(folder, cutoff_year)
    should_be_staged = year >= cutoff_year
    effect = (
        when(should_be_staged & ~is_staged, "lost")
        .when(is_staged & ~should_be_staged, "admitted")
        .otherwise("none")
    )
    # A plain filter would be pushed down below the aggregation and parse the folder name for every row.
    misfiled_count = when(
        ~folder_year(folder).eqNullSafe(F.year(quoted_col(date_column))), count("*")
    )
    return (
        export.filter(quoted_col(date_column).isNotNull() & ~is_hidden(folder))
        .groupBy(FOLDER_COLUMN, F.year(quoted_col(date_column)).alias("sample_year"))
        .agg(misfiled_count.alias("row_count"))
        .filter(isnotnull("row_count"))
        .select(FOLDER_COLUMN, year, effect.alias("effect"), "row_count")
    )


def _collect_layouts(file_metadata_df: DataFrame) -> list[Row]:
    """Collect each distinct file layout with a sample file path, year range and total row count."""
    year = folder_year(col(FOLDER_COLUMN))
    layouts_df = file_metadata_df.groupBy("layout", "nanosecond_columns").agg(
        F.min("path").alias("path"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.sum("row_count").alias("rows"),
    )
    return collect_bounded(layouts_df, "the list of file layouts")


def _iter_layout_columns(
    spark: SparkSession, layouts: Sequence[Row]
) -> Iterator[tuple]:
    """Yield one row per layout and column, including the widened type that staging would use."""
    occurrences_by_name = defaultdict(list)
    for layout in layouts:
        for field in read_layout(spark, layout, [layout.path]).schema:
            occurrences_by_name[field.name.lower()].append((field, layout))
    for name, occurrences in occurrences_by_name.items():
        widened_type = get_widened_type(
            field.dataType for field, _ in occurrences
        ).simpleString()
        for field, layout in occurrences:
            source_name_and_type = field.name, field.dataType.simpleString()
            yield name, *source_name_and_type, widened_type, layout.first_year, layout.last_year, layout.rows
