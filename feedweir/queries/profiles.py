"""Exact data profiles of the exports and the curated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
)

from feedweir.catalog import CATALOG_TABLE, SQL_TYPES, Catalog
from feedweir.functions.folders import FOLDER_COLUMN, meets_cutoff_year
from feedweir.operators.constraints import count_violations
from feedweir.operators.union import concat_tables, union_by_name
from feedweir.queries import water
from feedweir.queries.water import (
    EXPORTS,
    LOCATION_COLUMNS,
    get_data_columns,
    report_per_table,
    load,
    load_all,
)
from feedweir.reports import columns
from feedweir.reports.exports import count_misfiled_rows

# Output columns for the union of all feeds.
ALL_FEEDS_COLUMNS = (
    "feed export_folder stationcode sampleid sampledate finalid counts analyte labreplicate resultvalue unitname "
    "variablename variableresult qacode agency loaddate"
).split()


def union_feeds_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all three exports by column name, widening types where they differ."""
    exports = zip(EXPORTS, load_all(spark, data_dir, EXPORTS), strict=True)
    labelled_dfs = (
        df.withColumn("feed", lit(name.removesuffix("_export"))) for name, df in exports
    )
    projected_dfs = [
        df.select(*(name for name in df.columns if name in ALL_FEEDS_COLUMNS))
        for df in labelled_dfs
    ]
    return union_by_name(projected_dfs).select(*ALL_FEEDS_COLUMNS)


def loaded_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and staged rows of each export, for reconciliation with a run report."""
    loaded_count = count_if(meets_cutoff_year(col(FOLDER_COLUMN), water.CUTOFF_YEAR))
    counts = count("*").alias("export_rows"), loaded_count.alias("loaded_rows")
    return report_per_table(
        spark, data_dir, EXPORTS, lambda export: export.agg(*counts)
    )


def max_string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum length of each string column in the exports, for sizing staging columns."""
    return report_per_table(
        spark,
        data_dir,
        EXPORTS,
        lambda export: columns.compute_max_string_lengths(
            export.drop(*LOCATION_COLUMNS)
        ),
    )


def staging_limit_violations(
    spark: SparkSession, data_dir: str, max_length: int = columns.STAGING_TEXT_LIMIT
) -> DataFrame:
    """Find staged strings longer than ``max_length`` and numbers that overflow a 38-digit decimal."""

    def find_violations(export: DataFrame) -> DataFrame:
        id_columns = [*LOCATION_COLUMNS, "sampleid"]
        return columns.find_limit_violations(
            water.filter_since_cutoff(export),
            get_data_columns(export),
            id_columns,
            max_length,
        )

    return report_per_table(spark, data_dir, EXPORTS, find_violations)


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each chemistry column by folder, including the blanks that staging converts to null."""
    export = load(spark, data_dir, "chemistry_export")
    return columns.profile_columns(export, get_data_columns(export), by=FOLDER_COLUMN)


def cast_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each free-text habitat result to the destination types to preview what a rule could load."""
    target_types = {
        f"as_{name}": SQL_TYPES[name]
        for name in ("integer", "numeric", "boolean", "date")
    }
    return columns.preview_text_conversions(
        load(spark, data_dir, "habitat_export"), "variableresult", target_types
    )


def misfiled_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the wrong year's folder and report whether the cutoff wrongly excludes or includes them."""
    dated_exports = ["benthic_export", "chemistry_export"]
    return report_per_table(
        spark,
        data_dir,
        dated_exports,
        lambda export: count_misfiled_rows(export, "sampledate", water.CUTOFF_YEAR),
    )


def destination_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each curated table's declared constraints, which Parquet does not enforce."""
    catalog_df, *tables = load_all(
        spark, data_dir, [CATALOG_TABLE, *water.DESTINATIONS]
    )
    catalog = Catalog(catalog_df)
    return concat_tables(
        count_violations(df, catalog[name]).select(lit(name).alias("table_name"), "*")
        for name, df in zip(water.DESTINATIONS, tables, strict=True)
    )


def destination_ownership_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ownership and freshness of the curated rows by table, owner and year, with subtotals.

    Rows are pre-aggregated by group and station so that the rollup has fewer rows to expand.
    """

    def select_rollup_columns(df: DataFrame) -> DataFrame:
        year = F.year("sampledate").alias("sample_year")
        return df.select(
            "record_origin", year, "stationcode", "review_status", "last_edited_date"
        )

    dimensions = ["dest_table", "record_origin", "sample_year"]
    return (
        report_per_table(
            spark, data_dir, water.DESTINATIONS, select_rollup_columns, "dest_table"
        )
        .groupBy(*dimensions, "stationcode")
        .agg(
            count("*").alias("rows"),
            count_if(col("review_status") == "pending").alias("pending"),
            F.max("last_edited_date").alias("edited"),
        )
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("detail"),
            F.sum("rows").alias("row_count"),
            count_distinct("stationcode").alias("station_count"),
            F.sum("pending").alias("pending_rows"),
            F.max("edited").alias("last_edited"),
        )
        .select(
            "detail",
            *dimensions,
            "row_count",
            "station_count",
            "pending_rows",
            "last_edited",
        )
    )
