"""Low-cost approximate statistics to review before writing a new crosswalk or running a large merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedweir.functions.conversion import NESTED_TYPES
from feedweir.operators.union import concat_tables
from feedweir.queries import water
from feedweir.queries.water import (
    CHEMISTRY_KEY,
    get_data_columns,
    report_per_table,
    load,
    load_all,
)
from feedweir.reports import estimates


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each non-nested export column to help choose keys and lookups."""

    def estimate_cardinality(export_df: DataFrame) -> DataFrame:
        nested_columns = [
            field.name
            for field in export_df.schema
            if isinstance(field.dataType, NESTED_TYPES)
        ]
        return estimates.estimate_column_cardinality(
            export_df, get_data_columns(export_df, without=nested_columns)
        )

    return report_per_table(spark, data_dir, water.EXPORTS, estimate_cardinality)


def approx_merge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per analyte, the number of keys a merge would insert and the resulting table size."""
    export_df, dest_df = load_all(
        spark, data_dir, ["chemistry_export", "unified_chemistry"]
    )
    return estimates.estimate_merge_inserts(
        water.filter_since_cutoff(export_df), dest_df, CHEMISTRY_KEY, by=["analyte"]
    )


def approx_hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot join keys (at least 1% of lab results), where a wrong or duplicate lookup row has the most impact."""
    return estimates.find_frequent_values(
        load(spark, data_dir, "chemistry_export"),
        ["stationcode", "analyte", "unitname"],
    )


def approx_result_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of incoming and curated results per analyte and unit to catch unit errors before merging."""
    dfs = load_all(spark, data_dir, ["chemistry_export", "unified_chemistry"])
    results_df = concat_tables(
        df.select(lit(side).alias("side"), "analyte", "unitname", "resultvalue")
        for side, df in zip(("export", "destination"), dfs, strict=True)
    )
    group_columns = ["side", "analyte", "unitname"]
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return estimates.estimate_quantiles(
        results_df,
        "resultvalue",
        group_columns,
        quantiles,
        [water.MISSING_VALUE_SENTINEL],
    )
