"""Data quality reports that check the manually maintained lookup tables against the exports that use them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from feedweir.operators.chains import CURRENT, resolve_chains
from feedweir.operators.staging import blank_to_null
from feedweir.operators.union import concat_tables
from feedweir.queries import water
from feedweir.queries.water import EXPORTS, report_per_table, load, load_all
from feedweir.reports.lookups import (
    compute_lookup_fanout,
    find_lookup_misses,
    count_unrouted_rows,
)
from feedweir.suggestions.codes import suggest_codes

# (export, lookup table, join key) for every join on the exports, with the most key columns first.
JOINS = (
    ("chemistry_export", "lu_analyte", ("analyte", "unitname")),
    ("benthic_export", "lu_collectionmethod", ("methodcode",)),
    *((export, "lu_station", ("stationcode",)) for export in EXPORTS),
)


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report export codes missing from their lookup tables, with the affected row and sample counts."""
    return _report_per_join(
        spark,
        data_dir,
        partial(
            find_lookup_misses, sample_column="sampleid", arrival_column="loaddate"
        ),
    )


def lookup_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate lookup keys and the extra rows that their join fan-out adds to a translation."""
    return _report_per_join(spark, data_dir, compute_lookup_fanout)


def lookup_miss_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely registered station for each unknown station code."""
    *export_dfs, stations_df = load_all(spark, data_dir, [*EXPORTS, "lu_station"])
    return suggest_codes(
        concat_tables(df.select("stationcode") for df in export_dfs),
        stations_df,
        "stationcode",
    )


def unrouted_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged benthic rows that are routed to neither destination and silently dropped by the sync."""
    benthic_df, methods_df = load_all(
        spark, data_dir, ["benthic_export", "lu_collectionmethod"]
    )
    staged_df = blank_to_null(
        water.filter_since_cutoff(benthic_df).select("methodcode", "agency", "sampleid")
    )
    routes = [target.conditions for target in water.FEED_TARGETS["benthic"]]
    return count_unrouted_rows(
        staged_df,
        methods_df.alias("lu_collectionmethod"),
        ["methodcode"],
        routes,
        ["agency"],
        "sampleid",
    )


def resolve_station_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each station code to its current code, following replacement chains of any length."""
    return resolve_chains(
        load(spark, data_dir, "lu_station"), "stationcode", "replacedby"
    )


def retired_station_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count curated rows per retired or unlisted station code and include the code that each resolves to."""

    def count_by_station(df: DataFrame) -> DataFrame:
        return df.groupBy("stationcode").agg(count("*").alias("row_count"))

    return (
        report_per_table(
            spark, data_dir, water.DESTINATIONS, count_by_station, "dest_table"
        )
        .join(resolve_station_successors(spark, data_dir), "stationcode", "left")
        .fillna("unlisted", "status")
        .filter(col("status") != CURRENT)
        .select("dest_table", "stationcode", "status", "final_code", "row_count")
    )


def _report_per_join(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    table_names = sorted(
        {name for export, lookup, _ in JOINS for name in (export, lookup)}
    )
    tables = dict(zip(table_names, load_all(spark, data_dir, table_names), strict=True))
    return concat_tables(
        report_fn(tables[export], tables[lookup], join_key)
        .withColumnsRenamed(
            {name: f"key_{position}" for position, name in enumerate(join_key, 1)}
        )
        .select(lit(export).alias("export_name"), lit(lookup).alias("lookup_name"), "*")
        for export, lookup, join_key in JOINS
    )
