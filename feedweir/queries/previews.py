"""Preview the next sync's effect on every destination by translating the exports without modifying any table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedweir.catalog import CATALOG_TABLE, Catalog
from feedweir.config import Target
from feedweir.crosswalk import CROSSWALK_TABLE, TableMapping, UnusableRules, read_rules
from feedweir.frames import create_local_df
from feedweir.operators.constraints import (
    ACCEPTED,
    VIOLATION_SUMMARY_SCHEMA,
    REASON_COLUMN,
    VERDICT_COLUMN,
    convert_columns,
    filter_convertible_rows,
    summarize_violations,
    validate_rows,
)
from feedweir.operators.translate import evaluate_rules
from feedweir.operators.union import concat_tables
from feedweir.plans.destinations import WarehouseDestination
from feedweir.plans.translation import load_lookups
from feedweir.queries import water
from feedweir.reports.columns import WIDTH_SCHEMA, compute_required_widths
from feedweir.reports.merges import IMPACT_SCHEMA, compute_column_impact
from feedweir.session import run_concurrently
from feedweir.storage.parquet import materialize
from feedweir.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by destination, column and violation, so that the most common violations can be fixed first."""

    def count_violations(values_df: DataFrame, mapping: TableMapping) -> DataFrame:
        return summarize_violations(values_df, mapping.spec, mapping.defaults)

    return _report_per_target(
        Warehouse.sandbox(spark, data_dir), count_violations, VIOLATION_SUMMARY_SCHEMA
    )


def column_width_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the width that each length-limited text column needs to fit every translated value."""

    def compute_widths(values_df: DataFrame, mapping: TableMapping) -> DataFrame:
        return compute_required_widths(
            filter_convertible_rows(
                convert_columns(values_df, mapping.spec, mapping.defaults)
            ),
            mapping.spec,
        )

    return _report_per_target(
        Warehouse.sandbox(spark, data_dir), compute_widths, WIDTH_SCHEMA
    )


def sync_column_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored values per column that a sync would alter, fill or set to null, to help spot incorrect rules."""
    warehouse = Warehouse.sandbox(spark, data_dir)

    def compute_impact(values_df: DataFrame, mapping: TableMapping) -> DataFrame:
        spec = mapping.spec
        validated_df = validate_rows(
            convert_columns(values_df, spec, mapping.defaults), spec
        )
        # Materialize first, or deduplication reuses a lookup join's partitioning and inherits its hot-key skew.
        valid_df = materialize(
            validated_df.filter(col(VERDICT_COLUMN) == ACCEPTED).drop(
                VERDICT_COLUMN, REASON_COLUMN
            )
        )
        return compute_column_impact(
            valid_df,
            WarehouseDestination(warehouse, spec).read(),
            spec,
            water.FEED_POLICY,
        )

    return _report_per_target(warehouse, compute_impact, IMPACT_SCHEMA)


def _report_per_target(
    warehouse: Warehouse,
    report_fn: Callable[[DataFrame, TableMapping], DataFrame],
    report_schema: str,
) -> DataFrame:
    """Union the results of ``report_fn`` on each target's rule output. Log and skip targets with unusable rules."""
    spark = warehouse.spark
    crosswalk_df, catalog_df, *export_dfs = warehouse.read_all(
        [CROSSWALK_TABLE, CATALOG_TABLE, *water.EXPORTS]
    )
    rules, catalog = run_concurrently(
        spark, partial(read_rules, crosswalk_df), partial(Catalog, catalog_df)
    )
    staged_dfs = dict(zip(water.EXPORTS, map(water.staged, export_dfs), strict=True))

    def build_target_report(export: str, target: Target) -> DataFrame:
        try:
            mapping = TableMapping.of(rules, catalog[target.table], export)
            values_df = evaluate_rules(
                staged_dfs[export],
                mapping,
                load_lookups(warehouse, mapping),
                target.conditions,
                {},
            )
            report_df = report_fn(values_df, mapping)
        except UnusableRules as error:
            log.error("%s", error)
            report_df = create_local_df(spark, [], report_schema)
        return report_df.select(lit(target.table).alias("dest_table"), "*")

    return concat_tables(
        run_concurrently(
            spark, *(partial(build_target_report, *route) for route in water.ROUTES)
        )
    )
