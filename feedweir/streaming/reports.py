"""Incrementally updated streaming reports that handle arbitrarily out-of-order data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from feedweir.functions.columns import quoted_col, quote_identifier
from feedweir.functions.folders import FOLDER_COLUMN, meets_cutoff_year
from feedweir.operators.clustering import KeyBounds, cluster_by_key
from feedweir.operators.duplicates import has_non_null_key
from feedweir.operators.joins import join_null_safe
from feedweir.storage.parquet import FILE, uri_to_path, read_files
from feedweir.storage.warehouse import Warehouse
from feedweir.streaming.batches import MicroBatch, start_stream


def upsert_aggregate(
    report: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table``, clustered by ``key``.

    Each batch reads only the row groups in its key range and rewrites only the files that contain updated keys.
    """

    def upsert_batch(batch: MicroBatch) -> None:
        updates_df = batch.stored()
        if batch.is_in(table):
            return
        base = warehouse.version(table)
        bounds = KeyBounds.of(updates_df, key)
        existing_df = read_files(
            warehouse.spark, base.paths, updates_df.schema, positions=True
        )
        outdated_df = join_null_safe(
            existing_df.filter(bounds.in_range), bounds.side(), key, "left_semi"
        )
        files = (
            [
                uri_to_path(row[FILE])
                for row in outdated_df.select(FILE).distinct().collect()
            ]
            if base.paths
            else []
        )
        affected_files_df = read_files(warehouse.spark, files, updates_df.schema)
        unchanged_df = join_null_safe(
            affected_files_df, bounds.side(), key, "left_anti"
        )
        warehouse.swap_files(
            table,
            base,
            files,
            cluster_by_key(unchanged_df.union(updates_df), key),
            batch.mark,
        )

    return start_stream(
        report, warehouse, table, upsert_batch, output_mode="update", interval=interval
    )


def overwrite_aggregate(
    report: DataFrame, warehouse: Warehouse, table: str, interval: str | None = None
) -> StreamingQuery:
    """Overwrite ``table`` with a streaming aggregate on every batch. Cheaper than upserting when there are few groups."""

    def overwrite_table(batch: MicroBatch) -> None:
        warehouse.replace(table, batch.rows)

    return start_stream(
        report,
        warehouse,
        table,
        overwrite_table,
        output_mode="complete",
        interval=interval,
    )


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], arrival_column: str
) -> DataFrame:
    """Return each duplicate key with its row count and first and last arrival times. Nulls compare as equal."""
    arrival_time = quoted_col(arrival_column)
    counts_df = df.groupBy(*map(quote_identifier, key)).agg(
        count("*").alias("row_count"),
        F.min(arrival_time).alias(f"first_{arrival_column}"),
        F.max(arrival_time).alias(f"last_{arrival_column}"),
    )
    return counts_df.filter(col("row_count") > 1)


def summarize_monthly_loads(
    export_df: DataFrame,
    *,
    sender_column: str,
    arrival_column: str,
    event_column: str,
    key: Sequence[str],
    cutoff_year: int,
    late_after: timedelta = timedelta(days=365),
) -> DataFrame:
    """Count total, staged, late and null-key rows by arrival month and sender."""
    arrival_time = quoted_col(arrival_column)
    month = trunc(arrival_time.cast("date"), "month").alias("load_month")
    return export_df.groupBy(month, quoted_col(sender_column)).agg(
        count("*").alias("row_count"),
        count_if(meets_cutoff_year(col(FOLDER_COLUMN), cutoff_year)).alias(
            "staged_rows"
        ),
        count_if(arrival_time - quoted_col(event_column) > lit(late_after)).alias(
            "late_rows"
        ),
        count_if(~has_non_null_key(key)).alias("null_key_rows"),
    )
