"""Assign sequential row IDs and manage the counters that new IDs start from.

A global ``row_number`` sends every row through one task. Instead, each ID is the row's index in its
Parquet file plus the row count of all earlier files, which needs only one count per file. Files are
immutable, so a retried task produces the same IDs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    greatest,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    try_element_at,
    when,
)

from feedweir.catalog import ID_COLUMN
from feedweir.frames import create_local_df
from feedweir.functions.columns import quote_identifier
from feedweir.operators.joins import HASHED_ROW_BYTES, hint_join_by_size
from feedweir.operators.union import concat_tables
from feedweir.storage.parquet import FILE, ROW, materialize

# Sentinels for reading the next ID and advancing the counter when a table has no counter.
NO_NEXT_ID = -220
NOT_ADVANCED = -1

# Broadcast limit, enough for about 250,000 file paths. Above it, rows are shuffled by file instead.
_MAX_FILE_LIST_BYTES = 64 << 20


def assign_ids_by_position(
    df: DataFrame,
    file_row_counts: Mapping[str, int] | None = None,
    start: int = 0,
    id_column: str = ID_COLUMN,
) -> DataFrame:
    """Replace the position columns with sequential IDs from ``start``. ``df`` must contain whole files.

    ``file_row_counts`` maps file paths to row counts, in ID assignment order. It is computed if omitted.
    """
    file_row_counts = count_by_file(df) if file_row_counts is None else file_row_counts
    first_ids = zip(
        file_row_counts,
        accumulate(file_row_counts.values(), initial=start),
        strict=False,
    )
    offsets_df = create_local_df(
        df.sparkSession, first_ids, f"{FILE} string, _first_id bigint"
    )
    offsets_df = hint_join_by_size(
        offsets_df,
        sum(len(path) + HASHED_ROW_BYTES for path in file_row_counts),
        _MAX_FILE_LIST_BYTES,
    )
    first_id = coalesce(
        "_first_id", raise_error(concat(lit("no row count for "), FILE))
    )
    numbered_df = df.join(offsets_df, FILE, "left").withColumn(
        id_column, first_id + col(ROW)
    )
    return numbered_df.drop(FILE, ROW, "_first_id")


def count_by_file(df: DataFrame) -> dict[str, int]:
    """Return the row count for each file path."""
    return dict(sorted(df.groupBy(FILE).count().collect()))


def assign_sequential_ids(
    df: DataFrame,
    start: int = 0,
    order_by: Sequence[str] = (),
    id_column: str = ID_COLUMN,
    folder: str | None = None,
) -> DataFrame:
    """Assign gapless IDs from ``start`` to any DataFrame, sorted by ``order_by`` ascending with nulls last.

    Rows are materialized in ``folder``, which defaults to a new directory under the shared scratch directory.
    """
    if order_by:
        sort_order = [asc_nulls_last(quote_identifier(name)) for name in order_by]
        # Break ties by input partition ID so rows with equal sort keys can span multiple range partitions.
        partitioned_df = df.withColumn(
            "_origin", spark_partition_id()
        ).repartitionByRange(*sort_order, "_origin")
        df = partitioned_df.drop("_origin").sortWithinPartitions(*sort_order)
    materialized_df = materialize(
        df.withColumn("_sequence", monotonically_increasing_id()),
        folder,
        positions=True,
    )
    file_stats = (
        materialized_df.groupBy(FILE)
        .agg(F.min("_sequence").alias("first"), count("*").alias("rows"))
        .collect()
    )
    file_row_counts = {
        stats[FILE]: stats.rows
        for stats in sorted(file_stats, key=lambda stats: stats.first)
    }
    return assign_ids_by_position(
        materialized_df.drop("_sequence"), file_row_counts, start, id_column
    )


def largest_id(table: DataFrame) -> int | None:
    """Return the maximum surrogate ID, or ``None`` if the table is empty."""
    return table.agg(F.max(ID_COLUMN)).first()[0]


def get_high_water_mark(*candidates: int | None) -> int:
    """Return the largest non-null candidate, or 0 if there is none. New IDs start above this value."""
    return max(
        (candidate for candidate in candidates if candidate is not None), default=0
    )


def with_next_ids(tables_df: DataFrame, counters_df: DataFrame) -> DataFrame:
    """Add ``next_id``: the ``base_id`` for each row's ``table_name``, or ``NO_NEXT_ID`` if it has no counter."""
    next_ids_df = counters_df.select("table_name", col("base_id").alias("next_id"))
    return tables_df.join(next_ids_df, "table_name", "left").withColumn(
        "next_id", coalesce("next_id", lit(NO_NEXT_ID))
    )


def advance_counters(
    counters_df: DataFrame, max_ids: Mapping[str, int | None]
) -> DataFrame:
    """Advance each counter to its table's maximum ID, if known. Counters are never decreased or created."""
    max_id = get_table_id(max_ids)
    base_id = greatest("base_id", max_id)
    last_id = when(max_id.isNotNull(), base_id - 1).otherwise(col("last_id"))
    return counters_df.withColumns({"base_id": base_id, "last_id": last_id})


def get_table_id(ids_by_table: Mapping[str, int | None]) -> Column:
    """Look up the ID for each row's ``table_name``, returning null if there is none."""
    entries = (
        part
        for table, value in ids_by_table.items()
        for part in (lit(table), lit(value).cast("bigint"))
    )
    return try_element_at(create_map(*entries).cast("map<string,bigint>"), "table_name")


def get_distinct_ids(*tables: DataFrame) -> DataFrame:
    """Return the distinct non-null IDs across all tables."""
    return (
        concat_tables(table.select(ID_COLUMN) for table in tables).dropna().distinct()
    )


def compute_id_high_water_mark(
    stored_df: DataFrame, base_id: int | None, incoming_row_count: int
) -> DataFrame:
    """Return one row with the counts, collisions and high-water mark of stored and incoming IDs.

    The incoming IDs are the ``incoming_row_count`` values after ``base_id``, so they are checked as a
    range and never generated. A table without a counter has no incoming IDs.
    """
    incoming_id_count = 0 if base_id is None else incoming_row_count
    range_start, range_end = (
        (base_id + 1, base_id + incoming_id_count)
        if incoming_id_count
        else (None, None)
    )
    last_id = lit(range_end).cast("bigint")
    stored_id_count = count(ID_COLUMN)
    collision_count = count_if(col(ID_COLUMN).between(range_start, last_id))
    return stored_df.agg(
        stored_id_count.alias("stored_ids"),
        lit(incoming_id_count).cast("bigint").alias("incoming_ids"),
        (stored_id_count + incoming_id_count - collision_count).alias("distinct_ids"),
        collision_count.alias("colliding_ids"),
        greatest(F.max(ID_COLUMN), last_id).alias("high_water_mark"),
    )
