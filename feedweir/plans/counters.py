"""Manage the id counter table, which has one row per destination with surrogate ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit

from feedweir.frames import collect_bounded, create_local_df
from feedweir.operators.ids import (
    NOT_ADVANCED,
    advance_counters,
    get_table_id,
    largest_id,
    with_next_ids,
)
from feedweir.session import run_concurrently
from feedweir.sources.database import Database, identifier, sql_literal
from feedweir.storage.parquet import write_files
from feedweir.storage.warehouse import Warehouse, retry_on_conflict

COUNTER_TABLE = "id_counters"
COUNTER_SCHEMA = "table_name string, base_id bigint, last_id bigint"


def read_counters(store: Warehouse | Database) -> DataFrame:
    """Read the counter table, or return an empty DataFrame if it does not exist."""
    return (
        store.read(COUNTER_TABLE)
        if store.exists(COUNTER_TABLE)
        else create_local_df(store.spark, [], COUNTER_SCHEMA)
    )


def read_counter(store: Warehouse | Database, table: str) -> Row | None:
    """Return the row with the table's ``base_id`` and ``last_id``, or None if it has no counter."""
    return read_counters(store).filter(col("table_name") == table).first()


def read_base_ids(store: Warehouse | Database) -> dict[str, int]:
    """Return the ``base_id`` of every table that has a counter."""
    return dict(
        collect_bounded(
            read_counters(store).select("table_name", "base_id"), "the counter table"
        )
    )


def raise_counters(warehouse: Warehouse, max_ids: Mapping[str, int | None]) -> None:
    """Advance counters to the given ids and overwrite the counter table. Safe to call from concurrent jobs."""

    def commit_counters() -> None:
        base_version = warehouse.version(COUNTER_TABLE)
        folder = warehouse.new_folder(COUNTER_TABLE)
        counters_df = advance_counters(read_counters(warehouse), max_ids)
        write_files(counters_df, folder)
        warehouse.publish(
            COUNTER_TABLE, [folder], counters_df.schema, base=base_version
        )

    with warehouse.lock(COUNTER_TABLE):
        retry_on_conflict(commit_counters)


def advance_database_counter(database: Database, table: str, max_id: int) -> None:
    """Advance a database-backed counter to ``max_id`` in a single transaction."""
    counter_table = identifier(COUNTER_TABLE)
    table_filter = f'"table_name" = {sql_literal(table)}'
    database.execute(
        f'UPDATE {counter_table} SET "base_id" = {max_id} WHERE {table_filter} AND "base_id" < {max_id}',
        f'UPDATE {counter_table} SET "last_id" = "base_id" - 1 WHERE {table_filter}',
    )


def sync_counters(
    warehouse: Warehouse, tables: Sequence[str], declared_df: DataFrame
) -> DataFrame:
    """Advance the counter of each of ``tables`` to its maximum id in use, and report on every known table.

    The report has one row per ``table_name`` in ``declared_df`` or the counter table.
    """
    results = run_concurrently(
        warehouse.spark, *(partial(largest_id, df) for df in warehouse.read_all(tables))
    )
    max_ids = dict(zip(tables, results, strict=True))
    previous_counters_df = read_counters(warehouse)
    raise_counters(warehouse, max_ids)
    table_names_df = (
        declared_df.select("table_name")
        .union(previous_counters_df.select("table_name"))
        .distinct()
    )
    return (
        with_next_ids(table_names_df, previous_counters_df)
        .withColumnRenamed("next_id", "previous_id")
        .withColumn("max_objectid", get_table_id(max_ids))
        .join(read_counters(warehouse), "table_name", "left")
        .withColumn("returned_id", coalesce("base_id", lit(NOT_ADVANCED)))
    )
