"""Stage, translate and merge streaming data. Late-arriving rows are never dropped for being late."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField

from feedweir.catalog import Catalog, TableSpec
from feedweir.config import Target
from feedweir.crosswalk import Rule, TableMapping, UnusableRules
from feedweir.functions.columns import quote_identifier
from feedweir.operators.clustering import KeyBounds, cluster_by_key
from feedweir.operators.constraints import (
    VERDICT_COLUMN,
    VERDICTS,
    validate_rows,
    split_valid_invalid,
)
from feedweir.operators.duplicates import deduplicate_by_key, drop_null_keys
from feedweir.operators.ids import count_by_file, assign_ids_by_position
from feedweir.operators.joins import hint_shuffle_join
from feedweir.operators.merge import MergePolicy
from feedweir.operators.translate import evaluate_rules, translate
from feedweir.operators.union import concat_tables
from feedweir.plans.destinations import WarehouseDestination
from feedweir.plans.merging import merge
from feedweir.plans.translation import Translation, load_lookups, quarantine_table_name
from feedweir.session import run_concurrently
from feedweir.storage.parquet import write_partitioned
from feedweir.storage.warehouse import PRIVATE_PREFIX, Warehouse
from feedweir.streaming.batches import MicroBatch, start_stream

log = logging.getLogger(__name__)

_ROWS_STAGED = "rows_staged"
_STREAMED_FIELD = StructField(f"{PRIVATE_PREFIX}streamed", BooleanType())


def stage_stream(
    staged_df: DataFrame, warehouse: Warehouse, table: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of staged rows to ``table``, assigning sequential IDs across batches."""

    def append_batch(batch: MicroBatch) -> None:
        if batch.is_in(table):
            return
        batch_df = batch.positioned()
        counts_by_file = count_by_file(batch_df)
        id_offset = warehouse.version(table).properties.get(_ROWS_STAGED, 0)
        properties = {
            **batch.mark,
            _ROWS_STAGED: id_offset + sum(counts_by_file.values()),
        }
        warehouse.append(
            table,
            assign_ids_by_position(batch_df, counts_by_file, id_offset),
            properties,
        )

    return start_stream(staged_df, warehouse, table, append_batch, interval=interval)


def translate_stream(
    staged_df: DataFrame,
    export_name: str,
    warehouse: Warehouse,
    targets: Mapping[str, Target],
    rules: Sequence[Rule],
    catalog: Catalog,
    interval: str | None = None,
) -> StreamingQuery:
    """Translate a stream of staged rows for several targets, appending to each target's output table.

    Rows that violate destination constraints also go to that table's quarantine table. Rules are validated
    before the stream starts; targets with unusable rules are logged and skipped.
    """
    mappings = {}
    for table, target in targets.items():
        try:
            mapping = TableMapping.of(rules, catalog[target.table], export_name)
            evaluate_rules(
                staged_df,
                mapping,
                load_lookups(warehouse, mapping),
                target.conditions,
                {},
            )
            mappings[table] = mapping
        except UnusableRules as error:
            log.error("%s", error)

    def append_to_target(batch: MicroBatch, table: str) -> None:
        mapping = mappings[table]
        mapped_df = translate(
            batch.rows,
            mapping,
            load_lookups(warehouse, mapping),
            targets[table].conditions,
        )
        files = write_partitioned(
            validate_rows(mapped_df, mapping.spec),
            warehouse.new_folder(table),
            VERDICT_COLUMN,
            VERDICTS,
        )
        for name, (paths, schema) in Translation(table, files).tables().items():
            if not batch.is_in(name):
                warehouse.append_files(name, paths, schema, batch.mark)

    def append_batch(batch: MicroBatch) -> None:
        pending_tables = [table for table in mappings if not batch.is_in(table)]
        run_concurrently(
            warehouse.spark,
            *(partial(append_to_target, batch, table) for table in pending_tables),
        )

    return start_stream(
        staged_df,
        warehouse,
        f"{export_name}_translation",
        append_batch,
        interval=interval,
    )


def upsert_stream(
    source_df: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    policy: MergePolicy,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream into a destination table and quarantine rows that violate its constraints.

    Streamed rows are flagged in the table and can only be replaced by a higher-ranked row. A late-arriving
    older row therefore never overwrites a correction, and there is no streaming state to grow or expire.
    """
    stream_spec = spec.with_fields([_STREAMED_FIELD])
    stream_policy = replace(policy, rival_column=_STREAMED_FIELD.name)

    def merge_valid_rows(df: DataFrame, folder: str) -> None:
        # Replayed batches are merged again: no rows change, but a stale counter is brought up to date.
        with warehouse.lock(spec.name):
            merge(
                WarehouseDestination(warehouse, stream_spec),
                df.withColumn(_STREAMED_FIELD.name, lit(True)),
                stream_policy,
                folder,
            )

    def upsert_batch(batch: MicroBatch) -> None:
        valid_df, invalid_df = split_valid_invalid(batch.rows, spec)
        run_concurrently(
            warehouse.spark,
            partial(merge_valid_rows, valid_df, f"{batch.scratch}/merge"),
            partial(batch.append_to, quarantine_table_name(spec.name), invalid_df),
        )

    return start_stream(
        source_df, warehouse, spec.name, upsert_batch, interval=interval
    )


def append_new_keys(
    source_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: Sequence[str],
    known_df: DataFrame | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one row per new key, skipping keys that contain a null or appear in ``known_df``.

    Batches are deduplicated against the table itself, so there is no streaming state to grow or expire. Writes
    are clustered by key, and each batch reads only the row groups in its key range.
    """

    def append_batch(batch: MicroBatch) -> None:
        if batch.is_in(table):
            return
        new_df = deduplicate_by_key(batch.rows, key)
        seen_dfs = [known_df] if known_df is not None else []
        seen_dfs += [warehouse.read(table)] if warehouse.exists(table) else []
        if seen_dfs:
            seen_keys_df = concat_tables(
                df.select(*map(quote_identifier, key)) for df in seen_dfs
            )
            new_df = new_df.join(
                hint_shuffle_join(KeyBounds.of(batch.rows, key).narrow(seen_keys_df)),
                list(key),
                "left_anti",
            )
        warehouse.append(
            table,
            cluster_by_key(
                new_df.select(*map(quote_identifier, source_df.columns)), key
            ),
            batch.mark,
        )

    return start_stream(
        drop_null_keys(source_df, key),
        warehouse,
        table,
        append_batch,
        interval=interval,
    )
