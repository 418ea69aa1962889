"""The merge job: upsert source rows into a destination according to a merge policy.

A single pass computes each row's merge effect, and the result is materialized once. There are two plans:

- A small batch uses a *row patch*. It is joined only to stored rows with matching keys, and only files
  containing a changed row are rewritten. Database destinations always use this plan.
- A reload uses a *file rewrite* over its key range. The stored and source rows are range-partitioned by key
  in one shuffle, and the output becomes the table's data files, with the effect stored alongside each row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, xxhash64

from feedweir.catalog import TableSpec
from feedweir.functions.columns import quoted_col, quote_identifier
from feedweir.functions.conditions import matches
from feedweir.functions.conversion import typed_null
from feedweir.operators.constraints import split_valid_invalid
from feedweir.operators.ids import get_high_water_mark, assign_ids_by_position
from feedweir.operators.joins import (
    HASHED_ROW_BYTES,
    hint_shuffle_join,
    hint_join_by_size,
)
from feedweir.operators.merge import (
    CHANGED,
    CLUSTERED,
    EFFECT,
    EFFECTS,
    INSERTED,
    PROTECTED,
    UNCHANGED,
    UNTOUCHED,
    MergePolicy,
    effects_to_actions,
    merge_rows,
    get_updatable_columns,
)
from feedweir.operators.union import concat_tables
from feedweir.plans.destinations import (
    ChangeSet,
    Destination,
    MergeScope,
    WarehouseDestination,
)
from feedweir.plans.translation import quarantine_table_name
from feedweir.session import run_concurrently
from feedweir.storage.locations import scratch_folder
from feedweir.storage.parquet import (
    FILE,
    PartitionedFiles,
    materialize,
    read_files,
    write_observed,
    write_partitioned,
)
from feedweir.storage.warehouse import Warehouse, drop_private_columns

_IS_NEW, _RANGE = "is_new_row", "key_range"


@dataclass(frozen=True)
class MergeResult:
    """A destination's state and row counts after a merge. ``changed`` counts updated rows in which a value differs."""

    destination: Destination
    row_count: int
    largest_id: int | None
    inserted: int = 0
    updated: int = 0
    protected: int = 0
    changed: int = 0
    _effects: Callable[[], DataFrame] | None = None

    @classmethod
    def of_no_merge(cls, destination: Destination) -> MergeResult:
        """Return the result for a destination on which no merge ran."""
        return cls(destination, *destination.size())

    @property
    def untouched(self) -> int:
        return self.row_count - self.inserted - self.updated - self.protected

    def with_effects(self) -> DataFrame:
        """Return the stored rows, each with its ``merge_effect`` from this merge."""
        return (
            self._effects()
            if self._effects
            else self.destination.read().withColumn(EFFECT, lit(UNTOUCHED))
        )

    def with_actions(self) -> DataFrame:
        """Return the stored rows, each with its ``action`` from this merge."""
        return effects_to_actions(self.with_effects())

    def __str__(self) -> str:
        return (
            f"{self.inserted} inserted, {self.updated} updated ({self.changed} changed), "
            f"{self.protected} protected; {self.destination.spec.name} has {self.row_count} rows"
        )


def merge(
    destination: Destination, source_df: DataFrame, policy: MergePolicy, folder: str
) -> MergeResult:
    """Merge already validated rows into the destination, using the new shared ``folder`` for intermediate output.

    New rows get consecutive ids above both the counter and every stored id, so a stale counter left
    by an interrupted run never causes id reuse. The counter is advanced after the write.
    """
    spark = source_df.sparkSession
    spec = destination.spec
    update_columns = list(
        dict.fromkeys([*get_updatable_columns(source_df, spec), *policy.stamp])
    )
    plan, (previous_count, max_id), counter = run_concurrently(
        spark,
        lambda: _choose_merge_plan(destination, source_df, policy, folder),
        destination.size,
        lambda: destination.counter() if spec.id_column else None,
    )
    inserted, changed, unchanged, protected = map(
        plan.counts.get, (INSERTED, CHANGED, UNCHANGED, PROTECTED)
    )
    needs_ids = bool(spec.id_column and inserted)
    inserted_df = read_files(spark, plan.new_paths, spec.schema, positions=needs_ids)
    if needs_ids:
        high_water_mark = get_high_water_mark(max_id, counter.base_id if counter else 0)
        with_range_df = inserted_df.withColumn(_RANGE, xxhash64(FILE))
        inserted_df = assign_ids_by_position(
            with_range_df, start=high_water_mark + 1, id_column=spec.id_column
        )
        max_id = high_water_mark + inserted
    size = previous_count + inserted, max_id
    read_effects = plan.store(
        ChangeSet(
            inserted_df,
            plan.changed_rows(),
            inserted,
            changed,
            update_columns,
            policy.guard,
            size,
        )
    )
    if _is_counter_stale(counter, max_id):
        destination.raise_counter(max_id)
    return MergeResult(
        destination,
        *size,
        inserted,
        changed + unchanged,
        protected,
        changed,
        read_effects,
    )


def merge_into(
    warehouse: Warehouse, spec: TableSpec, source_df: DataFrame, policy: MergePolicy
) -> MergeResult:
    """Merge valid rows into a warehouse table by column name, and quarantine the invalid ones."""
    valid_df, invalid_df = split_valid_invalid(source_df, spec)
    with warehouse.lock(spec.name):
        result, _ = run_concurrently(
            warehouse.spark,
            lambda: merge(
                WarehouseDestination(warehouse, spec),
                valid_df,
                policy,
                warehouse.new_folder(spec.name),
            ),
            lambda: warehouse.replace(quarantine_table_name(spec.name), invalid_df),
        )
    return result


def merge_incremental(
    warehouse: Warehouse,
    spec: TableSpec,
    source_df: DataFrame,
    policy: MergePolicy,
    arrival_column: str,
) -> MergeResult:
    """Merge only rows newer than the watermark: the latest arrival among stored rows that pass the guard.

    Without a watermark, every row is merged. The watermark is pushed down to the source scan as a literal,
    and the newer rows are materialized so that the merge has an accurate size estimate.
    """
    arrival = quoted_col(arrival_column)
    updatable_df = (
        WarehouseDestination(warehouse, spec).read().filter(matches(policy.guard))
    )
    watermark = updatable_df.agg(F.max(arrival).cast("string")).first()[0]
    if watermark is None:
        return merge_into(warehouse, spec, source_df, policy)
    incremental_df = source_df.filter(
        arrival > lit(watermark).cast(spec[arrival_column].data_type)
    )
    with scratch_folder(warehouse.spark, "increment") as scratch:
        return merge_into(
            warehouse, spec, materialize(incremental_df, f"{scratch}/rows"), policy
        )


class _RowPatchPlan:
    """Writes the merged row for each source key, partitioned by effect. Unmodified rows keep only identity columns."""

    def __init__(
        self,
        destination: Destination,
        stored: DataFrame,
        source_df: DataFrame,
        policy: MergePolicy,
        folder: str,
    ) -> None:
        self._destination = destination
        spec = destination.spec
        if not policy.update:
            unused_columns = (
                column
                for column in spec.columns
                if column.name not in (*spec.key, spec.id_column)
            )
            stored = stored.withColumns(
                {column.name: typed_null(column.data_type) for column in unused_columns}
            )
        merged_df = merge_rows(source_df, stored, spec, policy, "left")
        needs_write = col(EFFECT).isin(INSERTED, CHANGED)
        value_columns = [name for name in stored.columns if name not in spec.identity]
        patch_df = merged_df.withColumns(
            {name: when(needs_write, quoted_col(name)) for name in value_columns}
        )
        self._files: PartitionedFiles = write_partitioned(
            patch_df, folder, EFFECT, (INSERTED, CHANGED, UNCHANGED, PROTECTED)
        )
        self.counts, self.new_paths = self._files.counts, self._files.paths(INSERTED)

    def changed_rows(self) -> DataFrame:
        return self._files.read(CHANGED)

    def store(self, changes: ChangeSet) -> Callable[[], DataFrame]:
        self._destination.apply(changes)
        return lambda: self._with_effects(changes.inserted)

    def _with_effects(self, inserted_df: DataFrame) -> DataFrame:
        stored_df = self._destination.read()
        spec = self._destination.spec
        dfs_by_effect = {
            effect: self._files.read(effect)
            for effect in (CHANGED, UNCHANGED, PROTECTED)
        } | {INSERTED: inserted_df}
        identity_columns = list(map(quote_identifier, spec.identity))
        effects_df = concat_tables(
            df.select(*identity_columns, lit(effect).alias(EFFECT))
            for effect, df in dfs_by_effect.items()
        )
        effects_df = (
            hint_join_by_size(effects_df, sum(self.counts.values()) * HASHED_ROW_BYTES)
            if spec.id_column
            else hint_shuffle_join(effects_df)
        )
        joined_df = stored_df.join(effects_df, spec.identity, "left")
        return joined_df.select(
            *map(quote_identifier, stored_df.columns),
            coalesce(EFFECT, lit(UNTOUCHED)).alias(EFFECT),
        )


class _FileRewritePlan:
    """Rewrites the files in scope in full. New rows are written separately because they still need ids."""

    def __init__(
        self,
        destination: WarehouseDestination,
        scope: MergeScope,
        source_df: DataFrame,
        policy: MergePolicy,
    ) -> None:
        self._destination = destination
        self._old_files = scope.whole_files
        self._folder = destination.new_folder()
        merged_df = merge_rows(
            source_df, scope.rows, destination.spec, policy, CLUSTERED
        )
        metrics = {effect: count_if(col(EFFECT) == effect) for effect in EFFECTS}
        flagged_df = merged_df.withColumn(_IS_NEW, col(EFFECT) == INSERTED)
        self.counts: Mapping[str, int] = write_observed(
            flagged_df, self._folder, metrics, split_by=_IS_NEW, dense=True
        )
        has_old_rows = sum(self.counts.values()) > self.counts[INSERTED]
        self.new_paths = (
            [f"{self._folder}/{_IS_NEW}=true"] if self.counts[INSERTED] else []
        )
        self._old_paths = [f"{self._folder}/{_IS_NEW}=false"] if has_old_rows else []
        self._old_rows = read_files(
            source_df.sparkSession, self._old_paths, merged_df.schema
        )

    def changed_rows(self) -> DataFrame:
        return self._old_rows.filter(col(EFFECT) == CHANGED)

    def store(self, changes: ChangeSet) -> Callable[[], DataFrame]:
        """Commit the changes, keeping the existing files if no stored row changed."""
        new_paths = self.new_paths
        if new_paths and self._destination.spec.id_column:
            new_paths = [f"{self._folder}/numbered"]
            # A task reads several small files, so partition by key range to keep their ranges in separate output files.
            sorted_df = changes.inserted.sortWithinPartitions(
                _RANGE, self._destination.spec.id_column
            )
            write_observed(
                sorted_df, *new_paths, {"rows": count("*")}, split_by=_RANGE, dense=True
            )
        old_files, rewritten_paths = (
            (self._old_files, self._old_paths) if changes.changed_count else ([], [])
        )
        self._destination.swap(old_files, [*rewritten_paths, *new_paths], changes)
        return lambda: self._with_effects(new_paths)

    def _with_effects(self, new_paths: list[str]) -> DataFrame:
        spark = self._old_rows.sparkSession
        schema = self._destination.spec.schema
        paths_by_effect = {
            INSERTED: new_paths,
            UNTOUCHED: sorted({*self._destination.files} - {*self._old_files}),
        }
        effect_dfs = (
            read_files(spark, paths, schema).withColumn(EFFECT, lit(effect))
            for effect, paths in paths_by_effect.items()
        )
        return drop_private_columns(concat_tables([self._old_rows, *effect_dfs]))


def _choose_merge_plan(
    destination: Destination, source_df: DataFrame, policy: MergePolicy, folder: str
) -> _RowPatchPlan | _FileRewritePlan:
    scope = destination.reach(source_df, may_rebuild=policy.update)
    if scope.whole_files is None:
        return _RowPatchPlan(destination, scope.rows, source_df, policy, folder)
    return _FileRewritePlan(destination, scope, source_df, policy)


def _is_counter_stale(counter: Row | None, max_id: int | None) -> bool:
    if counter is None or max_id is None:
        return False
    return counter.base_id < max_id or counter.last_id != counter.base_id - 1
