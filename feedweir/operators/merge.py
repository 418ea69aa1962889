"""Determine the merge action and resulting row for each key.

============  =================  ==========================================  =============
In source     In destination     Result                                      ``action``
============  =================  ==========================================  =============
yes           no                 new row; unsupplied columns take defaults   ``inserted``
yes           guard passes       supplied columns overwritten, nulls too     ``updated``
yes           guard fails        existing row kept                           ``protected``
no            yes                existing row kept; nothing is deleted       ``untouched``
============  =================  ==========================================  =============
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    equal_null,
    first,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from feedweir.catalog import TableSpec
from feedweir.functions.columns import (
    all_of,
    null_as_false,
    literal,
    quoted_col,
    quote_identifier,
)
from feedweir.functions.conditions import Conditions, matches
from feedweir.functions.conversion import parse_constant
from feedweir.operators.clustering import cluster_order, repartition_by_range
from feedweir.operators.duplicates import (
    deduplicate_hot_keys,
    deduplicate_by_key,
    dedup_sort_order,
)
from feedweir.operators.joins import hint_shuffle_join

ACTION = "action"
INSERTED = "inserted"
UPDATED = "updated"
PROTECTED = "protected"
UNTOUCHED = "untouched"

# Effects are the same as actions, except that updates are split into changed and unchanged (no-op).
EFFECT = "merge_effect"
CHANGED, UNCHANGED = "changed", "unchanged"
EFFECTS = (INSERTED, CHANGED, UNCHANGED, PROTECTED, UNTOUCHED)

# Custom join type: a full outer join whose output is range-partitioned and sorted by key.
CLUSTERED = "clustered"

_INCOMING, _EXISTING = "incoming", "existing"


@dataclass(frozen=True)
class MergePolicy:
    """Options that control how source rows are merged into a destination.

    ``guard`` is the condition an existing row must meet to be updated; a null result protects the row.
    ``update=False`` disables all updates. ``latest`` lists the columns used to deduplicate the source,
    keeping the greatest values. ``stamp`` holds audit values to set on inserted or changed rows.
    ``rival_column`` flags existing rows that are protected if they outrank the source row in
    deduplication order. ``insert=False`` skips keys that are not in the destination.
    """

    guard: Conditions = field(default_factory=dict)
    update: bool = True
    latest: Sequence[str] = ()
    stamp: Mapping[str, Any] = field(default_factory=dict)
    rival_column: str | None = None
    insert: bool = True

    @property
    def may_overwrite(self) -> Column:
        """Whether a destination row can be updated. Never null."""
        return null_as_false(matches(self.guard)) if self.update else lit(False)


def source_col(name: str) -> Column:
    """Reference a source column in the output of ``match_rows``."""
    return quoted_col(_INCOMING, name)


def destination_col(name: str) -> Column:
    """Reference a destination column in the output of ``match_rows``."""
    return quoted_col(_EXISTING, name)


def any_column_differs(columns: Iterable[str]) -> Column:
    """Check whether source and destination differ in any of ``columns``. Null equals null, and NaN equals NaN."""
    return ~all_of(
        equal_null(quote_identifier(_INCOMING, name), quote_identifier(_EXISTING, name))
        for name in columns
    )


def get_updatable_columns(source_df: DataFrame, spec: TableSpec) -> list[str]:
    """Return the columns the source can update, in destination order. Keys and surrogate IDs are excluded."""
    if missing_key_columns := [
        name for name in spec.key if name not in source_df.columns
    ]:
        raise ValueError(
            f"the source lacks the key columns {', '.join(missing_key_columns)} of {spec.name}"
        )
    if not spec.key:
        raise ValueError(f"{spec.name} has no key to merge on")
    return [
        name
        for name in spec.names
        if name in source_df.columns and name not in (*spec.key, spec.id_column)
    ]


def match_rows(
    source_df: DataFrame,
    destination_df: DataFrame,
    spec: TableSpec,
    policy: MergePolicy,
    how: str,
) -> DataFrame:
    """Deduplicate the source, join it to the destination by key, and add ``merge_effect``.

    The source must have the destination's types and no null keys. The join reuses the partitioning and
    sort order from deduplication, and both sides have one row per key, so there is no skew.
    """
    if unknown_columns := [
        name for name in (*policy.latest, *policy.stamp) if name not in spec.names
    ]:
        raise ValueError(
            f"the merge policy names columns that {spec.name} lacks: {', '.join(unknown_columns)}"
        )
    update_columns = get_updatable_columns(source_df, spec)
    deduplicate = deduplicate_hot_keys if how == CLUSTERED else deduplicate_by_key
    candidates_df = deduplicate(
        source_df.select(*map(quote_identifier, spec.key + update_columns)),
        spec.key,
        policy.latest,
    )
    left = candidates_df.withColumn("_delivered", lit(True)).alias(_INCOMING)
    right = destination_df.withColumn("_writable", policy.may_overwrite).alias(
        _EXISTING
    )
    is_protected = ~destination_col("_writable")
    if policy.rival_column:
        is_protected |= null_as_false(
            destination_col(policy.rival_column)
        ) & _existing_takes_precedence(update_columns, policy.latest)
    effect = (
        when(destination_col("_writable").isNull(), INSERTED)
        .when(source_col("_delivered").isNull(), UNTOUCHED)
        .when(is_protected, PROTECTED)
        .when(
            any_column_differs(
                name for name in update_columns if name not in policy.stamp
            ),
            CHANGED,
        )
        .otherwise(UNCHANGED)
    )
    if how == CLUSTERED:
        joined_df = _join_by_range_partition(
            left, right, spec, dedup_sort_order(update_columns, policy.latest)
        )
    else:
        joined_df = left.join(hint_shuffle_join(right), spec.key, how)
    return (
        joined_df
        if policy.insert
        else joined_df.filter(destination_col("_writable").isNotNull())
    ).withColumn(EFFECT, effect)


def merge_rows(
    source_df: DataFrame,
    destination_df: DataFrame,
    spec: TableSpec,
    policy: MergePolicy,
    how: str,
) -> DataFrame:
    """Return the merged rows with their ``merge_effect``. Inserted rows have no surrogate ID yet.

    ``how`` is ``"full"`` or ``CLUSTERED`` for the whole destination, or ``"left"`` for the source's keys only.
    Columns of ``destination_df`` that are not in ``spec`` are passed through.
    """
    matched_df = match_rows(source_df, destination_df, spec, policy, how)
    update_columns = get_updatable_columns(source_df, spec)
    is_new = col(EFFECT) == INSERTED
    is_changed = col(EFFECT) == CHANGED
    should_write = should_stamp = is_new | is_changed
    if policy.rival_column and policy.stamp:
        should_stamp = is_new | is_changed & any_column_differs(
            sorted({*update_columns} - {policy.rival_column, *policy.stamp})
        )
    replacements = {
        **{
            c.name: (is_new, parse_constant(c.default, c.data_type))
            for c in spec.columns
            if c.default is not None
        },
        **{name: (should_write, source_col(name)) for name in update_columns},
        **{
            name: (should_stamp, literal(value).cast(spec[name].data_type))
            for name, value in policy.stamp.items()
        },
    }

    def build_merged_column(name: str) -> Column | str:
        if name in spec.key:
            return quote_identifier(name)
        if name not in replacements:
            return quote_identifier(_EXISTING, name)
        return when(*replacements[name]).otherwise(destination_col(name)).alias(name)

    return matched_df.select(*map(build_merged_column, destination_df.columns), EFFECT)


def upsert(
    source_df: DataFrame,
    destination_df: DataFrame,
    spec: TableSpec,
    policy: MergePolicy,
) -> DataFrame:
    """Return the upserted destination with each row's ``action``, without writing data or assigning IDs."""
    return effects_to_actions(
        merge_rows(source_df, destination_df, spec, policy, "full")
    )


def effects_to_actions(df: DataFrame) -> DataFrame:
    """Replace the ``merge_effect`` column with the corresponding ``action``."""
    effect = col(EFFECT)
    return df.withColumn(
        ACTION, when(effect.isin(CHANGED, UNCHANGED), UPDATED).otherwise(effect)
    ).drop(EFFECT)


def _join_by_range_partition(
    left: DataFrame, right: DataFrame, spec: TableSpec, dedup_order: Sequence[Column]
) -> DataFrame:
    """Emulate a full join with a window over a range-partitioned union, since Spark joins only hash-partition.

    The window also deduplicates the source. Rows are therefore shuffled only once, and together with
    adjacent keys, which improves compression.
    """
    key = cluster_order(spec.schema, spec.key)
    key_columns = list(map(quote_identifier, key))
    combined_df = repartition_by_range(
        left.unionByName(right, allowMissingColumns=True), key
    )
    rank_window = Window.partitionBy(*key_columns).orderBy(
        asc_nulls_last("_delivered"), *dedup_order
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    source_columns, destination_columns = (
        [name for name in df.columns if name not in spec.key] for df in (left, right)
    )
    source_aliases = {
        name: f"_first_{index}" for index, name in enumerate(source_columns)
    }
    ranked_df = combined_df.select(
        "*",
        *(
            first(quote_identifier(name)).over(unbounded_window).alias(alias)
            for name, alias in source_aliases.items()
        ),
        count("_writable").over(unbounded_window).alias("_stored"),
        row_number().over(rank_window).alias("_rank"),
    )
    has_source_row = isnotnull(source_aliases["_delivered"])
    is_destination_row = isnotnull("_writable")
    return ranked_df.filter(
        is_destination_row | (col("_stored") == 0) & (col("_rank") == 1)
    ).select(
        *key_columns,
        struct(
            *(
                when(has_source_row, col(alias)).alias(name)
                for name, alias in source_aliases.items()
            )
        ).alias(_INCOMING),
        struct(
            *(
                when(is_destination_row, quoted_col(name)).alias(name)
                for name in destination_columns
            )
        ).alias(_EXISTING),
    )


def _existing_takes_precedence(
    update_columns: Sequence[str], latest: Sequence[str]
) -> Column:
    """Check whether the existing row outranks the source row in the ``deduplicate_by_key`` sort order.

    Structs compare ascending with nulls first, so ``latest`` values are swapped between sides to reverse their order.
    """

    def build_sort_key(side: str, other_side: str) -> Column:
        fields = [
            quoted_col(other_side, name) for name in latest if name in update_columns
        ]
        for name in update_columns:
            fields += [isnull(quote_identifier(side, name)), quoted_col(side, name)]
        return struct(*fields)

    return build_sort_key(_EXISTING, _INCOMING) < build_sort_key(_INCOMING, _EXISTING)
