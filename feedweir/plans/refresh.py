"""Recompute a lookup-derived column after the lookup table has been corrected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from feedweir.functions.columns import quoted_col, quote_identifier
from feedweir.functions.conditions import Conditions, matches
from feedweir.functions.conversion import parse_constant
from feedweir.operators.joins import join_aggregate
from feedweir.plans.destinations import ChangeSet, Destination
from feedweir.storage.parquet import read_files, write_files
from feedweir.storage.warehouse import drop_private_columns

PREVIOUS_VALUE = "previous_value"


def refresh_from_lookup(
    destination: Destination,
    lookup_df: DataFrame,
    key: Sequence[str],
    column: str,
    folder: str,
    *,
    default: str | None = None,
    guard: Conditions | None = None,
) -> DataFrame:
    """Update ``column`` from the lookup column of the same name for rows that pass ``guard``.

    Duplicate lookup keys resolve to their minimum value, so the join never fans out; unmatched rows get ``default``.
    Returns the changed rows with their ``previous_value``, read from the new shared ``folder``.
    """
    lookup_values_df = lookup_df.groupBy(*map(quote_identifier, key)).agg(
        F.min(quoted_col(column)).alias("_current")
    )
    new_value = coalesce(
        "_current", parse_constant(default, destination.spec[column].data_type)
    )
    updates_df = (
        join_aggregate(
            destination.rows().filter(matches(guard)), lookup_values_df, key, "left"
        )
        .filter(~quoted_col(column).eqNullSafe(new_value))
        .withColumns({PREVIOUS_VALUE: quoted_col(column), column: new_value})
        .drop("_current")
    )
    changed_count = write_files(updates_df, folder)
    changed_df = read_files(updates_df.sparkSession, [folder], updates_df.schema)
    destination.apply(
        ChangeSet(
            changed_df.limit(0), changed_df, 0, changed_count, [column], guard or {}
        )
    )
    return drop_private_columns(
        changed_df.select(
            *map(quote_identifier, destination.spec.names), PREVIOUS_VALUE
        )
    )
