"""Change detection between two releases of a publisher's export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, struct, when

from feedweir.functions.columns import quoted_col, quote_identifier
from feedweir.operators.duplicates import deduplicate_by_key
from feedweir.operators.joins import hint_shuffle_join

ADDED = "added"
CORRECTED = "corrected"
WITHDRAWN = "withdrawn"


def find_changed_keys(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    arrival_column: str,
    shown: Sequence[str] = (),
) -> DataFrame:
    """Return added, withdrawn and corrected keys, with ``changed_columns`` and the old and new values of ``shown``.

    Compares the latest row per key in each release, as a merge does. Comparisons are null-safe, including
    on keys, and a change to ``arrival_column`` alone is not a correction. Each release is shuffled once,
    with duplicates of hot keys dropped before the shuffle.
    """
    value_columns = [name for name in new_df.columns if name not in key]

    def get_latest_records(release_df: DataFrame, side: str) -> DataFrame:
        keyed_df = release_df.select(
            struct(*map(quote_identifier, key)).alias("_key"),
            *map(quote_identifier, value_columns),
        )
        latest_df = deduplicate_by_key(keyed_df, ["_key"], [arrival_column])
        return latest_df.select(
            "_key", struct(*map(quote_identifier, value_columns)).alias(side)
        )

    compare_columns = (name for name in value_columns if name != arrival_column)
    changed_columns = concat_ws(
        ",",
        *(
            when(~quoted_col("old", name).eqNullSafe(quoted_col("new", name)), name)
            for name in compare_columns
        ),
    )
    change_type = (
        when(isnull("old"), ADDED)
        .when(isnull("new"), WITHDRAWN)
        .when(changed_columns != "", CORRECTED)
    )
    joined_df = (
        get_latest_records(old_df, "old")
        .join(hint_shuffle_join(get_latest_records(new_df, "new")), "_key", "full")
        .withColumn("change", change_type)
    )
    return joined_df.filter(isnotnull("change")).select(
        "_key.*",
        "change",
        when(col("change") == CORRECTED, changed_columns).alias("changed_columns"),
        *(
            quoted_col(side, name).alias(f"{side}_{name}")
            for name in shown
            for side in ("old", "new")
        ),
    )
