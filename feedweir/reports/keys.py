"""Reports on duplicate keys and keys that collide after normalization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.types import StringType

from feedweir.functions.columns import normalize_text, quoted_col, quote_identifier
from feedweir.operators.duplicates import (
    count_keys,
    count_duplicate_keys,
    join_duplicate_counts,
    drop_null_keys,
)


def classify_duplicates(
    df: DataFrame,
    key: Sequence[str],
    version_columns: Sequence[str],
    arrival_column: str,
) -> DataFrame:
    """Classify duplicate keys by comparing their values in ``version_columns``.

    A key with one distinct version is a ``copy``. A key with multiple versions tied for the latest arrival
    is a ``conflict``, which arrival order cannot resolve. Any other duplicate is a ``correction``.
    """
    key_columns = [quote_identifier(name) for name in key]
    last_arrival_column = f"last_{arrival_column}"
    versions_df = (
        drop_null_keys(df, key)
        .groupBy(*key_columns, *map(quote_identifier, version_columns))
        .agg(
            count("*").alias("row_count"),
            F.max(quoted_col(arrival_column)).alias(last_arrival_column),
        )
    )
    arrivals_df = versions_df.groupBy(
        *key_columns, quoted_col(last_arrival_column)
    ).agg(F.sum("row_count").alias("row_count"), count("*").alias("versions"))
    last_arrival = F.max(quoted_col(last_arrival_column))
    last_conflict_arrival = F.max(
        when(col("versions") > 1, quoted_col(last_arrival_column))
    )
    kind = when(F.sum("versions") == 1, "copy").when(
        last_arrival.eqNullSafe(last_conflict_arrival), "conflict"
    )
    summary_df = arrivals_df.groupBy(*key_columns).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("versions").alias("versions"),
        last_arrival.alias(last_arrival_column),
        kind.otherwise("correction").alias("kind"),
    )
    return summary_df.filter(col("row_count") > 1)


def find_spelling_variants(
    export: DataFrame, destination: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Find keys in either table that differ from another key only by case or leading/trailing spaces."""
    string_columns = [
        name for name in key if isinstance(export.schema[name].dataType, StringType)
    ]
    normalized_columns = {
        f"_folded_{name}": normalize_text(quoted_col(name)) for name in string_columns
    }
    normalized_key = [
        *normalized_columns,
        *(name for name in key if name not in string_columns),
    ]
    key_counts_df = count_keys(export, destination, key).withColumns(normalized_columns)
    variants_df = join_duplicate_counts(
        key_counts_df,
        count_duplicate_keys(key_counts_df, normalized_key, "spellings"),
        normalized_key,
    )
    output_exprs = [
        "spellings",
        "row_count AS export_rows",
        "is_stored AS in_destination",
    ]
    return variants_df.selectExpr(*map(quote_identifier, key), *output_exprs)
