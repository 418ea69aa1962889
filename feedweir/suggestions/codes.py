"""Fuzzy-match unknown codes to registered codes using deletion signatures instead of pairwise comparison.

Two codes at edit distance 1 share exactly one signature:

* for a substitution, deleting the same position from both gives the same string;
* for an insertion or deletion, one of the longer code's distinct deletions equals the shorter code.

Registered codes are pre-aggregated by signature, so the join is many-to-one, no candidate is
missed or double-counted, and a signature shared by many codes still produces one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    sequence,
    sha2,
    substr,
    when,
)

from feedweir.functions.columns import normalize_text, quoted_col
from feedweir.operators.joins import join_aggregate, hint_shuffle_join
from feedweir.session import get_shuffle_partitions

# Signature kinds. A positive kind is the position of a substituted character.
_EQUAL = 0
_UNKNOWN_IS_LONGER = -1
_REGISTERED_IS_LONGER = -2
_DIGEST_LENGTH = 64


def suggest_codes(
    source_df: DataFrame, registered_df: DataFrame, column: str
) -> DataFrame:
    """Return each unregistered code in ``source_df`` with its row count and closest registered match.

    Matching ignores leading and trailing spaces and ASCII case, and allows one insertion, deletion or
    substitution. ``suggestion`` is the first in sort order of the ``candidate_count`` codes at the minimum ``distance``.
    """
    code = quoted_col(column).alias("code")
    known_df = registered_df.select(code).dropna().distinct()
    counts_df = (
        source_df.select(code)
        .dropna()
        .groupBy("code")
        .agg(count("*").alias("row_count"))
    )
    unknown_df = counts_df.join(known_df, "code", "left_anti")
    index_df = (
        _explode_signatures(
            known_df, shortened=_REGISTERED_IS_LONGER, whole=_UNKNOWN_IS_LONGER
        )
        .groupBy("kind", "text")
        .agg(count("*").alias("candidates"), F.min("code").alias("least"))
    )
    probe_df = _explode_signatures(
        unknown_df, shortened=_UNKNOWN_IS_LONGER, whole=_REGISTERED_IS_LONGER
    )
    is_exact_match = col("kind") == _EQUAL
    exact_count = F.sum(when(is_exact_match, col("candidates")))
    total_count = F.sum("candidates")
    return (
        join_aggregate(probe_df, hint_shuffle_join(index_df), ["kind", "text"], "left")
        .groupBy(col("code").alias(column), "row_count")
        .agg(
            coalesce(F.min(when(is_exact_match, col("least"))), F.min("least")).alias(
                "suggestion"
            ),
            when(exact_count.isNotNull(), 0)
            .when(total_count.isNotNull(), 1)
            .alias("distance"),
            coalesce(exact_count, total_count, lit(0)).alias("candidate_count"),
        )
    )


def _explode_signatures(
    codes_df: DataFrame, *, shortened: int, whole: int
) -> DataFrame:
    """Explode each code into one row per signature. Position 0 represents the code with no deletion.

    Repartition first, because Spark sizes partitions by the small input rather than the exploded output.
    """
    normalized = col("folded")
    position = col("position")
    deletion_variant = concat(
        left(normalized, position - 1), substr(normalized, position + 1)
    )
    # Deleting any character in a run of repeated characters gives the same string, so count only the first.
    is_run_start = (position == 1) | (
        substr(normalized, position, lit(1)) != substr(normalized, position - 1, lit(1))
    )
    kinds = (
        when(position == 0, array(lit(_EQUAL), lit(whole)))
        .when(is_run_start, array(position, lit(shortened)))
        .otherwise(array(position))
    )
    return (
        codes_df.repartition(get_shuffle_partitions(codes_df.sparkSession))
        .withColumn("folded", normalize_text(col("code")))
        .withColumn("position", explode(sequence(lit(0), length(normalized))))
        .withColumn("text", when(position == 0, normalized).otherwise(deletion_variant))
        .select(
            *codes_df.columns,
            _hash_if_long(col("text")).alias("text"),
            explode(kinds).alias("kind"),
        )
    )


def _hash_if_long(text: Column) -> Column:
    """Hash long strings so that shuffle size does not grow quadratically with the length of malformed codes."""
    return when(length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))
