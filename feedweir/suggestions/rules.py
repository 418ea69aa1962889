"""Suggest crosswalk rules that map an export to a destination table.

Candidates for each destination column are scored on three kinds of evidence:

* value overlap: how much its distribution overlaps that of an export column, regardless of data type;
* name similarity: how many trigrams the two column names share;
* precedent: a rule that populates a column of the same name in another destination and applies to this export.

Near-constant columns get a constant rule as a candidate. Candidates are generated by joining on
shared values and trigrams, and each value matches at most one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    forall,
    isnotnull,
    least,
    lit,
    split,
    trim,
    when,
)
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from feedweir.catalog import TableSpec
from feedweir.frames import create_local_df
from feedweir.functions.columns import normalize_text, quoted_col
from feedweir.functions.conversion import (
    NESTED_TYPES,
    TIMESTAMP_TYPES,
    convert,
    parse_text,
)
from feedweir.operators.duplicates import deduplicate_by_key
from feedweir.operators.joins import hint_shuffle_join
from feedweir.operators.union import concat_tables

EVIDENCE_WEIGHTS = {"value_overlap": 0.45, "name_similarity": 0.25, "precedent": 0.3}
MIN_CONSTANT_SHARE = 0.95
_RULE_COLUMNS = (
    "src_table",
    "src_column",
    "base_join_columns",
    "src_join_columns",
    "special_value",
)


def compute_value_shares(
    df: DataFrame, total_weight: int, weight: Column | int = 1
) -> DataFrame:
    """Compute the ``share`` of rows for each ``column`` and ``value``, normalizing values to match across types.

    ``weight`` is an integer weight per row, and ``total_weight`` is its sum over all rows.
    """
    strings_df = df.select(
        *(_cast_to_string(field).alias(field.name) for field in df.schema),
        lit(weight).alias("_weight"),
    )
    share = (F.sum("count") / max(total_weight, 1)).cast("decimal(20,18)")
    return (
        strings_df.unpivot(
            ["_weight"], list(map(quoted_col, df.columns)), "column", "value"
        )
        .groupBy("column", "value")
        .agg(F.sum("_weight").alias("count"))
        .filter(trim("value") != "")
        .groupBy("column", _normalize_value(col("value")).alias("value"))
        .agg(share.alias("share"), F.min("value").alias("spelling"))
    )


def suggest_rules(
    export_name: str,
    export_columns: Sequence[str],
    export_shares_df: DataFrame,
    spec: TableSpec,
    dest_shares_df: DataFrame,
    known_rules_df: DataFrame,
    min_score: float = 0.2,
) -> DataFrame:
    """Return the best rule for each destination column, with its evidence, ``score`` and ``plausible`` flag.

    Columns with no evidence get a row with a null source. The surrogate ID column is excluded.
    The shares come from ``compute_value_shares``, and ``known_rules_df`` holds resolved, active rules. The
    destination's own rules are never used as evidence, so the suggestions can be compared against them.
    """
    dest_columns = [name for name in spec.names if name != spec.id_column]
    src_table_column = {"src_table": lit(export_name)}
    evidence_df = concat_tables(
        [
            _compute_value_overlaps(export_shares_df, dest_shares_df).withColumns(
                src_table_column
            ),
            _compute_name_similarities(
                known_rules_df.sparkSession, export_columns, dest_columns
            ).withColumns(src_table_column),
            _find_constant_columns(dest_shares_df),
            _find_precedent_rules(
                known_rules_df.filter(col("dest_table") != spec.name),
                export_name,
                export_columns,
            ),
        ]
    )
    candidates_df = (
        evidence_df.filter(col("dest_column").isin(dest_columns))
        .groupBy("dest_column", *_RULE_COLUMNS)
        .agg(
            *(
                F.round(coalesce(F.max(name), lit(0.0)), 4).alias(name)
                for name in EVIDENCE_WEIGHTS
            )
        )
        .withColumn(
            "score",
            F.round(
                sum(col(name) * weight for name, weight in EVIDENCE_WEIGHTS.items()), 4
            ),
        )
    )
    best_df = deduplicate_by_key(candidates_df, ["dest_column"], latest=["score"])
    dest_columns_df = create_local_df(
        known_rules_df.sparkSession,
        [(name,) for name in dest_columns],
        "dest_column string",
    )
    suggestions_df = dest_columns_df.join(best_df, "dest_column", "left").fillna(
        0.0, [*EVIDENCE_WEIGHTS, "score"]
    )
    return suggestions_df.select(
        lit(spec.name).alias("dest_table"),
        "dest_column",
        lit(export_name).alias("src_base_table"),
        *_RULE_COLUMNS,
        *EVIDENCE_WEIGHTS,
        "score",
        (col("score") >= min_score).alias("plausible"),
    )


def _cast_to_string(field: StructField) -> Column:
    """Cast a column to string, truncating timestamps to dates and serializing nested values to JSON as staging does."""
    column = quoted_col(field.name)
    if isinstance(field.dataType, NESTED_TYPES):
        return convert(column, field.dataType, StringType())
    return (
        column.cast("date") if isinstance(field.dataType, TIMESTAMP_TYPES) else column
    ).cast("string")


def _normalize_value(text: Column) -> Column:
    number = coalesce(
        parse_text(text, DoubleType()), parse_text(text, BooleanType()).cast("double")
    )
    return coalesce(number.cast("string"), normalize_text(text))


def _compute_value_overlaps(
    export_shares_df: DataFrame, dest_shares_df: DataFrame
) -> DataFrame:
    src_df = export_shares_df.withColumnsRenamed(
        {"column": "src_column", "share": "offered"}
    )
    dest_df = dest_shares_df.withColumnsRenamed(
        {"column": "dest_column", "share": "stored"}
    )
    overlap = F.sum(least("offered", "stored")).cast("double")
    joined_df = src_df.join(hint_shuffle_join(dest_df), "value")
    return joined_df.groupBy("dest_column", "src_column").agg(
        overlap.alias("value_overlap")
    )


def _compute_name_similarities(
    spark: SparkSession, export_columns: Sequence[str], dest_columns: Sequence[str]
) -> DataFrame:
    def build_trigrams(names: Sequence[str], side: str) -> DataFrame:
        trigrams_by_name = {
            name: {f" {name.lower()} "[start : start + 3] for start in range(len(name))}
            for name in names
        }
        rows = [
            (name, trigram, len(trigrams))
            for name, trigrams in trigrams_by_name.items()
            for trigram in trigrams
        ]
        return create_local_df(
            spark, rows, f"{side}_column string, piece string, {side}_pieces int"
        )

    joined_df = build_trigrams(export_columns, "src").join(
        build_trigrams(dest_columns, "dest"), "piece"
    )
    similarity = 2 * count("*") / F.max(col("src_pieces") + col("dest_pieces"))
    return joined_df.groupBy("dest_column", "src_column").agg(
        similarity.alias("name_similarity")
    )


def _find_constant_columns(dest_shares_df: DataFrame) -> DataFrame:
    return dest_shares_df.filter(col("share") >= MIN_CONSTANT_SHARE).select(
        col("column").alias("dest_column"),
        col("spelling").alias("special_value"),
        col("share").cast("double").alias("value_overlap"),
    )


def _find_precedent_rules(
    rules_df: DataFrame, export_name: str, export_columns: Sequence[str]
) -> DataFrame:
    """Return other destinations' constant rules, plus their column and lookup rules whose inputs exist in this export."""
    is_constant = col("kind") == "constant"
    is_lookup = isnotnull("joined_table")
    input_columns = when(is_lookup, split("base_join_columns", " *, *")).otherwise(
        array("src_column")
    )
    is_usable = col("kind").startswith("column") & forall(
        input_columns, lambda name: trim(name).isin(*export_columns)
    )
    constant_rules_df = rules_df.filter(is_constant).select(
        "dest_column", "special_value"
    )
    column_rules_df = rules_df.filter(is_usable).select(
        "dest_column",
        coalesce("joined_table", lit(export_name)).alias("src_table"),
        "src_column",
        *(
            when(is_lookup, col(name)).alias(name)
            for name in ("base_join_columns", "src_join_columns")
        ),
    )
    return concat_tables([constant_rules_df, column_rules_df]).withColumn(
        "precedent", lit(1.0)
    )
