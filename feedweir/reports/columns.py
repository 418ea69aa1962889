"""Column profiling reports. Each scans the table once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegerType,
    StringType,
    StructField,
    TimestampNTZType,
)

from feedweir.catalog import TableSpec
from feedweir.frames import create_local_df
from feedweir.functions.columns import any_of, literal, quoted_col, quote_identifier
from feedweir.functions.conversion import (
    EPOCH,
    FLOAT_TYPES,
    convert,
    typed_null,
    parse_text,
)
from feedweir.operators.staging import STAGING_DECIMAL_TYPE, is_blank

# Typical string length limit for staging tables, and the fallback length for a column with no values.
STAGING_TEXT_LIMIT = 500
EMPTY_COLUMN_LENGTH = 5

WIDTH_SCHEMA = "column_name string, max_length int, longest int, rows_too_long bigint"


def aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute the named aggregates in ``metrics`` and return one row per ``column_name``."""
    metric_structs = (
        struct(
            lit(column).alias("column_name"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        for column, aggregates in metrics.items()
    )
    return df.agg(array(*metric_structs).alias("entries")).select(inline("entries"))


def compute_max_string_lengths(df: DataFrame) -> DataFrame:
    """Return the maximum length of each string column, in code points."""
    metrics = {
        field.name: {
            "max_length": coalesce(
                F.max(F.length(quoted_col(field.name))), lit(EMPTY_COLUMN_LENGTH)
            )
        }
        for field in df.schema
        if isinstance(field.dataType, StringType)
    }
    return aggregate_per_column(df, metrics)


def compute_required_widths(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the longest observed length and over-limit row count for each string column with a limit in ``spec``."""
    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    metrics = {}
    for column in spec.columns:
        if column.name in string_columns and column.max_length is not None:
            length = F.length(quote_identifier(column.name))
            limit = lit(column.max_length)
            metrics[column.name] = {
                "max_length": limit,
                "longest": F.max(length),
                "rows_too_long": count_if(length > limit),
            }
    return (
        aggregate_per_column(df, metrics)
        if metrics
        else create_local_df(df.sparkSession, [], WIDTH_SCHEMA)
    )


def find_limit_violations(
    df: DataFrame,
    columns: Sequence[str],
    output_columns: Sequence[str],
    max_length: int = STAGING_TEXT_LIMIT,
) -> DataFrame:
    """Return one row, including ``output_columns``, per value that exceeds the staging length or numeric range."""
    overflow_threshold = float(
        10 ** (STAGING_DECIMAL_TYPE.precision - STAGING_DECIMAL_TYPE.scale)
    )
    checks = {}
    for name in columns:
        value = quoted_col(name)
        data_type = df.schema[name].dataType
        if isinstance(data_type, StringType):
            checks[name] = (F.length(value) > max_length, "too_long", F.length(value))
        elif isinstance(data_type, FLOAT_TYPES):
            checks[name] = (
                ~isnan(value) & (F.abs(value) >= overflow_threshold),
                "out_of_range",
                typed_null(IntegerType()),
            )
    violation_structs = (
        when(condition, struct(lit(name), lit(violation), length))
        for name, (condition, violation, length) in checks.items()
    )
    violation_columns = inline(array_compact(array(*violation_structs))).alias(
        "column_name", "violation", "value_length"
    )
    return df.filter(any_of(condition for condition, _, _ in checks.values())).select(
        *map(quote_identifier, output_columns), violation_columns
    )


def profile_columns(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Count rows, nulls, blanks, space-padded strings and exact distinct non-blank values per column and ``by`` group."""
    strings_df = df.select(
        quoted_col(by),
        *(_comparable_text(df.schema[name]).alias(name) for name in columns),
    )
    unpivoted_df = strings_df.unpivot(
        [quoted_col(by)],
        [quoted_col(name) for name in columns],
        "column_name",
        "_value",
    )
    value = col("_value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        unpivoted_df.groupBy(quoted_col(by), "column_name", value)
        .count()
        .groupBy(quoted_col(by), "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(value == "").alias("blank_count"),
            count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
            count_if(value != "").alias("distinct_count"),
        )
    )


def preview_text_conversions(
    df: DataFrame, column: str, target_types: Mapping[str, DataType]
) -> DataFrame:
    """Return each distinct non-null string with its row count and parsed value per target type (null if unparseable)."""
    value_counts_df = (
        df.filter(quoted_col(column).isNotNull())
        .groupBy(quoted_col(column))
        .agg(count("*").alias("row_count"))
    )
    return value_counts_df.withColumns(
        {
            name: parse_text(quoted_col(column), data_type)
            for name, data_type in target_types.items()
        }
    )


def _comparable_text(field: StructField) -> Column:
    """Build a cheap string representation that is equal iff the values are equal, and empty iff the value is blank."""
    value = quoted_col(field.name)
    if isinstance(field.dataType, FLOAT_TYPES):
        return (
            when(is_blank(field), "")
            .when(value == 0, "0")
            .otherwise(value.cast("string"))
        )
    if isinstance(field.dataType, TimestampNTZType):
        return (value - literal(EPOCH)).cast("decimal(18,6)").cast("string")
    return convert(value, field.dataType, StringType())
