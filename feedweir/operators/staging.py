"""Normalize raw data for staging: lowercase column names, cast to four types, and replace blanks with null."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan, lit, nanvl, nullif
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
)

from feedweir.functions.columns import quoted_col, quote_identifier
from feedweir.functions.conversion import FLOAT_TYPES, TIMESTAMP_TYPES, convert

STAGING_DECIMAL_TYPE = DecimalType(38, 8)


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase every column name. Raise ``ValueError`` if any names differ only in case."""
    names = [name.lower() for name in df.columns]
    if duplicate_names := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(
            f"column names differ only in case: {', '.join(duplicate_names)}"
        )
    return df if names == df.columns else df.toDF(*names)


def get_staging_type(source_type: DataType) -> DataType:
    """Map a source type to timestamp_ntz, bigint or decimal(38,8), falling back to string."""
    if isinstance(source_type, TIMESTAMP_TYPES):
        return TimestampNTZType()
    if isinstance(source_type, IntegralType):
        return LongType()
    if isinstance(source_type, FLOAT_TYPES):
        return STAGING_DECIMAL_TYPE
    return StringType()


def normalize_types(df: DataFrame) -> DataFrame:
    """Convert every column to its staging type. NaN, infinite and out-of-range numbers become null."""
    return df.withColumns(
        {
            field.name: convert(
                quoted_col(field.name), field.dataType, get_staging_type(field.dataType)
            )
            for field in df.schema
            if field.dataType != get_staging_type(field.dataType)
        }
    )


def is_blank(field: StructField) -> Column | None:
    """Return a condition matching empty strings or NaN, or ``None`` for other types. Whitespace is not blank."""
    if isinstance(field.dataType, StringType):
        return quoted_col(field.name) == ""
    if isinstance(field.dataType, FLOAT_TYPES):
        return isnan(quoted_col(field.name))
    return None


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null so that rule defaults apply to them."""
    empty, null = lit(""), lit(None)
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    float_fields = [
        field for field in df.schema if isinstance(field.dataType, FLOAT_TYPES)
    ]
    return df.withColumns(
        {name: nullif(quote_identifier(name), empty) for name in string_columns}
        | {
            field.name: nanvl(quote_identifier(field.name), null.cast(field.dataType))
            for field in float_fields
        }
    )


def normalize(df: DataFrame) -> DataFrame:
    """Normalize column names, types and blank values in a single projection."""
    return blank_to_null(normalize_types(lowercase_columns(df)))
