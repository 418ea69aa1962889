"""Union DataFrames with different column order, missing columns or mismatched types."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnan, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from feedweir.functions.columns import quoted_col
from feedweir.functions.conversion import FLOAT_TYPES, convert, typed_null


def get_widened_type(types: Iterable[DataType]) -> DataType:
    """Return a common type for ``types``: bigint for mixed integers, double for mixed numerics, string for other mixes.

    ``NullType`` is ignored. A mix of timestamps with and without a time zone widens to
    ``TimestampNTZType``, using UTC.
    """
    distinct_types = {
        dtype.simpleString(): dtype
        for dtype in types
        if not isinstance(dtype, NullType)
    }.values()
    if len(distinct_types) <= 1:
        return next(iter(distinct_types), StringType())
    for base_type, widest_type in (
        (IntegralType, LongType()),
        (NumericType, DoubleType()),
    ):
        if all(isinstance(dtype, base_type) for dtype in distinct_types):
            return widest_type
    if set(distinct_types) == {TimestampType(), TimestampNTZType()}:
        return TimestampNTZType()
    return StringType()


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, widening types and keeping duplicates.

    Spark's ``unionByName`` would instead cast strings to the other side's type and fail on invalid values.
    """
    if len(dfs) == 1:
        return dfs[0]
    types_by_column = defaultdict(list)
    for df in dfs:
        for field in df.schema:
            types_by_column[field.name].append(field.dataType)
    widened_types = {
        name: get_widened_type(types) for name, types in types_by_column.items()
    }
    aligned_dfs = (
        df.select(
            *(
                _widen(df.schema, name, target_type).alias(name)
                for name, target_type in widened_types.items()
            )
        )
        for df in dfs
    )
    return reduce(DataFrame.union, aligned_dfs)


def concat_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, allowing missing columns. Shared columns must have matching types."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _widen(schema: StructType, name: str, target_type: DataType) -> Column:
    if name not in schema.names:
        return typed_null(target_type)
    value = quoted_col(name)
    source_type = schema[name].dataType
    if isinstance(source_type, FLOAT_TYPES) and isinstance(target_type, StringType):
        # NaN marks a missing number. Replace it with null, since the string "NaN" would look like a real value.
        value = when(~isnan(value), value)
    return convert(value, source_type, target_type)
