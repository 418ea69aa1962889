"""Cluster rows into files by key range, so that a batch reads and rewrites only the affected files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    concat_ws,
    get,
    lit,
    nullif,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from feedweir.functions.columns import all_of, quoted_col, quote_identifier
from feedweir.operators.duplicates import deduplicate_hot_keys
from feedweir.operators.joins import bytes_in_memory, fits_broadcast, hint_shuffle_join

# Types used for sequential ids, dates and timestamps, whose recent values tend to arrive together.
_ARRIVAL_ORDERED_TYPES = (LongType, DateType, TimestampType, TimestampNTZType)

# Types with useful Parquet min/max statistics, mapped to a type that round-trips losslessly through Python.
_SERIALIZATION_TYPES = {
    IntegralType: "bigint",
    StringType: "binary",
    DecimalType: "string",
    DateType: "string",
    TimestampNTZType: "string",
}

# Booleans, dates and timestamps, whose values tend to repeat across adjacent rows.
_FIXED_WIDTH_TYPES = (BooleanType, DateType, TimestampType, TimestampNTZType)

# Packed string columns, separator and null marker. Rows containing either character fall back to an array.
_JOINED = "_joined_texts"
_LISTED = "_listed_texts"
_SEPARATOR, _NO_TEXT = "\x1f", "\x1a"


def cluster_order(schema: StructType, key: Sequence[str]) -> list[str]:
    """Return the key columns in clustering order, with those that correlate with arrival time first."""
    return sorted(
        key,
        key=lambda name: not isinstance(schema[name].dataType, _ARRIVAL_ORDERED_TYPES),
    )


def cluster_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows by their unique key. Adaptive query execution sizes the partitions."""
    sort_cols = list(map(quote_identifier, cluster_order(df.schema, key)))
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def repartition_by_range(df: DataFrame, range_cols: Sequence[str]) -> DataFrame:
    """Range-partition by ``range_cols``, packing the rows to reduce shuffle size.

    In a shuffle, each string has an offset and padding that vary between rows and compress poorly. So string
    columns outside ``range_cols`` are packed into one value, and columns that rarely change are placed together.
    """
    string_cols = [
        field.name
        for field in df.schema
        if field.dataType == StringType() and field.name not in range_cols
    ]
    if len(string_cols) < 2:
        return df.repartitionByRange(*map(quote_identifier, range_cols))
    other_fields = [
        field for field in df.schema if field.name not in (*range_cols, *string_cols)
    ]
    concatenated = concat_ws("", *map(quote_identifier, string_cols))
    has_reserved_char = concatenated.contains(_SEPARATOR) | concatenated.contains(
        _NO_TEXT
    )
    delimited = concat_ws(
        _SEPARATOR,
        *(coalesce(quote_identifier(name), lit(_NO_TEXT)) for name in string_cols),
    )
    packed_df = df.select(
        when(has_reserved_char, array(*map(quote_identifier, string_cols))).alias(
            _LISTED
        ),
        *(
            quote_identifier(field.name)
            for field in other_fields
            if isinstance(field.dataType, _FIXED_WIDTH_TYPES)
        ),
        *map(quote_identifier, range_cols),
        when(~has_reserved_char, delimited).alias(_JOINED),
        *(
            quote_identifier(field.name)
            for field in other_fields
            if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
        ),
    )
    unpacked_cols = (
        (
            _text_at(string_cols.index(name)).alias(name)
            if name in string_cols
            else quote_identifier(name)
        )
        for name in df.columns
    )
    return packed_df.repartitionByRange(*map(quote_identifier, range_cols)).select(
        *unpacked_cols
    )


def distinct_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct keys of a stored table, treating nulls as equal.

    This scans the key columns several times, but shuffles far fewer bytes than a plain ``distinct``:
    range partitioning keeps adjacent keys together, so they compress well.
    """
    keys_df = deduplicate_hot_keys(df.select(*map(quote_identifier, key)), key)
    return keys_df.repartitionByRange(
        *map(quote_identifier, cluster_order(df.schema, key))
    ).distinct()


@dataclass(frozen=True)
class KeyBounds:
    """The key range of a batch. ``in_range`` matches all its keys and lets Parquet scans skip row groups."""

    keys: DataFrame
    in_range: Column
    count: int
    is_small: bool

    @classmethod
    def of(cls, batch_df: DataFrame, key: Sequence[str]) -> KeyBounds:
        """Compute key statistics in one pass. ``is_small`` means the uncompressed keys fit in a broadcast."""
        keys_df = batch_df.select(*map(quote_identifier, key))
        bounded_fields = [
            (f, _SERIALIZATION_TYPES[dtype])
            for f in keys_df.schema
            for dtype in _SERIALIZATION_TYPES
            if isinstance(f.dataType, dtype)
        ]
        bound_exprs = (
            _bounds(field.name, serialization_type)
            for field, serialization_type in bounded_fields
        )
        count, size_bytes, *bounds = keys_df.agg(
            F.count("*"), bytes_in_memory(key), *bound_exprs
        ).first()
        predicates = (
            _within_bounds(field, *stats)
            for (field, _), stats in zip(bounded_fields, bounds, strict=True)
        )
        return cls(
            keys_df, all_of(predicates), count, fits_broadcast(keys_df, size_bytes)
        )

    def side(self) -> DataFrame:
        """Return the keys with a broadcast hint if they are small, or a shuffle join hint otherwise."""
        return broadcast(self.keys) if self.is_small else hint_shuffle_join(self.keys)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prune rows that cannot match the batch, without a shuffle. Keys containing a null never match."""
        in_range_df = df.filter(self.in_range)
        if not self.is_small:
            return in_range_df
        return in_range_df.join(self.side(), self.keys.columns, "left_semi").select(
            *map(quote_identifier, df.columns)
        )


def _text_at(index: int) -> Column:
    part = substring_index(
        substring_index(_JOINED, _SEPARATOR, index + 1), _SEPARATOR, -1
    )
    return coalesce(nullif(part, lit(_NO_TEXT)), get(_LISTED, index))


def _bounds(name: str, serialization_type: str) -> Column:
    column = quoted_col(name)
    return struct(
        F.min(column).cast(serialization_type),
        F.max(column).cast(serialization_type),
        bool_or(column.isNull()),
    )


def _within_bounds(
    field: StructField, low: object, high: object, has_null: bool | None
) -> Column:
    in_range = quoted_col(field.name).between(
        lit(low).cast(field.dataType), lit(high).cast(field.dataType)
    )
    return in_range | quoted_col(field.name).isNull() if has_null else in_range
