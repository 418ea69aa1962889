"""Destination table schemas: columns, data types, constraints and keys."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from feedweir.frames import collect_bounded

ID_COLUMN = "objectid"

CATALOG_TABLE = "dest_columns"
CATALOG_SCHEMA = (
    "table_name string, column_name string, ordinal_position int, data_type string, max_length int, "
    "is_key boolean, column_default string"
)

# Maps the SQL type names used in the catalog to Spark types.
SQL_TYPES: dict[str, DataType] = {
    "smallint": ShortType(),
    "integer": IntegerType(),
    "bigint": LongType(),
    "real": FloatType(),
    "double precision": DoubleType(),
    "numeric": DecimalType(38, 8),
    "text": StringType(),
    "character varying": StringType(),
    "uuid": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp without time zone": TimestampNTZType(),
    "timestamp with time zone": TimestampType(),
}


def to_spark_type(sql_type: str) -> DataType:
    """Return the Spark type for a catalog type name. ``numeric`` may specify a precision and scale."""
    if numeric_match := re.fullmatch(r"numeric\((\d+), *(\d+)\)", sql_type):
        return DecimalType(int(numeric_match[1]), int(numeric_match[2]))
    if sql_type not in SQL_TYPES:
        raise ValueError(f"unsupported column type {sql_type!r}")
    return SQL_TYPES[sql_type]


@dataclass(frozen=True)
class ColumnSpec:
    """A destination column definition. ``default`` is the value, as a string, used when an insert omits the column.

    If the store limits numeric values, their magnitude must be below ``magnitude_limit``. NaN always fails this check.
    """

    name: str
    data_type: DataType
    is_key: bool = False
    max_length: int | None = None
    default: str | None = None
    magnitude_limit: Decimal | float | None = None


@dataclass(frozen=True)
class TableSpec:
    """The ordered column definitions of a destination table."""

    name: str
    columns: tuple[ColumnSpec, ...]

    @classmethod
    def from_schema(
        cls, name: str, schema: StructType | str, key: Sequence[str] = ()
    ) -> TableSpec:
        """Build a spec for a table that is not in the catalog. The spec has no length limits or defaults."""
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if missing_keys := sorted(set(key) - set(struct.names)):
            raise ValueError(f"{name} lacks the key columns {', '.join(missing_keys)}")
        return cls(
            name, tuple(ColumnSpec(f.name, f.dataType, f.name in key) for f in struct)
        )

    def with_fields(self, fields: Iterable[StructField]) -> TableSpec:
        """Return a copy of this spec with ``fields`` appended, skipping any that already exist."""
        new_columns = (
            ColumnSpec(field.name, field.dataType)
            for field in fields
            if field.name not in self.names
        )
        return TableSpec(self.name, (*self.columns, *new_columns))

    def __getitem__(self, name: str) -> ColumnSpec:
        return self.columns[self.names.index(name)]

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def key(self) -> list[str]:
        return [column.name for column in self.columns if column.is_key]

    @property
    def id_column(self) -> str | None:
        """The surrogate id column populated by merges, or None if it is absent or part of the key."""
        return (
            ID_COLUMN if ID_COLUMN in self.names and ID_COLUMN not in self.key else None
        )

    @property
    def identity(self) -> list[str]:
        """The smallest set of columns that uniquely identifies a stored row."""
        return [self.id_column] if self.id_column else self.key

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.data_type) for column in self.columns]
        )


class Catalog:
    """Destination table specs, loaded from a ``CATALOG_SCHEMA`` table with one row per destination column."""

    def __init__(self, columns: DataFrame) -> None:
        self._rows: dict[str, dict[str, Row]] = defaultdict(dict)
        for row in collect_bounded(columns, "the catalog"):
            self._rows[row.table_name][row.column_name] = row

    def __getitem__(self, table: str) -> TableSpec:
        if table not in self._rows:
            raise LookupError(f"the catalog does not declare {table}")
        rows = sorted(
            self._rows[table].values(),
            key=lambda row: (row.ordinal_position, row.column_name),
        )
        columns = (
            ColumnSpec(
                row.column_name,
                to_spark_type(row.data_type),
                row.is_key,
                row.max_length,
                row.column_default,
            )
            for row in rows
        )
        return TableSpec(table, tuple(columns))
