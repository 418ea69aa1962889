"""Read and write relational database tables over JDBC.

Executors transfer rows over parallel JDBC connections. Spark's JDBC writer commits per task and
does not support updates, so every write first loads a staging table, then applies its rows to
the target table in a single transaction.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, replace
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, struct, to_json, when
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from feedweir.catalog import ID_COLUMN, ColumnSpec, TableSpec
from feedweir.functions.columns import quoted_col, quote_identifier
from feedweir.functions.conditions import Conditions, allowed_values
from feedweir.operators.union import concat_tables

log = logging.getLogger(__name__)

MIN_ROWS_PER_CONNECTION = 100
LOAD_ATTEMPTS = 3

_IS_NEW = "is_new_row"

# Standard SQL names for types that take no length or precision.
_SQL_TYPE_NAMES = {
    ByteType(): "SMALLINT",
    ShortType(): "SMALLINT",
    IntegerType(): "INTEGER",
    LongType(): "BIGINT",
    FloatType(): "REAL",
    DoubleType(): "DOUBLE PRECISION",
    BooleanType(): "BOOLEAN",
    DateType(): "DATE",
    TimestampNTZType(): "TIMESTAMP",
    TimestampType(): "TIMESTAMP WITH TIME ZONE",
}


@dataclass(frozen=True)
class Dialect:
    """Database-specific type names and limits."""

    unlimited_text: str
    max_varchar: int
    oversized_text: str
    max_precision: int
    units_per_character: int
    has_nan_and_infinity: bool

    def with_limits(self, spec: TableSpec) -> TableSpec:
        """Return ``spec`` with a ``magnitude_limit`` on each column whose type exceeds the database's numeric range."""
        return replace(
            spec,
            columns=tuple(
                replace(c, magnitude_limit=self._limit(c.data_type))
                for c in spec.columns
            ),
        )

    def is_oversized(self, length: int) -> bool:
        """Return whether a string of this length needs a larger type than the default for unbounded columns."""
        return (
            self.unlimited_text != self.oversized_text
            and length * self.units_per_character > self.max_varchar
        )

    def column_type(self, column: ColumnSpec) -> str:
        data_type = column.data_type
        if isinstance(data_type, DecimalType):
            return f"NUMERIC({min(data_type.precision, self.max_precision)}, {data_type.scale})"
        if not isinstance(data_type, StringType):
            return _SQL_TYPE_NAMES[data_type]
        if column.max_length is None:
            return self.unlimited_text
        width = max(column.max_length, 1) * self.units_per_character
        return f"VARCHAR({width})" if width <= self.max_varchar else self.oversized_text

    def _limit(self, dtype: DataType) -> Decimal | float | None:
        if isinstance(dtype, DecimalType) and dtype.precision > self.max_precision:
            return Decimal(10 ** (self.max_precision - dtype.scale))
        return (
            math.inf
            if isinstance(dtype, FloatType | DoubleType)
            and not self.has_nan_and_infinity
            else None
        )


POSTGRESQL = Dialect("TEXT", 10_485_760, "TEXT", 38, 1, True)
DERBY = Dialect("VARCHAR(32672)", 32_672, "CLOB", 31, 2, False)


class Database:
    """A JDBC client for databases that support standard SQL with ``MERGE``, such as PostgreSQL 15 or Derby.

    ``properties`` are JDBC connection properties, such as ``user`` and ``password``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: dict[str, str] | None = None,
        connections: int = 4,
    ) -> None:
        self.spark = spark
        self.url = url
        self.properties = properties or {}
        self.connections = connections
        self.dialect = DERBY if url.startswith("jdbc:derby:") else POSTGRESQL

    def exists(self, table: str) -> bool:
        with self._connect() as connection:
            with closing(
                connection.getMetaData().getTables(
                    None, connection.getSchema(), table, None
                )
            ) as tables:
                return any(
                    tables.getString("TABLE_NAME") == table
                    for _ in iter(tables.next, False)
                )

    def read(self, table: str) -> DataFrame:
        """Read a table in range partitions of similar row counts, even if its values are unevenly distributed."""
        if not self.exists(table):
            raise LookupError(f"there is no table {table}")
        reader = self.spark.read.options(preferTimestampNTZ=True, fetchsize=10_000)
        unpartitioned_df = reader.jdbc(
            self.url, identifier(table), properties=self.properties
        )
        predicates = self._ranges(table, unpartitioned_df.schema)
        if not predicates:
            return unpartitioned_df
        return reader.jdbc(
            self.url,
            identifier(table),
            predicates=predicates,
            properties=self.properties,
        )

    def replace(self, spec: TableSpec, df: DataFrame) -> dict[str, int]:
        """Overwrite a table with ``df``, widening string columns as needed to fit the longest value.

        Numbers the database cannot represent are written as null and recorded as strings, with their full rows,
        in the table ``<name>_unstorable``. The count of rejected values per column is logged and returned.
        """
        df = df.select(*map(quote_identifier, spec.names))
        columns = self.dialect.with_limits(spec).columns
        out_of_range = {
            c.name: F.abs(quoted_col(c.name)) >= c.magnitude_limit
            for c in columns
            if c.magnitude_limit is not None
        }
        widened_spec, rejected_counts = self._measured(spec, df, out_of_range)
        if rejected_counts:
            log.warning(
                "%s cannot hold some numbers, see %s: %s",
                spec.name,
                rejected_values_table_name(spec.name),
                rejected_counts,
            )
            rejected_df = _report_matching_values(
                df, {name: out_of_range[name] for name in rejected_counts}
            )
            self.replace(
                TableSpec.from_schema(
                    rejected_values_table_name(spec.name), rejected_df.schema
                ),
                rejected_df,
            )
        cleaned_df = df.withColumns(
            {
                name: when(~out_of_range[name], quoted_col(name))
                for name in rejected_counts
            }
        )
        stale_tables = filter(
            self.exists,
            (
                [spec.name]
                if rejected_counts
                else [spec.name, rejected_values_table_name(spec.name)]
            ),
        )
        with self._work_table(cleaned_df) as staging_table:
            self.execute(
                *(f"DROP TABLE {identifier(table)}" for table in stale_tables),
                self._create_statement(widened_spec),
                _build_insert_select(spec, staging_table),
                *self._index_statements(widened_spec),
            )
        return rejected_counts

    def create(self, spec: TableSpec) -> None:
        """Create an empty table with the declared types."""
        self.execute(self._create_statement(spec), *self._index_statements(spec))

    def size(self, spec: TableSpec) -> tuple[int, int | None]:
        """Return the table's row count and maximum surrogate ID."""
        max_id_sql = (
            f"MAX({identifier(spec.id_column)})"
            if spec.id_column
            else "CAST(NULL AS BIGINT)"
        )
        return tuple(
            self.first_row(
                f"SELECT COUNT(*), {max_id_sql} FROM {identifier(spec.name)}"
            )
        )

    def insert_and_update(
        self,
        spec: TableSpec,
        inserts_df: DataFrame,
        updates_df: DataFrame,
        columns: Sequence[str],
        guard: Conditions,
    ) -> None:
        """Upsert in one transaction: insert ``inserts_df`` and update ``columns`` in rows matching ``updates_df``.

        A concurrent writer may have claimed a row or inserted a key since Spark read the table, so the database
        rechecks ``guard`` and skips inserts whose exact key exists. Unbounded string columns are widened as needed.
        """
        upserts_df = concat_tables(
            df.select(*map(quote_identifier, spec.names), lit(is_new).alias(_IS_NEW))
            for df, is_new in ((inserts_df, True), (updates_df, False))
        )
        widened_spec, _ = self._measured(spec, upserts_df, {})
        with self._work_table(upserts_df) as staging_table:
            updates = (
                self._update_statements(widened_spec, staging_table, columns, guard)
                if columns
                else []
            )
            self.execute(
                *self._widen_statements(spec, widened_spec),
                *updates,
                self._insert_statement(widened_spec, staging_table),
            )

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as cursor:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    cursor.execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def first_row(self, query: str) -> list[Any] | None:
        """Return the query's first row, or None if it has no rows. Columns must be integers or strings."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as cursor:
            result = cursor.executeQuery(query)
            column_count = result.getMetaData().getColumnCount()
            return (
                [result.getObject(index + 1) for index in range(column_count)]
                if result.next()
                else None
            )

    def _connect(self) -> closing:
        jvm = self.spark._jvm
        if driver_class := self.properties.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        properties = jvm.java.util.Properties()
        properties.putAll(self.properties)
        return closing(jvm.java.sql.DriverManager.getConnection(self.url, properties))

    def _create_statement(self, spec: TableSpec) -> str:
        """Build the table DDL. The natural key has no constraint, as some databases ignore trailing spaces in keys."""
        definitions = (
            f"{identifier(column.name)} {self.dialect.column_type(column)}"
            + (" PRIMARY KEY" if column.name == spec.id_column else "")
            for column in spec.columns
        )
        return f"CREATE TABLE {identifier(spec.name)} ({', '.join(definitions)})"

    def _index_statements(self, spec: TableSpec) -> list[str]:
        """Build the index DDL for fast key lookups. Skip keys with LOB columns, which cannot be indexed."""
        if not spec.key or any(
            self.dialect.is_oversized(spec[name].max_length or 0) for name in spec.key
        ):
            return []
        index_name = identifier(f"key_{uuid.uuid4().hex}")
        columns = ", ".join(map(identifier, spec.key))
        return [f"CREATE INDEX {index_name} ON {identifier(spec.name)} ({columns})"]

    def _measured(
        self, spec: TableSpec, df: DataFrame, predicates: dict[str, Column]
    ) -> tuple[TableSpec, dict[str, int]]:
        """Return ``spec`` with string columns widened to fit ``df``, and the nonzero match counts per predicate."""
        string_columns = [
            column.name
            for column in spec.columns
            if isinstance(column.data_type, StringType)
        ]
        agg_exprs = {
            name: F.max(F.length(quote_identifier(name))) for name in string_columns
        } | {n: count_if(p) for n, p in predicates.items()}
        stats = (
            dict(zip(agg_exprs, df.agg(*agg_exprs.values()).first(), strict=True))
            if agg_exprs
            else {}
        )

        def widen_column(column: ColumnSpec) -> ColumnSpec:
            required_length = (
                (stats[column.name] or 0) if column.name in string_columns else 0
            )
            needs_widening = (
                self.dialect.is_oversized(required_length)
                if column.max_length is None
                else required_length > column.max_length
            )
            return (
                replace(column, max_length=required_length)
                if needs_widening
                else column
            )

        return replace(spec, columns=tuple(map(widen_column, spec.columns))), {
            n: stats[n] for n in predicates if stats[n]
        }

    def _widen_statements(
        self, spec: TableSpec, widened_spec: TableSpec
    ) -> Iterator[str]:
        """Yield SQL that migrates unbounded string columns to a larger type when they exceed the dialect's limit."""
        table = identifier(spec.name)
        temp_column = identifier(_generate_temp_table_name())
        for column in spec.columns:
            if (
                column.max_length is None
                and widened_spec[column.name].max_length is not None
            ):
                if _is_partitionable(self.read(spec.name).schema[column.name]):
                    yield f"ALTER TABLE {table} ADD COLUMN {temp_column} {self.dialect.oversized_text}"
                    yield f"UPDATE {table} SET {temp_column} = {identifier(column.name)}"
                    yield f"ALTER TABLE {table} DROP COLUMN {identifier(column.name)} RESTRICT"
                    yield f"RENAME COLUMN {table}.{temp_column} TO {identifier(column.name)}"

    def _insert_statement(self, spec: TableSpec, staging_table: str) -> str:
        key_exprs = {
            name: f"CAST({staging_table}.{identifier(name)} AS {self.dialect.column_type(spec[name])})"
            for name in spec.key
        }
        key_condition = " AND ".join(
            _build_equality_predicate(spec[name], value)
            for name, value in key_exprs.items()
        )
        exists_query = (
            f"SELECT 1 FROM {identifier(spec.name)} stored WHERE {key_condition}"
        )
        return f"{_build_insert_select(spec, staging_table)} WHERE {identifier(_IS_NEW)} AND NOT EXISTS ({exists_query})"

    @contextmanager
    def _work_table(self, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a new staging table, yield its quoted name, and drop it on exit.

        If an executor is lost after its task commits, the retried task inserts duplicates. A row
        count check detects this and restarts the load.
        """
        for _ in range(LOAD_ATTEMPTS):
            table = _generate_temp_table_name()
            try:
                if (
                    self._load(df, table)
                    == self.first_row(f"SELECT COUNT(*) FROM {identifier(table)}")[0]
                ):
                    yield identifier(table)
                    return
            finally:
                if self.exists(table):
                    self.execute(f"DROP TABLE {identifier(table)}")
        raise RuntimeError(
            f"retried tasks doubled rows in {LOAD_ATTEMPTS} loads in a row"
        )

    def _update_statements(
        self,
        spec: TableSpec,
        staging_table: str,
        columns: Sequence[str],
        guard: Conditions,
    ) -> list[str]:
        """Build SQL to merge via a table with the declared types, as some databases cannot merge from Spark's types."""
        delta_spec = TableSpec(
            _generate_temp_table_name(),
            tuple(spec[name] for name in (*spec.identity, *columns)),
        )
        merge_condition = " AND ".join(
            _build_equality_predicate(spec[name], f"delta.{identifier(name)}")
            for name in spec.identity
        )
        assignments = ", ".join(
            f"{name} = delta.{name}" for name in map(identifier, columns)
        )
        when_clause = " AND ".join(["MATCHED", *_build_guard_predicates(guard, spec)])
        return [
            self._create_statement(delta_spec),
            f"{_build_insert_select(delta_spec, staging_table)} WHERE NOT {identifier(_IS_NEW)}",
            f"MERGE INTO {identifier(spec.name)} stored USING {identifier(delta_spec.name)} delta ON {merge_condition} "
            f"WHEN {when_clause} THEN UPDATE SET {assignments}",
            f"DROP TABLE {identifier(delta_spec.name)}",
        ]

    def _load(self, df: DataFrame, table: str) -> int:
        observation = Observation()
        writer = (
            df.repartition(self.connections)
            .observe(observation, count("*").alias("rows"))
            .write
        )
        # By default, Spark reduces a decimal's scale to fit the database's maximum precision.
        decimal_definitions = [
            f"`{field.name}` {self.dialect.column_type(ColumnSpec(field.name, field.dataType))}"
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
        ]
        if decimal_definitions:
            writer = writer.option(
                "createTableColumnTypes", ", ".join(decimal_definitions)
            )
        writer.option("batchsize", 10_000).jdbc(
            self.url, identifier(table), properties=self.properties
        )
        return observation.get["rows"]

    def _ranges(self, table: str, schema: StructType) -> list[str]:
        """Build partition predicates from quantiles of the ID column, or else of the first partitionable column."""
        candidate_columns = [field.name for field in schema if _is_partitionable(field)]
        row_count = self.first_row(f"SELECT COUNT(*) FROM {identifier(table)}")[0]
        num_partitions = min(self.connections, row_count // MIN_ROWS_PER_CONNECTION)
        if num_partitions < 2 or not candidate_columns:
            return []
        column = identifier(
            ID_COLUMN if ID_COLUMN in candidate_columns else candidate_columns[0]
        )
        bounds: list[str] = []
        while len(bounds) < num_partitions - 1:
            predicate = (
                f"{column} > {bounds[-1]}" if bounds else f"{column} IS NOT NULL"
            )
            query = f"SELECT {column} FROM {identifier(table)} WHERE {predicate} ORDER BY {column}"
            bound_row = self.first_row(
                f"{query} OFFSET {row_count // num_partitions - 1} ROWS FETCH NEXT 1 ROW ONLY"
            )
            if bound_row is None:
                break
            bounds.append(sql_literal(bound_row[0]))
        return _build_range_predicates(column, bounds)


def rejected_values_table_name(table: str) -> str:
    """Return the name of the table that records numeric values rejected from ``table``."""
    return f"{table}_unstorable"


def identifier(name: str) -> str:
    """Quote ``name`` as a case-sensitive SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def sql_literal(value: int | str) -> str:
    """Format an integer or string as a SQL literal."""
    return (
        str(value) if isinstance(value, int) else "'" + value.replace("'", "''") + "'"
    )


def _generate_temp_table_name() -> str:
    """Generate a temporary table name that is unique across jobs."""
    return f"work_{uuid.uuid4().hex}"


def _build_insert_select(spec: TableSpec, source_table: str) -> str:
    """Build an ``INSERT ... SELECT`` into the table in ``spec``. ``source_table`` must already be quoted."""
    columns = ", ".join(map(identifier, spec.names))
    return f"INSERT INTO {identifier(spec.name)} ({columns}) SELECT {columns} FROM {source_table}"


def _build_equality_predicate(column: ColumnSpec, value: str) -> str:
    """Build an exact-match predicate on the ``stored`` alias. Some databases ignore trailing spaces in ``=``."""
    target_column = f"stored.{identifier(column.name)}"
    is_string = isinstance(column.data_type, StringType)
    return f"{target_column} = {value}" + (
        f" AND LENGTH({target_column}) = LENGTH({value})" if is_string else ""
    )


def _build_guard_predicates(guard: Conditions, spec: TableSpec) -> Iterator[str]:
    """Yield predicates on the ``stored`` alias for the guard's string, integer and null conditions."""
    for name, expected in guard.items():
        column, values = f"stored.{identifier(name)}", allowed_values(expected)
        if name in spec.names and all(
            isinstance(value, int | str | None) for value in values
        ):
            predicates = (
                (
                    f"{column} IS NULL"
                    if value is None
                    else _build_equality_predicate(spec[name], sql_literal(value))
                )
                for value in values
            )
            yield f"({' OR '.join(predicates) or 'FALSE'})"


def _is_partitionable(field: StructField) -> bool:
    is_sortable_text = field.metadata.get("jdbcClientType", "").lower() in (
        "text",
        "varchar",
    )
    return isinstance(field.dataType, IntegralType) or is_sortable_text


def _build_range_predicates(column: str, bounds: Sequence[str]) -> list[str]:
    if not bounds:
        return []
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}"
        for low, high in zip(bounds, bounds[1:], strict=False)
    ]
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
    ]


def _report_matching_values(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """Return one row per value matching its column's predicate: column name, value as a string, and row as JSON."""
    row_json = to_json(struct(*map(quote_identifier, df.columns)))
    match_dfs = (
        df.filter(predicates[name]).select(
            lit(name), quoted_col(name).cast("string"), row_json
        )
        for name in predicates
    )
    return concat_tables(
        match_df.toDF("column_name", "original_value", "original_row")
        for match_df in match_dfs
    )
