"""Convert rows to the destination schema and validate them against its constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import StringType

from feedweir.catalog import TableSpec
from feedweir.functions.columns import (
    any_of,
    null_as_false,
    quoted_col,
    quote_identifier,
)
from feedweir.functions.conversion import parse_constant, convert, typed_null
from feedweir.operators.duplicates import (
    count_duplicate_keys,
    find_duplicate_rows,
    drop_null_keys,
)
from feedweir.operators.union import concat_tables

REASON_COLUMN = "quarantine_reason"
VERDICT_COLUMN = "row_verdict"

# REFUSED marks a row whose values have the right types but violate a constraint.
ACCEPTED = "accepted"
REFUSED = "refused"
UNCONVERTIBLE = "unconvertible"
VERDICTS = (ACCEPTED, REFUSED, UNCONVERTIBLE)

NULL_KEY = "null_key"
TOO_LONG = "too_long"
BAD_CAST = "bad_cast"
OUT_OF_RANGE = "out_of_range"
REPEATED_KEY = "repeated_key"
REPEATED_ID = "repeated_id"
VIOLATION_SUMMARY_SCHEMA = (
    "violation string, column_name string, row_count bigint, example string"
)


@dataclass(frozen=True)
class ColumnCheck:
    """A validation check on one column. ``shown`` preserves the original value for error reporting."""

    violation: str
    column: str
    failed: Column
    shown: Column | None = None

    def message(self) -> Column:
        """Return an error message if the check fails, otherwise null."""
        label = f"{self.violation}: {self.column}"
        return when(
            self.failed,
            label if self.shown is None else concat_ws(" = ", lit(label), self.shown),
        )


def convert_columns(
    df: DataFrame,
    spec: TableSpec,
    defaults: Mapping[str, str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Select the columns shared with ``spec``, cast to its types, and pass through the ``carry`` columns.

    ``defaults`` replace nulls only. A row with a value that fails to cast gets a ``quarantine_reason``.
    """
    conversions, checks = _build_conversions(df, spec, defaults or {})
    reason = nullif(concat_ws("; ", *(check.message() for check in checks)), lit(""))
    shared_columns = [name for name in spec.names if name in df.columns]
    return df.withColumns({**conversions, REASON_COLUMN: reason}).selectExpr(
        *map(quote_identifier, [*shared_columns, *carry, REASON_COLUMN])
    )


def filter_convertible_rows(converted_df: DataFrame) -> DataFrame:
    """Return the rows from ``convert_columns`` that have no cast failures."""
    return converted_df.filter(isnull(REASON_COLUMN)).drop(REASON_COLUMN)


def validate_rows(converted_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``row_verdict`` to the output of ``convert_columns`` and append violations to ``quarantine_reason``."""
    checks = _build_constraint_checks(converted_df, spec)
    verdict = (
        when(isnotnull(REASON_COLUMN), UNCONVERTIBLE)
        .when(any_of(check.failed for check in checks), REFUSED)
        .otherwise(ACCEPTED)
    )
    # A failed cast produces null, which should not be reported as a second violation.
    messages = (
        when(
            ~null_as_false(col(REASON_COLUMN).contains(f"{BAD_CAST}: {c.column} = ")),
            c.message(),
        )
        for c in checks
    )
    reason = when(
        col(VERDICT_COLUMN) != ACCEPTED, concat_ws("; ", REASON_COLUMN, *messages)
    )
    return converted_df.withColumn(VERDICT_COLUMN, verdict).withColumn(
        REASON_COLUMN, reason
    )


def split_valid_invalid(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Convert columns to ``spec`` by name and return the valid rows, then the invalid rows with their reasons."""
    validated_df = validate_rows(convert_columns(df, spec), spec)
    is_accepted = col(VERDICT_COLUMN) == ACCEPTED
    return validated_df.filter(is_accepted).drop(
        VERDICT_COLUMN, REASON_COLUMN
    ), validated_df.filter(~is_accepted).drop(VERDICT_COLUMN)


def with_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select exactly the columns of ``spec``, filling missing columns with their default or null."""
    missing_columns = (
        column for column in spec.columns if column.name not in df.columns
    )
    filled_df = df.withColumns(
        {
            column.name: parse_constant(column.default, column.data_type)
            for column in missing_columns
        }
    )
    return filled_df.select(*map(quote_identifier, spec.names))


def find_constraint_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per violation in each input row, along with that row's key.

    Checks for null keys, over-length strings, out-of-range values, cast failures, duplicate keys and,
    if the surrogate ID column is present, duplicate IDs.
    """
    df = df.withColumns(
        {
            name: typed_null(spec[name].data_type)
            for name in spec.key
            if name not in df.columns
        }
    )
    key_columns = [quoted_col(name) for name in spec.key]
    _, cast_checks = _build_conversions(df, spec, {})
    checks = [*_build_constraint_checks(df, spec), *cast_checks]
    violations = array(
        *(
            when(check.failed, _violation_struct(check.violation, check.column))
            for check in checks
        )
    )
    invalid_df = df.filter(any_of(check.failed for check in checks))
    violation_dfs = [invalid_df.select(*key_columns, inline(array_compact(violations)))]
    for violation, columns in _get_unique_constraints(df, spec).items():
        duplicates_df = find_duplicate_rows(
            drop_null_keys(df, columns), columns, "_copies"
        )
        violation_dfs.append(
            duplicates_df.select(*key_columns, lit(violation).alias("violation"))
        )
    return concat_tables(violation_dfs)


def count_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row of counts by violation type, using up to three aggregations instead of listing violations."""
    checks = [*_build_constraint_checks(df, spec), *_build_conversions(df, spec, {})[1]]
    violation_types = (NULL_KEY, REPEATED_KEY, REPEATED_ID, TOO_LONG, BAD_CAST)
    count_exprs = {
        kind: [count_if(check.failed) for check in checks if check.violation == kind]
        for kind in violation_types
    }
    count_dfs = [
        df.agg(
            *(
                sum(exprs, lit(0).cast("bigint")).alias(kind)
                for kind, exprs in count_exprs.items()
            )
        )
    ]
    for violation, columns in _get_unique_constraints(df, spec).items():
        count_dfs.append(
            count_duplicate_keys(
                drop_null_keys(df, columns), columns, violation
            ).select(violation)
        )
    return concat_tables(count_dfs).agg(
        *(F.sum(kind).alias(kind) for kind in violation_types)
    )


def summarize_violations(
    df: DataFrame, spec: TableSpec, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Count the rows that would be quarantined, grouped by ``violation`` and column.

    ``example`` is the minimum value that failed to cast. A row is counted once for each of its violations.
    """
    conversions, cast_checks = _build_conversions(df, spec, defaults or {})
    converted_df = df.withColumns(
        {**conversions, "_faults": _collect_violations(cast_checks)}
    )
    constraint_violations = _collect_violations(
        _build_constraint_checks(converted_df, spec)
    )
    additional_violations = F.filter(
        constraint_violations,
        lambda violation: ~array_contains(
            col("_faults.column_name"), violation["column_name"]
        ),
    )
    grouped_violations = converted_df.select(
        inline(concat("_faults", additional_violations))
    ).groupBy("violation", "column_name")
    return grouped_violations.agg(
        count("*").alias("row_count"), F.min("example").alias("example")
    )


def _collect_violations(checks: Sequence[ColumnCheck]) -> Column:
    violation_structs = (
        when(
            check.failed,
            _violation_struct(check.violation, check.column).withField(
                "example", lit(check.shown)
            ),
        )
        for check in checks
    )
    violations = array(*violation_structs).cast(
        "array<struct<violation: string, column_name: string, example: string>>"
    )
    return array_compact(violations)


def _get_unique_constraints(df: DataFrame, spec: TableSpec) -> dict[str, list[str]]:
    return {REPEATED_KEY: spec.key} | (
        {REPEATED_ID: [spec.id_column]} if spec.id_column in df.columns else {}
    )


def _violation_struct(violation: str, column: str) -> Column:
    return struct(lit(violation).alias("violation"), lit(column).alias("column_name"))


def _build_conversions(
    df: DataFrame, spec: TableSpec, defaults: Mapping[str, str]
) -> tuple[dict, list[ColumnCheck]]:
    """Return expressions, by name, for shared columns that need a cast or default, along with their cast checks."""
    conversions, checks = {}, []
    for column in spec.columns:
        if column.name not in df.columns:
            continue
        source_type = df.schema[column.name].dataType
        default = defaults.get(column.name)
        if source_type == column.data_type and default is None:
            continue
        raw_value = quoted_col(column.name)
        value = convert(raw_value, source_type, column.data_type)
        if default is not None:
            value = when(
                isnull(raw_value), parse_constant(default, column.data_type)
            ).otherwise(value)
        conversions[column.name] = value
        if not isinstance(column.data_type, StringType):
            cast_failed = (
                isnull(value)
                if default is not None
                else isnotnull(raw_value) & isnull(value)
            )
            checks.append(
                ColumnCheck(
                    BAD_CAST,
                    column.name,
                    cast_failed,
                    convert(raw_value, source_type, StringType()),
                )
            )
    return conversions, checks


def _build_constraint_checks(df: DataFrame, spec: TableSpec) -> list[ColumnCheck]:
    checks = [
        ColumnCheck(NULL_KEY, name, isnull(quote_identifier(name)))
        for name in spec.key
        if name in df.columns
    ]
    for column in spec.columns:
        if (
            column.name in df.columns
            and column.max_length is not None
            and isinstance(column.data_type, StringType)
        ):
            text = convert(
                quoted_col(column.name),
                df.schema[column.name].dataType,
                column.data_type,
            )
            checks.append(
                ColumnCheck(TOO_LONG, column.name, length(text) > column.max_length)
            )
        if column.name in df.columns and column.magnitude_limit is not None:
            checks.append(
                ColumnCheck(
                    OUT_OF_RANGE,
                    column.name,
                    F.abs(quoted_col(column.name)) >= column.magnitude_limit,
                )
            )
    return checks
