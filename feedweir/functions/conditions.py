"""Declarative conditions for row filters and merge guards."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from feedweir.functions.columns import all_of, literal

Conditions = Mapping[str, Any]


def matches(conditions: Conditions | None) -> Column:
    """Build a predicate for rows that satisfy all ``conditions``. With no conditions, every row matches.

    Each key is a column name, optionally qualified by its table. Each value is a scalar to test for equality,
    a collection of allowed values (an empty one matches nothing), or ``None`` for ``IS NULL``. Conditions
    may also be nested under a table name, since that is how TOML parses dotted keys.
    """
    if conditions is not None and not isinstance(conditions, Mapping):
        raise TypeError(
            f"conditions must map columns to values, got {type(conditions).__name__}"
        )
    return all_of(
        _build_predicate(name, expected)
        for name, expected in (conditions or {}).items()
    )


def allowed_values(expected: Any) -> list[Any]:
    """Normalize a condition's scalar or collection to a list of allowed values."""
    return (
        list(expected)
        if isinstance(expected, list | tuple | set | frozenset)
        else [expected]
    )


def _build_predicate(name: str, expected: Any) -> Column:
    if isinstance(expected, Mapping):
        return matches(
            {f"{name}.{nested_key}": value for nested_key, value in expected.items()}
        )
    column = col(name)
    allowed = allowed_values(expected)
    values = [literal(value) for value in allowed if value is not None]
    is_allowed = column.isin(values) if values else lit(False)
    return is_allowed | column.isNull() if None in allowed else is_allowed
