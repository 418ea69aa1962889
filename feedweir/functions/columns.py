"""Helpers for referencing and combining columns."""

from __future__ import annotations

import operator
import string
from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, translate, trim


def quote_identifier(*parts: str) -> str:
    """Backtick-quote a column name, optionally qualified by a table alias, so dots and spaces are read literally."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quoted_col(*parts: str) -> Column:
    """Return the column with this exact name, optionally qualified by a table alias."""
    return col(quote_identifier(*parts))


def literal(value: Any) -> Column:
    """Create a literal column like ``F.lit``, but convert naive datetimes to ``timestamp_ntz``."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return lit(value.isoformat(" ")).cast("timestamp_ntz")
    return lit(value)


def all_of(predicates: Iterable[Column]) -> Column:
    """Combine ``predicates`` with AND. The result is true if there are none."""
    return reduce(operator.and_, list(predicates) or [lit(True)])


def any_of(predicates: Iterable[Column]) -> Column:
    """Combine ``predicates`` with OR. The result is false if there are none."""
    return reduce(operator.or_, list(predicates) or [lit(False)])


def null_as_false(predicate: Column) -> Column:
    """Replace null with false so that ``predicate`` can be safely negated."""
    return coalesce(predicate, lit(False))


def normalize_text(text: Column) -> Column:
    """Trim spaces and uppercase ASCII letters. Other letters are unchanged, so uppercasing preserves the length."""
    return translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)
