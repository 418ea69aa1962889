"""Shared helpers for document operators: column names, deterministic random numbers and filtering by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from feedweir.functions.columns import quote_identifier
from feedweir.llm.stored import store

ID, TEXT = "doc_id", "text"

_MANTISSA_BITS = 52


def select_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping null ids and replacing null text with an empty string."""
    text = coalesce(TEXT, lit("")).alias(TEXT)
    return documents.filter(isnotnull(ID)).select(
        col(ID).cast("bigint").alias(ID), text, *extra_cols
    )


def uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Hash the arguments to a uniform value in the open interval (0, 1) that is deterministic across task retries."""
    bits = shiftrightunsigned(
        xxhash64(lit(f"{salt} {seed}"), *keys), 64 - _MANTISSA_BITS
    )
    return (bits + 0.5) / 2.0**_MANTISSA_BITS


def filter_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids``. Text is not shuffled as long as the ids can be broadcast."""
    return _join_ids(documents, ids, "left_semi")


def exclude_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``ids``."""
    return _join_ids(documents, ids, "left_anti")


def as_struct(documents: DataFrame) -> Column:
    """Wrap all columns in a struct so they can pass through an operator without name collisions."""
    return struct(*map(quote_identifier, documents.columns)).alias("row")


def _join_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return documents.join(store(ids.select(ID)).side(), ID, how).select(
        *map(quote_identifier, documents.columns)
    )
