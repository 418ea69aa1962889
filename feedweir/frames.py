"""Helpers for moving small control tables between the Python driver and Spark."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rules, the catalog and counters are collected to build query plans. This limit prevents collecting a large table.
MAX_CONTROL_ROWS_KEY = "spark.feedweir.maxControlRows"
DEFAULT_MAX_CONTROL_ROWS = 100_000


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and can read it without a worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(df: DataFrame, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it exceeds the session's row limit."""
    max_rows = int(
        df.sparkSession.conf.get(MAX_CONTROL_ROWS_KEY, str(DEFAULT_MAX_CONTROL_ROWS))
    )
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"{description} has more than {max_rows} rows; raise {MAX_CONTROL_ROWS_KEY} if that is intended"
        )
    return rows
