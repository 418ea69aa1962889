"""Materialize intermediate results to shared storage, so they survive executor loss and have a known size."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from feedweir.operators.joins import HASHED_ROW_BYTES, hint_join_by_size
from feedweir.storage.locations import scratch_path
from feedweir.storage.parquet import read_files, write_observed

MAX_BROADCAST_BYTES = 64 << 20


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    bytes_in_memory: int
    metrics: dict[str, Any]

    def side(self) -> DataFrame:
        """Return the rows with a join hint: broadcast if small, otherwise shuffle so that skewed keys can be split."""
        return hint_join_by_size(self.rows, self.bytes_in_memory, MAX_BROADCAST_BYTES)


def store(
    df: DataFrame,
    folder: str | None = None,
    payload: Column | None = None,
    **metrics: Column,
) -> MaterializedFrame:
    """Write ``df`` to a new folder. ``payload`` is the size in bytes of each row's strings and arrays, if any."""
    folder = folder or scratch_path(df.sparkSession, "corpus")
    size_metrics = {
        "_count": F.count("*"),
        "_payload": F.sum(lit(0) if payload is None else payload),
    }
    observed = dict(write_observed(df, folder, {**size_metrics, **metrics}))
    count = observed.pop("_count")
    payload_bytes = observed.pop("_payload") or 0
    bytes_in_memory = count * (HASHED_ROW_BYTES + 8 * len(df.columns)) + payload_bytes
    return MaterializedFrame(
        read_files(df.sparkSession, [folder], df.schema),
        count,
        bytes_in_memory,
        observed,
    )
