"""Helpers for running NumPy code inside Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, wraps
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from feedweir.llm.corpus import TEXT
from feedweir.storage.locations import Location, scratch_path

Batches = Iterable[pa.RecordBatch]
Result = TypeVar("Result")

# Bytes of text a task processes at once. Word-level processing needs about 20 times the text size in memory.
SLICE_BYTES = 1 << 20

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE = Path(__file__).resolve().parents[1]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, even on executors where this package is not installed."""
    ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _iter_and_release_memory(func(batches)), schema
    )


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Like ``map_batches``, but limit each batch to ``SLICE_BYTES`` of ``text`` plus at most one more document."""
    return map_batches(df, lambda batches: func(_slice_batches(batches)), schema)


def limit_arrow_batch_size(operator: Callable[..., Result]) -> Callable[..., Result]:
    """Cap Arrow batches at ``SLICE_BYTES`` while an operator on ``documents`` runs, unless the session sets a limit.

    By default a batch can reach 64 MB, and every core holds copies of it off-heap and in its Python worker.
    The batch size does not affect results, and the session config is restored afterwards.
    """

    @wraps(operator)
    def wrapper(documents: DataFrame, *args: Any, **kwargs: Any) -> Result:
        conf = documents.sparkSession.conf
        if conf.get(MAX_BATCH_BYTES_KEY, None) is not None:
            return operator(documents, *args, **kwargs)
        conf.set(MAX_BATCH_BYTES_KEY, str(SLICE_BYTES))
        try:
            return operator(documents, *args, **kwargs)
        finally:
            conf.unset(MAX_BATCH_BYTES_KEY)

    return wrapper


def ship_package(spark: SparkSession) -> None:
    """Ship this package's source to the executors, once per application.

    If there is no source directory, the package is assumed to be on the executors already.
    """
    shipped = _get_shipped_packages(spark.sparkContext)
    if shipped or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(str(path.relative_to(_PACKAGE.parent)), path.read_bytes())
    location = Location(spark, f"{scratch_path(spark, _PACKAGE.name)}.zip")
    location.create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(location.uri)
    shipped.append(location.uri)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive chunks, each exceeding ``limit`` by at most its last item."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given sizes without copying."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), pa.array(values)
    )


def flat_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return np.asarray(pc.list_flatten(lists))


@lru_cache(maxsize=1)
def _get_shipped_packages(context: SparkContext) -> list[str]:
    return []


def _iter_and_release_memory(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield ``batches``, then release unused memory, since workers are reused across tasks.

    Arrow is switched to the system allocator so that it shares NumPy's heap.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    yield from batches
    pa.system_memory_pool().release_unused()


def _slice_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_by_size(
            np.asarray(pc.binary_length(batch[TEXT])), SLICE_BYTES
        ):
            yield batch[chunk]
