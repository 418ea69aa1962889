"""Helpers for building small tables and comparing results as multisets of rows."""

from __future__ import annotations

import math
import subprocess
import sys
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame

NAN_SENTINEL = "NaN as a value that equals itself"


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence[Any]]) -> Counter:
    """Convert rows to a multiset of tuples, using a sentinel so that NaNs compare equal."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(
        tuple(
            NAN_SENTINEL if isinstance(v, float) and math.isnan(v) else v for v in row
        )
        for row in rows
    )


def assert_rows_equal(
    actual: DataFrame | pa.Table | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order."""
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    surplus = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not (
        surplus or missing
    ), f"{len(surplus)} surplus: {surplus[:3]}\n{len(missing)} missing: {missing[:3]}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring column and row order."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert {field.name: field.type for field in table.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert_rows_equal(table, expected.select(table.column_names))


def assert_numbered(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that rows match and have sequential IDs starting at 0, assigned in any order."""
    table = actual.toArrow()
    assert sorted(table["objectid"].to_pylist()) == list(range(expected.num_rows))
    assert_tables_equal(table.drop_columns("objectid"), expected)


def assert_merged(actual: DataFrame, expected: pa.Table, base_id: int) -> None:
    """Assert that rows match, with null expected IDs assigned sequential IDs above ``base_id`` in any order."""
    table = actual.toArrow()
    ids = table["objectid"].to_pylist()
    assert sorted(i for i in ids if i > base_id) == list(
        range(base_id + 1, base_id + 1 + expected["objectid"].null_count)
    )
    existing_ids = pa.array([None if i > base_id else i for i in ids], pa.int64())
    assert_tables_equal(
        table.drop_columns("objectid").append_column("objectid", existing_ids), expected
    )


def get_id_high_water_mark(table: str, data_dir: str) -> int:
    """Return the greater of a destination table's ID counter and its maximum ID."""
    statement = f"SELECT greatest(max(objectid), max(base_id)) FROM {table}, id_counters WHERE table_name = '{table}'"
    return run_sql(statement, data_dir)[0][0].as_py()


def write_parquet(path: Path, columns: dict[str, Any] | pa.Table) -> None:
    """Write a single Parquet file without Spark to simulate an upstream publisher."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def zip_folder(
    folder: Path, archive: Path, compression: int = zipfile.ZIP_DEFLATED
) -> str:
    """Zip a folder recursively, including directory entries, and return the archive path."""
    archive.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(archive, "w", compression) as zip_file:
        for path in sorted(folder.rglob("*")):
            zip_file.write(path, path.relative_to(folder))
    return str(archive)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_loaded_modules(task: Callable[[], Any]) -> set[str]:
    """Return the modules loaded after a fresh process unpickles and runs ``task``, as a worker would."""
    script = "import pickle, sys; pickle.load(sys.stdin.buffer)(); print(*sys.modules)"
    return set(
        subprocess.check_output(
            [sys.executable, "-c", script], input=cloudpickle.dumps(task)
        )
        .decode()
        .split()
    )
