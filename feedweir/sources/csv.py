"""CSV I/O in a database bulk-load dialect: doubled quotes, literal backslashes and empty fields for nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedweir.operators.staging import blank_to_null
from feedweir.storage.locations import escape_glob

_DIALECT = {"encoding": "UTF-8", "quote": '"', "escape": '"'}
_WRITE_OPTIONS = {
    "lineSep": "\n",
    # Force quoting of a first field that starts with U+FEFF, which readers would otherwise strip as a byte order mark.
    "comment": "\ufeff",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
_READ_OPTIONS = {"multiLine": True, "mode": "FAILFAST", "enforceSchema": False}


def write_csv(df: DataFrame, output_dir: str, *, header: bool = False) -> None:
    """Write a DataFrame to a new directory, one CSV file per task. Empty strings and NaN are written as null."""
    blank_to_null(df).write.options(**_DIALECT, **_WRITE_OPTIONS, header=header).csv(
        output_dir
    )


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    *,
    header: bool = False,
    line_end: str = "\n",
) -> DataFrame:
    """Read CSV files with an explicit schema. A malformed record or mismatched header fails the job.

    Quoted fields may contain line breaks, so ``line_end`` cannot be inferred from a file's first line break
    and files are not splittable. Each file is read by a single task, so deliver large loads as many files.
    """
    reader = spark.read.schema(schema).options(
        **_DIALECT, **_READ_OPTIONS, header=header, lineSep=line_end
    )
    return reader.csv([escape_glob(path) for path in paths])
