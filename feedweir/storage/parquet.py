"""Parquet read and write helpers, with stable row positions (file URI and row index)."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import StructType

from feedweir.frames import create_local_df
from feedweir.storage.locations import escape_glob, scratch_path

FILE, ROW = "_file", "_row"

# Spark splits files only at row group boundaries. With just a byte limit, a row group for a heavily
# repeated key can hold millions of rows, so a skewed write task would cause an equally skewed read.
_WRITE_OPTIONS = {"parquet.block.row.count.limit": 131_072}

COMPRESSION_CODEC_CONF = "spark.sql.parquet.compression.codec"

# Characters that Spark percent-encodes in file URIs, in addition to whitespace and control characters.
_URI_ESCAPED_CHARS = '"#%<>?[\\]^`{|}'


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | None = None,
    *,
    positions: bool = False,
) -> DataFrame:
    """Read the given Parquet files and folders without glob expansion or partition discovery.

    With ``positions``, add columns for the file URI and the row's index within that file. Unlike a
    partition ID, this pair is stable however the scan is split or retried.
    """
    if not paths:
        empty_df = create_local_df(spark, [], schema)
        return (
            empty_df.withColumns({FILE: lit(""), ROW: lit(0).cast("bigint")})
            if positions
            else empty_df
        )
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.option("recursiveFileLookup", True).parquet(*map(escape_glob, paths))
    if positions:
        return df.selectExpr(
            "*", f"_metadata.file_path AS {FILE}", f"_metadata.row_index AS {ROW}"
        )
    return df


def write_files(rows: DataFrame, folder: str, *, dense: bool = False) -> int:
    """Write rows to a new folder and return the row count observed during the write."""
    return write_observed(rows, folder, {"rows": F.count("*")}, dense=dense)["rows"]


def write_observed(
    rows: DataFrame,
    folder: str,
    metrics: dict[str, Column],
    split_by: str | None = None,
    *,
    dense: bool = False,
) -> dict:
    """Write rows to a new folder and compute aggregate metrics in the same pass.

    Set ``dense`` for large, long-lived tables to compress with zstd, unless the session configures a codec.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    codec = (
        rows.sparkSession.conf.get(COMPRESSION_CODEC_CONF, "zstd") if dense else None
    )
    observed_df.write.options(**_WRITE_OPTIONS).parquet(
        folder, partitionBy=split_by, compression=codec
    )
    return observation.get


@dataclass(frozen=True)
class PartitionedFiles:
    """Write-once Parquet output partitioned by a label column. The label is not stored in the data files."""

    spark: SparkSession
    folder: str
    label_column: str
    schema: StructType
    counts: dict[str, int]

    def paths(self, *labels: str) -> list[str]:
        return [
            f"{self.folder}/{self.label_column}={label}"
            for label in labels
            if self.counts[label]
        ]

    def count(self, *labels: str) -> int:
        return sum(self.counts[label] for label in labels)

    def read(self, *labels: str) -> DataFrame:
        return read_files(self.spark, self.paths(*labels), self.schema)


def write_partitioned(
    rows: DataFrame,
    folder: str,
    label_column: str,
    labels: Sequence[str],
    *,
    dense: bool = False,
) -> PartitionedFiles:
    """Write rows partitioned by a column with a few path-safe ``labels``, in one pass and without a shuffle."""
    metrics = {label: count_if(col(label_column) == label) for label in labels}
    counts = write_observed(rows, folder, metrics, split_by=label_column, dense=dense)
    schema = StructType([field for field in rows.schema if field.name != label_column])
    return PartitionedFiles(rows.sparkSession, folder, label_column, schema, counts)


def materialize(
    rows: DataFrame, folder: str | None = None, *, positions: bool = False
) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing to shared storage, which survives executor loss."""
    folder = folder or scratch_path(rows.sparkSession, "rows")
    rows.write.options(**_WRITE_OPTIONS).parquet(folder)
    return read_files(rows.sparkSession, [folder], rows.schema, positions=positions)


def get_input_files(rows: DataFrame) -> list[str]:
    """Return the sorted, qualified paths of the DataFrame's input files."""
    return sorted(map(uri_to_path, rows.inputFiles()))


def path_to_uri(path: str) -> str:
    """Encode a qualified path to match the URIs in the ``FILE`` column."""
    return "".join(
        (
            quote(char)
            if char in _URI_ESCAPED_CHARS
            or unicodedata.category(char) in ("Cc", "Zs", "Zl", "Zp")
            else char
        )
        for char in path
    )


def uri_to_path(uri: str) -> str:
    """Decode a URI from the ``FILE`` column or ``inputFiles`` into a qualified path."""
    return unquote(re.sub(r"^(\w+):///", r"\1:/", uri))
