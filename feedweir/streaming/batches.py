"""Write streams to warehouse tables with exactly-once semantics.

On restart, Spark replays the unfinished micro-batch. Each append therefore commits the batch ID
atomically with the batch's rows, and skips any batch that the table has already committed.
Merges and overwrites are idempotent, so they do not need to track batch IDs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedweir.storage.locations import scratch_folder
from feedweir.storage.parquet import FILE, ROW, read_files
from feedweir.storage.warehouse import Warehouse

# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_INDEX_MASK = (1 << 33) - 1


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read Parquet files recursively from ``folder`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, with a shared ``scratch`` folder that exists only while the batch is being processed."""

    warehouse: Warehouse
    rows: DataFrame
    stream_id: str
    number: int
    scratch: str

    @property
    def mark(self) -> dict[str, int]:
        """The table property that records the batch ID, to be committed with the batch's rows."""
        return {self.stream_id: self.number}

    def is_in(self, table: str) -> bool:
        return (
            self.warehouse.version(table).properties.get(self.stream_id, -1)
            >= self.number
        )

    def append_to(self, table: str, df: DataFrame) -> None:
        """Append rows derived from this batch, unless the batch is already committed to the table."""
        if not self.is_in(table):
            self.warehouse.append(table, df, self.mark)

    def positioned(self) -> DataFrame:
        """Return the rows with position columns. A batch's partitions are fixed, so their IDs can replace file URIs."""
        row_index = monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
        return self.rows.withColumns(
            {FILE: spark_partition_id().cast("string"), ROW: row_index}
        )

    def stored(self) -> DataFrame:
        """Materialize the batch as Parquet, so that it has size statistics and can be reused across joins.

        A stateful stream must call this even for a skipped batch, so that its state is updated.
        """
        folder = f"{self.scratch}/batch"
        self.rows.write.parquet(folder)
        return read_files(self.warehouse.spark, [folder], self.rows.schema)


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[MicroBatch], object],
    *,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume the stream ``name``. Trigger every ``interval``, or if unset, process available data and stop."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_folder(warehouse.spark, "batch") as scratch:
            handler(
                MicroBatch(
                    warehouse, batch_df, f"stream {name} {query_id}", batch_id, scratch
                )
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
