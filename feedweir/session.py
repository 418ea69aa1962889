"""Spark session configuration, size estimation and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

NANOSECONDS_SETTING = "spark.sql.legacy.parquet.nanosAsLong"

RECOMMENDED_SETTINGS = {
    # Fail on invalid rule expressions instead of returning null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Exports from pandas contain nanosecond timestamps, which Spark can only read as longs. Staging converts them.
    NANOSECONDS_SETTING: "true",
    # Split skewed join partitions even if it adds a shuffle, and use hash joins on small partitions to skip the sort.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Converting rows costs far more than opening files, so balance tasks by bytes rather than file count.
    "spark.sql.files.openCostInBytes": "512k",
    # Avoid a sort in partitioned writes with only a few partition values.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Fall back from whole-stage codegen on very wide tables, where the generated method is too large to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep streaming state off-heap and reuse generated code across micro-batches.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site for every column makes wide plans five times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("feedweir").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if automatic broadcasts are disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to choose a join strategy (see ``explain("cost")``) without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Concurrently run callables that submit Spark jobs and return their results in input order.

    Waits for all jobs to finish before raising the first error, if any.
    """
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
