"""Access folders and small text files on shared cluster storage using Spark's Hadoop configuration."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

from feedweir.session import is_local

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


class Location:
    """A path on any filesystem accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The qualified path with special characters percent-encoded."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(self._path)]
            if self.exists()
            else []
        )

    def last_matching(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob, without fetching the others from the JVM."""
        sorted_matches = self._files.globStatus(
            Location(self._spark, f"{escape_glob(str(self))}/{pattern}")._path
        )
        return sorted_matches[-1].getPath().getName() if sorted_matches else None

    def last_number(self, suffix: str) -> int:
        """Return the highest sequence number among this folder's files named like ``00000001<suffix>``, or 0."""
        name = self.last_matching(f"[0-9]*{suffix}")
        return int(name.removesuffix(suffix)) if name else 0

    def total_bytes(self) -> int:
        """Return the total size of all files at or below this path."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a file atomically. If concurrent writers race to create it, exactly one succeeds.

        This holds on local and NFS storage, where the file is committed with a hard link, and on filesystems
        such as HDFS, whose rename is atomic and never overwrites. It does not hold where rename is a copy, as on S3.
        """
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content)
        try:
            if not self._claim(temp_path):
                raise FileExistsError(f"{self} was created by another writer")
        finally:
            self._files.delete(temp_path, False)

    def _claim(self, temp_path: Any) -> bool:
        resolved_uri = self._files.resolvePath(temp_path).toUri()
        if resolved_uri.getScheme() != "file":
            return not self.exists() and self._files.rename(temp_path, self._path)
        try:
            os.link(
                resolved_uri.getPath(),
                os.path.join(
                    os.path.dirname(resolved_uri.getPath()), self._path.getName()
                ),
            )
        except FileExistsError:
            return False
        return True


class ManagedFolders:
    """Tracks uniquely named folders and restricts deletion to those folders and their contents."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: set[str] = set()

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self._folders))

    def new(self, parent: str) -> str:
        """Register and return a unique folder path under ``parent``."""
        folder = f"{parent}/{uuid.uuid4().hex}"
        self._folders.add(folder)
        return folder

    def remove(self, path: str) -> bool:
        """Delete a managed folder or a path inside one, and return whether it existed."""
        parts = path.split("/")
        if ".." in parts or self._folders.isdisjoint(
            "/".join(parts[: end + 1]) for end in range(len(parts))
        ):
            raise PermissionError(f"{path} was not made by this job")
        location = Location(self._spark, path)
        deleted = location._files.delete(location._path, True)
        self._folders.discard(path)
        return deleted


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a temporary folder path on shared storage and delete the folder on exit."""
    folder = Location(spark, scratch_path(spark, prefix))
    try:
        yield str(folder)
    finally:
        folder._files.delete(folder._path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedweir-"))
    return sc.getCheckpointDir()
