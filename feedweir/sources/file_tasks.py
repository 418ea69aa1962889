"""File I/O that Spark has no built-in reader for: zip directories, zip members and Parquet footers.

These functions run in executor tasks, once per archive or file, and never decode row data.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
import shutil
import sys
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from posixpath import basename
from typing import BinaryIO

import pyarrow as pa
import pyarrow.json as pj
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

# Serialise this module with the task closure so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_SCHEMA = pa.schema(
    {
        "archive": "string",
        "export_folder": "string",
        "member": "string",
        "member_index": "int64",
        "size": "int64",
    }
)
FOOTER_SCHEMA = pa.schema(
    {
        "export_folder": "string",
        "path": "string",
        "row_count": "int64",
        "layout": "string",
        "nanosecond_columns": pa.list_(pa.string()),
    }
)

Batches = Iterable[pa.RecordBatch]

_COPY_BUFFER_BYTES = 4 << 20
_SMALL_ARCHIVE_BYTES = 128 << 10


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow filesystem and the path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), uri_path
    filesystem, bucket = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return filesystem, bucket.rstrip("/") + uri_path


def list_tree(root: str, recursive: bool = True) -> list[fs.FileInfo]:
    """List the files and folders under ``root``, recursively by default, with paths relative to it."""
    filesystem, base_path = open_path(root)
    return [
        fs.FileInfo(
            entry.path[len(base_path) :].lstrip("/"), entry.type, size=entry.size
        )
        for entry in filesystem.get_file_info(
            fs.FileSelector(base_path, recursive=recursive)
        )
    ]


def is_data_file(relative_path: str) -> bool:
    """Return whether an export path is a file inside a folder, excluding hidden paths and markers like ``_SUCCESS``."""
    *folders, name = relative_path.split("/")
    is_marker = (
        name.startswith(".")
        or name.startswith("_")
        and not name.lower().endswith(".parquet")
    )
    return (
        bool(folders and name)
        and not is_marker
        and not any(folder.startswith(("_", ".")) for folder in folders[1:])
    )


def list_members(archives: Batches) -> Iterator[pa.RecordBatch]:
    """List the data files in each ``archive`` using only its central directory."""
    for row in _rows(archives):
        with _open_archive(row["archive"]) as archive:
            members = [
                (
                    row["archive"],
                    member.filename.split("/")[0],
                    member.filename,
                    index,
                    member.file_size,
                )
                for index, member in enumerate(archive.infolist())
                if is_data_file(member.filename)
            ]
        yield from to_batches(members, MEMBER_SCHEMA)


def unpack_members(members: Batches, scratch: str) -> Iterator[pa.RecordBatch]:
    """Extract members to a subfolder of ``scratch`` unique to this task attempt, and yield their footer metadata."""
    folder = f"{scratch}/{uuid.uuid4().hex}"
    for archive_path, rows in groupby(_rows(members), itemgetter("archive")):
        footers = []
        with _open_archive(archive_path) as archive:
            for row in rows:
                with archive.open(archive.infolist()[row["member_index"]]) as member:
                    footers.append(
                        _read_file_metadata(
                            row["export_folder"],
                            _copy_to_folder(member, folder),
                            row["member"],
                        )
                    )
        yield from to_batches(footers, FOOTER_SCHEMA)


def read_footers(
    files: Batches, scratch: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Read the Parquet footer metadata of the file at each ``path``.

    Spark skips files whose names start with an underscore and cannot open those containing a colon.
    If ``scratch`` is set, such files are copied there and the metadata refers to the copies.
    """
    footers = []
    for row in _rows(files):
        path, name = row["path"], basename(row["path"])
        if scratch and (name.startswith("_") or ":" in name):
            with _open_file(path) as source:
                path = _copy_to_folder(source, scratch)
        footers.append(_read_file_metadata(row["export_folder"], path, row["path"]))
    yield from to_batches(footers, FOOTER_SCHEMA)


def to_batches(rows: list[tuple], schema: pa.Schema) -> list[pa.RecordBatch]:
    """Convert a small result to Arrow batches via JSON, as converting Python values imports pandas in every worker."""
    if not rows:
        return []
    jsonl = "\n".join(
        json.dumps(dict(zip(schema.names, row, strict=True))) for row in rows
    ).encode()
    read_options = pj.ReadOptions(use_threads=False, block_size=len(jsonl))
    return pj.read_json(
        pa.BufferReader(jsonl), read_options, pj.ParseOptions(explicit_schema=schema)
    ).to_batches()


def _open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = open_path(path)
    return filesystem.open_input_file(fs_path)


def _copy_to_folder(source: BinaryIO, folder: str) -> str:
    """Stream a file into ``folder`` and return its new path. A random file name prevents path traversal."""
    filesystem, fs_path = open_path(folder)
    filesystem.create_dir(fs_path)
    name = f"{uuid.uuid4().hex}.parquet"
    with filesystem.open_output_stream(f"{fs_path}/{name}") as destination:
        shutil.copyfileobj(source, destination, _COPY_BUFFER_BYTES)
    return f"{folder}/{name}"


@contextmanager
def _open_archive(path: str) -> Iterator[zipfile.ZipFile]:
    """Open a zip archive. Buffer small ones in memory: ``zipfile`` seeks before their start, which Arrow rejects."""
    with _open_file(path) as stream:
        with zipfile.ZipFile(
            io.BytesIO(stream.read())
            if stream.size() < _SMALL_ARCHIVE_BYTES
            else stream
        ) as archive:
            yield archive


def _read_file_metadata(export_folder: str, path: str, display_name: str) -> tuple:
    """Read a Parquet footer into a ``FOOTER_SCHEMA`` row. The ``layout`` field is a hash of the file's schema."""
    filesystem, fs_path = open_path(path)
    try:
        footer = pq.read_metadata(fs_path, filesystem=filesystem)
    except pa.ArrowInvalid as error:
        raise ValueError(f"{display_name} is not a Parquet file") from error
    columns = [
        (column.path, column.physical_type, str(column.logical_type))
        for column in footer.schema
    ]
    schema_hash = hashlib.sha256(repr(columns).encode()).hexdigest()[:32]
    nanosecond_columns = [
        name
        for name, _, dtype in columns
        if dtype.startswith("Timestamp") and "nanoseconds" in dtype
    ]
    return export_folder, path, footer.num_rows, schema_hash, nanosecond_columns


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
