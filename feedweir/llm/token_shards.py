"""Write a corpus as shards of bit-packed token ids in ``doc_id`` order, and read them back.

    <folder>/shards/<random name>.tokens    see ``shard_file``
    <folder>/manifest/                      Parquet, one row per shard

Each task attempt writes to a unique file name, and Spark commits the manifest row of only one attempt.
Orphaned files from a lost executor are therefore never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, spark_partition_id

from feedweir.llm.bit_packing import min_bit_width
from feedweir.llm.corpus import ID, TEXT, select_texts
from feedweir.llm.shard_file import BLOCK_IDS, ShardReader, ShardWriter
from feedweir.llm.tasks import Batches, map_batches, map_texts, chunk_by_size
from feedweir.llm.tokenizer import load_encoder
from feedweir.session import get_shuffle_partitions
from feedweir.sources.file_tasks import open_path
from feedweir.storage.locations import Location
from feedweir.storage.parquet import materialize, read_files

MANIFEST_SCHEMA = "file string, shard int, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint"
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
    block_ids: int = BLOCK_IDS,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the ids at the minimum bit width for the vocabulary.

    ``folder`` must be new. Returns the manifest. Texts are shuffled once, into ``shards`` range partitions
    on ``doc_id``; by default, adaptive query execution sizes the partitions.

    A null or empty text is stored as just ``end_id``, and long texts are never truncated. Duplicate rows
    are kept, and rows without an id are dropped. An empty table produces no shards.
    """
    folder = str(Location(documents.sparkSession, folder))
    width = min_bit_width(max(load_encoder(tokenizer_file).largest_id, end_id))
    texts = select_texts(documents)
    partitioned = (
        texts.repartitionByRange(shards, ID) if shards else texts.repartitionByRange(ID)
    )
    ordered = partitioned.sortWithinPartitions(ID).withColumn(
        "shard", spark_partition_id()
    )
    write_partition = partial(
        _write_shard, folder, tokenizer_file, end_id, width, block_ids
    )
    return materialize(
        map_texts(ordered, write_partition, MANIFEST_SCHEMA), f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard, with its global token offset as ``start``."""
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = coalesce(F.sum("n_tokens").over(preceding_shards), lit(0))
    return read_files(spark, [f"{folder}/manifest"]).withColumn("start", start)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's global token offset ``start``, ``n_tokens``, and ``ids`` as little-endian 32-bit integers."""
    shards = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark))
    )
    return map_batches(
        shards, partial(_read, str(Location(spark, folder))), DOCUMENTS_SCHEMA
    )


def _write_shard(
    folder: str,
    tokenizer_file: str,
    end_id: int,
    width: int,
    block_ids: int,
    batches: Iterator[pa.RecordBatch],
) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    fs, shards_dir = open_path(f"{folder}/shards")
    fs.create_dir(shards_dir)
    file_name = f"{uuid.uuid4().hex}.tokens"
    encoder = load_encoder(tokenizer_file)
    with fs.open_output_stream(f"{shards_dir}/{file_name}") as stream:
        writer = ShardWriter(stream, width, block_ids)
        for batch in chain([first_batch], batches):
            writer.add(np.asarray(batch[ID]), *encoder.encode(batch[TEXT], end_id))
        writer.finish()
    yield pa.record_batch(
        {
            "file": [file_name],
            "shard": first_batch["shard"][:1],
            "first_doc_id": writer.doc_ids[:1],
            "last_doc_id": writer.doc_ids[-1:],
            "n_documents": [len(writer.doc_ids)],
            "n_tokens": [sum(writer.lengths)],
        }
    )


def _read(folder: str, batches: Batches) -> Batches:
    fs, shards_dir = open_path(f"{folder}/shards")
    for shard in (row for batch in batches for row in batch.to_pylist()):
        with fs.open_input_file(f"{shards_dir}/{shard['file']}") as stream:
            reader = ShardReader(stream)
            for chunk in chunk_by_size(np.diff(reader.doc_starts), 4 * BLOCK_IDS):
                offsets = reader.doc_starts[chunk.start : chunk.stop + 1]
                tokens_per_doc = np.split(
                    reader.ids(offsets[0], offsets[-1]), offsets[1:-1] - offsets[0]
                )
                yield pa.record_batch(
                    {
                        ID: reader.doc_ids[chunk],
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": [token_ids.tobytes() for token_ids in tokens_per_doc],
                    }
                )
