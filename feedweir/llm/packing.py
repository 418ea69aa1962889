"""Pack tokenized documents into as few training sequences as possible, splitting only oversized documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from feedweir.llm.best_fit import RESIDUAL_NORM, FIT_RULES, assign_bins
from feedweir.llm.bit_packing import pack, packed_size, unpack, min_bit_width
from feedweir.llm.corpus import ID, TEXT, select_texts
from feedweir.llm.tasks import (
    Batches,
    limit_arrow_batch_size,
    list_array,
    map_batches,
    map_texts,
    sizes_to_offsets,
    chunk_by_size,
)
from feedweir.llm.tokenizer import load_encoder
from feedweir.operators.ids import assign_ids_by_position
from feedweir.storage.locations import scratch_path
from feedweir.storage.parquet import FILE, ROW, read_files, write_partitioned

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACED_PIECES_SCHEMA = f"{_PIECES_SCHEMA}, offset bigint"
_SEQUENCES_SCHEMA = f"sequence_id bigint, parts array<struct<{_PLACED_PIECES_SCHEMA}>>"

_WHOLE, _SHORT = "whole", "short"
_GROUP_BITS = 24
_UNPACK_BATCH_IDS = 1 << 20


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits on tokens, documents and attention cost.

    Attention does not cross document boundaries, so a sequence's cost is the sum of its squared piece lengths.
    ``attention`` defaults to the cost of one full-length piece; a lower limit also reduces the maximum piece length.
    """

    tokens: int = 1024
    documents: int = 256
    attention: int | None = None

    def __post_init__(self) -> None:
        if min(self.limits) < 1:
            raise ValueError("a sequence must have room for one token")

    @property
    def limits(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, int(self.limits[2] ** 0.5))


@dataclass(frozen=True)
class Packing:
    """Packing result: one row per sequence, with its ordered pieces in ``parts``. Neither view adds a shuffle."""

    rows: DataFrame

    def pieces(self) -> DataFrame:
        """Return each piece's index and ``start`` in its document, ``length``, ``sequence_id`` and sequence ``offset``.

        ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
        """
        pieces_df = self.rows.select("sequence_id", inline("parts"))
        return pieces_df.select(
            ID, "piece", "start", "length", "ids", "sequence_id", "offset"
        )

    def sequences(self) -> DataFrame:
        """Return each sequence's token ``ids``, plus its pieces' ``doc_ids`` and ``lengths`` for the attention mask."""
        return self.rows.select(
            "sequence_id",
            col(f"parts.{ID}").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )


@limit_arrow_batch_size
def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: Capacity = Capacity(),
    rule: str = RESIDUAL_NORM,
    weights: Sequence[float] | None = None,
    group_pieces: int = 8192,
) -> Packing:
    """Tokenize each text in full, append ``end_id``, and build sequences using best-fit vector bin packing.

    Oversized documents are split into maximum-length pieces; only the first may be shorter. Pieces that
    fill a sequence skip the shuffle. The rest are hash-partitioned into groups of about ``group_pieces``,
    so hot sources and duplicate texts cannot cause skew. One task packs each group with
    ``best_fit.assign_bins``, using ``rule`` and the ``weights`` for tokens, documents and attention.

    A null or empty text produces one piece containing only the end id. Duplicate rows are preserved,
    rows with a null id are dropped, and empty input returns no sequences.
    """
    if rule not in FIT_RULES:
        raise ValueError(f"the rule must be one of {', '.join(FIT_RULES)}")
    if not 0 < group_pieces < 1 << _GROUP_BITS - 2:
        raise ValueError(f"{group_pieces} pieces cannot form a group")
    spark = documents.sparkSession
    # Byte-align token ids so that all pieces in a batch can be packed and unpacked in one call.
    width = 8 * packed_size(
        1, min_bit_width(max(load_encoder(tokenizer_file).largest_id, end_id))
    )
    pieces_df = map_texts(
        select_texts(documents),
        partial(
            _tokenize_and_split, tokenizer_file, end_id, capacity.longest_piece, width
        ),
        _PIECES_SCHEMA,
    )
    labelled_df = pieces_df.withColumn(
        "kind", when(col("length") == capacity.tokens, _WHOLE).otherwise(_SHORT)
    )
    files = write_partitioned(
        labelled_df, scratch_path(spark, "pieces"), "kind", (_WHOLE, _SHORT)
    )
    full_length_df, short_df = (
        read_files(spark, files.paths(kind), files.schema, positions=True)
        for kind in (_WHOLE, _SHORT)
    )

    num_groups = max(1, -(-files.count(_SHORT) // group_pieces))
    bucketed_df = short_df.withColumn(
        "group", pmod(xxhash64(ID, "piece", ROW), lit(num_groups))
    ).drop(FILE, ROW)
    packed_df = bucketed_df.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, capacity, rule, weights, width),
        _SEQUENCES_SCHEMA,
    )
    single_piece_df = assign_ids_by_position(
        full_length_df, start=num_groups << _GROUP_BITS, id_column="sequence_id"
    )
    single_piece_df = map_batches(
        single_piece_df,
        partial(_unpack_batches, width),
        f"{_PIECES_SCHEMA}, sequence_id bigint",
    )
    part_struct = struct(*files.schema.names, lit(0).cast("bigint").alias("offset"))
    return Packing(
        packed_df.unionByName(
            single_piece_df.select("sequence_id", array(part_struct).alias("parts"))
        )
    )


def _tokenize_and_split(
    tokenizer_file: str, end_id: int, longest: int, width: int, batches: Batches
) -> Batches:
    for batch in batches:
        token_ids, lengths = load_encoder(tokenizer_file).encode(batch[TEXT], end_id)
        piece_counts = -(-lengths // longest)
        doc_indices = np.repeat(np.arange(len(lengths)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - sizes_to_offsets(piece_counts)[doc_indices]
        )
        end = (
            lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * longest
        )
        start = np.maximum(end - longest, 0)
        yield pa.record_batch(
            {
                ID: batch[ID].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": _split_bytes(
                    pack(token_ids, width), (end - start) * (width // 8)
                ),
            }
        )


def _pack_group(
    group: pa.Table,
    capacity: Capacity,
    rule: str,
    weights: Sequence[float] | None,
    width: int,
) -> pa.Table:
    pieces = group.drop_columns("group").sort_by(
        [(ID, "ascending"), ("piece", "ascending"), ("ids", "ascending")]
    )
    lengths = pieces["length"].to_numpy()
    bins = assign_bins(
        np.column_stack([lengths, np.ones_like(lengths), lengths**2]),
        capacity.limits,
        rule,
        weights,
    )
    order = np.argsort(bins, kind="stable")
    bins = bins[order]
    token_offsets = sizes_to_offsets(lengths[order])[:-1]
    binned_pieces = pieces.take(order).append_column(
        "offset", [token_offsets - token_offsets[np.searchsorted(bins, bins)]]
    )
    (binned_pieces,), first_sequence_id = (
        binned_pieces.combine_chunks().to_batches(),
        group["group"][0].as_py() << _GROUP_BITS,
    )
    piece_counts = np.bincount(bins)
    sequence_batches = []
    bin_offsets = sizes_to_offsets(piece_counts)
    for chunk in chunk_by_size(
        np.full(len(piece_counts), capacity.tokens), _UNPACK_BATCH_IDS
    ):
        unpacked = _unpack_batch(
            binned_pieces[bin_offsets[chunk.start] : bin_offsets[chunk.stop]], width
        )
        parts = list_array(unpacked.to_struct_array(), piece_counts[chunk])
        sequence_batches.append(
            pa.record_batch(
                {
                    "sequence_id": first_sequence_id
                    + np.arange(chunk.start, chunk.stop),
                    "parts": parts,
                }
            )
        )
    return pa.Table.from_batches(sequence_batches)


def _unpack_batches(width: int, batches: Batches) -> Batches:
    for batch in batches:
        for chunk in chunk_by_size(np.asarray(batch["length"]), _UNPACK_BATCH_IDS):
            yield _unpack_batch(batch[chunk], width)


def _unpack_batch(pieces: pa.RecordBatch, width: int) -> pa.RecordBatch:
    lengths = np.asarray(pieces["length"])
    (packed,) = pc.binary_join(list_array(pieces["ids"], [len(pieces)]), b"")
    token_ids = unpack(packed.as_buffer(), width, lengths.sum())
    return pieces.set_column(
        pieces.schema.get_field_index("ids"),
        "ids",
        _split_bytes(token_ids, lengths * token_ids.itemsize),
    )


def _split_bytes(data: bytes | np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    _, offsets = pa.array(sizes_to_offsets(sizes), pa.int32()).buffers()
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(data)]
    )
