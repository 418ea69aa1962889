"""Score documents by the cross-entropy difference of a target and a background model (Moore and Lewis, 2010).

Both are bigram models over the target vocabulary, with out-of-vocabulary words mapped to one unknown token.
They use the same smoothing, and background counts are scaled to the target size, so differences in loss
reflect the texts rather than the models::

    P(w | v) = (count(v w) + strength * P(w)) / (count(v) + strength)      P(w) = (count(w) + 1) / (N + V)

The vocabulary and all counts cover every document, are never pruned, and remain distributed.
Documents are partitioned into blocks, and words and bigrams into shards. Each block pre-aggregates its
counts by key before the shuffle, so frequent keys do not skew the shards. The first exchange between
blocks and shards assigns token ids to words, and the second computes global unigram and bigram counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from feedweir.llm.corpus import ID, TEXT, select_texts
from feedweir.llm.stored import MaterializedFrame, store
from feedweir.llm.tasks import (
    Batches,
    flat_values,
    limit_arrow_batch_size,
    list_array,
    map_batches,
    map_texts,
    sizes_to_offsets,
)
from feedweir.llm.words import EncodedWords, hash_strings, mix64
from feedweir.storage.locations import scratch_folder

# BOUNDARY ends a text and is also the context of its first word. Vocabulary ids start after these two reserved ids.
BOUNDARY, UNKNOWN = 0, 1
BLOCK_TOKENS = 1 << 20

_ENCODED_SCHEMA = (
    "doc_id bigint, in_target boolean, block bigint, position bigint, n_tokens bigint, "
    "codes binary, words binary, target binary"
)
_SCORES_SCHEMA = pa.schema(
    {
        ID: "int64",
        "n_tokens": "int64",
        "in_target": "bool",
        "target_loss": "double",
        "background_loss": "double",
    }
)


@dataclass(frozen=True)
class BigramSettings:
    """Hyperparameters shared by the target and background models.

    A word is in the vocabulary if it occurs at least ``min_count`` times in the target, regardless of target size.
    """

    min_count: int = 2
    strength: float = 1000.0

    def __post_init__(self) -> None:
        if self.strength <= 0:
            raise ValueError("strength must be positive")


@limit_arrow_batch_size
def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    settings: BigramSettings = BigramSettings(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each document's ``n_tokens``, ``in_target``, loss under both models in bits per token, and ``score``.

    The background corpus is all of ``documents``; the target is the subset whose ``doc_id`` is in ``target_ids``.
    ``score`` is ``target_loss`` minus ``background_loss``, so lower means more similar to the target. Scoring is
    leave-one-out: a document's own counts are subtracted from both models to avoid memorization. Its duplicates
    still count, so deduplicate first. Tokens are words split on ASCII whitespace, plus one boundary token.
    A task needs about 100 bytes per token of ``block_tokens``; larger blocks reduce shuffle volume.

    Null or empty text is scored on its boundary token alone, and long text is not truncated. Duplicate rows are
    counted and returned once per occurrence, and rows with a null id are dropped. If the target is empty,
    every score is 0. Empty input returns no rows.
    """
    spark = documents.sparkSession
    with scratch_folder(spark, "bigrams") as folder:
        target = store(
            target_ids.select(ID, lit(True).alias("in_target")).distinct(),
            f"{folder}/target",
        )
        texts = (
            select_texts(documents)
            .join(target.side(), ID, "left")
            .fillna(False, "in_target")
        )
        encoded = store(
            map_texts(texts, partial(_encode, block_tokens), _ENCODED_SCHEMA),
            f"{folder}/codes",
            target=F.sum(when(col("in_target"), col("n_tokens"))),
            background=F.sum("n_tokens"),
        )
        n_shards = max(
            1, math.ceil((encoded.metrics["background"] or 0) / block_tokens)
        )
        token_lookup = _build_token_lookup(
            encoded.rows, n_shards, settings.min_count, f"{folder}/tokens"
        )
        sizes = {
            name: size or 0
            for name, size in (encoded.metrics | token_lookup.metrics).items()
        }

        blocks = encoded.rows.drop("words", "target").groupBy("block")
        partial_counts = blocks.cogroup(
            token_lookup.rows.groupBy("block")
        ).applyInArrow(
            lambda block, responses: _count_block_ngrams(
                _TokenBlock(block, responses, n_shards)
            ),
            "block bigint, shard bigint, n_keys bigint, keys binary, target binary, background binary",
        )
        global_counts = partial_counts.groupBy("shard").applyInArrow(
            _aggregate_counts,
            "block bigint, shard bigint, target binary, background binary",
        )
        shard_responses = global_counts.unionByName(
            token_lookup.rows, allowMissingColumns=True
        )
        losses = blocks.cogroup(shard_responses.groupBy("block")).applyInArrow(
            lambda block, responses: _compute_losses(
                _TokenBlock(block, responses, n_shards),
                responses,
                sizes,
                settings.strength,
            ),
            "doc_id bigint, n_tokens bigint, in_target boolean, target_loss double, background_loss double",
        )
        return store(
            losses.withColumn("score", col("target_loss") - col("background_loss"))
        ).rows


def _hash_batches(
    block_tokens: int, batches: Batches
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Hash each document's words and yield (block index, batch slice) pairs. Block indices are local to the task."""
    tokens_seen = 0
    for batch in batches:
        words = EncodedWords.split(batch[TEXT])
        hashed = batch.select([ID, "in_target"]).append_column(
            "hashes", list_array(words.hashes(), words.counts)
        )
        offsets = tokens_seen + sizes_to_offsets(words.counts + 1)
        block_ranges = np.unique(
            offsets[:-1] // block_tokens, return_index=True, return_counts=True
        )
        for block_index, start, size in zip(*block_ranges, strict=True):
            yield int(block_index), hashed.slice(start, size)
        tokens_seen = offsets[-1]


def _encode(block_tokens: int, batches: Batches) -> Batches:
    """Dictionary-encode the words of each block.

    A block's first row stores its sorted ``words``, their ``target`` counts and the ``codes`` of all its texts.
    Codes are local to the block and start at 1, because 0 is the boundary token.
    """
    for block_index, chunks in groupby(
        _hash_batches(block_tokens, batches), key=lambda item: item[0]
    ):
        rows = pa.Table.from_batches([chunk for _, chunk in chunks])
        words, codes = np.unique(flat_values(rows["hashes"]), return_inverse=True)
        lengths = pc.list_value_length(rows["hashes"]).to_numpy().astype(np.int64)
        target_counts = np.bincount(
            codes[np.repeat(rows["in_target"].to_numpy(), lengths)],
            minlength=len(words),
        )
        null_padding = [None] * (len(rows) - 1)
        columns = {
            "block": np.full(
                len(rows), TaskContext.get().partitionId() << 32 | block_index, np.int64
            ),
            "position": np.arange(len(rows)),
            "n_tokens": lengths + 1,
            "codes": [
                _compress_ints(np.insert(codes + 1, np.cumsum(lengths), BOUNDARY)),
                *null_padding,
            ],
            "words": [_compress_ints(words, is_sorted=True), *null_padding],
            "target": [_compress_ints(target_counts), *null_padding],
        }
        yield from pa.table(
            {ID: rows[ID], "in_target": rows["in_target"]} | columns
        ).to_batches()


def _compress_ints(values: np.ndarray, is_sorted: bool = False) -> bytes:
    """Compress 64-bit integers with byte stream splitting and zstd, delta-encoding them first if ``is_sorted``."""
    values = values.astype(np.int64)
    byte_planes = (
        (np.diff(values, prepend=0) if is_sorted else values)
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    )
    return byte_planes.size.to_bytes(8) + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def _compress_chunks(
    values: np.ndarray, sizes: Sequence[int], is_sorted: bool = False
) -> pa.Array:
    return pa.array(
        [
            _compress_ints(values[start:end], is_sorted)
            for start, end in pairwise(sizes_to_offsets(sizes))
        ],
        pa.binary(),
    )


def _decompress_ints(
    column: pa.Array | pa.ChunkedArray, is_sorted: bool = False
) -> np.ndarray:
    """Decompress all non-null rows and concatenate their integers in row order."""
    chunks = [np.empty(0, np.int64)]
    for compressed in column.drop_null().to_pylist():
        byte_planes = np.frombuffer(
            pa.decompress(compressed[8:], int.from_bytes(compressed[:8]), "zstd"),
            np.uint8,
        )
        values = byte_planes.reshape(8, -1).T.ravel().view(np.int64)
        chunks.append(np.cumsum(values) if is_sorted else values)
    return np.concatenate(chunks)


class _ShardedKeys:
    """A block's distinct keys, range-partitioned into shards by hash so that sorted hashes keep their order."""

    def __init__(self, keys: np.ndarray, hashes: np.ndarray, shards: int) -> None:
        shard_ids = ((hashes >> 32) * np.uint64(shards) >> 32).astype(
            np.min_scalar_type(shards)
        )
        self.keys = keys
        self.by_shard = np.argsort(shard_ids, kind="stable")
        self.shards, self.sizes = np.unique(shard_ids, return_counts=True)

    def questions(self, block: pa.Scalar, **counts: np.ndarray) -> pa.Table:
        """Build one request row per shard, containing its keys and their counts in this block."""
        routing = {
            "block": pa.repeat(block, len(self.shards)),
            "shard": self.shards.astype(np.int64),
        }
        keys = {
            "n_keys": self.sizes,
            "keys": _compress_chunks(
                self.keys[self.by_shard], self.sizes, is_sorted=True
            ),
        }
        return pa.table(
            routing
            | keys
            | {
                name: _compress_chunks(counts[name][self.by_shard], self.sizes)
                for name in counts
            }
        )

    def answered(self, responses: pa.Table, column_name: str) -> np.ndarray:
        """Decode one column of the shard responses and return its values in the order of ``keys``."""
        values = np.empty(len(self.keys), np.int64)
        values[self.by_shard] = _decompress_ints(
            responses.sort_by("shard")[column_name]
        )
        return values


def _build_token_lookup(
    encoded: DataFrame, shards: int, min_count: int, folder: str
) -> MaterializedFrame:
    """Map each block's words to ``tokens``, one row per block and shard, with the ``vocabulary`` size as a metric."""
    words = encoded.filter(col("position") == 0).select("block", "words", "target")
    partial_counts = map_batches(
        words,
        partial(_count_words, shards),
        "block bigint, shard bigint, n_keys bigint, keys binary, target binary",
    )
    token_lookup = partial_counts.groupBy("shard").applyInArrow(
        lambda shard: _assign_token_ids(shard, shards, min_count),
        "block bigint, shard bigint, tokens binary, n_known bigint",
    )
    return store(token_lookup, folder, vocabulary=F.sum("n_known"))


def _count_words(shards: int, batches: Batches) -> Batches:
    for batch in batches:
        for row in (batch.slice(i, 1) for i in range(len(batch))):
            words = _decompress_ints(row["words"], is_sorted=True).view(np.uint64)
            target_counts = _decompress_ints(row["target"])
            yield from _ShardedKeys(words, words, shards).questions(
                row["block"][0], target=target_counts
            ).to_batches()


def _assign_token_ids(shard: pa.Table, shards: int, min_count: int) -> pa.Table:
    """Return the token ids of each block's words. Ids are interleaved across shards to avoid collisions."""
    _, inverse = np.unique(
        _decompress_ints(shard["keys"], is_sorted=True), return_inverse=True
    )
    in_vocab = np.bincount(inverse, _decompress_ints(shard["target"])) >= max(
        min_count, 1
    )
    token_ids = np.where(
        in_vocab,
        UNKNOWN + 1 + shard["shard"][0].as_py() + (np.cumsum(in_vocab) - 1) * shards,
        UNKNOWN,
    )
    if token_ids.max() > np.iinfo(np.int32).max:
        raise OverflowError(
            "the vocabulary has too many words for two tokens to fit a 64-bit key"
        )
    responses = shard.select(["block", "shard"])
    responses = responses.append_column(
        "tokens", _compress_chunks(token_ids[inverse], shard["n_keys"].to_pylist())
    )
    return responses.append_column(
        "n_known", pa.array(np.pad([in_vocab.sum()], (0, len(shard) - 1)))
    )


class _TokenBlock:
    """A block's concatenated tokens. ``bigrams`` and ``unigrams`` hold each token's two key indices into ``dealt``."""

    def __init__(self, rows: pa.Table, responses: pa.Table, shards: int) -> None:
        self.rows = rows.drop_columns("codes").sort_by("position")
        self.lengths = self.rows["n_tokens"].to_numpy()
        self.in_target = np.repeat(self.rows["in_target"].to_numpy(), self.lengths)
        codes = _decompress_ints(rows["codes"])
        token_ids = np.insert(
            _decompress_ints(responses.sort_by("shard")["tokens"]), 0, BOUNDARY
        )
        bigram_keys, self.bigrams = np.unique(
            token_ids[np.roll(codes, 1)] << 32 | token_ids[codes], return_inverse=True
        )
        unique_tokens, inverse = np.unique(token_ids, return_inverse=True)
        self.unigrams = (inverse + len(bigram_keys))[codes]
        # Unigram keys are negative, so they cannot collide with bigram keys.
        keys = np.concatenate([bigram_keys, ~unique_tokens])
        self.dealt = _ShardedKeys(keys, mix64(keys.view(np.uint64)), shards)

    def counts(self, selection: np.ndarray | slice) -> np.ndarray:
        """Count the occurrences of each key among the selected tokens."""
        return sum(
            np.bincount(keys[selection], minlength=len(self.dealt.keys))
            for keys in (self.bigrams, self.unigrams)
        )

    def own_counts(self, keys: np.ndarray) -> np.ndarray:
        """For each token, count the occurrences of its key within the same document."""
        doc_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)
        _, inverse, counts = np.unique(
            doc_indices << 32 | keys, return_inverse=True, return_counts=True
        )
        return counts.astype(np.int32)[inverse]


def _count_block_ngrams(block: _TokenBlock) -> pa.Table:
    counts = {
        "target": block.counts(block.in_target),
        "background": block.counts(slice(None)),
    }
    return block.dealt.questions(block.rows["block"][0], **counts)


def _aggregate_counts(shard: pa.Table) -> pa.Table:
    """Return the global counts of each block's keys, in request order."""
    _, inverse = np.unique(
        _decompress_ints(shard["keys"], is_sorted=True), return_inverse=True
    )
    sizes = shard["n_keys"].to_pylist()
    responses = shard.select(["block", "shard"])
    for model in ("target", "background"):
        totals = np.bincount(inverse, _decompress_ints(shard[model])).astype(np.int64)
        responses = responses.append_column(
            model, _compress_chunks(totals[inverse], sizes)
        )
    return responses


def _compute_losses(
    block: _TokenBlock, responses: pa.Table, sizes: dict[str, int], strength: float
) -> pa.Table:
    def compute_loss(
        bigram_counts: np.ndarray, unigram_counts: np.ndarray
    ) -> np.ndarray:
        # Each token in a document is used as a context exactly once, so ``unigram_counts`` also gives the context counts.
        ratios = (
            bigram_counts + strength * (unigram_counts + 1) / (target_size + vocab_size)
        ) / (unigram_counts + strength)
        return (
            -np.add.reduceat(np.log2(ratios), sizes_to_offsets(block.lengths)[:-1])
            / block.lengths
        )

    doc_bigram_counts = block.own_counts(block.bigrams)
    doc_unigram_counts = block.own_counts(block.unigrams)
    doc_lengths = np.repeat(block.lengths, block.lengths)
    vocab_size = sizes["vocabulary"] + UNKNOWN + 1
    target_size = sizes["target"] - doc_lengths * block.in_target
    scale = target_size / np.maximum(sizes["background"] - doc_lengths, 1)
    target, background = (
        block.dealt.answered(responses, model) for model in ("target", "background")
    )
    target_loss = compute_loss(
        target[block.bigrams] - doc_bigram_counts * block.in_target,
        target[block.unigrams] - doc_unigram_counts * block.in_target,
    )
    background_loss = compute_loss(
        (background[block.bigrams] - doc_bigram_counts) * scale,
        (background[block.unigrams] - doc_unigram_counts) * scale,
    )
    columns = [
        block.rows[ID],
        block.lengths,
        block.rows["in_target"],
        target_loss,
        background_loss,
    ]
    return pa.table(columns, schema=_SCORES_SCHEMA)
