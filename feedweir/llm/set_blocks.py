"""Serialize blocks of shingle sets for transfer between tasks, and find similar pairs between two blocks.

A block is sent once for every block it is compared with. Its sets overlap heavily, so it is compressed first.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedweir.llm.parity_sketches import find_similar_pairs
from feedweir.llm.tasks import Batches

SERIALIZED_BLOCK_TYPE = "struct<ids: array<bigint>, copies: array<bigint>, sizes: array<bigint>, shingles: binary>"

_INT64_LIST_TYPE = pa.list_(pa.int64())
_SERIALIZED_BLOCK_ARROW_TYPE = pa.struct(
    {
        "ids": _INT64_LIST_TYPE,
        "copies": _INT64_LIST_TYPE,
        "sizes": _INT64_LIST_TYPE,
        "shingles": pa.binary(),
    }
)

# The lowest level with a 2 MB match window.
_ZSTD_LEVEL = 3


class _SetBlock(NamedTuple):
    """Shingle sets, each with its representative document id and the number of documents that share it."""

    ids: np.ndarray
    copies: np.ndarray
    sets: list[np.ndarray]

    @classmethod
    def unsealed(cls, serialized: pa.StructScalar) -> _SetBlock | None:
        if not serialized.is_valid:
            return None
        ids, copies, sizes = (
            np.asarray(serialized[name].values) for name in ("ids", "copies", "sizes")
        )
        shingles = pa.decompress(
            serialized["shingles"].as_buffer(), 8 * int(sizes.sum()), "zstd"
        )
        return cls(
            ids,
            copies,
            np.split(np.frombuffer(shingles, np.uint64), np.cumsum(sizes)[:-1]),
        )


def serialize_blocks(batches: Batches) -> Batches:
    """Serialize each row's ``sets``, a list of (id, copies, shingles) structs, into one compressed value."""
    codec = pa.Codec("zstd", _ZSTD_LEVEL)
    for batch in batches:
        serialized = []
        for block in batch["sets"]:
            ids, copies, sets = (
                column.to_pylist() for column in block.values.flatten()
            )
            serialized.append(
                (
                    ids,
                    copies,
                    [len(shingles) // 8 for shingles in sets],
                    codec.compress(b"".join(sets), True),
                )
            )
        yield batch.drop_columns("sets").append_column(
            "sets", pa.array(serialized, _SERIALIZED_BLOCK_ARROW_TYPE)
        )


def compare_tiles(threshold: Fraction, batches: Batches) -> Batches:
    """Compare each row's ``left`` block with its ``right`` block, or with itself if ``right`` is null.

    Emit one row per set with a match: ``node`` is its id, ``root`` is the smallest id in its connected
    component within the tile, and ``links`` is the number of documents it matches in the tile.
    """
    for batch in batches:
        tiles = zip(
            map(_SetBlock.unsealed, batch["left"]),
            map(_SetBlock.unsealed, batch["right"]),
            strict=True,
        )
        if tile_links := [
            _find_tile_links(left, right, threshold) for left, right in tiles
        ]:
            yield pa.record_batch(
                list(np.concatenate(tile_links, axis=1)), ["node", "root", "links"]
            )


def _find_tile_links(
    left: _SetBlock, right: _SetBlock | None, threshold: Fraction
) -> np.ndarray:
    src, dst = np.nonzero(
        find_similar_pairs(left.sets, right and right.sets, threshold)
    )
    ids, copies = left.ids, left.copies
    if right:
        ids, copies, dst = (
            np.concatenate([ids, right.ids]),
            np.concatenate([copies, right.copies]),
            dst + len(ids),
        )
    src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    link_counts = np.zeros(len(ids), np.int64)
    roots = ids.copy()
    np.add.at(link_counts, src, copies[dst])
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return np.stack([ids, roots, link_counts])[:, link_counts > 0]
