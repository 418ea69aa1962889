"""Shingle sets, parity sketches and pruning bounds for an exact set similarity join.

Each shingle flips one sketch bit, selected by its hash. Shingles common to two sets cancel out, so the
Hamming distance between sketches is a lower bound on the symmetric difference size. There are two forms:

- The full sketch has 2**64 bits, split into segments, each identified by the XOR of its set bit positions.
  Sets that differ in d shingles differ in at most d segments, so at least one of any d + 1 segments matches.
- The folded sketch has a few bits per shingle. Its Hamming distances prune candidate pairs before verification.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedweir.llm.tasks import sizes_to_offsets
from feedweir.llm.words import EncodedWords, mix64

# The low bits of a segment key store the band number.
BAND_MASK = 63

_VERIFIED_COLUMNS = 2048

Sets = Sequence[np.ndarray]


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. Too few words yield one shingle; no words, none."""
    words = EncodedWords.split(pc.ascii_lower(texts))
    *_, (shingles, _) = words.ngrams(words_per_shingle)
    shingles, sets = mix64(shingles), []
    for start, word_count in zip(
        sizes_to_offsets(words.counts).tolist(), words.counts.tolist(), strict=False
    ):
        hashes = np.sort(
            shingles[
                start : start
                + max(word_count - words_per_shingle + 1, min(word_count, 1))
            ]
        )
        is_duplicate = hashes[1:] == hashes[:-1]
        sets.append(
            np.delete(hashes, np.flatnonzero(is_duplicate))
            if is_duplicate.any()
            else hashes
        )
    return sets


@dataclass(frozen=True)
class Band:
    """A set's membership in a size band. Band n compares pairs whose smaller set size has a bit length of n.

    ``allowance`` is the maximum symmetric difference between this set and a match in the band.
    ``widest`` is the maximum allowance of any set in the band.
    """

    number: int
    allowance: int
    widest: int

    @classmethod
    def all_for(cls, size: int, threshold: Fraction) -> list[Band]:
        """Return the bands in which a set of this size can have a match other than an exact duplicate."""
        numerator, denominator = threshold.as_integer_ratio()

        def max_difference(smaller_size: int) -> int:
            return smaller_size * (denominator - numerator) // numerator

        band_numbers = range(
            (-(-size * numerator // denominator)).bit_length(), size.bit_length() + 1
        )
        bands = [
            cls(
                number,
                max_difference(min(size, 2**number - 1)),
                max_difference(2**number - 1),
            )
            for number in band_numbers
        ]
        return [band for band in bands if band.allowance]

    @property
    def segments(self) -> int:
        """Number of segments. Exceeds the pigeonhole minimum so that a set can skip its least selective ones."""
        return 3 * self.widest // 2 + 4

    @property
    def spare(self) -> int:
        """Number of segments this set can skip, provided all sets skip from the same end of a global ordering."""
        return self.segments - self.allowance - 1

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one key per segment, by descending shingle count. Matching segments of two sets have equal keys."""
        segment_ids = np.arange(self.segments + 1, dtype=np.uint64)
        offsets = np.searchsorted(
            (shingles >> 32) * np.uint64(self.segments) >> 32, segment_ids
        )
        prefix_xors = np.concatenate(
            [segment_ids[:1], np.bitwise_xor.accumulate(shingles)]
        )[offsets]
        keys = ((prefix_xors[1:] ^ prefix_xors[:-1]) + segment_ids[1:]) * np.uint64(
            BAND_MASK + 1
        ) + np.uint64(self.number)
        return keys[np.argsort(offsets[:-1] - offsets[1:], kind="stable")].view(
            np.int64
        )

    def screening_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return the largest segments' keys. A set with more than ``allowance`` keys unique to it has no match.

        Each set emits ``allowance`` + k keys, where k is fixed per band. Only differing segments can
        precede the common segments of two matching sets, so both emit at least k common keys.
        """
        return self.keys(shingles)[: self.allowance + self.widest // 8 + 2]


def find_similar_pairs(
    left: Sets, right: Sets | None, threshold: Fraction
) -> np.ndarray:
    """Return a mask of pairs meeting the Jaccard threshold. If ``right`` is None, self-join ``left`` for i < j."""
    right_sets, (numerator, denominator) = (
        left if right is None else right
    ), threshold.as_integer_ratio()
    left_sizes = _set_sizes(left)[:, None]
    right_sizes = _set_sizes(right_sets)
    size_sums = left_sizes + right_sizes
    min_difference = np.maximum(
        hamming_distances(left, right_sets, math.ceil(size_sums.mean() / 64)),
        np.abs(left_sizes - right_sizes),
    )
    is_match = min_difference * (denominator + numerator) <= size_sums * (
        denominator - numerator
    )
    if right is None:
        is_match = np.triu(is_match, 1)
    rows = np.flatnonzero(is_match.any(axis=1))
    columns = np.flatnonzero(is_match.any(axis=0))
    if len(rows):
        cells = np.ix_(rows, columns)
        overlaps = intersection_sizes(
            [left[i] for i in rows], [right_sets[j] for j in columns]
        )
        is_match[cells] &= (
            overlaps * denominator >= (size_sums[cells] - overlaps) * numerator
        )
    return is_match


def hamming_distances(left: Sets, right: Sets, num_words: int) -> np.ndarray:
    """Return pairwise Hamming distances between sketches folded to ``num_words`` 64-bit words."""
    right_sketches = _build_parity_sketches(right, num_words)
    return np.stack(
        [
            np.bitwise_count(right_sketches ^ sketch).sum(axis=1, dtype=int)
            for sketch in _build_parity_sketches(left, num_words)
        ]
    )


def intersection_sizes(left: Sets, right: Sets) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices, one block of shingles at a time."""
    sets = [*left, *right]
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_indices = np.repeat(np.arange(len(sets)), _set_sizes(sets))[order]
    shingles = shingles[order]
    starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]]))
    counts = np.diff(starts, append=len(shingles))
    on_both_sides = (set_indices[starts] < len(left)) & (
        set_indices[starts + counts - 1] >= len(left)
    )
    set_indices = set_indices[np.repeat(on_both_sides, counts)]
    counts = counts[on_both_sides]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    offsets = sizes_to_offsets(counts)
    for block_start in range(0, len(counts), _VERIFIED_COLUMNS):
        block = counts[block_start : block_start + _VERIFIED_COLUMNS]
        incidence = np.zeros((len(sets), len(block)), np.float32)
        incidence[
            set_indices[offsets[block_start] : offsets[block_start + len(block)]],
            np.repeat(np.arange(len(block)), block),
        ] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps


def _build_parity_sketches(sets: Sets, num_words: int) -> np.ndarray:
    num_bits = np.uint64(64 * num_words)
    flip_counts = (
        np.bincount((shingles % num_bits).astype(np.intp), minlength=num_bits)
        for shingles in sets
    )
    return np.stack([np.packbits(counts & 1) for counts in flip_counts]).view(np.uint64)


def _set_sizes(sets: Sets) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64, len(sets))
