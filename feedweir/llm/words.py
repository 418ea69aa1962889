"""Dictionary-encode the words in a batch of texts as NumPy arrays, and hash their n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words in order: ``codes`` index ``distinct``, and ``owners`` holds each word's text index."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Split texts into words on ASCII whitespace (spaces, tabs and line breaks)."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, word_lists: pa.ListArray) -> EncodedWords:
        """Build from one list of words per text, dropping empty strings."""
        words = word_lists.flatten()
        is_nonempty = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(is_nonempty).dictionary_encode()
        text_idx = np.asarray(pc.list_parent_indices(word_lists).filter(is_nonempty))
        return cls(
            encoded.dictionary,
            np.asarray(encoded.indices),
            text_idx,
            np.bincount(text_idx, minlength=len(word_lists)),
        )

    def hashes(self) -> np.ndarray:
        return hash_strings(self.distinct)[self.codes]

    def positions_in(self, vocabulary: pa.Array, default: int) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or ``default`` for out-of-vocabulary words."""
        indices = pc.index_in(
            self.distinct, value_set=vocabulary.cast(self.distinct.type)
        )
        return np.asarray(indices.fill_null(default))[self.codes]

    def ngrams(self, max_order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n from 1 to ``max_order``, yield the n-gram hash starting at each word and a mask of complete n-grams.

        If the text ends before the n-gram is complete, the hash covers the remaining words.
        """
        word_hashes = self.hashes()
        ngram_hashes = word_hashes.copy()
        yield word_hashes, np.ones(len(word_hashes), bool)
        for offset in range(1, max_order):
            is_complete = np.zeros(len(word_hashes), bool)
            is_complete[:-offset] = self.owners[:-offset] == self.owners[offset:]
            np.copyto(
                ngram_hashes[:-offset],
                mix64(ngram_hashes[:-offset]) + word_hashes[offset:],
                where=is_complete[:-offset],
            )
            yield ngram_hashes.copy(), is_complete


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across batches and processes."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
