"""Encode texts to token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from feedweir.llm.tasks import flat_values, list_array, sizes_to_offsets, chunk_by_size

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Per-worker memory budget for the word-to-token-ids cache. One sixteenth is reserved for long words.
REMEMBERED_BYTES = 48 << 20

# Cache key widths in 64-bit integers, and the number of words per lookup batch.
_SHORT_WIDTH = 2
_LONG_WIDTH = 6
_RUN_WORDS = 1 << 18
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Limit the text passed per call, because the library uses about 100 bytes of memory per token.
_BYTES_PER_CALL = 32 << 10
_JOINED_BYTES, _JOINED_WORDS = 1 << 10, 32

_SPACES, _MARKS = b" \n", b".,"

# Words that the standard pre-tokenizer regex never splits, and their separator in text and token form.
_LETTERS_ONLY_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſΑ-Ρά-ώЀ-џ]+$"
_GAP, _GAP_TOKEN = "\x00", "Ā"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder`` (default: ``TOKENIZER_DIR``). Executors need it at the same path."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Encoder:
    """Load one encoder per process, so that tasks on the same worker share its token cache."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_file(path))


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level tokens never span a word and the space, comma or full stop after it. For byte-level
    tokenizers, texts are split at these boundaries and recently seen words are served from a cache.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._memory = None
        self._unsplit = _without_regex_split(tokenizer)
        self._gap_id = _gap_id(tokenizer, vocabulary)
        if _is_plain_byte_level(tokenizer):
            id_type = np.min_scalar_type(self.largest_id)
            long_cache_bytes = REMEMBERED_BYTES // 16
            long_cache = _TokenCache(
                self._encode_new,
                id_type,
                long_cache_bytes,
                _LONG_WIDTH,
                wider_than=_SHORT_WIDTH,
            )
            self._memory = _TokenCache(
                long_cache.ids_of,
                id_type,
                REMEMBERED_BYTES - long_cache_bytes,
                _SHORT_WIDTH,
            )
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` after each text, and the token count per text."""
        texts = texts.cast(pa.large_string())
        words, word_offsets = (
            _split_at_word_boundaries(texts)
            if self._memory
            else (texts, np.arange(len(texts) + 1))
        )
        id_lists = (
            self._memory.ids_of(words)
            if self._memory
            else _encode_texts(self._tokenizer, words)
        )
        token_offsets = np.asarray(id_lists.offsets, np.int64)[word_offsets]
        return (
            np.insert(flat_values(id_lists), token_offsets[1:], eos_id),
            np.diff(token_offsets) + 1,
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        if self._gap_id is None:
            return self._encode_words(words)
        is_alpha = np.asarray(pc.match_substring_regex(words, _LETTERS_ONLY_PATTERN))
        id_lists = [
            self._encode_letters(words.filter(is_alpha)),
            self._encode_words(words.filter(~is_alpha)),
        ]
        indices = (
            np.where(
                is_alpha, np.cumsum(is_alpha), len(id_lists[0]) + np.cumsum(~is_alpha)
            )
            - 1
        )
        return pa.concat_arrays(id_lists).take(indices)

    def _encode_letters(self, words: pa.Array) -> pa.ListArray:
        """Encode letters-only words without regex splitting, which costs more than the BPE merges.

        These words only need a separator that never merges with its neighbours.
        """
        separator, empty = (pa.scalar(text, words.type) for text in (_GAP, ""))
        buffer, offsets = _get_buffer_and_offsets(
            pc.binary_join_element_wise(words, empty, separator)
        )
        chunk_offsets = np.append(offsets[:-1:_JOINED_WORDS], offsets[-1])
        ids = flat_values(
            _encode_texts(self._unsplit, _build_string_array(buffer, chunk_offsets))
        )
        is_separator = ids == self._gap_id
        return list_array(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode adjacent words as one text where the tokenizer would split them again.

        Word boundaries are recovered from the byte lengths of the tokens.
        """
        buffer, offsets = _get_buffer_and_offsets(words)
        is_boundary = ~_split_point_mask(buffer)[offsets] | (
            np.diff(offsets // _JOINED_BYTES, prepend=-1) > 0
        )
        ids = flat_values(
            _encode_texts(
                self._tokenizer, _build_string_array(buffer, offsets[is_boundary])
            )
        )
        return list_array(
            ids,
            np.diff(np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)),
        )


class _TokenCache:
    """Direct-mapped cache of token ids. Each word hashes to one slot, whose stored key is checked on lookup.

    A slot holds the word packed into ``width`` integers, then ``4 * width`` values: its ids, with their count
    last. A miss evicts the slot's entry, so the cache adapts to a changing vocabulary. Words that would fit
    a slot of width ``wider_than`` are not cached. Unused slots hold the empty string.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        id_type: np.dtype,
        max_bytes: int,
        width: int,
        wider_than: int = 0,
    ) -> None:
        self._encode = encode
        self._id_type = id_type
        self._width = width
        self._wider_than = wider_than
        slot_bytes = 8 * width + 4 * width * id_type.itemsize
        self._slots = np.zeros(
            (max(1, max_bytes // slot_bytes), slot_bytes // 8), np.uint64
        )

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        batches = (
            self._look_up(words[start : start + _RUN_WORDS])
            for start in range(0, len(words), _RUN_WORDS)
        )
        return pa.concat_arrays([pa.array([], pa.list_(pa.uint32())), *batches])

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        key_parts = _words_to_uint64(words, self._width)
        hashes = reduce(
            lambda acc, part: (acc ^ acc >> 32 ^ part) * _GOLDEN_RATIO,
            key_parts,
            np.uint64(0),
        )
        slots = ((hashes >> 32) * len(self._slots) >> 32).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        misses = np.flatnonzero(
            reduce(np.logical_or, map(np.not_equal, entries.T, key_parts))
        )

        new_words = words.take(misses).dictionary_encode()
        new_ids = self._encode(new_words.dictionary)
        codes = np.asarray(new_words.indices)
        word_indices = np.empty(len(new_ids), np.intp)
        word_indices[codes] = misses
        self._remember(new_words.dictionary, new_ids, slots[word_indices])

        values = entries.view(self._id_type)
        new_offsets = np.asarray(new_ids.offsets)
        starts = np.arange(
            8 * self._width // self._id_type.itemsize, values.size, values.shape[1]
        )
        counts = values[:, -1].astype(np.intp)
        starts[misses], counts[misses] = (
            values.size + new_offsets[codes],
            np.diff(new_offsets)[codes],
        )
        ids = np.concatenate(
            [values.ravel(), flat_values(new_ids).astype(self._id_type)]
        )
        return list_array(
            ids.take(_expand_ranges(starts, counts)).astype(np.uint32), counts
        )

    def _remember(self, words: pa.Array, ids: pa.ListArray, slots: np.ndarray) -> None:
        """Cache the words that fit, keeping one word per slot on a collision."""
        counts = np.diff(ids.offsets)
        widths = np.maximum(np.asarray(pc.binary_length(words)) // 8, counts // 4) + 1
        eligible = np.flatnonzero((widths > self._wider_than) & (widths <= self._width))
        slots, first_indices = np.unique(slots[eligible], return_index=True)
        selected = eligible[first_indices]
        values = np.zeros((len(slots), 4 * self._width), self._id_type)
        values.put(
            _expand_ranges(
                np.arange(len(selected)) * values.shape[1], counts[selected]
            ),
            flat_values(ids.take(selected)),
        )
        values[:, -1] = counts[selected]
        self._slots[slots] = np.column_stack(
            [
                *_words_to_uint64(words.take(selected), self._width),
                values.view(np.uint64),
            ]
        )


def _expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each start and count."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def _words_to_uint64(words: pa.LargeStringArray, width: int) -> list[np.ndarray]:
    """Pack each word's leading bytes into ``width`` zero-padded 64-bit integers, with its length in the last byte.

    For a word that is too long, the last byte is at least ``8 * width``, so it never matches a word that fits.
    """
    buffer, offsets = _get_buffer_and_offsets(words)
    windows = np.ndarray(
        len(buffer) + 8 * width - 7,
        "<u8",
        bytes(buffer) + bytes(8 * width),
        strides=(1,),
    )
    lengths = np.minimum(np.diff(offsets), 8 * width)
    possible_lengths = np.arange(8 * width + 1)
    parts = [
        windows[start:][offsets[:-1]]
        & _PREFIX_BYTE_MASKS[np.clip(possible_lengths - start, 0, 8)].take(lengths)
        for start in range(0, 8 * width, 8)
    ]
    parts[-1] |= lengths.view(np.uint64) << 56
    return parts


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    id_lists = [pa.array([], pa.list_(pa.uint32()))]
    for chunk in chunk_by_size(np.asarray(pc.binary_length(texts)), _BYTES_PER_CALL):
        ids = [
            enc.ids
            for enc in tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
        ]
        id_lists.append(
            list_array(
                np.fromiter(chain.from_iterable(ids), np.uint32), list(map(len, ids))
            )
        )
    return pa.concat_arrays(id_lists)


def _without_regex_split(tokenizer: Tokenizer) -> Tokenizer:
    """Return a byte-level tokenizer that shares the model and treats each text as a single word."""
    no_split_tokenizer = Tokenizer(tokenizer.model)
    no_split_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    return no_split_tokenizer


def _gap_id(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> int | None:
    """Return the separator's token id, or None if it is unsafe to use.

    The separator must not occur in any other token, and BPE merges alone must determine the ids of
    letters-only words.
    """
    is_usable = (
        [token for token in vocabulary if _GAP_TOKEN in token] == [_GAP_TOKEN]
        and not getattr(tokenizer.model, "ignore_merges", False)
        and not any(
            token.content.isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
    return vocabulary[_GAP_TOKEN] if is_usable else None


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits on the standard regex and every token has one character per byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.content.isascii()
            and not (token.lstrip or token.rstrip or token.single_word)
            and set(token.content.encode()).isdisjoint(_SPACES + _MARKS)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _split_at_word_boundaries(
    texts: pa.LargeStringArray,
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, and return the words with the index of each text's first word."""
    buffer, offsets = _get_buffer_and_offsets(texts)
    is_split = _split_point_mask(buffer)
    is_split[offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return _build_string_array(buffer, split_offsets), np.searchsorted(
        split_offsets, offsets
    )


def _split_point_mask(buffer: pa.Buffer) -> np.ndarray:
    """Flag byte offsets where a space or newline follows a visible character, or ``.`` or ``,`` follows a-z.

    Also flags the offset between a single newline and an uppercase letter. Only ASCII and two-byte
    characters are recognised. Missed split points only result in longer segments.
    """
    data = np.frombuffer(buffer, np.uint8)
    before = data[:-1]
    after = data[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (before > 0x20) & (before < 0x7F)
    is_split[2:-1] |= (data[:-2] > 0xC2) & (data[:-2] < 0xE0)
    is_split[1:-1] &= (after == _SPACES[0]) | (after == _SPACES[1])
    is_split[1:-1] |= (
        is_split[:-2]
        & (before == _SPACES[1])
        & (after >= ord("A"))
        & (after <= ord("Z"))
    )
    is_split[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == _MARKS[0]) | (after == _MARKS[1]))
    )
    return is_split


def _get_buffer_and_offsets(texts: pa.LargeStringArray) -> tuple[pa.Buffer, np.ndarray]:
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return data_buffer[offsets[0] : offsets[-1]], offsets - offsets[0]


def _build_string_array(buffer: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), buffer
    )
