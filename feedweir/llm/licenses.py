"""Detect license texts and notices in documents using word-level alignment against templates.

The scan is a single pass with no shuffle. A vectorized vocabulary prefilter rules out most documents in
each batch. Only the remaining candidates are aligned, and only in regions dense in template words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, lit, struct, transform

from feedweir.llm.corpus import ID, TEXT, select_texts
from feedweir.llm.license_templates import (
    TEMPLATES,
    TERMS_BY_STRICTNESS,
    LicenseTemplate,
)
from feedweir.llm.patience import align
from feedweir.llm.tasks import Batches, map_texts
from feedweir.llm.words import EncodedWords

_WORD_CHARACTERS = r"\p{L}\p{N}"
_WORD = regex.compile(f"[{_WORD_CHARACTERS}]+")

# A run of this many nearby template words is unlikely to be accidental, so it counts at any distance from the rest.
_PASSAGE = 8

_MATCHES_TYPE = "array<struct<license: string, terms: string, coverage: double, start: bigint, end: bigint>>"
_MATCH_ARROW_TYPE = pa.struct(
    {
        "license": "string",
        "terms": "string",
        "coverage": "double",
        "start": "int64",
        "end": "int64",
    }
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each document's ``matches`` and the strictest one's ``license``, ``terms`` and ``coverage`` (or null).

    Words are case-insensitive runs of letters and digits, so comment markers and line breaks are ignored.
    ``coverage`` is the fraction of template words that align; ``start`` and ``end`` are code point offsets.
    When matches share a word, the highest score wins: aligned words minus missing and inserted words (capped
    at eight per insertion). Ties are broken by stricter terms, then by template order.

    Aligned words may be up to two words plus a quarter of the template length apart. Gaps of any length
    are allowed between passages that match eight consecutive template words.

    Null or empty texts have no matches, and long texts are not truncated. Duplicate rows are preserved,
    rows with a null id are dropped, and empty input returns no rows.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must lie above 0 and not above 1")
    patterns = [_CompiledTemplate(template, min_coverage) for template in templates]
    matches_df = map_texts(
        select_texts(documents),
        partial(_scan, patterns),
        f"doc_id bigint, matches {_MATCHES_TYPE}",
    )
    strictness_order = lit(list(TERMS_BY_STRICTNESS))
    ranked_matches = transform(
        "matches",
        lambda match: struct(
            array_position(strictness_order, match["terms"]),
            match["coverage"],
            match.alias("match"),
        ),
    )
    strictest_match = array_max(ranked_matches)["match"]
    return matches_df.select(
        ID,
        *(
            strictest_match[name].alias(name)
            for name in ("license", "terms", "coverage")
        ),
        "matches",
    )


class _Alignment(NamedTuple):
    """The word ``positions`` in a text that align with a template."""

    pattern: _CompiledTemplate
    positions: np.ndarray

    def merit(self) -> tuple[int, int]:
        num_missing = len(self.pattern.words) - len(self.positions)
        gap_penalty = np.minimum(np.diff(self.positions) - 1, _PASSAGE).sum()
        return len(self.positions) - num_missing - gap_penalty, self.pattern.strictness


class _CompiledTemplate:
    """A tokenized template with its minimum aligned word count and maximum word distance within a passage."""

    def __init__(self, template: LicenseTemplate, min_coverage: float) -> None:
        self.template = template
        self.strictness = TERMS_BY_STRICTNESS.index(template.terms)
        self.words = _lowercase_words(_WORD.findall(template.text))
        self.essential = _lowercase_words(_WORD.findall(template.essential))
        self.counts = Counter(self.words)
        if not self.words or not self.counts.keys() >= set(self.essential):
            raise ValueError(
                f"a template of {template.license} has no words, or lacks an essential one"
            )
        self.needed = math.ceil(round(min_coverage * len(self.words), 9))
        self.reach = 2 + len(self.words) // 4
        self.phrases = {
            tuple(self.words[i : i + _PASSAGE])
            for i in range(len(self.words) - _PASSAGE + 1)
        }

    def alignments(self, words: Sequence[str]) -> Iterator[_Alignment]:
        """Align over sliding windows of twice the template length, so anchors stay unique if the text repeats it."""
        template_length = len(self.words)
        for region in self._stretches(words):
            for start in range(
                0, len(region) - self.needed + 1, max(1, template_length // 2)
            ):
                window = region[start : start + 2 * template_length]
                window_words = [words[position] for position in window]
                if (Counter(window_words) & self.counts).total() >= self.needed:
                    yield from self._whole(
                        [(window[i], j) for i, j in align(window_words, self.words)]
                    )

    def _stretches(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield regions dense in template words, then the union of exact phrase matches, unpadded and padded."""
        hits = np.flatnonzero([word in self.counts for word in words])
        yield from np.split(hits, np.flatnonzero(np.diff(hits) > self.reach) + 1)
        if phrase_starts := [
            start
            for start in hits
            if tuple(words[start : start + _PASSAGE]) in self.phrases
        ]:
            for padding in (0, self.reach):
                is_near_phrase = np.zeros(len(words), bool)
                for start in phrase_starts:
                    is_near_phrase[
                        max(0, start - padding) : start + _PASSAGE + padding
                    ] = True
                yield hits[is_near_phrase[hits]]

    def _whole(self, pairs: list[tuple[int, int]]) -> Iterator[_Alignment]:
        """Trim outliers before the first passage and after the last, and yield the alignment if it still qualifies."""
        pair_array = np.array(pairs)
        runs = np.split(
            pair_array, np.flatnonzero(np.diff(pair_array[:, 0]) > self.reach) + 1
        )
        if passage_indices := [
            i for i, run in enumerate(runs) if len(run) >= min(_PASSAGE, self.needed)
        ]:
            trimmed = np.concatenate(runs[passage_indices[0] : passage_indices[-1] + 1])
            if len(trimmed) >= self.needed and {
                self.words[j] for j in trimmed[:, 1]
            }.issuperset(self.essential):
                yield _Alignment(self, trimmed[:, 0])


def _scan(patterns: Sequence[_CompiledTemplate], batches: Batches) -> Batches:
    vocabulary = sorted({word for pattern in patterns for word in pattern.words})
    shape = len(vocabulary), len(patterns)
    word_counts = np.array(
        [[p.counts[word] for p in patterns] for word in vocabulary], np.float32
    ).reshape(shape)
    essential = np.array(
        [[word in p.essential for p in patterns] for word in vocabulary], np.float32
    ).reshape(shape)
    for batch in batches:
        presence = _build_presence_matrix(
            batch[TEXT], pa.array(vocabulary, pa.string())
        )
        is_candidate = (presence @ word_counts >= [p.needed for p in patterns]) & (
            presence @ essential == essential.sum(axis=0)
        )
        matches = [[]] * batch.num_rows
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            matches[row] = _find_matches(
                batch[TEXT][row].as_py(),
                [patterns[i] for i in np.flatnonzero(is_candidate[row])],
            )
        yield pa.record_batch(
            {ID: batch[ID], "matches": pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))}
        )


def _build_presence_matrix(texts: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Build a binary document-term matrix. Each distinct whitespace-delimited token is split only once."""
    tokens = EncodedWords.split(texts)
    words = EncodedWords.of_lists(
        pc.split_pattern_regex(
            pc.utf8_lower(tokens.distinct), f"[^{_WORD_CHARACTERS}]+"
        )
    )
    token_words = pa.table(
        {
            "token": words.owners.astype(np.int32),
            "word": words.positions_in(vocabulary, -1),
        }
    )
    token_words = token_words.filter(pc.field("word") >= 0)
    has_vocab_word = (
        np.bincount(token_words["token"].to_numpy(), minlength=len(tokens.distinct))[
            tokens.codes
        ]
        > 0
    )
    occurrences = pa.table(
        {"token": tokens.codes[has_vocab_word], "text": tokens.owners[has_vocab_word]}
    )
    pairs = occurrences.join(token_words, "token", use_threads=False)
    presence = np.zeros((len(texts), len(vocabulary)), np.float32)
    presence[pairs["text"].to_numpy(), pairs["word"].to_numpy()] = 1
    return presence


def _find_matches(text: str, patterns: Sequence[_CompiledTemplate]) -> list[tuple]:
    spans = [word.span() for word in _WORD.finditer(text)]
    words = _lowercase_words([text[start:end] for start, end in spans])
    alignments = [
        alignment for pattern in patterns for alignment in pattern.alignments(words)
    ]
    is_matched = np.zeros(len(words), bool)
    matches = []
    for pattern, positions in sorted(alignments, key=_Alignment.merit, reverse=True):
        if not is_matched[positions].any():
            is_matched[positions] = True
            template = pattern.template
            coverage = len(positions) / len(pattern.words)
            start, end = spans[positions[0]][0], spans[positions[-1]][1]
            matches.append((template.license, template.terms, coverage, start, end))
    return sorted(matches, key=lambda match: match[3:])


def _lowercase_words(words: list[str]) -> list[str]:
    return pc.utf8_lower(pa.array(words, pa.string())).to_pylist()
