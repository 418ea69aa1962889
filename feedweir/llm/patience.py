"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

Pairs = list[tuple[int, int]]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> Pairs:
    """Return index pairs of matching words in ``text`` and ``template``, increasing in both indices.

    Words that occur exactly once on each side are candidate anchors, and their longest increasing subsequence
    is kept. Gaps between anchors are aligned the same way, since more words are unique within a gap.
    A gap with no unique words is anchored on the first occurrence of its least frequent shared word.
    """
    pairs: Pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        for edge, remainder in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                text_range
                and template_range
                and text[text_range[edge]] == template[template_range[edge]]
            ):
                pairs.append((text_range[edge], template_range[edge]))
                text_range = text_range[remainder]
                template_range = template_range[remainder]
        if (
            text_range
            and template_range
            and (
                anchors := _find_anchors(
                    _index_word_positions(text, text_range),
                    _index_word_positions(template, template_range),
                )
            )
        ):
            pairs += anchors
            bounds = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:], strict=False)
            ]
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Pairs) -> Pairs:
    """Return a longest subsequence increasing in the second element, given pairs sorted by the first."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _index_word_positions(
    words: Sequence[Hashable], positions: range
) -> dict[Hashable, list[int]]:
    positions_by_word = defaultdict(list)
    for position in positions:
        positions_by_word[words[position]].append(position)
    return positions_by_word


def _find_anchors(
    text_index: dict[Hashable, list[int]], template_index: dict[Hashable, list[int]]
) -> Pairs:
    common = [
        (text_hits, template_index[word])
        for word, text_hits in text_index.items()
        if word in template_index
    ]
    if unique_pairs := [
        (text_hits[0], template_hits[0])
        for text_hits, template_hits in common
        if len(text_hits) == len(template_hits) == 1
    ]:
        return longest_increasing_subsequence(unique_pairs)
    rarest = sorted(common, key=lambda hits: len(hits[0]) + len(hits[1]))[:1]
    return [(text_hits[0], template_hits[0]) for text_hits, template_hits in rarest]
