import math
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from feedweir.llm.best_fit import DOT_PRODUCT, RESIDUAL_NORM, FIT_RULES, assign_bins
from feedweir.llm.packing import Capacity, pack_documents
from feedweir.llm.queries import END_ID
from tests.llm.support import make_edge_case_rows, generate_text
from tests.support import assert_rows_equal
from tests.support import get_executed_plan


@pytest.mark.parametrize("rule", FIT_RULES)
def test_bin_assignment_matches_naive_best_fit_decreasing(rule):
    capacity, weights = (128, 4, 64), (1.0, 0.25, 0.5)
    demands = np.random.default_rng(1).integers(1, (90, 3, 50), (300, 3))

    def compute_cost(residual, demand):
        dimensions = list(zip(weights, residual, demand, capacity, strict=True))
        if rule == RESIDUAL_NORM:
            return sum(
                weight * ((free - required) / limit) ** 2
                for weight, free, required, limit in dimensions
            )
        return -sum(
            weight * required / free for weight, free, required, _ in dimensions
        )

    residuals, expected = [], {}
    for item in sorted(
        range(len(demands)), key=lambda item: -(demands[item] / capacity) @ weights
    ):
        feasible_bins = [
            bin_id
            for bin_id, residual in enumerate(residuals)
            if (residual >= demands[item]).all()
        ]
        expected[item] = min(
            feasible_bins,
            key=lambda bin_id: compute_cost(residuals[bin_id], demands[item]),
            default=len(residuals),
        )
        residuals += [] if feasible_bins else [np.array(capacity)]
        residuals[expected[item]] -= demands[item]
    assert (
        dict(enumerate(assign_bins(demands, capacity, rule, weights).tolist()))
        == expected
    )


@pytest.mark.parametrize("rule", FIT_RULES)
def test_packing_is_near_optimal_when_limited_only_by_tokens(rule):
    lengths = np.random.default_rng(2).lognormal(6, 1, 6000).astype(int) % 1023 + 1
    bins = assign_bins(
        np.column_stack([lengths, np.ones_like(lengths), lengths**2]),
        Capacity().limits,
        rule,
    )
    assert bins.max() + 1 <= 1.003 * math.ceil(lengths.sum() / 1024)


@pytest.mark.parametrize(
    ("capacity", "rule"),
    [
        (Capacity(64), RESIDUAL_NORM),
        (Capacity(128, documents=3, attention=5000), DOT_PRODUCT),
    ],
)
def test_packs_every_token_exactly_once_within_capacity(
    documents, tokenizer_file, ids_of, capacity, rule
):
    rng = random.Random(3)
    max_length = capacity.longest_piece
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_text(rng, rng.randint(0, 50))) for doc_id in range(150)),
    ]
    rows += [
        (200, " a" * (max_length - 1)),
        (201, " a" * max_length),
        (202, " a" * (2 * max_length - 1)),
        *[(203, "hot")] * 80,
    ]
    packing = pack_documents(
        documents(rows), tokenizer_file, END_ID, capacity, rule, group_pieces=60
    )

    expected = []
    for doc_id, token_ids in (
        (doc_id, ids_of(text)) for doc_id, text in rows if doc_id is not None
    ):
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -max_length))):
            start = max(end - max_length, 0)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    np.array(token_ids[start:end], "<u4").tobytes(),
                )
            )
    pieces = packing.pieces().collect()
    pieces_by_sequence = defaultdict(list)
    assert_rows_equal([piece[:5] for piece in pieces], expected)

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        pieces_by_sequence[piece.sequence_id].append(piece)
    sequences = packing.sequences().collect()
    assert len(sequences) == len(pieces_by_sequence)
    for sequence_id, doc_ids, lengths, token_ids in sequences:
        parts = pieces_by_sequence[sequence_id]
        assert [(part.doc_id, part.length) for part in parts] == list(
            zip(doc_ids, lengths, strict=True)
        )
        assert [part.offset for part in parts] == list(
            accumulate(lengths[:-1], initial=0)
        )
        assert token_ids == b"".join(part.ids for part in parts)
        assert (
            np.array([sum(lengths), len(lengths), np.square(lengths).sum()])
            <= capacity.limits
        ).all()


def test_empty_input_returns_no_sequences(documents, tokenizer_file):
    packing = pack_documents(documents([]), tokenizer_file, END_ID)
    assert packing.pieces().isEmpty() and packing.sequences().isEmpty()


def test_packing_and_sequence_assembly_share_one_shuffle(documents, tokenizer_file):
    packing = pack_documents(documents(make_edge_case_rows()), tokenizer_file, 2)
    assert (
        get_executed_plan(packing.sequences()).count("Exchange hashpartitioning") == 1
    )
