import math
import random
from collections import Counter

import numpy as np
import pytest

from feedweir.llm.cross_entropy import BigramSettings, cross_entropy_difference
from tests.llm.support import make_edge_case_rows, generate_text

END, UNKNOWN = object(), object()


def brute_force_losses(rows, target_ids, settings):
    """Compute leave-one-out losses by refitting the target and background models for each document."""
    rows = [
        (doc_id, (text or "").split()) for doc_id, text in rows if doc_id is not None
    ]
    word_counts = Counter(
        word for doc_id, words in rows if doc_id in target_ids for word in words
    )
    vocab = {word for word, n in word_counts.items() if n >= settings.min_count}
    sequences = [
        [END, *(word if word in vocab else UNKNOWN for word in words), END]
        for _, words in rows
    ]
    bigrams = [Counter(zip(tokens, tokens[1:], strict=False)) for tokens in sequences]
    background = sum(bigrams, Counter())
    target = sum(
        (
            counts
            for counts, (doc_id, _) in zip(bigrams, rows, strict=True)
            if doc_id in target_ids
        ),
        Counter(),
    )

    def compute_loss(doc_bigrams, model, target_size):
        context_counts = Counter()
        unigram_counts = Counter()
        scale = target_size / max(model.total(), 1)
        for (context, word), n in model.items():
            context_counts[context] += n * scale
            unigram_counts[word] += n * scale
        bits = 0
        for (context, word), n in doc_bigrams.items():
            smoothed = model[context, word] * scale + settings.strength * (
                unigram_counts[word] + 1
            ) / (target_size + len(vocab) + 2)
            bits -= n * math.log2(
                smoothed / (context_counts[context] + settings.strength)
            )
        return bits / doc_bigrams.total()

    for (doc_id, _), doc_bigrams in zip(rows, bigrams, strict=True):
        target_model = target - doc_bigrams if doc_id in target_ids else target
        losses = [
            compute_loss(doc_bigrams, model, target_model.total())
            for model in (target_model, background - doc_bigrams)
        ]
        yield doc_id, doc_bigrams.total(), doc_id in target_ids, *losses, losses[
            0
        ] - losses[1]


@pytest.mark.parametrize(
    ("model", "block_tokens"),
    [(BigramSettings(), 1 << 20), (BigramSettings(min_count=8, strength=3), 9000)],
)
def test_losses_match_leave_one_out_reference(documents, frame, model, block_tokens):
    rng = random.Random(1)
    rows = [
        *((doc_id, generate_text(rng, rng.randint(1, 60), 40)) for doc_id in range(80)),
        *make_edge_case_rows(),
    ]
    target_ids = [*range(0, 80, 3), 0, 10_000, 10_003, 777_777]
    target_df = frame([(doc_id,) for doc_id in (*target_ids, None)], "doc_id bigint")
    actual = cross_entropy_difference(
        documents(rows), target_df, model, block_tokens
    ).collect()
    np.testing.assert_allclose(
        sorted(actual), sorted(brute_force_losses(rows, target_ids, model)), atol=1e-9
    )


def test_word_seen_twice_stays_in_vocabulary_for_large_target(documents, frame):
    rows = list(
        enumerate(
            [
                *["ta " * 700_000] * 3,
                "rare pair",
                "rare pair",
                "rare pair",
                "other junk",
            ]
        )
    )
    target_df = frame([(doc_id,) for doc_id in range(5)], "doc_id bigint")
    actual = sorted(cross_entropy_difference(documents(rows), target_df).collect())
    assert actual[5].target_loss < actual[6].target_loss
    np.testing.assert_allclose(
        actual, sorted(brute_force_losses(rows, range(5), BigramSettings())), atol=1e-9
    )


@pytest.mark.parametrize(
    "texts", [["a b c", "", "c b d", None, "d e a", "e f b"], ["", None, " "]]
)
def test_counts_words_across_blocks_including_empty_blocks(documents, frame, texts):
    rows = list(enumerate(texts))
    target_df = frame([(doc_id,) for doc_id in range(5)], "doc_id bigint")
    actual = sorted(
        cross_entropy_difference(documents(rows), target_df, block_tokens=1).collect()
    )
    np.testing.assert_allclose(
        actual, sorted(brute_force_losses(rows, range(5), BigramSettings())), atol=1e-9
    )


def test_identifies_unlabelled_target_text_by_word_order_alone(documents, frame):
    rng = random.Random(2)
    word_lists = [sorted(generate_text(rng, 100, 30).split()) for _ in range(300)]
    rows = [
        (i, " ".join(words if i % 2 else rng.sample(words, 100)))
        for i, words in enumerate(word_lists)
    ]
    scores_df = cross_entropy_difference(
        documents(rows), frame([(i,) for i in range(1, 150, 2)], "doc_id bigint")
    )
    assert all(
        (score < 0) == (i % 2 == 1)
        for i, score in scores_df.filter("doc_id >= 150")["doc_id", "score"].collect()
    )


def test_handles_empty_target_and_empty_input(documents):
    assert {
        row.score
        for row in cross_entropy_difference(
            documents(make_edge_case_rows()), documents([])
        ).collect()
    } == {0}
    assert cross_entropy_difference(documents([]), documents([(1, "a")])).isEmpty()
