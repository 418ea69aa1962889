import math
import random
from collections import Counter

import numpy as np
import pytest

from feedweir.llm.importance import (
    ImportanceModel,
    NgramFeatures,
    classify_quality,
    gumbel_top_k,
    find_weight_threshold,
)
from tests.llm.support import make_edge_case_rows, generate_text
from tests.support import assert_rows_equal

LABELS_SCHEMA = "doc_id bigint, good boolean"


def test_log_weights_match_exact_ngram_counts(documents):
    def extract_ngrams(text):
        words = (text or "").split()
        return [*words, *zip(words, words[1:], strict=False)]

    rng = random.Random(1)
    rows = [
        (i, generate_text(rng, rng.randint(1, 40), 6 if i % 2 else 12))
        for i in range(60)
    ] + [(60, ""), (61, None)]
    target, raw = (
        Counter(ngram for _, text in subset for ngram in extract_ngrams(text))
        for subset in (rows[1::2], rows)
    )
    ratios = {
        ngram: (target[ngram] + 2) / (raw[ngram] * target.total() / raw.total() + 2)
        for ngram in raw
    }
    expected = {
        i: (
            100 * np.mean([math.log(ratios[g]) for g in extract_ngrams(text)])
            if text
            else None
        )
        for i, text in rows
    }
    model = ImportanceModel.fit(
        documents(rows[1::2]), documents(rows), NgramFeatures(2, 1 << 20), smoothing=2
    )
    assert dict(
        model.log_weights(documents(rows), length=100).collect()
    ) == pytest.approx(expected)


def test_gumbel_top_k_samples_exactly_k_rows_proportional_to_weight(spark):
    weights_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "ln(nullif(id % 3 * (id % 3), 0)) AS log_weight"
    )
    ranked_pdf = gumbel_top_k(weights_df, 1500).toPandas()
    assert (
        sorted(ranked_pdf.draw) == list(range(1, 60_001))
        and ranked_pdf.selected.sum() == 1500
    )
    assert Counter(ranked_pdf.doc_id[ranked_pdf.selected] % 3) == pytest.approx(
        {1: 300, 2: 1200}, abs=45
    )
    assert_rows_equal(
        gumbel_top_k(weights_df.repartition(5), 1500), gumbel_top_k(weights_df, 1500)
    )


def test_threshold_is_midway_between_classes_despite_label_noise(frame):
    examples = [
        (-90.5, False),
        (-40.5, False),
        (-70.0, True),
        (-35.2, False),
        (5.5, True),
        (9.0, True),
        (None, False),
    ]
    assert (
        find_weight_threshold(frame(examples, "log_weight double, good boolean")) == -15
    )


@pytest.mark.parametrize("max_labels", [10_000, 150])
def test_quality_classifier_generalises_to_unlabelled_documents(
    documents, frame, max_labels
):
    # Corrupt synthetic text to create low-quality examples.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: "ri " * len(text.split()),
    ]
    rng = random.Random(2)
    is_good = [doc_id % 5 > 0 for doc_id in range(900)]
    texts = [generate_text(rng, rng.randint(20, 200), 300) for _ in is_good]
    rows = [
        (i, text if is_good[i] else rng.choice(corruptions)(text))
        for i, text in enumerate(texts)
    ]
    labels_df = frame(
        [*list(enumerate(is_good))[:400], (1, None), (None, True), (2, True)],
        LABELS_SCHEMA,
    )
    selected = dict(
        classify_quality(documents(rows), labels_df, max_labels=max_labels)[
            "doc_id", "selected"
        ].collect()
    )
    assert np.mean([selected[i] == is_good[i] for i in range(400, 900)]) >= 0.98


def test_selects_all_non_blank_documents_when_labels_are_empty(documents, frame):
    actual_df = classify_quality(
        documents(make_edge_case_rows()), frame([], LABELS_SCHEMA)
    ).select("doc_id", "selected")
    assert_rows_equal(
        actual_df,
        [
            (doc_id, bool((text or "").split()))
            for doc_id, text in make_edge_case_rows()
            if doc_id is not None
        ],
    )


def test_empty_input_returns_no_rows(documents, frame):
    assert classify_quality(
        documents([]), frame([(1, True), (2, False)], LABELS_SCHEMA)
    ).isEmpty()
