import random
from itertools import combinations

import pytest

from feedweir.llm.license_templates import (
    MIT_TEXT,
    RESTRICTED,
    TEMPLATES,
    LicenseTemplate,
)
from feedweir.llm.licenses import scan_licenses
from feedweir.llm.patience import align, longest_increasing_subsequence
from tests.llm.support import make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, get_executed_plan


def test_longest_increasing_subsequence_is_valid_and_optimal():
    rng = random.Random(1)
    for _ in range(200):
        values = rng.sample(range(20), rng.randint(0, 9))
        actual = [
            value
            for _, value in longest_increasing_subsequence(list(enumerate(values)))
        ]
        assert (
            actual == sorted(actual) == [value for value in values if value in actual]
        )
        assert not any(
            list(candidate) == sorted(candidate)
            for candidate in combinations(values, len(actual) + 1)
        )


def test_alignment_pairs_equal_words_in_order_with_no_common_words_in_gaps():
    rng = random.Random(2)
    for _ in range(500):
        text, template = (
            rng.choices("abcdefgh", k=rng.randint(0, 14)) for _ in range(2)
        )
        pairs = align(text, template)
        assert all(
            text[text_index] == template[template_index]
            for text_index, template_index in pairs
        )
        boundaries = [(-1, -1), *pairs, (len(text), len(template))]
        for (a, b), (c, d) in zip(boundaries, boundaries[1:], strict=False):
            assert (
                a < c and b < d and not set(text[a + 1 : c]) & set(template[b + 1 : d])
            )


def test_alignment_anchors_unique_words_before_matching_repeated_words():
    assert align("xAuByuCz", "qAvuwBuCr") == [(1, 1), (2, 3), (3, 5), (5, 6), (6, 7)]
    assert align("xAuuuy", "quuuAr") == [(1, 4)]


def test_each_template_matches_its_own_license(documents):
    rows = [
        (i, f"Some words first. {template.text} And more.")
        for i, template in enumerate(TEMPLATES)
    ]
    scanned_df = scan_licenses(documents(rows)).selectExpr(
        "doc_id", "license", "terms", "coverage", "size(matches)"
    )
    assert_rows_equal(
        scanned_df,
        [
            (i, template.license, template.terms, 1.0, 1)
            for i, template in enumerate(TEMPLATES)
        ],
    )
    assert "Exchange" not in get_executed_plan(scanned_df)


def test_reports_offsets_of_edited_and_repeated_notices(documents):
    # Simulate a license that was reworded and formatted as a block comment.
    edited = MIT_TEXT.replace("any person", "anyone at all").replace("merge, ", "")
    edited = edited.replace("\n", "\n * ").strip(" *\n.")
    notice = "RELEASED under\nthe MIT license"
    reserved = "All rights reserved"
    text = f"🌧 {generate_text(random.Random(3), 50_000)} the the {edited}. {notice}, {notice}. {reserved}"
    [row] = scan_licenses(documents([(1, text)])).collect()
    assert [text[match.start : match.end] for match in row.matches] == [
        edited,
        notice,
        notice,
        reserved,
    ]
    assert 0.95 < row.matches[0].coverage < 1 and row.terms == RESTRICTED


def test_license_match_spans_inserted_paragraph_of_any_length(documents):
    # Insert synthetic paragraphs, with and without words that occur in the license.
    clause = "The licensee shall send a postcard to the authors of this software. "
    paragraphs = [
        *(generate_text(random.Random(4), length) for length in (25, 60, 5000)),
        clause * 3,
        clause * 200,
    ]
    texts = [
        MIT_TEXT.replace("THE SOFTWARE IS", f"{paragraph} THE SOFTWARE IS").strip(".\n")
        for paragraph in paragraphs
    ]
    scanned_df = scan_licenses(documents(list(enumerate(texts)))).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert_rows_equal(
        scanned_df.drop("terms"),
        [(i, "MIT", 1.0, 0, len(text)) for i, text in enumerate(texts)],
    )


def test_nested_notice_and_distant_license_copy_match_separately(documents):
    # Embed a more restrictive notice in the middle of a license.
    filler = generate_text(random.Random(5), 100)
    license_with_notice = MIT_TEXT.replace(
        "THE SOFTWARE IS", f"{filler} All rights reserved. THE SOFTWARE IS"
    )
    [row] = scan_licenses(
        documents([(1, f"{license_with_notice} {filler} {MIT_TEXT}")])
    ).collect()
    assert [match.license for match in row.matches] == [
        "MIT",
        "LicenseRef-All-Rights-Reserved",
        "MIT",
    ]
    assert {match.coverage for match in row.matches} == {
        1.0
    } and row.terms == RESTRICTED


def test_ignores_scattered_or_reordered_words_and_unknown_licenses(documents):
    texts = [
        "All of you know that these rights were once reserved",
        "Reserved rights, all!",
        "Released under the Zlib License",
        "Released under the Zlib License, unlike the one from MIT",
        "Licensed under the Apache License, Version 1.0",
        " ".join(sorted(MIT_TEXT.split())),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    scanned_df = scan_licenses(documents(rows)).selectExpr(
        "doc_id", "license", "coverage", "size(matches)"
    )
    assert_rows_equal(
        scanned_df,
        [(doc_id, None, None, 0) for doc_id, _ in rows if doc_id is not None],
    )


@pytest.mark.parametrize(("min_coverage", "coverage"), [(0.8, 0.8), (0.81, None)])
def test_templates_and_min_coverage_are_configurable(documents, min_coverage, coverage):
    templates = [
        LicenseTemplate(
            "house", RESTRICTED, "Nur für den internen Gebrauch", "internen"
        )
    ]
    scanned_df = scan_licenses(
        documents([(1, "„NUR FÜR internen Gebrauch“")]), templates, min_coverage
    )
    assert_rows_equal(scanned_df.select("coverage"), [(coverage,)])


def test_empty_input_returns_no_rows(documents):
    assert scan_licenses(documents([])).isEmpty()
