import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from feedweir.llm import jaccard_join
from feedweir.llm.components import connected_components
from feedweir.llm.jaccard_join import drop_near_duplicates, find_similar_groups
from feedweir.llm.parity_sketches import Band, hamming_distances
from tests.llm.support import make_edge_case_rows, generate_text
from tests.support import assert_rows_equal


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_groups(rows, n, threshold):
    def extract_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }

    docs = [
        (doc_id, extract_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    edges = [
        (i, j)
        for (i, (_, a)), (j, (_, b)) in combinations(enumerate(docs), 2)
        if a
        and (overlap := len(a & b))
        >= Fraction(str(threshold)) * (len(a) + len(b) - overlap)
    ]
    component_ids = find_connected_components(
        [doc_id for doc_id, _ in docs], [(docs[i][0], docs[j][0]) for i, j in edges]
    )
    degrees = np.bincount(np.ravel(edges), minlength=len(docs))
    return [
        (doc_id, len(shingles), component_ids[doc_id], degrees[i])
        for i, (doc_id, shingles) in enumerate(docs)
    ]


def make_near_duplicate_texts():
    """Generate edit chains and clusters spanning the similarity thresholds and size bands, plus shared passages."""
    rng = random.Random(1)
    texts = [
        "É a",
        "é A",
        "É\tA",
        "a\xa0b",
        "a b",
        "b a",
        "x x x x x x",
        "X x x x x x x x",
    ]
    for length in (6, 11, 13, 17, 33, 36, 64, 70, 130, 260, 520):
        words = generate_text(rng, length).split()
        for _ in range(12):
            texts += [" ".join(words)] * rng.choice([1, 1, 3])
            start = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
            words[start : start + rng.randint(0, 1 + length // 30)] = generate_text(
                rng, rng.randint(0, 2)
            ).split()
    passage = generate_text(rng, 100)
    texts += [
        f"{passage} {generate_text(rng, rng.randint(1, 25))}" for _ in range(90)
    ] + [generate_text(rng, 50)] * 120
    return list(zip(rng.sample(range(5000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("n", "threshold", "block"),
    [(3, 0.9, 2**18), (5, 0.8, 600), (1, 0.4, 900), (2, 1, 50)],
)
def test_groups_and_link_counts_match_brute_force(documents, n, threshold, block):
    rows = [
        *make_near_duplicate_texts(),
        *make_edge_case_rows(),
        (9000, make_edge_case_rows()[6][1] + " and more"),
    ]
    groups_df = find_similar_groups(documents(rows), n, threshold, block)
    assert_rows_equal(groups_df, brute_force_groups(rows, n, threshold))


def test_groups_are_unchanged_with_broadcast_joins_disabled(
    documents, monkeypatch, settings
):
    monkeypatch.setattr("feedweir.llm.stored.MAX_BROADCAST_BYTES", -1)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_rows_equal(
        find_similar_groups(documents(make_near_duplicate_texts())),
        brute_force_groups(make_near_duplicate_texts(), 5, 0.8),
    )


def test_groups_are_unchanged_with_link_counting_disabled(documents):
    expected = [
        row[:3] for row in brute_force_groups(make_near_duplicate_texts(), 5, 0.8)
    ]
    assert_rows_equal(
        find_similar_groups(
            documents(make_near_duplicate_texts()),
            block_shingles=300,
            count_links=False,
        ),
        expected,
    )


def test_large_near_duplicate_cluster_needs_few_comparisons_per_block(
    documents, monkeypatch
):
    original_links = jaccard_join._links
    tile_counts = []
    text = generate_text(random.Random(5), 103)
    monkeypatch.setattr(
        jaccard_join,
        "_links",
        lambda df, *args: tile_counts.append(df.count()) or original_links(df, *args),
    )
    cluster_df = documents([(doc_id, f"{text} {doc_id}") for doc_id in range(1000)])
    groups_df = find_similar_groups(cluster_df, block_shingles=1000, count_links=False)
    assert_rows_equal(groups_df.select("component_id").distinct(), [(0,)])
    assert 90 < sum(tile_counts) < 250


def test_deduplication_keeps_one_complete_row_per_group(documents):
    text = generate_text(random.Random(2), 200)
    rows = [
        (3, text),
        (1, f"{text} again"),
        (1, f"{text} again"),
        (2, "other"),
        (4, None),
        (5, None),
        (None, text),
    ]
    assert_rows_equal(drop_near_duplicates(documents(rows)), documents(rows[2:]))


def test_empty_input_returns_no_rows(documents):
    assert drop_near_duplicates(documents([])).isEmpty()


@pytest.mark.parametrize("threshold", [Fraction(9, 10), Fraction(4, 5), Fraction(1, 3)])
def test_pairs_at_similarity_threshold_pass_all_filters(threshold):
    rng = np.random.default_rng(3)
    for union_size in [*range(2, 300), 2047, 2048, 2200]:
        shingles = rng.integers(0, 2**64, union_size, np.uint64)
        num_differing = int(union_size * (1 - threshold))
        for num_left_only in {0, num_differing // 2} if num_differing else ():
            left, right = np.sort(
                shingles[: union_size - num_differing + num_left_only]
            ), np.sort(shingles[num_left_only:])
            assert (
                hamming_distances([left], [right], 1 + union_size // 64)[0, 0]
                <= num_differing
            )
            band_number = min(len(left), len(right)).bit_length()
            [a], [b] = (
                [x for x in Band.all_for(len(s), threshold) if x.number == band_number]
                for s in (left, right)
            )
            assert (
                len(np.setdiff1d(a.screening_keys(left), b.screening_keys(right)))
                <= a.allowance
            )
            assert (
                len(np.setdiff1d(b.screening_keys(right), a.screening_keys(left)))
                <= b.allowance
            )
            assert len(
                np.intersect1d(
                    np.sort(a.keys(left))[a.spare :], np.sort(b.keys(right))[b.spare :]
                )
            )


def test_connected_components_handles_long_paths_and_star_graphs(frame, tmp_path):
    rng = random.Random(4)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(500, 700)),
        (2000, 2000),
        (-1, 3000),
    ]
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = connected_components(
        frame(edges * 2, "a bigint, b bigint"), str(tmp_path / "rounds")
    )
    assert_rows_equal(
        actual_df,
        [
            (node, component)
            for node, component in component_ids.items()
            if node != component
        ],
    )
    assert len(list((tmp_path / "rounds").iterdir())) < 12
