"""Test the built-in queries against reference computations on the generated tables."""

import hashlib
import math
import zlib

import numpy as np
import pytest

from feedweir.llm import queries, queries_sql
from tests.support import assert_rows_equal, assert_tables_equal, run_sql


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in run_sql("FROM documents ORDER BY doc_id", data_dir).to_pylist()
    }


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_top_matches, queries_sql.TOP_INNER_PRODUCTS),
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENT_GROUPS),
    ],
    ids=["top matches", "similar documents"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_tables_equal(query(spark, data_dir), run_sql(statement, data_dir))


def test_approximate_neighbours_reach_90_percent_recall(spark, data_dir):
    table = run_sql("SELECT vec_id, embedding FROM embeddings", data_dir).to_pydict()
    vectors = dict(zip(table["vec_id"], np.array(table["embedding"]), strict=True))
    exact = {
        (query_id, vec_id): distance
        for query_id in vectors
        if query_id % 100 == 0
        for distance, vec_id in sorted(
            (math.dist(vectors[query_id], vector), i) for i, vector in vectors.items()
        )[1:11]
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in queries.approximate_neighbours(spark, data_dir).collect()
    }
    assert len(actual) == len(exact) and len(actual.keys() & exact.keys()) >= 0.9 * len(
        exact
    )
    assert all(
        actual[pair] == pytest.approx(exact[pair], abs=1e-12)
        for pair in actual.keys() & exact.keys()
    )


def test_token_files_contain_token_ids_for_every_document(
    spark, data_dir, texts, ids_of
):
    expected, start = [], 0
    for doc_id, token_ids in zip(texts, map(ids_of, texts.values()), strict=True):
        expected.append((doc_id, start, len(token_ids), checksum(token_ids)))
        start += len(token_ids)
    assert_rows_equal(queries.token_file_digest(spark, data_dir), expected)


def test_packed_sequence_count_is_within_one_percent_of_lower_bound(
    spark, data_dir, texts, ids_of
):
    token_ids = {i: ids_of(text) for i, text in texts.items()}
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert all(
        piece.ids_crc32
        == checksum(token_ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == (
        total_tokens := sum(map(len, token_ids.values()))
    )
    assert len({piece.sequence_id for piece in pieces}) < 1.01 * total_tokens / 1024


def test_license_report_flags_exactly_the_documents_with_license_notices(
    spark, data_dir, texts
):
    license_by_keyword = {
        "MIT License": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    license_by_keyword["rights reserved"] = "LicenseRef-All-Rights-Reserved"
    expected = [
        (
            i,
            next(
                (
                    name
                    for keyword, name in license_by_keyword.items()
                    if keyword in text
                ),
                None,
            ),
        )
        for i, text in texts.items()
    ]
    assert_rows_equal(
        queries.license_report(spark, data_dir).select("doc_id", "license"), expected
    )


def test_quality_selection_and_cross_entropy_scores_agree_with_labels(spark, data_dir):
    labels_df = queries.read_quality_labels(spark, data_dir)
    scored_df = queries.quality_selection(spark, data_dir).join(
        queries.cross_entropy_scores(spark, data_dir), "doc_id"
    )
    labelled_pdf = scored_df.join(labels_df, "doc_id").toPandas()
    assert (labelled_pdf.selected == labelled_pdf.good).mean() > 0.98
    assert labelled_pdf.score[labelled_pdf.good].median() < labelled_pdf.score[
        ~labelled_pdf.good
    ].quantile(0.1)


def test_balanced_mix_approximately_preserves_corpus_size(spark, data_dir, texts):
    rows = queries.balanced_mix(spark, data_dir).collect()
    assert all(row.text == texts[row.doc_id] for row in rows) and len(
        rows
    ) == pytest.approx(len(texts), rel=0.1)
