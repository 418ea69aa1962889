"""End-to-end pipeline tests, plus per-stage tests on edge-case rows that upstream stages would filter out."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

import corpus_pipeline
from feedweir.llm import queries
from feedweir.storage.parquet import materialize
from tests.llm.support import make_edge_case_rows
from tests.support import write_parquet

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def folder(frame, tmp_path):
    """Return a data directory whose labels table has a single all-null row."""
    write_parquet(
        tmp_path / "labels.parquet",
        frame([(None,) * 3], "doc_id bigint, quality int, toxic int").toArrow(),
    )
    return str(tmp_path)


@pytest.fixture
def odd(documents):
    return documents(
        [(*row, None, None, None) for row in make_edge_case_rows()], SCHEMA
    )


def run_stages(spark, docs_df, data_dir):
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return [result.collect() for result in results]


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_pipeline_handles_edge_case_rows_and_extra_columns(
    spark, documents, folder, rows
):
    docs_df = documents([(*row, None, None, None) for row in rows], SCHEMA)
    _, filtered, deduplicated, masked, mixed, packed = run_stages(
        spark, docs_df, folder
    )
    assert (len(filtered), len(deduplicated), len(masked)) == (
        (8, 6, 6) if rows else (0, 0, 0)
    )
    assert {doc_id for row in packed for doc_id in row.doc_ids} == {
        row.doc_id for row in mixed
    }


def test_deduplication_removes_only_duplicate_text_and_duplicate_row(
    spark, odd, folder
):
    before = Counter(odd.collect())
    after = Counter(corpus_pipeline.deduplicate_documents(spark, odd, folder).collect())
    assert after <= before
    assert sorted((row.doc_id, row.text) for row in (before - after).elements()) == [
        make_edge_case_rows()[3],
        make_edge_case_rows()[5],
    ]


def test_pii_masking_leaves_edge_case_rows_unchanged(spark, odd, folder):
    assert Counter(corpus_pipeline.mask_pii(spark, odd, folder).collect()) == Counter(
        odd.collect()
    )


def test_mixing_samples_intact_edge_case_rows_regardless_of_partitioning(
    spark, odd, folder
):
    baseline, repartitioned = (
        corpus_pipeline.balance_sources(spark, df, folder).collect()
        for df in (odd, odd.repartition(3))
    )
    assert (
        baseline
        and set(baseline) <= set(odd.collect())
        and Counter(baseline) == Counter(repartitioned)
    )


def test_packing_includes_all_edge_case_rows_with_non_null_ids(
    spark, odd, folder, ids_of
):
    actual, expected = Counter(), Counter()
    for sequence in corpus_pipeline.pack_sequences(spark, odd, folder).collect():
        for doc_id, length in zip(sequence.doc_ids, sequence.lengths, strict=True):
            actual[doc_id] += length
    for doc_id, text in make_edge_case_rows():
        expected[doc_id] += len(ids_of(text))
    del expected[None]
    assert actual == expected


def test_run_preserves_input_and_cleans_up_intermediate_results(spark, odd, folder):
    write_parquet(Path(folder, "documents.parquet"), odd.toArrow())
    sequences_df = corpus_pipeline.run(spark, folder)
    (output_dir,) = {
        Path(urlparse(uri).path).parent for uri in sequences_df.inputFiles()
    }
    assert (
        list(output_dir.parent.iterdir()) == [output_dir] and sequences_df.count() > 0
    )
    assert queries.load(spark, folder, "documents").count() == len(
        make_edge_case_rows()
    )
