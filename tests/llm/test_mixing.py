import math
from collections import Counter
from itertools import count

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from feedweir.llm.mixing import (
    Mixture,
    mix_sources,
    poisson_quantile,
    compute_repetition_rates,
)
from tests.llm.support import make_edge_case_rows
from tests.support import assert_rows_equal, to_multiset

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture
def corpus(spark):
    """Return a skewed corpus with one dominant source and a rare source of only ten documents."""
    source_expr = "CASE WHEN id < 10 THEN 'rare' WHEN id % 10 = 0 THEN NULL WHEN id % 10 = 1 THEN 'junk' ELSE 'web' END"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('x', int(id % 7)) AS text", f"{source_expr} AS source"
    )


def test_poisson_quantile_matches_reference_inverse_cdf(frame):
    def compute_quantile(probability, mean):
        cdf = 0
        for k in count():
            cdf += (
                math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else 1
            )
            if cdf >= probability:
                return k

    means = (0.0, 1e-9, 0.3, 1.0, 7.5, 170.0, 190.0, 900.0, 20_000.0)
    cases = [
        (probability, mean)
        for probability in (1e-12, 0.01, 0.37, 0.5, 0.93, 0.999999)
        for mean in means
    ]
    actual_df = frame(cases, "p double, mean double").withColumn(
        "k", poisson_quantile(col("p"), col("mean"))
    )
    assert_rows_equal(actual_df, [(*case, compute_quantile(*case)) for case in cases])


def test_computes_repetition_rates_from_source_weights_and_sizes(documents):
    df = documents([(1, "x" * 90, "a"), (2, "é" * 5, None), (3, None, "blank")], SCHEMA)
    rates_df = compute_repetition_rates(
        df, Mixture({None: 3}, default_weight=1, size_exponent=0.5, epochs=2)
    )
    actual = {source: stats for source, *stats in rates_df.collect()}
    assert actual == {
        "a": pytest.approx([90, 0.5, 10 / 9]),
        None: pytest.approx([10, 0.5, 10]),
        "blank": [0, 0, 0],
    }


def test_mix_matches_weights_with_poisson_counts_in_random_order(corpus):
    mixed_df = mix_sources(corpus, Mixture({"web": 5, None: 4, "rare": 1}), size=lit(1))
    rows = mixed_df.select("row.doc_id", "copy", "copies", "source").collect()
    shares = {
        source: size / 20_000
        for source, size in Counter(row.source for row in rows).items()
    }
    assert shares == pytest.approx({"web": 0.5, None: 0.4, "rare": 0.1}, abs=0.015)

    copy_counts = {row.doc_id: row.copies for row in rows}
    assert_rows_equal(
        [row[:2] for row in rows],
        [(doc_id, copy) for doc_id, n in copy_counts.items() for copy in range(n)],
    )
    null_source_counts = [
        copy_counts.get(doc_id, 0) for doc_id in range(10, 20_000, 10)
    ]
    assert np.var(null_source_counts) == pytest.approx(
        np.mean(null_source_counts), rel=0.15
    )
    doc_ids = np.array([row.doc_id for row in rows])
    assert abs(np.corrcoef(doc_ids[1:], doc_ids[:-1])[0, 1]) < 0.03


def test_mix_depends_on_seed_but_not_partitioning(corpus):
    def sample_rows(df, seed):
        return to_multiset(
            mix_sources(
                df, Mixture(default_weight=1, size_exponent=1), seed=seed
            ).select("row.*", "copy")
        )

    assert (
        sample_rows(corpus, 1)
        == sample_rows(corpus.repartition(7), 1)
        != sample_rows(corpus, 2)
    )


def test_upsampling_preserves_edge_case_rows_and_schema(documents):
    df = documents([(*row, None) for row in make_edge_case_rows()], SCHEMA)
    mixed_df = mix_sources(df, Mixture({None: 1}, epochs=20)).select("row.*")
    assert mixed_df.dtypes == df.dtypes and set(to_multiset(mixed_df)) == set(
        to_multiset(df)
    )


def test_empty_input_or_unweighted_sources_return_no_rows(documents):
    assert mix_sources(documents([], SCHEMA), Mixture(default_weight=1)).isEmpty()
    assert mix_sources(
        documents([(1, "a", "web")], SCHEMA), Mixture({"absent": 1})
    ).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        Mixture({"web": -1})
