"""Tests for limiting the size of Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, repeat

from feedweir.llm.tasks import MAX_BATCH_BYTES_KEY, SLICE_BYTES, limit_arrow_batch_size

TEXT_BYTES = 10_000


@limit_arrow_batch_size
def get_batch_lengths(documents):
    lengths_df = documents.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n bigint",
    )
    return [row.n for row in lengths_df.collect()]


@pytest.fixture
def long_texts(spark):
    return spark.range(1000, numPartitions=1).select(
        repeat(lit("x"), TEXT_BYTES).alias("text")
    )


def test_workers_receive_all_rows_in_bounded_batches(spark, long_texts):
    lengths = get_batch_lengths(long_texts)
    assert sum(lengths) == 1000 and max(lengths) <= SLICE_BYTES // TEXT_BYTES + 1
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None


def test_respects_batch_size_set_in_session_config(spark, settings, long_texts):
    settings({MAX_BATCH_BYTES_KEY: "32m"})
    assert get_batch_lengths(documents=long_texts) == [1000]
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "32m"


def test_restores_session_config_when_operator_fails(spark, long_texts):
    with pytest.raises(ZeroDivisionError):
        limit_arrow_batch_size(lambda documents: 1 / 0)(long_texts)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
