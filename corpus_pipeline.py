"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages but
the last preserve the input columns. ``run`` materializes each stage's output in the shared checkpoint
directory, so losing an executor only reruns that executor's tasks. Only the final output is retained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedweir.llm.corpus import filter_by_ids
from feedweir.llm.importance import classify_quality
from feedweir.llm.jaccard_join import drop_near_duplicates
from feedweir.llm.mixing import mix_sources
from feedweir.llm.packing import pack_documents
from feedweir.llm.pii import redact_pii
from feedweir.llm.queries import (
    BALANCED_SOURCES,
    END_ID,
    SEQUENCE_CAPACITY,
    TOKENIZER,
    load,
    read_quality_labels,
)
from feedweir.llm.tokenizer import tokenizer_path
from feedweir.storage.locations import ManagedFolders, scratch_path
from feedweir.storage.parquet import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents selected by importance resampling. Rows with no id or no words are dropped."""
    return filter_by_ids(
        docs,
        classify_quality(docs, read_quality_labels(spark, sf_dir)).filter("selected"),
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, using a Jaccard similarity threshold of 0.8 on five-word shingles.

    Each cluster keeps a single row with its lowest id. Rows with no words are retained.
    """
    return drop_near_duplicates(docs, words_per_shingle=5, threshold=0.8)


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. Rows without PII, including null texts, are unchanged."""
    return redact_pii(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to balance the sources, then shuffle them.

    Null is treated as its own source. Upsampled copies keep the original id.
    """
    return mix_sources(docs, BALANCED_SOURCES).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including duplicates, and return one row per training sequence.

    A null or empty text contributes only its end token.
    """
    return pack_documents(
        docs, tokenizer_path(TOKENIZER), END_ID, SEQUENCE_CAPACITY
    ).sequences()


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("personal_data", mask_pii),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the ``documents`` table in ``sf_dir``. Empty input gives an empty result.

    Each checkpoint is deleted once the next one is written, so at most two exist at a time.
    """
    docs = load(spark, sf_dir, "documents")
    root = scratch_path(spark, "pipeline")
    checkpoints = ManagedFolders(spark)
    for _, stage in STAGES:
        previous_paths = list(checkpoints)
        docs = materialize(stage(spark, docs, sf_dir), checkpoints.new(root))
        for path in previous_paths:
            checkpoints.remove(path)
    return docs
