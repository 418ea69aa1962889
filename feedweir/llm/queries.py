"""Queries that apply the operators to the ``documents``, ``labels`` and ``embeddings`` tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from feedweir.llm.corpus import ID
from feedweir.llm.cross_entropy import cross_entropy_difference
from feedweir.llm.importance import classify_quality
from feedweir.llm.jaccard_join import find_similar_groups
from feedweir.llm.licenses import scan_licenses
from feedweir.llm.mixing import Mixture, mix_sources
from feedweir.llm.packing import Capacity, pack_documents
from feedweir.llm.pii import find_pii
from feedweir.llm.pii_rules import PERSONAL_RULES
from feedweir.llm.threshold_search import (
    build_sorted_lists,
    quantize,
    top_inner_products,
)
from feedweir.llm.token_shards import read_token_shards, write_token_shards
from feedweir.llm.tokenizer import tokenizer_path
from feedweir.llm.vantage_trees import build_vantage_trees, nearest_neighbours
from feedweir.llm.vectors import VEC_ID
from feedweir.storage.locations import scratch_path

TOKENIZER, END_ID = "byte_bpe_50k.json", 2
SEQUENCE_CAPACITY = Capacity(tokens=1024)
RELAXATION = 2.0

# Include every source, with a share proportional to the square root of its size.
BALANCED_SOURCES = Mixture(default_weight=1.0, size_exponent=0.5)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ``good`` flag per labelled document, excluding those that are well written but toxic."""
    is_toxic = col("toxic").eqNullSafe(1)
    is_well_written = col("quality") == 1
    labels = load(spark, data_dir, "labels").filter(~(is_well_written & is_toxic))
    return labels.select(ID, is_well_written.alias("good"))


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th vector, quantized in steps of 1/256."""
    vectors = quantize(load(spark, data_dir, "embeddings"), 256)
    return top_inner_products(
        build_sorted_lists(vectors), vectors.filter(col(VEC_ID) % 50 == 0), k=5
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the strictest license each document names or quotes, along with the span of every license match."""
    return scan_licenses(load(spark, data_dir, "documents")).withColumn(
        "matches", _format_spans(col("matches"), "license")
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to those labelled good, and whether resampling selects it."""
    return classify_quality(
        load(spark, data_dir, "documents"), read_quality_labels(spark, data_dir)
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for every 100th vector with a relaxed vantage-point tree search."""
    vectors = load(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_vantage_trees(vectors),
        vectors.filter(col(VEC_ID) % 100 == 0),
        10,
        RELAXATION,
    )


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token shards, then read back each document's offset, length and checksum."""
    folder = scratch_path(spark, "tokens")
    write_token_shards(
        load(spark, data_dir, "documents"), folder, tokenizer_path(TOKENIZER), END_ID
    )
    return read_token_shards(spark, folder).select(
        ID, "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, at 90% or higher Jaccard similarity of three-word shingles."""
    return find_similar_groups(
        load(spark, data_dir, "documents"), words_per_shingle=3, threshold=0.9
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return the position of each document piece."""
    pieces = pack_documents(
        load(spark, data_dir, "documents"),
        tokenizer_path(TOKENIZER),
        END_ID,
        SEQUENCE_CAPACITY,
    ).pieces()
    return pieces.select(
        ID,
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled corpus of the same size with large sources downweighted, one row per document copy."""
    mix = mix_sources(load(spark, data_dir, "documents"), BALANCED_SOURCES)
    return mix.select(
        f"row.{ID}", "copy", "copies", "source", "target_share", "rate", "row.text"
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between a model of those labelled good and a full-corpus model."""
    return cross_entropy_difference(
        load(spark, data_dir, "documents"),
        read_quality_labels(spark, data_dir).filter("good"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of rule-based email, IP, card and phone matches."""

    def count_matches(rank: int) -> Column:
        return size(F.filter("spans", lambda span: span["rank"] == rank)).cast("bigint")

    rule_spans = F.filter("spans", lambda span: span["rank"] < len(PERSONAL_RULES))
    return find_pii(load(spark, data_dir, "documents")).select(
        ID,
        *(
            count_matches(rank).alias(f"n_{rule.kind}")
            for rank, rule in enumerate(PERSONAL_RULES)
        ),
        sha2(_format_spans(rule_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def _format_spans(spans: Column, label_field: str = "kind") -> Column:
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )
