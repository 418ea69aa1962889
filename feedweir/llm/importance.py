"""Select documents that resemble a target by importance resampling (Xie et al., 2023).

Two generative bag-of-n-grams models are fitted on hashed word n-grams: one on the target, the other on the
raw corpus. Their likelihood ratio is a document's importance weight. Adding Gumbel noise to the log
weights and taking the top k samples k documents without replacement, in proportion to those weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, floor, isnotnull, log

from feedweir.llm.corpus import ID, TEXT, select_texts, uniform, filter_by_ids
from feedweir.llm.stored import MaterializedFrame, store
from feedweir.llm.tasks import Batches, limit_arrow_batch_size, map_texts
from feedweir.llm.words import EncodedWords
from feedweir.operators.ids import assign_sequential_ids

# One in this many positive examples is held out of the target to calibrate the sample size.
HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class NgramFeatures:
    """Word n-grams of up to ``order`` words, hashed into ``buckets`` features. Case and punctuation are preserved."""

    order: int = 3
    buckets: int = 1 << 18

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the text index and feature index of every occurrence."""
        words = EncodedWords.split(texts)
        for hashes, is_complete in words.ngrams(self.order):
            yield words.owners[is_complete], (
                (hashes[is_complete] >> 32) * np.uint64(self.buckets) >> 32
            ).view(np.int64)

    def count(self, documents: DataFrame) -> np.ndarray:
        """Count the occurrences of each feature across all texts. Each task pre-aggregates before the shuffle."""
        partial_counts = map_texts(
            select_texts(documents).drop(ID),
            self._count,
            "feature bigint, count bigint",
        )
        totals = (
            partial_counts.groupBy("feature")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        return np.bincount(
            totals["feature"].to_numpy(), totals["count"].to_numpy(), self.buckets
        )

    def _count(self, batches: Batches) -> Batches:
        counts = np.zeros(self.buckets, np.int64)
        for batch in batches:
            for _, feature_indices in self.of(batch[TEXT]):
                counts += np.bincount(feature_indices, minlength=self.buckets)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "count": counts[counts > 0]}
        )


@dataclass(frozen=True)
class ImportanceModel:
    """Per-feature log ratios of target probability to raw corpus probability."""

    features: NgramFeatures
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        raw: DataFrame,
        features: NgramFeatures = NgramFeatures(),
        smoothing: float = 10.0,
    ) -> ImportanceModel:
        """Fit the model from the feature counts of both corpora.

        The raw counts are scaled to the target size, and ``smoothing`` is added to both. Features too rare
        to estimate reliably therefore have a ratio near 1, as do all features if the target is empty.
        """
        observed = features.count(target)
        raw_counts = features.count(raw)
        expected = raw_counts * (observed.sum() / max(raw_counts.sum(), 1))
        return cls(features, np.log((observed + smoothing) / (expected + smoothing)))

    def log_weights(self, documents: DataFrame, length: int = 256) -> DataFrame:
        """Compute each document's ``log_weight``, which is null if the document has no words.

        The full text is scored and the result is normalized to ``length`` n-grams, so long documents do not
        outweigh short ones of the same quality. A lower ``length`` makes sampling more random.
        """
        broadcast_ratios = documents.sparkSession.sparkContext.broadcast(
            self.log_ratios * length
        )
        score_fn = partial(_score_batches, self.features, broadcast_ratios)
        return map_texts(
            select_texts(documents), score_fn, "doc_id bigint, log_weight double"
        )


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, the 1-based sampling rank ``draw``, and a ``selected`` flag for the top k.

    Ranking uses range partitioning, so k can be any fraction of the corpus. Rows with a null weight
    rank last and are never selected.
    """
    noise = -log(-log(uniform("gumbel", seed, ID)))
    keyed = weights.select(ID, "log_weight", (-col("log_weight") - noise).alias("key"))
    ranked = assign_sequential_ids(
        keyed, start=1, order_by=["key", ID], id_column="draw"
    ).drop("key")
    return ranked.withColumn("selected", (col("draw") <= k) & isnotnull("log_weight"))


@limit_arrow_batch_size
def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    max_labels: int = 500_000,
    seed: int = 0,
) -> DataFrame:
    """Resample a corpus to favour good documents, returning ``doc_id``, ``log_weight``, ``draw`` and ``selected``.

    ``labels`` has a ``doc_id`` and a boolean ``good`` for a subset of documents; at most ``max_labels`` are
    used, sampled by hash. Most positive examples form the target. The held-out positives and the negatives
    determine a weight threshold, and k is the number of documents at or above it. If either class has no
    examples, every document that contains words is selected. The raw model is fitted on all documents.

    Null or empty text is never selected, and long text is not truncated. Duplicate rows are sampled and returned
    once per occurrence, and ties go to the smaller id. Rows with a null id are dropped and null labels are
    ignored. A document with conflicting labels is treated as negative. Empty input returns no rows.
    """
    examples = (
        labels.select(ID, "good")
        .dropna()
        .groupBy(ID)
        .agg(bool_and("good").alias("good"))
    )
    examples = _sample_labels(store(examples), max_labels, seed)
    in_target = col("good") & (uniform("held out", seed, ID) * HOLDOUT_MODULUS >= 1)
    model = ImportanceModel.fit(
        filter_by_ids(select_texts(documents), examples.filter(in_target)),
        documents,
        features,
    )
    weights = store(model.log_weights(documents)).rows
    threshold = find_weight_threshold(
        weights.join(store(examples.filter(~in_target)).side(), ID)
    )
    return gumbel_top_k(
        weights, weights.filter(col("log_weight") >= threshold).count(), seed
    )


def find_weight_threshold(examples: DataFrame) -> float:
    """Return the ``log_weight`` threshold that minimizes classification errors against the ``good`` label.

    Weights are binned by integer, and the threshold is the midpoint of the widest gap with the fewest errors.
    Only a histogram is collected to the driver; its size depends on the range of the weights, not the row count.
    """
    bins = examples.filter(isnotnull("log_weight")).groupBy(
        floor("log_weight").alias("floor")
    )
    histogram = np.array(
        sorted(bins.agg(count_if("good"), count_if(~col("good"))).collect())
    ).reshape(-1, 3)
    bin_starts, positives, negatives = histogram.T
    if len(bin_starts) < 2 or not positives.any() or not negatives.any():
        return -math.inf
    errors = (np.cumsum(positives) + negatives.sum() - np.cumsum(negatives))[:-1]
    best = np.lexsort((-np.diff(bin_starts), errors))[0]
    return (
        float(bin_starts[best] + 1 + bin_starts[best + 1]) / 2
        if errors[best] < negatives.sum()
        else -math.inf
    )


def _sample_labels(labels: MaterializedFrame, max_labels: int, seed: int) -> DataFrame:
    """Sample labels by hash, pre-filtering so the single task that applies the limit receives few excess rows."""
    if labels.count <= max_labels:
        return labels.rows
    sample_key = uniform("labels", seed, ID)
    return store(
        labels.rows.filter(sample_key < 2 * max_labels / labels.count)
        .orderBy(sample_key, ID)
        .limit(max_labels)
    ).rows


def _score_batches(
    features: NgramFeatures, log_ratios: Broadcast, batches: Batches
) -> Batches:
    for batch in batches:
        totals, counts = np.zeros((2, batch.num_rows))
        for doc_indices, feature_indices in features.of(batch[TEXT]):
            totals += np.bincount(
                doc_indices, log_ratios.value[feature_indices], batch.num_rows
            )
            counts += np.bincount(doc_indices, minlength=batch.num_rows)
        yield pa.record_batch(
            {
                ID: batch[ID],
                "log_weight": pa.array(
                    totals / np.maximum(counts, 1), mask=counts == 0
                ),
            }
        )
