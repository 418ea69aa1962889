"""Predict missing labels with a naive Bayes classifier implemented as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, least, lit, log, log1p, struct, when

from feedweir.operators.joins import join_aggregate, hint_shuffle_join

# Sum evidence as fixed-point integers so that predictions do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000


def predict_labels(
    labels_df: DataFrame, features_df: DataFrame, smoothing: float = 1.0
) -> DataFrame:
    """Return the most likely label (``predicted``) and its ``confidence`` for each ``example`` in ``features_df``.

    ``labels_df`` has one ``example`` and ``label`` per training example. ``features_df`` has one row per
    ``example`` and ``feature``, with the ``weight`` applied to its evidence. A feature's evidence for a label
    measures how much more likely the label is among training examples with that feature; ``smoothing`` is a
    pseudocount distributed according to the class priors. Both output columns are null without training data.

    The model is sparse, with one row per observed feature-label pair, so it supports any number of labels.
    Labels without evidence keep their prior, so only the most frequent of them can be predicted.
    """
    label_counts_df = labels_df.groupBy("label").agg(count("*").alias("size"))
    total, majority_class = label_counts_df.agg(
        F.sum("size"), F.min(struct(-col("size"), "label", "size"))
    ).first()
    if not total:
        null_columns = {
            "predicted": lit(None).cast("string"),
            "confidence": lit(None).cast("double"),
        }
        return features_df.select("example").distinct().withColumns(null_columns)
    prior = col("size") / total
    cooccurrence_df = (
        features_df.join(hint_shuffle_join(labels_df), "example")
        .groupBy("feature", "label")
        .count()
    )
    model_df = join_aggregate(cooccurrence_df, label_counts_df, ["label"], "left")
    evidence = (
        log1p(col("count") / (prior * smoothing)) * col("weight") * _FIXED_POINT_SCALE
    ).cast("bigint")
    evidence_df = features_df.join(hint_shuffle_join(model_df), "feature").select(
        "example", "label", "size", evidence.alias("evidence")
    )
    fallback_df = features_df.select(
        "example", lit(majority_class.label), lit(majority_class.size), lit(0)
    )
    scores = evidence_df.union(fallback_df).groupBy("example", "label", "size")
    scores = scores.agg(
        (F.sum("evidence") / _FIXED_POINT_SCALE + log(prior)).alias("score")
    )
    with_best_score_df = scores.withColumn(
        "best", F.max("score").over(Window.partitionBy("example"))
    )
    mass_above_prior = (
        exp(col("score") - col("best")) - prior * exp(-col("best"))
    ).cast("decimal(28,18)")
    return with_best_score_df.groupBy("example").agg(
        F.min(when(col("score") == col("best"), col("label"))).alias("predicted"),
        least(
            1 / (F.sum(mass_above_prior).cast("double") + exp(-F.max("best"))), lit(1.0)
        ).alias("confidence"),
    )
