"""Mix sources to target weights by repeating each document a Poisson-distributed number of times."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    create_map,
    exp,
    explode,
    factorial,
    floor,
    greatest,
    least,
    lit,
    log,
    octet_length,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from feedweir.llm.corpus import ID, TEXT, as_struct, uniform
from feedweir.llm.stored import store
from feedweir.operators.joins import join_null_safe
from feedweir.session import get_shuffle_partitions

# Maximum copies of one document generated per task. Additional copies are distributed to other tasks.
COPIES_PER_TASK = 64

# Tail cutoff: the probability mass beyond _TAIL * (stddev + 1) from the mean is below double precision.
_TAIL = 12


@dataclass(frozen=True)
class Mixture:
    """Source mixing settings. Each source's share is proportional to ``weight * size ** size_exponent``.

    ``Mixture({"web": 3, "books": 1})`` sets fixed shares and excludes other sources. Set ``default_weight``
    to include them, and a ``size_exponent`` between 0 and 1 to smooth size imbalance. Null is treated as a
    separate source with the key ``None``. The target output size is ``epochs`` times the corpus size.
    """

    weights: Mapping[str | None, float] = field(default_factory=dict)
    default_weight: float = 0.0
    size_exponent: float = 0.0
    epochs: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= value < math.inf
            for value in (*self.weights.values(), self.default_weight, self.epochs)
        ):
            raise ValueError("weights and epochs must be finite and not negative")

    def weight_of(self, source: Column) -> Column:
        named_weights = {
            name: float(weight)
            for name, weight in self.weights.items()
            if name is not None
        }
        weight_map = create_map(
            *(lit(x) for entry in named_weights.items() for x in entry)
        ).cast("map<string,double>")
        configured_weight = when(source.isNull(), self.weights.get(None)).otherwise(
            try_element_at(weight_map, source)
        )
        return coalesce(configured_weight, lit(float(self.default_weight)))


def compute_repetition_rates(
    documents: DataFrame,
    mixture: Mixture,
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, ``target_share`` and required document repetition ``rate`` for each ``source``.

    A document's ``size`` defaults to its text length in bytes. A source of size 0 gets a share of 0.
    """
    size = coalesce(octet_length(TEXT) if size is None else size, lit(0)).cast("double")
    sizes_df = documents.groupBy(col(source).cast("string").alias("source")).agg(
        F.sum(size).alias("size")
    )
    scaled_weight = when(
        col("size") > 0,
        mixture.weight_of(col("source")) * F.pow("size", mixture.size_exponent),
    )
    source_stats = store(
        sizes_df.withColumn("mass", scaled_weight),
        size=F.sum("size"),
        mass=F.sum("mass"),
    )
    target_share = coalesce(
        try_divide("mass", lit(source_stats.metrics["mass"] or 0.0)), lit(0.0)
    )
    rate = try_divide(
        target_share * (mixture.epochs * (source_stats.metrics["size"] or 0.0)), "size"
    )
    return source_stats.rows.select(
        "source",
        "size",
        target_share.alias("target_share"),
        coalesce(rate, lit(0.0)).alias("rate"),
    )


def mix_sources(
    documents: DataFrame,
    mixture: Mixture,
    source: str = "source",
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return resampled documents in random order, one row per copy, with the input columns in the ``row`` struct.

    Each row also has its ``source``, that source's ``target_share`` and ``rate``, the number of ``copies``
    (Poisson with mean ``rate``) and a zero-based ``copy`` index. Counts and order are derived by hashing
    ``doc_id`` and ``seed``. Texts are shuffled once on that hash, so a hot source does not cause skew.

    Null, empty and very long texts are sampled like the rest of their source. Rows with the same id get the
    same count, and a null id falls back to a hash of the text. Empty input returns no rows.
    """
    rates = compute_repetition_rates(documents, mixture, source, size).drop("size")
    rates = store(rates, payload=octet_length("source"), highest=F.max("rate"))
    sampling_key = coalesce(col(ID).cast("bigint"), xxhash64(TEXT)).alias("identity")
    keyed_df = documents.select(
        as_struct(documents), col(source).cast("string").alias("source"), sampling_key
    )
    copy_counts_df = join_null_safe(
        keyed_df, rates.side(), ["source"], "inner"
    ).withColumn(
        "copies", poisson_quantile(uniform("copies", seed, "identity"), col("rate"))
    )
    copies_df = _explode_copies(
        copy_counts_df, spread=(rates.metrics["highest"] or 0) > COPIES_PER_TASK
    )
    with_sort_key_df = copies_df.withColumn(
        "place", uniform("order", seed, "identity", "copy")
    )
    shuffled_df = with_sort_key_df.repartition("place").sortWithinPartitions("place")
    return shuffled_df.select("row", "source", "target_share", "rate", "copies", "copy")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least ``probability``.

    Terms are computed in log space and summed from the lower tail cutoff, which avoids underflow and
    limits the number of iterations for a large mean.
    """
    half_width = _TAIL * (sqrt(mean) + 1)
    min_count = greatest(floor(mean - half_width), lit(0))
    log_mass = min_count * log(mean) - mean - _log_factorial(min_count)
    initial_state = struct(
        min_count.alias("count"),
        log_mass.alias("log_mass"),
        exp(log_mass).alias("total"),
    )

    def accumulate_cdf(state: Column, count: Column) -> Column:
        next_log_mass = state["log_mass"] + log(mean / count)
        cdf = state["total"] + exp(next_log_mass)
        next_state = struct(
            count.alias("count"), next_log_mass.alias("log_mass"), cdf.alias("total")
        )
        return when(state["total"] < probability, next_state).otherwise(state)

    final_state = aggregate(
        sequence(min_count + 1, ceil(mean + half_width)), initial_state, accumulate_cdf
    )
    return when(mean > 0, final_state["count"]).otherwise(0)


def _log_factorial(count: Column) -> Column:
    stirling = (
        (count + 0.5) * log(count) - count + math.log(math.tau) / 2 + 1 / (12.0 * count)
    )
    return when(count <= 20, log(factorial(count))).otherwise(
        stirling - 1 / (360 * F.pow(count, 3))
    )


def _explode_copies(df: DataFrame, spread: bool) -> DataFrame:
    def explode_range(start: Column, end: Column, step: int = 1) -> Column:
        return explode(when(start < end, sequence(start, end - 1, lit(step))))

    if not spread:
        return df.withColumn("copy", explode_range(lit(0), col("copies")))
    overflow_df = df.withColumn(
        "first", explode_range(lit(COPIES_PER_TASK), col("copies"), COPIES_PER_TASK)
    )
    overflow_df = overflow_df.repartition(
        get_shuffle_partitions(df.sparkSession), "identity", "first"
    )
    chunks_df = df.withColumn("first", lit(0)).unionByName(overflow_df)
    return chunks_df.withColumn(
        "copy",
        explode_range(col("first"), least(col("first") + COPIES_PER_TASK, "copies")),
    )
