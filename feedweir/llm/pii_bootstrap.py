"""Bootstrap PII identifiers from the contexts of known ones, using a bipartite pattern-instance graph.

An instance is a distinct value, and a pattern is a few words directly before or after it. Each round scores
every pattern by the share of its instances that are known, then accepts the instances matched by a
high-confidence pattern. Edges are deduplicated, so duplicate documents add no evidence.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat,
    explode,
    isnull,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    reverse,
    struct,
)

from feedweir.llm.stored import MaterializedFrame, store
from feedweir.storage.locations import ManagedFolders

_CONTEXT_CHARACTERS = 48
_WORD = r"[\p{L}\p{N}]++"
_GAP = r"[^\p{L}\p{N}]*+"


@dataclass(frozen=True)
class BootstrapSettings:
    """Confidence scoring and stopping criteria for bootstrapping.

    A pattern's confidence for a kind is the summed confidence of its known instances of that kind, divided
    by the sum of its total instance count and the smoothing term ``doubt``.

    Seeds have confidence 1, and a learned instance inherits the confidence of its best pattern. Confidence
    therefore decays each round, which limits semantic drift. With the defaults, a pattern needs eight known
    instances to label one more.

    Unless ``rounds`` sets a limit, learning continues until no confident pattern matches an unknown instance.
    It always terminates, since every round labels at least one instance.
    """

    min_confidence: float = 0.8
    doubt: float = 1.0
    rounds: int | None = None


def context_patterns(before: Column, after: Column) -> Column:
    """Build a value's context patterns, including punctuation.

    The patterns are the previous word, the previous two words, the next two words, and one word on each side.
    """

    def first_words(text: Column, count: int) -> Column:
        return nullif(
            regexp_extract(text, f"^(?:{_GAP}{_WORD}){{{count}}}", 0), lit("")
        )

    def normalize(text: Column) -> Column:
        return regexp_replace(lower(text), r"\s+", " ")

    width = lit(_CONTEXT_CHARACTERS)
    placeholder = lit("\t")
    left = normalize(reverse(F.right(before, width)))
    right = normalize(F.left(after, width))
    patterns = array(
        concat(reverse(first_words(left, 1)), placeholder),
        concat(reverse(first_words(left, 2)), placeholder),
        concat(placeholder, first_words(right, 2)),
        concat(reverse(first_words(left, 1)), placeholder, first_words(right, 1)),
    )
    return array_compact(patterns)


def learn_instances(
    mentions: DataFrame, seeds: DataFrame, settings: BootstrapSettings, folder: str
) -> DataFrame:
    """Return the seeds and all instances learned from them as ``value``, ``kind`` and ``confidence``.

    ``mentions`` has columns ``value`` and ``patterns``; ``seeds`` has ``value`` and ``kind``. Each round is
    materialized under ``folder`` until the next is written. Skewed patterns and values only pass through
    aggregations and joins that are either broadcast, if small enough, or split by adaptive query execution.
    """
    edges = store(
        mentions.select("value", explode("patterns").alias("pattern")).distinct(),
        f"{folder}/edges",
    ).rows
    known = seeds.groupBy("value").agg(
        F.min("kind").alias("kind"), lit(1.0).alias("confidence")
    )
    known = _store_by(known, "value", f"{folder}/seeds")
    round_folders = ManagedFolders(mentions.sparkSession)
    for _ in itertools.count() if settings.rounds is None else range(settings.rounds):
        previous_paths = list(round_folders)
        round_path = round_folders.new(folder)
        labelled_edges = edges.join(known.side(), "value", "left")
        patterns = _store_by(
            _select_confident_patterns(labelled_edges, settings),
            "pattern",
            f"{round_path}/patterns",
        )
        if not patterns.count:
            break
        candidates = (
            labelled_edges.filter(isnull("kind"))
            .select("value", "pattern")
            .join(patterns.side(), "pattern")
        )
        learned = candidates.groupBy("value").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        known = _store_by(
            known.rows.unionByName(learned.select("value", "best.*")),
            "value",
            f"{round_path}/known",
        )
        for path in previous_paths:
            round_folders.remove(path)
    return known.rows


def _select_confident_patterns(
    labelled_edges: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return the confident patterns that still match an unknown instance.

    Sums use decimals so that the result does not depend on aggregation order.
    """
    by_kind = labelled_edges.groupBy("pattern", "kind").agg(
        F.count("*").alias("instances"),
        F.sum(col("confidence").cast("decimal(8,6)")).alias("support"),
    )
    scored = by_kind.groupBy("pattern").agg(
        F.max(struct("support", "kind"))["kind"].alias("kind"),
        (F.max("support").cast("double") / (F.sum("instances") + settings.doubt)).alias(
            "confidence"
        ),
        bool_or(isnull("kind")).alias("has_unknown"),
    )
    return scored.filter(
        col("has_unknown") & (col("confidence") >= settings.min_confidence)
    ).drop("has_unknown")


def _store_by(df: DataFrame, key: str, folder: str) -> MaterializedFrame:
    return store(df, folder, payload=octet_length(key) + octet_length("kind"))
