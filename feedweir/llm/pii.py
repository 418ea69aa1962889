"""Find and mask personal data: by rules first, and then in the contexts that the rules' finds teach.

Only built-in functions run on the executors. Texts are scanned once for mentions, and everything after that
works on the mentions alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from feedweir.functions.columns import quote_identifier
from feedweir.llm.corpus import ID, TEXT, as_struct
from feedweir.llm.pii_bootstrap import (
    BootstrapSettings,
    context_patterns,
    learn_instances,
)
from feedweir.llm.pii_rules import (
    SEED_RULES,
    SPANS_TYPE,
    SeedRule,
    has_seed_match,
    bind_once,
    find_regex_matches,
    prefix_scan,
    find_seed_matches,
)
from feedweir.llm.stored import MaterializedFrame, store
from feedweir.storage.locations import scratch_folder

# What may be an identifier: ASCII letters and digits, joined by single marks or, between digits, by spaces and
# brackets. The look-ahead skips words that have neither a digit nor an at sign.
CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9])(?<![A-Za-z0-9][._@/+-])(?=\+?+(?:[A-Za-z]++[._/+-]?+)*+[0-9@])"
    r"\+?+[A-Za-z0-9]++(?:(?:[._@/+-]|(?<=[0-9])[\x20()]{1,2}+(?=[0-9]))[A-Za-z0-9]++)*+"
)
MIN_CANDIDATE_LENGTH = 6


@dataclass(frozen=True)
class ExtractionSettings:
    """What to look for. A text that does not match ``clue`` is skipped, so it must cover all rules and candidates.

    ``seeds`` optionally lists further known identifiers, as ``value`` and ``kind``.
    """

    rules: Sequence[SeedRule] = SEED_RULES
    candidate: str = CANDIDATE_PATTERN
    clue: str = "[0-9@]|AKIA"
    seeds: DataFrame | None = None
    bootstrap: BootstrapSettings = BootstrapSettings()


def find_pii(
    documents: DataFrame, extraction: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Per document, its ``spans`` by ``start`` and then by the ``rank`` of their rule, with learnt ones last.

    A span's ``start`` and exclusive ``end`` count code points. It has a ``kind``, a ``confidence``, and is
    ``learnt`` unless a rule found it. Every valid match of a rule is a span, even where spans overlap.

    A null or empty text has no spans, and a very long one is scanned whole. Every row is returned, also
    a repeated one or one without an id. An empty table gives no rows.
    """
    return _with_spans(documents.select(ID, TEXT), extraction).select(
        f"row.{ID}", "spans"
    )


def redact_pii(
    documents: DataFrame,
    extraction: ExtractionSettings = ExtractionSettings(),
    length: str = "n_chars",
) -> DataFrame:
    """All rows and columns of ``documents``, with each span of ``find_pii`` replaced by a tag such as ``[EMAIL]``.

    Overlapping spans share the tag of the first. A column named ``length``, if there is one, gets the new
    text's length. A row without spans, or with a null text, stays as it is.
    """

    def with_text(text: Column) -> Column:
        row = col("row").withField(TEXT, text)
        if length not in documents.columns:
            return row
        return row.withField(
            quote_identifier(length),
            F.length(text).cast(documents.schema[length].dataType),
        )

    redacted = when(
        size("spans") > 0,
        bind_once(_mask_spans(col(f"row.{TEXT}"), col("spans")), with_text),
    )
    return _with_spans(documents, extraction).select(
        inline(array(redacted.otherwise(col("row"))))
    )


def _with_spans(documents: DataFrame, extraction: ExtractionSettings) -> DataFrame:
    """Spans are matched to rows by id and by a hash of the text, so that no row gets those of another text."""
    key = {"id": coalesce(col(ID).cast("bigint"), lit(0)), "digest": xxhash64(TEXT)}
    keyed = documents.select(
        as_struct(documents), *(value.alias(name) for name, value in key.items())
    )
    spans = _detect_spans(keyed.select(*key, f"row.{TEXT}"), list(key), extraction)
    return keyed.join(spans.side(), list(key), "left").withColumn(
        "spans", coalesce("spans", array().cast(SPANS_TYPE))
    )


def _detect_spans(
    texts: DataFrame, key: list[str], extraction: ExtractionSettings
) -> MaterializedFrame:
    with scratch_folder(texts.sparkSession, "pii") as folder:
        mentions = store(
            _extract_mentions(texts, key, extraction), f"{folder}/mentions"
        ).rows
        by_rule = mentions.filter(isnotnull("kind"))
        seeds = by_rule.select("value", "kind")
        if extraction.seeds is not None:
            seeds = seeds.union(extraction.seeds.select("value", "kind").dropna())
        known = learn_instances(
            mentions, seeds, extraction.bootstrap, f"{folder}/graph"
        )
        known = store(known, f"{folder}/known", payload=octet_length("value"))
        by_context = (
            mentions.filter(isnull("kind")).drop("kind").join(known.side(), "value")
        )
        found = by_rule.withColumn("confidence", lit(1.0)).unionByName(by_context)
        is_learnt = (col("rank") == len(extraction.rules)).alias("learnt")
        spans = sort_array(
            collect_set(struct("start", "rank", "end", "kind", "confidence", is_learnt))
        )
        return store(
            found.groupBy(*key).agg(spans.cast(SPANS_TYPE).alias("spans")),
            payload=size("spans") * 80,
        )


def _extract_mentions(
    texts: DataFrame, key: list[str], extraction: ExtractionSettings
) -> DataFrame:
    """One row per match of a rule, and without a ``kind`` one per candidate that holds no such match."""
    text, rules = col(TEXT), extraction.rules
    candidates = F.filter(
        find_regex_matches(text, extraction.candidate),
        lambda one: (F.length(one["value"]) >= MIN_CANDIDATE_LENGTH)
        & ~has_seed_match(one["value"], rules),
    )
    unnamed = transform(
        candidates,
        lambda one: one.withField("kind", lit(None).cast("string")).withField(
            "rank", lit(len(rules))
        ),
    )
    mentions = texts.filter(text.rlike(extraction.clue)).select(
        *key, inline(concat(find_seed_matches(text, rules), unnamed))
    )
    return mentions.withColumn(
        "patterns", context_patterns(col("before"), col("after"))
    ).drop("before", "after")


def _mask_spans(text: Column, spans: Column) -> Column:
    """The text is cut as an array of characters, as ``substring`` would scan it from the start for every span."""

    def rebuild(characters: Column, covered: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def up_to(span: Column, at: Column) -> Column:
            start = coalesce(get(covered, at - 1), lit(0))
            tag = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= start, concat(between(start, span["start"]), tag)
            )

        return concat(
            array_join(transform(spans, up_to), ""),
            between(array_max(covered), size(characters)),
        )

    covered = prefix_scan(spans["end"], greatest)
    return bind_once(
        split(text, ""),
        lambda characters: bind_once(covered, lambda ends: rebuild(characters, ends)),
    )
