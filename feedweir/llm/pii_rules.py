"""Detect and locate identifiers that a regex and a validity check can find reliably.

Everything here is a column expression. The patterns never backtrack and only match at the start of a run of
their characters, so matching takes linear time and constant stack space, even on a megabyte of digits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    exists,
    floor,
    forall,
    get,
    isnotnull,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from feedweir.functions.columns import any_of, null_as_false

SPANS_TYPE = "array<struct<start: int, rank: int, end: int, kind: string, confidence: double, learnt: boolean>>"


@dataclass(frozen=True)
class SeedRule:
    """A rule that selects the leftmost non-overlapping matches of the Java regex ``pattern``.

    Matches that fail ``is_valid`` are dropped entirely. ``clue`` is a cheaper prefilter regex that must
    match every text containing a valid match.
    """

    kind: str
    pattern: str
    clue: str = ""
    is_valid: Callable[[Column], Column] = isnotnull


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per element in a higher-order function."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in a logarithmic number of passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(
                combine(x, get(acc, i - stride))
            ),
        )

    def step_indices(array: Column) -> Column:
        return sequence(lit(0), floor(log2(size(array) + 1)))

    return bind_once(
        values, lambda array: aggregate(step_indices(array), array, scan_step)
    )


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``start`` and ``end`` in code points, and the text ``before`` and ``after`` it.

    The context extends to the adjacent matches, so the offsets are cumulative sums of lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            transform(values, lambda value, i: length(value) + length(gaps[i])),
            lambda a, b: a + b,
        )
        return transform(
            ends,
            lambda end, i: struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    return bind_once(
        matches,
        lambda values: bind_once(
            split(text, pattern), lambda gaps: build_matches(values, gaps)
        ),
    )


def find_seed_matches(text: Column, rules: Sequence[SeedRule]) -> Column:
    """Return the valid matches of all rules, tagged with the rule's ``kind`` and ``rank`` (its index in ``rules``)."""

    def match_rule(rank: int, rule: SeedRule) -> Column:
        valid = F.filter(
            find_regex_matches(text, rule.pattern),
            lambda match: rule.is_valid(match["value"]),
        )
        tagged = transform(
            valid,
            lambda match: match.withField("kind", lit(rule.kind)).withField(
                "rank", lit(rank)
            ),
        )
        return when(text.rlike(rule.clue), tagged).otherwise(F.array())

    return concat(*(match_rule(rank, rule) for rank, rule in enumerate(rules)))


def has_seed_match(text: Column, rules: Sequence[SeedRule]) -> Column:
    """Return whether any rule has a valid match."""
    candidates = (
        (regexp_extract_all(text, lit(rule.pattern), 0), rule.is_valid)
        for rule in rules
    )
    return any_of(exists(values, is_valid) for values, is_valid in candidates)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return forall(
        split(address, r"\."), lambda octet: null_as_false(octet.try_cast("int") <= 255)
    )


def _passes_luhn(number: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    total = aggregate(
        transform(split(reverse(_extract_digits(number)), ""), luhn_term),
        lit(0),
        lambda a, b: a + b,
    )
    return when(
        length(_extract_digits(number)).between(14, 19), total % 10 == 0
    ).otherwise(False)


def _has_phone_length(number: Column) -> Column:
    return length(_extract_digits(number)).between(10, 15)


def _looks_like_access_key(key: Column) -> Column:
    return key.startswith("AKIA") | key.rlike("[0-9]") & key.rlike("[a-f]")


EMAIL = SeedRule(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "@",
)
IP = SeedRule(
    "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"\.[0-9]++\.[0-9]", _has_valid_octets
)
CARD = SeedRule(
    "card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x200-9-]{13}", _passes_luhn
)
PHONE = SeedRule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _has_phone_length)
ACCESS_KEY = SeedRule(
    "key",
    r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}|[0-9a-f]{16,}+)(?![A-Za-z0-9])",
    "AKIA|[0-9a-f]{16}",
    _looks_like_access_key,
)

PERSONAL_RULES = (EMAIL, IP, CARD, PHONE)
SEED_RULES = (*PERSONAL_RULES, ACCESS_KEY)
