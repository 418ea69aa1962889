"""The crosswalk: a table of source-to-destination column mapping rules."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import astuple, dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedweir.catalog import TableSpec
from feedweir.frames import collect_bounded, create_local_df

CROSSWALK_TABLE = "crosswalk"


class UnusableRules(ValueError):
    """Raised when the rules for a destination table fail validation."""

    def __init__(self, table: str, errors: Iterable[str]) -> None:
        self.faults = list(errors)
        super().__init__(
            f"the rules for {table} are unusable: {'; '.join(self.faults)}"
        )


@dataclass(frozen=True)
class Rule:
    """A single crosswalk row. Any non-null field counts as set, so an empty string is a valid constant.

    In order of precedence, the value comes from the constant ``special_value``, the Spark SQL expression
    ``special_function``, or the column ``src_table.src_column`` with nulls replaced by ``default_value``.
    Regardless of the value's source, if ``src_table`` differs from ``src_base_table`` it is left-joined to
    the base table on the two comma-separated join key lists. ``primary_key`` is informational only.
    """

    dest_table: str | None
    dest_column: str | None
    src_base_table: str | None = None
    src_table: str | None = None
    src_column: str | None = None
    base_join_columns: str | None = None
    src_join_columns: str | None = None
    special_function: str | None = None
    special_value: str | None = None
    primary_key: str | None = None
    default_value: str | None = None

    @property
    def is_computed(self) -> bool:
        return self.special_value is not None or self.special_function is not None

    @property
    def reads_column(self) -> bool:
        return (
            not self.is_computed
            and self.src_table is not None
            and self.src_column is not None
        )

    @property
    def has_default(self) -> bool:
        return self.reads_column and self.default_value is not None

    @property
    def is_active(self) -> bool:
        return self.is_computed or self.reads_column

    @property
    def is_join(self) -> bool:
        return (
            None not in (self.src_table, self.src_base_table)
            and self.src_table != self.src_base_table
        )


RULE_FIELDS = tuple(field.name for field in fields(Rule))
OPTIONAL_FIELDS = ("primary_key", "default_value")


@dataclass(frozen=True)
class LookupJoin:
    """A left join of ``lookup`` to ``parent``, with join keys paired by position."""

    lookup: str
    parent: str
    lookup_keys: tuple[str, ...]
    parent_keys: tuple[str, ...]


@dataclass(frozen=True)
class TableMapping:
    """A validated mapping for a destination table: active rules in column order and joins in dependency order."""

    spec: TableSpec
    base_table: str
    rules: tuple[Rule, ...]
    joins: tuple[LookupJoin, ...]

    @property
    def defaults(self) -> dict[str, str]:
        """The default values that rules use to fill nulls, as strings keyed by destination column."""
        return {
            rule.dest_column: rule.default_value
            for rule in self.rules
            if rule.has_default
        }

    @classmethod
    def of(
        cls, rules: Iterable[Rule], spec: TableSpec, base_table: str
    ) -> TableMapping:
        """Select and validate the rules that map ``base_table`` to ``spec``, without reading any data.

        Identical rules are deduplicated, and rules for columns not in the destination are ignored.
        """
        table_rules = [
            rule
            for rule in set(rules)
            if rule.dest_table == spec.name and rule.dest_column in spec.names
        ]
        active_rules = sorted(
            (rule for rule in table_rules if rule.is_active),
            key=lambda rule: spec.names.index(rule.dest_column),
        )
        joins = {_build_lookup_join(rule) for rule in table_rules if rule.is_join}
        sorted_joins = _sort_joins_topologically(joins, base_table)
        if errors := sorted(
            {
                *_find_column_errors(active_rules, spec),
                *_find_join_errors(joins, sorted_joins, base_table),
            }
        ):
            raise UnusableRules(spec.name, errors)
        return cls(spec, base_table, tuple(active_rules), tuple(sorted_joins))


def select_rule_columns(crosswalk: DataFrame) -> DataFrame:
    """Select the rule columns, adding missing optional ones as nulls. Raise if a required column is missing."""
    missing = [name for name in RULE_FIELDS if name not in crosswalk.columns]
    if missing_required := [name for name in missing if name not in OPTIONAL_FIELDS]:
        raise ValueError(
            f"the crosswalk lacks the required columns {', '.join(missing_required)}"
        )
    return crosswalk.withColumns(
        {name: lit(None).cast("string") for name in missing}
    ).select(*RULE_FIELDS)


def read_rules(crosswalk: DataFrame) -> list[Rule]:
    """Collect the rules (about one per destination column) to the driver for building query plans."""
    return [
        Rule(*row)
        for row in collect_bounded(select_rule_columns(crosswalk), "the crosswalk")
    ]


def rules_to_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert rules to a crosswalk DataFrame."""
    return create_local_df(
        spark, map(astuple, rules), ", ".join(f"{name} string" for name in RULE_FIELDS)
    )


def _build_lookup_join(rule: Rule) -> LookupJoin:
    lookup_keys, parent_keys = (
        () if names is None else tuple(name.strip(" ") for name in names.split(","))
        for names in (rule.src_join_columns, rule.base_join_columns)
    )
    return LookupJoin(rule.src_table, rule.src_base_table, lookup_keys, parent_keys)


def _sort_joins_topologically(
    joins: set[LookupJoin], base_table: str
) -> list[LookupJoin]:
    """Return the joins reachable from ``base_table``, ordered so that each comes after its parent."""
    sorted_joins: list[LookupJoin] = []
    visited = {base_table}
    while ready := [
        join for join in joins if join.parent in visited and join.lookup not in visited
    ]:
        sorted_joins += sorted(ready, key=lambda join: join.lookup)
        visited.update(join.lookup for join in ready)
    return sorted_joins


def _find_column_errors(active_rules: list[Rule], spec: TableSpec) -> Iterable[str]:
    rule_counts = Counter(rule.dest_column for rule in active_rules)
    if not active_rules:
        yield "no rule is active"
    yield from (
        f"key column {name} has no active rule"
        for name in spec.key
        if name not in rule_counts
    )
    yield from (
        f"column {name} has {count} active rules"
        for name, count in rule_counts.items()
        if count > 1
    )


def _find_join_errors(
    joins: set[LookupJoin], sorted_joins: list[LookupJoin], base_table: str
) -> Iterable[str]:
    join_counts = Counter(join.lookup for join in joins)
    reachable = {join.lookup for join in sorted_joins}
    for join in joins:
        if not join.lookup_keys or len(join.lookup_keys) != len(join.parent_keys):
            yield f"the key lists of {join.lookup} are missing or unequal in length"
        if join_counts[join.lookup] > 1:
            yield f"{join.lookup} is joined in {join_counts[join.lookup]} ways"
        if join.lookup not in reachable:
            yield f"{join.lookup} does not lead back to {base_table}"
