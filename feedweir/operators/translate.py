"""Map staged rows to a destination schema using crosswalk rules, and route rows to targets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, when

from feedweir.catalog import ID_COLUMN
from feedweir.crosswalk import Rule, TableMapping, UnusableRules
from feedweir.functions.columns import any_of, quoted_col
from feedweir.functions.conditions import Conditions, matches
from feedweir.operators.constraints import convert_columns
from feedweir.operators.joins import Lookups, join_lookups

STAGING_ROW = "staging_row"


def translate(
    staged_df: DataFrame,
    mapping: TableMapping,
    lookups: Lookups | None = None,
    conditions: Conditions | None = None,
) -> DataFrame:
    """Join, filter and project staged rows into the destination columns that have an active rule.

    Unresolved names or expressions raise ``UnusableRules`` at analysis time, without reading data. Rows
    with a cast failure get a ``quarantine_reason``. If the staged rows have IDs, these are kept in
    ``staging_row`` for lineage. Expression rules are Spark SQL and are treated as trusted code.
    """
    lineage_columns = (
        {STAGING_ROW: quoted_col(mapping.base_table, ID_COLUMN)}
        if ID_COLUMN in staged_df.columns
        else {}
    )
    mapped_df = evaluate_rules(
        staged_df, mapping, lookups or {}, conditions, lineage_columns
    )
    return convert_columns(
        mapped_df, mapping.spec, mapping.defaults, carry=list(lineage_columns)
    )


def evaluate_rules(
    staged_df: DataFrame,
    mapping: TableMapping,
    lookups: Lookups,
    conditions: Conditions | None,
    extra_columns: Mapping[str, Column],
) -> DataFrame:
    """Select each active rule's value, before defaults and casts, plus ``extra_columns`` from the joined tables.

    ``conditions`` apply before the projection, so they can reference lookup columns that no rule uses.
    """
    if missing_lookups := [
        join.lookup for join in mapping.joins if join.lookup not in lookups
    ]:
        raise UnusableRules(
            mapping.spec.name,
            (f"there is no lookup {name}" for name in missing_lookups),
        )
    try:
        joined_df = join_lookups(
            staged_df, mapping.base_table, mapping.joins, lookups
        ).filter(matches(conditions))
        column_exprs = {
            rule.dest_column: _rule_to_column(rule) for rule in mapping.rules
        } | dict(extra_columns)
        return joined_df.select(
            *(expr.alias(name) for name, expr in column_exprs.items())
        )
    except AnalysisException as error:
        raise UnusableRules(
            mapping.spec.name, str(error).strip().splitlines()[:1]
        ) from error


def route_rows(
    df: DataFrame, targets: Mapping[str, Conditions], label_column: str
) -> DataFrame:
    """Emit each row once per matching target in a single pass, with the target name in ``label_column``."""
    predicates = {name: matches(conditions) for name, conditions in targets.items()}
    labels = array(*(when(predicate, name) for name, predicate in predicates.items()))
    labelled_df = df.filter(any_of(predicates.values())).select(
        explode(labels).alias(label_column), "*"
    )
    return labelled_df.filter(quoted_col(label_column).isNotNull())


def _rule_to_column(rule: Rule) -> Column:
    if rule.special_value is not None:
        return lit(rule.special_value)
    if rule.special_function is not None:
        return F.expr(rule.special_function)
    return quoted_col(rule.src_table, rule.src_column)
