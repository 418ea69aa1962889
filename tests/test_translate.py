import random
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType, StringType

from feedweir import (
    Catalog,
    ColumnSpec,
    Rule,
    TableMapping,
    TableSpec,
    UnusableRules,
    store_translation,
)
from feedweir.catalog import CATALOG_SCHEMA
from feedweir.crosswalk import read_rules, rules_to_df
from feedweir.functions.conditions import matches
from feedweir.operators.constraints import (
    find_constraint_violations,
    filter_convertible_rows,
)
from feedweir.operators.translate import translate
from feedweir.plans.translation import align_to_spec, publish_views, write_routed_tables
from feedweir.reports.lookups import count_default_usage
from feedweir.reports.rules import find_rule_errors
from tests.support import assert_rows_equal, get_executed_plan

BASE_TABLE = "feed_export"


def column(name, source=None, **fields):
    return Rule("dest", name, BASE_TABLE, BASE_TABLE, source or name, **fields)


def make_lookup_rule(name, lookup_table, join_keys, parent=BASE_TABLE, **fields):
    return Rule(
        "dest", name, parent, lookup_table, name, join_keys, join_keys, **fields
    )


def make_mapping(schema, *rules, key=()):
    return TableMapping.of(
        rules, TableSpec.from_schema("dest", schema, key), BASE_TABLE
    )


def test_rule_precedence_is_constant_then_expression_then_column(frame):
    mapping = make_mapping(
        "a string, b string, c string, empty string, unfilled string",
        column("a", "text", special_function="upper(text)", special_value="O'Brien"),
        column(
            "b",
            "text",
            special_function="upper(text)",
            default_value="only for columns",
        ),
        column("c", "text", default_value="none"),
        column("empty", "text", special_value=""),
        Rule("dest", "unfilled", BASE_TABLE, default_value="inactive"),
        column("undeclared", "no_such_column"),
        replace(column("c", "no_such_column"), dest_table="other"),
    )
    translated_df = filter_convertible_rows(
        translate(frame([("x",), (None,), ("",)], "text string"), mapping)
    )
    assert translated_df.columns == ["a", "b", "c", "empty"]
    assert_rows_equal(
        translated_df,
        [
            ("O'Brien", "X", "x", ""),
            ("O'Brien", None, "none", ""),
            ("O'Brien", "", "", ""),
        ],
    )


def test_expressions_are_cast_after_evaluation_and_can_call_udfs(spark, frame):
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION tripled(n INT) RETURNS INT RETURN 3 * n"
    )
    spark.udf.register(
        "reversed_text", pandas_udf(lambda texts: texts.str[::-1], "string")
    )
    expressions = {
        "total": "a + b",
        "half": "a * 0.5",
        "month": "date_trunc('month', day)",
        "size": "CASE WHEN a > b THEN 'large' ELSE 'small' END",
        "own": "reversed_text(concat('n', tripled(a)))",
    }
    mapping = make_mapping(
        "total string, half int, month date, size string, own string",
        *(
            Rule("dest", name, special_function=expression)
            for name, expression in expressions.items()
        ),
    )
    df = frame([(5, 2, date(2020, 2, 29))], "a int, b int, day date")
    assert_rows_equal(
        translate(df, mapping), [("7", 3, date(2020, 2, 1), "large", "51n", None)]
    )


def test_failed_cast_is_flagged_and_not_replaced_by_default(frame):
    mapping = make_mapping(
        "n int, price decimal(38,8)",
        column("n", default_value="1"),
        column("price", default_value="-88"),
    )
    translated_df = translate(
        frame(
            [("02", None), (None, 1.5), ("A", float("inf"))], "n string, price double"
        ),
        mapping,
    )
    assert_rows_equal(
        translated_df,
        [
            (2, -88, None),
            (1, Decimal("1.5"), None),
            (None, None, "bad_cast: n = A; bad_cast: price = Infinity"),
        ],
    )


def test_uncastable_default_rejects_only_rows_that_use_it(frame):
    translated_df = translate(
        frame([(1,), (None,)], "n int"),
        make_mapping("n int", column("n", default_value="many")),
    )
    assert_rows_equal(filter_convertible_rows(translated_df), [(1,)])


@pytest.fixture
def lookups(frame):
    return {
        "units": frame(
            [
                ("pb", "mg", "M1", 1.0),
                ("pb", "ug", "M2", 0.001),
                ("pb", "ug", "M9", 0.001),
                (None, "mg", "M1", 9.0),
            ],
            "analyte string, unit string, method string, factor double",
        ),
        "methods": frame(
            [("M1", "grab"), ("M2", None), (None, "never")],
            "method string, gear string",
        ),
    }


LOOKUP_RULES = (
    make_lookup_rule(
        "gear", "methods", "method", parent="units", default_value="unknown"
    ),
    make_lookup_rule("factor", "units", " analyte , unit"),
    replace(make_lookup_rule("note", "units", "analyte,unit"), src_column=None),
    column("unit"),
    column("unit"),
)
LOOKUP_SCHEMA = "unit string, factor double, gear string, note string"
RESULTS = [
    ("pb", "mg"),
    ("pb", "ug"),
    ("pb", "MG"),
    (None, "mg"),
], "analyte string, unit string"


@pytest.mark.parametrize("rules", [LOOKUP_RULES, LOOKUP_RULES[::-1]])
def test_chained_lookups_are_each_joined_once_on_all_join_keys(frame, lookups, rules):
    translated_df = filter_convertible_rows(
        translate(frame(*RESULTS), make_mapping(LOOKUP_SCHEMA, *rules), lookups)
    )
    unmatched_rows = [("MG", None, "unknown"), ("mg", None, "unknown")]
    assert_rows_equal(
        translated_df,
        [
            ("mg", 1.0, "grab"),
            ("ug", 0.001, "unknown"),
            ("ug", 0.001, "unknown"),
            *unmatched_rows,
        ],
    )
    assert get_executed_plan(translated_df).count("Join") == 2


def test_filter_can_reference_unprojected_lookup_column(frame, lookups):
    translated_df = translate(
        frame(*RESULTS),
        make_mapping(LOOKUP_SCHEMA, *LOOKUP_RULES),
        lookups,
        {"units.method": ["M9"]},
    )
    assert_rows_equal(translated_df, [("ug", 0.001, "unknown", None)])


def test_default_usage_distinguishes_lookup_misses_from_null_values(frame, lookups):
    usage_df = count_default_usage(
        frame(*RESULTS), make_mapping(LOOKUP_SCHEMA, *LOOKUP_RULES), lookups
    )
    assert_rows_equal(usage_df, [("gear", "unknown", 5, 4, 3)])


@pytest.mark.parametrize(
    ("rules", "fault"),
    [
        ([], "no rule is active"),
        ([column("a")], "key column id has no active rule"),
        ([column("id"), column("a"), column("a", "b")], "column a has 2 active rules"),
        (
            [
                column("id"),
                replace(make_lookup_rule("a", "lu", "x,y"), src_join_columns="x"),
            ],
            "key lists of lu",
        ),
        ([column("id"), make_lookup_rule("a", "lu", None)], "key lists of lu"),
        (
            [
                column("id"),
                make_lookup_rule("a", "lu", "x"),
                make_lookup_rule("b", "lu", "y"),
            ],
            "lu is joined in 2 ways",
        ),
        (
            [
                column("id"),
                make_lookup_rule("a", "p", "x", "q"),
                make_lookup_rule("b", "q", "x", "p"),
            ],
            "p does not lead back",
        ),
    ],
)
def test_structural_errors_raise_unusable_rules(rules, fault):
    with pytest.raises(UnusableRules, match=fault):
        make_mapping("id int, a string, b string", *rules, key=["id"])


@pytest.mark.parametrize(
    ("rule", "conditions"),
    [
        (column("gear", "no_such_column"), None),
        (Rule("dest", "gear", special_function="unit +"), None),
        (Rule("dest", "gear", special_function=""), None),
        (Rule("dest", "gear", special_function="no_such_function(unit)"), None),
        (Rule("dest", "gear", None, "methods", "gear"), None),
        (make_lookup_rule("gear", "no_such_lookup", "unit"), None),
        (make_lookup_rule("gear", "methods", "no_such_key"), None),
        (column("gear", "unit"), {"methods.gear": "grab"}),
    ],
)
def test_unresolved_references_raise_unusable_rules(frame, lookups, rule, conditions):
    with pytest.raises(UnusableRules):
        translate(
            frame(*RESULTS), make_mapping("gear string", rule), lookups, conditions
        )


def test_rule_audit_error_counts_match_mapping_validation(spark, frame):
    rng = random.Random(7)
    column_names = ["id", "a", "b", "c"]

    def make_random_rule(table, name):
        join_keys = rng.choice(
            [("x", "x")] * 6
            + [(" x", "x "), ("x,y", "x, y"), ("x,y", "x"), (None, "x")]
        )
        parent = rng.choice([BASE_TABLE] * 4 + ["p", "q", None])
        source = rng.choice([None, "p", "q", "p", "q"])
        return Rule(
            table, name, parent, source, rng.choice(["v"] * 5 + [None]), *join_keys
        )

    tables = [f"t{i}" for i in range(300)]
    rules = [
        make_random_rule(table, name)
        for table in tables
        for name in ["id", *rng.choices([*column_names, "gone"], k=2)]
    ]
    catalog_rows = [
        (table, name, 1, "text", None, name == "id", None)
        for table in tables
        for name in column_names
    ]
    catalog_df = frame(catalog_rows, CATALOG_SCHEMA)
    catalog, expected = Catalog(catalog_df), Counter()
    for table in tables:
        try:
            TableMapping.of(rules, catalog[table], BASE_TABLE)
        except UnusableRules as error:
            expected[table] = len(
                [fault for fault in error.faults if fault != "no rule is active"]
            )
    assert 20 < len(expected) < 280
    assert_rows_equal(
        find_rule_errors(rules_to_df(spark, rules), catalog_df)
        .groupBy("dest_table")
        .count(),
        expected.items(),
    )


def test_read_rules_allows_only_optional_crosswalk_columns_to_be_missing(spark):
    crosswalk_df = rules_to_df(spark, [column("a")])
    assert read_rules(crosswalk_df.drop("default_value", "primary_key")) == [
        column("a")
    ]
    with pytest.raises(ValueError, match="src_join_columns"):
        read_rules(crosswalk_df.drop("src_join_columns"))


def test_unknown_data_type_invalidates_only_its_own_table(frame):
    rows = [
        ("good", "b", 2, "numeric(18, 4)", None, False, "0"),
        ("good", "a", 1, "text", 5, True, None),
    ]
    catalog = Catalog(
        frame([*rows, ("bad", "a", 1, "geometry", None, True, None)], CATALOG_SCHEMA)
    )
    assert catalog["good"].schema.simpleString() == "struct<a:string,b:decimal(18,4)>"
    assert catalog["good"].key == ["a"]
    with pytest.raises(ValueError, match="geometry"):
        catalog["bad"]


@pytest.mark.parametrize(
    ("conditions", "passing"),
    [
        ({}, [1, 2, 3]),
        (None, [1, 2, 3]),
        ({"text": "it's"}, [1]),
        ({"text": None}, [3]),
        ({"text": []}, []),
        ({"text": ("it's", None)}, [1, 3]),
        ({"n": {1, 2}, "text": "b"}, [2]),
        ({"taken": datetime(2020, 1, 1)}, [1]),
        ({"feed.n": 2}, [2]),
        ({"feed": {"n": [2, 3], "text": None}}, [3]),
    ],
)
def test_conditions_select_matching_rows(frame, conditions, passing):
    rows = [(1, "it's", datetime(2020, 1, 1)), (2, "b", None), (3, None, None)]
    filtered_df = (
        frame(rows, "n int, text string, taken timestamp_ntz")
        .alias("feed")
        .where(matches(conditions))
    )
    assert_rows_equal(filtered_df.select("n"), [(n,) for n in passing])


def test_routed_tables_can_overlap_or_be_empty(warehouse, frame):
    warehouse.replace("none", frame([("stale",)], "old string"))
    targets = {"low": {"n": [1, 2]}, "even": {"n": [2, 4]}, "none": {"n": 9}}
    df = frame([(1,), (2,), (2,), (3,), (None,)], "n int")
    assert write_routed_tables(warehouse, df, targets) == {
        "low": 3,
        "even": 2,
        "none": 0,
    }
    assert_rows_equal(warehouse.read("even"), [(2,), (2,)])
    assert warehouse.read("none").columns == ["n"] and warehouse.read("none").isEmpty()


STRICT_SPEC = TableSpec(
    "dest",
    (
        ColumnSpec("site", StringType(), is_key=True, max_length=2),
        ColumnSpec("n", IntegerType()),
        ColumnSpec("status", StringType(), default="pending"),
    ),
)
EDGE_CASE_ROWS = (
    [("🌧é", "1", 0), ("🌧é", "2", 1), ("abc", "3", 2), (None, "4", 3), (None, "x", 4)],
    "site string, n string, objectid bigint",
)


def test_translation_publishes_data_and_duplicate_views_and_quarantines_with_reasons(
    spark, warehouse, frame
):
    mapping = TableMapping.of([column("site"), column("n")], STRICT_SPEC, BASE_TABLE)
    translation = store_translation(
        warehouse, "shaped", frame(*EDGE_CASE_ROWS), mapping, {}
    )
    publish_views(warehouse.read("shaped"), "shaped", STRICT_SPEC)
    assert (translation.row_count, translation.quarantined) == (4, 3)
    assert_rows_equal(translation.loadable_rows(), [("🌧é", 1), ("🌧é", 2)])
    assert_rows_equal(
        spark.table("shaped"), [("🌧é", 1), ("🌧é", 2), ("abc", 3), (None, 4)]
    )
    assert_rows_equal(spark.table("shaped_dup"), [("🌧é", 1, 2), ("🌧é", 2, 2)])
    assert_rows_equal(
        warehouse.read("shaped_quarantine").select("staging_row", "quarantine_reason"),
        [
            (2, "too_long: site"),
            (3, "null_key: site"),
            (4, "bad_cast: n = x; null_key: site"),
        ],
    )


def test_align_to_spec_casts_drops_and_fills_columns(warehouse, frame):
    aligned_df = align_to_spec(warehouse, frame(*EDGE_CASE_ROWS), STRICT_SPEC)
    assert_rows_equal(
        aligned_df,
        [
            ("🌧é", 1, "pending"),
            ("🌧é", 2, "pending"),
            ("abc", 3, "pending"),
            (None, 4, "pending"),
        ],
    )
    assert_rows_equal(
        warehouse.read("dest_quarantine"), [(None, None, "bad_cast: n = x")]
    )


def test_duplicate_surrogate_ids_are_constraint_violations(frame):
    df = frame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")],
        "objectid bigint, site string",
    )
    violations_df = find_constraint_violations(
        df, TableSpec.from_schema("dest", df.schema, ["site"])
    )
    assert_rows_equal(
        violations_df, [("a", "repeated_id", None), ("b", "repeated_id", None)]
    )


def test_all_constraint_violations_are_reported_for_each_row(frame):
    assert_rows_equal(
        find_constraint_violations(frame(*EDGE_CASE_ROWS), STRICT_SPEC),
        [
            *[("🌧é", "repeated_key", None), (None, "null_key", "site")] * 2,
            ("abc", "too_long", "site"),
            (None, "bad_cast", "n"),
        ],
    )
