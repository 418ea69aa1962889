"""Tests for report edge cases that the generated tables may lack: unexpected nulls, NaN, ties and empty input."""

import random
from bisect import bisect_left, bisect_right
from datetime import datetime

from feedweir.operators.chains import resolve_chains
from feedweir.reports import columns, estimates, keys, lookups, merges
from tests.support import assert_rows_equal

NAN, INF = float("nan"), float("inf")


def test_string_lengths_are_measured_in_code_points(frame):
    df = frame([("🌧 ", "", None, 1)], "a string, b string, c string, n int")
    assert_rows_equal(
        columns.compute_max_string_lengths(df), [("a", 2), ("b", 0), ("c", 5)]
    )
    assert_rows_equal(
        columns.compute_max_string_lengths(df.limit(0)), [("a", 5), ("b", 5), ("c", 5)]
    )


def test_reports_each_staging_limit_violation(frame):
    df = frame(
        [(1, "🌧🌧", NAN), (2, "abc", -1e30), (3, None, INF), (4, "", 9.9e29)],
        "id int, text string, v double",
    )
    assert_rows_equal(
        columns.find_limit_violations(df, df.columns, ["id"], max_length=2),
        [
            (2, "text", "too_long", 3),
            (2, "v", "out_of_range", None),
            (3, "v", "out_of_range", None),
        ],
    )


def test_profile_compares_numbers_by_value(frame):
    rows = [
        ("f", "", 0.0),
        ("f", " ", -0.0),
        ("f", "a ", NAN),
        ("f", "a\t", None),
        ("f", "a ", INF),
    ]
    profile_df = columns.profile_columns(
        frame(rows, "folder string, text string, v double"), ["text", "v"], "folder"
    )
    assert_rows_equal(
        profile_df, [("f", "text", 5, 0, 1, 3, 3), ("f", "v", 5, 1, 1, 0, 2)]
    )


def test_profile_compares_timestamps_at_microsecond_precision(frame):
    timestamps = [
        datetime.min,
        datetime.max,
        datetime(2020, 1, 1),
        datetime(2020, 1, 1, microsecond=1),
        None,
    ]
    df = frame(
        [("f", timestamp) for timestamp in timestamps * 2],
        "folder string, taken timestamp_ntz",
    )
    assert_rows_equal(
        columns.profile_columns(df, ["taken"], "folder"),
        [("f", "taken", 10, 2, 0, 0, 4)],
    )


def test_duplicates_are_classified_by_latest_records(frame):
    rows_by_site = {
        "copy": [(NAN, 1), (NAN, 2)],
        "corrected": [(1.0, 1), (2.0, 1), (None, 2), (None, 2)],
        "dated once": [(1.0, None), (2.0, None), (3.0, 1)],
        "conflict": [(1.0, 2), (None, 2), (1.0, 1)],
        "undated": [(1.0, None), (2.0, None)],
        "single": [(1.0, 1)],
        None: [(1.0, 1), (2.0, 1)],
    }
    df = frame(
        [(site, *row) for site, rows in rows_by_site.items() for row in rows],
        "site string, v double, sent int",
    )
    assert_rows_equal(
        keys.classify_duplicates(df, ["site"], ["v"], "sent"),
        [
            ("copy", 2, 1, 2, "copy"),
            ("corrected", 4, 3, 2, "correction"),
            ("dated once", 3, 3, 1, "correction"),
            ("conflict", 3, 2, 2, "conflict"),
            ("undated", 2, 2, None, "conflict"),
        ],
    )


def test_spelling_variants_differ_only_in_surrounding_spaces_and_ascii_case(frame):
    schema = "site string, n int"
    sites = [" a", " a", "a\t", "é", "É", "ß", "SS"]
    export_df = frame([*((site, 1) for site in sites), ("a", 2), ("A", None)], schema)
    variants_df = keys.find_spelling_variants(
        export_df, frame([("A", 1)], schema), ["site", "n"]
    )
    assert_rows_equal(variants_df, [(" a", 1, 2, 2, False), ("A", 1, 2, 0, True)])


def test_null_join_keys_never_match_or_fan_out(frame):
    export_df = frame(
        [(None, 1, 5), (None, None, None), ("a", 1, 1), ("a", 1, 1)],
        "code string, sample int, sent int",
    )
    lookup_df = frame(
        [(None, 1.0), ("a", NAN), ("b", 1.0)] * 2 + [("a", None)],
        "code string, v double",
    )
    assert_rows_equal(
        lookups.find_lookup_misses(export_df, lookup_df, ["code"], "sample", "sent"),
        [(None, 2, 1, 5)],
    )
    assert_rows_equal(
        lookups.compute_lookup_fanout(export_df, lookup_df, ["code"]),
        [("a", 3, 2, 2, 4), ("b", 2, 1, 0, 0)],
    )


def test_reconciliation_counts_each_export_row_once(frame):
    rows = [
        ("y1990", "a", 1),
        *[("y2020", "a", n) for n in (1, 1, 2, 3, None, None)],
        ("y2020", None, 1),
    ]
    export_df = frame(rows, "export_folder string, site string, n int")
    dest_df = frame(
        [("a", 1, "FEED"), ("a", 2, None), ("b", 1, "FEED")],
        "site string, n int, origin string",
    )
    assert_rows_equal(
        merges.reconcile_rows(
            export_df, dest_df, ["site", "n"], {"origin": "FEED"}, 2000, ["site"]
        ),
        [("a", 7, 1, 2, 1, 1, 1, 1), (None, 1, 0, 1, 0, 0, 0, 0)],
    )


def test_resolve_chains_matches_sequential_traversal(frame):
    rng = random.Random(11)
    edges = [(f"long{n}", f"long{n + 1}") for n in range(300)]
    edges += [(f"ring{n}", f"ring{(n + 1) % 64}") for n in range(64)]
    for n in range(200):
        edges.append(
            (
                f"c{n}",
                rng.choice([None, "", *(f"c{rng.randrange(230)}" for _ in range(20))]),
            )
        )
    edges += [("self", "self"), ("tail", "ring3"), (None, "c1"), ("", "c1")]
    edges += [("twice", "c9"), ("twice", "c10"), ("twice", "")]
    successors = {
        code: min((dst for src, dst in edges if src == code and dst), default=None)
        for code, _ in edges
    }
    del successors[None]

    def traverse(start):
        path = [start]
        while next_code := successors.get(path[-1]):
            if next_code in path:
                return start, "cycle", None, None
            path.append(next_code)
        status = (
            "dangling"
            if path[-1] not in successors
            else "replaced" if path[1:] else "current"
        )
        return start, status, path[-1], len(path) - 1

    assert_rows_equal(
        resolve_chains(frame(edges, "code string, next string"), "code", "next"),
        map(traverse, successors),
    )
    assert resolve_chains(
        frame([], "code string, next string"), "code", "next"
    ).isEmpty()


def test_cardinality_estimates_are_within_five_percent(spark):
    df = spark.range(200_000).selectExpr(
        "id",
        "concat(id % 3000) AS text",
        "if(id % 2 = 0, double('NaN'), NULL) AS nan",
        "CAST(NULL AS DATE) AS none",
    )
    actual = {
        name: counts
        for name, *counts in estimates.estimate_column_cardinality(
            df, df.columns
        ).collect()
    }
    assert (actual["nan"], actual["none"]) == ([100_000, 1], [0, 0])
    assert (
        abs(actual["id"][1] - 200_000) <= 10_000
        and abs(actual["text"][1] - 3000) <= 150
    )


def test_merge_forecast_is_within_five_percent_of_final_row_count(spark, frame):
    source_df = spark.range(120_000).selectExpr("'big' AS g", "id % 60000 AS n")
    source_df = source_df.union(
        frame([("new", 1), ("null key", None)], "g string, n bigint")
    )
    dest_df = spark.range(40_000, 100_000).selectExpr("'big' AS g", "id AS n")
    dest_df = dest_df.union(frame([("old", 1)], "g string, n bigint"))
    actual = {
        group: counts
        for group, *counts in estimates.estimate_merge_inserts(
            source_df, dest_df, ["g", "n"], ["g"]
        ).collect()
    }
    dest_rows, source_keys, new_keys, final_rows = actual.pop("big")
    assert actual == {"new": [0, 1, 1, 1], "old": [1, 0, 0, 1]}
    assert (dest_rows, final_rows) == (60_000, 60_000 + new_keys)
    assert abs(source_keys - 60_000) <= 5000 and abs(new_keys - 40_000) <= 5000


def test_finds_frequent_values_in_long_tailed_distribution(spark):
    code_expr = "CASE WHEN id % 100 = 0 THEN 'hot' WHEN id % 250 = 1 THEN 'warm' WHEN id % 10 <> 2 THEN concat(id) END code"
    [(_, value, estimate)] = estimates.find_frequent_values(
        spark.range(400_000).selectExpr(code_expr), ["code"]
    ).collect()
    assert value == "hot" and abs(estimate - 4000) <= 400
    assert estimates.find_frequent_values(spark.range(0), ["id"]).isEmpty()


def test_quantiles_are_observed_values_within_rank_tolerance(frame):
    rng = random.Random(2)
    values = sorted(rng.lognormvariate(0, 3) for _ in range(20_000))
    rows = [(None, value) for value in rng.sample(values, len(values))]
    rows += [
        (group, invalid_value)
        for group in (None, "only junk")
        for invalid_value in (NAN, INF, -INF, None, -88.0)
    ]
    quantiles = {"low": 0.05, "high": 0.95}
    [actual] = estimates.estimate_quantiles(
        frame(rows, "g string, v double"), "v", ["g"], quantiles, [-88]
    ).collect()
    assert actual.value_count == 20_000
    for name, probability in quantiles.items():
        assert bisect_left(values, actual[name]) < bisect_right(values, actual[name])
        assert abs(bisect_right(values, actual[name]) - probability * 20_000) <= 21
