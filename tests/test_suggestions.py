import random
import string
from collections import Counter, defaultdict

import pytest

from feedweir import Rule, TableSpec
from feedweir.catalog import CATALOG_SCHEMA
from feedweir.crosswalk import rules_to_df
from feedweir.queries.suggestions import (
    predict_collection_method,
    suggest_crosswalk_rules,
)
from feedweir.queries.water import DESTINATIONS
from feedweir.reports.rules import filter_active_rules, resolve_rules
from feedweir.suggestions.codes import suggest_codes
from feedweir.suggestions.labels import predict_labels
from feedweir.suggestions.rules import suggest_rules, compute_value_shares
from tests.support import assert_rows_equal, run_sql, write_parquet

FEATURES_SCHEMA = "example int, feature string, weight double"


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (a != b)))
    return row[-1]


def test_code_suggestions_match_brute_force_search(frame):
    rng = random.Random(4)
    codes = ["".join(rng.choices("aAb é🌧", k=rng.randint(0, 6))) for _ in range(500)]
    used = [*codes[:350], "x" * 200, "y" * 64, None]
    registered = [*codes[350:], "x" * 100 + "y" + "x" * 100, "y" * 63, None]

    def normalize(code):
        return code.strip(" ").translate(
            str.maketrans(string.ascii_lowercase, string.ascii_uppercase)
        )

    def find_closest_match(code, row_count):
        distances = {
            other: edit_distance(normalize(code), normalize(other))
            for other in registered
            if other is not None
        }
        min_distance = min(distances.values())
        nearest = [
            other for other, distance in distances.items() if distance == min_distance
        ]
        return (
            (code, row_count, min(nearest), min_distance, len(nearest))
            if min_distance <= 1
            else (code, row_count, None, None, 0)
        )

    expected = [
        find_closest_match(code, row_count)
        for code, row_count in Counter(used).items()
        if code not in registered
    ]
    assert {row[3] for row in expected} == {0, 1, None}
    code_dfs = (
        frame([(code,) for code in code_list], "code string")
        for code_list in (used, registered)
    )
    assert_rows_equal(suggest_codes(*code_dfs, "code"), expected)


def test_predict_labels_uses_features_and_falls_back_to_majority_class(frame):
    labels_df = frame(
        [(1, "bug"), (2, "bug"), (3, "alga")], "example int, label string"
    )
    feature_names = ["legs", "legs", "green", "green", "unseen"]
    features_df = frame(
        [(example, feature, 1.0) for example, feature in enumerate(feature_names, 1)],
        FEATURES_SCHEMA,
    )
    predictions = {
        example: rest
        for example, *rest in predict_labels(labels_df, features_df).collect()
    }
    assert predictions[4] == ["alga", pytest.approx(2 / 3, abs=1e-5)]
    assert predictions[5] == ["bug", pytest.approx(2 / 3)]


def test_predict_labels_supports_more_than_1000_classes(spark):
    labels_df = spark.range(1001).selectExpr("id AS example", "string(id) AS label")
    features_df = spark.range(2002).selectExpr(
        "id AS example", "string(id % 1001) AS feature", "1d AS weight"
    )
    predictions_df = predict_labels(labels_df, features_df)
    assert (
        predictions_df.filter(
            "predicted = string(example % 1001) AND confidence > 0.5"
        ).count()
        == 2002
    )


def test_predict_labels_returns_null_without_training_examples(frame):
    predictions_df = predict_labels(
        frame([], "example int, label string"),
        frame([(1, "a", 1.0), (1, "b", 1.0)], FEATURES_SCHEMA),
    )
    assert_rows_equal(predictions_df, [(1, None, None)])


def test_collection_method_holdout_accuracy_is_at_least_sender_baseline(
    spark, data_dir
):
    samples = run_sql(
        """
        SELECT sampleid, CASE WHEN count(DISTINCT collectionmethodname) = 1 THEN min(collectionmethodname) END AS known,
            CASE WHEN known IS NULL THEN 'unmapped' WHEN max(sampledate) >= '2018-01-01' THEN 'test'
                ELSE 'train' END AS role,
            concat(min(agency), count(biovolume) > 0) AS sender
        FROM benthic_export LEFT JOIN lu_collectionmethod USING (methodcode)
        WHERE sampleid IS NOT NULL GROUP BY sampleid
        """,
        data_dir,
    )
    counts_by_sender = defaultdict(Counter)
    for sample in samples.to_pylist():
        counts_by_sender[sample["sender"]][sample["known"]] += sample["role"] == "train"
    held_out = [sample for sample in samples.to_pylist() if sample["role"] == "test"]
    baseline = sum(
        counts_by_sender[sample["sender"]].most_common(1)[0][0] == sample["known"]
        for sample in held_out
    )

    predictions = predict_collection_method(spark, data_dir).collect()
    assert_rows_equal([row[:3] for row in predictions], samples.drop_columns("sender"))
    assert (
        sum(
            row.role == "test" and row.predicted_method == row.known_method
            for row in predictions
        )
        >= baseline
    )
    assert all(0 < row.confidence <= 1 for row in predictions)
    assert_rows_equal(predict_collection_method(spark, data_dir), predictions)


def test_rules_are_suggested_from_values_column_names_and_other_destinations(
    spark, frame
):
    export_df = frame(
        [
            (" a1", "01", "Yes", None),
            ("b2", "2", "off", None),
            ("", None, "maybe", None),
        ],
        "code string, rep string, mark string, remark string",
    )
    dest_df = frame(
        [("A1", 1, True, None, "FEED", None), ("B2", 2, False, None, "FEED", None)],
        "site string, replicate int, checked boolean, remarks string, origin string, basin string",
    )
    catalog_df = frame(
        [(table, "basin", 1, "text", None, False, None) for table in ("dest", "other")],
        CATALOG_SCHEMA,
    )
    rules = [
        Rule("other", "basin", "other_export", "sites", "basin", "code", "code"),
        Rule("dest", "basin", special_value="its own rule is no evidence"),
    ]
    active_rules_df = filter_active_rules(
        resolve_rules(rules_to_df(spark, rules), catalog_df)
    )
    spec = TableSpec.from_schema("dest", dest_df.schema)
    suggestions_df = suggest_rules(
        "feed",
        export_df.columns,
        compute_value_shares(export_df, 3),
        spec,
        compute_value_shares(dest_df, 2),
        active_rules_df,
        0.15,
    )
    assert_rows_equal(
        suggestions_df.select(
            "dest_column", "src_table", "src_column", "special_value"
        ),
        [
            ("site", "feed", "code", None),
            ("replicate", "feed", "rep", None),
            ("checked", "feed", "mark", None),
            ("remarks", "feed", "remark", None),
            ("origin", None, None, "FEED"),
            ("basin", "sites", "basin", None),
        ],
    )


def test_every_column_gets_a_suggestion_when_feed_owns_no_destination_rows(
    spark, data_dir, tmp_path
):
    for table in (
        "benthic_export",
        "chemistry_export",
        "habitat_export",
        "crosswalk",
        "dest_columns",
        *DESTINATIONS,
    ):
        replace_clause = (
            "REPLACE ('LOCAL' AS record_origin)" if table in DESTINATIONS else ""
        )
        write_parquet(
            tmp_path / f"{table}.parquet",
            run_sql(f"SELECT * {replace_clause} FROM {table}", data_dir),
        )
    suggestions = {
        (row.dest_table, row.dest_column): row
        for row in suggest_crosswalk_rules(spark, str(tmp_path)).collect()
    }
    from_clause = "FROM dest_columns WHERE table_name <> 'unified_toxicity' AND column_name <> 'objectid'"
    assert_rows_equal(
        suggestions, run_sql(f"SELECT table_name, column_name {from_clause}", data_dir)
    )
    taxon = suggestions["unified_taxonomy", "taxon"]
    assert taxon.src_column == "finalid" and taxon.value_overlap > 0.3
    assert not suggestions["unified_taxonomy", "review_status"].plausible


def test_suggested_rules_mostly_match_current_rules(spark, data_dir):
    suggestions = {
        (row.dest_table, row.dest_column): row
        for row in suggest_crosswalk_rules(spark, data_dir).collect()
    }
    match_flags = [
        row.matches_current
        for row in suggestions.values()
        if row.plausible and row.matches_current is not None
    ]
    assert len(match_flags) >= 45 and sum(match_flags) >= 0.9 * len(match_flags)
    assert suggestions["unified_taxonomy", "isdistinct"].src_column == "distinctcode"
    assert suggestions["unified_chemistry", "watershed"].src_table == "lu_station"
    assert suggestions["unified_phab", "record_origin"].special_value == "FEED"
