"""Compare each built-in query with its DuckDB reference SQL on the generated tables."""

import pytest

from feedweir.queries import (
    estimates,
    exchange,
    exchange_sql,
    ids,
    ids_sql,
    keys,
    keys_sql,
    lookups,
    lookups_sql,
    merging,
    merging_sql,
    previews,
    previews_sql,
    profiles,
    profiles_sql,
    translation,
    translation_sql,
)
from feedweir.queries.water_sql import CHEMISTRY_KEY, HAS_CHEMISTRY_KEY, IS_STAGED
from tests.support import (
    assert_merged,
    assert_tables_equal,
    get_id_high_water_mark,
    run_sql,
)

EXACT_MATCH_QUERIES = {
    merging.merge_preview: merging_sql.AFTER_GUARDED_MERGE,
    translation.translate_taxonomy: translation_sql.TAXONOMY_ROWS,
    translation.translate_algae: translation_sql.ALGAE_ROWS,
    translation.translate_chemistry: translation_sql.CHEMISTRY_ROWS,
    translation.translate_habitat: translation_sql.HABITAT_ROWS,
    translation.duplicate_key_report: translation_sql.DUPLICATE_TAXONOMY_ROWS,
    translation.constraint_violations: translation_sql.HABITAT_VIOLATIONS,
    translation.resolve_crosswalk: translation_sql.RESOLVED_RULES,
    translation.validate_crosswalk: translation_sql.RULE_ERRORS,
    translation.translate_with_custom_rules: translation_sql.WATER_YEAR_RESULTS,
    translation.filter_by_conditions: translation_sql.RESULTS_BY_CONDITION_SET,
    translation.route_to_targets: translation_sql.ROUTED_BENTHIC_ROWS,
    translation.align_to_destination: translation_sql.ALIGNED_HABITAT_ROWS,
    translation.lookup_joined_twice: translation_sql.RESULTS_WITH_SUCCESSOR,
    translation.default_usage_report: translation_sql.TAXONOMY_DEFAULT_USAGE,
    keys.release_difference: keys_sql.RELEASE_CHANGES,
    previews.column_width_report: previews_sql.REQUIRED_WIDTHS,
    previews.sync_column_impact: previews_sql.COLUMN_IMPACT,
    merging.merge_dry_run: merging_sql.MERGE_EFFECTS_BY_STATION,
    merging.merge_change_log: merging_sql.CHANGE_LOG,
    merging.protected_row_conflicts: merging_sql.PROTECTED_CONFLICTS,
    merging.withdrawn_feed_rows: merging_sql.WITHDRAWN_ROWS,
    merging.row_reconciliation: merging_sql.ROW_RECONCILIATION_BY_STATION,
    merging.upsert_with_edit_stamp: merging_sql.AFTER_STAMPED_MERGE,
    merging.incremental_upsert: merging_sql.INCREMENTAL_MERGE_ROWS,
    merging.refresh_lookup_column: merging_sql.REFRESHED_WATERSHEDS,
    ids.staging_row_ids_ordered: ids_sql.NUMBERED_RESULTS,
    ids.offset_surrogate_ids: ids_sql.NUMBERED_NEW_KEYS,
    ids.id_high_water_mark: ids_sql.HIGH_WATER_MARKS,
    ids.union_distinct_ids: ids_sql.STORED_AND_INCOMING_IDS,
    ids.advance_id_counters: ids_sql.ADVANCED_COUNTERS,
    keys.distinct_on_key: keys_sql.LATEST_BENTHIC_COUNTS,
    keys.duplicate_conflict_summary: keys_sql.DUPLICATE_KINDS,
    keys.key_spelling_variants: keys_sql.SPELLING_VARIANTS,
    lookups.lookup_miss_report: lookups_sql.LOOKUP_MISSES,
    lookups.lookup_miss_suggestions: lookups_sql.STATION_SUGGESTIONS,
    lookups.lookup_fanout_report: lookups_sql.LOOKUP_FANOUT,
    lookups.unrouted_rows_report: lookups_sql.UNROUTED_ROWS,
    lookups.resolve_station_successors: lookups_sql.STATION_SUCCESSORS,
    lookups.retired_station_rows: lookups_sql.ROWS_OF_RETIRED_STATIONS,
    profiles.union_feeds_by_name: profiles_sql.ALL_FEEDS,
    profiles.loaded_row_count: profiles_sql.LOADED_ROW_COUNTS,
    profiles.destination_integrity_audit: profiles_sql.CONSTRAINT_VIOLATION_COUNTS,
    profiles.max_string_length: profiles_sql.MAX_STRING_LENGTHS,
    profiles.staging_limit_violations: profiles_sql.VALUES_OVER_STAGING_LIMITS,
    profiles.cast_text_values: profiles_sql.TEXT_CONVERSIONS,
    profiles.export_column_profile: profiles_sql.CHEMISTRY_COLUMN_PROFILE,
    profiles.misfiled_rows_report: profiles_sql.MISFILED_ROWS,
    profiles.destination_ownership_rollup: profiles_sql.OWNERSHIP_ROLLUP,
    exchange.csv_export: exchange_sql.NORMALIZED_BENTHIC_ROWS,
    exchange.database_table_round_trip: exchange_sql.TAXONOMY_TABLE,
}

QUERIES_WITH_NEW_IDS = {
    merging.upsert_guarded: merging_sql.AFTER_GUARDED_MERGE,
    merging.upsert_guard_list: merging_sql.AFTER_MERGE_OF_PENDING_ROWS,
    merging.upsert_overwrite: merging_sql.AFTER_OVERWRITE,
    merging.insert_if_absent: merging_sql.AFTER_INSERT_ONLY,
}


@pytest.mark.parametrize("query", EXACT_MATCH_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_tables_equal(
        query(spark, data_dir), run_sql(EXACT_MATCH_QUERIES[query], data_dir)
    )


@pytest.mark.parametrize("query", QUERIES_WITH_NEW_IDS)
def test_merge_matches_reference_sql_with_consecutive_new_ids(spark, data_dir, query):
    high_water_mark = get_id_high_water_mark("unified_chemistry", data_dir)
    assert_merged(
        query(spark, data_dir),
        run_sql(QUERIES_WITH_NEW_IDS[query], data_dir),
        high_water_mark,
    )


def test_guarded_merge_matches_duckdb_upsert(spark, data_dir):
    update_columns = [
        "sampledate",
        "resultvalue",
        "unitname",
        "qacode",
        "loaddate",
        "record_origin",
    ]
    statements = f"""
    CREATE TABLE stored AS FROM unified_chemistry;
    ALTER TABLE stored ALTER review_status SET DEFAULT 'pending';
    ALTER TABLE stored ADD PRIMARY KEY ({CHEMISTRY_KEY});
    INSERT INTO stored BY NAME
    SELECT DISTINCT ON ({CHEMISTRY_KEY}) {CHEMISTRY_KEY}, {", ".join(update_columns[:-1])}, 'FEED' AS record_origin
    FROM chemistry_export WHERE {HAS_CHEMISTRY_KEY} ORDER BY loaddate DESC NULLS LAST, {", ".join(update_columns)}
    ON CONFLICT DO UPDATE SET {", ".join(f"{name} = excluded.{name}" for name in update_columns)}
    WHERE stored.record_origin = 'FEED';
    FROM stored
    """
    high_water_mark = get_id_high_water_mark("unified_chemistry", data_dir)
    assert_merged(
        merging.upsert_guarded(spark, data_dir).drop("action"),
        run_sql(statements, data_dir),
        high_water_mark,
    )


def test_quarantine_report_counts_invalid_rows(spark, data_dir):
    report = previews.quarantine_report(spark, data_dir).collect()
    statement = f"""
    SELECT (SELECT count(*) FROM habitat_export LEFT JOIN lu_station USING (stationcode)
            LEFT JOIN lu_collectionmethod USING (methodcode) WHERE {IS_STAGED})
        - (SELECT count(*) FROM ({translation_sql.HABITAT_ROWS})) AS "unified_phab bad_cast sampledate",
        count(*) FILTER (length(remarks) > 500) AS "unified_chemistry too_long remarks",
        count(*) FILTER (stationcode IS NULL) AS "unified_chemistry null_key stationcode"
    FROM ({translation_sql.CHEMISTRY_ROWS})
    """
    for violation, expected in run_sql(statement, data_dir).to_pylist()[0].items():
        [actual] = (
            row.row_count for row in report if list(row[:3]) == violation.split()
        )
        assert actual == expected > 0


def test_approx_column_cardinality_is_within_tolerance(spark, data_dir):
    rows = estimates.approx_column_cardinality(spark, data_dir).collect()
    assert len(rows) == 43
    for table, name, non_null_count, estimate in rows:
        statement = (
            f"SELECT count({name}) AS filled, count(DISTINCT {name}) AS n FROM {table}"
        )
        [exact] = run_sql(statement, data_dir).to_pylist()
        assert non_null_count == exact["filled"] and estimate == pytest.approx(
            exact["n"], rel=0.05, abs=2
        )


def test_approx_merge_forecast_is_within_tolerance(spark, data_dir):
    statement = f"""
    SELECT analyte, count(objectid) AS dest_rows, count(sent) AS source_keys, count(*) AS final_rows
    FROM (SELECT DISTINCT {CHEMISTRY_KEY}, 1 AS sent FROM chemistry_export WHERE {IS_STAGED} AND {HAS_CHEMISTRY_KEY})
    FULL JOIN unified_chemistry USING ({CHEMISTRY_KEY}) GROUP BY analyte
    """
    forecast = {
        row.analyte: row
        for row in estimates.approx_merge_forecast(spark, data_dir).collect()
    }
    for exact in run_sql(statement, data_dir).to_pylist():
        row, tolerance = forecast.pop(exact["analyte"]), max(
            2, 0.05 * exact["final_rows"]
        )
        assert row.dest_rows == exact["dest_rows"] == row.final_rows - row.new_keys
        assert all(
            abs(row[name] - exact[name]) <= tolerance
            for name in ("source_keys", "final_rows")
        )
    assert not forecast


def test_approx_hot_join_keys_are_consistent_with_exact_frequencies(spark, data_dir):
    statement = """
    SELECT name, value, count(*) AS n, (SELECT count(*) FROM chemistry_export) AS total
    FROM (UNPIVOT chemistry_export ON stationcode, analyte, unitname) GROUP BY name, value
    """
    actual = {
        (name, value): n
        for name, value, n in estimates.approx_hot_join_keys(spark, data_dir).collect()
    }
    for name, value, n, total in (
        row.values() for row in run_sql(statement, data_dir).to_pylist()
    ):
        estimate = actual.pop((name, value), None)
        assert (
            n < 0.01 * total
            if estimate is None
            else n >= 0.005 * total and abs(estimate - n) <= 0.0025 * total
        )
    assert not actual


def test_approx_result_quantiles_are_within_rank_tolerance(spark, data_dir):
    statement = """
    SELECT side, analyte, unitname, list(resultvalue ORDER BY resultvalue) AS results
    FROM (SELECT 'export' AS side, * FROM chemistry_export
        UNION ALL BY NAME SELECT 'destination' AS side, * FROM unified_chemistry)
    WHERE isfinite(resultvalue) AND resultvalue <> -88 GROUP BY ALL
    """
    actual = {
        row[:3]: row[3:]
        for row in estimates.approx_result_quantiles(spark, data_dir).collect()
    }
    for *group, results in (
        row.values() for row in run_sql(statement, data_dir).to_pylist()
    ):
        count, *quantiles = actual.pop(tuple(group))
        assert count == len(results)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            ranks = (
                rank for rank, result in enumerate(results, 1) if result == estimate
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )
    assert not actual
