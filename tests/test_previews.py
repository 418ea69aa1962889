"""Tests for the preview queries on small tables where only the chemistry destination has usable rules."""

import pytest

from feedweir import Rule
from feedweir.catalog import CATALOG_SCHEMA
from feedweir.crosswalk import rules_to_df
from feedweir.queries import previews, water
from tests.support import assert_rows_equal, write_parquet

TABLE = water.CHEMISTRY.table
EXPORT = "chemistry_export"


@pytest.fixture
def folder(spark, frame, tmp_path):
    export_rows = [
        ("y2020", "a", "2"),
        ("y2020", "b", ""),
        ("y2020", "c", "3"),
        ("y2020", "d", "4"),
        ("y2020", "🌧🌧", "5"),
        ("y2020", "long", "1"),
        ("y2020", "", "1"),
        ("y2020", None, "1"),
        ("y2020", "longer", "n/a"),
        ("y2020", "e", "many; few"),
        ("y1990", None, "n/a"),
    ]
    dest_rows = [
        ("a", 1, "FEED"),
        ("b", 1, "FEED"),
        ("c", None, "FEED"),
        ("d", 1, None),
        ("🌧🌧", 5, "FEED"),
    ]
    column_types = {
        "site": "text",
        "total": "integer",
        "record_origin": "text",
        "loaddate": "date",
    }
    catalog_rows = [
        (
            target.table,
            name,
            position,
            data_type,
            2 if name == "site" else None,
            name == "site",
            None,
        )
        for _, target in water.ROUTES
        for position, (name, data_type) in enumerate(column_types.items())
    ]
    tables = {
        **dict.fromkeys(
            water.EXPORTS,
            frame(export_rows, "export_folder string, site string, total string"),
        ),
        "dest_columns": frame(catalog_rows, CATALOG_SCHEMA),
        "crosswalk": rules_to_df(
            spark,
            [Rule(TABLE, name, EXPORT, EXPORT, name) for name in ("site", "total")],
        ),
        TABLE: frame(dest_rows, "site string, total int, record_origin string"),
    }
    for name, df in tables.items():
        write_parquet(tmp_path / f"{name}.parquet", df.toArrow())
    return str(tmp_path)


def test_quarantine_report_counts_rows_under_each_violation(spark, folder):
    violations = [
        ("too_long", "site", 2, None),
        ("null_key", "site", 2, None),
        ("bad_cast", "total", 2, "many; few"),
    ]
    assert_rows_equal(
        previews.quarantine_report(spark, folder),
        [(TABLE, *violation) for violation in violations],
    )


def test_column_width_report_measures_only_castable_rows(spark, folder):
    assert_rows_equal(
        previews.column_width_report(spark, folder), [(TABLE, "site", 2, 4, 1)]
    )


def test_sync_column_impact_counts_only_feed_owned_rows(spark, folder):
    assert_rows_equal(
        previews.sync_column_impact(spark, folder), [(TABLE, "total", 4, 1, 1, 1)]
    )
