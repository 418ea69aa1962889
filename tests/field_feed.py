"""A small synthetic feed, its crosswalk rules, and two destination tables before and after a sync."""

import pytest

from feedweir import Feed, MergePolicy, Rule, Target, Warehouse, ZipExport
from feedweir.catalog import CATALOG_SCHEMA
from feedweir.crosswalk import rules_to_df
from tests.support import assert_rows_equal, write_parquet, zip_folder

EXPORT_NAME = "field_export"
POLICY = MergePolicy(guard={"origin": "FEED"})
TARGETS = [
    Target(table, {"kinds.kind": kind}, POLICY)
    for table, kind in (("bugs", "bug"), ("algae", "alga"))
]
DESTINATION_SCHEMA = (
    "objectid bigint, site string, total int, kind string, origin string"
)

INITIAL_BUGS = [
    (1, "A", 0, "bug", "FEED"),
    (4, "B", 0, "bug", "FEED "),
    (5, "B ", 0, None, "FEED"),
]
EXPECTED_BUGS = [
    (1, "A", 7, "bug", "FEED"),
    *INITIAL_BUGS[1:],
    (6, "C", None, "bug", "FEED"),
]
EXPECTED_ALGAE = [(101, "A", 3, "alga", "FEED")]


def build_export_archive(folder, columns):
    """Write ``columns`` to a Parquet file in the 2020 subfolder, then zip ``folder`` as an export."""
    write_parquet(folder / "data_2020" / "a.parquet", columns)
    return ZipExport(zip_folder(folder, folder.with_suffix(".zip")))


@pytest.fixture
def feed(tmp_path):
    columns = {
        "Site": ["a", "a", "b", "c", "d", "", "a", "e"],
        "Total": ["8", "7", "1", "", "many", "1", "3", "1"],
        "Method": ["net"] * 6 + ["brush", "unlisted"],
    }
    write_parquet(
        tmp_path / "export" / "data_1990" / "a.parquet",
        {"Site": ["z"], "Total": ["1"], "Method": ["net"]},
    )
    return Feed(
        "field", build_export_archive(tmp_path / "export", columns), TARGETS, 2000
    )


@pytest.fixture
def tables(spark, frame):
    column_types = {
        "objectid": "bigint",
        "site": "text",
        "total": "integer",
        "kind": "text",
        "origin": "text",
    }
    catalog_rows = [
        (target.table, name, position, data_type, None, name == "site", None)
        for target in TARGETS
        for position, (name, data_type) in enumerate(column_types.items())
    ]
    rules = [
        rule
        for table in ("bugs", "algae")
        for rule in (
            Rule(table, "site", special_function=f"upper({EXPORT_NAME}.site)"),
            Rule(table, "total", EXPORT_NAME, EXPORT_NAME, "total"),
            Rule(table, "kind", EXPORT_NAME, "kinds", "kind", "method", "method"),
            Rule(table, "origin", special_value="FEED"),
        )
    ]
    return {
        "dest_columns": frame(catalog_rows, CATALOG_SCHEMA),
        "crosswalk": rules_to_df(spark, rules),
        "kinds": frame(
            [("net", "bug"), ("brush", "alga")], "method string, kind string"
        ),
        "id_counters": frame(
            [("bugs", 2, 1), ("algae", 100, 99)],
            "table_name string, base_id bigint, last_id bigint",
        ),
        "bugs": frame(INITIAL_BUGS, DESTINATION_SCHEMA),
    }


@pytest.fixture
def seeded(spark, tmp_path, tables):
    for name, df in tables.items():
        write_parquet(tmp_path / "seed" / f"{name}.parquet", df.toArrow())
    return Warehouse(spark, str(tmp_path / "warehouse"), str(tmp_path / "seed"))


def assert_synced(store):
    assert_rows_equal(store.read("bugs"), EXPECTED_BUGS)
    assert_rows_equal(store.read("algae"), EXPECTED_ALGAE)
    assert_rows_equal(store.read("id_counters"), [("bugs", 6, 5), ("algae", 101, 100)])
