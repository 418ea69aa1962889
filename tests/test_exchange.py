import csv
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import json_tuple, spark_partition_id
from pyspark.sql.types import LongType, StringType

from feedweir import ColumnSpec, TableSpec
from feedweir.plans.bulk import export_csv, load_csv, read_exported_csv
from feedweir.queries.exchange import connect
from tests.support import assert_rows_equal

# Synthetic data: all short combinations of characters that need special handling in CSV.
SPECIAL_CHARS = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "é", "🌧"]
TEXTS = [
    a + b + c
    for a in SPECIAL_CHARS
    for b in ["", *SPECIAL_CHARS]
    for c in ["", *SPECIAL_CHARS]
] + ["NA", "null", "x" * 12_000]


def test_csv_export_round_trips_and_is_readable_by_stdlib_csv(warehouse, frame):
    rng = random.Random(5)
    numbers = [
        float("inf"),
        float("-inf"),
        5e-324,
        1e35,
        None,
        *(rng.random() for _ in range(50)),
    ]
    timestamps = [
        datetime(2020, 1, 2, 3, 4, 5, 6),
        datetime(1950, 1, 1),
        datetime(1, 1, 1),
        None,
    ]
    rows = [(text, rng.choice(numbers), rng.choice(timestamps), text) for text in TEXTS]
    schema = "first string, number double, taken timestamp_ntz, last string"
    export_csv(warehouse, "handoff", frame([("stale", None, None, None)], schema))
    export_dir = export_csv(
        warehouse, "handoff", frame([*rows, ("", float("nan"), None, None)], schema)
    )
    assert_rows_equal(read_exported_csv(warehouse, "handoff"), [*rows, (None,) * 4])
    records = []
    for path in Path(export_dir.removeprefix("file:")).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.reader(csv_file)
    assert_rows_equal(
        [(record[0], record[3]) for record in records],
        [(text, text) for text in [*TEXTS, ""]],
    )
    assert any(
        b"\n,,,\n" in path.read_bytes()
        for path in Path(export_dir.removeprefix("file:")).glob("*.csv")
    )


def test_csv_round_trip_preserves_leading_bom_in_first_field(warehouse, frame):
    rows = [("\ufeffA", None), ("\ufeffB", "\ufeff"), (None, "#")]
    export_csv(
        warehouse, "handoff", frame(rows, "first string, last string").coalesce(1)
    )
    assert_rows_equal(read_exported_csv(warehouse, "handoff"), rows)


@pytest.mark.parametrize("bad_record", ["x,a", "1", "1,a,extra"])
def test_malformed_record_fails_entire_load(warehouse, frame, tmp_path, bad_record):
    warehouse.replace(
        "t", frame([("kept", True, 0)], "text string, unlisted boolean, n int")
    )
    (tmp_path / "good.csv").write_text('1," a "\n,\n')
    # Synthetic data: a record that does not match the expected schema.
    (tmp_path / "bad.csv").write_text(f"2,b\n{bad_record}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        load_csv(
            warehouse,
            "t",
            [str(tmp_path / "good.csv"), str(tmp_path / "bad.csv")],
            ["n", "text"],
        )
    assert load_csv(warehouse, "t", [str(tmp_path / "good.csv")], ["n", "text"]) == 2
    assert_rows_equal(
        warehouse.read("t"), [("kept", True, 0), (" a ", None, 1), (None, None, None)]
    )


@pytest.fixture
def database(spark):
    return connect(spark)


def test_table_round_trips_through_database(database, frame):
    spec = TableSpec(
        "Odd table",
        (
            ColumnSpec("objectid", LongType()),
            ColumnSpec("code", StringType(), max_length=2),
            ColumnSpec("essay", StringType(), max_length=10),
            *TableSpec.from_schema(
                "", "price decimal(38,8), day date, taken timestamp_ntz, flag boolean"
            ).columns,
        ),
    )
    rows = [
        (
            2**62,
            "🌧🌧🌧 ",
            "x" * 40_000,
            Decimal("0.12345678"),
            date(1950, 1, 1),
            datetime(2020, 1, 2, 3, 4, 5, 6),
            True,
        ),
        (-1, "", "", None, None, None, None),
        (0, None, None, None, None, None, False),
    ]
    database.replace(
        TableSpec.from_schema(spec.name, "old int"), frame([(1,)], "old int")
    )
    database.replace(spec, frame(rows, spec.schema))
    assert_rows_equal(database.read(spec.name), rows)
    assert not database.exists("Odd_table")


@pytest.mark.parametrize(
    "column",
    [
        "if(id < 990, id, id * 1000000000) AS objectid",
        "if(id < 50, NULL, concat('it\\'s ', id)) AS code",
    ],
)
def test_read_partitions_are_balanced_for_skewed_values(spark, database, column):
    df = spark.range(1000).selectExpr(column)
    database.replace(TableSpec.from_schema("t", df.schema), df)
    assert_rows_equal(database.read("t"), df)
    partition_sizes = [
        row["count"]
        for row in database.read("t").groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == database.connections and max(partition_sizes) <= 300


def test_update_preserves_existing_value_exceeding_max_length(database, frame):
    base_spec = TableSpec.from_schema("t", "site string, n int", ["site"])
    spec = TableSpec(
        "t", (*base_spec.columns, ColumnSpec("note", StringType(), max_length=1))
    )
    database.replace(spec, frame([("a", 1, "far too long")], spec.schema))
    inserts_df, updates_df = (
        frame([row], spec.schema) for row in (("b", 3, None), ("a", 2, "far too long"))
    )
    database.insert_and_update(spec, inserts_df, updates_df, ["n"], {"n": [1, None]})
    assert_rows_equal(database.read("t"), [("a", 2, "far too long"), ("b", 3, None)])


def test_unbounded_string_column_accepts_long_text_in_new_and_existing_tables(
    database, frame
):
    spec = TableSpec.from_schema("t", "site string, note string, n int", ["site"])
    long_text = "é" * 40_000
    database.replace(spec, frame([("a", long_text, 1)], spec.schema))
    assert_rows_equal(database.read("t"), [("a", long_text, 1)])
    database.replace(spec, frame([("a", "short", 1), ("b", "kept ", 2)], spec.schema))
    for site in "cd":
        inserts_df, updates_df = (
            frame([row], spec.schema)
            for row in ((site, long_text, 3), ("a", long_text + site, 1))
        )
        database.insert_and_update(spec, inserts_df, updates_df, ["note"], {})
    expected = [
        ("a", long_text + "d", 1),
        ("b", "kept ", 2),
        ("c", long_text, 3),
        ("d", long_text, 3),
    ]
    assert_rows_equal(database.read("t").select(*spec.names), expected)


def test_unsupported_numeric_values_are_reported_and_saved_as_text(database, frame):
    spec = TableSpec.from_schema("t", "n int, ratio double, amount decimal(38,8)")
    rows = [
        (1, float("nan"), Decimal(10**23 - 1)),
        (2, float("-inf"), Decimal(10**23)),
        (3, 0.5, None),
    ]
    assert database.replace(spec, frame(rows, spec.schema)) == {"ratio": 2, "amount": 1}
    assert_rows_equal(
        database.read("t"), [(1, None, 10**23 - 1), (2, None, None), rows[2]]
    )
    rejected_df = database.read("t_unstorable").select(
        "column_name", "original_value", json_tuple("original_row", "n")
    )
    assert_rows_equal(
        rejected_df,
        [
            ("ratio", "NaN", "1"),
            ("ratio", "-Infinity", "2"),
            ("amount", f"{10**23}.00000000", "2"),
        ],
    )
    assert database.replace(
        spec, frame(rows[2:], spec.schema)
    ) == {} and not database.exists("t_unstorable")


def test_failed_replace_preserves_existing_table(database, frame):
    spec = TableSpec.from_schema("t", "objectid bigint")
    database.replace(spec, frame([(1,)], spec.schema))
    with pytest.raises(Exception, match="duplicate key"):
        database.replace(spec, frame([(2,), (2,)], spec.schema))
    assert_rows_equal(database.read("t"), [(1,)])


def test_task_retry_does_not_duplicate_rows(database, frame, monkeypatch):
    original_load, load_results = database._load, []

    def load_with_duplicate(df, table):
        load_results.append(original_load(df, table))
        if len(load_results) == 1:
            database.execute(f'INSERT INTO "{table}" VALUES (1)')
        return load_results[-1]

    monkeypatch.setattr(database, "_load", load_with_duplicate)
    database.replace(
        TableSpec.from_schema("t", "n int"), frame([(1,), (2,), (2,)], "n int")
    )
    assert_rows_equal(database.read("t"), [(1,), (2,), (2,)])
