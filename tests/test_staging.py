import json
import zipfile
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from feedweir import CsvExport, FolderExport, TableExport, ZipExport, stage
from feedweir.operators.union import union_by_name
from feedweir.plans.staging import restage_years
from feedweir.reports.exports import build_folder_manifest, detect_schema_drift
from feedweir.session import NANOSECONDS_SETTING
from feedweir.sources import file_tasks
from feedweir.sources.exports import read_layout
from tests.support import (
    assert_rows_equal,
    get_loaded_modules,
    write_parquet,
    zip_folder,
)

HUGE_YEAR = "9" * 25


@pytest.fixture
def tree(tmp_path):
    root = tmp_path / "export"
    for folder in (
        "year=1999",
        "year=2000",
        "data 20[0]1 100%",
        "old_1998_v2",
        HUGE_YEAR,
        "undated",
        "_2019",
        ".2020",
    ):
        write_parquet(root / folder / "a.parquet", {"Site": [folder, folder]})
        (root / folder / "_SUCCESS").touch()
    write_parquet(root / "year=2000" / "b+é#.parquet", {"Site": ["second file"]})
    (root / "year=2030").mkdir()
    (root / "_SUCCESS").touch()
    return root


@pytest.fixture(params=["folders", "deflated", "stored"])
def as_export(request, tmp_path):
    if request.param == "folders":
        return lambda root: FolderExport(str(root))
    compression = (
        zipfile.ZIP_DEFLATED if request.param == "deflated" else zipfile.ZIP_STORED
    )
    return lambda root: ZipExport(
        zip_folder(root, tmp_path / "export.zip", compression)
    )


def test_stages_folders_from_cutoff_year_and_assigns_row_ids(
    warehouse, tree, as_export
):
    result = stage(warehouse, "staging", as_export(tree), 2000)
    df = warehouse.read("staging")
    expected_sites = ["year=2000", "data 20[0]1 100%", "old_1998_v2", HUGE_YEAR] * 2 + [
        "second file"
    ]
    assert df.columns == ["site", "objectid"]
    assert_rows_equal(df.select("site"), [(site,) for site in expected_sites])
    assert_rows_equal(df.select("objectid"), [(i,) for i in range(9)])
    assert (result.row_count, result.yearless_folders) == (9, ["undated"])
    assert "undated" in str(result)


def test_stages_files_with_names_unsupported_by_spark(
    spark, warehouse, tmp_path, as_export
):
    root = tmp_path / "export"
    names = ["_late.parquet", "at 12:30.parquet", "inner/no extension"]
    for name in (*names, "._resource fork.parquet", "_temporary/unfinished.parquet"):
        write_parquet(root / "2020" / name, {"site": [name]})
    stage(warehouse, "staging", as_export(root))
    assert_rows_equal(
        warehouse.read("staging").select("site"), [(name,) for name in names]
    )
    assert_rows_equal(
        detect_schema_drift(spark, FolderExport(str(root)), 2000).select("column_name"),
        [("site",)],
    )


def test_default_cutoff_includes_1999(warehouse, tree):
    assert stage(warehouse, "staging", FolderExport(str(tree))).row_count == 11


def test_excluded_folders_are_neither_parsed_nor_deleted(warehouse, tree, as_export):
    # Deliberately corrupt these files so that no Parquet reader can open them.
    corrupt_files = [
        tree / folder / "a.parquet" for folder in ("year=1999", "undated", "_2019")
    ]
    for path in corrupt_files:
        path.write_text("not parquet")
    assert stage(warehouse, "staging", as_export(tree), 2000).row_count == 9
    assert all(path.exists() for path in corrupt_files)


def test_corrupt_file_raises_with_filename_and_preserves_existing_table(
    warehouse, tree, as_export, frame
):
    warehouse.replace("staging", frame([(1,)], "old int"))
    # Deliberately add a file that no Parquet reader can open.
    (tree / "year=2000" / "notes.txt").write_text("not parquet")
    with pytest.raises(Exception, match="notes.txt is not a Parquet file"):
        stage(warehouse, "staging", as_export(tree), 2000)
    assert_rows_equal(warehouse.read("staging"), [(1,)])


def test_archives_may_repeat_member_names_or_be_empty(warehouse, tree, tmp_path):
    for name in ("one.zip", "two.ZIP"):
        zip_folder(tree, tmp_path / "archives" / name)
    zipfile.ZipFile(tmp_path / "archives" / "empty.zip", "w").close()
    assert (
        stage(
            warehouse, "staging", ZipExport(str(tmp_path / "archives")), 2000
        ).row_count
        == 18
    )
    assert_rows_equal(
        warehouse.read("staging").select("objectid"), [(i,) for i in range(18)]
    )


def test_missing_or_outdated_export_raises(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        stage(warehouse, "staging", ZipExport(str(tmp_path / "absent.zip")))
    write_parquet(tmp_path / "old" / "1990" / "a.parquet", {"site": ["a"]})
    with pytest.raises(FileNotFoundError, match="no Parquet files"):
        stage(warehouse, "staging", FolderExport(str(tmp_path / "old")))


def test_export_is_not_published_if_file_is_deleted_during_staging(
    warehouse, tree, monkeypatch
):
    def delete_file_then_read(*args, **kwargs):
        (tree / "year=2000" / "a.parquet").unlink()
        return read_layout(*args, **kwargs)

    monkeypatch.setattr("feedweir.sources.exports.read_layout", delete_file_then_read)
    with pytest.raises(RuntimeError, match="changed while it was being staged"):
        stage(warehouse, "staging", FolderExport(str(tree)), 2000)
    assert not warehouse.exists("staging")


def test_ids_stay_consecutive_when_file_is_split_across_tasks(
    warehouse, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "export" / "2020").mkdir(parents=True)
    pa.parquet.write_table(
        pa.table({"n": range(5000)}),
        tmp_path / "export" / "2020" / "a.parquet",
        row_group_size=300,
    )
    stage(warehouse, "staging", FolderExport(str(tmp_path / "export")))
    assert len(warehouse.read("staging").inputFiles()) > 3
    assert_rows_equal(warehouse.read("staging"), [(i, i) for i in range(5000)])


def test_columns_are_cast_to_one_of_four_staging_types(warehouse, tmp_path):
    columns = {
        "ObjectID": ["theirs"],
        "Blank": [""],
        "Space": [" "],
        "Long.Text": ["é" * 501],
        "Small": pa.array([3], pa.int16()),
        "Big": [3_000_000_000],
        "Real": [0.123456785],
        "NaN": [float("nan")],
        "Flag": [True],
        "Day": [date(2020, 2, 3)],
        "Price": pa.array([Decimal("3.50")], pa.decimal128(5, 2)),
        "Taken": [datetime(2020, 2, 3, 4, 5, 6, 7)],
        "Tags": [["", None]],
        "Probe": [{"model": "x"}],
    }
    write_parquet(tmp_path / "export" / "2020" / "a.parquet", columns)
    stage(warehouse, "staging", FolderExport(str(tmp_path / "export")))
    df = warehouse.read("staging")
    assert {data_type for _, data_type in df.dtypes} == {
        "string",
        "bigint",
        "decimal(38,8)",
        "timestamp_ntz",
    }
    *scalar_values, tags, probe = df.first()
    assert scalar_values == [
        0,
        None,
        " ",
        "é" * 501,
        3,
        3_000_000_000,
        Decimal("0.12345679"),
        None,
        "true",
        "2020-02-03",
        "3.50",
        datetime(2020, 2, 3, 4, 5, 6, 7),
    ]
    assert (json.loads(tags), json.loads(probe)) == (["", None], {"model": "x"})


def test_excluded_folders_are_not_listed(warehouse, tree, monkeypatch):
    list_tree, listed_paths = file_tasks.list_tree, []
    monkeypatch.setattr(
        file_tasks,
        "list_tree",
        lambda root, **kwargs: listed_paths.append(root) or list_tree(root, **kwargs),
    )
    stage(warehouse, "staging", FolderExport(str(tree)), 2031)
    assert sorted(path.split("/")[-1] for path in listed_paths) == [
        HUGE_YEAR,
        "data 20[0]1 100%",
        "export",
        "old_1998_v2",
    ]


def test_file_tasks_do_not_import_pandas(tree, tmp_path):
    archives = [
        pa.record_batch(
            {"archive": [f"file:{zip_folder(tree, tmp_path / 'export.zip')}"]}
        )
    ]

    def run_file_tasks():
        extracted_files = file_tasks.unpack_members(
            file_tasks.list_members(archives), f"file:{tmp_path}/scratch"
        )
        assert (
            sum(
                sum(batch["row_count"].to_pylist())
                for batch in file_tasks.read_footers(extracted_files)
            )
            == 17
        )

    assert "pandas" not in get_loaded_modules(run_file_tasks)


@pytest.mark.parametrize("count", [0, 1, 20_000])
def test_to_batches_preserves_values_and_types(count):
    names = ["2020", "2020-01-01", "", 'é "😀"\\\n\0', None]
    rows = [
        (names[i % 5], "null", 2**63 - 1 - i, "1e5", names[: i % 6])
        for i in range(count)
    ]
    table = pa.Table.from_batches(
        file_tasks.to_batches(rows, file_tasks.FOOTER_SCHEMA), file_tasks.FOOTER_SCHEMA
    )
    assert [tuple(row.values()) for row in table.to_pylist()] == rows


def test_nanosecond_timestamps_require_explicit_session_setting(
    warehouse, tmp_path, settings
):
    settings({NANOSECONDS_SETTING: "false"})
    write_parquet(
        tmp_path / "export" / "2020" / "a.parquet",
        {"taken": pa.array([1], pa.timestamp("ns"))},
    )
    with pytest.raises(ValueError, match=f"set {NANOSECONDS_SETTING}"):
        stage(warehouse, "staging", FolderExport(str(tmp_path / "export")))


def test_files_written_from_pandas_are_staged(warehouse, tmp_path):
    columns = {
        "taken": pa.array([1_580_702_706_000_007_999, -1, None], pa.timestamp("ns")),
        "zoned": pa.array([0, None, 1000], pa.timestamp("ns", "UTC")),
        "kind": pa.array(["a", "", "a"]).dictionary_encode(),
        "nothing": pa.nulls(3),
        "__index_level_0__": [7, 8, 9],
    }
    write_parquet(tmp_path / "export" / "2020" / "a.parquet", columns)
    stage(warehouse, "staging", FolderExport(str(tmp_path / "export")))
    assert_rows_equal(
        warehouse.read("staging"),
        [
            (datetime(2020, 2, 3, 4, 5, 6, 7), datetime(1970, 1, 1), "a", None, 0),
            (datetime(1969, 12, 31, 23, 59, 59, 999999), None, None, None, 1),
            (None, datetime(1970, 1, 1, 0, 0, 0, 1), "a", None, 2),
        ],
    )


@pytest.fixture
def drifting(tmp_path):
    root = tmp_path / "drifting"
    write_parquet(
        root / "2001" / "a.parquet",
        {"Site": ["a"], "Count": pa.array([1], pa.int32()), "Code": [7]},
    )
    write_parquet(
        root / "2002" / "a.parquet",
        {"COUNT": [2.5, 3.0], "SITE": ["b", "b"], "Flag": [True, None]},
    )
    write_parquet(
        root / "2002" / "b.parquet", {"site": ["c"], "count": [3], "code": ["x7"]}
    )
    return root


def test_drifting_columns_are_matched_by_name_and_widened(
    warehouse, drifting, as_export
):
    stage(warehouse, "staging", as_export(drifting))
    assert_rows_equal(
        warehouse.read("staging").select("site", "count", "code", "flag"),
        [
            ("a", 1, "7", None),
            ("b", Decimal("2.5"), None, "true"),
            ("b", 3, None, None),
            ("c", 3, "x7", None),
        ],
    )


def test_schema_drift_is_detected_from_parquet_footers(spark, drifting):
    assert_rows_equal(
        detect_schema_drift(spark, FolderExport(str(drifting)), 2000),
        [
            ("site", "SITE,Site,site", "string", "string", 2001, 2002, 0),
            (
                "count",
                "COUNT,Count,count",
                "bigint,double,int",
                "double",
                2001,
                2002,
                0,
            ),
            ("code", "Code,code", "bigint,string", "string", 2001, 2002, 2),
            ("flag", "Flag", "boolean", "boolean", 2002, 2002, 2),
        ],
    )


def test_rejects_column_names_differing_only_in_case(warehouse, tmp_path):
    write_parquet(
        tmp_path / "export" / "2020" / "a.parquet", {"Result": [1], "result": [2]}
    )
    with pytest.raises(Exception, match="result"):
        stage(warehouse, "staging", FolderExport(str(tmp_path / "export")))
    assert not warehouse.exists("staging")


def test_union_is_independent_of_input_order(frame):
    dfs = [
        frame([(1, float("nan"))], "n int, v double"),
        frame([("NaN", 2**40)], "v string, n bigint"),
        frame([(datetime(2020, 1, 1, 0, 0, 0, 120000),)], "v timestamp_ntz"),
    ]
    expected = [(1, None), (2**40, "NaN"), (None, "2020-01-01 00:00:00.12")]
    for ordered_dfs in (dfs, dfs[::-1]):
        assert_rows_equal(union_by_name(ordered_dfs).select("n", "v"), expected)


def test_manifest_lists_every_folder(spark, tree):
    assert_rows_equal(
        build_folder_manifest(spark, FolderExport(str(tree)), 2000),
        [
            ("year=1999", 1999, "discarded", 1, 2),
            ("year=2000", 2000, "kept", 2, 3),
            ("year=2030", 2030, "kept", 0, 0),
            ("data 20[0]1 100%", 2001100, "kept", 1, 2),
            ("old_1998_v2", 19982, "kept", 1, 2),
            (HUGE_YEAR, None, "kept", 1, 2),
            ("undated", None, "rejected", 1, 2),
            ("_2019", None, "ignored", 1, 2),
            (".2020", None, "ignored", 1, 2),
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_is_staged_with_declared_schema(warehouse, tmp_path, line_end):
    (tmp_path / "csv").mkdir()
    for name in ("a.csv", "b.csv"):
        lines = ["Name,Latitude", '" say ""hi"",\nthen go ",1.5', '"",', ""]
        (tmp_path / "csv" / name).write_bytes(line_end.join(lines).encode())
    stage(
        warehouse,
        "stations",
        CsvExport(str(tmp_path / "csv"), "Name string, Latitude double", line_end),
    )
    df = warehouse.read("stations")
    assert_rows_equal(
        df.drop("objectid"),
        [(' say "hi",\nthen go ', Decimal("1.5")), (None, None)] * 2,
    )
    assert_rows_equal(df.select("objectid"), [(0,), (1,), (2,), (3,)])


def test_rejects_csv_with_mismatched_header(warehouse, tmp_path):
    (tmp_path / "a.csv").write_text("Watershed,Name\nx,y\n")
    with pytest.raises(Exception, match="(?s)header does not conform"):
        stage(
            warehouse,
            "stations",
            CsvExport(str(tmp_path / "a.csv"), "Name string, Watershed string"),
        )


def test_table_export_applies_cutoff_to_date_column(warehouse, tmp_path):
    write_parquet(
        tmp_path / "t.parquet",
        {"Shipped": [datetime(1999, 12, 31, 23), datetime(2000, 1, 1), None]},
    )
    stage(
        warehouse, "staging", TableExport(str(tmp_path / "t.parquet"), "Shipped"), 2000
    )
    assert_rows_equal(warehouse.read("staging"), [(datetime(2000, 1, 1), 0)])


def test_restaging_overwrites_recent_partitions_and_preserves_older_files(
    warehouse, frame
):
    schema = "export_folder string, site string"
    initial_df = frame(
        [("y1999", "x"), ("y2019", "a"), ("y2020", "b"), ("y2021", "c")], schema
    )
    restage_years(warehouse, "staging", initial_df, 2000)
    older_files = [
        file for file in warehouse.read("staging").inputFiles() if "=2019/" in file
    ]
    release_df = frame(
        [
            ("y2019", "late"),
            ("y2020", ""),
            ("y2020", ""),
            (HUGE_YEAR, "d"),
            ("_2022", "hidden"),
        ],
        schema,
    )
    for _ in range(2):
        assert restage_years(warehouse, "staging", release_df, 2020).row_count == 3
        assert_rows_equal(
            warehouse.read("staging"),
            [("y2019", "a"), ("y2020", None), ("y2020", None), (HUGE_YEAR, "d")],
        )
    assert older_files and set(older_files) < set(
        warehouse.read("staging").inputFiles()
    )
    with pytest.raises(ValueError, match="no longer match"):
        restage_years(
            warehouse, "staging", release_df.withColumnRenamed("site", "station"), 2020
        )
