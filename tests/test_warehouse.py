from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest

from feedweir import Warehouse
from feedweir.frames import collect_bounded
from feedweir.plans.counters import raise_counters
from feedweir.plans.upkeep import compact
from feedweir.storage.locations import scratch_folder, scratch_path
from feedweir.storage.parquet import write_files
from tests.support import assert_rows_equal, write_parquet


def test_replace_overwrites_rows_and_schema_but_preserves_reader_snapshot(
    warehouse, frame
):
    assert not warehouse.exists("t")
    warehouse.replace("t", frame([(1,)], "n int"))
    snapshot_df = warehouse.read("t")
    assert (
        warehouse.replace("t", snapshot_df.selectExpr("CAST(n + 1 AS STRING) AS text"))
        == 1
    )
    assert_rows_equal(warehouse.read("t"), [("2",)])
    assert_rows_equal(snapshot_df, [(1,)])


def test_failed_or_unpublished_writes_are_not_visible(spark, warehouse, frame):
    warehouse.replace("t", frame([(1,)], "n bigint"))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('halfway'), id) n"
    )
    with pytest.raises(Exception, match="halfway"):
        warehouse.replace("t", failing_df)
    write_files(frame([(2,)], "n bigint"), warehouse.new_folder("t"))
    assert_rows_equal(Warehouse(spark, warehouse.root).read("t"), [(1,)])


def test_append_matches_columns_by_name(warehouse, frame):
    warehouse.replace("t", frame([(1, "a", True)], "n int, text string, flag boolean"))
    assert warehouse.append("t", frame([("b", 2)], "text string, n int")) == 1
    assert_rows_equal(warehouse.read("t"), [(1, "a", True), (2, "b", None)])
    for schema in ("other int", "n bigint"):
        with pytest.raises(ValueError, match=f"has no columns {schema}"):
            warehouse.append("t", frame([(3,)], schema))


def test_write_based_on_stale_version_is_rejected(warehouse, frame):
    warehouse.replace("t", frame([(1,)], "n int"))
    stale_version = warehouse.version("t")
    warehouse.append("t", frame([(2,)], "n int"))
    with pytest.raises(FileExistsError):
        warehouse.swap_files("t", stale_version, [], frame([(3,)], "n int"))
    assert_rows_equal(warehouse.read("t"), [(1,), (2,)])


def test_exactly_one_of_two_concurrent_writers_succeeds(spark, warehouse, frame):
    schema = frame([], "n int").schema
    barrier = Barrier(2)

    def publish(writer_id, base_version):
        writer_warehouse = Warehouse(spark, warehouse.root)
        barrier.wait()
        writer_warehouse.publish("t", [], schema, {"writer": writer_id}, base_version)

    with ThreadPoolExecutor(2) as pool:
        for _ in range(50):
            base_version = warehouse.version("t")
            errors = [
                type(future.exception())
                for future in [
                    pool.submit(publish, writer_id, base_version)
                    for writer_id in (0, 1)
                ]
            ]
            assert errors.pop(warehouse.version("t").properties["writer"]) is type(
                None
            ) and errors == [FileExistsError]


def test_concurrent_counter_updates_are_not_lost(spark, warehouse, frame):
    counters = [(name, 0, None) for name in "abc"]
    warehouse.replace(
        "id_counters",
        frame(counters, "table_name string, base_id bigint, last_id bigint"),
    )
    with ThreadPoolExecutor(3) as pool:
        list(
            pool.map(
                lambda name: raise_counters(
                    Warehouse(spark, warehouse.root), {name: 5}
                ),
                "abc",
            )
        )
    assert_rows_equal(warehouse.read("id_counters"), [(name, 5, 4) for name in "abc"])


def test_collect_bounded_enforces_max_control_rows(spark, settings):
    settings({"spark.feedweir.maxControlRows": "3"})
    assert len(collect_bounded(spark.range(3), "the rules")) == 3
    with pytest.raises(ValueError, match="raise spark.feedweir.maxControlRows"):
        collect_bounded(spark.range(4), "the rules")


def test_old_version_files_can_be_pruned(warehouse, frame, tmp_path):
    for version_number in range(1, 12):
        warehouse.publish(
            "t", [], frame([], "n int").schema, {"number": version_number}
        )
    (tmp_path / "warehouse" / "t" / "versions" / "00000001.json").unlink()
    assert (warehouse.version("t").number, warehouse.version("t").properties) == (
        11,
        {"number": 11},
    )


def test_swap_files_rejects_file_not_in_table(warehouse, frame):
    warehouse.replace("t", frame([(1,)], "n int"))
    with pytest.raises(ValueError, match="not a file of the table"):
        warehouse.swap_files(
            "t",
            warehouse.version("t"),
            ["file:/elsewhere/a.parquet"],
            frame([(1,)], "n int"),
        )


def test_seed_tables_are_read_in_place_and_never_modified(spark, tmp_path, frame):
    seed_path = tmp_path / "seed" / "t.parquet"
    write_parquet(seed_path, {"n": [1]})
    original_bytes = seed_path.read_bytes()
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), str(tmp_path / "seed"))
    warehouse.append("t", frame([(2,)], "n bigint"))
    assert_rows_equal(warehouse.read("t"), [(1,), (2,)])
    assert seed_path.read_bytes() == original_bytes
    assert warehouse.unreferenced_paths() == []


def test_partitioned_seed_is_rejected_instead_of_dropping_partition_column(
    spark, tmp_path
):
    write_parquet(
        tmp_path / "seed" / "t.parquet" / "year=2020" / "a.parquet", {"n": [1]}
    )
    with pytest.raises(ValueError, match="partitioned"):
        Warehouse(spark, str(tmp_path / "warehouse"), str(tmp_path / "seed")).read("t")


def test_unreferenced_paths_are_listed_but_not_deleted(warehouse, frame):
    warehouse.replace("t", frame([(1,)], "n int"))
    superseded_paths = warehouse.version("t").paths
    warehouse.replace("t", frame([(2,)], "n int"))
    assert warehouse.unreferenced_paths() == superseded_paths
    assert Path(superseded_paths[0].removeprefix("file:")).exists()


def test_compaction_rewrites_only_small_files_and_preserves_rows_and_properties(
    spark, frame, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "odd name [1] 100%"))
    warehouse.append("t", spark.range(5000, numPartitions=1), {"last batch": 7})
    [large_file] = warehouse.read("t").inputFiles()
    for row_id in (1, 1, None):
        warehouse.append("t", frame([(row_id,)], "id bigint"))
    snapshot_df = warehouse.read("t")
    assert [compact(warehouse, "t", small_file_bytes=2000) for _ in range(2)] == [3, 0]
    assert_rows_equal(warehouse.read("t"), snapshot_df)
    assert (
        len(warehouse.read("t").inputFiles()) == 2
        and large_file in warehouse.read("t").inputFiles()
    )
    assert warehouse.version("t").properties == {"last batch": 7}


def test_path_traversal_in_table_name_is_rejected(warehouse, frame):
    assert not warehouse.exists("../t")
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.replace("../t", frame([(1,)], "n int"))


def test_scratch_folder_is_under_checkpoint_dir_and_removed_on_exit(spark, frame):
    assert scratch_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    with scratch_folder(spark, "x") as folder:
        write_files(frame([(1,)], "n int"), f"{folder}/rows")
    assert not Path(folder.removeprefix("file:")).exists()
    assert Path(spark.conf.get("spark.checkpoint.dir")).exists()
