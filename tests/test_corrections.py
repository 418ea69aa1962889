"""Tests for post-sync operations: reloads, schema evolution, rollback, persistent catalog names and file cleanup."""

from dataclasses import replace
from pathlib import Path

import pytest

from feedweir import Warehouse
from tests.field_feed import TARGETS
from tests.support import assert_rows_equal

BUGS_TARGET = TARGETS[0]


def test_catalog_name_resolves_exact_files_with_long_patterns_and_special_characters(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr("feedweir.storage.names._MAX_PATTERN_LENGTH", 400)
    warehouse = Warehouse(
        spark, str(tmp_path / "it's [1], {2} 100% é"), namespace="odd_place"
    )
    for number in range(5):
        warehouse.append("t", frame([(number, True)], "n int, _feedweir_note boolean"))
    assert_rows_equal(
        spark.newSession().table("odd_place.t"), [(number,) for number in range(5)]
    )
    assert (
        2
        < len(spark.sql("SHOW TABLES IN odd_place").filter("NOT isTemporary").collect())
        < 6
    )


def test_release_replaced_deletes_only_files_written_by_current_job(spark, warehouse):
    warehouse.replace("t", spark.range(4, numPartitions=2))
    old_paths = warehouse.version("t").paths
    new_warehouse = Warehouse(spark, warehouse.root)
    new_warehouse.replace("t", spark.range(4, numPartitions=2))
    replaced, retained = sorted(
        path.replace("file://", "file:")
        for path in new_warehouse.read("t").inputFiles()
    )
    new_warehouse.swap_files(
        "t", new_warehouse.version("t"), [replaced], spark.range(9, 10)
    )
    assert new_warehouse.unreferenced_paths() == sorted([*old_paths, replaced])
    assert (
        new_warehouse.release_replaced() == 1
        and new_warehouse.unreferenced_paths() == old_paths
    )
    assert [
        Path(path.removeprefix("file:")).exists()
        for path in (*old_paths, replaced, retained)
    ] == [True, False, True]
    assert_rows_equal(new_warehouse.read("t"), [(2,), (3,), (9,)])
