"""Tests for the query plan properties needed to handle large, skewed inputs and executor failures."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from feedweir import MergePolicy, Rule, TableMapping, TableSpec, merge_into
from feedweir.crosswalk import LookupJoin
from feedweir.operators.duplicates import (
    deduplicate_by_key,
    count_duplicate_keys,
    find_duplicate_rows,
    join_duplicate_counts,
)
from feedweir.operators.ids import assign_sequential_ids
from feedweir.operators.joins import (
    join_lookups,
    join_aggregate,
    prefilter_by_keys,
    hint_join_by_size,
)
from feedweir.operators.merge import match_rows, upsert
from feedweir.operators.translate import translate
from feedweir.queries import previews, profiles
from feedweir.queries.merging import merge_dry_run
from feedweir.storage.parquet import materialize
from tests.support import assert_rows_equal, to_multiset, get_executed_plan

ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    df = spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id div 2) AS k", "md5(string(id)) AS v"
    )
    return materialize(df)


@pytest.fixture
def nothing_fits(settings):
    """Simulate large tables by disabling auto-broadcast and partition coalescing and lowering skew thresholds."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def test_lookup_too_large_to_broadcast_uses_skew_join(spark, skewed, nothing_fits):
    rules = [
        Rule("dest", "v", "feed", "feed", "v"),
        Rule("dest", "id", "feed", "lookup", "id", "k", "id"),
    ]
    mapping = TableMapping.of(
        rules, TableSpec.from_schema("dest", "v string, id bigint"), "feed"
    )
    plan = get_executed_plan(
        translate(skewed, mapping, {"lookup": spark.range(ROW_COUNT)})
    )
    assert "skew=true" in plan and "Broadcast" not in plan


def test_chained_large_lookups_shuffle_feed_once(spark, skewed, nothing_fits):
    rules = [
        Rule("dest", "v", "feed", "feed", "v"),
        Rule("dest", "next", "feed", "first", "next", "k", "id"),
        Rule("dest", "last", "first", "second", "next", "next", "id"),
    ]
    mapping = TableMapping.of(
        rules,
        TableSpec.from_schema("dest", "v string, next bigint, last bigint"),
        "feed",
    )
    lookup_df = spark.range(2000).selectExpr(
        "id div 2 AS id", "nullif(id % 7, 0) * 200 AS next"
    )
    translated_df = translate(
        skewed, mapping, {"first": lookup_df, "second": lookup_df}
    ).select("v", "next", "last")
    expected_df = (
        skewed.join(lookup_df.toDF("k", "next"), "k", "left").join(
            lookup_df.toDF("next", "last"), "next", "left"
        )
    ).select("v", "next", "last")
    assert_rows_equal(translated_df, expected_df)
    plan_above_scan, _ = get_executed_plan(translated_df).split("FileScan")
    assert plan_above_scan.count("Exchange") == 1


@pytest.mark.parametrize("small, large", [("codes", "sites"), ("sites", "codes")])
def test_small_lookup_is_broadcast_joined_after_shuffle(
    spark, skewed, settings, small, large
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    lookups = {
        small: spark.range(100).selectExpr("id div 2 AS id"),
        large: spark.range(ROW_COUNT),
    }
    joins = [
        LookupJoin(name, "feed", lookup_keys=("id",), parent_keys=("k",))
        for name in sorted(lookups)
    ]
    joined_df = (
        join_lookups(skewed, "feed", joins, lookups)
        .select("v", f"{small}.id", f"{large}.id")
        .toDF("v", "a", "b")
    )
    post_shuffle_plan = get_executed_plan(joined_df).split("Exchange hashpartitioning")[
        0
    ]
    assert "BroadcastHashJoin" in post_shuffle_plan
    no_fanout_df = skewed.selectExpr("v", "if(k < 50, k, NULL) AS a", "k AS b")
    assert_rows_equal(joined_df, no_fanout_df.union(no_fanout_df.filter("b < 50")))


def test_duplicate_report_spreads_hot_key_across_partitions(
    skewed, nothing_fits, settings
):
    settings({"spark.sql.adaptive.skewJoin.enabled": "false"})
    report = (
        find_duplicate_rows(skewed, ["k"])
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    counted_df = skewed.withColumn("count", F.count("*").over(Window.partitionBy("k")))
    assert_rows_equal(report.drop_columns("task"), counted_df.filter("count > 1"))
    assert max(to_multiset(report.select(["task"])).values()) < ROW_COUNT / 16


def test_duplicate_report_counts_keys_once(skewed, nothing_fits):
    assert (
        get_executed_plan(find_duplicate_rows(skewed, ["k"])).count("partial_count")
        == 1
    )


def test_hot_keys_beyond_broadcast_limit_are_still_reported(frame, monkeypatch):
    monkeypatch.setattr("feedweir.operators.duplicates.HOT_KEY_ROWS", 3)
    monkeypatch.setattr("feedweir.operators.duplicates.MAX_HOT_KEYS", 2)
    key_counts = {None: 4, "": 3, "a": 3, "b": 3, "pair": 2, "single": 1}
    df = frame(
        [(key,) for key, count in key_counts.items() for _ in range(count)], "k string"
    )
    expected = [
        (key, count)
        for key, count in key_counts.items()
        if count > 1
        for _ in range(count)
    ]
    assert_rows_equal(find_duplicate_rows(df, ["k"]), expected)


def test_join_to_own_aggregate_uses_skew_join(skewed, nothing_fits):
    assert "skew=true" in get_executed_plan(
        join_duplicate_counts(
            skewed, count_duplicate_keys(skewed, ["k"], "count"), ["k"]
        )
    )
    assert "skew=true" in get_executed_plan(
        join_aggregate(skewed, skewed.groupBy("k").count(), ["k"], "left")
    )


def test_rows_are_partially_deduplicated_before_shuffle(skewed, nothing_fits):
    _, pre_shuffle_plan = get_executed_plan(deduplicate_by_key(skewed, ["k"])).split(
        "Exchange"
    )
    assert re.search(r"WindowGroupLimit .*, 1, Partial", pre_shuffle_plan)


def test_merge_shuffles_each_side_once(skewed, nothing_fits):
    dest_df = materialize(skewed.filter("k < 100").dropDuplicates(["k"]))
    plan = get_executed_plan(
        upsert(
            skewed,
            dest_df,
            TableSpec.from_schema("dest", dest_df.schema, ["k"]),
            MergePolicy(),
        )
    )
    assert plan.count("Exchange") == 2


def test_ordered_id_assignment_spreads_ties_across_partitions(
    spark, skewed, nothing_fits, tmp_path
):
    numbered_df = assign_sequential_ids(
        skewed, order_by=["k"], folder=str(tmp_path / "rows")
    )
    assert "SinglePartition" not in get_executed_plan(numbered_df)
    rows_per_file_df = (
        spark.read.parquet(str(tmp_path / "rows"))
        .groupBy("_metadata.file_path")
        .count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] < ROW_COUNT / 8


def test_materialized_single_partition_is_splittable_on_read(spark, settings):
    settings({"spark.sql.files.maxPartitionBytes": "100k"})
    materialized_df = materialize(spark.range(400_000, numPartitions=1))
    assert (
        materialized_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 150_000
    )


def test_small_batch_prefilters_large_table_without_shuffle(skewed, frame, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    filtered_df = prefilter_by_keys(
        skewed, frame([(1,), (1,), (2,)], "k bigint"), ["k"]
    )
    assert "hashpartitioning" not in get_executed_plan(filtered_df)
    assert_rows_equal(filtered_df, skewed.filter("k IN (1, 2)"))


def test_large_highly_compressed_batch_is_not_broadcast(spark, skewed, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    batch_df = materialize(
        spark.range(100_000, numPartitions=1).selectExpr("id % 2 AS k")
    )
    assert prefilter_by_keys(skewed, batch_df, ["k"]) is skewed


def test_join_hint_broadcasts_only_within_size_limit(spark, skewed):
    for measured_bytes, strategy in (
        (800, "BroadcastHashJoin"),
        (801, "SortMergeJoin"),
    ):
        assert strategy in get_executed_plan(
            skewed.join(
                hint_join_by_size(spark.range(100).toDF("k"), measured_bytes, 800), "k"
            )
        )


def test_merge_broadcasts_neither_side_regardless_of_file_size(skewed):
    dest_df = materialize(skewed.filter("k < 100").dropDuplicates(["k"]))
    spec = TableSpec.from_schema("dest", dest_df.schema, ["k"])
    assert "Broadcast" not in get_executed_plan(
        match_rows(skewed, dest_df, spec, MergePolicy(), "inner")
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    scans = [
        line
        for line in get_executed_plan(merge_dry_run(spark, data_dir)).splitlines()
        if "FileScan" in line
    ]
    assert len(scans) == 2 and not any("remarks" in scan for scan in scans)
    assert any("IsNotNull(labreplicate)" in scan for scan in scans)


def test_impact_preview_uses_skew_join_without_forced_optimization(
    spark, data_dir, nothing_fits, settings, monkeypatch
):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    settings({f"spark.sql.adaptive.{name}": "10k" for name in size_settings})
    settings({"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"})
    original_staged, plans = previews.water.staged, []
    monkeypatch.setattr(
        previews.water,
        "staged",
        lambda export: materialize(original_staged(export).repartition(8)),
    )
    monkeypatch.setattr(
        previews.water, "ROUTES", [("chemistry_export", previews.water.CHEMISTRY)]
    )
    monkeypatch.setattr(
        previews,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    assert "lu_station" not in get_executed_plan(
        previews.sync_column_impact(spark, data_dir)
    )
    assert re.search(r"Join\(skew=true\) \[stationcode", *plans)


def test_integrity_audit_scans_each_table_three_times(spark, data_dir):
    plan = get_executed_plan(profiles.destination_integrity_audit(spark, data_dir))
    assert plan.count("FileScan") == 9 and "Join" not in plan


def test_task_retries_do_not_drop_or_duplicate_rows(skewed, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() % 2
        ):
            raise RuntimeError("executor lost")

    flaky_df = skewed.mapInArrow(fail_on_first_attempt, skewed.schema)
    numbered_df = assign_sequential_ids(flaky_df)
    assert_rows_equal(numbered_df.drop("objectid"), skewed)
    assert_rows_equal(numbered_df.select("objectid"), [(i,) for i in range(ROW_COUNT)])

    spec = TableSpec.from_schema("dest", "objectid bigint, k bigint, v string", ["k"])
    result = merge_into(warehouse, spec, flaky_df, MergePolicy())
    assert_rows_equal(
        warehouse.read("dest").drop("objectid"), skewed.groupBy("k").agg(F.min("v"))
    )
    assert_rows_equal(
        warehouse.read("dest").select("objectid"),
        [(i + 1,) for i in range(result.inserted)],
    )
