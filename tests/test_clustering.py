"""Tests that merge cost scales with the changes: batches rewrite few files, and reloads shuffle the table once."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct
from pyspark.sql.types import StructType

from feedweir import MergePolicy, TableSpec, merge_into
from feedweir.operators.clustering import (
    KeyBounds,
    cluster_order,
    distinct_keys,
    repartition_by_range,
)
from feedweir.operators.merge import CLUSTERED, merge_rows
from feedweir.plans import merging
from feedweir.plans.destinations import WarehouseDestination
from feedweir.streaming.batches import read_parquet_stream
from feedweir.streaming.reports import upsert_aggregate
from tests.support import assert_rows_equal, get_executed_plan, write_parquet

SCHEMA = (
    StructType()
    .add("objectid", "long")
    .add("site", "string")
    .add("visit", "long")
    .add("value", "long")
)
SPEC = TableSpec.from_schema("dest", SCHEMA, ["site", "visit"])


def make_visits(spark, start, end, value):
    return spark.range(start, end).selectExpr(
        "string(id % 7) AS site", "id AS visit", f"bigint({value}) AS value"
    )


def get_shuffle_row_counts(df, capsys):
    df.collect()
    df.explain("formatted")
    return [
        float(count)
        for count in re.findall(
            r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", capsys.readouterr().out
        )
    ]


def measure_shuffle_bytes(df):
    sc = df.sparkSession.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    df.write.format("noop").mode("append").save()
    return get_total_shuffle_bytes() - bytes_before


@pytest.fixture
def many_files(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    return lambda: settings({"spark.sql.adaptive.coalescePartitions.enabled": "true"})


@pytest.fixture
def loaded(spark, warehouse, many_files, settings):
    merge_into(warehouse, SPEC, make_visits(spark, 0, 32_000, 0), MergePolicy())
    many_files()
    settings({"spark.sql.maxMetadataStringLength": "4000"})
    return warehouse


def test_cluster_order_puts_arrival_correlated_keys_first():
    assert cluster_order(SPEC.schema, SPEC.key) == ["visit", "site"]


def test_successive_batches_of_adjacent_keys_each_retain_90_percent_of_files(
    spark, loaded
):
    assert len(loaded.read("dest").inputFiles()) >= 32
    for value, start in enumerate((5_000, 31_900, 5_100, 20_000, 32_100), 1):
        batch_df = make_visits(spark, start, start + 300, value)
        files_before = set(loaded.read("dest").inputFiles())
        plan = get_executed_plan(
            WarehouseDestination(loaded, SPEC).reach(batch_df, may_rebuild=True).rows
        )
        assert (
            f"GreaterThanOrEqual(visit,{start})" in plan
            and f"LessThanOrEqual(visit,{start + 299})" in plan
        )
        result = merge_into(loaded, SPEC, batch_df, MergePolicy())
        assert len(files_before & set(loaded.read("dest").inputFiles())) >= 0.9 * len(
            files_before
        )
        assert_rows_equal(
            loaded.read("dest").filter(col("value") == value).drop("objectid"), batch_df
        )
    stats_df = loaded.read("dest").agg(
        F.count("*"), count_distinct("objectid"), F.max("objectid")
    )
    assert_rows_equal(stats_df, [(32_400, result.row_count, result.largest_id)])


def test_reload_shuffles_table_once_and_retains_out_of_range_files(
    spark, loaded, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_write = merging.write_observed
    plans = []
    files_before = set(loaded.read("dest").inputFiles())

    def capture_plan_and_write(df, *args, **kwargs):
        plans.append(get_executed_plan(df))
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(merging, "write_observed", capture_plan_and_write)
    source_df = make_visits(spark, 16_000, 33_000, "id % 2").union(
        make_visits(spark, 16_000, 16_009, 9).coalesce(1)
    )
    actions_df = merge_into(loaded, SPEC, source_df, MergePolicy()).with_actions()
    merge_plan, id_assignment_plan = plans
    assert not re.search("Exchange (hash|range)", id_assignment_plan)
    assert re.findall(r"Exchange (\w+)", merge_plan) == [
        "rangepartitioning",
        "hashpartitioning",
    ]
    assert merge_plan.count("FileScan") == 1 and not re.search(
        "Exchange|Join", get_executed_plan(actions_df)
    )
    totals_df = actions_df.groupBy("action").agg(F.count("*"), F.sum("value"))
    assert_rows_equal(
        totals_df,
        [("untouched", 16_000, 0), ("updated", 16_000, 8000), ("inserted", 1000, 500)],
    )
    assert_rows_equal(loaded.read("dest"), actions_df.drop("action"))
    assert len(files_before & set(loaded.read("dest").inputFiles())) >= 0.4 * len(
        files_before
    )


def test_reload_shuffles_source_once_with_few_hot_key_duplicates(spark, capsys):
    target_df = make_visits(spark, 0, 20_000, "id % 2").select(
        col("visit").alias("objectid"), "*"
    )
    hot_df = spark.range(0, 50_000, 1, 4).selectExpr(
        "'1' AS site", "bigint(1) AS visit", "nullif(id, 0) AS value"
    )
    source_df = (
        make_visits(spark, 10_000, 30_000, "nullif(id % 3, 0)")
        .union(make_visits(spark, 19_500, 20_500, 1))
        .union(hot_df)
    )
    merged_df = merge_rows(source_df, target_df, SPEC, MergePolicy(), CLUSTERED)
    assert 40_000 <= sum(get_shuffle_row_counts(merged_df, capsys)) < 44_000
    assert_rows_equal(
        merged_df, merge_rows(source_df, target_df, SPEC, MergePolicy(), "full")
    )


def test_reload_shuffles_fewer_string_bytes_than_plain_range_partitioning(spark):
    exprs = (
        f"repeat('{letter}', int(pmod(xxhash64(id, '{letter}'), 3)) * 5) AS {letter}"
        for letter in "abcdefgh"
    )
    df = spark.range(0, 20_000, 1, 1).selectExpr("id AS visit", *exprs)
    spec = TableSpec.from_schema("dest", df.schema, ["visit"])
    merged_df = merge_rows(df, df, spec, MergePolicy(), CLUSTERED)
    assert (
        0
        < measure_shuffle_bytes(merged_df)
        < 0.7 * measure_shuffle_bytes(df.union(df).repartitionByRange("visit"))
    )


def test_repartition_by_range_preserves_string_bytes(spark):
    # Synthetic data: empty and whitespace strings, control characters, an accented character, and invalid UTF-8.
    hex_literals = (
        "'', '20', '1f', '1a', '611f62', '1a1f', '00', 'c3a9', 'ff', 'c3', NULL"
    )
    text_df = (
        spark.range(1)
        .selectExpr(f"explode(array({hex_literals})) AS hex")
        .selectExpr("string(unhex(hex))")
    )
    df = (
        text_df.toDF("a.b")
        .crossJoin(text_df.toDF("site"))
        .crossJoin(text_df.toDF("c"))
        .crossJoin(text_df.toDF("d"))
    )
    df = df.selectExpr("double(hash(*)) AS value", "*", "isnull(c) AS flag")
    repartitioned_df = repartition_by_range(df, ["site"])
    comparison_exprs = [
        "value",
        "flag",
        *(f"hex(`{name}`)" for name in ("a.b", "site", "c", "d")),
    ]
    assert repartitioned_df.dtypes == df.dtypes
    assert_rows_equal(
        repartitioned_df.selectExpr(*comparison_exprs), df.selectExpr(*comparison_exprs)
    )
    assert (
        get_executed_plan(repartitioned_df.groupBy("site").agg(F.max("c"))).count(
            "partitioning(site"
        )
        == 1
    )


def test_distinct_keys_keeps_nulls_and_deduplicates_hot_key_before_shuffle(
    spark, capsys
):
    df = spark.range(60_000).selectExpr(
        "nullif(string(id % 2), '0') AS site", "if(id < 8000, id div 4, NULL) visit"
    )
    keys_df = distinct_keys(df, SPEC.key)
    assert 4000 <= sum(get_shuffle_row_counts(keys_df, capsys)) < 10_000
    assert_rows_equal(keys_df, df.distinct())
    assert distinct_keys(df.limit(0), SPEC.key).isEmpty()


def test_streaming_aggregate_rewrites_only_files_near_batch_keys(
    spark, warehouse, many_files, tmp_path
):
    def process_batch(name, df):
        write_parquet(tmp_path / "inbox" / f"{name}.parquet", df.toArrow())
        report_df = (
            read_parquet_stream(spark, str(tmp_path / "inbox"), df.schema)
            .groupBy(*SPEC.key)
            .count()
        )
        upsert_aggregate(report_df, warehouse, "report", SPEC.key).awaitTermination()
        return set(warehouse.read("report").inputFiles())

    files_before = process_batch("first", make_visits(spark, 0, 6400, 0))
    assert (
        len(files_before) == 32
        and len(files_before & process_batch("second", make_visits(spark, 900, 950, 0)))
        >= 29
    )
    assert_rows_equal(
        warehouse.read("report").groupBy(col("count").alias("seen")).count(),
        [(1, 6350), (2, 50)],
    )


def test_key_bounds_cover_all_batch_keys_across_data_types(spark):
    batch_df = spark.range(3).selectExpr(
        "nullif(id, 1) AS number",
        "string(unhex(repeat('ff', int(id)))) AS text",
        "timestamp_ntz'2020-03-29 02:30:00.000001' + make_dt_interval(id) AS time",
        "date'0001-01-01' + int(id) AS day",
        "cast(id / 3 AS decimal(38,30)) AS share",
        "double('nan') AS other",
    )
    assert (
        batch_df.filter(KeyBounds.of(batch_df, batch_df.columns).in_range).count() == 3
    )
    assert batch_df.filter(
        KeyBounds.of(batch_df.limit(0), batch_df.columns).in_range
    ).isEmpty()
