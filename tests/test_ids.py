from pyspark.sql import functions as F
from pyspark.sql.functions import count

from feedweir.operators import ids
from feedweir.plans.counters import sync_counters
from tests.support import assert_rows_equal

COUNTERS_SCHEMA = "table_name string, base_id bigint, last_id bigint"


def test_ids_are_assigned_in_code_point_order_with_nulls_last(frame, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "7",
        }
    )
    texts = ["", "B", "a", "￿", "🌧", None]
    df = frame([(text,) for text in texts[::-1] * 20], "text string")
    numbered_df = ids.assign_sequential_ids(df, start=101, order_by=["text"])
    assert_rows_equal(
        numbered_df,
        [(texts[position // 20], 101 + position) for position in range(120)],
    )


def test_unordered_ids_are_contiguous_and_stable(spark):
    numbered_df = ids.assign_sequential_ids(
        spark.range(1000, numPartitions=7).filter("id < 100 OR id > 800")
    )
    initial_rows = numbered_df.collect()
    assert sorted(row.objectid for row in initial_rows) == list(range(299))
    assert_rows_equal(numbered_df.repartition(3), initial_rows)


def test_assign_sequential_ids_handles_empty_input(frame):
    for order_by in ([], ["n"]):
        numbered_df = ids.assign_sequential_ids(frame([], "n int"), order_by=order_by)
        assert numbered_df.columns == ["n", "objectid"] and numbered_df.isEmpty()


def test_high_water_mark_matches_union_of_existing_and_allocated_ids(spark, frame):
    existing_df = frame([(1,), (5,), (6,), (20,)], "objectid bigint")
    for base_id, incoming, collisions in ((4, 3, 2), (30, 2, 0), (30, 0, 0)):
        allocated_df = spark.range(base_id + 1, base_id + incoming + 1).toDF("objectid")
        id_count, max_id = (
            ids.get_distinct_ids(existing_df, allocated_df)
            .agg(count("*"), F.max("objectid"))
            .first()
        )
        assert_rows_equal(
            ids.compute_id_high_water_mark(existing_df, base_id, incoming),
            [(4, incoming, id_count, collisions, max_id)],
        )
    assert_rows_equal(
        ids.compute_id_high_water_mark(existing_df.limit(0), None, 9),
        [(0, 0, 0, 0, None)],
    )


def test_sync_never_decreases_or_creates_counters(warehouse, frame):
    warehouse.replace(
        "id_counters",
        frame(
            [("behind", 1, 0), ("ahead", 90, None), ("empty", 5, None)], COUNTERS_SCHEMA
        ),
    )
    tables = {"behind": [(7,)], "ahead": [(7,)], "empty": [], "uncounted": [(7,)]}
    for name, rows in tables.items():
        warehouse.replace(name, frame(rows, "objectid bigint"))
    report_df = sync_counters(
        warehouse,
        list(tables),
        frame([("uncounted",), ("uncounted",)], "table_name string"),
    )
    assert_rows_equal(
        report_df,
        [
            ("behind", 1, 7, 7, 6, 7),
            ("ahead", 90, 7, 90, 89, 90),
            ("empty", 5, None, 5, None, 5),
            ("uncounted", -220, 7, None, None, -1),
        ],
    )
    assert_rows_equal(
        warehouse.read("id_counters"),
        [("behind", 7, 6), ("ahead", 90, 89), ("empty", 5, None)],
    )
