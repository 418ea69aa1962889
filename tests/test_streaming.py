"""Streaming tests. Most inject a failure between publishing a batch and its checkpoint commit to force a replay."""

import random
from datetime import date, datetime, timedelta
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from feedweir import Catalog, MergePolicy, Rule, TableSpec, Target, merge_into
from feedweir.catalog import CATALOG_SCHEMA
from feedweir.operators.duplicates import deduplicate_by_key
from feedweir.plans.staging import build_staging_rows
from feedweir.streaming.batches import read_parquet_stream
from feedweir.streaming.loading import (
    append_new_keys,
    stage_stream,
    translate_stream,
    upsert_stream,
)
from feedweir.streaming.reports import (
    upsert_aggregate,
    overwrite_aggregate,
    summarize_monthly_loads,
    find_duplicate_keys,
)
from tests.support import assert_rows_equal, write_parquet


@pytest.fixture
def deliver(spark, warehouse, frame, tmp_path, monkeypatch):
    """Return a function that streams batches in order, failing the second right after it publishes ``table``."""

    def run_batches(batches, schema, start_query, table):
        original_publish = warehouse.publish
        publish_counter = count(1)

        def publish_then_fail(name, *args, **kwargs):
            original_publish(name, *args, **kwargs)
            if name == table and next(publish_counter) == 2:
                raise RuntimeError("killed")

        def process_available_files():
            start_query(
                read_parquet_stream(
                    spark, str(tmp_path / "inbox"), schema, files_per_batch=1
                )
            ).awaitTermination()

        monkeypatch.setattr(warehouse, "publish", publish_then_fail)
        for batch_index, rows in enumerate(batches):
            write_parquet(
                tmp_path / "inbox" / f"{batch_index}.parquet",
                frame(rows, schema).toArrow(),
            )
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="killed"):
                    process_available_files()
            else:
                process_available_files()

    return run_batches


def test_stage_stream_appends_exactly_once_with_sequential_ids_across_batches(
    warehouse, deliver
):
    deliver(
        [
            [("y2020", "a"), ("y1990", "old")],
            [("y2001", ""), ("y2001", "")],
            [("_2020", "hidden")],
            [("y2020", "a")],
        ],
        "export_folder string, site string",
        lambda stream_df: stage_stream(
            build_staging_rows(stream_df, 2000), warehouse, "t"
        ),
        "t",
    )
    assert_rows_equal(
        warehouse.read("t").select("site", "objectid"),
        [("a", 0), (None, 1), (None, 2), ("a", 3)],
    )


@pytest.mark.parametrize("last_published", ["all_rows", "all_rows_quarantine"])
def test_translate_stream_loads_multiple_targets_despite_invalid_rows_and_rules(
    warehouse, frame, deliver, last_published
):
    catalog_rows = [
        (table, "n", 1, "integer", None, True, None) for table in ("dest", "draft")
    ]
    catalog = Catalog(frame(catalog_rows, CATALOG_SCHEMA))
    rules = [Rule("dest", "n", "feed", "feed", "text")]
    targets = {
        "all_rows": Target("dest"),
        "ones": Target("dest", {"text": "1"}),
        "unusable": Target("draft"),
    }
    deliver(
        [[("1",), ("2",)], [("x",), ("1",)], [("3",)]],
        "text string",
        lambda stream_df: translate_stream(
            stream_df, "feed", warehouse, targets, rules, catalog
        ),
        last_published,
    )
    assert_rows_equal(warehouse.read("all_rows"), [(1,), (2,), (1,), (3,)])
    assert_rows_equal(warehouse.read("ones"), [(1,), (1,)])
    assert_rows_equal(
        warehouse.read("all_rows_quarantine"), [(None, "bad_cast: n = x")]
    )
    assert not warehouse.exists("unusable")


@pytest.mark.parametrize("last_published", ["dest", "dest_quarantine"])
def test_late_arriving_row_does_not_overwrite_newer_row(
    warehouse, frame, deliver, last_published
):
    spec = TableSpec.from_schema(
        "dest", "objectid bigint, site string, sent int, origin string", ["site"]
    )
    warehouse.replace(
        "dest", frame([(1, "owned", 99, "FEED"), (2, "local", 0, "LOCAL")], spec.schema)
    )
    warehouse.replace(
        "id_counters",
        frame([("dest", 10, 9)], "table_name string, base_id bigint, last_id bigint"),
    )
    policy = MergePolicy(guard={"origin": "FEED"}, latest=["sent"])
    deliver(
        [
            [("owned", 5), ("a", 1), (None, 1)],
            [("a", 7), ("b", None), ("local", 3), (None, 2)],
            [("a", 6), ("owned", None)],
        ],
        "site string, sent int",
        lambda stream_df: upsert_stream(
            stream_df.selectExpr("*", "'FEED' AS origin"), warehouse, spec, policy
        ),
        last_published,
    )
    assert_rows_equal(
        warehouse.read("dest"),
        [
            (1, "owned", 5, "FEED"),
            (2, "local", 0, "LOCAL"),
            (11, "a", 7, "FEED"),
            (12, "b", None, "FEED"),
        ],
    )
    assert_rows_equal(warehouse.read("id_counters"), [("dest", 12, 11)])
    assert_rows_equal(warehouse.read("dest_quarantine").select("sent"), [(1,), (2,)])


def test_upsert_stream_matches_batch_deduplication(warehouse, frame, deliver):
    rng = random.Random(2)
    schema = "site int, sent int, value double, note string"
    choices = [
        range(30),
        [None, 1, 2],
        [None, float("nan"), -1.0, 2.0],
        [None, "", "a", "🌧"],
    ]
    rows = [tuple(map(rng.choice, choices)) for _ in range(150)]
    spec = TableSpec.from_schema("dest", schema, ["site"])
    policy = MergePolicy(latest=["sent"])
    batches = [rows[:50], rows[50:100], rows[100:]]
    deliver(
        batches,
        schema,
        lambda stream_df: upsert_stream(stream_df, warehouse, spec, policy),
        "dest",
    )
    assert_rows_equal(
        warehouse.read("dest"),
        deduplicate_by_key(frame(rows, schema), ["site"], ["sent"]),
    )


def test_streamed_rows_keep_precedence_after_batch_merge_without_being_stamped(
    spark, warehouse, frame, tmp_path
):
    spec = TableSpec.from_schema(
        "dest", "site string, sent bigint, edited boolean", ["site"]
    )
    policy = MergePolicy(latest=["sent"], stamp={"edited": True})
    warehouse.replace(
        "dest", frame([("a", 5, False), ("b", 5, False)], spec.schema).coalesce(1)
    )

    def stream_file(name, sent):
        write_parquet(
            tmp_path / "inbox" / f"{name}.parquet",
            {"site": ["a", "b"], "sent": [sent, sent]},
        )
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "inbox"), "site string, sent bigint"
        )
        upsert_stream(stream_df, warehouse, spec, policy).awaitTermination()

    stream_file("equal", 5)
    merge_into(warehouse, spec, frame([("b", 3)], "site string, sent bigint"), policy)
    stream_file("older", 1)
    assert_rows_equal(warehouse.read("dest"), [("a", 5, False), ("b", 3, True)])


def test_new_keys_are_appended_once_and_never_updated(warehouse, frame, deliver):
    known_keys_df = frame([("known",)], "site string")
    deliver(
        [
            [(1, "a"), (1, "a"), (1, "known"), (1, None)],
            [(2, "b"), (2, "a")],
            [(0, "a"), (0, "b"), (3, "A")],
        ],
        "n int, site string",
        lambda stream_df: append_new_keys(
            stream_df, warehouse, "t", ["site"], known_keys_df
        ),
        "t",
    )
    assert_rows_equal(warehouse.read("t"), [(1, "a"), (2, "b"), (3, "A")])


def test_duplicate_keys_are_counted_across_batches(warehouse, deliver):
    deliver(
        [
            [("a", 5), (None, None), ("b", 1), ("b", 1)],
            [("a", 9), ("once", 1)],
            [("a", 2), (None, None)],
        ],
        "site string, sent int",
        lambda stream_df: upsert_aggregate(
            find_duplicate_keys(stream_df, ["site"], "sent"), warehouse, "t", ["site"]
        ),
        "t",
    )
    assert_rows_equal(
        warehouse.read("t"), [("a", 3, 2, 9), ("b", 2, 1, 1), (None, 2, None, None)]
    )


@pytest.mark.parametrize(
    "keep",
    [overwrite_aggregate, partial(upsert_aggregate, key=["load_month", "agency"])],
)
def test_monthly_load_report_counts_late_arriving_rows(warehouse, deliver, keep):
    sent = datetime(2021, 3, 20)
    year = timedelta(days=365)

    def start_query(stream_df):
        report_df = summarize_monthly_loads(
            stream_df,
            sender_column="agency",
            arrival_column="sent",
            event_column="taken",
            key=["site"],
            cutoff_year=2000,
        )
        return keep(report_df, warehouse, "t")

    batches = [
        [("y2020", "lab", "a", sent - year, sent), ("y2020", None, "a", sent, None)],
        [("y1999", "lab", None, sent - year - timedelta(microseconds=1), sent)],
        [
            ("undated", "lab", "a", None, datetime(2021, 3, 1)),
            ("y2020", None, None, None, None),
        ],
    ]
    schema = "export_folder string, agency string, site string, taken timestamp_ntz, sent timestamp_ntz"
    deliver(batches, schema, start_query, "t")
    assert_rows_equal(
        warehouse.read("t"),
        [(date(2021, 3, 1), "lab", 3, 1, 1, 1), (None, None, 2, 2, 0, 1)],
    )
