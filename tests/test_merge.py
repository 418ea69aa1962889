import random
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from feedweir import ColumnSpec, MergePolicy, TableSpec, Warehouse, merge_into
from feedweir.operators.duplicates import deduplicate_by_key
from feedweir.operators.merge import upsert
from feedweir.plans.destinations import WarehouseDestination
from feedweir.plans.merging import merge_incremental
from feedweir.plans.refresh import refresh_from_lookup
from tests.support import assert_rows_equal, to_multiset

NAN = float("nan")
SPEC = TableSpec(
    "dest",
    (
        ColumnSpec("objectid", LongType()),
        ColumnSpec("site", StringType(), is_key=True, max_length=9),
        ColumnSpec("value", DoubleType()),
        ColumnSpec("sent", IntegerType()),
        ColumnSpec("origin", StringType()),
        ColumnSpec("status", StringType(), default="pending"),
    ),
)
SOURCE_SCHEMA = "site string, value double, sent int, origin string"
COUNTERS_SCHEMA = "table_name string, base_id bigint, last_id bigint"
GUARDED_POLICY = MergePolicy(guard={"origin": "FEED"}, latest=["sent"])

STORED_ROWS = [
    (3, "owned", 1.0, 9, "FEED", "approved"),
    (4, "local", 1.0, None, "LOCAL", "pending"),
    (5, "unowned", 1.0, None, None, None),
    (6, "padded", 1.0, None, "FEED ", None),
    (7, "withdrawn", 1.0, 1, "FEED", None),
]
SOURCE_ROWS = [
    (site, None, 2, "FEED") for site in ("owned", "local", "unowned", "padded", "new")
]


@pytest.fixture(params=[1, 3], ids=["rebuilt", "patched"])
def stocked(warehouse, frame, request):
    warehouse.replace(
        "dest",
        frame(STORED_ROWS, SPEC.schema).repartitionByRange(request.param, "objectid"),
    )
    warehouse.replace(
        "id_counters", frame([("dest", 2, 1), ("other", 1, None)], COUNTERS_SCHEMA)
    )
    return warehouse


def test_merge_updates_only_rows_matching_guard(stocked, frame):
    result = merge_into(
        stocked, SPEC, frame(SOURCE_ROWS, SOURCE_SCHEMA), GUARDED_POLICY
    )
    assert_rows_equal(
        result.with_actions(),
        [
            (3, "owned", None, 2, "FEED", "approved", "updated"),
            *((*row, "protected") for row in STORED_ROWS[1:4]),
            (*STORED_ROWS[4], "untouched"),
            (8, "new", None, 2, "FEED", "pending", "inserted"),
        ],
    )
    assert (
        result.inserted,
        result.updated,
        result.changed,
        result.protected,
        result.untouched,
    ) == (1, 1, 1, 3, 1)
    assert_rows_equal(stocked.read("id_counters"), [("dest", 8, 7), ("other", 1, None)])


@pytest.mark.parametrize(
    ("policy", "updated"),
    [
        (MergePolicy(), ["owned", "local", "unowned", "padded"]),
        (
            MergePolicy(guard={"origin": ["FEED", "LOCAL"], "status": "pending"}),
            ["local"],
        ),
        (MergePolicy(guard={"origin": None}), ["unowned"]),
        (MergePolicy(guard={"origin": "FEED"}, update=False), []),
    ],
)
def test_merge_policy_controls_which_rows_are_updated(frame, policy, updated):
    merged_df = upsert(
        frame(SOURCE_ROWS, SOURCE_SCHEMA), frame(STORED_ROWS, SPEC.schema), SPEC, policy
    )
    expected_actions = {
        "owned": "protected",
        "local": "protected",
        "unowned": "protected",
        "padded": "protected",
    }
    expected_actions |= {"new": "inserted", "withdrawn": "untouched"} | dict.fromkeys(
        updated, "updated"
    )
    assert_rows_equal(merged_df.select("site", "action"), expected_actions.items())


def test_repeated_merge_writes_no_files_and_allocates_no_ids(stocked, frame):
    source_df = frame([*SOURCE_ROWS, ("nan", NAN, None, "FEED")], SOURCE_SCHEMA)
    merge_into(stocked, SPEC, source_df, GUARDED_POLICY)
    files_before = stocked.read("dest").inputFiles()
    counters_version = stocked.version("id_counters")
    rerun = merge_into(stocked, SPEC, source_df, GUARDED_POLICY)
    assert (rerun.inserted, rerun.updated, rerun.changed, rerun.largest_id) == (
        0,
        3,
        0,
        9,
    )
    assert stocked.read("dest").inputFiles() == files_before
    assert stocked.version("id_counters") == counters_version


def test_merge_preserves_existing_rows_with_duplicate_or_null_keys(warehouse, frame):
    invalid_rows = [
        (8, "owned", 3.0, 1, "LOCAL", None),
        (9, None, 3.0, 1, "FEED", None),
        (10, None, 4.0, 1, "FEED", None),
    ]
    warehouse.replace(
        "dest", frame([STORED_ROWS[0], *invalid_rows], SPEC.schema).coalesce(1)
    )
    merge_into(warehouse, SPEC, frame(SOURCE_ROWS[:1], SOURCE_SCHEMA), GUARDED_POLICY)
    assert_rows_equal(
        warehouse.read("dest"),
        [(3, "owned", None, 2, "FEED", "approved"), *invalid_rows],
    )


def test_merge_rewrites_only_files_with_changed_rows(spark, tmp_path, frame):
    warehouse = Warehouse(spark, str(tmp_path / "odd name [1] 100% é"))
    for row in STORED_ROWS:
        warehouse.append("dest", frame([row], SPEC.schema))
    files_before = set(warehouse.read("dest").inputFiles())
    merge_into(warehouse, SPEC, frame(SOURCE_ROWS, SOURCE_SCHEMA), GUARDED_POLICY)
    assert len(files_before - set(warehouse.read("dest").inputFiles())) == 1
    assert warehouse.read("dest").count() == 6


def test_merge_supports_non_default_file_system(spark, tmp_path, frame):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./shared", tmp_path.as_uri()
    )
    warehouse = Warehouse(spark, "viewfs://lake/shared/warehouse")
    warehouse.replace("dest", frame(STORED_ROWS, SPEC.schema))
    merge_into(warehouse, SPEC, frame(SOURCE_ROWS, SOURCE_SCHEMA), GUARDED_POLICY)
    upserted_rows = [
        (3, "owned", None, 2, "FEED", "approved"),
        (8, "new", None, 2, "FEED", "pending"),
    ]
    assert_rows_equal(warehouse.read("dest"), [*upserted_rows, *STORED_ROWS[1:]])


@pytest.mark.parametrize(
    ("counters", "new_id", "after"),
    [([("dest", 50, None)], 51, [("dest", 51, 50)]), ([], 8, [])],
)
def test_new_ids_exceed_counter_and_max_existing_id(
    stocked, frame, counters, new_id, after
):
    stocked.replace("id_counters", frame(counters, COUNTERS_SCHEMA))
    merge_into(stocked, SPEC, frame(SOURCE_ROWS, SOURCE_SCHEMA), GUARDED_POLICY)
    assert_rows_equal(
        stocked.read("dest").filter("site = 'new'").select("objectid"), [(new_id,)]
    )
    assert_rows_equal(stocked.read("id_counters"), after)


def test_merge_aligns_columns_by_name_and_quarantines_invalid_rows(stocked, frame):
    rows = [
        (99, "owned", " 2.5", "x"),
        (99, None, "1", "x"),
        (99, "far too long", "1", "x"),
        (99, "junk", "n/a", "x"),
    ]
    merge_into(
        stocked,
        SPEC,
        frame(rows, "objectid bigint, site string, value string, extra string"),
        GUARDED_POLICY,
    )
    assert_rows_equal(
        stocked.read("dest"),
        [(3, "owned", 2.5, 9, "FEED", "approved"), *STORED_ROWS[1:]],
    )
    assert_rows_equal(
        stocked.read("dest_quarantine").select("quarantine_reason"),
        [("null_key: site",), ("too_long: site",), ("bad_cast: value = n/a",)],
    )


def test_merge_accepts_key_only_source_and_rejects_missing_key_columns(stocked, frame):
    result = merge_into(
        stocked,
        SPEC,
        frame([("owned",), ("new",), ("new",)], "site string"),
        GUARDED_POLICY,
    )
    assert (result.inserted, result.updated, result.changed) == (1, 1, 0)
    with pytest.raises(ValueError, match="lacks the key columns site"):
        merge_into(stocked, SPEC, frame([(1.0,)], "value double"), GUARDED_POLICY)


@pytest.mark.parametrize(
    "policy", [MergePolicy(latest=["snet"]), MergePolicy(stamp={"snet": 1})]
)
def test_upsert_rejects_unknown_policy_column(frame, policy):
    with pytest.raises(ValueError, match="lacks: snet"):
        upsert(
            frame(SOURCE_ROWS, SOURCE_SCHEMA),
            frame(STORED_ROWS, SPEC.schema),
            SPEC,
            policy,
        )


def test_insert_only_merge_preserves_existing_files(stocked, frame):
    files_before = set(stocked.read("dest").inputFiles())
    result = merge_into(
        stocked,
        SPEC,
        frame(SOURCE_ROWS, SOURCE_SCHEMA),
        replace(GUARDED_POLICY, update=False),
    )
    assert files_before < set(stocked.read("dest").inputFiles())
    assert (result.inserted, result.protected, result.untouched) == (1, 4, 1)
    assert_rows_equal(
        stocked.read("dest"), [*STORED_ROWS, (8, "new", None, 2, "FEED", "pending")]
    )


def test_schema_evolution_adds_columns_but_rejects_drops(stocked, frame):
    with pytest.raises(ValueError, match="status"):
        merge_into(
            stocked,
            replace(SPEC, columns=SPEC.columns[:-1]),
            frame(SOURCE_ROWS, SOURCE_SCHEMA),
            GUARDED_POLICY,
        )
    evolved_spec = replace(
        SPEC, columns=(*SPEC.columns, ColumnSpec("note", StringType(), default=""))
    )
    merge_into(stocked, evolved_spec, frame(SOURCE_ROWS, SOURCE_SCHEMA), GUARDED_POLICY)
    assert_rows_equal(stocked.read("dest").select("note"), [(None,)] * 5 + [("",)])


def test_audit_timestamp_is_set_only_on_inserted_and_changed_rows(warehouse, frame):
    spec = TableSpec.from_schema(
        "dest", "site string, value double, edited timestamp_ntz", ["site"]
    )
    initial_time, first_run_time, second_run_time = (
        datetime(year, 1, 1) for year in (2000, 2024, 2025)
    )
    warehouse.replace(
        "dest",
        frame(
            [
                ("nan", NAN, initial_time),
                ("null", None, None),
                ("moved", 1.0, initial_time),
            ],
            spec.schema,
        ),
    )
    source_df = frame(
        [("nan", NAN), ("null", None), ("moved", None), ("new", 1.0)],
        "site string, value double",
    )
    for run_time in (first_run_time, second_run_time):
        merge_into(warehouse, spec, source_df, MergePolicy(stamp={"edited": run_time}))
        timestamped_rows = [
            ("moved", None, first_run_time),
            ("new", 1.0, first_run_time),
        ]
        assert_rows_equal(
            warehouse.read("dest"),
            [("nan", NAN, initial_time), ("null", None, None), *timestamped_rows],
        )


def test_stamp_now_sets_same_merge_timestamp_on_all_rows(warehouse, frame):
    spec = TableSpec.from_schema("dest", "site string, edited timestamp_ntz", ["site"])
    started_at = datetime.now(UTC)
    source_df = frame([(site,) for site in "abcdef"], "site string")
    merge_into(warehouse, spec, source_df, MergePolicy(stamp={"edited": "now"}))
    [(edited_at,)] = warehouse.read("dest").select("edited").distinct().collect()
    assert started_at < edited_at.replace(tzinfo=UTC) < datetime.now(UTC)


def test_incremental_merge_loads_only_rows_after_guarded_high_water_mark(
    stocked, frame
):
    source_df = frame(
        [
            ("owned", 5.0, 9, "FEED"),
            ("withdrawn", 5.0, 10, "FEED"),
            ("new", 5.0, None, "FEED"),
        ],
        SOURCE_SCHEMA,
    )
    result = merge_incremental(stocked, SPEC, source_df, GUARDED_POLICY, "sent")
    assert (result.inserted, result.updated) == (0, 1)
    assert (
        merge_incremental(stocked, SPEC, source_df, GUARDED_POLICY, "sent").updated == 0
    )
    no_watermark_policy = replace(GUARDED_POLICY, guard={"origin": "LOCAL"})
    assert (
        merge_incremental(
            stocked, SPEC, source_df, no_watermark_policy, "sent"
        ).inserted
        == 1
    )


def test_lookup_refresh_updates_rows_matching_guard_without_join_fanout(stocked, frame):
    lookup_df = frame(
        [("owned", "b"), ("owned", ""), ("owned", None), ("local", "c")],
        "site string, status string",
    )

    def refresh():
        destination = WarehouseDestination(stocked, SPEC)
        folder = stocked.new_folder("dest")
        return refresh_from_lookup(
            destination,
            lookup_df,
            ["site"],
            "status",
            folder,
            default="?",
            guard=GUARDED_POLICY.guard,
        )

    assert_rows_equal(
        refresh().select("objectid", "previous_value", "status"),
        [(3, "approved", ""), (7, None, "?")],
    )
    assert_rows_equal(
        stocked.read("dest"),
        [(*STORED_ROWS[0][:-1], ""), *STORED_ROWS[1:4], (*STORED_ROWS[4][:-1], "?")],
    )
    assert refresh().isEmpty()


def dedup_sort_key(row):
    """Rank duplicate source rows latest first, then by ascending values, with NaN after numbers and nulls last."""
    _, value, sent, origin = row
    is_nan = value != value
    return (
        sent is None,
        -(sent or 0),
        value is None,
        is_nan,
        0 if is_nan else value or 0,
        origin is None,
        origin or "",
    )


SITES = st.sampled_from(["a", "A", "a ", "", "🌧"])
VALUES = st.tuples(
    st.sampled_from([None, NAN, -1.0, 2.0, float("inf")]),
    st.sampled_from([None, 1, 2]),
    st.sampled_from([None, "FEED", "feed", "￿", "🌧"]),
)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    stored=st.dictionaries(SITES, VALUES),
    sent=st.lists(st.tuples(st.none() | SITES, VALUES), min_size=8, max_size=20),
)
@example(stored={"a": (None, None, "FEED")}, sent=[])
def test_merge_matches_row_by_row_reference_implementation(spark, frame, stored, sent):
    rows_by_site = {
        site: (object_id, site, *values, None)
        for object_id, (site, values) in enumerate(stored.items(), 1)
    }
    source_rows = [(site, *values) for site, values in sent]
    warehouse = Warehouse.sandbox(spark)
    warehouse.replace("dest", frame(rows_by_site.values(), SPEC.schema))
    merge_into(warehouse, SPEC, frame(source_rows, SOURCE_SCHEMA), GUARDED_POLICY)

    for site in {row[0] for row in source_rows} - {None}:
        latest_row = min(
            (row for row in source_rows if row[0] == site), key=dedup_sort_key
        )
        if site not in rows_by_site:
            rows_by_site[site] = (None, *latest_row, "pending")
        elif rows_by_site[site][4] == "FEED":
            rows_by_site[site] = (rows_by_site[site][0], *latest_row, None)
    merged_rows = warehouse.read("dest").collect()
    assert sorted(row.objectid for row in merged_rows) == list(
        range(1, len(rows_by_site) + 1)
    )
    assert_rows_equal(
        [(row[0] if row[0] <= len(stored) else None, *row[1:]) for row in merged_rows],
        rows_by_site.values(),
    )


def test_deduplication_is_independent_of_row_order_and_repetition(frame):
    rng = random.Random(3)
    choices = [
        [None, "", "a", "b", "c", "d"],
        [None, NAN, 1.0, 2.0],
        [None, 1, 2],
        [None, "￿", "🌧"],
    ]
    rows = [tuple(map(rng.choice, choices)) for _ in range(40)]
    expected = to_multiset(
        min((row for row in rows if row[0] == site), key=dedup_sort_key)
        for site in {row[0] for row in rows}
    )
    for input_rows in (rows, rows[::-1] * 3):
        assert (
            to_multiset(
                deduplicate_by_key(
                    frame(input_rows, SOURCE_SCHEMA), ["site"], latest=["sent"]
                )
            )
            == expected
        )
