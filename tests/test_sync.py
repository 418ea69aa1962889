import tomllib
from dataclasses import replace
from pathlib import Path

import pytest

from feedweir import Catalog, TableSpec, feeds_from_config
from feedweir.cli import main
from feedweir.queries import water
from feedweir.queries.exchange import connect
from tests.field_feed import EXPORT_NAME, assert_synced
from tests.support import assert_rows_equal


def get_statuses(run):
    return [(table, stage, status) for _, table, stage, status, *_ in run.report_rows()]


@pytest.fixture
def database(spark, tables):
    database = connect(spark)
    for name, df in tables.items():
        spec = (
            Catalog(tables["dest_columns"])[name]
            if name == "bugs"
            else TableSpec.from_schema(name, df.schema)
        )
        database.replace(spec, df)
    return database


def test_cli_runs_sync_from_config(spark, seeded, feed, tmp_path, capsys):
    config_path = tmp_path / "feeds.toml"
    config_path.write_text(f"""
        warehouse = {{ root = "{seeded.root}", seed = "{seeded.seed}" }}
        merge.guard.origin = "FEED"

        [[feeds]]
        name = "field"
        cutoff_year = 2000
        export = {{ format = "zip", path = "{feed.export.path}" }}
        targets = [{{ table = "bugs", conditions.kind = "bug" }}, {{ table = "algae", conditions.kind = ["alga"] }}]
        """)
    assert main(["check-rules", str(config_path)], spark) == 0
    assert main(["sync", str(config_path), "--strict"], spark) == 1
    assert main(["sync", str(config_path), "--feed", "field"], spark) == 0
    assert "Sync run 2" in capsys.readouterr().out
    assert_synced(seeded)
    assert main(["status", str(config_path)], spark) == 0
    assert capsys.readouterr().out.count("|ok ") == 2
    statement = "SELECT d.total, b.total AS kept FROM field_to_bugs_dup d JOIN bugs b USING (site)"
    spark.catalog.dropTempView("field_to_bugs_dup")
    assert (
        main(
            ["sql", str(config_path), statement, "--output", str(tmp_path / "answer")],
            spark,
        )
        == 0
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "answer")), [(7, 7), (8, 7)])
    assert main(["unreferenced", str(config_path)], spark) == 0
    assert f"/{EXPORT_NAME}/data/" in capsys.readouterr().out
    for command, expected_output in (
        ("reload", "2 rows are still"),
        ("backfill", "no column"),
        ("undo", "1 removed"),
    ):
        assert main([command, str(config_path), "bugs"], spark) == 0
        assert expected_output in capsys.readouterr().out


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("feeds = []", "'warehouse' is not set"),
        (
            "feeds = [{ name = 'a', export.format = 'tar', targets = [] }]",
            "unknown export format 'tar'",
        ),
        ("feeds = [", "Invalid value"),
        ("feeds = []\nmerges.guard.origin = 'FEED'", "unknown section merges"),
        (
            "feeds = [{ name = 'a', export = { format = 'zip', path = '' }, targets = [{ table = 't' }] }]",
            "no guard",
        ),
    ],
)
def test_invalid_config_is_rejected_before_spark_starts(
    tmp_path, capsys, text, complaint
):
    (tmp_path / "feeds.toml").write_text(text)
    with pytest.raises(SystemExit):
        main(["sync", str(tmp_path / "feeds.toml")])
    assert complaint in capsys.readouterr().err


def test_example_config_matches_water_feed_targets():
    config = tomllib.loads(
        (Path(__file__).parents[1] / "examples" / "water.toml").read_text()
    )

    def summarize_targets(targets):
        return [
            (
                t.table,
                [tuple(allowed) for allowed in t.conditions.values()],
                t.policy.guard,
            )
            for t in targets
        ]

    for configured_feed in feeds_from_config(config):
        assert summarize_targets(configured_feed.targets) == summarize_targets(
            water.FEED_TARGETS[configured_feed.name]
        )
