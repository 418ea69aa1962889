"""Command-line interface for running syncs and inspecting their results, configured by a single TOML file."""

from __future__ import annotations

import argparse
import logging
import os
import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from feedweir.catalog import CATALOG_TABLE, Catalog
from feedweir.config import Feed, Target, feeds_from_config
from feedweir.frames import collect_bounded
from feedweir.plans.corrections import (
    backfill_columns,
    reload_quarantine,
    undo_last_merge,
)
from feedweir.plans.destinations import Store
from feedweir.plans.history import HISTORY_TABLE, latest_outcomes
from feedweir.plans.outcomes import OK, attempt
from feedweir.plans.sync import sync_feeds
from feedweir.plans.translation import (
    duplicates_view_name,
    publish_views,
    quarantine_table_name,
)
from feedweir.plans.upkeep import compact
from feedweir.reports.rules import find_rule_errors
from feedweir.session import build_session
from feedweir.sources.database import Database
from feedweir.storage.warehouse import Warehouse


@dataclass(frozen=True)
class _CliContext:
    """The warehouse, optional database and feeds defined in the config file."""

    warehouse: Warehouse
    database: Database | None
    feeds: Sequence[Feed]

    @property
    def curated(self) -> Store:
        return self.database or self.warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 if a stage failed or a rule is invalid."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    if args.verbose:
        logging.getLogger("feedweir").setLevel(logging.INFO)
    try:
        config = tomllib.loads(args.config.read_text(encoding="utf-8"))
        feeds = feeds_from_config(config)
        warehouse_config = config["warehouse"]
        db_config = _get_connection_properties(config)
    except KeyError as error:
        parser.error(f"{args.config}: {error} is not set")
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"{args.config}: {error}")
    spark = spark or build_session(settings=config.get("spark"))
    database = Database(spark, **db_config) if db_config else None
    return args.run(
        _CliContext(Warehouse(spark, **warehouse_config), database, feeds), args
    )


def _sync(ctx: _CliContext, args: argparse.Namespace) -> int:
    if unknown_feeds := sorted(set(args.feed) - {feed.name for feed in ctx.feeds}):
        raise SystemExit(f"{args.config} has no feed {', '.join(unknown_feeds)}")
    selected_feeds = [
        feed for feed in ctx.feeds if not args.feed or feed.name in args.feed
    ]
    result = sync_feeds(
        ctx.warehouse,
        selected_feeds,
        database=ctx.database,
        strict=args.strict,
        reuse_staging=args.reuse_staging,
    )
    print(result, end="")
    return 0 if result.succeeded else 1


def _check_rules(ctx: _CliContext, args: argparse.Namespace) -> int:
    """Report rule errors, by default only for configured targets so that draft rules for other tables don't fail."""
    targets = {
        (target.crosswalk, target.table)
        for feed in ctx.feeds
        for target in feed.targets
    }
    errors = []
    for crosswalk in {crosswalk for crosswalk, _ in targets}:
        errors_df = find_rule_errors(
            ctx.curated.read(crosswalk),
            ctx.curated.read(CATALOG_TABLE),
            args.export_suffix,
        )
        error_rows = collect_bounded(errors_df, "the list of faults")
        errors += [
            row
            for row in error_rows
            if args.all or (crosswalk, row.dest_table) in targets
        ]
    for table, error, subject in sorted(errors):
        print(f"{table}: {error} {subject}")
    return 1 if errors else 0


def _show_status(ctx: _CliContext, args: argparse.Namespace) -> int:
    if not ctx.warehouse.exists(HISTORY_TABLE):
        raise SystemExit("no sync has finished yet")
    outcomes_df = latest_outcomes(ctx.warehouse, ctx.database)
    outcomes_df.orderBy("feed", "dest_table").show(outcomes_df.count(), truncate=False)
    return 0


def _run_sql(ctx: _CliContext, args: argparse.Namespace) -> int:
    """Run a SQL statement, registering only the tables it mentions because opening a table lists all its files."""
    tokens = set(re.findall(r"\w+", args.statement))
    warehouse = ctx.warehouse
    for name in tokens:
        if store := next(
            (store for store in (ctx.curated, warehouse) if store.exists(name)), None
        ):
            store.read(name).createOrReplaceTempView(name)
    views = {
        feed.view_of(target): target.table
        for feed in ctx.feeds
        for target in feed.targets
    }
    for view, table in views.items():
        if duplicates_view_name(view) in tokens and warehouse.exists(view):
            publish_views(
                warehouse.read(view),
                view,
                Catalog(ctx.curated.read(CATALOG_TABLE))[table],
            )
    try:
        result_df = warehouse.spark.sql(args.statement)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(args.rows, truncate=False)
    except AnalysisException as error:
        raise SystemExit(str(error).strip().splitlines()[0]) from error
    return 0


def _reload(warehouse: Warehouse, feed: Feed, target: Target) -> str:
    result = reload_quarantine(warehouse, feed, target)
    return f"{result}; {warehouse.read(quarantine_table_name(feed.view_of(target))).count()} rows are still set aside"


def _backfill(warehouse: Warehouse, feed: Feed, target: Target) -> str:
    added_columns = backfill_columns(
        warehouse, warehouse.read(feed.staging_table), feed.staging_table, target
    )
    return (
        f"added {', '.join(added_columns)}" if added_columns else "no column is missing"
    )


def _undo(warehouse: Warehouse, feed: Feed, target: Target) -> str:
    return str(undo_last_merge(warehouse, target))


def _run_correction(ctx: _CliContext, args: argparse.Namespace) -> int:
    """Run a correction on the single target selected by the command-line arguments."""
    if ctx.database:
        raise SystemExit(
            "this command works on destinations in the warehouse, not in a database"
        )
    feeds = [feed for feed in ctx.feeds if args.feed in (None, feed.name)]
    matches = [
        (feed, target)
        for feed in feeds
        for target in feed.targets
        if target.table == args.table
    ]
    if len(matches) != 1:
        raise SystemExit(
            f"{len(matches)} feeds fill {args.table}"
            + "; choose one with --feed" * bool(matches)
        )
    outcome = attempt(args.correction, ctx.warehouse, *matches[0])
    print(f"{args.table}: {outcome}")
    return 0 if outcome.status == OK else 1


def _compact(ctx: _CliContext, args: argparse.Namespace) -> int:
    if not ctx.warehouse.exists(args.table):
        raise SystemExit(f"the warehouse has no table {args.table}")
    is_target = any(
        target.table == args.table for feed in ctx.feeds for target in feed.targets
    )
    key = Catalog(ctx.curated.read(CATALOG_TABLE))[args.table].key if is_target else ()
    print(
        f"{compact(ctx.warehouse, args.table, key=key)} small files of {args.table} rewritten"
    )
    return 0


def _list_unreferenced(ctx: _CliContext, args: argparse.Namespace) -> int:
    for path in ctx.warehouse.unreferenced_paths():
        print(path)
    return 0


def _get_connection_properties(config: Mapping[str, Any]) -> dict[str, Any] | None:
    """Return the database connection settings, or None if no database is configured.

    To keep secrets out of the config file, ``environment`` maps connection properties to environment variables.
    """
    if "database" not in config:
        return None
    settings = dict(config["database"])
    secrets = {
        name: os.environ[env_var]
        for name, env_var in settings.pop("environment", {}).items()
    }
    return {**settings, "properties": {**settings.get("properties", {}), **secrets}}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feedweir", description="Sync external data feeds into curated tables."
    )
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "config", type=Path, help="the TOML file that names the warehouse and the feeds"
    )
    common.add_argument(
        "--verbose", action="store_true", help="log progress, and errors in full"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    sync_cmd = subparsers.add_parser(
        "sync", parents=[common], help="stage, translate and merge the feeds"
    )
    sync_cmd.add_argument(
        "--feed",
        action="append",
        default=[],
        help="sync only this feed; may be repeated",
    )
    sync_cmd.add_argument(
        "--strict",
        action="store_true",
        help="fail a target instead of quarantining its bad rows",
    )
    sync_cmd.add_argument(
        "--reuse-staging",
        action="store_true",
        help="start from the rows staged last, not the export",
    )
    sync_cmd.set_defaults(run=_sync)

    check_cmd = subparsers.add_parser(
        "check-rules", parents=[common], help="list the crosswalk's structural faults"
    )
    check_cmd.add_argument(
        "--all", action="store_true", help="include destinations that no feed fills"
    )
    check_cmd.add_argument(
        "--export-suffix", default="_export", help="how the names of staging tables end"
    )
    check_cmd.set_defaults(run=_check_rules)

    status_cmd = subparsers.add_parser(
        "status", parents=[common], help="show each destination's last sync"
    )
    status_cmd.set_defaults(run=_show_status)

    sql_cmd = subparsers.add_parser(
        "sql",
        parents=[common],
        help="query tables, views and quarantines with Spark SQL",
    )
    sql_cmd.add_argument("statement")
    sql_cmd.add_argument("--rows", type=int, default=20, help="how many rows to show")
    sql_cmd.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )
    sql_cmd.set_defaults(run=_run_sql)

    for name, correction, help_text in (
        (
            "reload",
            _reload,
            "merge the quarantined rows that corrected rules or limits now let in",
        ),
        (
            "backfill",
            _backfill,
            "add newly declared columns and fill them from the rows staged last",
        ),
        ("undo", _undo, "take back the last merge that changed a table"),
    ):
        correction_cmd = subparsers.add_parser(name, parents=[common], help=help_text)
        correction_cmd.add_argument("table")
        correction_cmd.add_argument(
            "--feed", help="the feed to go by, if several fill the table"
        )
        correction_cmd.set_defaults(run=_run_correction, correction=correction)

    compact_cmd = subparsers.add_parser(
        "compact", parents=[common], help="rewrite a table's small files as larger ones"
    )
    compact_cmd.add_argument("table")
    compact_cmd.set_defaults(run=_compact)

    unreferenced_cmd = subparsers.add_parser(
        "unreferenced", parents=[common], help="list the data that no table uses"
    )
    unreferenced_cmd.set_defaults(run=_list_unreferenced)
    return parser
