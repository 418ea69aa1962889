"""Sync external data feeds into curated tables on Spark: stage, translate using a crosswalk, and merge."""

from feedweir.catalog import Catalog, ColumnSpec, TableSpec
from feedweir.config import Feed, Target, feeds_from_config
from feedweir.crosswalk import Rule, TableMapping, UnusableRules
from feedweir.operators.merge import MergePolicy
from feedweir.plans.corrections import (
    backfill_columns,
    reload_quarantine,
    undo_last_merge,
)
from feedweir.plans.merging import merge_into
from feedweir.plans.staging import stage
from feedweir.plans.translation import store_translation
from feedweir.session import build_session
from feedweir.sources.database import Database
from feedweir.sources.exports import CsvExport, FolderExport, TableExport, ZipExport
from feedweir.storage.warehouse import Warehouse

__all__ = [
    "Catalog",
    "ColumnSpec",
    "CsvExport",
    "Database",
    "Feed",
    "FolderExport",
    "MergePolicy",
    "Rule",
    "TableExport",
    "TableMapping",
    "TableSpec",
    "Target",
    "UnusableRules",
    "Warehouse",
    "ZipExport",
    "backfill_columns",
    "build_session",
    "feeds_from_config",
    "merge_into",
    "reload_quarantine",
    "stage",
    "store_translation",
    "undo_last_merge",
]
