"""Feed and target definitions, and functions for parsing them from configuration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from feedweir.crosswalk import CROSSWALK_TABLE
from feedweir.functions.conditions import Conditions
from feedweir.functions.folders import DEFAULT_CUTOFF_YEAR
from feedweir.operators.merge import MergePolicy
from feedweir.sources.exports import (
    CsvExport,
    Export,
    FolderExport,
    TableExport,
    ZipExport,
)

EXPORT_FORMATS = {
    "zip": ZipExport,
    "folders": FolderExport,
    "csv": CsvExport,
    "table": TableExport,
}
SECTIONS = ("warehouse", "database", "spark", "merge", "feeds")


@dataclass(frozen=True)
class Target:
    """A destination table, loaded by applying the ``crosswalk`` rules to the joined rows that match ``conditions``."""

    table: str
    conditions: Conditions = field(default_factory=dict)
    policy: MergePolicy = field(default_factory=MergePolicy)
    view: str | None = None
    crosswalk: str = CROSSWALK_TABLE


@dataclass(frozen=True)
class Feed:
    """A source export whose data from ``cutoff_year`` onward is staged once and shared by all its targets."""

    name: str
    export: Export
    targets: Sequence[Target]
    cutoff_year: int = DEFAULT_CUTOFF_YEAR
    staged_as: str | None = None

    @property
    def staging_table(self) -> str:
        """The staging table name, which crosswalk rules also use to refer to the export."""
        return self.staged_as or f"{self.name}_export"

    def view_of(self, target: Target) -> str:
        """Return the name of the target's translated view."""
        return target.view or f"{self.name}_to_{target.table}"


def feeds_from_config(config: Mapping[str, Any]) -> list[Feed]:
    """Build the ``feeds`` defined in a parsed config file. The ``merge`` section sets defaults for every target.

    A config mistake must never disable the merge guard that protects curated rows, so unknown sections are
    rejected, and a merge that may overwrite any row must explicitly set ``unguarded = true``.
    """
    if unknown_sections := sorted(set(config) - set(SECTIONS)):
        raise ValueError(
            f"unknown section {', '.join(unknown_sections)}; the sections are {', '.join(SECTIONS)}"
        )
    return [_parse_feed(config.get("merge", {}), **entry) for entry in config["feeds"]]


def _parse_feed(
    merge_defaults: Mapping[str, Any],
    *,
    export: Mapping,
    targets: Sequence[Mapping],
    **kwargs: Any,
) -> Feed:
    return Feed(
        export=_parse_export(**export),
        targets=tuple(_parse_target(merge_defaults, **entry) for entry in targets),
        **kwargs,
    )


def _parse_export(*, format: str, **kwargs: Any) -> Export:
    if format not in EXPORT_FORMATS:
        raise ValueError(
            f"unknown export format {format!r}; choose from {', '.join(EXPORT_FORMATS)}"
        )
    return EXPORT_FORMATS[format](**kwargs)


def _parse_target(
    merge_defaults: Mapping[str, Any],
    *,
    merge: Mapping[str, Any] | None = None,
    **kwargs: Any,
) -> Target:
    settings = {**merge_defaults, **(merge or {})}
    is_unguarded = settings.pop("unguarded", False) is True
    target = Target(policy=MergePolicy(**settings), **kwargs)
    if target.policy.update and not target.policy.guard and not is_unguarded:
        raise ValueError(
            f"the merge into {target.table} has no guard; give it one, or set unguarded = true"
        )
    return target
