"""Column expressions that derive a year and status from an export folder name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, right, when

from feedweir.functions.columns import null_as_false

FOLDER_COLUMN = "export_folder"
DEFAULT_CUTOFF_YEAR = 1999

KEPT = "kept"
DISCARDED = "discarded"
REJECTED = "rejected"
IGNORED = "ignored"


def is_hidden(folder: Column) -> Column:
    """Check for a leading ``_`` or ``.``, which marks a folder as an artifact of the publisher's tooling."""
    return folder.startswith("_") | folder.startswith(".")


def folder_year(folder: Column) -> Column:
    """Parse the year by concatenating all digits in the folder name.

    Returns null for hidden folders, names without digits, and values that overflow bigint.
    """
    return when(~is_hidden(folder), _extract_digits(folder).try_cast("bigint"))


def meets_cutoff_year(folder: Column, cutoff_year: int) -> Column:
    """Check whether a folder is not hidden and its year is ``cutoff_year`` or later.

    Handles any number of digits, and never returns null for a non-null name.
    """
    # Fast path: most names end with the year, so they can be matched without a regex.
    has_recent_suffix = right(folder, lit(4)).isin(
        [str(cutoff_year + offset) for offset in range(30)]
    )
    return ~is_hidden(folder) & (
        has_recent_suffix
        | null_as_false(_extract_digits(folder).try_cast("double") >= cutoff_year)
    )


def folder_status(folder: Column, cutoff_year: int) -> Column:
    """Classify a folder as ignored (hidden), rejected (no digits), or kept or discarded based on its year."""
    return (
        when(is_hidden(folder), IGNORED)
        .when(_extract_digits(folder) == "", REJECTED)
        .when(meets_cutoff_year(folder, cutoff_year), KEPT)
        .otherwise(DISCARDED)
    )


def _extract_digits(folder: Column) -> Column:
    return regexp_replace(folder, "[^0-9]+", "")
