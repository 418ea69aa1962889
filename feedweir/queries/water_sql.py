"""DuckDB SQL fragments shared by several queries."""

from __future__ import annotations

from collections.abc import Iterable

CHEMISTRY_KEY = "stationcode, sampleid, analyte, labreplicate"
HAS_CHEMISTRY_KEY = "(stationcode IS NOT NULL AND sampleid IS NOT NULL AND analyte IS NOT NULL AND labreplicate IS NOT NULL)"

IS_HIDDEN = "(left(export_folder, 1) IN ('_', '.'))"
_FOLDER_DIGITS = "regexp_replace(export_folder, '[^0-9]', '', 'g')"
FOLDER_YEAR = (
    f"(CASE WHEN NOT {IS_HIDDEN} THEN TRY_CAST({_FOLDER_DIGITS} AS DOUBLE) END)"
)
IS_STAGED = f"coalesce({FOLDER_YEAR} >= 2000, false)"

INVERTEBRATE_METHODS = "'BMI_RWB', 'BMI_RWB_MCM', 'BMI_TRC', 'BMI_SNARL', 'BMI_CSBP_Comp', 'BMI_CSBP_Trans'"
ALGAE_METHODS = "'Algae_EMAP', 'Algae_RWB', 'Algae_SWAMP', 'Algae_COAST'"


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def normalize_text(column: str) -> str:
    return f"translate(trim({column}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


def nan_to_null(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END AS {column}"


def double_as_numeric(column: str) -> str:
    as_string = f"CASE WHEN abs({column}) < 1e-9 THEN '0' WHEN isfinite({column}) THEN CAST({column} AS VARCHAR) END"
    return f"TRY_CAST({as_string} AS DECIMAL(38, 8))"


def text_as_integer(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({column}) AS INTEGER) END"


def text_as_boolean(column: str) -> str:
    return f"""CASE WHEN lower(trim({column}, ' ')) IN ('t', 'true', 'y', 'yes', 'on', '1') THEN true
        WHEN lower(trim({column}, ' ')) IN ('f', 'false', 'n', 'no', 'off', '0') THEN false END"""


def text_as_date(column: str) -> str:
    is_iso_date = f"regexp_full_match({column}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} *') AND trim({column}) >= '0001'"
    return f"CASE WHEN {is_iso_date} THEN TRY_CAST(trim({column}) AS DATE) END"


def build_staging_select_list(strings: str = "", doubles: str = "") -> str:
    """Build a select list that applies the staging conversions to space-separated string and double columns."""
    return ", ".join(
        [f"nullif({name}, '') AS {name}" for name in strings.split()]
        + [f"{double_as_numeric(name)} AS {name}" for name in doubles.split()]
    )


STAGED_BENTHIC = f"""
SELECT * EXCLUDE (export_folder, export_file) REPLACE (
    {build_staging_select_list("stationcode methodcode replicate finalid lifestagecode distinctcode qacode agency remarks")},
    {build_staging_select_list(doubles="counts biovolume")})
FROM benthic_export WHERE {IS_STAGED}
"""

NORMALIZED_CHEMISTRY = f"""
SELECT * EXCLUDE (export_folder, export_file) REPLACE (
    {build_staging_select_list("stationcode analyte unitname resqualcode qacode agency remarks")},
    {build_staging_select_list(doubles="resultvalue mdl latitude longitude")},
    CAST(labreplicate AS BIGINT) AS labreplicate)
FROM chemistry_export
"""

STAGED_HABITAT = f"""
SELECT * EXCLUDE (export_folder, export_file) REPLACE (
    {build_staging_select_list("stationcode sampledate transect variablename variableresult agency remarks", "wettedwidth")},
    CAST(slopepct AS VARCHAR) AS slopepct, CAST(crewsize AS BIGINT) AS crewsize, CAST(isdry AS VARCHAR) AS isdry,
    CAST(entrydate AS VARCHAR) AS entrydate, CAST(to_json(qaflags) AS VARCHAR) AS qaflags,
    CAST(to_json(instrument) AS VARCHAR) AS instrument)
FROM habitat_export WHERE {IS_STAGED}
"""
