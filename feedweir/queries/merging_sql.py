"""DuckDB reference SQL for the ``merging`` queries. ID assignment order is unspecified, so new rows have null IDs."""

from __future__ import annotations

from feedweir.queries.water_sql import CHEMISTRY_KEY, HAS_CHEMISTRY_KEY, IS_STAGED

_SUPPLIED_COLUMNS = [
    "sampledate",
    "resultvalue",
    "unitname",
    "qacode",
    "loaddate",
    "record_origin",
]
_UNSUPPLIED_COLUMNS = [
    "stdresult",
    "stdunit",
    "collectionmethodname",
    "watershed",
    "remarks",
]
_ANY_COLUMN_DIFFERS = " OR ".join(
    f"w.{name} IS DISTINCT FROM d.{name}" for name in _SUPPLIED_COLUMNS
)
_IS_OWNED = "d.record_origin IS NOT DISTINCT FROM 'FEED'"


def build_dedup_sql(source_sql: str, key: str, tiebreak_columns: list[str]) -> str:
    """Build SQL that keeps the latest source row per key, breaking ties by ``tiebreak_columns`` in ascending order."""
    order_by = ", ".join(
        f"{name} NULLS LAST" for name in ["loaddate DESC", *tiebreak_columns]
    )
    return f"SELECT *, true AS sent FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def build_merge_sql(
    source_sql: str,
    table: str,
    key: str,
    supplied_columns: list[str],
    unsupplied_columns: list[str],
    guard: str = _IS_OWNED,
) -> str:
    """Build SQL that returns the destination table after a merge, with each row's merge action."""
    value_exprs = [
        f"if(action IN ('inserted', 'updated'), w.{name}, d.{name}) AS {name}"
        for name in supplied_columns
    ]
    return f"""
    SELECT CASE WHEN d.objectid IS NULL THEN 'inserted' WHEN w.sent IS NULL THEN 'untouched'
            WHEN {guard} THEN 'updated' ELSE 'protected' END AS action,
        d.objectid, {key}, {", ".join(value_exprs + [f"d.{name}" for name in unsupplied_columns])},
        CASE WHEN action = 'inserted' THEN 'pending' ELSE d.review_status END AS review_status, d.last_edited_date
    FROM ({build_dedup_sql(source_sql, key, supplied_columns)}) w FULL JOIN {table} d USING ({key})
    """


_SOURCE = f"""
SELECT {CHEMISTRY_KEY}, sampledate, resultvalue, unitname, qacode, loaddate, 'FEED' AS record_origin
FROM chemistry_export WHERE {HAS_CHEMISTRY_KEY}
"""
_SOURCE_DESTINATION_JOIN = f"({build_dedup_sql(_SOURCE, CHEMISTRY_KEY, _SUPPLIED_COLUMNS)}) w FULL JOIN unified_chemistry d USING ({CHEMISTRY_KEY})"
_CHEMISTRY_MERGE_ARGS = (
    _SOURCE,
    "unified_chemistry",
    CHEMISTRY_KEY,
    _SUPPLIED_COLUMNS,
    _UNSUPPLIED_COLUMNS,
)

AFTER_GUARDED_MERGE = build_merge_sql(*_CHEMISTRY_MERGE_ARGS)
AFTER_MERGE_OF_PENDING_ROWS = build_merge_sql(
    *_CHEMISTRY_MERGE_ARGS,
    "d.record_origin IN ('FEED', 'PARTNER') AND d.review_status = 'pending'",
)
AFTER_OVERWRITE = build_merge_sql(*_CHEMISTRY_MERGE_ARGS, "true")
AFTER_INSERT_ONLY = build_merge_sql(*_CHEMISTRY_MERGE_ARGS, "false")

AFTER_STAMPED_MERGE = f"""
SELECT * EXCLUDE (edited) FROM (
    SELECT w.sent AND (d.objectid IS NULL OR ({_IS_OWNED} AND ({_ANY_COLUMN_DIFFERS}))) AS edited, {CHEMISTRY_KEY},
        {", ".join(f"CASE WHEN edited THEN w.{name} ELSE d.{name} END AS {name}" for name in _SUPPLIED_COLUMNS)},
        CASE WHEN edited THEN TIMESTAMP '2024-07-01' ELSE d.last_edited_date END AS last_edited_date
    FROM {_SOURCE_DESTINATION_JOIN}
)
"""

INCREMENTAL_MERGE_ROWS = f"""
SELECT {CHEMISTRY_KEY}, {", ".join(_SUPPLIED_COLUMNS)}, action
FROM ({AFTER_GUARDED_MERGE}), (SELECT max(loaddate) AS mark FROM unified_chemistry WHERE record_origin = 'FEED')
WHERE action IN ('inserted', 'updated') AND (mark IS NULL OR loaddate > mark)
"""

REFRESHED_WATERSHEDS = """
SELECT objectid, stationcode, d.watershed AS old_watershed, coalesce(s.watershed, 'Not Recorded') AS new_watershed
FROM unified_chemistry d
LEFT JOIN (SELECT stationcode, min(watershed) AS watershed FROM lu_station GROUP BY ALL) s USING (stationcode)
WHERE record_origin = 'FEED' AND old_watershed IS DISTINCT FROM new_watershed
"""

MERGE_EFFECTS_BY_STATION = f"""
SELECT stationcode, count(*) FILTER (d.objectid IS NULL) AS inserted,
    count(*) FILTER (w.sent AND {_IS_OWNED} AND ({_ANY_COLUMN_DIFFERS})) AS changed,
    count(*) FILTER (w.sent AND {_IS_OWNED} AND NOT ({_ANY_COLUMN_DIFFERS})) AS unchanged,
    count(*) FILTER (w.sent AND d.objectid IS NOT NULL AND NOT ({_IS_OWNED})) AS protected,
    count(*) FILTER (w.sent IS NULL) AS untouched
FROM {_SOURCE_DESTINATION_JOIN} GROUP BY ALL
"""

CHANGE_LOG = f"""
SELECT objectid, {CHEMISTRY_KEY},
    concat_ws(',', {", ".join(f"CASE WHEN w.{name} IS DISTINCT FROM d.{name} THEN '{name}' END" for name in _SUPPLIED_COLUMNS)})
        AS changed_columns,
    d.resultvalue AS old_resultvalue, w.resultvalue AS new_resultvalue, d.qacode AS old_qacode, w.qacode AS new_qacode,
    {" + ".join(f"CAST(w.{name} IS NULL AND d.{name} IS NOT NULL AS INTEGER)" for name in _SUPPLIED_COLUMNS)} AS nulled_values
FROM {_SOURCE_DESTINATION_JOIN} WHERE w.sent AND {_IS_OWNED} AND ({_ANY_COLUMN_DIFFERS})
"""

PROTECTED_CONFLICTS = f"""
SELECT objectid, {CHEMISTRY_KEY}, d.record_origin, d.resultvalue AS kept_resultvalue, d.unitname AS kept_unitname,
    w.resultvalue AS feed_resultvalue, w.unitname AS feed_unitname
FROM {_SOURCE_DESTINATION_JOIN}
WHERE w.sent AND d.objectid IS NOT NULL AND NOT ({_IS_OWNED})
    AND (w.resultvalue IS DISTINCT FROM d.resultvalue OR w.unitname IS DISTINCT FROM d.unitname)
"""

WITHDRAWN_ROWS = f"""
SELECT objectid, {CHEMISTRY_KEY}, loaddate,
    CASE WHEN staged IS NOT NULL THEN 'not_staged'
        WHEN sampleid IN (SELECT sampleid FROM chemistry_export) THEN 'result_withdrawn'
        ELSE 'sample_withdrawn' END AS reason
FROM unified_chemistry LEFT JOIN (
    SELECT stationcode, sampleid, analyte, coalesce(labreplicate, 1) AS labreplicate, bool_or({IS_STAGED}) AS staged
    FROM chemistry_export GROUP BY ALL
) USING ({CHEMISTRY_KEY})
WHERE record_origin = 'FEED' AND staged IS NOT TRUE
"""

ROW_RECONCILIATION_BY_STATION = f"""
SELECT stationcode, count(*) AS export_rows,
    {", ".join(f"count(*) FILTER (fate = '{outcome}') AS {outcome}" for outcome in "not_staged null_key duplicates".split())},
    {", ".join(f"count(*) FILTER (fate = '{outcome}') AS {outcome}" for outcome in "inserted updated protected".split())}
FROM (
    SELECT stationcode, CASE WHEN NOT {IS_STAGED} THEN 'not_staged' WHEN NOT {HAS_CHEMISTRY_KEY} THEN 'null_key'
        WHEN row_number() OVER (PARTITION BY {CHEMISTRY_KEY}, {IS_STAGED}) > 1 THEN 'duplicates'
        WHEN d.objectid IS NULL THEN 'inserted' WHEN {_IS_OWNED} THEN 'updated' ELSE 'protected' END AS fate
    FROM chemistry_export LEFT JOIN unified_chemistry d USING ({CHEMISTRY_KEY})
) GROUP BY ALL
"""
