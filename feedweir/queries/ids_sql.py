"""DuckDB reference SQL for the ``ids`` queries."""

from feedweir.queries.water_sql import (
    CHEMISTRY_KEY,
    HAS_CHEMISTRY_KEY,
    IS_STAGED,
    union_all,
)

_EXPORT_BY_DESTINATION = {
    "unified_chemistry": "chemistry_export",
    "unified_taxonomy": "benthic_export",
    "unified_algae": "benthic_export",
}

NUMBERED_RESULTS = f"""
SELECT row_number() OVER (ORDER BY {CHEMISTRY_KEY}, loaddate) - 1 AS objectid, {CHEMISTRY_KEY}, loaddate
FROM chemistry_export
"""

NUMBERED_NEW_KEYS = f"""
SELECT *, row_number() OVER (ORDER BY {CHEMISTRY_KEY}) + coalesce(greatest(
    (SELECT base_id FROM id_counters WHERE table_name = 'unified_chemistry'),
    (SELECT max(objectid) FROM unified_chemistry)
), 0) AS objectid
FROM (
    SELECT {CHEMISTRY_KEY} FROM chemistry_export WHERE {HAS_CHEMISTRY_KEY}
    EXCEPT SELECT {CHEMISTRY_KEY} FROM unified_chemistry
)
"""

HIGH_WATER_MARKS = union_all(
    f"""SELECT '{table}' AS table_name, count(d.objectid) AS stored_ids, count(i.objectid) AS incoming_ids,
        count(*) AS distinct_ids, count(d.objectid + i.objectid) AS colliding_ids, max(objectid) AS high_water_mark
    FROM {table} d FULL JOIN (
        SELECT base_id + row_number() OVER () AS objectid
        FROM {export}, id_counters WHERE table_name = '{table}' AND {IS_STAGED}
    ) i USING (objectid)"""
    for table, export in _EXPORT_BY_DESTINATION.items()
)

ADVANCED_COUNTERS = f"""
SELECT table_name, coalesce(c.base_id, -220) AS previous_id, max_objectid,
    CASE WHEN c.base_id IS NOT NULL THEN greatest(c.base_id, max_objectid) END AS base_id,
    CASE WHEN c.base_id + max_objectid IS NULL THEN c.last_id ELSE greatest(c.base_id, max_objectid) - 1 END AS last_id,
    CASE WHEN c.base_id IS NULL THEN -1 ELSE greatest(c.base_id, max_objectid) END AS returned_id
FROM (SELECT table_name FROM dest_columns UNION SELECT table_name FROM id_counters)
LEFT JOIN id_counters c USING (table_name)
LEFT JOIN (
    {union_all(f"SELECT '{table}' AS table_name, max(objectid) AS max_objectid FROM {table}" for table in _EXPORT_BY_DESTINATION)}
) USING (table_name)
"""

STORED_AND_INCOMING_IDS = f"""
SELECT objectid FROM unified_chemistry
UNION SELECT base_id + row_number() OVER () FROM chemistry_export, id_counters
WHERE table_name = 'unified_chemistry' AND {IS_STAGED}
"""
