"""DuckDB reference SQL for the ``lookups`` queries."""

from feedweir.queries.water_sql import (
    ALGAE_METHODS,
    INVERTEBRATE_METHODS,
    IS_STAGED,
    normalize_text,
    union_all,
)

_EXPORTS = ["benthic_export", "chemistry_export", "habitat_export"]
_JOINS = [
    *(
        (
            export,
            "lu_station",
            "stationcode",
            "stationcode AS key_1, NULL::VARCHAR AS key_2",
        )
        for export in _EXPORTS
    ),
    (
        "benthic_export",
        "lu_collectionmethod",
        "methodcode",
        "methodcode AS key_1, NULL::VARCHAR AS key_2",
    ),
    (
        "chemistry_export",
        "lu_analyte",
        "analyte, unitname",
        "analyte AS key_1, unitname AS key_2",
    ),
]

LOOKUP_MISSES = union_all(
    f"""SELECT '{export}' AS export_name, '{lookup}' AS lookup_name, {key_projection}, count(*) AS row_count,
        count(DISTINCT sampleid) AS sample_count, max(loaddate) AS last_loaddate
    FROM {export} ANTI JOIN {lookup} USING ({join_key}) GROUP BY {join_key}"""
    for export, lookup, join_key, key_projection in _JOINS
)

LOOKUP_FANOUT = union_all(
    f"""SELECT '{export}' AS export_name, '{lookup}' AS lookup_name, {key_projection}, lookup_rows, distinct_rows,
        coalesce(uses, 0) AS export_rows, coalesce(uses, 0) * (lookup_rows - 1) AS extra_rows
    FROM (SELECT {join_key}, count(*) AS lookup_rows FROM {lookup} GROUP BY ALL HAVING count(*) > 1)
    JOIN (SELECT {join_key}, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM {lookup}) GROUP BY ALL) USING ({join_key})
    LEFT JOIN (SELECT {join_key}, count(*) AS uses FROM {export} GROUP BY ALL) USING ({join_key})"""
    for export, lookup, join_key, key_projection in _JOINS
)

# DuckDB's levenshtein counts bytes, so it only prefilters candidate pairs; edit distance is then checked by code point.
STATION_SUGGESTIONS = f"""
WITH unknown AS (
    SELECT stationcode, {normalize_text("stationcode")} AS a, count(*) AS row_count
    FROM ({union_all(f"SELECT stationcode FROM {export}" for export in _EXPORTS)})
    ANTI JOIN lu_station USING (stationcode)
    WHERE stationcode IS NOT NULL GROUP BY stationcode
), near AS (
    SELECT stationcode, listed, CAST(a <> b AS INTEGER) AS distance
    FROM unknown, (SELECT DISTINCT stationcode AS listed, {normalize_text("stationcode")} AS b FROM lu_station)
    WHERE levenshtein(a, b) <= 4 AND list_bool_or(list_transform(range(length(a) + 1), lambda i:
        left(a, i) = left(b, i) AND (
            substr(a, i + 2) = substr(b, i + 2) OR substr(a, i + 2) = substr(b, i + 1)
            OR substr(a, i + 1) = substr(b, i + 2)
        )))
    QUALIFY distance = min(distance) OVER (PARTITION BY stationcode)
)
SELECT stationcode, row_count, min(listed) AS suggestion, min(distance) AS distance, count(listed) AS candidate_count
FROM unknown LEFT JOIN near USING (stationcode) GROUP BY ALL
"""

UNROUTED_ROWS = f"""
SELECT methodcode, agency,
    CASE WHEN methodcode IS NULL THEN 'no_code'
        WHEN methodcode IN (SELECT methodcode FROM lu_collectionmethod) THEN 'other_method'
        ELSE 'unknown_code' END AS reason,
    count(*) AS row_count, count(DISTINCT sampleid) AS sample_count
FROM (SELECT nullif(methodcode, '') AS methodcode, nullif(agency, '') AS agency, sampleid
    FROM benthic_export WHERE {IS_STAGED})
ANTI JOIN (
    SELECT methodcode FROM lu_collectionmethod WHERE collectionmethodname IN ({INVERTEBRATE_METHODS}, {ALGAE_METHODS})
) USING (methodcode)
GROUP BY methodcode, agency
"""

STATION_SUCCESSORS = """
WITH RECURSIVE links AS (
    SELECT stationcode AS code, min(nullif(replacedby, '')) AS successor
    FROM lu_station WHERE stationcode IS NOT NULL GROUP BY ALL
), walks AS (
    SELECT code AS stationcode, code AS reached, [code] AS path FROM links
    UNION ALL
    SELECT stationcode, successor, list_append(path, successor)
    FROM walks JOIN links ON code = reached WHERE NOT list_contains(path, successor)
)
SELECT stationcode,
    CASE WHEN successor IS NOT NULL THEN 'cycle' WHEN code IS NULL THEN 'dangling'
        WHEN len(path) = 1 THEN 'current' ELSE 'replaced' END AS status,
    CASE WHEN successor IS NULL THEN reached END AS final_code,
    CASE WHEN successor IS NULL THEN CAST(len(path) - 1 AS INTEGER) END AS hops
FROM walks LEFT JOIN links ON code = reached
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY stationcode)
"""

_CURATED_STATIONS = union_all(
    f"SELECT '{table}' AS dest_table, stationcode FROM {table}"
    for table in ("unified_chemistry", "unified_taxonomy", "unified_algae")
)

ROWS_OF_RETIRED_STATIONS = f"""
SELECT dest_table, stationcode, coalesce(s.status, 'unlisted') AS status, final_code, count(*) AS row_count
FROM ({_CURATED_STATIONS}) LEFT JOIN ({STATION_SUCCESSORS}) s USING (stationcode)
WHERE s.status IS DISTINCT FROM 'current' GROUP BY ALL
"""
