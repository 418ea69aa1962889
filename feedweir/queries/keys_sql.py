"""DuckDB reference SQL for the ``keys`` queries."""

from feedweir.queries.merging_sql import build_dedup_sql
from feedweir.queries.water_sql import (
    CHEMISTRY_KEY,
    HAS_CHEMISTRY_KEY,
    normalize_text,
    text_as_integer,
)

LATEST_BENTHIC_COUNTS = f"""
SELECT stationcode, sampleid, {text_as_integer("replicate")} AS fieldreplicate, finalid, lifestagecode, replicate,
    counts, biovolume, qacode, loaddate
FROM benthic_export
QUALIFY row_number() OVER (
    PARTITION BY stationcode, sampleid, fieldreplicate, finalid, lifestagecode
    ORDER BY loaddate DESC NULLS LAST, counts, biovolume, qacode, replicate
) = 1
"""

DUPLICATE_KINDS = f"""
SELECT {CHEMISTRY_KEY}, count(*) AS row_count, count(DISTINCT version) AS versions, max(loaddate) AS last_loaddate,
    CASE WHEN versions = 1 THEN 'copy'
        WHEN count(DISTINCT version) FILTER (loaddate IS NOT DISTINCT FROM latest) > 1 THEN 'conflict'
        ELSE 'correction' END AS kind
FROM (
    SELECT *, struct_pack(resultvalue, unitname, qacode) AS version,
        max(loaddate) OVER (PARTITION BY {CHEMISTRY_KEY}) AS latest
    FROM chemistry_export WHERE {HAS_CHEMISTRY_KEY}
) GROUP BY {CHEMISTRY_KEY} HAVING count(*) > 1
"""

SPELLING_VARIANTS = f"""
SELECT {CHEMISTRY_KEY},
    count(*) OVER (PARTITION BY {normalize_text("stationcode")}, sampleid, {normalize_text("analyte")}, labreplicate) AS spellings,
    coalesce(copies, 0) AS export_rows, objectid IS NOT NULL AS in_destination
FROM (SELECT {CHEMISTRY_KEY}, count(*) AS copies FROM chemistry_export WHERE {HAS_CHEMISTRY_KEY} GROUP BY ALL)
FULL JOIN unified_chemistry USING ({CHEMISTRY_KEY})
QUALIFY spellings > 1
"""

_COMPARED_COLUMNS = "sampledate resultvalue unitname mdl resqualcode qacode latitude longitude agency remarks".split()

RELEASE_CHANGES = f"""
SELECT * FROM (
    SELECT {", ".join(f"coalesce(o.{name}, n.{name}) AS {name}" for name in CHEMISTRY_KEY.split(", "))},
        CASE WHEN o.sent AND n.sent THEN nullif(concat_ws(',',
            {", ".join(f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END" for name in _COMPARED_COLUMNS)}
        ), '') END AS changed_columns,
        CASE WHEN o.sent IS NULL THEN 'added' WHEN n.sent IS NULL THEN 'withdrawn'
            WHEN changed_columns IS NOT NULL THEN 'corrected' END AS change,
        o.resultvalue AS old_resultvalue, n.resultvalue AS new_resultvalue,
        o.loaddate AS old_loaddate, n.loaddate AS new_loaddate
    FROM ({build_dedup_sql("FROM chemistry_prior_release", CHEMISTRY_KEY, _COMPARED_COLUMNS)}) o
    FULL JOIN ({build_dedup_sql("FROM chemistry_export", CHEMISTRY_KEY, _COMPARED_COLUMNS)}) n
    ON {" AND ".join(f"o.{name} IS NOT DISTINCT FROM n.{name}" for name in CHEMISTRY_KEY.split(", "))}
) WHERE change IS NOT NULL
"""
