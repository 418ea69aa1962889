"""DuckDB SQL equivalents of the ``profiles`` queries."""

from feedweir.queries.water_sql import (
    FOLDER_YEAR,
    IS_HIDDEN,
    IS_STAGED,
    text_as_boolean,
    text_as_date,
    text_as_integer,
    union_all,
)

_TEXT_COLUMNS = {
    "benthic_export": (
        "stationcode methodcode replicate finalid lifestagecode distinctcode qacode agency remarks".split()
    ),
    "chemistry_export": "stationcode analyte unitname resqualcode qacode agency remarks".split(),
    "habitat_export": "stationcode sampledate transect variablename variableresult agency remarks".split(),
}
_DOUBLE_COLUMNS = {
    "benthic_export": ["counts", "biovolume"],
    "chemistry_export": ["resultvalue", "mdl", "latitude", "longitude"],
    "habitat_export": ["wettedwidth"],
}

ALL_FEEDS = f"""
SELECT feed, export_folder, stationcode, sampleid, sampledate, finalid, counts, analyte, labreplicate, resultvalue,
    unitname, variablename, variableresult, qacode, agency, loaddate
FROM ({" UNION ALL BY NAME ".join(
    f"SELECT '{feed}' AS feed, * REPLACE (CAST(sampledate AS VARCHAR) AS sampledate) FROM {feed}_export"
    for feed in ("benthic", "chemistry", "habitat")
)})
"""

MAX_STRING_LENGTHS = union_all(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name,
        CAST(coalesce(max(length({name})), 5) AS INTEGER) AS max_length FROM {table}"""
    for table, names in _TEXT_COLUMNS.items()
    for name in names
)

VALUES_OVER_STAGING_LIMITS = union_all(
    f"""SELECT '{table}' AS table_name, export_folder, export_file, sampleid, '{name}' AS column_name,
        '{violation}' AS violation, CAST({length_expr} AS INTEGER) AS value_length FROM {table} WHERE {IS_STAGED} AND {predicate}"""
    for table in _TEXT_COLUMNS
    for name, violation, length_expr, predicate in [
        *(
            (name, "too_long", f"length({name})", f"length({name}) > 500")
            for name in _TEXT_COLUMNS[table]
        ),
        *(
            (name, "out_of_range", "NULL", f"NOT isnan({name}) AND abs({name}) >= 1e30")
            for name in _DOUBLE_COLUMNS[table]
        ),
    ]
)

CHEMISTRY_COLUMN_PROFILE = union_all(
    f"""SELECT export_folder, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(*) FILTER ({is_blank}) AS blank_count, count(*) FILTER ({is_padded}) AS padded_count,
        count(DISTINCT {name}) FILTER (NOT ({is_blank})) AS distinct_count
    FROM chemistry_export GROUP BY export_folder"""
    for name, is_blank, is_padded in [
        *(
            (name, f"{name} = ''", f"{name} <> trim({name}, ' ')")
            for name in _TEXT_COLUMNS["chemistry_export"]
        ),
        *(
            (name, f"isnan({name})", "false")
            for name in _DOUBLE_COLUMNS["chemistry_export"]
        ),
        *(
            (name, "false", "false")
            for name in ("sampleid", "sampledate", "labreplicate", "loaddate")
        ),
    ]
)

TEXT_CONVERSIONS = f"""
SELECT variableresult, count(*) AS row_count, {text_as_integer("variableresult")} AS as_integer,
    CASE WHEN regexp_full_match(variableresult, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN TRY_CAST(trim(variableresult) AS DECIMAL(38, 8)) END AS as_numeric,
    {text_as_boolean("variableresult")} AS as_boolean, {text_as_date("variableresult")} AS as_date
FROM habitat_export WHERE variableresult IS NOT NULL GROUP BY variableresult
"""

MISFILED_ROWS = union_all(
    f"""SELECT '{table}' AS table_name, export_folder, CAST(year(sampledate) AS INTEGER) AS sample_year,
        CASE WHEN {IS_STAGED} = (sample_year >= 2000) THEN 'none' WHEN {IS_STAGED} THEN 'admitted'
            ELSE 'lost' END AS effect,
        count(*) AS row_count
    FROM {table} WHERE sampledate IS NOT NULL AND NOT {IS_HIDDEN} AND {FOLDER_YEAR} IS DISTINCT FROM sample_year
    GROUP BY export_folder, sample_year"""
    for table in ("benthic_export", "chemistry_export")
)

OWNERSHIP_ROLLUP = f"""
SELECT CAST(3 - grouping(dest_table) - grouping(record_origin) - grouping(sample_year) AS INTEGER) AS detail,
    dest_table, record_origin, sample_year, count(*) AS row_count, count(DISTINCT stationcode) AS station_count,
    count(*) FILTER (review_status = 'pending') AS pending_rows, max(last_edited_date) AS last_edited
FROM ({" UNION ALL BY NAME ".join(
    f"SELECT 'unified_{name}' AS dest_table, CAST(year(sampledate) AS INTEGER) AS sample_year, * FROM unified_{name}"
    for name in ("chemistry", "taxonomy", "algae")
)})
GROUP BY ROLLUP (dest_table, record_origin, sample_year) HAVING count(*) > 0
"""

LOADED_ROW_COUNTS = union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS export_rows, count(*) FILTER ({IS_STAGED}) AS loaded_rows
    FROM {table}"""
    for table in _TEXT_COLUMNS
)

CONSTRAINT_VIOLATION_COUNTS = union_all(
    f"""SELECT '{table}' AS table_name,
        {" + ".join(f"count(*) FILTER ({name} IS NULL)" for name in key.split(", "))} AS null_key,
        count(*) FILTER (key_copies > 1) AS repeated_key, count(*) FILTER (id_copies > 1) AS repeated_id,
        (SELECT count(*) FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {table}) ON COLUMNS(*))
            JOIN dest_columns ON table_name = '{table}' AND column_name = name
            WHERE length(value) > max_length) AS too_long,
        0::BIGINT AS bad_cast
    FROM (
        SELECT *, count(*) OVER (PARTITION BY {key}) AS key_copies, count(*) OVER (PARTITION BY objectid) AS id_copies
        FROM {table}
    )"""
    for table, key in {
        "unified_chemistry": "stationcode, sampleid, analyte, labreplicate",
        "unified_taxonomy": "stationcode, sampleid, fieldreplicate, taxon, lifestage",
        "unified_algae": "stationcode, sampleid, fieldreplicate, taxon",
    }.items()
)
