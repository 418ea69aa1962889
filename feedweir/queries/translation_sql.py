"""DuckDB SQL equivalents of the ``translation`` queries. The translations hard-code the current crosswalk rules."""

from dataclasses import dataclass

from feedweir.queries.water_sql import (
    ALGAE_METHODS,
    CHEMISTRY_KEY,
    INVERTEBRATE_METHODS,
    IS_STAGED,
    NORMALIZED_CHEMISTRY,
    STAGED_BENTHIC,
    STAGED_HABITAT,
    double_as_numeric,
    build_staging_select_list,
    text_as_boolean,
    text_as_date,
    text_as_integer,
    union_all,
    nan_to_null,
)

JOINED_BENTHIC = f"""
SELECT e.*, m.collectionmethodname, m.gear, s.watershed, s.stationcode AS listed_station,
    CASE WHEN e.replicate IS NULL THEN 1 ELSE {text_as_integer("e.replicate")} END AS fieldreplicate,
    CASE WHEN e.counts IS NULL THEN -88 ELSE TRY_CAST(round(e.counts) AS INTEGER) END AS organismcount,
    {text_as_boolean("e.distinctcode")} AS isdistinct
FROM ({STAGED_BENTHIC}) e
LEFT JOIN lu_collectionmethod m ON m.methodcode = e.methodcode
LEFT JOIN lu_station s ON s.stationcode = e.stationcode
"""

TAXONOMY_ROWS = f"""
SELECT upper(trim(stationcode, ' ')) AS stationcode, sampleid, fieldreplicate, finalid AS taxon,
    coalesce(lifestagecode, 'X') AS lifestage, CAST(sampledate AS DATE) AS sampledate, collectionmethodname, gear,
    coalesce(watershed, 'Not Recorded') AS watershed, organismcount, isdistinct, coalesce(qacode, 'None') AS qacode,
    remarks, loaddate, 'FEED' AS record_origin
FROM ({JOINED_BENTHIC})
WHERE collectionmethodname IN ({INVERTEBRATE_METHODS})
    AND fieldreplicate IS NOT NULL AND organismcount IS NOT NULL AND (distinctcode IS NULL OR isdistinct IS NOT NULL)
"""

ALGAE_ROWS = f"""
SELECT upper(trim(stationcode, ' ')) AS stationcode, sampleid, fieldreplicate, finalid AS taxon,
    CAST(sampledate AS DATE) AS sampledate, collectionmethodname, coalesce(watershed, 'Not Recorded') AS watershed,
    organismcount, CAST(coalesce(biovolume, -88) AS DECIMAL(38, 8)) AS biovolume, coalesce(qacode, 'None') AS qacode,
    loaddate, 'FEED' AS record_origin
FROM ({JOINED_BENTHIC})
WHERE collectionmethodname IN ({ALGAE_METHODS}) AND fieldreplicate IS NOT NULL AND organismcount IS NOT NULL
"""

CHEMISTRY_ROWS = f"""
SELECT e.stationcode, e.sampleid, e.analyte, CAST(coalesce(e.labreplicate, 1) AS INTEGER) AS labreplicate, e.sampledate,
    CAST(CAST(e.resultvalue AS VARCHAR) AS DOUBLE) AS resultvalue, e.unitname,
    CAST(CAST(e.resultvalue AS VARCHAR) AS DOUBLE) * a.factor AS stdresult, a.stdunit,
    coalesce(m.collectionmethodname, 'Not Recorded') AS collectionmethodname,
    coalesce(s.watershed, 'Not Recorded') AS watershed, e.qacode, e.remarks, e.loaddate, 'FEED' AS record_origin
FROM ({NORMALIZED_CHEMISTRY} WHERE {IS_STAGED}) e
LEFT JOIN lu_analyte a ON a.analyte = e.analyte AND a.unitname = e.unitname
LEFT JOIN lu_collectionmethod m ON m.methodcode = a.methodcode
LEFT JOIN lu_station s ON s.stationcode = e.stationcode
"""

HABITAT_ROWS = f"""
SELECT e.stationcode, e.sampleid, coalesce(e.transect, 'Reach') AS transect, e.variablename,
    {text_as_date("e.sampledate")} AS sampledate, coalesce(e.variableresult, 'wasn''t read') AS resulttext,
    e.wettedwidth,
    CASE WHEN e.wettedwidth >= 5 THEN 'wide' WHEN e.wettedwidth > 0 THEN 'narrow' END AS widthclass,
    CAST(e.crewsize AS SMALLINT) AS crewsize, CAST(e.isdry AS BOOLEAN) AS isdry,
    coalesce(m.collectionmethodname, 'Not Recorded') AS collectionmethodname, CAST(2 AS SMALLINT) AS formversion,
    e.remarks, e.loaddate, 'FEED' AS record_origin, '' AS review_note
FROM ({STAGED_HABITAT}) e
LEFT JOIN lu_station s ON s.stationcode = e.stationcode
LEFT JOIN lu_collectionmethod m ON m.methodcode = s.methodcode
WHERE e.sampledate IS NULL OR {text_as_date("e.sampledate")} IS NOT NULL
"""


@dataclass(frozen=True)
class TranslationSql:
    """The translation query for a destination table, with its key and the non-key columns it populates."""

    table: str
    rows: str
    key: str
    columns: str

    @property
    def supplied(self) -> list[str]:
        return self.columns.split()

    @property
    def loadable(self) -> str:
        """The translation query, excluding rows with a null key or a string over its length limit."""
        key_columns = self.key.split(", ")
        max_length_sql = f"SELECT max_length FROM dest_columns WHERE table_name = '{self.table}' AND column_name ="
        length_checks = (
            f"coalesce(length({name}::VARCHAR) <= ({max_length_sql} '{name}'), true)"
            for name in key_columns + self.supplied
        )
        predicates = [*(f"{name} IS NOT NULL" for name in key_columns), *length_checks]
        return f"SELECT * FROM ({self.rows}) WHERE {' AND '.join(predicates)}"


TRANSLATIONS = {
    translation.table: translation
    for translation in (
        TranslationSql(
            "unified_taxonomy",
            TAXONOMY_ROWS,
            "stationcode, sampleid, fieldreplicate, taxon, lifestage",
            "sampledate collectionmethodname gear watershed organismcount isdistinct qacode remarks loaddate "
            "record_origin",
        ),
        TranslationSql(
            "unified_algae",
            ALGAE_ROWS,
            "stationcode, sampleid, fieldreplicate, taxon",
            "sampledate collectionmethodname watershed organismcount biovolume qacode loaddate record_origin",
        ),
        TranslationSql(
            "unified_chemistry",
            CHEMISTRY_ROWS,
            CHEMISTRY_KEY,
            "sampledate resultvalue unitname stdresult stdunit collectionmethodname watershed qacode remarks loaddate "
            "record_origin",
        ),
        TranslationSql(
            "unified_phab",
            HABITAT_ROWS,
            "stationcode, sampleid, transect, variablename",
            "sampledate resulttext wettedwidth widthclass crewsize isdry collectionmethodname formversion remarks "
            "loaddate record_origin review_note",
        ),
    )
}

DUPLICATE_TAXONOMY_ROWS = f"""
SELECT *, count(*) OVER (PARTITION BY stationcode, sampleid, fieldreplicate, taxon, lifestage) AS "count"
FROM ({TAXONOMY_ROWS}) QUALIFY "count" > 1
"""

TAXONOMY_DEFAULT_USAGE = union_all(
    f"""SELECT '{column}' AS dest_column, '{default}' AS default_value, count(*) AS joined_rows,
        count(*) FILTER ({source} IS NULL) AS defaulted_rows, count(*) FILTER ({is_lookup_miss}) AS lookup_miss_rows
    FROM ({JOINED_BENTHIC}) WHERE collectionmethodname IN ({INVERTEBRATE_METHODS})"""
    for column, default, source, is_lookup_miss in [
        ("fieldreplicate", "1", "replicate", "false"),
        ("lifestage", "X", "lifestagecode", "false"),
        ("watershed", "Not Recorded", "watershed", "listed_station IS NULL"),
        ("organismcount", "-88", "counts", "false"),
        ("qacode", "None", "qacode", "false"),
    ]
)

RESOLVED_RULES = """
SELECT dest_table, dest_column, data_type,
    CASE WHEN data_type IS NULL THEN 'dropped'
        WHEN special_value IS NOT NULL THEN 'constant'
        WHEN special_function IS NOT NULL THEN 'expression'
        WHEN src_table IS NULL OR src_column IS NULL THEN 'inactive'
        WHEN default_value IS NOT NULL THEN 'column_with_default'
        ELSE 'column' END AS kind,
    CASE WHEN data_type IS NOT NULL AND src_table <> src_base_table THEN src_table END AS joined_table
FROM (SELECT DISTINCT * FROM crosswalk) LEFT JOIN dest_columns ON table_name = dest_table AND column_name = dest_column
"""

RULE_ERRORS = """
WITH RECURSIVE rules AS (
    SELECT DISTINCT crosswalk.*
    FROM crosswalk JOIN dest_columns ON table_name = dest_table AND column_name = dest_column
), active AS (
    SELECT * FROM rules
    WHERE special_value IS NOT NULL OR special_function IS NOT NULL
        OR (src_table IS NOT NULL AND src_column IS NOT NULL)
), joins AS (
    SELECT DISTINCT dest_table, src_table, src_base_table,
        string_split_regex(trim(base_join_columns, ' '), ' *, *') AS base_keys,
        string_split_regex(trim(src_join_columns, ' '), ' *, *') AS lookup_keys
    FROM rules WHERE src_table <> src_base_table
), reachable AS (
    SELECT dest_table, src_table FROM joins WHERE ends_with(src_base_table, '_export')
    UNION
    SELECT j.dest_table, j.src_table FROM joins j
    JOIN reachable r ON r.dest_table = j.dest_table AND r.src_table = j.src_base_table
)
SELECT table_name AS dest_table, 'key_without_rule' AS fault, column_name AS subject FROM dest_columns
ANTI JOIN active ON table_name = dest_table AND column_name = dest_column WHERE is_key
UNION SELECT dest_table, 'repeated_column', dest_column FROM active GROUP BY ALL HAVING count(*) > 1
UNION SELECT dest_table, 'bad_key_lists', src_table FROM joins WHERE coalesce(len(base_keys) <> len(lookup_keys), true)
UNION SELECT dest_table, 'conflicting_joins', src_table FROM joins GROUP BY ALL HAVING count(*) > 1
UNION SELECT dest_table, 'unreachable_lookup', src_table FROM joins ANTI JOIN reachable USING (dest_table, src_table)
"""

WATER_YEAR_RESULTS = """
SELECT sampleid, trim(stationcode, ' ') AS station, analyte || ' [' || unitname || ']' AS label,
    CAST(date_trunc('month', sampledate) AS DATE) AS sample_month,
    CAST(year(sampledate + INTERVAL 3 MONTH) AS INTEGER) AS water_year,
    CASE WHEN resqualcode = 'ND' THEN mdl / 2 ELSE resultvalue END AS reported,
    CAST(round(labreplicate * 0.5) AS INTEGER) AS replicate_pair,
    'lab''s own' AS provenance, '' AS note, coalesce(qacode, 'None') AS qacode
FROM chemistry_export
"""

RESULTS_WITH_SUCCESSOR = """
SELECT e.stationcode, e.sampleid, e.analyte, e.labreplicate, s.watershed, s.replacedby,
    n.stationname AS successor_name, n.watershed AS successor_watershed
FROM chemistry_export e
LEFT JOIN lu_station s ON s.stationcode = e.stationcode
LEFT JOIN lu_station n ON n.stationcode = s.replacedby
"""

RESULTS_BY_CONDITION_SET = union_all(
    f"""SELECT '{name}' AS condition_set, {CHEMISTRY_KEY}
    FROM chemistry_export LEFT JOIN lu_analyte USING (analyte, unitname) WHERE {predicate}"""
    for name, predicate in {
        "equals": "resqualcode = 'ND' AND labreplicate = 2",
        "lists": "unitname IN ('ng/L', 'ng/g') AND labreplicate IN (1, 3)",
        "lookup": "stdunit = 'mg/kg' AND qacode IN ('HT,BL', 'didn''t run')",
        "missing": "qacode IS NULL AND resqualcode = 'DNQ'",
        "all": "true",
    }.items()
)

ROUTED_BENTHIC_ROWS = union_all(
    f"""SELECT '{name}' AS target, stationcode, sampleid, methodcode, collectionmethodname, replicate, finalid,
        lifestagecode, counts
    FROM benthic_export JOIN lu_collectionmethod USING (methodcode)
    WHERE {IS_STAGED} AND collectionmethodname IN ({methods})"""
    for name, methods in {
        "taxonomy": INVERTEBRATE_METHODS,
        "algae": ALGAE_METHODS,
        "reachwide": "'BMI_RWB', 'Algae_RWB'",
    }.items()
)

_CONVERTED_HABITAT = f"""
SELECT *, {text_as_date("sampledate")} AS sampledate_value, {double_as_numeric("wettedwidth")} AS wettedwidth_value
FROM (
    SELECT sampleid, crewsize, isdry, loaddate, {nan_to_null("wettedwidth")},
        {build_staging_select_list("stationcode transect variablename sampledate remarks")}
    FROM habitat_export
)
"""

ALIGNED_HABITAT_ROWS = f"""
SELECT stationcode, sampleid, transect, variablename, sampledate_value AS sampledate, NULL::VARCHAR AS resulttext,
    wettedwidth_value AS wettedwidth, NULL::VARCHAR AS widthclass, crewsize, isdry,
    NULL::VARCHAR AS collectionmethodname,
    NULL::SMALLINT AS formversion, remarks, loaddate, NULL::VARCHAR AS record_origin, 'pending' AS review_status,
    NULL::VARCHAR AS review_note
FROM ({_CONVERTED_HABITAT}) h
WHERE (h.sampledate IS NULL) = (sampledate_value IS NULL) AND (h.wettedwidth IS NULL) = (wettedwidth_value IS NULL)
"""

_HABITAT_KEY = ["stationcode", "sampleid", "transect", "variablename"]
_MAX_LENGTH_TEMPLATE = "(SELECT max_length FROM dest_columns WHERE table_name = 'unified_phab' AND column_name = '{}')"

HABITAT_VIOLATIONS = union_all(
    f"""SELECT {", ".join(_HABITAT_KEY)}, '{violation}' AS violation, nullif('{column}', '') AS column_name
    FROM (SELECT *, count(*) OVER (PARTITION BY {", ".join(_HABITAT_KEY)}) AS copies FROM ({_CONVERTED_HABITAT}))
    WHERE {predicate}"""
    for violation, column, predicate in [
        *(("null_key", name, f"{name} IS NULL") for name in _HABITAT_KEY),
        *(
            ("too_long", name, f"length({name}) > {_MAX_LENGTH_TEMPLATE.format(name)}")
            for name in ("stationcode", "transect", "variablename", "remarks")
        ),
        *(
            ("bad_cast", name, f"{name} IS NOT NULL AND {name}_value IS NULL")
            for name in ("sampledate", "wettedwidth")
        ),
        (
            "repeated_key",
            "",
            " AND ".join(
                ["copies > 1", *(f"{name} IS NOT NULL" for name in _HABITAT_KEY)]
            ),
        ),
    ]
)
