"""DuckDB reference SQL for the ``previews`` queries, assuming the current crosswalk rules."""

from feedweir.queries.merging_sql import build_dedup_sql
from feedweir.queries.translation_sql import TRANSLATIONS
from feedweir.queries.water_sql import union_all

_TEXT_COLUMNS = (
    "stationcode taxon lifestage transect variablename resulttext widthclass stdunit collectionmethodname gear "
    "watershed qacode remarks record_origin"
).split()

REQUIRED_WIDTHS = union_all(
    f"""SELECT table_name AS dest_table, column_name, max_length, CAST(max(length({name})) AS INTEGER) AS longest,
        count(*) FILTER (length({name}) > max_length) AS rows_too_long
    FROM dest_columns LEFT JOIN ({translation.rows}) ON true
    WHERE table_name = '{table}' AND column_name = '{name}' AND max_length IS NOT NULL
    GROUP BY table_name, column_name, max_length"""
    for table, translation in TRANSLATIONS.items()
    for name in _TEXT_COLUMNS
    if name in (*translation.key.split(", "), *translation.supplied)
)


def _build_matched_rows_sql(table: str) -> str:
    """Build SQL joining deduplicated source rows to feed-owned destination rows. The habitat table has none yet."""
    translation = TRANSLATIONS[table]
    dest_sql = f"({translation.rows} LIMIT 0)" if table == "unified_phab" else table
    source_sql = build_dedup_sql(
        translation.loadable, translation.key, translation.supplied
    )
    return f"({source_sql}) w JOIN {dest_sql} d USING ({translation.key}) WHERE d.record_origin = 'FEED'"


COLUMN_IMPACT = union_all(
    f"""SELECT '{table}' AS dest_table, '{name}' AS column_name, count(*) AS updated_rows,
        count(*) FILTER (w.{name} <> d.{name}) AS altered,
        count(*) FILTER (w.{name} IS NOT NULL AND d.{name} IS NULL) AS filled,
        count(*) FILTER (w.{name} IS NULL AND d.{name} IS NOT NULL) AS emptied
    FROM {_build_matched_rows_sql(table)}"""
    for table, translation in TRANSLATIONS.items()
    for name in translation.supplied
)
