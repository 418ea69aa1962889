"""DuckDB reference SQL for the ``exchange`` queries."""

from feedweir.queries.water_sql import build_staging_select_list, nan_to_null

NORMALIZED_BENTHIC_ROWS = f"""
SELECT * EXCLUDE (export_folder, export_file) REPLACE (
    {build_staging_select_list("stationcode methodcode replicate finalid lifestagecode distinctcode qacode agency remarks")},
    {nan_to_null("counts")}, {nan_to_null("biovolume")})
FROM benthic_export
"""

TAXONOMY_TABLE = "SELECT * FROM unified_taxonomy"
