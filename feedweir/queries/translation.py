"""Queries that translate, filter and route the exports and audit the crosswalk rules."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedweir.catalog import CATALOG_TABLE, Catalog, TableSpec
from feedweir.config import Target
from feedweir.crosswalk import (
    CROSSWALK_TABLE,
    Rule,
    TableMapping,
    UnusableRules,
    read_rules,
)
from feedweir.frames import create_local_df
from feedweir.functions.conversion import typed_null
from feedweir.operators import constraints
from feedweir.operators.staging import blank_to_null
from feedweir.operators.translate import route_rows, translate
from feedweir.operators.union import concat_tables
from feedweir.plans.translation import (
    align_to_spec,
    duplicates_view_name,
    load_lookups,
    publish_views,
    write_routed_tables,
    store_translation,
)
from feedweir.queries import water
from feedweir.queries.water import CHEMISTRY_KEY, load, load_all
from feedweir.reports.lookups import DEFAULT_USAGE_SCHEMA, count_default_usage
from feedweir.reports.rules import resolve_rules, find_rule_errors
from feedweir.session import run_concurrently
from feedweir.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Columns managed by the destination tables and therefore excluded from the translated output.
CURATED_COLUMNS = ("objectid", "review_status", "last_edited_date")


def translate_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate benthic rows with an invertebrate collection method to the taxonomy schema."""
    return spark.table(
        _create_translated_view(spark, data_dir, "benthic_export", water.TAXONOMY)
    )


def translate_algae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate benthic rows with an algae collection method to the algae schema."""
    return spark.table(
        _create_translated_view(spark, data_dir, "benthic_export", water.ALGAE)
    )


def translate_chemistry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate lab results to the chemistry schema, adding the standard unit, method and watershed."""
    return spark.table(
        _create_translated_view(spark, data_dir, "chemistry_export", water.CHEMISTRY)
    )


def translate_habitat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate habitat observations to the habitat schema, casting strings back to dates and booleans."""
    return spark.table(
        _create_translated_view(spark, data_dir, "habitat_export", water.HABITAT)
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all translated taxonomy rows with a duplicate key, since only one row per key will be loaded."""
    return spark.table(
        duplicates_view_name(
            _create_translated_view(spark, data_dir, "benthic_export", water.TAXONOMY)
        )
    )


def default_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each taxonomy rule's default replaces a missing value or a lookup miss."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    export = "benthic_export"
    target = water.TAXONOMY
    rules, spec, staged = _load_translation_inputs(warehouse, export, target)
    try:
        mapping = TableMapping.of(rules, spec, export)
        return count_default_usage(
            staged, mapping, load_lookups(warehouse, mapping), target.conditions
        )
    except UnusableRules as error:
        log.error("%s", error)
        return create_local_df(spark, [], DEFAULT_USAGE_SCHEMA)


def resolve_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve and classify each crosswalk rule, including those that are silently dropped."""
    resolved = resolve_rules(
        *load_all(spark, data_dir, [CROSSWALK_TABLE, CATALOG_TABLE])
    )
    return resolved.select(
        "dest_table", "dest_column", "data_type", "kind", "joined_table"
    )


def validate_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find structural errors in the rules of all destinations without reading any feed."""
    return find_rule_errors(
        *load_all(spark, data_dir, [CROSSWALK_TABLE, CATALOG_TABLE])
    )


def translate_with_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate lab results to a water-year extract using inline rules and a registered SQL function."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION water_year_of(taken TIMESTAMP_NTZ) RETURNS INT "
        "RETURN year(taken) + if(month(taken) >= 10, 1, 0)"
    )
    table = "water_year_results"
    export = "chemistry_export"
    spec = TableSpec.from_schema(
        table,
        "sampleid bigint, station string, label string, sample_month date, water_year int, reported double, "
        "replicate_pair int, provenance string, note string, qacode string",
    )
    rules = [
        Rule(table, "sampleid", export, export, "sampleid"),
        Rule(table, "station", special_function="trim(stationcode)"),
        Rule(table, "label", special_function="concat(analyte, ' [', unitname, ']')"),
        Rule(
            table,
            "sample_month",
            special_function="trunc(CAST(sampledate AS DATE), 'month')",
        ),
        Rule(table, "water_year", special_function="water_year_of(sampledate)"),
        Rule(
            table,
            "reported",
            special_function="CASE WHEN resqualcode = 'ND' THEN mdl / 2 ELSE resultvalue END",
        ),
        Rule(table, "replicate_pair", special_function="labreplicate * 0.5"),
        Rule(
            table,
            "provenance",
            export,
            export,
            "agency",
            special_function="lower(agency)",
            special_value="lab's own",
        ),
        Rule(table, "note", special_value=""),
        Rule(table, "qacode", export, export, "qacode", default_value="None"),
    ]
    return constraints.filter_convertible_rows(
        translate(load(spark, data_dir, export), TableMapping.of(rules, spec, export))
    )


def lookup_joined_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lab result to its station and that station's successor, using two aliases of one lookup table."""
    table = "results_with_successor"
    export = "chemistry_export"
    results, stations = load_all(spark, data_dir, [export, "lu_station"])
    spec = TableSpec.from_schema(
        table,
        "stationcode string, sampleid bigint, analyte string, labreplicate int, watershed string, "
        "replacedby string, successor_name string, successor_watershed string",
    )
    rules = [
        *(Rule(table, name, export, export, name) for name in CHEMISTRY_KEY),
        Rule(
            table,
            "watershed",
            export,
            "station",
            "watershed",
            "stationcode",
            "stationcode",
        ),
        Rule(
            table,
            "replacedby",
            export,
            "station",
            "replacedby",
            "stationcode",
            "stationcode",
        ),
        Rule(
            table,
            "successor_name",
            "station",
            "successor",
            "stationname",
            "replacedby",
            "stationcode",
        ),
        Rule(
            table,
            "successor_watershed",
            "station",
            "successor",
            "watershed",
            "replacedby",
            "stationcode",
        ),
    ]
    lookups = {"station": stations, "successor": stations}
    return constraints.filter_convertible_rows(
        translate(results, TableMapping.of(rules, spec, export), lookups)
    )


def filter_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lab results matching each condition set. Conditions may reference analyte lookup columns."""
    results, analytes = load_all(spark, data_dir, ["chemistry_export", "lu_analyte"])
    condition_sets = {
        "equals": {"resqualcode": "ND", "labreplicate": 2},
        "lists": {"unitname": ["ng/L", "ng/g"], "labreplicate": [1, 3]},
        "lookup": {"lu_analyte.stdunit": "mg/kg", "qacode": ["HT,BL", "didn't run"]},
        "missing": {"qacode": None, "resqualcode": "DNQ"},
        "empty_list": {"analyte": []},
        "all": {},
    }
    joined = results.join(analytes.alias("lu_analyte"), ["analyte", "unitname"], "left")
    return route_rows(joined, condition_sets, "condition_set").select(
        "condition_set", *CHEMISTRY_KEY
    )


def route_to_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write benthic rows to three overlapping tables by collection method, then read back their union."""
    warehouse = Warehouse.sandbox(spark)
    benthic, methods = load_all(
        spark, data_dir, ["benthic_export", "lu_collectionmethod"]
    )
    targets = {
        "taxonomy": {"collectionmethodname": water.INVERTEBRATE_METHODS},
        "algae": {"collectionmethodname": water.ALGAE_METHODS},
        "reachwide": {"collectionmethodname": ["BMI_RWB", "Algae_RWB"]},
    }
    output_columns = "stationcode sampleid methodcode collectionmethodname replicate finalid lifestagecode counts".split()
    write_routed_tables(
        warehouse,
        water.filter_since_cutoff(benthic)
        .join(methods, "methodcode")
        .select(*output_columns),
        targets,
    )
    return concat_tables(
        warehouse.read(name).select(lit(name).alias("target"), "*") for name in targets
    )


def align_to_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align habitat rows to the destination schema by column name, without using the crosswalk."""
    return align_to_spec(
        Warehouse.sandbox(spark), *_load_habitat_and_spec(spark, data_dir)
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all of the habitat export's destination constraint violations to a table and return it."""
    warehouse = Warehouse.sandbox(spark)
    table = "habitat_violations"
    warehouse.replace(
        table,
        constraints.find_constraint_violations(
            *_load_habitat_and_spec(spark, data_dir)
        ),
    )
    return warehouse.read(table)


def _load_habitat_and_spec(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TableSpec]:
    habitat_df, catalog_df = load_all(
        spark, data_dir, ["habitat_export", CATALOG_TABLE]
    )
    return blank_to_null(habitat_df), Catalog(catalog_df)[water.HABITAT.table]


def _load_translation_inputs(warehouse: Warehouse, export: str, target: Target) -> list:
    """Load the rules, the target table spec and the staged export concurrently."""
    return run_concurrently(
        warehouse.spark,
        lambda: read_rules(warehouse.read(CROSSWALK_TABLE)),
        lambda: Catalog(warehouse.read(CATALOG_TABLE))[target.table],
        lambda: water.staged(warehouse.read(export)),
    )


def _create_translated_view(
    spark: SparkSession, data_dir: str, export: str, target: Target
) -> str:
    """Run the translation and return the name of a view of all feed-writable columns (empty for unusable rules)."""
    warehouse = Warehouse.sandbox(spark, data_dir)
    view_name = f"{target.table}_translated"
    rules, spec, staged = _load_translation_inputs(warehouse, export, target)
    try:
        mapping = TableMapping.of(rules, spec, export)
        store_translation(
            warehouse,
            view_name,
            staged,
            mapping,
            load_lookups(warehouse, mapping),
            target.conditions,
        )
        df = warehouse.read(view_name)
    except UnusableRules as error:
        log.error("%s", error)
        df = create_local_df(spark, [], spec.schema)
    output_columns = (
        (
            column.name
            if column.name in df.columns
            else typed_null(column.data_type).alias(column.name)
        )
        for column in spec.columns
        if column.name not in CURATED_COLUMNS
    )
    publish_views(df.select(*output_columns), view_name, spec)
    return view_name
