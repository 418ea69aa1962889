"""Tables, feeds and conventions of the water monitoring programme."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedweir.config import Feed, Target
from feedweir.functions.folders import FOLDER_COLUMN, meets_cutoff_year
from feedweir.operators.merge import MergePolicy
from feedweir.operators.union import concat_tables
from feedweir.plans.staging import build_staging_rows
from feedweir.session import run_concurrently
from feedweir.sources.exports import Export

CUTOFF_YEAR = 2000

EXPORTS = ("benthic_export", "chemistry_export", "habitat_export")
DESTINATIONS = ("unified_chemistry", "unified_taxonomy", "unified_algae")

# Metadata columns that identify a row's source folder and file in the publisher's archive.
LOCATION_COLUMNS = (FOLDER_COLUMN, "export_file")

CHEMISTRY_KEY = ("stationcode", "sampleid", "analyte", "labreplicate")
HABITAT_KEY = ("stationcode", "sampleid", "transect", "variablename")

# Collection methods that classify benthic rows as invertebrate counts or algae.
INVERTEBRATE_METHODS = (
    "BMI_RWB",
    "BMI_RWB_MCM",
    "BMI_TRC",
    "BMI_SNARL",
    "BMI_CSBP_Comp",
    "BMI_CSBP_Trans",
)
ALGAE_METHODS = ("Algae_EMAP", "Algae_RWB", "Algae_SWAMP", "Algae_COAST")

# The publisher's sentinel for a numeric value that was not measured.
MISSING_VALUE_SENTINEL = -88

FEED_ORIGIN = "FEED"
FEED_OWNED = {"record_origin": FEED_ORIGIN}
FEED_POLICY = MergePolicy(guard=FEED_OWNED, latest=("loaddate",))

TAXONOMY = Target(
    "unified_taxonomy",
    {"lu_collectionmethod.collectionmethodname": INVERTEBRATE_METHODS},
    FEED_POLICY,
)
ALGAE = Target(
    "unified_algae",
    {"lu_collectionmethod.collectionmethodname": ALGAE_METHODS},
    FEED_POLICY,
)
CHEMISTRY = Target("unified_chemistry", policy=FEED_POLICY)
HABITAT = Target("unified_phab", policy=FEED_POLICY)
TOXICITY = Target("unified_toxicity", policy=FEED_POLICY)

FEED_TARGETS = {
    "toxicity": [TOXICITY],
    "benthic": [TAXONOMY, ALGAE],
    "chemistry": [CHEMISTRY],
    "habitat": [HABITAT],
}

# All (export, target) pairs for the delivered exports.
ROUTES = [
    (export, target)
    for export in EXPORTS
    for target in FEED_TARGETS[export.removesuffix("_export")]
]


def feed(name: str, export: Export) -> Feed:
    """Build the configuration for the named feed, with ``export`` as its source."""
    return Feed(name, export, FEED_TARGETS[name], CUTOFF_YEAR)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_all(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> list[DataFrame]:
    """Load several tables from ``data_dir``, reading their schemas concurrently."""
    return run_concurrently(
        spark, *(partial(load, spark, data_dir, table) for table in tables)
    )


def report_per_table(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    report_fn: Callable[[DataFrame], DataFrame],
    label_column: str = "table_name",
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results, with the table name in ``label_column``."""
    named_dfs = zip(tables, load_all(spark, data_dir, tables), strict=True)
    return concat_tables(
        report_fn(df).select(lit(name).alias(label_column), "*")
        for name, df in named_dfs
    )


def get_data_columns(export: DataFrame, without: Iterable[str] = ()) -> list[str]:
    """Return the export's column names, excluding the location columns and those in ``without``."""
    return [
        name for name in export.columns if name not in (*LOCATION_COLUMNS, *without)
    ]


def filter_since_cutoff(export: DataFrame) -> DataFrame:
    """Return the raw rows from folders that meet the cutoff year."""
    return export.filter(meets_cutoff_year(col(FOLDER_COLUMN), CUTOFF_YEAR))


def staged(export: DataFrame) -> DataFrame:
    """Return the rows from folders that meet the cutoff year, with the staging transformations applied."""
    return build_staging_rows(export, CUTOFF_YEAR).drop(*LOCATION_COLUMNS)


def prepare_lab_results(chemistry_export: DataFrame) -> DataFrame:
    """Select the chemistry columns that map to the destination without a crosswalk and add ``record_origin``."""
    value_columns = ("sampledate", "resultvalue", "unitname", "qacode", "loaddate")
    return chemistry_export.select(
        *CHEMISTRY_KEY, *value_columns, lit(FEED_ORIGIN).alias("record_origin")
    )
