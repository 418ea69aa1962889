"""Queries for duplicate export keys, key spelling variants and changes between releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType

from feedweir.functions.conversion import parse_text
from feedweir.operators import duplicates
from feedweir.queries.water import CHEMISTRY_KEY, LOCATION_COLUMNS, load, load_all
from feedweir.reports.keys import classify_duplicates, find_spelling_variants
from feedweir.reports.releases import find_changed_keys


def distinct_on_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest submission of each benthic count, treating replicates such as ``1`` and ``01`` as equal."""
    key = ["stationcode", "sampleid", "fieldreplicate", "finalid", "lifestagecode"]
    replicate = parse_text(col("replicate"), IntegerType())
    benthic_df = load(spark, data_dir, "benthic_export").withColumn(
        "fieldreplicate", replicate
    )
    candidates_df = benthic_df.select(
        *key, "loaddate", "counts", "biovolume", "qacode", "replicate"
    )
    deduplicated_df = duplicates.deduplicate_by_key(
        candidates_df, key, latest=["loaddate"]
    )
    return deduplicated_df.select(
        *key, "replicate", "counts", "biovolume", "qacode", "loaddate"
    )


def duplicate_conflict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate lab results as harmless copies, corrections or conflicts."""
    export_df = load(spark, data_dir, "chemistry_export")
    return classify_duplicates(
        export_df, CHEMISTRY_KEY, ["resultvalue", "unitname", "qacode"], "loaddate"
    )


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chemistry keys differing only in case or surrounding spaces, which a merge would store as separate rows."""
    return find_spelling_variants(
        *load_all(spark, data_dir, ["chemistry_export", "unified_chemistry"]),
        CHEMISTRY_KEY,
    )


def release_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lab results that the publisher added, corrected or withdrew since the prior release."""
    release_dfs = load_all(
        spark, data_dir, ["chemistry_prior_release", "chemistry_export"]
    )
    old_df, new_df = (df.drop(*LOCATION_COLUMNS) for df in release_dfs)
    return find_changed_keys(
        old_df, new_df, CHEMISTRY_KEY, "loaddate", shown=["resultvalue", "loaddate"]
    )
