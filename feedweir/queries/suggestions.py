"""Suggestions learnt from existing curated mappings."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    isnotnull,
    lit,
    when,
    year,
)

from feedweir.catalog import CATALOG_TABLE, ID_COLUMN, Catalog
from feedweir.crosswalk import CROSSWALK_TABLE
from feedweir.functions.conditions import matches
from feedweir.operators.joins import join_aggregate, hint_shuffle_join
from feedweir.operators.union import concat_tables
from feedweir.queries import water
from feedweir.queries.water import DESTINATIONS, EXPORTS, load_all
from feedweir.reports.rules import filter_active_rules, resolve_rules
from feedweir.session import run_concurrently
from feedweir.storage.parquet import materialize, write_observed
from feedweir.storage.warehouse import Warehouse
from feedweir.suggestions.labels import predict_labels
from feedweir.suggestions.rules import suggest_rules, compute_value_shares

log = logging.getLogger(__name__)

FIRST_TEST_YEAR = 2018

# Relative weight of feed-owned destination rows, which are stronger evidence of the feed's rules than other rows.
OWNED_ROW_WEIGHT = 50


def predict_collection_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the collection method of each benthic sample so that unmapped samples can be routed.

    The model is trained on mapped samples from before 2018. Its accuracy on the later samples is logged,
    stored with the table, and added to the column metadata of ``predicted_method``.
    """
    benthic, methods = load_all(
        spark, data_dir, ["benthic_export", "lu_collectionmethod"]
    )
    rows = benthic.filter(isnotnull("sampleid")).withColumnRenamed(
        "sampleid", "example"
    )
    samples, taxon_features = run_concurrently(
        spark,
        lambda: materialize(_build_samples(rows, methods)),
        lambda: materialize(_build_taxon_features(rows)),
    )
    sender_features = samples.select(
        "example", col("sender").alias("feature"), lit(1.0).alias("weight")
    )
    labels = samples.filter(col("role") == "train").select(
        "example", col("known_method").alias("label")
    )
    predictions = (
        hint_shuffle_join(samples)
        .join(
            predict_labels(labels, concat_tables([sender_features, taxon_features])),
            "example",
        )
        .select(
            col("example").alias("sampleid"),
            "known_method",
            "role",
            col("predicted").alias("predicted_method"),
            "confidence",
        )
    )
    is_correct = when(
        col("role") == "test",
        (col("predicted_method") == col("known_method")).cast("int"),
    )
    warehouse = Warehouse.sandbox(spark)
    table = "predicted_methods"
    folder = warehouse.new_folder(table)
    metrics = write_observed(
        predictions, folder, {"tested": count(is_correct), "accuracy": avg(is_correct)}
    )
    warehouse.publish(table, [folder], predictions.schema, metrics)
    log.info(
        "collection method accuracy on %(tested)d test samples: %(accuracy)s", metrics
    )
    return warehouse.read(table).withMetadata("predicted_method", metrics)


def suggest_crosswalk_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a rule for each destination column, ignoring that destination's existing rules.

    All source and destination rows are profiled, with feed-owned destination rows weighted highest.
    ``matches_current`` flags suggestions with the same constant or source column as the current rule.
    """
    names = [*EXPORTS, *DESTINATIONS, CROSSWALK_TABLE, CATALOG_TABLE]
    tables = dict(zip(names, load_all(spark, data_dir, names), strict=True))
    profile_inputs = {
        **{name: tables[name].drop(*water.LOCATION_COLUMNS) for name in EXPORTS},
        **{name: tables[name].drop(ID_COLUMN) for name in DESTINATIONS},
    }
    owner_weight = when(matches(water.FEED_OWNED), OWNED_ROW_WEIGHT).otherwise(1)
    catalog, active_rules, *shares = run_concurrently(
        spark,
        lambda: Catalog(tables[CATALOG_TABLE]),
        lambda: materialize(
            filter_active_rules(
                resolve_rules(tables[CROSSWALK_TABLE], tables[CATALOG_TABLE])
            )
        ),
        *(
            partial(
                _materialize_value_shares,
                df,
                owner_weight if name in DESTINATIONS else 1,
            )
            for name, df in profile_inputs.items()
        ),
    )
    shares_by_table = dict(zip(profile_inputs, shares, strict=True))
    empty_shares = shares[0].limit(0)
    suggestions = concat_tables(
        suggest_rules(
            export,
            profile_inputs[export].columns,
            shares_by_table[export],
            catalog[target.table],
            shares_by_table.get(target.table, empty_shares),
            active_rules,
        )
        for export, target in water.ROUTES
    )
    source = coalesce(col("special_value"), concat_ws(".", "src_table", "src_column"))
    current_sources = active_rules.groupBy("dest_table", "dest_column").agg(
        collect_set(source).alias("_sources")
    )
    joined = suggestions.join(current_sources, ["dest_table", "dest_column"], "left")
    return joined.withColumn(
        "matches_current", array_contains("_sources", source)
    ).drop("_sources")


def _materialize_value_shares(rows: DataFrame, weight: Column | int) -> DataFrame:
    return materialize(
        compute_value_shares(rows, rows.agg(F.sum(lit(weight))).first()[0] or 0, weight)
    )


def _build_samples(rows: DataFrame, methods: DataFrame) -> DataFrame:
    """Return one row per sample with its method (if unique), dataset split and agency/sample-type feature."""
    min_method = F.min("collectionmethodname")
    max_method = F.max("collectionmethodname")
    known_method = when(min_method == max_method, min_method)
    in_test_period = year(F.max("sampledate")) >= FIRST_TEST_YEAR
    sender = concat_ws(
        " ", lit("sender"), F.max("has_biovolume").cast("string"), F.min("agency")
    )
    return (
        rows.groupBy("example", "methodcode", "agency")
        .agg(
            F.max("sampledate").alias("sampledate"),
            F.max(isnotnull("biovolume")).alias("has_biovolume"),
        )
        .join(methods, "methodcode", "left")
        .groupBy("example")
        .agg(
            known_method.alias("known_method"),
            when(known_method.isNull(), "unmapped")
            .when(in_test_period, "test")
            .otherwise("train")
            .alias("role"),
            sender.alias("sender"),
        )
    )


def _build_taxon_features(rows: DataFrame) -> DataFrame:
    """Build taxon features. Taxa are correlated, so a sample's taxon weights sum to its sender feature's weight."""
    taxa = (
        rows.select("example", concat(lit("taxon "), "finalid").alias("feature"))
        .dropna()
        .distinct()
    )
    weights = taxa.groupBy("example").agg((1 / count("feature")).alias("weight"))
    return join_aggregate(taxa, weights, ["example"], "left")
