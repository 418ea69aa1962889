"""Export tables to external systems and read them back to verify a lossless round trip."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedweir.catalog import CATALOG_TABLE, Catalog
from feedweir.plans.bulk import export_csv, read_exported_csv
from feedweir.queries import water
from feedweir.queries.water import load, load_all
from feedweir.session import is_local
from feedweir.sources.database import Database
from feedweir.storage.warehouse import Warehouse

DATABASE_SETTING = "spark.feedweir.database.url"


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the benthic export as headerless CSV for bulk loading, then read it back."""
    warehouse = Warehouse.sandbox(spark)
    name = "benthic_csv"
    export_csv(
        warehouse,
        name,
        load(spark, data_dir, "benthic_export").drop(*water.LOCATION_COLUMNS),
    )
    return read_exported_csv(warehouse, name)


def database_table_round_trip(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Write the taxonomy table to the database at ``url`` using its declared types, then read it back."""
    database = connect(spark, url)
    table = water.TAXONOMY.table
    taxonomy_df, catalog_df = load_all(spark, data_dir, [table, CATALOG_TABLE])
    database.replace(Catalog(catalog_df)[table], taxonomy_df)
    return database.read(table)


def connect(spark: SparkSession, url: str | None = None) -> Database:
    """Return the database at ``url``, falling back to the session's ``spark.feedweir.database.url``.

    If neither is set, a local session uses a new in-memory Derby database. Other processes cannot
    access it, so a URL is required on a cluster.
    """
    url = url or spark.conf.get(DATABASE_SETTING, None)
    if url is None and not is_local(spark):
        raise RuntimeError(
            f"set {DATABASE_SETTING} to a database that all executors can reach"
        )
    return Database(
        spark, url or f"jdbc:derby:memory:feedweir_{uuid.uuid4().hex};create=true"
    )
