"""Predefined jobs and reports for a water-monitoring programme.

Each query takes a SparkSession and a directory of ``<table>.parquet`` tables and returns a DataFrame.
Queries that write use a sandbox warehouse, so the input directory is never modified. A query module's
companion ``*_sql.py`` defines equivalent DuckDB SQL to verify the results independently.
"""
