"""Register sets of Parquet files as views that any session sharing the Spark catalog can query.

Each view wraps an external table over the current files. Replacing a view takes a single statement, and since each
table is new, no session can have cached a stale file listing for it. Dropping an external table keeps its files.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from feedweir.functions.columns import quote_identifier
from feedweir.storage.locations import escape_glob

# The Hive metastore limits a location to 4,000 characters after percent-encoding. Longer lists span multiple tables.
_MAX_PATTERN_LENGTH = 3000


class Namespace:
    """A database in the Spark catalog, created at ``folder`` if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        self._spark, self.name = spark, name
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {_sql_string_literal(folder)}"
        )

    def show_files(self, view: str, paths: Sequence[str], schema: StructType) -> None:
        """Create or replace ``view`` over exactly the given fully qualified file and folder paths."""
        prefix = f"_{view}_files_".lower()
        schema_ddl = schema.toNullable().toDDL()
        existing_tables = self._spark.sql(
            f"SHOW TABLES IN {quote_identifier(self.name)} LIKE '{prefix}*'"
        ).collect()
        stale_tables = [
            row.tableName
            for row in existing_tables
            if re.fullmatch(f"{prefix}[0-9a-f]{{32}}", row.tableName)
        ]
        tables = {
            quote_identifier(self.name, prefix + uuid.uuid4().hex): pattern
            for pattern in _build_glob_patterns(paths)
        }
        for table, pattern in tables.items():
            options = f"path {_sql_string_literal(pattern)}, recursiveFileLookup 'true'"
            self._spark.sql(
                f"CREATE TABLE {table} ({schema_ddl}) USING parquet OPTIONS ({options})"
            )
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
            for field in schema
        )
        self._define(
            view,
            " UNION ALL ".join(f"TABLE {table}" for table in tables)
            or f"SELECT {null_columns} WHERE false",
        )
        for table in stale_tables:
            self._spark.sql(
                f"DROP TABLE IF EXISTS {quote_identifier(self.name, table)}"
            )

    def show_repeats(self, view: str, source_view: str, key: Sequence[str]) -> None:
        """Create or replace ``view`` with the duplicate-key rows of ``source_view`` and each key's ``count``.

        Counts are joined back with a null-safe sort-merge join, so adaptive query execution can split skewed keys.
        """
        qualified_source = quote_identifier(self.name, source_view)
        key_columns = ", ".join(map(quote_identifier, key))
        join_condition = " AND ".join(
            f"r.{name} <=> c.{name}" for name in map(quote_identifier, key)
        )
        counts_query = f"SELECT {key_columns}, count(*) AS count FROM {qualified_source} GROUP BY {key_columns} HAVING count(*) > 1"
        self._define(
            view,
            f"SELECT /*+ MERGE(c) */ r.*, c.count FROM {qualified_source} r JOIN ({counts_query}) c ON {join_condition}",
        )

    def _define(self, view: str, query: str) -> None:
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(self.name, view)} AS {query}"
        )


def _build_glob_patterns(paths: Sequence[str]) -> Iterator[str]:
    """Build glob patterns that together match exactly ``paths``."""
    groups_by_root = defaultdict(lambda: [[]])
    for path in paths:
        root, relative_path = re.fullmatch(
            r"(\w+:(?://[^/]*)?/)(.*)", path, re.DOTALL
        ).groups()
        groups, relative_path = groups_by_root[root], escape_glob(
            relative_path
        ).replace(",", r"\,")
        if (
            groups[-1]
            and len(",".join([*groups[-1], relative_path])) > _MAX_PATTERN_LENGTH
        ):
            groups.append([])
        # Hadoop strips one level of escaping during brace expansion.
        groups[-1].append(re.sub(r"\\(.)", r"\\\\\\\1", relative_path))
    return (
        f"{root}{{{','.join(group)}}}"
        for root, groups in groups_by_root.items()
        for group in groups
    )


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
