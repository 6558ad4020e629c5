"""Spark catalog views that let any SQL session query the published tables by name.

The catalog is shared by all sessions in an application, and across applications with a metastore.
Each view points to the immutable directories of one version, so readers never need to refresh.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tillhouse.schemas import TABLES, Table
from tillhouse.sources import files


def point_views(
    spark: SparkSession,
    database: str,
    location: str,
    paths_by_table: Mapping[str, Sequence[str]],
) -> None:
    """Create or replace a view over each table's paths, creating ``database`` if needed."""
    if not spark.catalog.databaseExists(database):
        escaped_location = (
            _qualify_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
        )
        spark.sql(
            f"CREATE DATABASE {_quote_identifier(database)} LOCATION '{escaped_location}'"
        )
    for name, paths in paths_by_table.items():
        selects = [_build_select_sql(spark, TABLES[name], path) for path in paths]
        query = (
            " UNION ALL ".join(selects)
            or f"SELECT {_build_select_list(TABLES[name], {})} LIMIT 0"
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{name} AS {query}"
        )


def _build_select_sql(spark: SparkSession, table: Table, path: str) -> str:
    stored_columns = {
        column: _quote_identifier(column) for column in spark.read.parquet(path).columns
    }
    source = f"parquet.{_quote_identifier(_qualify_path(spark, path))}"
    return f"SELECT {_build_select_list(table, {**table.derived, **stored_columns})} FROM {source}"


def _build_select_list(table: Table, expressions: Mapping[str, str]) -> str:
    return ", ".join(
        f"CAST({expressions.get(column, 'NULL')} AS {data_type}) AS {_quote_identifier(column)}"
        for column, data_type in table.columns.items()
    )


def _qualify_path(spark: SparkSession, path: str) -> str:
    return files.resolve_path(spark, path)[1].toString()


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))
