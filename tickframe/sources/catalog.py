"""Register lake tables as external tables in the Spark SQL catalog."""

import json

from pyspark.sql import SparkSession

from tickframe import filesystem
from tickframe.sources.lake import Lake, Table


def register_table(
    lake: Lake, table: Table, database: str, allow_replace: bool = False
) -> str:
    """Create the database and external table if missing, sync partitions and return the qualified table name.

    Raises ``ValueError`` if the table exists with a different location or partitioning, unless it is external and
    ``allow_replace`` is set. Data files are never modified.
    """
    spark = lake.spark
    table_name = f"{_quote_identifier(database)}.{_quote_identifier(table.name)}"
    location = filesystem.qualified(spark, lake.path(table))
    database_location = filesystem.qualified(
        spark, filesystem.join(lake.root, "databases", database)
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(database_location)}"
    )
    if spark.catalog.tableExists(table_name) and _get_table_definition(
        spark, table_name
    ) != (location, table.partition_by):
        if (
            not allow_replace
            or spark.catalog.getTable(table_name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{table_name} already exists and does not match the files in {location}."
            )
        spark.sql(f"DROP TABLE {table_name}")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({table.ddl}) "
        f"USING {table.format} {partition_clause} LOCATION {_quote_literal(location)}"
    )
    if table.partition_by:
        spark.sql(f"MSCK REPAIR TABLE {table_name} SYNC PARTITIONS")
    spark.catalog.refreshTable(table_name)
    return table_name


def _get_table_definition(
    spark: SparkSession, table_name: str
) -> tuple[str | None, tuple[str, ...]]:
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table_name} AS JSON").first()[0]
    )
    return metadata.get("location"), tuple(metadata.get("partition_columns", ()))


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
