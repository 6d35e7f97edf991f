"""Catalog helpers: views, external and managed tables, listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def temp_view_sql(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def external_table(df: DataFrame, name: str, path: str, fmt: str = "parquet",
                   compression: str | None = None) -> None:
    """Save ``df`` as a catalog table whose files live at ``path``, replacing it."""
    writer = df.write.format(fmt).mode("overwrite").option("path", path)
    if compression:
        writer = writer.option("compression", compression)
    writer.saveAsTable(name)


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create database ``name`` if it does not exist (optionally at ``location``)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def create_table_as(spark: SparkSession, table: str, query_view: str) -> None:
    """Create a managed Parquet table from a view unless the table already exists.

    A second call keeps the first call's rows.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet AS SELECT * FROM {query_view}")


def managed_table(df: DataFrame, name: str) -> None:
    """Save ``df`` as a managed Parquet table, replacing an earlier one of that name."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def database_tables(spark: SparkSession, prefix: str = "") -> list[tuple[str, str]]:
    """(database, table) of every table in the databases whose names start with ``prefix``.

    Temporary views belong to no database and are left out.
    """
    databases = [d.name for d in spark.catalog.listDatabases() if d.name.startswith(prefix.lower())]
    return [(d, t.name) for d in databases for t in spark.catalog.listTables(d) if not t.isTemporary]


LISTING_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("column_name", StringType(), False),
    StructField("data_type", StringType(), False),
])


def catalog_listing(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of every table in ``database`` (temporary views excluded).

    Only catalog metadata passes through the driver, never table rows.
    """
    rows = []
    for table in spark.catalog.listTables(database):
        if table.isTemporary:
            continue
        for column in spark.catalog.listColumns(f"{database}.{table.name}"):
            rows.append((table.name, column.name, column.dataType))
    return spark.createDataFrame(rows, LISTING_SCHEMA)
