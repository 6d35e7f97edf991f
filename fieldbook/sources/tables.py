"""Opening the raw input tables of a data folder.

A data folder holds one Parquet table per export, named ``<table>.parquet``.
Readers return lazy DataFrames; filters and column selections applied later
are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the data folder ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
