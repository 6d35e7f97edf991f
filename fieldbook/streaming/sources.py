"""Streaming readers for files landing in a folder.

Each reader watches ``landing`` (a folder or glob of folders) and picks up
new files only; the schema is declared, never inferred, so a stream starts
without scanning data.  ``max_files`` bounds the work of one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def text_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """One row per line of new text files, as column ``line``."""
    reader = spark.readStream.format("text")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(landing).withColumnRenamed("value", "line")


def parquet_stream(spark: SparkSession, landing: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Rows of new Parquet files under ``schema``."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(landing)
