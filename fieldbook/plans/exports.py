"""Looking into delimited exports whose schema is not known yet."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.sources import files


def load_modes(spark: SparkSession, path: str, sep: str = ",") -> dict[str, DataFrame]:
    """A delimited export loaded in three ways.

    ``inferred`` finds the types from the values, ``text`` keeps every column as text, and ``clean`` has the
    inferred types but leaves malformed records out.  The other two keep such records and ignore surplus fields.
    """
    inferred = files.csv_inferred(spark, path, sep, **files.MULTILINE_TEXT)
    return {
        "inferred": inferred,
        "text": files.csv_untyped(spark, path, sep, **files.MULTILINE_TEXT),
        "clean": files.csv_drop_malformed(spark, path, inferred.schema, sep, **files.MULTILINE_TEXT),
    }


def load_report(spark: SparkSession, exports: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Column types and record counts of each export, given its path and separator, in each of the three modes.

    One row for each export, mode and column.  Comparing the counts shows how many records are malformed.
    """
    parts = []
    for name, (path, sep) in exports.items():
        for mode, loaded in load_modes(spark, path, sep).items():
            columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type")) for c, t in loaded.dtypes])
            counted = loaded.agg(F.count(F.lit(1)).alias("row_count")).select(F.inline(columns), "row_count")
            parts.append(counted.select(F.lit(name).alias("export"), F.lit(mode).alias("mode"), "column_name", "data_type", "row_count"))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
