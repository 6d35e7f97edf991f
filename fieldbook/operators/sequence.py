"""Comparing each row with the one before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def successive(rows: DataFrame, key: str, order: list[str], stretch: Column, *, last: str, next: str) -> DataFrame:
    """Every pair of successive rows of a key: ``last`` of the earlier and ``next`` of the later row.

    ``stretch`` divides a key's rows into stretches that follow each other in ``order``, such as days for
    a time.  Rows are ordered within a stretch only, so a key with very many rows is spread
    over many tasks.  Where one stretch follows another, the ends of both are compared, which takes one row a stretch.
    """
    place, keyed = F.struct(*order), rows.withColumn("_stretch", stretch)
    within = Window.partitionBy(key, "_stretch").orderBy(*order)
    inner = keyed.select(F.lag(F.struct(F.col(last).alias("last"))).over(within).alias("before"), F.col(next).alias("next"))
    ends = keyed.groupBy(key, "_stretch").agg(F.min_by(next, place).alias("next"), F.max_by(last, place).alias("end"))
    across = ends.select(F.lag(F.struct(F.col("end").alias("last"))).over(Window.partitionBy(key).orderBy("_stretch")).alias("before"), "next")
    return inner.unionByName(across).where(F.col("before").isNotNull()).select("before.last", "next")
