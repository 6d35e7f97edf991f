"""Counts of sweets seen per state and colour.

Raw input: ``candy_counts`` (State, Color, Count).  Text is compared exactly,
so ``Red``, ``red`` and ``Red `` are three colours; a NULL state is a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.sources.tables import read_table

DEFAULT_STATE = "CA"


def raw_candy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "candy_counts")


def totals(df: DataFrame) -> DataFrame:
    """Sum of ``Count`` per state and colour (NULL counts skipped), largest first."""
    return (df.groupBy("State", "Color").agg(F.sum("Count").alias("total"))
            .orderBy(F.col("total").desc_nulls_last(), F.col("State").asc_nulls_first(), F.col("Color").asc()))


def candy_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sweets per state and colour, largest first."""
    return totals(raw_candy(spark, tables_dir))


def candy_state_totals(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Total sweets per colour for one state, largest first (the filter reaches the scan)."""
    return totals(raw_candy(spark, tables_dir).where(F.col("State") == state))


def candy_color_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each colour's share of all sweets counted in its state.

    State totals come from the grouped (state, colour) rows with a window
    partitioned by state, so no fact row is re-read or joined.  The share is
    NULL where a state's counts add up to zero.
    """
    rows = raw_candy(spark, tables_dir).where(F.col("State").isNotNull() & F.col("Count").isNotNull())
    grouped = rows.groupBy("State", "Color").agg(F.sum("Count").alias("total"))
    state_total = F.sum("total").over(Window.partitionBy("State"))
    return grouped.select("State", "Color", "total", F.try_divide("total", state_total).alias("share"))


def candy_state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and colour: rows, non-NULL counts, smallest, largest and mean count."""
    return raw_candy(spark, tables_dir).groupBy("State", "Color").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("Count").alias("counts"),
        F.min("Count").alias("min_count"),
        F.max("Count").alias("max_count"),
        F.avg("Count").alias("mean_count"),
    )


TOTALS_SQL = """
SELECT State, Color, sum(Count) AS total FROM candy_counts GROUP BY 1, 2
ORDER BY total DESC NULLS LAST, State ASC NULLS FIRST, Color ASC
"""

STATE_TOTALS_SQL = """
SELECT State, Color, sum(Count) AS total FROM candy_counts WHERE State = 'CA' GROUP BY 1, 2
ORDER BY total DESC NULLS LAST, State ASC NULLS FIRST, Color ASC
"""

COLOR_SHARE_SQL = """
WITH g AS (SELECT State, Color, sum(Count) AS total FROM candy_counts
           WHERE State IS NOT NULL AND Count IS NOT NULL GROUP BY 1, 2)
SELECT State, Color, total, total / sum(total) OVER (PARTITION BY State) AS share FROM g
"""

STATE_SUMMARY_SQL = """
SELECT State, Color, count(*) AS rows, count(Count) AS counts, min(Count) AS min_count,
       max(Count) AS max_count, avg(Count) AS mean_count
FROM candy_counts GROUP BY 1, 2
"""
