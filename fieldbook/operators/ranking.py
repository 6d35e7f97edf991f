"""Ranking, ordinal numbering and top-k operators.

Global rankings are computed on *aggregated* keys (distinct values or
distinct counts), never on fact rows, and even those are numbered range
partition by range partition, so no task has to order all keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.operators.materialize import materialize
from fieldbook.operators.stats import null_safe_condition


def ordinal_encode(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: the position 1..n of ``col``'s value among its distinct values, NULL first.

    Values are ordered by code point (Spark's binary string order).  The
    numbering runs over the distinct values only and is joined back to the
    rows NULL-safely; when ``df`` already has one row per value the join is
    skipped by calling :func:`number_distinct` directly.
    """
    numbered = number_distinct(df.select(col).distinct(), col, out).withColumnRenamed(col, "_ordinal_key")
    joined = df.join(numbered, df[col].eqNullSafe(numbered["_ordinal_key"]))
    return joined.drop("_ordinal_key")


def number_distinct(distinct_df: DataFrame, col: str, out: str, descending: bool = False) -> DataFrame:
    """Add ``out`` = position 1..n of ``col`` in a table with one row per value.

    Ascending order puts NULL first; descending order puts it last.  The
    table is range-partitioned on the value, numbered inside each partition,
    and shifted by the number of rows in earlier partitions (a table with one
    row per partition, broadcast), so no single task orders all values.
    """
    order = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_first()
    ranged = materialize(distinct_df.repartitionByRange(order).withColumn("_p", F.spark_partition_id()),
                         "rank_ranges")
    sizes = ranged.groupBy("_p").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_p", (F.sum("_size").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, 0))
               - F.col("_size")).alias("_offset"))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_p").orderBy(order)))
    numbered = local.join(F.broadcast(offsets), "_p")
    return numbered.select(*distinct_df.columns, (F.col("_offset") + F.col("_local")).cast("int").alias(out))


def dense_rank_desc(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: 1 plus the number of distinct ``value``s larger than this row's.

    Ranks are numbered on the distinct values (for counts of disjoint groups
    at most about sqrt(2 x rows) of them) and joined back on the value.
    """
    ranks = number_distinct(df.select(value).distinct(), value, out, descending=True)
    ranks = ranks.withColumnRenamed(value, "_rank_value")
    return df.join(ranks, df[value].eqNullSafe(ranks["_rank_value"])).drop("_rank_value")


def top_with_ties(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` equals the largest ``value`` (all ties kept).

    The maximum is a one-row aggregate joined back on equality, so the plan is
    a broadcast equi-join of a single row rather than a global window.
    """
    top = df.agg(F.max(value).alias("_max"))
    return df.join(F.broadcast(top), df[value] == top["_max"]).drop("_max")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``.

    Planned as ``TakeOrderedAndProject``: each partition keeps its own k best
    rows and only those reach the final merge.
    """
    return df.orderBy(*order).limit(k)
