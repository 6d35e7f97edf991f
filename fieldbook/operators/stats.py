"""Statistics as DataFrame aggregations.

* ``mean``/``population stddev``/``count`` are Spark's built-in partial
  aggregates: one value per group crosses the shuffle.
* :func:`median_small_domain` uses Spark's exact ``median`` aggregate.  It
  keeps a map of distinct value counts per group, merged map-side, so memory
  follows the number of *distinct values* in a group, not its rows.  Use it for
  values on a bounded grid (temperatures in tenths, delays in whole minutes).
* :func:`grouped_exact_median` is exact for any value domain and never puts a
  whole group into one task: values are counted, range-partitioned on
  ``(group, value)`` so a hot group spans many partitions, and ranks are
  recovered from per-partition prefix sums.
* :func:`pearson` is Pearson's r from built-in co-moment aggregates, NULL (not
  an error) for fewer than two pairs or a constant side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.operators.materialize import materialize


def median_small_domain(col: Column | str) -> Column:
    """Exact median (mean of the two middle values for an even count)."""
    return F.median(col)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation of the pairs where both sides are non-NULL.

    NULL when fewer than two pairs exist or either side is constant.
    """
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x)
    ys = F.when(both, y)
    r = F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
    # Merged partial deviations of a constant side can differ from zero by rounding.
    varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return F.when(varies, r)


def null_safe_condition(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition equating ``cols`` of two frames with NULL equal to NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def grouped_exact_median(df: DataFrame, keys: Sequence[str], value: str,
                         median_name: str = "median", count_name: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group of ``keys`` (NULL keys form groups).

    Returns ``keys`` + ``median_name`` (+ ``count_name``, the number of
    non-NULL values, when given) for every group with at least one non-NULL
    value.  Work is spread over all partitions even when one group holds most
    rows: the plan is a map-side count per (group, value), a range partition on
    (group, value), prefix sums per partition and per group, and a final filter
    that keeps at most two rows per group.
    """
    keys = list(keys)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("_v").asc()]
    # Materialise the partition number with the rows, so every later use sees
    # the same assignment of contiguous (group, value) ranges to partitions.
    ranged = materialize(counts.repartitionByRange(*order).withColumn("_p", F.spark_partition_id()),
                         "median_ranges")
    per_part = ranged.groupBy(*keys, "_p").agg(F.sum("_c").alias("_pc"))
    by_group = Window.partitionBy(*keys)
    offsets = per_part.select(
        *keys,
        "_p",
        (F.sum("_pc").over(by_group.orderBy("_p").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_pc")).alias("_off"),
        F.sum("_pc").over(by_group).alias("_n"),
    )
    # The rows before a partition stand at its head as one row without a value, so running counts are ranks.
    in_part = Window.partitionBy(*keys, "_p").orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    heads = offsets.select(*keys, "_p", F.lit(None).cast(ranged.schema["_v"].dataType).alias("_v"), F.col("_off").alias("_c"), "_n")
    ranked = ranged.withColumn("_n", F.lit(None).cast("bigint")).unionByName(heads).select(
        *keys, "_v", "_c", F.sum("_c").over(in_part).alias("_end"), F.max("_n").over(in_part).alias("_n"))
    end, n = F.col("_end"), F.col("_n")
    start = end - F.col("_c")
    low = F.floor((n + 1) / 2)
    high = F.floor(n / 2) + 1
    hits = ranked.select(
        *keys,
        "_n",
        F.when((start < low) & (low <= end), F.col("_v")).alias("_lo"),
        F.when((start < high) & (high <= end), F.col("_v")).alias("_hi"),
    ).where(F.col("_lo").isNotNull() | F.col("_hi").isNotNull())
    out = hits.groupBy(*keys).agg(
        F.max("_n").alias("_n"),
        ((F.max("_lo").cast("double") + F.max("_hi").cast("double")) / 2).alias(median_name),
    )
    if count_name:
        return out.withColumnRenamed("_n", count_name)
    return out.drop("_n")
