"""Bounded samples of labelled rows, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1 << 30


def bounded_sample(rows: DataFrame, key: str, most: int, within: str | None = None) -> DataFrame:
    """About ``most`` rows of ``rows``, or of each value of ``within``: all if there are fewer.

    Rows are chosen by a hash of ``key``, so the choice is stable and doesn't
    depend on partitioning.  Only counts reach the driver: one for each value
    of ``within``, which must be a label with few values.
    """
    share = F.pmod(F.xxhash64(F.lit(17), F.col(key)), F.lit(SCALE))
    if within is None:
        return rows.where(share < F.lit(_limit(most, rows.count())))
    limits = {r[0]: _limit(most, r[1]) for r in rows.groupBy(within).count().collect()}
    chosen = F.lit(False)
    for value, limit in limits.items():
        chosen = F.when(F.col(within) == F.lit(value), share < F.lit(limit)).otherwise(chosen)
    return rows.where(chosen)


def _limit(most: int, count: int) -> int:
    return SCALE if count <= most else int(SCALE * most / count)
