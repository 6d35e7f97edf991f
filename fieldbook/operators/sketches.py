"""Approximate aggregates with stated error bounds.

* :func:`approx_distinct` uses a mergeable HyperLogLog sketch (log2 of the
  register count ``lg_k``; 14 gives a relative standard error near 0.8%).  For
  small sets the sketch keeps the exact hashes, so counts up to a few hundred
  are exact.  Sketches merge map-side, so a group of any size costs one sketch
  per task in the shuffle.
* :func:`approx_quantiles` uses Spark's Greenwald-Khanna summaries; with
  ``accuracy`` A the rank error is at most n / A.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LG_K = 14
DEFAULT_ACCURACY = 10_000


def approx_distinct(col: Column, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``col`` (int, bigint or string)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def distinct_key(*cols: Column) -> Column:
    """A bigint fingerprint of several columns where NULL counts as a value."""
    return F.xxhash64(*[F.struct(c.isNull(), c) for c in cols])


def approx_quantiles(col: Column, quantiles: Sequence[float], accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Array of approximate quantiles of ``col``; rank error at most n / ``accuracy``."""
    return F.percentile_approx(col, list(quantiles), accuracy)


def approx_median(col: Column, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """Approximate median of ``col``; rank error at most n / ``accuracy``."""
    return F.percentile_approx(col, 0.5, accuracy)
