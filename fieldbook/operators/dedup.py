"""Removing repeated rows while keeping how often each arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_copies(df: DataFrame, columns: Sequence[str] | None = None, out: str = "copies") -> DataFrame:
    """One row per distinct combination of ``columns`` (NULL equal to NULL) with its count.

    A hash aggregate with map-side combine: a combination delivered many
    times is reduced inside each task before the shuffle, so even a very
    frequent row costs one shuffled record per task.
    """
    cols = list(columns) if columns is not None else df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(out))
