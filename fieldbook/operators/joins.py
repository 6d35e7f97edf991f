"""Dimension joins.

:func:`lookup_join` joins a fact table to a dimension on one key and prefixes
the dimension's columns.  Spark chooses the join by the dimension's size in
bytes, at planning time or from real statistics at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                columns: Sequence[str], prefix: str) -> DataFrame:
    """Inner equi-join adding ``prefix + column`` for each dimension column.

    Unmatched or NULL fact keys drop the row; a dimension key listed twice
    multiplies it.  Only the key and the requested columns are read from the
    dimension.
    """
    renamed = dim.select(
        F.col(dim_key).alias(f"_{prefix}key"),
        *[F.col(c).alias(f"{prefix}{c.lower()}") for c in columns],
    ).where(F.col(f"_{prefix}key").isNotNull())
    out = fact.join(renamed, fact[fact_key] == renamed[f"_{prefix}key"], "inner")
    return out.drop(f"_{prefix}key")


def role_join(fact: DataFrame, dim: DataFrame, dim_key: str, roles: dict[str, str],
              columns: Sequence[str]) -> DataFrame:
    """Join ``dim`` once per role; ``roles`` maps a fact key column to a prefix."""
    out = fact
    for fact_key, prefix in roles.items():
        out = lookup_join(out, dim, fact_key, dim_key, columns, prefix)
    return out
