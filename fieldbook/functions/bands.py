"""Labelling values by the first matching band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Departure delay bands in minutes, checked in this order; anything else
# (negative or NULL) is "Early".
DELAY_BANDS = (
    ("Very Long Delays", 361, None),
    ("Long Delays", 120, 360),
    ("Short Delays", 60, 119),
    ("Tolerable Delays", 1, 59),
    ("No Delays", 0, 0),
)
DELAY_BAND_DEFAULT = "Early"


def band(col: Column, bands=DELAY_BANDS, default: str = DELAY_BAND_DEFAULT) -> Column:
    """The label of the first band (label, low, high) whose inclusive range holds ``col``.

    ``high`` None means no upper limit.  NULL falls through to ``default``.
    """
    expr = None
    for label, low, high in bands:
        cond = col >= low if high is None else col.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def band_sql(name: str, bands=DELAY_BANDS, default: str = DELAY_BAND_DEFAULT) -> str:
    """:func:`band` as SQL text over the column ``name``."""
    cases = [f"WHEN {name} >= {low}{'' if high is None else f' AND {name} <= {high}'} THEN '{label}'" for label, low, high in bands]
    return f"CASE {' '.join(cases)} ELSE '{default}' END"
