"""Cutting fixed-width text records into typed columns.

A layout is a tuple of :class:`Field` entries.  :func:`cut` turns one string
column into one ``select`` list of built-in expressions, so a whole record is
parsed inside a single whole-stage-codegen span with no Python per row.

Rules applied to every field:

* a field is NULL when the line is too short to reach its last position;
* numeric fields are parsed leniently (an optional leading sign is allowed,
  anything that is not a number gives NULL rather than an error);
* dates that do not exist (30 February) give NULL;
* characters after the last field are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """One fixed-width field: 1-based start, width and how to type it.

    ``kind`` is ``text`` (kept as written), ``int``, ``float`` (an integer
    stored as a single-precision float), ``scaled`` (an integer divided by
    ``divisor``, giving a double) or ``date`` (parsed with ``pattern``).
    """

    name: str
    start: int
    width: int
    kind: str = "int"
    divisor: int = 1
    pattern: str = "yyyyMMdd"

    @property
    def end(self) -> int:
        return self.start + self.width - 1


def field_expr(line: Column, field: Field) -> Column:
    """The typed value of ``field`` in ``line``, NULL when it cannot be read."""
    raw = F.substring(line, field.start, field.width)
    if field.kind == "text":
        value = raw
    elif field.kind == "date":
        value = F.try_to_date(raw, field.pattern)
    elif field.kind == "int":
        value = raw.try_cast("int")
    elif field.kind == "float":
        value = raw.try_cast("int").cast("float")
    elif field.kind == "scaled":
        value = raw.try_cast("int") / F.lit(field.divisor)
    else:
        raise ValueError(f"unknown field kind {field.kind!r}")
    return F.when(F.length(line) >= field.end, value)


def cut(line: Column, layout: tuple[Field, ...]) -> list[Column]:
    """One aliased expression per field of ``layout``, in layout order."""
    return [field_expr(line, f).alias(f.name) for f in layout]


def record_length(layout: tuple[Field, ...]) -> int:
    """The last position any field of the layout reads."""
    return max(f.end for f in layout)
