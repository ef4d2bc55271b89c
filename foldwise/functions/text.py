"""Text cleaning shared by every reader."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of every text field: space, tab, carriage return, line feed.
BLANKS = " \t\r\n"
_EDGES = r"^[ \t\r\n]+|[ \t\r\n]+$"


def trimmed(col: Column | str) -> Column:
    """Remove surrounding blanks; keep case and inner text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGES, "")


def clean(col: Column | str) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    t = trimmed(col)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def number(col: Column | str) -> Column:
    """The finite decimal number that a text holds, else NULL (also for ``NaN``, ``inf`` and ``7.5f``)."""
    text = trimmed(F.col(col) if isinstance(col, str) else col)
    value = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)
