"""Text normalisation used for matching and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace; Spark's trim() only removes spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove all leading and trailing Unicode whitespace; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def blank(c: Column | str) -> Column:
    """True when the value is null or only whitespace."""
    col = _col(c)
    return col.isNull() | (ustrip(col) == "")


def fold(c: Column | str) -> Column:
    """Stripped and lower-cased text for case-insensitive comparison; blank gives null."""
    col = _col(c)
    return F.when(~blank(col), F.lower(ustrip(col)))
