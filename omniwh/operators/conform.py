"""Select wanted columns from tables whose column names vary between systems."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_present(df: DataFrame, candidates: Sequence[str]) -> str | None:
    """The first candidate column name that ``df`` has (exact, then case-insensitive)."""
    for name in candidates:
        if name in df.columns:
            return name
    lowered = {c.lower(): c for c in df.columns}
    for name in candidates:
        if name.lower() in lowered:
            return lowered[name.lower()]
    return None


def conform_columns(df: DataFrame,
                    spec: Mapping[str, tuple[Sequence[str], object, str]]) -> DataFrame:
    """One output column per entry of ``spec``: name -> (candidates, default, type).

    Each output takes the first candidate column present, cast to the type,
    else the default as a literal of that type. The decision is made from the
    schema, so the plan is a plain projection.
    """
    out: list[Column] = []
    for name, (candidates, default, kind) in spec.items():
        found = first_present(df, candidates)
        col = F.col(found).cast(kind) if found else F.lit(default).cast(kind)
        out.append(col.alias(name))
    return df.select(*out)
