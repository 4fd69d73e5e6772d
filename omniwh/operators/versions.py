"""Pick one version per key without a window.

A grouped ``max`` over a struct led by the version order runs as a partial
aggregate before the shuffle, so a key with a huge number of versions is
combined map-side instead of being sorted in one task, as a ``row_number``
window would do. Versions that tie on the order are decided by the remaining
fields in column order (a non-null value beats null), so the pick is
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def version_order(*cols: str | Column) -> Column:
    """An ordering key where a null ranks below every value, field by field."""
    parts = []
    for c in _cols(cols):
        parts += [c.isNotNull(), c]
    return F.struct(*parts)


def pick_version(df: DataFrame, keys: Sequence[str], order: Column,
                 latest: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order``.

    ``order`` must never be null (build it with :func:`version_order`).
    """
    keep = [c for c in (columns or df.columns) if c not in keys]
    ranked = F.struct(order.alias("_o"), F.struct(*[F.col(c) for c in keep]).alias("_p"))
    pick = F.max if latest else F.min
    return (df.groupBy(*keys)
              .agg(pick(ranked).alias("_v"))
              .select(*keys, *[F.col("_v._p")[c].alias(c) for c in keep]))


def latest(df: DataFrame, keys: Sequence[str], *order_cols: str | Column,
           columns: Sequence[str] | None = None) -> DataFrame:
    """Current version per key: greatest order columns, nulls lowest."""
    return pick_version(df, keys, version_order(*order_cols), True, columns)


def earliest(df: DataFrame, keys: Sequence[str], *order_cols: str | Column,
             columns: Sequence[str] | None = None) -> DataFrame:
    """First version per key: least order columns, nulls last."""
    parts = []
    for c in _cols(order_cols):
        parts += [c.isNull(), c]
    return pick_version(df, keys, F.struct(*parts), False, columns)


def latest_merged(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """Current version per key; where versions tie, each column takes its greatest non-null value."""
    merged = df.groupBy(*keys, *order).agg(*[F.max(c).alias(c) for c in columns])
    return latest(merged, keys, *order, columns=columns)
