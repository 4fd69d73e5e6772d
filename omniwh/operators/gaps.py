"""Fill a daily series with zero rows between its first and last day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_daily_gaps(df: DataFrame, date_col: str, keys: Sequence[str], value: str) -> DataFrame:
    """Every day from the earliest to the latest ``date_col`` times every key present.

    The key set is small (channels); the day spine is generated from one row of
    bounds, so no Cartesian product of two large inputs is formed: the spine is
    exploded per distinct key row.
    """
    bounds = df.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    key_rows = df.select(*keys).distinct()
    spine = (key_rows.join(F.broadcast(bounds), how="inner")
                     .where(F.col("_lo").isNotNull())
                     .select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(date_col)))
    zero = F.lit(0).cast(df.schema[value].dataType)
    return (spine.join(df, [date_col, *keys], "left")
                 .select(date_col, *keys, F.coalesce(F.col(value), zero).alias(value)))
