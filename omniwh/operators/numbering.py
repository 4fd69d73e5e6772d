"""Consecutive numbering in a global order, spread over the cluster.

A ``row_number`` window without ``partitionBy`` pulls every row into one task.
Here rows are range-partitioned and sorted, the result is checkpointed to the
shared checkpoint folder so that its partitioning is fixed (a recomputation
after an executor loss reads the same files), and each row's number is its
partition's offset plus its position inside the partition. Only one count per
partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omniwh.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str,
                first: int | Column = 1) -> DataFrame:
    """Add ``name`` = first, first + 1, ... following ``order``.

    ``order`` should be unique per row for the numbering to be repeatable.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = df.orderBy(*order_cols).checkpoint(eager=True)
    placed = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"))
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a window over it is tiny even without partitionBy.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    first_col = first if isinstance(first, Column) else F.lit(first)
    position = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (placed.join(F.broadcast(offsets), "_part")
                  .withColumn(name, (first_col + F.col("_offset") + position).cast("long"))
                  .drop("_part", "_mid", "_offset"))


def highest_series_number(ids: DataFrame, column: str, prefix: str) -> int:
    """Highest number among ids shaped exactly ``prefix`` + digits, 0 if none.

    Ids of any other shape (``WALKIN``, ``P-12a``) are ignored.
    """
    pattern = "^" + _regex_escape(prefix) + r"([0-9]+)$"
    digits = F.regexp_extract(F.col(column), pattern, 1)
    value = (ids.where(F.col(column).rlike(pattern))
                .agg(F.max(digits.try_cast("decimal(38,0)")).alias("m"))
                .first()["m"])
    return int(value) if value is not None else 0


def series_id(prefix: str, width: int, number: Column) -> Column:
    """``prefix`` followed by the number zero-padded to at least ``width`` digits.

    ``format_string`` never truncates a wider number, unlike ``lpad``.
    """
    return F.format_string(f"{prefix}%0{width}d", number.cast("long"))


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
