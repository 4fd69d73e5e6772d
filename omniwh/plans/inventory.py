"""Daily stock: units sold, store movements, daily deltas and the stock table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omniwh.functions import as_date, day_range, utc_day
from omniwh.operators.upsert import replace_date_window
from omniwh.plans.dimensions import DEFAULT_STOCK_END
from omniwh.schemas import QTY


def _window_filter(day_col, start, end):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (day_col >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (day_col <= F.lit(as_date(end)))
    return cond


def first_order_day(fact_orders_df: DataFrame):
    """The earliest UTC order day, or None when there are no orders (one scalar)."""
    return fact_orders_df.agg(F.min(utc_day("order_ts")).alias("d")).first()["d"]


def stock_window(fact_orders_df: DataFrame, start=None, end=None):
    """Resolve the default stock window: first order day through 2025-12-31."""
    if start is None:
        start = first_order_day(fact_orders_df) or as_date(end or DEFAULT_STOCK_END)
    return as_date(start), as_date(end or DEFAULT_STOCK_END)


def daily_units_sold(fact_items: DataFrame, fact_orders_df: DataFrame,
                     start=None, end=None) -> DataFrame:
    """Units sold per master product and UTC order day, any status.

    Line quantities are summed map-side before the shuffle, so a best-selling
    product does not pile its lines into one task.
    """
    if "order_ts" in fact_items.columns:
        lines = fact_items.select("master_product_code", "qty", "order_ts")
    else:
        lines = fact_items.select("order_id", "master_product_code", "qty").join(
            fact_orders_df.select("order_id", "order_ts"), "order_id")
    if start is not None and end is not None:
        lines = lines.where(day_range("order_ts", start, end))
    day = utc_day("order_ts")
    return (lines.where(_window_filter(day, start, end))
            .groupBy("master_product_code", day.alias("day"))
            .agg(F.sum("qty").cast(QTY).alias("units_sold")))


def counted_movements(moves: DataFrame, bridge: DataFrame, start=None, end=None) -> DataFrame:
    """Store movements that change stock but are no sales, with their master product.

    Only the exact type 'Sale' is excluded ('sale' and ' Stock In' count); a null
    type is dropped; exact repeats count once.
    """
    listing = bridge.where(F.col("channel") == "pos").select("product_id", "master_product_code")
    counted = moves.where(F.col("movement_type").isNotNull() & (F.col("movement_type") != "Sale"))
    if start is not None and end is not None:
        counted = counted.where(day_range("moved_at", start, end))
    return counted.distinct().join(listing, "product_id")


def daily_stock_movements(moves: DataFrame, bridge: DataFrame, start=None, end=None) -> DataFrame:
    """Net store movement of :func:`counted_movements` per master product and UTC day."""
    return (counted_movements(moves, bridge, start, end)
            .groupBy("master_product_code", utc_day("moved_at").alias("day"))
            .agg(F.sum("qty_delta").cast(QTY).alias("moved")))


def daily_stock_deltas(units_sold: DataFrame, moved: DataFrame) -> DataFrame:
    """delta = moved - sold per (product, day) present in either input.

    Each input has one row per key, so a union and one aggregate replace a
    full outer join.
    """
    both = units_sold.select("master_product_code", "day",
                             F.lit(None).cast(QTY).alias("moved"), "units_sold").unionByName(
        moved.select("master_product_code", "day", "moved",
                     F.lit(None).cast(QTY).alias("units_sold")))
    return both.groupBy("master_product_code", "day").agg(
        (F.coalesce(F.sum("moved"), F.lit(0)) - F.coalesce(F.sum("units_sold"), F.lit(0)))
        .cast(QTY).alias("delta"))


def stock_spans(dim_product_df: DataFrame, deltas: DataFrame, start, end) -> DataFrame:
    """Stock of every product over [start, end] as spans of days without a change.

    Stock on day d is the product's starting stock plus the deltas from its
    first day through d; the first day is the later of ``start`` and the UTC
    day it was created, and deltas before it are skipped. Every window restarts
    from starting stock. ``opening_qty`` is the stock before the changes of ``from_day``.

    Only sparse rows are shuffled: the deltas and one seed row per product are
    turned into running totals with a window partitioned by product, and each
    total covers the days up to the product's next change. Rows of the same day are
    peers in that window, so they need no aggregate of their own: all have the day's total, and
    all but the last are followed by the same day and so cover none.
    """
    start, end = as_date(start), as_date(end)
    created = utc_day("created_at")
    products = dim_product_df.select(
        "master_product_code",
        F.coalesce(F.col("starting_inventory"), F.lit(0).cast(QTY)).alias("base"),
        F.when(F.col("created_at").isNull(), F.lit(start))
         .otherwise(F.greatest(F.lit(start), created)).alias("first_day"),
    ).where(F.col("first_day") <= F.lit(end))
    changes = (deltas.where(F.col("day").between(F.lit(start), F.lit(end)))
               .join(products, "master_product_code")
               .where(F.col("day") >= F.col("first_day"))
               .select("master_product_code", "day", "delta", "base"))
    seeds = products.select("master_product_code", F.col("first_day").alias("day"),
                            F.lit(0).cast(QTY).alias("delta"), "base")
    w = Window.partitionBy("master_product_code").orderBy("day")
    total = F.col("base") + F.sum("delta").over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    of_day = F.sum("delta").over(w.rangeBetween(Window.currentRow, Window.currentRow))
    return changes.unionByName(seeds).repartition("master_product_code").select(
        "master_product_code",
        F.col("day").alias("from_day"),
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), F.lit(end)).alias("to_day"),
        (total - of_day).cast(QTY).alias("opening_qty"), total.cast(QTY).alias("stock_qty"),
    ).where(F.col("from_day") <= F.col("to_day"))


def fact_inventory(dim_product_df: DataFrame, deltas: DataFrame, start, end, by_month: bool = False) -> DataFrame:
    """Daily stock of every product over [start, end]: :func:`stock_spans` with one row per day.

    The dense product x day rows are generated from the spans without a shuffle. With
    ``by_month``, each month's spans are brought together first, for a table stored by month.
    """
    spans = stock_spans(dim_product_df, deltas, start, end)
    if by_month:
        month = lambda day: F.trunc(day, "month")
        spans = (spans.withColumn("month", F.explode(F.sequence(month("from_day"), month("to_day"), F.expr("interval 1 month"))))
                      .select("month", "master_product_code", "stock_qty", F.greatest("from_day", "month").alias("from_day"),
                              F.least("to_day", F.last_day("month")).alias("to_day"))
                      .hint("rebalance", "month"))
    return spans.select(
        F.explode(F.sequence("from_day", "to_day")).alias("snapshot_date"),
        "master_product_code", "stock_qty")


def stock_on_day(spans: DataFrame, day) -> DataFrame:
    """Stock of every product on one day, from :func:`stock_spans` alone."""
    day = F.lit(as_date(day))
    return spans.where((F.col("from_day") <= day) & (F.col("to_day") >= day)).select(
        day.alias("snapshot_date"), "master_product_code", "stock_qty")


def stock_changes(items: DataFrame, moves: DataFrame, bridge: DataFrame, start, end) -> DataFrame:
    """Every change of stock in [start, end]: counted store movements and, with their order, sold lines."""
    sold = items.where(day_range("order_ts", start, end)).select(
        "master_product_code", F.col("order_ts").alias("changed_at"), "order_id", "channel", "qty",
        (-F.coalesce("qty", F.lit(0))).cast(QTY).alias("delta"))
    nothing = F.lit(None).cast("string")
    moved = counted_movements(moves, bridge, start, end).select(
        "master_product_code", F.col("moved_at").alias("changed_at"), nothing.alias("order_id"),
        nothing.alias("channel"), F.lit(None).cast(QTY).alias("qty"),
        F.coalesce("qty_delta", F.lit(0)).cast(QTY).alias("delta"))
    return moved.unionByName(sold).withColumn("day", utc_day("changed_at"))


def oversold_lines(changes: DataFrame, spans: DataFrame) -> DataFrame:
    """Sold lines of :func:`stock_changes` with a quantity above the stock just before them.

    At the same instant movements come first, then orders by id. The opening stock of each
    day comes from ``spans``, so only the changes of one product and day are put in
    order together, not a best-seller's whole history.
    """
    opening = spans.select("master_product_code", F.col("from_day").alias("day"), "opening_qty")
    earlier = (Window.partitionBy("master_product_code", "day")
               .orderBy("changed_at", F.col("order_id").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    stock = F.col("opening_qty") + F.coalesce(F.sum("delta").over(earlier), F.lit(0))
    return (changes.join(opening, ["master_product_code", "day"])
            .withColumn("stock_before", stock.cast("decimal(18,3)"))
            .where((F.col("qty") > 0) & (F.col("qty") > F.col("stock_before")))
            .select("order_id", "master_product_code", "channel", F.col("changed_at").alias("order_ts"), "qty", "stock_before",
                    (F.col("qty") - F.greatest("stock_before", F.lit(0))).cast(QTY).alias("short_qty")))


def stock_on_last_day(dim_product_df: DataFrame, deltas: DataFrame, start, end) -> DataFrame:
    """The rows of :func:`fact_inventory` on day ``end`` alone, from the sparse deltas.

    Stock on the last day is the starting stock plus every counted delta, so
    the product x day grid is never built.
    """
    start, end = as_date(start), as_date(end)
    created = utc_day("created_at")
    products = dim_product_df.select(
        "master_product_code",
        F.coalesce(F.col("starting_inventory"), F.lit(0).cast(QTY)).alias("base"),
        F.when(F.col("created_at").isNull(), F.lit(start))
         .otherwise(F.greatest(F.lit(start), created)).alias("first_day"),
    ).where(F.col("first_day") <= F.lit(end))
    moved = (deltas.where(F.col("day").between(F.lit(start), F.lit(end)))
             .join(products.select("master_product_code", "first_day"), "master_product_code")
             .where(F.col("day") >= F.col("first_day"))
             .groupBy("master_product_code").agg(F.sum("delta").alias("total")))
    return products.join(moved, "master_product_code", "left").select(
        F.lit(end).alias("snapshot_date"), "master_product_code",
        (F.col("base") + F.coalesce(F.col("total"), F.lit(0))).cast(QTY).alias("stock_qty"))


def refresh_inventory_window(stored: DataFrame, dim_product_df: DataFrame, deltas: DataFrame,
                             start, end, by_month: bool = False) -> DataFrame:
    """The stored stock table with exactly the days of [start, end] recomputed.

    ``by_month`` is that of :func:`fact_inventory`, for the recomputed days.
    """
    fresh = fact_inventory(dim_product_df, deltas, start, end, by_month)
    return replace_date_window(stored, fresh, "snapshot_date", as_date(start), as_date(end))
