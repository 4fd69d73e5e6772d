"""Dimension tables: channel, calendar, exchange rates, product, store, customer, campaign."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omniwh.functions import as_date, blank, sunday_week, utc_day, utc_timestamp
from omniwh.operators.versions import version_order
from omniwh.schemas import CHANNEL_IDS, QTY, RATE

DEFAULT_NOW = "2026-01-01T00:00:00+00:00"
DEFAULT_STOCK_END = dt.date(2025, 12, 31)


def channel_table(spark: SparkSession) -> DataFrame:
    """The four channels with their fixed ids."""
    rows = [(cid, name) for name, cid in CHANNEL_IDS.items()]
    return spark.createDataFrame(rows, "channel_id smallint, name string")


def resolve_channel(df: DataFrame, column: str = "channel", out: str = "channel_id") -> DataFrame:
    """Attach the channel id; an unknown channel name fails the job.

    The channel table has four rows, so it is broadcast.
    """
    dim = channel_table(df.sparkSession).withColumnRenamed("name", "_channel_name")
    joined = df.join(F.broadcast(dim), F.col(column) == F.col("_channel_name"), "left")
    checked = F.when(
        F.col("channel_id").isNull(),
        F.raise_error(F.concat(F.lit("unknown channel name: "),
                               F.coalesce(F.col(column), F.lit("<null>"))))
    ).otherwise(F.col("channel_id"))
    return joined.withColumn(out, checked.cast("smallint")).drop("_channel_name")


def dim_channel(*raw_tables: DataFrame) -> DataFrame:
    """The channel dimension, after checking every raw row's channel name.

    The distinct names of all inputs are aggregated map-side, resolved, and the
    result is folded into the four dimension rows, so the job fails on an
    unknown name instead of returning rows.
    """
    names = None
    for t in raw_tables:
        part = t.select(F.col("channel")).distinct()
        names = part if names is None else names.unionByName(part)
    spark = raw_tables[0].sparkSession
    resolved = resolve_channel(names.distinct())
    check = resolved.agg(F.count(F.col("channel_id")).alias("_checked"))
    # The count is used in the output so the optimizer cannot prune the check.
    return (channel_table(spark).join(F.broadcast(check), how="inner")
            .select(F.when(F.col("_checked") >= 0, F.col("channel_id")).cast("smallint")
                    .alias("channel_id"), F.col("name")))


def calendar_rows(days: DataFrame, column: str = "date_key") -> DataFrame:
    """Calendar attributes for a column of dates."""
    d = F.col(column)
    return days.select(
        d.alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        sunday_week(d).alias("week_of_year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def order_day_bounds(fact_orders: DataFrame) -> DataFrame:
    """First and last UTC order day per channel."""
    day = utc_day("order_ts")
    return fact_orders.groupBy("channel").agg(F.min(day).alias("lo"), F.max(day).alias("hi"))


def stock_window_bounds(fact_orders: DataFrame, start=None, end=None) -> DataFrame:
    """One row holding the stock window; by default the first order day to 2025-12-31."""
    lo = F.lit(as_date(start)) if start is not None else F.min(utc_day("order_ts"))
    hi = F.lit(as_date(end) if end is not None else DEFAULT_STOCK_END)
    return fact_orders.agg(lo.alias("lo"), hi.alias("hi"))


def dim_date(fact_orders: DataFrame, stock_start=None, stock_end=None) -> DataFrame:
    """One calendar row per day inside any channel's order span or the stock window.

    A reversed or null bound adds nothing (``sequence`` would count backwards).
    """
    bounds = order_day_bounds(fact_orders).select("lo", "hi").unionByName(
        stock_window_bounds(fact_orders, stock_start, stock_end))
    days = (bounds.where(F.col("lo").isNotNull() & F.col("hi").isNotNull()
                         & (F.col("lo") <= F.col("hi")))
                  .select(F.explode(F.sequence("lo", "hi")).alias("date_key"))
                  .distinct())
    return calendar_rows(days)


def fx_rates(fact_orders: DataFrame, stock_start=None, stock_end=None) -> DataFrame:
    """A pass-through MYR rate of exactly 1 for every order day and stock-window day."""
    order_days = fact_orders.select(utc_day("order_ts").alias("date_key"))
    window = stock_window_bounds(fact_orders, stock_start, stock_end)
    window_days = (window.where(F.col("lo") <= F.col("hi"))
                         .select(F.explode(F.sequence("lo", "hi")).alias("date_key")))
    days = order_days.unionByName(window_days).where(F.col("date_key").isNotNull()).distinct()
    return days.select("date_key", F.lit("MYR").alias("currency"),
                       F.lit(1).cast(RATE).alias("to_myr"))


def truncate_qty(c) -> F.Column:
    """A quantity cut toward zero to a whole number, kept as a quantity."""
    return c.cast("long").cast(QTY)


def dim_product(catalog: DataFrame, now=DEFAULT_NOW) -> DataFrame:
    """Products of the master catalogue, as the dimension stores them.

    Starting stock is cut toward zero; a missing creation time becomes ``now``;
    ``is_active`` is not loaded.
    """
    return catalog.select(
        "master_product_code", "name", "category", "brand",
        F.lit(None).cast("boolean").alias("is_active"),
        truncate_qty(F.col("starting_inventory")).alias("starting_inventory"),
        F.coalesce(F.col("created_at"), F.lit(utc_timestamp(now))).alias("created_at"),
    )


def dim_store(stores: DataFrame) -> DataFrame:
    """Stores as listed, nulls kept."""
    return stores.select("store_id", "name", "region", "timezone")


def dim_customer(accounts: DataFrame) -> DataFrame:
    """One row per (channel, customer_id) across all channels' customer extracts.

    region is that of the latest export carrying a non-null region (empty or
    padded text is a value); first_seen_at is the earliest created_at.
    """
    last_region = F.max(F.when(F.col("region").isNotNull(),
                               F.struct(version_order("exported_at"), F.col("region"))))
    return accounts.groupBy("channel", "customer_id").agg(
        last_region["region"].alias("region"),
        F.min("created_at").alias("first_seen_at"),
    )


def dim_campaign(campaigns: DataFrame, orders: DataFrame) -> DataFrame:
    """TikTok campaigns with the tiktok channel id and MYR currency.

    A campaign that only orders name has no name and budget, and the span of
    those orders as its period.
    """
    tiktok = orders.where((F.col("channel") == "tiktok") & ~blank("campaign_id"))
    seen = tiktok.groupBy("campaign_id").agg(
        F.min("created_at").alias("first_order"), F.max("created_at").alias("last_order"))
    listed = campaigns.withColumn("listed", F.lit(True))
    period = lambda own, found: F.when(F.col("listed"), F.col(own)).otherwise(F.col(found)).alias(own)
    return listed.join(seen, "campaign_id", "full").select(
        F.col("campaign_id").alias("source_campaign_id"), "name",
        F.lit(CHANNEL_IDS["tiktok"]).cast("smallint").alias("channel_id"),
        period("start_at", "first_order"), period("end_at", "last_order"),
        F.col("budget").alias("budget_native"), F.lit("MYR").alias("currency_native"))
