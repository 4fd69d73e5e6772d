"""What sales earned, and what made revenue change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omniwh.functions import day_range, utc_day
from omniwh.operators.as_of import join_as_of, version_spans
from omniwh.schemas import MONEY, TOTAL


def margin_at_sale(items: DataFrame, listings: DataFrame, first, last) -> DataFrame:
    """Margin per product and month with each line at the cost valid when it was sold.

    ``items`` is the line fact with order time and listing; its orders lie between ``first`` and
    ``last``. ``margin_stored`` has the listing's newest cost instead. Costs are rounded per line as
    in the line fact, so both margins agree where a cost never changed.
    """
    zero = F.lit(0).cast(MONEY)
    costs = version_spans(listings, ["channel", "product_id"], "updated_at", F.coalesce("cost", zero))
    priced = join_as_of(items, costs, ["channel", "product_id"], "order_ts", first, last)
    cost = (F.coalesce("value", zero) * F.coalesce("qty", F.lit(0))).cast(MONEY)
    return priced.groupBy("master_product_code", F.trunc(utc_day("order_ts"), "month").alias("month")).agg(
        F.sum("revenue_net").cast(TOTAL).alias("revenue_net"), F.sum("margin").cast(TOTAL).alias("margin_stored"),
        F.sum(F.col("revenue_net") - cost).cast(TOTAL).alias("margin_at_sale"))


def revenue_drivers(items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
                    before: tuple, after: tuple) -> DataFrame:
    """Net revenue of two day ranges and its change for every combination of channel, region and category.

    A column that a row does not split by is null; unknown regions and categories are 'Unknown'.
    Lines shrink to one row per combination before they are added up in all ways.
    """
    inside = {name: day_range("order_ts", *days) for name, days in (("before", before), ("after", after))}
    named = lambda c: F.coalesce(c, F.lit("Unknown")).alias(c)
    lines = items.where(inside["before"] | inside["after"]).select(
        "order_id", "master_product_code", "channel",
        *[F.when(cond, F.col("revenue_net")).otherwise(0).alias(name) for name, cond in inside.items()])
    buyers = orders.where(F.col("customer_id").isNotNull()).select("order_id", F.col("channel").alias("_channel"), "customer_id").join(
        customers.select(F.col("channel").alias("_channel"), "customer_id", "region"), ["_channel", "customer_id"])
    single = (lines.join(buyers.select("order_id", "region"), "order_id", "left")
              .join(products.select("master_product_code", "category"), "master_product_code", "left")
              .groupBy("channel", named("region"), named("category"))
              .agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
    return single.cube("channel", "region", "category").agg(
        F.sum("before").cast(TOTAL).alias("revenue_before"), F.sum("after").cast(TOTAL).alias("revenue_after"),
        (F.sum("after") - F.sum("before")).cast(TOTAL).alias("change"))
