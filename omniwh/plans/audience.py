"""How many different customers were active: exact counts for any days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omniwh.functions import as_date, utc_day

SPANS = (1, 7, 30)


def active_customers(fact_orders: DataFrame) -> DataFrame:
    """Different customers of each day, and of the 7 and 30 days that end with it.

    An order keeps its customer active until the span ends or the next order takes over. Each such stretch
    adds one on its first day and takes one away after its last, so a running sum over days
    gives exact counts, and a customer's orders are only compared with one another.
    """
    days = (fact_orders.where(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
            .select("channel", "customer_id", utc_day("order_ts").alias("day")).distinct())
    after = F.lead("day").over(Window.partitionBy("channel", "customer_id").orderBy("day"))
    edge = lambda day, value, spans: F.struct(day.alias("order_date"), *[
        F.lit(value if s in spans else 0).cast("long").alias(f"d{s}") for s in SPANS])
    edges = F.array(edge(F.col("day"), 1, SPANS), *[
        edge(F.least(F.date_add("day", s), F.col("after")), -1, (s,)) for s in SPANS])
    moves = days.withColumn("after", after).select(F.inline(edges))
    bounds = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = bounds.select(F.explode(F.sequence("first", "last")).alias("order_date"))
    daily = (calendar.select("order_date", *[F.lit(0).cast("long").alias(f"d{s}") for s in SPANS])
             .union(moves).groupBy("order_date").agg(*[F.sum(f"d{s}").alias(f"d{s}") for s in SPANS]))
    so_far = Window.orderBy("order_date")  # one row a day
    counts = daily.select("order_date", *[F.sum(f"d{s}").over(so_far).alias(f"active_{s}d") for s in SPANS])
    return counts.join(F.broadcast(bounds), F.col("order_date") <= F.col("last")).select(
        "order_date", *[f"active_{s}d" for s in SPANS])


def customer_days(fact_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """(order_date, bucket, customers): one bit for each customer with orders on a day.

    A customer's bit is the place of ``customer_sk`` in its bucket of 32,768 keys.
    """
    keys = dim_customer.select("channel", "customer_id", "customer_sk")
    return (fact_orders.where(F.col("customer_id").isNotNull())
            .select("channel", "customer_id", utc_day("order_ts").alias("order_date")).distinct()
            .join(keys, ["channel", "customer_id"])
            .groupBy("order_date", F.bitmap_bucket_number("customer_sk").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("customer_sk")).alias("customers")))


def customers_between(days: DataFrame, start, end) -> DataFrame:
    """Different customers with orders in [start, end], from :func:`customer_days` alone."""
    inside = days.where(F.col("order_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    buckets = inside.groupBy("bucket").agg(F.bitmap_count(F.bitmap_or_agg("customers")).alias("n"))
    return buckets.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("customers"))
