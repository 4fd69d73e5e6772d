"""Dashboard reports over the warehouse facts.

Three revenues are in use and they do not reconcile: order gross for KPIs,
trends and the preset questions, line net revenue for product reports, and
order net for the region report. No report filters on status, so cancelled
and refunded orders count. Days are UTC calendar days of the order time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from omniwh.functions import as_date, day_range, utc_day
from omniwh.operators.gaps import fill_daily_gaps

DEFAULT_START = dt.date(2025, 1, 1)
DEFAULT_END = dt.date(2025, 6, 30)
TOTAL = "decimal(28,2)"


def in_range(fact_orders: DataFrame, start, end) -> DataFrame:
    """Orders whose UTC day lies in [start, end]; pushed to the scan as a time range.

    A stored order fact is partitioned by ``order_month``; when that column is
    present, the same range also prunes whole month folders.
    """
    rows = fact_orders.where(day_range("order_ts", start, end))
    if "order_month" in fact_orders.columns:
        lo, hi = as_date(start).replace(day=1), as_date(end).replace(day=1)
        rows = rows.where(F.col("order_month").between(F.lit(lo), F.lit(hi)))
    return rows


def report_window(fact_orders: DataFrame) -> DataFrame:
    """Earliest and latest order day, and the default start of a 31-day report."""
    day = utc_day("order_ts")
    b = fact_orders.agg(F.min(day).alias("min_date"), F.max(day).alias("max_date"))
    return b.select("min_date", "max_date",
                    F.greatest(F.col("min_date"), F.date_sub("max_date", 30))
                    .alias("default_start"))


def _avg_order(revenue, orders):
    return F.round(F.try_divide(revenue, orders), 2).cast("decimal(18,2)")


def dashboard_kpis(fact_orders: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Revenue, orders, distinct known customers and average order value in one pass."""
    o = in_range(fact_orders, start, end)
    known = F.when(F.col("customer_id").isNotNull(), F.struct("channel", "customer_id"))
    k = o.agg(F.sum("order_total_gross").cast(TOTAL).alias("revenue"),
              F.count(F.lit(1)).alias("orders"),
              F.count_distinct(known).alias("customers"))
    return k.select("revenue", "orders", "customers",
                    _avg_order(F.col("revenue"), F.col("orders")).alias("avg_order"))


def kpi_revenue(fact_orders, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return dashboard_kpis(fact_orders, start, end).select("revenue")


def kpi_orders(fact_orders, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return dashboard_kpis(fact_orders, start, end).select("orders")


def kpi_customers(fact_orders, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return dashboard_kpis(fact_orders, start, end).select("customers")


def kpi_avg_order(fact_orders, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return dashboard_kpis(fact_orders, start, end).select("avg_order")


def kpi_customers_approx(fact_orders, start=DEFAULT_START, end=DEFAULT_END,
                         rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct known customers; mergeable, fixed memory.

    With a relative standard deviation of 0.5% the estimate stays well inside
    2% of the exact count.
    """
    o = in_range(fact_orders, start, end).where(F.col("customer_id").isNotNull())
    return o.agg(F.approx_count_distinct(F.concat_ws("\u0001", "channel", "customer_id"), rsd)
                  .cast("double").alias("customers_estimate"))


def revenue_daily(fact_orders, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    o = in_range(fact_orders, start, end)
    return (o.groupBy(utc_day("order_ts").alias("order_date"))
             .agg(F.sum("order_total_gross").cast(TOTAL).alias("revenue"))
             .orderBy("order_date"))


def revenue_daily_by_channel(fact_orders, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    o = in_range(fact_orders, start, end)
    return (o.groupBy(utc_day("order_ts").alias("order_date"), "channel")
             .agg(F.sum("order_total_gross").cast(TOTAL).alias("revenue"))
             .orderBy("order_date", "channel"))


def revenue_daily_by_channel_filled(fact_orders, start=DEFAULT_START,
                                    end=DEFAULT_END) -> DataFrame:
    """Daily channel revenue with zero rows for every gap; both axes come from the rows found."""
    daily = revenue_daily_by_channel(fact_orders, start, end)
    return fill_daily_gaps(daily, "order_date", ["channel"], "revenue").orderBy(
        "order_date", "channel")


def revenue_by_channel(fact_orders, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Revenue per channel and its share of the total (a window over the few channel rows)."""
    o = in_range(fact_orders, start, end)
    per = o.groupBy("channel").agg(F.sum("order_total_gross").cast(TOTAL).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return per.select("channel", "revenue",
                      F.round(F.try_divide(F.col("revenue"), F.nullif(total, F.lit(0))), 6)
                      .cast("decimal(18,6)").alias("share")).orderBy("channel")


def _lines_in_range(fact_items, fact_orders, start, end):
    """In-range lines with their order time; lines that carry it need no join."""
    if "order_ts" in fact_items.columns:
        return in_range(fact_items, start, end).select("master_product_code", "revenue_net", "order_ts")
    orders = in_range(fact_orders, start, end).select("order_id", "order_ts")
    return fact_items.select("order_id", "master_product_code", "revenue_net") \
        .join(orders, "order_id")


def _with_product(lines, dim_product):
    return lines.join(dim_product.select("master_product_code", "name", "category"),
                      "master_product_code")


def top_products(fact_items, fact_orders, dim_product, start=DEFAULT_START, end=DEFAULT_END,
                 k: int = 10) -> DataFrame:
    """The k product names with the highest net line revenue; ties by name, nulls last."""
    lines = _with_product(_lines_in_range(fact_items, fact_orders, start, end), dim_product)
    per = lines.groupBy(F.col("name").alias("product")).agg(
        F.sum("revenue_net").cast(TOTAL).alias("revenue"))
    return per.orderBy(F.col("revenue").desc_nulls_last(), F.col("product").asc_nulls_last()) \
        .limit(k)


def _daily_sales(fact_items, fact_orders, dim_product, start, end, group_col, out_col):
    lines = _with_product(_lines_in_range(fact_items, fact_orders, start, end), dim_product)
    per = lines.groupBy(utc_day("order_ts").alias("order_date"), F.col(group_col).alias(out_col)) \
        .agg(F.sum("revenue_net").cast(TOTAL).alias("daily_sales"))
    return per.orderBy("order_date", F.col("daily_sales").desc_nulls_last(),
                       F.col(out_col).asc_nulls_last())


def daily_sales_by_category(fact_items, fact_orders, dim_product, start=DEFAULT_START,
                            end=DEFAULT_END) -> DataFrame:
    return _daily_sales(fact_items, fact_orders, dim_product, start, end, "category", "category")


def daily_sales_by_product(fact_items, fact_orders, dim_product, start=DEFAULT_START,
                           end=DEFAULT_END) -> DataFrame:
    return _daily_sales(fact_items, fact_orders, dim_product, start, end, "name", "product")


def inventory_health(fact_inventory: DataFrame, dim_product: DataFrame,
                     latest_only: bool = False) -> DataFrame:
    """Every product's stock on the latest snapshot day of the whole table, lowest first.

    The latest day is a one-row aggregate joined back (a scalar subquery);
    ``latest_only`` says the rows given are already those of the latest day.
    """
    if latest_only:
        on_day = fact_inventory
    else:
        latest_day = fact_inventory.agg(F.max("snapshot_date").alias("snapshot_date"))
        on_day = fact_inventory.join(F.broadcast(latest_day), "snapshot_date")
    return (on_day.join(dim_product.select("master_product_code", F.col("name").alias("product")),
                        "master_product_code", "left")
            .select("master_product_code", "product", "stock_qty")
            .orderBy(F.col("stock_qty").asc_nulls_last(), "master_product_code"))


def low_stock(fact_inventory, dim_product, k: int = 15, latest_only: bool = False) -> DataFrame:
    return inventory_health(fact_inventory, dim_product, latest_only).limit(k)


def inventory_by_category(fact_inventory, dim_product, latest_only: bool = False) -> DataFrame:
    health = inventory_health(fact_inventory, dim_product, latest_only).select(
        "master_product_code", "stock_qty")
    categories = dim_product.select("master_product_code", "category")
    return (health.join(categories, "master_product_code",
                        "left")
            .groupBy("category").agg(F.sum("stock_qty").cast("decimal(25,3)").alias("stock_qty"))
            .orderBy(F.col("stock_qty").desc_nulls_last(), F.col("category").asc_nulls_last()))


def region_sales(fact_orders, dim_customer, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Net revenue and customer count per customer region.

    Customers are left-joined to in-range orders, so customers without orders
    still count; a null region is labelled 'Unknown'; text is not folded. Orders
    are summed per customer first, so a customer with very many joins as one row.
    """
    o = (in_range(fact_orders, start, end).where(F.col("customer_id").isNotNull())
         .groupBy("channel", "customer_id").agg(F.sum("order_total_net").alias("order_total_net")))
    c = dim_customer.select("channel", "customer_id",
                            F.coalesce(F.col("region"), F.lit("Unknown")).alias("region"))
    return (c.join(o, ["channel", "customer_id"], "left")
             .groupBy("region")
             .agg(F.sum("order_total_net").cast(TOTAL).alias("total_revenue"),
                  F.count_distinct("customer_id").alias("total_customers"))
             .orderBy("region"))


def regions_from_geojson(spark, path: str) -> DataFrame:
    """Region names of a GeoJSON feature collection (``features[].properties.name``)."""
    doc = spark.read.option("multiLine", "true").json(path)
    return (doc.select(F.explode("features").alias("f"))
               .select(F.col("f.properties.name").cast("string").alias("region"))
               .where(F.col("region").isNotNull() & (F.col("region") != "")).distinct())


def listed_regions(stores: DataFrame) -> DataFrame:
    """Distinct non-empty region names of the store list, as written."""
    return (stores.where(F.col("region").isNotNull() & (F.col("region") != ""))
                  .select("region").distinct())


def region_sales_complete(region_sales_df: DataFrame, regions: DataFrame) -> DataFrame:
    """Region sales for every listed region, zeros for gaps; unlisted regions vanish."""
    sales = region_sales_df.where(F.col("region").isNotNull() & (F.col("region") != "")
                                  & (F.col("region") != "Unknown"))
    return (regions.join(sales, "region", "left")
            .select("region",
                    F.coalesce(F.col("total_revenue"), F.lit(0).cast(TOTAL)).alias("total_revenue"),
                    F.coalesce(F.col("total_customers"), F.lit(0).cast("long"))
                    .alias("total_customers"))
            .orderBy("region"))


def product_channels(dim_product: DataFrame, bridge: DataFrame) -> DataFrame:
    """Each product with its listing channels, sorted and joined by ', ' ('' when none).

    Listings are first counted per (product, channel) map-side, so a product's
    group holds one entry per channel however many listings it has; the list
    is rebuilt by repeating each channel by its count.
    """
    per_channel = bridge.groupBy("master_product_code", "channel").agg(
        F.count(F.lit(1)).cast("int").alias("n"))
    chans = per_channel.groupBy("master_product_code").agg(
        F.sort_array(F.collect_list(F.struct("channel", "n"))).alias("c")).select(
        "master_product_code",
        F.array_join(F.flatten(F.transform("c", lambda x: F.array_repeat(x["channel"], x["n"]))),
                     ", ").alias("channels"))
    return (dim_product.select("master_product_code", "name", "category", "brand")
            .join(chans, "master_product_code", "left")
            .select("master_product_code", "name", "category", "brand",
                    F.coalesce(F.col("channels"), F.lit("")).alias("channels")))


def catalog_kpis(dim_product: DataFrame, bridge: DataFrame) -> DataFrame:
    products = dim_product.agg(F.count(F.lit(1)).alias("total_products"))
    channels = bridge.agg(F.count_distinct("channel").alias("channels_used"))
    return products.join(channels, how="inner")


def listings_by_channel(dim_product: DataFrame, bridge: DataFrame) -> DataFrame:
    """Bridge rows per channel whose product is in the dimension (listings, not products)."""
    codes = dim_product.select("master_product_code")
    return (bridge.join(codes, "master_product_code", "left_semi")
                  .groupBy("channel").agg(F.count(F.lit(1)).alias("product_count"))
                  .orderBy("channel"))


def margin_by_channel_month(fact_items: DataFrame, fact_orders: DataFrame, start=DEFAULT_START,
                            end=DEFAULT_END) -> DataFrame:
    """Net line revenue, cost and margin per UTC order month and channel, with margin rate.

    Lines join their order for its time unless they already carry it.
    """
    lines = fact_items.select("order_id", "channel", "revenue_net", "cost", "margin",
                              *(["order_ts"] if "order_ts" in fact_items.columns else []))
    if "order_ts" not in lines.columns:
        lines = lines.join(in_range(fact_orders, start, end).select("order_id", "order_ts"),
                           "order_id")
    lines = lines.where(day_range("order_ts", start, end))
    per = lines.groupBy(F.trunc(utc_day("order_ts"), "month").alias("month"), "channel").agg(
        F.sum("revenue_net").cast(TOTAL).alias("revenue_net"),
        F.sum("cost").cast(TOTAL).alias("cost"),
        F.sum("margin").cast(TOTAL).alias("margin"))
    return per.select("month", "channel", "revenue_net", "cost", "margin",
                      F.round(F.try_divide(F.col("margin"), F.nullif(F.col("revenue_net"),
                                                                     F.lit(0))), 6)
                      .cast("decimal(18,6)").alias("margin_rate")).orderBy("month", "channel")


def refund_rate_by_product(fact_items: DataFrame, fact_refunds: DataFrame, fact_orders: DataFrame,
                           start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Refunded amount against net line revenue per master product and UTC order month.

    Both sides are aggregated per (product, month) before they meet, so the
    join is between two small tables whatever the number of lines.
    """
    orders = in_range(fact_orders, start, end).select(
        "order_id", F.trunc(utc_day("order_ts"), "month").alias("month"))
    sold = (fact_items.select("order_id", "master_product_code", "revenue_net").join(orders,
                                                                                     "order_id")
            .groupBy("master_product_code", "month")
            .agg(F.sum("revenue_net").cast(TOTAL).alias("revenue_net")))
    refunded = (fact_refunds.select("order_id", "master_product_code", "amount_native")
                .join(orders, "order_id")
                .groupBy("master_product_code", "month")
                .agg(F.sum("amount_native").cast(TOTAL).alias("refunded")))
    both = sold.join(refunded, ["master_product_code", "month"], "full_outer")
    zero = F.lit(0).cast(TOTAL)
    return both.select(
        "master_product_code", "month",
        F.coalesce("revenue_net", zero).alias("revenue_net"),
        F.coalesce("refunded", zero).alias("refunded"),
        F.round(F.try_divide(F.coalesce("refunded", zero),
                             F.nullif(F.col("revenue_net"), F.lit(0))), 6)
        .cast("decimal(18,6)").alias("refund_rate")).orderBy("month", "master_product_code")


def stock_cover_days(latest_stock: DataFrame, units_sold: DataFrame, dim_product: DataFrame,
                     days: int = 30) -> DataFrame:
    """Days of stock left per product at the latest snapshot, at its recent selling rate.

    The rate is the units sold over the ``days`` days ending on the snapshot
    day, divided by ``days``; products that sold nothing have no cover figure.
    """
    day = latest_stock.agg(F.max("snapshot_date").alias("d"))
    recent = (units_sold.join(F.broadcast(day), how="inner")
              .where((F.col("day") > F.date_sub("d", days)) & (F.col("day") <= F.col("d")))
              .groupBy("master_product_code")
              .agg(F.sum("units_sold").alias("sold")))
    rate = F.col("sold") / F.lit(days)
    return (latest_stock.select("master_product_code", "stock_qty")
            .join(recent, "master_product_code", "left")
            .join(dim_product.select("master_product_code", F.col("name").alias("product")),
                  "master_product_code", "left")
            .select("master_product_code", "product", "stock_qty",
                    F.round(rate, 3).cast("decimal(18,3)").alias("daily_rate"),
                    F.round(F.try_divide(F.col("stock_qty") * F.lit(days),
                                         F.nullif(F.col("sold"), F.lit(0))), 1)
                    .cast("decimal(18,1)").alias("cover_days"))
            .orderBy(F.col("cover_days").asc_nulls_last(), "master_product_code"))


def region_customers_approx(dim_customer: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ count of distinct customer ids per customer region."""
    c = dim_customer.select(F.coalesce(F.col("region"), F.lit("Unknown")).alias("region"),
                            "customer_id")
    return c.groupBy("region").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate")) \
        .orderBy("region")


# Preset questions: whole calendar periods around ``today``, with gross revenue.

def _quarter_bounds(today):
    t = as_date(today)
    q0 = 3 * ((t.month - 1) // 3) + 1
    start = dt.date(t.year, q0, 1)
    end = (dt.date(t.year + 1, 1, 1) if q0 == 10 else dt.date(t.year, q0 + 3, 1)) - dt.timedelta(1)
    return start, end


def _month_bounds(today, months_back=0):
    t = as_date(today)
    y, m = t.year, t.month - months_back
    while m < 1:
        y, m = y - 1, m + 12
    start = dt.date(y, m, 1)
    nxt = dt.date(y + 1, 1, 1) if m == 12 else dt.date(y, m + 1, 1)
    return start, nxt - dt.timedelta(1)


DEFAULT_TODAY = dt.date(2025, 11, 15)


def revenue_this_quarter(fact_orders, today=DEFAULT_TODAY) -> DataFrame:
    start, end = _quarter_bounds(today)
    return kpi_revenue(fact_orders, start, end)


def monthly_sales_this_year(fact_orders, today=DEFAULT_TODAY) -> DataFrame:
    t = as_date(today)
    o = in_range(fact_orders, dt.date(t.year, 1, 1), dt.date(t.year, 12, 31))
    return (o.groupBy(F.trunc(utc_day("order_ts"), "month").alias("month"))
             .agg(F.sum("order_total_gross").cast(TOTAL).alias("revenue"))
             .orderBy("month"))


def top_region_this_month(fact_orders, dim_customer, today=DEFAULT_TODAY) -> DataFrame:
    start, end = _month_bounds(today)
    o = in_range(fact_orders, start, end).select("channel", "customer_id", "order_total_gross")
    c = dim_customer.where(F.col("region").isNotNull() & (F.col("region") != "")) \
        .select("channel", "customer_id", "region")
    per = o.join(c, ["channel", "customer_id"]).groupBy("region").agg(
        F.sum("order_total_gross").cast(TOTAL).alias("revenue"))
    return per.orderBy(F.col("revenue").desc_nulls_last(), "region").limit(1)


def avg_order_last_month(fact_orders, today=DEFAULT_TODAY) -> DataFrame:
    start, end = _month_bounds(today, 1)
    return kpi_avg_order(fact_orders, start, end)


# The column of a report that names what a row is about, in order of preference.
LABEL_COLUMNS = ("master_product_code", "channel", "product", "category", "region")


def figures(report: str, df: DataFrame) -> DataFrame:
    """A report in long form: one row per row and numeric column of it."""
    label = next((F.col(c) for c in LABEL_COLUMNS if c in df.columns), F.lit(None))
    day = F.col("order_date") if "order_date" in df.columns else F.lit(None)
    numbers = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    return df.select(
        F.lit(report).alias("report"), day.cast("date").alias("order_date"),
        label.cast("string").alias("label"),
        F.explode(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("decimal(34,6)").alias("value"))
                            for n in numbers])).alias("f")).select("report", "order_date", "label", "f.*")
