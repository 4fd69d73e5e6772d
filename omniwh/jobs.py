"""Ready-to-run jobs: each reads the raw extracts in ``source_dir`` and returns a DataFrame.

Every job takes the Spark session and the folder of extracts first; keyword
parameters carry the report range, ``now`` or ``today``. Nothing is
collected: the caller decides whether to show, write or count the result.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omniwh.functions import as_date, fold
from omniwh.plans import audience, behaviour, derive, identities, inventory, margins, reports, settlement
from omniwh.plans.dimensions import DEFAULT_NOW
from omniwh.plans.inventory import refresh_inventory_window as _refresh
from omniwh.plans.load import StoredWarehouse
from omniwh.plans.model import Warehouse
from omniwh.session import stored
from omniwh.sources.extracts import Extracts

START, END = reports.DEFAULT_START, reports.DEFAULT_END
TODAY = reports.DEFAULT_TODAY


# Warehouse tables ----------------------------------------------------------

def dim_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return Warehouse(spark, source_dir).dim_channel


def dim_date(spark, source_dir, stock_start=None, stock_end=None) -> DataFrame:
    return Warehouse(spark, source_dir).dim_date(stock_start, stock_end)


def fx_rates(spark, source_dir, stock_start=None, stock_end=None) -> DataFrame:
    return Warehouse(spark, source_dir).fx_rates(stock_start, stock_end)


def dim_product(spark, source_dir, now=DEFAULT_NOW) -> DataFrame:
    return Warehouse(spark, source_dir, now).dim_product


def dim_store(spark, source_dir) -> DataFrame:
    return Warehouse(spark, source_dir).dim_store


def dim_customer(spark, source_dir) -> DataFrame:
    return Warehouse(spark, source_dir).dim_customer


def dim_campaign(spark, source_dir) -> DataFrame:
    return Warehouse(spark, source_dir).dim_campaign


def bridge_products(spark, source_dir) -> DataFrame:
    return Warehouse(spark, source_dir).bridge


def latest_listing_cost(spark, source_dir) -> DataFrame:
    from omniwh.plans.facts import latest_listing_cost as plan
    return plan(Extracts(spark, source_dir).channel_listings)


def resolve_customer_keys(spark, source_dir) -> DataFrame:
    from omniwh.plans.facts import resolve_customer_keys as plan
    s = Extracts(spark, source_dir)
    return plan(s.marketplace_orders, s.pos_receipts, s.shopper_accounts)


def fact_orders(spark, source_dir) -> DataFrame:
    return Warehouse(spark, source_dir).fact_orders


def fact_order_items(spark, source_dir) -> DataFrame:
    return Warehouse(spark, source_dir).fact_order_items


def fact_refunds(spark, source_dir) -> DataFrame:
    return Warehouse(spark, source_dir).fact_refunds


def daily_units_sold(spark, source_dir, start=None, end=None) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    start, end = wh.stock_window(start, end)
    return wh.daily_units_sold(start, end)


def daily_stock_movements(spark, source_dir, start=None, end=None) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    start, end = wh.stock_window(start, end)
    return wh.daily_stock_movements(start, end)


def daily_stock_deltas(spark, source_dir, start=None, end=None) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    start, end = wh.stock_window(start, end)
    return wh.daily_stock_deltas(start, end)


def fact_inventory(spark, source_dir, start=None, end=None) -> DataFrame:
    return Warehouse(spark, source_dir).fact_inventory(start, end)


def stock_on_day(spark, source_dir, day="2025-06-30", start=None, end=None) -> DataFrame:
    """Stock of every product on one day of the stock window, without building the days around it."""
    return inventory.stock_on_day(Warehouse(spark, source_dir).stock_spans(start, end), day)


def oversold_lines(spark, source_dir, start=None, end=None) -> DataFrame:
    """Order lines that sold more than the stock all channels share still held."""
    wh = Warehouse(spark, source_dir)
    start, end = wh.stock_window(start, end)
    changes = stored(inventory.stock_changes(wh.fact_order_items_timed, wh.src.pos_stock_moves, wh.bridge, start, end),
                     "stock-changes")
    deltas = changes.groupBy("master_product_code", "day").agg(F.sum("delta").alias("delta"))
    return inventory.oversold_lines(changes, inventory.stock_spans(wh.dim_product, deltas, start, end))


def refresh_inventory_window(spark, source_dir, stored_start="2023-01-01",
                             stored_end="2025-06-30", start="2025-06-01", end="2025-12-31",
                             warehouse_dir: str | None = None) -> DataFrame:
    """Store the stock table for one window, then replace exactly a later window's days in it.

    The stored table is written as a version in ``warehouse_dir`` (a new folder
    under the checkpoint folder by default); the refresh deletes the window's
    days, inserts the recomputed ones and writes the next version, which is
    returned. Only the months that the window touches are read and written. Stored days that
    stay and the spans behind the new ones are brought together by month, not the new days.
    """
    from omniwh.plans.load import replace_months, strip_partition_columns, write_table
    from omniwh.session import scratch_dir
    from omniwh.sources.store import WarehouseStore

    wh = Warehouse(spark, source_dir)
    store = WarehouseStore(spark, warehouse_dir or scratch_dir(spark, "stock"))
    if store.read("fact_inventory") is None:
        write_table(store, "fact_inventory", wh.fact_inventory(stored_start, stored_end, by_month=True), by_month=True)
    start, end = as_date(start), as_date(end)
    months = [dt.date(m // 12, m % 12 + 1, 1) for m in range(
        start.year * 12 + start.month - 1, end.year * 12 + end.month)]
    before = store.read("fact_inventory").where(F.col("snapshot_month").isin(months)).hint("rebalance", "snapshot_month")
    refreshed = _refresh(strip_partition_columns(before), wh.dim_product, wh.daily_stock_deltas(start, end), start, end, by_month=True)
    return strip_partition_columns(replace_months(store, "fact_inventory", refreshed, months, by_month=True))


# Reports -------------------------------------------------------------------

def _tables(spark, source_dir, warehouse_dir):
    """A loaded warehouse if its folder is given, else plans over the raw extracts."""
    return StoredWarehouse(spark, warehouse_dir) if warehouse_dir else Warehouse(spark, source_dir)


def report_window(spark, source_dir, warehouse_dir=None) -> DataFrame:
    return reports.report_window(_tables(spark, source_dir, warehouse_dir).fact_orders)


def dashboard_kpis(spark, source_dir, start=START, end=END, warehouse_dir=None) -> DataFrame:
    return reports.dashboard_kpis(_tables(spark, source_dir, warehouse_dir).fact_orders, start, end)


def kpi_revenue(spark, source_dir, start=START, end=END, warehouse_dir=None) -> DataFrame:
    return reports.kpi_revenue(_tables(spark, source_dir, warehouse_dir).fact_orders, start, end)


def kpi_orders(spark, source_dir, start=START, end=END, warehouse_dir=None) -> DataFrame:
    return reports.kpi_orders(_tables(spark, source_dir, warehouse_dir).fact_orders, start, end)


def kpi_customers(spark, source_dir, start=START, end=END, warehouse_dir=None) -> DataFrame:
    """Different customers with orders; from stored customer days, if any, without reading orders."""
    days = _store(spark, warehouse_dir, "").read("customer_days") if warehouse_dir else None
    if days is not None:
        return audience.customers_between(days, start, end)
    return reports.kpi_customers(_tables(spark, source_dir, warehouse_dir).fact_orders, start, end)


def store_customer_days(spark, warehouse_dir: str) -> DataFrame:
    """Store which customers ordered on each day, for distinct counts over any range; run it after a load."""
    wh, store = StoredWarehouse(spark, warehouse_dir), _store(spark, warehouse_dir, "")
    store.write("customer_days", audience.customer_days(wh.fact_orders, wh.dim_customer))
    return store.read("customer_days")


def active_customers(spark, source_dir, warehouse_dir=None) -> DataFrame:
    return audience.active_customers(_tables(spark, source_dir, warehouse_dir).fact_orders)


def kpi_avg_order(spark, source_dir, start=START, end=END, warehouse_dir=None) -> DataFrame:
    return reports.kpi_avg_order(_tables(spark, source_dir, warehouse_dir).fact_orders, start, end)


def kpi_customers_approx(spark, source_dir, start=START, end=END, warehouse_dir=None) -> DataFrame:
    return reports.kpi_customers_approx(_tables(spark, source_dir, warehouse_dir).fact_orders, start, end)


def revenue_daily(spark, source_dir, start=START, end=END, warehouse_dir=None) -> DataFrame:
    return reports.revenue_daily(_tables(spark, source_dir, warehouse_dir).fact_orders, start, end)


def revenue_by_channel(spark, source_dir, start=START, end=END, warehouse_dir=None) -> DataFrame:
    return reports.revenue_by_channel(_tables(spark, source_dir, warehouse_dir).fact_orders, start, end)


def revenue_daily_by_channel(spark, source_dir, start=START, end=END, warehouse_dir=None) -> DataFrame:
    return reports.revenue_daily_by_channel(_tables(spark, source_dir, warehouse_dir).fact_orders, start, end)


def revenue_daily_by_channel_filled(spark, source_dir, start=START, end=END, warehouse_dir=None) -> DataFrame:
    return reports.revenue_daily_by_channel_filled(_tables(spark, source_dir, warehouse_dir).fact_orders,
                                                   start, end)


def top_products(spark, source_dir, start=START, end=END, k: int = 10, warehouse_dir=None) -> DataFrame:
    wh = _tables(spark, source_dir, warehouse_dir)
    return reports.top_products(wh.fact_order_items_timed, wh.fact_orders, wh.dim_product,
                                start, end, k)


def daily_sales_by_category(spark, source_dir, start=START, end=END, warehouse_dir=None) -> DataFrame:
    wh = _tables(spark, source_dir, warehouse_dir)
    return reports.daily_sales_by_category(wh.fact_order_items_timed, wh.fact_orders,
                                           wh.dim_product, start, end)


def daily_sales_by_product(spark, source_dir, start=START, end=END, warehouse_dir=None) -> DataFrame:
    wh = _tables(spark, source_dir, warehouse_dir)
    return reports.daily_sales_by_product(wh.fact_order_items_timed, wh.fact_orders,
                                          wh.dim_product, start, end)


def inventory_health(spark, source_dir, warehouse_dir=None) -> DataFrame:
    wh = _tables(spark, source_dir, warehouse_dir)
    return reports.inventory_health(wh.latest_stock(), wh.dim_product, latest_only=True)


def low_stock(spark, source_dir, k: int = 15, warehouse_dir=None) -> DataFrame:
    wh = _tables(spark, source_dir, warehouse_dir)
    return reports.low_stock(wh.latest_stock(), wh.dim_product, k, latest_only=True)


def inventory_by_category(spark, source_dir, warehouse_dir=None) -> DataFrame:
    wh = _tables(spark, source_dir, warehouse_dir)
    return reports.inventory_by_category(wh.latest_stock(), wh.dim_product, latest_only=True)


def region_sales(spark, source_dir, start=START, end=END, warehouse_dir=None) -> DataFrame:
    wh = _tables(spark, source_dir, warehouse_dir)
    return reports.region_sales(wh.fact_orders, wh.dim_customer, start, end)


def region_sales_complete(spark, source_dir, start=START, end=END, warehouse_dir=None) -> DataFrame:
    wh = _tables(spark, source_dir, warehouse_dir)
    return reports.region_sales_complete(
        reports.region_sales(wh.fact_orders, wh.dim_customer, start, end),
        reports.listed_regions(wh.dim_store))


def margin_by_channel_month(spark, source_dir, start=START, end=END, warehouse_dir=None) -> DataFrame:
    wh = _tables(spark, source_dir, warehouse_dir)
    return reports.margin_by_channel_month(wh.fact_order_items_timed, wh.fact_orders, start, end)


def margin_at_sale(spark, source_dir) -> DataFrame:
    """Margin per product and month with every line at the cost of its day."""
    wh = Warehouse(spark, source_dir)
    span = wh.order_times.agg(F.min("order_ts").alias("first_ts"), F.max("order_ts").alias("last_ts")).first()
    return margins.margin_at_sale(wh.fact_order_items_listed, wh.src.channel_listings, span.first_ts, span.last_ts)


def revenue_drivers(spark, source_dir, before=("2024-12-01", "2024-12-31"), after=("2025-12-01", "2025-12-31")) -> DataFrame:
    """What each channel, customer region and category added to the change of revenue between two ranges."""
    wh = Warehouse(spark, source_dir)
    return margins.revenue_drivers(wh.fact_order_items_timed, wh.fact_orders, wh.dim_customer, wh.dim_product, before, after)


def refund_rate_by_product(spark, source_dir, start=START, end=END, warehouse_dir=None) -> DataFrame:
    wh = _tables(spark, source_dir, warehouse_dir)
    return reports.refund_rate_by_product(wh.fact_order_items, wh.fact_refunds, wh.fact_orders,
                                          start, end)


def stock_cover_days(spark, source_dir, days: int = 30, warehouse_dir=None) -> DataFrame:
    """Days of stock cover at the default stock window's last day."""
    wh = _tables(spark, source_dir, warehouse_dir)
    start, end = wh.stock_window()
    return reports.stock_cover_days(wh.latest_stock(start, end), wh.daily_units_sold(start, end),
                                    wh.dim_product, days)


def region_customers_approx(spark, source_dir, warehouse_dir=None) -> DataFrame:
    return reports.region_customers_approx(_tables(spark, source_dir, warehouse_dir).dim_customer)


def product_channels(spark, source_dir, warehouse_dir=None) -> DataFrame:
    wh = _tables(spark, source_dir, warehouse_dir)
    return reports.product_channels(wh.dim_product, wh.bridge)


def catalog_kpis(spark, source_dir, warehouse_dir=None) -> DataFrame:
    wh = _tables(spark, source_dir, warehouse_dir)
    return reports.catalog_kpis(wh.dim_product, wh.bridge)


def listings_by_channel(spark, source_dir, warehouse_dir=None) -> DataFrame:
    wh = _tables(spark, source_dir, warehouse_dir)
    return reports.listings_by_channel(wh.dim_product, wh.bridge)


def revenue_this_quarter(spark, source_dir, today=TODAY, warehouse_dir=None) -> DataFrame:
    return reports.revenue_this_quarter(_tables(spark, source_dir, warehouse_dir).fact_orders, today)


def monthly_sales_this_year(spark, source_dir, today=TODAY, warehouse_dir=None) -> DataFrame:
    return reports.monthly_sales_this_year(_tables(spark, source_dir, warehouse_dir).fact_orders, today)


def top_region_this_month(spark, source_dir, today=TODAY, warehouse_dir=None) -> DataFrame:
    wh = _tables(spark, source_dir, warehouse_dir)
    return reports.top_region_this_month(wh.fact_orders, wh.dim_customer, today)


def avg_order_last_month(spark, source_dir, today=TODAY, warehouse_dir=None) -> DataFrame:
    return reports.avg_order_last_month(_tables(spark, source_dir, warehouse_dir).fact_orders, today)


# Derivations and checks ------------------------------------------------------

def source_line_tax(spark, source_dir, rate: float = 0.06) -> DataFrame:
    s = Extracts(spark, source_dir)
    return derive.source_line_tax(s.marketplace_order_items, s.pos_receipt_lines, rate)


def order_totals_from_items(spark, source_dir) -> DataFrame:
    return derive.order_totals_from_items(Extracts(spark, source_dir).marketplace_order_items)


def receipt_totals_from_lines(spark, source_dir) -> DataFrame:
    s = Extracts(spark, source_dir)
    return derive.receipt_totals_from_lines(s.pos_receipt_lines, s.pos_receipts)


def refundable_amounts(spark, source_dir) -> DataFrame:
    s = Extracts(spark, source_dir)
    return derive.refundable_amounts(s.marketplace_order_items, s.marketplace_orders)


def customers_without_orders(spark, source_dir) -> DataFrame:
    s = Extracts(spark, source_dir)
    return derive.customers_without_orders(s.shopper_accounts, s.marketplace_orders,
                                           s.pos_receipts)


def order_total_reconciliation(spark, source_dir) -> DataFrame:
    s = Extracts(spark, source_dir)
    return derive.order_total_reconciliation(s.marketplace_orders, s.marketplace_order_items)


def receipt_total_reconciliation(spark, source_dir) -> DataFrame:
    s = Extracts(spark, source_dir)
    return derive.receipt_total_reconciliation(s.pos_receipts, s.pos_receipt_lines)


def validate_order_lines(spark, source_dir, out_dir: str | None = None) -> DataFrame:
    """Tag arriving lines and write them once, apart by whether they pass; returns the tags.

    Table ``order_lines`` in ``out_dir`` (a new folder under the checkpoint folder by
    default) has one partition of clean lines and one in quarantine, with their reason.
    """
    s = Extracts(spark, source_dir)
    tagged = derive.validate_order_lines(s.marketplace_order_items, s.marketplace_orders,
                                         s.channel_listings)
    store = _store(spark, out_dir, "order-lines")
    store.write("order_lines", tagged.withColumn("outcome", F.when(
        F.col("reject_reason").isNull(), "clean").otherwise("quarantine")), "outcome")
    return store.read("order_lines").select("item_id", "order_id", "channel", "updated_at", "reject_reason")


# Catalogue and customer upkeep --------------------------------------------------

CATALOG_CUTOFF = "2025-01-01T00:00:00+00:00"


def _catalog_standins(spark, source_dir, cutoff=CATALOG_CUTOFF):
    """The upload is the whole catalogue; the stored catalogue is what existed before ``cutoff``."""
    from omniwh.functions import utc_timestamp

    catalog = Extracts(spark, source_dir).catalog_master
    existing = catalog.where(F.col("created_at") < F.lit(utc_timestamp(cutoff)))
    return catalog, existing


def catalog_upload_diff(spark, source_dir, cutoff=CATALOG_CUTOFF) -> DataFrame:
    from omniwh.plans import upkeep
    upload, existing = _catalog_standins(spark, source_dir, cutoff)
    return upkeep.catalog_upload_diff(upload, existing)


def _store(spark, out_dir, name):
    from omniwh.session import scratch_dir
    from omniwh.sources.store import WarehouseStore
    return WarehouseStore(spark, out_dir or scratch_dir(spark, name))


def catalog_insert_new(spark, source_dir, cutoff=CATALOG_CUTOFF, now=DEFAULT_NOW,
                       out_dir: str | None = None) -> DataFrame:
    """Append the upload's new product codes to the stored product dimension.

    The stored dimension (``dim_product`` in ``out_dir``) starts as the products
    that existed before ``cutoff``; the next version adds only new codes.
    """
    from omniwh.plans import dimensions, upkeep
    upload, existing = _catalog_standins(spark, source_dir, cutoff)
    store = _store(spark, out_dir, "catalogue")
    if store.read("dim_product") is None:
        store.write("dim_product", dimensions.dim_product(existing, now))
    result = upkeep.catalog_insert_new(upload, store.read("dim_product"), now)
    written = spark.read.parquet(store.write("dim_product_staged", result))
    store.write("dim_product", upkeep.with_new_products(
        store.read("dim_product"), written.where("is_new").drop("is_new")))
    return written


def upload_catalog_file(spark, path: str, warehouse_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Add a catalogue file's new products to the stored product dimension.

    ``path`` is a headered CSV file or an .xlsx workbook. Returns the file's rows with
    whether their code was stored before. Nothing is stored if the file cannot be read.
    """
    from omniwh.plans import upkeep
    store = _store(spark, warehouse_dir, "catalogue")
    products = StoredWarehouse(spark, warehouse_dir).dim_product
    upload = stored(upkeep.read_catalog_upload(spark, path), "upload")
    new = upkeep.catalog_insert_new(upload.where("master_product_code is not null")
                                          .dropDuplicates(["master_product_code"]), products, now)
    store.write("dim_product", upkeep.with_new_products(products, new.where("is_new").drop("is_new")))
    codes = products.select("master_product_code", F.lit(True).alias("found"))
    return upload.join(codes, "master_product_code", "left").select(
        *upkeep.UPLOAD_COLUMNS, F.coalesce("found", F.lit(False)).alias("exists_in_db"))


def match_customers(spark, source_dir) -> DataFrame:
    from omniwh.plans import upkeep
    cand, existing = upkeep.customer_candidates(Extracts(spark, source_dir).shopper_accounts)
    return upkeep.match_customers(cand, existing)


def register_customers(spark, source_dir, now=DEFAULT_NOW,
                       out_dir: str | None = None) -> DataFrame:
    """Register marketplace customers at the till and append the accepted ones.

    The till's customer table (``pos_customers`` in ``out_dir``) starts as the
    'pos' accounts; accepted candidates are appended under their new ids.
    """
    from omniwh.plans import upkeep
    cand, existing = upkeep.customer_candidates(Extracts(spark, source_dir).shopper_accounts)
    store = _store(spark, out_dir, "customers")
    if store.read("pos_customers") is None:
        store.write("pos_customers", existing.select("customer_id", "name", "region"))
    # Checked and numbered against the stored table, which holds earlier registrations.
    stored = store.read("pos_customers").withColumn("_key", fold("name"))
    written = spark.read.parquet(store.write("customer_registrations",
                                             upkeep.register_customers(cand, stored, now)))
    added = written.where(F.col("reject_reason").isNull()).select(
        F.col("new_customer_id").alias("customer_id"), "name", "region")
    store.write("pos_customers", store.read("pos_customers").unionByName(added))
    return written


def match_products(spark, source_dir) -> DataFrame:
    from omniwh.plans import upkeep
    cand, existing = upkeep.product_candidates(Extracts(spark, source_dir).channel_listings)
    return upkeep.match_products(cand, existing)


def register_products(spark, source_dir, now=DEFAULT_NOW,
                      out_dir: str | None = None) -> DataFrame:
    """Register marketplace listings as till products and append the accepted ones.

    The till's product table (``pos_products`` in ``out_dir``) starts as the
    current 'pos' listings; accepted candidates are appended under their new ids.
    """
    from omniwh.plans import upkeep
    cand, existing = upkeep.product_candidates(Extracts(spark, source_dir).channel_listings)
    store = _store(spark, out_dir, "products")
    if store.read("pos_products") is None:
        store.write("pos_products", existing.select("product_id", "sku", "name", "cost", "price"))
    # Checked and numbered against the stored table, which holds earlier registrations.
    stored = store.read("pos_products").withColumn("_sku", fold("sku")) \
        .withColumn("_name", fold("name"))
    written = spark.read.parquet(store.write("product_registrations",
                                             upkeep.register_products(cand, stored, now)))
    added = written.where(F.col("reject_reason").isNull()).select(
        F.col("new_product_id").alias("product_id"), "sku", "name", "cost", "price")
    store.write("pos_products", store.read("pos_products").unionByName(added))
    return written


def patch_products(spark, source_dir, now=DEFAULT_NOW) -> DataFrame:
    from omniwh.plans import upkeep
    listings = Extracts(spark, source_dir).channel_listings
    products, patches = upkeep.product_versions_as_patches(
        listings.where(F.col("channel") == "pos"))
    return upkeep.apply_patches(products, patches, "product_id", upkeep.PATCH_FIELDS, now)


def publish_channel_listings(spark, source_dir) -> DataFrame:
    from omniwh.plans import upkeep
    wh = Warehouse(spark, source_dir)
    return upkeep.publish_channel_listings(wh.src.catalog_master, wh.bridge,
                                           wh.src.channel_listings)


# Point of sale -------------------------------------------------------------------

def _checkout(spark, source_dir):
    from omniwh.plans.pos import Checkout
    s = Extracts(spark, source_dir)
    return Checkout(s.pos_cart_events, s.channel_listings, s.pos_receipts, s.pos_receipt_lines,
                    s.pos_stock_moves)


def parse_carts(spark, source_dir) -> DataFrame:
    from omniwh.plans import pos
    return pos.cart_lines(pos.parse_cart_events(Extracts(spark, source_dir).pos_cart_events))


def cart_headers(spark, source_dir) -> DataFrame:
    from omniwh.plans import pos
    return pos.cart_headers(pos.parse_cart_events(Extracts(spark, source_dir).pos_cart_events))


def validate_carts(spark, source_dir, out_dir: str | None = None) -> DataFrame:
    """Tag every cart with its first failed rule and write the rejected ones to quarantine.

    Rejected carts, with reason and payload, go to table ``cart_quarantine`` in
    ``out_dir`` (a new folder under the checkpoint folder by default).
    """
    from omniwh.plans import pos

    parsed = pos.parse_cart_events(Extracts(spark, source_dir).pos_cart_events)
    store = _store(spark, out_dir, "carts")
    store.write("cart_quarantine", pos.rejected_carts(parsed))
    return pos.validate_carts(parsed)


def checkout_rejections(spark, source_dir, out_dir: str | None = None) -> DataFrame:
    """Check out all carts into stored tables; returns the quarantine of rejected carts.

    Receipts, lines, movements, payments and the quarantine are written to
    ``out_dir`` (a new folder under the checkpoint folder by default).
    """
    from omniwh.streaming.checkout import write_checkout

    store = _store(spark, out_dir, "checkout")
    write_checkout(_checkout(spark, source_dir), store)
    return store.read("cart_quarantine").select("cart_id", "sold_at", "payload", "reject_reason")


def consolidate_cart(spark, source_dir) -> DataFrame:
    from omniwh.plans import pos
    parsed = pos.parse_cart_events(Extracts(spark, source_dir).pos_cart_events)
    return pos.consolidate_cart(pos.cart_lines(pos.accepted_carts(parsed)))


def checkout_receipts(spark, source_dir) -> DataFrame:
    return _checkout(spark, source_dir).receipts


def checkout_lines(spark, source_dir) -> DataFrame:
    return _checkout(spark, source_dir).receipt_lines


def checkout_movements(spark, source_dir) -> DataFrame:
    return _checkout(spark, source_dir).movements


def checkout_payments(spark, source_dir) -> DataFrame:
    return _checkout(spark, source_dir).payments


def store_search_tables(spark, source_dir, warehouse_dir: str) -> None:
    """Store current receipts and till products so that text searches read only what may match."""
    from omniwh.operators.versions import latest
    from omniwh.plans import pos
    from omniwh.sources.text_index import write_searchable
    s, store = Extracts(spark, source_dir), _store(spark, warehouse_dir, "search")
    write_searchable(store, "receipt_search", latest(s.pos_receipts, ["receipt_id"], "ingested_at"), "receipt_id",
                     ["receipt_id", "customer_id", "cashier_id"])
    write_searchable(store, "product_search", pos.current_pos_products(s.channel_listings), "product_id", ["sku", "name"])


def _may_match(spark, warehouse_dir, table, q, key) -> DataFrame:
    from omniwh.plans.pos import contains_pattern
    from omniwh.sources.text_index import search_candidates
    return search_candidates(_store(spark, warehouse_dir, ""), table, contains_pattern(q or ""), key)


def search_receipts(spark, source_dir, start="2025-03-01T00:00:00Z", end="2025-03-08T00:00:00Z",
                    store_id="POS001", q="0001", limit=50, offset=0, warehouse_dir=None) -> DataFrame:
    """One page of matching receipts, from the tables of :func:`store_search_tables` if ``warehouse_dir`` has them."""
    from omniwh.plans import pos
    s = Extracts(spark, source_dir)
    receipts = _may_match(spark, warehouse_dir, "receipt_search", q, "receipt_id") if warehouse_dir else s.pos_receipts
    return pos.search_receipts(receipts, s.pos_stores, start, end, store_id, q, limit, offset)


def indexed_receipt_search(spark, source_dir, start=None, end=None, store_id=None, q="0001", limit=50, offset=0,
                           warehouse_dir: str | None = None) -> DataFrame:
    """Search the receipts of all time and stores through a stored index, which is made where it is missing."""
    from omniwh.session import scratch_dir
    warehouse_dir = warehouse_dir or scratch_dir(spark, "search")
    if "receipt_search_pieces" not in _store(spark, warehouse_dir, "").versions():
        store_search_tables(spark, source_dir, warehouse_dir)
    return search_receipts(spark, source_dir, start, end, store_id, q, limit, offset, warehouse_dir)


def receipt_detail(spark, source_dir, receipt_ids: DataFrame | None = None,
                   store_id="POS001", day="2025-03-01") -> DataFrame:
    """Lines of ``receipt_ids``; by default every receipt of one store on one UTC day."""
    from omniwh.functions import day_range
    from omniwh.plans import pos
    s = Extracts(spark, source_dir)
    if receipt_ids is None:
        receipt_ids = s.pos_receipts.where((F.col("store_id") == store_id)
                                           & day_range("sold_at", day, day)).select("receipt_id")
    return pos.receipt_detail(s.pos_receipt_lines, receipt_ids,
                              pos.current_pos_products(s.channel_listings))


def search_products(spark, source_dir, q="sneak", limit=50, warehouse_dir=None) -> DataFrame:
    """Matching till products, from the tables of :func:`store_search_tables` if ``warehouse_dir`` has them."""
    from omniwh.plans import pos
    products = (_may_match(spark, warehouse_dir, "product_search", q, "product_id") if warehouse_dir
                else pos.current_pos_products(Extracts(spark, source_dir).channel_listings))
    return pos.search_products(products, q, limit)


def terminal_directory(spark, source_dir, store_id="POS001", q=None) -> DataFrame:
    """The till's terminal list for one store: terminals seen on its receipts."""
    from omniwh.plans import pos
    return pos.directory(Extracts(spark, source_dir).pos_receipts, "terminal_id", None, "store_id", store_id, q)


def cashier_directory(spark, source_dir, store_id="POS001", q=None) -> DataFrame:
    """The till's cashier list for one store: cashiers seen on its receipts."""
    from omniwh.plans import pos
    return pos.directory(Extracts(spark, source_dir).pos_receipts, "cashier_id", None, "store_id", store_id, q)


def entity_directory(spark, source_dir, q="an") -> DataFrame:
    from omniwh.plans import pos
    return pos.entity_directory(Extracts(spark, source_dir).shopper_accounts, q)


# Loads, exports and ad-hoc access ------------------------------------------------

def load_warehouse(spark, source_dir, warehouse_dir: str | None = None,
                   now=DEFAULT_NOW) -> DataFrame:
    """Load the whole warehouse; with no folder given, a new one under the checkpoint folder."""
    from omniwh.plans.load import load_warehouse as load
    from omniwh.session import scratch_dir
    return load(spark, source_dir, warehouse_dir or scratch_dir(spark, "warehouse"), now)


def nightly_load(spark, source_dir, since="2025-12-01T00:00:00Z", warehouse_dir: str | None = None) -> DataFrame:
    """Merge newly arrived order and receipt rows into the stored order fact; returns the orders that changed.

    A folder without an order fact (a new one by default) first gets the rows that arrived before ``since``.
    """
    from omniwh.functions import utc_timestamp
    from omniwh.plans import incremental
    s = Extracts(spark, source_dir)
    store = _store(spark, warehouse_dir, "orders")
    if store.read(incremental.FOLDS) is None:
        before = F.col("ingested_at") < F.lit(utc_timestamp(since))
        incremental.load_new_orders(store, s.marketplace_orders.where(before), s.pos_receipts.where(before),
                                    s.shopper_accounts, s.pos_stores)
    return incremental.load_new_orders(store, s.marketplace_orders, s.pos_receipts, s.shopper_accounts, s.pos_stores)


def export_channel_extracts(spark, source_dir, out_dir: str | None = None) -> DataFrame:
    from omniwh.session import scratch_dir
    from omniwh.sources import csv_files
    s = Extracts(spark, source_dir)
    tables = {name: getattr(s, name) for name in csv_files.EXPORT_TABLES}
    return csv_files.export_channel_extracts(tables, out_dir or scratch_dir(spark, "extracts"))


def warehouse_sql(spark, source_dir, sql: str | None = None, args=None, warehouse_dir=None) -> DataFrame:
    """Caller SQL over the warehouse tables; by default orders and revenue by channel and status.

    The tables are those stored in ``warehouse_dir``, if given, else plans over the
    raw extracts; campaigns always come from the extracts.
    """
    from omniwh.plans import adhoc
    jobs = (fact_orders, fact_order_items, fact_refunds, fact_inventory, dim_product, dim_customer,
            dim_store, dim_channel, dim_date, dim_campaign, fx_rates, bridge_products)
    if sql is None:
        sql = adhoc.ORDERS_BY_STATUS_SQL
        args = args or {"start": dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
                        "end": dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)}
    named = [job for job in jobs if job.__name__ in sql.lower()]
    tables = {job.__name__: StoredWarehouse(spark, warehouse_dir).table(job.__name__)
              if warehouse_dir and job is not dim_campaign else job(spark, source_dir) for job in named}
    return adhoc.warehouse_sql(spark, tables, sql, args)


def _loaded(spark, source_dir, warehouse_dir: str | None) -> str:
    """The folder of a loaded warehouse; loads it from the extracts if it holds none."""
    from omniwh.plans.load import TABLE_RULES
    from omniwh.session import scratch_dir
    warehouse_dir = warehouse_dir or scratch_dir(spark, "warehouse")
    if not {t for t, *_ in TABLE_RULES} <= _store(spark, warehouse_dir, "").versions().keys():
        load_warehouse(spark, source_dir, warehouse_dir)
    return warehouse_dir


def stockout_spells(spark, source_dir, start=None, end=None, warehouse_dir=None) -> DataFrame:
    """When each product was out of stock, and for how long, by SQL over the stored warehouse."""
    from omniwh.plans.adhoc import STOCKOUT_SPELLS_SQL
    return warehouse_sql(spark, source_dir, STOCKOUT_SPELLS_SQL,
                         {"start": as_date(start), "end": as_date(end)},
                         _loaded(spark, source_dir, warehouse_dir))


def dashboard_refresh(spark, source_dir, start=None, end=None, warehouse_dir=None) -> DataFrame:
    """Every dashboard report for one date range from the stored warehouse, one row per figure.

    The range defaults to the last 31 days with orders. The warehouse is loaded first
    when ``warehouse_dir`` (a new folder by default) holds none.
    """
    at = _loaded(spark, source_dir, warehouse_dir)
    if start is None or end is None:
        window = report_window(spark, source_dir, warehouse_dir=at).first()
        start, end = start or window.default_start, end or window.max_date
    ranged = {job: job(spark, source_dir, start, end, warehouse_dir=at) for job in (
        dashboard_kpis, revenue_daily, revenue_by_channel, revenue_daily_by_channel_filled,
        top_products, daily_sales_by_category, daily_sales_by_product, region_sales)}
    stock = {job: job(spark, source_dir, warehouse_dir=at) for job in (inventory_health, inventory_by_category)}
    figures = [reports.figures(job.__name__, df) for job, df in {**ranged, **stock}.items()]
    return reduce(DataFrame.unionAll, figures)


# Customers, campaigns and tills ---------------------------------------------------

def link_customer_identities(spark, source_dir, out_dir: str | None = None) -> DataFrame:
    """The bridge from accounts to persons, written as ``bridge_customers`` and returned."""
    s = Extracts(spark, source_dir)
    store = _store(spark, out_dir, "identities")
    store.write("bridge_customers", identities.link_customer_identities(s.shopper_accounts, s.shopper_contacts))
    return store.read("bridge_customers")


def customer_profiles(spark, source_dir) -> DataFrame:
    """One row per person over all channels: accounts, orders, revenue and main channel."""
    return identities.customer_profiles(link_customer_identities(spark, source_dir), Warehouse(spark, source_dir).fact_orders)


def customer_retention(spark, source_dir, warehouse_dir=None) -> DataFrame:
    return behaviour.customer_retention(_tables(spark, source_dir, warehouse_dir).fact_orders)


def companion_products(spark, source_dir, k: int = 5) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    return behaviour.companion_products(wh.src.marketplace_orders, wh.src.pos_receipts,
                                        wh.src.marketplace_order_items, wh.src.pos_receipt_lines,
                                        wh.bridge, k)


def campaign_performance(spark, source_dir) -> DataFrame:
    s = Extracts(spark, source_dir)
    return behaviour.campaign_performance(s.campaigns, s.marketplace_orders)


def till_settlement(spark, source_dir, out_dir: str | None = None) -> DataFrame:
    """Due against paid per terminal and day; payments without a receipt go to ``unmatched_payments``."""
    s = Extracts(spark, source_dir)
    _store(spark, out_dir, "settlement").write(
        "unmatched_payments", settlement.unmatched_payments(s.pos_payments, s.pos_receipts))
    return settlement.till_settlement(s.pos_receipts, s.pos_payments, s.pos_terminals)


def cashier_review(spark, source_dir) -> DataFrame:
    return settlement.cashier_review(Extracts(spark, source_dir).pos_receipts)
