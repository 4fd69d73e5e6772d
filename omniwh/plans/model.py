"""The warehouse as a lazily built set of DataFrames over one folder of raw extracts.

Each property is a DataFrame plan; nothing runs until a report or a writer
asks for rows. Reports can equally run over stored tables: they only need
DataFrames with the warehouse columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from omniwh.plans import dimensions, facts, inventory
from omniwh.sources.extracts import Extracts


class Warehouse:
    def __init__(self, spark: SparkSession, source_dir: str, now=dimensions.DEFAULT_NOW):
        self.spark = spark
        self.src = Extracts(spark, source_dir)
        self.now = now

    @cached_property
    def dim_channel(self) -> DataFrame:
        s = self.src
        return dimensions.dim_channel(s.channel_listings, s.shopper_accounts, s.marketplace_orders)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.src.catalog_master, self.now)

    @cached_property
    def dim_store(self) -> DataFrame:
        return dimensions.dim_store(self.src.pos_stores)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.src.shopper_accounts)

    @cached_property
    def dim_campaign(self) -> DataFrame:
        return dimensions.dim_campaign(self.src.campaigns, self.src.marketplace_orders)

    @cached_property
    def bridge(self) -> DataFrame:
        s = self.src
        return facts.bridge_products(s.channel_listings, s.listing_overrides, s.catalog_master)

    @cached_property
    def fact_orders(self) -> DataFrame:
        s = self.src
        return facts.fact_orders(s.marketplace_orders, s.pos_receipts, s.shopper_accounts,
                                 s.pos_stores)

    @cached_property
    def sale_lines(self) -> DataFrame:
        return facts.sale_lines(self.src.marketplace_order_items, self.src.pos_receipt_lines)

    @cached_property
    def fact_order_items_timed(self) -> DataFrame:
        """The line fact with each line's order time, for day-based reports."""
        return facts.fact_order_items(self.sale_lines, self.fact_orders, self.bridge, True)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self.fact_order_items_timed.drop("order_ts")

    @cached_property
    def fact_order_items_listed(self) -> DataFrame:
        """The line fact with each line's order time and listing."""
        return facts.fact_order_items(self.sale_lines, self.fact_orders, self.bridge, True, True)

    @cached_property
    def fact_refunds(self) -> DataFrame:
        return facts.fact_refunds(self.src.marketplace_refunds, self.src.marketplace_order_items,
                                  self.bridge, self.fact_orders)

    def dim_date(self, stock_start=None, stock_end=None) -> DataFrame:
        return dimensions.dim_date(self.fact_orders, stock_start, stock_end)

    def fx_rates(self, stock_start=None, stock_end=None) -> DataFrame:
        return dimensions.fx_rates(self.fact_orders, stock_start, stock_end)

    @cached_property
    def order_times(self) -> DataFrame:
        return facts.first_order_times(self.src.marketplace_orders, self.src.pos_receipts)

    def stock_window(self, start=None, end=None):
        return inventory.stock_window(self.order_times, start, end)

    def daily_units_sold(self, start=None, end=None) -> DataFrame:
        return inventory.daily_units_sold(self.fact_order_items_timed, self.fact_orders, start, end)

    def daily_stock_movements(self, start=None, end=None) -> DataFrame:
        return inventory.daily_stock_movements(self.src.pos_stock_moves, self.bridge, start, end)

    def daily_stock_deltas(self, start=None, end=None) -> DataFrame:
        return inventory.daily_stock_deltas(self.daily_units_sold(start, end),
                                            self.daily_stock_movements(start, end))

    def fact_inventory(self, start=None, end=None, by_month: bool = False) -> DataFrame:
        start, end = self.stock_window(start, end)
        return inventory.fact_inventory(self.dim_product, self.daily_stock_deltas(start, end),
                                        start, end, by_month)

    def stock_spans(self, start=None, end=None) -> DataFrame:
        start, end = self.stock_window(start, end)
        return inventory.stock_spans(self.dim_product, self.daily_stock_deltas(start, end), start, end)

    def latest_stock(self, start=None, end=None) -> DataFrame:
        """The stock table's rows on its latest day (the window's end), without the daily grid."""
        start, end = self.stock_window(start, end)
        return inventory.stock_on_last_day(self.dim_product, self.daily_stock_deltas(start, end),
                                           start, end)
