"""The warehouse load: every dimension and fact upserted into stored tables.

Each table is merged with its stored version by its natural key using the
table's own column rules, then written as a new version. Of a table that is
stored by month, only months that differ are written. Running the load
again over its own output with the same inputs leaves every table, and every
surrogate key, unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omniwh.functions import utc_day
from omniwh.operators.upsert import (
    COALESCE, KEEP, LEAST, assign_surrogate_keys, insert_missing, merge_upsert,
    replace_date_window,
)
from omniwh.plans import dimensions, facts, inventory
from omniwh.plans.dimensions import DEFAULT_NOW
from omniwh.plans.model import Warehouse
from omniwh.sources.store import WarehouseStore

# Natural key, surrogate key and column rules of each stored table.
TABLE_RULES = [
    ("dim_channel", ["channel_id"], None, None),
    ("dim_product", ["master_product_code"], "product_sk", {"is_active": KEEP}),
    ("dim_store", ["store_id"], "store_sk", {}),
    ("dim_customer", ["channel", "customer_id"], "customer_sk",
     {"region": COALESCE, "first_seen_at": LEAST}),
    ("bridge_products", ["channel", "product_id"], "bridge_id", {}),
    ("fact_orders", ["order_id"], "order_sk",
     {"order_ts": KEEP, "channel": KEEP, "customer_id": COALESCE, "store_id": COALESCE}),
    ("dim_date", ["date_key"], None, None),
    ("fx_rates", ["date_key", "currency"], None, None),
    ("fact_order_items", ["order_id", "master_product_code"], None, {}),
    ("fact_refunds", ["refund_id", "master_product_code"], None,
     {"order_id": KEEP, "channel": KEEP}),
    ("fact_inventory", ["snapshot_date", "master_product_code"], None, None),
]

PARTITIONS = {"fact_orders": "order_month", "fact_order_items": "order_month",
              "fact_inventory": "snapshot_month"}

# A task makes many days of stock out of each row it reads. It writes up to five years of months
# at once, which takes far less memory than to hold and sort all those days.
OPEN_MONTHS = {"fact_inventory": 60}
INSERT_ONLY = {"dim_channel", "dim_date", "fx_rates"}


def partition_columns(table: str, df: DataFrame) -> DataFrame:
    if table in ("fact_orders", "fact_order_items"):
        return df.withColumn("order_month", F.trunc(utc_day("order_ts"), "month"))
    if table == "fact_inventory":
        return df.withColumn("snapshot_month", F.trunc("snapshot_date", "month"))
    return df


def strip_partition_columns(df: DataFrame | None) -> DataFrame | None:
    if df is None:
        return None
    return df.drop("order_month", "snapshot_month")


def write_table(store: WarehouseStore, table: str, df: DataFrame, by_month: bool = False) -> DataFrame:
    """Write a version of ``table`` in the layout that every job expects; returns the stored rows.

    Rows of a month are brought together first, large months in several tasks,
    so that each task writes few files; ``by_month`` says that ``df`` has them so already.
    """
    month = PARTITIONS.get(table)
    df = partition_columns(table, df)
    store.write(table, df.hint("rebalance", month) if month and not by_month else df, month,
                OPEN_MONTHS.get(table, 0))
    return store.read(table)


def replace_months(store: WarehouseStore, table: str, df: DataFrame, months: list, by_month: bool = False) -> DataFrame:
    """Write only ``months`` (dates) of a stored table anew, from ``df``; returns the stored rows.

    ``by_month`` is that of :func:`write_table`.
    """
    month = PARTITIONS[table]
    rows = partition_columns(table, df).where(F.col(month).isin(months)) if months else df
    store.replace_parts(table, rows.hint("rebalance", month) if months and not by_month else rows, month, months,
                        OPEN_MONTHS.get(table, 0))
    return store.read(table)


def changed_months(table: str, stored: DataFrame, merged: DataFrame) -> list:
    """Months in which two tables have different rows, found by one count and checksum a month."""
    month = PARTITIONS[table]
    columns = [F.col(c) for c in sorted(set(merged.columns) - {month})]
    hashed = F.xxhash64(*columns)

    def sums(df: DataFrame, sign: int) -> DataFrame:
        df = partition_columns(table, df).groupBy(month).agg(
            F.count("*").alias("rows"), F.bit_xor(hashed).alias("mixed"),
            F.sum(F.shiftright(hashed, 16)).alias("total"))
        return df.select(month, F.col("rows") * sign, F.col("mixed"), F.col("total") * sign)

    both = sums(stored, -1).toDF(month, "rows", "mixed", "total").union(sums(merged, 1))
    return [r[0] for r in both.groupBy(month).agg(
        F.sum("rows").alias("rows"), F.bit_xor("mixed").alias("mixed"), F.sum("total").alias("total"))
        .where("rows != 0 or mixed != 0 or total != 0").select(month).collect()]


def _merge(table: str, stored: DataFrame | None, fresh: DataFrame, keys, sk, rules,
           window=None) -> DataFrame:
    if table == "fact_inventory":
        return replace_date_window(stored, fresh, "snapshot_date", *window)
    if table in INSERT_ONLY:
        return insert_missing(stored, fresh, keys)
    merged = merge_upsert(stored, fresh, keys, rules)
    if sk is None:
        return merged
    base = stored.select(*keys, sk) if stored is not None else None
    keyed = assign_surrogate_keys(base, merged.drop(sk) if sk in merged.columns else merged,
                                  keys, sk)
    return keyed.select(sk, *[c for c in keyed.columns if c != sk])


def load_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str, now=DEFAULT_NOW,
                   stock_start=None, stock_end=None) -> DataFrame:
    """Load all raw extracts into the stored warehouse; returns (table_name, row_count).

    Tables are loaded in dependency order and each later table is computed from
    the stored versions just written (the facts from the stored bridge and
    order fact), so no upstream table is recomputed and the facts agree with
    the dimensions they were loaded against. Each table commits on its own: a
    failure leaves every earlier table loaded and every later one at its
    previous version.
    """
    wh = Warehouse(spark, source_dir, now)
    store = WarehouseStore(spark, warehouse_dir)
    loaded: dict[str, DataFrame] = {}
    counts = []
    rules = {t: (keys, sk, r) for t, keys, sk, r in TABLE_RULES}
    window = None

    def fresh_rows(table: str, new: bool) -> DataFrame:
        nonlocal window
        if table in ("dim_channel", "dim_product", "dim_store", "dim_customer"):
            return getattr(wh, table)
        if table == "bridge_products":
            return wh.bridge
        if table == "fact_orders":
            src = wh.src
            return facts.fact_orders(src.marketplace_orders, src.pos_receipts, src.shopper_accounts, src.pos_stores, by_id=new)
        orders = loaded["fact_orders"]
        if window is None:
            window = inventory.stock_window(orders, stock_start, stock_end)
        if table == "dim_date":
            return dimensions.dim_date(orders, *window)
        if table == "fx_rates":
            return dimensions.fx_rates(orders, *window)
        bridge = loaded["bridge_products"]
        if table == "fact_order_items":
            return facts.fact_order_items(wh.sale_lines, orders, bridge, True, by_month=new)
        if table == "fact_refunds":
            return facts.fact_refunds(wh.src.marketplace_refunds, wh.src.marketplace_order_items,
                                      bridge, orders)
        sold = inventory.daily_units_sold(loaded["fact_order_items"], orders, *window)
        moved = inventory.daily_stock_movements(wh.src.pos_stock_moves, bridge, *window)
        return inventory.fact_inventory(loaded["dim_product"],
                                        inventory.daily_stock_deltas(sold, moved), *window, by_month=True)

    for table, *_ in TABLE_RULES:
        keys, sk, table_rules = rules[table]
        stored = strip_partition_columns(store.read(table))
        merged = _merge(table, stored, fresh_rows(table, stored is None), keys, sk, table_rules, window)
        if stored is not None and table in PARTITIONS:
            written = replace_months(store, table, merged, changed_months(table, stored, merged))
        else:
            written = write_table(store, table, merged, by_month=table in ("fact_order_items", "fact_inventory"))
        counts.append((table, written.count()))
        loaded[table] = strip_partition_columns(written)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


class StoredWarehouse:
    """The tables that reports use of :class:`Warehouse`, read from a loaded warehouse folder.

    Orders, order lines and stock keep their month partition columns, so that a
    date range reads only its months.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self.store = WarehouseStore(spark, warehouse_dir)

    def table(self, name: str) -> DataFrame:
        df = self.store.read(name)
        if df is None:
            raise ValueError(f"{self.store.root} holds no table {name}; load the warehouse first")
        return df

    fact_orders = property(lambda self: self.table("fact_orders"))
    fact_order_items_timed = property(lambda self: self.table("fact_order_items"))
    fact_order_items = property(lambda self: self.table("fact_order_items").drop("order_ts", "order_month"))
    fact_refunds = property(lambda self: self.table("fact_refunds"))
    dim_product = property(lambda self: self.table("dim_product"))
    dim_customer = property(lambda self: self.table("dim_customer"))
    dim_store = property(lambda self: self.table("dim_store"))
    bridge = property(lambda self: self.table("bridge_products"))

    def stock_window(self, start=None, end=None):
        return inventory.stock_window(self.fact_orders, start, end)

    def daily_units_sold(self, start=None, end=None) -> DataFrame:
        return inventory.daily_units_sold(self.fact_order_items_timed, self.fact_orders, start, end)

    def latest_stock(self, start=None, end=None) -> DataFrame:
        """Stock on the table's latest day, or on the latest one up to ``end``."""
        stock = self.table("fact_inventory")
        if end is not None:
            stock = stock.where(F.col("snapshot_date") <= F.lit(end))
        day = stock.agg(F.max("snapshot_date")).first()[0]
        return stock.where((F.col("snapshot_date") == F.lit(day))
                           & (F.col("snapshot_month") == F.trunc(F.lit(day), "month"))).drop("snapshot_month")
