"""Listing bridge and the order, order-line and refund facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omniwh.functions import ustrip, utc_day
from omniwh.operators.versions import latest, version_order
from omniwh.schemas import MONEY

def current_listings(listings: DataFrame) -> DataFrame:
    """Each listing (channel, product_id) at its newest version; a null time ranks lowest."""
    return latest(listings, ["channel", "product_id"], "updated_at")


def latest_listing_cost(listings: DataFrame) -> DataFrame:
    """Unit cost of every listing from its newest version; a null cost is 0."""
    cur = current_listings(listings)
    return cur.select("channel", "product_id",
                      F.coalesce(F.col("cost"), F.lit(0).cast(MONEY)).alias("unit_cost"))


def bridge_products(listings: DataFrame, overrides: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match every listing's current version to a master product code.

    The first hit wins: an override whose code exists; the stripped SKU; the
    text after the stripped SKU's last '-'. Case-sensitive; empty text never
    matches; unmatched listings are left out.

    Each listing yields up to three candidate codes, all checked against the
    catalogue in one join; the best-ranked hit per listing is then kept with a
    grouped ``min_by`` that also carries the listing's current fields, so the
    listings are folded and shuffled once.
    """
    cur = current_listings(listings)
    fields = F.struct(F.col("sku").alias("source_sku"), F.col("name").alias("source_name"),
                      F.col("cost").alias("cost_native"), F.col("price").alias("price_native"),
                      F.col("currency").alias("currency_native"), F.col("updated_at"))
    override = (overrides.select("channel", F.col("source_product_id").alias("product_id"),
                                 F.col("master_product_code").alias("_override"))
                         .dropDuplicates(["channel", "product_id"]))
    stripped = ustrip("sku")
    candidates = (cur.join(override, ["channel", "product_id"], "left")
                     .select("channel", "product_id", fields.alias("l"), F.explode(F.array(
                         F.struct(F.lit(1).alias("rank"), F.lit("override").alias("rule"),
                                  F.col("_override").alias("code")),
                         F.struct(F.lit(2).alias("rank"), F.lit("exact").alias("rule"),
                                  stripped.alias("code")),
                         F.struct(F.lit(3).alias("rank"), F.lit("suffix").alias("rule"),
                                  F.substring_index(stripped, "-", -1).alias("code")),
                     )).alias("c"))
                     .where(F.col("c.code").isNotNull() & (F.col("c.code") != "")))
    codes = catalog.select(F.col("master_product_code").alias("_code"))
    hits = candidates.join(codes, F.col("c.code") == F.col("_code"))
    best = hits.groupBy("channel", "product_id").agg(
        F.min_by(F.struct(F.col("c.code").alias("code"), F.col("c.rule").alias("rule"),
                          F.col("l")), F.col("c.rank")).alias("m"))
    return best.select(
        "channel", "product_id",
        F.col("m.code").alias("master_product_code"),
        F.col("m.rule").alias("match_rule"),
        *[F.col(f"m.l.{c}").alias(c) for c in ("source_sku", "source_name", "cost_native",
                                               "price_native", "currency_native", "updated_at")])


def known_customers(accounts: DataFrame) -> DataFrame:
    """Distinct (channel, customer_id) of the customer extracts, with a marker."""
    return (accounts.select(F.col("channel").alias("_kc"), F.col("customer_id").alias("_kid"))
                    .distinct().withColumn("_known", F.lit(True)))


def marketplace_order_versions(orders: DataFrame) -> DataFrame:
    """Marketplace order rows in the common version shape.

    Versions rank by (updated_at, ingested_at).
    """
    zero = F.lit(0).cast(MONEY)
    gross = F.coalesce(F.col("total_amount"), zero)
    return orders.select(
        "order_id", "channel",
        F.struct(F.col("updated_at").alias("o1"), F.col("ingested_at").alias("o2")).alias("ord"),
        F.col("created_at").alias("created_ts"),
        F.col("buyer_id").alias("customer_id"),
        F.lit(None).cast("string").alias("store_id"),
        "status", "currency",
        gross.alias("gross"),
        (gross - F.coalesce(F.col("voucher_amount"), zero)).cast(MONEY).alias("net"),
        "shipping_fee", "tax_total", "voucher_amount")


def receipt_versions(receipts: DataFrame) -> DataFrame:
    """Till receipt rows in the common version shape; versions rank by ingested_at.

    Gross is the grand total; net is subtotal minus discounts (tax and shipping
    excluded, so it can be negative); the voucher is the discount total.
    """
    zero = F.lit(0).cast(MONEY)
    return receipts.select(
        F.col("receipt_id").alias("order_id"), F.lit("pos").alias("channel"),
        F.struct(F.col("ingested_at").alias("o1"), F.col("ingested_at").alias("o2")).alias("ord"),
        F.col("sold_at").alias("created_ts"),
        "customer_id", "store_id", "status", "currency",
        F.coalesce(F.col("grand_total"), zero).alias("gross"),
        (F.coalesce(F.col("subtotal"), zero) - F.coalesce(F.col("discount_total"), zero))
        .cast(MONEY).alias("net"),
        "shipping_fee", "tax_total", F.col("discount_total").alias("voucher_amount"))


#: Customer ids that tills use for sales without a customer; they are by far the most frequent ones.
PLACEHOLDER_CUSTOMERS = ("WALKIN",)
_SALTS = 64


def resolve_versions(versions: DataFrame, accounts: DataFrame, stores: DataFrame,
                     frequent: Sequence[str] = PLACEHOLDER_CUSTOMERS) -> DataFrame:
    """Mark whether each version's customer and store ids are known.

    A customer is known when the id is an account of the same channel; a store
    when it is on the store list. Works on batch and streaming versions alike
    (a stream-static left join). Versions without a customer and those of ``frequent``
    ids are spread over many join keys by their order, so that no task gets them all.
    """
    is_frequent = lambda c: F.col(c).isin(list(frequent))
    known = known_customers(accounts).withColumn("_salt", F.explode(F.when(
        is_frequent("_kid"), F.sequence(F.lit(0), F.lit(_SALTS - 1))).otherwise(F.array(F.lit(0)))))
    salt = F.when(is_frequent("customer_id"), F.pmod(F.xxhash64("order_id"), F.lit(_SALTS))).otherwise(0).cast("int")
    customer = F.coalesce("customer_id", F.concat(F.lit("\0"), "order_id"))
    store_ids = stores.select(F.col("store_id").alias("_sid")).distinct() \
        .withColumn("_store_known", F.lit(True))
    return (versions
            .join(store_ids, F.col("store_id") == F.col("_sid"), "left")
            .join(known, (F.col("channel") == F.col("_kc")) & (customer == F.col("_kid"))
                  & (salt == F.col("_salt")), "left")
            .select(*versions.columns,
                    F.coalesce(F.col("_known"), F.lit(False)).alias("customer_known"),
                    F.coalesce(F.col("_store_known"), F.lit(False)).alias("store_known")))


def version_state(resolved: DataFrame) -> DataFrame:
    """Fold an order's versions into mergeable parts, each a struct led by its version rank.

    cur is the greatest version, first the least; cust and store are the
    greatest versions with a known id. Every part is a plain max or min, so the
    fold runs as a partial aggregate, in batch or as streaming state, and two
    folds merge with greatest/least.
    """
    return resolved.groupBy("order_id").agg(
        F.max(F.struct("ord", "status", "currency", "gross", "net", "shipping_fee",
                       "tax_total", "voucher_amount")).alias("cur"),
        F.min(F.struct("ord", "created_ts", "channel")).alias("first"),
        F.max(F.when(F.col("customer_known"), F.struct("ord", "customer_id"))).alias("cust"),
        F.max(F.when(F.col("store_known"), F.struct("ord", "store_id"))).alias("store"))


FACT_ORDER_COLUMNS = ["order_id", "channel", "customer_id", "store_id", "order_ts", "status",
                      "currency", "order_total_gross", "order_total_net", "shipping_fee",
                      "tax_total", "voucher_amount"]


def order_fact_columns() -> list[Column]:
    """The columns of the order fact, read off a folded order."""
    return [F.col(source).alias(name) for name, source in (
        ("order_id", "order_id"), ("channel", "first.channel"), ("customer_id", "cust.customer_id"),
        ("store_id", "store.store_id"), ("order_ts", "first.created_ts"), ("status", "cur.status"),
        ("currency", "cur.currency"), ("order_total_gross", "cur.gross"), ("order_total_net", "cur.net"),
        ("shipping_fee", "cur.shipping_fee"), ("tax_total", "cur.tax_total"), ("voucher_amount", "cur.voucher_amount"))]


def fact_orders_from_state(state: DataFrame) -> DataFrame:
    """The order fact row of each folded order."""
    return state.select(*order_fact_columns())


def order_versions(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """All marketplace order and till receipt versions in one shape."""
    return marketplace_order_versions(orders).unionByName(receipt_versions(receipts))


def first_order_times(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """The ``order_ts`` of every order alone, without looking up customers and stores."""
    return (order_versions(orders, receipts).groupBy("order_id")
            .agg(F.min(F.struct("ord", "created_ts"))["created_ts"].alias("order_ts")))


def fact_orders(orders: DataFrame, receipts: DataFrame, accounts: DataFrame,
                stores: DataFrame, by_id: bool = False) -> DataFrame:
    """One current row per marketplace order and till receipt.

    status, currency and amounts come from the latest version; order_ts and
    channel from the first; the customer (store) is the id of the latest
    version whose id is known. Exact repeats of a version change nothing.
    With ``by_id``, versions meet in ranges of order ids, so that sorting the orders by id
    shuffles nothing more.
    """
    resolved = resolve_versions(order_versions(orders, receipts), accounts, stores)
    return fact_orders_from_state(version_state(resolved.repartitionByRange("order_id") if by_id else resolved))


def resolve_customer_keys(orders: DataFrame, receipts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each distinct (channel, order_id, raw customer id) with whether the id is a known account."""
    raw = (orders.select("channel", "order_id", F.col("buyer_id").alias("raw_customer_id"))
           .unionByName(receipts.select(F.lit("pos").alias("channel"),
                                        F.col("receipt_id").alias("order_id"),
                                        F.col("customer_id").alias("raw_customer_id")))
           .distinct())
    known = known_customers(accounts)
    return raw.join(known, (F.col("channel") == F.col("_kc"))
                    & (F.col("raw_customer_id") == F.col("_kid")), "left").select(
        "channel", "order_id", "raw_customer_id",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"))


# What reports and checks use of a line; versions of equal age are told apart by these too.
LINE_VALUES = ("channel", "order_id", "product_id", "qty", "price", "discount", "shipping_fee", "tax")


def current_order_items(items: DataFrame, columns: Sequence[str] = LINE_VALUES) -> DataFrame:
    """Ids and values of marketplace lines at their newest version per item_id.

    The first few of ``LINE_VALUES`` as ``columns`` pick the same versions with less to shuffle.
    """
    return latest(items, ["item_id"], "updated_at", columns=columns)


def sale_lines(items: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Marketplace and till lines in one shape.

    Columns: line_ref, channel, order_id, product_id, qty, price, discount.

    Marketplace lines are taken at their newest version. Repeats of till lines stay:
    the line fact keeps one line per order and product anyway.
    """
    market = current_order_items(items, LINE_VALUES[:6]).withColumnRenamed("item_id", "line_ref")
    till = receipt_lines.select(
        F.col("line_id").alias("line_ref"), F.lit("pos").alias("channel"),
        F.col("receipt_id").alias("order_id"), "product_id", "qty",
        F.col("unit_price").alias("price"), F.col("line_discount").alias("discount"))
    return market.unionByName(till)


def fact_order_items(lines: DataFrame, fact_orders_df: DataFrame, bridge: DataFrame,
                     with_order_ts: bool = False, with_listing: bool = False,
                     by_month: bool = False) -> DataFrame:
    """Order-line fact per (order_id, master product) with net revenue, cost and margin.

    ``lines`` is the output of :func:`sale_lines`. A line counts only if its
    order is in the order fact with the same channel and its listing is bridged.
    Discount is per unit. When several lines share an order and product, the one
    with the greatest line reference wins; nothing is summed. With
    ``with_order_ts`` the order time is kept, so day-based reports need no
    second join to the order fact, and with ``with_listing`` the line's product_id.
    With ``by_month``, the lines of a month are brought together, for a table stored by month,
    before they have the amounts that follow from their other columns.
    """
    orders = fact_orders_df.select("order_id", F.col("channel").alias("_channel"), "order_ts")
    listing = bridge.select("channel", "product_id", "master_product_code",
                            F.coalesce(F.col("cost_native"), F.lit(0).cast(MONEY))
                            .alias("unit_cost"))
    # Orders come last and by their id alone, so that the lines of an order stay together for the aggregate.
    same_channel = F.coalesce(F.col("channel") == F.col("_channel"), F.lit(False))
    kept = lines.join(listing, ["channel", "product_id"]).join(orders, "order_id").where(same_channel)
    zero = F.lit(0)
    qty = F.coalesce(F.col("qty"), zero)
    revenue = ((F.coalesce(F.col("price"), zero) - F.coalesce(F.col("discount"), zero)) * qty) \
        .cast(MONEY)
    cost = (F.col("unit_cost") * qty).cast(MONEY)
    values = ["channel", "qty", "price", "discount", "cost", "order_ts", *["product_id"] * with_listing]
    row = F.struct(*[cost.alias(c) if c == "cost" else F.col(c) for c in values])
    g = kept.groupBy("order_id", "master_product_code").agg(
        F.max(F.struct(F.col("line_ref"), row.alias("row")))["row"].alias("r"))
    found = g.select("order_id", "master_product_code", *[F.col(f"r.{c}").alias(c) for c in values])
    if by_month:
        found = found.withColumn("order_month", F.trunc(utc_day("order_ts"), "month")).hint("rebalance", "order_month")
    extra = ["order_ts"] * with_order_ts + ["product_id"] * with_listing
    return found.select("order_id", "master_product_code", "channel", "qty", "price", "discount",
                        revenue.alias("revenue_net"), "cost", (revenue - F.col("cost")).cast(MONEY).alias("margin"), *extra)


def fact_refunds(refunds: DataFrame, items: DataFrame, bridge: DataFrame,
                 fact_orders_df: DataFrame) -> DataFrame:
    """Marketplace refunds attached to their order and master product via the refunded line.

    Amount, reason and time are those of the refund's latest row (by
    processed_at); the order kept for a (refund, product) is that of its
    earliest row.
    """
    distinct_refunds = refunds.distinct()
    line = latest(items, ["channel", "item_id"], "updated_at", columns=["product_id"]).select(
        F.col("item_id").alias("_line_item"), F.col("channel").alias("_line_channel"), "product_id")
    listing = bridge.select(F.col("channel").alias("_line_channel"), "product_id",
                            "master_product_code")
    orders = fact_orders_df.select("order_id")
    attached = (distinct_refunds
                .join(line, (F.col("item_id") == F.col("_line_item"))
                      & (F.col("channel") == F.col("_line_channel")))
                .join(listing, ["_line_channel", "product_id"])
                .join(orders, "order_id", "left_semi"))
    per_refund = distinct_refunds.groupBy(F.col("refund_id").alias("_rid")).agg(
        F.max(F.struct(version_order("processed_at").alias("o"),
                       F.struct("amount", "reason", "processed_at").alias("v")))["v"]
        .alias("last"))
    per_pair = attached.groupBy("refund_id", "master_product_code").agg(
        F.min(F.struct(F.col("processed_at").isNull().alias("n"), F.col("processed_at").alias("t"),
                       F.struct("channel", "order_id").alias("v")))["v"].alias("first"))
    return per_pair.join(per_refund, F.col("refund_id") == F.col("_rid")).select(
        "refund_id", "master_product_code",
        F.col("first.channel").alias("channel"),
        F.col("first.order_id").alias("order_id"),
        F.col("last.amount").alias("amount_native"),
        F.col("last.reason").alias("reason"),
        F.col("last.processed_at").alias("processed_ts"),
    )
