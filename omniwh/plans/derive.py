"""Totals rebuilt from order lines, and checks that compare them with stated headers.

These rules describe how the source systems derive header amounts from their
lines. Here a line discount is per line (not per unit, as in the warehouse
load), and null amounts count as 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omniwh.functions import blank
from omniwh.operators.validation import first_failure
from omniwh.operators.versions import latest
from omniwh.plans.facts import current_order_items
from omniwh.schemas import MONEY

TOTAL = "decimal(28,2)"


def _z(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def source_line_tax(items: DataFrame, receipt_lines: DataFrame, rate: float = 0.06) -> DataFrame:
    """Line tax at ``rate`` before discount, and the till line total including tax."""
    r = F.lit(rate).cast("decimal(9,6)")
    market = current_order_items(items).select(
        F.col("item_id").alias("line_ref"), "channel",
        F.round(F.col("price") * F.col("qty") * r, 2).cast(MONEY).alias("tax"),
        F.lit(None).cast(MONEY).alias("line_total"))
    till_rows = receipt_lines.distinct()
    tax = F.round(F.col("unit_price") * F.col("qty") * r, 2)
    till = till_rows.select(
        F.col("line_id").alias("line_ref"), F.lit("pos").alias("channel"),
        tax.cast(MONEY).alias("tax"),
        (F.col("unit_price") * F.col("qty") + tax).cast(MONEY).alias("line_total"))
    return market.unionByName(till)


def order_totals_from_items(items: DataFrame) -> DataFrame:
    """Per order: total = sum(price*qty - discount + shipping + tax), and the part sums."""
    lines = current_order_items(items)
    line_total = _z("price") * _z("qty") - _z("discount") + _z("shipping_fee") + _z("tax")
    return lines.groupBy("order_id").agg(
        F.sum(line_total).cast(TOTAL).alias("total"),
        F.sum(_z("shipping_fee")).cast(TOTAL).alias("shipping_total"),
        F.sum(_z("tax")).cast(TOTAL).alias("tax_total"),
        F.sum(_z("discount")).cast(TOTAL).alias("voucher"))


def current_receipts(receipts: DataFrame) -> DataFrame:
    """Each receipt at its last-ingested version."""
    return latest(receipts, ["receipt_id"], "ingested_at")


def current_orders(orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of each marketplace order's current version (updated_at, then ingested_at)."""
    return latest(orders, ["order_id"], "updated_at", "ingested_at", columns=columns)


def receipt_totals_from_lines(receipt_lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per receipt: subtotal, discount, tax and grand total rebuilt from its distinct lines."""
    sums = receipt_lines.distinct().groupBy("receipt_id").agg(
        F.sum(_z("unit_price") * _z("qty")).alias("subtotal"),
        F.sum(_z("line_discount")).alias("discount_total"),
        F.sum(_z("line_tax")).alias("tax_total"))
    ship = current_receipts(receipts).select("receipt_id", "shipping_fee")
    return sums.join(ship, "receipt_id", "left").select(
        "receipt_id",
        F.col("subtotal").cast(TOTAL).alias("subtotal"),
        F.col("discount_total").cast(TOTAL).alias("discount_total"),
        F.col("tax_total").cast(TOTAL).alias("tax_total"),
        (F.col("subtotal") - F.col("discount_total") + F.col("tax_total") + _z("shipping_fee"))
        .cast(TOTAL).alias("grand_total"))


def refundable_amounts(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Refundable amount of each line of a cancelled or refunded order."""
    status = current_orders(orders, ["status"])
    closed = status.where(F.col("status").isin("CANCELLED", "REFUNDED")).select("order_id")
    lines = current_order_items(items).join(closed, "order_id", "left_semi")
    amount = _z("price") * _z("qty") - _z("discount") + _z("shipping_fee") + _z("tax")
    return lines.select("item_id", "order_id", "channel", amount.cast(TOTAL).alias("amount"))


def customers_without_orders(accounts: DataFrame, orders: DataFrame,
                             receipts: DataFrame) -> DataFrame:
    """Accounts that no order version of their channel names as its customer.

    Buyers are made distinct first, in part before the shuffle, so a customer id that very
    many sales share takes up one row in the join.
    """
    buyers = orders.select("channel", F.col("buyer_id").alias("customer_id")).unionByName(
        receipts.select(F.lit("pos").alias("channel"), "customer_id")).distinct()
    return (accounts.select("channel", "customer_id").distinct()
            .join(buyers, ["channel", "customer_id"], "left_anti"))


def order_total_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose current stated total differs from the total rebuilt from their lines."""
    stated = current_orders(orders, ["channel", "total_amount"]).where(F.col("total_amount").isNotNull())
    rebuilt = order_totals_from_items(items)
    return (stated.join(rebuilt, "order_id")
            .where(F.col("total_amount") != F.col("total"))
            .select("order_id", "channel",
                    F.col("total_amount").alias("stated_total"),
                    F.col("total").alias("line_total"),
                    (F.col("total_amount") - F.col("total")).cast(TOTAL).alias("difference")))


def receipt_total_reconciliation(receipts: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Receipts whose last stated subtotal differs from the sum of their lines."""
    stated = current_receipts(receipts).where(F.col("subtotal").isNotNull())
    rebuilt = receipt_totals_from_lines(receipt_lines, receipts).select(
        "receipt_id", F.col("subtotal").alias("line_subtotal"))
    return (stated.join(rebuilt, "receipt_id")
            .where(F.col("subtotal") != F.col("line_subtotal"))
            .select("receipt_id", F.col("subtotal").alias("stated_subtotal"), "line_subtotal",
                    (F.col("subtotal") - F.col("line_subtotal")).cast(TOTAL).alias("difference")))


ORDER_LINE_RULES = ("missing_product", "missing_qty", "missing_price", "unknown_order",
                    "unknown_listing")


def validate_order_lines(items: DataFrame, orders: DataFrame, listings: DataFrame) -> DataFrame:
    """Every distinct arriving line with its first failed rule (null when it passes).

    Order and listing existence are looked up with left joins against the
    distinct keys, so no line is multiplied.
    """
    order_keys = orders.select(F.col("order_id").alias("_oid"), F.col("channel").alias("_och")) \
        .distinct().withColumn("_order_found", F.lit(True))
    listing_keys = listings.select(F.col("product_id").alias("_pid"),
                                   F.col("channel").alias("_lch")) \
        .distinct().withColumn("_listing_found", F.lit(True))
    rows = (items.distinct()
            .join(order_keys, (F.col("order_id") == F.col("_oid"))
                  & (F.col("channel") == F.col("_och")), "left")
            .join(listing_keys, (F.col("product_id") == F.col("_pid"))
                  & (F.col("channel") == F.col("_lch")), "left"))
    reason = first_failure([
        ("missing_product", blank("product_id")),
        ("missing_qty", F.col("qty").isNull() | (F.col("qty") <= 0)),
        ("missing_price", F.col("price").isNull() | (F.col("price") < 0)),
        ("unknown_order", F.col("_order_found").isNull()),
        ("unknown_listing", F.col("_listing_found").isNull()),
    ])
    return rows.select(*items.columns, reason.alias("reject_reason"))
