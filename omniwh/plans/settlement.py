"""Settle the tills: receipts against the payments taken for them, and each cashier against the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omniwh.functions import utc_day
from omniwh.operators.versions import latest_merged
from omniwh.schemas import MONEY, TOTAL


def unmatched_payments(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payments, each once, that name no receipt or an unknown one."""
    return payments.dropDuplicates(["payment_id"]).join(
        receipts.select("receipt_id"), "receipt_id", "left_anti").select(payments.columns)


def till_settlement(receipts: DataFrame, payments: DataFrame, terminals: DataFrame) -> DataFrame:
    """Due, paid and their difference per store, terminal and UTC day of sale."""
    zero = F.lit(0).cast(MONEY)
    due = latest_merged(receipts, ["receipt_id"], ["ingested_at"],
                        ["store_id", "terminal_id", "sold_at", "grand_total"])
    paid = (payments.where(F.col("receipt_id").isNotNull()).dropDuplicates(["payment_id"])
            .groupBy("receipt_id").agg(F.sum("amount").alias("paid")))
    settled = due.join(paid, "receipt_id", "left").select(
        "store_id", "terminal_id", utc_day("sold_at").alias("sold_on"),
        F.coalesce("grand_total", zero).alias("due"), F.coalesce("paid", zero).alias("paid"))
    days = settled.groupBy("store_id", "terminal_id", "sold_on").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("due").cast(TOTAL).alias("due"),
        F.sum("paid").cast(TOTAL).alias("paid"), F.count_if(F.col("due") != F.col("paid")).alias("unsettled"))
    return days.join(terminals.select("terminal_id", "label"), "terminal_id", "left").select(
        "store_id", "terminal_id", "sold_on", F.coalesce("label", "terminal_id").alias("terminal_name"),
        "receipts", "due", "paid", (F.col("paid") - F.col("due")).cast(TOTAL).alias("difference"), "unsettled")


def cashier_review(receipts: DataFrame) -> DataFrame:
    """Reversed sales and discounts of each cashier and UTC month, with the store's rate beside their own.

    Receipts without a cashier form one group per store and month. The store's rate adds up
    the cashiers' rows, not the receipts.
    """
    current = latest_merged(receipts, ["receipt_id"], ["ingested_at"], [
        "store_id", "cashier_id", "sold_at", "status", "grand_total", "discount_total"])
    is_reversed = F.col("status").isin("CANCELLED", "REFUNDED")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)
    months = current.groupBy("store_id", "cashier_id", F.trunc(utc_day("sold_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("receipts"), F.count_if(is_reversed).alias("reversed"),
        total(F.when(is_reversed, F.col("grand_total"))).alias("reversed_amount"), total("discount_total").alias("discounts"))
    store = Window.partitionBy("store_id", "month")
    rate = lambda part, whole: F.round(part.cast("decimal(19,0)") / whole.cast("decimal(19,0)"), 6).cast("decimal(18,6)")
    return months.select("*", rate(F.col("reversed"), F.col("receipts")).alias("reversed_rate"),
                         rate(F.sum("reversed").over(store), F.sum("receipts").over(store)).alias("store_rate"))
