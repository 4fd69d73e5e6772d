"""Declared schemas of the raw extracts.

Every read names its schema, so a file whose columns drift fails at the scan
instead of silently turning a phone number into an integer.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, ShortType,
    StringType, StructField, StructType, TimestampType,
)

MONEY = DecimalType(18, 2)
QTY = DecimalType(15, 3)
RATE = DecimalType(18, 6)
TOTAL = DecimalType(28, 2)


def _schema(spec: str) -> StructType:
    """Build a StructType from 'name type, ...' with the library's type names."""
    types = {
        "string": StringType(), "money": MONEY, "qty": QTY, "rate": RATE,
        "ts": TimestampType(), "date": DateType(), "bool": BooleanType(),
        "int": IntegerType(), "long": LongType(), "short": ShortType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


# Raw extracts, in file column order.
RAW = {
    "catalog_master": _schema(
        "master_product_code string, name string, category string, brand string, "
        "is_active bool, created_at ts, starting_inventory qty, base_cost money, base_price money"),
    "channel_listings": _schema(
        "product_id string, channel string, sku string, name string, category string, "
        "brand string, cost money, price money, currency string, updated_at ts"),
    "listing_overrides": _schema(
        "channel string, source_product_id string, master_product_code string"),
    "shopper_accounts": _schema(
        "customer_id string, channel string, name string, phone string, email string, "
        "region string, created_at ts, exported_at ts"),
    "marketplace_orders": _schema(
        "order_id string, channel string, buyer_id string, created_at ts, updated_at ts, "
        "status string, currency string, total_amount money, shipping_fee money, "
        "tax_total money, voucher_amount money, campaign_id string, influencer_id string, "
        "market_region string, ingested_at ts"),
    "marketplace_order_items": _schema(
        "item_id string, channel string, order_id string, product_id string, "
        "product_name string, category string, sku string, qty qty, price money, "
        "discount money, shipping_fee money, tax money, updated_at ts"),
    "marketplace_refunds": _schema(
        "refund_id string, channel string, order_id string, item_id string, amount money, "
        "reason string, processed_at ts"),
    "pos_stores": _schema("store_id string, name string, region string, timezone string"),
    "pos_receipts": _schema(
        "receipt_id string, store_id string, terminal_id string, cashier_id string, "
        "sold_at ts, status string, customer_id string, currency string, subtotal money, "
        "discount_total money, tax_total money, shipping_fee money, grand_total money, "
        "ingested_at ts"),
    "pos_receipt_lines": _schema(
        "line_id string, receipt_id string, product_id string, product_name string, "
        "category string, sku string, qty qty, unit_price money, line_discount money, "
        "line_tax money, line_total money"),
    "pos_stock_moves": _schema(
        "movement_id string, product_id string, store_id string, movement_type string, "
        "qty_delta qty, reference_id string, moved_at ts, note string"),
    "pos_cart_events": _schema("cart_id long, sold_at ts, payload string"),
    "pos_terminals": _schema("terminal_id string, store_id string, label string"),
    "pos_payments": _schema(
        "payment_id string, receipt_id string, method string, amount money, ref_no string, "
        "paid_at ts"),
    "shopper_contacts": _schema(
        "customer_id string, channel string, email string, phone string, seen_at ts"),
    "campaigns": _schema("campaign_id string, name string, start_at ts, end_at ts, budget money"),
}

# The four sales channels and their fixed dimension ids.
CHANNEL_IDS = {"lazada": 1, "shopee": 2, "tiktok": 3, "pos": 4}
