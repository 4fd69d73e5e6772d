"""Point of sale: cart parsing, validation, checkout pricing, and till searches.

Carts arrive as JSON text. Every field is parsed as text first and converted
with ``try_cast``, so one odd value (a quantity written as text, a cut-off
payload) nulls that value instead of the whole cart.
"""

from __future__ import annotations

import decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from omniwh.functions import blank, ustrip
from omniwh.operators.numbering import highest_series_number, number_rows, series_id
from omniwh.operators.validation import first_failure
from omniwh.operators.versions import latest
from omniwh.schemas import MONEY, QTY, RATE

_ITEM = StructType([StructField(n, StringType()) for n in
                    ("product_id", "qty", "unit_price", "line_discount")])
CART_JSON = StructType(
    [StructField(n, StringType()) for n in
     ("store_id", "terminal_id", "cashier_id", "customer_id", "currency", "tax_rate",
      "order_discount", "shipping_fee", "payment_method", "payment_ref", "cashier_code")]
    + [StructField("items", ArrayType(_ITEM))])


def _percent() -> Column:
    """An exact 0.01, so tax arithmetic stays in decimals at full scale."""
    return F.lit(decimal.Decimal("0.01"))


# Payment method (upper-cased) -> payment reference prefix.
PAYMENT_PREFIXES = {"TOUCH N GO": "TNGO", "CASH": "CASH", "GRAB PAY": "GRAB",
                    "CREDIT CARD": "CRDC", "DEBIT CARD": "DBTC"}
OTHER_PAYMENT_PREFIX = "PAY"


def _int_text(c: Column) -> Column:
    """An integer written as a JSON number or as text; anything else is null."""
    t = ustrip(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def _is_object(payload: str) -> Column:
    """True for text that is one JSON object with nothing after it.

    Spark reads the first value of a text and ignores the rest. As the only item of an array and
    as the only field of an object, an object with a rest fails one of the two.
    """
    item = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    field = F.size(F.json_object_keys(F.concat(F.lit('{"k":'), payload, F.lit("}")))) == 1
    return F.json_object_keys(payload).isNotNull() & F.coalesce(item, F.lit(False)) & F.coalesce(field, F.lit(False))


def parse_cart_events(events: DataFrame) -> DataFrame:
    """One row per distinct cart_id with the parsed payload in ``cart`` and ``is_object``.

    Replays of an event are copies, so one row per cart id is kept.
    """
    carts = events.dropDuplicates(["cart_id"])
    return carts.select(
        "cart_id", "sold_at", "payload",
        _is_object("payload").alias("is_object"),
        F.from_json("payload", CART_JSON).alias("cart"))


def contains_pattern(q: str) -> str:
    """LIKE pattern for text that contains ``q``; a backslash stands for itself."""
    return "%" + q.strip().replace("\\", "\\\\") + "%"


def cart_headers(parsed: DataFrame) -> DataFrame:
    """Header of each parsed cart; tax rate, order discount and shipping default to 0."""
    c = F.col("cart")
    return parsed.where(F.col("is_object")).select(
        "cart_id", "sold_at",
        ustrip(c["store_id"]).alias("store_id"),
        F.nullif(ustrip(c["terminal_id"]), F.lit("")).alias("terminal_id"),
        F.nullif(ustrip(c["cashier_id"]), F.lit("")).alias("cashier_id"),
        ustrip(c["customer_id"]).alias("customer_id"),
        c["currency"].alias("currency"),
        F.coalesce(ustrip(c["tax_rate"]).try_cast(RATE), F.lit(0).cast(RATE)).alias("tax_rate"),
        F.coalesce(ustrip(c["order_discount"]).try_cast(MONEY), F.lit(0).cast(MONEY))
        .alias("order_discount"),
        F.coalesce(ustrip(c["shipping_fee"]).try_cast(MONEY), F.lit(0).cast(MONEY))
        .alias("shipping_fee"),
        c["payment_method"].alias("payment_method"),
        c["payment_ref"].alias("payment_ref"),
    )


def cart_lines(parsed: DataFrame) -> DataFrame:
    """One row per item of every cart that is a JSON object with an item list, in list order."""
    items = parsed.where(F.col("is_object")).select(
        "cart_id", F.posexplode("cart.items").alias("pos", "item"))
    i = F.col("item")
    return items.select(
        "cart_id",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        i["product_id"].alias("product_id"),
        _int_text(i["qty"]).alias("qty"),
        ustrip(i["unit_price"]).try_cast(MONEY).alias("unit_price"),
        F.coalesce(ustrip(i["line_discount"]).try_cast(MONEY), F.lit(0).cast(MONEY))
        .alias("line_discount"),
    )


CART_RULES = ("malformed", "missing_store", "missing_customer", "missing_currency", "empty_items")


def validate_carts(parsed: DataFrame) -> DataFrame:
    """Each cart with the first rule it fails, or null when accepted."""
    c = F.col("cart")
    reason = first_failure([
        ("malformed", ~F.col("is_object")),
        ("missing_store", blank(c["store_id"])),
        ("missing_customer", blank(c["customer_id"])),
        ("missing_currency", blank(c["currency"])),
        ("empty_items", F.coalesce(F.size(c["items"]) <= 0, F.lit(True))),
    ])
    return parsed.select("cart_id", reason.alias("reject_reason"))


def rejected_carts(parsed: DataFrame) -> DataFrame:
    """Carts that fail a rule, as received, with the reason."""
    tags = validate_carts(parsed).where(F.col("reject_reason").isNotNull())
    return parsed.select("cart_id", "sold_at", "payload").join(tags, "cart_id")


def accepted_carts(parsed: DataFrame) -> DataFrame:
    ok = validate_carts(parsed).where(F.col("reject_reason").isNull()).select("cart_id")
    return parsed.join(ok, "cart_id", "left_semi")


def consolidate_cart(lines: DataFrame) -> DataFrame:
    """Merge repeats of a product in a cart: quantities add (each at least 1); the first
    line's price and discount stay, with the discount floored at 0."""
    first = F.min_by(F.struct("line_no", "unit_price", "line_discount"), F.col("line_no"))
    g = lines.groupBy("cart_id", "product_id").agg(
        F.sum(F.greatest(F.coalesce(F.col("qty"), F.lit(1)), F.lit(1))).cast("int").alias("qty"),
        first.alias("f"))
    return g.select("cart_id", "product_id",
                    F.col("f.line_no").alias("first_line_no"), "qty",
                    F.col("f.unit_price").alias("unit_price"),
                    F.greatest(F.col("f.line_discount"), F.lit(0).cast(MONEY))
                    .alias("line_discount"))


def price_carts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Receipt totals of each cart; quantities as given, a null quantity as 0.

    base = max(max(subtotal - line discounts, 0) - order discount, 0);
    tax = round(base x rate / 100, 2) half-up; grand total = base + tax + shipping.
    """
    qty = F.coalesce(F.col("qty"), F.lit(0))
    sums = lines.groupBy("cart_id").agg(
        F.sum(F.col("unit_price") * qty).alias("subtotal"),
        F.sum(F.col("line_discount") * qty).alias("line_discounts"))
    zero = F.lit(0)
    sub = F.coalesce(F.col("subtotal"), zero)
    disc = F.coalesce(F.col("line_discounts"), zero)
    base = F.greatest(F.greatest(sub - disc, zero) - F.col("order_discount"), zero)
    tax = F.round(base * F.col("tax_rate") * _percent(), 2)
    return headers.join(sums, "cart_id", "left").select(
        "cart_id", "store_id", "terminal_id", "cashier_id", "customer_id", "sold_at",
        F.lit("COMPLETED").alias("status"), "currency",
        sub.cast(MONEY).alias("subtotal"),
        (disc + F.col("order_discount")).cast(MONEY).alias("discount_total"),
        tax.cast(MONEY).alias("tax_total"),
        F.col("shipping_fee").cast(MONEY).alias("shipping_fee"),
        (base + tax + F.col("shipping_fee")).cast(MONEY).alias("grand_total"),
        "payment_method", "payment_ref", "tax_rate")


RECEIPT_COLUMNS = ["cart_id", "receipt_id", "store_id", "terminal_id", "cashier_id", "customer_id",
                   "sold_at", "status", "currency", "subtotal", "discount_total", "tax_total",
                   "shipping_fee", "grand_total"]


def checkout_receipts(priced: DataFrame, first_number: int) -> DataFrame:
    """Number priced carts REC + 8 digits in cart_id order, starting at ``first_number``.

    Keeps the payment and tax columns for the later checkout steps.
    """
    numbered = number_rows(priced, ["cart_id"], "_n", first_number)
    return numbered.withColumn("receipt_id", series_id("REC", 8, F.col("_n"))) \
        .withColumnRenamed("_n", "receipt_number")


def current_pos_products(listings: DataFrame) -> DataFrame:
    """The till's product list: 'pos' listings at their newest version."""
    return latest(listings.where(F.col("channel") == "pos"), ["product_id"], "updated_at")


LINE_COLUMNS = ["cart_id", "line_no", "line_id", "receipt_id", "product_id", "product_name",
                "category", "sku", "qty", "unit_price", "line_discount", "line_total", "line_tax"]


def checkout_lines(lines: DataFrame, receipts: DataFrame, products: DataFrame,
                   first_number: int) -> DataFrame:
    """Receipt lines: total = max((price - discount) x qty, 0); tax on that total.

    Product name, category and SKU come from the till's product list. Keeps
    ``line_number`` for the stock movements, which follow the same order.
    """
    qty = F.coalesce(F.col("qty"), F.lit(0))
    total = F.greatest((F.col("unit_price") - F.col("line_discount")) * qty, F.lit(0))
    prod = products.select("product_id", F.col("name").alias("product_name"), "category", "sku")
    rows = (lines.join(receipts.select("cart_id", "receipt_id", "tax_rate"), "cart_id")
                 .join(prod, "product_id", "left")
                 .withColumn("line_total", total.cast(MONEY))
                 .withColumn("line_tax",
                             F.round(F.col("line_total") * F.col("tax_rate") * _percent(), 2)
                             .cast(MONEY)))
    numbered = number_rows(rows, ["cart_id", "line_no"], "line_number", first_number)
    return numbered.withColumn("line_id", series_id("LINE", 8, F.col("line_number"))) \
        .select(*LINE_COLUMNS, "line_number")


MOVEMENT_COLUMNS = ["cart_id", "line_no", "movement_id", "product_id", "store_id",
                    "movement_type", "qty_delta", "reference_id", "moved_at", "note"]


def checkout_movements(lines: DataFrame, receipts: DataFrame, shift: int) -> DataFrame:
    """One 'Sale' movement of minus the quantity for every checkout line.

    A movement's number is its line's number plus ``shift``.
    """
    rows = lines.select("cart_id", "line_no", "product_id", "receipt_id", "qty", "line_number").join(
        receipts.select("cart_id", "store_id", "sold_at"), "cart_id")
    return rows.select(
        "cart_id", "line_no",
        series_id("IMV", 6, F.col("line_number") + shift).alias("movement_id"),
        "product_id", "store_id",
        F.lit("Sale").alias("movement_type"),
        (-F.coalesce(F.col("qty"), F.lit(0))).cast(QTY).alias("qty_delta"),
        F.col("receipt_id").alias("reference_id"),
        F.col("sold_at").alias("moved_at"),
        F.format_string("Sold %s via %s", F.col("product_id"), F.col("receipt_id")).alias("note"))


PAYMENT_COLUMNS = ["cart_id", "payment_id", "receipt_id", "method", "amount", "ref_no", "paid_at"]


def payment_prefix(method: Column) -> Column:
    prefixes = F.create_map(*[F.lit(x) for kv in PAYMENT_PREFIXES.items() for x in kv])
    return F.coalesce(F.try_element_at(prefixes, F.upper(method)), F.lit(OTHER_PAYMENT_PREFIX))


def checkout_payments(receipts: DataFrame, shift: int) -> DataFrame:
    """One payment of the grand total per receipt, numbered as its receipt plus ``shift``.

    The method defaults to CASH; a missing reference becomes the method's
    prefix plus the receipt number padded to 10 digits, so a retry yields the
    same reference.
    """
    method = F.when(blank("payment_method"), F.lit("CASH")).otherwise(ustrip("payment_method"))
    ref = F.when(~blank("payment_ref"), ustrip("payment_ref")).otherwise(
        F.concat(payment_prefix(method), F.format_string("%010d", F.col("receipt_number"))))
    return receipts.select(
        "cart_id", series_id("PAY", 8, F.col("receipt_number") + shift).alias("payment_id"), "receipt_id",
        method.alias("method"), F.col("grand_total").alias("amount"),
        ref.alias("ref_no"), F.col("sold_at").alias("paid_at"))


class Checkout:
    """The four checkout outputs of a set of cart events, numbered after existing ids.

    Each output is built on first use, so asking for receipts alone does not
    scan the line or movement tables for their highest ids.
    """

    def __init__(self, events: DataFrame, listings: DataFrame, receipts: DataFrame | None = None,
                 receipt_lines: DataFrame | None = None, moves: DataFrame | None = None,
                 receipt_start: int | None = None, line_start: int | None = None,
                 movement_start: int | None = None, payment_start: int = 1):
        self.parsed = parse_cart_events(events)
        good = accepted_carts(self.parsed)
        self.headers = cart_headers(good)
        self.lines = cart_lines(good)
        self._listings = listings
        self._existing = {"REC": (receipts, "receipt_id", receipt_start),
                          "LINE": (receipt_lines, "line_id", line_start),
                          "IMV": (moves, "movement_id", movement_start)}
        self._payment_start = payment_start
        self.rejected = rejected_carts(self.parsed)

    def _start(self, prefix: str) -> int:
        table, column, start = self._existing[prefix]
        if start is None:
            start = 1 + (highest_series_number(table, column, prefix) if table is not None else 0)
            self._existing[prefix] = (table, column, start)
        return start

    @cached_property
    def products(self) -> DataFrame:
        return current_pos_products(self._listings)

    @cached_property
    def receipts_full(self) -> DataFrame:
        return checkout_receipts(price_carts(self.headers, self.lines), self._start("REC"))

    @cached_property
    def receipts(self) -> DataFrame:
        return self.receipts_full.select(*RECEIPT_COLUMNS)

    @cached_property
    def lines_full(self) -> DataFrame:
        return checkout_lines(self.lines, self.receipts_full, self.products, self._start("LINE"))

    @cached_property
    def receipt_lines(self) -> DataFrame:
        return self.lines_full.select(*LINE_COLUMNS)

    @cached_property
    def movements(self) -> DataFrame:
        return checkout_movements(self.lines_full, self.receipts_full,
                                  self._start("IMV") - self._start("LINE"))

    @cached_property
    def payments(self) -> DataFrame:
        return checkout_payments(self.receipts_full, self._payment_start - self._start("REC")) \
            .select(*PAYMENT_COLUMNS)


# Till searches ---------------------------------------------------------------

def search_receipts(receipts: DataFrame, stores: DataFrame, start=None, end=None,
                    store_id: str | None = None, q: str | None = None, limit: int = 50,
                    offset: int = 0) -> DataFrame:
    """Receipts newest first, one page at a time; null parameters disable their filter.

    The time range is half-open on sold_at; ``q`` matches receipt, customer or
    cashier id ignoring case, with '%' and '_' acting as wildcards.
    """
    from omniwh.functions import utc_timestamp

    cur = latest(receipts, ["receipt_id"], "ingested_at")
    if start is not None:
        cur = cur.where(F.col("sold_at") >= F.lit(utc_timestamp(start)))
    if end is not None:
        cur = cur.where(F.col("sold_at") < F.lit(utc_timestamp(end)))
    if store_id is not None:
        cur = cur.where(F.col("store_id") == F.lit(store_id))
    if q is not None and q.strip():
        pattern = contains_pattern(q)
        cur = cur.where(F.col("receipt_id").ilike(pattern) | F.col("customer_id").ilike(pattern)
                        | F.col("cashier_id").ilike(pattern))
    limit = max(1, min(int(limit if limit is not None else 50), 200))
    offset = max(0, int(offset or 0))
    names = stores.select("store_id", F.col("name").alias("store_name"))
    page = cur.orderBy(F.col("sold_at").desc_nulls_last(), F.col("receipt_id").desc()) \
        .offset(offset).limit(limit)
    return page.join(names, "store_id", "left").select(
        "receipt_id", "store_id", "store_name", "terminal_id", "cashier_id", "customer_id",
        "sold_at", "status", "grand_total").orderBy(
        F.col("sold_at").desc_nulls_last(), F.col("receipt_id").desc())


def receipt_detail(receipt_lines: DataFrame, receipt_ids: DataFrame,
                   products: DataFrame | None = None) -> DataFrame:
    """The distinct lines of the given receipts, by receipt, product name and line id.

    A line table without product columns takes SKU and name from the product
    list, tax 0 and the total (price - discount) x qty.
    """
    lines = receipt_lines.join(receipt_ids.select("receipt_id").distinct(), "receipt_id",
                               "left_semi").distinct()
    if "product_name" not in lines.columns and products is not None:
        lines = lines.join(products.select("product_id", F.col("sku").alias("_psku"),
                                           F.col("name").alias("product_name")),
                           "product_id", "left")
        lines = lines.withColumn("sku", F.col("_psku"))
    for name, default in (("line_tax", F.lit(0).cast(MONEY)),
                          ("line_total", ((F.col("unit_price") - F.coalesce(
                              F.col("line_discount"), F.lit(0))) * F.col("qty")).cast(MONEY))):
        if name not in lines.columns:
            lines = lines.withColumn(name, default)
    return lines.select("receipt_id", "line_id", "product_id", "sku", "product_name", "qty",
                        "unit_price", "line_discount", "line_tax", "line_total").orderBy(
        "receipt_id", F.col("product_name").asc_nulls_last(), F.col("line_id").asc_nulls_last())


def search_products(products: DataFrame, q: str | None = "sneak", limit: int = 50) -> DataFrame:
    """Till products whose SKU or name contains ``q`` ignoring case ('%' and '_' are wildcards)."""
    rows = products
    if q is not None and q.strip():
        pattern = contains_pattern(q)
        rows = rows.where(F.col("sku").ilike(pattern) | F.col("name").ilike(pattern))
    zero = F.lit(0).cast(MONEY)
    return rows.select(
        "product_id", "sku", "name", "category", "brand",
        F.coalesce(F.col("price"), zero).alias("price"),
        F.coalesce(F.col("cost"), zero).alias("cost"), "currency",
    ).orderBy(F.col("name").asc_nulls_last(), "product_id").limit(limit)


def directory(df: DataFrame, id_col: str, name_col: str | None = None, store_col: str | None = None,
              store_id: str | None = None, q: str | None = None) -> DataFrame:
    """(id, name) list of the stores, terminals, cashiers or customers in a table, by name then id.

    A missing or blank name falls back to the id. The store filter applies only with a
    ``store_col``; ``q`` keeps rows whose lower-cased name or id contains it.
    """
    rows = df.where(F.col(id_col).isNotNull())
    if store_id is not None and store_col is not None:
        rows = rows.where(F.col(store_col) == F.lit(store_id))
    key = F.col(id_col).cast("string")
    name = F.when(~blank(name_col), ustrip(name_col)).otherwise(key) if name_col else key
    rows = rows.select(key.alias("id"), name.alias("name")).distinct()
    if q is not None and q.strip():
        needle = F.lit(q.strip().lower())
        rows = rows.where(F.lower("name").contains(needle) | F.lower("id").contains(needle))
    return rows.orderBy("name", "id")


def entity_directory(accounts: DataFrame, q: str | None = "an") -> DataFrame:
    """Id and display name of the till customers; the name falls back to the id."""
    cur = latest(accounts.where(F.col("channel") == "pos").select("customer_id", "name",
                                                                   "exported_at"),
                 ["customer_id"], "exported_at")
    rows = cur.select(F.col("customer_id").alias("id"),
                      F.when(blank("name"), F.col("customer_id")).otherwise(ustrip("name"))
                      .alias("name"))
    if q is not None and q.strip():
        needle = F.lit(q.strip().lower())
        rows = rows.where(F.lower("name").contains(needle) | F.lower("id").contains(needle))
    return rows.orderBy("name", "id")
