"""Hand-worked cases: small rows built here, including odd ones, with known answers."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from omniwh.operators.numbering import highest_series_number, number_rows, series_id
from omniwh.operators.upsert import COALESCE, KEEP, LEAST, merge_upsert
from omniwh.plans import dimensions, facts, inventory, pos, reports
from omniwh.schemas import RAW

UTC = dt.timezone.utc


def ts(y, m, d, h=0):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


def raw(spark, table, rows):
    """Rows given as dicts; missing columns are null."""
    names = RAW[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW[table])


def test_calendar_weeks_and_weekends(spark):
    days = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 4),),
                                  (dt.date(2025, 1, 5),), (dt.date(2023, 12, 31),)],
                                 "date_key date")
    got = {r.date_key: (r.week_of_year, r.is_weekend)
           for r in dimensions.calendar_rows(days).collect()}
    assert got == {dt.date(2025, 1, 1): (0, False), dt.date(2025, 1, 4): (0, True),
                   dt.date(2025, 1, 5): (1, True), dt.date(2023, 12, 31): (53, True)}


def test_calendar_reversed_window_adds_nothing(spark):
    orders = spark.createDataFrame([], "channel string, order_ts timestamp")
    assert dimensions.dim_date(orders, "2025-02-01", "2025-01-01").count() == 0


def test_customer_upsert_keeps_region_and_earliest_time(spark):
    stored = spark.createDataFrame([("pos", "C1", "North", ts(2024, 3, 1))],
                                   "channel string, customer_id string, region string, "
                                   "first_seen_at timestamp")
    incoming = spark.createDataFrame([("pos", "C1", None, ts(2024, 2, 1))], stored.schema)
    merged = merge_upsert(stored, incoming, ["channel", "customer_id"],
                          {"region": COALESCE, "first_seen_at": LEAST}).collect()
    assert [(r.region, r.first_seen_at) for r in merged] == [("North", dt.datetime(2024, 2, 1))]


def test_upsert_keep_and_overwrite_with_null(spark):
    stored = spark.createDataFrame([("A", 1, "x"), ("B", 2, "y")], "k string, a int, b string")
    incoming = spark.createDataFrame([("A", 9, None), ("C", 3, "z")], stored.schema)
    got = sorted(tuple(r) for r in merge_upsert(stored, incoming, ["k"], {"a": KEEP}).collect())
    assert got == [("A", 1, None), ("B", 2, "y"), ("C", 3, "z")]


def _bridge(spark, skus, overrides=()):
    catalog = raw(spark, "catalog_master", [{"master_product_code": c} for c in ("A", "B", "X-A")])
    listings = raw(spark, "channel_listings", [
        {"product_id": f"L{i}", "channel": "lazada", "sku": s, "updated_at": ts(2024, 1, 1)}
        for i, s in enumerate(skus)])
    ov = raw(spark, "listing_overrides", [
        {"channel": "lazada", "source_product_id": p, "master_product_code": c}
        for p, c in overrides])
    return {r.product_id: (r.master_product_code, r.match_rule)
            for r in facts.bridge_products(listings, ov, catalog).collect()}


def test_bridge_matching_rules(spark):
    got = _bridge(spark, ["X-A", " Y-A ", "Y-Z-B", "y-a", "A-", None])
    assert got == {"L0": ("X-A", "exact"), "L1": ("A", "suffix"), "L2": ("B", "suffix")}


def test_bridge_override_needs_an_existing_code(spark):
    assert _bridge(spark, ["Y-A"], [("L0", "B")]) == {"L0": ("B", "override")}
    assert _bridge(spark, ["Y-A"], [("L0", "MISSING")]) == {"L0": ("A", "suffix")}


def _orders(spark, rows):
    return raw(spark, "marketplace_orders", rows)


def test_marketplace_gross_and_net(spark):
    base = {"channel": "lazada", "created_at": ts(2025, 1, 1), "updated_at": ts(2025, 1, 1),
            "ingested_at": ts(2025, 1, 1), "status": "PAID"}
    orders = _orders(spark, [{**base, "order_id": "O1", "total_amount": D("100"),
                              "voucher_amount": D("8")},
                             {**base, "order_id": "O2", "voucher_amount": D("8")}])
    empty = raw(spark, "pos_receipts", [])
    got = {r.order_id: (r.order_total_gross, r.order_total_net) for r in facts.fact_orders(
        orders, empty, raw(spark, "shopper_accounts", []), raw(spark, "pos_stores", [])).collect()}
    assert got == {"O1": (D("100.00"), D("92.00")), "O2": (D("0.00"), D("-8.00"))}


def test_later_version_updates_status_but_keeps_first_time_and_known_buyer(spark):
    accounts = raw(spark, "shopper_accounts", [{"customer_id": "B1", "channel": "lazada",
                                                "exported_at": ts(2025, 1, 1)}])
    v1 = {"order_id": "O1", "channel": "lazada", "buyer_id": "B1", "created_at": ts(2025, 1, 1),
          "updated_at": ts(2025, 1, 1), "ingested_at": ts(2025, 1, 1), "status": "PAID"}
    v2 = {**v1, "buyer_id": "UNKNOWN", "created_at": ts(2025, 1, 5), "updated_at": ts(2025, 1, 6),
          "ingested_at": ts(2025, 1, 2), "status": "SHIPPED"}
    # The later version arrives first; the result must not depend on arrival order.
    got = facts.fact_orders(_orders(spark, [v2, v1, v1]), raw(spark, "pos_receipts", []), accounts,
                            raw(spark, "pos_stores", [])).collect()
    assert [(r.status, r.order_ts, r.customer_id) for r in got] == [
        ("SHIPPED", dt.datetime(2025, 1, 1), "B1")]


def _line_fact(spark, lines):
    orders = spark.createDataFrame([("O1", "lazada", ts(2025, 1, 1))],
                                   "order_id string, channel string, order_ts timestamp")
    bridge = spark.createDataFrame([("lazada", "P1", "SKU1", D("30.00"))],
                                   "channel string, product_id string, "
                                   "master_product_code string, cost_native decimal(18,2)")
    df = spark.createDataFrame(lines, "line_ref string, channel string, order_id string, "
                                      "product_id string, qty decimal(15,3), "
                                      "price decimal(18,2), discount decimal(18,2)")
    return facts.fact_order_items(df, orders, bridge).collect()


def test_line_revenue_cost_and_margin(spark):
    [r] = _line_fact(spark, [("L1", "lazada", "O1", "P1", D(3), D(50), D(5))])
    assert (r.revenue_net, r.cost, r.margin) == (D("135.00"), D("90.00"), D("45.00"))


def test_repeated_product_on_an_order_keeps_the_last_line(spark):
    rows = _line_fact(spark, [("L1", "lazada", "O1", "P1", D(1), D(50), D(0)),
                              ("L2", "lazada", "O1", "P1", D(4), D(50), D(0))])
    assert [r.qty for r in rows] == [D("4.000")]


def test_generator_line_tax_and_order_totals(spark):
    from omniwh.plans import derive
    items = raw(spark, "marketplace_order_items", [{
        "item_id": "I1", "channel": "lazada", "order_id": "O1", "qty": D(3), "price": D(50),
        "discount": D(5), "shipping_fee": D(2), "tax": D(9), "updated_at": ts(2025, 1, 1)}])
    [tax] = derive.source_line_tax(items, raw(spark, "pos_receipt_lines", [])).collect()
    assert tax.tax == D("9.00")
    [tot] = derive.order_totals_from_items(items).collect()
    assert (tot.total, tot.voucher) == (D("156.00"), D("5.00"))


def test_stock_restarts_at_window_and_skips_days_before_creation(spark):
    products = spark.createDataFrame(
        [("SKU1", D(10), ts(2025, 1, 3, 15))],
        "master_product_code string, starting_inventory decimal(15,3), created_at timestamp")
    sold = spark.createDataFrame(
        [("SKU1", dt.date(2025, 1, 2), D(4)), ("SKU1", dt.date(2025, 1, 3), D(3)),
         ("SKU1", dt.date(2025, 1, 5), D(12))],
        "master_product_code string, day date, units_sold decimal(15,3)")
    moved = spark.createDataFrame([("SKU1", dt.date(2025, 1, 5), D(2))],
                                  "master_product_code string, day date, moved decimal(15,3)")
    deltas = inventory.daily_stock_deltas(sold, moved)
    rows = inventory.fact_inventory(products, deltas, "2025-01-01", "2025-01-05") \
        .orderBy("snapshot_date").collect()
    assert [(r.snapshot_date.day, r.stock_qty) for r in rows] == [
        (3, D("7.000")), (4, D("7.000")), (5, D("-3.000"))]


def test_stock_movements_exclude_exact_sale_type_only(spark):
    bridge = spark.createDataFrame([("pos", "P1", "SKU1")],
                                   "channel string, product_id string, master_product_code string")
    moves = raw(spark, "pos_stock_moves", [
        {"movement_id": "M1", "product_id": "P1", "store_id": "S", "movement_type": t,
         "qty_delta": D(q), "moved_at": ts(2025, 1, 5)}
        for t, q in (("Sale", -12), ("sale", -1), (" Stock In", 2), (None, 100))])
    [r] = inventory.daily_stock_movements(moves, bridge).collect()
    assert r.moved == D("1.000")


def _fact(spark, rows):
    return spark.createDataFrame(rows, "order_id string, channel string, customer_id string, "
                                       "order_ts timestamp, order_total_gross decimal(18,2), "
                                       "order_total_net decimal(18,2)")


def test_kpis_of_an_empty_range(spark):
    f = _fact(spark, [("O1", "pos", None, ts(2024, 1, 1), D(5), D(5))])
    [r] = reports.dashboard_kpis(f, "2025-01-01", "2025-01-31").collect()
    assert (r.revenue, r.orders, r.customers, r.avg_order) == (None, 0, 0, None)


def test_filled_daily_revenue_uses_the_days_found(spark):
    f = _fact(spark, [("O1", "a", None, ts(2025, 1, 2), D(5), D(5)),
                      ("O2", "b", None, ts(2025, 1, 4), D(7), D(7))])
    rows = reports.revenue_daily_by_channel_filled(f, "2025-01-01", "2025-01-09").collect()
    assert len(rows) == 6 and sum(1 for r in rows if r.revenue == 0) == 4


def test_region_sales_count_customers_without_orders(spark):
    f = _fact(spark, [("O1", "pos", "C9", ts(2025, 1, 2), D(5), D(5))])
    customers = spark.createDataFrame([("pos", "C1", "North")],
                                      "channel string, customer_id string, region string")
    sales = reports.region_sales(f, customers, "2025-01-01", "2025-01-31")
    assert [tuple(r) for r in sales.collect()] == [("North", None, 1)]
    regions = spark.createDataFrame([("North",), ("South",)], "region string")
    got = [tuple(r) for r in reports.region_sales_complete(sales, regions).collect()]
    assert got == [("North", D("0.00"), 1), ("South", D("0.00"), 0)]


# Cart payloads below are made up for the tests.
CART = ('{"store_id":"S1","customer_id":"C1","currency":"MYR","tax_rate":6,'
        '"order_discount":10,"shipping_fee":4,"payment_method":" grab pay ",'
        '"items":[{"product_id":"P1","qty":2,"unit_price":50.00,"line_discount":5.00},'
        '{"product_id":"P2","qty":"1","unit_price":19.90}]}')


def _events(spark, payloads):
    return spark.createDataFrame([(i + 1, ts(2025, 1, 1), p) for i, p in enumerate(payloads)],
                                 RAW["pos_cart_events"])


def test_checkout_totals_lines_and_payment(spark):
    listings = raw(spark, "channel_listings", [])
    co = pos.Checkout(_events(spark, [CART]), listings, receipt_start=7,
                      line_start=1, movement_start=1)
    [r] = co.receipts.collect()
    assert (r.receipt_id, r.subtotal, r.discount_total, r.tax_total, r.grand_total) == (
        "REC00000007", D("119.90"), D("20.00"), D("5.99"), D("109.89"))
    lines = [(x.line_total, x.line_tax) for x in co.receipt_lines.orderBy("line_no").collect()]
    assert lines == [(D("90.00"), D("5.40")), (D("19.90"), D("1.19"))]
    [p] = co.payments.collect()
    assert (p.method, p.ref_no) == ("grab pay", "GRAB0000000007")


def test_order_discount_larger_than_the_cart(spark):
    payload = ('{"store_id":"S1","customer_id":"C1","currency":"MYR","order_discount":25,'
               '"shipping_fee":4,"items":[{"product_id":"P1","qty":1,"unit_price":10}]}')
    co = pos.Checkout(_events(spark, [payload]), raw(spark, "channel_listings", []),
                      receipt_start=1, line_start=1, movement_start=1)
    [r] = co.receipts.collect()
    assert (r.tax_total, r.grand_total, r.discount_total) == (D("0.00"), D("4.00"), D("25.00"))
    receipts = co.receipts.withColumn("ingested_at", F.col("sold_at"))
    [f] = facts.fact_orders(raw(spark, "marketplace_orders", []), receipts.select(
        *[c if c in receipts.columns else F.lit(None).cast(t).alias(c)
          for c, t in zip(RAW["pos_receipts"].fieldNames(),
                          [x.dataType for x in RAW["pos_receipts"].fields])]),
        raw(spark, "shopper_accounts", []), raw(spark, "pos_stores", [])).collect()
    assert f.order_total_net == D("-15.00")


def test_cart_rules_and_parsing_of_odd_payloads(spark):
    payloads = [
        '{"store_id":"S1","customer_id":"C1","currency":"MYR","items":[{"product_id":"P1",'
        '"qty":"3","unit_price":1},{"product_id":"P1","qty":-2,"unit_price":1},'
        '{"product_id":"P2","qty":1.5,"unit_price":"2.50"}]}',
        '{"store_id":" ","customer_id":"C1","currency":"MYR","items":[{"product_id":"P1"}]}',
        '{"store_id":"S1","customer_id":"C1","currency":"MYR","items":[]}',
        '{"store_id":"S1","customer_id":"C1","currency":null,"items":[{"product_id":"P1"}]}',
        '{"store_id":"S1","customer_id":"C1","curr',
        '[1, 2]',
    ]
    parsed = pos.parse_cart_events(_events(spark, payloads))
    reasons = dict(pos.validate_carts(parsed).collect())
    assert reasons == {1: None, 2: "missing_store", 3: "empty_items", 4: "missing_currency",
                       5: "malformed", 6: "malformed"}
    lines = [(r.line_no, r.qty, r.unit_price) for r in
             pos.cart_lines(parsed).where("cart_id = 1").orderBy("line_no").collect()]
    assert lines == [(1, 3, D("1.00")), (2, -2, D("1.00")), (3, None, D("2.50"))]
    merged = {r.product_id: r.qty for r in pos.consolidate_cart(
        pos.cart_lines(pos.accepted_carts(parsed))).collect()}
    assert merged == {"P1": 4, "P2": 1}


def test_series_ids_continue_after_the_highest_number(spark):
    ids = spark.createDataFrame([("P0007",), ("P9999",), ("WALKIN",), ("P12a",)], "id string")
    top = highest_series_number(ids, "id", "P")
    assert top == 9999
    rows = spark.createDataFrame([("x",), ("y",)], "k string")
    got = number_rows(rows, ["k"], "n", top + 1).select(series_id("P", 4, F.col("n"))).collect()
    assert sorted(r[0] for r in got) == ["P10000", "P10001"]


def test_numbering_is_consecutive_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7 % 5000).alias("k"))
    got = number_rows(df.repartition(5), ["k"], "n", 11).collect()
    assert sorted((r.k, r.n) for r in got) == [(k, k + 11) for k in range(5000)]


def test_channel_dimension_fails_on_an_unknown_name(spark):
    import pytest
    good = raw(spark, "channel_listings", [{"product_id": "P", "channel": "pos"}])
    assert sorted(tuple(r) for r in dimensions.dim_channel(good).collect()) == [
        (1, "lazada"), (2, "shopee"), (3, "tiktok"), (4, "pos")]
    bad = raw(spark, "channel_listings", [{"product_id": "P", "channel": "Lazada"}])
    with pytest.raises(Exception, match="unknown channel name"):
        dimensions.dim_channel(good, bad).collect()


def test_columns_are_found_under_any_of_their_names(spark):
    from omniwh.operators.conform import conform_columns
    rows = spark.createDataFrame([("7", "x", None), (None, "y", "z")], "Amount string, code string, extra string")
    got = conform_columns(rows, {"id": (["sku", "code"], None, "string"), "amount": (["amount"], 0, "int"),
                                 "store": (["store_id"], "none", "string")})
    assert got.dtypes == [("id", "string"), ("amount", "int"), ("store", "string")]
    assert [(r.id, r.store) for r in got.collect()] == [("x", "none"), ("y", "none")] and got.first().amount == 7


def test_directory_of_any_table(spark):
    # Store, terminal and cashier rows below are made up for the test.
    stores = spark.createDataFrame([("S1", "Mid Valley"), ("S2", None)],
                                   "store_code string, label string")
    assert [tuple(r) for r in pos.directory(stores, "store_code", "label").collect()] == [
        ("S1", "Mid Valley"), ("S2", "S2")]
    terminals = spark.createDataFrame([("T1", "S1", " Till one "), ("T2", "S2", "Till two")],
                                      "terminal_id string, outlet_id string, name string")
    assert [tuple(r) for r in pos.directory(terminals, "terminal_id", "name", "outlet_id", store_id="S1").collect()] == [
        ("T1", "Till one")]
    cashiers = spark.createDataFrame([("C1", "Ana"), ("C2", "Bo")],
                                     "id string, display_name string")
    assert [r.id for r in pos.directory(cashiers, "id", "display_name", store_id="S1", q="AN").collect()] == [
        "C1"]


def test_regions_from_geojson(spark, scratch):
    import json
    import os
    path = os.path.join(scratch, "regions.geojson")
    with open(path, "w") as fh:
        json.dump({"type": "FeatureCollection", "features": [
            {"type": "Feature", "properties": {"name": "North"}},
            {"type": "Feature", "properties": {"name": "South"}},
            {"type": "Feature", "properties": {"name": ""}}]}, fh, indent=1)
    assert sorted(r.region for r in reports.regions_from_geojson(spark, path).collect()) == [
        "North", "South"]


def test_command_line_keeps_text_parameters_as_text():
    from omniwh import jobs
    from omniwh.__main__ import _typed
    assert _typed(jobs.search_receipts, {"q": "0001", "limit": "7", "store_id": "none"}) == {
        "q": "0001", "limit": 7, "store_id": None}


def test_receipt_search_paging_and_wildcards(spark):
    receipts = raw(spark, "pos_receipts", [
        {"receipt_id": f"REC{i:04d}", "store_id": "S1",
         "cashier_id": "CASH_1" if i % 2 else "CASH2",
         "sold_at": ts(2025, 3, 1, i), "ingested_at": ts(2025, 3, 2), "status": "COMPLETED"}
        for i in range(1, 6)])
    stores = spark.createDataFrame([("S1", "Central")], "store_id string, name string")

    def ids(df):
        return [r.receipt_id for r in df.collect()]

    assert ids(pos.search_receipts(receipts, stores, limit=0)) == ["REC0005"]
    assert ids(pos.search_receipts(receipts, stores, limit=2, offset=-3)) == ["REC0005", "REC0004"]
    assert ids(pos.search_receipts(receipts, stores, limit=2, offset=3)) == ["REC0002", "REC0001"]
    # '_' matches any one character: both CASH_1 and CASH2.
    assert ids(pos.search_receipts(receipts, stores, q="cash_")) == [
        "REC0005", "REC0004", "REC0003", "REC0002", "REC0001"]
    assert ids(pos.search_receipts(receipts, stores, q="h\\_1")) == []  # a backslash is ordinary text
    assert ids(pos.search_receipts(receipts, stores, start="2025-03-01T02:00:00Z",
                                   end="2025-03-01T04:00:00Z")) == ["REC0003", "REC0002"]


def test_refunds_attach_through_the_refunded_line(spark):
    items = raw(spark, "marketplace_order_items", [
        {"item_id": "I1", "channel": "lazada", "order_id": "O1", "product_id": "P1",
         "updated_at": ts(2025, 1, 1)},
        {"item_id": "I1", "channel": "lazada", "order_id": "O1", "product_id": "P2",
         "updated_at": ts(2025, 1, 2)}])
    bridge = spark.createDataFrame([("lazada", "P1", "SKU1"), ("lazada", "P2", "SKU2")],
                                   "channel string, product_id string, master_product_code string")
    orders = spark.createDataFrame([("O1",)], "order_id string")
    base = {"refund_id": "R1", "channel": "lazada", "order_id": "O1", "item_id": "I1"}
    refunds = raw(spark, "marketplace_refunds", [
        {**base, "amount": D("5.00"), "reason": "Late", "processed_at": ts(2025, 2, 1)},
        {**base, "amount": D("7.00"), "reason": "Damaged", "processed_at": ts(2025, 2, 3)},
        {**base, "amount": D("7.00"), "reason": "Damaged", "processed_at": ts(2025, 2, 3)},
        {**base, "refund_id": "R2", "item_id": "UNKNOWN", "processed_at": ts(2025, 2, 1)},
        {**base, "refund_id": "R3", "order_id": "O9", "processed_at": ts(2025, 2, 1)},
        {**base, "refund_id": "R4", "channel": "shopee", "processed_at": ts(2025, 2, 1)}])
    got = [tuple(r) for r in facts.fact_refunds(refunds, items, bridge, orders).collect()]
    assert got == [("R1", "SKU2", "lazada", "O1", D("7.00"), "Damaged",
                    dt.datetime(2025, 2, 3))]


def test_receipts_resolve_known_customers_and_stores_only(spark):
    accounts = raw(spark, "shopper_accounts", [
        {"customer_id": "POSC1", "channel": "pos", "exported_at": ts(2025, 1, 1)},
        {"customer_id": "LAZC1", "channel": "lazada", "exported_at": ts(2025, 1, 1)}])
    stores = raw(spark, "pos_stores", [{"store_id": "POS001", "name": "Central"}])
    base = {"sold_at": ts(2025, 1, 1), "status": "COMPLETED", "grand_total": D("10.00")}
    receipts = raw(spark, "pos_receipts", [
        {**base, "receipt_id": "R1", "store_id": "POS001", "customer_id": "POSC1",
         "ingested_at": ts(2025, 1, 1)},
        {**base, "receipt_id": "R1", "store_id": "POS099", "customer_id": "NOBODY",
         "status": "REFUNDED", "ingested_at": ts(2025, 1, 2)},
        {**base, "receipt_id": "R2", "store_id": "POS099", "customer_id": "WALKIN",
         "ingested_at": ts(2025, 1, 1)},
        {**base, "receipt_id": "R3", "store_id": "POS001", "customer_id": "LAZC1",
         "ingested_at": ts(2025, 1, 1)}])
    got = {r.order_id: (r.status, r.customer_id, r.store_id) for r in facts.fact_orders(
        raw(spark, "marketplace_orders", []), receipts, accounts, stores).collect()}
    assert got == {"R1": ("REFUNDED", "POSC1", "POS001"), "R2": ("COMPLETED", None, None),
                   "R3": ("COMPLETED", None, "POS001")}
    keys = {(r.order_id, r.raw_customer_id): r.known for r in facts.resolve_customer_keys(
        raw(spark, "marketplace_orders", []), receipts, accounts).collect()}
    assert keys == {("R1", "POSC1"): True, ("R1", "NOBODY"): False, ("R2", "WALKIN"): False,
                    ("R3", "LAZC1"): False}


def test_customer_and_product_dimensions(spark):
    accounts = raw(spark, "shopper_accounts", [
        {"customer_id": "C1", "channel": "pos", "region": " North ", "created_at": ts(2024, 5, 1),
         "exported_at": ts(2025, 1, 1)},
        {"customer_id": "C1", "channel": "pos", "region": None, "created_at": ts(2024, 3, 1),
         "exported_at": ts(2025, 2, 1)},
        {"customer_id": "C1", "channel": "shopee", "region": "", "exported_at": ts(2025, 1, 1)}])
    got = {(r.channel, r.customer_id): (r.region, r.first_seen_at)
           for r in dimensions.dim_customer(accounts).collect()}
    assert got == {("pos", "C1"): (" North ", dt.datetime(2024, 3, 1)),
                   ("shopee", "C1"): ("", None)}
    catalog = raw(spark, "catalog_master", [
        {"master_product_code": "A", "starting_inventory": D("12.750"),
         "created_at": ts(2024, 1, 1)},
        {"master_product_code": "B", "starting_inventory": D("-3.500")},
        {"master_product_code": "C"}])
    got = {r.master_product_code: (r.starting_inventory, r.created_at, r.is_active)
           for r in dimensions.dim_product(catalog, "2026-01-01T00:00:00Z").collect()}
    assert got == {"A": (D("12.000"), dt.datetime(2024, 1, 1), None),
                   "B": (D("-3.000"), dt.datetime(2026, 1, 1), None),
                   "C": (None, dt.datetime(2026, 1, 1), None)}
