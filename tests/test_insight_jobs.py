"""Hand-worked rows for stock at an instant, costs of the day, till reviews and text search."""

import datetime as dt
import io
import re
import zipfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from omniwh import jobs
from omniwh.operators.as_of import join_as_of, version_spans
from omniwh.plans import identities, inventory, margins, pos, settlement
from omniwh.sources.store import WarehouseStore
from omniwh.sources.text_index import pattern_pieces, search_candidates, write_searchable
from omniwh.sources.workbooks import first_sheet_rows
from tests.test_cases import raw, ts


def test_value_valid_at_an_instant(spark):
    """Ties take the greatest value; a version without a time counts only on its own."""
    versions = spark.createDataFrame(
        [("a", ts(2025, 1, 10), 5), ("a", ts(2025, 3, 1), 7), ("a", ts(2025, 3, 1), 6), ("a", None, 99),
         ("b", None, 3), ("b", None, None)], "k string, since timestamp, v int")
    spans = version_spans(versions, ["k"], "since", F.col("v"))
    events = spark.createDataFrame(
        [("a", ts(2024, 12, 31)), ("a", ts(2025, 1, 10)), ("a", ts(2025, 2, 28, 23)), ("a", ts(2025, 3, 1)),
         ("a", ts(2025, 9, 9)), ("b", ts(2025, 2, 2)), ("c", ts(2025, 2, 2)), (None, ts(2025, 2, 2))], "k string, at timestamp")
    got = join_as_of(events, spans, ["k"], "at", ts(2024, 12, 31), ts(2025, 9, 9)).orderBy(F.col("k").asc_nulls_last(), "at").collect()
    assert [r.value for r in got] == [5, 5, 5, 7, 7, 3, None, None]


def test_spans_are_not_broadcast_however_few(spark):
    spans = spark.createDataFrame([("a", None, None, 1)], "k string, valid_from timestamp, valid_to timestamp, value int")
    events = spark.createDataFrame([("a", ts(2025, 1, 1)), ("b", ts(2025, 2, 1))], "k string, at timestamp")
    found = join_as_of(events, spans, ["k"], "at", ts(2020, 1, 1), ts(2025, 12, 31))
    assert sorted(r.value or 0 for r in found.collect()) == [0, 1]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_margin_bears_the_cost_of_the_day(spark):
    items = spark.createDataFrame(
        [("P1", "shopee", "L1", D(2), D(20), D(6), ts(2025, 1, 5)), ("P1", "shopee", "L1", None, D(0), D(0), ts(2025, 1, 6)),
         ("P1", "shopee", "L1", D(1), D(10), D(3), ts(2025, 2, 5))],
        "master_product_code string, channel string, product_id string, qty decimal(15,3), revenue_net decimal(18,2), "
        "margin decimal(18,2), order_ts timestamp")
    listings = raw(spark, "channel_listings", [
        dict(channel="shopee", product_id="L1", cost=D(4), updated_at=ts(2024, 6, 1)),
        dict(channel="shopee", product_id="L1", cost=D(7), updated_at=ts(2025, 2, 1))])
    got = margins.margin_at_sale(items, listings, ts(2025, 1, 5), ts(2025, 2, 5)).orderBy("month").collect()
    assert [(r.month, r.revenue_net, r.margin_stored, r.margin_at_sale) for r in got] == [
        (dt.date(2025, 1, 1), D(20), D(6), D(12)), (dt.date(2025, 2, 1), D(10), D(3), D(3))]


def test_lines_that_sold_missing_stock(spark):
    """Five in stock: a delivery at the instant of a sale comes first, and orders follow by id."""
    day = lambda d, h=0: ts(2025, 1, d, h)
    products = spark.createDataFrame([("P", D(5), day(2)), ("Q", None, None)],
                                     "master_product_code string, starting_inventory decimal(15,3), created_at timestamp")
    items = spark.createDataFrame(
        [("early", "P", "pos", D(9), day(1)), ("o2", "P", "pos", D(4), day(3, 8)), ("o1", "P", "shopee", D(3), day(3, 8)),
         ("o3", "P", "pos", D(2), day(3, 9)), ("o4", "P", "pos", None, day(4)), ("o5", "P", "pos", D(3), day(5)),
         ("o6", "Q", "pos", D(1), day(2))],
        "order_id string, master_product_code string, channel string, qty decimal(15,3), order_ts timestamp")
    moves = raw(spark, "pos_stock_moves", [
        dict(movement_id="m", product_id="L", movement_type="Stock In", qty_delta=D(1), moved_at=day(3, 8))] * 2 + [
        dict(movement_id="s", product_id="L", movement_type="Sale", qty_delta=D(-9), moved_at=day(3))])
    bridge = spark.createDataFrame([("pos", "L", "P")], "channel string, product_id string, master_product_code string")
    changes = inventory.stock_changes(items, moves, bridge, "2025-01-01", "2025-01-06")
    deltas = changes.groupBy("master_product_code", "day").agg(F.sum("delta").alias("delta"))
    spans = inventory.stock_spans(products, deltas, "2025-01-01", "2025-01-06")
    got = {r.order_id: (r.stock_before, r.short_qty) for r in inventory.oversold_lines(changes, spans).collect()}
    assert got == {"o2": (D(3), D(1)), "o3": (D(-1), D(2)), "o5": (D(-3), D(3)), "o6": (D(0), D(1))}
    stock = lambda d: {r.master_product_code: r.stock_qty for r in inventory.stock_on_day(spans, f"2025-01-0{d}").collect()}
    assert (stock(1), stock(2), stock(4), stock(6)) == ({"Q": 0}, {"P": 5, "Q": -1}, {"P": -3, "Q": -1}, {"P": -6, "Q": -1})
    assert inventory.stock_on_day(spans, "2025-01-07").count() == 0


def test_cashiers_against_their_store(spark):
    """A made-up store: one cashier with a refund, receipts without a cashier, and two versions of one receipt."""
    sale = lambda n, cashier, status="COMPLETED", **more: dict(
        receipt_id=n, store_id="S", cashier_id=cashier, sold_at=ts(2025, 5, 2), status=status, grand_total=D(10), ingested_at=ts(2025, 5, 3)) | more
    receipts = raw(spark, "pos_receipts", [
        sale("1", "A"), sale("1", "A", "REFUNDED", ingested_at=ts(2025, 5, 9)), sale("2", "A", discount_total=D(2)), sale("3", "A"),
        sale("4", None, "CANCELLED", grand_total=None), sale("5", "B"), sale("5", None)])
    got = {r.cashier_id: tuple(r)[3:] for r in settlement.cashier_review(receipts).collect()}
    store = D("0.400000")
    assert got == {"A": (3, 1, D(10), D(2), D("0.333333"), store), None: (1, 1, D(0), D(0), D(1), store), "B": (1, 0, D(0), D(0), D(0), store)}


def test_one_profile_per_person(spark):
    """Equal revenue in two channels: the first name is the main one; walk-ins belong to nobody."""
    people = spark.createDataFrame([("shopee", "a", 1), ("lazada", "b", 1), ("pos", "c", 2)],
                                   "channel string, customer_id string, master_customer_id long")
    orders = spark.createDataFrame(
        [("shopee", "a", D(5), ts(2025, 1, 1)), ("shopee", "a", None, ts(2025, 1, 3)), ("lazada", "b", D(5), ts(2025, 1, 2)),
         ("pos", None, D(50), ts(2025, 1, 2)), ("lazada", "c", D(7), ts(2025, 1, 2))],
        "channel string, customer_id string, order_total_gross decimal(18,2), order_ts timestamp")
    got = {r.master_customer_id: tuple(r)[1:5] + (r.main_channel,) for r in identities.customer_profiles(people, orders).collect()}
    assert got == {1: (2, 3, D(10), 2, "lazada"), 2: (1, 0, D(0), 0, None)}


def test_revenue_change_adds_up(spark):
    items = spark.createDataFrame(
        [("1", "P", "pos", D(4), ts(2024, 12, 31, 23)), ("2", "P", "shopee", D(9), ts(2025, 12, 1)), ("2", "X", "shopee", D(1), ts(2025, 12, 1)),
         ("3", "P", "pos", D(99), ts(2025, 6, 1))],
        "order_id string, master_product_code string, channel string, revenue_net decimal(18,2), order_ts timestamp")
    orders = spark.createDataFrame([("1", "pos", None), ("2", "shopee", "c"), ("3", "pos", "c")], "order_id string, channel string, customer_id string")
    customers = spark.createDataFrame([("shopee", "c", "North")], "channel string, customer_id string, region string")
    products = spark.createDataFrame([("P", "Toys"), ("X", None)], "master_product_code string, category string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in margins.revenue_drivers(
        items, orders, customers, products, ("2024-12-01", "2024-12-31"), ("2025-12-01", "2025-12-31")).collect()}
    assert got[None, None, None] == (D(4), D(10), D(6))
    assert got[None, "Unknown", None] == (D(4), D(0), D(-4)) and got["shopee", "North", "Unknown"] == (D(0), D(1), D(1))
    for mask in range(8):
        rows = [v for k, v in got.items() if all((k[i] is not None) == bool(mask >> i & 1) for i in range(3))]
        assert sum(v[2] for v in rows) == D(6)


def test_searches_read_only_blocks_with_candidates(spark, scratch):
    rows = [(f"{n:04d}", f"Item {n} Ünit", None if n % 7 else "50%_off\\x") for n in range(400)] + [("9999", None, "ab")]
    table = spark.createDataFrame(rows, "id string, name string, note string")
    store = WarehouseStore(spark, scratch)
    write_searchable(store, "items", table, "id", ["name", "note"], rows_per_block=50)
    matches = lambda df, p: sorted(r.id for r in df.where(F.col("name").ilike(p) | F.col("note").ilike(p)).collect())
    for q in ("item 123", "ITEM", "ünit", "0%_off", "f\\x", "ab", "", "em%12", "nothing", "item 39"):
        pattern = pos.contains_pattern(q)
        assert matches(search_candidates(store, "items", pattern, "id"), pattern) == matches(table, pattern)
    found = search_candidates(store, "items", "%item 123%", "id")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 1 and re.search(r"\(block#\d+L? = 2\)", plan)
    assert pattern_pieces("%Ab_cdE\\%f%") == ["cde", "de%", "e%f"]


def test_indexed_search_equals_the_plain_one(spark, small_dir, scratch):
    jobs.store_search_tables(spark, small_dir, scratch)
    for q in ("0001", "cash", "x", None):
        plain, indexed = (jobs.search_receipts(spark, small_dir, None, None, None, q, 200, warehouse_dir=at).collect() for at in (None, scratch))
        assert plain == indexed
    for q in ("sneak", "a%e", "zzz"):
        assert jobs.search_products(spark, small_dir, q).collect() == jobs.search_products(spark, small_dir, q, warehouse_dir=scratch).collect()


def test_long_sheets_are_read_as_streams():
    """Memory for a sheet of 200,000 rows stays far below its size as a tree."""
    import tracemalloc
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="a" Target="worksheets/s.xml"/></Relationships>')
        z.writestr("xl/worksheets/s.xml", f"<worksheet {main}><sheetData>" + "".join(
            f'<row><c r="A{n}"><v>{n}</v></c><c r="C{n}" t="b"><v>1</v></c></row>' for n in range(200_000)) + "</sheetData></worksheet>")
    tracemalloc.start()
    try:
        total = sum(int(a) for a, b, c in first_sheet_rows(packed.getvalue()) if b is None and c == "true")
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert total == sum(range(200_000)) and peak < 8_000_000
