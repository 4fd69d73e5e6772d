"""Stored tables survive failed writes and the jobs that share them; readers reject or follow odd input."""

import datetime as dt
import zipfile

import pytest
from pyspark.sql import functions as F

from omniwh import jobs
from omniwh.plans import pos
from omniwh.plans.identities import link_customer_identities
from omniwh.schemas import RAW
from omniwh.sources.csv_files import read_source_csv
from omniwh.sources.store import WarehouseStore
from omniwh.sources.workbooks import read_catalog_workbooks


def test_failed_write_leaves_old_version_and_does_not_block(spark, scratch):
    store = WarehouseStore(spark, scratch)
    store.write("t", spark.range(3))
    with pytest.raises(Exception):
        store.write("t", spark.range(5).select(F.raise_error(F.lit("broken")).cast("long").alias("id")))
    assert WarehouseStore(spark, scratch).read("t").count() == 3
    WarehouseStore(spark, scratch).write("t", spark.range(4))
    assert WarehouseStore(spark, scratch).read("t").count() == 4


def test_jobs_share_a_loaded_warehouse(spark, small_dir, scratch):
    jobs.load_warehouse(spark, small_dir, scratch).collect()
    keys = lambda: {r[0]: r[1] for r in WarehouseStore(spark, scratch).read("dim_product")
                    .select("master_product_code", "product_sk").collect()}
    before = keys()
    assert jobs.refresh_inventory_window(spark, small_dir, warehouse_dir=scratch).count() > 0
    jobs.catalog_insert_new(spark, small_dir, out_dir=scratch).count()
    jobs.load_warehouse(spark, small_dir, scratch).collect()
    after = keys()
    assert before.items() <= after.items() and len(set(after.values())) == len(after)


def test_cart_with_text_after_the_object_is_malformed(spark):
    # made-up payloads
    good = ['{"store_id": "POS001"}', ' {"store_id": "POS001", "items": [{"qty": "}]"}]}\n', "{}"]
    bad = ['{"store_id": "POS001"} more', '{"a": 1}, {"b": 2}', "[1]", '{"a": 1}]', '{"a": 1}] x', '{"a": 1}} x', '{"a": 1}}',
           '{"a": 1}, "b": 2', '{"a": 1', "", "null", "7"]
    carts = spark.createDataFrame(list(enumerate(good + bad)), "cart_id long, payload string").withColumn(
        "sold_at", F.lit(None).cast("timestamp"))
    found = {r.cart_id: r.is_object for r in pos.parse_cart_events(carts).collect()}
    assert found == {k: k < len(good) for k in range(len(good + bad))}


def test_csv_columns_follow_their_header(spark, tmp_path):
    names = RAW["pos_stores"].fieldNames()
    (tmp_path / "a.csv").write_text(",".join(reversed(names)) + "\n" + ",".join(f"x{n}" for n in reversed(names)) + "\n")
    assert list(read_source_csv(spark, str(tmp_path), "pos_stores").first()) == [f"x{n}" for n in names]


def test_warehouse_sql_reads_stock_and_allows_comments(spark, small_dir):
    assert jobs.warehouse_sql(spark, small_dir, "select count(*) n from dim_campaign -- all of them").first().n > 0
    assert jobs.warehouse_sql(spark, small_dir, "select count(*) n from fx_rates").first().n > 0


def test_search_takes_a_backslash_as_text(spark):
    rows = [("P1", "a\\b"), ("P2", "ab")]
    products = spark.createDataFrame(rows, "product_id string, name string").selectExpr(
        "*", "name sku", "'' category", "'' brand", "0 price", "0 cost", "'MYR' currency")
    assert [r.product_id for r in pos.search_products(products, "a\\b").collect()] == ["P1"]


def test_reports_are_the_same_from_stored_tables(spark, small_dir, scratch):
    found = jobs.dashboard_refresh(spark, small_dir, "2025-01-01", "2025-06-30", scratch)
    for name, amount, value in (("revenue_daily", "revenue", "order_date"), ("top_products", "revenue", "product"),
                                ("inventory_health", "stock_qty", "master_product_code"),
                                ("region_sales", "total_customers", "region")):
        raw = {(str(r[value]), float(r[amount])) for r in getattr(jobs, name)(spark, small_dir).collect()}
        kept = found.where((F.col("report") == name) & (F.col("measure") == amount))
        assert {(str(r.order_date if value == "order_date" else r.label), float(r.value)) for r in kept.collect()} == raw
    plan = jobs.daily_sales_by_category(spark, small_dir, warehouse_dir=scratch)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(order_month" in plan and "GreaterThanOrEqual(order_ts" in plan


def test_accounts_are_linked_through_chains_of_contacts(spark):
    # made-up people: a-b share a phone in two spellings, b-c an e-mail, d has only blanks like e
    accounts = spark.createDataFrame(
        [("pos", "c", None, " X@Y.my "), ("lazada", "a", "012-3", None), ("lazada", "d", "-", " "), ("pos", "e", "-", "")],
        "channel string, customer_id string, phone string, email string")
    contacts = spark.createDataFrame(
        [("pos", "b", "0 123", "x@y.MY"), ("pos", "unknown", "0123", "q@y.my")], accounts.schema)
    accounts = accounts.union(spark.createDataFrame([("pos", "b", None, None)] * 2, accounts.schema))
    found = {r.customer_id: (r.master_customer_id, float(r.confidence))
             for r in link_customer_identities(accounts, contacts).collect()}
    assert {k: v[0] for k, v in found.items()} == {"a": 1, "b": 1, "c": 1, "d": 2, "e": 3}
    assert found["b"][1] > found["a"][1] and found["d"][1] == 1


def test_uploaded_files_add_only_new_products(spark, tmp_path):
    at = str(tmp_path / "wh")
    stored = spark.createDataFrame([(7, "A1", "old", None, None, True, None, None)], "product_sk long, "
                                   "master_product_code string, name string, category string, brand string, "
                                   "is_active boolean, starting_inventory decimal(15,3), created_at timestamp")
    WarehouseStore(spark, at).write("dim_product", stored)
    upload = tmp_path / "up.csv"
    upload.write_text('brand,extra,starting_inventory,name,category,master_product_code\n'
                      'B,x,1.5," two\nlines, ""q""",,007\nB,x,,new name,c,A1\n')
    rows = {r.master_product_code: r for r in jobs.upload_catalog_file(spark, str(upload), at).collect()}
    assert (rows["007"].name, rows["007"].category, rows["007"].exists_in_db) == (' two\nlines, "q"', None, False)
    assert rows["A1"].exists_in_db
    now = {r.master_product_code: (r.product_sk, r.name) for r in WarehouseStore(spark, at).read("dim_product").collect()}
    assert now == {"A1": (7, "old"), "007": (8, ' two\nlines, "q"')}
    upload.write_text("master_product_code,name\nX,y\n")
    with pytest.raises(ValueError, match="category"):
        jobs.upload_catalog_file(spark, str(upload), at)
    assert WarehouseStore(spark, at).read("dim_product").count() == 2


def test_workbook_dates_and_missing_columns(tmp_path, spark):
    # laid out as a spreadsheet program writes it: shared strings, a styled date and a number
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook {main} xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {main}><cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f"<sst {main}><si><t>created_at</t></si><si><t>master_product_code</t></si>"
                                "<si><t>base_cost</t></si><si><t>007</t></si></sst>",
        "xl/worksheets/sheet1.xml": f'<worksheet {main}><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s">'
                                    '<v>1</v></c><c r="D1" t="s"><v>2</v></c></row><row r="2"><c r="A2" s="1"><v>45658.5</v></c>'
                                    '<c r="B2" t="s"><v>3</v></c><c r="D2"><v>12.5</v></c></row></sheetData></worksheet>'}
    with zipfile.ZipFile(tmp_path / "a.xlsx", "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    [row] = read_catalog_workbooks(spark, str(tmp_path)).collect()
    assert (row.master_product_code, str(row.created_at)[:16], float(row.base_cost)) == ("007", "2025-01-01 12:00", 12.5)
    with pytest.raises(Exception, match="lacks required columns: brand"):
        read_catalog_workbooks(spark, str(tmp_path), ["brand"]).collect()


def test_stock_meets_by_month_before_it_has_a_row_a_day(spark):
    from omniwh.plans.inventory import fact_inventory
    products = spark.sql("""select * from values ('A', 5.000BD, timestamp'2025-01-20 00:00:00'), ('B', 1.000BD, null)
                            as t(master_product_code, starting_inventory, created_at)""")
    deltas = spark.sql("select * from values ('A', date'2025-01-31', 2.000BD), ('B', date'2025-02-01', -1.000BD) as t(master_product_code, day, delta)")
    days = fact_inventory(products, deltas, "2025-01-01", "2025-03-02")
    placed = fact_inventory(products, deltas, "2025-01-01", "2025-03-02", by_month=True)
    assert sorted(placed.collect()) == sorted(days.collect()) and days.count() == 61 + 42
    plan = placed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("sequence(from_day") < plan.index("RebalancePartitions")  # the plan lists its last step first


def test_lines_of_an_order_are_shuffled_once(spark):
    from omniwh.plans.facts import fact_order_items
    lines = spark.sql("""select * from values ('L1', 'pos', 'O', 'P', 2, 3.00BD, 1.00BD), ('L2', 'lazada', 'O', 'P', 2, 3.00BD, 1.00BD),
                         ('L3', null, 'O', 'P', 2, 3.00BD, 1.00BD)
                         as t(line_ref, channel, order_id, product_id, qty, price, discount)""")
    orders = spark.sql("select * from values ('O', 'pos', timestamp'2025-01-01 00:00:00'), ('N', null, null) as t(order_id, channel, order_ts)")
    bridge = spark.sql("select explode(array('pos', 'lazada')) as channel, 'P' as product_id, 'M' as master_product_code, 1.00BD as cost_native")
    fact = fact_order_items(lines, orders.hint("merge"), bridge)
    assert [(r.channel, r.revenue_net, r.margin) for r in fact.collect()] == [("pos", 4, 2)]
    plan = fact._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange hashpartitioning") == 2  # lines and orders


def test_orders_folded_by_id_are_sorted_without_another_shuffle(spark):
    from omniwh.plans.facts import fact_orders
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [{"order_id": f"O{n % 7}", "channel": "lazada", "buyer_id": f"C{n % 3}", "created_at": at, "status": f"S{n}",
             "updated_at": at + dt.timedelta(hours=n), "ingested_at": at + dt.timedelta(hours=n)} for n in range(20)]
    orders = spark.createDataFrame([tuple(r.get(c) for c in RAW["marketplace_orders"].names) for r in rows], RAW["marketplace_orders"])
    accounts = spark.createDataFrame([("C1", "lazada", *[None] * 6)], RAW["shopper_accounts"])
    rest = spark.createDataFrame([], RAW["pos_receipts"]), accounts, spark.createDataFrame([], RAW["pos_stores"])
    by_id = fact_orders(orders, *rest, by_id=True).orderBy("order_id")
    assert by_id.collect() == fact_orders(orders, *rest).orderBy("order_id").collect()
    assert [r.status for r in by_id.collect()] == ["S14", "S15", "S16", "S17", "S18", "S19", "S13"]
    plan = by_id._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning(order_id" not in plan


def test_lines_meet_by_month_before_they_have_derived_amounts(spark):
    from omniwh.plans.facts import fact_order_items
    lines = spark.sql("""select * from values ('L1', 'pos', 'O', 'P', 2BD, 3.00BD, 1.00BD), ('L2', 'pos', 'N', 'P', -1BD, 5.00BD, null)
                         as t(line_ref, channel, order_id, product_id, qty, price, discount)""")
    orders = spark.sql("""select * from values ('O', 'pos', timestamp'2025-01-01 00:00:00'), ('N', 'pos', timestamp'2025-02-01 00:00:00')
                          as t(order_id, channel, order_ts)""")
    bridge = spark.sql("select 'pos' as channel, 'P' as product_id, 'M' as master_product_code, 1.50BD as cost_native")
    placed = fact_order_items(lines, orders, bridge, True, by_month=True)
    assert sorted(placed.collect()) == sorted(fact_order_items(lines, orders, bridge, True).collect())
    assert sorted((r.order_id, r.revenue_net, r.cost, r.margin) for r in placed.collect()) == [("N", -5, -1.5, -3.5), ("O", 4, 3, 1)]
    plan = placed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("AS margin") < plan.index("RebalancePartitions") and plan.count("AS margin") == 1


def test_sale_lines_shuffle_only_what_they_return(spark):
    from omniwh.plans.facts import sale_lines
    lines = sale_lines(*[spark.createDataFrame([], RAW[t]) for t in ("marketplace_order_items", "pos_receipt_lines")])
    assert lines.columns == ["line_ref", "channel", "order_id", "product_id", "qty", "price", "discount"]
    plan = lines._jdf.queryExecution().analyzed().toString()
    assert "struct(channel" in plan and "tax, tax" not in plan


def test_stock_is_written_without_sorting_its_days_by_month(spark, scratch, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from omniwh.plans.load import write_table
    setting, at_write, parquet = "spark.sql.maxConcurrentOutputFileWriters", {}, DataFrameWriter.parquet

    def watched(self, path, *args, **kwargs):
        at_write[path.removeprefix(scratch).split("/")[1]] = int(spark.conf.get(setting))
        return parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    store, before = WarehouseStore(spark, scratch), spark.conf.get(setting)
    # 70 months in one task are more than it has open at once; a day without a date is kept too
    days = spark.sql("""select explode(sequence(date'2020-01-15', date'2025-10-15', interval 1 month)) as snapshot_date,
                        'A' as master_product_code, 1.000BD as stock_qty union all select null, 'B', null""").coalesce(1)
    kept = write_table(store, "fact_inventory", days, by_month=True).drop("snapshot_month")
    assert sorted(map(str, kept.collect())) == sorted(map(str, days.collect())) and kept.count() == 71
    orders = spark.sql("select 'O' as order_id, timestamp'2025-01-01 00:00:00' as order_ts")
    assert write_table(store, "fact_orders", orders).count() == 1
    assert at_write["fact_inventory"] >= 36 and at_write["fact_orders"] == int(before) == int(spark.conf.get(setting))


def test_stock_spans_shuffle_and_sort_their_rows_without_an_aggregate(spark):
    from omniwh.plans.inventory import fact_inventory, stock_spans
    # A is listed twice; B's first change is on its first day; the product without a code keeps its starting stock
    products = spark.sql("""select * from values ('A', 5.000BD, timestamp'2025-01-20 00:00:00'), ('A', 5.000BD, timestamp'2025-01-20 00:00:00'),
                            ('B', null, null), (null, 7.000BD, null) as t(master_product_code, starting_inventory, created_at)""")
    deltas = spark.sql("""select * from values ('A', date'2025-01-19', 9.000BD), ('A', date'2025-01-31', 2.000BD), ('B', date'2025-01-01', -1.000BD),
                          ('B', date'2025-02-02', 4.000BD), (null, date'2025-01-05', 1.000BD) as t(master_product_code, day, delta)""")
    spans = stock_spans(products, deltas, "2025-01-01", "2025-02-02")
    assert sorted((r[0] or "", str(r[1])[5:], str(r[2])[5:], int(r[3]), int(r[4])) for r in spans.collect()) == [
        ("", "01-01", "02-02", 7, 7), ("A", "01-20", "01-30", 5, 5), ("A", "01-31", "02-02", 5, 9),
        ("B", "01-01", "02-01", 0, -1), ("B", "02-02", "02-02", -1, 3)]
    assert fact_inventory(products, deltas, "2025-01-01", "2025-02-02", by_month=True).count() == 33 + 14 + 33
    assert "Aggregate" not in spans._jdf.queryExecution().optimizedPlan().toString()


def test_refresh_brings_spans_together_by_month_not_days(spark, small_dir, scratch, monkeypatch):
    plans, replace = [], WarehouseStore.replace_parts
    monkeypatch.setattr(WarehouseStore, "replace_parts", lambda self, table, df, *rest: (
        plans.append(df._jdf.queryExecution().optimizedPlan().toString()), replace(self, table, df, *rest))[1])
    refreshed = jobs.refresh_inventory_window(spark, small_dir, "2025-01-01", "2025-03-31", "2025-02-10", "2025-03-20", scratch)
    days = refreshed.groupBy("snapshot_date").count().orderBy("snapshot_date").collect()
    assert [r[0] for r in days] == [dt.date(2025, 1, 1) + dt.timedelta(n) for n in range(90)]
    assert refreshed.count() == refreshed.select("snapshot_date", "master_product_code").distinct().count()
    stays, new = plans[0].split("RebalancePartitions")[1:]  # the plan lists its last step first
    assert any("Filter" in line and "snapshot_date" in line for line in stays.split("Relation")[0].splitlines())
    assert "explode(sequence(from_day" in stays and "explode(sequence(from_day" not in new
