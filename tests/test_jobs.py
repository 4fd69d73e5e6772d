"""Whole-job properties: reloads, streams, round trips, estimates and plan shape."""

import os

from pyspark.sql import functions as F

from omniwh import jobs
from omniwh.plans.load import TABLE_RULES, load_warehouse
from omniwh.sources import csv_files
from omniwh.sources.extracts import Extracts, read_extract
from omniwh.sources.store import WarehouseStore


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reload_changes_nothing(spark, small_dir, scratch):
    first = {r.table_name: r.row_count for r in load_warehouse(spark, small_dir, scratch).collect()}
    store = WarehouseStore(spark, scratch)
    snapshot = {t: store.read(t).collect() for t, *_ in TABLE_RULES}
    second = {r.table_name: r.row_count
              for r in load_warehouse(spark, small_dir, scratch).collect()}
    assert first == second
    for table, rows in snapshot.items():
        after = store.read(table)
        assert sorted(map(tuple, after.collect()), key=repr) == sorted(map(tuple, rows), key=repr)
    assert first["fact_orders"] == jobs.fact_orders(spark, small_dir).count()
    keys = store.read("fact_orders").agg(F.min("order_sk"), F.max("order_sk"),
                                         F.count_distinct("order_sk"), F.count("*")).first()
    assert keys[0] == 1 and keys[1] == keys[2] == keys[3]


def _split(spark, folder, table, col, out, parts=3):
    """Rewrite one extract as a few files appended in arrival order."""
    df = read_extract(spark, folder, table)
    cuts = df.select(F.unix_micros(col).alias("s")).approxQuantile(
        "s", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        s = F.unix_micros(col)
        cond = F.lit(True)
        if lo is not None:
            cond &= s > lo
        if hi is not None:
            cond &= s <= hi
        df.where(cond).coalesce(1).write.mode("append").parquet(f"{out}/{table}")
    return f"{out}/{table}"


def test_checkout_stream_equals_batch_whatever_arrives_first(spark, small_dir, scratch):
    from omniwh.streaming.checkout import read_cart_stream, settle_carts, start_cart_collection
    src = Extracts(spark, small_dir)
    events, carts = f"{scratch}/events", f"{scratch}/carts"
    store = WarehouseStore(spark, f"{scratch}/out")
    middle = src.pos_cart_events.agg(F.expr("percentile(cart_id, 0.5)")).first()[0]
    # the higher ids first, then the lower ones with a replay of the first part, then nothing new
    for part in (F.col("cart_id") > middle, F.lit(True), None):
        if part is not None:
            src.pos_cart_events.where(part).write.mode("append").parquet(events)
        start_cart_collection(read_cart_stream(spark, events, 1), carts, f"{scratch}/ck").awaitTermination()
    settle_carts(spark, carts, store, src.channel_listings, src.pos_receipts,
                 src.pos_receipt_lines, src.pos_stock_moves)
    for name in ("checkout_receipts", "checkout_lines", "checkout_movements", "checkout_payments"):
        assert same_rows(store.read(name), getattr(jobs, name)(spark, small_dir)), name
    rejected = jobs.checkout_rejections(spark, small_dir)
    assert rejected.count() > 0 and same_rows(store.read("cart_quarantine"), rejected)
    assert rejected.join(store.read("checkout_receipts"), "cart_id").count() == 0


def test_csv_export_round_trips(spark, odd_dir, scratch):
    counts = {(r.table_name, r.channel): r.rows
              for r in jobs.export_channel_extracts(spark, odd_dir, scratch).collect()}
    for name in csv_files.EXPORT_TABLES:
        original = read_extract(spark, odd_dir, name)
        back = csv_files.read_source_csv(spark, os.path.join(scratch, name), name)
        assert same_rows(original, back), name
        for r in original.groupBy("channel").count().collect():
            assert counts[(name, r["channel"])] == r["count"]


def test_approximate_counts_stay_within_two_percent(spark, small_dir):
    exact = jobs.kpi_customers(spark, small_dir, "2023-01-01", "2025-12-31").first()[0]
    est = jobs.kpi_customers_approx(spark, small_dir, "2023-01-01", "2025-12-31").first()[0]
    assert abs(est - exact) <= 0.02 * exact
    regions = {r.region: r.total_customers for r in
               jobs.region_sales(spark, small_dir).collect()}
    approx = {r.region: r.customers_estimate for r in
              jobs.region_customers_approx(spark, small_dir).collect()}
    assert set(regions) == set(approx)
    assert all(abs(approx[k] - v) <= 0.02 * v for k, v in regions.items())


def test_plans_stay_in_the_jvm_and_avoid_cartesian_products(spark, small_dir):
    for name in ("fact_orders", "fact_order_items", "fact_inventory", "dashboard_kpis",
                 "match_products", "register_products", "region_sales", "checkout_receipts"):
        plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan() \
            .toString()
        assert "CartesianProduct" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_fact_scans_push_filters_and_prune_columns(spark, small_dir, scratch):
    load_warehouse(spark, small_dir, scratch)
    from omniwh.plans import reports
    from omniwh.plans.load import StoredWarehouse
    plan = reports.kpi_revenue(StoredWarehouse(spark, scratch).fact_orders) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_ts), GreaterThanOrEqual(order_ts" in plan
    assert "order_month" in plan and "PartitionFilters: [isnotnull(order_month" in plan


def test_failed_load_leaves_earlier_tables_intact(spark, small_dir, scratch, monkeypatch):
    from omniwh.plans import facts
    load_warehouse(spark, small_dir, scratch)
    before = WarehouseStore(spark, scratch).versions()

    def broken(*args, **kwargs):
        raise RuntimeError("line fact failed")

    monkeypatch.setattr(facts, "fact_order_items", broken)
    try:
        load_warehouse(spark, small_dir, scratch)
    except RuntimeError:
        pass
    after = WarehouseStore(spark, scratch).versions()
    order = [t for t, *_ in TABLE_RULES]
    failed_at = order.index("fact_order_items")
    for table in order[:failed_at]:
        assert after[table][0] == before[table][0] + 1, table
    for table in order[failed_at:]:
        assert after[table] == before[table], table
        assert WarehouseStore(spark, scratch).read(table).count() > 0


def test_validation_writes_clean_and_quarantine_tables(spark, odd_dir, scratch):
    tags = jobs.validate_order_lines(spark, odd_dir, scratch)
    store = WarehouseStore(spark, scratch)
    lines = store.read("order_lines")
    clean, bad = lines.where("outcome = 'clean'"), lines.where("outcome = 'quarantine'")
    assert clean.count() + bad.count() == tags.count()
    assert bad.where("reject_reason IS NULL").count() == 0
    assert clean.count() == tags.where("reject_reason IS NULL").count()


def test_refresh_replaces_only_the_window(spark, small_dir, scratch):
    refreshed = jobs.refresh_inventory_window(spark, small_dir, "2024-01-01", "2024-03-31",
                                              "2024-03-01", "2024-04-30", scratch)
    store = WarehouseStore(spark, scratch)
    first = spark.read.parquet(f"{scratch}/fact_inventory/version=v00001-*").drop("snapshot_month")
    assert {p.split("/")[0][:14] + p[-10:] for p in store.versions()["fact_inventory"][2]} == {
        "version=v000012024-01-01", "version=v000012024-02-01", "version=v000022024-03-01", "version=v000022024-04-01"}
    outside = "snapshot_date < DATE'2024-03-01'"
    assert same_rows(first.where(outside), refreshed.where(outside))
    inside = "snapshot_date >= DATE'2024-03-01'"
    want = jobs.fact_inventory(spark, small_dir, "2024-03-01", "2024-04-30")
    assert same_rows(refreshed.where(inside), want)
    assert store.versions()["fact_inventory"][0] == 2


def test_registration_appends_and_a_rerun_continues_numbering(spark, small_dir, scratch):
    first = jobs.register_customers(spark, small_dir, out_dir=scratch)
    accepted = first.where("reject_reason IS NULL").count()
    store = WarehouseStore(spark, scratch)
    before = store.read("pos_customers").count()
    assert before == spark.read.parquet(f"{scratch}/pos_customers/v00001-*").count() + accepted
    again = jobs.register_customers(spark, small_dir, out_dir=scratch)
    # Every candidate's name now matches a registered customer, so nothing is added twice.
    assert again.where("reject_reason IS NULL").count() == 0
    assert WarehouseStore(spark, scratch).read("pos_customers").count() == before


def test_fact_windows_are_partitioned(spark, small_dir):
    for name in ("fact_orders", "fact_order_items", "fact_inventory", "fact_refunds",
                 "daily_stock_deltas"):
        plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan() \
            .toString()
        # A window spec that starts with its frame has no partition keys.
        assert "windowspecdefinition(specifiedwindowframe" not in plan, name
