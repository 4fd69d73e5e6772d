"""Orders kept current by loads and streams of new rows, on made-up versions with late ones and ties."""

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from omniwh.plans import facts, incremental
from omniwh.schemas import RAW
from omniwh.sources.store import WarehouseStore

DAY = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def at(hours):
    return DAY + dt.timedelta(hours=hours)


def order(order_id, updated, ingested, status, total, created=0, buyer="LAZC1"):
    row = dict.fromkeys(RAW["marketplace_orders"].fieldNames())
    return tuple((row | dict(order_id=order_id, channel="lazada", buyer_id=buyer, created_at=at(created), updated_at=at(updated),
                             status=status, total_amount=None if total is None else decimal.Decimal(total), ingested_at=at(ingested))).values())


def receipt(receipt_id, ingested, status, total, customer="WALKIN"):
    row = dict.fromkeys(RAW["pos_receipts"].fieldNames())
    return tuple((row | dict(receipt_id=receipt_id, store_id="POS001", sold_at=at(1), status=status, customer_id=customer,
                             grand_total=decimal.Decimal(total), ingested_at=at(ingested))).values())


@pytest.fixture(scope="module")
def tables(spark):
    """One account, one store, and versions of a few hundred orders in random order of age and arrival."""
    rng = random.Random(3)
    orders = [order(f"LAZ-{k % 90}", rng.randrange(900), 1000 + k, rng.choice(["PAID", "SHIPPED", "COMPLETED"]),
                    rng.choice([None, 5, 7]), 24 * 20 * (k % 5), rng.choice(["LAZC1", "LAZC2", None])) for k in range(300)]
    receipts = [receipt(f"REC-{k % 40}", 1000 + k, rng.choice(["COMPLETED", "REFUNDED"]), k,
                        rng.choice(["WALKIN", "POSC1", None])) for k in range(90)]
    frame = lambda name, rows: spark.createDataFrame(rows + rows[:9], RAW[name]).cache()
    accounts = spark.createDataFrame([("lazada", "LAZC1"), ("pos", "POSC1")], "channel string, customer_id string")
    return (frame("marketplace_orders", orders), frame("pos_receipts", receipts), accounts,
            spark.createDataFrame([("POS001",)], "store_id string"))


def rows_of(df):
    return sorted(map(tuple, df.select(facts.FACT_ORDER_COLUMNS).collect()), key=repr)


def test_loads_of_new_rows_equal_a_full_one(spark, tables, scratch):
    orders, receipts, *known = tables
    whole = {r.order_id: r for r in facts.fact_orders(*tables).collect()}
    keys, last = {}, {}
    for until in (1100, 1250, 1300, 1300):  # the last load finds nothing new
        store = WarehouseStore(spark, scratch)
        part = F.col("ingested_at") <= F.lit(at(until))
        changes = incremental.load_new_orders(store, orders.where(part), receipts.where(part), *known).collect()
        fact = incremental.order_fact(store)
        assert rows_of(fact) == rows_of(facts.fact_orders(orders.where(part), receipts.where(part), *known))
        found = {r.order_id: r for r in fact.collect()}
        assert keys.items() <= (keys := {k: r.order_sk for k, r in found.items()}).items()
        now = {k: (r.status, r.order_total_gross) for k, r in found.items()}
        want = {k: (*last.get(k, (None, None)), *v) for k, v in now.items() if last.get(k) != v}
        assert {r.order_id: (r.status_before, r.gross_before, r.status, r.gross) for r in changes} == want
        assert all((r.change == "new") == (r.order_id not in last) for r in changes)
        last = now
    assert not changes and sorted(keys.values()) == list(range(1, len(whole) + 1))


def test_a_load_writes_only_months_that_changed(spark, tables, scratch):
    *_, accounts, stores = tables
    frame = lambda *rows: spark.createDataFrame(list(rows), RAW["marketplace_orders"])
    none = spark.createDataFrame([], RAW["pos_receipts"])
    store = WarehouseStore(spark, scratch)
    load = lambda *rows: incremental.load_new_orders(store, frame(*rows), none, accounts, stores).collect()
    load(order("A", 1, 1, "PAID", 5), order("B", 800, 800, "PAID", 5, created=800))
    months = lambda: {p.split("=")[-1]: p.split("/")[0] for p in store.versions()[incremental.FOLDS][2]}
    before = months()
    # of two versions that rank alike, each column keeps its greatest value
    [change] = load(order("B", 900, 900, "PAID", 6, created=800), order("B", 900, 900, "CANCELLED", 7, created=800))
    assert tuple(change) == ("B", "lazada", "changed", "PAID", "PAID", 5, 7)
    after = months()
    assert before["2025-01-01"] == after["2025-01-01"] and before["2025-02-01"] != after["2025-02-01"]


def test_sales_without_a_customer_are_spread(spark, tables):
    rows = [receipt(f"R{k}", 1, "COMPLETED", 1, [None, "WALKIN"][k % 2]) for k in range(2000)]
    versions = facts.receipt_versions(spark.createDataFrame(rows, RAW["pos_receipts"]))
    account = spark.createDataFrame([("pos", "WALKIN")], "channel string, customer_id string")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        resolved = facts.resolve_versions(versions, account, tables[3])
        assert resolved.where("customer_known").count() == 1000
        assert max(r["count"] for r in resolved.groupBy(F.spark_partition_id()).count().collect()) < 800
        assert facts.resolve_versions(versions, *tables[2:]).where("customer_known").count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_customer_counts_of_any_days(spark):
    """Bitmaps and running sums against sets, for made-up customers in two buckets of keys."""
    from omniwh.plans import audience
    rng = random.Random(4)
    rows = [("pos", rng.choice([None, *map(str, range(40))]), DAY + dt.timedelta(days=rng.choice([0, 3, 4, 40, 41, 60]))) for _ in range(90)]
    fact = spark.createDataFrame(rows, "channel string, customer_id string, order_ts timestamp")
    keys = spark.createDataFrame([("pos", str(k), 32750 + k) for k in range(40)], "channel string, customer_id string, customer_sk long")
    on = lambda first, last: len({c for _, c, t in rows if c and first <= (t - DAY).days <= last})
    found = audience.active_customers(fact).collect()
    assert {r.order_date: tuple(r)[1:] for r in found} == {
        (DAY + dt.timedelta(days=d)).date(): (on(d, d), on(d - 6, d), on(d - 29, d)) for d in range(61)}
    days = audience.customer_days(fact, keys).cache()
    for first, last in ((0, 60), (3, 4), (5, 39), (41, 41)):
        between = audience.customers_between(days, DAY + dt.timedelta(days=first), DAY + dt.timedelta(days=last))
        assert between.first()[0] == on(first, last)
    assert audience.active_customers(fact.limit(0)).count() == 0
