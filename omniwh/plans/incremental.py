"""Keep a stored order fact current from newly arrived rows alone.

What is stored is the fold of each order's versions: its current and first version and its last known
customer and store, each with the times that rank it. Folding is a maximum or minimum, so
newly arrived versions merge into it in any order, and reading a row twice changes nothing.
A load therefore reads source rows from the last load's latest arrival time on, that time
included. It writes only the months whose orders changed, and the fact is a projection of the fold.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omniwh.functions import utc_day
from omniwh.operators.numbering import number_rows
from omniwh.plans import facts
from omniwh.session import stored
from omniwh.sources.store import WarehouseStore

FOLDS, MARKS, MONTH = "order_folds", "order_load_marks", "order_month"
_PARTS = ["cur", "first", "cust", "store"]


def merged_ties(versions: DataFrame) -> DataFrame:
    """One row per order and rank: of versions that rank alike, each column keeps its greatest value."""
    keys = ["order_id", "ord"]
    return versions.groupBy(*keys).agg(*[F.max(c).alias(c) for c in versions.columns if c not in keys])


def _arrived(rows: DataFrame, since: dt.datetime | None) -> DataFrame:
    return rows if since is None else rows.where(F.col("ingested_at") >= F.lit(since))


def _newer(part: str) -> Column:
    """The later of the stored and the arrived part; the earlier one for the first version."""
    old, new = F.col(f"old.{part}"), F.col(f"new.{part}")
    wins = new["ord"] <= old["ord"] if part == "first" else new["ord"] >= old["ord"]
    return F.when(old.isNull() | wins, new).otherwise(old).alias(part)


def _month() -> Column:
    return F.coalesce(F.trunc(utc_day(F.col("first.created_ts")), "month"), F.lit(dt.date(1970, 1, 1))).alias(MONTH)


def load_new_orders(store: WarehouseStore, orders: DataFrame, receipts: DataFrame, accounts: DataFrame,
                    stores: DataFrame) -> DataFrame:
    """Merge the rows that arrived since the last load into the stored fold; returns the orders that changed.

    Result: (order_id, channel, change, status_before, status, gross_before, gross) of every order
    that is new or has another status or gross total. Stored orders keep their ``order_sk``; new ones continue after
    the greatest. How far the sources were read is committed last, so a load that fails is simply run again.
    """
    marks = store.read(MARKS)
    since = {} if marks is None else {r[0]: dt.datetime.fromtimestamp(r[1] / 1e6, dt.timezone.utc) for r in marks.select(
        "source", F.unix_micros("ingested_at")).collect()}
    arrived = {"orders": _arrived(orders, since.get("orders")), "receipts": _arrived(receipts, since.get("receipts"))}
    versions = merged_ties(facts.order_versions(arrived["orders"], arrived["receipts"]))
    fresh = stored(facts.version_state(facts.resolve_versions(versions, accounts, stores)), "arrived-orders")
    reached = [rows.agg(F.max("ingested_at").alias("ingested_at")).select(F.lit(name).alias("source"), "ingested_at")
               for name, rows in arrived.items()]
    reached = reduce(DataFrame.union, reached).where("ingested_at is not null")

    folds = store.read(FOLDS)
    if folds is None:
        numbered = number_rows(fresh, ["order_id"], "order_sk", 1).select("order_sk", "order_id", *_PARTS, _month())
        store.write(FOLDS, numbered.hint("rebalance", MONTH), MONTH)
        store.write(MARKS, reached)
        return _changes(store.read(FOLDS).select("order_id", F.struct(*_PARTS).alias("now"),
                                                 F.lit(None).cast(fresh.select(F.struct(*_PARTS)).schema[0].dataType).alias("before")))

    ids = fresh.select("order_id")
    months_of = lambda df: [r[0] for r in df.select(MONTH).distinct().collect()]
    # ids and months alone are read of all stored orders, whole rows of few months
    held = folds.where(F.col(MONTH).isin(months_of(folds.select("order_id", MONTH).join(ids, "order_id", "left_semi"))))
    merged = (fresh.select("order_id", F.struct(*_PARTS).alias("new"))
                   .join(held.select("order_id", "order_sk", F.struct(*_PARTS).alias("old"), F.col(MONTH).alias("old_month")),
                         "order_id", "left"))
    now = merged.select("order_id", "order_sk", *[_newer(p) for p in _PARTS], F.col("old").alias("before"), "old_month")
    changed = stored(now.where(~F.struct(*_PARTS).eqNullSafe(F.col("before"))).withColumn(MONTH, _month()), "changed-orders")
    months = sorted({*months_of(changed), *(r[0] for r in changed.select("old_month").distinct().collect())} - {None})
    if months:
        top = folds.agg(F.max("order_sk")).first()[0] or 0
        added = number_rows(changed.where("order_sk is null").drop("order_sk"), ["order_id"], "order_sk", top + 1)
        columns = ["order_sk", "order_id", *_PARTS, MONTH]
        rest = folds.where(F.col(MONTH).isin(months)).join(changed.select("order_id"), "order_id", "left_anti")
        rows = rest.select(columns).union(changed.where("order_sk is not null").select(columns)).union(added.select(columns))
        store.replace_parts(FOLDS, rows.hint("rebalance", MONTH), MONTH, months)
    known = marks.select("source", "ingested_at").union(reached).groupBy("source").agg(F.max("ingested_at").alias("ingested_at"))
    store.write(MARKS, known)
    return _changes(changed.select("order_id", F.struct(*_PARTS).alias("now"), "before"))


def _changes(rows: DataFrame) -> DataFrame:
    status, gross = (lambda at, c=c: F.col(f"{at}.cur.{c}") for c in ("status", "gross"))
    differs = ~status("now").eqNullSafe(status("before")) | ~gross("now").eqNullSafe(gross("before"))
    return rows.where(F.col("before").isNull() | differs).select(
        "order_id", F.col("now.first.channel").alias("channel"),
        F.when(F.col("before").isNull(), "new").otherwise("changed").alias("change"),
        status("before").alias("status_before"), status("now").alias("status"),
        gross("before").alias("gross_before"), gross("now").alias("gross"))


def order_fact(store: WarehouseStore) -> DataFrame:
    """The stored order fact, with its surrogate keys and months."""
    return store.read(FOLDS).select("order_sk", *facts.order_fact_columns(), MONTH)
