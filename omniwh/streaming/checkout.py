"""Turn a stream of till carts into receipts, lines, stock movements and payments.

The stream only collects: replayed events are dropped by ``dropDuplicates`` on
cart_id, whose state lives in the checkpoint, and Spark's file sink adds each
micro-batch to the collected carts exactly once, also after a restart. Pricing
and numbering then run over all collected carts together, so that ids follow
cart_id whatever the order and the batches in which the carts arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from omniwh.plans.pos import Checkout
from omniwh.schemas import RAW
from omniwh.sources.store import WarehouseStore


def read_cart_stream(spark: SparkSession, events_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(RAW["pos_cart_events"])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(events_dir)


def start_cart_collection(cart_stream: DataFrame, carts_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Add every new cart of the stream to the Parquet folder ``carts_dir`` once."""
    writer = (cart_stream.dropDuplicates(["cart_id"])
              .writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", carts_dir))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def write_checkout(checkout: Checkout, store: WarehouseStore) -> None:
    """Write a checkout's four tables and its rejected carts as new versions in ``store``."""
    store.write("checkout_receipts", checkout.receipts)
    store.write("checkout_lines", checkout.receipt_lines)
    store.write("checkout_movements", checkout.movements)
    store.write("checkout_payments", checkout.payments)
    store.write("cart_quarantine", checkout.rejected)


def settle_carts(spark: SparkSession, carts_dir: str, store: WarehouseStore, listings: DataFrame,
                 receipts: DataFrame | None = None, receipt_lines: DataFrame | None = None,
                 moves: DataFrame | None = None) -> DataFrame:
    """Check out all carts collected so far; returns the stored receipts.

    Ids continue after those of the till tables given. Settling again without
    new carts writes the same rows; later carts with smaller ids move the
    numbers behind them, so settle a period once its carts are in.
    """
    carts = spark.read.schema(RAW["pos_cart_events"]).parquet(carts_dir)
    write_checkout(Checkout(carts, listings, receipts, receipt_lines, moves), store)
    return store.read("checkout_receipts")
