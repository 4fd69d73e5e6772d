"""Caller-written SQL over the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

ORDERS_BY_STATUS_SQL = """
SELECT channel, status, COUNT(*) AS orders, SUM(order_total_gross) AS revenue
FROM fact_orders
WHERE order_ts >= :start AND order_ts < :end
GROUP BY channel, status
ORDER BY channel, status
"""

# Unbroken runs of days without stock: consecutive days less their rank give one date per run.
STOCKOUT_SPELLS_SQL = """
WITH empty_days AS (
  SELECT master_product_code, snapshot_date, stock_qty,
         date_sub(snapshot_date, CAST(row_number() OVER (
           PARTITION BY master_product_code ORDER BY snapshot_date) AS INT)) AS run
  FROM fact_inventory
  WHERE stock_qty <= 0
    AND (CAST(:start AS DATE) IS NULL OR snapshot_date >= CAST(:start AS DATE))
    AND (CAST(:end AS DATE) IS NULL OR snapshot_date <= CAST(:end AS DATE)))
SELECT master_product_code, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
       CAST(count(*) AS INT) AS days, min(stock_qty) AS lowest_qty
FROM empty_days
GROUP BY master_product_code, run
"""


def warehouse_sql(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str,
                  args: Mapping[str, object] | None = None) -> DataFrame:
    """Run a parameterised query over the warehouse tables, registered as temporary views.

    A trailing ';' is dropped and the text is wrapped as a subquery, so
    commands such as DROP or INSERT fail to parse. This guards against
    accidents; it is not a security boundary.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    text = sql.strip().rstrip(";").strip()
    return spark.sql(f"SELECT * FROM ({text}\n) AS q", args=dict(args or {}))
