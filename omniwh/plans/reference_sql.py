"""DuckDB statements of what the warehouse and report queries return.

They restate each query over the raw extracts (registered as views named after
the tables) with window functions instead of the grouped version picks used by
the Spark plans, so the tests compare two independent formulations. Days are
UTC calendar days; default parameters are those of the jobs.
"""

# UTC calendar day of a timestamp with time zone.
def _day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


# Leading or trailing Unicode whitespace (the White_Space property).
WS = r"[\pZ\t\n\x{0B}\f\r\x{85}]"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


ACCOUNT_KEYS = "acct AS (SELECT DISTINCT channel, customer_id FROM shopper_accounts)"

FACT_ORDERS_CTE = f"""
{ACCOUNT_KEYS},
mv AS (
  SELECT o.*, a.customer_id IS NOT NULL AS known
  FROM (SELECT DISTINCT * FROM marketplace_orders) o
  LEFT JOIN acct a ON a.channel = o.channel AND a.customer_id = o.buyer_id),
m_cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
          ORDER BY updated_at DESC, ingested_at DESC, status DESC, currency DESC NULLS LAST,
          COALESCE(total_amount, 0) DESC, COALESCE(total_amount, 0) - COALESCE(voucher_amount, 0)
          DESC, shipping_fee DESC NULLS LAST, tax_total DESC NULLS LAST,
          voucher_amount DESC NULLS LAST) AS rn FROM mv) WHERE rn = 1),
m_first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY updated_at, ingested_at, created_at NULLS FIRST, channel) AS rn FROM mv)
            WHERE rn = 1),
m_cust AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
           ORDER BY updated_at DESC, ingested_at DESC, buyer_id DESC) AS rn FROM mv WHERE known)
           WHERE rn = 1),
m_fact AS (
  SELECT c.order_id, f.channel, k.buyer_id AS customer_id, CAST(NULL AS VARCHAR) AS store_id,
         f.created_at AS order_ts, c.status, c.currency,
         CAST(COALESCE(c.total_amount, 0) AS DECIMAL(18,2)) AS order_total_gross,
         CAST(COALESCE(c.total_amount, 0) - COALESCE(c.voucher_amount, 0) AS DECIMAL(18,2))
           AS order_total_net,
         c.shipping_fee, c.tax_total, c.voucher_amount
  FROM m_cur c JOIN m_first f USING (order_id) LEFT JOIN m_cust k USING (order_id)),
rv AS (
  SELECT r.*, a.customer_id IS NOT NULL AS known, s.store_id IS NOT NULL AS store_known
  FROM (SELECT DISTINCT * FROM pos_receipts) r
  LEFT JOIN (SELECT * FROM acct WHERE channel = 'pos') a ON a.customer_id = r.customer_id
  LEFT JOIN (SELECT DISTINCT store_id FROM pos_stores) s ON s.store_id = r.store_id),
r_cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id
          ORDER BY ingested_at DESC, status DESC, currency DESC NULLS LAST,
          COALESCE(grand_total, 0) DESC, COALESCE(subtotal, 0) - COALESCE(discount_total, 0) DESC,
          shipping_fee DESC NULLS LAST, tax_total DESC NULLS LAST,
          discount_total DESC NULLS LAST) AS rn FROM rv) WHERE rn = 1),
r_first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id
            ORDER BY ingested_at, sold_at NULLS FIRST) AS rn FROM rv) WHERE rn = 1),
r_cust AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id
           ORDER BY ingested_at DESC, customer_id DESC) AS rn FROM rv WHERE known) WHERE rn = 1),
r_store AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id
            ORDER BY ingested_at DESC, store_id DESC) AS rn FROM rv WHERE store_known)
            WHERE rn = 1),
r_fact AS (
  SELECT c.receipt_id AS order_id, 'pos' AS channel, k.customer_id, s.store_id,
         f.sold_at AS order_ts, c.status, c.currency,
         CAST(COALESCE(c.grand_total, 0) AS DECIMAL(18,2)) AS order_total_gross,
         CAST(COALESCE(c.subtotal, 0) - COALESCE(c.discount_total, 0) AS DECIMAL(18,2))
           AS order_total_net,
         c.shipping_fee, c.tax_total, c.discount_total AS voucher_amount
  FROM r_cur c JOIN r_first f USING (receipt_id) LEFT JOIN r_cust k USING (receipt_id)
  LEFT JOIN r_store s USING (receipt_id)),
fact_orders AS (SELECT * FROM m_fact UNION ALL SELECT * FROM r_fact)"""

FACT_ORDERS_SQL = f"WITH {FACT_ORDERS_CTE}\nSELECT * FROM fact_orders"

DIM_CUSTOMER_CTE = """
dim_customer AS (
  SELECT k.channel, k.customer_id,
         (SELECT region FROM shopper_accounts s WHERE s.channel = k.channel
            AND s.customer_id = k.customer_id AND s.region IS NOT NULL
          ORDER BY exported_at DESC, region DESC LIMIT 1) AS region,
         (SELECT min(created_at) FROM shopper_accounts s WHERE s.channel = k.channel
            AND s.customer_id = k.customer_id) AS first_seen_at
  FROM (SELECT DISTINCT channel, customer_id FROM shopper_accounts) k)"""

DIM_CUSTOMER_SQL = f"WITH {DIM_CUSTOMER_CTE}\nSELECT * FROM dim_customer"

DIM_PRODUCT_CTE = """
dim_product AS (
  SELECT master_product_code, name, category, brand, CAST(NULL AS BOOLEAN) AS is_active,
         CAST(trunc(starting_inventory) AS DECIMAL(15,3)) AS starting_inventory,
         COALESCE(created_at, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS created_at
  FROM catalog_master)"""

DIM_PRODUCT_SQL = f"WITH {DIM_PRODUCT_CTE}\nSELECT * FROM dim_product"

DIM_STORE_SQL = "SELECT store_id, name, region, timezone FROM pos_stores"

DIM_CHANNEL_SQL = """
SELECT CAST(channel_id AS SMALLINT) AS channel_id, name
FROM (VALUES (1, 'lazada'), (2, 'shopee'), (3, 'tiktok'), (4, 'pos')) t(channel_id, name)"""

CURRENT_LISTINGS_CTE = """
cur_listing AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel, product_id
                 ORDER BY updated_at DESC NULLS LAST, sku DESC NULLS LAST, name DESC NULLS LAST, category DESC NULLS LAST, brand DESC NULLS LAST,
                 cost DESC NULLS LAST, price DESC NULLS LAST, currency DESC NULLS LAST) AS rn
                 FROM channel_listings) WHERE rn = 1)"""

LATEST_LISTING_COST_SQL = f"""WITH {CURRENT_LISTINGS_CTE}
SELECT channel, product_id, CAST(COALESCE(cost, 0) AS DECIMAL(18,2)) AS unit_cost
FROM cur_listing"""

BRIDGE_CTE = f"""
{CURRENT_LISTINGS_CTE},
ovr AS (SELECT DISTINCT channel, source_product_id, master_product_code FROM listing_overrides),
codes AS (SELECT master_product_code AS code FROM catalog_master),
cand AS (
  SELECT l.*, {_strip('l.sku')} AS stripped, o.master_product_code AS override_code
  FROM cur_listing l LEFT JOIN ovr o
    ON o.channel = l.channel AND o.source_product_id = l.product_id),
matched AS (
  SELECT c.*,
    CASE WHEN c.override_code IN (SELECT code FROM codes) THEN c.override_code
         WHEN c.stripped <> '' AND c.stripped IN (SELECT code FROM codes) THEN c.stripped
         WHEN string_split(c.stripped, '-')[-1] <> ''
              AND string_split(c.stripped, '-')[-1] IN (SELECT code FROM codes)
           THEN string_split(c.stripped, '-')[-1] END AS master_product_code,
    CASE WHEN c.override_code IN (SELECT code FROM codes) THEN 'override'
         WHEN c.stripped <> '' AND c.stripped IN (SELECT code FROM codes) THEN 'exact'
         WHEN string_split(c.stripped, '-')[-1] <> ''
              AND string_split(c.stripped, '-')[-1] IN (SELECT code FROM codes)
           THEN 'suffix' END AS match_rule
  FROM cand c),
bridge AS (
  SELECT channel, product_id, master_product_code, match_rule, sku AS source_sku,
         name AS source_name, cost AS cost_native, price AS price_native,
         currency AS currency_native, updated_at
  FROM matched WHERE master_product_code IS NOT NULL)"""

BRIDGE_PRODUCTS_SQL = f"WITH {BRIDGE_CTE}\nSELECT * FROM bridge"

RESOLVE_CUSTOMER_KEYS_SQL = f"""WITH {ACCOUNT_KEYS},
raw AS (
  SELECT DISTINCT channel, order_id, buyer_id AS raw_customer_id FROM marketplace_orders
  UNION
  SELECT DISTINCT 'pos', receipt_id, customer_id FROM pos_receipts)
SELECT r.channel, r.order_id, r.raw_customer_id, a.customer_id IS NOT NULL AS known
FROM raw r LEFT JOIN acct a ON a.channel = r.channel AND a.customer_id = r.raw_customer_id"""

LINES_CTE = """
m_items AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id
            ORDER BY updated_at DESC, channel DESC NULLS LAST, order_id DESC NULLS LAST, product_id DESC NULLS LAST,
            qty DESC NULLS LAST, price DESC NULLS LAST, discount DESC NULLS LAST, shipping_fee DESC NULLS LAST, tax DESC NULLS LAST) AS rn
            FROM marketplace_order_items) WHERE rn = 1),
sale_lines AS (
  SELECT item_id AS line_ref, channel, order_id, product_id, qty, price, discount FROM m_items
  UNION ALL
  SELECT line_id, 'pos', receipt_id, product_id, qty, unit_price, line_discount
  FROM (SELECT DISTINCT * FROM pos_receipt_lines))"""

FACT_ORDER_ITEMS_CTE = f"""
{FACT_ORDERS_CTE},
{BRIDGE_CTE},
{LINES_CTE},
kept AS (
  SELECT s.*, b.master_product_code, COALESCE(b.cost_native, 0) AS unit_cost
  FROM sale_lines s
  JOIN bridge b ON b.channel = s.channel AND b.product_id = s.product_id
  WHERE EXISTS (SELECT 1 FROM fact_orders f WHERE f.order_id = s.order_id
                AND f.channel = s.channel)),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, master_product_code
        ORDER BY line_ref DESC, channel DESC, qty DESC NULLS LAST, price DESC NULLS LAST,
        discount DESC NULLS LAST, (COALESCE(price, 0) - COALESCE(discount, 0))
        * COALESCE(qty, 0) DESC, unit_cost * COALESCE(qty, 0) DESC) AS rn FROM kept) WHERE rn = 1),
fact_order_items AS (
  SELECT order_id, master_product_code, channel, qty, price, discount,
    CAST((COALESCE(price, 0) - COALESCE(discount, 0)) * COALESCE(qty, 0) AS DECIMAL(18,2))
      AS revenue_net,
    CAST(unit_cost * COALESCE(qty, 0) AS DECIMAL(18,2)) AS cost,
    CAST(CAST((COALESCE(price, 0) - COALESCE(discount, 0)) * COALESCE(qty, 0) AS DECIMAL(18,2))
         - CAST(unit_cost * COALESCE(qty, 0) AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS margin
  FROM one)"""

FACT_ORDER_ITEMS_SQL = f"WITH {FACT_ORDER_ITEMS_CTE}\nSELECT * FROM fact_order_items"

FACT_REFUNDS_SQL = f"""WITH {FACT_ORDERS_CTE},
{BRIDGE_CTE},
line_products AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel, item_id
            ORDER BY updated_at DESC, product_id DESC NULLS LAST) AS rn
            FROM marketplace_order_items) WHERE rn = 1),
refs AS (SELECT DISTINCT * FROM marketplace_refunds),
att AS (
  SELECT r.*, b.master_product_code
  FROM refs r
  JOIN line_products i ON i.item_id = r.item_id AND i.channel = r.channel
  JOIN bridge b ON b.channel = i.channel AND b.product_id = i.product_id
  WHERE r.order_id IN (SELECT order_id FROM fact_orders)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY refund_id
         ORDER BY processed_at DESC, amount DESC NULLS LAST, reason DESC NULLS LAST) AS rn
         FROM refs) WHERE rn = 1),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY refund_id,
          master_product_code ORDER BY processed_at, channel, order_id) AS rn FROM att)
          WHERE rn = 1)
SELECT f.refund_id, f.master_product_code, f.channel, f.order_id, l.amount AS amount_native,
       l.reason, l.processed_at AS processed_ts
FROM first f JOIN last l USING (refund_id)"""

WINDOW_START = f"(SELECT min({_day('order_ts')}) FROM fact_orders)"

UNITS_CTE = f"""
{FACT_ORDER_ITEMS_CTE},
units AS (
  SELECT i.master_product_code, {_day('o.order_ts')} AS day,
         CAST(sum(i.qty) AS DECIMAL(15,3)) AS units_sold
  FROM fact_order_items i JOIN fact_orders o USING (order_id)
  WHERE {_day('o.order_ts')} BETWEEN {WINDOW_START} AND DATE '2025-12-31'
  GROUP BY 1, 2),
moved AS (
  SELECT b.master_product_code, {_day('m.moved_at')} AS day,
         CAST(sum(m.qty_delta) AS DECIMAL(15,3)) AS moved
  FROM (SELECT DISTINCT * FROM pos_stock_moves) m
  JOIN bridge b ON b.channel = 'pos' AND b.product_id = m.product_id
  WHERE m.movement_type IS NOT NULL AND m.movement_type <> 'Sale'
    AND {_day('m.moved_at')} BETWEEN {WINDOW_START} AND DATE '2025-12-31'
  GROUP BY 1, 2),
deltas AS (
  SELECT COALESCE(u.master_product_code, m.master_product_code) AS master_product_code,
         COALESCE(u.day, m.day) AS day,
         CAST(COALESCE(m.moved, 0) - COALESCE(u.units_sold, 0) AS DECIMAL(15,3)) AS delta
  FROM units u FULL OUTER JOIN moved m
    ON u.master_product_code = m.master_product_code AND u.day = m.day)"""

DAILY_UNITS_SOLD_SQL = f"WITH {UNITS_CTE}\nSELECT master_product_code, day, units_sold FROM units"
DAILY_STOCK_MOVEMENTS_SQL = f"WITH {UNITS_CTE}\nSELECT master_product_code, day, moved FROM moved"
DAILY_STOCK_DELTAS_SQL = f"WITH {UNITS_CTE}\nSELECT master_product_code, day, delta FROM deltas"

INVENTORY_CTE = f"""
{UNITS_CTE},
{DIM_PRODUCT_CTE},
spine AS (
  SELECT p.master_product_code, COALESCE(p.starting_inventory, 0) AS base,
         CAST(d.day AS DATE) AS snapshot_date,
         GREATEST({WINDOW_START}, COALESCE({_day('p.created_at')}, {WINDOW_START})) AS first_day
  FROM dim_product p,
       generate_series(GREATEST({WINDOW_START},
                                COALESCE({_day('p.created_at')}, {WINDOW_START})),
                       DATE '2025-12-31', INTERVAL 1 DAY) AS d(day)),
fact_inventory AS (
  SELECT s.snapshot_date, s.master_product_code,
         CAST(s.base + COALESCE((SELECT sum(x.delta) FROM deltas x
              WHERE x.master_product_code = s.master_product_code
                AND x.day BETWEEN s.first_day AND s.snapshot_date), 0) AS DECIMAL(15,3))
           AS stock_qty
  FROM spine s)"""

FACT_INVENTORY_SQL = f"WITH {INVENTORY_CTE}\nSELECT * FROM fact_inventory"

INVENTORY_HEALTH_SQL = f"""WITH {INVENTORY_CTE}
SELECT i.master_product_code, p.name AS product, i.stock_qty
FROM fact_inventory i LEFT JOIN dim_product p USING (master_product_code)
WHERE i.snapshot_date = (SELECT max(snapshot_date) FROM fact_inventory)
ORDER BY i.stock_qty NULLS LAST, i.master_product_code"""

LOW_STOCK_SQL = f"""SELECT * FROM ({INVENTORY_HEALTH_SQL}) LIMIT 15"""

INVENTORY_BY_CATEGORY_SQL = f"""WITH {INVENTORY_CTE}
SELECT p.category, CAST(sum(i.stock_qty) AS DECIMAL(25,3)) AS stock_qty
FROM fact_inventory i LEFT JOIN dim_product p USING (master_product_code)
WHERE i.snapshot_date = (SELECT max(snapshot_date) FROM fact_inventory)
GROUP BY 1 ORDER BY 2 DESC NULLS LAST"""

STOCK_WINDOW_DAYS = f"""
order_days AS (SELECT DISTINCT {_day('order_ts')} AS date_key FROM fact_orders),
window_days AS (
  SELECT CAST(d AS DATE) AS date_key
  FROM generate_series((SELECT min(date_key) FROM order_days), DATE '2025-12-31',
                       INTERVAL 1 DAY) t(d)),
spans AS (
  SELECT channel, min({_day('order_ts')}) AS lo, max({_day('order_ts')}) AS hi
  FROM fact_orders GROUP BY channel)"""

DIM_DATE_SQL = f"""WITH {FACT_ORDERS_CTE},
{STOCK_WINDOW_DAYS},
days AS (
  SELECT date_key FROM window_days
  UNION
  SELECT CAST(d AS DATE) FROM spans, generate_series(spans.lo, spans.hi, INTERVAL 1 DAY) t(d))
SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(quarter(date_key) AS INTEGER)
         AS quarter,
       CAST(month(date_key) AS INTEGER) AS month, CAST(day(date_key) AS INTEGER) AS day,
       CAST(strftime(date_key, '%U') AS INTEGER) AS week_of_year,
       dayofweek(date_key) IN (0, 6) AS is_weekend
FROM days"""

FX_RATES_SQL = f"""WITH {FACT_ORDERS_CTE},
{STOCK_WINDOW_DAYS}
SELECT date_key, 'MYR' AS currency, CAST(1 AS DECIMAL(18,6)) AS to_myr
FROM (SELECT date_key FROM order_days UNION SELECT date_key FROM window_days)"""


def _range(start: str = "2025-01-01", end: str = "2025-06-30") -> str:
    return f"{_day('order_ts')} BETWEEN DATE '{start}' AND DATE '{end}'"


IN_RANGE = f"in_range AS (SELECT * FROM fact_orders WHERE {_range()})"

REPORT_WINDOW_SQL = f"""WITH {FACT_ORDERS_CTE}
SELECT min({_day('order_ts')}) AS min_date, max({_day('order_ts')}) AS max_date,
       GREATEST(min({_day('order_ts')}), max({_day('order_ts')}) - 30) AS default_start
FROM fact_orders"""

DASHBOARD_KPIS_SQL = f"""WITH {FACT_ORDERS_CTE}, {IN_RANGE}
SELECT CAST(sum(order_total_gross) AS DECIMAL(28,2)) AS revenue, count(*) AS orders,
       count(DISTINCT CASE WHEN customer_id IS NOT NULL THEN channel || '|' || customer_id END)
         AS customers,
       CAST(round(sum(order_total_gross) / NULLIF(count(*), 0), 2) AS DECIMAL(18,2))
         AS avg_order
FROM in_range"""

KPI_REVENUE_SQL = f"SELECT revenue FROM ({DASHBOARD_KPIS_SQL})"
KPI_ORDERS_SQL = f"SELECT orders FROM ({DASHBOARD_KPIS_SQL})"
KPI_CUSTOMERS_SQL = f"SELECT customers FROM ({DASHBOARD_KPIS_SQL})"
KPI_AVG_ORDER_SQL = f"SELECT avg_order FROM ({DASHBOARD_KPIS_SQL})"

REVENUE_DAILY_SQL = f"""WITH {FACT_ORDERS_CTE}, {IN_RANGE}
SELECT {_day('order_ts')} AS order_date, CAST(sum(order_total_gross) AS DECIMAL(28,2)) AS revenue
FROM in_range GROUP BY 1 ORDER BY 1"""

REVENUE_BY_CHANNEL_SQL = f"""WITH {FACT_ORDERS_CTE}, {IN_RANGE},
per AS (SELECT channel, sum(order_total_gross) AS revenue FROM in_range GROUP BY 1)
SELECT channel, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(round(revenue / NULLIF(sum(revenue) OVER (), 0), 6) AS DECIMAL(18,6)) AS share
FROM per"""

REVENUE_DAILY_BY_CHANNEL_SQL = f"""WITH {FACT_ORDERS_CTE}, {IN_RANGE}
SELECT {_day('order_ts')} AS order_date, channel,
       CAST(sum(order_total_gross) AS DECIMAL(28,2)) AS revenue
FROM in_range GROUP BY 1, 2 ORDER BY 1, 2"""

REVENUE_DAILY_BY_CHANNEL_FILLED_SQL = f"""WITH daily AS ({REVENUE_DAILY_BY_CHANNEL_SQL}),
days AS (SELECT CAST(d AS DATE) AS order_date FROM generate_series(
           (SELECT min(order_date) FROM daily), (SELECT max(order_date) FROM daily),
           INTERVAL 1 DAY) t(d)),
chans AS (SELECT DISTINCT channel FROM daily)
SELECT days.order_date, chans.channel,
       CAST(COALESCE(daily.revenue, 0) AS DECIMAL(28,2)) AS revenue
FROM days CROSS JOIN chans
LEFT JOIN daily ON daily.order_date = days.order_date AND daily.channel = chans.channel
ORDER BY 1, 2"""

PRODUCT_LINES = f"""
{FACT_ORDER_ITEMS_CTE},
{DIM_PRODUCT_CTE},
lines AS (
  SELECT i.revenue_net, p.name, p.category, {_day('o.order_ts')} AS order_date
  FROM fact_order_items i JOIN fact_orders o USING (order_id)
  JOIN dim_product p USING (master_product_code)
  WHERE {_range()})"""

TOP_PRODUCTS_SQL = f"""WITH {PRODUCT_LINES}
SELECT name AS product, CAST(sum(revenue_net) AS DECIMAL(28,2)) AS revenue
FROM lines GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10"""

DAILY_SALES_BY_CATEGORY_SQL = f"""WITH {PRODUCT_LINES}
SELECT order_date, category, CAST(sum(revenue_net) AS DECIMAL(28,2)) AS daily_sales
FROM lines GROUP BY 1, 2 ORDER BY 1, 3 DESC"""

DAILY_SALES_BY_PRODUCT_SQL = f"""WITH {PRODUCT_LINES}
SELECT order_date, name AS product, CAST(sum(revenue_net) AS DECIMAL(28,2)) AS daily_sales
FROM lines GROUP BY 1, 2 ORDER BY 1, 3 DESC"""

REGION_SALES_SQL = f"""WITH {FACT_ORDERS_CTE}, {IN_RANGE}, {DIM_CUSTOMER_CTE}
SELECT COALESCE(c.region, 'Unknown') AS region,
       CAST(sum(o.order_total_net) AS DECIMAL(28,2)) AS total_revenue,
       count(DISTINCT c.customer_id) AS total_customers
FROM dim_customer c
LEFT JOIN in_range o ON o.channel = c.channel AND o.customer_id = c.customer_id
GROUP BY 1"""

REGION_SALES_COMPLETE_SQL = f"""WITH sales AS ({REGION_SALES_SQL}),
regions AS (SELECT DISTINCT region FROM pos_stores WHERE region IS NOT NULL AND region <> '')
SELECT r.region, CAST(COALESCE(s.total_revenue, 0) AS DECIMAL(28,2)) AS total_revenue,
       COALESCE(s.total_customers, 0) AS total_customers
FROM regions r LEFT JOIN (SELECT * FROM sales WHERE region <> 'Unknown' AND region <> '') s
  ON s.region = r.region"""

PRODUCT_CHANNELS_SQL = f"""WITH {BRIDGE_CTE}, {DIM_PRODUCT_CTE}
SELECT p.master_product_code, p.name, p.category, p.brand,
       COALESCE((SELECT string_agg(b.channel, ', ' ORDER BY b.channel) FROM bridge b
                 WHERE b.master_product_code = p.master_product_code), '') AS channels
FROM dim_product p"""

CATALOG_KPIS_SQL = f"""WITH {BRIDGE_CTE}, {DIM_PRODUCT_CTE}
SELECT (SELECT count(*) FROM dim_product) AS total_products,
       (SELECT count(DISTINCT channel) FROM bridge) AS channels_used"""

LISTINGS_BY_CHANNEL_SQL = f"""WITH {BRIDGE_CTE}, {DIM_PRODUCT_CTE}
SELECT channel, count(*) AS product_count FROM bridge
WHERE master_product_code IN (SELECT master_product_code FROM dim_product)
GROUP BY 1"""

REVENUE_THIS_QUARTER_SQL = f"""WITH {FACT_ORDERS_CTE}
SELECT CAST(sum(order_total_gross) AS DECIMAL(28,2)) AS revenue FROM fact_orders
WHERE {_range('2025-10-01', '2025-12-31')}"""

MONTHLY_SALES_THIS_YEAR_SQL = f"""WITH {FACT_ORDERS_CTE}
SELECT CAST(date_trunc('month', {_day('order_ts')}) AS DATE) AS month,
       CAST(sum(order_total_gross) AS DECIMAL(28,2)) AS revenue
FROM fact_orders WHERE {_range('2025-01-01', '2025-12-31')} GROUP BY 1 ORDER BY 1"""

TOP_REGION_THIS_MONTH_SQL = f"""WITH {FACT_ORDERS_CTE}, {DIM_CUSTOMER_CTE}
SELECT c.region, CAST(sum(o.order_total_gross) AS DECIMAL(28,2)) AS revenue
FROM fact_orders o JOIN dim_customer c ON c.channel = o.channel AND c.customer_id = o.customer_id
WHERE {_range('2025-11-01', '2025-11-30')} AND c.region IS NOT NULL AND c.region <> ''
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"""

AVG_ORDER_LAST_MONTH_SQL = f"""WITH {FACT_ORDERS_CTE}
SELECT CAST(round(sum(order_total_gross) / NULLIF(count(*), 0), 2) AS DECIMAL(18,2)) AS avg_order
FROM fact_orders WHERE {_range('2025-10-01', '2025-10-31')}"""


# Derivations and checks ----------------------------------------------------------

def _desc(*cols: str) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


ITEMS_CTE = f"""
m_items AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id
            ORDER BY updated_at DESC, {_desc('channel', 'order_id', 'product_id', 'qty', 'price', 'discount',
                                             'shipping_fee', 'tax')}) AS rn
            FROM marketplace_order_items) WHERE rn = 1)"""

CURRENT_ORDER_CTE = f"""
cur_order AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
              ORDER BY updated_at DESC, ingested_at DESC,
              {_desc('channel', 'buyer_id', 'created_at', 'status', 'currency', 'total_amount',
                     'shipping_fee', 'tax_total', 'voucher_amount', 'campaign_id',
                     'influencer_id', 'market_region')}) AS rn
              FROM marketplace_orders) WHERE rn = 1)"""

CURRENT_RECEIPT_CTE = f"""
cur_receipt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id
                ORDER BY ingested_at DESC,
                {_desc('store_id', 'terminal_id', 'cashier_id', 'sold_at', 'status',
                       'customer_id', 'currency', 'subtotal', 'discount_total', 'tax_total',
                       'shipping_fee', 'grand_total')}) AS rn
                FROM pos_receipts) WHERE rn = 1)"""

SOURCE_LINE_TAX_SQL = f"""WITH {ITEMS_CTE}
SELECT item_id AS line_ref, channel, CAST(round(price * qty * 0.06, 2) AS DECIMAL(18,2)) AS tax,
       CAST(NULL AS DECIMAL(18,2)) AS line_total
FROM m_items
UNION ALL
SELECT line_id, 'pos', CAST(round(unit_price * qty * 0.06, 2) AS DECIMAL(18,2)),
       CAST(unit_price * qty + round(unit_price * qty * 0.06, 2) AS DECIMAL(18,2))
FROM (SELECT DISTINCT * FROM pos_receipt_lines)"""

ORDER_TOTALS_CTE = f"""
{ITEMS_CTE},
order_totals AS (
  SELECT order_id,
    CAST(sum(COALESCE(price, 0) * COALESCE(qty, 0) - COALESCE(discount, 0)
             + COALESCE(shipping_fee, 0) + COALESCE(tax, 0)) AS DECIMAL(28,2)) AS total,
    CAST(sum(COALESCE(shipping_fee, 0)) AS DECIMAL(28,2)) AS shipping_total,
    CAST(sum(COALESCE(tax, 0)) AS DECIMAL(28,2)) AS tax_total,
    CAST(sum(COALESCE(discount, 0)) AS DECIMAL(28,2)) AS voucher
  FROM m_items GROUP BY order_id)"""

ORDER_TOTALS_FROM_ITEMS_SQL = f"WITH {ORDER_TOTALS_CTE}\nSELECT * FROM order_totals"

RECEIPT_TOTALS_CTE = f"""
{CURRENT_RECEIPT_CTE},
receipt_totals AS (
  SELECT l.receipt_id,
    CAST(sum(COALESCE(unit_price, 0) * COALESCE(qty, 0)) AS DECIMAL(28,2)) AS subtotal,
    CAST(sum(COALESCE(line_discount, 0)) AS DECIMAL(28,2)) AS discount_total,
    CAST(sum(COALESCE(line_tax, 0)) AS DECIMAL(28,2)) AS tax_total,
    CAST(sum(COALESCE(unit_price, 0) * COALESCE(qty, 0)) - sum(COALESCE(line_discount, 0))
         + sum(COALESCE(line_tax, 0)) + COALESCE(any_value(r.shipping_fee), 0) AS DECIMAL(28,2))
      AS grand_total
  FROM (SELECT DISTINCT * FROM pos_receipt_lines) l
  LEFT JOIN cur_receipt r ON r.receipt_id = l.receipt_id
  GROUP BY l.receipt_id)"""

RECEIPT_TOTALS_FROM_LINES_SQL = f"WITH {RECEIPT_TOTALS_CTE}\nSELECT * FROM receipt_totals"

REFUNDABLE_AMOUNTS_SQL = f"""WITH {ITEMS_CTE}, {CURRENT_ORDER_CTE}
SELECT i.item_id, i.order_id, i.channel,
       CAST(COALESCE(i.price, 0) * COALESCE(i.qty, 0) - COALESCE(i.discount, 0)
            + COALESCE(i.shipping_fee, 0) + COALESCE(i.tax, 0) AS DECIMAL(28,2)) AS amount
FROM m_items i
WHERE i.order_id IN (SELECT order_id FROM cur_order WHERE status IN ('CANCELLED', 'REFUNDED'))"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT a.channel, a.customer_id FROM shopper_accounts a
WHERE NOT EXISTS (SELECT 1 FROM marketplace_orders o
                  WHERE o.channel = a.channel AND o.buyer_id = a.customer_id)
  AND NOT (a.channel = 'pos' AND EXISTS (SELECT 1 FROM pos_receipts r
                                         WHERE r.customer_id = a.customer_id))"""

ORDER_TOTAL_RECONCILIATION_SQL = f"""WITH {ORDER_TOTALS_CTE}, {CURRENT_ORDER_CTE}
SELECT o.order_id, o.channel, o.total_amount AS stated_total, t.total AS line_total,
       CAST(o.total_amount - t.total AS DECIMAL(28,2)) AS difference
FROM cur_order o JOIN order_totals t USING (order_id)
WHERE o.total_amount IS NOT NULL AND o.total_amount <> t.total"""

RECEIPT_TOTAL_RECONCILIATION_SQL = f"""WITH {RECEIPT_TOTALS_CTE}
SELECT r.receipt_id, r.subtotal AS stated_subtotal, t.subtotal AS line_subtotal,
       CAST(r.subtotal - t.subtotal AS DECIMAL(28,2)) AS difference
FROM cur_receipt r JOIN receipt_totals t USING (receipt_id)
WHERE r.subtotal IS NOT NULL AND r.subtotal <> t.subtotal"""

VALIDATE_ORDER_LINES_SQL = f"""
SELECT item_id, order_id, channel, updated_at,
  CASE WHEN product_id IS NULL OR {_strip('product_id')} = '' THEN 'missing_product'
       WHEN qty IS NULL OR qty <= 0 THEN 'missing_qty'
       WHEN price IS NULL OR price < 0 THEN 'missing_price'
       WHEN NOT EXISTS (SELECT 1 FROM marketplace_orders o WHERE o.order_id = i.order_id
                        AND o.channel = i.channel) THEN 'unknown_order'
       WHEN NOT EXISTS (SELECT 1 FROM channel_listings l WHERE l.product_id = i.product_id
                        AND l.channel = i.channel) THEN 'unknown_listing'
  END AS reject_reason
FROM (SELECT DISTINCT * FROM marketplace_order_items) i"""


# Catalogue and customer upkeep ------------------------------------------------------

def _fold(col: str) -> str:
    return f"CASE WHEN {_strip(col)} <> '' THEN lower({_strip(col)}) END"


CATALOG_UPLOAD_DIFF_SQL = """
SELECT u.master_product_code,
       u.master_product_code IN (SELECT master_product_code FROM catalog_master
                                 WHERE created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')
         AS exists_in_db
FROM catalog_master u"""

CATALOG_INSERT_NEW_SQL = """
WITH old AS (SELECT * FROM catalog_master WHERE created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT master_product_code, name, category, brand,
       CAST(trunc(starting_inventory) AS DECIMAL(15,3)) AS starting_inventory, created_at,
       false AS is_new
FROM old
UNION ALL
SELECT master_product_code, name, category, brand,
       CAST(trunc(starting_inventory) AS DECIMAL(15,3)),
       TIMESTAMPTZ '2026-01-01 00:00:00+00', true
FROM catalog_master WHERE master_product_code NOT IN (SELECT master_product_code FROM old)"""

CUSTOMERS_CTE = f"""
cust AS (SELECT channel, customer_id, name, region, {_fold('name')} AS k
         FROM (SELECT *, row_number() OVER (PARTITION BY channel, customer_id
               ORDER BY exported_at DESC, name DESC NULLS LAST, region DESC NULLS LAST) AS rn
               FROM shopper_accounts) WHERE rn = 1),
cand AS (SELECT * FROM cust WHERE channel <> 'pos'),
existing AS (SELECT * FROM cust WHERE channel = 'pos')"""

MATCH_CUSTOMERS_SQL = f"""WITH {CUSTOMERS_CTE}
SELECT c.channel, c.customer_id,
       (SELECT min(e.customer_id) FROM existing e WHERE e.k = c.k) AS matched_customer_id
FROM cand c"""

REGISTER_CUSTOMERS_SQL = f"""WITH {CUSTOMERS_CTE},
tagged AS (
  SELECT c.*,
    CASE WHEN c.k IS NULL THEN 'blank_name'
         WHEN c.k IN (SELECT k FROM existing WHERE k IS NOT NULL)
           OR EXISTS (SELECT 1 FROM cand d WHERE d.k = c.k
                      AND (d.channel < c.channel OR (d.channel = c.channel
                                                    AND d.customer_id < c.customer_id)))
           THEN 'duplicate_name' END AS reject_reason
  FROM cand c),
top AS (SELECT COALESCE(max(TRY_CAST(regexp_extract(customer_id, '^POSC([0-9]+)$', 1)
                                     AS HUGEINT)), 0) AS n FROM existing)
SELECT channel, customer_id, reject_reason,
  CASE WHEN reject_reason IS NULL THEN printf('POSC%08d', (SELECT n FROM top) + row_number()
       OVER (PARTITION BY reject_reason IS NULL ORDER BY channel, customer_id)) END
    AS new_customer_id,
  CASE WHEN reject_reason IS NULL THEN {_strip('name')} END AS name,
  CASE WHEN reject_reason IS NULL THEN {_strip('region')} END AS region,
  CASE WHEN reject_reason IS NULL THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' END AS created_at
FROM tagged"""

PRODUCTS_CTE = f"""
{CURRENT_LISTINGS_CTE},
prod AS (SELECT *, {_fold('sku')} AS ks, {_fold('name')} AS kn FROM cur_listing),
cand AS (SELECT * FROM prod WHERE channel <> 'pos'),
existing AS (SELECT * FROM prod WHERE channel = 'pos')"""

MATCH_PRODUCTS_SQL = f"""WITH {PRODUCTS_CTE}
SELECT c.channel, c.product_id,
       (SELECT min(e.product_id) FROM existing e WHERE e.ks = c.ks OR e.kn = c.kn)
         AS matched_product_id
FROM cand c"""

REGISTER_PRODUCTS_SQL = f"""WITH {PRODUCTS_CTE},
marked AS (
  SELECT c.*, NOT (c.ks IS NULL OR c.kn IS NULL OR {_strip('c.category')} IS NULL
                   OR {_strip('c.category')} = '' OR {_strip('c.brand')} IS NULL
                   OR {_strip('c.brand')} = '' OR {_strip('c.currency')} IS NULL
                   OR {_strip('c.currency')} = '' OR c.price IS NULL) AS complete
  FROM cand c),
tagged AS (
  SELECT m.*,
    CASE WHEN NOT m.complete THEN 'incomplete'
         WHEN m.ks IN (SELECT ks FROM existing WHERE ks IS NOT NULL)
           OR m.kn IN (SELECT kn FROM existing WHERE kn IS NOT NULL)
           OR EXISTS (SELECT 1 FROM marked d WHERE d.complete AND (d.ks = m.ks OR d.kn = m.kn)
                      AND (d.channel < m.channel OR (d.channel = m.channel
                                                    AND d.product_id < m.product_id)))
           THEN 'duplicate' END AS reject_reason
  FROM marked m),
top AS (SELECT COALESCE(max(TRY_CAST(regexp_extract(product_id, '^POS-PROD([0-9]+)$', 1)
                                     AS HUGEINT)), 0) AS n FROM existing)
SELECT channel, product_id, reject_reason,
  CASE WHEN reject_reason IS NULL THEN printf('POS-PROD%04d', (SELECT n FROM top) + row_number()
       OVER (PARTITION BY reject_reason IS NULL ORDER BY channel, product_id)) END
    AS new_product_id,
  CASE WHEN reject_reason IS NULL THEN {_strip('sku')} END AS sku,
  CASE WHEN reject_reason IS NULL THEN {_strip('name')} END AS name,
  CASE WHEN reject_reason IS NULL THEN CAST(COALESCE(cost, 0) AS DECIMAL(18,2)) END AS cost,
  CASE WHEN reject_reason IS NULL THEN price END AS price,
  CASE WHEN reject_reason IS NULL THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' END AS created_at
FROM tagged"""

PATCH_PRODUCTS_SQL = """
WITH pos AS (SELECT * FROM channel_listings WHERE channel = 'pos'),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id
          ORDER BY updated_at NULLS LAST, channel NULLS FIRST, sku NULLS FIRST, name NULLS FIRST,
          category NULLS FIRST, brand NULLS FIRST, cost NULLS FIRST, price NULLS FIRST,
          currency NULLS FIRST) AS rn FROM pos) WHERE rn = 1),
patches AS (SELECT p.* FROM pos p JOIN first f USING (product_id)
            WHERE f.updated_at IS NOT NULL AND (p.updated_at IS NULL OR p.updated_at > f.updated_at)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id
         ORDER BY updated_at DESC NULLS FIRST, name DESC NULLS LAST, price DESC NULLS LAST,
         brand DESC NULLS LAST, category DESC NULLS LAST, cost DESC NULLS LAST,
         currency DESC NULLS LAST) AS rn FROM patches) WHERE rn = 1)
SELECT f.product_id,
       CASE WHEN l.product_id IS NULL THEN f.name ELSE l.name END AS name,
       CASE WHEN l.product_id IS NULL THEN f.price ELSE l.price END AS price,
       CASE WHEN l.product_id IS NULL THEN f.brand ELSE l.brand END AS brand,
       CASE WHEN l.product_id IS NULL THEN f.category ELSE l.category END AS category,
       CASE WHEN l.product_id IS NULL THEN f.cost ELSE l.cost END AS cost,
       CASE WHEN l.product_id IS NULL THEN f.currency ELSE l.currency END AS currency,
       CASE WHEN l.product_id IS NULL THEN f.updated_at
            ELSE TIMESTAMPTZ '2026-01-01 00:00:00+00' END AS updated_at
FROM first f LEFT JOIN last l USING (product_id)"""

PUBLISH_CHANNEL_LISTINGS_SQL = f"""WITH {BRIDGE_CTE},
todo AS (SELECT * FROM catalog_master WHERE is_active
         AND master_product_code NOT IN (SELECT master_product_code FROM bridge
                                         WHERE channel = 'tiktok')),
top AS (SELECT COALESCE(max(TRY_CAST(regexp_extract(product_id, '^TIK-PROD([0-9]+)$', 1)
                                     AS HUGEINT)), 0) AS n
        FROM channel_listings WHERE channel = 'tiktok')
SELECT master_product_code,
       printf('TIK-PROD%04d', (SELECT n FROM top) + row_number() OVER (ORDER BY master_product_code))
         AS product_id,
       'TIK-' || master_product_code AS sku, name, category, brand, base_cost AS cost,
       base_price AS price, 'MYR' AS currency
FROM todo"""


# Point of sale ------------------------------------------------------------------------

CARTS_CTE = f"""
ev AS (SELECT DISTINCT ON (cart_id) cart_id, sold_at, payload FROM pos_cart_events
       ORDER BY cart_id),
valid AS (SELECT cart_id, sold_at, CASE WHEN json_valid(payload) THEN payload END AS vp FROM ev),
obj AS (SELECT cart_id, sold_at, CASE WHEN json_type(vp) = 'OBJECT' THEN vp END AS payload,
               COALESCE(json_type(vp) = 'OBJECT', false) AS is_object FROM valid),
checked AS (
  SELECT cart_id, sold_at, payload, is_object,
    CASE WHEN NOT is_object THEN 'malformed'
         WHEN COALESCE({_strip("json_extract_string(payload, '$.store_id')")}, '') = ''
           THEN 'missing_store'
         WHEN COALESCE({_strip("json_extract_string(payload, '$.customer_id')")}, '') = ''
           THEN 'missing_customer'
         WHEN COALESCE({_strip("json_extract_string(payload, '$.currency')")}, '') = ''
           THEN 'missing_currency'
         WHEN json_type(payload, '$.items') IS DISTINCT FROM 'ARRAY'
           OR json_array_length(payload, '$.items') = 0 THEN 'empty_items'
    END AS reject_reason
  FROM obj),
item_rows AS (
  SELECT cart_id, CAST(n AS INTEGER) AS line_no,
         json_extract(payload, '$.items[' || (n - 1) || ']') AS item
  FROM (SELECT cart_id, payload, unnest(generate_series(1, CAST(json_array_length(payload, '$.items') AS BIGINT)))
          AS n
        FROM obj WHERE is_object AND json_type(payload, '$.items') = 'ARRAY'
          AND json_array_length(payload, '$.items') > 0)),
lines AS (
  SELECT cart_id, line_no, json_extract_string(item, '$.product_id') AS product_id,
    CASE WHEN regexp_matches({_strip("json_extract_string(item, '$.qty')")}, '^[+-]?[0-9]+$')
         THEN TRY_CAST({_strip("json_extract_string(item, '$.qty')")} AS INTEGER) END AS qty,
    TRY_CAST({_strip("json_extract_string(item, '$.unit_price')")} AS DECIMAL(18,2))
      AS unit_price,
    COALESCE(TRY_CAST({_strip("json_extract_string(item, '$.line_discount')")}
                      AS DECIMAL(18,2)), 0) AS line_discount
  FROM item_rows)"""

PARSE_CARTS_SQL = f"WITH {CARTS_CTE}\nSELECT * FROM lines"

VALIDATE_CARTS_SQL = f"WITH {CARTS_CTE}\nSELECT cart_id, reject_reason FROM checked"

CONSOLIDATE_CART_SQL = f"""WITH {CARTS_CTE},
ok AS (SELECT * FROM lines WHERE cart_id IN (SELECT cart_id FROM checked
                                             WHERE reject_reason IS NULL)),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cart_id, product_id
           ORDER BY line_no) AS rn FROM ok) WHERE rn = 1)
SELECT f.cart_id, f.product_id, f.line_no AS first_line_no,
       (SELECT CAST(sum(GREATEST(COALESCE(o.qty, 1), 1)) AS INTEGER) FROM ok o
        WHERE o.cart_id = f.cart_id AND o.product_id IS NOT DISTINCT FROM f.product_id) AS qty,
       f.unit_price, GREATEST(f.line_discount, 0) AS line_discount
FROM firsts f"""

CHECKOUT_CTE = f"""{CARTS_CTE},
{CURRENT_LISTINGS_CTE},
good AS (SELECT * FROM checked WHERE reject_reason IS NULL),
good_lines AS (SELECT * FROM lines WHERE cart_id IN (SELECT cart_id FROM good)),
hdr AS (
  SELECT cart_id, sold_at,
    {_strip("json_extract_string(payload, '$.store_id')")} AS store_id,
    NULLIF({_strip("json_extract_string(payload, '$.terminal_id')")}, '') AS terminal_id,
    NULLIF({_strip("json_extract_string(payload, '$.cashier_id')")}, '') AS cashier_id,
    {_strip("json_extract_string(payload, '$.customer_id')")} AS customer_id,
    json_extract_string(payload, '$.currency') AS currency,
    COALESCE(TRY_CAST({_strip("json_extract_string(payload, '$.tax_rate')")}
                      AS DECIMAL(18,6)), 0) AS tax_rate,
    COALESCE(TRY_CAST({_strip("json_extract_string(payload, '$.order_discount')")}
                      AS DECIMAL(18,2)), 0) AS order_discount,
    COALESCE(TRY_CAST({_strip("json_extract_string(payload, '$.shipping_fee')")}
                      AS DECIMAL(18,2)), 0) AS shipping_fee,
    json_extract_string(payload, '$.payment_method') AS payment_method,
    json_extract_string(payload, '$.payment_ref') AS payment_ref
  FROM good),
sums AS (SELECT cart_id, sum(unit_price * COALESCE(qty, 0)) AS subtotal,
                sum(line_discount * COALESCE(qty, 0)) AS line_discounts
         FROM good_lines GROUP BY cart_id),
priced AS (
  SELECT h.*, COALESCE(s.subtotal, 0) AS sub, COALESCE(s.line_discounts, 0) AS disc,
    GREATEST(GREATEST(COALESCE(s.subtotal, 0) - COALESCE(s.line_discounts, 0), 0)
             - h.order_discount, 0) AS base
  FROM hdr h LEFT JOIN sums s USING (cart_id)),
rec_top AS (SELECT COALESCE(max(TRY_CAST(regexp_extract(receipt_id, '^REC([0-9]+)$', 1)
                                         AS HUGEINT)), 0) AS n FROM pos_receipts),
receipts AS (
  SELECT cart_id,
    (SELECT n FROM rec_top) + row_number() OVER (ORDER BY cart_id) AS receipt_number,
    printf('REC%08d', (SELECT n FROM rec_top) + row_number() OVER (ORDER BY cart_id))
      AS receipt_id,
    store_id, terminal_id, cashier_id, customer_id, sold_at, 'COMPLETED' AS status, currency,
    CAST(sub AS DECIMAL(18,2)) AS subtotal,
    CAST(disc + order_discount AS DECIMAL(18,2)) AS discount_total,
    CAST(round(base * tax_rate * 0.01, 2) AS DECIMAL(18,2)) AS tax_total,
    CAST(shipping_fee AS DECIMAL(18,2)) AS shipping_fee,
    CAST(base + round(base * tax_rate * 0.01, 2) + shipping_fee AS DECIMAL(18,2)) AS grand_total,
    payment_method, payment_ref, tax_rate
  FROM priced),
line_top AS (SELECT COALESCE(max(TRY_CAST(regexp_extract(line_id, '^LINE([0-9]+)$', 1)
                                          AS HUGEINT)), 0) AS n FROM pos_receipt_lines),
rlines AS (
  SELECT l.cart_id, l.line_no,
    printf('LINE%08d', (SELECT n FROM line_top) + row_number() OVER (ORDER BY l.cart_id, l.line_no))
      AS line_id,
    r.receipt_id, l.product_id, p.name AS product_name, p.category, p.sku, l.qty, l.unit_price,
    l.line_discount,
    CAST(GREATEST((l.unit_price - l.line_discount) * COALESCE(l.qty, 0), 0) AS DECIMAL(18,2))
      AS line_total,
    CAST(round(CAST(GREATEST((l.unit_price - l.line_discount) * COALESCE(l.qty, 0), 0)
                    AS DECIMAL(18,2)) * r.tax_rate * 0.01, 2) AS DECIMAL(18,2)) AS line_tax,
    r.store_id, r.sold_at
  FROM good_lines l JOIN receipts r USING (cart_id)
  LEFT JOIN (SELECT * FROM cur_listing WHERE channel = 'pos') p USING (product_id))"""

CHECKOUT_RECEIPTS_SQL = f"""WITH {CHECKOUT_CTE}
SELECT cart_id, receipt_id, store_id, terminal_id, cashier_id, customer_id, sold_at, status,
       currency, subtotal, discount_total, tax_total, shipping_fee, grand_total
FROM receipts"""

CHECKOUT_LINES_SQL = f"""WITH {CHECKOUT_CTE}
SELECT cart_id, line_no, line_id, receipt_id, product_id, product_name, category, sku, qty,
       unit_price, line_discount, line_total, line_tax
FROM rlines"""

CHECKOUT_MOVEMENTS_SQL = f"""WITH {CHECKOUT_CTE},
imv_top AS (SELECT COALESCE(max(TRY_CAST(regexp_extract(movement_id, '^IMV([0-9]+)$', 1)
                                         AS HUGEINT)), 0) AS n FROM pos_stock_moves)
SELECT cart_id, line_no,
  printf('IMV%06d', (SELECT n FROM imv_top) + row_number() OVER (ORDER BY cart_id, line_no))
    AS movement_id,
  product_id, store_id, 'Sale' AS movement_type,
  CAST(-COALESCE(qty, 0) AS DECIMAL(15,3)) AS qty_delta, receipt_id AS reference_id,
  sold_at AS moved_at, 'Sold ' || COALESCE(product_id, 'null') || ' via ' || receipt_id AS note
FROM rlines"""

CHECKOUT_PAYMENTS_SQL = f"""WITH {CHECKOUT_CTE},
pm AS (SELECT *, CASE WHEN COALESCE({_strip('payment_method')}, '') = '' THEN 'CASH'
                      ELSE {_strip('payment_method')} END AS method FROM receipts)
SELECT cart_id, printf('PAY%08d', row_number() OVER (ORDER BY cart_id)) AS payment_id,
  receipt_id, method, grand_total AS amount,
  CASE WHEN COALESCE({_strip('payment_ref')}, '') <> '' THEN {_strip('payment_ref')}
       ELSE CASE upper(method) WHEN 'TOUCH N GO' THEN 'TNGO' WHEN 'CASH' THEN 'CASH'
                 WHEN 'GRAB PAY' THEN 'GRAB' WHEN 'CREDIT CARD' THEN 'CRDC'
                 WHEN 'DEBIT CARD' THEN 'DBTC' ELSE 'PAY' END
            || printf('%010d', receipt_number) END AS ref_no,
  sold_at AS paid_at
FROM pm"""

SEARCH_RECEIPTS_SQL = f"""WITH {CURRENT_RECEIPT_CTE}
SELECT r.receipt_id, r.store_id, s.name AS store_name, r.terminal_id, r.cashier_id,
       r.customer_id, r.sold_at, r.status, r.grand_total
FROM cur_receipt r LEFT JOIN pos_stores s USING (store_id)
WHERE r.sold_at >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
  AND r.sold_at < TIMESTAMPTZ '2025-03-08 00:00:00+00' AND r.store_id = 'POS001'
  AND (r.receipt_id ILIKE '%0001%' OR r.customer_id ILIKE '%0001%' OR r.cashier_id ILIKE '%0001%')
ORDER BY r.sold_at DESC, r.receipt_id DESC LIMIT 50 OFFSET 0"""

RECEIPT_DETAIL_SQL = """
SELECT DISTINCT receipt_id, line_id, product_id, sku, product_name, qty, unit_price,
       line_discount, line_tax, line_total
FROM pos_receipt_lines
WHERE receipt_id IN (SELECT receipt_id FROM pos_receipts WHERE store_id = 'POS001'
                     AND CAST(timezone('UTC', sold_at) AS DATE) = DATE '2025-03-01')
ORDER BY receipt_id, product_name NULLS LAST, line_id"""

SEARCH_PRODUCTS_SQL = f"""WITH {CURRENT_LISTINGS_CTE}
SELECT product_id, sku, name, category, brand, COALESCE(price, 0) AS price,
       COALESCE(cost, 0) AS cost, currency
FROM cur_listing WHERE channel = 'pos' AND (sku ILIKE '%sneak%' OR name ILIKE '%sneak%')
ORDER BY name NULLS LAST, product_id LIMIT 50"""

ENTITY_DIRECTORY_SQL = f"""
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
             ORDER BY exported_at DESC, name DESC NULLS LAST) AS rn
             FROM shopper_accounts WHERE channel = 'pos') WHERE rn = 1),
named AS (SELECT customer_id AS id,
                 CASE WHEN COALESCE({_strip('name')}, '') = '' THEN customer_id
                      ELSE {_strip('name')} END AS name FROM cur)
SELECT id, name FROM named
WHERE contains(lower(name), 'an') OR contains(lower(id), 'an')
ORDER BY name, id"""


MARGIN_BY_CHANNEL_MONTH_SQL = f"""WITH {FACT_ORDER_ITEMS_CTE}
SELECT CAST(date_trunc('month', {_day('o.order_ts')}) AS DATE) AS month, i.channel,
       CAST(sum(i.revenue_net) AS DECIMAL(28,2)) AS revenue_net,
       CAST(sum(i.cost) AS DECIMAL(28,2)) AS cost, CAST(sum(i.margin) AS DECIMAL(28,2)) AS margin,
       CAST(round(sum(i.margin) / NULLIF(sum(i.revenue_net), 0), 6) AS DECIMAL(18,6))
         AS margin_rate
FROM fact_order_items i JOIN fact_orders o USING (order_id)
WHERE {_range().replace('order_ts', 'o.order_ts')}
GROUP BY 1, 2 ORDER BY 1, 2"""


def _till_directory(id_col: str) -> str:
    return f"""
SELECT DISTINCT {id_col} AS id, {id_col} AS name FROM pos_receipts
WHERE store_id = 'POS001' AND {id_col} IS NOT NULL
ORDER BY name, id"""


TERMINAL_DIRECTORY_SQL = _till_directory("terminal_id")
CASHIER_DIRECTORY_SQL = _till_directory("cashier_id")


def _window_inventory(tag: str, start: str, end: str) -> str:
    """CTEs inv_<tag>: the stock table for one explicit window [start, end]."""
    lo, hi = f"DATE '{start}'", f"DATE '{end}'"
    return f"""
units_{tag} AS (
  SELECT i.master_product_code, {_day('o.order_ts')} AS day, sum(i.qty) AS units_sold
  FROM fact_order_items i JOIN fact_orders o USING (order_id)
  WHERE {_day('o.order_ts')} BETWEEN {lo} AND {hi} GROUP BY 1, 2),
moved_{tag} AS (
  SELECT b.master_product_code, {_day('m.moved_at')} AS day, sum(m.qty_delta) AS moved
  FROM (SELECT DISTINCT * FROM pos_stock_moves) m
  JOIN bridge b ON b.channel = 'pos' AND b.product_id = m.product_id
  WHERE m.movement_type IS NOT NULL AND m.movement_type <> 'Sale'
    AND {_day('m.moved_at')} BETWEEN {lo} AND {hi} GROUP BY 1, 2),
deltas_{tag} AS (
  SELECT COALESCE(u.master_product_code, m.master_product_code) AS master_product_code,
         COALESCE(u.day, m.day) AS day, COALESCE(m.moved, 0) - COALESCE(u.units_sold, 0) AS delta
  FROM units_{tag} u FULL OUTER JOIN moved_{tag} m
    ON u.master_product_code = m.master_product_code AND u.day = m.day),
spine_{tag} AS (
  SELECT p.master_product_code, COALESCE(p.starting_inventory, 0) AS base,
         CAST(d.day AS DATE) AS snapshot_date,
         GREATEST({lo}, COALESCE({_day('p.created_at')}, {lo})) AS first_day
  FROM dim_product p,
       generate_series(GREATEST({lo}, COALESCE({_day('p.created_at')}, {lo})), {hi},
                       INTERVAL 1 DAY) AS d(day)),
inv_{tag} AS (
  SELECT s.snapshot_date, s.master_product_code,
         CAST(s.base + COALESCE((SELECT sum(x.delta) FROM deltas_{tag} x
              WHERE x.master_product_code = s.master_product_code
                AND x.day BETWEEN s.first_day AND s.snapshot_date), 0) AS DECIMAL(15,3))
           AS stock_qty
  FROM spine_{tag} s)"""


REFRESH_INVENTORY_WINDOW_SQL = f"""WITH {FACT_ORDER_ITEMS_CTE},
{DIM_PRODUCT_CTE},
{_window_inventory('stored', '2023-01-01', '2025-06-30')},
{_window_inventory('fresh', '2025-06-01', '2025-12-31')}
SELECT * FROM inv_stored WHERE snapshot_date < DATE '2025-06-01'
UNION ALL
SELECT * FROM inv_fresh"""


REFUND_RATE_BY_PRODUCT_SQL = f"""WITH {FACT_ORDER_ITEMS_CTE},
m_items2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel, item_id
             ORDER BY updated_at DESC, product_id DESC NULLS LAST) AS rn
             FROM marketplace_order_items) WHERE rn = 1),
refs AS (SELECT DISTINCT * FROM marketplace_refunds),
att AS (
  SELECT r.*, b.master_product_code FROM refs r
  JOIN m_items2 i ON i.item_id = r.item_id AND i.channel = r.channel
  JOIN bridge b ON b.channel = i.channel AND b.product_id = i.product_id
  WHERE r.order_id IN (SELECT order_id FROM fact_orders)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY refund_id
         ORDER BY processed_at DESC, amount DESC NULLS LAST, reason DESC NULLS LAST) AS rn
         FROM refs) WHERE rn = 1),
first AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY refund_id,
          master_product_code ORDER BY processed_at, channel, order_id) AS rn FROM att)
          WHERE rn = 1),
fact_refunds AS (SELECT f.refund_id, f.master_product_code, f.order_id, l.amount AS amount_native
                 FROM first f JOIN last l USING (refund_id)),
months AS (SELECT order_id, CAST(date_trunc('month', {_day('order_ts')}) AS DATE) AS month
           FROM fact_orders WHERE {_range()}),
sold AS (SELECT i.master_product_code, m.month, sum(i.revenue_net) AS revenue_net
         FROM fact_order_items i JOIN months m USING (order_id) GROUP BY 1, 2),
refunded AS (SELECT r.master_product_code, m.month, sum(r.amount_native) AS refunded
             FROM fact_refunds r JOIN months m USING (order_id) GROUP BY 1, 2)
SELECT COALESCE(s.master_product_code, r.master_product_code) AS master_product_code,
       COALESCE(s.month, r.month) AS month,
       CAST(COALESCE(s.revenue_net, 0) AS DECIMAL(28,2)) AS revenue_net,
       CAST(COALESCE(r.refunded, 0) AS DECIMAL(28,2)) AS refunded,
       CAST(round(COALESCE(r.refunded, 0) / NULLIF(s.revenue_net, 0), 6) AS DECIMAL(18,6))
         AS refund_rate
FROM sold s FULL OUTER JOIN refunded r
  ON s.master_product_code = r.master_product_code AND s.month = r.month"""

STOCK_COVER_DAYS_SQL = f"""WITH {INVENTORY_CTE},
last_day AS (SELECT max(snapshot_date) AS d FROM fact_inventory),
latest AS (SELECT * FROM fact_inventory WHERE snapshot_date = (SELECT d FROM last_day)),
recent AS (SELECT master_product_code, sum(units_sold) AS sold FROM units
           WHERE day > (SELECT d FROM last_day) - 30 AND day <= (SELECT d FROM last_day)
           GROUP BY 1)
SELECT l.master_product_code, p.name AS product, l.stock_qty,
       CAST(round(r.sold / 30, 3) AS DECIMAL(18,3)) AS daily_rate,
       CAST(round(l.stock_qty * 30 / NULLIF(r.sold, 0), 1) AS DECIMAL(18,1)) AS cover_days
FROM latest l LEFT JOIN recent r USING (master_product_code)
LEFT JOIN dim_product p USING (master_product_code)"""

CAMPAIGN_PERFORMANCE_SQL = """WITH top AS (
  SELECT order_id, max(struct_pack(u := updated_at, i := ingested_at)) AS v
  FROM marketplace_orders WHERE channel = 'tiktok' GROUP BY order_id),
cur AS (
  SELECT o.order_id, max(campaign_id) AS campaign_id, max(total_amount) AS amount
  FROM marketplace_orders o JOIN top t ON o.order_id = t.order_id
   AND o.updated_at = t.v.u AND o.ingested_at = t.v.i
  WHERE o.channel = 'tiktok' GROUP BY o.order_id),
sales AS (SELECT campaign_id, count(*) AS n, sum(amount) AS revenue FROM cur
          WHERE trim(campaign_id) <> '' GROUP BY campaign_id)
SELECT COALESCE(c.campaign_id, s.campaign_id), c.name, c.budget, COALESCE(n, 0),
       CAST(COALESCE(revenue, 0) AS DECIMAL(28,2)),
       round(CAST(COALESCE(revenue, 0) AS DOUBLE) / NULLIF(CAST(c.budget AS DOUBLE), 0), 6)::DECIMAL(28,6)
FROM campaigns c FULL JOIN sales s ON c.campaign_id = s.campaign_id"""

TILL_SETTLEMENT_SQL = f"""WITH cur AS (
  SELECT receipt_id, max(store_id) AS store_id, max(terminal_id) AS terminal_id,
         max(sold_at) AS sold_at, COALESCE(max(grand_total), 0) AS due
  FROM pos_receipts r
  WHERE ingested_at = (SELECT max(ingested_at) FROM pos_receipts x WHERE x.receipt_id = r.receipt_id)
  GROUP BY receipt_id),
pay AS (SELECT receipt_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM pos_payments) GROUP BY receipt_id),
one AS (SELECT c.*, COALESCE(p.paid, 0) AS paid FROM cur c LEFT JOIN pay p ON c.receipt_id = p.receipt_id)
SELECT o.store_id, o.terminal_id, {_day('o.sold_at')} AS sold_on,
       COALESCE(max(t.label), o.terminal_id) AS terminal_name, count(*) AS receipts,
       sum(due) AS due, sum(paid) AS paid, sum(paid) - sum(due) AS difference,
       count(*) FILTER (WHERE due <> paid) AS unsettled
FROM one o LEFT JOIN pos_terminals t ON o.terminal_id = t.terminal_id
GROUP BY 1, 2, 3"""

CUSTOMER_RETENTION_SQL = f"""WITH {FACT_ORDERS_CTE},
m AS (SELECT DISTINCT channel, customer_id, date_trunc('month', {_day('order_ts')})::DATE AS month
      FROM fact_orders WHERE customer_id IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY channel, customer_id) AS cohort FROM m),
size AS (SELECT cohort, count(*) AS n FROM c WHERE month = cohort GROUP BY cohort)
SELECT c.cohort, date_diff('month', c.cohort, month), count(*), n,
       round(count(*)::DOUBLE / n, 6)::DECIMAL(18,6)
FROM c JOIN size ON c.cohort = size.cohort GROUP BY 1, 2, n"""

COMPANION_PRODUCTS_SQL = f"""WITH {BRIDGE_CTE},
known AS (SELECT DISTINCT channel, order_id FROM marketplace_orders
          UNION SELECT 'pos', receipt_id FROM pos_receipts),
lines AS (SELECT channel, order_id, product_id FROM marketplace_order_items
          UNION SELECT 'pos', receipt_id, product_id FROM pos_receipt_lines),
held AS (SELECT DISTINCT channel, order_id, master_product_code
         FROM lines JOIN known USING (channel, order_id) JOIN bridge USING (channel, product_id)),
total AS (SELECT master_product_code, count(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.master_product_code AS a, b.master_product_code AS b, count(*) AS n
          FROM held a JOIN held b ON a.channel = b.channel AND a.order_id = b.order_id
           AND a.master_product_code <> b.master_product_code GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY n DESC, b) AS r FROM pairs)
SELECT a, r, b, ranked.n, total.n FROM ranked JOIN total ON a = master_product_code WHERE r <= 5"""

ACTIVE_CUSTOMERS_SQL = f"""WITH {FACT_ORDERS_CTE},
seen AS (SELECT DISTINCT channel, customer_id, CAST(order_ts AT TIME ZONE 'UTC' AS DATE) AS d
         FROM fact_orders WHERE customer_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS order_date FROM seen)
SELECT order_date, count(DISTINCT CASE WHEN d = order_date THEN channel || customer_id END) AS active_1d,
       count(DISTINCT CASE WHEN d > order_date - 7 THEN channel || customer_id END) AS active_7d,
       count(DISTINCT channel || customer_id) AS active_30d
FROM days LEFT JOIN seen ON d <= order_date AND d > order_date - 30
GROUP BY order_date"""

NIGHTLY_LOAD_SQL = """
WITH versions AS (
  SELECT order_id, max(channel) AS channel, updated_at AS u, ingested_at AS i, max(status) AS status,
         max(COALESCE(total_amount, 0)) AS gross
  FROM marketplace_orders GROUP BY order_id, updated_at, ingested_at
  UNION ALL
  SELECT receipt_id, 'pos', ingested_at, ingested_at, max(status), max(COALESCE(grand_total, 0))
  FROM pos_receipts GROUP BY receipt_id, ingested_at),
now AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY u DESC, i DESC) AS n FROM versions)
        WHERE n = 1),
earliest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY u, i) AS n FROM versions)
             WHERE n = 1),
before AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY u DESC, i DESC) AS n FROM versions
                          WHERE i < TIMESTAMPTZ '2025-12-01 00:00:00+00') WHERE n = 1)
SELECT now.order_id, earliest.channel, CASE WHEN before.order_id IS NULL THEN 'new' ELSE 'changed' END AS change,
       before.status AS status_before, now.status, before.gross AS gross_before, now.gross
FROM now JOIN earliest ON earliest.order_id = now.order_id LEFT JOIN before ON before.order_id = now.order_id
WHERE before.order_id IS NULL OR before.status <> now.status OR before.gross <> now.gross"""

STOCK_ON_DAY_SQL = f"""WITH {INVENTORY_CTE}
SELECT * FROM fact_inventory WHERE snapshot_date = DATE '2025-06-30'"""

OVERSOLD_LINES_SQL = f"""WITH {INVENTORY_CTE},
changes AS (
  SELECT i.master_product_code, o.order_ts AS changed_at, i.order_id, i.channel, i.qty, -COALESCE(i.qty, 0) AS delta
  FROM fact_order_items i JOIN fact_orders o USING (order_id)
  UNION ALL
  SELECT b.master_product_code, m.moved_at, NULL, NULL, NULL, COALESCE(m.qty_delta, 0)
  FROM (SELECT DISTINCT * FROM pos_stock_moves) m
  JOIN bridge b ON b.channel = 'pos' AND b.product_id = m.product_id
  WHERE m.movement_type IS NOT NULL AND m.movement_type <> 'Sale'),
balances AS (
  SELECT c.*, p.base + COALESCE(sum(c.delta) OVER (PARTITION BY c.master_product_code
           ORDER BY c.changed_at, c.order_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stock_before
  FROM changes c JOIN (SELECT DISTINCT master_product_code, base, first_day FROM spine) p USING (master_product_code)
  WHERE {_day('c.changed_at')} BETWEEN p.first_day AND DATE '2025-12-31')
SELECT order_id, master_product_code, channel, changed_at AS order_ts, qty, stock_before,
       qty - GREATEST(stock_before, 0) AS short_qty
FROM balances WHERE qty > 0 AND qty > stock_before"""

MARGIN_AT_SALE_SQL = f"""WITH {FACT_ORDER_ITEMS_CTE},
sold AS (
  SELECT i.*, l.product_id, o.order_ts,
    (SELECT COALESCE(v.cost, 0) FROM channel_listings v WHERE v.channel = l.channel AND v.product_id = l.product_id
     ORDER BY CASE WHEN v.updated_at IS NULL THEN 2 WHEN v.updated_at <= o.order_ts THEN 0 ELSE 1 END,
              abs(epoch_us(v.updated_at) - epoch_us(o.order_ts)), COALESCE(v.cost, 0) DESC LIMIT 1) AS valid_cost
  FROM fact_order_items i JOIN one l USING (order_id, master_product_code) JOIN fact_orders o USING (order_id))
SELECT master_product_code, CAST(date_trunc('month', {_day('order_ts')}) AS DATE) AS month,
       sum(revenue_net) AS revenue_net, sum(margin) AS margin_stored,
       sum(revenue_net - CAST(valid_cost * COALESCE(qty, 0) AS DECIMAL(18,2))) AS margin_at_sale
FROM sold GROUP BY 1, 2"""

REVENUE_DRIVERS_SQL = f"""WITH {FACT_ORDER_ITEMS_CTE}, {DIM_CUSTOMER_CTE}, {DIM_PRODUCT_CTE},
lines AS (
  SELECT i.channel, COALESCE(c.region, 'Unknown') AS region, COALESCE(p.category, 'Unknown') AS category, i.revenue_net,
         {_day('o.order_ts')} BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' AS is_before,
         {_day('o.order_ts')} BETWEEN DATE '2025-12-01' AND DATE '2025-12-31' AS is_after
  FROM fact_order_items i JOIN fact_orders o USING (order_id)
  LEFT JOIN dim_customer c ON c.channel = o.channel AND c.customer_id = o.customer_id
  LEFT JOIN dim_product p ON p.master_product_code = i.master_product_code)
SELECT channel, region, category, COALESCE(sum(revenue_net) FILTER (is_before), 0) AS revenue_before,
       COALESCE(sum(revenue_net) FILTER (is_after), 0) AS revenue_after,
       COALESCE(sum(revenue_net) FILTER (is_after), 0) - COALESCE(sum(revenue_net) FILTER (is_before), 0) AS change
FROM lines WHERE is_before OR is_after GROUP BY CUBE (channel, region, category)"""

CASHIER_REVIEW_SQL = f"""WITH newest AS (
  SELECT receipt_id, max(store_id) AS store_id, max(cashier_id) AS cashier_id, max(sold_at) AS sold_at, max(status) AS status,
         COALESCE(max(grand_total), 0) AS amount, COALESCE(max(discount_total), 0) AS discount
  FROM (SELECT *, rank() OVER (PARTITION BY receipt_id ORDER BY ingested_at DESC) AS age FROM pos_receipts)
  WHERE age = 1 GROUP BY receipt_id),
flagged AS (SELECT *, CAST(date_trunc('month', {_day('sold_at')}) AS DATE) AS month,
                   CAST(status IN ('CANCELLED', 'REFUNDED') AS INT) AS gone FROM newest),
stores AS (SELECT store_id, month, CAST(round(avg(gone), 6) AS DECIMAL(18,6)) AS store_rate FROM flagged GROUP BY ALL)
SELECT store_id, cashier_id, month, count(*) AS receipts, sum(gone) AS reversed, sum(gone * amount) AS reversed_amount,
       sum(discount) AS discounts, CAST(round(avg(gone), 6) AS DECIMAL(18,6)) AS reversed_rate, any_value(store_rate) AS store_rate
FROM flagged JOIN stores USING (store_id, month) GROUP BY 1, 2, 3"""

INDEXED_RECEIPT_SEARCH_SQL = f"""WITH {CURRENT_RECEIPT_CTE}
SELECT r.receipt_id, r.store_id, s.name AS store_name, r.terminal_id, r.cashier_id,
       r.customer_id, r.sold_at, r.status, r.grand_total
FROM cur_receipt r LEFT JOIN pos_stores s USING (store_id)
WHERE r.receipt_id ILIKE '%0001%' OR r.customer_id ILIKE '%0001%' OR r.cashier_id ILIKE '%0001%'
ORDER BY r.sold_at DESC, r.receipt_id DESC LIMIT 50"""
