"""The jobs of ``fulfilment`` as SQL (DuckDB) over the raw tables, used by the tests."""

from depotlens.operators.sales import DAILY_PRODUCT_DEMAND_SQL

_ORDERS = "o AS (SELECT DISTINCT * FROM order_headers), l AS (SELECT DISTINCT * FROM order_lines)"
_STOCK = """
s AS (SELECT snapshot_date, TRIM(warehouse_id) AS warehouse_id, TRIM(product_id) AS product_id, SUM(on_hand) AS on_hand,
             GREATEST(SUM(on_hand) - SUM(COALESCE(reserved, 0)), 0) AS available
      FROM stock_snapshots
      WHERE on_hand >= 0 AND COALESCE(reserved, 0) BETWEEN 0 AND on_hand AND warehouse_id IS NOT NULL AND product_id IS NOT NULL
      GROUP BY ALL),
newest AS (SELECT MAX(snapshot_date) AS d FROM stock_snapshots)"""

DELIVERY_LEAD_TIME_BY_LANE_SQL = f"""
WITH {_ORDERS},
x AS (SELECT DISTINCT order_id, UPPER(TRIM(seller_state)) AS origin, UPPER(TRIM(customer_state)) AS destination,
             epoch_us(order_delivered_customer_date - order_purchase_timestamp) / 86400e6 AS d,
             epoch_us(order_estimated_delivery_date - order_purchase_timestamp) / 86400e6 AS e,
             COALESCE(order_delivered_customer_date > order_estimated_delivery_date, FALSE)::INT AS late
      FROM o JOIN l USING (order_id) JOIN merchants USING (seller_id) JOIN shoppers USING (customer_id))
SELECT origin, destination, COUNT(*) AS orders, AVG(d) AS mean_days, QUANTILE_CONT(d, 0.5) AS p50_days,
       QUANTILE_CONT(d, 0.9) AS p90_days, QUANTILE_CONT(d, 0.95) AS p95_days, AVG(e) AS mean_estimated_days, AVG(late) AS late_rate
FROM x WHERE d IS NOT NULL AND origin <> '' AND destination <> '' GROUP BY ALL
"""

LATE_DELIVERY_CAUSES_SQL = f"""
WITH {_ORDERS},
x AS (SELECT seller_id, order_id, MAX(shipping_limit_date) AS due FROM l WHERE seller_id IS NOT NULL GROUP BY ALL),
y AS (SELECT *, order_delivered_carrier_date AS h, COALESCE(order_delivered_customer_date > order_estimated_delivery_date, FALSE) AS late
      FROM x JOIN o USING (order_id) WHERE order_delivered_customer_date IS NOT NULL)
SELECT seller_id, COUNT(*) AS orders, COUNT(*) FILTER (WHERE late) AS late_orders, COUNT(*) FILTER (WHERE late AND h > due) AS late_by_seller,
       COUNT(*) FILTER (WHERE late AND h <= due) AS late_by_carrier, COUNT(*) FILTER (WHERE late AND h IS NULL) AS late_unknown,
       AVG(epoch_us(h - order_purchase_timestamp)) / 86400e6 AS mean_handling_days,
       AVG(epoch_us(order_delivered_customer_date - h)) / 86400e6 AS mean_transit_days
FROM y GROUP BY seller_id
"""

CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH {_ORDERS}, r AS (SELECT order_id, SUM(price) AS price FROM l GROUP BY order_id),
x AS (SELECT customer_unique_id AS p, order_id, price, date_trunc('month', order_purchase_timestamp)::DATE AS m
      FROM o JOIN shoppers USING (customer_id) LEFT JOIN r USING (order_id)),
f AS (SELECT p, MIN(m) AS cohort_month FROM x GROUP BY p),
n AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, m)::INT AS months_since, ANY_VALUE(cohort_size) AS cohort_size,
       COUNT(DISTINCT p) AS active_customers, COUNT(DISTINCT order_id) AS orders, COALESCE(SUM(price), 0) AS revenue,
       COUNT(DISTINCT p) / ANY_VALUE(cohort_size) AS retention
FROM x JOIN f USING (p) JOIN n USING (cohort_month) GROUP BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines), n AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY ALL),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS t
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, t AS orders_together, a.n AS orders_a, c.n AS orders_b, t / a.n AS confidence_a_to_b,
       t / c.n AS confidence_b_to_a, t * (SELECT COUNT(DISTINCT order_id) FROM b) / (a.n * c.n) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b
"""

PRODUCT_MARGINS_SQL = f"""
WITH {_ORDERS},
c AS (SELECT product_id, created_at, AVG(unit_cost) AS cost FROM po_lines
      WHERE unit_cost IS NOT NULL AND UPPER(TRIM(status)) <> 'CANCELLED' GROUP BY ALL),
x AS (SELECT l.product_id, price, order_purchase_timestamp AS at FROM l JOIN o USING (order_id) WHERE price IS NOT NULL),
y AS (SELECT x.product_id, price, cost FROM x ASOF LEFT JOIN c ON x.product_id = c.product_id AND x.at >= c.created_at),
z AS (SELECT product_id, COUNT(*) AS lines, SUM(price) AS revenue, COUNT(cost) AS costed_lines,
             COALESCE(SUM(price) FILTER (WHERE cost IS NOT NULL), 0) AS costed_revenue, COALESCE(SUM(cost), 0) AS cost FROM y GROUP BY ALL)
SELECT *, costed_revenue - cost AS margin, 100 * (costed_revenue - cost) / NULLIF(costed_revenue, 0) AS margin_pct FROM z
"""

PURCHASE_ORDER_FULFILMENT_SQL = """
WITH p AS (SELECT po_id, supplier_id, product_id, MIN(created_at) AS ordered_at,
                  COALESCE(SUM(GREATEST(COALESCE(quantity, 0), 0)) FILTER (WHERE UPPER(TRIM(status)) <> 'CANCELLED'), 0)::BIGINT AS w,
                  BOOL_AND(UPPER(TRIM(status)) = 'RECEIVED') AS r, BOOL_AND(UPPER(TRIM(status)) = 'OPEN') AS q FROM po_lines GROUP BY ALL),
g AS (SELECT po_id, supplier_id, product_id, SUM(GREATEST(COALESCE(received_units, 0), 0))::BIGINT AS g,
             SUM(GREATEST(COALESCE(damaged_units, 0), 0))::BIGINT AS b, MAX(received_at) AS last_received_at
      FROM (SELECT DISTINCT * FROM goods_receipts) GROUP BY ALL),
x AS (SELECT * REPLACE (COALESCE(w, 0) AS w, COALESCE(g, 0) AS g, COALESCE(b, 0) AS b) FROM p FULL JOIN g USING (po_id, supplier_id, product_id))
SELECT po_id, supplier_id, product_id, w AS ordered_units, g AS received_units, b AS damaged_units, GREATEST(w - g, 0) AS outstanding_units,
       ordered_at, last_received_at,
       CASE WHEN r IS NULL THEN 'unordered' WHEN g > w THEN 'over' WHEN g = w THEN 'closed' WHEN g = 0 THEN 'open' ELSE 'partial' END AS state,
       COALESCE((r AND g < w) OR (q AND g > 0), FALSE) AS status_conflict
FROM x
"""

SUPPLIER_LEAD_TIME_TREND_SQL = """
WITH g AS (SELECT po_id, supplier_id, product_id, MAX(received_at) AS t FROM goods_receipts GROUP BY ALL),
m AS (SELECT supplier_id, date_trunc('month', created_at)::DATE AS month, COUNT(*) AS lines, COUNT(t) AS received_lines,
             AVG(epoch_us(t - created_at)) / 86400e6 AS mean_lead_days, AVG(unit_cost) AS mean_unit_cost
      FROM po_lines LEFT JOIN g USING (po_id, supplier_id, product_id) GROUP BY ALL)
SELECT *, mean_lead_days - LAG(mean_lead_days) OVER w AS lead_days_change, mean_unit_cost - LAG(mean_unit_cost) OVER w AS unit_cost_change
FROM m WINDOW w AS (PARTITION BY supplier_id ORDER BY month)
"""

STOCK_COVER_HISTORY_SQL = f"""
WITH {_STOCK}, d AS ({DAILY_PRODUCT_DEMAND_SQL}),
q AS (SELECT snapshot_date, s.product_id, SUM(demand) / 30 AS q
      FROM (SELECT DISTINCT snapshot_date, product_id FROM s) s JOIN d ON d.product_id = s.product_id AND date >= snapshot_date - 30 AND date < snapshot_date
      GROUP BY ALL),
x AS (SELECT s.*, COALESCE(q, 0) AS q FROM s LEFT JOIN q USING (snapshot_date, product_id))
SELECT snapshot_date, warehouse_id, COUNT(*) AS products, SUM(available)::BIGINT AS available, SUM(q) AS daily_demand,
       LEAST(SUM(available) / GREATEST(SUM(q), 1e-6), 3650) AS days_of_cover,
       QUANTILE_CONT(LEAST(available / GREATEST(q, 1e-6), 3650), 0.5) AS median_product_cover
FROM x GROUP BY ALL
"""

FIFO_STOCK_VALUE_SQL = f"""
WITH {_STOCK}, h AS (SELECT product_id, SUM(on_hand)::BIGINT AS on_hand FROM s, newest WHERE snapshot_date = d GROUP BY ALL),
c AS (SELECT po_id, supplier_id, product_id, AVG(unit_cost) AS cost FROM po_lines GROUP BY ALL),
r AS (SELECT TRIM(r.product_id) AS product_id, receipt_id, received_at, cost, epoch_us(d::TIMESTAMP - received_at) / 86400e6 AS age,
             GREATEST(COALESCE(received_units, 0) - COALESCE(damaged_units, 0), 0) AS u
      FROM (SELECT DISTINCT * FROM goods_receipts) r LEFT JOIN c USING (po_id, supplier_id, product_id), newest WHERE received_at < d),
t AS (SELECT *, SUM(u) OVER (PARTITION BY product_id ORDER BY received_at DESC, receipt_id DESC) - u AS later FROM r),
x AS (SELECT h.*, t.* EXCLUDE (product_id), LEAST(u, on_hand - later) AS n FROM h JOIN t USING (product_id) WHERE LEAST(u, on_hand - later) > 0),
y AS (SELECT product_id, SUM(n) AS traced, SUM(n) FILTER (WHERE cost IS NULL) AS unpriced, SUM(n * cost) AS value,
             SUM(n * age) / SUM(n) AS mean_age_days, MIN(received_at) AS oldest_received_at FROM x GROUP BY ALL)
SELECT product_id, on_hand, COALESCE(traced, 0)::BIGINT AS traced_units, COALESCE(unpriced, 0)::BIGINT AS unpriced_units,
       COALESCE(value, 0) AS value, mean_age_days, oldest_received_at
FROM h LEFT JOIN y USING (product_id)
"""

SUPPLIER_FAILURE_IMPACT_SQL = f"""
WITH {_STOCK}, d AS ({DAILY_PRODUCT_DEMAND_SQL}),
r AS (SELECT TRIM(product_id) AS product_id, SUM(demand) AS demand, SUM(revenue) AS revenue
      FROM d, newest n WHERE date >= n.d - 30 AND date < n.d GROUP BY 1),
a AS (SELECT product_id, SUM(available) AS available FROM s, newest WHERE snapshot_date = d GROUP BY ALL),
k AS (SELECT DISTINCT supplier_id, TRIM(product_id) AS product_id FROM supplier_links WHERE supplier_id IN (SELECT supplier_id FROM supplier_master)),
x AS (SELECT k.*, COUNT(*) OVER (PARTITION BY product_id) = 1 AS sole, COALESCE(revenue, 0) AS revenue, COALESCE(demand, 0) AS demand,
             COALESCE(available, 0) AS available FROM k LEFT JOIN r USING (product_id) LEFT JOIN a USING (product_id))
SELECT supplier_id, COUNT(x.product_id) AS products, COUNT(*) FILTER (WHERE sole) AS sole_products, COALESCE(SUM(revenue), 0) AS revenue_30d,
       COALESCE(SUM(revenue) FILTER (WHERE sole), 0) AS sole_revenue_30d,
       COALESCE(COALESCE(SUM(revenue) FILTER (WHERE sole), 0) / NULLIF((SELECT SUM(revenue) FROM r), 0), 0) AS sole_revenue_share,
       MIN(available / (demand / 30)) FILTER (WHERE sole AND demand > 0) AS days_to_shortage
FROM supplier_master LEFT JOIN x USING (supplier_id) GROUP BY supplier_id
"""
