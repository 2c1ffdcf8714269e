"""Equivalent SQL (DuckDB) for the stock snapshot jobs."""

from __future__ import annotations

from depotlens.plans.sql_parts import NEWEST_STOCK

LATEST_INVENTORY_SNAPSHOT_SQL = NEWEST_STOCK

WAREHOUSE_METRICS_SQL = f"""
WITH s AS ({NEWEST_STOCK}),
w AS (SELECT warehouse_id, SUM(on_hand) AS inv, SUM(reserved) AS res FROM s GROUP BY 1)
SELECT TRIM(h.warehouse_id) AS warehouse_id, h.city, h.latitude, h.longitude, h.capacity_units,
       h.operating_cost_per_unit, (SELECT MAX(snapshot_date) FROM s) AS snapshot_date,
       CAST(COALESCE(w.inv, 0) AS BIGINT) AS inventory_units, CAST(COALESCE(w.res, 0) AS BIGINT) AS reserved_units,
       CAST(GREATEST(COALESCE(w.inv, 0) - COALESCE(w.res, 0), 0) AS BIGINT) AS available_inventory_units,
       CAST(h.capacity_units - COALESCE(w.inv, 0) AS BIGINT) AS free_capacity_units,
       CASE WHEN h.capacity_units > 0 THEN COALESCE(w.inv, 0) / h.capacity_units ELSE 0.0 END AS utilization,
       CAST(COALESCE(w.res, 0) AS BIGINT) AS inbound_volume, 0.0 AS outbound_volume, 0.0 AS demand_served,
       COALESCE(w.inv, 0) * h.operating_cost_per_unit AS operating_cost
FROM warehouse_sites h LEFT JOIN w ON TRIM(h.warehouse_id) = w.warehouse_id
"""

INVENTORY_SNAPSHOT_STATS_SQL = """
SELECT MAX(snapshot_date) AS snapshot_date, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE on_hand = 0) AS zero_stock_rows,
       COUNT(DISTINCT TRIM(product_id)) AS distinct_products, COUNT(DISTINCT TRIM(warehouse_id)) AS distinct_warehouses
FROM stock_snapshots WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM stock_snapshots)
"""

INVENTORY_VALUE_SQL = """
WITH c AS (SELECT product_id, AVG(unit_cost) AS cost FROM po_lines
           WHERE unit_cost IS NOT NULL AND product_id IS NOT NULL GROUP BY 1),
r AS (SELECT s.snapshot_date, s.on_hand, c.cost FROM stock_snapshots s LEFT JOIN c ON TRIM(s.product_id) = c.product_id
      WHERE s.snapshot_date = (SELECT MAX(snapshot_date) FROM stock_snapshots) AND s.on_hand IS NOT NULL),
a AS (SELECT MAX(snapshot_date) AS snapshot_date, COUNT(*) AS rows, COUNT(cost) AS priced_rows,
             COALESCE(SUM(on_hand * cost), 0) AS pv FROM r)
SELECT snapshot_date, rows, priced_rows, CASE WHEN rows > 0 THEN priced_rows / rows END AS priced_share,
       CASE WHEN rows = 0 THEN NULL
            WHEN priced_rows / rows < 0.95 AND (SELECT AVG(cost) FROM c) IS NOT NULL
              THEN pv + (rows - priced_rows) * (SELECT AVG(cost) FROM c)
            ELSE pv END AS inventory_value
FROM a
"""

INVENTORY_MAP_POINTS_SQL = f"""
WITH s AS ({NEWEST_STOCK})
SELECT TRIM(h.warehouse_id) AS warehouse_id, h.city, h.latitude, h.longitude, COUNT(DISTINCT s.product_id) AS products,
       CAST(SUM(s.on_hand) AS BIGINT) AS on_hand, CAST(SUM(s.reserved) AS BIGINT) AS reserved,
       COUNT(DISTINCT CASE WHEN s.on_hand = 0 THEN s.product_id END) AS zero_stock_products
FROM warehouse_sites h JOIN s ON TRIM(h.warehouse_id) = s.warehouse_id
WHERE h.latitude IS NOT NULL AND h.longitude IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

INVENTORY_DOMAIN_METRICS_SQL = """
SELECT snapshot_date, COUNT(*) AS rows, CAST(SUM(on_hand) AS BIGINT) AS total_on_hand, AVG(on_hand) AS mean_on_hand,
       COUNT(*) FILTER (WHERE on_hand = 0) AS zero_stock_rows,
       CASE WHEN COUNT(on_hand) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE on_hand = 0) / COUNT(on_hand) END
         AS zero_stock_pct,
       COUNT(DISTINCT product_id) AS products, COUNT(DISTINCT warehouse_id) AS warehouses
FROM stock_snapshots WHERE snapshot_date IS NOT NULL GROUP BY 1
"""
