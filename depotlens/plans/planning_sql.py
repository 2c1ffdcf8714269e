"""Equivalent SQL (DuckDB) for the demand heat points."""

from __future__ import annotations

from depotlens.operators.sales import DAILY_PRODUCT_DEMAND_SQL
from depotlens.plans.sql_parts import NEWEST_STOCK

DEMAND_HEAT_POINTS_SQL = f"""
WITH d AS ({DAILY_PRODUCT_DEMAND_SQL}), s AS ({NEWEST_STOCK}),
f AS (SELECT p.product_id, COALESCE(SUM(d.demand) FILTER (WHERE d.date >= p.snapshot_date - 30), 0) / 30.0 * 7.0 AS f
      FROM (SELECT DISTINCT snapshot_date, product_id FROM s) p
      LEFT JOIN d ON d.product_id = p.product_id AND d.date >= p.snapshot_date - 60 AND d.date < p.snapshot_date
      GROUP BY 1),
w AS (SELECT s.warehouse_id, SUM(f.f) AS weight, COUNT(*) AS products FROM s JOIN f ON s.product_id = f.product_id
      WHERE f.f > 0 GROUP BY 1)
SELECT TRIM(h.warehouse_id) AS warehouse_id, h.latitude, h.longitude, GREATEST(0.0, w.weight) AS weight, w.products
FROM warehouse_sites h JOIN w ON TRIM(h.warehouse_id) = w.warehouse_id
WHERE h.latitude IS NOT NULL AND h.longitude IS NOT NULL AND w.weight > 0
"""
