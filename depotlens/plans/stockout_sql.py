"""Equivalent SQL (DuckDB) for the stockout history features."""

from __future__ import annotations

from depotlens.operators.sales import DAILY_PRODUCT_DEMAND_SQL

STOCKOUT_HISTORY_FEATURES_SQL = f"""
WITH d AS ({DAILY_PRODUCT_DEMAND_SQL}),
p AS (SELECT DISTINCT snapshot_date, TRIM(product_id) AS product_id FROM stock_snapshots
      WHERE snapshot_date IS NOT NULL AND TRIM(product_id) IS NOT NULL),
a AS (SELECT p.snapshot_date, p.product_id,
        COALESCE(SUM(d.demand) FILTER (WHERE d.date >= p.snapshot_date - 7 AND d.date < p.snapshot_date), 0)::DOUBLE
          AS demand_7d,
        COALESCE(SUM(d.demand) FILTER (WHERE d.date >= p.snapshot_date - 30 AND d.date < p.snapshot_date), 0)::DOUBLE
          AS demand_30d,
        COALESCE(STDDEV_SAMP(d.demand) FILTER (WHERE d.date >= p.snapshot_date - 30 AND d.date < p.snapshot_date), 0)
          AS demand_std_30d,
        COALESCE(SUM(d.demand) FILTER (WHERE d.date >= p.snapshot_date - 60 AND d.date < p.snapshot_date - 30), 0)
          ::DOUBLE AS prev_30d
      FROM p LEFT JOIN d ON d.product_id = p.product_id AND d.date >= p.snapshot_date - 60
                        AND d.date < p.snapshot_date
      GROUP BY 1, 2)
SELECT snapshot_date, product_id, demand_7d, demand_30d, demand_std_30d, prev_30d,
       LEAST(GREATEST(CASE WHEN prev_30d > 0 THEN (demand_30d - prev_30d) / prev_30d ELSE 0.0 END, -10.0), 10.0)
         AS sales_growth,
       demand_30d / 30.0 * 7.0 AS forecast_7d, demand_7d / 7.0 AS demand_velocity,
       LEAST(GREATEST(demand_std_30d / GREATEST(demand_30d / 30.0, 0.000001), 0.0), 100.0) AS demand_volatility
FROM a
"""
