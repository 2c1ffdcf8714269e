"""Shared fragments of the equivalent SQL (DuckDB dialect)."""

from __future__ import annotations


def haversine_sql(lat1: str, lng1: str, lat2: str, lng2: str, radius: float = 6371.0088) -> str:
    a = (f"LEAST(GREATEST(POW(SIN((RADIANS({lat2}) - RADIANS({lat1})) / 2), 2) + COS(RADIANS({lat1})) * "
         f"COS(RADIANS({lat2})) * POW(SIN((RADIANS({lng2}) - RADIANS({lng1})) / 2), 2), 0.0), 1.0)")
    return f"({2.0 * radius} * ATAN2(SQRT({a}), SQRT(1.0 - {a})))"


ZIP_COORDINATES = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, AVG(geolocation_lat) AS latitude,
       AVG(geolocation_lng) AS longitude, COUNT(*) AS row_count,
       MIN({'c': geolocation_city, 's': geolocation_state}).c AS city,
       MIN({'c': geolocation_city, 's': geolocation_state}).s AS state
FROM zip_geo
WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
GROUP BY 1
"""

NEWEST_STOCK = """
SELECT snapshot_date, warehouse_id, product_id, CAST(SUM(on_hand) AS BIGINT) AS on_hand,
       CAST(SUM(COALESCE(reserved, 0)) AS BIGINT) AS reserved,
       CAST(GREATEST(SUM(on_hand) - SUM(COALESCE(reserved, 0)), 0) AS BIGINT) AS available
FROM (SELECT snapshot_date, TRIM(warehouse_id) AS warehouse_id, TRIM(product_id) AS product_id, on_hand, reserved
      FROM stock_snapshots WHERE snapshot_date = (SELECT MAX(snapshot_date) FROM stock_snapshots))
WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL AND on_hand IS NOT NULL AND on_hand >= 0
  AND COALESCE(reserved, 0) >= 0 AND COALESCE(reserved, 0) <= on_hand
GROUP BY 1, 2, 3
"""
