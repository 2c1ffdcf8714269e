"""Equivalent SQL (DuckDB) for the map and geography jobs."""

from __future__ import annotations

from depotlens.plans.sql_parts import ZIP_COORDINATES, haversine_sql

ZIP_COORDINATES_SQL = ZIP_COORDINATES

WAREHOUSE_ROUTES_SQL = f"""
SELECT o.warehouse_id AS origin_warehouse_id, d.warehouse_id AS destination_warehouse_id,
       o.city AS origin_city, d.city AS destination_city, o.latitude AS origin_latitude,
       o.longitude AS origin_longitude, d.latitude AS destination_latitude, d.longitude AS destination_longitude,
       ROUND({haversine_sql('o.latitude', 'o.longitude', 'd.latitude', 'd.longitude')}, 2) AS distance_km
FROM warehouse_sites o JOIN warehouse_sites d ON o.warehouse_id <> d.warehouse_id
WHERE o.network = 'primary' AND d.network = 'primary'
"""

_LANE_ROWS = f"""
WITH o AS (SELECT DISTINCT * FROM order_headers), l AS (SELECT DISTINCT * FROM order_lines),
z AS ({ZIP_COORDINATES}),
lanes AS (
  SELECT l.order_id, l.order_item_id, l.seller_id, o.customer_id, m.seller_zip_code_prefix,
         s.customer_zip_code_prefix, zo.latitude AS origin_latitude, zo.longitude AS origin_longitude,
         zd.latitude AS destination_latitude, zd.longitude AS destination_longitude,
         m.seller_city AS origin_city, m.seller_state AS origin_state,
         s.customer_city AS destination_city, s.customer_state AS destination_state
  FROM l JOIN o ON l.order_id = o.order_id
  JOIN shoppers s ON o.customer_id = s.customer_id
  JOIN merchants m ON l.seller_id = m.seller_id
  JOIN z zo ON m.seller_zip_code_prefix = zo.zip_code_prefix
  JOIN z zd ON s.customer_zip_code_prefix = zd.zip_code_prefix)
"""

_DIST = haversine_sql("origin_latitude", "origin_longitude", "destination_latitude", "destination_longitude")

SHIPPING_LANES_SQL = _LANE_ROWS + f"SELECT *, ROUND({_DIST}, 2) AS distance_km FROM lanes"

LANE_ZIP_PAIRS_SQL = _LANE_ROWS + f"""
SELECT seller_zip_code_prefix, customer_zip_code_prefix, COUNT(*) AS lines,
       ROUND(ANY_VALUE({_DIST}), 2) AS distance_km
FROM lanes GROUP BY 1, 2
"""

PARTY_MAP_POINTS_SQL = f"""
WITH z AS ({ZIP_COORDINATES}),
p AS (SELECT DISTINCT 'customer' AS kind, customer_id AS party_id, customer_zip_code_prefix AS zip_code_prefix,
             customer_city AS city, customer_state AS state FROM shoppers
      UNION ALL
      SELECT DISTINCT 'seller', seller_id, seller_zip_code_prefix, seller_city, seller_state FROM merchants)
SELECT p.kind, p.party_id, p.zip_code_prefix, z.latitude, z.longitude, p.city, p.state
FROM p JOIN z ON p.zip_code_prefix = z.zip_code_prefix
"""

MAP_FILTER_OPTIONS_SQL = """
SELECT DISTINCT kind, value FROM (
  SELECT 'state' AS kind, LOWER(TRIM(customer_state)) AS value FROM shoppers
  UNION ALL SELECT 'city', LOWER(TRIM(customer_city)) FROM shoppers
  UNION ALL SELECT 'state', LOWER(TRIM(seller_state)) FROM merchants
  UNION ALL SELECT 'city', LOWER(TRIM(seller_city)) FROM merchants)
WHERE value IS NOT NULL AND value <> ''
"""

GEO_SUMMARY_SQL = f"""
WITH z AS ({ZIP_COORDINATES}), pts AS ({PARTY_MAP_POINTS_SQL})
SELECT 'customers_mapped' AS metric, (SELECT COUNT(*) FROM pts WHERE kind = 'customer') AS value
UNION ALL SELECT 'sellers_mapped', (SELECT COUNT(*) FROM pts WHERE kind = 'seller')
UNION ALL SELECT 'orders_mapped', (SELECT COUNT(DISTINCT o.order_id) FROM order_headers o
    JOIN shoppers s ON o.customer_id = s.customer_id JOIN z ON s.customer_zip_code_prefix = z.zip_code_prefix)
UNION ALL SELECT 'warehouses', (SELECT COUNT(*) FROM warehouse_sites WHERE latitude IS NOT NULL
    AND longitude IS NOT NULL)
UNION ALL SELECT 'shipping_lanes', (SELECT COUNT(*) FROM ({SHIPPING_LANES_SQL}))
UNION ALL SELECT 'zip_codes', (SELECT COUNT(*) FROM z)
"""
