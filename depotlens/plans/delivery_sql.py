"""Equivalent SQL (DuckDB) for the seller delivery history."""

from __future__ import annotations

SELLER_DELIVERY_HISTORY_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_headers), l AS (SELECT DISTINCT * FROM order_lines),
f AS (SELECT order_id, ARG_MIN({'s': seller_id}, order_item_id).s AS seller_id, SUM(COALESCE(freight_value, 0)) AS freight
      FROM l GROUP BY 1),
k AS (SELECT o.order_id, o.order_purchase_timestamp AS ts, f.seller_id, f.freight,
             CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS late
      FROM o JOIN f ON o.order_id = f.order_id
      WHERE LOWER(TRIM(o.order_status)) = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
        AND o.order_estimated_delivery_date IS NOT NULL AND f.seller_id IS NOT NULL),
h AS (SELECT *, COUNT(*) OVER w AS n, SUM(late) OVER w AS sl, SUM(freight) OVER w AS sf FROM k
      WINDOW w AS (PARTITION BY seller_id ORDER BY ts, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT order_id, seller_id, COALESCE(n, 0) AS seller_order_count,
       CASE WHEN COALESCE(n, 0) > 0 THEN sl / n ELSE (SELECT AVG(late) FROM k) END AS seller_historical_delay,
       CASE WHEN COALESCE(n, 0) > 0 THEN sf / n ELSE (SELECT QUANTILE_CONT(freight, 0.5) FROM k) END
         AS seller_freight_mean
FROM h
"""
