"""Equivalent SQL (DuckDB) for the event stream jobs, stated on the final state."""

from __future__ import annotations

_VALID = """v AS (SELECT * FROM supply_events WHERE event_id IS NOT NULL AND event_type IN ('new_order',
  'inventory_update', 'shipment_dispatch', 'shipment_delay', 'supplier_delay', 'warehouse_capacity_change',
  'stockout_warning')),
d AS (SELECT DISTINCT ON (event_id) * FROM v ORDER BY event_id)"""

SUPPLY_EVENT_STREAM_SQL = f"""
WITH {_VALID}
SELECT COUNT(*) AS processed,
       COUNT(*) FILTER (WHERE event_type IN ('shipment_delay', 'supplier_delay', 'stockout_warning')) AS alerts,
       COUNT(*) FILTER (WHERE event_type = 'inventory_update') AS inventory_updates,
       COUNT(*) FILTER (WHERE event_type = 'shipment_delay') AS shipment_delays,
       (SELECT COUNT(*) FROM supply_events) - (SELECT COUNT(*) FROM v) AS rejected,
       MAX(occurred_at) AS last_event_at
FROM d
"""

EVENT_TYPE_HOURLY_COUNTS_SQL = f"""
WITH {_VALID}
SELECT event_type, date_trunc('hour', occurred_at) AS window_start,
       date_trunc('hour', occurred_at) + INTERVAL 1 HOUR AS window_end, COUNT(*) AS events
FROM d WHERE occurred_at IS NOT NULL GROUP BY 1, 2
"""

STREAM_INVENTORY_DELTAS_SQL = f"""
WITH {_VALID}
SELECT payload['warehouse_id'] AS warehouse_id, TRIM(entity_id) AS product_id,
       CAST(SUM(CAST(TRIM(payload['quantity']) AS BIGINT)) AS BIGINT) AS net_quantity, COUNT(*) AS events,
       MAX(occurred_at) AS last_update_at
FROM d
WHERE event_type = 'inventory_update' AND TRIM(entity_id) IS NOT NULL AND payload['warehouse_id'] IS NOT NULL
  AND regexp_matches(payload['quantity'], '^\\s*[+-]?\\d+\\s*$')
GROUP BY 1, 2
"""

EVENT_FEED_SQL = f"""
WITH {_VALID}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY occurred_at DESC NULLS LAST, event_id COLLATE "binary" DESC) AS INTEGER)
         AS rank, event_id, event_type, occurred_at, entity_id, payload, (SELECT COUNT(*) FROM d) AS total_events
FROM d QUALIFY rank <= 50
"""

STOCKOUT_WARNING_RESPONSE_SQL = f"""
WITH {_VALID},
k AS (SELECT *, TRIM(payload['warehouse_id']) AS w, TRIM(entity_id) AS p FROM d),
r AS (SELECT w, p, occurred_at AS t FROM k WHERE event_type = 'inventory_update'
        AND regexp_matches(payload['quantity'], '^\\s*[+-]?\\d+\\s*$') AND TRY_CAST(TRIM(payload['quantity']) AS BIGINT) > 0)
SELECT event_id, k.w AS warehouse_id, k.p AS product_id, occurred_at AS warned_at, MIN(t) AS restocked_at,
       (epoch_us(MIN(t)) - epoch_us(occurred_at)) / 3.6e9 AS hours_to_restock
FROM k LEFT JOIN r ON k.w = r.w AND k.p = r.p AND t >= occurred_at
WHERE event_type = 'stockout_warning' AND k.w IS NOT NULL AND k.p IS NOT NULL AND occurred_at IS NOT NULL
GROUP BY event_id, k.w, k.p, occurred_at
"""
