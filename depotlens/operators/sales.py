"""Order, customer, seller and delivery metrics and the daily product demand table.

Inputs are de-duplicated order headers and order lines (see
``sources.tables.SupplyTables``). Lines are first reduced to one row per
order (map-side partial aggregation), so the join to orders moves one row per
order instead of one per line, and both sides stay partitioned by order_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


def _line_totals(lines: DataFrame) -> DataFrame:
    """Per order: line revenue (nulls skipped), freight and line count."""
    return lines.groupBy("order_id").agg(
        F.sum("price").alias("line_revenue"),
        F.sum("freight_value").alias("line_freight"),
        F.count(F.lit(1)).alias("line_count"),
    )


def sales_metrics(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Total revenue, number of orders and average order value."""
    ids = orders.where(F.col("order_id").isNotNull()).select("order_id")
    per_order = ids.join(_line_totals(lines), "order_id", "left")
    return per_order.agg(
        F.coalesce(F.sum("line_revenue"), F.lit(0.0)).alias("revenue"),
        F.count("order_id").alias("orders"),
    ).select(
        "revenue", "orders",
        F.when(F.col("orders") > 0, F.col("revenue") / F.col("orders")).alias("average_order_value"),
    )


def daily_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue and orders per purchase date; orders without lines count with revenue 0."""
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.to_date("order_purchase_timestamp").alias("date"))
    return (dated.join(_line_totals(lines), "order_id", "left")
            .groupBy("date")
            .agg(F.coalesce(F.sum("line_revenue"), F.lit(0.0)).alias("revenue"),
                 F.count("order_id").alias("orders")))


def customer_metrics(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer: revenue, orders, first/last purchase, lifetime days, repeat flag."""
    per_order = (orders.where(F.col("customer_id").isNotNull())
                 .select("order_id", "customer_id", "order_purchase_timestamp")
                 .join(_line_totals(lines), "order_id", "left"))
    agg = per_order.groupBy("customer_id").agg(
        F.coalesce(F.sum("line_revenue"), F.lit(0.0)).alias("revenue"),
        F.count("order_id").alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    lifetime = F.floor((F.unix_micros("last_purchase") - F.unix_micros("first_purchase")) / F.lit(DAY_US))
    return agg.select(
        "customer_id", "revenue", "orders", "first_purchase", "last_purchase",
        lifetime.cast("bigint").alias("lifetime_days"),
        (F.col("orders") > 1).alias("repeat_customer"),
    )


def late_flag(delivered: str = "order_delivered_customer_date",
              estimated: str = "order_estimated_delivery_date"):
    """Delivered after the estimate; false when either date is missing."""
    return F.coalesce(F.col(delivered) > F.col(estimated), F.lit(False))


def seller_metrics(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per seller: revenue, distinct orders and the share of its line rows that were late.

    Two-level aggregation: first per (seller, order) on the order_id
    partitioning the join already has, then per seller after a map-side
    partial aggregation, so a seller holding a large share of all lines is
    never gathered into one task row by row.
    """
    late = orders.select("order_id", late_flag().alias("late"))
    per_seller_order = (lines.where(F.col("seller_id").isNotNull())
                        .join(late, "order_id", "inner")
                        .groupBy("seller_id", "order_id")
                        .agg(F.sum("price").alias("revenue"),
                             F.count(F.lit(1)).alias("lines"),
                             F.sum(F.col("late").cast("long")).alias("late_lines")))
    return per_seller_order.groupBy("seller_id").agg(
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        (F.sum("late_lines") / F.sum("lines")).alias("late_rate"),
    )


def delivery_metrics(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order: delivery days (fractional), late flag and total freight."""
    days = (F.unix_micros("order_delivered_customer_date")
            - F.unix_micros("order_purchase_timestamp")) / F.lit(float(DAY_US))
    return (orders.select("order_id", days.alias("delivery_days"), late_flag().alias("late"))
            .join(_line_totals(lines).select("order_id", "line_freight"), "order_id", "left")
            .select("order_id", "delivery_days", "late",
                    F.coalesce("line_freight", F.lit(0.0)).alias("freight_value")))


def daily_product_demand(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Line count and revenue per (purchase date, product); days without lines have no row."""
    dated = orders.select("order_id", F.to_date("order_purchase_timestamp").alias("date"))
    return (lines.select("order_id", "product_id", "price")
            .join(dated, "order_id", "inner")
            .where(F.col("date").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("date", "product_id")
            .agg(F.count(F.lit(1)).alias("demand"),
                 F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue")))


def product_demand_history(demand: DataFrame) -> DataFrame:
    """Per product: total demand and revenue, active days, first and last date."""
    return demand.groupBy("product_id").agg(
        F.sum("demand").cast("bigint").alias("total_demand"),
        F.sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("active_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _latest_rank(demand: DataFrame) -> DataFrame:
    """Rank each product's demand rows from the newest (1) backwards.

    The window is partitioned by product over daily rows, so a partition holds
    at most one row per calendar date, whatever the product's line volume.
    """
    w = Window.partitionBy("product_id").orderBy(F.col("date").desc())
    return demand.withColumn("recency", F.row_number().over(w))


def recent_product_demand(demand: DataFrame) -> DataFrame:
    """Per product, demand over its 7 and 30 latest recorded days (observations, not calendar days)."""
    ranked = _latest_rank(demand)
    return ranked.groupBy("product_id").agg(
        F.sum(F.when(F.col("recency") <= 7, F.col("demand")).otherwise(0)).cast("bigint").alias("demand_last_7"),
        F.sum(F.when(F.col("recency") <= 30, F.col("demand")).otherwise(0)).cast("bigint").alias("demand_last_30"),
        F.count(F.lit(1)).alias("observations"),
    )


def horizon_demand_estimate(demand: DataFrame, horizons=(7, 30, 90)) -> DataFrame:
    """Per product and horizon h: mean of the h latest observations times h."""
    ranked = _latest_rank(demand)
    aggs = [(F.avg(F.when(F.col("recency") <= h, F.col("demand"))) * h).alias(f"h{h}") for h in horizons]
    wide = ranked.groupBy("product_id").agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon_days"), F.col(f"h{h}").alias("estimate"))
                                  for h in horizons]))
    return wide.select("product_id", stacked.alias("s")).select(
        "product_id", F.col("s.horizon_days").cast("int").alias("horizon_days"),
        F.col("s.estimate").cast("double").alias("estimate"))


# Equivalent SQL (DuckDB) over the raw tables, used by the tests.
_ORDERS_CTE = "o AS (SELECT DISTINCT * FROM order_headers), l AS (SELECT DISTINCT * FROM order_lines)"

SALES_METRICS_SQL = f"""
WITH {_ORDERS_CTE}, ids AS (SELECT DISTINCT order_id FROM o WHERE order_id IS NOT NULL)
SELECT COALESCE((SELECT SUM(price) FROM l WHERE order_id IN (SELECT order_id FROM ids)), 0) AS revenue,
       (SELECT COUNT(*) FROM ids) AS orders,
       CASE WHEN (SELECT COUNT(*) FROM ids) > 0 THEN
         COALESCE((SELECT SUM(price) FROM l WHERE order_id IN (SELECT order_id FROM ids)), 0) / (SELECT COUNT(*) FROM ids)
       END AS average_order_value
"""

DAILY_SALES_SQL = f"""
WITH {_ORDERS_CTE}
SELECT CAST(o.order_purchase_timestamp AS DATE) AS date, COALESCE(SUM(l.price), 0) AS revenue,
       COUNT(DISTINCT o.order_id) AS orders
FROM o LEFT JOIN l ON o.order_id = l.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1
"""

CUSTOMER_METRICS_SQL = f"""
WITH {_ORDERS_CTE}
SELECT o.customer_id, COALESCE(SUM(l.price), 0) AS revenue, COUNT(DISTINCT o.order_id) AS orders,
       MIN(o.order_purchase_timestamp) AS first_purchase, MAX(o.order_purchase_timestamp) AS last_purchase,
       CAST(FLOOR((epoch_us(MAX(o.order_purchase_timestamp)) - epoch_us(MIN(o.order_purchase_timestamp))) / 86400000000.0) AS BIGINT) AS lifetime_days,
       COUNT(DISTINCT o.order_id) > 1 AS repeat_customer
FROM o LEFT JOIN l ON o.order_id = l.order_id
WHERE o.customer_id IS NOT NULL
GROUP BY o.customer_id
"""

SELLER_METRICS_SQL = f"""
WITH {_ORDERS_CTE}
SELECT l.seller_id, SUM(l.price) AS revenue, COUNT(DISTINCT l.order_id) AS orders,
       AVG(CASE WHEN COALESCE(o.order_delivered_customer_date > o.order_estimated_delivery_date, FALSE) THEN 1.0 ELSE 0.0 END) AS late_rate
FROM l JOIN o ON l.order_id = o.order_id
WHERE l.seller_id IS NOT NULL
GROUP BY l.seller_id
"""

DELIVERY_METRICS_SQL = f"""
WITH {_ORDERS_CTE}, f AS (SELECT order_id, SUM(freight_value) AS fr FROM l GROUP BY order_id)
SELECT o.order_id,
       (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS delivery_days,
       COALESCE(o.order_delivered_customer_date > o.order_estimated_delivery_date, FALSE) AS late,
       COALESCE(f.fr, 0) AS freight_value
FROM o LEFT JOIN f ON o.order_id = f.order_id
"""

DAILY_PRODUCT_DEMAND_SQL = f"""
WITH {_ORDERS_CTE}
SELECT CAST(o.order_purchase_timestamp AS DATE) AS date, l.product_id, COUNT(*) AS demand,
       COALESCE(SUM(l.price), 0) AS revenue
FROM l JOIN o ON l.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL AND l.product_id IS NOT NULL
GROUP BY 1, 2
"""

PRODUCT_DEMAND_HISTORY_SQL = f"""
WITH d AS ({DAILY_PRODUCT_DEMAND_SQL})
SELECT product_id, CAST(SUM(demand) AS BIGINT) AS total_demand, SUM(revenue) AS total_revenue,
       COUNT(*) AS active_days, MIN(date) AS first_date, MAX(date) AS last_date
FROM d GROUP BY product_id
"""

RECENT_PRODUCT_DEMAND_SQL = f"""
WITH d AS ({DAILY_PRODUCT_DEMAND_SQL}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY date DESC) AS rn FROM d)
SELECT product_id, CAST(SUM(CASE WHEN rn <= 7 THEN demand ELSE 0 END) AS BIGINT) AS demand_last_7,
       CAST(SUM(CASE WHEN rn <= 30 THEN demand ELSE 0 END) AS BIGINT) AS demand_last_30,
       COUNT(*) AS observations
FROM r GROUP BY product_id
"""

HORIZON_DEMAND_ESTIMATE_SQL = f"""
WITH d AS ({DAILY_PRODUCT_DEMAND_SQL}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY date DESC) AS rn FROM d),
h AS (SELECT * FROM (VALUES (7), (30), (90)) t(horizon_days))
SELECT r.product_id, CAST(h.horizon_days AS INTEGER) AS horizon_days, AVG(r.demand) * h.horizon_days AS estimate
FROM r JOIN h ON r.rn <= h.horizon_days
GROUP BY r.product_id, h.horizon_days
"""


# Event types that belong to an order's shipment timeline.
ORDER_EVENT_TYPES = ("new_order", "shipment_dispatch", "shipment_delay")


def shipment_timeline(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Per order: trimmed lower-case status and its order and shipment events in time order.

    Events are de-duplicated by event_id and grouped per order id before the
    join, so the join moves one row per order.
    """
    ev = (events.where(F.col("event_type").isin(*ORDER_EVENT_TYPES) & F.col("entity_id").isNotNull())
          .dropDuplicates(["event_id"])
          .select(F.col("entity_id").alias("order_id"),
                  F.struct(F.col("occurred_at").isNull().alias("k0"), F.col("occurred_at").alias("k1"),
                           F.col("event_id").alias("k2"), F.col("event_type").alias("k3")).alias("e")))
    per_order = ev.groupBy("order_id").agg(F.array_sort(F.collect_list("e")).alias("__e"))
    timeline = F.transform(F.coalesce(F.col("__e"), F.array()), lambda x: F.struct(
        x["k2"].alias("event_id"), x["k3"].alias("event_type"), x["k1"].alias("occurred_at")))
    return (orders.select("order_id", F.lower(F.trim("order_status")).alias("order_status"))
            .join(per_order, "order_id", "left")
            .select("order_id", "order_status", F.size(timeline).cast("int").alias("event_count"),
                    timeline.alias("events")))


SHIPMENT_TIMELINE_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_status FROM order_headers),
e AS (SELECT DISTINCT ON (event_id) * FROM supply_events
      WHERE event_type IN ('new_order', 'shipment_dispatch', 'shipment_delay') AND entity_id IS NOT NULL
      ORDER BY event_id),
g AS (SELECT entity_id, LIST({'event_id': event_id, 'event_type': event_type, 'occurred_at': occurred_at}
                             ORDER BY occurred_at NULLS LAST, event_id COLLATE "binary") AS events
      FROM e GROUP BY entity_id)
SELECT o.order_id, LOWER(TRIM(o.order_status)) AS order_status, CAST(COALESCE(LEN(g.events), 0) AS INTEGER)
         AS event_count, COALESCE(g.events, []) AS events
FROM o LEFT JOIN g ON o.order_id = g.entity_id
"""
