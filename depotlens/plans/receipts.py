"""Jobs over goods receipts: expiry and damage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotlens.functions.text import norm_lower
from depotlens.sources.tables import SupplyTables

EXPIRY_REPORT_SQL = """
SELECT warehouse_id, COUNT(*) AS receipts, COUNT(*) FILTER (WHERE d < 0) AS expired,
       COUNT(*) FILTER (WHERE d BETWEEN 0 AND 30) AS due_30_days, COUNT(*) FILTER (WHERE d BETWEEN 0 AND 90) AS due_90_days,
       COUNT(*) FILTER (WHERE d > 90) AS later, 100.0 * COUNT(*) FILTER (WHERE d < 0) / COUNT(*) AS expired_pct,
       CAST(COALESCE(SUM(received_units) FILTER (WHERE d < 0), 0) AS BIGINT) AS expired_units,
       CAST(COALESCE(SUM(received_units) FILTER (WHERE d BETWEEN 0 AND 90), 0) AS BIGINT) AS due_90_days_units
FROM (SELECT DISTINCT *, date_diff('day', DATE '2025-01-01', expiry_date) AS d FROM goods_receipts WHERE expiry_date IS NOT NULL)
GROUP BY warehouse_id
"""

DAMAGE_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM goods_receipts),
v AS (SELECT 'supplier' AS dimension, supplier_id AS value, received_units AS u, damaged_units AS b FROM r
      UNION ALL SELECT 'warehouse', warehouse_id, received_units, damaged_units FROM r
      UNION ALL SELECT 'category', COALESCE(LOWER(TRIM(product_category_name)), 'unknown'), received_units, damaged_units
                FROM r LEFT JOIN catalog_products USING (product_id))
SELECT dimension, value, COUNT(*) AS receipts, CAST(COALESCE(SUM(u), 0) AS BIGINT) AS received_units,
       CAST(COALESCE(SUM(b), 0) AS BIGINT) AS damaged_units,
       CAST(SUM(b) FILTER (WHERE u IS NOT NULL) AS DOUBLE) / NULLIF(SUM(u) FILTER (WHERE b IS NOT NULL), 0) AS damage_rate
FROM v GROUP BY dimension, value
"""


def expiry_report(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Received goods per warehouse that had expired at ``as_of``, expire within 30 or 90 days, or later."""
    rows = SupplyTables(spark, data_dir).raw("goods_receipts").where(F.col("expiry_date").isNotNull()).distinct()
    days = F.datediff("expiry_date", F.to_date(F.lit(as_of)))
    expired, due = days < 0, days.between(0, 90)

    def units(test: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(test, F.col("received_units"))), F.lit(0)).cast("bigint")

    return rows.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("receipts"), F.count_if(expired).alias("expired"), F.count_if(days.between(0, 30)).alias("due_30_days"),
        F.count_if(due).alias("due_90_days"), F.count_if(days > 90).alias("later"),
        (100.0 * F.count_if(expired) / F.count(F.lit(1))).alias("expired_pct"), units(expired).alias("expired_units"),
        units(due).alias("due_90_days_units"))


def damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts, received and damaged units and the damage rate per supplier, warehouse and product category."""
    t = SupplyTables(spark, data_dir)
    categories = t.raw("catalog_products").select("product_id", norm_lower(F.col("product_category_name")).alias("category"))
    rows = t.raw("goods_receipts").distinct().join(categories, "product_id", "left")
    by = F.explode(F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in (
        ("supplier", F.col("supplier_id")), ("warehouse", F.col("warehouse_id")), ("category", F.coalesce("category", F.lit("unknown"))))]))
    received, damaged = F.col("received_units"), F.col("damaged_units")
    known = F.sum(F.when(damaged.isNotNull(), received))
    return (rows.select("received_units", "damaged_units", by.alias("by")).groupBy("by.dimension", "by.value").agg(
        F.count(F.lit(1)).alias("receipts"), F.coalesce(F.sum(received), F.lit(0)).cast("bigint").alias("received_units"),
        F.coalesce(F.sum(damaged), F.lit(0)).cast("bigint").alias("damaged_units"),
        F.when(known != 0, F.sum(F.when(received.isNotNull(), damaged)) / known).alias("damage_rate")))
