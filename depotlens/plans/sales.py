"""Order, customer, seller, delivery and demand metric jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotlens.operators import sales as ops
from depotlens.plans.storage import current_table, versioned, write_table
from depotlens.sources.tables import SupplyTables


def sales_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue, number of orders and average order value."""
    t = SupplyTables(spark, data_dir)
    return ops.sales_metrics(t.orders(), t.lines())


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per purchase date; orders without lines count with revenue 0."""
    t = SupplyTables(spark, data_dir)
    return ops.daily_sales(t.orders(), t.lines())


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: revenue, orders, first/last purchase, lifetime days, repeat flag."""
    t = SupplyTables(spark, data_dir)
    return ops.customer_metrics(t.orders(), t.lines())


def seller_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: revenue, distinct orders and the share of its line rows that were late."""
    t = SupplyTables(spark, data_dir)
    return ops.seller_metrics(t.orders(), t.lines())


def delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: delivery days (fractional), late flag and total freight."""
    t = SupplyTables(spark, data_dir)
    return ops.delivery_metrics(t.orders(), t.lines())


def demand_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily product demand computed from the raw tables (not written)."""
    t = SupplyTables(spark, data_dir)
    return ops.daily_product_demand(t.orders(), t.lines())


def stored_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """``demand_rows`` of the tables as they are now, read from files that this run writes once.

    For jobs that read the demand several times, or after others did.
    """
    return current_table(spark, data_dir, "demand_rows", lambda spark, data_dir: write_table(
        demand_rows(spark, data_dir), data_dir, versioned(spark, data_dir, "demand_rows")))


def daily_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily demand table, write it partitioned by date and return the written rows."""
    return write_table(demand_rows(spark, data_dir), data_dir, "daily_product_demand", partition_by=["date"])


def product_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: total demand and revenue, active days, first and last date."""
    return ops.product_demand_history(demand_rows(spark, data_dir))


def recent_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, demand over its 7 and 30 latest recorded days (observations, not calendar days)."""
    return ops.recent_product_demand(demand_rows(spark, data_dir))


def horizon_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and horizon h: mean of the h latest observations times h."""
    return ops.horizon_demand_estimate(demand_rows(spark, data_dir))


def shipment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: trimmed lower-case status and its order and shipment events in time order."""
    t = SupplyTables(spark, data_dir)
    return ops.shipment_timeline(t.orders(), t.events())
