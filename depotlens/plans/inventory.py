"""Stock snapshot jobs: newest snapshot with quarantine, warehouse metrics, value, map points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotlens.operators import inventory as ops
from depotlens.plans.storage import write_table
from depotlens.sources.tables import SupplyTables


def newest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, key-summed newest snapshot (not written)."""
    t = SupplyTables(spark, data_dir)
    return ops.latest_snapshot(ops.checked_newest_stock(t.raw("stock_snapshots")))


def latest_inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest valid stock per key; invalid rows are written to a quarantine table with the failed rule."""
    t = SupplyTables(spark, data_dir)
    checked = ops.checked_newest_stock(t.raw("stock_snapshots"))
    write_table(ops.quarantined_stock(checked), data_dir, "stock_quarantine")
    return ops.latest_snapshot(checked).select("snapshot_date", "warehouse_id", "product_id", "on_hand",
                                               "reserved", "available")


def warehouse_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse metrics of the newest snapshot, validated and written."""
    t = SupplyTables(spark, data_dir)
    sites = t.raw("warehouse_sites")
    check = ops.warehouse_site_violations(sites).first()
    if check["duplicate_ids"] > 0:
        raise ValueError(f"warehouse_sites holds {check['duplicate_ids']} duplicate warehouse ids")
    if check["negative_capacity"]:
        raise ValueError(f"warehouse_sites holds {check['negative_capacity']} negative capacities")
    write_table(ops.warehouse_site_violations(sites), data_dir, "warehouse_site_checks")
    metrics = ops.warehouse_metrics(sites, newest_stock(spark, data_dir))
    return write_table(metrics, data_dir, "warehouse_metrics")


def inventory_snapshot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over the newest snapshot rows as they are."""
    return ops.inventory_snapshot_stats(SupplyTables(spark, data_dir).raw("stock_snapshots"))


def inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stock valued at mean purchase cost; unpriced rows add the mean product cost once each when fewer
    than ``full_coverage`` of the rows are priced."""
    t = SupplyTables(spark, data_dir)
    return ops.inventory_value(t.raw("stock_snapshots"), t.raw("po_lines"))


def inventory_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mapped warehouse with stock: products, stock sums and zero-stock products."""
    t = SupplyTables(spark, data_dir)
    return ops.inventory_map_points(t.raw("warehouse_sites"), newest_stock(spark, data_dir))


def inventory_domain_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot date over all rows as they are: totals, zero-stock share, products, warehouses."""
    return ops.inventory_domain_metrics(SupplyTables(spark, data_dir).raw("stock_snapshots"))
