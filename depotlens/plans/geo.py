"""Map and geography jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotlens.operators import geo as ops
from depotlens.plans.sql_parts import ZIP_COORDINATES
from depotlens.sources.tables import SupplyTables


def _zips(t: SupplyTables) -> DataFrame:
    return ops.zip_coordinates(t.raw("zip_geo"))


def zip_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean coordinate per zip prefix; city and state from the zip's smallest (city, state)."""
    return _zips(SupplyTables(spark, data_dir))


def warehouse_routes(spark: SparkSession, data_dir: str, network: str = "primary") -> DataFrame:
    """Every ordered pair of distinct warehouses with endpoints and great-circle distance."""
    t = SupplyTables(spark, data_dir)
    return ops.warehouse_routes(ops.select_network(t.raw("warehouse_sites"), network))


def shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order line's lane from seller zip to customer zip, with coordinates and distance."""
    t = SupplyTables(spark, data_dir)
    return ops.shipping_lanes(t.lines(), t.orders(), t.raw("shoppers"), t.raw("merchants"), _zips(t))


def lane_zip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct seller-zip to customer-zip pairs with line counts and distance."""
    t = SupplyTables(spark, data_dir)
    return ops.lane_zip_pairs(t.lines(), t.orders(), t.raw("shoppers"), t.raw("merchants"), _zips(t))


def party_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and sellers whose zip has coordinates, one point each."""
    t = SupplyTables(spark, data_dir)
    return ops.party_map_points(t.raw("shoppers"), t.raw("merchants"), _zips(t))


def map_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed, lower-cased states and cities of customers and sellers."""
    t = SupplyTables(spark, data_dir)
    return ops.map_filter_options(t.raw("shoppers"), t.raw("merchants"))


def geo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts for the map overview, one row per metric."""
    t = SupplyTables(spark, data_dir)
    zips = _zips(t)
    lanes = ops.shipping_lanes(t.lines(), t.orders(), t.raw("shoppers"), t.raw("merchants"), zips)
    return ops.geo_summary(t.raw("shoppers"), t.raw("merchants"), t.orders(), t.raw("warehouse_sites"), lanes, zips)


def supplier_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers for the map list (the supplier master carries no coordinates)."""
    from pyspark.sql import functions as F
    s = SupplyTables(spark, data_dir).raw("supplier_master")
    return s.select(F.trim("supplier_id").alias("supplier_id"), "supplier_name", "lead_time_days", "reliability",
                    "capacity_units", "unit_cost")


ORDER_MAP_POINTS_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_status, CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, s.customer_city AS city,
       s.customer_state AS state, z.latitude, z.longitude
FROM (SELECT DISTINCT ON (order_id) * FROM order_headers) o JOIN shoppers s USING (customer_id)
JOIN ({ZIP_COORDINATES}) z ON s.customer_zip_code_prefix = z.zip_code_prefix
"""


def order_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order at its customer's place."""
    t = SupplyTables(spark, data_dir)
    return ops.order_map_points(t.orders(), t.raw("shoppers"), _zips(t))
