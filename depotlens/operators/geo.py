"""Geography of the control tower: zip coordinates, map points, lanes and routes.

Zip coordinates come from the zip reference table (its size does not grow with
order volume), so they are joined as a size-checked broadcast side; order-sized
inputs are joined on their keys with shuffles that adaptive execution may split
when a key (one busy buyer or seller) is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.functions.geo import EARTH_RADIUS_KM, haversine_km
from depotlens.functions.joins import broadcast_if_small
from depotlens.functions.text import norm_lower


def zip_coordinates(zip_geo: DataFrame) -> DataFrame:
    """One mean coordinate per zip prefix; city and state from the zip's smallest (city, state)."""
    rows = zip_geo.where(F.col("geolocation_zip_code_prefix").isNotNull()
                         & F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull())
    agg = rows.groupBy("geolocation_zip_code_prefix").agg(
        F.avg("geolocation_lat").alias("latitude"),
        F.avg("geolocation_lng").alias("longitude"),
        F.count(F.lit(1)).alias("row_count"),
        F.min(F.struct("geolocation_city", "geolocation_state")).alias("place"),
    )
    return agg.select(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"), "latitude", "longitude",
                      "row_count", F.col("place.geolocation_city").alias("city"),
                      F.col("place.geolocation_state").alias("state"))


def _coords(zips: DataFrame, prefix: str) -> DataFrame:
    return broadcast_if_small(zips.select(
        F.col("zip_code_prefix").alias(f"{prefix}_zip"),
        F.col("latitude").alias(f"{prefix}_latitude"), F.col("longitude").alias(f"{prefix}_longitude")))


def select_network(warehouses: DataFrame, network: str = "primary") -> DataFrame:
    """Warehouses of one network ('primary', 'extended') or all of them ('all')."""
    return warehouses if network == "all" else warehouses.where(F.col("network") == network)


def warehouse_routes(warehouses: DataFrame) -> DataFrame:
    """Every ordered pair of distinct warehouses with endpoints and great-circle distance.

    The output is by definition all n(n-1) pairs of the chosen network; the
    destination side is the warehouse table, broadcast after its size check.
    """
    o = warehouses.select(F.col("warehouse_id").alias("origin_warehouse_id"), F.col("city").alias("origin_city"),
                          F.col("latitude").alias("origin_latitude"), F.col("longitude").alias("origin_longitude"))
    d = broadcast_if_small(warehouses.select(
        F.col("warehouse_id").alias("destination_warehouse_id"), F.col("city").alias("destination_city"),
        F.col("latitude").alias("destination_latitude"), F.col("longitude").alias("destination_longitude")))
    pairs = o.join(d, F.col("origin_warehouse_id") != F.col("destination_warehouse_id"), "inner")
    dist = F.round(haversine_km(F.col("origin_latitude"), F.col("origin_longitude"),
                                F.col("destination_latitude"), F.col("destination_longitude"), EARTH_RADIUS_KM), 2)
    return pairs.select("origin_warehouse_id", "destination_warehouse_id", "origin_city", "destination_city",
                        "origin_latitude", "origin_longitude", "destination_latitude", "destination_longitude",
                        dist.alias("distance_km"))


def _order_customers(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Orders with their customer's zip, city and state (inner join)."""
    return (orders.select("order_id", "customer_id")
            .join(shoppers.select("customer_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
                  "customer_id", "inner"))


def shipping_lanes(lines: DataFrame, orders: DataFrame, shoppers: DataFrame, merchants: DataFrame,
                   zips: DataFrame) -> DataFrame:
    """Each order line's lane from seller zip to customer zip, with coordinates and distance.

    Orders are joined to shoppers first (order-sized, not line-sized, shuffle
    on customer_id) and the result to lines on order_id, the partitioning the
    de-duplicated lines already have.
    """
    oc = _order_customers(orders, shoppers)
    sellers = broadcast_if_small(merchants.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"))
    lanes = (lines.select("order_id", "order_item_id", "seller_id").join(oc, "order_id", "inner")
             .join(sellers, "seller_id", "inner")
             .join(_coords(zips, "origin"), F.col("seller_zip_code_prefix") == F.col("origin_zip"), "inner")
             .join(_coords(zips, "destination"), F.col("customer_zip_code_prefix") == F.col("destination_zip"),
                   "inner"))
    dist = F.round(haversine_km(F.col("origin_latitude"), F.col("origin_longitude"),
                                F.col("destination_latitude"), F.col("destination_longitude"), EARTH_RADIUS_KM), 2)
    return lanes.select(
        "order_id", "order_item_id", "seller_id", "customer_id", "seller_zip_code_prefix",
        "customer_zip_code_prefix", "origin_latitude", "origin_longitude", "destination_latitude",
        "destination_longitude", F.col("seller_city").alias("origin_city"), F.col("seller_state").alias("origin_state"),
        F.col("customer_city").alias("destination_city"), F.col("customer_state").alias("destination_state"),
        dist.alias("distance_km"))


def lane_zip_pairs(lines: DataFrame, orders: DataFrame, shoppers: DataFrame, merchants: DataFrame,
                   zips: DataFrame) -> DataFrame:
    """Distinct seller-zip to customer-zip pairs with line counts and distance.

    Lines are reduced to (seller zip, customer zip) counts before the
    coordinates are attached, so the coordinate joins see one row per pair.
    """
    oc = _order_customers(orders, shoppers).select("order_id", "customer_zip_code_prefix")
    sellers = broadcast_if_small(merchants.select("seller_id", "seller_zip_code_prefix"))
    counts = (lines.select("order_id", "seller_id").join(oc, "order_id", "inner")
              .join(sellers, "seller_id", "inner")
              .groupBy("seller_zip_code_prefix", "customer_zip_code_prefix")
              .agg(F.count(F.lit(1)).alias("lines")))
    pairs = (counts.join(_coords(zips, "origin"), F.col("seller_zip_code_prefix") == F.col("origin_zip"), "inner")
             .join(_coords(zips, "destination"), F.col("customer_zip_code_prefix") == F.col("destination_zip"),
                   "inner"))
    dist = F.round(haversine_km(F.col("origin_latitude"), F.col("origin_longitude"),
                                F.col("destination_latitude"), F.col("destination_longitude"), EARTH_RADIUS_KM), 2)
    return pairs.select("seller_zip_code_prefix", "customer_zip_code_prefix", "lines", dist.alias("distance_km"))


def party_map_points(shoppers: DataFrame, merchants: DataFrame, zips: DataFrame) -> DataFrame:
    """Customers and sellers whose zip has coordinates, one point each."""
    c = shoppers.select(F.lit("customer").alias("kind"), F.col("customer_id").alias("party_id"),
                        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
                        F.col("customer_city").alias("city"), F.col("customer_state").alias("state")).distinct()
    s = merchants.select(F.lit("seller").alias("kind"), F.col("seller_id").alias("party_id"),
                         F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
                         F.col("seller_city").alias("city"), F.col("seller_state").alias("state")).distinct()
    coords = broadcast_if_small(zips.select(F.col("zip_code_prefix").alias("__zip"), "latitude", "longitude"))
    return (c.unionByName(s).join(coords, F.col("zip_code_prefix") == F.col("__zip"), "inner")
            .select("kind", "party_id", "zip_code_prefix", "latitude", "longitude", "city", "state"))


def map_filter_options(shoppers: DataFrame, merchants: DataFrame) -> DataFrame:
    """Distinct trimmed, lower-cased states and cities of customers and sellers."""
    vals = (shoppers.select(F.array(F.struct(F.lit("state").alias("kind"), F.col("customer_state").alias("v")),
                                     F.struct(F.lit("city").alias("kind"), F.col("customer_city").alias("v"))).alias("a"))
            .unionByName(merchants.select(F.array(
                F.struct(F.lit("state").alias("kind"), F.col("seller_state").alias("v")),
                F.struct(F.lit("city").alias("kind"), F.col("seller_city").alias("v"))).alias("a"))))
    return (vals.select(F.explode("a").alias("e"))
            .select(F.col("e.kind").alias("kind"), norm_lower(F.col("e.v")).alias("value"))
            .where(F.col("value").isNotNull()).distinct())


def mapped_orders(orders: DataFrame, shoppers: DataFrame, zips: DataFrame) -> DataFrame:
    """Orders whose customer has a mapped zip."""
    coords = broadcast_if_small(zips.select(F.col("zip_code_prefix").alias("__zip")))
    return (_order_customers(orders, shoppers)
            .join(coords, F.col("customer_zip_code_prefix") == F.col("__zip"), "inner")
            .select("order_id"))


def order_map_points(orders: DataFrame, shoppers: DataFrame, zips: DataFrame) -> DataFrame:
    """Each order at the mean coordinate of its customer's zip; orders without one are left out."""
    coords = broadcast_if_small(zips.select(F.col("zip_code_prefix").alias("__zip"), "latitude", "longitude"))
    placed = _order_customers(orders, shoppers).join(coords, F.col("customer_zip_code_prefix") == F.col("__zip"), "inner")
    return orders.select("order_id", "order_status", "order_purchase_timestamp").join(placed, "order_id", "inner").select(
        "order_id", "customer_id", "order_status", F.to_date("order_purchase_timestamp").alias("purchase_date"),
        F.col("customer_city").alias("city"), F.col("customer_state").alias("state"), "latitude", "longitude")


def geo_summary(shoppers: DataFrame, merchants: DataFrame, orders: DataFrame, warehouses: DataFrame,
                lanes: DataFrame, zips: DataFrame) -> DataFrame:
    """Counts for the map overview, one row per metric."""
    points = party_map_points(shoppers, merchants, zips)
    parts = [
        points.where(F.col("kind") == "customer").agg(F.count(F.lit(1)).alias("value"))
              .select(F.lit("customers_mapped").alias("metric"), "value"),
        points.where(F.col("kind") == "seller").agg(F.count(F.lit(1)).alias("value"))
              .select(F.lit("sellers_mapped").alias("metric"), "value"),
        mapped_orders(orders, shoppers, zips).agg(F.count_distinct("order_id").alias("value"))
              .select(F.lit("orders_mapped").alias("metric"), "value"),
        warehouses.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
              .agg(F.count(F.lit(1)).alias("value")).select(F.lit("warehouses").alias("metric"), "value"),
        lanes.agg(F.count(F.lit(1)).alias("value")).select(F.lit("shipping_lanes").alias("metric"), "value"),
        zips.agg(F.count_distinct("zip_code_prefix").alias("value")).select(F.lit("zip_codes").alias("metric"),
                                                                           "value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("metric", F.col("value").cast("bigint").alias("value"))
